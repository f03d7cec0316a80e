"""Stage cleaned quotes in the warehouse schema for runs with a valid exchange rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quoteloom.functions.labels import short_label
from quoteloom.functions.times import parse_instant
from quoteloom.plans.cleaning import normalize_snapshots
from quoteloom.plans.dimensions import insert_missing_assets
from quoteloom.plans.rates import get_valid_rates
from quoteloom.plans.warehouse import Warehouse, with_load_timestamp
from quoteloom.runs import filter_runs, filter_runs_by_broadcast
from quoteloom.schemas import STG_QUOTES, TIME_FIELDS, conform_to_schema
from quoteloom.sources.inputs import read_inputs


def build_staging_rows(cleaned_quotes: DataFrame, rates: DataFrame) -> DataFrame:
    """Build staging rows for the runs in ``rates``, with parsed timestamps and a market cap label."""
    staging_rows = filter_runs_by_broadcast(cleaned_quotes, rates).withColumns(
        {
            "current_price_usd": col("current_price"),
            "market_cap_short_number": short_label("market_cap"),
            **{name: parse_instant(name) for name in TIME_FIELDS},
        }
    )
    return conform_to_schema(staging_rows, STG_QUOTES)


def stage_quotes(
    warehouse: Warehouse, cleaned_quotes: DataFrame, rates: DataFrame
) -> int:
    """Stage the quotes of the runs in ``rates``, replacing those runs' existing staging rows."""
    warehouse.dim_asset.create()
    warehouse.fact_quotes.create()
    return warehouse.stg_quotes.replace_runs(
        with_load_timestamp(build_staging_rows(cleaned_quotes, rates))
    )


def read_cleaned(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the landed quotes and the valid runs' rates, cleaning them on the fly for loading."""
    raw_quotes, raw_rates = read_inputs(spark, data_dir, "market_quotes", "fx_quotes")
    return normalize_snapshots(raw_quotes), get_valid_rates(raw_rates)


def read_staged(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the staging rows and rates of all valid runs without writing either."""
    raw_quotes, raw_rates = read_inputs(spark, data_dir, "market_quotes", "fx_quotes")
    rates = get_valid_rates(raw_rates)
    return build_staging_rows(normalize_snapshots(raw_quotes), rates), rates


def load_quote_staging(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stage the cleaned quotes of valid runs with warehouse types and an abbreviated market cap.

    Returns the staging table of the warehouse at ``location``. Duplicate and null IDs are retained.
    """
    warehouse = Warehouse(spark, location)
    stage_quotes(warehouse, *read_cleaned(spark, data_dir))
    return warehouse.stg_quotes.read().select(
        "quote_id",
        "run_id",
        "id",
        "symbol",
        "name",
        "image",
        "current_price_usd",
        "market_cap",
        "market_cap_short_number",
        "market_cap_rank",
        "total_volume",
        "market_cap_change_24h",
        "market_cap_change_percentage_24h",
        *TIME_FIELDS,
    )


def insert_new_assets(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Insert new assets from valid runs into the asset dimension.

    The warehouse at ``location`` is seeded with the stored assets. Returns the full dimension.
    """
    raw_quotes, raw_rates = read_inputs(spark, data_dir, "market_quotes", "fx_quotes")
    warehouse = Warehouse(spark, location).take_over(data_dir, "dim_asset")
    insert_missing_assets(
        warehouse, filter_runs(raw_quotes, get_valid_rates(raw_rates))
    )
    return warehouse.dim_asset.read()
