"""Asset and currency dimensions. Both are insert-only (SCD Type 0): rows keep their original attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quoteloom.functions.labels import currency_name
from quoteloom.operators.joins import join_aggregate, anti_join
from quoteloom.operators.ranking import first_per_group
from quoteloom.operators.reshape import stack_columns
from quoteloom.plans.warehouse import Warehouse, with_load_timestamp
from quoteloom.schemas import ASSET
from quoteloom.sources.inputs import read_input


def get_first_seen_assets(quotes: DataFrame) -> DataFrame:
    """Return the asset attributes and run id from each asset's first quote."""
    first_quotes = first_per_group(
        quotes.filter(col("id").isNotNull()), ["id"], "run_id", "quote_id"
    )
    return first_quotes.select(*ASSET.names, col("run_id").alias("first_run_id"))


def with_asset_names(df: DataFrame, assets: DataFrame) -> DataFrame:
    """Add ``symbol`` and ``name``, deduplicating ``assets`` since a legacy warehouse may contain duplicates."""
    asset_names = first_per_group(
        assets.select("id", "symbol", "name"), ["id"], "symbol", "name"
    )
    return join_aggregate(df, asset_names, ["id"], "left")


def insert_missing_assets(warehouse: Warehouse, quotes: DataFrame) -> int:
    """Insert the assets in ``quotes`` that are not yet in the dimension."""
    dimension = warehouse.dim_asset
    return dimension.append(
        anti_join(get_first_seen_assets(quotes), dimension.read(), ["id"])
    )


def insert_missing_currencies(warehouse: Warehouse, currencies: DataFrame) -> int:
    """Insert one (``currency_id``, ``currency_name``) row per code not yet in the dimension."""
    deduplicated = currencies.groupBy("currency_id").agg(
        F.min("currency_name").alias("currency_name")
    )
    new_currencies = deduplicated.join(
        warehouse.dim_currency.read(), "currency_id", "left_anti"
    )
    return warehouse.dim_currency.append(
        with_load_timestamp(new_currencies, "created_date")
    )


def get_requested_currencies(poll_runs: DataFrame) -> DataFrame:
    """Return the distinct source and target currency codes, without normalization, and their names."""
    codes = stack_columns(
        poll_runs, ["source_currency", "target_currency"], into="currency_id"
    )
    distinct_codes = codes.select("currency_id").dropna().distinct()
    return distinct_codes.withColumn("currency_name", currency_name("currency_id"))


def insert_new_currencies(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Register every currency code requested by a run, with its full name.

    Seeds the warehouse at ``location`` with the stored currencies. Returns the full currency dimension,
    with ``is_new`` marking the codes inserted by this call.
    """
    warehouse = Warehouse(spark, location).take_over(data_dir, "dim_currency")
    before = warehouse.dim_currency.read().select(
        "currency_id", lit(False).alias("is_new")
    )
    insert_missing_currencies(
        warehouse, get_requested_currencies(read_input(spark, data_dir, "poll_runs"))
    )
    after = warehouse.dim_currency.read().select("currency_id", "currency_name")
    return after.join(before, "currency_id", "left").fillna({"is_new": True})
