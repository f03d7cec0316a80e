"""Validate raw exchange rates, load the rate facts and build the timeline used to price quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    every,
    inline,
    lit,
    struct,
    when,
)

from quoteloom.functions.labels import currency_name
from quoteloom.functions.times import parse_instant
from quoteloom.operators.ranking import first_per_group
from quoteloom.plans.dimensions import insert_missing_currencies
from quoteloom.plans.landing import LandingArea
from quoteloom.plans.warehouse import Warehouse, with_load_timestamp
from quoteloom.schemas import RATE, SOURCE_CURRENCY, TARGET_CURRENCY
from quoteloom.session import run_concurrently
from quoteloom.sources.inputs import read_input

VALID = "ok"

_NAMED_RATE_COLUMNS = (
    "source_currency_id",
    "source_currency_name",
    "target_currency_id",
    "target_currency_name",
    "exchange_rate",
    "exchange_rate_date",
)


def validate_rates(raw_rates: DataFrame) -> DataFrame:
    """Return one row per run with its ``outcome`` and, if that is ``ok``, its cleaned selling rate.

    A run is valid if it landed exactly one row and that row is for the source currency.
    """
    runs = raw_rates.groupBy("run_id").agg(
        count("*").alias("row_count"),
        F.min("run_ts").alias("run_ts"),
        every(col("moneda").eqNullSafe(SOURCE_CURRENCY)).alias("right_currency"),
        F.min("venta").alias("venta"),
        F.min(parse_instant("fecha_actualizacion")).alias("set_at"),
    )
    has_one_row = col("row_count") == 1
    is_valid = has_one_row & col("right_currency")
    source = lit(SOURCE_CURRENCY)
    target = lit(TARGET_CURRENCY)
    cleaned_columns = (
        source,
        currency_name(source),
        target,
        currency_name(target),
        col("venta").try_cast(RATE),
        col("set_at"),
    )
    return runs.select(
        "run_id",
        "run_ts",
        when(is_valid, VALID)
        .when(has_one_row, "wrong_currency")
        .otherwise("row_count")
        .alias("outcome"),
        *(
            when(is_valid, value).alias(name)
            for name, value in zip(_NAMED_RATE_COLUMNS, cleaned_columns)
        ),
    )


def get_valid_rates(raw_rates: DataFrame) -> DataFrame:
    """Return the cleaned rate of each valid run. Quotes are loaded only for these runs."""
    return validate_rates(raw_rates).filter(col("outcome") == VALID).drop("outcome")


def build_rate_timeline(
    rates: DataFrame, source: str = SOURCE_CURRENCY, target: str = TARGET_CURRENCY
) -> DataFrame:
    """Deduplicate a currency pair's rates by timestamp, keeping the rate from the earliest run.

    ``rates`` may be cleaned rates or rate facts. Facts without a run sort first, in load order.
    """
    matches_pair = (col("source_currency_id") == source) & (
        col("target_currency_id") == target
    )
    pair_rates = rates.filter(matches_pair & col("exchange_rate_date").isNotNull())
    arrival_order = [name for name in ("run_id", "load_date") if name in rates.columns]
    timeline = first_per_group(
        pair_rates,
        ["exchange_rate_date"],
        *arrival_order,
        asc_nulls_last("exchange_rate"),
    )
    return timeline.select("run_id", "exchange_rate_date", "exchange_rate")


def clean_rates(landing: LandingArea, raw_rates: DataFrame) -> int:
    """Write valid runs to the cleaned table and invalid runs, with a reason, to the rejected table."""
    validated = validate_rates(raw_rates)
    is_valid = col("outcome") == VALID
    cleaned_count, _ = run_concurrently(
        raw_rates.sparkSession,
        lambda: landing.cleaned_rates.replace_runs(
            validated.filter(is_valid), runs=raw_rates
        ),
        lambda: landing.rejected_rates.replace_runs(
            validated.filter(~is_valid), runs=raw_rates
        ),
    )
    return cleaned_count


def store_rates(warehouse: Warehouse, cleaned_rates: DataFrame) -> int:
    """Store one rate fact per run, even if the rate is unchanged, and insert any missing currencies."""
    currency_structs = [
        struct(
            col(f"{side}_currency_id").alias("currency_id"),
            col(f"{side}_currency_name").alias("currency_name"),
        )
        for side in ("source", "target")
    ]
    insert_missing_currencies(
        warehouse, cleaned_rates.select(inline(array(*currency_structs)))
    )
    return warehouse.fact_fx.replace_runs(
        warehouse.fact_fx.clustered(with_load_timestamp(cleaned_rates))
    )


def read_rates_with_currency_names(warehouse: Warehouse) -> DataFrame:
    """Read the rate facts and join the source and target currency names from the dimension."""
    rates = warehouse.fact_fx.read()
    for side in ("source", "target"):
        currency_names = warehouse.dim_currency.read().select(
            col("currency_id").alias(f"{side}_currency_id"),
            col("currency_name").alias(f"{side}_currency_name"),
        )
        rates = rates.join(currency_names, f"{side}_currency_id", "left")
    return rates.select("run_id", *_NAMED_RATE_COLUMNS)


def transform_exchange_rates(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Validate each run's rate, then round the valid rates and add their currency names.

    Writes the cleaned and rejected runs to ``location`` and returns both, one row per run.
    """
    landing = LandingArea(spark, location)
    clean_rates(landing, read_input(spark, data_dir, "fx_quotes"))
    valid_rates = landing.cleaned_rates.read().withColumn("outcome", lit(VALID))
    outcomes = valid_rates.unionByName(
        landing.rejected_rates.read(), allowMissingColumns=True
    )
    return outcomes.select("run_id", "outcome", *_NAMED_RATE_COLUMNS)


def load_exchange_rates(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load each valid run's rate into the fact table and its currencies into the dimension.

    The warehouse at ``location`` is seeded with the stored rates and currencies. Returns all its
    rate facts.
    """
    warehouse = Warehouse(spark, location).take_over(
        data_dir, "fact_fx", "dim_currency"
    )
    store_rates(warehouse, get_valid_rates(read_input(spark, data_dir, "fx_quotes")))
    return read_rates_with_currency_names(warehouse)
