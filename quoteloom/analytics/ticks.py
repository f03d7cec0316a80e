"""Base price series for reports: ticks, daily closes and daily returns.

A tick is a quote with an id, a valid timestamp and a positive price, deduplicated to the last ingested
quote per asset and timestamp. Ticks per asset are unbounded, so they are processed with ``TICK_SERIES``.
Closes have one row per asset and calendar day, so a window partitioned only by asset is safe for them.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, max_by, struct, to_date, unix_date

from quoteloom.functions.numbers import is_positive
from quoteloom.functions.times import parse_instant
from quoteloom.operators.reshape import with_column_no_pushdown
from quoteloom.operators.series import Series
from quoteloom.sources.inputs import read_input

TICK_SERIES = Series.by_time(["id"], "last_updated")


def with_quote_time(raw_quotes: DataFrame) -> DataFrame:
    """Parse ``last_updated`` as a timestamp; unparseable values become null."""
    return with_column_no_pushdown(
        raw_quotes, "last_updated", parse_instant("last_updated")
    )


def filter_timestamped_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Keep quotes with a non-null id and a valid timestamp."""
    quotes_with_id = raw_quotes.filter(col("id").isNotNull())
    return with_quote_time(quotes_with_id).filter(col("last_updated").isNotNull())


def filter_priced_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Keep timestamped quotes with a positive ``current_price``, renamed to ``price``."""
    priced_quotes = raw_quotes.filter(is_positive("current_price"))
    return filter_timestamped_quotes(priced_quotes).withColumnRenamed(
        "current_price", "price"
    )


def deduplicate_ticks(quotes: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by asset and timestamp, keeping the price and ``columns`` of the last ingested quote."""
    latest_values = (
        max_by(name, "quote_id").alias(name) for name in ("price", *columns)
    )
    return quotes.groupBy("id", "last_updated").agg(*latest_values)


def build_ticks(raw_quotes: DataFrame, *columns: str) -> DataFrame:
    """Return ``id``, ``last_updated``, ``price`` and the requested feed ``columns`` for every tick."""
    return deduplicate_ticks(filter_priced_quotes(raw_quotes), *columns)


def get_latest_tick_per_period(
    quotes: DataFrame, period_col: str, *columns: str
) -> DataFrame:
    """Return the latest tick per asset and ``period_col`` from valid quotes, which may contain duplicates."""
    fields = ("last_updated", "quote_id", "price", *columns)
    latest = quotes.groupBy("id", period_col).agg(F.max(struct(*fields)).alias("tick"))
    return latest.select("id", period_col, "tick.*").drop("quote_id")


def build_daily_closes(raw_quotes: DataFrame, *columns: str) -> DataFrame:
    """Return the latest tick per asset and UTC ``day``."""
    quotes = filter_priced_quotes(raw_quotes).withColumn("day", to_date("last_updated"))
    return get_latest_tick_per_period(quotes, "day", *columns)


def daily_asset_window() -> WindowSpec:
    """Return a window partitioned by asset and ordered by date, with range offsets in days."""
    return Window.partitionBy("id").orderBy(unix_date("day"))


def value_at_day_offset(value: Column | str, days: int) -> Column:
    """Return the asset's value exactly ``days`` calendar days later, or null if that day has no row."""
    return first(value).over(daily_asset_window().rangeBetween(days, days))


def with_returns(closes: DataFrame) -> DataFrame:
    """Add ``day_return``, which is null if the previous calendar day has no close."""
    return closes.withColumn(
        "day_return", col("price") / value_at_day_offset("price", -1) - 1
    )


def read_ticks(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return build_ticks(read_input(spark, data_dir, "market_quotes"), *columns)


def read_closes(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return build_daily_closes(read_input(spark, data_dir, "market_quotes"), *columns)


def read_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily closes that have a non-null ``day_return``."""
    return with_returns(read_closes(spark, data_dir)).filter(
        col("day_return").isNotNull()
    )
