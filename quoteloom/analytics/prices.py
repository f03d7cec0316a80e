"""Price resampling and aggregation: OHLC candles, a ten-minute grid and time-weighted averages."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    greatest,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    to_date,
    trunc,
    when,
    zeroifnull,
)

from quoteloom.analytics.ticks import (
    TICK_SERIES,
    get_latest_tick_per_period,
    read_ticks,
    filter_priced_quotes,
)
from quoteloom.functions.times import DAY, HOUR, POLL_INTERVAL, from_micros, to_micros
from quoteloom.sources.inputs import read_input


def ohlc_aggregates() -> list[Column]:
    """Return the OHLC and tick count aggregate expressions for a group of ticks."""
    return [
        min_by("price", "last_updated").alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        max_by("price", "last_updated").alias("close_price"),
        count("*").alias("ticks"),
    ]


def candles(ticks: DataFrame) -> DataFrame:
    """Build daily OHLC candles and their weekly (Monday to Sunday) rollups."""
    daily_candles = ticks.groupBy("id", to_date("last_updated").alias("day")).agg(
        *ohlc_aggregates()
    )
    periods = create_map(lit("day"), "day", lit("week"), trunc("day", "week"))
    return (
        daily_candles.select("*", explode(periods).alias("period", "period_start"))
        .groupBy("id", "period", "period_start")
        .agg(
            min_by("open_price", "day").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", "day").alias("close_price"),
            F.sum("ticks").alias("ticks"),
        )
    )


def resample_prices(
    raw_quotes: DataFrame, interval: int = POLL_INTERVAL, max_age: int = HOUR
) -> DataFrame:
    """Resample each asset to multiples of ``interval``, forward-filling prices less than ``max_age`` old."""
    quote_micros = to_micros("last_updated")
    quotes = filter_priced_quotes(raw_quotes).withColumn(
        "first_mark", quote_micros + pmod(-quote_micros, lit(interval))
    )
    # Deduplicating to one row per asset and grid point bounds each window partition by the time range.
    next_grid_point = lead("first_mark").over(
        Window.partitionBy("id").orderBy("first_mark")
    )
    fill_ranges = get_latest_tick_per_period(quotes, "first_mark").withColumn(
        "end", least(next_grid_point, quote_micros + max_age)
    )
    grid_points = sequence("first_mark", col("end") - 1, lit(interval))
    return (
        fill_ranges.filter(col("first_mark") < col("end"))
        .select(
            "id",
            explode(grid_points).alias("mark"),
            col("last_updated").alias("quoted_at"),
            "price",
        )
        .withColumn("mark", from_micros("mark"))
    )


def compute_daily_twap(ticks: DataFrame) -> DataFrame:
    """Compute the daily time-weighted average price (TWAP), carrying prices forward across midnight."""
    tick_micros = to_micros("last_updated")
    day_start = to_micros("day")
    duration = when(
        col("previous").isNotNull(),
        tick_micros - greatest(to_micros("previous.last_updated"), day_start),
    )
    daily_stats = (
        TICK_SERIES.with_previous(ticks)
        .withColumn("day", to_date("last_updated"))
        .groupBy("id", "day")
        .agg(
            zeroifnull(F.sum(duration / DAY * col("previous.price"))).alias(
                "price_days"
            ),
            zeroifnull(F.sum(duration)).alias("until_close"),
            max_by("price", "last_updated").alias("close"),
            F.min(day_start + DAY - tick_micros).alias("after_close"),
        )
    )
    covered_micros = col("until_close") + col("after_close")
    weighted_sum = col("price_days") + col("after_close") / DAY * col("close")
    return daily_stats.select(
        "id",
        "day",
        (weighted_sum / (covered_micros / DAY)).alias("average_price"),
        covered_micros.alias("covered_micros"),
    )


def price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily and weekly open, high, low and close prices per asset."""
    return candles(read_ticks(spark, data_dir))


def ten_minute_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample prices to ten-minute intervals, forward-filling each for less than an hour."""
    return resample_prices(read_input(spark, data_dir, "market_quotes"))


def time_weighted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily average prices, time-weighted to avoid bias from polling bursts."""
    return compute_daily_twap(read_ticks(spark, data_dir))
