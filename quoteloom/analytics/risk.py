"""Per-asset risk metrics: intraday realized volatility and maximum drawdown."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    log,
    min_by,
    sqrt,
    struct,
    to_date,
    when,
)

from quoteloom.analytics.ticks import TICK_SERIES, read_ticks
from quoteloom.functions.times import to_micros
from quoteloom.operators.series import running_max


def compute_realized_volatility(ticks: DataFrame) -> DataFrame:
    """Compute the square root of the sum of squared tick-to-tick log returns, per asset and day."""
    log_return = log(col("price") / col("previous.price"))
    day = to_date("last_updated")
    return (
        TICK_SERIES.with_previous(ticks)
        .filter(to_date("previous.last_updated") == day)
        .groupBy("id", day.alias("day"))
        .agg(
            count("*").alias("step_count"),
            sqrt(F.sum(log_return * log_return)).alias("volatility"),
            F.max(F.abs(log_return)).alias("largest_step"),
        )
    )


def compute_max_drawdowns(ticks: DataFrame) -> DataFrame:
    """Compute each asset's maximum drawdown and the time it recovered to the prior peak.

    An episode starts after each tick at the running peak and ends with the recovery tick.
    Grouping by episode finds the trough and the recovery in a single pass.
    """
    peak_sort_key = struct(
        "price", (-to_micros("last_updated")).alias("earliness"), "last_updated"
    )
    with_peaks = TICK_SERIES.with_earlier(
        ticks,
        peak=running_max(peak_sort_key),
        episode=running_max(struct("price", "last_updated")),
    )
    is_below_peak = col("price") < col("peak.price")
    trough_sort_key = struct(
        (col("price") / col("peak.price")).alias("ratio"), "last_updated", "price"
    )
    return (
        with_peaks.groupBy("id", "episode", "peak")
        .agg(
            F.min(when(is_below_peak, trough_sort_key)).alias("trough"),
            F.min(when(~is_below_peak, col("last_updated"))).alias("recovered_at"),
        )
        .groupBy("id")
        .agg(min_by(struct("peak", "trough", "recovered_at"), "trough").alias("worst"))
        .select(
            "id",
            coalesce(1 - col("worst.trough.ratio"), lit(0.0)).alias("drawdown"),
            col("worst.peak.last_updated").alias("peak_at"),
            col("worst.peak.price").alias("peak_price"),
            col("worst.trough.last_updated").alias("trough_at"),
            col("worst.trough.price").alias("trough_price"),
            "worst.recovered_at",
        )
    )


def daily_realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report realized volatility per asset and day."""
    return compute_realized_volatility(read_ticks(spark, data_dir))


def max_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each asset's maximum drawdown and when it recovered."""
    return compute_max_drawdowns(read_ticks(spark, data_dir))
