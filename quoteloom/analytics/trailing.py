"""High, low and mean price over a trailing window, for every tick.

A sliding frame would re-aggregate the whole window for every tick. Instead, each window
combines three segments, each computed as a running aggregate:

- ``newest``: the tick's own hour, up to the tick;
- ``middle``: the preceding full hours, pre-aggregated to one row per hour;
- ``oldest``: the rest of the hour in which the window starts. A copy of every tick is shifted forward
  by the window length, which puts that hour in the same partition as the ticks that need it.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from quoteloom.analytics.ticks import read_ticks
from quoteloom.functions.times import HOUR, interval_index, to_micros


def compute_rolling_price_stats(ticks: DataFrame, window_hours: int = 24) -> DataFrame:
    """Compute, for every tick, the high, low and mean of its asset's ticks less than ``window_hours`` old."""
    if window_hours < 2:
        raise ValueError("the window must be at least two hours long")
    bucketed = ticks.withColumns(
        {"at": to_micros("last_updated"), "hour": interval_index("last_updated", HOUR)}
    )
    full_hours_window = (
        Window.partitionBy("id").orderBy("hour").rangeBetween(1 - window_hours, -1)
    )
    middle_stats = _window_stats(
        F.max("price"), F.min("price"), F.sum("price"), F.count("*"), full_hours_window
    )
    full_hour_stats = bucketed.groupBy("id", "hour").agg(middle_stats.alias("middle"))

    def get_segment_columns(metric: str) -> list[Column]:
        return [
            col(f"{segment}.{metric}") for segment in ("oldest", "middle", "newest")
        ]

    total, count = (
        sum(map(zeroifnull, get_segment_columns(metric)))
        for metric in ("total", "count")
    )
    return (
        _with_partial_hours(bucketed, window_hours)
        .join(full_hour_stats, ["id", "hour"], "left")
        .select(
            "id",
            "last_updated",
            "price",
            greatest(*get_segment_columns("high")).alias("high_price"),
            least(*get_segment_columns("low")).alias("low_price"),
            (total / count).alias("mean_price"),
            count.alias("ticks"),
        )
    )


def _with_partial_hours(ticks: DataFrame, window_hours: int) -> DataFrame:
    is_copy, price = col("is_copy"), col("price")
    offset_hours = is_copy.cast("long") * window_hours
    with_copies = ticks.withColumn(
        "is_copy", explode(array(lit(False), lit(True)))
    ).withColumns(
        {"at": col("at") + offset_hours * HOUR, "hour": col("hour") + offset_hours}
    )

    def compute_running_stats(value: Column, *order_by: Column) -> Column:
        window = (
            Window.partitionBy("id", "hour")
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return _window_stats(
            value, value, value, value.isNotNull().cast("long"), window
        )

    # A copy with the tick's timestamp is exactly one window old, so sort it after the tick to exclude it.
    oldest_stats = compute_running_stats(
        when(is_copy, price), desc("at"), is_copy.asc()
    )
    newest_stats = compute_running_stats(when(~is_copy, price), asc("at"))
    return with_copies.withColumns(
        {"newest": newest_stats, "oldest": oldest_stats}
    ).filter(~is_copy)


def _window_stats(
    high: Column, low: Column, total: Column, count: Column, window: WindowSpec
) -> Column:
    return struct(
        F.max(high).over(window).alias("high"),
        F.min(low).over(window).alias("low"),
        F.sum(total).over(window).alias("total"),
        F.sum(count).over(window).alias("count"),
    )


def trailing_day_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the asset's trailing 24-hour high, low and mean price for every tick."""
    return compute_rolling_price_stats(read_ticks(spark, data_dir))
