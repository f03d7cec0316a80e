"""Per-asset signals: all-time highs and lows, swings, crossovers, top movers and volume surges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    avg,
    col,
    collect_list,
    count_if,
    get,
    greatest,
    lag,
    least,
    row_number,
    shiftright,
    signum,
    size,
    when,
)

from quoteloom.analytics.ticks import (
    TICK_SERIES,
    daily_asset_window,
    value_at_day_offset,
    read_closes,
    read_returns,
    read_ticks,
    with_returns,
)
from quoteloom.functions.labels import direction_label
from quoteloom.functions.numbers import is_positive, positive_or_null
from quoteloom.operators.ranking import exact_median, top_n_per_group
from quoteloom.operators.series import running_max, running_min
from quoteloom.operators.swings import detect_price_swings

LARGE_RETURN = 0.05


def detect_record_prices(ticks: DataFrame) -> DataFrame:
    """Return ticks that set a new high or low against the asset's prior prices, ``ath`` and ``atl``."""
    with_extremes = TICK_SERIES.with_earlier(
        ticks,
        high=running_max(greatest("price", positive_or_null("ath"))),
        low=running_min(least("price", positive_or_null("atl"))),
    )
    is_high = col("price") > col("high")
    is_low = col("price") < col("low")
    return with_extremes.filter(is_high | is_low).select(
        "id",
        "last_updated",
        when(is_high, "high").otherwise("low").alias("kind"),
        "price",
        when(is_high, col("high")).otherwise(col("low")).alias("previous_record"),
    )


def detect_crossovers(
    closes: DataFrame,
    short_period: int = 3,
    long_period: int = 7,
    tolerance: float = 0.001,
) -> DataFrame:
    """Return the closes where the short moving average crosses the long moving average.

    Periods are measured in closes. A close is ignored if its short average is within a relative
    ``tolerance`` of the long average.
    """
    moving_averages = closes.select(
        "id",
        "day",
        col("price").alias("close_price"),
        avg("price")
        .over(daily_asset_window().rowsBetween(1 - short_period, 0))
        .alias("short_mean"),
        avg("price")
        .over(daily_asset_window().rowsBetween(1 - long_period, 0))
        .alias("long_mean"),
        row_number().over(daily_asset_window()).alias("closes"),
    )
    is_above = col("short_mean") > (1 + tolerance) * col("long_mean")
    is_below = col("short_mean") < (1 - tolerance) * col("long_mean")
    return (
        moving_averages.filter((col("closes") >= long_period) & (is_above | is_below))
        .withColumn("side", when(is_above, "above").otherwise("below"))
        .withColumn("previous_side", lag("side").over(daily_asset_window()))
        .filter(col("side") != col("previous_side"))
        .select("id", "day", "side", "close_price", "short_mean", "long_mean")
    )


def select_top_movers(returns: DataFrame, top_n: int = 10) -> DataFrame:
    """Select each day's ``top_n`` gainers and ``top_n`` losers."""
    movers = returns.filter(col("day_return") != 0).withColumn(
        "side", when(col("day_return") > 0, "gainer").otherwise("loser")
    )
    top_movers = top_n_per_group(
        movers, ["day", "side"], top_n, F.abs("day_return").desc(), "id"
    )
    return top_movers.select(
        "day", "side", "place", "id", col("price").alias("close_price"), "day_return"
    )


def summarize_forward_returns(
    closes: DataFrame,
    threshold: float = LARGE_RETURN,
    horizons: Sequence[int] = (1, 3, 7),
) -> DataFrame:
    """Summarize forward returns after daily moves of at least ``threshold``, by direction and horizon."""
    forward_return_cols = {
        str(days): value_at_day_offset("price", days) / col("price") - 1
        for days in horizons
    }
    forward_returns = (
        with_returns(closes)
        .withColumns(forward_return_cols)
        .filter(F.abs("day_return") >= threshold)
        .unpivot("day_return", list(forward_return_cols), "horizon", "later_return")
        .filter(col("later_return").isNotNull())
        .withColumns(
            {
                "direction": direction_label(col("day_return")),
                "horizon_days": col("horizon").cast("int"),
            }
        )
    )
    summary = exact_median(
        forward_returns,
        ["direction", "horizon_days"],
        "later_return",
        count_if(signum("later_return") == signum("day_return")).alias("continued"),
        avg("later_return").alias("mean_return"),
    )
    return summary.withColumnsRenamed({"size": "moves", "median": "median_return"})


def detect_volume_surges(
    closes: DataFrame, min_ratio: float = 2.0, lookback_days: int = 7, min_days: int = 3
) -> DataFrame:
    """Return days with closing volume at least ``min_ratio`` times the median of the prior ``lookback_days``."""
    volume = col("total_volume")
    prior_volumes = array_sort(
        collect_list(volume).over(daily_asset_window().rangeBetween(-lookback_days, -1))
    )
    count = size("earlier")
    median_low, median_high = (
        get("earlier", shiftright(index, 1)) for index in (count - 1, count)
    )
    return (
        closes.filter(is_positive(volume))
        .withColumn("earlier", prior_volumes)
        .filter(count >= min_days)
        .select(
            "id",
            "day",
            volume.alias("volume"),
            ((median_low + median_high) / 2).alias("usual_volume"),
        )
        .filter(col("volume") >= min_ratio * col("usual_volume"))
        .withColumn("ratio", col("volume") / col("usual_volume"))
    )


def record_price_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the quotes at which an asset sets a new all-time high or low."""
    return detect_record_prices(read_ticks(spark, data_dir, "ath", "atl"))


def anchored_price_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cumulative price moves of 5% over any number of ticks."""
    return detect_price_swings(read_ticks(spark, data_dir))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report crossovers between each asset's 3-period and 7-period moving averages of daily closes."""
    return detect_crossovers(read_closes(spark, data_dir))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's ten biggest gainers and ten biggest losers."""
    return select_top_movers(read_returns(spark, data_dir))


def returns_after_large_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether large daily moves continue or reverse over one, three and seven days."""
    return summarize_forward_returns(read_closes(spark, data_dir))


def volume_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days on which an asset's volume was at least twice its median over the prior seven days."""
    return detect_volume_surges(read_closes(spark, data_dir, "total_volume"))
