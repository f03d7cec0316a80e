"""Detection of calm and turbulent market regimes from returns and volumes.

Each asset's hourly move and volume are normalized by its own medians, so an hour does not look
turbulent just because volatile assets were quoted in it. Features are then smoothed over neighbouring
hours, since regimes last longer than an hour, and k-means groups the hours into two clusters.
K-means splits even pure noise, so a cluster is only labelled turbulent if its moves are clearly larger.
"""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import ElementwiseProduct, StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    lag,
    lit,
    log,
    percentile_approx,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from quoteloom.analytics.ticks import get_latest_tick_per_period, filter_priced_quotes
from quoteloom.functions.numbers import clamp, positive_or_null
from quoteloom.functions.times import (
    HOUR,
    POLL_INTERVAL,
    floor_to_interval,
    micros_between,
    add_micros,
)
from quoteloom.session import truncate_lineage
from quoteloom.sources.inputs import read_input

# Feature weights: price moves are the primary regime signal and volume is secondary.
FEATURES = {"move_level": 1.0, "volume_level": 0.5}
CALM, TURBULENT = "calm", "turbulent"

# Each asset's ratio to its median is clamped between this value and its reciprocal.
_MAX_RATIO = 8.0
# Pseudo-count that shrinks each smoothed mean toward zero, so a few quotes cannot trigger a regime change.
_PRIOR_OBSERVATIONS = 20


def compute_hourly_activity(
    raw_quotes: DataFrame, smoothing_hours: int = 3
) -> DataFrame:
    """For each hour with ticks, compute the mean log ratio of moves and volumes to each asset's medians.

    The mean spans ``smoothing_hours`` on either side, so it looks ahead and is not suitable for forecasting.
    """
    hourly_totals = (
        _compute_asset_features(raw_quotes)
        .groupBy("hour_start")
        .agg(
            count("*").alias("assets"),
            *(F.sum(name).alias(f"{name}_sum") for name in FEATURES),
            *(count(name).alias(f"{name}_count") for name in FEATURES),
        )
    )

    def smoothed_mean(name: str) -> Column:
        return zeroifnull(F.sum(f"{name}_sum")) / (
            F.sum(f"{name}_count") + _PRIOR_OBSERVATIONS
        )

    return (
        hourly_totals.withColumn(
            "apart", explode(sequence(lit(-smoothing_hours), lit(smoothing_hours)))
        )
        .groupBy(add_micros("hour_start", col("apart") * HOUR).alias("hour_start"))
        .agg(
            F.max(when(col("apart") == 0, col("assets"))).alias("assets"),
            *(smoothed_mean(name).alias(name) for name in FEATURES),
        )
        .filter(col("assets").isNotNull())
    )


def _compute_asset_features(raw_quotes: DataFrame) -> DataFrame:
    """Compute features per asset and hour. Window partitions are bounded at one row per hour."""
    quotes = filter_priced_quotes(raw_quotes).withColumn(
        "hour_start", floor_to_interval("last_updated", HOUR)
    )
    asset_window = Window.partitionBy("id")
    prev_tick = lag(struct("last_updated", "price")).over(
        asset_window.orderBy("hour_start")
    )
    elapsed_micros = greatest(
        micros_between("before.last_updated", "last_updated"), lit(POLL_INTERVAL)
    )
    move = F.abs(log(col("price") / col("before.price"))) / sqrt(elapsed_micros / HOUR)

    def log_ratio_to_median(name: str) -> Column:
        ratio = try_divide(name, percentile_approx(name, 0.5, 100).over(asset_window))
        return log(clamp(ratio, 1 / _MAX_RATIO, _MAX_RATIO))

    return (
        get_latest_tick_per_period(quotes, "hour_start", "total_volume")
        .withColumn("before", prev_tick)
        .withColumns(
            {"move_level": move, "volume_level": positive_or_null("total_volume")}
        )
        .withColumns({name: log_ratio_to_median(name) for name in FEATURES})
    )


def fit_regimes(activity: DataFrame, seed: int = 1) -> PipelineModel:
    """Fit a two-cluster k-means pipeline on standardized, weighted hourly activity."""
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="unscaled"),
        StandardScaler(inputCol="unscaled", outputCol="scaled", withMean=True),
        ElementwiseProduct(
            scalingVec=list(FEATURES.values()), inputCol="scaled", outputCol="features"
        ),
        KMeans(k=2, tol=0.01, seed=seed),
    ]
    return Pipeline(stages=stages).fit(activity)


def with_regime(
    activity: DataFrame, model: PipelineModel, min_move_ratio: float = 1.3
) -> DataFrame:
    """Add ``regime``. A cluster is turbulent if its moves are at least ``min_move_ratio`` times the other's."""
    _, scaler, _, kmeans = model.stages
    move_levels = [
        centre[0] / FEATURES["move_level"] * scaler.std[0]
        for centre in kmeans.clusterCenters()
    ]
    if max(move_levels) - min(move_levels) < math.log(min_move_ratio):
        return activity.withColumn("regime", lit(CALM))
    regime = when(
        col("prediction") == move_levels.index(max(move_levels)), TURBULENT
    ).otherwise(CALM)
    return model.transform(activity).select(*activity.columns, regime.alias("regime"))


def classify_hourly_regimes(raw_quotes: DataFrame) -> DataFrame:
    """Return the activity and ``regime`` of each hour with ticks. Without distinct regimes, all are calm."""
    activity = truncate_lineage(compute_hourly_activity(raw_quotes))
    if activity.select(*FEATURES).distinct().limit(2).count() < 2:
        return activity.withColumn("regime", lit(CALM))
    return with_regime(activity, fit_regimes(activity))


def group_regime_phases(regimes: DataFrame) -> DataFrame:
    """Group consecutive same-regime hours into phases numbered from 1. Hours without ticks do not end a phase."""
    # An unpartitioned window is safe here because the input has only one row per hour.
    hour_window = Window.orderBy("hour_start")
    return (
        regimes.withColumn("changed", col("regime") != lag("regime").over(hour_window))
        .withColumn("phase", count_if("changed").over(hour_window) + 1)
        .groupBy("phase", "regime")
        .agg(
            F.min("hour_start").alias("first_hour"),
            F.max("hour_start").alias("last_hour"),
            count("*").alias("hours"),
            exp(avg("move_level")).alias("move_ratio"),
        )
    )


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each hour's market regime as calm or turbulent.

    Returns one row per hour with ticks, with its regime and activity features.
    """
    return classify_hourly_regimes(read_input(spark, data_dir, "market_quotes"))


def archived_market_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calm and turbulent phases in the archived quotes, with move size relative to asset medians."""
    return group_regime_phases(
        classify_hourly_regimes(read_input(spark, data_dir, "archived_quotes"))
    )
