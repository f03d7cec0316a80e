"""Asset segmentation by market cap, trading activity and price movement."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, log, log1p

from quoteloom.analytics.ticks import read_ticks
from quoteloom.functions.numbers import is_finite, is_positive
from quoteloom.session import truncate_lineage, new_scratch_path

FEATURES = ["log_cap", "log_turnover", "log_move"]


def asset_profiles(ticks: DataFrame) -> DataFrame:
    """Return each asset's mean market cap, turnover and absolute 24-hour move, on a log scale."""
    cap, volume, move = map(
        col, ("market_cap", "total_volume", "price_change_percentage_24h")
    )
    return (
        ticks.filter(is_positive(cap) & is_positive(volume) & is_finite(move))
        .groupBy("id")
        .agg(
            log(avg(cap)).alias("log_cap"),
            log(avg(volume / cap)).alias("log_turnover"),
            log1p(avg(F.abs(move))).alias("log_move"),
        )
    )


def fit_segments(
    profiles: DataFrame, num_segments: int = 5, seed: int = 1
) -> PipelineModel:
    """Fit a scaling and k-means pipeline that assigns a ``segment`` to any asset profile."""
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="unscaled"),
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        KMeans(
            k=num_segments, predictionCol="segment", maxIter=50, tol=0.01, seed=seed
        ),
    ]
    return Pipeline(stages=stages).fit(profiles)


def asset_behaviour_clusters(
    spark: SparkSession, data_dir: str, model_location: str | None = None
) -> DataFrame:
    """Cluster assets into five segments by market cap, trading activity and price movement.

    Saves the model for scoring new assets and returns each asset's profile and segment. With fewer
    than two distinct profiles, no model is fitted and every asset is assigned segment 0.
    """
    ticks = read_ticks(
        spark, data_dir, "market_cap", "total_volume", "price_change_percentage_24h"
    )
    profiles = truncate_lineage(asset_profiles(ticks))
    if profiles.select(FEATURES).distinct().limit(2).count() < 2:
        return profiles.withColumn("segment", lit(0))
    model = fit_segments(profiles)
    model.save(model_location or new_scratch_path(spark, "segment-model"))
    return model.transform(profiles).select(*profiles.columns, "segment")
