"""Multivariate anomaly detection on quote price, volume, market cap and supply.

Each quote is represented by its deviations from the asset's weekly medians. The baseline is fitted
on all quotes and has two parts: the scale of each deviation and the correlations between them.
Both use robust estimates, so outliers cannot skew the baseline and mask anomalies.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
    trunc,
    when,
    zeroifnull,
)

from quoteloom.functions.numbers import clamp, positive_or_null
from quoteloom.operators.joins import join_aggregate
from quoteloom.session import truncate_lineage
from quoteloom.sources.inputs import read_input

SIGNALS = ("price", "volume", "supply", "cap")

# The 0.9 quantile of the absolute value of a standard normal variable.
_NORMAL_QUANTILE_95 = 1.645
# Deviations below one percent are routine even for nearly constant signals.
_MIN_SCALE = 0.01
# Z-scores are clipped to this magnitude when estimating correlations.
_CLIP = 3.0
# Keeps the correlation matrix invertible when a signal is constant.
_RIDGE = 0.05


def compute_quote_deviations(raw_quotes: DataFrame) -> DataFrame:
    """Return each quote's signals as log ratios, or null where an input is missing or not positive.

    Price, volume and supply are compared with the asset's weekly median. Market cap is compared with
    the quote's own price times supply.
    """
    source_columns = {
        "price": "current_price",
        "volume": "total_volume",
        "supply": "circulating_supply",
    }
    log_quotes = raw_quotes.select(
        "quote_id",
        "run_id",
        "id",
        trunc("run_ts", "week").alias("week"),
        *(
            log(positive_or_null(column)).alias(name)
            for name, column in source_columns.items()
        ),
        log(positive_or_null("market_cap")).alias("cap"),
    )
    medians = log_quotes.groupBy("id", "week").agg(
        *(
            percentile_approx(name, 0.5, 100).alias(f"usual_{name}")
            for name in source_columns
        )
    )
    return join_aggregate(log_quotes, medians, ["id", "week"], "left").select(
        "quote_id",
        "run_id",
        "id",
        *((col(name) - col(f"usual_{name}")).alias(name) for name in source_columns),
        (col("cap") - col("price") - col("supply")).alias("cap"),
    )


@dataclass(frozen=True)
class AnomalyBaseline:
    """Robust scale estimates for the signals, and the inverse of their correlation matrix."""

    scales: list[float]
    precision: list[list[float]]

    @classmethod
    def fit(cls, deviations: DataFrame) -> AnomalyBaseline:
        quantiles = deviations.agg(
            *(percentile_approx(F.abs(name), 0.9, 1000) for name in SIGNALS)
        ).first()
        scales = [
            max((quantile or 0) / _NORMAL_QUANTILE_95, _MIN_SCALE)
            for quantile in quantiles
        ]
        clipped = [
            clamp(z_score, -_CLIP, _CLIP) for z_score in _standardize_signals(scales)
        ]
        moments_df = deviations.agg(
            *(zeroifnull(avg(z_i * z_j)) for z_i in clipped for z_j in clipped)
        )
        moments = np.reshape(moments_df.first(), (len(SIGNALS), -1)) + _RIDGE * np.eye(
            len(SIGNALS)
        )
        stddevs = np.sqrt(np.diag(moments))
        return cls(scales, np.linalg.inv(moments / np.outer(stddevs, stddevs)).tolist())

    def score(self, deviations: DataFrame, threshold: float = 8.0) -> DataFrame:
        """Return each quote's Mahalanobis distance and the signal with the largest absolute z-score."""
        z_scores = _standardize_signals(self.scales)
        squared_distance = sum(
            weight * z_i * z_j
            for z_i, weights in zip(z_scores, self.precision)
            for z_j, weight in zip(z_scores, weights)
        )
        magnitudes = [
            struct(F.abs(z_score).alias("size"), lit(name).alias("name"))
            for z_score, name in zip(z_scores, SIGNALS)
        ]
        non_null_count = sum(col(name).isNotNull().cast("int") for name in SIGNALS)
        scored_df = deviations.select(
            "quote_id",
            "run_id",
            "id",
            sqrt(squared_distance).alias("anomaly_score"),
            when(non_null_count > 0, greatest(*magnitudes)["name"]).alias(
                "main_signal"
            ),
            non_null_count.alias("signals"),
        )
        return scored_df.withColumn("is_anomaly", col("anomaly_score") >= threshold)


def _standardize_signals(scales: list[float]) -> list[Column]:
    """Divide each signal by its scale, treating null as zero deviation."""
    return [zeroifnull(name) / scale for name, scale in zip(SIGNALS, scales)]


def quote_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a joint anomaly score from each quote's price, volume, market cap and supply.

    The baseline is fitted on all landed quotes. Returns one row per quote with its score, the
    signal with the largest absolute z-score, and the number of non-null signals.
    """
    deviations = truncate_lineage(
        compute_quote_deviations(read_input(spark, data_dir, "market_quotes"))
    )
    return AnomalyBaseline.fit(deviations).score(deviations)
