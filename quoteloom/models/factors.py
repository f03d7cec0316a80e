"""Market factor estimation using the first principal component of daily returns."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    inline,
    lit,
    stddev_pop,
    struct,
    transform,
    unix_date,
    when,
)

from quoteloom.analytics.ticks import read_returns
from quoteloom.operators.correlation import to_dense_matrix
from quoteloom.session import truncate_lineage

# Lanczos block size for each pass over the assets. Restarts retain a few blocks' worth of the top Ritz vectors.
_DIRECTIONS_PER_PASS = 32
_MAX_BASIS_SIZE = 128
_TOLERANCE = 1e-12
_ASSET_BATCH_SIZE = 512


def compute_first_factor_loadings(
    returns: DataFrame, min_returns: int = 10
) -> DataFrame:
    """Compute each asset's loading on the first principal component of standardized returns.

    Assets far outnumber days, so the eigenvector is computed over days and projected back onto the
    assets. No process holds more than a fixed number of vectors, each with one entry per day.
    """
    assets = truncate_lineage(_standardize_returns(returns, min_returns))
    daily_totals = (
        assets.select(inline("points")).groupBy("day").agg(F.sum(col("value") ** 2))
    )
    days, sum_squares = (
        column.to_numpy() for column in daily_totals.toArrow().sort_by("day").columns
    )
    if not len(days):
        return assets.select(
            "id", lit(0.0).alias("loading"), lit(0.0).alias("explained_share")
        )
    eigval, eigvec = _compute_leading_eigenpair(
        partial(_multiply_gram_matrix, assets, days), len(days)
    )
    weights = assets.sparkSession.createDataFrame(
        pa.table({"day": days, "weight": eigvec / np.sqrt(eigval)})
    )
    loadings = (
        assets.select("id", inline("points"))
        .join(broadcast(weights), "day")
        .groupBy("id")
        .agg(F.sum(col("value") * col("weight")).alias("loading"))
    )
    sign = loadings.agg(when(F.sum("loading") < 0, -1).otherwise(1)).scalar()
    variance_ratio = lit(float(eigval / sum_squares.sum()))
    return loadings.select(
        "id",
        (sign * col("loading")).alias("loading"),
        variance_ratio.alias("explained_share"),
    )


def _standardize_returns(returns: DataFrame, min_returns: int) -> DataFrame:
    """Return one row per asset with its z-scores in ``points``, at most one per calendar day."""
    day_return = col("day_return")
    assets = returns.groupBy("id").agg(
        collect_list(struct(unix_date("day").alias("day"), day_return)).alias("points"),
        avg(day_return).alias("mean"),
        stddev_pop(day_return).alias("spread"),
        (F.min(day_return) < F.max(day_return)).alias("varies"),
    )
    z_scores = transform(
        "points",
        lambda point: struct(
            point.day.alias("day"),
            ((point.day_return - col("mean")) / col("spread")).alias("value"),
        ),
    )
    eligible_assets = assets.filter(col("varies") & (F.size("points") >= min_returns))
    return eligible_assets.select("id", z_scores.alias("points"))


def _compute_leading_eigenpair(
    multiply: Callable[[np.ndarray], np.ndarray], size: int
) -> tuple[float, np.ndarray]:
    """Return a symmetric matrix's largest eigenvalue and its eigenvector, using restarted block Lanczos."""
    basis = products = np.empty((size, 0))
    directions = np.random.default_rng(0).normal(size=(size, _DIRECTIONS_PER_PASS))
    while True:
        new_block = np.linalg.qr(np.hstack([basis, directions])).Q[:, basis.shape[1] :]
        basis, products = np.hstack([basis, new_block]), np.hstack(
            [products, multiply(new_block)]
        )
        eigvals, eigvecs = (
            part[..., -_MAX_BASIS_SIZE:] for part in np.linalg.eigh(basis.T @ products)
        )
        is_full_basis = basis.shape[1] == size
        basis, products = basis @ eigvecs, products @ eigvecs
        directions = (products - basis * eigvals)[:, -_DIRECTIONS_PER_PASS:]
        if (
            is_full_basis
            or not np.linalg.norm(directions[:, -1]) > _TOLERANCE * eigvals[-1]
        ):
            return eigvals[-1], basis[:, -1]


def _multiply_gram_matrix(
    assets: DataFrame, days: np.ndarray, directions: np.ndarray
) -> np.ndarray:
    """Multiply the days-by-days Gram matrix of z-scores by ``directions`` without materializing the matrix."""

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(directions.shape)
        for batch in batches:
            for offset in range(0, len(batch), _ASSET_BATCH_SIZE):
                batch_days, z_scores = to_dense_matrix(
                    batch["points"].slice(offset, _ASSET_BATCH_SIZE), missing=0.0
                )
                day_indices = np.searchsorted(days, batch_days)
                partial_sum[day_indices] += z_scores.T @ (
                    z_scores @ directions[day_indices]
                )
        yield pa.record_batch(
            {"cell": np.arange(partial_sum.size), "product": partial_sum.ravel()}
        )

    partial_sums = assets.select("points").mapInArrow(
        multiply_partition, "cell long, product double"
    )
    cells = (
        partial_sums.groupBy("cell")
        .agg(F.sum("product").alias("product"))
        .toArrow()
        .sort_by("cell")
    )
    return cells["product"].to_numpy().reshape(directions.shape)


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's loading on the first principal component, and the explained variance ratio."""
    return compute_first_factor_loadings(read_returns(spark, data_dir))
