"""Exact search for strongly correlated series, comparing each pair on its overlapping days.

The correlation matrix is split into tiles of bounded size. Each task evaluates a tile with a few matrix
products and emits only results that meet the threshold, so candidate pairs are never shuffled.

Series are range-partitioned into blocks by date coverage and then by shape. A tile is pruned if its two
blocks cannot overlap on enough days, or if all their series cover the same days and are too far apart.
Both checks are conservative, so no pair is missed. Overlapping blocks with mixed date coverage must
all be compared.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    nanvl,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    try_divide,
    unix_date,
    zip_with,
)

from quoteloom.functions.arrays import bind_once, total
from quoteloom.operators.components import connected_components
from quoteloom.operators.joins import join_aggregate
from quoteloom.session import truncate_lineage

_ROUNDING_TOLERANCE = 1e-12
_DISTANCE_TOLERANCE = 1e-6
_CELLS_PER_CHECK = 2_000_000
_TILE_KEYS = ("row", "column")


@dataclass(frozen=True)
class CorrelationSearch:
    """Finds id pairs with a Pearson correlation of at least ``threshold`` over ``min_days`` or more days.

    The input has one row per ``id`` and ``day``, with a ``value`` column.
    """

    threshold: float = 0.9
    min_days: int = 14
    ids_per_block: int = 1000

    def pairs(self, series: DataFrame) -> DataFrame:
        """Return one row per correlated pair, with the smaller id first."""

        def find_tile_pairs(key: tuple, tile: pa.Table) -> pa.Table:
            left_idx, right_idx, shared_days, correlation = self._links(key, tile)
            ids = {
                "one": tile["id"].take(left_idx),
                "other": tile["id"].take(right_idx),
            }
            return pa.table(
                {**ids, "shared_days": shared_days, "correlation": correlation}
            )

        schema = "one string, other string, shared_days long, correlation double"
        return (
            self.tiles(self.vectors(series))
            .groupBy(*_TILE_KEYS)
            .applyInArrow(find_tile_pairs, schema)
            .select(
                least("one", "other").alias("id_a"),
                greatest("one", "other").alias("id_b"),
                "shared_days",
                "correlation",
            )
        )

    def groups(self, series: DataFrame) -> DataFrame:
        """Return each correlated id with its connected component's minimum id and size, and its own degree.

        Identical series are deduplicated before comparison and each tile emits one row per id, so a large
        group of duplicates costs no more than a single series.
        """

        def summarize_tile(key: tuple, tile: pa.Table) -> pa.Table:
            src, dst, _, _ = self._links(key, tile)
            weights = tile["copies"].to_numpy()[np.concatenate([dst, src])]
            degrees = np.bincount(
                np.concatenate([src, dst]), weights, len(tile)
            ).astype(np.int64)
            linked_idx = np.flatnonzero(degrees)
            local_roots = _find_component_roots(len(tile), src, dst)
            ids = {
                "id": tile["id"].take(linked_idx),
                "leader": tile["id"].take(local_roots[linked_idx]),
            }
            return pa.table({**ids, "links": degrees[linked_idx]})

        vectors = self.vectors(series)
        deduplicated = truncate_lineage(
            vectors.groupBy("points").agg(
                F.min("id").alias("id"), count("*").alias("copies")
            )
        )
        schema = "id string, leader string, links long"
        tile_links = (
            self.tiles(deduplicated)
            .groupBy(*_TILE_KEYS)
            .applyInArrow(summarize_tile, schema)
        )
        duplicate_links = deduplicated.filter("copies > 1").select(
            "id", "id", col("copies") - 1
        )
        summaries = truncate_lineage(tile_links.union(duplicate_links))
        roots = connected_components(summaries.select("id", "leader")).toDF(
            "id", "root"
        )
        linked = (
            summaries.groupBy("id")
            .agg(F.sum("links").alias("links"))
            .join(roots, "id", "left")
        )
        grouped = linked.join(deduplicated, "id").withColumn(
            "group_id", coalesce("root", "id")
        )
        sizes = grouped.groupBy("group_id").agg(F.sum("copies").alias("group_size"))
        members = vectors.join(
            join_aggregate(grouped, sizes, ["group_id"]).drop("id"), "points"
        )
        return members.select("id", "group_id", "group_size", "links")

    def vectors(self, series: DataFrame) -> DataFrame:
        """Collect each id's ``points`` (at most one per calendar day), dropping constant or short series."""
        points = sort_array(
            collect_list(struct(unix_date("day").alias("day"), "value"))
        )
        return truncate_lineage(
            series.groupBy("id")
            .agg(
                points.alias("points"),
                (F.min("value") < F.max("value")).alias("varies"),
            )
            .filter(col("varies") & (size("points") >= self.min_days))
            .drop("varies")
        )

    def tiles(self, vectors: DataFrame) -> DataFrame:
        """Assign each vector a ``block`` and replicate it to its candidate (``row``, ``column``) tiles."""
        num_blocks = max(1, math.ceil(vectors.count() / self.ids_per_block))
        sign_pattern = transform(_unit_vector(), lambda value: value > 0)
        partitioned = vectors.repartitionByRange(
            num_blocks, "points.day", sign_pattern, "id"
        )
        blocked = truncate_lineage(
            partitioned.withColumn("block", spark_partition_id())
        )
        boxes = _compute_bounding_boxes(blocked)
        column_idx = explode(sequence("row", lit(num_blocks - 1)))
        upper_triangle = boxes.toDF("row", "one").withColumn("column", column_idx)
        candidates = upper_triangle.join(
            boxes.toDF("column", "other"), "column"
        ).filter(self._may_link())
        tile_blocks = candidates.select(
            *_TILE_KEYS, explode(array_distinct(array(*_TILE_KEYS))).alias("block")
        )
        return blocked.join(tile_blocks, "block")

    def _may_link(self) -> Column:
        """Build a predicate for tiles that may contain a correlated pair.

        Over identical days, a correlation r equals a squared distance of 2 - 2r between centred unit vectors.
        """

        def squared_gap(left: Column, right: Column) -> Column:
            return (
                greatest(
                    left["low"] - right["high"], right["low"] - left["high"], lit(0.0)
                )
                ** 2
            )

        squared_distance = nanvl(
            total(zip_with("one.box", "other.box", squared_gap)), lit(0.0)
        )
        same_days = (
            col("one.full")
            & col("other.full")
            & (col("one.box.day") == col("other.box.day"))
        )
        far_apart = same_days & (
            squared_distance > 2 - 2 * self.threshold + _DISTANCE_TOLERANCE
        )
        return (
            size(array_intersect("one.box.day", "other.box.day")) >= self.min_days
        ) & ~far_apart

    def _links(self, key: tuple, tile: pa.Table) -> tuple[np.ndarray, ...]:
        """Return the left and right indices, shared day count and correlation of a tile's correlated pairs."""
        _, values = to_dense_matrix(tile["points"].combine_chunks(), missing=np.nan)
        block_ids = tile["block"].to_numpy()
        rows, columns = (
            np.flatnonzero(block_ids == block_id.as_py()) for block_id in key
        )
        with np.errstate(all="ignore"):
            is_candidate = self._screen(values[rows], values[columns])
        left_idx, right_idx = np.nonzero(
            np.triu(is_candidate, 1) if key[0] == key[1] else is_candidate
        )
        left_idx = rows[left_idx]
        right_idx = columns[right_idx]

        num_chunks = 1 + len(left_idx) * values.shape[1] // _CELLS_PER_CHECK
        chunks = zip(
            np.array_split(left_idx, num_chunks), np.array_split(right_idx, num_chunks)
        )
        results = [_pearson(values[left], values[right]) for left, right in chunks]
        shared_days, correlation = map(np.concatenate, zip(*results))
        is_match = correlation >= self.threshold
        return (
            left_idx[is_match],
            right_idx[is_match],
            shared_days[is_match],
            correlation[is_match],
        )

    def _screen(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of pairs that may meet the threshold, allowing for rounding error."""
        has_x = (~np.isnan(left)).astype(float)
        has_y = (~np.isnan(right)).astype(float).T
        x, y = np.nan_to_num(left), np.nan_to_num(right).T
        days = has_x @ has_y
        sum_x = x @ has_y
        sum_y = has_x @ y
        square_x = days * (x**2 @ has_y)
        square_y = days * (has_x @ y**2)
        scaled_var_x = np.maximum(square_x * (1 - _ROUNDING_TOLERANCE) - sum_x**2, 0)
        scaled_var_y = np.maximum(square_y * (1 - _ROUNDING_TOLERANCE) - sum_y**2, 0)
        scaled_cov = (
            days * (x @ y) - sum_x * sum_y + _ROUNDING_TOLERANCE * (square_x + square_y)
        )
        return (days >= self.min_days) & ~(
            scaled_cov < self.threshold * np.sqrt(scaled_var_x * scaled_var_y)
        )


def _unit_vector() -> Column:
    """Return a vector's values, mean-centred and scaled to unit length."""

    def subtract(values: Column, amount: Column) -> Column:
        return bind_once(
            amount, lambda offset: transform(values, lambda value: value - offset)
        )

    def normalize(values: Column) -> Column:
        norm = sqrt(total(transform(values, lambda value: value * value)))
        return bind_once(
            norm,
            lambda divisor: transform(values, lambda value: try_divide(value, divisor)),
        )

    shifted = subtract(col("points.value"), array_min("points.value"))
    return bind_once(
        bind_once(
            shifted, lambda values: subtract(values, total(values) / size(values))
        ),
        normalize,
    )


def _compute_bounding_boxes(blocked: DataFrame) -> DataFrame:
    """Compute the bounding ``box`` of each block's unit vectors, with one dimension per day.

    ``full`` is true if every vector in the block covers all of the block's days.
    """
    cells = blocked.select(
        "block",
        size("points").alias("days"),
        explode(map_from_arrays("points.day", _unit_vector())),
    )
    daily_bounds = cells.groupBy("block", col("key").alias("day")).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.min("days").alias("days"),
    )
    box = sort_array(collect_list(struct("day", "low", "high"))).alias("box")
    return daily_bounds.groupBy("block").agg(
        struct(box, (F.min("days") == count("*")).alias("full"))
    )


def to_dense_matrix(
    points: pa.ListArray, missing: float
) -> tuple[np.ndarray, np.ndarray]:
    """Convert lists of (``day``, ``value``) to sorted distinct days and a matrix with one row per list."""
    flat = points.flatten()
    days, column_idx = np.unique(flat.field("day").to_numpy(), return_inverse=True)
    values = np.full((len(points), len(days)), missing)
    values[points.value_parent_indices().to_numpy(), column_idx] = flat.field(
        "value"
    ).to_numpy()
    return days, values


def _pearson(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return row-wise shared day counts and correlations (NaN if either row is constant on those days)."""
    shared = ~np.isnan(left) & ~np.isnan(right)

    def subtract_mean(values: np.ndarray) -> np.ndarray:
        # Subtract the minimum first so that a constant series becomes exactly zero.
        values = values - values.min(
            axis=1, keepdims=True, where=shared, initial=np.inf
        )
        return np.where(
            shared, values - values.mean(axis=1, keepdims=True, where=shared), 0
        )

    with np.errstate(all="ignore"):
        x, y = subtract_mean(left), subtract_mean(right)
        correlation = (x * y).sum(axis=1) / np.sqrt(
            (x**2).sum(axis=1) * (y**2).sum(axis=1)
        )
    return shared.sum(axis=1), np.minimum(correlation, 1.0)


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        np.minimum.at(roots, dst, roots[src])
        roots = roots[roots]
    return roots
