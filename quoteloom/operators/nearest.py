"""Nearest-timestamp join of events to reference rows (marks), optionally as of each event's run.

Marks can arrive late, so those visible to a run are not a prefix of the timeline, and no window
over a single ordering can find the nearest one. Instead, each event searches the sorted marks in
logarithmic time, without a cross join of events and marks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import DataType

from quoteloom.functions.times import HOUR, to_micros
from quoteloom.operators.joins import join_aggregate
from quoteloom.operators.search import MinTree
from quoteloom.runs import ALL_RUNS
from quoteloom.session import truncate_lineage

MAX_BROADCAST_ROWS = 500_000
PROBES_PER_TASK = 1_000_000

_MAX_TIMESTAMP = 2**62


class _Timeline:
    """Search index over marks sorted by ``_at``, each visible from run ``_run`` onwards."""

    def __init__(self, marks: pa.Table):
        self.marks = marks.sort_by("_at")
        self.times = self.marks["_at"].to_numpy()
        visible_from = self.marks["_run"].to_numpy()
        self._forward = MinTree(visible_from)
        self._backward = MinTree(visible_from[::-1])

    def last_before(self, times: np.ndarray, runs: np.ndarray) -> np.ndarray:
        """Return the index of the latest visible mark before each time, or -1 if there is none."""
        size = len(self.times)
        starts = size - np.searchsorted(self.times, times)
        return size - 1 - self._backward.first_at_most(starts, runs)

    def first_from(self, times: np.ndarray, runs: np.ndarray) -> np.ndarray:
        """Return the index of the earliest visible mark at or after each time, or -1 if there is none."""
        match_idx = self._forward.first_at_most(
            np.searchsorted(self.times, times), runs
        )
        return np.where(match_idx < len(self.times), match_idx, -1)

    def nearest(self, times: np.ndarray, runs: np.ndarray) -> pa.Array:
        """Return the nearest visible mark for each time, or null if there is none."""
        before = self.last_before(times, runs)
        after = self.first_from(times, runs)
        nearest_idx = before
        if len(self.times):
            after_is_closer = self.times[after] - times < times - self.times[before]
            nearest_idx = np.where(
                (before < 0) | ((after >= 0) & after_is_closer), after, before
            )
        return (
            self.marks["_mark"]
            .take(pa.array(nearest_idx, mask=nearest_idx < 0))
            .combine_chunks()
        )


def join_nearest(
    events: DataFrame,
    marks: DataFrame,
    event_time_col: str,
    mark_time_col: str,
    known_by: str | None = None,
    broadcast_marks: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left join each event to the mark nearest in time, adding the columns that ``events`` lacks.

    Mark timestamps must be unique and non-null. Ties resolve to the earlier mark, and an event with a
    null timestamp matches the latest. ``known_by`` names a run column on both sides. If it is set, an
    event only matches marks from its own or earlier runs, or marks with a null run.

    Up to ``broadcast_marks`` marks are broadcast, which avoids shuffling the events.
    Above that limit, both sides are partitioned by hour.
    """
    mark_cols = [name for name in marks.columns if name not in events.columns]
    first_run = lit(ALL_RUNS.first)
    run = coalesce(known_by, first_run) if known_by else first_run
    packed = marks.select(
        to_micros(mark_time_col).alias("_at"),
        run.alias("_run"),
        struct(*mark_cols).alias("_mark"),
    )
    probes = events.withColumns(
        {"_at": coalesce(to_micros(event_time_col), lit(_MAX_TIMESTAMP)), "_run": run}
    )
    collected_marks = packed.limit(broadcast_marks + 1).toArrow()
    if collected_marks.num_rows <= broadcast_marks:
        matched = _search_by_broadcast(
            probes, collected_marks, packed.schema["_mark"].dataType
        )
    else:
        matched = _search_by_hour(probes, truncate_lineage(packed))
    return matched.select(*events.columns, inline(array("_mark")))


def _search_by_broadcast(
    probes: DataFrame, marks: pa.Table, mark_type: DataType
) -> DataFrame:
    marks_broadcast = probes.sparkSession.sparkContext.broadcast(marks)

    @arrow_udf(mark_type)
    def find_nearest(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        timeline = _Timeline(marks_broadcast.value)
        for times, runs in batches:
            yield timeline.nearest(times.to_numpy(), runs.to_numpy())

    return probes.withColumn("_mark", find_nearest("_at", "_run"))


def _search_by_hour(probes: DataFrame, marks: DataFrame) -> DataFrame:
    """Search each event's own hour and, where needed, the closest hour on either side with a visible mark."""
    hour = floor(col("_at") / HOUR)
    marks = marks.withColumn("_hour", hour)
    distinct_probes = probes.select("_at", "_run").distinct().withColumn("_hour", hour)
    lookups = truncate_lineage(_with_candidate_hours(distinct_probes, marks))

    # Salt skewed hours across as many tasks as needed, replicating the hour's marks to each one.
    bucket_counts = lookups.groupBy("_hour").agg(
        ceil(count("*") / PROBES_PER_TASK).alias("_shares")
    )
    lookups = join_aggregate(lookups, bucket_counts, ["_hour"]).select(
        "_hour", "_at", "_run", pmod(xxhash64("_at", "_run"), "_shares").alias("_share")
    )
    replicated_marks = marks.join(bucket_counts, "_hour").select(
        *marks.columns, explode(sequence(lit(0), col("_shares") - 1)).alias("_share")
    )

    def find_candidates(hour_probes: pa.Table, hour_marks: pa.Table) -> pa.Table:
        times = hour_probes["_at"].to_numpy()
        runs = hour_probes["_run"].to_numpy()
        timeline = _Timeline(hour_marks)
        mark_idx = np.concatenate(
            [timeline.last_before(times, runs), timeline.first_from(times, runs)]
        )
        probe_idx = np.flatnonzero(mark_idx >= 0) % max(len(times), 1)
        mark_idx = mark_idx[mark_idx >= 0]
        return pa.table(
            {
                "_at": times[probe_idx],
                "_run": runs[probe_idx],
                "_offset": timeline.times[mark_idx] - times[probe_idx],
                "_mark": timeline.marks["_mark"].take(mark_idx),
            }
        )

    mark_type = marks.schema["_mark"].dataType.simpleString()
    nearest_marks = (
        lookups.groupBy("_hour", "_share")
        .cogroup(replicated_marks.groupBy("_hour", "_share"))
        .applyInArrow(
            find_candidates, f"_at long, _run long, _offset long, _mark {mark_type}"
        )
        .groupBy("_at", "_run")
        .agg(min_by("_mark", struct(F.abs("_offset"), "_offset")).alias("_mark"))
    )
    return join_aggregate(probes, nearest_marks, ["_at", "_run"], "left")


def _with_candidate_hours(probes: DataFrame, marks: DataFrame) -> DataFrame:
    # Safe to broadcast: one small summary row per hour with marks, at most 8,784 per year of history.
    bounds = {
        "_first": F.min("_at"),
        "_first_run": min_by("_run", "_at"),
        "_last": F.max("_at"),
        "_last_run": max_by("_run", "_at"),
    }
    names = list(bounds)
    hours = marks.groupBy("_hour").agg(
        *(bounds[name].alias(name) for name in names), F.min("_run").alias("_run")
    )
    hours_broadcast = marks.sparkSession.sparkContext.broadcast(
        hours.withColumnRenamed("_hour", "_at").toArrow()
    )

    @arrow_udf("array<long>")
    def find_candidate_hours(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        timeline = _Timeline(hours_broadcast.value)
        for batch in batches:
            probe_hours, times, runs = (column.to_numpy() for column in batch)
            hour_idx = np.searchsorted(timeline.times, probe_hours).clip(
                max=len(timeline.times) - 1
            )
            first, first_run, last, last_run = (
                timeline.marks[name].to_numpy()[hour_idx] for name in names
            )
            has_marks = timeline.times[hour_idx] == probe_hours
            has_earlier = has_marks & (first < times) & (first_run <= runs)
            has_later = has_marks & (last >= times) & (last_run <= runs)
            neighbours = (
                np.where(has_earlier, -1, timeline.last_before(probe_hours, runs)),
                np.where(has_later, -1, timeline.first_from(probe_hours + 1, runs)),
            )
            candidates = [
                probe_hours,
                *(
                    np.where(idx < 0, probe_hours, timeline.times[idx])
                    for idx in neighbours
                ),
            ]
            offsets = np.arange(0, 3 * len(probe_hours) + 1, 3, dtype=np.int32)
            yield pa.ListArray.from_arrays(offsets, np.column_stack(candidates).ravel())

    return probes.withColumn(
        "_hour", explode(array_distinct(find_candidate_hours("_hour", "_at", "_run")))
    )
