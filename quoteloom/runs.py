"""Helpers for runs. A run is one poll of both feeds and the unit of loading, in ``run_id`` order."""

from __future__ import annotations

from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, percentile_approx

from quoteloom.operators.joins import semi_join, anti_join
from quoteloom.session import truncate_lineage

BROADCAST_RUNS = 500_000


class RunRange(NamedTuple):
    """An inclusive range of run IDs from ``first`` to ``last``."""

    first: int
    last: int

    @classmethod
    def of(cls, df: DataFrame) -> RunRange | None:
        """Return the min-to-max ``run_id`` range of ``df``, or None if it has no run IDs."""
        first, last = df.agg(F.min("run_id"), F.max("run_id")).first()
        return None if first is None else cls(first, last)

    def intersect(self, other: RunRange | None) -> RunRange | None:
        if other is None or other.last < self.first or self.last < other.first:
            return None
        return RunRange(max(self.first, other.first), min(self.last, other.last))

    def covers(self, other: RunRange) -> bool:
        return self.first <= other.first and other.last <= self.last

    def condition(self) -> Column:
        """Return a predicate for this range that can be pushed down to the Parquet scan."""
        return col("run_id").between(self.first, self.last)


ALL_RUNS = RunRange(-(2**63), 2**63 - 1)


def split_runs(df: DataFrame, num_splits: int) -> list[RunRange]:
    """Split ``df`` into at most ``num_splits`` contiguous run ranges with similar row counts."""
    quantiles = [i / num_splits for i in range(num_splits)]
    starts, last = df.agg(
        percentile_approx("run_id", quantiles, 100), F.max("run_id")
    ).first()
    if last is None:
        return []
    starts = sorted({ALL_RUNS.first, *starts[1:]})
    return [RunRange(start, end - 1) for start, end in pairwise([*starts, last + 1])]


def filter_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the rows whose ``run_id`` is in ``runs``."""
    return semi_join(df, runs, ["run_id"])


def exclude_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the rows whose ``run_id`` is not in ``runs``."""
    return anti_join(df, runs, ["run_id"])


def filter_runs_by_broadcast(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Like ``filter_runs``, but for wide rows, where avoiding a shuffle justifies counting the runs.

    Broadcasts the included runs if they are few enough, otherwise the excluded runs. Falls back to a
    shuffle join only if both counts exceed ``BROADCAST_RUNS``.
    """
    if runs.count() <= BROADCAST_RUNS:
        return filter_runs(df, broadcast(runs))
    excluded_runs = truncate_lineage(exclude_runs(df.select("run_id").distinct(), runs))
    if excluded_runs.count() <= BROADCAST_RUNS:
        return exclude_runs(
            df.filter(col("run_id").isNotNull()), broadcast(excluded_runs)
        )
    return filter_runs(df, runs)


def count_per_run(tables: dict[str, DataFrame]) -> DataFrame:
    """Return one row per run, with a row count column for each named table."""
    tagged_dfs = (
        df.select("run_id", lit(name).alias("table")) for name, df in tables.items()
    )
    counts = (count_if(col("table") == name).alias(name) for name in tables)
    return reduce(DataFrame.union, tagged_dfs).dropna().groupBy("run_id").agg(*counts)


def filter_scheduled_runs(runs: DataFrame) -> DataFrame:
    """Return scheduled runs, excluding manually triggered ones."""
    return runs.filter(col("run_type") == "scheduled")
