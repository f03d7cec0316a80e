"""Window calculations over series that are too large for one task.

A window partitioned by asset sends the largest asset's entire history to a single task. This module
splits each series into blocks instead. The window runs within each block, and each block is joined to
one row that summarizes the surrounding blocks. The result is identical to that of a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    shiftright,
    struct,
    zeroifnull,
)

from quoteloom.functions.times import HOUR, interval_index
from quoteloom.runs import RunRange

_TASK_ROWS_BITS = 21
_MIN_BLOCKS_BITS = 8


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` whose partial results over two row ranges can be merged."""

    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    value: Column | str


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(F.max, greatest, value)


def running_min(value: Column | str) -> RunningAggregate:
    return RunningAggregate(F.min, least, value)


def running_sum(value: Column | str) -> RunningAggregate:
    return RunningAggregate(
        F.sum, lambda left, right: coalesce(left + right, left, right), value
    )


@dataclass(frozen=True)
class Series:
    """Defines one series per value of ``keys``, sorted ascending by ``order``.

    Keys must be non-null, and ``order`` must be unique within a series. The first function in ``blocks``
    maps the leading order column to a non-decreasing block number. Each subsequent function groups
    the previous level's blocks in the same way.

    Without keys, Spark warns about an unpartitioned window. That window holds only one row per block.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    blocks: tuple[Callable[[Column], Column], ...]

    @classmethod
    def by_time(cls, keys: Sequence[str], time_col: str) -> Series:
        """Define series ordered by time. A task processes one hour of a series, or one row per hour."""
        return cls(
            tuple(keys),
            (time_col,),
            (lambda timestamp: interval_index(timestamp, HOUR),),
        )

    @classmethod
    def by_run(
        cls, keys: Sequence[str], runs: RunRange | None, *tiebreakers: str
    ) -> Series:
        """Define series ordered by run, with block sizes derived from the range of ``runs``.

        Regardless of run id spacing, a task processes at most about two million runs or blocks.
        """
        bits = (runs.last - runs.first).bit_length() if runs else 0
        shifts = [min(max(bits - _MIN_BLOCKS_BITS, 0), _TASK_ROWS_BITS)]
        while bits - sum(shifts) > _TASK_ROWS_BITS:
            shifts.append(_TASK_ROWS_BITS)
        blocks = tuple(partial(shiftright, numBits=shift) for shift in shifts)
        return cls(tuple(keys), ("run_id", *tiebreakers), blocks)

    def in_blocks(self, rows: DataFrame) -> DataFrame:
        """Repartition by block ahead of a calculation, so that an earlier step can share the shuffle.

        Adds a block column, which that step must preserve and the calculation drops.
        """
        return self._cut(rows)[1]

    def with_earlier(
        self, rows: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add each aggregate over the strictly preceding rows of the series (null for the first row)."""
        if not self.blocks:
            return self._within(rows, self._window(), aggregates)
        block, blocked = self._cut(rows)
        summaries = blocked.groupBy(*self.keys, block).agg(
            *(
                agg.aggregate(agg.value).alias(f"{block}_{name}")
                for name, agg in aggregates.items()
            )
        )
        prefix_aggs = {
            f"{block}_before_{name}": agg._replace(value=f"{block}_{name}")
            for name, agg in aggregates.items()
        }
        prefixes = self._of_blocks(block).with_earlier(summaries, **prefix_aggs)
        joined = self._within(blocked, self._window(block), aggregates).join(
            prefixes.select(*self.keys, block, *prefix_aggs),
            [*self.keys, block],
            "left",
        )
        merged = {
            name: agg.merge(col(prefix_col), col(name))
            for (name, agg), prefix_col in zip(aggregates.items(), prefix_aggs)
        }
        return joined.withColumns(merged).drop(block, *prefix_aggs)

    def with_previous(self, rows: DataFrame) -> DataFrame:
        """Add the preceding row as the struct column ``previous``."""
        return self.with_earlier(rows, previous=running_max(self._packed(rows)))

    def with_neighbours(self, rows: DataFrame) -> DataFrame:
        """Add the preceding and following rows as the struct columns ``previous`` and ``next``."""
        row_struct = self._packed(rows)
        return self._with_ends(rows, row_struct, row_struct, "previous", "next")

    def with_streak(self, rows: DataFrame, value_col: str) -> DataFrame:
        """Add ``streak``, which starts at 1 and increments whenever the non-null ``value_col`` changes."""
        counted = self._with_changes(
            rows, col(value_col), col(value_col), lit(0), "streak"
        )
        return counted.withColumn("streak", col("streak") + 1)

    def _with_changes(
        self,
        rows: DataFrame,
        first: Column,
        last: Column,
        inner_changes: Column,
        name: str,
    ) -> DataFrame:
        """Add the cumulative number of value changes up to the start of each row.

        A row may summarize a block that goes from ``first`` to ``last`` in ``inner_changes`` changes.
        """

        def count_changes(df: DataFrame, window: WindowSpec) -> DataFrame:
            change_flag = zeroifnull((first != lag(last).over(window)).cast("long"))
            cumulative = F.sum("_changes").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            )
            return df.withColumn("_changes", change_flag + inner_changes).withColumn(
                name, cumulative - inner_changes
            )

        if not self.blocks:
            return count_changes(rows, self._window()).drop("_changes")
        block, blocked = self._cut(rows)
        local_counts = count_changes(blocked, self._window(block))
        sort_key = struct(*self.order)
        summaries = local_counts.groupBy(*self.keys, block).agg(
            min_by(first, sort_key).alias("_first"),
            max_by(last, sort_key).alias("_last"),
            F.sum("_changes").alias("_inner"),
        )
        prefix_col = f"{block}_before"
        prefixes = self._of_blocks(block)._with_changes(
            summaries, col("_first"), col("_last"), col("_inner"), prefix_col
        )
        joined = local_counts.join(
            prefixes.select(*self.keys, block, prefix_col), [*self.keys, block], "left"
        )
        return joined.withColumn(name, col(name) + col(prefix_col)).drop(
            block, prefix_col, "_changes"
        )

    def _with_ends(
        self, rows: DataFrame, first: Column, last: Column, lag_col: str, lead_col: str
    ) -> DataFrame:
        """Add the preceding row's ``last`` as ``lag_col`` and the next row's ``first`` as ``lead_col``."""

        def build_lag_lead(window: WindowSpec) -> dict[str, Column]:
            return {lag_col: lag(last).over(window), lead_col: lead(first).over(window)}

        if not self.blocks:
            return rows.withColumns(build_lag_lead(self._window()))
        block, blocked = self._cut(rows)
        summaries = blocked.groupBy(*self.keys, block).agg(
            F.min(first).alias("_first"), F.max(last).alias("_last")
        )
        boundary_cols = f"{block}_before", f"{block}_after"
        boundaries = self._of_blocks(block)._with_ends(
            summaries, col("_first"), col("_last"), *boundary_cols
        )
        joined = blocked.withColumns(build_lag_lead(self._window(block))).join(
            boundaries.select(*self.keys, block, *boundary_cols),
            [*self.keys, block],
            "left",
        )
        merged = {
            name: coalesce(name, fallback)
            for name, fallback in zip((lag_col, lead_col), boundary_cols)
        }
        return joined.withColumns(merged).drop(block, *boundary_cols)

    def _cut(self, rows: DataFrame) -> tuple[str, DataFrame]:
        """Repartition by keys and block, so that the window, aggregation and join share one shuffle."""
        block = f"_block{len(self.blocks)}"
        if block in rows.columns:
            return block, rows
        blocked = rows.withColumn(block, self.blocks[0](col(self.order[0])))
        return block, blocked.repartition(*self.keys, block)

    def _of_blocks(self, block: str) -> Series:
        return Series(self.keys, (block,), self.blocks[1:])

    def _window(self, *block_cols: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *block_cols).orderBy(*self.order)

    def _packed(self, rows: DataFrame) -> Column:
        """Pack a row into a struct that sorts in series order."""
        value_cols = [
            name for name in rows.columns if name not in self.keys + self.order
        ]
        return struct(*self.order, *value_cols)

    @staticmethod
    def _within(
        rows: DataFrame, window: WindowSpec, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumns(
            {
                name: agg.aggregate(agg.value).over(preceding_window)
                for name, agg in aggregates.items()
            }
        )
