"""Price swing detection, relative to an anchor that resets to the tick ending each swing.

Each swing depends on the previous one, but an asset's ticks can still be processed in parallel. The
first tick in a period to end a swing must be a new high or low for that period, and the rest of the
period depends only on that tick. A period can therefore be summarized by these candidate entry
points (entries), each with its resulting swing count and final anchor.

Ticks are rolled up into hours, hours into days and days into months, reducing an asset's history to
the running highs and lows of each month. A top-down pass then starts from the first tick and resolves
the actual entry of each period, level by level, until the hourly level emits the individual swings.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from quoteloom.functions.times import DAY, HOUR, from_micros, to_micros
from quoteloom.operators.search import MinTree

_Batches = Iterator[pa.RecordBatch]

# Each period length is a multiple of the previous one.
PERIODS = (HOUR, DAY, 32 * DAY)

# Schemas for candidate entries of the sub-period ``part``, and for entries that are actually visited.
_ENTRIES_SCHEMA = "id string, at long, part long, price double, swings long, exit_at long, exit_price double"
_VISITED_ENTRIES_SCHEMA = "id string, at long, price double, swings_before long, anchor_at long, anchor_price double"


def detect_price_swings(
    ticks: DataFrame, rise: float = 1.05, fall: float = 0.95
) -> DataFrame:
    """Return one row per completed swing: a move to at least ``rise`` or at most ``fall`` times the anchor.

    An asset's first tick is its initial anchor.
    """
    if not 0 < fall < 1 < rise:
        raise ValueError("a swing needs 0 < fall < 1 < rise")
    # A non-nullable join key adds no null filter, so both consumers of a level reuse the same shuffle.
    at = zeroifnull(to_micros("last_updated"))
    price = col("price")
    tick_entry = {
        "at": at,
        "part": at,
        "price": price,
        "swings": lit(1),
        "exit_at": at,
        "exit_price": price,
    }
    entries = ticks.select(
        "id", *(value.alias(name) for name, value in tick_entry.items())
    )
    return (
        _taken(entries, PERIODS, rise, fall)
        .filter(col("swings_before") >= 0)
        .select(
            "id",
            (col("swings_before") + 1).alias("swing"),
            when(price >= col("anchor_price") * rise, "up")
            .otherwise("down")
            .alias("direction"),
            from_micros("anchor_at").alias("start_at"),
            col("anchor_price").alias("start_price"),
            from_micros("at").alias("end_at"),
            price.alias("end_price"),
        )
    )


def _taken(
    entries: DataFrame, period_lengths: Sequence[int], rise: float, fall: float
) -> DataFrame:
    """Return each sub-period's first entry to end a swing, with the preceding anchor and swing count."""
    sorted_entries = sort_array(collect_list(struct(*entries.columns[1:]))).alias(
        "entries"
    )
    if period_lengths:
        period = zeroifnull(col("at") - pmod("at", lit(period_lengths[0])))
        periods = entries.groupBy("id", period.alias("period")).agg(sorted_entries)
        summaries = periods.mapInArrow(
            partial(_summarize_periods, rise=rise, fall=fall), _ENTRIES_SCHEMA
        )
        entry_points = _taken(summaries, period_lengths[1:], rise, fall).withColumn(
            "period", period
        )
        seeded = periods.join(entry_points, ["id", "period"], "left")
    else:
        # The first tick ends a dummy swing 0, measured from a placeholder anchor.
        initial_state = {
            "swings_before": lit(-1),
            "anchor_at": lit(0),
            "anchor_price": lit(0.0),
        }
        seeded = (
            entries.groupBy("id")
            .agg(sorted_entries)
            .withColumns({"at": col("entries")[0]["at"], **initial_state})
        )
    return seeded.mapInArrow(
        partial(_traverse_entries, rise=rise, fall=fall), _VISITED_ENTRIES_SCHEMA
    )


class _PeriodBatch:
    """A batch of periods with their sub-period entries flattened. ``row`` maps each entry to its period."""

    def __init__(self, batch: pa.RecordBatch, rise: float, fall: float):
        fields = (field.to_numpy() for field in batch["entries"].flatten().flatten())
        self.at, subperiods, self.price, swings, self.exit_at, self.exit_price = fields
        self.swings = swings.astype(np.int64)
        sizes = batch["entries"].value_lengths().to_numpy()
        self.row = np.repeat(np.arange(len(sizes)), sizes)
        self._index = np.arange(len(self.row))
        self._lows, self._highs = MinTree(self.price), MinTree(-self.price)

        subperiod_ids = np.cumsum(
            (np.diff(subperiods, prepend=0) != 0) | (np.diff(self.row, prepend=0) != 0)
        )
        next_subperiod_start = np.searchsorted(
            subperiod_ids, subperiod_ids, side="right"
        )
        fall_idx = self._lows.first_at_most(
            next_subperiod_start, self.exit_price * fall
        )
        rise_idx = self._highs.first_at_most(
            next_subperiod_start, -(self.exit_price * rise)
        )
        swing_end_idx = np.minimum(fall_idx, rise_idx)
        self.has_successor = swing_end_idx < np.cumsum(sizes)[self.row]
        # Index of the next entry visited, or the entry's own index if it has no successor in its period.
        self.successor = np.where(self.has_successor, swing_end_idx, self._index)

    def records(self) -> np.ndarray:
        """Return the indices of entries that set a new low or high within their period."""
        starts = np.searchsorted(self.row, self.row)
        first_at_or_below = self._lows.first_at_most(starts, self.price)
        first_at_or_above = self._highs.first_at_most(starts, -self.price)
        return np.flatnonzero(
            (first_at_or_below == self._index) | (first_at_or_above == self._index)
        )


def _summarize_periods(batches: _Batches, rise: float, fall: float) -> _Batches:
    """Yield each period's candidate entries, with the swing count and final anchor of each successor chain."""
    for batch in batches:
        periods = _PeriodBatch(batch, rise, fall)
        # Pointer jumping: each pass doubles the number of sub-periods that ``exits`` skips.
        exits = periods.successor
        skipped_swings = periods.swings * periods.has_successor
        while periods.has_successor[exits].any():
            exits, skipped_swings = exits[exits], skipped_swings + skipped_swings[exits]
        extrema_idx = periods.records()
        rows = periods.row[extrema_idx]
        exits = exits[extrema_idx]
        yield pa.record_batch(
            {
                "id": batch["id"].take(rows),
                "at": periods.at[extrema_idx],
                "part": batch["period"].take(rows),
                "price": periods.price[extrema_idx],
                "swings": skipped_swings[extrema_idx] + periods.swings[exits],
                "exit_at": periods.exit_at[exits],
                "exit_price": periods.exit_price[exits],
            }
        )


def _traverse_entries(batches: _Batches, rise: float, fall: float) -> _Batches:
    """Yield each period's entry at time ``at`` and all its successors, skipping periods with a null ``at``."""
    for batch in filter(
        len, (batch.filter(batch["at"].is_valid()) for batch in batches)
    ):
        periods = _PeriodBatch(batch, rise, fall)
        visited = np.flatnonzero(periods.at == batch["at"].to_numpy()[periods.row])
        jump = periods.successor
        while len(expanded := np.union1d(visited, jump[visited])) > len(visited):
            visited, jump = expanded, jump[jump]
        rows, previous = periods.row[visited], np.roll(visited, 1)
        period_starts = np.searchsorted(rows, rows)
        is_first = period_starts == np.arange(len(visited))
        prefix_sums = np.cumsum(periods.swings[visited]) - periods.swings[visited]
        swings_before, anchor_at, anchor_price = (
            batch[name].to_numpy()[rows]
            for name in ("swings_before", "anchor_at", "anchor_price")
        )
        yield pa.record_batch(
            {
                "id": batch["id"].take(rows),
                "at": periods.at[visited],
                "price": periods.price[visited],
                "swings_before": swings_before
                + prefix_sums
                - prefix_sums[period_starts],
                "anchor_at": np.where(is_first, anchor_at, periods.exit_at[previous]),
                "anchor_price": np.where(
                    is_first, anchor_price, periods.exit_price[previous]
                ),
            }
        )
