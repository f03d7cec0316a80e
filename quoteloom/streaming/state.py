"""Time-partitioned streaming state that each micro-batch reads and updates only near its event times.

Late rows are never dropped, so state is retained indefinitely. Each batch therefore appends its changed
rows instead of rewriting partitions (merge-on-read), and compaction later removes superseded versions.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import BooleanType, StructType

from quoteloom.functions.times import DAY, HOUR, interval_index, to_micros
from quoteloom.operators.joins import semi_join
from quoteloom.operators.ranking import first_per_group
from quoteloom.schemas import LONG, conform_to_schema, build_schema
from quoteloom.sinks.table import Table, TableGroup

# Inclusive (start, end) bounds in epoch microseconds.
TimeRanges = Sequence[tuple[int, int]]

# Parquet statistics support data skipping on integers, but not on timestamps without a time zone.
_METADATA_SCHEMA = build_schema(
    _first=LONG, _last=LONG, _revision=LONG, _withdrawn=BooleanType()
)


def get_time_ranges(
    df: DataFrame, time_col: Column | str, margin: int = 0
) -> TimeRanges:
    """Return ranges covering the timestamps in ``df``, padded by ``margin``; at most one per hour."""
    bounds = df.groupBy(interval_index(time_col, HOUR)).agg(
        F.min(to_micros(time_col)), F.max(to_micros(time_col))
    )
    time_ranges: list[tuple[int, int]] = []
    for _, start, end in sorted(bounds.collect()):
        should_merge = time_ranges and start - margin - time_ranges[-1][1] < HOUR
        time_ranges.append(
            (time_ranges.pop()[0] if should_merge else start - margin, end + margin)
        )
    return time_ranges


class TimePartitionedState:
    """Day-partitioned state table whose rows are points at ``time`` or intervals from ``start`` to ``time``.

    If ``keys`` is given, writes are upserts. For a given key, ``time`` must never change and ``start``
    must never increase.
    """

    def __init__(
        self,
        group: TableGroup,
        name: str,
        schema: StructType,
        time: str,
        keys: Sequence[str] = (),
        start: str | None = None,
    ):
        self.schema = schema
        self._time = time
        self._keys = keys
        self._start = start or time
        self.table: Table = group.table(
            name, build_schema(schema, _METADATA_SCHEMA), day_of=time
        )

    def read(self) -> DataFrame:
        return self._current(self.table.read()).select(self.schema.names)

    def during(
        self, time_ranges: TimeRanges, like: DataFrame | None = None
    ) -> DataFrame:
        """Return rows overlapping any time range. If ``like`` is given, semi-join on all of its columns."""
        is_interval = self._start != self._time
        folders = [
            folder
            for folder in self.table.folders()
            for day in [folder.day_number]
            if any(
                start // DAY <= day and (is_interval or day <= end // DAY)
                for start, end in time_ranges
            )
        ]
        df = self.table.read_folders(folders)
        if folders:
            overlap_predicates = (
                f"_last >= {start} AND _first <= {end}" for start, end in time_ranges
            )
            df = df.filter(" OR ".join(overlap_predicates))
            df = self._current(
                df if like is None else semi_join(df, like, like.columns)
            )
        return df.select(self.schema.names)

    def record(
        self, df: DataFrame, batch_id: int, withdrawn: DataFrame | None = None
    ) -> None:
        """Append ``df`` and tombstones for ``withdrawn``, once per batch. Rows in ``df`` take precedence."""
        if self.table.note("batch") == batch_id:
            return
        changes = conform_to_schema(df, self.schema).withColumn(
            "_withdrawn", lit(False)
        )
        if withdrawn is not None:
            changes = changes.union(
                conform_to_schema(withdrawn, self.schema).withColumn(
                    "_withdrawn", lit(True)
                )
            )
        with_metadata = changes.withColumns(
            {
                "_first": to_micros(self._start),
                "_last": to_micros(self._time),
                "_revision": lit(self.table.version().number),
            }
        )
        self.table.append(self.table.clustered(with_metadata), batch=batch_id)

    def fold(self) -> None:
        """Compact day partitions written by multiple batches, dropping superseded rows and tombstones."""
        writes_per_day = Counter(folder.day for folder in self.table.folders())
        to_compact = self.table.folders(
            days={day for day, count in writes_per_day.items() if count > 1}
        )
        if self._keys and to_compact:
            staged = self.table.write(
                self.table.clustered(self._current(self.table.read_folders(to_compact)))
            )
            self.table.publish(add=staged.folders, remove=to_compact)

    def _current(self, df: DataFrame) -> DataFrame:
        if not self._keys:
            return df
        return first_per_group(df, self._keys, desc("_revision"), "_withdrawn").filter(
            ~col("_withdrawn")
        )
