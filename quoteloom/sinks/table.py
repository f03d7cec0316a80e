"""Versioned Parquet tables with atomic commits.

Plain Parquet cannot replace rows, and overwriting in place loses data if the job fails midway.
Each change is therefore written to a new folder and committed through a numbered manifest that lists
the table's folders. Nothing is deleted: ``superseded_folders`` lists what a retention job can remove.
Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, lit, to_date
from pyspark.sql.types import StructType

from quoteloom.operators.joins import semi_join, anti_join
from quoteloom.runs import RunRange
from quoteloom.schemas import TEXT, conform_to_schema, build_schema
from quoteloom.session import configure_session, build_footer_session, new_scratch_path
from quoteloom.sinks.files import Files

WRITE, DAY = "write_id", "folder_day"
COMPRESSION = "zstd"


class Folder(NamedTuple):
    """The output folder of a write, or one of its day partitions, with its run ID range."""

    write_id: str
    day: str | None
    runs: RunRange | None

    @property
    def path(self) -> str:
        return f"{WRITE}={self.write_id}" + (f"/{DAY}={self.day}" if self.day else "")

    @property
    def day_number(self) -> int:
        """Days since the Unix epoch, matching ``unix_date``."""
        return int(np.datetime64(self.day, "D").astype(np.int64))


def find_matching_folders(
    rows: DataFrame, candidates: Sequence[Folder]
) -> list[Folder]:
    """Return the candidates referenced by the ``WRITE`` and ``DAY`` partition columns of ``rows``."""
    partition_values = set(map(tuple, rows.select(WRITE, DAY).distinct().collect()))
    return [
        folder
        for folder in candidates
        if (folder.write_id, folder.day) in partition_values
    ]


def in_folders(folders: Sequence[Folder]) -> Column:
    """Return a partition filter on ``WRITE`` and ``DAY`` that prunes the scan to ``folders``."""
    return concat_ws("", WRITE, DAY).isin(
        [folder.write_id + (folder.day or "") for folder in folders]
    )


class Draft(NamedTuple):
    """A staged write, not yet visible to readers. ``day_rows`` is set if its files were read back."""

    folders: list[Folder]
    rows: int
    runs: RunRange | None
    day_rows: dict[str, int] | None = None


@dataclass(frozen=True)
class Version:
    """A table snapshot. ``notes`` is commit metadata, so a job can record progress atomically with its data."""

    number: int = 0
    exists: bool = False
    folders: list[Folder] = field(default_factory=list)
    notes: dict = field(default_factory=dict)


class Table:
    """A table with a fixed schema at ``location``, optionally partitioned by the UTC day of ``day_of``.

    ``day_of`` is a SQL expression that must never evaluate to null. Write methods return the input
    row count and store their keyword arguments as commit metadata (``notes``).
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        day_of: str | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.day_of = day_of
        self.location = str(location).rstrip("/")
        self.name = self.location.rpartition("/")[2]
        self._view_setting = f"quoteloom.view.{self.name}"
        self._files = Files(spark, location)
        self._seen = Version()

    # Read operations

    def version(self) -> Version:
        """Return the latest version, using exponential search to avoid listing old manifests."""
        version_number, step = self._seen.number, 1
        while step:
            if self._files.exists(self._list_name(version_number + step)):
                version_number = version_number + step
                step = step * 2
            else:
                step //= 2
        if version_number != self._seen.number:
            self._seen = self._load(version_number)
        return self._seen

    def exists(self) -> bool:
        return self.version().exists

    def is_empty(self) -> bool:
        return not self.version().folders

    def note(self, name: str) -> Any:
        return self.version().notes.get(name)

    def run_range(self) -> RunRange | None:
        """Return the table's run ID range from the manifest, without scanning data."""
        ranges = [folder.runs for folder in self.folders() if folder.runs]
        if not ranges:
            return None
        return RunRange(
            min(runs.first for runs in ranges), max(runs.last for runs in ranges)
        )

    def folders(
        self, runs: RunRange | None = None, days: Collection[str] | None = None
    ) -> list[Folder]:
        """Return the table's folders, optionally pruned by run range and days."""
        return [
            folder
            for folder in self.version().folders
            if (runs is None or runs.intersect(folder.runs))
            and (days is None or folder.day in days)
        ]

    def folders_holding(
        self, candidates: list[Folder], filter_fn: Callable[[DataFrame], DataFrame]
    ) -> list[Folder]:
        """Return the candidates containing at least one row that passes ``filter_fn``."""
        if not candidates:
            return []
        return find_matching_folders(
            filter_fn(self.read_folders(candidates, WRITE, DAY)), candidates
        )

    def added_since(self, version_number: int | None) -> list[Folder] | None:
        """Return the folders appended since a version; None if no version is given or any were removed."""
        if not version_number:
            return None
        previous_folders = set(self._load(version_number).folders)
        current_folders = self.folders()
        if not previous_folders <= set(current_folders):
            return None
        return [folder for folder in current_folders if folder not in previous_folders]

    def read_added(self, since_version: Version) -> DataFrame:
        """Read the folders added after ``since_version``."""
        previous_folders = set(since_version.folders)
        return self.read_folders(
            [folder for folder in self.folders() if folder not in previous_folders]
        )

    def read(self, runs: RunRange | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to ``runs``. Later commits do not affect it."""
        df = self.read_folders(self.folders(runs))
        return df.filter(runs.condition()) if runs else df

    def read_folders(
        self, folders: Sequence[Folder], *partition_columns: str
    ) -> DataFrame:
        """Read staged or published folders, including any requested ``partition_columns``."""
        if not folders:
            return conform_to_schema(
                self.spark.range(0).limit(0),
                build_schema(self.schema, **dict.fromkeys(partition_columns, TEXT)),
            )
        reader = self.spark.read.schema(
            build_schema(self.schema, **{WRITE: TEXT, DAY: TEXT})
        )
        paths = [f"{self.location}/{folder.path}" for folder in folders]
        df = reader.option("basePath", self.location).parquet(*paths)
        return (
            df.select(*self.schema.names, *partition_columns)
            if partition_columns
            else df.drop(WRITE, DAY)
        )

    def file_sizes(self, folder: Folder) -> list[int]:
        """Return the size in bytes of each Parquet file in a folder, without opening the files."""
        return self._files.sizes(folder.path, ".parquet")

    def day_rows(self, folders: Sequence[Folder]) -> dict[str | None, int]:
        """Count the rows in ``folders`` per day. The key is None for an unpartitioned table."""
        counts_by_day = Counter()
        for row in self._by_folder(folders).count().collect():
            counts_by_day[row[DAY] if self.day_of else None] += row["count"]
        return dict(counts_by_day)

    def expose(self) -> None:
        """Register a temporary view named after the table, or drop it if the table does not exist.

        The registration is stored in the session config, so later commits in this session refresh the view.
        """
        self.spark.conf.set(self._view_setting, self.location)
        if self.exists():
            self.read().createOrReplaceTempView(self.name)
        else:
            self.spark.catalog.dropTempView(self.name)

    def superseded_folders(self) -> list[str]:
        """Return folder paths the current version does not reference. Do not call during a write."""
        stored_paths = self._files.names("", WRITE)
        if self.day_of:
            stored_paths = [
                f"{write}/{day}"
                for write in stored_paths
                for day in self._files.names(write, DAY)
            ]
        active_paths = {folder.path for folder in self.folders()}
        return [
            f"{self.location}/{path}"
            for path in stored_paths
            if path not in active_paths
        ]

    # Write operations

    def create(self) -> None:
        """Create the table if it does not exist."""
        self.publish()

    def append(self, rows: DataFrame, **notes) -> int:
        """Append ``rows`` to the table."""
        draft = self.write(rows)
        self.publish(add=draft.folders, **notes)
        return draft.rows

    def overwrite(self, rows: DataFrame, **notes) -> int:
        """Overwrite the table with ``rows``, which may be derived from its current contents."""
        draft = self.write(rows)
        self.publish(add=draft.folders, remove=self.folders(), **notes)
        return draft.rows

    def replace_runs(
        self, rows: DataFrame | Draft, runs: DataFrame | None = None, **notes
    ) -> int:
        """Overwrite the runs present in ``rows``, leaving all other runs unchanged.

        Pass ``runs`` explicitly if a run being replaced may have no new rows.
        """
        draft = rows if isinstance(rows, Draft) else self.write(rows)
        rewritten_folders, stale_folders = [], []
        if self.run_range():
            if runs is None:
                run_range = draft.runs
                runs = self.read_folders(draft.folders)
            else:
                run_range = RunRange.of(runs)
            if run_range:
                run_ids = runs.select("run_id").filter(run_range.condition())
                rewritten_folders, stale_folders = self._rewrite_without(
                    self.folders(run_range), run_ids
                )
        self.publish(
            add=draft.folders + rewritten_folders, remove=stale_folders, **notes
        )
        return draft.rows

    def upsert(self, rows: DataFrame, keys: Sequence[str], **notes) -> int:
        """Upsert ``rows`` on ``keys``. Assumes a key never moves between day partitions."""
        draft = self.write(rows)
        candidates = self.folders(days={folder.day for folder in draft.folders})
        rewritten_folders, stale_folders = [], []
        if candidates:
            new_keys = self.read_folders(draft.folders).select(*keys)
            rewritten_folders, stale_folders = self._rewrite_without(
                candidates, new_keys
            )
        self.publish(
            add=draft.folders + rewritten_folders, remove=stale_folders, **notes
        )
        return draft.rows

    def purge(self, runs: RunRange) -> None:
        """Delete ``runs`` from the table. Requires a non-null ``run_id`` in every row.

        Folders fully covered by the range are removed from the manifest without being read.
        """
        stale_folders = self.folders(runs)
        partial_matches = [
            folder for folder in stale_folders if not runs.covers(folder.runs)
        ]
        rewritten_folders = (
            self.write(
                self.read_folders(partial_matches).filter(~runs.condition())
            ).folders
            if partial_matches
            else []
        )
        self.publish(add=rewritten_folders, remove=stale_folders)

    def truncate(self) -> None:
        """Truncate the table if it exists."""
        self._save(self.exists(), [], {})

    def drop(self) -> None:
        """Drop the table if it exists."""
        self._save(False, [], {})

    # Write, audit, publish

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows, by day if partitioned, to produce fewer files. Skewed days are split."""
        if not self.day_of:
            return rows.hint("rebalance")
        return rows.withColumn(DAY, self._day()).hint("rebalance", DAY).drop(DAY)

    def write(self, rows: DataFrame) -> Draft:
        """Stage rows in a new folder without committing them."""
        write_id = uuid.uuid4().hex
        rows = conform_to_schema(rows, self.schema)
        has_run_id = "run_id" in self.schema.names
        observation = Observation()
        run_id = col("run_id") if has_run_id else lit(None).cast("long")
        rows = rows.observe(
            observation,
            count(lit(1)).alias("rows"),
            count(run_id).alias("with_run"),
            F.min(run_id).alias("first"),
            F.max(run_id).alias("last"),
        )
        partition_columns = [DAY] if self.day_of else []
        if self.day_of:
            # Sorting enables data skipping on Parquet statistics when filtering by run or time.
            sort_key = "run_id" if has_run_id else expr(self.day_of)
            rows = rows.withColumn(DAY, self._day()).sortWithinPartitions(DAY, sort_key)
        writer = rows.write.partitionBy(*partition_columns)
        writer.parquet(f"{self.location}/{WRITE}={write_id}", compression=COMPRESSION)

        row_count, non_null_count, first, last = (
            observation.get[name] for name in ("rows", "with_run", "first", "last")
        )
        runs = None if first is None else RunRange(first, last)
        days = [None] if row_count else []
        if self.day_of:
            days = [
                name.partition("=")[2]
                for name in self._files.names(f"{WRITE}={write_id}", DAY)
            ]
        draft = Draft([Folder(write_id, day, runs) for day in days], row_count, runs)
        return (
            self._with_own_runs(draft, has_nulls=non_null_count < row_count)
            if runs and len(days) > 1
            else draft
        )

    def publish(
        self, add: Sequence[Folder] = (), remove: Sequence[Folder] = (), **notes
    ) -> None:
        """Add and remove folders in a single atomic commit."""
        current = self.version()
        stale_folders = set(remove)
        if not stale_folders <= set(current.folders):
            raise RuntimeError(f"{self.location} was changed by another writer")
        folders = [folder for folder in current.folders if folder not in stale_folders]
        self._save(True, folders + list(add), current.notes | notes)

    def _with_own_runs(self, draft: Draft, has_nulls: bool) -> Draft:
        """Add per-day row counts to a draft and narrow each folder's run range to its own data.

        Falls back to a data scan when footer statistics are unsafe: Spark fails on a footer whose run IDs
        are all null, and it looks up statistics by column position, which a preceding nested column shifts.
        """
        from_footers = not has_nulls and self.schema.names[0] == "run_id"
        aggregates = count("*"), F.min("run_id"), F.max("run_id")
        day_stats = (
            self._by_folder(draft.folders, from_footers)
            .agg(*aggregates)
            .drop(WRITE)
            .collect()
        )
        ranges = {
            day: RunRange(first, last)
            for day, _, first, last in day_stats
            if first is not None
        }
        return draft._replace(
            folders=[
                folder._replace(runs=ranges.get(folder.day)) for folder in draft.folders
            ],
            day_rows={day: row_count for day, row_count, _, _ in day_stats},
        )

    def _by_folder(
        self, folders: Sequence[Folder], from_footers: bool = True
    ) -> GroupedData:
        """Group by the partition columns, the only grouping that Parquet aggregate pushdown supports."""
        table = self._in_footer_session if from_footers else self
        partition_columns = [WRITE, DAY] if self.day_of else [WRITE]
        return table.read_folders(folders, *partition_columns).groupBy(
            *partition_columns
        )

    @cached_property
    def _in_footer_session(self) -> Table:
        """This table in an aggregate pushdown session. Cached because executors recompile code per session."""
        return Table(
            build_footer_session(self.spark), self.location, self.schema, self.day_of
        )

    def _rewrite_without(
        self, candidates: list[Folder], keys_df: DataFrame
    ) -> tuple[list[Folder], list[Folder]]:
        """Rewrite the affected candidates without the rows matching ``keys_df``; return (new, old) folders."""
        stale_folders = self.folders_holding(
            candidates, lambda df: semi_join(df, keys_df, keys_df.columns)
        )
        if not stale_folders:
            return [], []
        retained_df = anti_join(
            self.read_folders(stale_folders), keys_df, keys_df.columns
        )
        return self.write(self.clustered(retained_df)).folders, stale_folders

    def _load(self, version_number: int) -> Version:
        manifest = json.loads(self._files.read_text(self._list_name(version_number)))
        folders = [
            Folder(write_id, day, runs and RunRange(*runs))
            for write_id, day, runs in manifest["folders"]
        ]
        return Version(version_number, manifest["exists"], folders, manifest["notes"])

    def _save(self, exists: bool, folders: list[Folder], notes: dict) -> None:
        current = self.version()
        if current != Version(current.number, exists, folders, notes):
            columns = self.schema.simpleString()
            manifest = {
                "exists": exists,
                "columns": columns,
                "folders": folders,
                "notes": notes,
            }
            self._files.create_text(
                self._list_name(current.number + 1), json.dumps(manifest)
            )
            if self.spark.conf.get(self._view_setting, None) == self.location:
                self.expose()

    def _day(self) -> Column:
        return to_date(expr(self.day_of))

    @staticmethod
    def _list_name(version_number: int) -> str:
        return f"_versions/{version_number:012d}.json"


class TableGroup:
    """Tables under a common base location, which defaults to a new, empty scratch path."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = configure_session(spark)
        self.location = location or new_scratch_path(spark, type(self).__name__)
        self.tables: dict[str, Table] = {}

    def table(self, name: str, schema: StructType, day_of: str | None = None) -> Table:
        """Register a table in the group and return it."""
        self.tables[name] = Table(self.spark, f"{self.location}/{name}", schema, day_of)
        return self.tables[name]
