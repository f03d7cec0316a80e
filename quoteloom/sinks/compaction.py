"""Compaction of the small files produced by frequent table writes."""

from collections import Counter, defaultdict

from quoteloom.sinks.table import Folder, Table, TableGroup

SMALL_FILE_BYTES = 16 * 2**20


def compact(table: Table, small_file_bytes: int = SMALL_FILE_BYTES) -> int:
    """Compact day partitions with a small average file size; return the number of rows rewritten.

    An unpartitioned table is treated as a single partition. The new files replace the old ones
    atomically, and only if every partition's row count is unchanged.
    """
    days = {
        day
        for day, stats in _get_file_stats_by_day(table, table.folders()).items()
        if stats["files"] > 1 and stats["bytes"] < stats["files"] * small_file_bytes
    }
    if not days:
        return 0
    stale_folders = table.folders(days=days)
    draft = table.write(table.clustered(table.read_folders(stale_folders)))
    if (draft.day_rows or table.day_rows(draft.folders)) != table.day_rows(
        stale_folders
    ):
        raise RuntimeError(
            f"compacting {table.location} changed row counts; the old files stay"
        )
    table.publish(add=draft.folders, remove=stale_folders)
    return draft.rows


def compact_all(group: TableGroup) -> dict[str, int]:
    """Compact every table in a group; return the number of rows rewritten per table."""
    return {name: compact(table) for name, table in group.tables.items()}


def _get_file_stats_by_day(
    table: Table, folders: list[Folder]
) -> dict[str | None, Counter]:
    """Return the file count (``files``) and total size (``bytes``) of ``folders`` per day."""
    stats_by_day = defaultdict(Counter)
    for folder in folders:
        sizes = table.file_sizes(folder)
        stats_by_day[folder.day].update(files=len(sizes), bytes=sum(sizes))
    return stats_by_day
