"""Tests for table writes, compaction, CSV export and the SQL database sink."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, raise_error, when

from quoteloom.runs import RunRange
from quoteloom.schemas import RAW_QUOTES, RUN, TEXT, build_schema
from quoteloom.session import configure_session
from quoteloom.sinks.compaction import compact
from quoteloom.sinks.csv_export import export_csv, read_csv_export
from quoteloom.sinks.table import Table
from tests.support import assert_rows_equal, at, collect_column, create_df, rows_scanned

NOTES_SCHEMA = build_schema(RUN, note=TEXT)
PUBLISHED_SCHEMA = (
    "run_id long, quote_id long, name string, price decimal(38,18), time timestamp_ntz"
)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "notes"), NOTES_SCHEMA, day_of="run_ts")


@pytest.fixture
def notes(spark):
    """Return a factory that builds a DataFrame from labels such as ``12a`` (run 12, day offset 1)."""

    def create_notes_df(*labels: str):
        return create_df(
            spark,
            NOTES_SCHEMA,
            [(int(label[:-1]), at(days=int(label[0])), label) for label in labels],
        )

    return create_notes_df


def stored(table: Table) -> list[str]:
    reopened = Table(table.spark, table.location, table.schema, table.day_of)
    return sorted(collect_column(reopened.read().select("note")))


def test_replace_runs_rewrites_only_affected_partition(table, notes):
    table.append(notes("11a", "11b", "12a", "21a"))
    unaffected_folders = table.folders(days={"2025-01-03"})
    assert table.replace_runs(notes("11c", "31a")) == 2
    assert stored(table) == ["11c", "12a", "21a", "31a"]
    assert (
        unaffected_folders and table.folders(days={"2025-01-03"}) == unaffected_folders
    )
    assert [Path(path).name for path in table.superseded_folders()] == [
        "folder_day=2025-01-02"
    ]


def test_replace_runs_with_empty_input_deletes_run(table, notes):
    table.append(notes("11a", "12a"))
    table.replace_runs(notes(), runs=notes("11a"))
    assert stored(table) == ["12a"]


def test_purge_preserves_other_runs(table, notes):
    table.append(notes("11a", "12a"))
    table.append(notes("13a", "21a"))
    table.purge(RunRange(11, 13))
    assert stored(table) == ["21a"]
    assert table.run_range() == (21, 21)


def test_read_prunes_files_outside_run_range(table, notes):
    table.append(notes("11a"))
    table.append(notes("12a"))
    assert len(table.read(RunRange(12, 12)).inputFiles()) == 1


def test_failed_write_leaves_table_unchanged(table, notes):
    table.append(notes("11a"), mark="first")
    failing_df = notes("21a", "31a").withColumn(
        "note", when(col("run_id") == 31, raise_error("lost"))
    )
    with pytest.raises(Exception, match="lost"):
        table.overwrite(failing_df.repartition(2), mark="second")
    table.write(notes("41a"))
    assert (stored(table), table.note("mark")) == (["11a"], "first")


def test_task_retries_do_not_drop_or_duplicate_rows(spark, table):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    df = spark.range(50_000, numPartitions=2).selectExpr(
        "id AS run_id", "timestamp_seconds(id * 9) run_ts"
    )
    assert table.append(df.mapInArrow(fail_on_first_attempt, df.schema)) == 50_000
    assert table.read().count() == table.read().distinct().count() == 50_000


def test_publish_detects_concurrent_write_conflict(table, notes):
    table.append(notes("11a"))
    stale_folders = table.folders()
    table.overwrite(notes("12a"))
    with pytest.raises(RuntimeError, match="another writer"):
        table.publish(remove=stale_folders)


def test_truncate_and_drop_are_idempotent(table, notes):
    table.append(notes("11a"))
    for operation, should_exist in ((table.truncate, True), (table.drop, False)):
        operation()
        version = table.version()
        operation()
        assert (table.version(), table.exists(), stored(table)) == (
            version,
            should_exist,
            [],
        )
    assert table.read().dtypes == notes().dtypes


def test_compaction_writes_one_file_per_day_and_preserves_run_filtering(table, notes):
    for labels in (("11a", "21a"), ("12a", "12a"), ("13a",)):
        table.append(notes(*labels))
    assert compact(table) == 4
    assert len(table.read().inputFiles()) == 2
    assert stored(table) == ["11a", "12a", "12a", "13a", "21a"]
    assert table.read(RunRange(12, 12)).count() == 2
    assert compact(table) == 0


def test_compaction_aborts_on_row_loss(table, notes, monkeypatch):
    table.append(notes("11a"))
    table.append(notes("12a"))
    monkeypatch.setattr(table, "clustered", lambda df: df.limit(1))
    with pytest.raises(RuntimeError, match="row counts"):
        compact(table)
    assert stored(table) == ["11a", "12a"]


@pytest.mark.parametrize(
    "damage",
    [
        lambda df: df.filter("run_id < 0"),
        lambda df: df.filter("run_id < 20"),
        lambda df: df.filter("run_id != 11").union(df.filter("run_id = 21")),
    ],
    ids=["all lost", "one day lost", "same total"],
)
def test_compaction_validates_row_counts_per_day(table, notes, monkeypatch, damage):
    table.append(notes("11a", "21a"))
    table.append(notes("12a", "22a"))
    monkeypatch.setattr(table, "clustered", damage)
    with pytest.raises(RuntimeError, match="row counts"):
        compact(table)
    assert stored(table) == ["11a", "12a", "21a", "22a"]


@pytest.mark.parametrize("day_of, footers", [("run_ts", [2, 2, 2, 4]), (None, [1, 2])])
def test_run_ranges_and_row_counts_read_one_footer_per_file(
    spark, tmp_path, monkeypatch, day_of, footers
):
    table = Table(spark, str(tmp_path), NOTES_SCHEMA, day_of)
    df = create_df(
        spark,
        NOTES_SCHEMA,
        [(run_id, at(days=run_id // 50), "a") for run_id in range(100)],
    ).coalesce(1)
    collected_dfs = []
    original_collect = type(df).collect
    monkeypatch.setattr(
        type(df),
        "collect",
        lambda result: collected_dfs.append(result) or original_collect(result),
    )
    table.append(df)
    table.append(df)
    assert compact(table) == 200
    assert sorted(map(rows_scanned, collected_dfs)) == footers


@pytest.mark.parametrize("order", [list, reversed], ids=["run first", "struct first"])
def test_partition_statistics_are_independent_of_file_layout(spark, tmp_path, order):
    columns = order(
        [
            "id AS run_id",
            "timestamp_seconds(id * 86.4) AS run_ts",
            "(-id, -id, -id) AS nested",
        ]
    )
    session = configure_session(spark.newSession())
    session.conf.set("parquet.block.size", "1024")
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    df = session.range(2000, numPartitions=3).selectExpr(*columns)
    table = Table(session, str(tmp_path), df.schema, day_of="run_ts")
    table.append(df)
    assert all(
        pq.read_metadata(file).num_row_groups > 1
        for file in tmp_path.rglob("*.parquet")
    )
    assert table.day_rows(table.folders()) == {"1970-01-01": 1000, "1970-01-02": 1000}
    assert [folder.runs for folder in table.folders()] == [(0, 999), (1000, 1999)]


def test_reading_footers_leaves_session_config_unchanged(spark, table, notes):
    original_conf = spark.conf.getAll
    table.append(notes("11a", "12a", "21a"))
    assert table.day_rows(table.folders()) == {"2025-01-02": 2, "2025-01-03": 1}
    assert spark.conf.getAll == original_conf
    assert (
        spark.sparkContext.emptyRDD().toDF(NOTES_SCHEMA).sparkSession.conf.getAll
        == original_conf
    )


def test_compaction_does_not_read_skipped_partitions(table, notes):
    table.append(notes("11a", "21a"))
    table.append(notes("12a"))
    (file,) = Path(table.location).glob("*/folder_day=2025-01-03/*.parquet")
    # Deliberately corrupt the file so that any attempt to read it fails.
    file.write_bytes(b"not Parquet")
    assert compact(table, small_file_bytes=10) == 0
    assert compact(table) == 2


def test_compaction_preserves_nulls_and_duplicates(spark, table):
    assert compact(table) == 0
    edge_case_rows = [
        (None, at(days=0), "a"),
        (None, at(days=1), ""),
        (0, at(days=1), None),
        (7, at(days=2), "a"),
    ]
    for _ in range(2):
        table.append(create_df(spark, NOTES_SCHEMA, edge_case_rows))
    assert compact(table) == 8
    assert_rows_equal(
        table.read(), [dict(zip(NOTES_SCHEMA.names, row)) for row in edge_case_rows * 2]
    )
    assert [folder.runs for folder in table.folders()] == [None, (0, 0), (7, 7)]


def test_csv_files_start_with_bom_and_header(spark, tmp_path):
    quotes = [{"run_id": day, "run_ts": at(days=day), "name": "ñ"} for day in (0, 0, 1)]
    assert export_csv(create_df(spark, RAW_QUOTES, quotes), str(tmp_path / "out"))
    files = list(tmp_path.glob("out/currency=usd/*/*.csv"))
    assert {file.parent.name for file in files} == {
        "export_day=2025-01-01",
        "export_day=2025-01-02",
    }
    for file in files:
        assert file.read_bytes().startswith(
            b"\xef\xbb\xbf" + ",".join(RAW_QUOTES.names).encode() + b"\n"
        )


def test_empty_export_writes_no_files(spark, tmp_path):
    assert not export_csv(create_df(spark, RAW_QUOTES, []), str(tmp_path / "out"))
    assert not list(tmp_path.iterdir())


def test_export_empty_check_stops_at_first_non_empty_partition(spark, tmp_path):
    observation = Observation()
    df = spark.range(8, numPartitions=8).selectExpr(
        "id AS run_id", "timestamp_seconds(id) AS run_ts"
    )
    assert export_csv(
        df.observe(observation, count("*").alias("rows")), str(tmp_path / "out")
    )
    assert observation.get == {"rows": 1}


def test_export_includes_nulls_and_duplicates_after_empty_partitions(spark, tmp_path):
    edge_case_rows = [(None, None, None), (1, at(), "a"), (1, at(), "a")]
    df = spark.createDataFrame(
        spark.sparkContext.parallelize([], 6), NOTES_SCHEMA
    ).union(create_df(spark, NOTES_SCHEMA, edge_case_rows))
    assert not export_csv(df.filter("run_id > 1"), str(tmp_path / "out"))
    assert export_csv(df, str(tmp_path / "out"))
    exported_df = read_csv_export(spark, str(tmp_path / "out"), NOTES_SCHEMA).select(
        NOTES_SCHEMA.names
    )
    assert_rows_equal(
        exported_df, [dict(zip(NOTES_SCHEMA.names, row)) for row in edge_case_rows]
    )


def make_published_row(run_id: int, quote_id: int, name: str | None) -> dict:
    price = Decimal("-99999999999999999999.000000000000000001")
    time = datetime(2025, 3, 9, 2, 30, 0, 1)
    return {
        "run_id": run_id,
        "quote_id": quote_id,
        "name": name,
        "price": price,
        "time": time,
    }
