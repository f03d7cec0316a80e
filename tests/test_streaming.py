"""Tests that streaming results are unaffected by micro-batch boundaries, compaction, restarts and replays."""

import random
from collections.abc import Iterable
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from quoteloom.runs import RunRange
from quoteloom.schemas import RAW_RATES
from quoteloom.sinks.files import Files
from quoteloom.sinks.table import Table
from quoteloom.sources.inputs import INPUT_SCHEMAS, stream_input
from quoteloom.streaming.changes import (
    DistinctQuotes,
    PriceAlerts,
    RateChanges,
    stream_rate_changes,
)
from quoteloom.streaming.inbox import RunInbox
from quoteloom.streaming.job import union_feeds
from quoteloom.streaming.pages import PageTierTotals
from quoteloom.streaming.pricing import LivePesoPrices
from quoteloom.streaming.state import get_time_ranges
from quoteloom.streaming.windows import HourlyCandles, QuoteSessions, SlidingRanges
from tests.support import (
    assert_rows_equal,
    at,
    collect_column,
    create_df,
    group_rows,
    read_input_rows,
    format_iso_utc,
    rows_scanned,
    run_duckdb_query,
    write_tables,
)


def shuffled(rows: list[dict]) -> list[list[dict]]:
    random.Random(1).shuffle(rows)
    return [rows[5::2], rows[:5], rows[6::2]]


def in_run_order(rows: list[dict]) -> list[list[dict]]:
    runs = [run_rows for _, run_rows in sorted(group_rows(rows, "run_id").items())]
    return [sum(batch_runs, []) for batch_runs in (runs[:90], runs[90:91], runs[91:])]


STREAM_CASES = [
    (PriceAlerts, "stream_price_alerts", ["market_quotes"], in_run_order),
    (RateChanges, "stream_rate_changes", ["fx_quotes"], in_run_order),
    (DistinctQuotes, "stream_distinct_quotes", ["market_quotes"], shuffled),
    (HourlyCandles, "stream_hourly_candles", ["market_quotes"], shuffled),
    (SlidingRanges, "stream_sliding_ranges", ["market_quotes"], shuffled),
    (QuoteSessions, "stream_quote_sessions", ["market_quotes"], shuffled),
    (PageTierTotals, "stream_page_tier_totals", ["market_pages"], shuffled),
    (
        LivePesoPrices,
        "stream_live_peso_prices",
        ["market_quotes", "fx_quotes"],
        shuffled,
    ),
]


@pytest.mark.parametrize(
    "job, name, tables, cut", STREAM_CASES, ids=[case[1] for case in STREAM_CASES]
)
def test_results_match_reference_across_batches_restarts_and_crashes(
    spark, awkward_dir, tmp_path, monkeypatch, job, name, tables, cut
):
    monkeypatch.setattr(job, "batches_per_compaction", 2)
    batches_by_table = {
        table: cut(read_input_rows(awkward_dir, table)) for table in tables
    }

    def write_batch(batch_index: int) -> None:
        for table in tables:
            df = create_df(
                spark, INPUT_SCHEMAS[table], batches_by_table[table][batch_index]
            )
            df.coalesce(1).write.parquet(f"{tmp_path}/{table}.parquet", mode="append")

    def restart_job():
        streams = [stream_input(spark, str(tmp_path), table) for table in tables]
        return job(spark, f"{tmp_path}/job").catch_up(
            union_feeds(*streams) if streams[1:] else streams[0]
        )

    for batch_index in (0, 1):
        write_batch(batch_index)
        restart_job()

    # Crash the final micro-batch once after the commit to each of the job's tables.
    original_publish = Table.publish
    crashed_locations = set()

    def publish_and_crash(table, *args, **kwargs):
        original_publish(table, *args, **kwargs)
        if table.location not in crashed_locations:
            crashed_locations.add(table.location)
            raise RuntimeError("power cut")

    monkeypatch.setattr(Table, "publish", publish_and_crash)
    write_batch(2)
    while len(crashed_locations) < len(job(spark).tables):
        with pytest.raises(StreamingQueryException, match="power cut"):
            restart_job()
    assert_rows_equal(restart_job(), run_duckdb_query(awkward_dir, name))


@pytest.mark.parametrize(
    "job", [HourlyCandles, SlidingRanges, QuoteSessions, LivePesoPrices]
)
def test_micro_batch_prunes_state_partitions_and_writes_incrementally(
    spark, monkeypatch, job
):
    def make_batch(hours: Iterable[float], asset_count: int):
        timestamps = [format_iso_utc(at(hours=hour)) for hour in hours]
        quotes = [
            {
                "quote_id": quote_id,
                "id": str(asset_id),
                "last_updated": ts,
                "current_price": quote_id,
            }
            for ts in timestamps
            for asset_id, quote_id in zip(range(asset_count), quote_ids)
        ]
        rates = [
            {"run_id": 1, "moneda": "USD", "venta": 2, "fecha_actualizacion": ts}
            for ts in timestamps
        ]
        feeds = create_df(spark, INPUT_SCHEMAS["market_quotes"], quotes), create_df(
            spark, RAW_RATES, rates
        )
        return streaming_job.prepare(union_feeds(*feeds))

    streaming_job = job(spark)
    quote_ids = count(1)
    original_read_folders = Table.read_folders
    streaming_job.update(make_batch(range(28 * 24), asset_count=20), 0)
    for batch_id, hour, asset_count in ((1, 28 * 24 - 2.9, 20), (2, 12.1, 1)):
        old_versions, scanned_folders = {
            table: table.version() for table in streaming_job.tables.values()
        }, []
        with monkeypatch.context() as patch:
            patch.setattr(
                Table,
                "read_folders",
                lambda *args: scanned_folders.extend(args[1])
                or original_read_folders(*args),
            )
            streaming_job.update(make_batch([hour], asset_count), batch_id)
        # A session starting on the batch's day can end on any later day; those files are skipped using statistics.
        assert job is QuoteSessions or {folder.day for folder in scanned_folders} == {
            str(at(hours=hour).date())
        }
        assert all(
            set(version.folders) <= set(table.folders())
            for table, version in old_versions.items()
        )
        assert (
            0
            < sum(
                table.read_added(version).count()
                for table, version in old_versions.items()
            )
            <= 22 * asset_count
        )


def test_late_quote_skips_later_sessions_and_compaction_drops_superseded_rows(spark):
    def process_batch(batch_id: int, minutes: Iterable[int]) -> None:
        quotes = [("a", at(minutes=minute)) for minute in minutes]
        job.update(
            create_df(spark, "id string, last_updated timestamp_ntz", quotes), batch_id
        )

    job = QuoteSessions(spark)
    process_batch(0, range(0, 28 * 24 * 60, 60))
    late_quote_df = create_df(spark, "time timestamp_ntz", [(at(minutes=30),)])
    affected_sessions_df = job.sessions.during(
        get_time_ranges(late_quote_df, "time", job.gap)
    )
    assert (
        len(affected_sessions_df.collect()) == 2
        and rows_scanned(affected_sessions_df) == 24
    )
    process_batch(1, [30])
    assert (job.result().count(), job.sessions.table.read().count()) == (671, 675)
    job.compact()
    assert job.result().count() == job.sessions.table.read().count() == 671


def test_partially_delivered_run_is_not_streamed(spark, tmp_path, monkeypatch):
    inbox = RunInbox(spark, str(tmp_path), RAW_RATES)
    rate = {
        "run_id": 1,
        "moneda": "USD",
        "venta": 1.0,
        "fecha_actualizacion": "2025-01-01T00:00:00Z",
    }
    with monkeypatch.context() as patch:
        patch.setattr(Files, "rename", lambda *_: None)
        inbox.deliver(create_df(spark, RAW_RATES, [rate]), RunRange(1, 1))
    job = RateChanges(spark)
    assert job.catch_up(inbox.stream()).count() == 0
    inbox.deliver(create_df(spark, RAW_RATES, [rate]), RunRange(1, 1))
    assert job.catch_up(inbox.stream()).count() == 1


def test_restarted_job_processes_only_new_runs(spark, awkward_dir, tmp_path):
    initial_dir = write_tables(
        tmp_path, fx_quotes=in_run_order(read_input_rows(awkward_dir, "fx_quotes"))[0]
    )
    stream_rate_changes(spark, initial_dir, f"{tmp_path}/job")
    changes_df = stream_rate_changes(spark, awkward_dir, f"{tmp_path}/job")
    assert_rows_equal(changes_df, run_duckdb_query(awkward_dir, "stream_rate_changes"))


def test_active_query_processes_new_files(spark, tmp_path):
    def write_quote(price: float) -> None:
        quote = {
            "id": "a",
            "last_updated": "2025-01-01T00:00:00Z",
            "current_price": price,
        }
        df = create_df(spark, INPUT_SCHEMAS["market_quotes"], [quote])
        df.write.parquet(f"{tmp_path}/market_quotes.parquet", mode="append")

    write_quote(1.0)
    job = DistinctQuotes(spark)
    query = job.start(
        stream_input(spark, str(tmp_path), "market_quotes"), every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_quote(1.0)
        write_quote(2.0)
        # Wait twice: the first call can return early if an in-flight trigger has already listed the directory.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(collect_column(job.result().select("current_price"))) == [1.0, 2.0]
