"""Tests for warehouse loading, idempotency, recovery and replay, using hand-computed results for four runs."""

import json
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull

from quoteloom.plans.cleaning import clean_quotes, clean_text_quotes
from quoteloom.plans.collect import collect, reprocess_run
from quoteloom.plans.extract import (
    extract_exchange_rates,
    extract_market_snapshots,
    land_market_pages,
)
from quoteloom.plans.facts import CHANGE, CHANGE_PERCENTAGE, CONVERTED_PRICE
from quoteloom.plans.landing import LandingArea
from quoteloom.plans.loading import (
    load_steps,
    replay_steps,
    run_steps,
    summarize_staged_runs,
    summary_steps,
)
from quoteloom.plans.rates import clean_rates, load_exchange_rates
from quoteloom.plans.staging import read_cleaned
from quoteloom.plans.tiers import append_tier_facts
from quoteloom.plans.warehouse import STAR_TABLES, Warehouse
from quoteloom.runs import RunRange
from quoteloom.schemas import MARKET_PAGES, RAW_QUOTES, RAW_RATES, TEXT_QUOTES
from quoteloom.sinks.table import Table
from quoteloom.sources.inputs import read_input, read_inputs
from quoteloom.streaming.collection import MarketCollection
from quoteloom.streaming.job import union_feeds
from tests import plain_rules as plain
from tests.support import (
    assert_rows_equal,
    at,
    collect_column,
    with_row_counter,
    create_df,
    read_input_rows,
    format_iso_utc,
    write_tables,
)

# (run ID, selling rate, rate time). Run 5's rate is for the wrong currency.
RATES = [
    (1, 1000, "09:50"),
    (2, 1010.005, "10:08"),
    (3, 1010.005, "10:08"),
    (4, 1020, "10:28"),
    (5, 1, "10:38"),
]
# (run ID, asset ID, price, market cap, market cap rank, quote time)
QUOTES = [
    (1, "a", 100, 2e12, 1, "09:59:30"),
    (1, "b", 0, 999999, 11, "09:58:00"),
    (2, "a", 110, 2.2e12, 1, "10:07:00"),
    (2, "b", 2, 1125, 10, "09:59:00"),
    (3, "a", 99, 1.98e12, 1, "10:01:00"),
    (3, "c", 5, None, None, "10:19:00"),
    (4, "a", 121, 2.42e12, 1, "10:29:00"),
    (5, "d", 7, 1, 1, "10:39:00"),
]
# (run ID, asset ID, price change, percentage change, peso price, market cap label)
EXPECTED_FACTS = {
    (
        1,
        "a",
        None,
        None,
        100000,
        "2.00T",
    ),  # The closer 10:08 rate has not been loaded yet
    (1, "b", None, None, 0, "1000.00K"),
    (
        2,
        "a",
        10,
        10,
        Decimal("111101.10"),
        "2.20T",
    ),  # The nearest rate is later than the quote
    (
        2,
        "b",
        2,
        None,
        2000,
        "1.12K",
    ),  # Baseline price is zero; the earlier of two equidistant rates is used
    (
        3,
        "a",
        -11,
        -10,
        Decimal("99990.99"),
        "1.98T",
    ),  # Late-arriving quotes are retained
    (3, "c", None, None, Decimal("5050.05"), "-"),
    (
        4,
        "a",
        11,
        10,
        123420,
        "2.42T",
    ),  # Baseline price is 110, not the late-arriving 99
}
EXPECTED_TIERS = {
    (1, "TOP 10", 2_000_000_000_000),
    (1, "TOP 10-20", 999_999),
    (2, "TOP 10", 2_200_000_001_125),
    (3, "TOP 10", 1_980_000_000_000),
    (3, "TOP +100", None),
    (4, "TOP 10", 2_420_000_000_000),
}


def run(run_id: int) -> dict:
    return {"run_id": run_id, "run_ts": at(hours=10, minutes=10 * run_id - 10)}


def records(run_id: int) -> list[dict]:
    fields = "id", "current_price", "market_cap", "market_cap_rank"
    return [
        dict(zip(fields, values), last_updated=f"2025-01-01T{time}Z")
        for quote_run_id, *values, time in QUOTES
        if quote_run_id == run_id
    ]


def make_response(run_id: int, body) -> dict:
    return run(run_id) | {
        "response_id": run_id,
        "page": 1,
        "status": 200,
        "body": json.dumps(body),
    }


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> str:
    rates = {
        run_id: {"moneda": "USD" if run_id < 5 else "EUR", "venta": rate}
        | dict.fromkeys(
            ["fechaActualizacion", "fecha_actualizacion"], f"2025-01-01T{time}:00Z"
        )
        for run_id, rate, time in RATES
    }
    quotes = [run(run_id) | record for run_id in rates for record in records(run_id)]
    failed_page = run(2) | {"response_id": 9, "page": 2, "status": 429}
    return write_tables(
        tmp_path_factory.mktemp("four_runs"),
        poll_runs=[
            run(run_id) | {"source_currency": "USD", "target_currency": "ARS"}
            for run_id in rates
        ],
        market_pages=[make_response(run_id, records(run_id)) for run_id in rates]
        + [failed_page],
        fx_responses=[make_response(run_id, rate) for run_id, rate in rates.items()],
        market_quotes=[
            quote | {"quote_id": quote_id} for quote_id, quote in enumerate(quotes)
        ],
        fx_quotes=[run(run_id) | rate for run_id, rate in rates.items()],
    )


def assert_fully_loaded(warehouse: Warehouse) -> None:
    def collect_unique_rows(table, *columns) -> set:
        rows = list(map(tuple, table.read().select(*columns).collect()))
        assert len(rows) == len(set(rows))
        return set(rows)

    derived_columns = (
        CHANGE,
        CHANGE_PERCENTAGE,
        CONVERTED_PRICE,
        "market_cap_short_number",
    )
    assert (
        collect_unique_rows(warehouse.fact_quotes, "run_id", "id", *derived_columns)
        == EXPECTED_FACTS
    )
    assert (
        collect_unique_rows(
            warehouse.fact_cap_tiers, "run_id", "ranking", "total_market_cap"
        )
        == EXPECTED_TIERS
    )
    assert collect_unique_rows(warehouse.dim_asset, "id", "first_run_id") == {
        ("a", 1),
        ("b", 1),
        ("c", 3),
    }
    assert collect_unique_rows(warehouse.fact_fx, "run_id", isnull("load_date")) == {
        (n, False) for n in (1, 2, 3, 4)
    }
    currencies = collect_unique_rows(
        warehouse.dim_currency, "currency_name", isnull("created_date")
    )
    assert currencies == {("US Dollar", False), ("Argentine Peso", False)}
    assert warehouse.stg_quotes.exists() and warehouse.stg_quotes.is_empty()


def get_table_versions(*groups) -> dict:
    return {
        name: table.version()
        for group in groups
        for name, table in group.tables.items()
    }


def test_collect_and_reprocess_run_are_idempotent(spark, inputs):
    landing = LandingArea(spark)
    warehouse = Warehouse(spark)
    row_counts = collect(spark, inputs, landing.location, warehouse.location)
    assert row_counts == {
        "raw_rates": 5,
        "raw_quotes": 8,
        "cleaned_rates": 4,
        "cleaned_quotes": 8,
        "fact_fx": 4,
        "stg_quotes": 7,
        "dim_asset": 3,
        "fact_quotes": 7,
        "fact_cap_tiers": 6,
    }
    assert_fully_loaded(warehouse)
    assert collect_column(landing.failed_pages.read().select("outcome")) == [
        "http_error"
    ]
    assert collect_column(landing.rejected_rates.read().select("outcome")) == [
        "wrong_currency"
    ]

    old_versions = get_table_versions(landing, warehouse)
    assert not any(
        collect(spark, inputs, landing.location, warehouse.location).values()
    )
    assert get_table_versions(landing, warehouse) == old_versions

    unaffected_rows = warehouse.fact_quotes.read().filter("run_id != 2").collect()
    assert reprocess_run(landing, warehouse, 2)["fact_quotes"] == 2
    assert_fully_loaded(warehouse)
    assert set(warehouse.fact_quotes.read().filter("run_id != 2").collect()) == set(
        unaffected_rows
    )


def test_load_resumes_after_each_step(spark, inputs):
    location = Warehouse(spark).location
    for step in ("fact_fx", "stg_quotes", "fact_quotes", "fact_cap_tiers", None):
        row_counts = run_steps(
            load_steps(Warehouse(spark, location), *read_cleaned(spark, inputs)), step
        )
        assert Warehouse(spark, location).fact_cap_tiers.is_empty() == (
            "fact_cap_tiers" not in row_counts
        )
    assert not row_counts.get("fact_quotes")
    assert_fully_loaded(Warehouse(spark, location))


def test_per_run_summary_matches_full_load_and_keeps_other_runs_staged(spark, inputs):
    warehouse = Warehouse(spark)
    run_steps(
        load_steps(warehouse, *read_cleaned(spark, inputs)), stop_after="stg_quotes"
    )
    for run_id, expected_staged_count in ((1, 5), (2, 3), (3, 1), (4, 0)):
        run_steps(summary_steps(warehouse, RunRange(run_id, run_id)))
        assert warehouse.stg_quotes.read().count() == expected_staged_count
    assert_fully_loaded(warehouse)


def test_micro_batch_is_scanned_once_per_feed(spark, inputs):
    job = MarketCollection(spark)
    landed_df = union_feeds(*read_inputs(spark, inputs, "market_quotes", "fx_quotes"))
    for batch_id, run_range in enumerate((RunRange(1, 2), RunRange(3, 5))):
        batch_df = landed_df.filter(run_range.condition())
        rows_read = spark.sparkContext.accumulator(0)
        job.update(with_row_counter(batch_df, rows_read), batch_id)
        assert rows_read.value == 2 * batch_df.count()
    assert_fully_loaded(job.warehouse)


def test_listing_new_staged_runs_requires_no_extra_scan(spark, inputs, monkeypatch):
    warehouse = Warehouse(spark)
    rows_read = spark.sparkContext.accumulator(0)
    run_steps(
        load_steps(warehouse, *read_cleaned(spark, inputs)), stop_after="stg_quotes"
    )
    run_steps(summary_steps(warehouse, RunRange(1, 1)))
    staged_df = warehouse.stg_quotes.read()
    monkeypatch.setattr(
        warehouse.stg_quotes,
        "read",
        lambda runs: with_row_counter(staged_df, rows_read),
    )
    run_steps(summary_steps(warehouse))
    # One scan each for assets, tiers, daily row counts, prices and the remaining fact columns.
    assert rows_read.value == 5 * staged_df.count()
    assert_fully_loaded(warehouse)


def test_streaming_load_handles_invalid_empty_and_replayed_batches(spark):
    job = MarketCollection(spark)
    rate = {"moneda": "USD", "venta": 10.0, "fecha_actualizacion": format_iso_utc(at())}
    # Run 2 has a null asset ID, run 3 a duplicate ID, run 4 no quotes, run 5 two rates and run 6 no rate.
    rates = [run(run_id) | rate for run_id in (1, 2, 3, 4, 5, 5, 7)] + [rate]
    quote_keys = (
        (1, "a"),
        (2, None),
        (3, "a"),
        (3, "a"),
        (3, ""),
        (5, "a"),
        (6, "a"),
        (7, "a"),
    )
    quotes = [run(run_id) | {"id": asset_id} for run_id, asset_id in quote_keys] + [
        {"id": "a"}
    ]
    quotes = [
        quote | {"quote_id": n, "current_price": float(n)}
        for n, quote in enumerate(quotes, 1)
    ]
    landed_df = union_feeds(
        create_df(spark, RAW_QUOTES, quotes), create_df(spark, RAW_RATES, rates)
    )
    batch_filters = (
        "run_id = 1",
        "false",
        "run_id BETWEEN 2 AND 6 OR run_id IS NULL",
        "run_id > 1",
    )
    for batch_id, condition in enumerate(batch_filters):
        job.update(landed_df.filter(condition), batch_id)

    facts = job.result().select("run_id", "id", CHANGE, CONVERTED_PRICE).collect()
    assert sorted(facts) == [
        (1, "a", None, 10),
        (3, "", None, 50),
        (3, "a", 2, 30),
        (7, "a", 5, 80),
    ]
    assert sorted(collect_column(job.warehouse.finished_runs.read())) == [1, 2, 3, 7]
    assert sorted(collect_column(job.warehouse.fact_cap_tiers.read())) == [1, 2, 3, 7]
    assert job.warehouse.stg_quotes.is_empty()


def test_load_after_reset_matches_fresh_load(spark, inputs, awkward_dir):
    warehouse = Warehouse(spark).take_over(
        awkward_dir, "fact_quotes", "fact_fx", "dim_asset", "dim_currency"
    )
    existing_rows = warehouse.fact_quotes.read().collect()
    run_steps(load_steps(warehouse, *read_cleaned(spark, awkward_dir)))
    facts_df = warehouse.fact_quotes.read()
    assert sorted(map(str, facts_df.filter("run_id IS NULL").collect())) == sorted(
        map(str, existing_rows)
    )
    table_names = "market_quotes", "fx_quotes", "stored_quotes", "stored_rates"
    expected = plain.load_runs_sequentially(
        *(read_input_rows(awkward_dir, name) for name in table_names)
    )
    assert_rows_equal(
        facts_df.filter("run_id IS NOT NULL AND load_date IS NOT NULL").drop(
            "load_date"
        ),
        expected,
    )

    warehouse.reset()
    versions_after_reset = get_table_versions(warehouse)
    warehouse.reset()
    assert get_table_versions(warehouse) == versions_after_reset
    run_steps(load_steps(warehouse, *read_cleaned(spark, inputs)))
    assert_fully_loaded(warehouse)


def test_landing_reuses_committed_runs_and_ignores_uncommitted_writes(spark):
    landing = LandingArea(spark)
    landing.raw_quotes.write(
        create_df(spark, RAW_QUOTES, [run(1) | {"id": "half written"}])
    )
    assert (
        land_market_pages(
            landing, create_df(spark, MARKET_PAGES, [make_response(1, records(1))])
        )
        == 2
    )

    existing_files = set(Path(landing.location).rglob("*"))
    refetched_page = make_response(1, [{"id": "changed"}])
    assert (
        land_market_pages(landing, create_df(spark, MARKET_PAGES, [refetched_page]))
        == 0
    )
    assert set(Path(landing.location).rglob("*")) == existing_files

    with_new_run_df = create_df(
        spark, MARKET_PAGES, [refetched_page, make_response(3, records(3))]
    )
    assert land_market_pages(landing, with_new_run_df) == 2
    quote_ids_df = landing.raw_quotes.read().select("quote_id", "id")
    assert dict(quote_ids_df.collect()) == {1: "a", 2: "b", 3: "a", 4: "c"}


def test_cleaning_rerun_replaces_rows_and_error_reports(spark):
    landing = LandingArea(spark)
    extreme_values = {
        "max_supply": 2.0**63,
        "ath": -1e20,
        "total_supply": -(2.0**63),
        "atl": float("nan"),
    }
    clean_quotes(
        landing,
        create_df(
            spark, RAW_QUOTES, [run(1) | extreme_values, run(2) | {"ath": float("inf")}]
        ),
    )
    oversized_df = landing.oversized_values.read().select("run_id", "field")
    assert set(map(tuple, oversized_df.collect())) == {
        (1, "max_supply"),
        (1, "ath"),
        (2, "ath"),
    }
    clean_quotes(
        landing, create_df(spark, RAW_QUOTES, [run(1) | {"roi": {"times": 2.5}}])
    )
    assert collect_column(landing.oversized_values.read().select("run_id")) == [2]
    assert dict(
        landing.cleaned_quotes.read().select("run_id", "roi.times").collect()
    ) == {1: 2.5, 2: None}

    clean_rates(landing, create_df(spark, RAW_RATES, [run(1) | {"moneda": "USD"}]))
    clean_rates(landing, create_df(spark, RAW_RATES, [run(1) | {"moneda": "USD"}] * 2))
    assert landing.cleaned_rates.is_empty()
    assert collect_column(landing.rejected_rates.read().select("outcome")) == [
        "row_count"
    ]


def test_landing_and_cleaning_abort_when_error_report_write_fails(
    spark, inputs, monkeypatch
):
    def fail_write(df):
        raise OSError("disk full")

    landing = LandingArea(spark)
    monkeypatch.setattr(landing.failed_pages, "write", fail_write)
    monkeypatch.setattr(landing.oversized_values, "write", fail_write)
    for step, table_name in (
        (land_market_pages, "market_pages"),
        (clean_quotes, "market_quotes"),
    ):
        with pytest.raises(OSError, match="disk full"):
            step(landing, read_input(spark, inputs, table_name))
    assert landing.raw_quotes.is_empty() and landing.cleaned_quotes.is_empty()


def test_rejected_text_run_reports_unparseable_values(spark):
    landing = LandingArea(spark)
    rows = [
        run(1) | {"market_cap": "1,5"},
        run(1) | {"market_cap": "2"},
        run(2) | {"market_cap": "3"},
    ]
    assert clean_text_quotes(landing, create_df(spark, TEXT_QUOTES, rows)) == 1
    unparseable_df = landing.junk_values.read().select("run_id", "field", "text")
    assert unparseable_df.collect() == [(1, "market_cap", "1,5")]


def test_runs_with_only_rate_and_tier_facts_remain_pending(spark, inputs, tmp_path):
    for job in (load_exchange_rates, append_tier_facts, summarize_staged_runs):
        job(spark, inputs, str(tmp_path))
    assert_fully_loaded(Warehouse(spark, str(tmp_path)))


def test_collect_resumes_load_interrupted_before_purge(spark, inputs, monkeypatch):
    landing = LandingArea(spark)
    warehouse = Warehouse(spark)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Table, "purge", None)
        collect(spark, inputs, landing.location, warehouse.location)
    collect(spark, inputs, landing.location, warehouse.location)
    assert_fully_loaded(warehouse)
    assert sorted(collect_column(warehouse.finished_runs.read())) == [1, 2, 3, 4]


def test_collect_scans_quotes_only_for_runs_with_new_data(
    spark, inputs, tmp_path, monkeypatch
):
    locations = f"{tmp_path}/landing", f"{tmp_path}/warehouse"
    scanned_ranges = set()
    original_read_folders = Table.read_folders

    def collect_with_pages(run_ids: set[int]) -> dict:
        tables = {
            name: read_input_rows(inputs, name)
            for name in ("poll_runs", "fx_responses", "market_pages")
        }
        tables["market_pages"] = [
            page for page in tables["market_pages"] if page["run_id"] in run_ids
        ]
        scanned_ranges.clear()
        return collect(spark, write_tables(tmp_path, **tables), *locations)

    def read_folders_spy(table, folders, *args):
        if table.name in ("raw_quotes", "cleaned_quotes", "stg_quotes"):
            scanned_ranges.update(folder.runs for folder in folders)
        return original_read_folders(table, folders, *args)

    monkeypatch.setattr(Table, "read_folders", read_folders_spy)
    assert collect_with_pages({1, 2, 3})["fact_quotes"] == 6
    assert collect_with_pages({1, 2, 3}) == {} and not scanned_ranges
    assert collect_with_pages({1, 2, 3, 4})["fact_quotes"] == 1 and scanned_ranges == {
        RunRange(4, 4)
    }
    assert_fully_loaded(Warehouse(spark, locations[1]))


def test_replay_rewrites_one_partition_and_catalog_stays_in_sync(spark, awkward_dir):
    warehouse = Warehouse(spark)
    cleaned_dfs = read_cleaned(spark, awkward_dir)
    Warehouse(spark, warehouse.location).expose()

    def get_catalog_row_counts() -> dict:
        return {
            name: spark.table(name).count()
            for name in STAR_TABLES
            if spark.catalog.tableExists(name)
        }

    run_steps(load_steps(warehouse, *cleaned_dfs))
    loaded_counts = get_catalog_row_counts()
    assert loaded_counts == {
        name: table.read().count() for name, table in warehouse.star_tables().items()
    }
    assert [name for name, row_count in loaded_counts.items() if not row_count] == [
        "stg_quotes"
    ]

    run_id = warehouse.fact_quotes.read().agg(F.max("run_id")).first()[0]
    fact_tables = warehouse.fact_quotes, warehouse.fact_fx, warehouse.fact_cap_tiers
    folders_before_replay = [set(table.folders()) for table in fact_tables]
    run_steps(replay_steps(warehouse, *cleaned_dfs, run_id))
    for table, old_folders in zip(fact_tables, folders_before_replay):
        (day,) = {folder.day for folder in table.folders(RunRange(run_id, run_id))}
        assert {folder.day for folder in old_folders ^ set(table.folders())} == {
            day
        } and len(old_folders) > 5
    assert get_catalog_row_counts() == loaded_counts
    reopened_df = Warehouse(spark.newSession(), warehouse.location).sql(
        "SELECT * FROM fact_fx"
    )
    assert (reopened_df.count(), reopened_df.schema) == (
        loaded_counts["fact_fx"],
        warehouse.fact_fx.schema,
    )

    warehouse.reset()
    assert get_catalog_row_counts() == dict.fromkeys(STAR_TABLES[:4], 0)


@pytest.mark.parametrize(
    "job", [extract_market_snapshots, extract_exchange_rates], ids=["market", "rates"]
)
def test_extract_returns_only_newly_landed_runs(spark, inputs, tmp_path, job):
    for run_ids, new_run_ids in (({1, 2}, {1, 2}), ({1, 2}, set()), ({1, 2, 3}, {3})):
        table_names = "poll_runs", "market_pages", "fx_responses"
        tables = {
            name: [
                row for row in read_input_rows(inputs, name) if row["run_id"] in run_ids
            ]
            for name in table_names
        }
        assert (
            set(
                collect_column(
                    job(spark, write_tables(tmp_path, **tables), f"{tmp_path}/landing")
                )
            )
            == new_run_ids
        )
