"""Test the table state after maintenance jobs run, in addition to the reports they return."""

from decimal import Decimal
from functools import partial

import pytest

from quoteloom.operators.nearest import join_nearest
from quoteloom.plans.dimensions import insert_new_currencies
from quoteloom.plans.facts import (
    CONVERTED_PRICE,
    rebuild_quote_facts,
    rebuild_quote_history,
)
from quoteloom.plans.latest import (
    keeping_latest_quotes,
    merge_latest,
    refresh_latest_quotes,
)
from quoteloom.plans.loading import summarize_staged_runs
from quoteloom.plans.maintenance import (
    dedupe_facts,
    restate_converted_prices,
    restate_prices,
)
from quoteloom.plans.rates import load_exchange_rates
from quoteloom.plans.staging import insert_new_assets, load_quote_staging, read_staged
from quoteloom.plans.tiers import append_tier_facts
from quoteloom.plans.warehouse import Warehouse
from quoteloom.quality.quotes import quarantine_quotes
from quoteloom.schemas import FACT_FX, FACT_QUOTES, LATEST_QUOTES, STORED_QUOTES
from quoteloom.sinks.compaction import compact
from quoteloom.sources.inputs import read_input
from tests.support import (
    assert_rows_equal,
    at,
    collect_column,
    create_df,
    collect_rows,
    run_duckdb_query,
)


def test_restate_prices_updates_only_rate_and_converted_price(spark, awkward_dir):
    warehouse, (staged_df, rates_df) = Warehouse(spark), read_staged(spark, awkward_dir)
    rebuild_quote_facts(warehouse, staged_df, rates_df)
    assert (
        warehouse.unidentified_quotes.read().count()
        == staged_df.filter("id IS NULL").count()
        > 0
    )
    before = collect_rows(warehouse.fact_quotes.read())
    changes = {
        (row["run_id"], row["id"]): {
            "exchange_rate_date": row["new_rate_date"],
            "exchange_rate": row["new_rate"],
            CONVERTED_PRICE: row["new_price_ars"],
        }
        for row in collect_rows(restate_prices(warehouse, rates_df))
    }
    assert 0 < len(changes) < len(before)
    expected = [fact | changes.get((fact["run_id"], fact["id"]), {}) for fact in before]
    assert_rows_equal(warehouse.fact_quotes.read(), expected)
    assert restate_prices(warehouse, rates_df).isEmpty()


@pytest.mark.parametrize("broadcast_marks", [100, 0])
def test_restate_prices_rewrites_only_changed_partition_in_one_write(
    spark, monkeypatch, broadcast_marks
):
    patched_join = partial(join_nearest, broadcast_marks=broadcast_marks)
    monkeypatch.setattr("quoteloom.plans.maintenance.join_nearest", patched_join)
    old = {
        "exchange_rate_date": at(),
        "exchange_rate": Decimal(10),
        CONVERTED_PRICE: Decimal(20),
    }
    new = {
        "exchange_rate_date": at(days=1),
        "exchange_rate": Decimal(11),
        CONVERTED_PRICE: Decimal(22),
    }
    quotes = [
        (0, "a", at()),
        (1, "a", at(hours=23)),
        (1, "b", at(hours=12)),
        (1, "c", None),
    ]
    facts = [
        old
        | dict(
            run_id=day,
            run_ts=at(days=day),
            id=asset_id,
            last_updated=ts,
            current_price_usd=Decimal(2),
        )
        for day, asset_id, ts in quotes
    ]
    currency_pair = {"source_currency_id": "USD", "target_currency_id": "ARS"}
    warehouse = Warehouse(spark)
    rates_df = create_df(spark, FACT_FX, [currency_pair | old, currency_pair | new])
    table = warehouse.fact_quotes
    assert restate_prices(warehouse, rates_df).isEmpty()
    table.append(create_df(spark, FACT_QUOTES, facts))
    before = collect_rows(table.read().orderBy("run_id", "id"))
    unchanged_dirs = table.folders(days=["2025-01-01"])
    assert restate_prices(warehouse, rates_df).select("run_id", "id").collect() == [
        (1, "a")
    ]
    assert_rows_equal(table.read(), [before[0], before[1] | new, *before[2:]])
    assert table.folders(days=["2025-01-01"]) == unchanged_dirs
    assert len(table.folders(days=["2025-01-02"])) == 1


def test_restating_loaded_warehouse_preserves_history(spark, awkward_dir, tmp_path):
    summarize_staged_runs(spark, awkward_dir, str(tmp_path))
    fact_table = Warehouse(spark, str(tmp_path)).fact_quotes
    before = collect_rows(fact_table.read())
    changes = collect_rows(restate_converted_prices(spark, awkward_dir, str(tmp_path)))
    assert changes and any(fact["run_id"] is None for fact in before)
    for row in changes:
        old_gap, new_gap = (
            abs(row[name] - row["last_updated"])
            for name in ("old_rate_date", "new_rate_date")
        )
        assert new_gap <= old_gap
    assert_rows_equal(
        fact_table.read().drop("exchange_rate", "exchange_rate_date", CONVERTED_PRICE),
        before,
    )
    assert restate_converted_prices(spark, awkward_dir, str(tmp_path)).isEmpty()


def test_rebuild_matches_reference_when_rates_exceed_broadcast_threshold(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(
        "quoteloom.plans.facts.join_nearest", partial(join_nearest, broadcast_marks=0)
    )
    assert_rows_equal(
        rebuild_quote_history(spark, awkward_dir),
        run_duckdb_query(awkward_dir, "rebuild_quote_history"),
    )


def test_dedupe_facts_removes_stored_duplicates_in_one_run(spark, awkward_dir):
    warehouse = Warehouse(spark).take_over(awkward_dir, "fact_quotes")
    assert max(collect_column(dedupe_facts(warehouse).select("copies"))) > 1
    stored_df = warehouse.fact_quotes.read().select(STORED_QUOTES.names)
    assert_rows_equal(stored_df, run_duckdb_query(awkward_dir, "dedupe_stored_facts"))
    assert max(collect_column(dedupe_facts(warehouse).select("copies"))) == 1


def make_quote(run_id: int, hour: int) -> dict:
    return {
        "id": "a",
        "run_id": run_id,
        "last_updated": at(hours=hour),
        "load_date": at(),
    }


def test_merge_latest_is_idempotent_and_order_independent(spark):
    table = Warehouse(spark).latest_quotes
    for run_id, hour in ((2, 5), (3, 4), (1, 5), (2, 5)):
        merge_latest(table, create_df(spark, LATEST_QUOTES, [make_quote(run_id, hour)]))
    assert collect_column(table.read().select("run_id")) == [2]


def test_latest_quotes_refresh_incrementally_without_full_scan(spark, monkeypatch):
    warehouse = Warehouse(spark)
    fact_table = warehouse.fact_quotes

    def write_and_get_latest_run(write, run_id: int, hour: int) -> int:
        write(create_df(spark, LATEST_QUOTES, [make_quote(run_id, hour)]))
        return refresh_latest_quotes(warehouse).first().run_id

    assert write_and_get_latest_run(fact_table.append, 1, hour=1) == 1
    with monkeypatch.context() as no_full_scan:
        no_full_scan.setattr(fact_table, "read", None)
        assert write_and_get_latest_run(fact_table.append, 2, hour=2) == 2
        with keeping_latest_quotes(warehouse):
            assert compact(fact_table) == 2
        assert write_and_get_latest_run(fact_table.append, 3, hour=3) == 3
    assert write_and_get_latest_run(fact_table.replace_runs, 3, hour=0) == 2


@pytest.mark.parametrize(
    "job",
    [load_exchange_rates, load_quote_staging, insert_new_assets, append_tier_facts],
    ids=lambda job: job.__name__,
)
def test_load_jobs_are_idempotent(spark, awkward_dir, tmp_path, job):
    first_rows = collect_rows(job(spark, awkward_dir, str(tmp_path)))
    assert_rows_equal(job(spark, awkward_dir, str(tmp_path)), first_rows)


def test_currencies_are_not_flagged_as_new_on_reload(spark, awkward_dir, tmp_path):
    first_rows = collect_rows(insert_new_currencies(spark, awkward_dir, str(tmp_path)))
    reloaded_df = insert_new_currencies(spark, awkward_dir, str(tmp_path))
    assert_rows_equal(reloaded_df, [row | {"is_new": False} for row in first_rows])


def test_union_of_valid_and_quarantined_quotes_equals_input(
    spark, awkward_dir, tmp_path
):
    quotes_df = read_input(spark, awkward_dir, "market_quotes")
    valid_df, quarantined_df = quarantine_quotes(quotes_df, f"{tmp_path}/checked")
    union_df = valid_df.unionByName(quarantined_df.drop("reasons"))
    assert not valid_df.isEmpty() and not quarantined_df.isEmpty()
    assert (
        union_df.exceptAll(quotes_df).isEmpty()
        and quotes_df.exceptAll(union_df).isEmpty()
    )
