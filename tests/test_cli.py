"""Test the CLI on a single run polled from local files that stub the feeds."""

import io
import json
from contextlib import redirect_stdout
from decimal import Decimal
from pathlib import Path

import pytest

from quoteloom.cli import main
from quoteloom.plans.facts import CONVERTED_PRICE
from quoteloom.plans.warehouse import Warehouse
from quoteloom.streaming.changes import DistinctQuotes
from quoteloom.streaming.collection import LANDED_RUNS
from quoteloom.streaming.inbox import RunInbox
from quoteloom.streaming.job import split_feeds
from tests.support import at, collect_column, write_tables

QUOTES_PAYLOAD = [
    {
        "id": "a",
        "current_price": 100,
        "market_cap_rank": 1,
        "last_updated": "2025-01-01T09:59:30Z",
    },
    {
        "id": "b",
        "current_price": 0,
        "market_cap_rank": 11,
        "last_updated": "2025-01-01T09:58:00Z",
    },
]
RATE_PAYLOAD = {
    "moneda": "USD",
    "venta": 2,
    "fechaActualizacion": "2025-01-01T09:50:00Z",
}


def run_cli(command: str):
    with redirect_stdout(io.StringIO()) as stdout:
        main(command.split())
    return json.loads(stdout.getvalue() or "null")


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory) -> Path:
    """Poll one run, deliver it twice, stream it into a warehouse and return the base directory."""
    base_dir = tmp_path_factory.mktemp("home")
    (base_dir / "page1").write_text(json.dumps(QUOTES_PAYLOAD))
    (base_dir / "rate").write_text(json.dumps(RATE_PAYLOAD))
    url_args = f"--market-url {base_dir.as_uri()}/page{{page}} --rate-url {base_dir.as_uri()}/rate"
    run_id = run_cli(f"poll --input {base_dir}/data {url_args}")["run_id"]
    deliver_command = f"deliver --input {base_dir}/data --landing {base_dir}/data --inbox {base_dir}/inbox --run {run_id}"
    assert run_cli(deliver_command) == {"raw_rates": 1, "raw_quotes": 2}
    assert run_cli(deliver_command) == {"raw_rates": 0, "raw_quotes": 0}
    run_cli(
        f"stream --inbox {base_dir}/inbox --warehouse {base_dir}/warehouse --until-caught-up"
    )
    return base_dir


def read_peso_prices(spark, warehouse_dir: Path) -> dict:
    return dict(
        Warehouse(spark, str(warehouse_dir))
        .fact_quotes.read()
        .select("id", CONVERTED_PRICE)
        .collect()
    )


def test_polled_run_is_loaded_into_warehouse(spark, home):
    assert read_peso_prices(spark, home / "warehouse") == {"a": 200, "b": 0}


def test_collect_uses_migrated_rates_and_reset_clears_facts(spark, home, tmp_path):
    nearer_rate = {
        "exchange_rate": Decimal(3),
        "exchange_rate_date": at(hours=10),
        "load_date": at(),
    }
    currency_pair = {"source_currency_id": "USD", "target_currency_id": "ARS"}
    legacy_dir = write_tables(tmp_path, stored_rates=[currency_pair | nearer_rate])
    warehouse_dir = tmp_path / "warehouse"
    run_cli(f"take-over --input {legacy_dir} --warehouse {warehouse_dir}")
    run_cli(
        f"collect --input {home}/data --landing {home}/data --warehouse {warehouse_dir}"
    )
    assert read_peso_prices(spark, warehouse_dir) == {"a": 300, "b": 0}
    run_cli(f"reset --warehouse {warehouse_dir}")
    assert read_peso_prices(spark, warehouse_dir) == {}


def test_maintenance_commands_preserve_correct_facts(spark, home):
    path_args = f"--landing {home}/data --warehouse {home}/warehouse"
    assert run_cli(f"rebuild {path_args}") == {"fact_quotes": 2}
    assert run_cli(f"dedupe --warehouse {home}/warehouse") == {"removed": 0}
    assert run_cli(f"restate --warehouse {home}/warehouse") == {"restated": 0}
    assert not any(run_cli(f"compact {path_args}").values())
    superseded_dirs = run_cli(f"superseded {path_args}")
    assert superseded_dirs and all(
        Path(directory).is_dir() for directory in superseded_dirs
    )
    assert read_peso_prices(spark, home / "warehouse") == {"a": 200, "b": 0}


def test_jobs_run_on_ingested_data(spark, home, tmp_path):
    run_cli(
        f"run --job analytics.risk.max_drawdowns --input {home}/data --output {tmp_path}/drawdowns"
    )
    assert collect_column(spark.read.parquet(f"{tmp_path}/drawdowns")) == ["a"]

    path_args = (
        f"--input {home}/data --location {tmp_path}/warehouse --output {tmp_path}/tiers"
    )
    run_cli(f"run --job plans.tiers.append_tier_facts {path_args}")
    assert Warehouse(spark, f"{tmp_path}/warehouse").fact_cap_tiers.read().count() == 2


def test_other_streams_can_read_inbox(spark, home):
    quotes_df, _ = split_feeds(RunInbox(spark, f"{home}/inbox", LANDED_RUNS).stream())
    assert collect_column(DistinctQuotes(spark).catch_up(quotes_df)) == ["a"]


def test_sql_command_queries_warehouse_tables_by_name(spark, home, tmp_path):
    options = "--warehouse", f"{home}/warehouse", "--output", f"{tmp_path}/ids"
    main(
        [
            "sql",
            *options,
            "--statement",
            "SELECT id FROM fact_quotes JOIN dim_asset USING (id)",
        ]
    )
    assert sorted(collect_column(spark.read.parquet(f"{tmp_path}/ids"))) == ["a", "b"]
