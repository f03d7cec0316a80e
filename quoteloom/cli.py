"""Command-line interface: ``python -m quoteloom <command>``."""

import argparse
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import SparkSession

from quoteloom.plans import maintenance
from quoteloom.plans.cleaning import normalize_snapshots
from quoteloom.plans.collect import collect, landing_steps, reprocess_run
from quoteloom.plans.dimensions import with_asset_names
from quoteloom.plans.facts import rebuild_quote_facts
from quoteloom.plans.landing import LandingArea
from quoteloom.plans.latest import keeping_latest_quotes
from quoteloom.plans.loading import run_steps
from quoteloom.plans.rates import get_valid_rates
from quoteloom.plans.staging import build_staging_rows
from quoteloom.plans.warehouse import STORED_INPUTS, Warehouse
from quoteloom.runs import ALL_RUNS, RunRange
from quoteloom.schemas import SOURCE_CURRENCY, TARGET_CURRENCY
from quoteloom.session import build_session
from quoteloom.sinks.compaction import compact_all
from quoteloom.sinks.csv_export import export_csv
from quoteloom.sinks.database import Database
from quoteloom.sources.paged import DEFAULT_ASSET_COUNT
from quoteloom.sources.web import poll
from quoteloom.streaming.collection import LANDED_RUNS, MarketCollection
from quoteloom.streaming.inbox import RunInbox
from quoteloom.streaming.job import POLL_TRIGGER, union_feeds

Arguments = argparse.Namespace
Report = dict | list | None

OPTIONS = {
    "input": {"required": True, "help": "location of the input tables"},
    "landing": {"required": True, "help": "location of the raw and cleaned layers"},
    "warehouse": {"required": True, "help": "location of the warehouse"},
    "inbox": {
        "required": True,
        "help": "location through which landed runs reach the stream",
    },
    "output": {"required": True, "help": "a location that does not exist yet"},
    "market-url": {"required": True},
    "rate-url": {"required": True},
    "assets": {
        "type": int,
        "default": DEFAULT_ASSET_COUNT,
        "help": "how many assets to ask for",
    },
    "pair": {
        "nargs": 2,
        "default": (SOURCE_CURRENCY, TARGET_CURRENCY),
        "metavar": ("SOURCE", "TARGET"),
    },
    "retry": {
        "type": int,
        "metavar": "RUN",
        "help": "fetch only what this earlier run lacks",
    },
    "statement": {"required": True, "help": "Spark SQL over the six warehouse tables"},
    "run": {"type": int, "required": True},
    "runs": {
        "type": int,
        "nargs": 2,
        "default": ALL_RUNS,
        "metavar": ("FIRST", "LAST"),
    },
    "until-caught-up": {
        "action": "store_true",
        "help": "stop instead of waiting for more runs",
    },
    "connection": {
        "type": Path,
        "required": True,
        "help": "JSON file with a JDBC url and properties",
    },
    "table": {"default": "fact_quotes"},
    "location": {
        "help": "where a job that keeps tables has them; by default a new shared folder"
    },
    "job": {
        "required": True,
        "help": "module and function, such as analytics.risk.max_drawdowns",
    },
}


def _poll(spark: SparkSession, args: Arguments) -> Report:
    """Fetch both feeds once and append the run to the input tables."""
    start_time = args.retry and datetime.fromtimestamp(args.retry, timezone.utc)
    urls = args.market_url, args.rate_url
    return {
        "run_id": poll(
            spark, args.input, *urls, args.assets, args.pair, started=start_time
        )
    }


def _migrate(spark: SparkSession, args: Arguments) -> Report:
    """Initialize the warehouse from the tables of a legacy warehouse."""
    Warehouse(spark, args.warehouse).take_over(args.input, *STORED_INPUTS)


def _collect(spark: SparkSession, args: Arguments) -> Report:
    """Load new responses through all layers into the warehouse."""
    return collect(
        spark, args.input, args.landing, args.warehouse, RunRange(*args.runs)
    )


def _deliver(spark: SparkSession, args: Arguments) -> Report:
    """Ingest one run's responses and deliver the run to the streaming inbox."""
    landing = LandingArea(spark, args.landing)
    run_range = RunRange(args.run, args.run)
    counts = run_steps(landing_steps(landing, args.input, run_range))
    landed_rows = union_feeds(
        landing.raw_quotes.read(run_range), landing.raw_rates.read(run_range)
    )
    RunInbox(spark, args.inbox, LANDED_RUNS).deliver(landed_rows, run_range)
    return counts


def _stream(spark: SparkSession, args: Arguments) -> Report:
    """Stream runs from the inbox into the warehouse."""
    run_stream = RunInbox(spark, args.inbox, LANDED_RUNS).stream()
    trigger_interval = None if args.until_caught_up else POLL_TRIGGER
    MarketCollection(spark, args.warehouse).start(
        run_stream, trigger_interval
    ).awaitTermination()


def _reprocess(spark: SparkSession, args: Arguments) -> Report:
    """Replay one run from the landing area."""
    return reprocess_run(
        LandingArea(spark, args.landing), Warehouse(spark, args.warehouse), args.run
    )


def _rebuild(spark: SparkSession, args: Arguments) -> Report:
    """Rebuild all quote facts from the raw layer."""
    landing = LandingArea(spark, args.landing)
    rates = get_valid_rates(landing.raw_rates.read())
    staged = build_staging_rows(normalize_snapshots(landing.raw_quotes.read()), rates)
    return {
        "fact_quotes": rebuild_quote_facts(
            Warehouse(spark, args.warehouse), staged, rates
        )
    }


def _restate(spark: SparkSession, args: Arguments) -> Report:
    """Restate peso prices for which an exchange rate closer in time has arrived."""
    warehouse = Warehouse(spark, args.warehouse)
    with keeping_latest_quotes(warehouse):
        return {"restated": maintenance.restate_prices(warehouse).count()}


def _dedupe(spark: SparkSession, args: Arguments) -> Report:
    """Deduplicate quote facts migrated from a legacy warehouse."""
    deduplicated = maintenance.dedupe_facts(Warehouse(spark, args.warehouse))
    return (
        deduplicated.selectExpr("zeroifnull(sum(copies - 1)) AS removed")
        .first()
        .asDict()
    )


def _compact(spark: SparkSession, args: Arguments) -> Report:
    """Compact small files in the landing area and the warehouse."""
    landing = LandingArea(spark, args.landing)
    warehouse = Warehouse(spark, args.warehouse)
    return compact_all(landing) | maintenance.compact_warehouse(warehouse)


def _list_superseded(spark: SparkSession, args: Arguments) -> Report:
    """List the folders no longer referenced by any table."""
    tables = (
        LandingArea(spark, args.landing).tables
        | Warehouse(spark, args.warehouse).tables
    )
    return [
        folder for table in tables.values() for folder in table.superseded_folders()
    ]


def _reset(spark: SparkSession, args: Arguments) -> Report:
    """Truncate the asset, quote, staging and tier tables and drop the currency tables."""
    Warehouse(spark, args.warehouse).reset()


def _export(spark: SparkSession, args: Arguments) -> Report:
    """Export raw snapshots as dated CSV files."""
    snapshots = LandingArea(spark, args.landing).raw_quotes.read(RunRange(*args.runs))
    return {"written": export_csv(snapshots, args.output)}


def _publish(spark: SparkSession, args: Arguments) -> Report:
    """Publish the selected runs' quote facts, with asset names, to a SQL database table."""
    warehouse = Warehouse(spark, args.warehouse)
    properties = json.loads(args.connection.read_text())
    facts = with_asset_names(
        warehouse.fact_quotes.read(RunRange(*args.runs)), warehouse.dim_asset.read()
    )
    Database(properties.pop("url"), properties).publish_runs(
        facts, args.table, ["run_id", "quote_id"]
    )


def _sql(spark: SparkSession, args: Arguments) -> Report:
    """Run a SQL query against the warehouse tables and write its result as Parquet."""
    Warehouse(spark, args.warehouse).sql(args.statement).write.parquet(args.output)


def _run(spark: SparkSession, args: Arguments) -> Report:
    """Run any job over the input tables and write its result as Parquet."""
    job = pkgutil.resolve_name(f"quoteloom.{args.job}")
    options = {"location": args.location} if args.location else {}
    job(spark, args.input, **options).write.parquet(args.output)


# Maps each command to its handler and space-separated option names.
COMMANDS: dict[str, tuple[Callable[[SparkSession, Arguments], Report], str]] = {
    "poll": (_poll, "input market-url rate-url assets pair retry"),
    "take-over": (_migrate, "input warehouse"),
    "collect": (_collect, "input landing warehouse runs"),
    "deliver": (_deliver, "input landing inbox run"),
    "stream": (_stream, "inbox warehouse until-caught-up"),
    "reprocess": (_reprocess, "landing warehouse run"),
    "rebuild": (_rebuild, "landing warehouse"),
    "restate": (_restate, "warehouse"),
    "dedupe": (_dedupe, "warehouse"),
    "compact": (_compact, "landing warehouse"),
    "superseded": (_list_superseded, "landing warehouse"),
    "reset": (_reset, "warehouse"),
    "export": (_export, "landing output runs"),
    "publish": (_publish, "warehouse connection table runs"),
    "sql": (_sql, "warehouse statement output"),
    "run": (_run, "job input output location"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its report, if any, as JSON."""
    parser = argparse.ArgumentParser(prog="quoteloom")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for option in options.split():
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("quoteloom").setLevel(logging.INFO)
    report = args.action(build_session(), args)
    if report is not None:
        print(json.dumps(report))
