"""Maintain a table of each asset's latest price so that new runs avoid a full history scan."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, struct

from quoteloom.functions.exact import double_to_decimal
from quoteloom.functions.times import parse_instant
from quoteloom.plans.warehouse import Warehouse
from quoteloom.runs import RunRange, split_runs, exclude_runs
from quoteloom.schemas import LATEST_QUOTES, conform_to_schema
from quoteloom.session import new_scratch_path
from quoteloom.sinks.table import Table
from quoteloom.sources.inputs import read_inputs


def recency_struct() -> Column:
    """Build a struct that orders quotes by recency, so that its maximum is the latest quote.

    Event time sorts first, so a late-arriving quote never replaces a newer one. Ties go to the later
    run, then its first row. Rows with a null run id lose ties; among them, the last loaded wins.
    """
    first_in_run = bitwise_not("quote_id").alias("first_in_run")
    return struct(
        "last_updated", "run_id", first_in_run, "load_date", "current_price_usd"
    )


def get_latest_per_asset(quotes: DataFrame) -> DataFrame:
    """Return the latest quote for each asset."""
    quotes_with_id = conform_to_schema(quotes, LATEST_QUOTES).filter(
        col("id").isNotNull()
    )
    latest = (
        quotes_with_id.groupBy("id")
        .agg(F.max(recency_struct()).alias("quote"))
        .select("id", "quote.*")
    )
    return latest.withColumn("quote_id", bitwise_not("first_in_run")).select(
        LATEST_QUOTES.names
    )


def merge_latest(table: Table, quotes: DataFrame, **metadata) -> int:
    """Upsert the latest quote for each asset. Merges are idempotent and order-independent."""
    candidates = table.read().unionByName(conform_to_schema(quotes, LATEST_QUOTES))
    return table.overwrite(get_latest_per_asset(candidates), **metadata)


def refresh_latest_quotes(warehouse: Warehouse) -> DataFrame:
    """Refresh ``latest_quotes``, reading only the facts added since the last refresh when possible."""
    facts = warehouse.fact_quotes
    latest = warehouse.latest_quotes
    version = facts.version().number
    added_folders = facts.added_since(latest.note("facts_version"))
    if added_folders is None:
        latest.overwrite(get_latest_per_asset(facts.read()), facts_version=version)
    elif added_folders:
        merge_latest(latest, facts.read_folders(added_folders), facts_version=version)
    return latest.read()


@contextmanager
def keeping_latest_quotes(warehouse: Warehouse) -> Iterator[None]:
    """Keep ``latest_quotes`` in sync across a fact rewrite, avoiding a full scan afterwards.

    The rewrite must not change any USD price.
    """
    refresh_latest_quotes(warehouse)
    yield
    warehouse.latest_quotes.publish(
        facts_version=warehouse.fact_quotes.version().number
    )


def read_price_history(
    warehouse: Warehouse, staged: DataFrame, runs: RunRange
) -> DataFrame | None:
    """Read the stored facts that can be price change baselines for ``staged``, which spans ``runs``.

    New runs need only the latest prices. A replay must exclude its own old facts and later ones,
    so it recomputes the latest prices from the preceding facts.
    """
    facts = warehouse.fact_quotes
    if facts.is_empty():
        return None
    stored_range = facts.run_range()
    if stored_range is None or stored_range.last < runs.first:
        return refresh_latest_quotes(warehouse)
    prior_facts = facts.read().filter(
        col("run_id").isNull() | (col("run_id") < runs.first)
    )
    intervening_facts = exclude_runs(facts.read(runs), staged)
    return get_latest_per_asset(prior_facts).unionByName(
        conform_to_schema(intervening_facts, LATEST_QUOTES)
    )


def upsert_latest_quotes(
    spark: SparkSession, data_dir: str, location: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert each asset's latest price into a table so that new runs avoid a full history scan.

    Merges the stored quotes and then the landed ones, batch by batch, into the table at ``location``
    and returns it.
    """
    stored, landed = read_inputs(spark, data_dir, "stored_quotes", "market_quotes")
    quotes = landed.withColumns(
        {
            "last_updated": parse_instant("last_updated"),
            "current_price_usd": double_to_decimal("current_price"),
        }
    )
    table = Table(
        spark, location or new_scratch_path(spark, "latest-quotes"), LATEST_QUOTES
    )
    merge_latest(table, stored)
    for runs in split_runs(landed, batches):
        merge_latest(table, quotes.filter(runs.condition()))
    return table.read().select("id", "run_id", "last_updated", "current_price_usd")
