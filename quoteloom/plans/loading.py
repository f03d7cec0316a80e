"""Load runs into the warehouse in steps, so that an interrupted load can resume after any of them.

Rates are loaded first, then quotes are staged, then staging is summarized into assets, quote facts and
tier facts. Finally, the runs are marked as finished and purged from staging. Independent steps
write their files concurrently but publish them atomically and in this order, so a run's
progress can be determined from the tables alone.
"""

import logging
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from quoteloom.plans.dimensions import insert_missing_assets
from quoteloom.plans.facts import (
    MAIN_FACT_COLUMNS,
    build_fact_report,
    build_quote_facts,
)
from quoteloom.plans.latest import read_price_history
from quoteloom.plans.rates import store_rates
from quoteloom.plans.staging import read_cleaned, build_staging_rows
from quoteloom.plans.tiers import draft_tier_facts
from quoteloom.plans.warehouse import Warehouse, with_load_timestamp
from quoteloom.runs import ALL_RUNS, RunRange, count_per_run, filter_runs, exclude_runs
from quoteloom.schemas import QUOTE_MEASURES
from quoteloom.session import run_concurrently
from quoteloom.sinks.table import Draft

log = logging.getLogger(__name__)

# Each step yields the name of the table just written and the number of rows written to it.
Steps = Iterator[tuple[str, int]]


def run_steps(
    steps: Iterable[tuple[str, int]], stop_after: str | None = None
) -> dict[str, int]:
    """Run the steps, stopping after table ``stop_after`` if given, and return row counts per table."""
    counts = {}
    for table_name, row_count in steps:
        log.info("%s: %d rows", table_name, row_count)
        counts[table_name] = row_count
        if table_name == stop_after:
            break
    return counts


def summary_steps(warehouse: Warehouse, runs: RunRange = ALL_RUNS) -> Steps:
    """Move the staged runs within ``runs`` into the star schema; other runs stay staged."""
    staging = warehouse.stg_quotes
    finished = warehouse.finished_runs
    facts = warehouse.fact_quotes
    tiers = warehouse.fact_cap_tiers
    tiers.create()
    runs = runs.intersect(staging.run_range())
    if runs is None:
        return
    staged = staging.read(runs)
    # Fact table metadata records the staging source, so a restart does not recompute the same facts.
    source = (
        f"staging version {staging.version().number}, runs {runs.first} to {runs.last}"
    )

    def draft_quote_facts() -> Draft | None:
        if facts.note("source") == source:
            return None
        history = read_price_history(warehouse, staged, runs)
        return facts.write(
            build_quote_facts(staged, warehouse.fact_fx.read(), history, runs)
        )

    def draft_tiers_and_finished_runs() -> tuple[Draft, Draft]:
        totals_draft = draft_tier_facts(warehouse, staged)
        # Read run ids from the tier totals: every staged run has a few rows there, regardless of its size.
        run_ids = tiers.read_folders(totals_draft.folders).select("run_id").distinct()
        return totals_draft, finished.write(exclude_runs(run_ids, finished.read(runs)))

    new_asset_count, quote_draft, (tier_draft, finished_draft) = run_concurrently(
        warehouse.spark,
        lambda: insert_missing_assets(warehouse, staged),
        draft_quote_facts,
        draft_tiers_and_finished_runs,
    )
    yield "dim_asset", new_asset_count
    if quote_draft:
        # Look up the staged runs only if any of them may already have facts.
        runs_to_replace = staged if facts.folders(runs) else None
        yield "fact_quotes", facts.replace_runs(
            quote_draft, runs=runs_to_replace, source=source
        )
    yield "fact_cap_tiers", tiers.replace_runs(tier_draft)
    finished.publish(add=finished_draft.folders)
    staging.purge(runs)


def load_steps(warehouse: Warehouse, quotes: DataFrame, rates: DataFrame) -> Steps:
    """Load the unfinished runs from cleaned ``quotes`` and valid ``rates``.

    Finished runs are skipped; only the run id column of their quotes is read.
    """
    warehouse.create()
    staging = warehouse.stg_quotes
    finished = warehouse.finished_runs
    new_rates = unstaged_rates = rates
    runs = RunRange.of(rates) if warehouse.fact_fx.run_range() else None
    if runs:
        new_rates = exclude_runs(rates, warehouse.fact_fx.read(runs))
        unstaged_rates = exclude_runs(
            exclude_runs(rates, finished.read(runs)), staging.read(runs)
        )
        all_new = not finished.folders(runs) and not staging.folders(runs)
        pending_range = (
            runs
            if all_new
            else RunRange.of(
                filter_runs(quotes.filter(runs.condition()), unstaged_rates)
            )
        )
        quotes = (
            quotes.filter(pending_range.condition())
            if pending_range
            else quotes.limit(0)
        )
    yield from _intake_steps(
        warehouse, new_rates, build_staging_rows(quotes, unstaged_rates)
    )
    yield from summary_steps(warehouse)


def replay_steps(
    warehouse: Warehouse, quotes: DataFrame, rates: DataFrame, run_id: int
) -> Steps:
    """Reload one run from cleaned ``quotes`` and valid ``rates``, replacing only its rows."""
    run_range = RunRange(run_id, run_id)
    run_rate = rates.filter(run_range.condition())
    warehouse.create()
    yield from _intake_steps(
        warehouse,
        run_rate,
        build_staging_rows(quotes.filter(run_range.condition()), run_rate),
    )
    yield from summary_steps(warehouse, run_range)


def _intake_steps(warehouse: Warehouse, rates: DataFrame, staged: DataFrame) -> Steps:
    staging = warehouse.stg_quotes
    rate_count, draft = run_concurrently(
        warehouse.spark,
        lambda: store_rates(warehouse, rates),
        lambda: staging.write(with_load_timestamp(staged)),
    )
    yield "fact_fx", rate_count
    yield "stg_quotes", staging.replace_runs(draft)


def count_warehouse_rows_per_run(warehouse: Warehouse) -> DataFrame:
    """Count the rows per run in each warehouse table."""
    tables = {
        "rate_rows": warehouse.fact_fx.read(),
        "quote_rows": warehouse.fact_quotes.read(),
        "tier_rows": warehouse.fact_cap_tiers.read(),
        "new_assets": warehouse.dim_asset.read().withColumnRenamed(
            "first_run_id", "run_id"
        ),
        "staged_rows": warehouse.stg_quotes.read(),
    }
    return count_per_run(tables)


def summarize_staged_runs(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stage all valid runs and load them into a warehouse that already has history.

    Seeds the warehouse at ``location`` with the stored quotes, rates and assets, which are used to derive
    the first price changes and peso prices. Returns the quote facts added by the runs.
    """
    warehouse = Warehouse(spark, location).take_over(
        data_dir, "fact_quotes", "fact_fx", "dim_asset"
    )
    run_steps(load_steps(warehouse, *read_cleaned(spark, data_dir)))
    extra_columns = [
        name for name in QUOTE_MEASURES.names if name not in MAIN_FACT_COLUMNS
    ]
    return build_fact_report(warehouse.fact_quotes.read(ALL_RUNS), *extra_columns)


def resume_interrupted_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Resume a load interrupted between two table writes, without duplicating or losing rows.

    Stops the load after the quote facts, then restarts it using only the warehouse state at
    ``location``. Returns the final row counts per run.
    """
    quotes, rates = read_cleaned(spark, data_dir)
    interrupted = Warehouse(spark, location)
    run_steps(load_steps(interrupted, quotes, rates), stop_after="fact_quotes")
    reopened = Warehouse(spark, interrupted.location)
    run_steps(load_steps(reopened, quotes, rates))
    return count_warehouse_rows_per_run(reopened)


def load_and_replay(
    warehouse: Warehouse, data_dir: str, run_id: int | None = None
) -> RunRange | None:
    """Load landed runs missing from the warehouse, then replay one (by default the largest valid run).

    Returns the replayed run, or None if no valid run has quotes.
    """
    quotes, rates = read_cleaned(warehouse.spark, data_dir)
    run_steps(load_steps(warehouse, quotes, rates))
    if run_id is None:
        quote_counts = filter_runs(quotes.groupBy("run_id").count(), rates)
        largest_run = quote_counts.orderBy(desc("count"), "run_id").first()
        if largest_run is None:
            return None
        run_id = largest_run.run_id
    run_steps(replay_steps(warehouse, quotes, rates, run_id))
    return RunRange(run_id, run_id)


def reprocess_landed_run(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_id: int | None = None,
) -> DataFrame:
    """Replay one past run from its landed rows, replacing only that run's facts.

    First loads any runs missing from the warehouse at ``location``. Returns the quote facts of the
    replayed run, which defaults to the largest valid one.
    """
    warehouse = Warehouse(spark, location)
    replayed_range = load_and_replay(warehouse, data_dir, run_id)
    facts = warehouse.fact_quotes
    return build_fact_report(
        facts.read(replayed_range) if replayed_range else facts.read_folders([])
    )
