"""End-to-end collection pipeline: from responses through the raw and cleaned layers to the star schema."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.plans.cleaning import clean_quotes
from quoteloom.plans.dimensions import with_asset_names
from quoteloom.plans.extract import (
    filter_supported_pair,
    land_market_pages,
    land_rate_responses,
)
from quoteloom.plans.facts import build_fact_report
from quoteloom.plans.landing import LandingArea
from quoteloom.plans.loading import (
    Steps,
    load_steps,
    replay_steps,
    run_steps,
    summary_steps,
)
from quoteloom.plans.rates import clean_rates
from quoteloom.plans.warehouse import Warehouse
from quoteloom.runs import ALL_RUNS, RunRange, count_per_run, exclude_runs
from quoteloom.schemas import COLLECTED_RUNS
from quoteloom.session import run_concurrently
from quoteloom.sources.inputs import read_inputs


def collect(
    spark: SparkSession,
    data_dir: str,
    landing_location: str,
    warehouse_location: str,
    runs: RunRange = ALL_RUNS,
) -> dict[str, int]:
    """Ingest the responses at ``data_dir`` into the warehouse and return new row counts per stage.

    Only the range of runs with new data is processed; if there are none, the result is empty.
    Each stage skips the runs it already contains, so the call is safe to retry after a failure.
    Restrict ``runs`` to recent runs to also avoid counting the responses of older ones.
    """
    landing = LandingArea(spark, landing_location)
    warehouse = Warehouse(spark, warehouse_location)
    warehouse.create()
    collected_runs = warehouse.collected_runs
    pending = _get_pending_runs(landing, warehouse, data_dir, runs)
    pending_range = RunRange.of(pending)
    if pending_range is None:
        # Staging is empty here unless a load was interrupted just before the purge.
        return run_steps(summary_steps(warehouse))
    steps = collection_steps(landing, warehouse, data_dir, pending_range)
    counts, draft = run_concurrently(
        spark, lambda: run_steps(steps), lambda: collected_runs.write(pending)
    )
    collected_runs.publish(add=draft.folders)
    return counts


def _get_pending_runs(
    landing: LandingArea, warehouse: Warehouse, data_dir: str, runs: RunRange
) -> DataFrame:
    """Return unfinished runs that have not been collected with their current input row counts."""
    input_names = COLLECTED_RUNS.names[1:]
    inputs = dict(zip(input_names, read_inputs(landing.spark, data_dir, *input_names)))
    input_counts = count_per_run(
        inputs | {"landed": landing.raw_rates.read(runs)}
    ).filter(runs.condition())
    unfinished = exclude_runs(input_counts, warehouse.finished_runs.read(runs))
    return unfinished.join(
        warehouse.collected_runs.read(runs), COLLECTED_RUNS.names, "left_anti"
    )


def landing_steps(
    landing: LandingArea, data_dir: str, runs: RunRange = ALL_RUNS
) -> Steps:
    """Land both feeds' responses for ``runs``."""
    inputs = read_inputs(
        landing.spark, data_dir, "poll_runs", "market_pages", "fx_responses"
    )
    poll_runs, pages, rate_responses = (df.filter(runs.condition()) for df in inputs)
    landed_counts = run_concurrently(
        landing.spark,
        lambda: land_rate_responses(
            landing, filter_supported_pair(rate_responses, poll_runs)
        ),
        lambda: land_market_pages(landing, pages),
    )
    yield from zip(("raw_rates", "raw_quotes"), landed_counts)


def collection_steps(
    landing: LandingArea, warehouse: Warehouse, data_dir: str, runs: RunRange = ALL_RUNS
) -> Steps:
    """Land the responses, then clean and load all landed data within ``runs``."""
    yield from landing_steps(landing, data_dir, runs)
    raw_rates = exclude_runs(
        landing.raw_rates.read(runs), landing.cleaned_rates.read(runs)
    )
    raw_rates = exclude_runs(raw_rates, landing.rejected_rates.read(runs))
    raw_quotes = exclude_runs(
        landing.raw_quotes.read(runs), landing.cleaned_quotes.read(runs)
    )
    cleaned_counts = run_concurrently(
        landing.spark,
        lambda: clean_rates(landing, raw_rates),
        lambda: clean_quotes(landing, raw_quotes),
    )
    yield from zip(("cleaned_rates", "cleaned_quotes"), cleaned_counts)
    yield from load_steps(
        warehouse, landing.cleaned_quotes.read(runs), landing.cleaned_rates.read(runs)
    )


def reprocess_run(
    landing: LandingArea, warehouse: Warehouse, run_id: int
) -> dict[str, int]:
    """Clean and load one landed run again, without fetching anything."""
    run_range = RunRange(run_id, run_id)
    clean_rates(landing, landing.raw_rates.read(run_range))
    clean_quotes(landing, landing.raw_quotes.read(run_range))
    quotes = landing.cleaned_quotes.read(run_range)
    rates = landing.cleaned_rates.read(run_range)
    return run_steps(replay_steps(warehouse, quotes, rates, run_id))


def collect_market_runs(
    spark: SparkSession,
    data_dir: str,
    landing_location: str | None = None,
    warehouse_location: str | None = None,
) -> DataFrame:
    """Run the full pipeline for both feeds, from JSON responses to the star schema.

    Returns the quote facts enriched with symbols and names from the asset dimension.
    """
    landing = LandingArea(spark, landing_location)
    warehouse = Warehouse(spark, warehouse_location)
    collect(spark, data_dir, landing.location, warehouse.location)
    enriched_facts = with_asset_names(
        warehouse.fact_quotes.read(), warehouse.dim_asset.read()
    )
    return build_fact_report(enriched_facts, "symbol", "name")
