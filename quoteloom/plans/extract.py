"""Parse feed responses and land them in the raw layer, once per run.

A landed run is never landed again, so a replay reads the same data as the first load. All runs
in one call are landed atomically; an interrupted write lands none of them.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from quoteloom.operators.joins import join_aggregate, anti_join
from quoteloom.operators.ranking import first_per_group
from quoteloom.operators.series import Series, running_sum
from quoteloom.plans.landing import LandingArea
from quoteloom.runs import RunRange, filter_runs, exclude_runs
from quoteloom.schemas import SOURCE_CURRENCY, TARGET_CURRENCY
from quoteloom.session import truncate_lineage, run_concurrently
from quoteloom.sinks.table import Draft, Table
from quoteloom.sources.inputs import read_inputs
from quoteloom.sources.responses import (
    get_first_usable_responses,
    is_usable,
    parse_market_records,
    rate_records,
    with_outcome,
)


def is_supported_pair() -> Column:
    """True for a run that requests exactly the currency pair the rate feed supports."""
    source = col("source_currency")
    target = col("target_currency")
    return source.eqNullSafe(SOURCE_CURRENCY) & target.eqNullSafe(TARGET_CURRENCY)


def filter_supported_pair(responses: DataFrame, poll_runs: DataFrame) -> DataFrame:
    """Filter responses to runs that request the supported pair; no other rates may be landed."""
    return filter_runs(responses, poll_runs.filter(is_supported_pair()))


def land_market_pages(
    landing: LandingArea, pages: DataFrame, skip: DataFrame | None = None
) -> int:
    """Land the runs in ``pages`` that are neither already landed nor in ``skip``; return the row count.

    Usable pages are landed and the rest are reported as failures. ``quote_id`` is assigned
    sequentially in feed order, continuing from the previous call.
    """
    raw_table = landing.raw_quotes

    def build_records(outcomes: DataFrame, runs: RunRange) -> DataFrame:
        selected = get_first_usable_responses(outcomes, ["run_id", "page"])
        offsets = Series.by_run([], runs, "page").with_earlier(
            selected, before=running_sum("records")
        )
        bodies = _select_distinct_responses(
            pages.filter(runs.condition()), offsets.select("response_id", "before")
        )
        quote_id = (
            _get_landed_row_count(raw_table) + zeroifnull("before") + col("position")
        )
        return raw_table.clustered(
            parse_market_records(bodies).withColumn("quote_id", quote_id)
        )

    return _land_responses(
        with_outcome(_get_pending_responses(pages, raw_table, skip)),
        build_records,
        raw_table,
        landing.failed_pages,
    )


def land_rate_responses(
    landing: LandingArea, responses: DataFrame, skip: DataFrame | None = None
) -> int:
    """Like ``land_market_pages``, for the rate feed."""

    def build_records(outcomes: DataFrame, runs: RunRange) -> DataFrame:
        selected = get_first_usable_responses(outcomes, ["run_id"]).select(
            "response_id"
        )
        return rate_records(
            _select_distinct_responses(responses.filter(runs.condition()), selected)
        )

    classified = with_outcome(
        _get_pending_responses(responses, landing.raw_rates, skip), lone_object=True
    )
    return _land_responses(
        classified, build_records, landing.raw_rates, landing.failed_rate_responses
    )


def _get_pending_responses(
    responses: DataFrame, raw_table: Table, skip: DataFrame | None
) -> DataFrame:
    runs = None if raw_table.is_empty() else RunRange.of(responses)
    if runs:
        responses = exclude_runs(responses, raw_table.read(runs))
    return responses if skip is None else exclude_runs(responses, skip)


def _land_responses(
    classified: DataFrame,
    build_records: Callable[[DataFrame, RunRange], DataFrame],
    raw_table: Table,
    failures_table: Table,
) -> int:
    """Validate each body once, record new failures and land usable responses via ``build_records``."""
    outcomes = truncate_lineage(classified.drop("body"))
    new_failures = anti_join(
        outcomes.filter(~is_usable()), failures_table.read(), ["response_id"]
    )

    def write_records() -> Draft | None:
        runs = RunRange.of(outcomes.filter(is_usable()))
        return raw_table.write(build_records(outcomes, runs)) if runs else None

    def append_failures() -> None:
        if not new_failures.isEmpty():
            failures_table.append(new_failures.distinct())

    draft, _ = run_concurrently(raw_table.spark, write_records, append_failures)
    if draft is None:
        return 0
    # Later calls skip landed runs, so publish only after their failures are stored.
    raw_table.publish(
        add=draft.folders, landed_rows=_get_landed_row_count(raw_table) + draft.rows
    )
    return draft.rows


def _get_landed_row_count(raw_table: Table) -> int:
    return raw_table.note("landed_rows") or 0


def _select_distinct_responses(responses: DataFrame, selected: DataFrame) -> DataFrame:
    """Return the selected responses, deduplicated by ``response_id`` to handle repeated deliveries."""
    return first_per_group(
        join_aggregate(responses, selected, ["response_id"]), ["response_id"], "run_id"
    )


def extract_market_snapshots(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Land the market feed's JSON pages in a raw layer from which any run can be replayed.

    Skips runs already present in ``market_quotes`` or the landing area at ``location``. Returns
    the rows landed by this call, one per run, page and position.
    """
    pages, existing_quotes = read_inputs(
        spark, data_dir, "market_pages", "market_quotes"
    )
    landing = LandingArea(spark, location)
    previous_version = landing.raw_quotes.version()
    land_market_pages(landing, pages, skip=existing_quotes)
    return landing.raw_quotes.read_added(previous_version).select(
        "run_id",
        "page",
        "position",
        "id",
        "symbol",
        "name",
        "image",
        "current_price",
        "market_cap",
        "market_cap_rank",
        "total_volume",
        "circulating_supply",
        "max_supply",
        "last_updated",
    )


def extract_exchange_rates(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Land the rate feed's JSON responses in a raw layer, for runs that request the supported pair.

    Skips runs already present in ``fx_quotes`` or the landing area at ``location``. Returns the
    rows landed by this call, without validation or rounding.
    """
    responses, poll_runs, existing_rates = read_inputs(
        spark, data_dir, "fx_responses", "poll_runs", "fx_quotes"
    )
    landing = LandingArea(spark, location)
    previous_version = landing.raw_rates.version()
    land_rate_responses(
        landing, filter_supported_pair(responses, poll_runs), skip=existing_rates
    )
    return landing.raw_rates.read_added(previous_version).select(
        "run_id",
        "position",
        "moneda",
        "compra",
        "venta",
        "fecha_actualizacion",
        "origen_mesa",
        "origen_plazo",
    )
