"""Run audits: row counts per stage, schedule gaps and reconciliation of tier totals with facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    min_by,
    struct,
    when,
    zeroifnull,
)

from quoteloom.functions.numbers import finite_or_null
from quoteloom.functions.times import (
    POLL_INTERVAL,
    floor_to_interval,
    micros_between,
    add_micros,
)
from quoteloom.operators.series import Series, running_max
from quoteloom.plans.extract import is_supported_pair
from quoteloom.plans.facts import join_quotes_to_rates
from quoteloom.plans.rates import get_valid_rates
from quoteloom.plans.staging import read_staged
from quoteloom.runs import count_per_run, filter_runs, filter_scheduled_runs
from quoteloom.schemas import MONEY
from quoteloom.session import truncate_lineage
from quoteloom.sources.inputs import read_inputs
from quoteloom.sources.responses import HTTP_OK, parse_market_records, get_usable_pages


def count_rows_by_stage(
    runs: DataFrame, pages: DataFrame, raw_quotes: DataFrame, raw_rates: DataFrame
) -> DataFrame:
    """Count each run's responses, landed rows and staged rows, with the reason for any skipped run."""
    responses = pages.select("run_id", "response_id", "status").distinct()
    counts = count_per_run(
        {
            "responses": responses,
            "failed_responses": responses.filter(~col("status").eqNullSafe(HTTP_OK)),
            "landed_quotes": raw_quotes,
            "landed_rates": raw_rates,
            "valid_rates": get_valid_rates(raw_rates),
        }
    )
    has_valid_rate = col("valid_rates") > 0
    outcome = (
        when(~is_supported_pair(), "unsupported_pair")
        .when(col("landed_rates") == 0, "no_rate")
        .when(~has_valid_rate, "invalid_rate")
        .when(col("landed_quotes") == 0, "no_quotes")
        .otherwise("loaded")
    )
    return (
        runs.join(counts, "run_id", "left")
        .fillna(0, counts.columns)
        .select(
            "run_id",
            "responses",
            "failed_responses",
            "landed_quotes",
            "landed_rates",
            when(has_valid_rate, col("landed_quotes"))
            .otherwise(0)
            .alias("staged_quotes"),
            outcome.alias("outcome"),
        )
    )


def find_schedule_gaps(
    runs: DataFrame,
    raw_quotes: DataFrame,
    raw_rates: DataFrame,
    interval: int = POLL_INTERVAL,
) -> DataFrame:
    """Find ranges of consecutive schedule slots in which no scheduled run loaded any quotes.

    Gaps are derived from the covered slots around them, so empty slots are never enumerated.
    """
    counts = count_per_run({"quotes": raw_quotes, "rates": get_valid_rates(raw_rates)})
    is_loaded = (col("quotes") > 0) & (col("rates") > 0)
    slots = (
        filter_scheduled_runs(runs)
        .join(counts, "run_id", "left")
        .groupBy(floor_to_interval("run_ts", interval).alias("slot"))
        .agg((count_if(is_loaded) > 0).alias("covered"), count("*").alias("runs"))
    )
    is_covered = col("covered")
    last_covered_slot = running_max(when(is_covered, col("slot")))
    gaps = (
        Series.by_time([], "slot")
        .with_earlier(slots, since=last_covered_slot)
        .groupBy("since")
        .agg(
            coalesce(add_micros("since", interval), F.min("slot")).alias("first_slot"),
            F.max(
                when(is_covered, add_micros("slot", -interval)).otherwise(col("slot"))
            ).alias("last_slot"),
            F.sum(when(is_covered, 0).otherwise(col("runs"))).alias("failed_runs"),
        )
    )
    slot_count = (micros_between("first_slot", "last_slot") / interval + 1).cast("long")
    return gaps.filter(slot_count > 0).select(
        "first_slot", "last_slot", slot_count.alias("slots"), "failed_runs"
    )


def find_tier_overcounts(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Find runs whose tier totals, which sum all staged rows, include rows missing from the facts."""

    def aggregate_by_run(
        df: DataFrame, count_alias: str, total_alias: str
    ) -> DataFrame:
        return df.groupBy("run_id").agg(
            count("*").alias(count_alias), F.sum("market_cap").alias(total_alias)
        )

    tier_total, fact_total = (
        zeroifnull(name).cast(MONEY) for name in ("tier_total", "fact_total")
    )
    return (
        aggregate_by_run(staged, "staged_rows", "tier_total")
        .join(aggregate_by_run(facts, "fact_rows", "fact_total"), "run_id", "left")
        .select(
            "run_id",
            "staged_rows",
            zeroifnull("fact_rows").alias("fact_rows"),
            tier_total.alias("tier_total"),
            fact_total.alias("fact_total"),
            (tier_total - fact_total).cast(MONEY).alias("excess"),
        )
        .filter(col("staged_rows") != col("fact_rows"))
    )


def find_incomplete_snapshots(runs: DataFrame, raw_quotes: DataFrame) -> DataFrame:
    """Find landed runs with fewer distinct assets than requested.

    A run lands the pages it received and is never refetched, so the missing data is not backfilled.
    """
    asset_counts = raw_quotes.groupBy("run_id").agg(
        count_distinct("id").alias("assets")
    )
    missing_count = col("total_extract") - col("assets")
    incomplete_runs = runs.join(asset_counts, "run_id").filter(missing_count > 0)
    return incomplete_runs.select(
        "run_id",
        "run_ts",
        "run_type",
        "total_extract",
        "assets",
        missing_count.alias("missing"),
    )


def compare_refetched_runs(pages: DataFrame, raw_quotes: DataFrame) -> DataFrame:
    """Compare landed assets and prices with the new responses for each refetched run."""
    fetched_quotes = parse_market_records(
        get_usable_pages(filter_runs(pages, raw_quotes)), ["id", "current_price"]
    )

    def get_first_prices(df: DataFrame, alias: str, *order_by: str) -> DataFrame:
        price = min_by(
            struct(finite_or_null("current_price").alias("price")), struct(*order_by)
        )
        return (
            df.filter(col("id").isNotNull())
            .groupBy("run_id", "id")
            .agg(price.alias(alias))
        )

    refetched_prices = truncate_lineage(
        get_first_prices(fetched_quotes, "fetched", "page", "position")
    )
    return (
        get_first_prices(
            filter_runs(raw_quotes, refetched_prices), "landed", "quote_id"
        )
        .join(refetched_prices, ["run_id", "id"], "full")
        .groupBy("run_id")
        .agg(
            count_if(col("landed") == col("fetched")).alias("unchanged"),
            count_if(col("landed") != col("fetched")).alias("repriced"),
            count_if(col("fetched").isNull()).alias("only_landed"),
            count_if(col("landed").isNull()).alias("only_fetched"),
        )
    )


def run_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's response, landed row and staged row counts, and its outcome."""
    table_names = "poll_runs", "market_pages", "market_quotes", "fx_quotes"
    return count_rows_by_stage(*read_inputs(spark, data_dir, *table_names))


def missed_schedule_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in the ten-minute schedule where no snapshot was loaded."""
    return find_schedule_gaps(
        *read_inputs(spark, data_dir, "poll_runs", "market_quotes", "fx_quotes")
    )


def reconcile_tiers_with_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs whose tier totals differ from their facts because of duplicate or invalid rows."""
    staged, rates = read_staged(spark, data_dir)
    return find_tier_overcounts(
        staged, join_quotes_to_rates(staged, rates, "market_cap")
    )


def incomplete_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs that landed fewer assets than requested."""
    return find_incomplete_snapshots(
        *read_inputs(spark, data_dir, "poll_runs", "market_quotes")
    )


def refetched_run_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes missed by ignoring new responses for runs that have already landed."""
    return compare_refetched_runs(
        *read_inputs(spark, data_dir, "market_pages", "market_quotes")
    )
