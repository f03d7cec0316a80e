"""Rank tiers over time: market cap trends, tier transitions and top 100 membership."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    first,
    lag,
    lead,
    max_by,
    row_number,
    to_date,
    try_divide,
    unix_date,
)

from quoteloom.analytics.ticks import daily_asset_window, read_closes
from quoteloom.functions.labels import rank_tier
from quoteloom.plans.staging import read_staged
from quoteloom.plans.tiers import compute_tier_totals
from quoteloom.runs import filter_scheduled_runs
from quoteloom.sources.inputs import read_input


def compute_daily_trend(tier_facts: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute each tier's daily low, high and closing totals and day-over-day change from scheduled runs."""
    total = col("total_market_cap")
    close = col("closing_total")
    prev_day_window = (
        Window.partitionBy("ranking").orderBy(unix_date("day")).rangeBetween(-1, -1)
    )
    prev_close = first(close).over(prev_day_window)
    change_pct = try_divide(
        100 * (close - prev_close).cast("double"), prev_close.cast("double")
    )
    return (
        tier_facts.filter(total.isNotNull())
        .join(
            filter_scheduled_runs(runs).select(
                "run_id", to_date("run_ts").alias("day")
            ),
            "run_id",
        )
        .groupBy("day", "ranking")
        .agg(
            count("*").alias("runs"),
            F.min(total).alias("low_total"),
            F.max(total).alias("high_total"),
            max_by(total, "run_id").alias("closing_total"),
        )
        .withColumn("change_pct", change_pct)
    )


def compute_tier_transitions(closes: DataFrame) -> DataFrame:
    """Compute tier transition counts and shares between consecutive closes, including unchanged tiers."""
    from_tier_total = F.sum("transitions").over(Window.partitionBy("from_tier"))
    return (
        closes.withColumn("to_tier", rank_tier())
        .withColumn("from_tier", lag("to_tier").over(daily_asset_window()))
        .filter(col("from_tier").isNotNull())
        .groupBy("from_tier", "to_tier")
        .agg(count("*").alias("transitions"), count_distinct("id").alias("assets"))
        .withColumn("share", col("transitions") / from_tier_total)
    )


def compute_membership_periods(raw_quotes: DataFrame, top_n: int = 100) -> DataFrame:
    """Find periods of consecutive observed days on which an asset ranked in the ``top_n`` (gaps and islands)."""
    membership_days = (
        raw_quotes.filter(
            col("id").isNotNull() & col("market_cap_rank").between(1, top_n)
        )
        .groupBy("id", to_date("run_ts").alias("day"))
        .agg(F.min("market_cap_rank").alias("best_rank"))
    )
    # There is one row per calendar day, so both the unpartitioned window and the broadcast are safe.
    day_window = Window.orderBy("day")
    observed_days = (
        membership_days.select("day")
        .distinct()
        .withColumns(
            {
                "number": row_number().over(day_window),
                "next_day": lead("day").over(day_window),
            }
        )
    )
    return (
        membership_days.join(broadcast(observed_days), "day")
        .withColumn("spell", col("number") - row_number().over(daily_asset_window()))
        .groupBy("id", "spell")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("days"),
            F.min("best_rank").alias("best_rank"),
            max_by("next_day", "day").alias("left_on"),
        )
        .drop("spell")
    )


def tier_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily trend in total market cap for each rank tier."""
    staged, _ = read_staged(spark, data_dir)
    return compute_daily_trend(
        compute_tier_totals(staged), read_input(spark, data_dir, "poll_runs")
    )


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often assets stay in a tier or move to another between daily closes."""
    return compute_tier_transitions(read_closes(spark, data_dir, "market_cap_rank"))


def top_100_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which each asset entered and left the top 100."""
    return compute_membership_periods(read_input(spark, data_dir, "market_quotes"))
