"""Approximate aggregations using mergeable sketches, whose size is independent of group size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    when,
    xxhash64,
)

from quoteloom.analytics.ticks import (
    TICK_SERIES,
    read_ticks,
    filter_timestamped_quotes,
    with_quote_time,
)
from quoteloom.functions.labels import rank_tier
from quoteloom.functions.numbers import finite_or_null
from quoteloom.functions.times import (
    HOUR,
    POLL_INTERVAL,
    SECOND,
    floor_to_interval,
    micros_between,
)
from quoteloom.sources.inputs import read_input

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Distinct counts are exact up to 2**14 values and have a standard error of 0.8% beyond that.
DISTINCT_SKETCH_BITS = 14
# Keeps the error of each frequency estimate below 0.04% of the total count.
FREQUENT_ITEM_COUNTERS = 10_000


def _quantile_columns(value: Column, **quantiles: float) -> list[Column]:
    """Return one named column per quantile, all computed from a single sketch."""
    estimates = percentile_approx(value, list(quantiles.values()), QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def estimate_move_quantiles(ticks: DataFrame) -> DataFrame:
    """Estimate quantiles of absolute tick-to-tick percentage changes, per day and tier."""
    abs_change_pct = F.abs(100 * (col("price") / col("previous.price") - 1))
    return (
        TICK_SERIES.with_previous(ticks)
        .filter(col("previous").isNotNull())
        .groupBy(to_date("last_updated").alias("day"), rank_tier().alias("ranking"))
        .agg(
            count("*").alias("moves"),
            *_quantile_columns(abs_change_pct, p50=0.5, p90=0.9, p99=0.99),
        )
    )


def estimate_feed_coverage(raw_quotes: DataFrame) -> DataFrame:
    """Estimate distinct assets and quotes per day, merging daily sketches for trailing seven-day counts."""
    hashed_keys = {"assets": xxhash64("id"), "quotes": xxhash64("id", "last_updated")}
    daily_sketches = (
        filter_timestamped_quotes(raw_quotes)
        .groupBy(to_date("run_ts").alias("day"))
        .agg(
            count("*").alias("quote_rows"),
            *(
                theta_sketch_agg(key, DISTINCT_SKETCH_BITS).alias(name)
                for name, key in hashed_keys.items()
            ),
        )
    )
    is_same_day = col("days_later") == 0

    def estimate_distinct(sketch: Column) -> Column:
        return theta_sketch_estimate(theta_union_agg(sketch, DISTINCT_SKETCH_BITS))

    return (
        daily_sketches.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("day", "days_later").alias("day"))
        .agg(
            F.max(when(is_same_day, col("quote_rows"))).alias("quote_rows"),
            *(
                estimate_distinct(when(is_same_day, col(name))).alias(name)
                for name in hashed_keys
            ),
            *(estimate_distinct(col(name)).alias(f"{name}_7d") for name in hashed_keys),
        )
        .filter(col("quote_rows").isNotNull())
    )


def estimate_frequent_movers(
    raw_quotes: DataFrame, threshold_pct: float = 5, min_support: float = 0.0045
) -> DataFrame:
    """Find assets that account for roughly ``min_support`` or more of the quotes with a large 24-hour move.

    Sketches are pre-aggregated by day, so the final task merges one per day rather than one per file.
    """
    is_large_move = (
        F.abs(finite_or_null("price_change_percentage_24h")) >= threshold_pct
    )
    sketch = expr(f"approx_top_k_accumulate(id, {FREQUENT_ITEM_COUNTERS})")
    # Set k to twice the maximum number of assets that can reach min_support.
    combine_sql = f"approx_top_k_combine(sketch, {FREQUENT_ITEM_COUNTERS})"
    top_k = expr(f"approx_top_k_estimate({combine_sql}, {int(2 / min_support)})")
    return (
        raw_quotes.filter(col("id").isNotNull() & is_large_move)
        .groupBy(to_date("run_ts"))
        .agg(sketch.alias("sketch"), count("*").alias("hits"))
        .groupBy(lit("all days"))
        .agg(top_k.alias("top"), F.sum("hits").alias("total_hits"))
        .select(inline("top").alias("id", "hits"), "total_hits")
        .filter(col("hits") >= min_support * col("total_hits"))
    )


def estimate_quote_ages(raw_quotes: DataFrame) -> DataFrame:
    """Estimate hourly quantiles of quote age at ingestion, in seconds."""
    age_micros = micros_between("last_updated", "run_ts")
    return (
        with_quote_time(raw_quotes)
        .filter(col("last_updated").isNotNull())
        .groupBy(floor_to_interval("run_ts", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("quotes"),
            count_if(age_micros > POLL_INTERVAL).alias("overdue"),
            *_quantile_columns(age_micros / SECOND, p50_age=0.5, p95_age=0.95),
        )
    )


def approx_move_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report median and tail quote-to-quote moves per tier and day, for setting alert thresholds."""
    return estimate_move_quantiles(read_ticks(spark, data_dir, "market_cap_rank"))


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate distinct counts of collected assets and quotes per day and trailing week."""
    return estimate_feed_coverage(read_input(spark, data_dir, "market_quotes"))


def approx_frequent_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most frequent assets among quotes with a large 24-hour move."""
    return estimate_frequent_movers(read_input(spark, data_dir, "market_quotes"))


def approx_quote_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report market feed freshness by hour."""
    return estimate_quote_ages(read_input(spark, data_dir, "market_quotes"))
