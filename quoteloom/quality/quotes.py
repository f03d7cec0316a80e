"""Quote quality checks: validation rules, late arrivals, stale quotes, spikes and implausible values."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    length,
    lit,
    pmod,
    size,
    struct,
    when,
)

from quoteloom.analytics.ticks import (
    TICK_SERIES,
    read_ticks,
    filter_timestamped_quotes,
    with_quote_time,
)
from quoteloom.functions.exact import BIGINT_LIMIT
from quoteloom.functions.numbers import INFINITY, finite_or_null, is_positive
from quoteloom.functions.times import (
    DAY,
    HOUR,
    micros_between,
    parse_instant,
    to_micros,
)
from quoteloom.operators.joins import join_aggregate
from quoteloom.operators.series import Series, running_max
from quoteloom.runs import RunRange
from quoteloom.schemas import WHOLE_FIELDS
from quoteloom.session import new_scratch_path
from quoteloom.sources.inputs import read_input

# Maximum length of each field, in code points, accepted by downstream SQL tables.
TEXT_LIMITS = {"id": 50, "symbol": 100, "name": 500, "image": 500}


def with_failure_reasons(raw_quotes: DataFrame) -> DataFrame:
    """Add a ``reasons`` column listing the validation rules that each quote fails."""
    duplicates = (
        raw_quotes.groupBy("run_id", "id")
        .agg(F.min("quote_id").alias("first_quote_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )

    def any_of(conditions) -> Column:
        return greatest(*conditions)

    rules = {
        "missing_id": col("id").isNull(),
        "repeated_id": col("quote_id") > col("first_quote_id"),
        "bad_price": ~is_positive("current_price").eqNullSafe(True),
        "bad_time": parse_instant("last_updated").isNull(),
        "bad_rank": col("market_cap_rank") < 1,
        "inverted_range": finite_or_null("high_24h") < finite_or_null("low_24h"),
        "too_long": any_of(length(name) > limit for name, limit in TEXT_LIMITS.items()),
        "too_large": any_of(
            F.abs(name).between(BIGINT_LIMIT, INFINITY) for name in WHOLE_FIELDS
        ),
    }
    reasons = array_compact(
        array(*(when(is_violated, name) for name, is_violated in rules.items()))
    )
    joined = join_aggregate(raw_quotes, duplicates, ["run_id", "id"], "left")
    return joined.select(*raw_quotes.columns, reasons.alias("reasons"))


def quarantine_quotes(
    raw_quotes: DataFrame, location: str
) -> tuple[DataFrame, DataFrame]:
    """Write full quote rows to ``result=passed`` and ``result=failed`` partitions and read both back."""
    result = when(size("reasons") == 0, "passed").otherwise("failed")
    validated = with_failure_reasons(raw_quotes).withColumn("result", result)
    validated.write.partitionBy("result").parquet(location)
    stored = raw_quotes.sparkSession.read.schema(validated.schema).parquet(location)
    passed, failed = (
        stored.filter(col("result") == name) for name in ("passed", "failed")
    )
    return passed.drop("result", "reasons"), failed.drop("result")


def audit_arrival_order(raw_quotes: DataFrame) -> DataFrame:
    """Count each asset's quotes by arrival status, relative to its high watermark from earlier runs."""
    quote_time = col("last_updated")
    watermark = col("newest.last_updated")
    quotes_with_id = with_quote_time(raw_quotes.filter(col("id").isNotNull()))
    arrivals = quotes_with_id.groupBy("id", "run_id", quote_time).agg(
        count("*").alias("quotes")
    )
    polls = arrivals.groupBy("id", "run_id").agg(
        F.max(struct(quote_time, "quotes")).alias("arrival")
    )
    watermarks = Series.by_run(["id"], RunRange.of(raw_quotes)).with_earlier(
        polls, newest=running_max("arrival")
    )
    joined = join_aggregate(arrivals, watermarks, ["id", "run_id"], "left")
    statuses = {
        "fresh": quote_time.isNotNull()
        & (watermark.isNull() | (quote_time > watermark)),
        "repolled": quote_time == watermark,
        "late": quote_time < watermark,
        "untimed": quote_time.isNull(),
    }
    return joined.groupBy("id").agg(
        *(
            F.sum(when(condition, col("quotes")).otherwise(0)).alias(name)
            for name, condition in statuses.items()
        ),
        F.max(when(statuses["late"], micros_between(quote_time, watermark))).alias(
            "max_late_micros"
        ),
    )


def find_stale_periods(raw_quotes: DataFrame, min_duration: int = HOUR) -> DataFrame:
    """Find periods of at least ``min_duration`` in which an asset's quote timestamp did not change."""
    first_quote = F.min(struct("quote_id", "last_updated", "run_ts")).alias("quote")
    polls = (
        filter_timestamped_quotes(raw_quotes).groupBy("id", "run_id").agg(first_quote)
    )
    polls = polls.select("id", "run_id", "quote.last_updated", "quote.run_ts")
    return (
        Series.by_run(["id"], RunRange.of(raw_quotes))
        .with_streak(polls, "last_updated")
        .groupBy("id", "streak")
        .agg(
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
            F.min("last_updated").alias("last_updated"),
            F.min("run_ts").alias("first_seen"),
            F.max("run_ts").alias("last_seen"),
            count("*").alias("polls"),
        )
        .filter(micros_between("first_seen", "last_seen") >= min_duration)
        .drop("streak")
    )


def detect_price_spikes(ticks: DataFrame, factor: float = 2.0) -> DataFrame:
    """Find ticks priced above or below both adjacent ticks by a ratio of at least ``factor``."""
    price = col("price")
    previous_price = col("previous.price")
    next_price = col("next.price")
    is_spike_up = (price >= factor * previous_price) & (price >= factor * next_price)
    is_spike_down = (price * factor <= previous_price) & (price * factor <= next_price)
    return (
        TICK_SERIES.with_neighbours(ticks)
        .filter(is_spike_up | is_spike_down)
        .select(
            "id",
            "last_updated",
            "quote_id",
            when(is_spike_up, "up").otherwise("down").alias("direction"),
            price,
            previous_price.alias("previous_price"),
            next_price.alias("next_price"),
        )
    )


def detect_supply_changes(ticks: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Find ticks whose supply changed by at least ``threshold`` relative to the last reported value."""
    supply = col("circulating_supply")
    previous_supply = col("previous.circulating_supply")
    return (
        TICK_SERIES.with_previous(ticks.filter(is_positive(supply)))
        .select(
            "id",
            "last_updated",
            supply.alias("supply"),
            previous_supply.alias("previous_supply"),
            (supply / previous_supply - 1).alias("supply_change"),
            (col("price") / col("previous.price") - 1).alias("price_change"),
        )
        .filter(F.abs("supply_change") >= threshold)
    )


def reconcile_daily_change(
    ticks: DataFrame, time_tolerance: int = HOUR, tolerance_pct: float = 1.0
) -> DataFrame:
    """Compare each reported 24-hour change with the change since the tick closest to a day earlier.

    Every tick is shifted forward one day as a candidate baseline and replicated into each time
    bucket it could match. The nearest baseline can then be found within a tick's own bucket.
    """
    tick_time = to_micros("last_updated")
    bucket_width = 2 * time_tolerance

    def build_entry(is_base: bool, time: Column, bucket_time: Column) -> Column:
        bucket = bucket_time - pmod(bucket_time, lit(bucket_width))
        return struct(
            lit(is_base).alias("is_base"), time.alias("at"), bucket.alias("block")
        )

    shifted_time = tick_time + DAY
    entries = array(
        build_entry(False, tick_time, tick_time),
        build_entry(True, shifted_time, shifted_time - time_tolerance),
        build_entry(True, shifted_time, shifted_time + time_tolerance),
    )
    baseline = when(col("is_base"), struct("at", "last_updated", "price"))
    bucket_window = Window.partitionBy("id", "block")
    running_window = bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    candidates = {
        "before": F.max(baseline).over(running_window.orderBy("at", desc("is_base"))),
        "after": F.min(baseline).over(running_window.orderBy(desc("at"), "is_base")),
    }
    after_is_closer = col("after.at") - col("at") < col("at") - col("before.at")
    nearest_baseline = when(after_is_closer, col("after")).otherwise(
        coalesce("before", "after")
    )
    observed_pct = 100 * (col("price") / col("base.price") - 1)
    reported_pct = finite_or_null("price_change_percentage_24h")
    return (
        ticks.select("*", inline(entries))
        .withColumns(candidates)
        .withColumn("base", nearest_baseline)
        .filter(~col("is_base") & (F.abs(col("base.at") - col("at")) <= time_tolerance))
        .select(
            "id",
            "last_updated",
            col("base.last_updated").alias("base_time"),
            observed_pct.alias("observed_pct"),
            reported_pct.alias("reported_pct"),
            (F.abs(observed_pct - reported_pct) > tolerance_pct).alias("disagrees"),
        )
    )


def quarantine_bad_quotes(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Quarantine the landed quotes that fail validation, recording the reasons.

    Writes passing and failing rows to a new ``location``. Returns one row per quote and failed rule.
    """
    quotes = read_input(spark, data_dir, "market_quotes")
    _, failed = quarantine_quotes(
        quotes, location or new_scratch_path(spark, "quarantine")
    )
    return failed.select("quote_id", explode("reasons").alias("reason"), "run_id", "id")


def quote_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each asset's fresh, re-polled and late quote counts and its maximum lateness."""
    return audit_arrival_order(read_input(spark, data_dir, "market_quotes"))


def frozen_quote_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report periods of at least an hour in which an asset's quote timestamp did not change."""
    return find_stale_periods(read_input(spark, data_dir, "market_quotes"))


def isolated_price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report price outliers that revert on the next tick."""
    return detect_price_spikes(read_ticks(spark, data_dir, "quote_id"))


def supply_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sudden changes in circulating supply, which affect market cap independently of price."""
    return detect_supply_changes(read_ticks(spark, data_dir, "circulating_supply"))


def check_reported_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feed's 24-hour percentage change with the change computed from the tick history."""
    return reconcile_daily_change(
        read_ticks(spark, data_dir, "price_change_percentage_24h")
    )
