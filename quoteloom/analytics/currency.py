"""Exchange rate analytics and conversion of prices and returns to pesos (ARS)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    lag,
    lead,
    max_by,
    min_by,
    sequence,
    to_date,
    try_divide,
    when,
)

from quoteloom.analytics.ticks import value_at_day_offset, read_closes, with_quote_time
from quoteloom.functions.exact import double_to_decimal
from quoteloom.functions.money import convert_price
from quoteloom.functions.numbers import is_positive
from quoteloom.functions.times import HOUR, SECOND, parse_instant, abs_micros_between
from quoteloom.operators.nearest import join_nearest
from quoteloom.plans.facts import join_quotes_to_rates
from quoteloom.plans.rates import build_rate_timeline, get_valid_rates
from quoteloom.plans.staging import read_staged
from quoteloom.schemas import RATE, SOURCE_CURRENCY
from quoteloom.sources.inputs import read_input


def with_nearest_rate(quotes: DataFrame, rates: DataFrame) -> DataFrame:
    """Join the rate nearest to ``last_updated`` across all runs. Return no rows if there are no rates."""
    matched = join_nearest(
        quotes, build_rate_timeline(rates), "last_updated", "exchange_rate_date"
    )
    return matched.filter(col("exchange_rate_date").isNotNull())


def convert_quote_prices(raw_quotes: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert each quote's price at the nearest rate and include the time gap to that rate."""
    quotes_with_rates = with_nearest_rate(with_quote_time(raw_quotes), rates)
    return quotes_with_rates.withColumn(
        "price", double_to_decimal("current_price")
    ).select(
        "quote_id",
        "id",
        "last_updated",
        "exchange_rate_date",
        "exchange_rate",
        abs_micros_between("last_updated", "exchange_rate_date").alias(
            "distance_micros"
        ),
        convert_price(col("price"), col("exchange_rate")).alias("price_ars"),
    )


def build_daily_rate_candles(rates: DataFrame) -> DataFrame:
    """Build daily OHLC candles from positive rates, forward-filling missing days with the last close."""
    rate_col = "exchange_rate"
    timestamp_col = "exchange_rate_date"
    ohlc_aggs = {
        "open_rate": min_by(rate_col, timestamp_col),
        "high_rate": F.max(rate_col),
        "low_rate": F.min(rate_col),
        "close_rate": max_by(rate_col, timestamp_col),
    }
    daily_candles = (
        build_rate_timeline(rates.filter(col(rate_col) > 0))
        .groupBy(to_date(timestamp_col).alias("rate_day"))
        .agg(
            count("*").alias("updates"),
            *(expr.alias(name) for name, expr in ohlc_aggs.items()),
        )
    )
    # An unpartitioned window is safe because the input has one row per calendar day.
    day_window = Window.orderBy("rate_day")
    close = col("close_rate")
    fill_ranges = daily_candles.withColumns(
        {
            "last_day": coalesce(
                date_sub(lead("rate_day").over(day_window), 1), "rate_day"
            ),
            "change": close - lag(close).over(day_window),
        }
    )
    has_updates = col("day") == col("rate_day")
    return fill_ranges.withColumn(
        "day", explode(sequence("rate_day", "last_day"))
    ).select(
        "day",
        when(has_updates, col("updates")).otherwise(0).alias("updates"),
        *(
            when(has_updates, col(name)).otherwise(close).alias(name)
            for name in ohlc_aggs
        ),
        when(has_updates, col("change")).otherwise(0).cast(RATE).alias("rate_change"),
    )


def decompose_peso_returns(closes: DataFrame, rates: DataFrame) -> DataFrame:
    """Decompose daily ARS returns into USD and FX returns where both closes have a positive rate."""
    price = col("price")
    rate = col("exchange_rate").cast("double")
    levels = {"usd_return": price, "rate_return": rate, "peso_return": price * rate}
    return_cols = (
        (try_divide(level, value_at_day_offset(level, -1)) - 1).alias(name)
        for name, level in levels.items()
    )
    closes_with_rates = with_nearest_rate(closes, rates).filter(rate > 0)
    return closes_with_rates.select("id", "day", *return_cols).filter(
        col("usd_return").isNotNull()
    )


def compute_rate_spreads(raw_rates: DataFrame) -> DataFrame:
    """Compute daily bid-ask spread statistics as a percentage of the ask price.

    Rates are deduplicated on timestamp, bid and ask, so repeated polls count once.
    """
    is_valid = (
        (col("moneda") == SOURCE_CURRENCY)
        & is_positive("compra")
        & is_positive("venta")
    )
    spread = 100 * (col("venta") - col("compra")) / col("venta")
    return (
        raw_rates.filter(is_valid)
        .select(parse_instant("fecha_actualizacion").alias("set_at"), "compra", "venta")
        .dropna()
        .distinct()
        .groupBy(to_date("set_at").alias("day"))
        .agg(
            count("*").alias("rates"),
            F.min(spread).alias("low_spread_pct"),
            avg(spread).alias("mean_spread_pct"),
            F.max(spread).alias("high_spread_pct"),
        )
    )


def compute_rate_staleness(facts: DataFrame, stale_after: int = HOUR) -> DataFrame:
    """Summarize the time gap between each quote and its exchange rate, by quote date."""
    gap_micros = abs_micros_between("last_updated", "exchange_rate_date")
    return (
        facts.dropna(subset=["last_updated", "exchange_rate_date"])
        .groupBy(to_date("last_updated").alias("day"))
        .agg(
            count("*").alias("facts"),
            count_if(gap_micros > stale_after).alias("stale_facts"),
            avg(gap_micros / SECOND).alias("mean_distance_seconds"),
            F.max(gap_micros / SECOND).alias("max_distance_seconds"),
        )
    )


def convert_at_nearest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every raw quote to ARS at the rate nearest in time."""
    return convert_quote_prices(
        read_input(spark, data_dir, "market_quotes"), _read_rates(spark, data_dir)
    )


def daily_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily USD/ARS rates with missing days forward-filled."""
    return build_daily_rate_candles(_read_rates(spark, data_dir))


def peso_return_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each asset's daily ARS return with its USD and FX components."""
    return decompose_peso_returns(
        read_closes(spark, data_dir), _read_rates(spark, data_dir)
    )


def daily_rate_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily USD/ARS bid-ask spreads relative to the ask, which is the rate used for conversion."""
    return compute_rate_spreads(read_input(spark, data_dir, "fx_quotes"))


def stale_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of ARS prices converted at a rate more than an hour from the quote time."""
    return compute_rate_staleness(join_quotes_to_rates(*read_staged(spark, data_dir)))


def _read_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_rates(read_input(spark, data_dir, "fx_quotes"))
