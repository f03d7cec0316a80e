"""Momentum strategy backtest on daily closing prices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    explode,
    lit,
    product,
    sequence,
    when,
    zeroifnull,
)

from quoteloom.analytics.ticks import value_at_day_offset, read_closes
from quoteloom.operators.ranking import top_n_per_group


def select_momentum_assets(
    closes: DataFrame,
    lookback_days: int = 7,
    portfolio_size: int = 10,
    max_rank: int = 100,
) -> DataFrame:
    """Select each day's top gainers with a market cap rank up to ``max_rank``, with next-day returns."""
    price = col("price")
    with_offsets = closes.withColumns(
        {
            "earlier": value_at_day_offset(price, -lookback_days),
            "next_return": value_at_day_offset(price, 1) / price - 1,
        }
    )
    gainers = with_offsets.filter(
        col("market_cap_rank").between(1, max_rank) & (price > col("earlier"))
    )
    top_gainers = top_n_per_group(
        gainers, ["day"], portfolio_size, (price / col("earlier")).desc(), "id"
    )
    return top_gainers.select("day", "id", "next_return")


def momentum_backtest(
    closes: DataFrame,
    lookback_days: int = 7,
    portfolio_size: int = 10,
    cost_per_trade: float = 0.0001,
) -> DataFrame:
    """Compute daily returns for an equal-weighted portfolio of the previous day's selected assets.

    Results run from the day after the first selection to the last close. Unfilled positions and
    assets without a close earn zero. Each buy or sell costs ``cost_per_trade`` as a fraction of
    capital. ``equity`` compounds the net returns from 1.
    """
    selected = select_momentum_assets(closes, lookback_days, portfolio_size)
    is_held = col("age") == 1
    positions = (
        selected.withColumn("age", explode(lit([1, 2])))
        .groupBy(date_add("day", "age").alias("day"), "id")
        .agg(
            bool_or(is_held).alias("is_held"),
            (count("*") == 1).alias("is_traded"),
            F.max(when(is_held, col("next_return"))).alias("earned"),
        )
    )
    start_date = selected.agg(date_add(F.min("day"), 1)).scalar()
    end_date = col("last")
    date_range = (
        closes.agg(F.max("day").alias("last"))
        .withColumn("first", start_date)
        .filter(col("first") <= end_date)
    )
    calendar = date_range.select(explode(sequence("first", end_date)).alias("day"))
    daily_stats = (
        calendar.join(positions, "day", "left")
        .groupBy("day")
        .agg(
            count_if("is_held").alias("held"),
            count_if(col("is_held") & col("earned").isNull()).alias("unpriced"),
            count_if("is_traded").alias("trades"),
            (zeroifnull(F.sum("earned")) / portfolio_size).alias("gross_return"),
        )
    )
    net_returns = daily_stats.withColumn(
        "net_return", col("gross_return") - cost_per_trade * col("trades")
    )
    # An unpartitioned window is safe because the input has one row per calendar day.
    return net_returns.withColumn(
        "equity", product(1 + col("net_return")).over(Window.orderBy("day"))
    )


def backtest_momentum_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding the ten biggest seven-day gainers among the top 100 assets, net of costs."""
    return momentum_backtest(read_closes(spark, data_dir, "market_cap_rank"))
