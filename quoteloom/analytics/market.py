"""Cross-asset analytics: market index, betas, breadth and co-movement."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    product,
    regr_intercept,
    regr_r2,
    regr_slope,
    try_divide,
    when,
)

from quoteloom.analytics.ticks import (
    value_at_day_offset,
    read_closes,
    read_returns,
    with_returns,
)
from quoteloom.functions.labels import rank_tier
from quoteloom.functions.numbers import finite_or_null, is_positive
from quoteloom.operators.correlation import CorrelationSearch

INDEX_BASE = 100.0
ALL_TIERS_LABEL = "ALL"


def compute_index_returns(closes: DataFrame, max_rank: int = 100) -> DataFrame:
    """Compute the daily cap-weighted return of assets ranked up to ``max_rank``.

    Ranks and market caps are taken from the previous day's close.
    """
    is_constituent = col("market_cap_rank").between(1, max_rank) & is_positive(
        "market_cap"
    )
    weight = col("weight")
    return (
        with_returns(closes)
        .withColumn(
            "weight", value_at_day_offset(when(is_constituent, col("market_cap")), -1)
        )
        .filter(weight.isNotNull())
        .groupBy("day")
        .agg(
            count("*").alias("constituents"),
            (F.sum(weight * col("day_return")) / F.sum(weight)).alias("index_return"),
        )
    )


def compute_chained_index(closes: DataFrame) -> DataFrame:
    """Compute daily index returns and compound them into an index level."""
    # An unpartitioned window is safe because the input has one row per calendar day.
    growth = product(1 + col("index_return")).over(Window.orderBy("day"))
    return compute_index_returns(closes).withColumn("index_level", INDEX_BASE * growth)


def compute_betas(closes: DataFrame, min_days: int = 10) -> DataFrame:
    """Fit a least-squares regression of each asset's daily returns on the index returns."""
    # Safe to broadcast: one row per calendar day, regardless of the number of quotes.
    index_returns = broadcast(
        compute_index_returns(closes).select("day", "index_return")
    )
    regression_cols = "day_return", "index_return"

    def has_variance(col_name: str) -> Column:
        return F.min(col_name) < F.max(col_name)

    return (
        with_returns(closes)
        .filter(col("day_return").isNotNull())
        .join(index_returns, "day")
        .groupBy("id")
        .agg(
            count("*").alias("days"),
            regr_slope(*regression_cols).alias("beta"),
            regr_intercept(*regression_cols).alias("alpha"),
            regr_r2(*regression_cols).alias("r_squared"),
            (has_variance("day_return") & has_variance("index_return")).alias(
                "both_vary"
            ),
        )
        .filter((col("days") >= min_days) & col("both_vary"))
        .drop("both_vary")
    )


def compute_breadth(closes: DataFrame) -> DataFrame:
    """Count rising and falling assets and sum volume and market cap by day and tier, with daily totals."""
    change_pct = finite_or_null("price_change_percentage_24h")
    return (
        closes.withColumn("ranking", rank_tier())
        .groupingSets([["day", "ranking"], ["day"]], "day", "ranking")
        .agg(
            count("*").alias("assets"),
            count_if(change_pct > 0).alias("rising"),
            count_if(change_pct < 0).alias("falling"),
            F.sum(finite_or_null("total_volume")).alias("total_volume"),
            F.sum(finite_or_null("market_cap")).alias("total_market_cap"),
        )
        .fillna({"ranking": ALL_TIERS_LABEL})
        .withColumn("turnover", try_divide("total_volume", "total_market_cap"))
    )


def cap_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a daily price index of the top 100 assets, chain-linked across constituent changes."""
    return compute_chained_index(
        read_closes(spark, data_dir, "market_cap", "market_cap_rank")
    )


def market_betas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each asset's beta against the market index."""
    return compute_betas(read_closes(spark, data_dir, "market_cap", "market_cap_rank"))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of rising and falling assets, per tier and for the whole market."""
    columns = (
        "market_cap_rank",
        "price_change_percentage_24h",
        "total_volume",
        "market_cap",
    )
    return compute_breadth(read_closes(spark, data_dir, *columns))


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find asset pairs with highly correlated daily returns."""
    return CorrelationSearch().pairs(_read_return_series(spark, data_dir))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of assets with highly correlated returns, such as wrapped tokens."""
    return CorrelationSearch().groups(_read_return_series(spark, data_dir))


def _read_return_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_returns(spark, data_dir).select(
        "id", "day", col("day_return").alias("value")
    )
