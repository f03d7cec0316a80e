"""Market cap distribution metrics for individual snapshots."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    desc,
    element_at,
    inline,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from quoteloom.functions.numbers import is_finite, is_positive
from quoteloom.operators.joins import join_aggregate
from quoteloom.operators.ranking import build_ranked_series, top_n_per_group
from quoteloom.operators.series import running_sum
from quoteloom.runs import filter_runs, filter_scheduled_runs
from quoteloom.sources.inputs import read_input, read_inputs


def deduplicate_run_assets(raw_quotes: DataFrame, condition: Column) -> DataFrame:
    """Return the market cap and rank of the first quote matching ``condition`` per run and asset."""
    first_quote = F.min(struct("quote_id", "market_cap", "market_cap_rank")).alias(
        "quote"
    )
    grouped = (
        raw_quotes.filter(col("id").isNotNull() & condition)
        .groupBy("run_id", "id")
        .agg(first_quote)
    )
    return grouped.select("run_id", "id", "quote.market_cap", "quote.market_cap_rank")


def scheduled_members(raw_quotes: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the assets with a positive market cap in each scheduled run."""
    return deduplicate_run_assets(
        filter_runs(raw_quotes, filter_scheduled_runs(runs)), is_positive("market_cap")
    )


def select_top_assets(raw_quotes: DataFrame, top_n: int = 100) -> DataFrame:
    """Return each run's ``top_n`` assets by market cap; the feed's rank is included but not used for ordering."""
    assets = deduplicate_run_assets(raw_quotes, is_finite("market_cap"))
    top_assets = top_n_per_group(assets, ["run_id"], top_n, desc("market_cap"), "id")
    return top_assets.select("run_id", "place", "id", "market_cap", "market_cap_rank")


def compute_cumulative_cap_shares(
    constituents: DataFrame, cutoffs: Sequence[int] = (10, 20, 50, 100)
) -> DataFrame:
    """Compute the cumulative market cap at each rank cutoff and its share of the largest cutoff's total."""
    rank, cutoffs = col("market_cap_rank"), sorted(cutoffs)
    cutoff_aggs = [
        struct(
            lit(cutoff).alias("top_n"),
            count_if(rank <= cutoff).alias("assets"),
            zeroifnull(F.sum(when(rank <= cutoff, col("market_cap")))).alias(
                "total_market_cap"
            ),
        )
        for cutoff in cutoffs
    ]
    overall_total = element_at("groups", -1).total_market_cap
    return (
        constituents.filter(rank.between(1, cutoffs[-1]))
        .groupBy("run_id")
        .agg(array(*cutoff_aggs).alias("groups"))
        .select("run_id", "groups", inline("groups"))
        .withColumn("share", col("total_market_cap") / overall_total)
        .drop("groups")
    )


def compute_concentration(constituents: DataFrame) -> DataFrame:
    """Compute each run's largest asset, Herfindahl-Hirschman index and asset count covering 90% of market cap."""
    cap = col("market_cap")
    series, ranked = build_ranked_series(
        constituents.select("run_id", "id", cap), ["run_id"], cap.desc(), "id"
    )
    totals = ranked.groupBy("run_id").agg(F.sum(cap).alias("total"))
    share = cap / col("total")
    preceding_share = zeroifnull("larger") / col("total")
    return (
        join_aggregate(
            series.with_earlier(ranked, larger=running_sum(cap)), totals, ["run_id"]
        )
        .groupBy("run_id")
        .agg(
            count("*").alias("assets"),
            F.min(when(col("larger").isNull(), col("id"))).alias("leader_id"),
            F.max(share).alias("leader_share"),
            F.sum(share * share).alias("concentration"),
            count_if(preceding_share < 0.9).alias("assets_for_90_pct"),
        )
    )


def compute_capped_weights(
    constituents: DataFrame, max_weight: float = 0.1
) -> DataFrame:
    """Compute market cap weights capped at ``max_weight``, dropping runs with too few assets to meet the limit.

    Fewer than ``1 / max_weight`` constituents can need capping. Each possible number of capped assets
    gives one scale factor that makes the rest sum to the remaining weight. The correct factor is the
    maximum of these, so the excess weight does not have to be redistributed iteratively.
    """
    min_assets = math.ceil(1 / max_weight)
    cap = col("market_cap")
    top_assets = top_n_per_group(
        constituents, ["run_id"], min_assets, cap.desc(), "id"
    ).select("run_id", "id", "place")

    def compute_scale_factor(num_capped: int) -> Column:
        is_uncapped = coalesce(col("place") > num_capped, lit(True))
        return (1 - num_capped * max_weight) / F.sum(when(is_uncapped, cap))

    run_stats = (
        constituents.join(top_assets, ["run_id", "id"], "left")
        .groupBy("run_id")
        .agg(
            count("*").alias("members"),
            F.sum(cap).alias("total"),
            array_max(array(*map(compute_scale_factor, range(min_assets)))).alias(
                "factor"
            ),
        )
        .filter(col("members") >= min_assets)
    )
    return join_aggregate(constituents, run_stats, ["run_id"]).select(
        "run_id",
        "id",
        (cap / col("total")).alias("raw_weight"),
        least(lit(max_weight), cap * col("factor")).alias("weight"),
    )


def top_assets_by_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's top 100 assets by market cap, with the rank reported by the feed."""
    return select_top_assets(read_input(spark, data_dir, "market_quotes"))


def cumulative_tier_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market cap shares of the top 10, 20, 50 and 100 assets in each scheduled snapshot."""
    return compute_cumulative_cap_shares(_read_constituents(spark, data_dir))


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market concentration metrics for each scheduled snapshot."""
    return compute_concentration(_read_constituents(spark, data_dir))


def capped_index_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return index weights for each scheduled snapshot, capped at 10% per asset."""
    return compute_capped_weights(_read_constituents(spark, data_dir))


def _read_constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    return scheduled_members(
        *read_inputs(spark, data_dir, "market_quotes", "poll_runs")
    )
