"""Views of the quote facts for dashboards and alerts."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from quoteloom.functions.labels import direction_label, rank_tier
from quoteloom.operators.ranking import first_per_group, with_row_number
from quoteloom.plans.dimensions import get_first_seen_assets, with_asset_names
from quoteloom.plans.facts import (
    CHANGE,
    CHANGE_PERCENTAGE,
    CONVERTED_PRICE,
    derive_price_columns,
)
from quoteloom.plans.staging import read_staged


def build_market_overview(facts: DataFrame, assets: DataFrame) -> DataFrame:
    """Return the latest fact row for each asset, with its name and tier."""
    latest = first_per_group(facts, ["id"], desc("last_updated"), desc("run_id"))
    return with_asset_names(latest, assets).select(
        "id",
        "symbol",
        "name",
        "run_id",
        "last_updated",
        "current_price_usd",
        CONVERTED_PRICE,
        col(CHANGE_PERCENTAGE).cast("double"),
        "market_cap_short_number",
        rank_tier().alias("ranking"),
    )


def filter_large_price_changes(
    facts: DataFrame, threshold_pct: float | Decimal = 5
) -> DataFrame:
    """Keep facts with an absolute price change of at least ``threshold_pct``, ranked largest first per run."""
    change_pct = col(CHANGE_PERCENTAGE)
    detail_cols = ("last_updated", "current_price_usd", CONVERTED_PRICE, CHANGE)
    large_changes = facts.filter(F.abs(change_pct) >= Decimal(str(threshold_pct)))
    large_changes = large_changes.select("run_id", "id", *detail_cols, change_pct)
    return with_row_number(
        large_changes, ["run_id"], F.abs(change_pct).desc(), "id"
    ).select(
        "run_id",
        "id",
        col("place").cast("int"),
        direction_label(change_pct).alias("direction"),
        *detail_cols,
        change_pct.cast("double"),
    )


def market_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each asset's latest USD and ARS prices, price change, tier and market cap label."""
    staged, rates = read_staged(spark, data_dir)
    facts = derive_price_columns(
        staged, rates, "market_cap_short_number", "market_cap_rank"
    )
    return build_market_overview(facts, get_first_seen_assets(staged))


def large_price_moves(
    spark: SparkSession, data_dir: str, threshold_pct: float = 5
) -> DataFrame:
    """Report assets whose price moved by at least ``threshold_pct`` since their previous stored quote."""
    return filter_large_price_changes(
        derive_price_columns(*read_staged(spark, data_dir)), threshold_pct
    )
