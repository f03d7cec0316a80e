"""Total market capitalization per run and rank tier."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.labels import rank_tier
from quoteloom.plans.staging import read_staged
from quoteloom.plans.warehouse import Warehouse, with_load_timestamp
from quoteloom.sinks.table import Draft


def compute_tier_totals(staged: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum market cap per run and non-empty tier, including rows with duplicate or null IDs."""
    return staged.groupBy("run_id", rank_tier().alias("ranking")).agg(
        F.max("last_updated").alias("rank_date"),
        F.sum("market_cap").alias("total_market_cap"),
        *extra_aggs
    )


def draft_tier_facts(warehouse: Warehouse, staged: DataFrame) -> Draft:
    """Write the tier totals of the staged runs, without publishing them."""
    table = warehouse.fact_cap_tiers
    totals = compute_tier_totals(staged, F.min("run_ts").alias("run_ts"))
    return table.write(table.clustered(with_load_timestamp(totals)))


def store_tier_facts(warehouse: Warehouse, staged: DataFrame) -> int:
    """Store the tier totals of the staged runs, replacing any existing totals for those runs."""
    return warehouse.fact_cap_tiers.replace_runs(draft_tier_facts(warehouse, staged))


def append_tier_facts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Add each valid run's total market capitalization per rank tier to the tier history.

    Returns the tier facts of the warehouse at ``location``.
    """
    staged, _ = read_staged(spark, data_dir)
    warehouse = Warehouse(spark, location)
    store_tier_facts(warehouse, staged)
    return warehouse.fact_cap_tiers.read().drop("run_ts", "load_date")
