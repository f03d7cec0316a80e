"""Table maintenance: price restatement, deduplication, file compaction and warehouse reset."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    hour,
    lit,
    to_date,
    when,
)

from quoteloom.functions.money import convert_price
from quoteloom.operators.nearest import join_nearest
from quoteloom.plans.facts import CONVERTED_PRICE, rebuild_quote_facts
from quoteloom.plans.landing import LandingArea
from quoteloom.plans.latest import keeping_latest_quotes
from quoteloom.plans.rates import build_rate_timeline
from quoteloom.plans.staging import read_cleaned, read_staged, stage_quotes
from quoteloom.plans.tiers import store_tier_facts
from quoteloom.plans.warehouse import STORED_INPUTS, Warehouse
from quoteloom.schemas import STORED_QUOTES
from quoteloom.session import truncate_lineage, run_concurrently
from quoteloom.sinks.compaction import compact, compact_all
from quoteloom.sinks.table import DAY, WRITE, Table, find_matching_folders, in_folders
from quoteloom.sources.inputs import read_input

_RESTATED_COLUMNS = {
    "exchange_rate_date": "new_rate_date",
    "exchange_rate": "new_rate",
    CONVERTED_PRICE: "new_price_ars",
}


def restate_prices(warehouse: Warehouse, rates: DataFrame | None = None) -> DataFrame:
    """Reprice facts for which a rate closer in time is now available, and return the changes.

    ``rates`` defaults to the warehouse's rates. Facts with no recorded rate are left unchanged.
    Only folders containing affected facts are rewritten, with the repricing applied in a single write.
    """
    table = warehouse.fact_quotes
    timeline = build_rate_timeline(
        warehouse.fact_fx.read() if rates is None else rates
    ).select(
        col("exchange_rate_date").alias("new_rate_date"),
        col("exchange_rate").alias("new_rate"),
    )
    folders = table.folders()
    facts_with_rates = join_nearest(
        table.read_folders(folders, WRITE, DAY),
        timeline,
        "last_updated",
        "new_rate_date",
    )
    repriced = facts_with_rates.withColumn(
        "new_price_ars", convert_price(col("current_price_usd"), col("new_rate"))
    )
    has_closer_rate = col("last_updated").isNotNull() & (
        col("new_rate_date") != col("exchange_rate_date")
    )
    changed = truncate_lineage(
        repriced.filter(has_closer_rate).select(
            WRITE,
            DAY,
            "run_id",
            "id",
            "last_updated",
            col("exchange_rate_date").alias("old_rate_date"),
            "new_rate_date",
            col("exchange_rate").alias("old_rate"),
            "new_rate",
            col(CONVERTED_PRICE).alias("old_price_ars"),
            "new_price_ars",
        )
    )
    if stale_folders := find_matching_folders(changed, folders):
        restated = repriced.filter(in_folders(stale_folders)).withColumns(
            {
                name: when(has_closer_rate, col(new)).otherwise(col(name))
                for name, new in _RESTATED_COLUMNS.items()
            }
        )
        table.publish(add=table.write(restated).folders, remove=stale_folders)
    return changed.drop(WRITE, DAY)


def dedupe_facts(warehouse: Warehouse) -> DataFrame:
    """Deduplicate facts that differ only in ``load_date``, keeping the earliest.

    Only facts with a null run id can be duplicates, so only their folders are rewritten. Returns the
    deduplicated facts in these folders, with each fact's original row count in ``copies``.
    """
    table = warehouse.fact_quotes
    stale_folders = table.folders_holding(
        table.folders(), lambda facts: facts.filter(col("run_id").isNull())
    )
    dedupe_keys = [name for name in table.schema.names if name != "load_date"]
    deduplicated = truncate_lineage(
        table.read_folders(stale_folders)
        .groupBy(*dedupe_keys)
        .agg(F.min("load_date").alias("load_date"), count("*").alias("copies"))
    )
    table.publish(
        add=table.write(table.clustered(deduplicated)).folders, remove=stale_folders
    )
    return deduplicated


def compact_warehouse(warehouse: Warehouse) -> dict[str, int]:
    """Compact all warehouse tables and return the number of rows rewritten in each."""
    with keeping_latest_quotes(warehouse):
        return compact_all(warehouse)


def restate_converted_prices(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Correct the peso prices for which a rate closer in time arrived after their run.

    Updates the quote facts stored at ``location``, which are built first if there are none. Landed and
    stored rates are both candidates. Returns the old and new rate and price of each fact that changed.
    """
    staged, rates = read_staged(spark, data_dir)
    warehouse = Warehouse(spark, location)
    if warehouse.fact_quotes.is_empty():
        rebuild_quote_facts(warehouse, staged, rates)
    return restate_prices(
        warehouse, rates.unionByName(warehouse.fact_fx.read(), allowMissingColumns=True)
    )


def dedupe_stored_facts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Remove duplicate quote facts caused by retries and repeated polls.

    Works on a copy of the stored quotes at ``location``. Returns the deduplicated facts, with each
    fact's original row count in ``copies``.
    """
    warehouse = Warehouse(spark, location).take_over(data_dir, "fact_quotes")
    return dedupe_facts(warehouse).select(*STORED_QUOTES.names, "copies")


def compact_raw_layer(
    spark: SparkSession, data_dir: str, loads_per_day: int = 3
) -> DataFrame:
    """Compact the small files that frequent loads leave in the raw layer into a few per day.

    Works on a copy of the quotes, landed in ``loads_per_day`` batches a day. Returns daily counts
    after compaction.
    """
    quotes = read_input(spark, data_dir, "market_quotes")
    raw_table = LandingArea(spark).raw_quotes
    batches = (
        quotes.filter(floor(hour("run_ts") * loads_per_day / 24) == i)
        for i in range(loads_per_day)
    )
    for draft in run_concurrently(
        spark, *(partial(raw_table.write, batch) for batch in batches)
    ):
        raw_table.publish(add=draft.folders)
    compact(raw_table)
    return (
        raw_table.read()
        .groupBy(to_date("run_ts").alias("day"))
        .agg(
            count("*").alias("quote_rows"),
            count_distinct("run_id").alias("runs"),
            count_distinct("id").alias("assets"),
            F.min("quote_id").alias("first_quote_id"),
            F.max("quote_id").alias("last_quote_id"),
        )
    )


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the warehouse for a full reload: truncate four tables and drop the two currency tables.

    Works on a new warehouse seeded from the input tables. Returns each table's state before and after.
    """
    warehouse = Warehouse(spark).take_over(data_dir, *STORED_INPUTS)
    stage_quotes(warehouse, *read_cleaned(spark, data_dir))
    store_tier_facts(warehouse, warehouse.stg_quotes.read())
    before_reset = {
        name: table.read() for name, table in warehouse.star_tables().items()
    }
    warehouse.reset()

    def summarize_table(name: str, table: Table) -> DataFrame:
        exists = lit(table.exists())
        return (
            before_reset[name]
            .agg(count("*").alias("rows_before"))
            .select(
                lit(name).alias("table_name"),
                "rows_before",
                exists.alias("exists_after"),
                when(exists, table.read().agg(count("*")).scalar()).alias("rows_after"),
            )
        )

    return reduce(
        DataFrame.union,
        (summarize_table(*entry) for entry in warehouse.star_tables().items()),
    )
