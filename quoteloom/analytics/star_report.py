"""A SQL report over the full star schema that references tables by name only."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.plans.loading import load_and_replay
from quoteloom.plans.warehouse import Warehouse

TIER_LEADERS_SQL = """
WITH tiers AS (
    SELECT run_id,
        CASE
            WHEN market_cap_rank BETWEEN 1 AND 10 THEN 'TOP 10'
            WHEN market_cap_rank BETWEEN 11 AND 20 THEN 'TOP 10-20'
            WHEN market_cap_rank BETWEEN 21 AND 50 THEN 'TOP 20-50'
            WHEN market_cap_rank BETWEEN 51 AND 100 THEN 'TOP 50-100'
            ELSE 'TOP +100'
        END AS ranking,
        count(*) AS quotes,
        min(struct(market_cap IS NULL, -market_cap, id, current_price_other_currency)) AS leader
    FROM fact_quotes
    GROUP BY ALL
), staged AS (
    SELECT run_id, count(*) AS staged_rows FROM stg_quotes GROUP BY run_id
), assets AS (
    SELECT id, min_by(name, struct(symbol, name)) AS name FROM dim_asset GROUP BY id
)
SELECT run_id, ranking, total_market_cap, exchange_rate, currency_name, zeroifnull(quotes) AS quotes,
    leader.id AS leader_id, assets.name AS leader_name,
    leader.current_price_other_currency AS leader_price_ars, zeroifnull(staged_rows) AS staged_rows
FROM fact_cap_tiers
LEFT JOIN tiers USING (run_id, ranking)
LEFT JOIN staged USING (run_id)
LEFT JOIN fact_fx USING (run_id)
LEFT JOIN dim_currency ON currency_id = target_currency_id
LEFT JOIN assets ON assets.id = leader.id
"""


def query_warehouse_by_name(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Query the total market cap, largest asset and exchange rate per run and tier, using SQL table names.

    First loads the warehouse at ``location`` and replays its largest run; superseded rows are never returned.
    """
    warehouse = Warehouse(spark, location)
    load_and_replay(warehouse, data_dir)
    return warehouse.sql(TIER_LEADERS_SQL)
