"""Uniqueness and referential integrity checks for the star schema, whose keys are not enforced."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    count,
    explode,
    lit,
)

from quoteloom.schemas import LONG, TEXT, TIME, conform_to_schema, build_schema
from quoteloom.sources.inputs import read_inputs

VIOLATIONS_SCHEMA = build_schema(
    problem=TEXT, subject=TEXT, conflict_at=TIME, affected_rows=LONG
)
_CURRENCY_PAIR_KEYS = ("source_currency_id", "target_currency_id")


def find_key_violations(
    assets: DataFrame, currencies: DataFrame, quotes: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return one row per violation type and offending key, with the number of affected rows.

    Facts are aggregated by key before the dimension joins, so hot keys do not cause skew.
    """
    currency_ids = rates.select(
        explode(array_distinct(array(*_CURRENCY_PAIR_KEYS))).alias("currency_id")
    )
    violations = {
        "repeated_asset": _count_by_key(assets, "id").filter(col("affected_rows") > 1),
        "unknown_asset": _count_by_key(quotes, "id").join(assets, "id", "left_anti"),
        "unknown_currency": _count_by_key(currency_ids, "currency_id").join(
            currencies, "currency_id", "left_anti"
        ),
        "conflicting_price": _find_conflicts(
            quotes, ("id",), "last_updated", "current_price_usd"
        ),
        "conflicting_rate": _find_conflicts(
            rates, _CURRENCY_PAIR_KEYS, "exchange_rate_date", "exchange_rate"
        ),
    }
    labeled_dfs = (
        conform_to_schema(df.withColumn("problem", lit(name)), VIOLATIONS_SCHEMA)
        for name, df in violations.items()
    )
    return reduce(DataFrame.union, labeled_dfs)


def _count_by_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(_affected_rows()).withColumn("subject", col(key))


def _find_conflicts(
    facts: DataFrame, keys: tuple[str, ...], time_col: str, value_col: str
) -> DataFrame:
    """Find the key and timestamp combinations that have conflicting values in ``value_col``."""
    grouped = facts.dropna(subset=[*keys, time_col]).groupBy(
        *keys, col(time_col).alias("conflict_at")
    )
    key_stats = grouped.agg(
        _affected_rows(), (F.min(value_col) < F.max(value_col)).alias("differ")
    )
    return key_stats.filter("differ").withColumn("subject", concat_ws("/", *keys))


def _affected_rows() -> Column:
    return count("*").alias("affected_rows")


def audit_warehouse_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate asset keys, orphaned facts and conflicting facts in the stored warehouse."""
    table_names = "stored_assets", "stored_currencies", "stored_quotes", "stored_rates"
    return find_key_violations(*read_inputs(spark, data_dir, *table_names))
