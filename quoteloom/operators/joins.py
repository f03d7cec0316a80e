"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    pmod,
    to_date,
    unix_date,
    xxhash64,
    zeroifnull,
)

ROWS_PER_SHARE = 500_000

_ANY_NUMBER = 2**31 - 1


def join_aggregate(
    rows: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate grouped by the same ``keys``, letting a skewed key be split across tasks.

    Adaptive query execution broadcasts the aggregate if it is small and otherwise splits skewed
    partitions, but only when both sides come directly from a shuffle. An aggregate is already
    partitioned by its keys, so a no-op coalesce is used to discard that partitioning information.
    """
    return rows.join(aggregated.coalesce(_ANY_NUMBER), list(keys), how)


def join_by_day(
    rows: DataFrame, right: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    """Inner join with the output clustered by day, which avoids another shuffle on write.

    Matching rows must have the same ``time``, which may be null. A large day is hashed by ``keys`` into buckets
    of about ``ROWS_PER_SHARE`` rows. Only the bucket counts are broadcast: 366 rows per year of history.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    day = zeroifnull(unix_date(to_date(time)))
    bucket_counts = rows.groupBy(day.alias("_day")).agg(
        ceil(count("*") / ROWS_PER_SHARE).alias("_shares")
    )
    bucket = col("_day") * col("_shares") + pmod(xxhash64(*keys), "_shares")

    def repartition_by_day(df: DataFrame) -> DataFrame:
        with_counts = df.withColumn("_day", day).join(broadcast(bucket_counts), "_day")
        assigned = with_counts.select(
            *df.columns, pmod(bucket, num_partitions).cast("int").alias("_partition")
        )
        return assigned.repartitionById(num_partitions, "_partition")

    return (
        repartition_by_day(rows)
        .join(repartition_by_day(right).drop(time).hint("merge"), [*keys, "_partition"])
        .drop("_partition")
    )


def semi_join(rows: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose ``keys`` have a match in ``right``."""
    return join_aggregate(rows, right.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose ``keys`` have no match in ``right``."""
    return join_aggregate(rows, right.select(*keys).distinct(), keys, "left_anti")
