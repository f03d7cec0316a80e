"""Distributed row numbering within arbitrarily large groups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from quoteloom.llm.corpus import lookup_join, unique_column_name
from quoteloom.llm.workspace import stored

# ``monotonically_increasing_id`` stores the row number within a partition in its low 33 bits.
_ROW_BITS = 33


def with_group_index(
    df: DataFrame, output_col: str, group_col: str, *order_by: Column | str
) -> DataFrame:
    """Add ``output_col``, the zero-based row number within each group. ``group_col`` may contain nulls.

    A range sort spreads each group across partitions. Rows are numbered within each partition, then offset
    by a prefix sum of the partition counts. Range boundaries are sampled and may change on recomputation,
    so the sorted result is materialized before use.
    """
    rank_col = unique_column_name(df, "rank")
    offset_col = unique_column_name(df, "shift")
    # Use the input partition id as the last sort key so that heavily repeated keys can span partitions.
    sorted_df = df.withColumn(rank_col, spark_partition_id()).orderBy(
        group_col, *order_by, rank_col
    )
    ranked = stored(
        sorted_df.withColumn(rank_col, monotonically_increasing_id()), "sorted-rows"
    )

    block = struct(
        col(group_col).alias("group"), shiftright(rank_col, _ROW_BITS).alias("task")
    )
    block_stats = ranked.groupBy(block.alias("block")).agg(
        count("*").alias("size"), F.min(rank_col).alias("first")
    )
    running_count = F.sum("size").over(
        Window.partitionBy("block.group").orderBy("block.task")
    )
    offsets = stored(
        block_stats.select(
            "block", (running_count - col("size") - col("first")).alias(offset_col)
        ),
        "blocks",
    )
    return (
        lookup_join(ranked, block, offsets)
        .withColumn(output_col, col(rank_col) + col(offset_col))
        .drop(rank_col, offset_col)
    )
