"""Top-N rows, row numbers and exact medians within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
    zeroifnull,
)

from quoteloom.operators.joins import join_aggregate
from quoteloom.operators.series import Series, running_sum
from quoteloom.session import truncate_lineage

# ``monotonically_increasing_id`` stores the row number within a partition in its lower 33 bits.
_ROW_BITS = 33


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], n: int, *order_by: Column | str
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark also applies the limit
    before the shuffle, so each task sends only a few rows of a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= n)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(rows, keys, 1, *order_by).drop("place")


def build_ranked_series(
    rows: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> tuple[Series, DataFrame]:
    """Return a ``Series`` that orders each group by ``order_by``, and the ranked rows to use with it.

    Range partitioning spreads a large group over many partitions, which become the blocks of the series.
    The range boundaries are sampled, so the sorted rows are checkpointed before anything depends on them.
    """
    ranked = rows.orderBy(*keys, *order_by).withColumn(
        "_rank", monotonically_increasing_id()
    )
    series = Series(
        tuple(keys), ("_rank",), (lambda rank: shiftright(rank, _ROW_BITS),)
    )
    return series, truncate_lineage(ranked)


def with_row_number(
    rows: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Add a 1-based row number within each group as ``place``."""
    return _assign_row_numbers(*build_ranked_series(rows, keys, *order_by))


def exact_median(
    rows: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute each group's ``size``, ``median`` and ``extra_aggs`` over rows with a non-null value.

    Unlike ``F.median``, this never collects all of a group's values in one task.
    """
    series, ranked = build_ranked_series(
        rows.filter(col(value_col).isNotNull()), keys, value_col
    )
    group_stats = ranked.groupBy(*keys).agg(count("*").alias("size"), *extra_aggs)
    is_middle_row = F.abs(2 * col("place") - col("size") - 1) <= 1
    middle_rows = join_aggregate(
        _assign_row_numbers(series, ranked), group_stats, keys
    ).filter(is_middle_row)
    return middle_rows.groupBy(*group_stats.columns).agg(avg(value_col).alias("median"))


def _assign_row_numbers(series: Series, ranked: DataFrame) -> DataFrame:
    counted = series.with_earlier(ranked, place=running_sum(lit(1)))
    return counted.withColumn("place", zeroifnull("place") + 1).drop("_rank")
