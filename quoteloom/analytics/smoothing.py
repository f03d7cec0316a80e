"""Exponential smoothing of irregularly spaced prices over each asset's full history.

Each tick updates the level to ``w * level + (1 - w) * price``, where ``w`` halves for every
half-life elapsed since the previous tick. Unrolling this recurrence gives a sum in which each tick's
contribution decays only with its age. No sequential pass is needed: the level is a running sum within
blocks of one half-life, plus the decayed total of the preceding blocks.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    expm1,
    greatest,
    lag,
    least,
    lit,
    min_by,
    pmod,
    struct,
    when,
    zeroifnull,
)

from quoteloom.analytics.ticks import read_ticks
from quoteloom.functions.numbers import clamp
from quoteloom.functions.times import HOUR, interval_index, to_micros

# Blocks are summed in spans of this size to keep the power-of-two scale factors small.
_HALF_LIVES_PER_SPAN = 32
# After this many spans of decay, even the largest double underflows to zero.
_SPANS_TO_UNDERFLOW = 2100 // _HALF_LIVES_PER_SPAN + 2


def with_smoothed_price(ticks: DataFrame, half_life: int = HOUR) -> DataFrame:
    """Return each tick with its ``smoothed_price``. An asset's level is initialized to its first price."""
    tick_micros = to_micros("last_updated")
    price = col("price")

    def smoothing_factor(gap: Column) -> Column:
        return coalesce(-expm1(math.log(0.5) / half_life * gap), lit(1.0))

    def inverse_decay(time: Column) -> Column:
        """Return the factor that reverses the decay between the block's start and ``time``."""
        return F.pow(lit(2.0), (time - col("block") * half_life) / half_life)

    block_window = Window.partitionBy("id", "block").orderBy("last_updated")
    has_previous = col("previous_at").isNotNull()
    terms = (
        ticks.withColumn("block", interval_index("last_updated", half_life))
        .repartition("id", "block")
        .withColumn("previous_at", lag(tick_micros).over(block_window))
        .withColumn(
            "term",
            when(
                has_previous,
                smoothing_factor(tick_micros - col("previous_at"))
                * price
                * inverse_decay(tick_micros),
            ),
        )
    )
    asset_window = Window.partitionBy("id").orderBy("block")
    prior_blocks_window = asset_window.rowsBetween(Window.unboundedPreceding, -1)
    # A block's first tick has its predecessor in another block, so compute its term on the block row.
    blocks = terms.groupBy("id", "block").agg(
        F.min(tick_micros).alias("first_at"),
        min_by(price, tick_micros).alias("first_price"),
        zeroifnull(F.sum("term")).alias("later_terms"),
        lag(F.max(tick_micros)).over(asset_window).alias("last_before"),
        F.min(F.min(price)).over(prior_blocks_window).alias("low_before"),
        F.max(F.max(price)).over(prior_blocks_window).alias("high_before"),
    )
    first_at = col("first_at")
    first_term = (
        smoothing_factor(first_at - col("last_before"))
        * col("first_price")
        * inverse_decay(first_at)
    )
    levels = _with_decayed_level(blocks, first_term + col("later_terms"))
    levels = levels.select(
        "id",
        "block",
        "level",
        "last_before",
        "low_before",
        "high_before",
        first_term.alias("first_term"),
    )

    intermediate_sum = F.sum("term").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_sum = col("level") + when(
        has_previous, col("first_term") + col("between")
    ).otherwise(0.0)
    weighted_price = (
        smoothing_factor(tick_micros - coalesce("previous_at", "last_before")) * price
    )
    # Clamp the level because rounding could push it just outside the range of prices seen so far.
    level = clamp(
        prior_sum / inverse_decay(tick_micros) + weighted_price,
        least("low", "low_before"),
        greatest("high", "high_before"),
    )
    extremes = {
        "low": F.min(price).over(block_window),
        "high": F.max(price).over(block_window),
    }
    return (
        terms.withColumns({"between": zeroifnull(intermediate_sum), **extremes})
        .join(levels, ["id", "block"], "left")
        .select("id", "last_updated", price, level.alias("smoothed_price"))
    )


def _with_decayed_level(blocks: DataFrame, block_total: Column) -> DataFrame:
    """Add ``level``: the sum of an asset's preceding block totals, each halved once per elapsed block."""
    block_offset = pmod("block", lit(_HALF_LIVES_PER_SPAN))
    scaled_blocks = blocks.withColumns(
        {
            "span": col("block") - block_offset,
            "amount": block_total * F.pow(lit(2.0), block_offset),
        }
    ).repartition("id")
    prior_spans_window = Window.partitionBy("id").orderBy("span")
    prior_spans_window = prior_spans_window.rangeBetween(
        -_SPANS_TO_UNDERFLOW * _HALF_LIVES_PER_SPAN, -1
    )
    history = collect_list(struct("span", F.sum("amount").alias("amount"))).over(
        prior_spans_window
    )
    decayed_total = aggregate(
        "history",
        lit(0.0),
        lambda acc, x: acc + x.amount * F.pow(lit(0.5), col("span") - x.span),
    )
    spans = scaled_blocks.groupBy("id", "span").agg(history.alias("history"))
    span_window = Window.partitionBy("id", "span").orderBy("block")
    prior_sum = F.sum("amount").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        scaled_blocks.withColumn("before", zeroifnull(prior_sum))
        .join(
            spans.select("id", "span", decayed_total.alias("carried")),
            ["id", "span"],
            "left",
        )
        .withColumn(
            "level", (col("carried") + col("before")) * F.pow(lit(0.5), block_offset)
        )
    )


def smoothed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each tick's exponentially smoothed price, using a one-hour half-life."""
    return with_smoothed_price(read_ticks(spark, data_dir))
