"""Mix sources to target weights using systematic sampling."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from quoteloom.llm.corpus import lookup_join, unique_column_name, word_count
from quoteloom.llm.numbering import with_group_index
from quoteloom.llm.workspace import disable_broadcast, stored

# Sum expected copies as decimals so that rounding errors never give a document an extra copy.
_COPIES_TYPE = "decimal(16,12)"
_OFFSET_STEPS = 10**9


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and word budget for a data mixture.

    ``weights`` are assigned round-robin to sources sorted in code point order, nulls last. The budget,
    ``volume`` times the corpus word count, is split by weight. Each source is capped at ``max_epochs``
    times its own word count, and the excess is redistributed by weight until no source exceeds its cap.
    """

    weights: Sequence[float] = (5, 2, 1)
    volume: float = 1.5
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.weights, default=0) <= 0
            or self.volume < 0
            or not 1 <= self.max_epochs < 10_000
        ):
            raise ValueError(
                "weights must be positive, volume at least 0 and max_epochs 1 to 9,999"
            )


def plan_mixture(docs: DataFrame, config: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Return each input row's ``doc_id``, ``source``, word count (``size``) and number of sampled ``copies``.

    ``source_size`` and ``target`` are the source's available and target word counts. Each source deviates
    from its target by less than its longest document, and no document gets more than ``max_epochs`` copies.
    A null source is its own group, and a source without words contributes nothing. Duplicate rows are
    sampled separately. The result is deterministic for the same rows and seed, regardless of partitioning.
    Null text counts as zero words, other columns are ignored, and empty input yields empty output.
    """
    sampled = _systematic_sample(
        docs.select("doc_id", "source", *_size_and_hash_columns()), config
    )
    return sampled.select("doc_id", "source", "size", "source_size", "target", "copies")


def mix_sources(docs: DataFrame, config: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Repeat each row by its ``copies`` count from ``plan_mixture``, leaving all columns unchanged."""
    id_col, stats_col, copy_col = (
        unique_column_name(docs, name) for name in ("row", "measures", "copy")
    )
    with_ids = docs.withColumns(
        {
            id_col: monotonically_increasing_id(),
            stats_col: struct(*_size_and_hash_columns()),
        }
    )
    stored_docs = stored(with_ids, "mixed-rows")
    # Exclude the text from the sort by size to avoid skew: one task would get all the longest texts.
    sampled = _systematic_sample(
        stored_docs.select(id_col, "doc_id", "source", f"{stats_col}.*"), config
    )
    exploded = sampled.select(
        id_col, explode(array_repeat(lit(True), col("copies"))).alias(copy_col)
    )
    return (
        disable_broadcast(stored_docs)
        .join(exploded, id_col)
        .drop(id_col, stats_col, copy_col)
    )


def _size_and_hash_columns() -> tuple[Column, Column]:
    return word_count().alias("size"), xxhash64("text").alias("content")


def _systematic_sample(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Give each document one copy per integer crossed by its source's cumulative sum of expected copies.

    Sorting by size makes the rounding errors of long and short documents cancel out.
    """
    seed = lit(config.seed)
    indexed = with_group_index(
        doc_sizes,
        "place",
        "source",
        "size",
        xxhash64(seed, "doc_id", "content"),
        "doc_id",
    )
    sources = _with_source_targets(
        indexed.groupBy("source").agg(F.sum("size").alias("source_size")), config
    )
    # Wrap the join key in a struct to make the join null-safe.
    targets = stored(
        sources.select(struct("source").alias("key"), "source_size", "target"),
        "targets",
    )

    expected_copies = zeroifnull(try_divide("target", "source_size")).cast(_COPIES_TYPE)
    offset = (pmod(xxhash64(seed, "source"), _OFFSET_STEPS) / _OFFSET_STEPS).cast(
        _COPIES_TYPE
    )
    # Expected copies are constant within a source, so the prefix sum reduces to a multiplication.
    prefix_sum = offset + col("place").cast("decimal(18,0)") * expected_copies
    copies = floor(prefix_sum + expected_copies) - floor(prefix_sum)
    return lookup_join(indexed, struct("source"), targets).withColumn(
        "copies", copies.cast("int")
    )


def _with_source_targets(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add each source's ``target``: its weight times a shared scale factor, capped by ``max_epochs``."""
    indexed = with_group_index(
        sources.withColumn("all", lit(0)), "turn", "all", asc_nulls_last("source")
    )
    weights = array(*(lit(float(weight)) for weight in config.weights))
    weight = weights[(col("turn") % len(config.weights)).cast("int")]
    cap = col("source_size") * float(config.max_epochs)
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * scale
        remaining = config.volume * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        num_capped, next_scale = indexed.agg(
            count_if(is_capped), remaining / F.sum(when(~is_capped, weight))
        ).first()
        if num_capped <= prev_num_capped or next_scale is None:
            return indexed.withColumn("target", least(cap, weight * scale))
        scale, prev_num_capped = next_scale, num_capped
