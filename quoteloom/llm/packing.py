"""Batch token sequences using length buckets that minimize padding."""

from collections import deque
from collections.abc import Iterator, Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline_outer,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from quoteloom.llm.batches import annotate
from quoteloom.llm.numbering import with_group_index
from quoteloom.llm.tokens import Tokenizer
from quoteloom.llm.workspace import disable_broadcast, stored

_BUCKET_LAYOUT_TYPE = (
    "struct<bucket: int, bucket_length: int, batch_size: int, first_batch: long>"
)


def build_token_sequences(
    docs: DataFrame, tokenizer: Tokenizer, max_length: int = 2048
) -> DataFrame:
    """Tokenize each text into consecutive sequences of at most ``max_length`` tokens, without truncation.

    Columns: ``doc_id``, ``token_offset`` in the document, ``n_tokens``, and ``token_ids`` as the bytes
    of an array of ``tokenizer.id_type``. Null and empty texts produce no sequences.
    """

    def split_tokens(texts: list[str]) -> Iterator[tuple]:
        for ids in map(tokenizer.encode, texts):
            chunks = (
                (offset, ids[offset : offset + max_length])
                for offset in range(0, len(ids), max_length)
            )
            yield ([(offset, len(chunk), chunk.tobytes()) for offset, chunk in chunks],)

    schema = (
        "sequences array<struct<token_offset: long, n_tokens: int, token_ids: binary>>"
    )
    tokenized = annotate(docs.select("doc_id", "text"), split_tokens, schema)
    # With plain inline, Spark would add an empty-array filter and rerun the tokenizer to evaluate it.
    return tokenized.select("doc_id", inline_outer("sequences")).filter(
        col("n_tokens") > 0
    )


def pack_batches(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = 2048,
    buckets: int = 16,
    token_budget: int = 16384,
    seed: int = 0,
) -> DataFrame:
    """Assign each row of ``build_token_sequences`` a ``slot`` in a batch of at most ``token_budget`` tokens.

    ``padding`` is the number of tokens a sequence needs to reach the ``bucket_length`` of its ``bucket``,
    and counts against the budget. Bucket lengths minimize padding over the whole corpus. Each batch has
    a zero-based ``batch_id`` and draws from a single bucket; only a bucket's last batch may be partial.

    Sequence order is randomized deterministically by ``seed``. Duplicate rows are retained and placed
    independently. Long texts are split. Null texts, empty texts and empty input produce no rows.
    ``doc_id`` is passed through, even if null; other input columns are dropped.
    """
    if not 1 <= max_length <= token_budget or buckets < 1:
        raise ValueError("need 1 <= max_length <= token_budget and at least one bucket")
    with_ids = build_token_sequences(docs, tokenizer, max_length).withColumns(
        {
            "row": monotonically_increasing_id(),
            "content": xxhash64(lit(seed), "doc_id", "token_offset", "token_ids"),
        }
    )
    sequences = stored(with_ids, "token-sequences")
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    layout = _bucket_layout(
        histogram, optimal_bucket_lengths(histogram, buckets), token_budget
    )

    bucketed = sequences.select("row", "content", layout.alias("layout")).select(
        "row", "content", "layout.*"
    )
    with_copy_index = with_group_index(bucketed, "copy", "content", "row")
    with_position = with_group_index(
        with_copy_index, "place", "bucket", xxhash64("content", "copy"), "row"
    )
    assignments = with_position.select(
        "row",
        "bucket",
        "bucket_length",
        expr("first_batch + place div batch_size").alias("batch_id"),
        (col("place") % col("batch_size")).cast("int").alias("slot"),
    )
    return (
        disable_broadcast(sequences)
        .join(assignments, "row")
        .select(
            "doc_id",
            "token_offset",
            "n_tokens",
            *assignments.columns[1:],
            (col("bucket_length") - col("n_tokens")).alias("padding"),
            "token_ids",
        )
    )


def optimal_bucket_lengths(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` bucket lengths that minimize total padding, in ascending order."""
    lengths = [0, *sorted(histogram)]
    cum_counts = list(
        accumulate((histogram[length] for length in lengths[1:]), initial=0)
    )
    costs = [length * count for length, count in zip(lengths, cum_counts)]
    backpointers = [[0] * len(lengths)]
    for _ in range(min(buckets, len(histogram)) - 1):
        costs, splits = _add_optimal_bucket(costs, lengths, cum_counts)
        backpointers.append(splits)
    bucket_lengths, end = [], len(histogram)
    while end:
        bucket_lengths.append(lengths[end])
        end = backpointers.pop()[end]
    return bucket_lengths[::-1]


def _add_optimal_bucket(
    costs: list[int], lengths: list[int], cum_counts: list[int]
) -> tuple[list, list]:
    """Return the minimum costs and their split points when one more bucket is allowed.

    For each ``end``, minimizes ``costs[split] + lengths[end] * (cum_counts[end] - cum_counts[split])``
    using the convex hull trick. Only splits on the lower convex hull of (count, cost) can be optimal,
    and the optimum moves right as the length grows, so one pass suffices.
    """

    def compute_cost(split: int, end: int) -> int:
        return costs[split] + lengths[end] * (cum_counts[end] - cum_counts[split])

    def is_convex(left: int, middle: int, right: int) -> bool:
        dy = costs[right] - costs[left]
        dx = cum_counts[right] - cum_counts[left]
        return (costs[middle] - costs[left]) * dx < dy * (
            cum_counts[middle] - cum_counts[left]
        )

    hull, splits = deque([0]), [0]
    for end in range(1, len(lengths)):
        while len(hull) > 1 and compute_cost(hull[1], end) <= compute_cost(
            hull[0], end
        ):
            hull.popleft()
        splits.append(hull[0])
        while len(hull) > 1 and not is_convex(hull[-2], hull[-1], end):
            hull.pop()
        hull.append(end)
    return [compute_cost(split, end) for end, split in enumerate(splits)], splits


def _bucket_layout(
    histogram: Mapping[int, int], bucket_lengths: list[int], token_budget: int
) -> Column:
    """Return a struct column with each sequence's bucket and that bucket's length, batch size and first batch id."""
    entries, first_batch = [], 0
    for bucket, (prev_length, length) in enumerate(
        zip([0, *bucket_lengths], bucket_lengths)
    ):
        batch_size = token_budget // length
        entries.append(
            struct(*map(lit, (bucket, length, batch_size, first_batch))).cast(
                _BUCKET_LAYOUT_TYPE
            )
        )
        n_sequences = sum(
            count for size, count in histogram.items() if prev_length < size <= length
        )
        first_batch += -(-n_sequences // batch_size)
    layouts = array(*entries).cast(f"array<{_BUCKET_LAYOUT_TYPE}>")
    return F.filter(layouts, lambda entry: entry["bucket_length"] >= col("n_tokens"))[0]
