"""Exact substring deduplication, using one suffix array per shard of the corpus.

A window is a substring of ``length`` bytes. Its anchor (minimizer) is the minimum hash of its shorter
substrings, so equal windows have equal anchors regardless of position. Texts are split into overlapping
segments whose windows share an anchor, and segments are sharded by anchor. All occurrences of a window
therefore end up in the same suffix array and none is missed. Anchors that occur only once cannot repeat
and are skipped. Identical segments are deduplicated before sorting and carry a copy count.

A common line can skew an anchor so that its segments exceed the shard size. Those segments are split again
with longer anchors, and finally with the whole window as the anchor, which only equal windows share.

Word windows are split and sharded in the same way, with a 64-bit hash of each word in place of a byte.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from quoteloom.functions.arrays import bind_once
from quoteloom.llm.batches import map_groups, map_rows
from quoteloom.llm.characters import combined, runs
from quoteloom.llm.corpus import bloom_lookup_join, text_bytes, text_hash
from quoteloom.llm.suffix_array import build_lcp_array, build_suffix_array
from quoteloom.llm.workspace import Workspace, stored
from quoteloom.operators.joins import join_aggregate
from quoteloom.operators.ranking import first_per_group

# Cap the number of windows per segment, because the anchor never changes in periodic text.
_WINDOWS_PER_SEGMENT = 1024
# Long texts are hashed this many windows at a time.
_WINDOWS_PER_BLOCK = 2**16
_POSITION_MASK = np.uint64(2**24 - 1)
_IS_WHITESPACE = bytes(bytes([byte]).isspace() for byte in range(256))


class _WindowConfig(NamedTuple):
    """Configuration for windows of ``length`` symbols, where a symbol is a byte or a word.

    ``edges`` returns the byte offset of each symbol in a text, followed by the end offset. ``ranks`` sorts
    the suffixes of a symbol array and assigns equal ranks to those whose first ``length`` symbols match.
    """

    length: int
    symbols: Callable[[bytes], np.ndarray]
    edges: Callable[[bytes], Sequence[int]]
    ranks: Callable[[np.ndarray, int], np.ndarray]


def remove_repeats(
    docs: DataFrame,
    length: int = 400,
    shard_bytes: int = 2**18,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once in the corpus.

    Adds ``removed``, the maximal removed spans as ``start`` and exclusive ``stop`` UTF-8 byte offsets, and
    ``kept_bytes``, the remaining bytes, which may be cut mid-character. Matches never cross document
    boundaries, but may overlap or fall within one document. All occurrences are removed: a text of at least
    ``length`` bytes that appears in two rows is removed from both. Shorter texts are always kept, and null
    text is treated as empty.

    A passage with short words or different line wrapping can repeat without sharing that many bytes.
    If ``passage_words`` is set, a second pass adds ``passages``: the maximal spans covered by a repeated
    sequence of that many words, ignoring whitespace differences. Their ``start`` and ``stop`` are word
    offsets. Passages are only reported and do not affect what is removed.

    Returns one row per input row, regardless of id or text length, so empty input gives empty output.
    Input columns are preserved unless they share a name with an output column.
    """
    if length < 2:
        raise ValueError("length must be at least 2")
    if passage_words is not None and passage_words < 2:
        raise ValueError("passage_words must be at least 2")
    spans = _find_spans_by_text(
        docs,
        _WindowConfig(length, _to_byte_array, _byte_offsets, _byte_ranks),
        shard_bytes,
        "removed",
    )
    if passage_words:
        word_config = _WindowConfig(
            passage_words, _word_hashes, _word_offsets, _word_ranks
        )
        passages = _find_spans_by_text(docs, word_config, shard_bytes, "passages")
        spans = stored(spans.join(passages, "unit", "full"), "repeated-spans")
    annotated = bloom_lookup_join(docs, text_hash(), spans)
    annotated = annotated.withColumns(
        {name: coalesce(name, array()) for name in spans.columns[1:]}
    )
    return annotated.withColumn(
        "kept_bytes",
        bind_once(text_bytes(), lambda data: _remove_spans(data, col("removed"))),
    )


def _find_spans_by_text(
    docs: DataFrame, config: _WindowConfig, shard_bytes: int, name: str
) -> DataFrame:
    """Return the hash of each text that contains a repeated window, with its spans in the column ``name``."""
    length = config.length
    anchor_lengths = sorted({max(1, length // 3), length - length // 25, length})
    eligible_docs = docs.filter(octet_length("text") >= length)
    texts = eligible_docs.select(
        text_hash().alias("unit"), lit(1).alias("copies"), text_bytes().alias("data")
    )
    with Workspace(docs.sparkSession, "repeats") as workspace:
        spans = _find_repeated_spans(
            texts, config, anchor_lengths, shard_bytes, workspace
        )
        sorted_spans = sort_array(collect_list(struct("start", "stop"))).alias(name)
        return stored(spans.groupBy("unit").agg(sorted_spans), "repeated-spans")


def _find_repeated_spans(
    units: DataFrame,
    config: _WindowConfig,
    anchor_lengths: Sequence[int],
    shard_bytes: int,
    workspace: Workspace,
) -> DataFrame:
    """Return the maximal spans covered by repeated windows per ``unit`` (a text, or a segment when recursing)."""
    anchor_length, *remaining_lengths = anchor_lengths
    locations = workspace.store(_places(units, config, anchor_length))
    anchor_counts = locations.groupBy("anchor").agg(
        F.sum(col("copies") + col("recurs").cast("int")).alias("seen")
    )
    locations = workspace.store(
        join_aggregate(
            locations, anchor_counts.filter("seen > 1"), ["anchor"], "left_semi"
        )
    )
    segments = workspace.store(_deduplicate_segments(units, locations))

    is_skewed = col("anchor_bytes") > shard_bytes
    if remaining_lengths and not segments.filter(is_skewed).isEmpty():
        skewed_segments = segments.filter(is_skewed).select("unit", "copies", "data")
        spans = workspace.store(
            _find_repeated_spans(
                skewed_segments, config, remaining_lengths, shard_bytes, workspace
            )
        )
        spans = spans.union(
            _find_repeats_by_shard(segments.filter(~is_skewed), config, shard_bytes)
        )
    else:
        spans = _find_repeats_by_shard(segments, config, shard_bytes)
    occurrences = locations.join(spans.withColumnRenamed("unit", "piece"), "piece")
    unit_offsets = (
        (col("position") + col(bound)).alias(bound) for bound in ("start", "stop")
    )
    return _merge_spans(occurrences.select("unit", *unit_offsets))


def _places(units: DataFrame, config: _WindowConfig, anchor_length: int) -> DataFrame:
    """Return each segment's location and anchor, with a 128-bit fingerprint in place of its symbols.

    ``position`` is in symbols; ``offset`` and ``size`` are in bytes.
    """
    length = config.length

    def locate_segments(rows: Iterator[tuple]) -> Iterator[tuple]:
        for unit, copies, data in rows:
            symbols = config.symbols(data)
            byte_offsets = config.edges(data)
            for block_start in range(0, len(symbols) - length + 1, _WINDOWS_PER_BLOCK):
                block = symbols[
                    block_start : block_start + _WINDOWS_PER_BLOCK + length - 1
                ]
                for start, stop, anchor, recurs in _split_into_segments(
                    block, length, anchor_length
                ):
                    fingerprint = xxhash.xxh3_128_digest(block[start:stop])
                    offset = byte_offsets[block_start + start]
                    end = byte_offsets[block_start + stop]
                    yield unit, copies, block_start + start, offset, end - offset, anchor, recurs, fingerprint

    location_schema = "unit binary, copies long, position int, offset int, size int"
    return map_rows(
        units,
        locate_segments,
        f"{location_schema}, anchor long, recurs boolean, piece binary",
    )


def _split_into_segments(
    symbols: np.ndarray, length: int, anchor_length: int
) -> Iterator[tuple[int, int, int, bool]]:
    """Yield each segment's start, stop and anchor, and whether the anchor recurs within the segment."""
    hashes = _sliding_reduce(symbols.astype(np.uint64), anchor_length, combined)
    packed_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    anchor_positions = (
        _sliding_reduce(packed_keys, length - anchor_length + 1, np.minimum)
        & _POSITION_MASK
    ).view(np.int64)
    anchors = hashes.view(np.int64)[anchor_positions]
    boundaries = (np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()
    for run_start, run_stop in zip([0, *boundaries], [*boundaries, len(anchors)]):
        for first in range(run_start, run_stop, _WINDOWS_PER_SEGMENT):
            last = min(first + _WINDOWS_PER_SEGMENT, run_stop) - 1
            yield first, last + length, anchors.item(first), anchor_positions.item(
                first
            ) != anchor_positions.item(last)


def _sliding_reduce(values: np.ndarray, width: int, reduce_fn: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered range on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = reduce_fn(values[:-step], values[step:])
        covered += step
    return values


def _deduplicate_segments(units: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each distinct segment as a new ``unit``, with its data and the total segment bytes for its anchor."""
    segments = locations.groupBy("anchor", "piece").agg(
        F.sum("copies").alias("copies"),
        F.min(struct("unit", "offset", "size")).alias("source"),
    )
    anchor_sizes = segments.groupBy("anchor").agg(
        F.sum("source.size").alias("anchor_bytes")
    )
    segment_struct = struct(
        "anchor", "anchor_bytes", "piece", "copies", "source.offset", "source.size"
    )
    with_anchor_sizes = join_aggregate(segments, anchor_sizes, ["anchor"])
    segments_by_unit = with_anchor_sizes.groupBy("source.unit").agg(
        collect_list(segment_struct).alias("cuts")
    )

    def extract_segments(data: Column) -> Column:
        return transform(
            "cuts",
            lambda segment: segment.withField(
                "data", substring(data, segment["offset"] + 1, segment["size"])
            ),
        )

    sources = first_per_group(units, ["unit"], "copies").join(segments_by_unit, "unit")
    # Bind the binary column once: every reference copies it, so one per segment would be quadratic for long texts.
    extracted = sources.select(inline(bind_once(col("data"), extract_segments)))
    return extracted.select(
        "anchor", "anchor_bytes", col("piece").alias("unit"), "copies", "data"
    )


def _find_repeats_by_shard(
    segments: DataFrame, config: _WindowConfig, shard_bytes: int
) -> DataFrame:
    def search_shards(anchor_groups: Iterator[list[tuple]]) -> Iterator[tuple]:
        shard, size = [], 0
        for group in anchor_groups:
            shard += group
            size += sum(len(data) for *_, data in group)
            if size >= shard_bytes:
                yield from _find_repeated_windows(shard, config)
                shard, size = [], 0
        if shard:
            yield from _find_repeated_windows(shard, config)

    rows = segments.select("anchor", "unit", "copies", "data")
    return map_groups(
        rows, ["anchor"], search_shards, "unit binary, start int, stop int"
    )


def _find_repeated_windows(
    shard: list[tuple], config: _WindowConfig
) -> Iterator[tuple]:
    """Find a shard's repeated spans by summing copies per rank. Suffixes of equal rank start with the same window."""
    _, units, copies, data = zip(*shard)
    length = config.length
    segments = [config.symbols(segment) for segment in data]
    sizes = np.array([len(segment) + 1 for segment in segments])
    text = np.insert(np.concatenate(segments), np.cumsum(sizes - 1), 0xFF)
    ends = np.cumsum(sizes)
    is_full_window = np.repeat(ends, sizes) - np.arange(len(text)) > length
    ranks = config.ranks(text, length)
    occurrences = np.bincount(ranks, np.repeat(copies, sizes) * is_full_window)
    run_starts, run_stops = runs(is_full_window & (occurrences[ranks] > 1))
    segment_indices = np.searchsorted(ends, run_starts, side="right")
    segment_starts = (ends - sizes)[segment_indices]
    starts = run_starts - segment_starts
    stops = run_stops - 1 + length - segment_starts
    return zip([units[i] for i in segment_indices], starts.tolist(), stops.tolist())


def _to_byte_array(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8)


def _byte_offsets(data: bytes) -> Sequence[int]:
    return range(len(data) + 1)


def _byte_ranks(text: np.ndarray, length: int) -> np.ndarray:
    """Rank suffixes, starting a new rank where adjacent suffix array entries share fewer than ``length`` bytes."""
    suffixes = build_suffix_array(text)
    ranks = np.empty_like(suffixes)
    ranks[suffixes] = np.cumsum(build_lcp_array(text, suffixes) < length)
    return ranks


def _word_hashes(data: bytes) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, data.split())), "<u8")


def _word_offsets(data: bytes) -> Sequence[int]:
    is_space = np.frombuffer((b" " + data).translate(_IS_WHITESPACE), bool)
    return [*np.flatnonzero(is_space[:-1] > is_space[1:]).tolist(), len(data)]


def _word_ranks(text: np.ndarray, length: int) -> np.ndarray:
    """Rank word suffixes by prefix doubling, since there are too many distinct words for a bucket sort."""

    def dense_rank(values: np.ndarray) -> np.ndarray:
        return np.unique(values, return_inverse=True)[1]

    return _sliding_reduce(
        dense_rank(np.pad(text, (0, length - 1))),
        length,
        lambda left, right: dense_rank(left << 32 | right),
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each unit."""
    unit_window = Window.partitionBy("unit").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        unit_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.distinct().withColumn("opens", col("start") > prev_max_stop)
    grouped = flagged.withColumn("run", count_if("opens").over(unit_window)).groupBy(
        "unit", "run"
    )
    return grouped.agg(F.min("start").alias("start"), F.max("stop").alias("stop")).drop(
        "run"
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = array_prepend(spans["stop"], 0)
    stops = array_append(spans["start"], F.length(data))
    # array_join only accepts strings; casting between binary and string preserves the bytes.
    gaps = zip_with(
        starts, stops, lambda start, stop: substring(data, start + 1, stop - start)
    )
    return array_join(gaps.cast("array<string>"), "").cast("binary")
