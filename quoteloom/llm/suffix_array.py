"""Build a shard's suffix array by two-stage sorting (Itoh and Tanaka, SPIRE 1999), and its LCP array."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Two buckets per byte value: L-type suffixes (greater than their successor), then S-type (smaller).
_BUCKETS = 512
_BUCKET_BITS, _BUCKETS_PER_KEY = 10, 4
_KEY_BITS = _BUCKET_BITS * _BUCKETS_PER_KEY
_MAX_COMPARISON_WIDTH = 256

MAX_TEXT_BYTES = 2 ** (63 - _KEY_BITS)


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of the suffixes of a non-empty byte array, in lexicographic order.

    Only S-type suffixes are sorted directly. The order of the L-type suffixes is induced
    in a single scan over the buckets.
    """
    if len(text) > MAX_TEXT_BYTES:
        raise ValueError(f"a shard holds at most {MAX_TEXT_BYTES} bytes")
    is_s_type = _s_type_mask(text)
    buckets = text.astype(np.uint16) * 2 + is_s_type
    bucket_sizes = np.bincount(buckets, minlength=_BUCKETS)
    bucket_stops = np.cumsum(bucket_sizes)
    is_s_bucket = np.arange(_BUCKETS) % 2 == 1
    suffixes = np.empty(len(text), np.int64)
    suffixes[np.repeat(is_s_bucket, bucket_sizes)] = _sort_directly(
        buckets, np.flatnonzero(is_s_type)
    )

    write_offsets = np.where(is_s_bucket, bucket_stops, bucket_stops - bucket_sizes)
    follows_l_type = np.concatenate([[False], ~is_s_type])

    def induce_from(successors: np.ndarray) -> None:
        starts = successors[follows_l_type[successors]] - 1
        starts = starts[np.argsort(buckets[starts], kind="stable")]
        counts = np.bincount(buckets[starts], minlength=_BUCKETS)
        write_offsets[:] += counts
        suffixes[
            np.repeat(write_offsets - np.cumsum(counts), counts)
            + np.arange(len(starts))
        ] = starts

    induce_from(np.array([len(text)]))
    for bucket in np.flatnonzero(bucket_sizes):
        read_offset = bucket_stops[bucket] - bucket_sizes[bucket]
        while read_offset < bucket_stops[bucket]:
            batch = suffixes[read_offset : write_offsets[bucket]]
            induce_from(batch)
            read_offset += len(batch)
    return suffixes


def build_lcp_array(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor in the suffix array.

    If an adjacent pair continues the match of an adjacent pair one byte to the left, its LCP is that pair's
    minus one, so only the irreducible pairs are compared (Kärkkäinen, Manzini and Puglisi, CPM 2009).
    """
    predecessors = np.empty_like(suffixes)
    predecessors[suffixes] = np.concatenate([[len(text)], suffixes[:-1]])
    is_reducible = (predecessors[1:] == predecessors[:-1] + 1) & (
        text[:-1] == text.take(predecessors[:-1], mode="clip")
    )
    irreducible = np.flatnonzero(np.concatenate([[True], ~is_reducible]))
    match_stops = np.zeros_like(suffixes)
    match_stops[irreducible] = irreducible + _match_lengths(
        text, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_stops)[suffixes] - suffixes


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    """Flag S-type positions, where the next different byte is greater. End of text sorts before any byte."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_run = np.append(text[run_ends] < text[run_ends + 1], False)
    return np.repeat(is_s_run, np.diff(run_ends, prepend=-1, append=len(text) - 1))


def _sort_directly(buckets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sort the suffixes at ``starts`` by their bytes up to the next start, then break ties by prefix doubling.

    The number of passes is therefore logarithmic rather than linear in the length of a repeat.
    """
    padded = np.pad(buckets.astype(np.int64) + 1, (0, _BUCKETS_PER_KEY))
    keys = np.zeros(len(buckets) + 1, np.int64)
    for offset in range(_BUCKETS_PER_KEY):
        keys = keys << _BUCKET_BITS | padded[offset : offset + len(keys)]
    gaps = np.diff(starts, append=len(buckets))
    ranks = np.zeros(len(starts), np.int64)
    tied, depth = np.arange(len(starts)), 0
    while len(tied):
        tied = _refine_ranks(ranks, tied, keys[starts[tied] + depth])
        depth += _BUCKETS_PER_KEY
        tied = tied[gaps[tied] >= depth]
    tied = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    step = 1
    while len(tied):
        tied = _refine_ranks(ranks, tied, ranks[tied + step])
        step *= 2
    sorted_starts = np.empty_like(starts)
    sorted_starts[ranks] = starts
    return sorted_starts


def _refine_ranks(ranks: np.ndarray, tied: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Break ties in ``ranks`` by ``keys``, in place, and return the indices that are still tied."""
    keys = ranks[tied] << _KEY_BITS | keys
    order = np.argsort(keys)
    tied, keys = tied[order], keys[order]
    old_ranks = keys >> _KEY_BITS
    starts_old_group = np.diff(old_ranks, prepend=-1) > 0
    starts_new_group = np.diff(keys, prepend=-1) > 0
    positions = np.arange(len(tied))
    ranks[tied] = (
        old_ranks
        + np.maximum.accumulate(positions * starts_new_group)
        - np.maximum.accumulate(positions * starts_old_group)
    )
    return tied[~(starts_new_group & np.append(starts_new_group[1:], True))]


def _match_lengths(
    text: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    windows = sliding_window_view(
        np.pad(text, (0, _MAX_COMPARISON_WIDTH)), _MAX_COMPARISON_WIDTH
    )
    max_lengths = len(text) - np.maximum(left_starts, right_starts)
    lengths = np.zeros_like(left_starts)
    active = np.arange(len(left_starts))
    depth = 0
    width = 16
    while len(active):
        mismatches = (
            windows[left_starts[active] + depth, :width]
            != windows[right_starts[active] + depth, :width]
        )
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = mismatches[np.arange(len(first_mismatch)), first_mismatch]
        lengths[active] += np.where(has_mismatch, first_mismatch, width)
        depth = depth + width
        width = min(2 * width, _MAX_COMPARISON_WIDTH)
        active = active[~has_mismatch & (max_lengths[active] > depth)]
    return np.minimum(lengths, max_lengths)
