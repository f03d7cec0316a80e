"""Heuristic quality filters based on word statistics and length-dependent zstandard compression ratios.

The fixed ratio bands accept prose of any kind, so they only reject obvious junk. Calibration narrows them
to the typical range of a corpus, which also catches keyword lists and words padded with symbols.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from quoteloom.llm.batches import annotate, sum_vectors_by_group
from quoteloom.llm.corpus import unique_column_name

SYMBOLS = "#*$%&|<>"

# (text bytes, min ratio, max ratio) for prose, where ratio is compressed / uncompressed size at level 3.
# Longer prose compresses better. Bounds are interpolated in log length.
COMPRESSION_BANDS = (
    (64, 0.55, 1.20),
    (256, 0.36, 1.05),
    (512, 0.29, 0.83),
    (1024, 0.23, 0.77),
    (4096, 0.18, 0.68),
    (65536, 0.13, 0.60),
    (1048576, 0.10, 0.55),
)

_COMPRESSION_LEVEL = 3
# Texts are binned by length (four classes per doubling) and by average bytes per character.
_LENGTH_CLASSES, _WIDTH_CLASSES = 128, 4
# A duplicate cluster can dominate one or two classes, so smooth over this many classes on either side.
_NEARBY_CLASSES = 2
_LOG_RATIOS = np.arange(-2.5, 0.25, 0.005)
_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    kept boolean, reason string,
    compression_ratio double, repetitive_share double, incompressible_share double
"""


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. All bounds are inclusive."""

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: Sequence[tuple[int, float, float]] = COMPRESSION_BANDS
    chunk_bytes: int = 1024
    max_odd_chunk_share: float = 0.3
    usual_ratios: Mapping[int, tuple[float, float]] = field(default_factory=dict)

    def band(self, n_bytes: int) -> tuple[float, float]:
        """Return the min and max compression ratio for this length; below the first band, any ratio passes."""
        sizes, min_ratios, max_ratios = zip(*self.bands)
        if n_bytes < sizes[0]:
            return 0.0, np.inf
        log_length = np.log(n_bytes)
        log_sizes = np.log(sizes)
        return np.interp(log_length, log_sizes, min_ratios), np.interp(
            log_length, log_sizes, max_ratios
        )


def calibrate_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    iqr_multiplier: float = 3.0,
    min_band_factors: tuple[float, float] = (0.91, 1.3),
) -> QualityRules:
    """Return ``rules`` with compression ratio bounds calibrated for each length and script class.

    Uses a histogram of all texts within the fixed bands. Bounds lie ``iqr_multiplier`` interquartile ranges
    (IQRs) from the median log ratio, are never tighter than ``min_band_factors`` times the median ratio,
    and widen for classes with few texts. The median and IQR are smoothed over neighbouring length classes
    so that a large duplicate cluster cannot skew the baseline.
    """
    shape = _LENGTH_CLASSES * _WIDTH_CLASSES, len(_LOG_RATIOS)

    def count_ratios(texts: list[str]) -> np.ndarray:
        compute_ratio = _make_compression_ratio_fn()
        counts = np.zeros(shape, np.int64)
        for text in filter(None, texts):
            data = text.encode()
            ratio, (min_ratio, max_ratio) = compute_ratio(data), rules.band(len(data))
            if min_ratio <= ratio <= max_ratio:
                counts[
                    _length_script_class(text, data),
                    np.abs(_LOG_RATIOS - math.log(ratio)).argmin(),
                ] += 1
        return counts.ravel()

    totals = sum_vectors_by_group(docs, lit("all"), count_ratios).toArrow()
    histograms = np.zeros(shape)
    histograms.flat[totals["slot"].to_numpy()] = totals["total"].to_numpy()
    bounds_by_class = {}
    for class_id, median, iqr, effective_count in _compute_log_ratio_stats(
        histograms, rules
    ):
        margins = np.maximum(np.abs(np.log(min_band_factors)), iqr_multiplier * iqr)
        bounds_by_class[class_id] = tuple(
            np.exp(median + margins * (1 + 4 / effective_count) * [-1, 1]).tolist()
        )
    return replace(rules, usual_ratios=bounds_by_class)


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add text statistics, a ``kept`` flag and the first failed rule as ``reason``.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, ``n_dup_lines``
    the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words covered by repeated
    trigrams. ``base_failed`` flags texts with too few words or too many repeated words.
    Other texts are ``repetitive`` or ``incompressible`` if their overall compression ratio is out of bounds
    for their length, or if too many fixed-size chunks are out of bounds. The chunk check catches junk whose
    high and low ratios average out. A null or empty text has zero counts, a null ratio, and is ``too_short``.

    Rows are evaluated independently on their full text, without a shuffle. Duplicate rows get the same
    result, and empty input gives empty output. Input columns are preserved unless they share a name with
    an output column.
    """
    return annotate(docs, lambda texts: _evaluate_rules(texts, rules), _SCHEMA)


def drop_rejected(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules``, with their original columns unchanged."""

    def compute_kept_flags(texts: list[str]) -> Iterator[tuple]:
        return ((row["kept"],) for row in _evaluate_rules(texts, rules))

    kept_col = unique_column_name(docs, "kept")
    return (
        annotate(docs, compute_kept_flags, f"{kept_col} boolean")
        .filter(kept_col)
        .drop(kept_col)
    )


def _compute_log_ratio_stats(
    histograms: np.ndarray, rules: QualityRules
) -> Iterator[tuple]:
    """Yield the id, smoothed median, smoothed IQR and effective text count of each non-empty class.

    Weights are capped at the median class size in the smoothing window. Medians are detrended using
    the slope of the fixed bands.
    """
    class_ids = np.flatnonzero(histograms.any(axis=1))
    cum_counts = np.cumsum(histograms[class_ids], axis=1)
    sizes, (widths, lengths) = cum_counts[:, -1], np.divmod(class_ids, _LENGTH_CLASSES)
    q1, median, q3 = (
        _LOG_RATIOS[(cum_counts.T < q * sizes).sum(axis=0)] for q in (0.25, 0.5, 0.75)
    )
    band_bytes, min_ratios, max_ratios = np.array(rules.bands).T
    trend = np.interp(
        lengths + 0.5, 4 * np.log2(band_bytes), np.log(min_ratios + max_ratios)
    )
    for idx, class_id in enumerate(class_ids.tolist()):
        in_window = (widths == widths[idx]) & (
            np.abs(lengths - lengths[idx]) <= _NEARBY_CLASSES
        )
        weights = np.minimum(sizes, np.median(sizes[in_window]))
        window_stats = np.column_stack([median - trend + trend[idx], q3 - q1])[
            in_window
        ]
        smoothed = np.quantile(
            window_stats, 0.5, axis=0, weights=weights[in_window], method="inverted_cdf"
        )
        yield class_id, *smoothed, weights[idx]


def _evaluate_rules(texts: list[str], rules: QualityRules) -> Iterator[dict]:
    compute_ratio = _make_compression_ratio_fn()
    min_chunk_ratio, max_chunk_ratio = rules.band(rules.chunk_bytes)
    for text in texts:
        data = text.encode()
        counts = _word_statistics(text, data)
        ratio = compute_ratio(data)
        fixed_band = rules.band(len(data))
        min_ratio, max_ratio = np.clip(
            rules.usual_ratios.get(_length_script_class(text, data), fixed_band),
            *fixed_band,
        )
        chunk_ratios = list(map(compute_ratio, _iter_chunks(data, rules.chunk_bytes)))
        low_share = sum(
            chunk_ratio < min_chunk_ratio for chunk_ratio in chunk_ratios
        ) / max(len(chunk_ratios), 1)
        high_share = sum(
            chunk_ratio > max_chunk_ratio for chunk_ratio in chunk_ratios
        ) / max(len(chunk_ratios), 1)
        chunk_check_failed = low_share + high_share > rules.max_odd_chunk_share
        violations = {
            "too_short": counts["n_words"] < rules.min_words,
            "repeated_words": 100 * counts["n_repeat_words"]
            > rules.max_repeat_percent * counts["n_words"],
            "repetitive": ratio < min_ratio
            or (chunk_check_failed and low_share >= high_share),
            "incompressible": ratio > max_ratio or chunk_check_failed,
        }
        reason = next((name for name, failed in violations.items() if failed), None)
        yield counts | {
            "base_failed": violations["too_short"] or violations["repeated_words"],
            "kept": reason is None,
            "reason": reason,
            "compression_ratio": ratio if data else None,
            "repetitive_share": low_share,
            "incompressible_share": high_share,
        }


def _make_compression_ratio_fn() -> Callable[[bytes], float]:
    compressor = zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, write_content_size=False
    )
    return lambda data: len(compressor.compress(data)) / max(len(data), 1)


def _length_script_class(text: str, data: bytes) -> int:
    if not text:
        return 0
    return (round(len(data) / len(text)) - 1) * _LENGTH_CLASSES + int(
        4 * math.log2(len(data))
    )


def _word_statistics(text: str, data: bytes) -> dict[str, int]:
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    n_whitespace = len(data) - sum(map(len, words))
    trigrams = list(zip(words, words[1:], words[2:]))
    is_repeated = (
        np.fromiter(map(Counter(trigrams).get, trigrams), np.int64, len(trigrams)) > 1
    )
    return {
        "n_words": len(words),
        "word_chars": len(text) - n_whitespace,
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": (
            np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])) if trigrams else 0
        ),
    }


def _iter_chunks(data: bytes, size: int) -> Iterator[bytes]:
    """Yield fixed-size chunks covering ``data``, or none if it is too short. The last two chunks may overlap."""
    if len(data) >= size:
        yield from (
            data[start : start + size] for start in range(0, len(data) - size, size)
        )
        yield data[-size:]
