"""MinHash signatures and their sequential Bayesian comparison (Satuluri and Parthasarathy, VLDB 2012)."""

import math
from dataclasses import dataclass

import numpy as np
import xxhash

from quoteloom.llm.characters import combined

SIGNATURE_TYPE = np.dtype("<u2")

_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``percent``. With the defaults, LSH banding misses a pair exactly at the threshold with
    probability 5e-6. A candidate pair is pruned once its posterior probability of being a near-duplicate
    falls below ``miss_probability``.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_rows: int = 6
    batch_rows: int = 24
    miss_probability: float = 1e-6

    def __post_init__(self):
        if min(self.shingle_words, self.bands, self.band_rows, self.batch_rows) < 1:
            raise ValueError(
                "shingle_words, bands, band_rows and batch_rows must be positive"
            )
        if not (0 < self.percent < 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "percent must lie between 0 and 100, and miss_probability between 0 and 1"
            )

    @property
    def signature_rows(self) -> int:
        return self.bands * self.band_rows

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a text's shingles.

        Words are split on ASCII whitespace, and only A to Z are lower-cased. If there are fewer than
        ``shingle_words`` words, they form a single shingle.
        """
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        hashes = word_hashes
        for offset in range(1, min(self.shingle_words, len(word_hashes))):
            hashes = combined(hashes[:-1], word_hashes[offset:])
        hashes = np.sort(hashes)
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check the exact Jaccard similarity of two complete, non-empty shingle sets against the threshold."""
        overlap = np.count_nonzero(
            right.take(np.searchsorted(right, left), mode="clip") == left
        )
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)


class MinHasher:
    """Computes MinHash signatures: the low 16 bits of a set's minimum under each fixed random permutation."""

    def __init__(self, rows: int):
        odd_multipliers = [
            xxhash.xxh32_intdigest(b"permutation", seed) | 1 for seed in range(rows)
        ]
        self._multipliers = np.array(odd_multipliers, np.uint32)

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        values = shingles.astype(np.uint32)[:, None]
        min_hashes = np.full(len(self._multipliers), 2**32 - 1, np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = values[start : start + _SHINGLE_BATCH_SIZE] * self._multipliers
            min_hashes = np.minimum(min_hashes, permuted.min(axis=0))
        return min_hashes.astype(SIGNATURE_TYPE)


class SequentialTest:
    """Compares signatures in batches of rows, pruning a pair once it is very unlikely to be a near-duplicate."""

    def __init__(self, config: SimilarityConfig):
        self._batches = []
        for start in range(0, config.signature_rows, config.batch_rows):
            stop = min(start + config.batch_rows, config.signature_rows)
            posterior = posterior_link_probability(stop, config.percent / 100)
            self._batches.append(
                (start, stop, np.searchsorted(posterior, config.miss_probability))
            )

    def survivors(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the pairs of signature indices that pass every batch, most similar first."""
        matches = np.zeros(len(pairs), np.int64)
        for start, stop, min_matches in self._batches:
            batch = signatures[:, start:stop]
            matches += (batch[pairs[:, 0]] == batch[pairs[:, 1]]).sum(axis=1)
            is_candidate = matches >= min_matches
            pairs = pairs[is_candidate]
            matches = matches[is_candidate]
            if not len(pairs):
                break
        return pairs[np.argsort(-matches, kind="stable")]


def posterior_link_probability(num_compared: int, threshold: float) -> np.ndarray:
    """Return the posterior P(similarity >= ``threshold``) for 0 to ``num_compared`` matching rows.

    A uniform prior gives a beta posterior, whose tail is a binomial CDF.
    """
    trials = num_compared + 1
    log_p = math.log(threshold)
    log_q = math.log1p(-threshold)
    log_pmf = [
        math.log(math.comb(trials, k)) + k * log_p + (trials - k) * log_q
        for k in range(trials)
    ]
    return np.cumsum(np.exp(log_pmf))
