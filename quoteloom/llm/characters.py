"""A batch of texts as a single code point array, for vectorised feature extraction."""

from collections.abc import Callable

import numpy as np

# The odd 64-bit integer closest to 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


class CodePointBatch:
    """The concatenated code points of a batch of texts, with a space before and after each text."""

    def __init__(self, texts: list[str]):
        joined = " ".join(["", *texts, ""])
        self._codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        self._present = np.flatnonzero(np.bincount(self._codes))
        self.offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])

    def mapped(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map ``func`` over all characters, calling it only once per distinct character."""
        lookup = np.zeros(self._present[-1] + 1, dtype)
        lookup[self._present] = [func(chr(code)) for code in self._present]
        return lookup[self._codes]

    def lower_case(self) -> np.ndarray:
        return self.mapped(lambda char: ord(char.lower()[0]), np.uint32)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop indices of each maximal run of equal non-zero values."""
    padded = np.pad(values, 1)
    boundaries = np.flatnonzero(padded[1:] != padded[:-1])
    is_nonzero = values[boundaries[:-1]] != 0
    return boundaries[:-1][is_nonzero], boundaries[1:][is_nonzero]


def combined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of unsigned 64-bit integers."""
    hashes = first * _GOLDEN_RATIO_64
    hashes += second
    hashes *= _GOLDEN_RATIO_64
    hashes ^= hashes >> 32
    return hashes


def span_hashes(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return a position-independent 64-bit polynomial hash of the values in each span."""
    powers = np.cumprod(np.full(len(values), _GOLDEN_RATIO_64, np.uint64))
    inverses = np.cumprod(
        np.full(len(values), pow(_GOLDEN_RATIO_64, -1, 2**64), np.uint64)
    )
    cumsum = np.pad(np.cumsum(values * powers), (1, 0))
    return combined(
        (cumsum[stops] - cumsum[starts]) * inverses[starts],
        (stops - starts).astype(np.uint64),
    )
