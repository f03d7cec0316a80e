"""Vectorized search that Arrow tasks run on their local data."""

import numpy as np


class MinTree:
    """Min segment tree that finds the first value at or below a limit, from any index, in O(log n)."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(values) > 1:
            values = np.minimum.reduceat(values, np.arange(0, len(values), 2))
            self.levels.append(values)

    def first_at_most(self, starts: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Return the first matching index for each start and limit, or the array length if there is none."""
        match_idx = np.full(len(starts), len(self.levels[0]))
        pending, nodes = np.arange(len(starts)), starts
        for height, level in enumerate(self.levels):
            in_bounds = nodes < len(level)
            pending = pending[in_bounds]
            nodes = nodes[in_bounds]
            hit = level[nodes] <= limits[pending]
            match_idx[pending[hit]] = self._descend(
                height, nodes[hit], limits[pending[hit]]
            )
            pending = pending[~hit]
            nodes = (nodes[~hit] + 1) // 2
        return match_idx

    def _descend(
        self, height: int, nodes: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        for level in reversed(self.levels[:height]):
            nodes = 2 * nodes + (level[2 * nodes] > limits)
        return nodes
