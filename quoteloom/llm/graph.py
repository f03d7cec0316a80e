"""Per-shard proximity graph with robust pruning (Subramanya et al., NeurIPS 2019).

Search and pruning are batched, so that each step is a few vectorised operations. Node lists are
padded with a sentinel node at infinite distance from every vector.
"""

import numpy as np

_AT_ONCE = 256
# Number of search entry points. Using many avoids starting every search inside one dense cluster.
_ENTRIES = 64


class Graph:
    """A directed proximity graph over distinct vectors, which should be supplied in random order."""

    def __init__(self, vectors: np.ndarray, edges: np.ndarray):
        self.size = len(vectors)
        self._centre = np.median(vectors, axis=0)
        self._vectors = np.pad(vectors - self._centre, ((0, 1), (0, 0)))
        self._norms = np.append(np.square(self._vectors[:-1]).sum(axis=1), np.inf)
        self._edges = np.pad(edges, ((0, 1), (0, 0)), constant_values=self.size)

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int, beam_width: int, alpha: float
    ) -> "Graph":
        """Build in growing batches: search for each new node, prune the visited set and add reverse edges."""
        graph = cls(vectors, np.full((len(vectors), degree), len(vectors)))
        inserted = 1
        while inserted < graph.size:
            nodes = np.arange(
                inserted, min(inserted + min(inserted // 4 + 1, _AT_ONCE), graph.size)
            )
            _, visited = graph._explore(
                graph._vectors[nodes], min(inserted, _ENTRIES), beam_width
            )
            graph._edges[nodes] = graph.prune(nodes, visited, alpha)
            graph._link_back(nodes, alpha)
            inserted += len(nodes)
        # Pruning can remove a node's last incoming edge. A ring through all nodes keeps each one reachable.
        return cls(
            vectors, np.column_stack([graph.edges, np.roll(np.arange(graph.size), -1)])
        )

    @property
    def edges(self) -> np.ndarray:
        return self._edges[:-1]

    def search(self, queries: np.ndarray, beam_width: int) -> list[np.ndarray]:
        """Return up to ``beam_width`` approximate nearest neighbours per query, using beam search."""
        batches = np.split(
            queries - self._centre, range(_AT_ONCE, len(queries), _AT_ONCE)
        )
        beams = (
            row
            for batch in batches
            for row in self._explore(batch, min(self.size, _ENTRIES), beam_width)[0]
        )
        return [np.unique(nodes[nodes < self.size]) for nodes in beams]

    def prune(
        self, nodes: np.ndarray, candidates: np.ndarray, alpha: float
    ) -> np.ndarray:
        """Select diverse neighbours for each node from its row of candidates.

        Repeatedly keep the nearest candidate and drop those that are ``alpha`` times closer to it than
        to the node, until the node reaches the maximum degree.
        """
        rows = np.arange(len(nodes))
        points = self._vectors[candidates]
        norms = self._norms[candidates]
        dist_to_node = (
            norms
            + self._norms[nodes, None]
            - 2 * (points @ self._vectors[nodes, :, None])[..., 0]
        )
        dot_products = points @ points.transpose(0, 2, 1)
        edges = np.full((len(nodes), self._edges.shape[1]), self.size)
        for slot in range(edges.shape[1]):
            nearest = dist_to_node.argmin(axis=1)
            selected = candidates[rows, nearest]
            edges[:, slot] = np.where(
                np.isfinite(dist_to_node[rows, nearest]), selected, self.size
            )
            dist_to_selected = (
                norms + self._norms[selected, None] - 2 * dot_products[rows, nearest]
            )
            dist_to_node[
                (alpha**2 * dist_to_selected <= dist_to_node)
                | (candidates == selected[:, None])
            ] = np.inf
        return edges

    def _explore(
        self, queries: np.ndarray, num_entries: int, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each beam's nearest unexpanded node until none is left; return beams and expanded nodes."""
        rows = np.arange(len(queries))[:, None]
        seen, expanded = np.zeros((2, len(queries), self.size + 1), bool)
        expanded[:, self.size] = True
        beam = np.empty((len(queries), 0), np.int64)
        distances = np.empty((len(queries), 0))
        frontier = np.tile(np.arange(num_entries), (len(queries), 1))
        visited = []
        while True:
            frontier = np.where(seen[rows, frontier], self.size, frontier)
            seen[rows, frontier] = True
            new_distances = (
                self._norms[frontier]
                - 2 * (self._vectors[frontier] @ queries[:, :, None])[..., 0]
            )
            beam = np.hstack([beam, frontier])
            distances = np.hstack([distances, new_distances])
            nearest = np.argsort(distances, axis=1, kind="stable")[:, :beam_width]
            beam = beam[rows, nearest]
            distances = distances[rows, nearest]
            done = expanded[rows, beam]
            if done.all():
                return beam, np.hstack(visited)
            current = np.where(
                done.all(axis=1)[:, None],
                self.size,
                beam[rows, done.argmin(axis=1)[:, None]],
            )
            expanded[rows, current] = True
            visited.append(current)
            frontier = self._edges[current[:, 0]]

    def _link_back(self, nodes: np.ndarray, alpha: float) -> None:
        """Add reverse edges from each new node's neighbours, pruning any that exceed the maximum degree."""
        degree = self._edges.shape[1]
        targets = self._edges[nodes].ravel()
        order = np.argsort(targets, kind="stable")[
            : np.count_nonzero(targets < self.size)
        ]
        targets, starts, counts = np.unique(
            targets[order], return_index=True, return_counts=True
        )
        sources = np.append(nodes[order // degree], self.size)
        by_count = np.argsort(counts, kind="stable")
        for batch in np.split(by_count, range(_AT_ONCE, len(by_count), _AT_ONCE)):
            offsets = np.arange(counts[batch].max(initial=0))
            new_edges = sources[
                np.where(
                    offsets < counts[batch, None], starts[batch, None] + offsets, -1
                )
            ]
            merged = np.sort(
                np.hstack([self._edges[targets[batch]], new_edges]), axis=1
            )
            overflow = (merged[:, degree:] < self.size).any(axis=1)
            merged[overflow, :degree] = self.prune(
                targets[batch][overflow], merged[overflow], alpha
            )
            self._edges[targets[batch]] = merged[:, :degree]
