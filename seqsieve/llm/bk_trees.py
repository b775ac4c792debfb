"""Burkhard-Keller trees of 64-bit fingerprints, built and searched in batches within a task.

A tree is stored as two arrays: its ``points``, root first, and each point's ``slot``, encoded as
``parent * SLOTS + distance``. Every point in a child's subtree is at that Hamming distance from the
parent, so by the triangle inequality a search only needs to visit the slots near the query's own
distance from the parent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from seqsieve.llm import ragged

SLOTS = 65
ROOT_SLOT = -1
MAX_FRONTIER = 2**19


def build_trees(points: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one tree per entry in ``sizes``, level by level, and return each point's slot."""
    roots = np.repeat(ragged.offsets(sizes)[:-1], sizes)
    slots = np.full(len(points), ROOT_SLOT, dtype=np.int32)
    pending = np.flatnonzero(roots != np.arange(len(points)))
    parents = roots[pending]
    while len(pending):
        edges = parents * SLOTS + _hamming_distances(points[pending], points[parents])
        unique_edges, first_idx, inverse = np.unique(
            edges, return_index=True, return_inverse=True
        )
        children = pending[first_idx]
        slots[children] = unique_edges - roots[children] * SLOTS
        still_pending = pending != children[inverse]
        pending = pending[still_pending]
        parents = children[inverse][still_pending]
    return slots


class BKForest:
    """A collection of prebuilt BK-trees, indexed for radius search."""

    def __init__(
        self, points: np.ndarray, slots: np.ndarray, sizes: np.ndarray
    ) -> None:
        self.points, self.sizes = points, sizes
        self.roots = ragged.offsets(sizes)[:-1]
        edges = np.where(
            slots == ROOT_SLOT, slots, slots + np.repeat(self.roots, sizes) * SLOTS
        )
        self.children = np.argsort(edges)
        self.edges = edges[self.children]

    def search(
        self, queries: np.ndarray, tree_ids: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of ``(query, neighbor)`` pairs within ``radius``.

        Each query searches only its own tree. Exact matches are excluded.
        """
        for batch in ragged.chunk_slices(self.sizes[tree_ids], MAX_FRONTIER):
            matches = list(
                self._descend(queries[batch], self.roots[tree_ids[batch]], radius)
            )
            yield tuple(np.concatenate(arrays) for arrays in zip(*matches, strict=True))

    def _descend(
        self, queries: np.ndarray, nodes: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        while len(nodes):
            distances = _hamming_distances(queries, self.points[nodes])
            is_neighbor = (distances > 0) & (distances <= radius)
            yield queries[is_neighbor], self.points[nodes[is_neighbor]]
            lower_bounds = nodes * SLOTS + np.maximum(distances - radius, 0)
            upper_bounds = nodes * SLOTS + np.minimum(distances + radius + 1, SLOTS)
            starts = np.searchsorted(self.edges, lower_bounds)
            counts = np.searchsorted(self.edges, upper_bounds) - starts
            queries = np.repeat(queries, counts)
            nodes = self.children[ragged.concat_ranges(starts, counts)]


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
