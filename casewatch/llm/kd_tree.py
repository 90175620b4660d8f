"""A k-d tree over count vectors (Bentley 1975) with batched range search."""

from collections.abc import Iterator

import numpy as np

from casewatch.llm.texts import concat_ranges

LEAF_POINTS = 4

# Approximate number of counts compared per search step, which bounds memory use.
_COUNTS_PER_STEP = 1 << 20


class KdTree:
    """An array-backed k-d tree.

    Each node stores a contiguous range of points and their bounding box. Its children are at `_lower` and `_lower + 1`.
    """

    def __init__(self, points: np.ndarray):
        """Index the rows of a signed integer matrix, which must have at least one row."""
        self._points = points
        self._order = np.arange(len(points))
        levels, n_nodes = [], 0
        starts = np.array([0])
        sizes = np.array([len(points)])
        while len(starts):
            n_nodes += len(starts)
            lows, highs, n_lower = self._divide(starts, sizes)
            split_nodes = np.flatnonzero((sizes > LEAF_POINTS) & (n_lower < sizes))
            lower_children = np.zeros(len(starts), np.int64)
            lower_children[split_nodes] = n_nodes + 2 * np.arange(len(split_nodes))
            levels.append((starts, sizes, lower_children, lows, highs))
            starts = np.column_stack([starts, starts + n_lower])[split_nodes].ravel()
            sizes = np.column_stack([n_lower, sizes - n_lower])[split_nodes].ravel()
        self._firsts, self._sizes, self._lower, self._lows, self._highs = map(
            np.concatenate, zip(*levels)
        )

    def search(
        self, queries: np.ndarray, max_surplus: int, max_deficit: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of (query indices, point indices) for all pairs within the limits.

        Summed over all axes, a query may exceed a point by at most `max_surplus` and fall short by at most `max_deficit`.
        The two limits add up to the maximum L1 distance. Nodes whose bounding box is out of range are pruned.
        """

        def is_in_range(
            query_ids: np.ndarray, lows: np.ndarray, highs: np.ndarray
        ) -> np.ndarray:
            vectors = queries.take(query_ids, axis=0)
            surplus = np.maximum(vectors - highs, 0).sum(axis=1)
            deficit = np.maximum(lows - vectors, 0).sum(axis=1)
            return (surplus <= max_surplus) & (deficit <= max_deficit)

        batch_size = max(_COUNTS_PER_STEP // max(queries.shape[1], 1), 1)
        stack = [(np.arange(len(queries)), np.zeros(len(queries), np.int64))]
        while stack:
            query_ids, nodes = stack.pop()
            if len(query_ids) > batch_size:
                stack.append((query_ids[batch_size:], nodes[batch_size:]))
                query_ids, nodes = query_ids[:batch_size], nodes[:batch_size]
            in_range = is_in_range(
                query_ids,
                self._lows.take(nodes, axis=0),
                self._highs.take(nodes, axis=0),
            )
            is_leaf = self._lower[nodes] == 0
            internal = np.flatnonzero(in_range & ~is_leaf)
            leaves = np.flatnonzero(in_range & is_leaf)
            if len(internal):
                stack.append(
                    (
                        np.repeat(query_ids[internal], 2),
                        (self._lower[nodes[internal], None] + [0, 1]).ravel(),
                    )
                )
            sizes = self._sizes[nodes[leaves]]
            query_ids, point_ids = (
                np.repeat(query_ids[leaves], sizes),
                self._order[concat_ranges(self._firsts[nodes[leaves]], sizes)],
            )
            points = self._points.take(point_ids, axis=0)
            is_match = is_in_range(query_ids, points, points)
            yield query_ids[is_match], point_ids[is_match]

    def _divide(
        self, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Partition each node's points around the mean of its highest-variance axis.

        Return each node's bounding box (lows, highs) and the size of its lower partition.
        """
        indices = concat_ranges(starts, sizes)
        offsets = np.cumsum(sizes) - sizes
        points = self._points[self._order[indices]]
        nodes = np.repeat(np.arange(len(sizes)), sizes)
        means = np.add.reduceat(points, offsets, dtype=np.float64) / sizes[:, None]
        axes = (
            np.add.reduceat(np.square(points, dtype=np.float64), offsets)
            / sizes[:, None]
            - means**2
        ).argmax(axis=1)
        is_upper = (
            points[np.arange(len(points)), axes[nodes]] > means[nodes, axes[nodes]]
        )
        self._order[indices] = self._order[indices[np.lexsort([is_upper, nodes])]]
        n_lower = sizes - np.add.reduceat(is_upper, offsets, dtype=np.int64)
        return (
            np.minimum.reduceat(points, offsets),
            np.maximum.reduceat(points, offsets),
            n_lower,
        )
