"""Cover trees over one block of vectors, and dual-tree maximum inner product search.

The search follows Curtin and Ram (2014). For nodes with centres ``q`` and ``r`` and covering radii
``a`` and ``b``, no inner product of their points exceeds ``<q, r> + a |r| + b |q| + a b``.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

from formcurve.llm.arrays import lengths_to_offsets, expand_ranges

# Covering radii shrink by this factor per level. Values below 2 give better trees in practice.
EXPANSION_BASE = 1.3

# Relative tolerance added to upper bounds, so that rounding error can never prune a tie.
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class CoverTree:
    """Array-backed cover tree. Each node spans a contiguous range of points, centre first."""

    ids: np.ndarray
    points: np.ndarray
    first: np.ndarray
    count: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    child_count: np.ndarray

    def members(self, nodes: np.ndarray) -> np.ndarray:
        return expand_ranges(self.first[nodes], self.count[nodes])

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        return self.points[self.first[nodes]].astype(np.float64, copy=False)

    def refine(self, nodes: np.ndarray, max_radius: float) -> np.ndarray:
        """Replace nodes with their descendants until each is a leaf or within ``max_radius``."""
        while (
            should_expand := (self.radius[nodes] > max_radius)
            & (self.child_count[nodes] > 0)
        ).any():
            children = expand_ranges(
                self.first_child[nodes[should_expand]],
                self.child_count[nodes[should_expand]],
            )
            nodes = np.concatenate([nodes[~should_expand], children])
        return nodes


def build_tree(ids: np.ndarray, points: np.ndarray, leaf_size: int) -> CoverTree:
    """Build a cover tree breadth-first. Nodes that are small or have zero radius become leaves."""
    order = np.arange(len(ids))
    float_points = points.astype(np.float64)
    node_ranges, node_metadata = [(0, len(ids))], []
    for start, count in node_ranges:
        members = order[start : start + count]
        centred = float_points[members] - float_points[members[0]]
        squared_norms = np.einsum("ij,ij->i", centred, centred)
        radius = np.sqrt(squared_norms.max())
        children = []
        if count > leaf_size and radius > 0:
            child_radius = min(
                EXPANSION_BASE
                ** (np.ceil(np.log(radius) / np.log(EXPANSION_BASE)) - 1),
                0.999 * radius,
            )
            permutation, sizes = _partition_by_radius(
                centred, squared_norms, child_radius
            )
            members[:] = members[permutation]
            children = list(zip(start + lengths_to_offsets(sizes)[:-1], sizes))
        node_metadata.append((radius, len(node_ranges), len(children)))
        node_ranges += children
    return CoverTree(
        ids[order],
        points[order],
        *map(np.array, (*zip(*node_ranges), *zip(*node_metadata))),
    )


def _partition_by_radius(
    points: np.ndarray, squared_norms: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster points within ``radius`` of centres that are more than ``radius`` apart.

    The first point, at the origin, stays a centre. Returns the permutation and the cluster sizes.
    """
    min_sq_distances = squared_norms.copy()
    labels = np.zeros(len(points), int)
    centres = [0]
    while min_sq_distances[farthest := min_sq_distances.argmax()] > radius**2:
        sq_distances = (
            squared_norms + squared_norms[farthest] - 2 * (points @ points[farthest])
        ).clip(min=0)
        sq_distances[farthest] = 0
        is_closer = sq_distances < min_sq_distances
        min_sq_distances[is_closer], labels[is_closer] = sq_distances[is_closer], len(
            centres
        )
        centres.append(farthest)
    is_non_centre = np.ones(len(points), bool)
    is_non_centre[centres] = False
    return np.lexsort((is_non_centre, labels)), np.bincount(labels)


class DualTreeSearch:
    """Top-``k`` inner product search of a data tree for every point in a query tree."""

    def __init__(
        self, queries: CoverTree, data: CoverTree, k: int, exclude_own: bool
    ) -> None:
        self.queries = queries
        self.data = data
        self.k = k
        self.exclude_own = exclude_own
        dtype = data.points.dtype
        self.unfilled = np.iinfo(dtype).min if dtype.kind == "i" else -np.inf
        self.scores = np.full((len(queries.ids), k), self.unfilled, dtype)
        self.ids = np.zeros((len(queries.ids), k), np.int64)
        self.pairs_scored = 0
        self._operands = [tree.points.astype(np.float64) for tree in (queries, data)]
        score_bound = np.prod(
            [np.linalg.norm(points, axis=1).max() for points in self._operands]
        )
        if dtype.kind == "i" and score_bound >= 2**63:
            raise OverflowError(
                "Inner products of these vectors may not fit into 64 bits"
            )
        if (
            dtype.kind == "i" and score_bound >= 2**52
        ):  # float64 is faster but would lose precision.
            self._operands = [queries.points, data.points]

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Traverse both trees together and return the matches from :meth:`found`."""
        root = np.zeros(1, int)
        stack = [(root, root)]
        while stack:
            query_nodes, data_nodes = stack.pop()
            query_nodes = self.queries.refine(
                query_nodes, np.median(self.data.radius[data_nodes])
            )
            bounds = self._bounds(query_nodes, data_nodes)
            is_candidate = bounds >= self._worst_kth(query_nodes)[:, None]
            should_visit = is_candidate.any(axis=0)
            is_leaf = self.data.child_count[data_nodes] == 0
            if (leaves := should_visit & is_leaf).any():
                active_query_nodes = query_nodes[is_candidate[:, leaves].any(axis=1)]
                self._score(
                    self.queries.members(active_query_nodes),
                    self.data.members(data_nodes[leaves]),
                )
            internal_indices = np.flatnonzero(should_visit & ~is_leaf)
            for index in internal_indices[
                np.argsort(bounds[:, internal_indices].max(axis=0))
            ]:
                node = data_nodes[index]
                children = self.data.first_child[node] + np.arange(
                    self.data.child_count[node]
                )
                stack.append((query_nodes[is_candidate[:, index]], children))
        return self.found()

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the current top-k matches as query ids, data ids and scores."""
        rows, ranks = np.nonzero(self.scores != self.unfilled)
        return self.queries.ids[rows], self.ids[rows, ranks], self.scores[rows, ranks]

    def resume(self, previous: "DualTreeSearch") -> None:
        """Resume from the results of running the same queries against other data."""
        self.scores, self.ids, self.pairs_scored = (
            previous.scores,
            previous.ids,
            previous.pairs_scored,
        )

    def _bounds(self, query_nodes: np.ndarray, data_nodes: np.ndarray) -> np.ndarray:
        left = self.queries.centres(query_nodes)
        right = self.data.centres(data_nodes)
        left_norm = np.linalg.norm(left, axis=1)
        right_norm = np.linalg.norm(right, axis=1)
        left_radius = self.queries.radius[query_nodes]
        right_radius = self.data.radius[data_nodes]
        max_norm_product = np.outer(left_norm + left_radius, right_norm + right_radius)
        return (
            left @ right.T
            + max_norm_product * (1 + ROUNDING_TOLERANCE)
            - np.outer(left_norm, right_norm)
        )

    def _worst_kth(self, query_nodes: np.ndarray) -> np.ndarray:
        kth_scores = self.scores[self.queries.members(query_nodes), -1]
        return np.minimum.reduceat(
            kth_scores, lengths_to_offsets(self.queries.count[query_nodes])[:-1]
        )

    def _score(self, rows: np.ndarray, columns: np.ndarray) -> None:
        """Score queries against data points and merge the results into each query's top k."""
        scores = (self._operands[0][rows] @ self._operands[1][columns].T).astype(
            self.scores.dtype
        )
        self.pairs_scored += scores.size
        if self.exclude_own:
            scores[self.queries.ids[rows, None] == self.data.ids[columns]] = (
                self.unfilled
            )
        thresholds = self.scores[rows, -1]
        if len(columns) > self.k and (is_unfilled := thresholds == self.unfilled).any():
            thresholds[is_unfilled] = np.partition(
                scores[is_unfilled], -self.k, axis=1
            )[:, -self.k]
        hit_rows, hit_columns = np.nonzero(scores >= thresholds[:, None])
        updated_rows = rows[np.unique(hit_rows)]
        query_rows = np.concatenate([np.repeat(updated_rows, self.k), rows[hit_rows]])
        merged_scores = np.concatenate(
            [self.scores[updated_rows].ravel(), scores[hit_rows, hit_columns]]
        )
        merged_ids = np.concatenate(
            [self.ids[updated_rows].ravel(), self.data.ids[columns[hit_columns]]]
        )
        order = np.lexsort((~merged_ids, merged_scores, query_rows))[::-1]
        top_k = order[
            np.flatnonzero(np.diff(query_rows[order], prepend=-1))[:, None]
            + np.arange(self.k)
        ]
        self.scores[query_rows[top_k[:, 0]]], self.ids[query_rows[top_k[:, 0]]] = (
            merged_scores[top_k],
            merged_ids[top_k],
        )


def search_forest(
    queries: CoverTree, forest: Sequence[CoverTree], k: int, exclude_own: bool
) -> DualTreeSearch:
    """Search one or more data trees in sequence, pruning each with the scores found so far.

    Dimensions present in only one tree of a pair do not affect the score and are dropped.
    """
    previous = None
    for data in forest:
        shared_dims = min(queries.points.shape[1], data.points.shape[1])
        trees = (
            replace(tree, points=tree.points[:, :shared_dims])
            for tree in (queries, data)
        )
        search = DualTreeSearch(*trees, k, exclude_own)
        if previous:
            search.resume(previous)
        search.run()
        previous = search
    return previous
