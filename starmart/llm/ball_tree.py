"""Exact maximum inner product search within one shard, by branch and bound (Ram and Gray, 2012).

Scores within a node are bounded by ``dot(query, centre) + |query| * radius``. Each query visits the
child with the higher bound first and prunes any node that cannot beat its current kth score.
Queries that follow the same branch are processed as a batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_SCORE = np.iinfo(np.int64).max
NO_SCORE = np.iinfo(np.int64).min

# Relative margin added to every bound, well above any floating-point rounding error.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class BallNode:
    """A ball tree node. Only leaves store points, sorted by id."""

    centre: np.ndarray
    radius: float
    least_id: int
    children: tuple[BallNode, ...] = ()
    ids: np.ndarray | None = None
    points: np.ndarray | None = None

    @classmethod
    def around(
        cls, ids: np.ndarray, points: np.ndarray, leaf_size: int = 256
    ) -> BallNode:
        """Build a tree by recursive median splits along the axis between two distant points."""
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        radius = distances.max() + _TOLERANCE * (
            distances.max() + np.linalg.norm(centre)
        )
        if len(ids) <= leaf_size:
            order = np.argsort(ids)
            return cls(centre, radius, ids.min(), ids=ids[order], points=points[order])
        pivot = points[distances.argmax()].astype(float)
        axis = pivot - points[np.linalg.norm(points - pivot, axis=1).argmax()]
        halves = np.array_split(np.lexsort((ids, points @ axis)), 2)
        children = tuple(
            cls.around(ids[half], points[half], leaf_size) for half in halves
        )
        return cls(centre, radius, ids.min(), children)


class TopKSearch:
    """Tracks the running top-k points for a batch of integer query vectors.

    Each query is initialised with k copies of its threshold (the kth score and id from other
    shards), so only higher-ranked points are considered. ``compared`` counts the inner products
    computed.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        threshold_scores: np.ndarray,
        threshold_ids: np.ndarray,
    ):
        self._own_ids = query_ids
        self._queries = queries
        self._k = k
        self._floats = queries.astype(float)
        self._norms = np.linalg.norm(self._floats, axis=1)
        self._floors = threshold_scores[:, None], threshold_ids[:, None]
        self._scores, self._ids = (
            np.repeat(threshold, k, axis=1) for threshold in self._floors
        )
        self.compared = 0

    def run(self, root: BallNode) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, point id and score of each point that enters a query's top k."""
        rows = np.arange(len(self._queries))
        self._visit(root, rows, self._bounds(root, rows))
        found = _ranks_higher(self._scores, self._ids, *self._floors)
        return np.nonzero(found)[0], self._ids[found], self._scores[found]

    def _bounds(self, node: BallNode, rows: np.ndarray) -> np.ndarray:
        """Return score upper bounds, clamped to stay distinct from ``NO_SCORE`` in float64."""
        bounds = self._floats[rows] @ node.centre + self._norms[rows] * node.radius
        return np.maximum(np.floor(bounds), NO_SCORE / 2)

    def _visit(self, node: BallNode, rows: np.ndarray, bounds: np.ndarray) -> None:
        rows = rows[
            _ranks_higher(
                bounds, node.least_id, self._scores[rows, -1], self._ids[rows, -1]
            )
        ]
        if not len(rows):
            return
        if not node.children:
            self._score_leaf(node, rows)
            return
        left, right = node.children
        left_bounds = self._bounds(left, rows)
        right_bounds = self._bounds(right, rows)
        left_first = left_bounds >= right_bounds
        self._visit(left, rows[left_first], left_bounds[left_first])
        self._visit(right, rows, right_bounds)
        self._visit(left, rows[~left_first], left_bounds[~left_first])

    def _products(self, leaf: BallNode, rows: np.ndarray) -> np.ndarray:
        """Compute inner products using the fastest dtype that keeps them exact."""
        max_product = self._norms[rows].max() * (
            np.linalg.norm(leaf.centre) + leaf.radius
        )
        if max_product < 2**53:
            return (self._floats[rows] @ leaf.points.T.astype(float)).astype(np.int64)
        if max_product < 2**62:
            return self._queries[rows] @ leaf.points.T
        products = self._queries[rows].astype(object) @ leaf.points.T.astype(object)
        return products.clip(-MAX_SCORE, MAX_SCORE).astype(np.int64)

    def _score_leaf(self, leaf: BallNode, rows: np.ndarray) -> None:
        scores = self._products(leaf, rows)
        self.compared += scores.size

        is_candidate = _ranks_higher(
            scores, leaf.ids, self._scores[rows, -1:], self._ids[rows, -1:]
        )
        row_idx, point_idx = np.nonzero(
            is_candidate & (leaf.ids != self._own_ids[rows, None])
        )
        updated_rows = np.unique(rows[row_idx])
        query_rows = np.concatenate([rows[row_idx], np.repeat(updated_rows, self._k)])
        ids = np.concatenate([leaf.ids[point_idx], self._ids[updated_rows].ravel()])
        scores = np.concatenate(
            [scores[row_idx, point_idx], self._scores[updated_rows].ravel()]
        )
        order = np.lexsort((ids, ~scores, query_rows))
        top_k = order[
            np.searchsorted(query_rows[order], updated_rows)[:, None]
            + np.arange(self._k)
        ]
        self._scores[updated_rows], self._ids[updated_rows] = scores[top_k], ids[top_k]


def _ranks_higher(scores, ids, other_scores, other_ids) -> np.ndarray:
    return (scores > other_scores) | ((scores == other_scores) & (ids < other_ids))
