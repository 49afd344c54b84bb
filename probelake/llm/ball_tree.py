"""Maximum inner-product search in one shard's ball tree (Ram and Gray, KDD 2012)."""

from dataclasses import dataclass

import numpy as np

LEAF_ROWS = 128

# Sentinel score for an unfilled slot in a query's top-k list.
MIN_SCORE = -(2**63)

# Relative tolerance that widens the bounds, so that rounding errors never prune a true result.
_TOLERANCE = 1e-9


@dataclass
class Ball:
    """A tree node whose candidates, indexed by `rows`, all lie within `radius` of `centre`."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    halves: tuple["Ball", ...]


def build_tree(points: np.ndarray, rows: np.ndarray) -> Ball:
    """Build a ball tree by recursively halving `rows` along the axis between two distant pivots."""
    node_points = points[rows].astype(np.float64)
    centre = node_points.mean(axis=0)
    distances = np.linalg.norm(node_points - centre, axis=1)
    radius = distances.max() + _TOLERANCE * (distances.max() + np.linalg.norm(centre))
    if len(rows) <= LEAF_ROWS:
        return Ball(rows, centre, radius, ())
    left_pivot = node_points[distances.argmax()]
    right_pivot = node_points[np.linalg.norm(node_points - left_pivot, axis=1).argmax()]
    halves = np.array_split(
        rows[np.argsort(node_points @ (right_pivot - left_pivot))], 2
    )
    return Ball(
        rows, centre, radius, tuple(build_tree(points, half) for half in halves)
    )


class TopKSearch:
    """Branch-and-bound top-k search for a batch of queries.

    `floors` holds each query's pruning threshold, its current kth-best score. It is initialized
    from other shards' results and rises as leaves are scored. A node is pruned only if its upper
    bound is strictly below the threshold, so all ties are considered.
    """

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, thresholds: np.ndarray, k: int
    ):
        self.query_ids = query_ids
        self.queries = queries
        self.floors = thresholds.copy()
        self.scores = np.full((len(queries), k), MIN_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scored_pairs = 0
        self._reals = queries.astype(np.float64)
        self._norms = np.linalg.norm(self._reals, axis=1)

    def run(self, ids: np.ndarray, points: np.ndarray) -> None:
        """Search the candidates and update every query's top-k results."""

        def visit(node: Ball, active: np.ndarray, bounds: np.ndarray) -> None:
            active = active[bounds >= self.floors[active]]
            if not len(active):
                return
            if not node.halves:
                self._offer(active, ids[node.rows], points[node.rows])
                return
            # Each query visits the child with the higher bound first.
            left, right = node.halves
            left_bounds = self._bounds(left, active)
            right_bounds = self._bounds(right, active)
            left_first = left_bounds >= right_bounds
            visit(left, active[left_first], left_bounds[left_first])
            visit(right, active, right_bounds)
            visit(left, active[~left_first], left_bounds[~left_first])

        root = build_tree(points, np.arange(len(points)))
        all_queries = np.arange(len(self.queries))
        visit(root, all_queries, self._bounds(root, all_queries))

    def _bounds(self, node: Ball, active: np.ndarray) -> np.ndarray:
        bounds = self._reals[active] @ node.centre + node.radius * self._norms[active]
        return np.maximum(bounds, MIN_SCORE)

    def _offer(self, active: np.ndarray, ids: np.ndarray, points: np.ndarray) -> None:
        scores = self._products(active, points)
        self.scored_pairs += scores.size
        thresholds = self.floors[active, None]
        scores[(scores < thresholds) | (ids == self.query_ids[active, None])] = (
            MIN_SCORE
        )
        has_candidates = (scores > MIN_SCORE).any(axis=1)
        active = active[has_candidates]
        scores = scores[has_candidates]

        ids = np.hstack([self.ids[active], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[active], scores])
        top_k = np.lexsort((ids, ~scores), axis=1)[:, : self.scores.shape[1]]
        self.ids[active] = np.take_along_axis(ids, top_k, axis=1)
        self.scores[active] = np.take_along_axis(scores, top_k, axis=1)
        self.floors[active] = np.maximum(self.floors[active], self.scores[active, -1])

    def _products(self, active: np.ndarray, points: np.ndarray) -> np.ndarray:
        float_points = points.astype(np.float64)
        # Integer arithmetic in float64 is exact as long as no partial sum reaches 2^53.
        if (
            self._norms[active].max() * np.linalg.norm(float_points, axis=1).max()
            < 2**52
        ):
            return (self._reals[active] @ float_points.T).astype(np.int64)
        exact_products = self.queries[active].astype(object) @ points.T.astype(object)
        return np.clip(exact_products, MIN_SCORE + 1, 2**63 - 1).astype(np.int64)
