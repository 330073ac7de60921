"""Per-shard nearest neighbour search using a kd-tree of random projections (Sun et al., 2014).

With ``m`` Gaussian projections, the squared projected distance is the true squared distance times a
chi-square variable with ``m`` degrees of freedom. Leaves are scanned in order of their projected
distance from the query. The search stops once that exceeds a high chi-square quantile times the
current ``k``-th best distance, since the remaining leaves are unlikely to hold a better match.
"""

import math
from dataclasses import dataclass

import numpy as np


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the quantile by bisection, using the closed-form CDF for even degrees of freedom."""

    def tail_probability(value: float) -> float:
        terms = (
            (value / 2) ** power / math.factorial(power)
            for power in range(degrees_of_freedom // 2)
        )
        return math.exp(-value / 2) * sum(terms)

    if probability == 1:
        return math.inf
    low, high = 0.0, 20.0 * degrees_of_freedom + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if tail_probability(middle) > 1 - probability
            else (low, middle)
        )
    return high


@dataclass(frozen=True)
class Matches:
    """Search results as parallel arrays of query indices, vector ids and inner product scores."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    @staticmethod
    def best_of(partial_results: list["Matches"], k: int) -> "Matches":
        """Merge results into each query's sorted top ``k``, breaking ties by smallest id."""
        columns = zip(
            *[(result.queries, result.ids, result.scores) for result in partial_results]
        )
        query_indices, ids, scores = map(np.concatenate, columns)
        order = np.lexsort((ids, -scores, query_indices))
        order = order[
            np.arange(len(order))
            - np.searchsorted(query_indices[order], query_indices[order])
            < k
        ]
        return Matches(query_indices[order], ids[order], scores[order])

    def kth(self, num_queries: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``k``-th score and id, assuming sorted top-``k`` matches.

        The score is ``-inf`` for queries with fewer than ``k`` matches.
        """
        counts = np.bincount(self.queries, minlength=num_queries)
        scores = np.full(num_queries, -np.inf)
        ids = np.zeros(num_queries, np.int64)
        kth_indices = np.cumsum(counts)[counts == k] - 1
        scores[counts == k], ids[counts == k] = (
            self.scores[kth_indices],
            self.ids[kth_indices],
        )
        return scores, ids


class ProjectedTree:
    """An index for maximum inner product search (MIPS).

    Vectors are scaled into the unit ball and lifted onto the unit sphere with an extra coordinate.
    Maximising the inner product is then equivalent to minimising distance to the normalised query.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        projections: int,
        leaf_size: int,
        seed: int,
    ) -> None:
        squared_norms = np.einsum("ij,ij->i", vectors, vectors)
        self._radius = math.sqrt(squared_norms.max())
        lifted = np.column_stack(
            [vectors / self._radius, np.sqrt(1 - squared_norms / squared_norms.max())]
        )
        self._axes = np.random.default_rng(seed).standard_normal(
            (lifted.shape[1], projections)
        )
        points = lifted @ self._axes
        leaves = _split_into_leaves(points, np.arange(len(ids)), leaf_size)
        self._leaves = [(ids[rows], vectors[rows]) for rows in leaves]
        self._boxes = [
            (points[rows].min(axis=0), points[rows].max(axis=0)) for rows in leaves
        ]

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, confidence: float
    ) -> tuple[Matches, np.ndarray]:
        """Return each query's top ``k`` matches and the number of vectors scanned for it.

        Vectors with the query's own id are excluded. Each true neighbour is found with probability
        at least ``confidence``. Queries are processed together, in rounds that double the number
        of leaves visited, so that a leaf is scored against many queries at once.
        """
        norms = np.linalg.norm(queries, axis=1)
        points = (queries / norms[:, None]) @ self._axes[:-1]
        box_sq_distances = np.array(
            [((points - points.clip(*box)) ** 2).sum(axis=1) for box in self._boxes]
        )
        leaf_rounds = np.log2(
            1 + box_sq_distances.argsort(axis=0, kind="stable").argsort(axis=0)
        ).astype(int)
        quantile = chi_square_quantile(confidence, points.shape[1])

        top_k = Matches(np.empty(0, int), np.empty(0, np.int64), np.empty(0))
        scanned_counts = np.zeros(len(queries), np.int64)
        for round_index in range(leaf_rounds.max() + 1):
            kth_scores, kth_ids = top_k.kth(len(queries), k)
            kth_sq_distances = 2 - 2 * kth_scores / (norms * self._radius)
            should_scan = (leaf_rounds == round_index) & (
                box_sq_distances <= quantile * (kth_sq_distances + 1e-12)
            )
            candidates = [top_k]
            for leaf in np.flatnonzero(should_scan.any(axis=1)):
                (ids, vectors), query_indices = self._leaves[leaf], np.flatnonzero(
                    should_scan[leaf]
                )
                scanned_counts[query_indices] += len(ids)
                # Unlike a BLAS product, einsum gives identical vectors equal scores in any row.
                scores = np.einsum("qd,vd->qv", queries[query_indices], vectors)
                wins_tie = (scores == kth_scores[query_indices, None]) & (
                    ids < kth_ids[query_indices, None]
                )
                is_candidate = (scores > kth_scores[query_indices, None]) | wins_tie
                is_candidate &= query_ids[query_indices, None] != ids
                rows, columns = np.nonzero(is_candidate)
                candidates.append(
                    Matches(query_indices[rows], ids[columns], scores[is_candidate])
                )
            top_k = Matches.best_of(candidates, k)
        return top_k, scanned_counts


def _split_into_leaves(
    points: np.ndarray, rows: np.ndarray, leaf_size: int
) -> list[np.ndarray]:
    """Recursively split rows at the median of the highest-variance axis until they fit a leaf."""
    if len(rows) <= leaf_size:
        return [rows]
    rows = rows[
        np.argsort(points[rows, points[rows].var(axis=0).argmax()], kind="stable")
    ]
    return [
        leaf
        for half in np.array_split(rows, 2)
        for leaf in _split_into_leaves(points, half, leaf_size)
    ]
