"""Chosen-path trees for bucketing similar sets into small nodes (Christiani et al., 2018).

Each node uses its hash to select a MinHash signature position and partitions its members by the
token at that position. Two sets with Jaccard similarity ``s`` therefore share a node after ``k``
steps with probability ``s ** k``. A set's path depends only on its signature, so several steps
can be computed between shuffles.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.shingles import SIGNATURE_TOKENS
from holdfast.operators.joins import lookup_join
from holdfast.operators.reshape import union_tables
from holdfast.workspace import materialize_coalesced

# Independent branches per oversized node, to compensate for the recall lost by splitting.
_NUM_BRANCHES = 6
# Nodes still oversized after this many splits are treated as dense and compared exhaustively.
_NUM_SPLITS = 10


@dataclass(frozen=True)
class ChosenPath:
    """Similarity and recall settings for near-duplicate detection.

    ``recall`` is the minimum probability that a pair exactly at ``threshold`` is compared; it is
    higher for more similar pairs. ``leaf_size`` caps the documents compared pairwise in a leaf.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99999
    leaf_size: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0.5 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in [0.5, 1] and recall in (0, 1)")
        if self.shingle_words < 1 or self.leaf_size < 2:
            raise ValueError(
                "a shingle needs a word, and a leaf room for two documents"
            )

    @property
    def root_steps(self) -> int:
        """Steps before the first shuffle, retaining at least 40% of pairs at the threshold."""
        return self._steps_survived_by(0.4)

    @property
    def split_steps(self) -> int:
        """Steps per branch in later splits, retaining at least 50% of pairs at the threshold."""
        return self._steps_survived_by(0.5)

    @property
    def dense_similarity(self) -> float:
        """Mean similarity above which a split eliminates less than 25% of a node's pairs."""
        return (0.75 / _NUM_BRANCHES) ** (1 / self.split_steps)

    @cached_property
    def least_agreement(self) -> int:
        """Minimum number of matching signature tokens; uses half of the false-negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds), (1 - self.recall) / 2)
        )

    @cached_property
    def trees(self) -> int:
        """Number of independent trees needed for the target recall, even at maximum split depth."""
        match_rate = np.arange(SIGNATURE_TOKENS + 1) / SIGNATURE_TOKENS
        collision_prob = np.ones_like(match_rate)
        for _ in range(_NUM_SPLITS):
            collision_prob = (
                1 - (1 - collision_prob * match_rate**self.split_steps) ** _NUM_BRANCHES
            )
        collision_prob *= match_rate**self.root_steps
        collision_prob[: self.least_agreement] = 0
        pmf = self._agreement_odds
        return next(
            n for n in count(1) if pmf @ (1 - collision_prob) ** n < 1 - self.recall
        )

    @cached_property
    def _agreement_odds(self) -> np.ndarray:
        """Binomial PMF of the number of matching tokens for a pair at the threshold."""
        n, p = SIGNATURE_TOKENS, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1.0 - p) ** (n - k) for k in range(n + 1)]
        )

    def _steps_survived_by(self, min_collision_prob: float) -> int:
        return max(
            steps
            for steps in range(1, 9)
            if self.threshold**steps >= min_collision_prob
        )


def build_trees(
    sets_df: DataFrame, config: ChosenPath
) -> tuple[DataFrame, DataFrame | None]:
    """Build the trees and return the leaf members and dense-node members (None if there are none).

    ``sets_df`` has ``doc_id``, ``signature``, ``bits`` and ``weight``, a set's contribution to leaf
    size. Both results add ``node``, and only the leaves keep the signatures. A node is dense if it
    exceeds the leaf size and its members are too similar to separate by splitting. Most nodes are
    singletons, which are dropped before any signatures are shuffled.
    """
    leaf_dfs, dense_dfs = [], []
    roots_df = sets_df.withColumn("node", F.lit(config.seed))
    frontier_df = _expand_branches(roots_df, config.trees, config.root_steps)
    for depth in count():
        members_df = _filter_to_shared_nodes(frontier_df, config.leaf_size)
        leaf_dfs.append(members_df.filter("is_leaf").drop("is_leaf"))
        oversized_df = members_df.filter("NOT is_leaf").drop("is_leaf")
        if not oversized_df.count():
            break
        is_dense = (_mean_similarity() >= config.dense_similarity) | F.lit(
            depth == _NUM_SPLITS
        )
        nodes_df = materialize_coalesced(
            oversized_df.groupBy("node").agg(is_dense.alias("is_dense"))
        )
        any_dense, any_sparse = nodes_df.selectExpr(
            "any(is_dense)", "any(NOT is_dense)"
        ).first()
        if any_dense:
            oversized_df = lookup_join(oversized_df, nodes_df, ["node"])
            dense_dfs.append(oversized_df.filter("is_dense").drop("is_dense"))
            oversized_df = oversized_df.filter("NOT is_dense")
        if not any_sparse:
            break
        frontier_df = _expand_branches(
            _with_signatures(oversized_df, sets_df), _NUM_BRANCHES, config.split_steps
        )
    return _with_signatures(union_tables(leaf_dfs), sets_df), (
        union_tables(dense_dfs) if dense_dfs else None
    )


def _expand_branches(df: DataFrame, num_branches: int, num_steps: int) -> DataFrame:
    """Replicate each member into ``num_branches`` branches and descend ``num_steps`` in each."""
    df = df.withColumn("way", F.explode(F.sequence(F.lit(1), F.lit(num_branches))))
    df = df.withColumn("node", F.xxhash64("node", "way"))
    token_expr = f"substring(signature, 2 * int(pmod(node, {SIGNATURE_TOKENS})) + 1, 2)"
    for _ in range(num_steps):
        df = df.withColumn("node", F.expr(f"xxhash64(node, {token_expr})"))
    return df.select("node", "doc_id", "bits", "weight")


def _filter_to_shared_nodes(frontier_df: DataFrame, leaf_size: int) -> DataFrame:
    node_sizes_df = frontier_df.groupBy("node").agg(
        F.count("*").alias("members"), (F.sum("weight") <= leaf_size).alias("is_leaf")
    )
    shared_nodes_df = materialize_coalesced(
        node_sizes_df.filter("members > 1").drop("members")
    )
    return materialize_coalesced(
        lookup_join(frontier_df, shared_nodes_df, ["node"], "inner")
    )


def _with_signatures(members_df: DataFrame, sets_df: DataFrame) -> DataFrame:
    return lookup_join(sets_df.drop("weight"), members_df, ["doc_id", "bits"], "inner")


def _mean_similarity() -> Column:
    """Return an aggregate estimating mean pairwise similarity from 1-bit MinHash mismatches."""
    bit_counts = [f"double(sum(getbit(bits, {position})))" for position in range(64)]
    mismatches = f"aggregate(array({', '.join(bit_counts)}), 0D, (pairs, n) -> pairs + n * (count(*) - n))"
    return F.expr(
        f"1 - try_divide(4 * {mismatches} / 64, double(count(*)) * (count(*) - 1))"
    )
