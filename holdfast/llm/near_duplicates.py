"""Group near-duplicate documents by the Jaccard similarity of their word shingle sets.

Identical sets are deduplicated first. Chosen-path trees over the MinHash signatures of the distinct
sets then generate small candidate groups (nodes) for exact comparison. Nodes from different trees
that share a pivot document are merged into one candidate cluster (``crowds`` in the code). Each
task emits only a spanning forest of a cluster's edges, so the edge count is never quadratic in the
cluster size. If a cluster is too large for one task, its members are compared with the pivot, and
those that cannot match any other are pruned. Only members left unresolved by both steps are
compared with the rest, block by block.
"""

from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.concurrency import run_concurrently
from holdfast.llm.chosen_path import ChosenPath, build_trees
from holdfast.llm.columns import restore_columns, stash_columns
from holdfast.llm.components import connected_components, find_component_roots
from holdfast.llm.shingles import (
    SKETCH_FIELDS,
    compute_intersection_sizes,
    compute_shingle_sets,
    sketch_sets,
)
from holdfast.llm.tasks import Columns, to_list_array, map_groups, make_text_udf
from holdfast.llm.texts import mix64
from holdfast.operators.joins import lookup_join
from holdfast.workspace import materialize_coalesced

_SET_KEY = ["set_hash", "set_check"]
_MEMBER = ("pivot_id", "doc_id", "weight")
# A long document counts as several towards the leaf size, which bounds memory per comparison.
_SHINGLES_PER_PLACE = 4096


def find_near_duplicate_groups(
    docs: DataFrame, config: ChosenPath = ChosenPath()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Two documents share an edge if the Jaccard similarity of their shingle sets, after ASCII
    lowercasing, meets the threshold. ``component_id`` is the smallest id in the connected
    component, and that document is marked ``kept``. A text shorter than a shingle is one shingle.

    Null texts and texts with no words have an empty set and no edges. Rows with a null id also
    have no edges, and are kept with a null component. Rows with the same id share their edges and
    result.
    """

    def compute_sketches(texts: pa.Array) -> pa.Array:
        return sketch_sets(
            *compute_shingle_sets(texts, config.shingle_words), config.seed
        )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = texts.select(
        "doc_id", make_text_udf(compute_sketches, SKETCH_FIELDS)("text").alias("sketch")
    )
    sketches = materialize_coalesced(sketches.select("doc_id", "sketch.*"))
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    distinct_sets = materialize_coalesced(
        valid_sketches.groupBy(*_SET_KEY, "n_shingles", "signature", "bits").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
    )
    canonical_ids = distinct_sets.filter("copies > 1").selectExpr(
        *_SET_KEY, "doc_id AS other_id"
    )
    duplicate_edges = lookup_join(
        valid_sketches.select(*_SET_KEY, "doc_id"), canonical_ids, _SET_KEY, "inner"
    )
    edges = _find_similarity_edges(texts, distinct_sets, config)
    roots = connected_components(edges.unionByName(duplicate_edges.drop(*_SET_KEY)))

    sizes = sketches.select("doc_id", "n_shingles")
    return lookup_join(sizes, roots.toDF("doc_id", "root"), ["doc_id"]).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: ChosenPath = ChosenPath()
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicate_groups`, deduplicated by non-null id."""
    groups = find_near_duplicate_groups(docs, config).filter("doc_id IS NOT NULL")
    id_counts = groups.groupBy("doc_id", "kept").count()
    affected = materialize_coalesced(
        id_counts.filter("NOT kept OR count > 1").drop("count")
    )
    rows = stash_columns(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    remaining = lookup_join(rows, affected.select("doc_id"), ["doc_id"], "left_anti")
    if affected.filter("kept").count():
        duplicate_id_rows = lookup_join(
            rows, affected.filter("kept"), ["doc_id"], "left_semi"
        )
        canonical_row = F.min_by(F.struct("*"), F.xxhash64("text")).alias("row")
        remaining = remaining.unionByName(
            duplicate_id_rows.groupBy("doc_id").agg(canonical_row).select("row.*")
        )
    return restore_columns(remaining, docs)


def _find_similarity_edges(
    texts: DataFrame, sketches: DataFrame, config: ChosenPath
) -> DataFrame:
    """Return verified edges (``doc_id``, ``other_id``) that connect all similar sets."""
    weight = F.ceil(F.col("n_shingles") / _SHINGLES_PER_PLACE)
    weight = F.least(weight, F.lit(max(1, config.leaf_size // 4))).alias("weight")
    leaves, dense_nodes = build_trees(
        sketches.select("doc_id", "signature", "bits", weight), config
    )
    nodes = _find_candidate_groups(leaves, config.least_agreement)
    if dense_nodes is not None:
        nodes = nodes.unionByName(dense_nodes.select(nodes.columns))
    candidates = nodes.groupBy("doc_id", "weight").agg(
        F.collect_set("node").alias("nodes")
    )
    candidates = materialize_coalesced(candidates)
    crowds, sets = run_concurrently(
        texts.sparkSession,
        lambda: materialize_coalesced(_merge_candidate_groups(candidates)),
        lambda: _compute_candidate_shingles(texts, candidates, config),
    )

    cluster_sizes = crowds.groupBy("pivot_id").agg(F.sum("weight").alias("size"))
    large_clusters = materialize_coalesced(
        cluster_sizes.filter(F.col("size") > config.leaf_size).drop("size")
    )
    group_exprs = ("pivot_id AS group_id", "doc_id")
    if not large_clusters.count():
        return _compare_within_groups(
            crowds.selectExpr(*group_exprs), sets, config.threshold
        )
    crowds = lookup_join(
        crowds, large_clusters.withColumn("is_large", F.lit(True)), ["pivot_id"]
    )
    pivot_comparisons = _compare_with_pivots(
        crowds.filter("is_large"), sets, config.threshold
    )
    pivot_comparisons = materialize_coalesced(pivot_comparisons)
    roots = connected_components(
        pivot_comparisons.filter("is_linked").select("doc_id", "pivot_id")
    )
    pivot_edges = roots.toDF("doc_id", "other_id")
    unresolved = materialize_coalesced(
        _mark_cores_and_drop_outliers(pivot_comparisons, pivot_edges, config.threshold)
    )
    groups = crowds.filter("is_large IS NULL").selectExpr(*group_exprs)
    groups = groups.unionByName(_tiles(unresolved, config.leaf_size))
    return _compare_within_groups(groups, sets, config.threshold).unionByName(
        pivot_edges
    )


def _find_candidate_groups(leaves: DataFrame, min_agreement: int) -> DataFrame:
    """Compare signatures pairwise in each leaf and return the connected components of matches.

    A component's ``node`` id is a hash of its members, so it counts only once across trees.
    """

    def compare_signatures(batch: pa.RecordBatch, bounds: np.ndarray) -> Columns:
        ids = batch["doc_id"].to_numpy()
        signatures = np.frombuffer(b"".join(batch["signature"].to_pylist()), "<u2")
        signatures = signatures.reshape(len(ids), -1)
        leaf_ends = np.repeat(bounds[1:], np.diff(bounds))
        rows, left, right = np.arange(len(ids)), [], []
        for offset in count(1):
            rows = rows[rows + offset < leaf_ends[rows]]
            matches = rows[
                (signatures[rows] == signatures[rows + offset]).sum(axis=1)
                >= min_agreement
            ]
            left.append(matches)
            right.append(matches + offset)
            if not len(rows):
                break
        roots = find_component_roots(
            len(ids), np.concatenate(left), np.concatenate(right)
        )
        node_ids = np.zeros(len(ids), np.uint64)
        np.add.at(node_ids, roots, mix64(ids.view(np.uint64)))
        has_match = np.bincount(roots)[roots] > 1
        return (
            node_ids[roots[has_match]].view(np.int64),
            ids[has_match],
            batch["weight"].filter(has_match),
        )

    members = leaves.select("node", "doc_id", "weight", "signature")
    return map_groups(
        members, "node", compare_signatures, "node long, doc_id long, weight long"
    )


def _compute_candidate_shingles(
    texts: DataFrame, candidates: DataFrame, config: ChosenPath
) -> DataFrame:
    """Recompute the candidates' shingle sets, which is cheaper than storing every set."""

    def compute_shingles(text_batch: pa.Array) -> pa.Array:
        shingles, counts = compute_shingle_sets(text_batch, config.shingle_words)
        return to_list_array(shingles.view(np.int64), counts)

    candidate_texts = lookup_join(
        texts, candidates.select("doc_id"), ["doc_id"], "left_semi"
    )
    shingles = make_text_udf(compute_shingles, "array<long>")("text")
    sets = materialize_coalesced(
        candidate_texts.select("doc_id", shingles.alias("shingles"))
    )
    has_duplicate_ids = sets.count() > candidates.count()
    return materialize_coalesced(sets.distinct()) if has_duplicate_ids else sets


def _merge_candidate_groups(candidates: DataFrame) -> DataFrame:
    """Merge nodes by pivot, where a node's pivot is its member that appears in the most nodes.

    Nodes that different trees build for the same near-duplicates thus merge into one cluster.
    """
    nodes = candidates.withColumn("seats", F.size("nodes")).withColumn(
        "node", F.explode("nodes")
    )
    pivot = F.expr("min_by(doc_id, struct(-seats, doc_id)) AS pivot_id")
    pivots = materialize_coalesced(nodes.groupBy("node").agg(pivot))
    return lookup_join(nodes, pivots, ["node"]).select(*_MEMBER).distinct()


def _compare_with_pivots(
    crowds: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Flag the members whose similarity to their cluster's pivot meets the threshold.

    Also adds each member's set ``size`` and its ``novel`` shingles (those absent from the pivot).
    """
    members = lookup_join(sets, crowds, ["doc_id"], "inner")
    pivots = members.filter("doc_id = pivot_id").selectExpr(
        "pivot_id", "shingles AS pivot_set"
    )
    pairs = lookup_join(members, materialize_coalesced(pivots), ["pivot_id"], "inner")
    pairs = pairs.withColumn("novel", F.array_except("shingles", "pivot_set"))
    size = F.size("shingles").cast("long")
    is_linked = _meets_jaccard_threshold(
        size - F.size("novel"), size + F.size("pivot_set"), threshold
    )
    return pairs.select(
        *_MEMBER, is_linked.alias("is_linked"), size.alias("size"), "novel"
    )


def _mark_cores_and_drop_outliers(
    crowds: DataFrame, roots: DataFrame, threshold: float
) -> DataFrame:
    """Flag each cluster's core (its largest component connected by pivots) and drop outliers.

    An outlier's similarity upper bound is below the threshold. The bound assumes a match that
    contains all of the member's shingles except those unique to it, and is as small as the cluster
    allows. This pruning is exact, and resolves copies of a template with many fields in linear
    time.
    """
    crowds = lookup_join(crowds, roots, ["doc_id"]).selectExpr(
        "*",
        "coalesce(other_id, if(is_linked, doc_id, NULL)) AS root",
        "xxhash64(pivot_id, doc_id, novel) AS member",
    )
    unique_counts = (
        crowds.select("pivot_id", "member", F.explode("novel").alias("shingle"))
        .groupBy("pivot_id", "shingle")
        .agg(F.min("member").alias("member"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("member")
        .agg(F.count("*").alias("unique_shingles"))
    )
    cluster_stats = crowds.groupBy("pivot_id").agg(
        F.min("size").alias("smallest"),
        F.mode("root", deterministic=True).alias("core_root"),
    )
    members = lookup_join(
        crowds.drop("novel"), materialize_coalesced(unique_counts), ["member"]
    )
    members = lookup_join(members, materialize_coalesced(cluster_stats), ["pivot_id"])
    max_overlap = F.expr("size - coalesce(unique_shingles, 0)")
    can_match = _meets_jaccard_threshold(
        max_overlap, F.col("size") + F.greatest(max_overlap, "smallest"), threshold
    )
    return members.filter(can_match).selectExpr(
        *_MEMBER, "root <=> core_root AS is_core"
    )


def _tiles(crowds: DataFrame, block_size: int) -> DataFrame:
    """Build block pairs so that each non-core member is compared with the rest of its cluster."""
    block_counts = crowds.groupBy("pivot_id").agg(
        F.expr(f"ceil(sum(if(is_core, 0, weight)) / {block_size}) AS fringe"),
        F.expr(f"ceil(sum(if(is_core, weight, 0)) / {block_size}) AS core"),
    )
    block_counts = materialize_coalesced(block_counts.filter("fringe > 0"))
    blocks = lookup_join(crowds, block_counts, ["pivot_id"], "inner")
    return blocks.selectExpr(
        "pivot_id",
        "doc_id",
        "if(is_core, fringe, 0) + pmod(xxhash64(doc_id), if(is_core, core, fringe)) AS own",
        "explode(sequence(0, fringe + if(is_core, 0, core) - 1)) AS other",
    ).selectExpr(
        "xxhash64(pivot_id, least(own, other), greatest(own, other)) AS group_id",
        "doc_id",
    )


def _compare_within_groups(
    groups: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Compare full sets pairwise within each group and return a spanning forest of the edges."""

    def compare_sets(batch: pa.RecordBatch, bounds: np.ndarray) -> Columns:
        ids = batch["doc_id"].to_numpy()
        shingles = batch["shingles"].values.to_numpy()
        offsets = batch["shingles"].offsets.to_numpy().astype(np.int64)
        root_ids = ids.copy()
        for start, end in pairwise(bounds.tolist()):
            sizes = np.diff(offsets[start : end + 1])
            intersection_sizes = compute_intersection_sizes(
                shingles[offsets[start] : offsets[end]], sizes
            )
            edges = np.nonzero(
                _meets_jaccard_threshold(
                    intersection_sizes, sizes[:, None] + sizes, threshold
                )
            )
            root_ids[start:end] = ids[start + find_component_roots(end - start, *edges)]
        return ids[ids != root_ids], root_ids[ids != root_ids]

    members = lookup_join(sets, groups, ["doc_id"], "inner")
    return map_groups(members, "group_id", compare_sets, "doc_id long, other_id long")


def _meets_jaccard_threshold(
    intersection_size: np.ndarray | Column,
    size_sum: np.ndarray | Column,
    threshold: float,
) -> np.ndarray | Column:
    """Check the Jaccard threshold using integer arithmetic. ``size_sum`` is ``|A| + |B|``."""
    numerator, denominator = (
        Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
    )
    return intersection_size * (numerator + denominator) >= size_sum * numerator
