"""Connected components of a graph represented as an edge DataFrame."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.tasks import Columns, map_batches
from holdfast.operators.joins import lookup_join
from holdfast.workspace import materialize_coalesced

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-root ``vertex`` with its ``root``, the smallest vertex in its component.

    ``edges`` must have two non-null id columns. Each task first contracts its partition into stars.
    Stars are then merged across partitions by alternating large-star and small-star steps
    (Kiveris et al., 2014), so no task has to hold an entire component or neighbourhood.
    """
    edges = materialize_coalesced(edges.toDF("vertex", "root").filter("vertex != root"))
    num_partitions = max(1, math.ceil(edges.count() / links_per_task))
    stars = map_batches(
        edges.repartition(num_partitions), _contract, "vertex long, root long"
    )
    stars = materialize_coalesced(stars)
    while num_partitions > 1 and not _are_disjoint_stars(stars):
        stars = materialize_coalesced(
            _small_star(materialize_coalesced(_large_star(stars)))
        )
    return stars


def find_component_roots(
    num_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Map each vertex in ``0 .. num_vertices - 1`` to the smallest vertex in its component."""
    roots = np.arange(num_vertices)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed_roots := roots[roots], roots):
            roots = compressed_roots
    return roots


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if endpoints := [
        np.column_stack([batch["vertex"], batch["root"]]) for batch in batches
    ]:
        vertices, indices = np.unique(
            np.concatenate(endpoints).ravel(), return_inverse=True
        )
        roots = vertices[
            find_component_roots(len(vertices), indices[::2], indices[1::2])
        ]
        yield vertices[vertices != roots], roots[vertices != roots]


def _with_smallest_root(edges: DataFrame, of: str) -> DataFrame:
    """Add ``smallest``, the minimum root of the vertex in column ``of``, or null if it has none."""
    min_roots = edges.groupBy(F.col("vertex").alias(of)).agg(
        F.min("root").alias("smallest")
    )
    return lookup_join(edges, materialize_coalesced(min_roots), [of])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex's larger neighbours to its smallest neighbour."""
    with_min_root = _with_smallest_root(edges, of="root")
    return with_min_root.selectExpr(
        "vertex", "coalesce(smallest, root) AS root"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to the smallest of them."""
    with_min_root = _with_smallest_root(edges, of="vertex")
    endpoint_exprs = ("if(root = smallest, vertex, root) AS vertex", "smallest AS root")
    return with_min_root.selectExpr(*endpoint_exprs).distinct()


def _are_disjoint_stars(edges: DataFrame) -> bool:
    """Return whether every non-root vertex appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, vertex, true, root, false) AS (id, points)")
    needs_merge = F.bool_or("points") & (F.count("*") > 1)
    return (
        endpoints.groupBy("id")
        .agg(needs_merge.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
