"""Distributed approximate nearest neighbour search over embeddings, by inner product."""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.kd_tree import ProjectedTree
from holdfast.llm.tasks import to_matrix, configure_workers
from holdfast.workspace import materialize

_MATCH_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)
# Bounds memory per search, even if most vectors in a shard tie for the k-th rank.
_QUERY_BATCH_SIZE = 512


@dataclass(frozen=True)
class Search:
    """Index and search parameters.

    ``confidence`` is the minimum probability of finding each true neighbour, and therefore a lower
    bound on expected recall; at 1 the search is exhaustive. Each task holds about ``shard_rows``
    vectors and ``block_rows`` queries.
    """

    confidence: float = 0.95
    projections: int = 8
    leaf_size: int = 64
    shard_rows: int = 16_384
    block_rows: int = 16_384
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.confidence <= 1:
            raise ValueError(f"confidence must lie in (0, 1], not {self.confidence}")
        if self.projections < 2 or self.projections % 2:
            raise ValueError(
                f"projections must be a positive even number, not {self.projections}"
            )


def find_nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int, config: Search = Search()
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k``.

    Both inputs need ``vec_id`` and ``embedding``. The score is the double-precision inner product
    of the original vectors, with ties broken by the smaller id. A query never matches its own id
    or vectors of a different dimension, and returns fewer rows if there are fewer candidates. Rows
    with a null id are ignored, as are vectors that are null, all zero or contain a null or
    non-finite value. Duplicate ids are resolved by keeping the lexicographically smallest vector.

    Vectors are hash-partitioned into shards by id, so duplicate vectors spread across shards. Each
    query block searches every shard's :class:`ProjectedTree`, and the top matches are merged.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(query_block) or not len(shard):
            return _MATCH_SCHEMA.empty_table()
        query_ids, query_vectors = _to_numpy_arrays(query_block)
        tree_params = (config.projections, config.leaf_size, config.seed)
        tree = ProjectedTree(*_to_numpy_arrays(shard), *tree_params)
        results = []
        for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
            ids = query_ids[batch_slice := slice(start, start + _QUERY_BATCH_SIZE)]
            top_k, _ = tree.search(
                ids, query_vectors[batch_slice], k, config.confidence
            )
            results.append(
                pa.table(
                    [ids[top_k.queries], top_k.ids, top_k.scores], schema=_MATCH_SCHEMA
                )
            )
        return pa.concat_tables(results)

    configure_workers(vectors.sparkSession)
    queries = materialize(_filter_valid_vectors(queries))
    vectors = materialize(_filter_valid_vectors(vectors))
    block_id, all_block_ids = _build_partition_columns(queries, config.block_rows)
    shard_id, all_shard_ids = _build_partition_columns(vectors, config.shard_rows)
    group_keys = ["dimensions", "block", "shard"]
    replicated_queries = queries.withColumn("block", block_id).withColumn(
        "shard", all_shard_ids
    )
    replicated_vectors = vectors.withColumn("block", all_block_ids).withColumn(
        "shard", shard_id
    )
    cogrouped = replicated_queries.groupBy(group_keys).cogroup(
        replicated_vectors.groupBy(group_keys)
    )
    matches = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def measure_recall(
    queries: DataFrame, vectors: DataFrame, k: int, config: Search = Search()
) -> float | None:
    """Return recall@k for ``config``, or None if there are no true neighbours.

    The ground truth requires an exhaustive search, so a typical input is a few thousand queries.
    """
    join_keys = ["query_id", "vec_id"]
    retrieved = find_nearest_neighbours(queries, vectors, k, config).select(
        *join_keys, F.lit(1).alias("hit")
    )
    ground_truth = find_nearest_neighbours(
        queries, vectors, k, replace(config, confidence=1)
    )
    return (
        ground_truth.join(retrieved, join_keys, "left")
        .selectExpr("try_divide(count(hit), count(*))")
        .first()[0]
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    df = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding")
    df = df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    df = df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return df.withColumn("dimensions", F.size("embedding"))


def _build_partition_columns(
    df: DataFrame, rows_per_partition: int
) -> tuple[Column, Column]:
    """Return a column with each row's hash partition id and one that explodes to all such ids."""
    num_partitions = max(1, math.ceil(df.count() / rows_per_partition))
    partition_id = F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")
    return partition_id, F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    return table["vec_id"].to_numpy(), to_matrix(
        table["embedding"].combine_chunks()
    ).astype(float)
