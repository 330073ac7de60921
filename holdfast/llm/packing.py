"""Pack document pieces into training sequences with little padding."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.constants import typed_literal
from holdfast.llm.columns import restore_columns, stash_columns
from holdfast.llm.packing_plan import Placement, plan_packing
from holdfast.workspace import materialize

_MIN_BUCKET_SIZE = 64
_BUCKETS_PER_TASK = 4


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    num_groups: int = 192,
    large_shares: Sequence[float] = (0.2, 0.4),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, contiguous from 0.

    ``pieces`` needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length
    raises ``ValueError``. Null ids and duplicate rows are packed like any other row, and empty
    input produces empty output.

    :func:`plan_packing` builds one plan for the whole corpus from a length histogram with at most
    ``capacity`` entries. Each piece is joined to the plan by its rank among pieces of the same
    length. Ranks are based on a hash of the id, so a sequence mixes unrelated documents.
    """
    if num_groups < 1 or not all(0 < share < 1 for share in large_shares):
        raise ValueError(
            "there must be a group, and large_shares must lie between 0 and 1"
        )
    sort_key = F.xxhash64("doc_id", "piece")
    df = materialize(
        stash_columns(pieces, length=F.col("length").cast("long"), order=sort_key)
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    placements = plan_packing(histogram, capacity, num_groups, large_shares)
    schema = pa.schema([(name, pa.int64()) for name in Placement._fields])
    plan = pa.Table.from_pylist(
        [placement._asdict() for placement in placements], schema
    )
    # The plan is safe to broadcast: it has a few rows per length, regardless of the piece count.
    plan = pieces.sparkSession.createDataFrame(plan).withColumnRenamed(
        "length", "planned"
    )
    relative_rank = "(rank - first_rank)"
    join_condition = F.expr(
        f"length = planned AND {relative_rank} BETWEEN 0 AND pieces - 1"
    )
    return restore_columns(
        _rank_within_length(df, histogram, capacity).join(
            F.broadcast(plan), join_condition
        ),
        pieces,
        sequence_id=F.expr(f"first_sequence + {relative_rank} DIV per_sequence"),
        offset=F.expr(f"first_offset + {relative_rank} % per_sequence * length"),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids``, token count and document spans."""
    pieces = F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sort_array(pieces).alias("pieces")
    )
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(pieces, X'', (ids, p) -> concat(ids, p.ids)) AS ids",
        "aggregate(pieces, 0L, (n, p) -> n + p.length) AS n_tokens",
        "transform(pieces, p -> struct(p.offset, p.doc_id, p.start, p.length)) AS spans",
    )


def _rank_within_length(
    df: DataFrame, histogram: dict[int, int], capacity: int
) -> DataFrame:
    """Add a 0-based ``rank`` per length, salting frequent lengths into buckets to avoid skew."""
    max_buckets = _BUCKETS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    counts = [histogram.get(length, 0) for length in range(capacity + 1)]
    num_buckets = typed_literal(
        [min(1 + n // _MIN_BUCKET_SIZE, max_buckets) for n in counts], "array<int>"
    )
    # The checkpoint fixes the partitioning, so partition ids can distinguish duplicate rows.
    salt = F.xxhash64("order", F.spark_partition_id())
    df = df.withColumn("bucket", F.pmod(salt, num_buckets[F.col("length").cast("int")]))
    keys = ["length", "bucket"]
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    ) - F.col("count")
    offsets_df = df.groupBy(keys).count().select(*keys, bucket_offset.alias("earlier"))
    df = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(keys).orderBy("order"))
    )
    # The join reuses the window's partitioning, so the pieces are shuffled only once.
    return df.join(offsets_df, keys).withColumn("rank", F.expr("earlier + rank - 1"))
