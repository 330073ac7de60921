"""Running numpy code over Arrow batches inside Spark's tasks."""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from holdfast.llm.texts import slice_by_bytes

_PACKAGE_PARENT = str(Path(__file__).resolve().parents[2])
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Iterable[np.ndarray | pa.Array | list]


def configure_workers(spark: SparkSession) -> None:
    """Let Python workers find this package where the session found it, and keep each to one core.

    That is enough on one machine or a shared disk. Elsewhere, ship it with ``--py-files``. Unless
    the session says otherwise, batches are also kept small, since rows of text can be long.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")
    environment = spark.sparkContext.environment
    environment.setdefault("TOKENIZERS_PARALLELISM", "false")
    # Arrow and numpy then reuse each other's freed memory.
    environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    folders = [
        folder
        for folder in environment.get("PYTHONPATH", "").split(os.pathsep)
        if folder
    ]
    if _PACKAGE_PARENT not in folders:
        environment["PYTHONPATH"] = os.pathsep.join([*folders, _PACKAGE_PARENT])


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """``mapInArrow`` for a function that yields its columns in the order of ``schema``."""
    configure_workers(rows.sparkSession)
    struct = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    run.__name__ = work.__name__
    return rows.mapInArrow(run, struct)


def map_groups(
    rows: DataFrame,
    key: str,
    work: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
    order: Iterable[Column | str] = (),
) -> DataFrame:
    """Shuffle by an integer ``key`` and call ``work`` on batches that hold only whole groups.

    Its second argument has the first row of each group, and then the row count. With millions of
    tiny groups this is far cheaper than a call for each. The caller must bound the groups' size.
    """

    def call(parts: list[pa.RecordBatch]) -> Columns:
        batch = pa.concat_batches(parts)
        keys = batch[key].to_numpy()
        return work(batch, np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch[key].to_numpy()
            last_group = int(np.searchsorted(keys, keys[-1]))
            if last_group or (held and held[-1][key][0].as_py() != keys[0]):
                yield call([*held, batch.slice(0, last_group)])
                held = []
            held.append(batch.slice(last_group))
        if held:
            yield call(held)

    run.__name__ = work.__name__
    return map_batches(
        rows.repartition(key).sortWithinPartitions(key, *order), run, schema
    )


def make_text_udf(
    work: Callable[..., pa.Array], data_type: str
) -> Callable[..., Column]:
    """A column function that hands ``work`` about a megabyte of whole texts at a time.

    Further arguments are columns too, and are cut alike.
    """
    configure_workers(SparkSession.active())
    spark_type = DataType.fromDDL(data_type)
    arrow_type = to_arrow_type(spark_type)

    def run(*arrays: pa.Array) -> pa.Array:
        results = [
            work(*[array[part] for array in arrays]).cast(arrow_type)
            for part in slice_by_bytes(arrays[0])
        ]
        return pa.concat_arrays(results or [pa.array([], arrow_type)])

    run.__name__ = work.__name__
    # Marked so that the optimizer does not copy the call into a filter on its result.
    return F.arrow_udf(run, spark_type).asNondeterministic()


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Cut flat values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(counts)].astype(np.int32), values
    )


def to_matrix(lists: pa.ListArray) -> np.ndarray:
    """A column of equally long lists, one to a row."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)
