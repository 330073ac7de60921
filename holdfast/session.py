"""Spark session setup and configuration tuned for the project's jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Aggregates compress well but are costly to merge, so small shuffles still need many tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Streaming queries keep per-client state; use RocksDB so it does not have to fit in memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Let Spark clean up a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job plans dozens of small queries from the same expressions. These two settings let it reuse
    # the codegen cache, including across the sessions cloned by streaming queries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression makes plans ten times slower
    # to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MIN_SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_AQE_INITIAL_PARTITIONS_KEY = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_AQE_COALESCE_ENABLED_KEY = "spark.sql.adaptive.coalescePartitions.enabled"
_settings_lock = RLock()


def build_session(
    app_name: str = "holdfast", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master and resources are left to ``spark-submit``."""
    conf = SparkConf().setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the size of ``df``'s source tables from plan statistics, ignoring unknown sizes."""
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sources = map(leaves.apply, range(leaves.size()))
    sizes = [
        leaf.stats().sizeInBytes()
        for leaf in sources
        if leaf.nodeName() == "LogicalRelation"
    ]
    return sum(size for size in sizes if size < default_size)


@contextmanager
def scans_split(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Split file scans run in the ``with`` block into roughly ``tasks`` partitions or more.

    Spark only exposes this as a session-level setting, so a lock serializes threads that change it.
    """
    with _settings_lock:
        current_partitions = (
            spark.conf.get(_MIN_SCAN_PARTITIONS_KEY, None)
            or spark.sparkContext.defaultParallelism
        )
        with _override_settings(
            spark, {_MIN_SCAN_PARTITIONS_KEY: max(tasks, int(current_partitions))}
        ):
            yield


@contextmanager
def shuffles_split(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Use at least ``tasks`` partitions for shuffles run in the ``with`` block.

    Unlike ``repartition``, this allows partial aggregation before the shuffle. AQE coalescing is
    disabled because it would merge partitions based on their compressed size. This is a no-op if
    the configured partition count and default parallelism are both at least ``tasks``. Threads are
    serialized by a lock, as in :func:`scans_split`.
    """
    with _settings_lock:
        conf = spark.conf
        parallelism = spark.sparkContext.defaultParallelism
        current_partitions = int(
            conf.get(_AQE_INITIAL_PARTITIONS_KEY, None)
            or conf.get(_SHUFFLE_PARTITIONS_KEY)
        )
        settings = {
            _SHUFFLE_PARTITIONS_KEY: max(tasks, current_partitions),
            _AQE_COALESCE_ENABLED_KEY: False,
        }
        with _override_settings(
            spark, settings if tasks > min(current_partitions, parallelism) else {}
        ):
            yield


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, int | bool]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
