"""Tests that intermediate results use the configured checkpoint dir and survive executor loss."""

from types import SimpleNamespace

import pytest

from holdfast.concurrency import map_concurrently
from holdfast.errors import SetupError
from holdfast.plans import targeting
from holdfast.workspace import (
    materialize_coalesced,
    new_scratch_path,
    get_shared_folder,
)


def make_stub_session(master: str, conf: dict):
    checkpoint_dirs = [None]
    sc = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=sc, conf=conf)


def test_scratch_paths_are_unique_and_under_the_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    first = new_scratch_path(session, "sets")
    second = new_scratch_path(session, "sets")
    assert first != second and first.startswith("hdfs:///shared/sets-")


def test_cluster_requires_a_configured_checkpoint_dir():
    with pytest.raises(SetupError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn", {}))


def test_local_mode_reuses_one_temp_dir():
    session = make_stub_session("local[2]", {})
    assert get_shared_folder(session) == get_shared_folder(session)


def test_map_concurrently_preserves_order_and_job_description(spark):
    sc = spark.sparkContext
    sc.setJobDescription("campaign")
    try:
        results = map_concurrently(
            spark,
            lambda n: (n, sc.getLocalProperty("spark.job.description")),
            range(12),
        )
    finally:
        sc.setJobDescription(None)
    assert results == [(n, "campaign") for n in range(12)]


def test_ranking_is_stable_after_shuffle_output_is_lost(
    spark, odd_dir, as_on_a_cluster
):
    sc = spark._jsc.sc()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    first_shuffle_id = sc.newShuffleId()
    curve_df = targeting.budget_curve(spark, odd_dir)
    baseline_rows = curve_df.collect()
    tracker = spark_env.mapOutputTracker()
    lost_ids = [
        n
        for n in range(first_shuffle_id, sc.newShuffleId())
        if tracker.containsShuffle(n)
    ]
    for shuffle_id in lost_ids:
        tracker.unregisterMapOutput(
            shuffle_id, 0, spark_env.blockManager().shuffleServerId()
        )
    assert lost_ids and sorted(curve_df.collect()) == sorted(baseline_rows)


def test_small_checkpoint_is_coalesced_to_one_partition_per_core(spark):
    cores = spark.sparkContext.defaultParallelism
    checkpointed_df = materialize_coalesced(spark.range(0, 100, 1, 3 * cores))
    assert (checkpointed_df.count(), checkpointed_df.rdd.getNumPartitions()) == (
        100,
        cores,
    )
