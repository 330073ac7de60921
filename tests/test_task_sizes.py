"""More lines make more tasks, not larger ones. The lines are made up for the tests."""

from random import Random

import pytest
from pyspark.sql import functions as F

from holdfast.jobs.backfill import backfill_features
from holdfast.operators import features, quality
from holdfast.operators.sets import fold_summary, rolling_fold_sets
from holdfast.plans import modelling
from holdfast.session import scans_split, shuffles_split, estimate_source_bytes
from holdfast.workspace import materialize
from tests.builders import Stopped, line, make_lines_df, session_settings
from tests.comparison import assert_same_rows

MIN_SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"
LINES_PER_CLIENT = 6
CLIENTS_PER_TASK = 30


def random_sales_lines(spark, num_tasks):
    """Generate random sales lines for enough clients to fill `num_tasks` small tasks."""
    randint = Random(0).randint
    clients = [*range(num_tasks * CLIENTS_PER_TASK)] * LINES_PER_CLIENT
    return make_lines_df(
        spark, [line(client, randint(0, 300), randint(1, 50)) for client in clients]
    )


def count_shuffle_tasks(spark):
    """Return the reduce task count for a small aggregation under the current session config."""
    return spark.range(1000).groupBy(F.col("id") % 500).count().rdd.getNumPartitions()


@pytest.fixture
def cores(spark):
    return spark.sparkContext.defaultParallelism


@pytest.fixture
def data_dir(spark, cores, tmp_path):
    """Return a data directory with enough sales lines for three small tasks per core."""
    random_sales_lines(spark, 3 * cores).write.parquet(
        f"{tmp_path}/transaction_lines.parquet"
    )
    return str(tmp_path)


@pytest.fixture
def task_loads(monkeypatch):
    """Lower the target task size and record clients per partition for each materialization."""
    client_counts = []

    def record_client_counts(df):
        stored_df = materialize(df)
        tasks_df = stored_df.select(
            "client_id", F.spark_partition_id().alias("task")
        ).distinct()
        client_counts.append(
            [count for _, count in tasks_df.groupBy("task").count().collect()]
        )
        return stored_df

    monkeypatch.setattr(
        features, "_LINES_PER_CLIENT_TASK", CLIENTS_PER_TASK * LINES_PER_CLIENT
    )
    monkeypatch.setattr(features, "materialize", record_client_counts)
    return client_counts


@pytest.fixture
def stage_sizes(spark, request):
    """Yield a function returning the completed task count of each stage the test has started."""
    sc = spark.sparkContext
    tracker = sc.statusTracker()

    def get_task_counts():
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(request.node.name))
        stages = map(
            tracker.getStageInfo,
            {stage_id for job in jobs for stage_id in job.stageIds},
        )
        return [stage.numCompletedTasks for stage in stages if stage]

    sc.setLocalProperty("spark.jobGroup.id", request.node.name)
    yield get_task_counts
    sc.setLocalProperty("spark.jobGroup.id", None)


def test_backfill_task_count_scales_with_row_count(spark, cores, task_loads, tmp_path):
    for num_tasks in (cores, 4 * cores):
        backfill_features(
            random_sales_lines(spark, num_tasks), str(tmp_path / str(num_tasks))
        )
    assert [len(loads) for loads in task_loads] == [cores, 4 * cores]
    assert max(map(max, task_loads)) <= 2 * CLIENTS_PER_TASK


def test_scan_is_split_by_row_count_without_changing_results(
    spark, cores, monkeypatch, tmp_path
):
    random_sales_lines(spark, cores).repartition(4 * cores).write.parquet(
        str(tmp_path / "lines")
    )
    lines_df = spark.read.parquet(str(tmp_path / "lines"))
    scan_task_counts = []

    def record_scan_task_count(df):
        scan_task_counts.append(
            lines_df.select(F.spark_partition_id()).distinct().count()
        )
        return materialize(df)

    monkeypatch.setattr(features, "materialize", record_scan_task_count)
    baseline_df = features.build_feature_snapshot(lines_df)
    monkeypatch.setattr(
        features, "_LINES_PER_SCAN_TASK", lines_df.count() // (8 * cores)
    )
    assert_same_rows(features.build_feature_snapshot(lines_df), baseline_df)
    assert scan_task_counts[0] < scan_task_counts[1] == 4 * cores


def test_scans_split_restores_session_config_on_failure(spark, cores):
    with scans_split(spark, 2 * cores):
        with pytest.raises(Stopped), scans_split(spark, 3 * cores):
            raise Stopped
        assert spark.conf.get(MIN_SCAN_PARTITIONS_KEY) == str(2 * cores)
    assert spark.conf.get(MIN_SCAN_PARTITIONS_KEY, None) is None


def test_fold_sets_are_independent_of_task_count(spark, cores, task_loads, monkeypatch):
    lines_df = random_sales_lines(spark, 3 * cores)
    baseline_df = rolling_fold_sets(lines_df, folds=2)
    monkeypatch.setattr(features, "_LINES_PER_CLIENT_TASK", lines_df.count())
    assert_same_rows(baseline_df, rolling_fold_sets(lines_df, folds=2))
    assert [len(loads) for loads in task_loads] == [3 * cores, cores]


def test_backtest_builds_datasets_in_small_tasks(spark, cores, data_dir, task_loads):
    assert modelling.churn_backtest(spark, data_dir, folds=2).count() == 2
    assert [len(loads) for loads in task_loads] == [3 * cores]


def test_model_promotion_builds_datasets_in_small_tasks(
    spark, cores, data_dir, task_loads
):
    assert modelling.churn_model_promotion(spark, data_dir, folds=1).first().promoted
    assert [len(loads) for loads in task_loads] == [3 * cores]


def test_backtest_summary_builds_datasets_in_small_tasks(
    spark, cores, data_dir, task_loads
):
    assert modelling.backtest_summary(spark, data_dir, folds=1).first().fold_count == 1
    assert [len(loads) for loads in task_loads] == [3 * cores]


@pytest.mark.parametrize("build", [rolling_fold_sets, fold_summary])
def test_reduce_task_count_scales_with_row_count(
    spark, cores, build, stage_sizes, monkeypatch
):
    num_tasks = 2 * cores + 9
    lines_df = random_sales_lines(spark, num_tasks)
    baseline_df = materialize(build(lines_df, folds=2))
    baseline_max_tasks = max(stage_sizes())
    monkeypatch.setattr(
        features, "_LINES_PER_SCAN_TASK", CLIENTS_PER_TASK * LINES_PER_CLIENT
    )
    assert_same_rows(build(lines_df, folds=2), baseline_df)
    assert baseline_max_tasks < max(stage_sizes()) <= num_tasks


def test_duplicate_detection_task_count_scales_with_input_size(
    spark, cores, stage_sizes, monkeypatch, tmp_path
):
    num_tasks = 2 * cores + 9
    sales_df = random_sales_lines(spark, num_tasks)
    writer = sales_df.union(sales_df).write.option(
        "maxRecordsPerFile", 4 * CLIENTS_PER_TASK
    )
    writer.parquet(str(tmp_path / "lines"))
    df = spark.read.parquet(str(tmp_path / "lines"))
    baseline_rows = quality.summarize_duplicate_lines(df).collect()
    assert max(stage_sizes()) < num_tasks

    monkeypatch.setattr(
        quality, "_STORED_BYTES_PER_TASK", estimate_source_bytes(df) // num_tasks
    )
    assert_same_rows(quality.summarize_duplicate_lines(df), baseline_rows)
    # The scan, duplicate count and window stages each process line-level data.
    assert sum(task_count >= num_tasks for task_count in stage_sizes()) >= 3


def test_size_estimate_counts_only_file_sources_and_runs_no_job(
    spark, stage_sizes, tmp_path
):
    in_memory_df = random_sales_lines(spark, 1)
    in_memory_df.write.parquet(str(tmp_path / "lines"))
    parquet_df = spark.read.parquet(str(tmp_path / "lines"))
    size_bytes = sum(file.stat().st_size for file in tmp_path.glob("lines/*.parquet"))
    initial_stage_count = len(stage_sizes())
    dfs = [in_memory_df, parquet_df, parquet_df.join(in_memory_df, "client_id")]
    assert [estimate_source_bytes(df) for df in dfs] == [0, size_bytes, size_bytes]
    assert len(stage_sizes()) == initial_stage_count


def test_shuffles_split_never_lowers_the_configured_partition_count(spark, cores):
    with session_settings(spark, {SHUFFLE_PARTITIONS_KEY: 3 * cores}):
        with shuffles_split(spark, 2 * cores):
            assert count_shuffle_tasks(spark) == 3 * cores
        with shuffles_split(spark, 4 * cores):
            assert count_shuffle_tasks(spark) == 4 * cores
        with shuffles_split(spark, cores):
            assert count_shuffle_tasks(spark) == 1


def test_shuffles_split_restores_session_config_on_failure(spark, cores):
    original_conf = {
        key: spark.conf.get(key, None)
        for key in (SHUFFLE_PARTITIONS_KEY, COALESCE_PARTITIONS_KEY)
    }
    with pytest.raises(Stopped), shuffles_split(spark, 100 * cores):
        raise Stopped
    assert {key: spark.conf.get(key, None) for key in original_conf} == original_conf
