"""Tests for streaming job output after each micro-batch and after crash recovery."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from holdfast.concurrency import map_concurrently
from holdfast.errors import SetupError
from holdfast.operators.batches import split_into_batches
from holdfast.plans import incremental, incremental_sql
from holdfast.sources.inputs import DataFolder
from holdfast.sources.stored_tables import KeyedTable
from holdfast.streaming.base import StreamJob
from holdfast.streaming.churn_alerts import ChurnAlertStream
from holdfast.streaming.client_state import ClientStateStream
from holdfast.streaming.file_ingest import FileIngestStream
from holdfast.streaming.replay import deliveries
from holdfast.streaming.risk_alerts import RiskAlertStream
from holdfast.streaming.window_features import WindowFeatureStream
from tests.builders import (
    Stopped,
    day,
    line,
    make_lines_df,
    physical_plan,
    stop_before_file,
    table,
    write_text_files,
)
from tests.comparison import assert_matches_sql, assert_same_rows, open_duckdb
from tests.odd_tables import SALES_HEADER


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "inbox"), str(tmp_path / "output")


def process_batch(job, rows) -> None:
    make_lines_df(job.spark, rows).coalesce(1).write.parquet(job.inbox, mode="append")
    job.catch_up()


def crash_before_commit(job, catch_up=StreamJob.catch_up) -> None:
    """Run the job and fail it after it writes its tables but before Spark commits the batch."""
    original_store = job.store

    def store_then_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise Stopped

    job.store = store_then_fail
    with pytest.raises(StreamingQueryException, match="Stopped"):
        catch_up(job)


@pytest.mark.parametrize(
    ("job_class", "history", "statement"),
    [
        (FileIngestStream, "sales_file_archive", "STREAM_FILE_INGEST"),
        (ClientStateStream, "delivered_lines", "STREAM_CLIENT_STATE"),
        (WindowFeatureStream, "delivered_lines", "STREAM_WINDOW_FEATURES"),
        (ChurnAlertStream, "delivered_lines", "STREAM_CHURN_ALERTS"),
        (RiskAlertStream, "score_feed", "STREAM_RISK_ALERTS"),
    ],
)
def test_result_is_unaffected_by_out_of_order_batches_and_a_crash(
    spark, odd_dir, folders, job_class, history, statement
):
    data = DataFolder(spark, odd_dir)
    df = getattr(data, history)()
    options = {
        FileIngestStream: {"archived": True},
        RiskAlertStream: {"ratings": data.ratings()},
    }
    hash_key = F.xxhash64(
        "file_name" if job_class is FileIngestStream else F.struct(*df.columns)
    )
    for batch_index, batch_df in enumerate(split_into_batches(df, hash_key)):
        job = job_class(spark, *folders, **options.get(job_class, {}))
        batch_df.write.parquet(job.inbox, mode="append")
        if batch_index == 1:
            crash_before_commit(job)
        else:
            job.catch_up()
    assert_matches_sql(
        job.result(), open_duckdb(odd_dir), getattr(incremental_sql, statement)
    )


def test_named_streams_resume_replay_after_each_failure_point(spark, odd_dir, tmp_path):
    names = [name for name in vars(incremental) if name.startswith("stream_")]
    original_catch_up = StreamJob.catch_up

    def run_stream(name: str):
        return getattr(incremental, name)(spark, odd_dir, output=str(tmp_path / name))

    def run_until_failure(name: str) -> None:
        with pytest.raises(Stopped):
            run_stream(name)

    def fail_during_second_batch(job) -> None:
        if not Path(job.inbox, "history-1").exists():
            return original_catch_up(job)
        crash_before_commit(job)
        raise Stopped

    def fail_after_batch(job) -> None:
        original_catch_up(job)
        raise Stopped

    failure_points = [
        patch.object(StreamJob, "catch_up", fail_after_batch),
        patch.object(StreamJob, "catch_up", fail_during_second_batch),
        stop_before_file("history-2"),
    ]
    for failure_point in failure_points:
        with failure_point:
            map_concurrently(spark, run_until_failure, names)
    assert len(names) == 5
    for name, df in zip(names, map_concurrently(spark, run_stream, names)):
        assert_matches_sql(
            df, open_duckdb(odd_dir), getattr(incremental_sql, name.upper())
        )


def test_batch_date_filters_are_pushed_down_to_the_scan(spark, small_dir, folders):
    history_df = DataFolder(spark, small_dir).delivered_lines()
    first_plan, middle_plan, last_plan = (
        physical_plan(batch_df, "formatted")
        for batch_df in deliveries(
            ClientStateStream(spark, *folders), history_df, "load_date"
        )
    )
    assert all("LessThan(load_date" in plan for plan in (first_plan, middle_plan))
    assert all(
        "GreaterThanOrEqual(load_date" in plan for plan in (middle_plan, last_plan)
    )


@pytest.mark.parametrize("former_clients", [10, 2_000])
def test_small_batch_deduplicates_few_rows_regardless_of_state_size(
    spark, folders, former_clients
):
    job = ChurnAlertStream(spark, *folders)
    process_batch(job, [line(client, 0) for client in range(100, 100 + former_clients)])
    process_batch(job, [line(1, 100), line(2, 41), line(3, 90)])
    deduplicate = KeyedTable._winners
    input_row_counts = []

    def count_and_deduplicate(keyed_table, df):
        input_row_counts.append(df.count())
        return deduplicate(keyed_table, df)

    with patch.object(KeyedTable, "_winners", count_and_deduplicate):
        process_batch(job, [line(1, 101)])
    assert input_row_counts == [1, 1]
    assert_same_rows(
        job.result().filter("client_id < 100"), [(2, day(41), day(101), None)]
    )


def test_backlog_is_processed_in_multiple_batches(spark, folders):
    job = ClientStateStream(spark, *folders)
    job.max_batch_bytes = 1
    make_lines_df(spark, [line(1, 0)]).coalesce(1).write.parquet(job.inbox)
    process_batch(job, [line(1, 8)])
    assert (len(job.clients.live_folders()), job.result().first().nr_orders) == (2, 2)


def test_alerts_are_raised_closed_corrected_and_retracted(spark, folders):
    job = ChurnAlertStream(spark, *folders)
    process_batch(job, [line(1, 0), line(2, 59), line(2, 200, -1)])
    assert job.result().collect() == []

    process_batch(job, [line(2, 60)])
    assert_same_rows(job.result(), [(1, day(0), day(60), None)])

    process_batch(job, [line(1, 100)])
    assert_same_rows(job.result(), [(1, day(0), day(60), day(100))])

    process_batch(job, [line(1, 39)])
    assert_same_rows(job.result(), [(1, day(39), day(99), day(100))])

    process_batch(job, [line(1, 40)])
    assert job.result().collect() == []


def test_lines_past_allowed_lateness_go_to_the_late_lines_table(spark, folders):
    job = WindowFeatureStream(spark, *folders)
    late_line = line(1, "1969-12-31", 7, loaded="1970-01-31")
    process_batch(job, [line(1, "1969-12-31", -5, loaded="1970-01-30"), late_line])
    assert_same_rows(job.late_lines(), [late_line])
    assert_same_rows(
        job.result(),
        [
            (1, day("1969-11-02"), day("1970-01-01"), 0, 0, 1, None),
            (1, day("1969-12-02"), day("1970-01-31"), 0, 0, 1, None),
        ],
    )


def test_batch_is_scanned_once_for_late_lines_and_once_for_windows(spark, folders):
    job = WindowFeatureStream(spark, *folders)
    process_batch(job, [line(1, 0)])
    rows = [line(client, 1) for client in range(10)]
    make_lines_df(spark, rows).write.parquet(job.inbox, mode="append")
    query = job.start()
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2 * len(
        rows
    )


def test_excluded_lines_do_not_rewrite_windows(spark, folders):
    job = WindowFeatureStream(spark, *folders)
    process_batch(job, [line(1, 0)])
    initial_folders = job.windows.live_folders()
    initial_totals = job.result().collect()
    late_lines = [
        line(1, 0, loaded=31),
        line(1, 0, loaded=31),
        line(1, 0, None, loaded=31),
    ]
    for rows in (
        [],
        late_lines,
        [line(None, 0), line(1, None), line(1, 0, 0), line(1, 0, None)],
    ):
        process_batch(job, rows)
        assert job.windows.live_folders() == initial_folders
    assert_same_rows(job.result(), initial_totals)
    assert_same_rows(job.late_lines(), late_lines)


@pytest.mark.parametrize(("window_days", "slide_days"), [(60, 30), (10, 7)])
def test_duplicate_and_edge_case_lines_accumulate_in_existing_windows(
    spark, tmp_path, window_days, slide_days
):
    def compute_totals(name: str, *batches):
        paths = f"{tmp_path}/{name}-inbox", f"{tmp_path}/{name}"
        job = WindowFeatureStream(spark, *paths, window_days, slide_days)
        for rows in batches:
            process_batch(job, rows)
        return job.result().selectExpr("to_json(struct(*))").collect()

    line_without_load_date = (*line(2, 200)[:-1], None)
    rows = [
        line(1, date.min),
        line(1, "1969-12-31", -5),
        line(1, date.max),
        line_without_load_date,
    ]
    assert_same_rows(
        compute_totals("apart", rows, rows), compute_totals("together", rows + rows)
    )


def test_text_files_are_ingested_exactly_once_on_arrival(spark, tmp_path, folders):
    # The malformed line is synthetic test data.
    def ingest_file(name: str, header: str, text: str) -> None:
        write_text_files(
            tmp_path / "inbox", [(name, 1, header), (name, 2, text), (name, 3, "bad")]
        )
        FileIngestStream(spark, *folders).catch_up()

    ingest_file("first.csv", SALES_HEADER, "2024-01-01;;;;5;;;")
    ingest_file(
        "second.csv", ";".join(reversed(SALES_HEADER.split(";"))), ";;;-2;;;;2024-01-03"
    )
    job = FileIngestStream(spark, *folders)
    job.catch_up()
    assert_same_rows(
        job.result(),
        [
            ("first.csv", 1, 1, 5, day(0), day(0)),
            ("second.csv", 1, 1, -2, day(2), day(2)),
        ],
    )


def test_job_supports_a_processing_time_trigger(spark, folders):
    job = ClientStateStream(spark, *folders)
    make_lines_df(spark, [line(1, 0)]).write.parquet(job.inbox)
    query = job.start(every="1 second")
    try:
        make_lines_df(spark, [line(1, 0), line(1, 8)]).write.parquet(
            job.inbox, mode="append"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.result(), [(1, 3, 0, 30, day(0), day(8), 2, 8)])


def test_replay_rejects_an_existing_inbox(spark, empty_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    with pytest.raises(SetupError, match="twice"):
        incremental.stream_client_state(spark, empty_dir, output=str(tmp_path))


def test_batches_cover_every_row_once_in_order(spark):
    positions = [(-(2**63),), (0,), (0,), (2**63 - 1,), (None,)]
    batches = split_into_batches(table(spark, "n bigint", positions), F.col("n"))
    assert [batch.collect() for batch in batches] == [
        positions[:1],
        positions[1:3],
        positions[3:],
    ]


def test_stream_file_ingest_accepts_a_directory_of_text_files(spark, tmp_path):
    write_text_files(
        tmp_path / "transaction_export", [("a", 1, SALES_HEADER), ("a", 2, ";" * 7)]
    )
    ingest_log_df = incremental.stream_file_ingest(spark, str(tmp_path))
    assert_same_rows(ingest_log_df, [("a", 1, 0, 0, None, None)])
