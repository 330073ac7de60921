"""Tests for result persistence and for batch job idempotency and recovery."""

import shutil
from datetime import datetime
from itertools import permutations
from pathlib import Path
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError

from holdfast.errors import SetupError
from holdfast.jobs.backfill import backfill_features
from holdfast.jobs.rating_table import CurrentRatings
from holdfast.jobs.rollup import DailyRollupTable
from holdfast.plans import cadence, evaluation, profiling, targeting
from holdfast.schemas import RATING_EDITS, RATINGS
from holdfast.sources import folders
from holdfast.sources.results import ResultsFolder
from holdfast.sources.stored_tables import KeyedTable, PartitionedTable
from tests.builders import Stopped, day, line, make_lines_df, stop_before_marker, table
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("file_format", ["parquet", "orc", "csv", "json"])
def test_results_round_trip(spark, tmp_path, file_format):
    texts = [None, "", " padded ", 'a,"b"\nc', "é"]
    df = make_lines_df(
        spark, [line(n, n, 0.0001, 1 / 3, text) for n, text in enumerate(texts)]
    )
    results = ResultsFolder(str(tmp_path / "new" / "folder"), file_format)
    assert_same_rows(results.write("lines", df), df)
    results.write("lines", df.limit(0))
    empty_df = ResultsFolder(results.path, file_format).read(spark, "lines")
    assert (empty_df.dtypes, empty_df.count()) == (df.dtypes, 0)


def test_reading_csv_with_missing_column_raises(spark, tmp_path):
    results = ResultsFolder(str(tmp_path), "csv")
    results.write("pairs", table(spark, "a int, b int", []))
    (tmp_path / "pairs" / "more.csv").write_text("a\n1\n")
    with pytest.raises(Py4JJavaError, match="CSV header"):
        results.read(spark, "pairs").collect()


def test_published_tables_match_queries_after_rerun(spark, odd_dir, tmp_path):
    first = targeting.publish_result_tables(
        spark, odd_dir, output=str(tmp_path)
    ).collect()
    assert_same_rows(
        targeting.publish_result_tables(spark, odd_dir, output=str(tmp_path)), first
    )
    queries = {
        "confusion": evaluation.confusion_by_run,
        "roc": evaluation.roc_curve_points,
        "cadence": cadence.churn_threshold_study,
        "budget": targeting.budget_curve,
    }
    for name, query in queries.items():
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{name}"), query(spark, odd_dir)
        )


def test_profile_report_writes_all_tables(spark, odd_dir, tmp_path):
    profiling.transaction_profile_report(spark, odd_dir, output=str(tmp_path))
    assert {
        path.name: spark.read.parquet(str(path)).count() for path in tmp_path.iterdir()
    } == {
        "column_profile": 8,
        "earliest_lines": 10,
        "numeric_summary": 5,
        "return_line_share": 1,
        "channel_counts": 9,
        "top_entities": 4 + 30 + 20,
    }
    for name in ("numeric_summary", "return_line_share", "top_entities"):
        expected_df = getattr(profiling, name)(spark, odd_dir)
        assert_same_rows(spark.read.parquet(f"{tmp_path}/{name}"), expected_df)


def test_merge_with_unlisted_partition_raises_and_leaves_table_unchanged(
    spark, tmp_path
):
    schema = "id int, day date"
    target = PartitionedTable(
        spark, str(tmp_path), schema, "day", lambda df: df.distinct()
    )
    first_batch = table(spark, schema, [(1, day(0)), (1, day(1))])
    second_batch = table(spark, schema, [(2, day(0)), (2, day(1))])
    target.merge(first_batch, "first")
    with pytest.raises(ValueError, match="not listed"):
        target.merge(second_batch, "second", table(spark, "day date", [(day(0),)]))
    assert_same_rows(target.read(), first_batch)
    assert target.merge(second_batch, "second", second_batch.select("day"))
    assert_same_rows(target.read(), first_batch.union(second_batch))


def test_keyed_table_reads_are_consistent_across_compaction(spark, tmp_path):
    schema = "id int, value int"
    target = KeyedTable(
        spark,
        str(tmp_path),
        schema,
        ["id"],
        deleted_when="value < 0",
        max_change_sets=2,
    )
    assert target.read().collect() == []
    expected = {}
    for changes in [{1: 9, 2: 9, 3: -1}, {1: 5}, {2: -1, 4: 1}, {3: 2}, {2: 0, 4: -1}]:
        target.upsert(table(spark, schema, changes.items()))
        expected.update(changes)
        assert_same_rows(
            target.read(), [item for item in expected.items() if item[1] >= 0]
        )
    assert [Path(folder).name for folder in target.live_folders()] == [
        "version=3",
        "version=4",
    ]


def test_merge_rewrites_only_affected_month_partitions(spark, tmp_path):
    rollup = DailyRollupTable(spark, str(tmp_path), "month")
    rollup.merge(make_lines_df(spark, [line(1, 0), line(1, 40)]), "first")
    late_batch = make_lines_df(spark, [line(1, 0, loaded=99), line(2, 99, -3)])
    assert rollup.merge(late_batch, "late/one")
    assert not rollup.merge(late_batch, "late/one")
    assert_same_rows(
        rollup.read(),
        [
            (1, day(0), 20, 2.0, 2, 0, day(99)),
            (1, day(40), 10, 1.0, 1, 0, day(40)),
            (2, day(99), 0, 0.0, 0, 1, day(99)),
        ],
    )
    assert (
        f"{tmp_path}/version=0/order_period=2024-02-01" in rollup.table.live_folders()
    )


def test_merge_listing_count_is_constant_and_superseded_folders_can_be_deleted(
    spark, tmp_path
):
    rollup = DailyRollupTable(spark, str(tmp_path))
    listing_counts = []
    for i in range(20):
        with patch.object(
            folders, "list_names", wraps=folders.list_names
        ) as list_names_spy:
            assert rollup.merge(
                make_lines_df(spark, [line(1, 0), line(1, i // 2)]), str(i)
            )
            rollup.read()
        listing_counts.append(list_names_spy.call_count)
    assert listing_counts == [1] * 20
    assert not rollup.merge(make_lines_df(spark, [line(1, 0)]), "3")

    superseded = rollup.table.superseded_folders()
    assert f"{tmp_path}/version=3/order_period=2024-01-01" in superseded
    for folder in superseded:
        shutil.rmtree(folder)
    assert {str(file.parent) for file in tmp_path.rglob("*.parquet")} == {
        *rollup.table.live_folders()
    }
    expected = [(day(0), 22), *[(day(offset), 2) for offset in range(1, 10)]]
    assert_same_rows(rollup.read().select("date_order", "nr_orders"), expected)
    assert DailyRollupTable(spark, str(tmp_path), "month").period == "day"


def test_interrupted_batch_merges_after_its_version_is_reused(spark, tmp_path):
    rollup = DailyRollupTable(spark, str(tmp_path))
    lines = make_lines_df(spark, [line(1, 0)])
    with pytest.raises(Stopped), stop_before_marker(1):
        rollup.merge(lines, "stopped")
    assert rollup.merge(lines, "other") and rollup.merge(lines, "stopped")
    assert rollup.read().first().nr_orders == 2


def test_small_changes_are_compacted_without_rewriting_large_base(spark, tmp_path):
    schema = "id bigint, value bigint"
    target = KeyedTable(
        spark,
        str(tmp_path),
        schema,
        ["id"],
        deleted_when="value < 0",
        max_change_sets=1,
    )
    target.upsert(spark.range(20_000).selectExpr("id", "id AS value"))
    for change in [(1, -1), (2, 7), (3, 8)]:
        target.upsert(table(spark, schema, [change]))
    assert [Path(folder).name for folder in target.live_folders()] == [
        "version=0",
        "version=3",
    ]
    assert_same_rows(target.read().filter("id < 5"), [(0, 0), (2, 7), (3, 8), (4, 4)])


def test_interrupted_merge_is_not_visible_and_applies_exactly_once_on_resume(
    spark, tmp_path
):
    lines = make_lines_df(
        spark, [line(1, 0, loaded=load_day) for load_day in (1, 35, 70)]
    )
    rollup = DailyRollupTable(spark, str(tmp_path))
    with pytest.raises(Stopped), stop_before_marker(2):
        rollup.load_by_month(lines, day(31))
    assert rollup.read().first().nr_orders == 1
    rollup.load_by_month(lines, day(31))
    assert_same_rows(rollup.read(), [(1, day(0), 30, 3.0, 3, 0, day(70))])


def test_partially_merged_month_is_completed_by_next_run(spark, tmp_path):
    rows = [line(1, 0, loaded=load_day) for load_day in (35, 36)]
    rollup = DailyRollupTable(spark, str(tmp_path))
    rollup.load_by_month(make_lines_df(spark, rows[:1]), day(31))
    rollup.load_by_month(make_lines_df(spark, rows), day(31))
    assert_same_rows(rollup.read(), [(1, day(0), 20, 2.0, 2, 0, day(36))])


def test_interrupted_backfill_resumes_and_can_recompute_one_cutoff(spark, tmp_path):
    rows = [
        line(client, n) for client in (1, 2) for n in range(client, 130, 9 * client)
    ]
    lines = make_lines_df(spark, rows)
    path = str(tmp_path / "resumed")
    expected_df = backfill_features(lines, str(tmp_path / "at once"))
    with pytest.raises(Stopped), stop_before_marker(2):
        backfill_features(lines, path, cutoffs_per_pass=2)
    assert_same_rows(backfill_features(lines, path, cutoffs_per_pass=2), expected_df)

    corrected_lines = make_lines_df(spark, [*rows, line(3, 20)])
    recomputed_df = backfill_features(corrected_lines, path, redo=[day("2024-03-01")])
    assert_same_rows(
        recomputed_df.filter("client_id = 3").select("cutoff"), [(day("2024-03-01"),)]
    )
    assert_same_rows(recomputed_df.filter("client_id != 3"), expected_df)
    with pytest.raises(SetupError, match="another horizon"):
        backfill_features(lines, path, horizon=30)


@pytest.mark.parametrize("order", [*permutations(range(3))][::2], ids=str)
def test_ratings_are_unaffected_by_batch_order_or_replay(spark, tmp_path, order):
    noon = datetime(2025, 3, 1, 12)
    evening = datetime(2025, 3, 1, 18)
    batches = [
        [(1, 1, evening, True, None), (2, 2, noon, False, "loses the tie")],
        [(3, 1, noon, False, "too old"), (4, 2, noon, False, None)],
        [(5, 4, noon, False, "new"), (6, 5, noon, True, None)],
    ]
    ratings = CurrentRatings(spark, str(tmp_path))
    initial_ratings = [(1, "a"), (3, "b"), (3, "B"), (3, None), (None, "a")]
    ratings.start_from(table(spark, RATINGS, initial_ratings))
    for batch_index in (*order, order[0]):
        ratings.apply(table(spark, RATING_EDITS, batches[batch_index]))
    assert_same_rows(
        ratings.read(), [(2, None, noon), (3, "B", None), (4, "new", noon)]
    )
