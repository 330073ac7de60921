"""Which sales lines repeat others. The lines are made up for the tests."""

import pytest

from holdfast.operators import quality
from holdfast.session import estimate_source_bytes
from tests.builders import day, line, make_lines_df
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("tasks", [1, 20])
def test_detects_edge_case_duplicates_at_any_task_count(
    spark, tasks, monkeypatch, tmp_path
):
    def make_null_line(load_day):
        return line(None, None, None, None, None, load_day)

    rows = [
        *[
            line(1, 0, 10, float("nan"), loaded=load_day)
            for load_day in (1, 1, 2, 2, 3)
        ],
        *[line(2, 0, -3, quantity, loaded=1) for quantity in (0.0, -0.0)],
        *[
            line(3, 0, channel=channel, loaded=2)
            for channel in ("web", "Web", "web ", "", None)
        ],
        *map(make_null_line, (1, 3, None, None)),
    ]
    make_lines_df(spark, rows).write.parquet(str(tmp_path / "lines"))
    lines = spark.read.parquet(str(tmp_path / "lines"))
    monkeypatch.setattr(
        quality, "_STORED_BYTES_PER_TASK", estimate_source_bytes(lines) // tasks
    )
    assert_same_rows(
        quality.summarize_duplicate_lines(lines),
        [
            (day(1), 5, 0, 2, 7),
            (day(2), 7, 2, 0, 20),
            (day(3), 2, 2, 0, 10),
            (None, 2, 0, 1, 0),
        ],
    )


def test_empty_input_returns_empty_report(spark):
    assert quality.summarize_duplicate_lines(make_lines_df(spark, [])).collect() == []
