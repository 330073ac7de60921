"""Tests that sketch estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from holdfast.operators import sketches
from holdfast.plans import profiling, profiling_sql, targeting, targeting_sql
from tests.comparison import assert_same_rows, open_duckdb


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_rank_within(row, values, error: float) -> None:
    values = sorted(value for value in values if value is not None)
    assert row.value_count == len(values)
    if not values:
        assert row.estimate is None
        return
    probability = row.percent_point / 100
    assert row.estimate in values
    assert bisect_left(values, row.estimate) <= (probability + error) * len(values) + 1
    assert bisect_right(values, row.estimate) >= (probability - error) * len(values) - 1


def test_approx_numeric_quartiles_are_within_rank_error(spark, data_dir):
    lines = open_duckdb(data_dir).sql(profiling_sql.LINES_WITHOUT_NAN)
    rows = profiling.approx_numeric_quartiles(spark, data_dir).collect()
    assert len(rows) == 10
    for row in rows:
        values = lines.select(f"{row.column_name}::DOUBLE").fetchall()
        assert_rank_within(row, [value for (value,) in values], error=0.001)


def test_approx_revenue_quantiles_are_within_rank_error(spark, data_dir):
    clients = open_duckdb(data_dir).sql(targeting_sql.RISK_VALUE_TABLE)
    rating_revenues = clients.select("quali_relation, potential_revenue").fetchall()
    rows = targeting.approx_revenue_quantiles(spark, data_dir).collect()
    assert len(rows) == 3 * len({rating for rating, _ in rating_revenues} - {None})
    for row in rows:
        values = [
            value for rating, value in rating_revenues if rating == row.quali_relation
        ]
        assert_rank_within(row, values, error=0.005)


def test_low_cardinality_distinct_counts_are_exact(spark, data_dir):
    exact = open_duckdb(data_dir).sql(profiling_sql.DISTINCT_ENTITY_COUNTS).fetchall()
    assert_same_rows(profiling.approx_distinct_entities(spark, data_dir), exact)


def test_high_cardinality_estimates_are_accurate_and_ignore_duplicates(spark):
    lines = spark.range(200_000).selectExpr(
        "date_add(DATE '2025-01-31', int(id % 2)) AS date_order",
        "id AS client_id",
        "id DIV 2 AS product_id",
        "bigint(NULL) AS branch_id",
    )
    estimates = sketches.approx_monthly_entities(lines).drop("line_count")
    assert sorted(estimates.collect()) == [
        (
            period,
            pytest.approx(n_clients, rel=0.05),
            pytest.approx(100_000, rel=0.05),
            0,
        )
        for period, n_clients in [
            ("2025-01", 100_000),
            ("2025-02", 100_000),
            ("all", 200_000),
        ]
    ]
    estimates_with_duplicates = sketches.approx_monthly_entities(
        lines.union(lines).repartition(3)
    )
    assert_same_rows(estimates_with_duplicates.drop("line_count"), estimates)


def test_approx_frequent_entities_are_within_error_bounds(spark, data_dir):
    exact = open_duckdb(data_dir).sql(profiling_sql.ENTITY_LINE_COUNTS)
    counts = exact.select(
        "*, sum(line_count) OVER (PARTITION BY column_name)"
    ).fetchall()
    rows = profiling.approx_frequent_entities(spark, data_dir).collect()
    estimates = {(row.column_name, row.entity_id): row.line_estimate for row in rows}
    for column, entity, count, total in counts:
        estimate = estimates.pop((column, entity), None)
        if estimate is None:
            assert count < 0.01 * total
        else:
            assert count >= 0.005 * total and abs(estimate - count) <= 0.005 * total
    assert not estimates
