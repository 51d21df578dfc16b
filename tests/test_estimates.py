"""Test that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from shortfall.reports.estimates import (
    approx_frequent_materials,
    approx_order_book_counts,
    approx_order_quantiles,
)
from shortfall.sources.tables import table_path
from shortfall.statements import load_statement
from tests.builders import write_tables
from tests.comparing import run_sql, to_sorted_tuples, write_sql_result


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write synthetic orders with a cardinality far above what a sketch can track exactly."""
    data_dir = write_tables(tmp_path_factory.mktemp("crowded"), {})
    orders_sql = """
        SELECT DATE '2026-06-01' + (n % 14)::INT AS snapshot_date, 'C' || n % 2 AS mrp_controller,
            (n // 3)::VARCHAR AS customer_order_number, (hash(n) % 9000)::VARCHAR AS receiver,
            floor(pow(1e6, hash(n, 1) % 100000 / 1e5))::VARCHAR AS mat_number
        FROM range(400000) AS numbers(n)"""
    write_sql_result(orders_sql, table_path(data_dir, "open_orders"))
    return data_dir


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "crowded_dir"])
def test_distinct_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = """
        SELECT mrp_controller, date_trunc('week', snapshot_date)::DATE AS week_start, count(*),
            count(DISTINCT customer_order_number), count(DISTINCT receiver),
            count(DISTINCT mat_number)
        FROM open_orders GROUP BY mrp_controller, ROLLUP (week_start)"""
    estimates = to_sorted_tuples(approx_order_book_counts(spark, data_dir))
    for estimate, exact in zip(
        estimates, to_sorted_tuples(run_sql(sql, data_dir)), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_quantiles_are_input_values_within_half_percent_rank_error(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    sql = f"""
        SELECT line, measure, list(value ORDER BY value)
        FROM (
            SELECT line, orders_quantity::DOUBLE AS quantity,
                (dispatch_date - snapshot_date)::DOUBLE AS days_to_dispatch
            FROM ({load_statement("demand_by_horizon")})
        ) UNPIVOT (value FOR measure IN (quantity, days_to_dispatch))
        GROUP BY ALL"""
    estimates = to_sorted_tuples(approx_order_quantiles(spark, data_dir))
    for estimate, (*key, values) in zip(
        estimates, to_sorted_tuples(run_sql(sql, data_dir)), strict=True
    ):
        assert estimate[:3] == (*key, len(values))
        tolerance = 0.005 * len(values) + 1
        for quantile, value in zip((0.5, 0.9, 0.99), estimate[3:]):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "crowded_dir"])
def test_reports_all_frequent_materials_and_excludes_rare_ones(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = """
        SELECT mrp_controller, mat_number, count(*),
            (sum(count(*)) OVER (PARTITION BY mrp_controller))::BIGINT
        FROM open_orders WHERE mrp_controller IS NOT NULL AND mat_number IS NOT NULL
        GROUP BY mrp_controller, mat_number"""
    exact = {row[:2]: row[2:] for row in to_sorted_tuples(run_sql(sql, data_dir))}
    estimates = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(approx_frequent_materials(spark, data_dir))
    }
    assert estimates.keys() >= {
        key for key, (count, total) in exact.items() if count >= 0.01 * total
    }
    for key, (estimate, controller_rows) in estimates.items():
        count, total = exact[key]
        assert controller_rows == total and count >= 0.005 * total >= abs(
            estimate - count
        )
