"""Tests for the rows and columns shuffled during netting and allocation."""

from collections.abc import Iterator
from datetime import date
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame

from shortfall import ProductionPlan
from shortfall.catalog import discover_queries
from shortfall.jobs import dry_runs
from shortfall.models import arrivals
from shortfall.operators import workload
from shortfall.operators.workload import PartitioningPlan
from shortfall.sources.schemas import DAILY_TABLES
from shortfall.statements import load_statement
from tests.builders import order_row, make_example_tables, write_tables
from tests.comparing import assert_matches_sql

DAYS = [date(2026, 6, day) for day in range(1, 11)]


class Shuffle(NamedTuple):
    keys: str
    columns: list[str]
    rows: int


def collect_shuffles(df: DataFrame) -> list[Shuffle]:
    """Execute ``df`` and return the shuffles in its plan, starting with the final one."""
    df._jdf.collectAsList()
    return list(_iter_shuffles(df._jdf.queryExecution().executedPlan()))


def _iter_shuffles(node) -> Iterator[Shuffle]:
    if node.nodeName() == "AdaptiveSparkPlan":
        node = node.executedPlan()
    if node.nodeName().endswith("QueryStage"):
        node = node.plan()
    if node.nodeName() == "Exchange":
        records_written = node.metrics().apply("shuffleRecordsWritten").value()
        keys = node.outputPartitioning().toString()
        yield Shuffle(keys, list(node.schema().fieldNames()), records_written)
    for index in range(node.children().size()):
        yield from _iter_shuffles(node.children().apply(index))


def collect_monthly_shuffles(df: DataFrame, column: str) -> list[Shuffle]:
    """Return the shuffles that are partitioned by month and include ``column``."""
    return [
        shuffle
        for shuffle in collect_shuffles(df)
        if "_month" in shuffle.keys and column in shuffle.columns
    ]


@pytest.fixture(scope="module")
def steady_dir(tmp_path_factory) -> str:
    """Write ten daily copies of the example, plus an extra last-day order and a second department."""
    tables = make_example_tables()
    for name in DAILY_TABLES:
        tables[name] = [
            row | {"snapshot_date": day} for day in DAYS for row in tables[name]
        ]
    tables["open_orders"].append(order_row(DAYS[-1], 1, "7"))
    tables["departments"].append(tables["departments"][0] | {"department": "seating"})
    return write_tables(tmp_path_factory.mktemp("steady"), tables)


def test_order_item_join_shuffles_no_hash_column(spark, steady_dir, as_if_large):
    shuffles = collect_shuffles(
        discover_queries()["order_level_kpis"](spark, steady_dir)
    )
    (orders_shuffle,) = [
        shuffle for shuffle in shuffles if "dispatch_date_original" in shuffle.columns
    ]
    assert not [column for column in orders_shuffle.columns if "hash" in column]


def test_unchanged_products_are_filtered_before_final_shuffle(
    spark, steady_dir, as_if_large
):
    changes_df = discover_queries()["shortage_changes"](spark, steady_dir)
    final_shuffle, previous_shuffle, *_ = collect_shuffles(changes_df)
    assert final_shuffle.rows == 1 and "snapshot_date" not in previous_shuffle.keys
    assert changes_df.collect() == [(DAYS[-1], "CAB1", "800001", "2750", 7, 7, 0, 0, 0)]


def test_shortage_changes_match_sql_with_skewed_materials(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(
        ProductionPlan, "workload", PartitioningPlan(4, frozenset({"800001"}))
    )
    changes_df = discover_queries()["shortage_changes"](spark, awkward_dir)
    assert_matches_sql(changes_df, load_statement("shortage_changes"), awkward_dir)


def test_history_shuffles_stock_once_for_all_departments(
    spark, steady_dir, as_if_large, monkeypatch
):
    kpi_dfs, checkpoint = [], dry_runs.checkpoint
    monkeypatch.setattr(
        dry_runs, "checkpoint", lambda df: kpi_dfs.append(df) or checkpoint(df)
    )
    dry_runs.append_kpi_history(spark, steady_dir)
    (stock_shuffle,) = collect_monthly_shuffles(
        kpi_dfs[0].select("*"), "stock_quantity"
    )
    assert stock_shuffle.rows == 5 * len(DAYS)


def test_order_item_first_seen_date_is_computed_in_one_shuffle(
    spark, steady_dir, as_if_large, monkeypatch
):
    arrival_dfs, checkpoint = [], arrivals.checkpoint
    monkeypatch.setattr(
        arrivals, "checkpoint", lambda df: arrival_dfs.append(df) or checkpoint(df)
    )
    discover_queries()["recommend_safety_levels"](spark, steady_dir)
    (item_shuffle,) = [
        shuffle
        for shuffle in collect_shuffles(arrival_dfs[0].select("*"))
        if "mat_number" in shuffle.keys
    ]
    assert "snapshot_date" not in item_shuffle.keys


@pytest.fixture
def lookups(spark, monkeypatch) -> list[DataFrame]:
    """Record every DataFrame collected during the test."""
    collected_dfs, df_class = [], type(spark.range(0))
    collect = df_class.collect
    monkeypatch.setattr(
        df_class, "collect", lambda df: collected_dfs.append(df) or collect(df)
    )
    return collected_dfs


def test_skew_detection_does_not_shuffle_unskewed_stock(spark, steady_dir, lookups):
    discover_queries()["shortage_streaks"](spark, steady_dir)
    shuffles = [shuffle for df in lookups for shuffle in collect_shuffles(df)]
    assert shuffles and not [
        shuffle for shuffle in shuffles if "holder" in shuffle.columns
    ]


def test_skewed_material_is_detected_without_shuffling_most_keys(
    spark, monkeypatch, lookups
):
    monkeypatch.setattr(workload, "_ROWS_PER_TASK", 1_000)
    skewed_df = spark.range(20_000, numPartitions=4).selectExpr(
        "if(id <= 1000, 'busy', string(id)) AS mat_number"
    )
    assert PartitioningPlan.of(skewed_df).busy == {"busy"}
    shuffles = [
        shuffle for df in lookups for shuffle in collect_shuffles(df.select("*"))
    ]
    assert 0 < sum(shuffle.rows for shuffle in shuffles) < 2_000


def test_daily_quantity_columns_come_first_in_shuffle_schema(
    spark, steady_dir, as_if_large
):
    shuffles = collect_monthly_shuffles(
        discover_queries()["kpi_trend"](spark, steady_dir), "orders_quantity"
    )
    assert len(shuffles) == 2
    for shuffle in shuffles:
        leading_columns = shuffle.columns[: shuffle.columns.index("snapshot_date")]
        quantity_columns = [
            name for name in shuffle.columns if "quantity" in name or "safety" in name
        ]
        assert leading_columns == quantity_columns


@pytest.mark.parametrize(
    "name", ["allocate_supply_to_orders", "consolidated_requirements"]
)
def test_pools_shuffle_stock_once_for_all_departments(
    spark, steady_dir, as_if_large, name
):
    (stock_shuffle,) = collect_monthly_shuffles(
        discover_queries()[name](spark, steady_dir), "stock_quantity"
    )
    assert stock_shuffle.rows == 5 * len(DAYS)


def test_schedule_shuffles_transit_and_order_keys_once(spark, steady_dir, as_if_large):
    schedule_df = discover_queries()["production_schedule"](spark, steady_dir)
    (transit_shuffle,) = collect_monthly_shuffles(schedule_df, "transit_quantity")
    (orders_shuffle,) = collect_monthly_shuffles(schedule_df, "item_number")
    assert transit_shuffle.rows == 2 * len(DAYS)
    assert "customer_order_number" not in orders_shuffle.columns


def test_horizon_curve_does_not_reshuffle_pools(spark, steady_dir, as_if_large):
    shuffles = collect_shuffles(
        discover_queries()["kpi_horizon_curve"](spark, steady_dir)
    )
    (totals_shuffle,) = [
        shuffle for shuffle in shuffles if "first_horizon" in shuffle.keys
    ]
    assert totals_shuffle.keys.count("#") == len(
        ["snapshot_date", "line", "first_horizon"]
    )
    assert not [shuffle for shuffle in shuffles if "pool" in shuffle.columns]


@pytest.mark.parametrize("busy", [[], ["800001"]])
def test_horizon_curve_matches_sql_on_edge_cases_with_and_without_skew(
    spark, awkward_dir, monkeypatch, busy
):
    monkeypatch.setattr(
        ProductionPlan, "workload", PartitioningPlan(4, frozenset(busy))
    )
    curve_df = discover_queries()["kpi_horizon_curve"](spark, awkward_dir)
    assert_matches_sql(curve_df, load_statement("kpi_horizon_curve"), awkward_dir)


def test_only_reserved_transit_is_shuffled_to_count_duplicates(
    spark, steady_dir, as_if_large
):
    shuffles = collect_shuffles(
        discover_queries()["top_shortages"](spark, steady_dir, horizon=30)
    )
    (transit_shuffle,) = [
        shuffle for shuffle in shuffles if "transit_quantity" in shuffle.keys
    ]
    assert transit_shuffle.rows == len(DAYS)
