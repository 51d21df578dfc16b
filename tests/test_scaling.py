"""Tests for the optimizations that limit shuffle and task size on large daily exports."""

import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from shortfall import ProductionPlan, Tables, session
from shortfall.catalog import discover_queries
from shortfall.jobs import dry_runs
from shortfall.operators import workload
from shortfall.statements import load_statement
from shortfall.streaming.landing import stream_table
from shortfall.streaming.orders import kpi_history_job
from tests.builders import EXAMPLE_KPIS
from tests.comparing import assert_matches_sql, to_sorted_tuples
from tests.test_plans import physical_plan

# Matches a supply-side shuffle that splits a stock holder or order item across partitions by day.
SHUFFLE_BY_DAY_PATTERN = re.compile(
    r"hashpartitioning\([^)]*snapshot_date[^)]*holder|Join \[[^]]*snapshot_date[^]]*export_site"
)


def assert_no_shuffle_by_day(df: DataFrame) -> None:
    plan = physical_plan(df)
    assert "holder" in plan and not SHUFFLE_BY_DAY_PATTERN.search(plan)


def make_skewed_plan(spark, data_dir: str) -> ProductionPlan:
    """Build a plan that treats every second material as a skewed key, too large for one task."""
    plan = ProductionPlan(Tables(spark, data_dir))
    materials = [
        name
        for (name,) in to_sorted_tuples(plan.orders.select("mat_number").distinct())
    ]
    plan.workload = plan.workload.with_busy(materials[::2])
    return plan


def test_double_count_report_avoids_shuffle_by_day(spark, example_dir, as_if_large):
    assert_no_shuffle_by_day(
        discover_queries()["kpi_double_count_impact"](spark, example_dir)
    )


def test_partitioning_plan_scales_with_row_count_and_detects_skew(spark, monkeypatch):
    monkeypatch.setattr(workload, "_ROWS_PER_TASK", 10)
    material_expr = (
        "CASE WHEN id < 11 THEN 'busy' WHEN id > 50 THEN string(id) END AS mat_number"
    )
    partitioning = workload.PartitioningPlan.of(
        spark.range(10_000).selectExpr(material_expr)
    )
    assert partitioning == workload.PartitioningPlan(1_000, frozenset({"busy"}))


def test_consolidation_matches_sql_with_skewed_materials(spark, awkward_dir):
    pools_df = make_skewed_plan(spark, awkward_dir).pools
    assert_matches_sql(
        pools_df, load_statement("consolidated_requirements"), awkward_dir
    )


def test_netting_detail_avoids_shuffle_by_day_and_is_staged_with_zstd(
    spark, example_dir
):
    assert_no_shuffle_by_day(ProductionPlan(Tables(spark, example_dir)).detail)
    staged_files = discover_queries()["net_requirements"](
        spark, example_dir
    ).inputFiles()
    assert staged_files and all(name.endswith(".zstd.parquet") for name in staged_files)


def test_streamed_order_archive_uses_zstd_compression(spark, example_dir, tmp_path):
    orders_stream = stream_table(spark, example_dir, "open_orders")
    history_df = kpi_history_job(orders_stream, example_dir, str(tmp_path)).catch_up()
    assert [row[2:] for row in to_sorted_tuples(history_df)] == [EXAMPLE_KPIS]
    footers = [
        pq.read_metadata(path) for path in (tmp_path / "orders").rglob("*.parquet")
    ]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_order_book_changes_do_not_duplicate_rows_before_shuffle(
    spark, example_dir, as_if_large
):
    plan = physical_plan(discover_queries()["order_book_changes"](spark, example_dir))
    assert len(re.findall(r"Aggregate\(.*partial_", plan)) == 1
    assert "Exchange" not in plan.partition("Generate stack")[0]


def test_horizon_curve_avoids_shuffle_by_day(spark, example_dir, as_if_large):
    assert_no_shuffle_by_day(
        discover_queries()["kpi_horizon_curve"](spark, example_dir)
    )


def test_order_level_kpis_avoid_shuffle_by_day(spark, example_dir, as_if_large):
    assert_no_shuffle_by_day(discover_queries()["order_level_kpis"](spark, example_dir))


def test_netting_matches_sql_with_skewed_materials(spark, awkward_dir):
    kpis_df = make_skewed_plan(spark, awkward_dir).kpis
    assert_matches_sql(kpis_df, load_statement("order_level_kpis"), awkward_dir)


def test_totals_only_preparation_truncates_descriptions(spark, awkward_dir):
    plan = ProductionPlan(Tables(spark, awkward_dir)).with_orders_prepared_once(
        totals_only=True
    )
    prefixes = to_sorted_tuples(
        plan.tables.production_lines.selectExpr("explode(prefixes)").dropna()
    )
    (max_length,) = plan.prepared.selectExpr("max(length(mat_description))").first()
    assert max_length <= max(len(prefix) for (prefix,) in prefixes)
    assert_matches_sql(plan.kpis, load_statement("order_level_kpis"), awkward_dir)


def test_shortage_changes_avoid_shuffle_by_day(spark, example_dir, as_if_large):
    assert_no_shuffle_by_day(discover_queries()["shortage_changes"](spark, example_dir))


def test_history_append_avoids_shuffle_by_day(
    spark, example_dir, as_if_large, monkeypatch
):
    kpi_dfs, checkpoint = [], dry_runs.checkpoint
    monkeypatch.setattr(
        dry_runs, "checkpoint", lambda df: kpi_dfs.append(df) or checkpoint(df)
    )
    dry_runs.append_kpi_history(spark, example_dir)
    assert_no_shuffle_by_day(kpi_dfs[0].select("*"))


def test_shuffle_and_scan_partitions_are_tuned_to_table_size(
    spark, example_dir, monkeypatch
):
    monkeypatch.setattr(session, "_STORED_BYTES_PER_PARTITION", 100)
    new_spark = spark.newSession()
    new_spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "99m")
    funnel_df = discover_queries()["order_intake_funnel"](new_spark, example_dir)
    assert_matches_sql(funnel_df, load_statement("order_intake_funnel"), example_dir)
    assert (
        int(
            new_spark.conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
            )
        )
        > 20
    )
    assert new_spark.conf.get("spark.sql.files.maxPartitionBytes") == "16m"
    assert (
        new_spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "99m"
    )


def test_recommend_safety_levels_avoids_shuffle_by_day(spark, example_dir, as_if_large):
    assert_no_shuffle_by_day(
        discover_queries()["recommend_safety_levels"](spark, example_dir)
    )


def test_order_readiness_avoids_shuffle_by_day(spark, example_dir, as_if_large):
    assert_no_shuffle_by_day(discover_queries()["order_readiness"](spark, example_dir))


def test_shortage_streaks_avoid_shuffle_by_day(spark, example_dir, as_if_large):
    assert_no_shuffle_by_day(discover_queries()["shortage_streaks"](spark, example_dir))


def test_shortage_rollup_avoids_shuffle_by_day(spark, example_dir, as_if_large):
    assert_no_shuffle_by_day(discover_queries()["shortage_rollup"](spark, example_dir))


def test_kpi_trend_avoids_shuffle_by_day(spark, example_dir, as_if_large):
    assert_no_shuffle_by_day(discover_queries()["kpi_trend"](spark, example_dir))


def test_allocation_avoids_shuffle_by_day(spark, example_dir, as_if_large):
    assert_no_shuffle_by_day(
        discover_queries()["allocate_supply_to_orders"](spark, example_dir)
    )


def test_allocation_matches_sql_with_skewed_materials(spark, awkward_dir):
    allocation_df = make_skewed_plan(spark, awkward_dir).allocation
    assert_matches_sql(
        allocation_df, load_statement("allocate_supply_to_orders"), awkward_dir
    )


def test_production_schedule_avoids_shuffle_by_day(spark, example_dir, as_if_large):
    assert_no_shuffle_by_day(
        discover_queries()["production_schedule"](spark, example_dir)
    )


def test_top_shortages_avoid_shuffle_by_day(spark, example_dir, as_if_large):
    assert_no_shuffle_by_day(discover_queries()["top_shortages"](spark, example_dir))
