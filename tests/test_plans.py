"""Tests for the physical plan properties that let jobs scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall import ProductionPlan, Tables
from shortfall.catalog import discover_queries
from shortfall.operators import joins
from shortfall.plans.erp import extract_erp_table
from shortfall.plans.requirements import order_level_kpis
from tests.builders import RUN_DAY
from tests.comparing import to_sorted_tuples

READ_ONLY_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if query.__module__.startswith(("shortfall.plans", "shortfall.reports"))
}


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_adaptive_plan(df: DataFrame) -> str:
    """Run the query and return the final plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return physical_plan(df).split("\n+- == Initial Plan ==")[0]


@pytest.fixture
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.fixture
def touchy_skew_handling(configure, as_if_large):
    """Lower the AQE skew threshold to 1 KB, without forcing splits that need an extra shuffle."""
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_has_no_cross_joins_or_python_udfs(spark, small_dir, name):
    plan = physical_plan(READ_ONLY_QUERIES[name](spark, small_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )


def test_more_horizons_add_no_scans_joins_or_shuffles(spark, small_dir):
    def get_plan_nodes(horizons) -> list[str]:
        plan = physical_plan(order_level_kpis(spark, small_dir, horizons))
        return re.findall(r"FileScan|Join|Exchange", plan)

    assert get_plan_nodes([3]) == get_plan_nodes(range(1, 11))


def test_only_config_tables_get_broadcast_hints(spark, small_dir, as_if_large):
    plan = physical_plan(order_level_kpis(spark, small_dir))
    leading_join_keys = set(re.findall(r"BroadcastHashJoin \[(\w+)#", plan))
    department_keys = {"department", "exported_by", "storage_location"}
    assert leading_join_keys == {"mrp_controller", "production_site", *department_keys}


def test_oversized_config_tables_fall_back_to_shuffle_join(
    spark, example_dir, as_if_large, monkeypatch
):
    expected = order_level_kpis(spark, example_dir).collect()
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    kpis_df = order_level_kpis(spark, example_dir)
    assert "Broadcast" not in physical_plan(kpis_df) and kpis_df.collect() == expected


@pytest.mark.parametrize(
    "name", ["order_level_kpis", "top_shortages", "kpi_double_count_impact"]
)
def test_orders_are_scanned_once_with_column_pruning(
    spark, small_dir, as_if_large, whole_plans, name
):
    plan = final_adaptive_plan(READ_ONLY_QUERIES[name](spark, small_dir))
    (read_schema,) = re.findall(
        r"open_orders\.parquet.*ReadSchema: (.*orders_quantity.*)", plan
    )
    assert "receiver" not in read_schema and "received_at" not in read_schema


def test_kpis_do_not_sort_aggregate_or_shuffle_by_description(spark, small_dir):
    plan = physical_plan(order_level_kpis(spark, small_dir))
    assert not re.search(r"(SortAggregate|Exchange).*mat_description", plan)


def test_routes_are_broadcast_joined_to_orders(spark, small_dir, as_if_large):
    plan = physical_plan(READ_ONLY_QUERIES["multi_leg_dispatch"](spark, small_dir))
    assert re.search(r"BroadcastHashJoin \[production_site[^\]]*weekday", plan)


@pytest.mark.parametrize(
    "name", ["transit_dwell", "predict_transit_days", "recommend_safety_levels"]
)
def test_no_join_shuffles_by_site_or_route(spark, small_dir, as_if_large, name):
    plan = physical_plan(discover_queries()[name](spark, small_dir))
    assert not re.search(
        r"(SortMerge|ShuffledHash)Join \[(_key_hash\S* )?\w+_site#", plan
    )


def test_explode_copies_shuffles_only_overflow_blocks(spark, small_dir, whole_plans):
    plan = physical_plan(READ_ONLY_QUERIES["net_requirements"](spark, small_dir))
    assert "Exchange" not in plan.partition("Union")[0]
    assert re.search(r"Exchange.*done.*\n.*Generate explode\(sequence\(10000", plan)


def test_reserved_rows_are_aggregated_before_horizon_curve_window(spark, small_dir):
    plan = physical_plan(READ_ONLY_QUERIES["kpi_horizon_curve"](spark, small_dir))
    window_subplan = plan.rpartition("Window")[2]
    assert window_subplan.index("partial_sum") < window_subplan.index("Join")


def test_skew_defaults_are_applied_without_overriding_session_config(spark, small_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "9")
    Tables(session, small_dir)
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
    assert session.conf.get("spark.sql.adaptive.skewJoin.skewedPartitionFactor") == "9"


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("crowded_keys", [2, 10_000])
def test_many_to_many_join_matches_standard_join(spark, monkeypatch, how, crowded_keys):
    monkeypatch.setattr(joins, "_CROWDED_KEYS", crowded_keys)
    left_df = spark.range(60).selectExpr(
        "nullif(id % 12, 11) AS key", "id DIV 24 AS need"
    )
    right_df = spark.range(1, 600).selectExpr(
        "bigint(log2(id)) AS key", "id % 3 AS supply"
    )
    joined_df = joins.many_to_many_join(left_df, right_df, ["key"], how)
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(
        left_df.join(right_df, "key", how)
    )


def test_top_shortages_applies_group_limit_before_shuffle(spark, small_dir):
    plan = physical_plan(READ_ONLY_QUERIES["top_shortages"](spark, small_dir))
    assert re.search(r"WindowGroupLimit.*Partial", plan)


def test_date_filter_is_pushed_down_to_snapshot_tables(spark, small_dir, whole_plans):
    plan = physical_plan(ProductionPlan(Tables(spark, small_dir), days=[RUN_DAY]).kpis)
    scans = re.findall(r"FileScan.*/(?:open_orders|stock|in_transit)\.parquet.*", plan)
    assert scans and all("EqualTo(snapshot_date,2026-06-26)" in scan for scan in scans)


def test_erp_extract_uses_predicate_pushdown(spark, small_dir, whole_plans):
    plan = physical_plan(extract_erp_table(spark, small_dir))
    assert "EqualTo(special_stock_indicator,E)" in plan and "source_row" not in plan


def test_skew_join_splits_hot_key_between_two_aggregations(spark, touchy_skew_handling):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "md5(string(id)) AS text"
    )
    counts_df = df.groupBy("key").count()

    def has_skew_split(joined_df: DataFrame) -> bool:
        return "skew=true" in final_adaptive_plan(
            joined_df.groupBy("key", "count").agg(F.max("text"))
        )

    assert not has_skew_split(df.join(counts_df, "key"))
    assert has_skew_split(joins.skew_join(df, counts_df, ["key"]))


def test_hot_order_item_is_split_in_every_item_join(
    spark, tmp_path, small_dir, touchy_skew_handling
):
    tables = Tables(spark, small_dir)
    hot_row = (
        ProductionPlan(tables)
        .demand.select(*tables.open_orders.columns)
        .first()
        .asDict()
    )
    hot_key_df = (
        spark.range(40_000, numPartitions=8)
        .withColumns({name: F.lit(value) for name, value in hot_row.items()})
        .withColumn("orders_quantity", F.col("id"))
        .to(tables.open_orders.schema)
    )
    tables.open_orders.union(hot_key_df).write.parquet(str(tmp_path / "orders"))
    skewed_tables = tables.replacing(
        open_orders=spark.read.parquet(str(tmp_path / "orders"))
    )

    plan = final_adaptive_plan(ProductionPlan(skewed_tables).kpis)
    joins_on_item = re.findall(r"Join(\S*) \[[^\]]*customer_order_position", plan)
    assert joins_on_item == ["(skew=true)"] * 2
