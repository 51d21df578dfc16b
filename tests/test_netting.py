"""Tests for requirements netting against a hand-calculated example and general invariants."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shortfall import ProductionPlan, Tables
from shortfall.operators.netting import (
    join_transit_expanded,
    join_transit,
    explode_copies,
)
from shortfall.operators.supply import link_transit, transit_supply
from shortfall.plans.requirements import (
    adhoc_line_kpis,
    net_requirements,
    order_level_kpis,
)
from shortfall.statements import load_statement
from shortfall.vocabulary import ORDER_NUMBER, PURCHASE_KEYS
from tests.builders import (
    EXAMPLE_KPIS,
    RUN_DAY,
    erp_item,
    item,
    order_row,
    purchase_keys,
    stock_row,
    transit_row,
    make_example_tables,
    write_tables,
)
from tests.comparing import assert_matches_sql, to_sorted_tuples


def kpis_of(spark, tmp_path, tables) -> tuple:
    """Return the netting row count and the five KPIs for the example's only production line."""
    plan = ProductionPlan.from_folder(spark, write_tables(tmp_path, tables))
    (row,) = plan.kpis_of(plan.netting).collect()
    return row[3:]


def test_orders_are_scheduled_backwards_or_dropped(spark, example_dir):
    prepared = ProductionPlan.from_folder(spark, example_dir).prepared.collect()
    assert {int(row.customer_order_number): row.dispatch_date for row in prepared} == {
        1: date(2026, 6, 30),
        2: date(2026, 7, 9),
        3: date(2026, 7, 2),
        4: date(2026, 6, 26),
        5: date(2026, 6, 29),
        6: None,
        9: date(2026, 6, 29),
    }


def test_example_netting_rows_match_expected(spark, example_dir):
    netting_df = net_requirements(spark, example_dir).drop(
        "snapshot_date", "line", "customer_order_position", "mat_description"
    )
    # Quantities: orders (total and within 3, 5, 10 days); safety, transit, stock; five shortages.
    expected = """
        800001 0420 grouped_orders general_stock 30 0 30 30 17 10 2 35 18 0 18 18
        800001 2750 grouped_orders general_stock 1014.5 10 10 1010.5 20 0 8 1026.5 1006.5 2 2 1002.5
        800002 1630 0000000004 E 8 8 8 8 0 3 1 4 4 4 4 4
        800003 2750 general_stock_position general_stock 0 0 0 0 7 0 50 0 0 0 0 0
    """
    fields = [line.split() for line in expected.strip().splitlines()]
    assert to_sorted_tuples(netting_df) == [
        (*row[:4], *map(Decimal, row[4:])) for row in fields
    ]


def unchanged(tables):
    return 4, 1065, 1028, 6, 24, 1024


def pooled_transit_is_lost_without_a_safety_row(tables):
    tables["safety_stock"] = [
        row for row in tables["safety_stock"] if row["plant"] != "0420"
    ]
    return 4, 1058, 1038, 6, 34, 1034


def an_item_counts_once_per_reserved_stock_row(tables):
    tables["stock"].append(stock_row("800002", "1630", "0012", 2, **item("4", "10")))
    return 5, 1068, 1031, 9, 27, 1027


def an_item_counts_once_per_reserved_transit_row(tables):
    tables["in_transit"].append(transit_row("800002", "1630", 2, "E", "4700000004"))
    return 5, 1070, 1033, 11, 29, 1029


def unassigned_reserved_transit_repeats_the_safety_level(tables):
    tables["in_transit"].append(transit_row("800001", "0420", 1, "E", "4700000099"))
    return 4, 1081, 1027, 6, 23, 1023


def only_the_first_kanban_row_counts(tables):
    tables["kanban"].append(tables["kanban"][0] | {"num_of_containers": 10})
    return unchanged(tables)


def kanban_can_be_off(tables):
    tables["departments"][0]["kanban_plant"] = None
    return 4, 1053, 1028, 6, 24, 1024


def a_repeated_order_row_adds_once(tables):
    tables["open_orders"].append(tables["open_orders"][0])
    return 4, 1075, 1038, 16, 34, 1034


def shared_transit_gives_each_item_its_full_quantity(tables):
    tables["open_orders"].append(
        tables["open_orders"][3] | item(10) | {"orders_quantity": "5"}
    )
    tables["order_items"].append(erp_item(10, "1630", "E"))
    tables["po_assignments"].append(purchase_keys("4700000004") | item(10))
    return 5, 1067, 1030, 8, 26, 1026


def missing_exports_mean_no_supply(tables):
    tables["stock"] = tables["in_transit"] = []
    return 4, 1096, 1052, 18, 48, 1048


def an_unroutable_order_is_in_no_horizon(tables):
    tables["open_orders"].append(order_row(RUN_DAY, 11, "100", "01.06.2026"))
    tables["order_items"].append(erp_item(11, "6210"))
    return 5, 1165, 1128, 6, 24, 1024


def sums_stay_exact_beyond_the_size_of_one_quantity(tables):
    tables["open_orders"] += [order_row(RUN_DAY, 1, "999.999.999.999.999,999")] * 1000
    added_quantity = 10**18 - 1
    return 4, *[kpi + added_quantity for kpi in unchanged(tables)[1:]]


@pytest.mark.parametrize(
    "variant",
    [
        unchanged,
        pooled_transit_is_lost_without_a_safety_row,
        an_item_counts_once_per_reserved_stock_row,
        an_item_counts_once_per_reserved_transit_row,
        unassigned_reserved_transit_repeats_the_safety_level,
        only_the_first_kanban_row_counts,
        kanban_can_be_off,
        a_repeated_order_row_adds_once,
        shared_transit_gives_each_item_its_full_quantity,
        missing_exports_mean_no_supply,
        an_unroutable_order_is_in_no_horizon,
        sums_stay_exact_beyond_the_size_of_one_quantity,
    ],
)
def test_example_kpis_match_expected(spark, tmp_path, variant):
    tables = make_example_tables()
    expected = variant(tables)
    assert kpis_of(spark, tmp_path, tables) == expected


def test_duplicates_in_all_inputs_are_aggregated_without_join_explosion(
    spark, tmp_path
):
    tables, copies = make_example_tables(), 5_000
    tables["open_orders"] += [tables["open_orders"][3]] * (copies - 1)
    tables["in_transit"] += [tables["in_transit"][-1]] * (copies - 1)
    tables["stock"] += [tables["stock"][-1]] * (copies - 1)
    row_count, *kpis = unchanged(tables)
    extra_rows = copies**3 - 1
    assert kpis_of(spark, tmp_path, tables) == (
        row_count + extra_rows,
        *[kpi + 4 * extra_rows for kpi in kpis],
    )


@pytest.mark.parametrize(
    ("table", "column", "other_supply"),
    [("stock", "stock_quantity", 3), ("in_transit", "transit_quantity", 1)],
)
def test_many_to_many_join_on_hot_item_is_spread_across_partitions(
    spark, tmp_path, as_if_large, configure, table, column, other_supply
):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    tables = make_example_tables()
    quantities = range(1, 1_201)
    order = tables["open_orders"].pop(3)
    supply_row = tables[table].pop()
    tables["open_orders"] += [
        order | {"orders_quantity": str(quantity)} for quantity in quantities
    ]
    tables[table] += [supply_row | {column: quantity} for quantity in quantities]
    plan = ProductionPlan.from_folder(spark, write_tables(tmp_path, tables))

    shortage = sum(
        max(0, demand - supply - other_supply)
        for demand in quantities
        for supply in quantities
    )
    expected = [kpi - 4 + shortage for kpi in EXAMPLE_KPIS]
    assert list(plan.kpis.first()[3:]) == expected
    assert [row[-1] for row in to_sorted_tuples(plan.curve)] == expected[2:]
    joined_df = (
        plan.netting if table == "stock" else join_transit(plan.needs, plan.transit)
    )
    partition_sizes = rows_per_task(joined_df)
    assert (
        len(quantities) ** 2 < sum(partition_sizes)
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def rows_per_task(df) -> list[int]:
    return [n for _, n in df.groupBy(F.spark_partition_id()).count().collect()]


def test_join_of_duplicate_orders_and_transit_is_spread_across_partitions(
    spark, tmp_path, as_if_large
):
    tables, copies = make_example_tables(), 800
    tables["open_orders"] = [tables["open_orders"][3]] * copies
    shipment = tables["in_transit"][-1]
    tables["in_transit"] = [shipment | {"source_row": row} for row in range(copies)]
    plan = ProductionPlan.from_folder(spark, write_tables(tmp_path, tables))
    partition_sizes = rows_per_task(
        join_transit_expanded(plan.needs, plan.transit).where("is_order")
    )
    assert (
        sum(partition_sizes) == copies**2
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


@pytest.mark.parametrize("operator", [transit_supply, link_transit])
def test_join_on_hot_purchase_item_is_spread_across_partitions(
    spark, tmp_path, as_if_large, operator
):
    tables, num_rows = make_example_tables(), 800
    shipment = tables["in_transit"][-1]
    assignment = tables["po_assignments"][0] | {
        key: shipment[key] for key in PURCHASE_KEYS
    }
    tables["in_transit"] = [shipment] * num_rows
    tables["po_assignments"] = [
        assignment | {ORDER_NUMBER: f"{order:010}"} for order in range(num_rows)
    ]
    inputs = ProductionPlan.from_folder(spark, write_tables(tmp_path, tables)).tables
    partition_sizes = rows_per_task(operator(inputs.in_transit, inputs.po_assignments))
    assert (
        sum(partition_sizes) == num_rows**2
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_explode_copies_emits_one_row_per_copy_across_partitions(
    spark, example_dir, as_if_large
):
    counts = [1, 9_999, 10_000, 10_001, 250_000]
    single_row_df = ProductionPlan.from_folder(spark, example_dir).netting.where(
        "mat_number = '800002'"
    )
    df = single_row_df.withColumn("copies", F.explode(F.lit(counts)))
    exploded_df = explode_copies(df.withColumn("wanted", F.col("copies")))
    partition_counts = (
        exploded_df.groupBy("wanted", F.spark_partition_id()).count().collect()
    )
    assert [
        sum(n for copies, _, n in partition_counts if copies == count)
        for count in counts
    ] == counts
    assert max(n for _, _, n in partition_counts) < counts[-1] / 2


def test_adhoc_line_kpis_match_full_run(spark, awkward_dir):
    adhoc_df = adhoc_line_kpis(
        spark,
        awkward_dir,
        controllers=["C11", "T10"],
        prefixes=["CB4", "S.H", "ÖPN"],
        storage_locations=["0011", "FGA"],
        kanban_plant=None,
        horizons=[3, 5, 10],
    )
    full_run_df = order_level_kpis(spark, awkward_dir).where("line = '007'")
    assert to_sorted_tuples(adhoc_df) == to_sorted_tuples(
        full_run_df.drop("department", "line")
    )


def test_horizon_curve_matches_kpi_columns(spark, awkward_dir):
    plan = ProductionPlan.from_folder(spark, awkward_dir, horizons=[7, 0, 30, 7])
    expected = {
        (row.snapshot_date, row.line, horizon): row[f"orders_level_gr_c_{horizon}"]
        for row in plan.kpis.collect()
        for horizon in (0, 7, 30)
    }
    assert {row[:3]: row.orders_level for row in plan.curve.collect()} == expected


def test_kpis_are_monotonic_in_horizon_for_non_negative_demand(spark, small_dir):
    tables = Tables(spark, small_dir)
    tables = tables.replacing(
        open_orders=tables.open_orders.where("orders_quantity NOT LIKE '%-%'"),
        safety_stock=tables.safety_stock.where("safety_stock >= 0"),
    )
    for *_, total, all_orders, orders_3d, orders_5d, orders_10d in ProductionPlan(
        tables
    ).kpis.collect():
        assert 0 <= orders_3d <= orders_5d <= orders_10d <= all_orders <= total


def test_results_are_independent_of_partitioning(spark, awkward_dir, as_if_large):
    sql = load_statement("net_requirements")
    assert_matches_sql(net_requirements(spark, awkward_dir), sql, awkward_dir)


def test_negative_horizons_are_rejected(spark, example_dir):
    with pytest.raises(ValueError, match="negative"):
        ProductionPlan.from_folder(spark, example_dir, horizons=[3, -1])
