"""Report tests on small datasets whose results can be verified by hand."""

from datetime import date

import pytest

from shortfall.reports.coverage import (
    allocate_supply_to_orders,
    consolidated_requirements,
    order_readiness,
    production_schedule,
    stockout_dates,
)
from shortfall.reports.materials import idle_stock
from shortfall.reports.netting_audits import stranded_transit, unassigned_products
from shortfall.reports.order_book import date_slippage
from shortfall.reports.shortages import shortage_streaks
from tests.builders import (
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
from tests.comparing import to_sorted_tuples

ORDER = "try_cast(customer_order_number AS INT)"


def june(day: int) -> date:
    return date(2026, 6, day)


def july(day: int) -> date:
    return date(2026, 7, day)


@pytest.fixture
def tables() -> dict:
    return make_example_tables()


@pytest.fixture
def report(spark, tmp_path, tables):
    """Run a report on ``tables``, including the test's changes, and return the selected columns."""

    def run_report(query, columns: str) -> list[tuple]:
        result_df = query(spark, write_tables(tmp_path, tables))
        return to_sorted_tuples(result_df.selectExpr(*columns.split(", ")))

    return run_report


def test_consolidation_sums_supply_and_includes_transit_without_safety_stock(
    tables, report
):
    del tables["safety_stock"][1]
    tables["stock"].append(stock_row("800002", "0420", "0012", 2, **item("4", "10")))
    tables["stock"].append(stock_row("800009", "2750", "0011", 99))
    columns = "mat_number, delivery_plant, transit_quantity, stock_quantity, to_be_produced_all"
    assert report(consolidated_requirements, columns) == [
        ("800001", "0420", 10, 2, 18),
        ("800001", "2750", 0, 8, 1026.5),
        ("800002", "1630", 3, 3, 2),
        ("800003", "2750", 0, 50, 0),
    ]


def test_supply_is_allocated_by_date_then_order_number_with_null_dates_last(
    tables, report
):
    tables["open_orders"].append(order_row(RUN_DAY, 0, "3", "30.06.2026"))
    tables["order_items"].append(erp_item(0, "2750"))
    tables["stock"].append(stock_row("800001", "0420", "0011", -20))
    columns = f"{ORDER}, dispatch_date, allocated_quantity, open_quantity"
    assert report(allocate_supply_to_orders, columns) == [
        (0, june(30), 3, 0),
        (1, june(30), 5, 5),
        (2, july(9), 0, 1000.5),
        (3, july(2), 0, 30),
        (4, june(26), 4, 4),
        (6, None, 0, 4),
    ]


def test_schedule_moves_overdue_orders_to_run_day(tables, report):
    tables["open_orders"][4] |= {
        "orders_quantity": "11",
        "dispatch_date_original": "01.06.2026",
    }
    columns = "mat_number, make_by, to_be_produced, overdue_quantity"
    assert report(production_schedule, columns) == [
        ("800001", june(26), 3, 3),
        ("800001", june(30), 10, 0),
        ("800001", july(2), 18, 0),
        ("800001", july(9), 1000.5, 0),
        ("800001", None, 4, 0),
        ("800002", june(26), 4, 0),
    ]


def test_order_readiness_counts_item_on_two_lines_once(tables, report):
    tables["production_lines"].append(tables["production_lines"][0] | {"line": "ALT"})
    tables["stock"].append(stock_row("800001", "2750", "0011", 2))
    columns = (
        f"{ORDER}, item_count, short_items, complete, blocking_line, blocking_date"
    )
    assert report(order_readiness, columns) == [
        (1, 1, 0, True, None, None),
        (2, 1, 1, False, "ALT", july(9)),
        (3, 1, 1, False, "ALT", july(2)),
        (4, 1, 1, False, "ALT", june(26)),
        (6, 1, 1, False, "ALT", None),
    ]


def test_stock_balance_ignores_null_dates_and_increases_with_returns(tables, report):
    tables["open_orders"][4]["orders_quantity"] = "-12"
    tables["stock"].append(stock_row("800001", "0420", "0011", 18))
    columns = "delivery_plant, supply, below_safety_date, stockout_date, lowest_balance"
    assert report(stockout_dates, columns) == [
        ("0420", 30, july(2), None, 0),
        ("2750", 8, june(30), july(9), -990.5),
    ]


def test_transit_is_stranded_without_safety_stock_or_open_order(tables, report):
    del tables["safety_stock"][1]
    tables["in_transit"] += [transit_row("800005", "1630", 7, "E", "4700000005")] * 2
    tables["in_transit"].append(tables["in_transit"][-1] | {"snapshot_date": june(25)})
    tables["po_assignments"].append(purchase_keys("4700000005") | item(77))
    columns = "mat_number, reason, supply_rows, transit_quantity, has_demand"
    assert report(stranded_transit, columns) == [
        ("800001", "no_safety_target", 1, 10, True),
        ("800005", "no_open_order", 2, 14, False),
    ]


def test_idle_stock_excludes_materials_with_decreases_or_snapshot_gaps(tables, report):
    stock_levels = {
        "800001": (5, 5, 5),
        "rising": (None, 7, 7),
        "fell": (9, 8, 9),
        "vanished": (4, None, 4),
        "zero": (0, 0, 0),
    }
    tables["stock"] = [
        stock_row(material, "2750", "0011", level, snapshot_date=june(day))
        for material, daily_levels in stock_levels.items()
        for day, level in zip((22, 24, 26), daily_levels)
        if level is not None
    ]
    assert report(
        idle_stock, "mat_number, stock_quantity, unchanged_since, last_ordered"
    ) == [
        ("800001", 5, june(22), RUN_DAY),
        ("rising", 7, june(24), None),
    ]


def test_shortage_streak_spans_days_without_export_and_ends_when_covered(
    tables, report
):
    quantities = {12: "4", 15: "9", 16: "0", 17: "2", 26: "9"}
    tables["open_orders"] = [
        order_row(june(day), 1, quantity, "01.06.2026")
        for day, quantity in quantities.items()
    ]
    columns = "first_date, last_date, snapshots, peak_shortage, ongoing"
    assert report(shortage_streaks, columns) == [
        (june(12), june(15), 2, 9, False),
        (june(17), june(26), 2, 2, True),
    ]


def test_date_slippage_is_attributed_to_first_controller_of_item(tables, report):
    due_days = {1: (1, 5, 3), 2: (1, 2, 8), 3: (9, None, 4), 4: (2, 2, 2)}
    unchanged = ["C10"] * 3
    controllers = {
        1: ["C10", "C11", "C11"],
        2: unchanged,
        3: unchanged,
        4: [None, "C10", "C10"],
    }
    tables["open_orders"] = [
        order_row(
            june(day), order, "1", f"{due_day}.07.2026", mrp_controller=controller
        )
        for order in due_days
        for day, due_day, controller in zip(
            (22, 24, 26), due_days[order], controllers[order]
        )
    ]
    assert report(date_slippage, "*") == [
        ("C10", 3, 2, 3, 4.5, 7),
        (None, 1, 0, 0, None, None),
    ]


def test_unassigned_products_include_unknown_and_null_controllers(tables, report):
    tables["open_orders"] += [
        order_row(june(25), 20, "5", mrp_controller=None),
        order_row(june(25), 21, "6", mat_number=None, mrp_controller="X99"),
    ]
    columns = "mat_number, mrp_controller, reason, last_seen, last_quantity"
    assert report(unassigned_products, columns) == [
        ("800001", "X99", "no_controller", RUN_DAY, 70),
        ("800001", None, "no_controller", june(25), 5),
        ("800004", "C10", "no_prefix", RUN_DAY, 90),
    ]
