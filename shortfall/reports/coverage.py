"""Supply coverage reports: order allocation, stockout dates and interplant transfers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shortfall.functions.quantities import zero_if_null, total
from shortfall.operators.joins import broadcast_if_small, skew_join
from shortfall.operators.pools import (
    IS_GENERAL_POOL,
    LOCATION_KEYS,
    POOL_KEYS,
    with_pool_keys,
    with_pool_supply,
)
from shortfall.operators.supply import STOCK_JOIN_KEYS
from shortfall.plans.production import ProductionPlan
from shortfall.sources.tables import Inputs
from shortfall.vocabulary import ORDER_KEYS, ORDER_NUMBER, TOTAL_TYPE

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def consolidated_requirements(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Net against pre-aggregated supply, so each order and safety target counts once per line."""
    return ProductionPlan.from_folder(spark, data_dir, horizons=()).pools


def allocate_supply_to_orders(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Allocate stock and transit supply to order items by due date and report the shortfall."""
    return ProductionPlan.from_folder(spark, data_dir, horizons=()).allocation


def production_schedule(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Sum uncovered order quantities per snapshot, line, material and due date.

    Overdue orders are due on the snapshot date itself; ``make_by`` is null for undated ones.
    """
    make_by = F.expr(
        "if(dispatch_date < snapshot_date, snapshot_date, dispatch_date) AS make_by"
    )
    return (
        allocate_supply_to_orders(spark, data_dir)
        .where("open_quantity > 0")
        .groupBy("snapshot_date", "line", "mat_number", make_by)
        .agg(
            total("open_quantity", "to_be_produced"),
            total(
                "if(dispatch_date < snapshot_date, open_quantity, 0)",
                "overdue_quantity",
            ),
        )
    )


def order_readiness(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Report whether supply fully covers each customer order and, if not, which line blocks it."""
    priority_key = "struct(dispatch_date IS NULL, dispatch_date, line)"
    return (
        allocate_supply_to_orders(spark, data_dir)
        .groupBy(*ORDER_KEYS, "snapshot_date")
        .agg(F.expr(f"min({priority_key}) FILTER (WHERE open_quantity > 0) AS blocker"))
        .groupBy(ORDER_NUMBER, "snapshot_date")
        .agg(
            F.expr("count(*) AS item_count"),
            F.expr("count(blocker) AS short_items"),
            F.expr("min(blocker) AS blocker"),
        )
        .selectExpr(
            "snapshot_date",
            ORDER_NUMBER,
            "item_count",
            "short_items",
            "short_items = 0 AS complete",
            "blocker.line AS blocking_line",
            "blocker.dispatch_date AS blocking_date",
        )
    )


def stockout_dates(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Project when each pooled material falls below its safety stock and when it runs out.

    All supply is treated as immediately available and is consumed by orders on their dispatch
    dates. Undated orders are ignored.
    """
    plan = ProductionPlan.from_folder(spark, data_dir, horizons=())
    daily_demand = (
        with_pool_keys(plan.demand)
        .where(f"{IS_GENERAL_POOL} AND dispatch_date IS NOT NULL")
        .groupBy(*POOL_KEYS, "department", "dispatch_date")
        .agg(total("orders_quantity", "due"))
    )
    safety_levels = plan.targets.selectExpr(
        "mat_number", "plant delivery_plant", "line", "safety_stock"
    )
    demand_with_safety = skew_join(
        daily_demand, safety_levels, ["mat_number", "delivery_plant", "line"], "left"
    )

    # Each pool has one row per due date, and the supply join already co-locates those rows.
    partition_keys = list(dict.fromkeys([*STOCK_JOIN_KEYS, *LOCATION_KEYS]))
    cumulative_window = (
        Window.partitionBy(*partition_keys)
        .orderBy("dispatch_date")
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    supply = F.expr("stock_quantity + transit_quantity").cast(TOTAL_TYPE)
    return (
        with_pool_supply(
            demand_with_safety, plan.transit, plan.stock, plan.tables.departments
        )
        .withColumns(
            {
                "supply": supply,
                "safety_stock": zero_if_null("safety_stock"),
                "balance": (supply - F.sum("due").over(cumulative_window)).cast(
                    TOTAL_TYPE
                ),
            }
        )
        .groupBy(*partition_keys, "supply", "safety_stock")
        .agg(
            F.expr(
                "min(dispatch_date) FILTER (WHERE balance < safety_stock) AS below_safety_date"
            ),
            F.expr("min(dispatch_date) FILTER (WHERE balance < 0) AS stockout_date"),
            F.expr("min(balance) AS lowest_balance"),
        )
        .select(
            *LOCATION_KEYS,
            "supply",
            "safety_stock",
            "below_safety_date",
            "stockout_date",
            "lowest_balance",
        )
    )


def interplant_transfers(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Propose stock transfers from plants with a surplus to plants with a shortage.

    The largest shortage is filled from the largest surplus first. A plant's surplus is what
    remains after its own orders and safety stock, capped at its stock on hand.
    """
    plan = ProductionPlan.from_folder(spark, data_dir, horizons=())
    routes = plan.tables.route_legs.selectExpr(
        "production_site AS from_plant",
        "delivery_plant AS to_plant",
        "true AS direct_route",
    ).distinct()
    transfers = match_surpluses(plan.pools.where(IS_GENERAL_POOL))
    return (
        transfers.join(broadcast_if_small(routes), ["from_plant", "to_plant"], "left")
        .select(*transfers.columns, "direct_route")
        .fillna({"direct_route": False})
    )


def match_surpluses(pools: DataFrame) -> DataFrame:
    """Match surpluses to shortages across general pools, per snapshot, line and material.

    Surpluses and shortages each get a running total. Each interval between consecutive totals
    maps to at most one source plant and one destination plant, which avoids a pairwise join.
    """
    group_keys = ["snapshot_date", "line", "mat_number"]
    surplus_expr = "stock_quantity + transit_quantity - orders_quantity - safety_stock"
    positions = pools.selectExpr(
        *group_keys,
        "delivery_plant AS plant",
        "to_be_produced_gr_c > 0 AS needs",
        f"if(to_be_produced_gr_c > 0, to_be_produced_gr_c, least(stock_quantity, {surplus_expr})) amount",
    ).where("amount > 0")

    is_shortage, plant, amount, boundary = map(
        F.col, ("needs", "plant", "amount", "mark")
    )
    material_window = Window.partitionBy("mat_number", "snapshot_date", "line")
    cumulative_window = material_window.orderBy(amount.desc(), plant).rowsBetween(
        *_CUMULATIVE_FRAME
    )
    running_shortage, running_surplus = (
        F.sum(F.when(condition, amount)).over(cumulative_window)
        for condition in (is_shortage, ~is_shortage)
    )
    boundary_window = material_window.orderBy(boundary.desc(), is_shortage)
    fill_window = boundary_window.rowsBetween(*_CUMULATIVE_FRAME)
    return (
        positions.withColumn(
            "mark", F.when(is_shortage, running_shortage).otherwise(running_surplus)
        )
        .select(
            *group_keys,
            F.last(F.when(~is_shortage, plant), ignorenulls=True)
            .over(fill_window)
            .alias("from_plant"),
            F.last(F.when(is_shortage, plant), ignorenulls=True)
            .over(fill_window)
            .alias("to_plant"),
            (boundary - F.lead(boundary, 1, 0).over(boundary_window))
            .cast(TOTAL_TYPE)
            .alias("transfer_quantity"),
        )
        .where(
            "from_plant IS NOT NULL AND to_plant IS NOT NULL AND transfer_quantity > 0"
        )
    )
