"""Audit reports for quantities that the netting rules double-count or omit."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shortfall.functions.quantities import total
from shortfall.operators.joins import broadcast_if_small, skew_join
from shortfall.operators.kpis import line_totals
from shortfall.operators.lines import list_lines
from shortfall.operators.pools import IS_GENERAL_POOL
from shortfall.operators.safety import KANBAN_QUANTITY
from shortfall.operators.snapshots import filter_by_dates
from shortfall.operators.supply import TRANSIT_JOIN_KEYS
from shortfall.plans.production import ProductionPlan
from shortfall.sources.tables import Inputs


def line_overlap(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Report demand double-counted by pairs of production lines with overlapping definitions."""
    plan = ProductionPlan.from_folder(spark, data_dir)
    shared_orders = list_lines(plan.orders, plan.tables.production_lines).where(
        "size(lines) > 1"
    )
    # Pre-aggregate orders before exploding line pairs; the line settings bound the pair count.
    material_totals = (
        plan.prepare(shared_orders)
        .groupBy("snapshot_date", "lines", "mat_number")
        .agg(
            F.expr("count(*) AS order_rows"),
            F.expr("sum(orders_quantity) AS orders_quantity"),
        )
    )
    return (
        material_totals.select("*", F.posexplode("lines").alias("place", "line_a"))
        .withColumn("line_b", F.expr("explode(slice(lines, place + 2, size(lines)))"))
        .groupBy("snapshot_date", "line_a", "line_b")
        .agg(
            F.expr("sum(order_rows) AS order_rows"),
            F.count_distinct("mat_number").alias("materials"),
            total("orders_quantity"),
        )
    )


def unassigned_products(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Report ordered products that match no production line and are excluded from all KPIs.

    ``reason`` identifies the missing line setting: the controller or a description prefix.
    ``last_quantity`` is the demand in the latest snapshot containing the product. All exported
    rows with a material are considered, even if the controller has no site or the item is unknown.
    """
    plan = ProductionPlan.from_folder(spark, data_dir)
    lines = plan.tables.production_lines
    product_keys = ["mat_number", "mrp_controller", "mat_description"]
    controllers = lines.selectExpr(
        "explode(controllers) AS mrp_controller", "'no_prefix' AS reason"
    )
    return (
        list_lines(plan.orders, lines)
        .where("size(lines) = 0 AND mat_number IS NOT NULL")
        .groupBy(*product_keys, "snapshot_date")
        .agg(total("orders_quantity"))
        .groupBy(*product_keys)
        .agg(
            F.expr("min(snapshot_date) AS first_seen"),
            F.expr("max(snapshot_date) AS last_seen"),
            F.expr("max_by(orders_quantity, snapshot_date) AS last_quantity"),
        )
        .join(broadcast_if_small(controllers.distinct()), "mrp_controller", "left")
        .fillna({"reason": "no_controller"})
    )


def stranded_transit(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Report in-transit stock excluded from every line's netting, which can overstate shortages.

    Pooled stock is excluded if it has no safety target, reserved stock if it has no open order.
    ``has_demand`` indicates whether the material still has open orders at that plant.
    """
    plan = ProductionPlan.from_folder(spark, data_dir, horizons=())
    transit = (
        filter_by_dates(plan.transit, plan.calendar)
        .withColumnRenamed("plant", "delivery_plant")
        .drop("reserved")
    )
    # Union both sides to detect unmatched supply and open demand in a single pass over orders.
    supply_and_demand = (
        plan.needs.select(*TRANSIT_JOIN_KEYS, "is_order")
        .unionByName(transit, allowMissingColumns=True)
        .groupBy(*TRANSIT_JOIN_KEYS)
        .agg(
            F.bool_or("is_order").alias("has_orders"),
            F.expr("count(transit_quantity) AS supply_rows"),
            F.expr("sum(transit_quantity) AS transit_quantity"),
        )
    )
    reason = F.expr(
        f"if({IS_GENERAL_POOL}, 'no_safety_target', 'no_open_order') AS reason"
    )
    plant_window = Window.partitionBy("mat_number", "snapshot_date", "plant")
    return (
        supply_and_demand.withColumnRenamed("delivery_plant", "plant")
        .groupBy("snapshot_date", "export_site", "mat_number", "plant", reason)
        .agg(
            F.expr("sum(if(has_orders IS NULL, supply_rows, 0)) AS supply_rows"),
            total("if(has_orders IS NULL, transit_quantity, 0)", "transit_quantity"),
            F.expr("count_if(has_orders) > 0 AS has_demand"),
        )
        .withColumn("has_demand", F.bool_or("has_demand").over(plant_window))
        .where("supply_rows > 0")
    )


def ignored_kanban(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Report kanban rows that do not increase safety stock, with the first applicable reason."""
    plan = ProductionPlan.from_folder(spark, data_dir)
    kanban = plan.tables.kanban
    first_rows = kanban.groupBy("mat_number").agg(
        F.expr("min(source_row) AS first_row")
    )
    targets = (
        plan.targets.where("uses_kanban")
        .groupBy("mat_number")
        .agg(F.expr("count(safety_stock) AS known_levels"))
    )
    return (
        skew_join(
            kanban,
            first_rows.join(targets, "mat_number", "left"),
            ["mat_number"],
            "left",
        )
        .selectExpr(
            "source_row",
            "mat_number",
            f"{KANBAN_QUANTITY} AS kanban_quantity",
            f"""CASE WHEN mat_number IS NULL THEN 'no_material'
                     WHEN source_row > first_row THEN 'later_row'
                     WHEN {KANBAN_QUANTITY} IS NULL THEN 'no_quantity'
                     WHEN known_levels IS NULL THEN 'no_target'
                     WHEN known_levels = 0 THEN 'null_level' END AS reason""",
        )
        .where("reason IS NOT NULL")
    )


def kpi_double_count_impact(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Compare KPIs with consolidated totals to quantify duplicated demand and unmatched transit."""
    plan = ProductionPlan.from_folder(spark, data_dir, horizons=())
    scopes = ("all", "gr_c")
    sum_cols = {f"consolidated_{scope}": f"to_be_produced_{scope}" for scope in scopes}
    consolidated = line_totals(
        plan.pools, plan.tables.production_lines, plan.calendar, sum_cols
    )
    comparison_exprs = [
        column
        for scope in scopes
        for column in (
            f"orders_level_{scope}",
            f"consolidated_{scope}",
            f"orders_level_{scope} - consolidated_{scope} AS difference_{scope}",
        )
    ]
    join_keys = ["snapshot_date", "line"]
    return plan.kpis.join(consolidated, join_keys).selectExpr(
        *join_keys, *comparison_exprs
    )
