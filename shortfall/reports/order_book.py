"""Reports on open order aging and changes between snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shortfall.functions.quantities import total
from shortfall.operators.snapshots import get_snapshot_dates, with_snapshot_index
from shortfall.operators.timelines import (
    get_order_item_rows,
    aggregate_item_snapshots,
    earliest_snapshot_value,
    latest_snapshot_value,
)
from shortfall.plans.production import ProductionPlan
from shortfall.sources.tables import Inputs, Tables
from shortfall.vocabulary import ORDER_KEYS, ORDER_NUMBER


def order_book_changes(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Report new, closed and changed order items between consecutive snapshots."""
    orders = Tables(spark, data_dir).open_orders
    over_clause = f"OVER (PARTITION BY {', '.join(ORDER_KEYS)} ORDER BY snapshot_date)"
    # Each item has one row per snapshot. Expand it into a comparison with the previous snapshot
    # and a possible closure in the next.
    comparison_expr = """stack(2,
        if(snapshot_index > 0, snapshot_date, NULL),
        if(was_open, last_quantity, NULL), orders_quantity,
        if(was_open, last_date, NULL), requested_date,
        if(stays_open, NULL, next_snapshot), orders_quantity, NULL, requested_date, NULL
    ) AS (snapshot_date, old_quantity, new_quantity, old_date, new_date)"""
    return (
        with_snapshot_index(
            aggregate_item_snapshots(orders), get_snapshot_dates(orders)
        )
        .selectExpr(
            "*",
            f"lag(next_snapshot) {over_clause} = snapshot_date AS was_open",
            f"lead(snapshot_date) {over_clause} = next_snapshot AS stays_open",
            f"lag(orders_quantity) {over_clause} AS last_quantity",
            f"lag(requested_date) {over_clause} AS last_date",
        )
        .selectExpr(*ORDER_KEYS, comparison_expr)
        .where("snapshot_date IS NOT NULL")
        .where(
            "old_quantity IS DISTINCT FROM new_quantity OR old_date IS DISTINCT FROM new_date"
        )
        .selectExpr(
            "snapshot_date",
            *ORDER_KEYS,
            """CASE WHEN old_quantity IS NULL THEN 'new'
                    WHEN new_quantity IS NULL THEN 'closed'
                    ELSE 'changed' END AS change_kind""",
            "old_quantity",
            "new_quantity",
            "old_date",
            "new_date",
        )
    )


def date_slippage(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Report how often and by how many days requested dates are postponed, per MRP controller.

    Each item is attributed to its earliest controller. Slippage is the item's last requested
    date minus its first.
    """
    requested_date = F.col("requested")
    item_window = Window.partitionBy(*ORDER_KEYS).orderBy("snapshot_date")
    items = (
        get_order_item_rows(Tables(spark, data_dir).open_orders)
        .withColumn(
            "mrp_controller",
            F.expr("nvl2(dispatch_date_original, mrp_controller, NULL)"),
        )
        .groupBy(*ORDER_KEYS, "snapshot_date")
        .agg(
            F.expr("min(dispatch_date_original) AS requested"),
            F.expr("min(mrp_controller) AS mrp_controller"),
        )
        .where(requested_date.isNotNull())
        .withColumn(
            "postponed", requested_date > F.lag(requested_date).over(item_window)
        )
        .groupBy(*ORDER_KEYS)
        .agg(
            earliest_snapshot_value("mrp_controller").alias("mrp_controller"),
            F.expr("count_if(postponed) AS postponements"),
            F.datediff(
                latest_snapshot_value(requested_date),
                earliest_snapshot_value(requested_date),
            ).alias("slip"),
        )
    )
    slip_days = F.when(F.col("postponements") > 0, F.col("slip"))
    # The exact median stores one counter per distinct day count rather than one entry per item.
    return items.groupBy("mrp_controller").agg(
        F.expr("count(*) AS item_count"),
        F.count(slip_days).alias("postponed_items"),
        F.expr("sum(postponements) AS postponements"),
        F.median(slip_days).alias("median_slip_days"),
        F.max(slip_days).alias("max_slip_days"),
    )


def backlog_aging(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Aggregate each line's open orders into age bands by days past the dispatch date."""
    demand = ProductionPlan.from_folder(spark, data_dir, horizons=()).demand
    days_overdue = F.datediff("snapshot_date", "dispatch_date")
    age_band = (
        F.when(days_overdue.isNull(), "no_date")
        .when(days_overdue <= 0, "not_due")
        .when(days_overdue <= 7, "1-7")
        .when(days_overdue <= 30, "8-30")
        .otherwise("31+")
    )
    return demand.groupBy("snapshot_date", "line", age_band.alias("age_band")).agg(
        F.expr("count(*) AS order_rows"),
        F.count_distinct(ORDER_NUMBER).alias("order_count"),
        F.count_distinct("mat_number").alias("materials"),
        total("orders_quantity"),
    )
