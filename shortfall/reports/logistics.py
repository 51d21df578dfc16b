"""Interplant shipment reports: loads, routes, dwell times and purchase order clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.functions.quantities import total
from shortfall.operators.graph import with_component
from shortfall.operators.joins import broadcast_if_small, skew_join
from shortfall.operators.routes import (
    ROUTE_KEYS,
    compute_shortest_routes,
    weekly_wait_days,
)
from shortfall.operators.timelines import summarise_shipments
from shortfall.plans.production import ProductionPlan
from shortfall.sources.tables import Inputs, Tables
from shortfall.storage import checkpoint
from shortfall.vocabulary import ORDER_KEYS, ORDER_NUMBER


def transit_dwell(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Compute each purchase order item's time in transit, to detect stalled shipments."""
    return summarise_shipments(Tables(spark, data_dir).in_transit)


def departure_loads(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Aggregate the load per scheduled departure, moving overdue orders to the next departure."""
    plan = ProductionPlan.from_folder(spark, data_dir)
    next_departure = "date_add(snapshot_date, wait_days[weekday(snapshot_date)])"
    return (
        plan.prepared.where(
            "production_site <> delivery_plant AND dispatch_date IS NOT NULL"
        )
        .join(
            broadcast_if_small(weekly_wait_days(plan.tables.route_legs)),
            list(ROUTE_KEYS),
        )
        .withColumn("missed", F.expr("dispatch_date < snapshot_date"))
        .withColumn(
            "departure_date", F.expr(f"if(missed, {next_departure}, dispatch_date)")
        )
        .groupBy("snapshot_date", *ROUTE_KEYS, "departure_date")
        .agg(
            F.expr("count(*) AS order_rows"),
            F.count_distinct("receiver").alias("receivers"),
            total("orders_quantity"),
            total("if(missed, orders_quantity, 0)", "missed_quantity"),
        )
    )


def multi_leg_dispatch(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Compute each order's latest dispatch date when multi-leg routes are allowed.

    Multi-leg routes provide a date for orders without a direct route, and can allow a later
    date than the direct route does.
    """
    plan = ProductionPlan.from_folder(spark, data_dir)
    shortest_routes = broadcast_if_small(
        compute_shortest_routes(plan.tables.route_legs)
    )
    requested_date = F.col("dispatch_date_original")
    return (
        plan.prepared.where(
            F.expr("production_site <> delivery_plant") & requested_date.isNotNull()
        )
        .withColumn("weekday", F.weekday(requested_date))
        .join(shortest_routes, [*ROUTE_KEYS, "weekday"], "left")
        .select(
            "snapshot_date",
            *ORDER_KEYS,
            *ROUTE_KEYS,
            requested_date,
            "dispatch_date",
            F.date_sub(requested_date, "lead_days").alias("best_dispatch_date"),
            "legs",
        )
    )


def order_po_clusters(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Group customer orders into connected components linked by shared purchase orders.

    A cluster contains all orders that one delayed shipment can affect. Its ID is its minimum
    order number.
    """
    po_column = "purchase_order_number"
    links = Tables(spark, data_dir).po_assignments.where(
        (F.col(po_column) != "") & (F.col(ORDER_NUMBER) != "")
    )
    # Link each order to the minimum order number on its purchase order to avoid pairwise edges.
    anchors = links.groupBy(po_column).agg(F.min(ORDER_NUMBER).alias("anchor"))
    distinct_links = links.select(po_column, ORDER_NUMBER).distinct()
    links_with_anchor = checkpoint(skew_join(distinct_links, anchors, [po_column]))
    orders = links_with_anchor.groupBy(ORDER_NUMBER).agg(
        F.count_if(F.col(ORDER_NUMBER) == F.col("anchor")).alias("anchored")
    )
    edges = links_with_anchor.selectExpr("anchor AS a", f"{ORDER_NUMBER} AS b")
    members = checkpoint(with_component(orders, ORDER_NUMBER, edges))
    clusters = members.groupBy("component").agg(
        F.min(ORDER_NUMBER).alias("cluster_id"),
        F.expr("count(*) AS cluster_orders"),
        F.expr("sum(anchored) AS cluster_purchase_orders"),
    )
    return skew_join(members, clusters, ["component"]).drop("component", "anchored")
