"""Track order items and shipments across daily snapshots.

Rows are first aggregated to one per key and day. Downstream steps therefore see at most one row
per snapshot date for each key, however many duplicates an export contains.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortfall.functions.quantities import total
from shortfall.operators.joins import materialize_for_join
from shortfall.operators.orders import parse_orders
from shortfall.vocabulary import ORDER_KEYS, ORDER_NUMBER, ORDER_POSITION, PURCHASE_KEYS

SHIPMENT_KEYS = ("export_site", *PURCHASE_KEYS)


def get_order_item_rows(open_orders: DataFrame) -> DataFrame:
    """Return the parsed order rows that have non-null order keys."""
    valid_orders = open_orders.where(
        f"{ORDER_NUMBER} IS NOT NULL AND {ORDER_POSITION} IS NOT NULL"
    )
    return parse_orders(valid_orders)


def aggregate_item_snapshots(open_orders: DataFrame) -> DataFrame:
    """Compute the total quantity and earliest requested date per snapshot and order item."""
    return (
        get_order_item_rows(open_orders)
        .groupBy(*ORDER_KEYS, "snapshot_date")
        .agg(
            total("orders_quantity"),
            F.expr("min(dispatch_date_original) AS requested_date"),
        )
    )


def aggregate_daily_quantities(open_orders: DataFrame) -> DataFrame:
    """Sum positive quantities per snapshot, order item and material; drop groups with none."""
    return (
        get_order_item_rows(open_orders)
        .where(F.col("mat_number").isNotNull())
        .groupBy("snapshot_date", *ORDER_KEYS, "mat_number")
        .agg(
            F.expr(
                "sum(orders_quantity) FILTER (WHERE orders_quantity > 0) AS orders_quantity"
            )
        )
        .where(F.col("orders_quantity").isNotNull())
    )


def earliest_snapshot_value(column: Column | str) -> Column:
    """Aggregate to the earliest snapshot's value, even if null. Expects one row per day."""
    return F.min_by(column, "snapshot_date")


def latest_snapshot_value(column: Column | str) -> Column:
    """Aggregate to the latest snapshot's value, even if null. Expects one row per day."""
    return F.max_by(column, "snapshot_date")


def summarise_shipments(in_transit: DataFrame) -> DataFrame:
    """Summarise when each purchase order item was in transit and whether it is still open."""
    po_number, po_position = PURCHASE_KEYS
    daily_totals = (
        in_transit.where("transit_quantity > 0")
        .where(f"{po_number} IS NOT NULL AND {po_position} IS NOT NULL")
        .groupBy(*PURCHASE_KEYS, "export_site", "snapshot_date")
        .agg(
            F.expr("sum(transit_quantity) AS quantity"),
            F.min_by(F.struct("mat_number", "plant"), "source_row").alias("goods"),
        )
    )
    shipments = daily_totals.groupBy(*PURCHASE_KEYS, "export_site").agg(
        earliest_snapshot_value("goods").alias("goods"),
        F.expr("min(snapshot_date) AS first_seen"),
        F.expr("max(snapshot_date) AS last_seen"),
        F.count("*").cast("int").alias("snapshots"),
        latest_snapshot_value("quantity").alias("last_quantity"),
    )
    latest_dates = in_transit.groupBy("export_site").agg(
        F.expr("max(snapshot_date) AS newest")
    )
    return shipments.join(materialize_for_join(latest_dates), "export_site").selectExpr(
        *SHIPMENT_KEYS,
        "goods.*",
        "first_seen",
        "last_seen",
        "snapshots",
        "datediff(last_seen, first_seen) + 1 AS dwell_days",
        "last_quantity",
        "last_seen = newest AS still_open",
    )
