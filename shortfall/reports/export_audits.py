"""Data quality checks on the exports: missing days, duplicate rows and cross-source mismatches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shortfall.functions.dates import working_days_between
from shortfall.functions.quantities import first_non_null, zero_if_null, total
from shortfall.functions.text import padded_order_keys
from shortfall.operators.erp import decode_table, get_first_reads, get_items_for_orders
from shortfall.operators.joins import anti_join, skew_join
from shortfall.operators.orders import parse_orders
from shortfall.operators.snapshots import (
    get_latest_snapshot,
    filter_by_dates,
    replicate_across_snapshots,
    get_snapshot_dates,
)
from shortfall.sources.tables import Inputs, Tables
from shortfall.storage import checkpoint
from shortfall.vocabulary import ORDER_KEYS, ORDER_NUMBER, TOTAL_TYPE


def export_completeness(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Flag missing daily exports and report each feed's current and previous row counts.

    An export is expected on every weekday in the archive's date range, and on any weekend day
    for which another export exists.
    """
    tables = Tables(spark, data_dir)
    row_counts = checkpoint(
        tables.open_orders.selectExpr("snapshot_date", "'open_orders' AS feed")
        .union(tables.stock.selectExpr("snapshot_date", "'stock'"))
        .union(
            tables.in_transit.selectExpr(
                "snapshot_date", "'in_transit:' || export_site"
            )
        )
        .groupBy("snapshot_date", "feed")
        .agg(F.expr("count(*) AS row_count"))
    )
    feeds = (
        row_counts.select("feed")
        .union(spark.sql("VALUES ('open_orders'), ('stock')"))
        .union(tables.departments.selectExpr("'in_transit:' || transit_site"))
        .distinct()
    )
    days = get_snapshot_dates(row_counts)
    expected_days = (
        sorted({*days, *working_days_between(days[0], days[-1])}) if days else []
    )
    preceding_window = (
        Window.partitionBy("feed")
        .orderBy("snapshot_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        replicate_across_snapshots(feeds, expected_days)
        .join(row_counts, ["snapshot_date", "feed"], "left")
        .select(
            "snapshot_date",
            "feed",
            zero_if_null("row_count").alias("row_count"),
            F.col("row_count").isNull().alias("missing"),
            F.last("row_count", ignorenulls=True)
            .over(preceding_window)
            .alias("previous_count"),
        )
    )


def duplicate_order_items(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Find order items that appear more than once in a daily export.

    ``variants`` counts the distinct combinations of raw quantity and date, so 1 means the
    duplicates are identical in both columns.
    """
    orders = Tables(spark, data_dir).open_orders
    item_keys = ["snapshot_date", *ORDER_KEYS, "mat_number"]
    keyed_orders = orders.where(
        " AND ".join(f"{column} IS NOT NULL" for column in item_keys)
    )
    variants = keyed_orders.groupBy(
        *item_keys, "orders_quantity", "dispatch_date_original"
    ).agg(F.expr("count(*) AS copies"))
    return (
        parse_orders(variants)
        .groupBy(*item_keys)
        .agg(
            F.expr("sum(copies) AS order_rows"),
            F.expr("count(*) AS variants"),
            total("orders_quantity * copies", "orders_quantity"),
        )
        .where("order_rows > 1")
    )


def orphan_reserved_stock(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Find stock still reserved for order items that are no longer open.

    ``order_open`` indicates whether the order has other open items. Days without an order
    export are skipped because order status is unknown for them.
    """
    tables = Tables(spark, data_dir)
    order_join_keys = ["snapshot_date", ORDER_NUMBER]
    item_join_keys = ["snapshot_date", "mat_number", *ORDER_KEYS]
    orders = tables.open_orders
    reserved_stock = (
        filter_by_dates(tables.stock, get_snapshot_dates(orders))
        .where(f"{ORDER_NUMBER} IS NOT NULL AND stock_quantity > 0")
        .withColumns(padded_order_keys())
    )
    open_order_numbers = orders.selectExpr(*order_join_keys, "true AS found").distinct()
    return skew_join(
        anti_join(reserved_stock, orders, item_join_keys),
        open_order_numbers,
        order_join_keys,
        "left",
    ).selectExpr(
        "source_row",
        "snapshot_date",
        "mat_number",
        "delivery_plant",
        *ORDER_KEYS,
        "stock_quantity",
        "found IS NOT NULL AS order_open",
    )


def stock_class_conflicts(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Find requirement records whose order item row is missing or has a different stock class."""
    tables = Tables(spark, data_dir)
    indicator_column = "special_stock_indicator"
    requirements = decode_table(tables.erp_records, "order_requirements")
    open_requirements = get_items_for_orders(
        requirements, tables.open_orders, indicator_column
    )
    items = get_first_reads(tables.order_items, indicator_column)
    return (
        open_requirements.withColumnRenamed(indicator_column, "requirement_indicator")
        .join(
            items.withColumnRenamed(indicator_column, "item_indicator"),
            list(ORDER_KEYS),
            "left",
        )
        .where("item_indicator IS DISTINCT FROM requirement_indicator")
        .selectExpr(
            *ORDER_KEYS,
            "item_indicator",
            "requirement_indicator",
            "if(item_indicator IS NULL, 'no_order_item', 'differs') AS finding",
        )
    )


def stock_reconciliation(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Find quantity mismatches between the safety stock report and the latest warehouse export."""
    tables = Tables(spark, data_dir)
    reported_stock = (
        tables.safety_stock.dropna(subset=["mat_number", "plant", "stock_quantity"])
        .groupBy("mat_number", "plant")
        .agg(
            first_non_null(
                "stock_quantity", "reported_quantity", "struct(source_row, department)"
            )
        )
    )
    warehouse_stock = (
        get_latest_snapshot(tables.stock)
        .where(F.col(ORDER_NUMBER).isNull())
        .groupBy("mat_number", F.col("delivery_plant").alias("plant"))
        .agg(F.expr("sum(stock_quantity) AS warehouse_quantity"))
    )
    return (
        reported_stock.join(warehouse_stock, ["mat_number", "plant"], "left")
        .withColumn("warehouse_quantity", zero_if_null("warehouse_quantity"))
        .withColumn(
            "difference",
            F.expr("reported_quantity - warehouse_quantity").cast(TOTAL_TYPE),
        )
        .where("difference <> 0")
    )
