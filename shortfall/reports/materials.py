"""Material reports over the full archive: ABC classes, idle stock and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shortfall.functions.quantities import total
from shortfall.operators.baskets import find_frequent_pairs
from shortfall.operators.ordered import with_preceding_totals
from shortfall.operators.snapshots import get_snapshot_dates, with_snapshot_index
from shortfall.operators.timelines import (
    aggregate_daily_quantities,
    latest_snapshot_value,
)
from shortfall.sources.tables import Inputs, Tables
from shortfall.storage import checkpoint
from shortfall.vocabulary import ORDER_KEYS, ORDER_NUMBER


def idle_stock(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Find unreserved stock that never decreased, with the last date its material was on order.

    A material missing from a warehouse export is treated as having zero stock on that day.
    """
    tables = Tables(spark, data_dir)
    stock_keys = ["mat_number", "delivery_plant"]
    stock_levels = (
        tables.stock.where(F.col(ORDER_NUMBER).isNull())
        .where("mat_number IS NOT NULL AND delivery_plant IS NOT NULL")
        .groupBy(*stock_keys, "snapshot_date")
        .agg(total("stock_quantity", "level"))
    )
    history_window = Window.partitionBy(*stock_keys).orderBy("snapshot_date")
    level = F.col("level")
    snapshot_index = F.col("snapshot_index")
    last_seen_level = F.lag(level).over(history_window)
    after_gap = snapshot_index - F.lag(snapshot_index, 1, -1).over(history_window) > 1
    previous_level = F.when(after_gap, 0).otherwise(last_seen_level)
    idle_materials = (
        with_snapshot_index(stock_levels, get_snapshot_dates(tables.stock))
        .withColumns(
            {
                "fell": (level < previous_level) | (after_gap & (last_seen_level > 0)),
                "moved": ~level.eqNullSafe(previous_level),
            }
        )
        .groupBy(*stock_keys)
        .agg(
            F.expr("max(level) FILTER (WHERE next_snapshot IS NULL) AS stock_quantity"),
            F.expr("max(snapshot_date) FILTER (WHERE moved) AS unchanged_since"),
            F.expr("count_if(fell) AS falls"),
        )
        .where("stock_quantity > 0 AND falls = 0")
    )
    last_order_dates = tables.open_orders.groupBy("mat_number").agg(
        F.expr("max(snapshot_date) AS last_ordered")
    )
    return idle_materials.join(last_order_dates, "mat_number", "left").drop("falls")


def material_abc_classes(
    spark: SparkSession, data_dir: Inputs, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank materials by ordered quantity and classify them as A, B or C.

    Each order item counts once, with its latest quantity. A material gets the first class whose
    percentage threshold exceeds the cumulative share of all higher-ranked materials.
    """
    materials = (
        aggregate_daily_quantities(Tables(spark, data_dir).open_orders)
        .groupBy(*ORDER_KEYS, "mat_number")
        .agg(latest_snapshot_value("orders_quantity").alias("orders_quantity"))
        .groupBy("mat_number")
        .agg(total("orders_quantity"))
    )
    quantity = F.col("orders_quantity")
    preceding_total = F.col("ahead")
    grand_total = F.col("whole")
    ranked = with_preceding_totals(
        materials,
        groups=[],
        order=[quantity.desc(), F.asc("mat_number")],
        sums={"ahead": "orders_quantity", "place": "1"},
    )
    abc_class = (
        F.when(preceding_total * 100 < grand_total * a_percent, "A")
        .when(preceding_total * 100 < grand_total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.withColumn("whole", ranked.agg(F.sum(quantity)).scalar()).select(
        "mat_number",
        quantity,
        (F.col("place") + 1).alias("material_rank"),
        (
            (preceding_total + quantity).cast("double") / grand_total.cast("double")
        ).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def materials_ordered_together(
    spark: SparkSession, data_dir: Inputs, min_orders: int = 3
) -> DataFrame:
    """Find material pairs often ordered together, so lines can finish them for the same departure.

    ``lift`` is the ratio of observed co-occurrences to the number expected under independence.
    """
    basket_items = checkpoint(
        Tables(spark, data_dir)
        .open_orders.selectExpr(f"{ORDER_NUMBER} AS basket", "mat_number AS item")
        .where("basket IS NOT NULL AND item IS NOT NULL")
        .distinct()
    )
    return (
        find_frequent_pairs(basket_items, min_orders)
        .withColumn("all_orders", basket_items.agg(F.count_distinct("basket")).scalar())
        .selectExpr(
            "item_a AS mat_a",
            "item_b AS mat_b",
            "baskets_both AS orders_both",
            "baskets_a AS orders_a",
            "baskets_b AS orders_b",
            "double(baskets_both) * all_orders / (double(baskets_a) * baskets_b) AS lift",
        )
    )
