"""Supply queries: stock, goods in transit and safety stock targets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.operators.supply import department_stock, link_transit
from shortfall.plans.production import ProductionPlan
from shortfall.sources.tables import Inputs, Tables
from shortfall.vocabulary import ORDER_KEYS, ORDER_NUMBER


def safety_stock_targets(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Return safety stock targets per line, material and plant, raised by kanban where used."""
    return ProductionPlan.from_folder(spark, data_dir).targets.drop(
        "department", "uses_kanban"
    )


def in_transit_supply(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Return goods in transit, linking make-to-order rows to order items and pooling the rest."""
    return ProductionPlan.from_folder(spark, data_dir).transit.drop("source_row")


def on_hand_stock(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Return stock in each department's finished-goods locations, with padded order keys."""
    tables = Tables(spark, data_dir)
    return department_stock(tables.stock, tables.departments)


def unreserved_stock(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Return stock not reserved for a customer order, across all storage locations."""
    stock = Tables(spark, data_dir).stock
    return stock.where(F.col(ORDER_NUMBER).isNull()).select(
        "source_row",
        "snapshot_date",
        "mat_number",
        "delivery_plant",
        "storage_location",
        "stock_quantity",
    )


def transit_with_orders(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Join every transit row to its assigned order items, without filtering or pooling."""
    tables = Tables(spark, data_dir)
    return link_transit(tables.in_transit, tables.po_assignments)


def preview_material_transit(
    spark: SparkSession, data_dir: Inputs, material: str | None = None, rows: int = 25
) -> DataFrame:
    """Return one material's first transit rows with their order items, for spot checks.

    ``material`` defaults to the one with the most transit rows.
    """
    tables = Tables(spark, data_dir)
    top_material = (
        tables.in_transit.where(F.col("mat_number").isNotNull())
        .groupBy("mat_number")
        .count()
        .agg(F.min_by("mat_number", F.struct(-F.col("count"), "mat_number")))
    )
    first_rows = (
        link_transit(tables.in_transit, tables.po_assignments)
        .where(
            F.col("mat_number")
            == (top_material.scalar() if material is None else material)
        )
        .orderBy("source_row", *ORDER_KEYS)
        .limit(rows)
    )
    return (
        first_rows.agg(F.sort_array(F.collect_list(F.struct("*"))).alias("preview"))
        .select(F.posexplode("preview").alias("place", "row"))
        .selectExpr("place + 1 AS row_rank", "row.*")
    )
