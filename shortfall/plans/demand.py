"""Demand queries, from the raw order export to each line's scheduled orders."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.operators.netting import LABEL_COLUMNS, order_quantity_columns
from shortfall.operators.routes import lead_days_by_weekday
from shortfall.plans.production import ProductionPlan
from shortfall.sources.tables import Inputs, Tables
from shortfall.vocabulary import DEFAULT_HORIZONS, ORDER_KEYS


def parse_open_orders(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Parse the order export's locale-formatted numbers and day-first dates into typed columns."""
    return ProductionPlan.from_folder(spark, data_dir).orders.drop("received_at")


def route_lead_days(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Return the lead time in days for each route and weekday."""
    return lead_days_by_weekday(Tables(spark, data_dir).route_legs)


def prepare_open_orders(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Enrich open orders with their site, delivery plant, stock class and factory dispatch date."""
    return ProductionPlan.from_folder(spark, data_dir).prepared.drop("received_at")


def unroutable_orders(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """List the missing routes that would fail a daily run, with a summary of affected orders."""
    return ProductionPlan.from_folder(spark, data_dir).missing_routes


def demand_by_horizon(
    spark: SparkSession, data_dir: Inputs, horizons: Iterable[int] = DEFAULT_HORIZONS
) -> DataFrame:
    """Return each line's orders with the quantity due for dispatch within each horizon."""
    plan = ProductionPlan.from_folder(spark, data_dir, horizons)
    return plan.demand.select(
        *LABEL_COLUMNS, "dispatch_date", *order_quantity_columns(plan.horizons)
    )


def list_order_items(
    spark: SparkSession, data_dir: Inputs, due_by: date | None = date(2026, 6, 30)
) -> DataFrame:
    """List each line's order items due for dispatch by ``due_by``, including overdue ones.

    With ``due_by=None``, all items are listed, including those without a dispatch date.
    """
    demand = ProductionPlan.from_folder(spark, data_dir, horizons=()).demand
    if due_by is not None:
        demand = demand.where(F.col("dispatch_date") <= due_by)
    return demand.select(
        "snapshot_date", "line", "mat_number", *ORDER_KEYS, "orders_quantity"
    )
