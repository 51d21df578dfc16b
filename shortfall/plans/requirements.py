"""Queries for net requirements and their KPIs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from shortfall.operators.netting import (
    LABEL_COLUMNS,
    join_transit_expanded,
    order_quantity_columns,
    explode_copies,
)
from shortfall.plans.production import ProductionPlan
from shortfall.sources.tables import Inputs, Tables
from shortfall.storage import COMPACT_CODEC, write_out
from shortfall.vocabulary import DEFAULT_HORIZONS


def demand_with_transit(
    spark: SparkSession, data_dir: Inputs, horizons: Iterable[int] = DEFAULT_HORIZONS
) -> DataFrame:
    """Join each line's orders and safety stock targets to the matching goods in transit."""
    plan = ProductionPlan.from_folder(spark, data_dir, horizons)
    quantity_columns = [
        *order_quantity_columns(plan.horizons),
        "safety_stock",
        "transit_quantity",
    ]
    return join_transit_expanded(plan.needs, plan.transit).selectExpr(
        *LABEL_COLUMNS,
        "is_order",
        *[f"coalesce({name}, 0) AS {name}" for name in quantity_columns],
    )


def net_requirements(
    spark: SparkSession, data_dir: Inputs, horizons: Iterable[int] = DEFAULT_HORIZONS
) -> DataFrame:
    """Return the quantities left to produce per pooled material or reserved order item."""
    plan = ProductionPlan.from_folder(spark, data_dir, horizons)
    return explode_copies(write_out(plan.detail, compression=COMPACT_CODEC)).drop(
        "department"
    )


def order_level_kpis(
    spark: SparkSession, data_dir: Inputs, horizons: Iterable[int] = DEFAULT_HORIZONS
) -> DataFrame:
    """Return the units left to produce per line and day: in total, for orders, and by horizon.

    ``orders_level_all`` covers orders and safety stock, ``orders_level_gr_c`` only orders, and
    ``orders_level_gr_c_<h>`` only orders due for dispatch within ``h`` working days.
    """
    return ProductionPlan.from_folder(spark, data_dir, horizons).kpis


def department_kpis(
    spark: SparkSession,
    data_dir: Inputs,
    department: str = "casework",
    horizons: Iterable[int] = DEFAULT_HORIZONS,
) -> DataFrame:
    """Return daily KPIs for one department's lines, without netting the other departments."""
    return (
        ProductionPlan.from_folder(spark, data_dir, horizons)
        .for_department(department)
        .kpis
    )


def adhoc_line_kpis(
    spark: SparkSession,
    data_dir: Inputs,
    controllers: str | Iterable[str] = "C10",
    prefixes: str | Iterable[str] = "CB",
    storage_locations: str | Iterable[str] = ("0011", "0012", "FGA", "0090"),
    safety_department: str = "casework",
    transit_site: str = "2750",
    kanban_plant: str | None = "2750",
    horizons: Iterable[int] = (2, 15),
) -> DataFrame:
    """Return KPIs for an ad hoc line, to test its definition before adding it to the config.

    A single string is treated as a one-element list. ``safety_department`` selects the safety
    stock export to read, and ``kanban_plant=None`` disables kanban.
    """
    settings = {
        "line": "adhoc",
        "department": safety_department,
        "controllers": _as_list(controllers),
        "prefixes": _as_list(prefixes),
        "storage_locations": _as_list(storage_locations),
        "transit_site": transit_site,
        "kanban_plant": kanban_plant,
    }
    tables = Tables(spark, data_dir).with_settings(
        production_lines=[settings], departments=[settings]
    )
    return ProductionPlan(tables, horizons).kpis.drop("department", "line")


def _as_list(values: str | Iterable[str]) -> list[str]:
    return [values] if isinstance(values, str) else list(values)


def kpi_horizon_curve(
    spark: SparkSession, data_dir: Inputs, horizons: Iterable[int] = range(21)
) -> DataFrame:
    """Return the quantity each line must produce within each horizon, one row per horizon."""
    return ProductionPlan.from_folder(spark, data_dir, horizons).curve
