"""Audit every exported order row and quarantine those not fully counted in the KPIs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.functions.quantities import total
from shortfall.operators.lines import list_lines
from shortfall.operators.orders import (
    restore_exported_text,
    keep_exported_text,
    parse_orders,
)
from shortfall.plans.production import ProductionPlan
from shortfall.sinks.table import StoredTable
from shortfall.sources.tables import Inputs, Tables
from shortfall.storage import make_new_folder, make_scratch_folder

COUNTED = "counted"


def audit_intake(tables: Tables, quarantine_path: str) -> DataFrame:
    """Quarantine rows not fully counted in the KPIs and return totals by date and outcome.

    Quarantined rows keep their raw values and get an ``outcome``, the first match among
    ``no_material``, ``no_site``, ``no_order_item``, ``no_line``, ``no_route``, ``bad_quantity``
    and ``bad_date``. The directory must be new so that it contains only this audit's results.
    """
    plan = ProductionPlan(tables)
    parsed_df = parse_orders(keep_exported_text(tables.open_orders))
    orders = list_lines(parsed_df, tables.production_lines)
    classified_df = plan.resolve(
        orders.selectExpr("*", "size(lines) > 0 AS on_a_line")
    ).selectExpr(
        "*",
        "orders_quantity AS quantity",
        """coalesce(drop_reason, CASE
            WHEN NOT on_a_line THEN 'no_line'
            WHEN NOT routable THEN 'no_route'
            WHEN orders_quantity IS NULL THEN 'bad_quantity'
            WHEN dispatch_date_original IS NULL THEN 'bad_date'
        END) AS outcome""",
    )
    invalid_df = restore_exported_text(
        classified_df.where("outcome IS NOT NULL")
    ).selectExpr(*tables.open_orders.columns, "quantity", "outcome")
    quarantine = StoredTable(
        tables.spark, quarantine_path, invalid_df.schema, "outcome"
    )
    make_new_folder(tables.spark, quarantine_path)
    quarantine.append(invalid_df)

    # Derive the counted totals as all exported rows minus quarantined rows to avoid a second join.
    measures = F.expr("count(*) AS order_rows"), total("quantity", "orders_quantity")
    export_totals = (
        plan.orders.withColumnRenamed("orders_quantity", "quantity")
        .groupBy("snapshot_date", F.lit(COUNTED).alias("outcome"))
        .agg(*measures)
    )
    quarantine_adjustments = (
        quarantine.read()
        .groupBy("snapshot_date", "outcome")
        .agg(*measures)
        .selectExpr(
            "snapshot_date",
            f"""stack(2, outcome, order_rows, orders_quantity,
                         '{COUNTED}', -order_rows, -orders_quantity)""",
        )
    )
    return (
        export_totals.union(quarantine_adjustments)
        .groupBy("snapshot_date", "outcome")
        .agg(F.expr("sum(order_rows) AS order_rows"), total("orders_quantity"))
        .where("order_rows > 0")
    )


def order_intake_funnel(
    spark: SparkSession, data_dir: Inputs, quarantine_path: str | None = None
) -> DataFrame:
    """Summarize order rows by date and outcome: counted in the KPIs, or the quarantine reason."""
    path = quarantine_path or f"{make_scratch_folder(spark, 'intake')}/quarantine"
    return audit_intake(Tables(spark, data_dir), path)
