"""Dry runs of the batch jobs: read real tables, write to a scratch directory, return the output.

They preview a job's output, including the interruptions and reruns of daily operation, before it
is run against production outputs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shortfall.jobs.backfill import backfill
from shortfall.jobs.daily import Outputs, run_all_departments
from shortfall.jobs.item_store import OrderItemStore
from shortfall.jobs.item_versions import ItemVersions
from shortfall.jobs.result_workbooks import (
    read_detail_workbooks,
    write_detail_workbooks,
)
from shortfall.operators.snapshots import (
    get_latest_snapshot,
    get_latest_date,
    get_earliest_date,
    get_snapshot_dates,
)
from shortfall.plans.production import ProductionPlan
from shortfall.sinks.detail import build_detail_rows, read_detail, write_detail
from shortfall.sinks.history import (
    append_history,
    create_history,
    history_schema,
    open_history,
)
from shortfall.sources.tables import Inputs, Tables
from shortfall.storage import checkpoint, make_scratch_folder

# A planner-defined history schema: custom column order, a future horizon and a remark column.
PLANNER_HISTORY_SCHEMA = """
    run_date date, line string, orders_level_gr_c bigint, orders_level_all bigint,
    orders_level_gr_c_3 bigint, orders_level_gr_c_5 bigint, orders_level_gr_c_20 bigint,
    remark string
"""


def multi_department_kpis(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Run all departments on the latest snapshot and return the KPIs with a ``published`` flag."""
    scratch_dir = make_scratch_folder(spark, "daily")
    outputs = Outputs(detail=f"{scratch_dir}/detail", history=f"{scratch_dir}/history")
    create_history(spark, outputs.history, history_schema())
    run = run_all_departments(Tables(spark, data_dir), outputs)
    kpis = run.kpis.withColumnRenamed("snapshot_date", "run_date")
    return kpis.withColumn("published", F.lit(run.published))


def backfill_kpi_history(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Return the KPI history after a backfill is stopped halfway, resumed and then rerun."""
    tables = Tables(spark, data_dir)
    scratch_dir = make_scratch_folder(spark, "backfill")
    halfway = len(get_snapshot_dates(tables.open_orders)) // 2
    for stop_after in (halfway, None, None):
        backfill(
            tables,
            f"{scratch_dir}/history",
            f"{scratch_dir}/refusals",
            stop_after=stop_after,
        )
    return open_history(spark, f"{scratch_dir}/history").read()


def append_kpi_history(
    spark: SparkSession, data_dir: Inputs, columns: str = PLANNER_HISTORY_SCHEMA
) -> DataFrame:
    """Return a custom-schema history after appending all KPIs and a rerun of the latest date."""
    path = f"{make_scratch_folder(spark, 'append')}/history"
    history = create_history(spark, path, StructType.fromDDL(columns))
    kpis = checkpoint(ProductionPlan.from_folder(spark, data_dir).kpis)
    append_history(kpis, path)
    append_history(get_latest_snapshot(kpis), path)
    return history.read()


def write_netting_detail(
    spark: SparkSession, data_dir: Inputs, department: str = "casework"
) -> DataFrame:
    """Return the detail after running all lines on the first date, then one department on the last."""
    tables = Tables(spark, data_dir)
    path = f"{make_scratch_folder(spark, 'detail')}/detail"
    for plan in (
        ProductionPlan(tables, days=get_earliest_date(tables.open_orders)),
        ProductionPlan(tables, days=get_latest_date(tables.open_orders)).for_department(
            department
        ),
    ):
        write_detail(checkpoint(plan.detail), plan.tables.production_lines, path)
    return read_detail(spark, path)


def export_detail_workbooks(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Write the latest snapshot's netting detail to one workbook per line and read it back."""
    tables = Tables(spark, data_dir)
    detail_dir = f"{make_scratch_folder(spark, 'workbooks')}/detail"
    plan = ProductionPlan(tables, days=get_latest_date(tables.open_orders))
    detail = build_detail_rows(checkpoint(plan.detail), tables.production_lines)
    write_detail_workbooks(detail, tables.production_lines, detail_dir)
    return read_detail_workbooks(spark, detail_dir, detail.schema)


def upsert_order_items(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Return the order items after upserting two batches of ERP records and replaying the first."""
    tables = Tables(spark, data_dir)
    scratch_dir = make_scratch_folder(spark, "items")
    store = OrderItemStore(
        spark, f"{scratch_dir}/order_items", f"{scratch_dir}/quarantine"
    )
    store.seed(tables.order_items)
    records = tables.erp_records
    (median_row,) = records.agg(F.percentile_approx("source_row", 0.5, 100)).first()
    in_first_half = F.col("source_row") <= median_row
    for batch_filter in (in_first_half, ~in_first_half, in_first_half):
        store.merge(records.where(batch_filter))
    return store.read()


def order_item_history(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Build item versions from earlier snapshots, merge the latest twice and return the result."""
    orders = Tables(spark, data_dir).open_orders
    versions = ItemVersions(spark, f"{make_scratch_folder(spark, 'versions')}/versions")
    for latest_date in get_latest_date(orders):
        versions.build(orders.where(F.col("snapshot_date") < latest_date))
        versions.merge(orders, latest_date)
        versions.merge(orders, latest_date)
    return versions.read()
