"""Streaming jobs over the order export: ingestion, gross demand and the KPI history."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.functions.dates import utc_date
from shortfall.functions.quantities import total
from shortfall.operators.netting import order_quantity_columns
from shortfall.operators.orders import (
    restore_exported_text,
    keep_exported_text,
    parse_orders,
)
from shortfall.operators.snapshots import get_snapshot_dates
from shortfall.plans.production import ProductionPlan
from shortfall.sinks.history import conform_to_history, create_history, history_schema
from shortfall.sinks.table import StoredTable
from shortfall.sources.tables import Inputs, Tables
from shortfall.storage import make_scratch_folder
from shortfall.streaming.landing import BatchLog, StreamJob, stream_table
from shortfall.vocabulary import DEFAULT_HORIZONS


def order_intake_job(orders: DataFrame, data_dir: Inputs, folder: str) -> StreamJob:
    """Build a job that prepares incoming orders and routes them to ``prepared`` or ``quarantine``.

    Quarantined rows keep their raw exported values, plus a ``drop_reason``. The lookup tables in
    ``data_dir`` are reloaded for every batch.
    """
    spark = orders.sparkSession

    def resolve_orders(df: DataFrame) -> DataFrame:
        plan = ProductionPlan(Tables(df.sparkSession, data_dir, open_orders=df))
        return plan.resolve(parse_orders(keep_exported_text(plan.tables.open_orders)))

    def select_valid(resolved: DataFrame) -> DataFrame:
        return resolved.where("drop_reason IS NULL").drop(
            "received_at", "exported", "drop_reason"
        )

    def select_rejected(resolved: DataFrame) -> DataFrame:
        rejected = restore_exported_text(resolved.where("drop_reason IS NOT NULL"))
        return rejected.selectExpr(*orders.columns, "drop_reason")

    resolved_stream = resolve_orders(orders)
    prepared_log = BatchLog(
        spark, f"{folder}/prepared", select_valid(resolved_stream).schema
    )
    quarantine_log = BatchLog(
        spark, f"{folder}/quarantine", select_rejected(resolved_stream).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        resolved = resolve_orders(batch_df).persist()
        try:
            prepared_log.add(select_valid(resolved), batch_id)
            quarantine_log.add(select_rejected(resolved), batch_id)
        finally:
            resolved.unpersist()

    return StreamJob(
        orders.writeStream.foreachBatch(process_batch),
        folder,
        prepared_log,
        ("batch_id",),
    )


def line_demand_job(
    orders: DataFrame,
    data_dir: Inputs,
    folder: str,
    horizons: Iterable[int] = DEFAULT_HORIZONS,
) -> StreamJob:
    """Build a job that maintains gross demand per line, snapshot and horizon, including late rows.

    Each batch logs small partial aggregates, and the affected months are recomputed from the log.
    A streaming aggregation would be simpler, but it disables adaptive query execution, and with it
    skew handling for hot order items in the upstream join.
    """
    spark, horizons = orders.sparkSession, tuple(horizons)
    group_keys = ["month", "snapshot_date", "line"]
    count_columns = ["order_rows", "late_rows"]
    quantity_sums = [total(name) for name in order_quantity_columns(horizons)]

    def aggregate_demand(df: DataFrame) -> DataFrame:
        plan = ProductionPlan(
            Tables(df.sparkSession, data_dir, open_orders=df), horizons
        )
        is_late = utc_date("received_at") > F.col("snapshot_date")
        return (
            plan.demand.withColumns(
                {"month": F.trunc("snapshot_date", "month"), "late": is_late}
            )
            .groupBy(*group_keys)
            .agg(
                F.expr("count(*) order_rows"),
                F.expr("count_if(late) late_rows"),
                *quantity_sums,
            )
        )

    schema = aggregate_demand(orders).schema
    totals_log = BatchLog(spark, f"{folder}/batch_totals", schema, "month")
    demand_table = StoredTable(spark, f"{folder}/line_demand", schema, "month")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_log.add(aggregate_demand(batch_df), batch_id)
        affected_totals = totals_log.read_partitions_of(totals_log.read_batch(batch_id))
        count_sums = [F.sum(name).alias(name) for name in count_columns]
        demand_table.replace_partitions(
            affected_totals.groupBy(*group_keys).agg(*count_sums, *quantity_sums)
        )

    writer = orders.drop("receiver").writeStream.foreachBatch(process_batch)
    return StreamJob(writer, folder, demand_table, ("month",))


def kpi_history_job(
    orders: DataFrame,
    data_dir: Inputs,
    folder: str,
    horizons: Iterable[int] = DEFAULT_HORIZONS,
) -> StreamJob:
    """Build a job that maintains the KPI history, recomputing a day when more of its rows arrive.

    Shortages are not additive across batches, since supply may cover one batch's orders but not
    two. Rows are therefore logged by day, and each batch reruns netting for the affected days only.
    """
    spark, horizons = orders.sparkSession, tuple(horizons)
    projected_orders = orders.drop("received_at", "receiver")
    orders_log = BatchLog(
        spark, f"{folder}/orders", projected_orders.schema, "snapshot_date"
    )
    history_table = create_history(spark, f"{folder}/history", history_schema(horizons))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        orders_log.add(batch_df, batch_id)
        if snapshot_dates := get_snapshot_dates(orders_log.read_batch(batch_id)):
            tables = Tables(spark, data_dir, open_orders=orders_log.read())
            plan = ProductionPlan(tables, horizons, snapshot_dates)
            plan.workload = plan.workload_in_one_pass(plan.tables.open_orders)
            history_table.replace_partitions(
                conform_to_history(plan.kpis, history_table)
            )

    return StreamJob(
        projected_orders.writeStream.foreachBatch(process_batch), folder, history_table
    )


def stream_line_demand(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Stream all available orders and return gross demand per line, day and horizon."""
    orders = stream_table(spark, data_dir, "open_orders")
    return line_demand_job(
        orders, data_dir, make_scratch_folder(spark, "line-demand")
    ).catch_up()
