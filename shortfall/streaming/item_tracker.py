"""Track the state of each order item across incoming exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, IntegerType, LongType

from shortfall.operators.timelines import (
    aggregate_item_snapshots,
    earliest_snapshot_value,
    latest_snapshot_value,
)
from shortfall.sinks.merged import MergedTable
from shortfall.sources.schemas import build_schema
from shortfall.streaming.landing import StreamJob
from shortfall.vocabulary import ORDER_KEYS, TOTAL_TYPE

_ITEM_STATE_SCHEMA = build_schema(
    *ORDER_KEYS,
    ("first_seen", DateType()),
    ("last_seen", DateType()),
    ("snapshots", IntegerType()),
    ("first_requested", DateType()),
    ("last_requested", DateType()),
    ("last_quantity", TOTAL_TYPE),
    ("seen_on", ArrayType(DateType())),
    ("batch_id", LongType()),
)


def item_tracker_job(orders: DataFrame, folder: str) -> StreamJob:
    """Build a job that tracks when each order item was seen and how its requested date changed.

    Each batch is aggregated per item and merged into the item's state row, so a late row counts
    toward its own snapshot date and never overwrites newer data. Each state row stores the last
    merged batch ID, which prevents a replayed batch from double-counting quantities.
    """
    state_table = MergedTable(
        orders.sparkSession, f"{folder}/items", _ITEM_STATE_SCHEMA, ORDER_KEYS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_table.upsert(
            _merge_item_state(
                _summarise_items(batch_df), state_table.read_around(batch_df), batch_id
            )
        )

    projected_orders = orders.select(
        "snapshot_date", *ORDER_KEYS, "orders_quantity", "dispatch_date_original"
    )
    return StreamJob(
        projected_orders.writeStream.foreachBatch(process_batch),
        folder,
        state_table,
        ("seen_on", "batch_id"),
    )


def _summarise_items(orders: DataFrame) -> DataFrame:
    return (
        aggregate_item_snapshots(orders)
        .groupBy(*ORDER_KEYS)
        .agg(
            F.expr("min(snapshot_date) AS first_seen"),
            F.expr("max(snapshot_date) AS last_seen"),
            earliest_snapshot_value("requested_date").alias("first_requested"),
            latest_snapshot_value("requested_date").alias("last_requested"),
            latest_snapshot_value("orders_quantity").alias("last_quantity"),
            F.collect_list("snapshot_date").alias("seen_on"),
        )
    )


def _merge_item_state(
    updates: DataFrame, current_state: DataFrame, batch_id: int
) -> DataFrame:
    first_seen = F.least("new.first_seen", "old.first_seen")
    last_seen = F.greatest("new.last_seen", "old.last_seen")
    sides = ("new", "old")
    first_requested_dates = [
        F.when(
            F.col(f"{side}.first_seen") == first_seen, F.col(f"{side}.first_requested")
        )
        for side in sides
    ]
    is_latest = {side: F.col(f"{side}.last_seen") == last_seen for side in sides}
    last_requested_dates = [
        F.when(is_latest[side], F.col(f"{side}.last_requested")) for side in sides
    ]
    new_quantity, old_quantity = (
        F.when(is_latest[side], F.col(f"{side}.last_quantity")).otherwise(0)
        for side in sides
    )
    seen_on = F.coalesce(F.array_union("old.seen_on", "new.seen_on"), "new.seen_on")
    return (
        updates.alias("new")
        .join(current_state.alias("old"), list(ORDER_KEYS), "left")
        .where(F.col("old.batch_id").isNull() | (F.col("old.batch_id") < batch_id))
        .select(
            *ORDER_KEYS,
            first_seen.alias("first_seen"),
            last_seen.alias("last_seen"),
            F.size(seen_on).alias("snapshots"),
            F.least(*first_requested_dates).alias("first_requested"),
            F.least(*last_requested_dates).alias("last_requested"),
            (new_quantity + old_quantity).cast(TOTAL_TYPE).alias("last_quantity"),
            seen_on.alias("seen_on"),
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
    )
