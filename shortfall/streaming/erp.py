"""Streaming jobs over the raw ERP feed: item changes and record quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from shortfall.operators.erp import (
    IS_COMPLETE_ITEM_READ,
    RECORD_LAYOUTS,
    decode_table,
    split_record,
)
from shortfall.operators.joins import semi_join, filter_to_range
from shortfall.operators.ordered import with_previous_values
from shortfall.sinks.merged import MergedTable
from shortfall.sources.schemas import SOURCE_ROW, build_schema
from shortfall.sources.tables import Inputs
from shortfall.storage import make_scratch_folder
from shortfall.streaming.landing import BatchLog, StreamJob, stream_table
from shortfall.vocabulary import ORDER_KEYS, ORDER_NUMBER

_CHANGES_SCHEMA = build_schema(
    SOURCE_ROW,
    ("pulled_at", TimestampType()),
    *ORDER_KEYS,
    "old_plant",
    "new_plant",
    "old_indicator",
    "new_indicator",
)


def item_changes_job(records: DataFrame, folder: str) -> StreamJob:
    """Build a job that detects plant or stock class changes between reads of an order item.

    Late reads are ordered by ``pulled_at`` and may alter or remove reported changes, so each item
    in a batch is recomputed from its full history. An additional read never reduces an item's
    number of changes, so the upsert always replaces the item's existing rows.
    """
    spark = records.sparkSession
    reads = decode_table(records, "order_items").where(IS_COMPLETE_ITEM_READ)
    reads_log = BatchLog(spark, f"{folder}/reads", reads.schema)
    changes_table = MergedTable(spark, f"{folder}/changes", _CHANGES_SCHEMA, ORDER_KEYS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        reads_log.add(batch_df, batch_id)
        new_reads = reads_log.read_batch(batch_id)
        reads_in_range = filter_to_range(reads_log.read(), new_reads, ORDER_NUMBER)
        changes_table.upsert(
            _detect_changes(semi_join(reads_in_range, new_reads, ORDER_KEYS))
        )

    return StreamJob(
        reads.writeStream.foreachBatch(process_batch), folder, changes_table
    )


def _detect_changes(reads: DataFrame) -> DataFrame:
    order_by = [F.asc("pulled_at"), F.asc("source_row")]
    current = reads.withColumnsRenamed(
        {"delivery_plant": "new_plant", "special_stock_indicator": "new_indicator"}
    )
    lag_columns = {"old_plant": "new_plant", "old_indicator": "new_indicator"}
    return with_previous_values(current, ORDER_KEYS, order_by, lag_columns).where(
        "old_plant <> new_plant OR old_indicator <> new_indicator"
    )


def record_quality_job(records: DataFrame, folder: str) -> StreamJob:
    """Build a job that counts empty, short and overlong records per ERP table and UTC hour.

    Decoding silently pads or truncates these records, so the counts make them visible.
    """
    merge_keys = ["hour_start", "table_name"]
    field_count = F.when(F.col("raw_record") != "", F.size(split_record()))
    expected_field_count = F.coalesce(
        *[
            F.when(F.col("table_name") == name, len(layout))
            for name, layout in RECORD_LAYOUTS.items()
        ]
    )
    counts = (
        records.withColumn("fields", field_count)
        .groupBy(F.window("pulled_at", "1 hour"), "table_name")
        .agg(
            F.expr("count(*) AS records"),
            F.count_if(F.col("fields").isNull()).alias("empty_records"),
            F.count_if(F.col("fields") < expected_field_count).alias("short_records"),
            F.count_if(F.col("fields") > expected_field_count).alias("long_records"),
        )
        .selectExpr("window.start AS hour_start", "* EXCEPT (window)")
    )
    table = MergedTable(
        records.sparkSession, f"{folder}/record_quality", counts.schema, merge_keys
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    return StreamJob(writer, folder, table)


def stream_erp_record_quality(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Stream all available raw ERP records and return the hourly data quality counts."""
    records = stream_table(spark, data_dir, "erp_records")
    return record_quality_job(
        records, make_scratch_folder(spark, "record-quality")
    ).catch_up()
