"""Join reserved stock to open order items as the two exports arrive independently."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.functions.text import parse_locale_number, padded_order_keys
from shortfall.operators.joins import many_to_many_join
from shortfall.sources.tables import Inputs
from shortfall.storage import make_scratch_folder
from shortfall.streaming.landing import BatchLog, StreamJob, stream_table
from shortfall.vocabulary import ORDER_KEYS

_JOIN_KEYS = ["snapshot_date", "mat_number", *ORDER_KEYS]
_STOCK_COLUMNS = ["stock_row", "stock_plant", "stock_quantity"]


def reserved_stock_job(orders: DataFrame, stock: DataFrame, folder: str) -> StreamJob:
    """Build a job that joins each order row to the stock rows reserved for it on the same day.

    Either side may arrive arbitrarily late. A stream-stream join would keep every row in the state
    store indefinitely, so both sides are buffered in a table partitioned by day instead. Each match
    is written exactly once, by the batch that contains the later of its two rows.
    """
    spark = orders.sparkSession
    reserved_stock = stock.withColumns(padded_order_keys()).selectExpr(
        *_JOIN_KEYS,
        "source_row AS stock_row",
        "delivery_plant AS stock_plant",
        "stock_quantity",
    )
    arrivals = (
        orders.select(*_JOIN_KEYS, "orders_quantity")
        .unionByName(reserved_stock, allowMissingColumns=True)
        .where(" AND ".join(f"{column} IS NOT NULL" for column in _JOIN_KEYS))
    )
    arrivals_log = BatchLog(
        spark, f"{folder}/arrivals", arrivals.schema, "snapshot_date"
    )
    matches_log = BatchLog(
        spark,
        f"{folder}/matches",
        _join_incrementally(arrivals_log.read().limit(0), 0).schema,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        arrivals_log.add(batch_df, batch_id)
        same_day_arrivals = arrivals_log.read_partitions_of(
            arrivals_log.read_batch(batch_id)
        )
        matches_log.add(_join_incrementally(same_day_arrivals, batch_id), batch_id)

    return StreamJob(
        arrivals.writeStream.foreachBatch(process_batch),
        folder,
        matches_log,
        ("batch_id",),
    )


def _join_incrementally(arrivals: DataFrame, batch_id: int) -> DataFrame:
    """Join new orders to all stock received so far, and earlier orders to new stock."""
    orders = arrivals.where("stock_row IS NULL")
    stock = arrivals.where("stock_row IS NOT NULL")
    batch_id_col = F.col("batch_id")

    def join_filtered(orders_filter: Column, stock_filter: Column) -> DataFrame:
        return many_to_many_join(
            orders.where(orders_filter).select(*_JOIN_KEYS, "orders_quantity"),
            stock.where(stock_filter).select(*_JOIN_KEYS, *_STOCK_COLUMNS),
            _JOIN_KEYS,
        )

    return (
        join_filtered(batch_id_col == batch_id, batch_id_col <= batch_id)
        .union(join_filtered(batch_id_col < batch_id, batch_id_col == batch_id))
        .select(
            *_JOIN_KEYS,
            parse_locale_number("orders_quantity").alias("orders_quantity"),
            *_STOCK_COLUMNS,
        )
    )


def stream_reserved_stock_match(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Stream all available orders and stock, and return orders joined to their reserved stock."""
    orders, stock = (
        stream_table(spark, data_dir, name) for name in ("open_orders", "stock")
    )
    return reserved_stock_job(
        orders, stock, make_scratch_folder(spark, "reserved-stock")
    ).catch_up()
