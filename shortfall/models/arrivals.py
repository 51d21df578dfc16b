"""Shared helpers for the demand models: order item arrivals and their global statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortfall.operators.timelines import earliest_snapshot_value
from shortfall.storage import checkpoint
from shortfall.vocabulary import ORDER_KEYS


def get_first_arrivals(daily_orders: DataFrame, *keys: str) -> DataFrame:
    """Return the first-seen ``day`` and initial ``quantity`` per order item and ``keys``."""
    return checkpoint(
        daily_orders.groupBy(*ORDER_KEYS, *keys)
        .agg(
            F.expr("min(snapshot_date) AS day"),
            earliest_snapshot_value("orders_quantity").alias("quantity"),
        )
        .drop(*ORDER_KEYS)
    )


def overall_arrival_stats(arrivals: DataFrame) -> Column:
    """Return a struct of the items' mean ``log_size`` and the ``daily_share`` that is new per day.

    The earliest snapshot is a backlog of unknown age. It informs the distribution of orders across
    materials, but only later snapshots inform the arrival rate. A material's daily rate is
    therefore estimated as its total item count times ``daily_share``.
    """
    daily_totals = arrivals.groupBy("day").agg(
        F.expr("count(*) AS items"), F.expr("sum(ln(quantity)) AS log_sizes")
    )
    new_item_share = "1 - min_by(items, day) / sum(items)"
    return daily_totals.selectExpr(f"""struct(
            sum(log_sizes) / sum(items) AS log_size,
            coalesce(try_divide({new_item_share}, datediff(max(day), min(day))), 0) AS daily_share
        )""").scalar()
