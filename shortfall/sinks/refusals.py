"""Table of rejected runs, listing the routes missing from the timetable per snapshot date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType

from shortfall.operators.routes import ROUTE_KEYS
from shortfall.operators.snapshots import Calendar, get_snapshot_dates
from shortfall.sinks.table import StoredTable
from shortfall.sources.schemas import SNAPSHOT_DATE, build_schema
from shortfall.vocabulary import TOTAL_TYPE

_REJECTION_SCHEMA = build_schema(
    SNAPSHOT_DATE,
    *ROUTE_KEYS,
    ("order_rows", LongType()),
    ("order_count", LongType()),
    ("orders_quantity", TOTAL_TYPE),
    "first_order",
)


def open_rejection_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the table of missing routes for snapshot dates whose latest run was rejected."""
    return StoredTable(spark, path, _REJECTION_SCHEMA, "snapshot_date")


def record_rejections(missing_df: DataFrame, dates: Calendar, path: str) -> Calendar:
    """Overwrite the rejections for ``dates`` with ``missing_df`` and return the rejected dates."""
    table = open_rejection_table(missing_df.sparkSession, path)
    rejected_dates = get_snapshot_dates(missing_df)
    if rejected_dates:
        table.replace_partitions(missing_df)
    table.empty_partitions([date] for date in dates if date not in rejected_dates)
    return rejected_dates
