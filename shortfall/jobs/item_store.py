"""Incrementally upsert raw ERP records into a table of current order items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType, TimestampType

from shortfall.functions.dates import utc_date
from shortfall.operators.erp import IS_COMPLETE_ITEM_READ, decode_table, get_first_reads
from shortfall.sinks.merged import MergedTable
from shortfall.sinks.table import StoredTable
from shortfall.sources.schemas import SCHEMAS, SOURCE_ROW, build_schema
from shortfall.storage import checkpoint
from shortfall.vocabulary import ORDER_KEYS

_FIELDS = ("delivery_plant", "special_stock_indicator")
_ITEMS_SCHEMA = build_schema(
    *ORDER_KEYS, *_FIELDS, ("pulled_at", TimestampType()), SOURCE_ROW
)
_REJECTS_SCHEMA = StructType(list(SCHEMAS["erp_records"])).add(
    "pulled_month", DateType()
)


class OrderItemStore:
    """Store of the latest valid record for each order item.

    Rows are versioned by ``pulled_at`` and ``source_row``, so the result does not depend on merge
    order or batch boundaries. Merges are idempotent: replaying a batch writes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, quarantine_path: str):
        self.items = MergedTable(spark, path, _ITEMS_SCHEMA, ORDER_KEYS)
        self.quarantine = StoredTable(
            spark, quarantine_path, _REJECTS_SCHEMA, "pulled_month"
        )

    def seed(self, order_items: DataFrame) -> None:
        """Insert missing items from a full extract, unversioned so any update supersedes them."""
        version_types = {"pulled_at": "timestamp", "source_row": "long"}
        self.items.upsert(
            get_first_reads(order_items, *_FIELDS)
            .join(self.items.read(), list(ORDER_KEYS), "left_anti")
            .withColumns(
                {name: F.lit(None).cast(dtype) for name, dtype in version_types.items()}
            )
        )

    def merge(self, erp_records: DataFrame) -> None:
        """Upsert the order items in a batch of raw ERP records.

        Records missing an order number, position or plant are quarantined.
        """
        records = checkpoint(
            decode_table(erp_records, "order_items", ["table_name", "raw_record"])
        )
        self._quarantine(records.where(f"NOT {IS_COMPLETE_ITEM_READ}"))

        valid = records.where(IS_COMPLETE_ITEM_READ)
        latest = (
            valid.groupBy(*ORDER_KEYS)
            .agg(F.max(F.struct("pulled_at", "source_row", *_FIELDS)).alias("read"))
            .selectExpr(*ORDER_KEYS, "read.*")
        )
        version = "struct(pulled_at, source_row)"
        existing = self.items.read_around(valid).selectExpr(
            *ORDER_KEYS, f"{version} AS old"
        )
        joined = latest.join(existing, list(ORDER_KEYS), "left")
        self.items.upsert(joined.where(f"old.pulled_at IS NULL OR {version} > old"))

    def _quarantine(self, rejected: DataFrame) -> None:
        """Append raw rejected records to the quarantine table, skipping those already in it."""
        new_records = rejected.join(self.quarantine.read(), "source_row", "left_anti")
        month = F.trunc(utc_date("pulled_at"), "month")
        self.quarantine.append(new_records.withColumn("pulled_month", month))

    def read(self) -> DataFrame:
        """Return the current items. ``pulled_at`` is null for seeded items never updated."""
        return self.items.read().drop("source_row")
