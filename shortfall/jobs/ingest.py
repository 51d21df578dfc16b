"""Load directories of export files into typed tables."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.operators.orders import parse_orders
from shortfall.session import overriding
from shortfall.sinks.table import StoredTable
from shortfall.sources.order_exports import list_export_dates, read_order_exports
from shortfall.sources.schemas import TYPED_ORDERS_SCHEMA
from shortfall.sources.tables import table_path
from shortfall.sources.workbooks import (
    EXPORT,
    OWNER_COLUMNS,
    TASK_PER_FILE,
    Export,
    find_workbooks,
    read_workbooks,
)
from shortfall.vocabulary import ORDER_KEYS, PURCHASE_KEYS

_PARTITION_COLUMNS = ("snapshot_date", *OWNER_COLUMNS.values())
_DEFAULT_PARTITION = "current"


def typed_order_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the target table of ``load_order_exports``, usable in place of ``open_orders``."""
    return StoredTable(
        spark, path, TYPED_ORDERS_SCHEMA, "snapshot_date", rebalance=False
    )


def load_order_exports(
    spark: SparkSession,
    exports_dir: str,
    path: str,
    day: date | None = None,
    fallback_date_formats: Sequence[str] = (),
) -> StoredTable:
    """Load order exports into a table, for one date or all dates.

    Reloading a date overwrites its partition, even if the new export contains only headers.
    """
    table = typed_order_table(spark, path)
    orders = parse_orders(
        read_order_exports(spark, exports_dir, day), fallback_date_formats
    )
    _replace(
        table,
        orders,
        {(export_date,) for export_date in list_export_dates(spark, exports_dir, day)},
    )
    return table


def load_workbook_exports(
    spark: SparkSession,
    exports_dir: str,
    data_dir: str,
    day: date | None = None,
    named: Mapping[Export, Sequence[str]] | None = None,
) -> dict[str, StoredTable]:
    """Load workbooks into one table per export kind, at the paths ``Tables`` reads from.

    If ``day`` is set, workbooks for other dates are not opened. If ``named`` maps exports to files,
    only those files are loaded. Each export is one partition, so reloading it overwrites only that
    partition, even if the new workbook contains only headers.
    """
    workbooks = find_workbooks(
        spark, exports_dir, list(named) if named else None, named
    )
    selected = {
        key: file
        for key, file in workbooks.items()
        if day is None or key[0].day in (day, None)
    }
    tables = {}
    for kind, df in read_workbooks(spark, selected).items():
        partition_cols = [name for name in df.columns if name in _PARTITION_COLUMNS]
        if not partition_cols:
            df, partition_cols = df.withColumn("export", F.lit(_DEFAULT_PARTITION)), [
                "export"
            ]
        path = table_path(data_dir, kind)
        tables[kind] = StoredTable(
            spark, path, df.schema, *partition_cols, rebalance=False
        )
        if partitions := {
            _get_partition_values(export)
            for export, _ in selected
            if export.kind == kind
        }:
            # A partitioned write sorts each task's rows, so limit each task to one workbook.
            with overriding(spark, TASK_PER_FILE):
                _replace(tables[kind], df, partitions)
    return tables


def _get_partition_values(export: Export) -> tuple:
    return tuple(
        value for value in (export.day, export.owner) if value is not None
    ) or (_DEFAULT_PARTITION,)


def _replace(table: StoredTable, df: DataFrame, partitions: set[tuple]) -> None:
    """Overwrite ``partitions`` with ``df``, truncating those that receive no rows."""
    table_existed = table.exists()
    table.replace_partitions(df)
    if table_existed:
        written_partitions = df.select(*table.partition_by).distinct().collect()
        table.empty_partitions(partitions - set(map(tuple, written_partitions)))


def union_workbook_tables(tables: dict[str, StoredTable]) -> DataFrame:
    """Union the four workbook tables, tagging each row with its source export and row number."""
    combined_df = None
    for kind, table in tables.items():
        df = (
            table.read()
            .withColumn("export_kind", F.lit(kind))
            .withColumnsRenamed(dict.fromkeys(OWNER_COLUMNS.values(), "export_owner"))
        )
        combined_df = (
            df
            if combined_df is None
            else combined_df.unionByName(df, allowMissingColumns=True)
        )
    return combined_df.selectExpr(
        *EXPORT,
        "source_row AS export_row",
        "mat_number",
        "mat_description",
        "mat_name",
        "mrp_controller",
        "plant",
        "delivery_plant",
        "supplying_plant",
        "storage_location",
        "special_stock_indicator",
        *ORDER_KEYS,
        *PURCHASE_KEYS,
        "stock_quantity",
        "transit_quantity",
        "safety_stock",
        "num_of_containers",
        "container_capacity",
    )
