"""Read ERP tables with column selection, filtering and pagination."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortfall.functions.text import strip
from shortfall.operators.erp import RECORD_LAYOUTS
from shortfall.operators.ordered import with_preceding_totals
from shortfall.sources.schemas import SCHEMAS
from shortfall.sources.tables import Tables

# Maps ERP field names to column names for the order, requirement and assignment tables.
ERP_FIELD_NAMES = {
    "VBELN": "customer_order_number",
    "POSNR": "customer_order_position",
    "WERKS": "delivery_plant",
    "SOBKZ": "special_stock_indicator",
    "EBELN": "purchase_order_number",
    "EBELP": "purchase_order_position",
    "VBELP": "customer_order_position",
}


def conform_erp_table(df: DataFrame, table: str) -> DataFrame:
    """Conform a raw ERP table to an input schema such as ``order_items`` or ``po_assignments``.

    Fields are renamed and trimmed, and nulls become empty strings. If ``source_row`` is missing,
    a hash of the field values determines the order of an item's rows.
    """
    fields = RECORD_LAYOUTS[table]
    normalized_df = df.withColumnsRenamed(ERP_FIELD_NAMES).withColumns(
        {field: strip(f"coalesce(string({field}), '')") for field in fields}
    )
    sort_key = (
        F.col("source_row") if "source_row" in df.columns else F.xxhash64(*fields)
    )
    return normalized_df.select(sort_key.alias("source_row"), *fields)


def read_table(
    tables: Tables,
    name: str,
    fields: Sequence[str],
    condition: Column | str | None = None,
    skip: int = 0,
    take: int = 0,
    key: str = "source_row",
) -> DataFrame:
    """Read ``fields`` from an input table, or from any table or view in the Spark catalog.

    The projection and filter are pushed down to the scan. ``skip`` and ``take`` paginate the
    matching rows as in ``get_page``.

    Raises:
        ValueError: The table or one of the fields does not exist.
    """
    in_catalog = name not in SCHEMAS and tables.spark.catalog.tableExists(name)
    df = tables.spark.table(name) if in_catalog else tables[name]
    if missing_fields := [field for field in fields if field not in df.columns]:
        raise ValueError(f"Table {name} has no field {', '.join(missing_fields)}")
    if condition is not None:
        df = df.where(condition)
    return get_page(df, skip, take, key).select(*fields)


def get_page(df: DataFrame, skip: int, take: int, key: str = "source_row") -> DataFrame:
    """Return ``take`` rows at offset ``skip``, by a unique sort ``key``. ``take=0`` is no limit."""
    return get_pages(df, [(skip, take)], key)[0]


def get_pages(
    df: DataFrame, requests: Sequence[tuple[int, int]], key: str = "source_row"
) -> list[DataFrame]:
    """Return one page per ``(skip, take)`` pair.

    Keys are numbered once using range partitioning, and each page is a filter between two boundary
    keys. Using ``offset`` and ``limit`` would send all of a page's rows through a single task.
    """
    if any(skip < 0 or take < 0 for skip, take in requests):
        raise ValueError("Rows to skip and to take must not be negative")
    if not any(skip or take for skip, take in requests):
        return [df] * len(requests)
    numbered_keys = with_preceding_totals(
        df.select(key), [], [F.asc(key)], {"rows_before": "1"}
    )
    offsets = sorted(
        {offset for skip, take in requests for offset in (skip, skip + take)}
    )
    max_key_exprs = [
        F.max(F.when(F.col("rows_before") < offset, F.col(key))) for offset in offsets
    ]
    boundary_keys = dict(zip(offsets, numbered_keys.agg(*max_key_exprs).first()))

    def build_page(skip: int, take: int) -> DataFrame:
        page_df = df.where(F.col(key) > boundary_keys[skip]) if skip else df
        return (
            page_df.where(F.col(key) <= boundary_keys[skip + take]) if take else page_df
        )

    return [build_page(skip, take) for skip, take in requests]
