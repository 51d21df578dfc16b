"""Queries on ERP tables and raw ERP responses."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.operators.erp import (
    decode_records,
    decode_table,
    get_items_for_orders,
    make_to_order_links,
)
from shortfall.sources.erp_tables import get_pages, read_table
from shortfall.sources.tables import Inputs, Tables
from shortfall.vocabulary import ORDER_KEYS


def decode_erp_records(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Parse raw delimited ERP records into named, trimmed fields."""
    return decode_records(Tables(spark, data_dir).erp_records).drop("raw_record")


def extract_erp_table(
    spark: SparkSession,
    data_dir: Inputs,
    table: str = "order_items",
    fields: Sequence[str] = (*ORDER_KEYS, "delivery_plant"),
    condition: (
        Column | str | None
    ) = "special_stock_indicator = 'E' AND delivery_plant <> ''",
) -> DataFrame:
    """Select ``fields`` where ``condition`` holds; by default, plants of make-to-order items."""
    return read_table(Tables(spark, data_dir), table, fields, condition)


def page_erp_table(
    spark: SparkSession,
    data_dir: Inputs,
    table: str = "order_items",
    requests: Sequence[tuple[int, int]] = ((0, 250), (250, 250), (600, 0)),
) -> DataFrame:
    """Paginate a table in arrival order, numbering pages from 1.

    Each request is an (offset, limit) pair. A limit of 0 returns all remaining rows.
    """
    df = Tables(spark, data_dir)[table]
    pages = [
        page.select(F.lit(page_number).alias("page"), "*")
        for page_number, page in enumerate(get_pages(df, requests), start=1)
    ]
    return reduce(DataFrame.unionByName, pages)


def lookup_delivery_plants(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Look up the plant and stock class of all items of the exported orders, one row per item."""
    tables = Tables(spark, data_dir)
    return get_items_for_orders(
        tables.order_items,
        tables.open_orders,
        "delivery_plant",
        "special_stock_indicator",
    )


def lookup_stock_indicators(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Look up the stock class of the exported orders' items in the requirements table."""
    tables = Tables(spark, data_dir)
    requirements = decode_table(tables.erp_records, "order_requirements")
    return get_items_for_orders(
        requirements, tables.open_orders, "special_stock_indicator"
    )


def lookup_po_assignments(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Return the distinct order links of purchase orders that contain make-to-order goods."""
    tables = Tables(spark, data_dir)
    return make_to_order_links(tables.po_assignments, tables.in_transit)
