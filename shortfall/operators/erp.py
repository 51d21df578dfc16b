"""Decode raw ERP responses and look up keys in the ERP tables."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortfall.functions.text import strip
from shortfall.operators.joins import semi_join
from shortfall.vocabulary import MAKE_TO_ORDER, ORDER_KEYS, ORDER_NUMBER, PURCHASE_KEYS

# The field delimiter of a raw record, and each ERP table's fields in response order.
FIELD_DELIMITER = "§"
RECORD_LAYOUTS = {
    "order_items": (*ORDER_KEYS, "delivery_plant", "special_stock_indicator"),
    "order_requirements": (*ORDER_KEYS, "special_stock_indicator"),
    "po_assignments": (*PURCHASE_KEYS, *ORDER_KEYS),
}

# Whether a transit row is reserved for a specific order item. Never null.
IS_MADE_TO_ORDER = f"special_stock_indicator <=> '{MAKE_TO_ORDER}'"
# Whether a decoded order item has a non-empty order number, position and delivery plant.
IS_COMPLETE_ITEM_READ = f"'' NOT IN ({', '.join(ORDER_KEYS)}, delivery_plant)"

_FIELDS = tuple(
    dict.fromkeys(field for layout in RECORD_LAYOUTS.values() for field in layout)
)


def split_record(delimiter: str = FIELD_DELIMITER) -> Column:
    """Split ``raw_record`` into untrimmed fields. Quoting is not supported."""
    return F.split("raw_record", re.escape(delimiter))


def decode_records(records: DataFrame, delimiter: str = FIELD_DELIMITER) -> DataFrame:
    """Split raw records into named, trimmed fields.

    Fields missing from a short record become empty strings and extra fields are ignored. Fields
    that are not in the layout of the record's table are null.
    """

    def extract_field(name: str) -> Column:
        when_clauses = " ".join(
            f"WHEN '{table}' THEN coalesce(get(fields, {layout.index(name)}), '')"
            for table, layout in RECORD_LAYOUTS.items()
            if name in layout
        )
        return strip(f"CASE table_name {when_clauses} END")

    with_fields = records.withColumn("fields", split_record(delimiter))
    return with_fields.withColumns(
        {name: extract_field(name) for name in _FIELDS}
    ).drop("fields")


def decode_table(records: DataFrame, table: str, keep: Sequence[str] = ()) -> DataFrame:
    """Decode the records of one ERP table, selecting its fields and the ``keep`` columns."""
    decoded = decode_records(records.where(F.col("table_name") == table))
    return decoded.select("source_row", "pulled_at", *keep, *RECORD_LAYOUTS[table])


def get_first_reads(items: DataFrame, *fields: str) -> DataFrame:
    """Deduplicate order items, taking ``fields`` from the row with the lowest ``source_row``."""
    first_read = F.expr(
        f"min_by(struct({', '.join(fields)}), source_row) AS first_read"
    )
    return (
        items.groupBy(*ORDER_KEYS)
        .agg(first_read)
        .selectExpr(*ORDER_KEYS, "first_read.*")
    )


def get_items_for_orders(
    items: DataFrame, orders: DataFrame, *fields: str
) -> DataFrame:
    """Return the first read of every item, open or not, whose order appears in ``orders``."""
    return get_first_reads(semi_join(items, orders, [ORDER_NUMBER]), *fields)


def order_links(po_assignments: DataFrame) -> DataFrame:
    """Return the distinct links from purchase order items to order items."""
    return po_assignments.selectExpr(*PURCHASE_KEYS, *ORDER_KEYS).distinct()


def make_to_order_links(po_assignments: DataFrame, in_transit: DataFrame) -> DataFrame:
    """Return all links of the purchase orders with at least one make-to-order item in transit."""
    made_to_order = in_transit.where(IS_MADE_TO_ORDER)
    return order_links(
        semi_join(po_assignments, made_to_order, ["purchase_order_number"])
    )
