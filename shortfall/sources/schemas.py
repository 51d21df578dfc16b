"""Declared schemas of the input tables. Identifiers are strings to preserve leading zeros."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from shortfall.vocabulary import ORDER_KEYS, PURCHASE_KEYS, QUANTITY_TYPE


def build_schema(*columns: str | tuple[str, DataType]) -> StructType:
    """Build a schema from ``(name, type)`` pairs; a bare name is a string column."""
    pairs = [
        (column, StringType()) if isinstance(column, str) else column
        for column in columns
    ]
    return StructType([StructField(name, data_type) for name, data_type in pairs])


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from any plan that uses it."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(columns)} LIMIT 0")


SOURCE_ROW = ("source_row", LongType())
SNAPSHOT_DATE = ("snapshot_date", DateType())
_STRING_ARRAY = ArrayType(StringType())

SCHEMAS = {
    "open_orders": build_schema(
        SNAPSHOT_DATE,
        ("received_at", TimestampType()),
        "receiver",
        "mat_number",
        "mat_description",
        *ORDER_KEYS,
        "mrp_controller",
        "orders_quantity",
        "dispatch_date_original",
    ),
    "stock": build_schema(
        SOURCE_ROW,
        SNAPSHOT_DATE,
        "mat_number",
        ("stock_quantity", QUANTITY_TYPE),
        *ORDER_KEYS,
        "delivery_plant",
        "storage_location",
    ),
    "in_transit": build_schema(
        SOURCE_ROW,
        SNAPSHOT_DATE,
        "export_site",
        "mat_number",
        "plant",
        "supplying_plant",
        ("transit_quantity", QUANTITY_TYPE),
        "special_stock_indicator",
        *PURCHASE_KEYS,
    ),
    "safety_stock": build_schema(
        SOURCE_ROW,
        "department",
        "mat_number",
        "plant",
        "mat_description",
        "mrp_controller",
        ("stock_quantity", QUANTITY_TYPE),
        ("safety_stock", QUANTITY_TYPE),
    ),
    "kanban": build_schema(
        SOURCE_ROW,
        "mat_number",
        ("num_of_containers", QUANTITY_TYPE),
        ("container_capacity", QUANTITY_TYPE),
        "mat_name",
    ),
    "order_items": build_schema(
        SOURCE_ROW, *ORDER_KEYS, "delivery_plant", "special_stock_indicator"
    ),
    "po_assignments": build_schema(*PURCHASE_KEYS, *ORDER_KEYS),
    "erp_records": build_schema(
        SOURCE_ROW, ("pulled_at", TimestampType()), "table_name", "raw_record"
    ),
    "controller_sites": build_schema("mrp_controller", "production_site"),
    "route_legs": build_schema(
        "production_site",
        "delivery_plant",
        ("ship_day", IntegerType()),
        ("arrival_day", IntegerType()),
    ),
    "production_lines": build_schema(
        "line",
        "department",
        ("controllers", _STRING_ARRAY),
        ("prefixes", _STRING_ARRAY),
    ),
    "departments": build_schema(
        "department",
        ("storage_locations", _STRING_ARRAY),
        "transit_site",
        "kanban_plant",
    ),
}

# Schema of the order export after its quantity and date have been parsed.
TYPED_ORDERS_SCHEMA = build_schema(
    SNAPSHOT_DATE,
    "receiver",
    "mat_number",
    "mat_description",
    *ORDER_KEYS,
    "mrp_controller",
    ("orders_quantity", QUANTITY_TYPE),
    ("dispatch_date_original", DateType()),
)

# Tables that hold one full export per snapshot date.
DAILY_TABLES = ("open_orders", "stock", "in_transit")
