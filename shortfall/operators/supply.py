"""Prepare the supply available to cover demand: warehouse stock and goods in transit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortfall.functions.text import default_if_blank, padded_order_keys
from shortfall.operators.erp import IS_MADE_TO_ORDER, order_links
from shortfall.operators.joins import broadcast_if_small, many_to_many_join, skew_join
from shortfall.vocabulary import (
    GENERAL_POSITION,
    ORDER_KEYS,
    ORDER_NUMBER,
    ORDER_POSITION,
    PURCHASE_KEYS,
)

# Keys for joining demand to goods in transit and to stock. Spark sorts fastest when the first
# key has high cardinality, so the material comes first.
TRANSIT_JOIN_KEYS = (
    "mat_number",
    "snapshot_date",
    "export_site",
    "delivery_plant",
    *ORDER_KEYS,
)
STOCK_JOIN_KEYS = (
    "mat_number",
    "snapshot_date",
    "department",
    "reserved",
    "holder",
    "holder_position",
)


def transit_supply(in_transit: DataFrame, po_assignments: DataFrame) -> DataFrame:
    """Join make-to-order goods in transit to their order items and aggregate the rest.

    A reserved row contributes its full quantity to every linked order item. Pooled rows and
    unmatched reserved rows use the general position as their order keys.
    Only reserved rows keep their ``source_row``.
    """
    location_keys = ["snapshot_date", "export_site", "mat_number", "plant"]
    valid_transit = in_transit.where(
        "transit_quantity > 0 AND mat_number IS NOT NULL AND plant IS NOT NULL"
    )
    links = order_links(po_assignments)
    reserved = (
        many_to_many_join(
            valid_transit.where(IS_MADE_TO_ORDER), links, PURCHASE_KEYS, "left"
        )
        .withColumns(
            {key: default_if_blank(key, GENERAL_POSITION) for key in ORDER_KEYS}
        )
        .selectExpr(
            *location_keys,
            *ORDER_KEYS,
            "true AS reserved",
            "transit_quantity",
            "source_row",
        )
    )
    pooled = (
        valid_transit.where(f"NOT {IS_MADE_TO_ORDER}")
        .groupBy(*location_keys)
        .agg(
            F.expr("false AS reserved"),
            F.expr("sum(transit_quantity) AS transit_quantity"),
        )
        .withColumns(general_stock_keys())
    )
    return reserved.unionByName(pooled, allowMissingColumns=True)


def link_transit(in_transit: DataFrame, po_assignments: DataFrame) -> DataFrame:
    """Return every transit row once per assigned order item, without filtering or aggregating.

    Links are joined only for purchase orders that have a make-to-order row in the same
    export. All other rows appear once, with null order keys.
    """
    po_number, po_position = PURCHASE_KEYS
    shipment_keys = [po_number, "snapshot_date", "export_site"]
    make_to_order_shipments = (
        in_transit.where(IS_MADE_TO_ORDER)
        .selectExpr(*shipment_keys, f"{po_number} AS looked_up_number")
        .distinct()
    )
    links = order_links(po_assignments).withColumnRenamed(po_number, "looked_up_number")
    keyed_transit = skew_join(
        in_transit, make_to_order_shipments, shipment_keys, "left"
    )
    return many_to_many_join(
        keyed_transit, links, ["looked_up_number", po_position], "left"
    ).selectExpr(
        "source_row",
        "snapshot_date",
        "export_site",
        "mat_number",
        "plant",
        "transit_quantity",
        *ORDER_KEYS,
    )


def department_stock(stock: DataFrame, departments: DataFrame) -> DataFrame:
    """Return each stock row once per department that counts its location as finished goods.

    The warehouse export leaves order keys unpadded, so they are padded to match the orders.
    """
    return _filter_stock_by_location(
        stock, _explode_storage_locations(departments), "department"
    )


def shared_stock(stock: DataFrame, departments: DataFrame) -> DataFrame:
    """Like ``department_stock``, but return each row once with a ``departments`` array.

    Departments may share locations, so this form shuffles less data.
    """
    locations = (
        _explode_storage_locations(departments)
        .groupBy("storage_location")
        .agg(F.expr("sort_array(collect_list(department)) AS departments"))
    )
    return _filter_stock_by_location(stock, locations, "departments")


def explode_departments(df: DataFrame) -> DataFrame:
    """Explode ``departments`` into one row per ``department``, unless that column exists."""
    if "department" in df.columns:
        return df
    return df.selectExpr("*", "explode(departments) AS department").drop("departments")


def _explode_storage_locations(departments: DataFrame) -> DataFrame:
    return departments.selectExpr(
        "department", "explode(array_distinct(storage_locations)) AS storage_location"
    )


def _filter_stock_by_location(
    stock: DataFrame, locations: DataFrame, department_col: str
) -> DataFrame:
    return (
        stock.where("mat_number IS NOT NULL")
        .withColumns(padded_order_keys())
        .join(broadcast_if_small(locations), "storage_location")
        .selectExpr(
            department_col,
            "source_row",
            "snapshot_date",
            "mat_number",
            "delivery_plant",
            "storage_location",
            *ORDER_KEYS,
            f"{ORDER_NUMBER} IS NOT NULL AS reserved",
            "stock_quantity",
        )
    )


def general_stock_keys() -> dict[str, Column]:
    """Return placeholder order keys for rows without an order, as a ``withColumns`` mapping."""
    return dict.fromkeys(ORDER_KEYS, F.lit(GENERAL_POSITION))


def with_export_site(demand: DataFrame, departments: DataFrame) -> DataFrame:
    """Add the ``export_site`` that provides in-transit data for each row's department."""
    sites = departments.selectExpr("department", "transit_site AS export_site")
    return demand.join(broadcast_if_small(sites), "department", "left")


def with_stock_holder(df: DataFrame) -> DataFrame:
    """Add the stock holder keys: the order item if ``reserved``, otherwise the plant.

    Reserved stock covers its order item regardless of location. A common key for both stock
    classes lets a single join match demand to stock.
    """
    return df.selectExpr(
        "*",
        f"if(reserved, {ORDER_NUMBER}, delivery_plant) AS holder",
        f"if(reserved, {ORDER_POSITION}, '') AS holder_position",
    )
