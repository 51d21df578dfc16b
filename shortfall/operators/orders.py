"""Parse and enrich the order export into demand with dispatch dates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shortfall.functions.dates import working_day_cutoff
from shortfall.functions.text import (
    parse_day_first_date,
    default_if_blank,
    parse_locale_number,
)
from shortfall.operators.erp import get_first_reads
from shortfall.operators.joins import broadcast_if_small, lookup_join
from shortfall.operators.routes import schedule_dispatch
from shortfall.vocabulary import GENERAL_STOCK, ORDER_KEYS, due_column

_PARSED_COLUMNS = ("orders_quantity", "dispatch_date_original")


def parse_orders(
    orders: DataFrame, extra_date_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse the quantity and the requested date. Invalid values become null; no rows are dropped.

    Non-string columns pass through unchanged, so a plan also accepts orders that were loaded
    into a typed table or already parsed with ``extra_date_formats``.
    """
    quantity_column, date_column = _PARSED_COLUMNS
    parse_exprs = {
        quantity_column: parse_locale_number(quantity_column),
        date_column: parse_day_first_date(date_column, extra_date_formats),
    }
    return orders.withColumns(
        {
            name: parse_exprs[name]
            for name in _PARSED_COLUMNS
            if orders.schema[name].dataType == StringType()
        }
    )


def keep_exported_text(orders: DataFrame) -> DataFrame:
    """Save the raw strings that ``parse_orders`` overwrites in the ``exported`` struct column."""
    return orders.withColumn("exported", F.struct(*_PARSED_COLUMNS))


def restore_exported_text(orders: DataFrame) -> DataFrame:
    """Restore the raw strings saved by ``keep_exported_text``."""
    return orders.withColumns(
        {name: F.col(f"exported.{name}") for name in _PARSED_COLUMNS}
    )


def resolve_orders(
    orders: DataFrame,
    order_items: DataFrame,
    controller_sites: DataFrame,
    route_legs: DataFrame,
) -> DataFrame:
    """Enrich orders like ``prepare_orders``, but keep rejected rows with a ``drop_reason``."""
    drop_reason = F.expr("""CASE WHEN mat_number IS NULL THEN 'no_material'
                WHEN production_site IS NULL THEN 'no_site'
                WHEN delivery_plant IS NULL THEN 'no_order_item' END""")
    enriched = _join_site_and_plant(orders, order_items, controller_sites, "left")
    return schedule_dispatch(enriched, route_legs).withColumn(
        "drop_reason", drop_reason
    )


def prepare_orders(
    orders: DataFrame,
    order_items: DataFrame,
    controller_sites: DataFrame,
    route_legs: DataFrame,
) -> DataFrame:
    """Enrich parsed orders with their site, delivery plant, stock class and factory dispatch date.

    Rows without a material, a production site or an ERP order item are dropped.
    """
    with_material = orders.where("mat_number IS NOT NULL")
    enriched = _join_site_and_plant(
        with_material, order_items, controller_sites, "inner"
    )
    return schedule_dispatch(enriched, route_legs)


def _join_site_and_plant(
    orders: DataFrame, order_items: DataFrame, controller_sites: DataFrame, how: str
) -> DataFrame:
    indicator = "special_stock_indicator"
    with_site = orders.join(broadcast_if_small(controller_sites), "mrp_controller", how)
    return (
        lookup_join(
            with_site,
            get_first_reads(order_items, "delivery_plant", indicator),
            ORDER_KEYS,
            how,
        )
        .selectExpr(*orders.columns, "production_site", "delivery_plant", indicator)
        .withColumn(indicator, default_if_blank(indicator, GENERAL_STOCK))
    )


def split_by_horizon(orders: DataFrame, horizons: tuple[int, ...]) -> DataFrame:
    """Add a column per horizon with the quantity if it is due by the cutoff date, otherwise null.

    Overdue rows count in every horizon; rows without a dispatch date count in none.
    """
    cutoffs = {due_column(h): working_day_cutoff("snapshot_date", h) for h in horizons}
    return orders.selectExpr(
        "*",
        *[
            f"if(dispatch_date <= {cutoff}, orders_quantity, NULL) AS {name}"
            for name, cutoff in cutoffs.items()
        ],
    )
