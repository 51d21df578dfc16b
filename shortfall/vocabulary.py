"""Column groups, data types and sentinel values shared across the library."""

from pyspark.sql.types import DecimalType

# Quantities are decimals so that sums are deterministic regardless of row order.
QUANTITY_TYPE = DecimalType(18, 3)
TOTAL_TYPE = DecimalType(28, 3)

ORDER_NUMBER = "customer_order_number"
ORDER_POSITION = "customer_order_position"
ORDER_KEYS = (ORDER_NUMBER, ORDER_POSITION)
PURCHASE_KEYS = ("purchase_order_number", "purchase_order_position")

# Zero-padded widths of the order keys in the ERP system.
ORDER_KEY_WIDTHS = {ORDER_NUMBER: 10, ORDER_POSITION: 6}

# Sentinel values shown to planners in the results: the stock class of make-to-stock items, the
# order keys of rows without an order, and the order keys of a pool that contains orders.
GENERAL_STOCK = "general_stock"
GENERAL_POSITION = "general_stock_position"
GROUPED_ORDERS = "grouped_orders"

# ERP codes: the special stock indicator for make-to-order goods, and the material number prefix
# for non-stock materials.
MAKE_TO_ORDER = "E"
NOT_STOCKED_PREFIX = "99"

# Default KPI reporting horizons, in working days.
DEFAULT_HORIZONS = (3, 5, 10)


def due_column(horizon: int) -> str:
    """Return the column name for the order quantity due to ship within ``horizon`` working days."""
    return f"orders_quantity_{horizon}_days"


def shortage_column(horizon: int) -> str:
    """Return the column name for the quantity to produce within ``horizon`` working days."""
    return f"to_be_produced_gr_c_{horizon}_days"


def kpi_column(horizon: int) -> str:
    """Return the column name for a line's total to produce within ``horizon`` working days."""
    return f"orders_level_gr_c_{horizon}"


def kpi_label(column: str) -> str:
    """Return a column's display label for planners, such as ``ORDERS LEVEL (GR C - 3)``."""
    if not column.startswith("orders_level_"):
        return column.upper().replace("_", " ")
    scope = column.removeprefix("orders_level_").replace("gr_c_", "gr_c - ")
    return f"ORDERS LEVEL ({kpi_label(scope)})"


def kpi_sources(horizons: tuple[int, ...]) -> dict[str, str]:
    """Map each KPI column to the netting column that it sums."""
    return {
        "orders_level_all": "to_be_produced_all",
        "orders_level_gr_c": "to_be_produced_gr_c",
        **{kpi_column(horizon): shortage_column(horizon) for horizon in horizons},
    }
