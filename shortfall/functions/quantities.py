"""Exact arithmetic on quantities, treating nulls as zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shortfall.vocabulary import TOTAL_TYPE


def cast_to_total(value: str) -> str:
    """Return SQL that casts a quantity to ``TOTAL_TYPE``, the type used for sums."""
    return f"CAST({value} AS {TOTAL_TYPE.simpleString()})"


def zero_if_null(value: str) -> Column:
    """Replace null with zero."""
    return F.expr(f"coalesce({value}, 0)")


def total(value: str, name: str | None = None) -> Column:
    """Return a group's exact sum, or zero if it has no values. Keeps the column name by default."""
    return F.expr(cast_to_total(f"coalesce(sum({value}), 0)") + f" AS {name or value}")


def shortage(demand: str, supply: str = "stock_quantity + transit_quantity") -> Column:
    """Return ``demand`` minus ``supply``, floored at zero. Both inputs must be non-null."""
    return F.expr(cast_to_total(f"greatest(({demand}) - ({supply}), 0)"))


def first_non_null(column: str, name: str, order_by: str = "source_row") -> Column:
    """Return a group's first non-null value by ``order_by`` (default: source file order)."""
    return F.expr(
        f"min_by({column}, {order_by}) FILTER (WHERE {column} IS NOT NULL) AS {name}"
    )
