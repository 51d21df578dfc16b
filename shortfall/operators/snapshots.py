"""Helpers for the calendar of daily snapshot dates.

A calendar has one entry per day regardless of row count, so it is collected to the driver once
and inlined into query plans as a literal instead of being joined to the data.
"""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from shortfall.operators.joins import broadcast_if_small

# Distinct snapshot dates, oldest first.
type Calendar = Sequence[date]


def get_snapshot_dates(df: DataFrame) -> list[date]:
    """Collect the distinct snapshot dates of ``df`` in ascending order."""
    return sorted(day for (day,) in df.selectExpr("snapshot_date").distinct().collect())


def get_earliest_date(df: DataFrame) -> list[date]:
    """Return the earliest snapshot date as a one-element list, or ``[]`` if ``df`` is empty."""
    return _find_boundary_date(df, newest_first=False)


def get_latest_date(df: DataFrame) -> list[date]:
    """Return the latest snapshot date as a one-element list, or ``[]`` if ``df`` is empty."""
    return _find_boundary_date(df, newest_first=True)


def _find_boundary_date(df: DataFrame, newest_first: bool) -> list[date]:
    """Find the first or last date, probing date partitions (if any) to avoid a full scan."""
    matches = [
        re.search(r"/snapshot_date=(\d{4}-\d\d-\d\d)/", path)
        for path in df.inputFiles()
    ]
    if not matches or not all(matches):
        return sorted(get_snapshot_dates(df), reverse=newest_first)[:1]
    partition_dates = sorted(
        {date.fromisoformat(match[1]) for match in matches}, reverse=newest_first
    )
    return next(
        ([day] for day in partition_dates if not filter_by_dates(df, [day]).isEmpty()),
        [],
    )


def _to_sql_date_list(calendar: Calendar) -> str:
    return ", ".join(f"DATE '{day.isoformat()}'" for day in calendar)


def _to_sql_date_array(calendar: Calendar) -> str:
    return f"CAST(array({_to_sql_date_list(calendar)}) AS ARRAY<DATE>)"


def filter_by_dates(df: DataFrame, calendar: Calendar) -> DataFrame:
    """Filter to the given snapshot dates. The predicate is pushed down and prunes partitions."""
    return df.where(f"snapshot_date IN ({_to_sql_date_list(calendar) or 'NULL'})")


def get_latest_snapshot(df: DataFrame) -> DataFrame:
    """Return the rows of the latest snapshot."""
    return filter_by_dates(df, get_latest_date(df))


def replicate_across_snapshots(df: DataFrame, calendar: Calendar) -> DataFrame:
    """Replicate undated rows, such as safety stock levels, for each snapshot date."""
    return df.selectExpr(
        "*", f"explode({_to_sql_date_array(calendar)}) AS snapshot_date"
    )


def with_snapshot_index(df: DataFrame, calendar: Calendar) -> DataFrame:
    """Add a zero-based ``snapshot_index`` and the ``next_snapshot`` date (null for the last)."""
    date_index = (
        df.sparkSession.range(1, numPartitions=1)
        .selectExpr(
            f"posexplode({_to_sql_date_array(calendar)}) AS (snapshot_index, snapshot_date)"
        )
        .selectExpr(
            "*",
            f"get({_to_sql_date_array(calendar[1:])}, snapshot_index) AS next_snapshot",
        )
    )
    return df.join(broadcast_if_small(date_index), "snapshot_date")


def explode_snapshot_pairs(df: DataFrame, calendar: Calendar) -> DataFrame:
    """Emit each row once per pair of consecutive snapshots that it belongs to.

    A row appears under its own date with ``is_later`` true, and under the next snapshot date
    with ``is_later`` false. One aggregation can then compare the two days without a self-join.
    The earliest date has no predecessor and is excluded from the output dates.
    """
    own_date = "if(snapshot_index > 0, snapshot_date, NULL)"
    stack_expr = f"stack(2, next_snapshot, false, {own_date}, true)"
    value_cols = [column for column in df.columns if column != "snapshot_date"]
    return (
        with_snapshot_index(df, calendar)
        .selectExpr(*value_cols, f"{stack_expr} AS (snapshot_date, is_later)")
        .where("snapshot_date IS NOT NULL")
    )
