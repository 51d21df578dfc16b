"""Daily job: run netting for one date, overwrite each line's detail and append to KPI history."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shortfall.operators.snapshots import get_latest_date, filter_by_dates
from shortfall.plans.production import ProductionPlan
from shortfall.sinks.detail import write_detail
from shortfall.sinks.history import conform_to_history, open_history
from shortfall.sinks.refusals import record_rejections
from shortfall.sources.order_exports import read_order_exports
from shortfall.sources.tables import Tables
from shortfall.sources.workbooks import Export, read_workbook_exports
from shortfall.storage import COMPACT_CODEC, checkpoint, write_out
from shortfall.vocabulary import DEFAULT_HORIZONS

log = logging.getLogger(__name__)

_MAX_ROUTES_IN_MESSAGE = 20


@dataclass(frozen=True)
class Outputs:
    """Output paths for a run: the detail directory and a history table that must already exist.

    A rejected run writes all missing routes to the ``refusals`` table, or logs them if it is unset.
    """

    detail: str
    history: str
    refusals: str | None = None


@dataclass(frozen=True)
class Run:
    """Result of a run: one KPI row per line, and whether detail and history were written."""

    kpis: DataFrame
    published: bool


class MissingRoutesError(RuntimeError):
    """Raised when orders have no route in the timetable, so their dispatch dates are unknown."""

    def __init__(self, routes: list[Row], count: int):
        self.routes, self.count = routes, count
        formatted_routes = "; ".join(map(_format_route, routes))
        suffix = f"; and {count - len(routes)} more" if count > len(routes) else ""
        super().__init__(f"Run refused, no route from {formatted_routes}{suffix}")


def _format_route(route: Row) -> str:
    return (
        f"{route.production_site!r} to {route.delivery_plant!r} on {route.snapshot_date} "
        f"({route.order_rows} rows, first order {route.first_order})"
    )


def check_routes(plan: ProductionPlan, rejections_path: str | None = None) -> None:
    """Raise ``MissingRoutesError`` with the first few missing routes if any order has no route.

    A corrupt export can contain any number of plants, so the full list is never collected. It is
    written to the table at ``rejections_path``, or logged row by row if no path is given.
    """
    missing_df = plan.missing_routes
    if rejections_path is not None:
        record_rejections(missing_df, plan.calendar, rejections_path)
    if count := missing_df.count():
        sorted_df = missing_df.orderBy(*missing_df.columns)
        if rejections_path is None:
            for route in sorted_df.toLocalIterator():
                log.warning("No route from %s", _format_route(route))
        raise MissingRoutesError(sorted_df.take(_MAX_ROUTES_IN_MESSAGE), count)


def run_department(
    tables: Tables,
    department: str,
    run_date: date,
    exports_dir: str,
    outputs: Outputs,
    horizons: Iterable[int] = DEFAULT_HORIZONS,
    files_by_kind: Mapping[str, Sequence[str]] | None = None,
) -> Run | None:
    """Run the daily job for one department directly from the export files.

    Orders, stock, transit, safety stock and kanban are read from ``exports_dir``; ERP lookups and
    settings come from ``tables``. An unknown department is a no-op and returns ``None``.
    ``files_by_kind`` overrides the default workbook file names for each export kind.

    Raises:
        FileNotFoundError: One of the department's exports, or the history table, is missing.
        MissingRoutesError: An order for this date cannot be scheduled. Nothing is published.
    """
    settings = tables.departments.where(F.col("department") == department).first()
    if settings is None:
        log.warning("There is no department %r; nothing to do", department)
        return None

    workbooks = [
        Export("stock", run_date),
        Export("in_transit", run_date, settings.transit_site),
        Export("safety_stock", owner=department),
    ]
    if settings.kanban_plant is not None:
        workbooks.append(Export("kanban"))
    files_by_export = {
        export: files_by_kind[export.kind]
        for export in workbooks
        if export.kind in (files_by_kind or {})
    }
    inputs = tables.replacing(
        open_orders=read_order_exports(tables.spark, exports_dir, run_date),
        **read_workbook_exports(tables.spark, exports_dir, workbooks, files_by_export),
    )
    plan = ProductionPlan(inputs, horizons, [run_date]).for_department(department)
    plan = plan.with_orders_prepared_once()
    check_routes(plan, outputs.refusals)
    # Netting pre-scans its inputs before processing them. Materializing them avoids parsing the
    # order file again and repeating the join of the day's transit to all purchase order links.
    plan.transit = write_out(plan.transit, compression=COMPACT_CODEC)
    plan.workload = plan.workload_in_one_pass(plan.prepared)
    return _publish(plan, outputs)


def run_all_departments(
    tables: Tables,
    outputs: Outputs,
    run_date: date | None = None,
    horizons: Iterable[int] = DEFAULT_HORIZONS,
) -> Run:
    """Run all departments in one pass over the input tables, defaulting to the latest snapshot.

    KPIs are always returned. If routes are missing, they are reported, detail and history are
    left unchanged, and ``published`` is false.

    Raises:
        FileNotFoundError: No orders have landed for ``run_date``, or the history table is missing.
    """
    if (
        run_date is not None
        and filter_by_dates(tables.open_orders, [run_date]).isEmpty()
    ):
        raise FileNotFoundError(f"There is no order export for {run_date}")
    days = [run_date] if run_date else get_latest_date(tables.open_orders)
    plan = ProductionPlan(tables, horizons, days).with_orders_prepared_once()
    try:
        check_routes(plan, outputs.refusals)
    except MissingRoutesError as error:
        log.error("%s", error)
        return Run(plan.kpis_of(plan.netting), published=False)
    return _publish(plan, outputs)


def _publish(plan: ProductionPlan, outputs: Outputs) -> Run:
    """Write detail and history from the same netting result.

    History is written last: the detail write is idempotent and safe to retry after a failure,
    whereas a second append would create duplicate rows.
    """
    history = open_history(plan.tables.spark, outputs.history)
    netting = checkpoint(plan.detail)
    kpis = plan.kpis_of(netting)
    write_detail(netting, plan.tables.production_lines, outputs.detail)
    history.append(conform_to_history(kpis, history))
    log.info("Published %s to %s", ", ".join(map(str, plan.calendar)), outputs)
    return Run(kpis, published=True)
