"""Rebuild the KPI history from the archive of daily exports."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import date

from shortfall.operators.snapshots import filter_by_dates, get_snapshot_dates
from shortfall.plans.production import ProductionPlan
from shortfall.sinks.history import conform_to_history, create_history, history_schema
from shortfall.sinks.refusals import record_rejections, open_rejection_table
from shortfall.sources.tables import Tables
from shortfall.storage import checkpoint
from shortfall.vocabulary import DEFAULT_HORIZONS

log = logging.getLogger(__name__)


@dataclass
class BackfillResult:
    """Dates written and dates rejected by a single backfill run."""

    written: list[date] = field(default_factory=list)
    refused: list[date] = field(default_factory=list)


def backfill(
    tables: Tables,
    history_path: str,
    rejections_path: str,
    horizons: Iterable[int] = DEFAULT_HORIZONS,
    days_per_step: int = 31,
    stop_after: int | None = None,
    retry_refused: bool = False,
) -> BackfillResult:
    """Write KPI history rows for every unprocessed snapshot date, oldest first.

    A date with a missing route is skipped and recorded as rejected, without blocking other dates.
    Progress is tracked only in the history and rejection tables. Each date partition is written
    atomically, so the job can be interrupted and resumed at any point.

    Args:
        days_per_step: Number of dates netted per batch. An interrupted batch is recomputed.
        stop_after: Maximum number of dates to process in this run.
        retry_refused: Retry previously rejected dates, e.g. after a timetable change.
    """
    horizons = tuple(horizons)
    history = create_history(tables.spark, history_path, history_schema(horizons))
    rejections = open_rejection_table(tables.spark, rejections_path)
    processed_df = history.read().selectExpr("run_date AS snapshot_date")
    if not retry_refused:
        processed_df = processed_df.union(rejections.read().select("snapshot_date"))
    processed = set(get_snapshot_dates(processed_df))
    pending = [
        day for day in get_snapshot_dates(tables.open_orders) if day not in processed
    ][:stop_after]

    result = BackfillResult()
    for start in range(0, len(pending), days_per_step):
        days = pending[start : start + days_per_step]
        plan = ProductionPlan(tables, horizons, days).with_orders_prepared_once(
            totals_only=True
        )
        if rejected := record_rejections(
            checkpoint(plan.missing_routes), days, rejections_path
        ):
            log.warning("Routes are missing on %s", ", ".join(map(str, rejected)))
        if accepted := [day for day in days if day not in rejected]:
            history.replace_partitions(
                conform_to_history(filter_by_dates(plan.kpis, accepted), history)
            )
            log.info("Wrote %d dates, through %s", len(accepted), accepted[-1])
        result.written += accepted
        result.refused += rejected
    return result
