"""Aggregate netting rows into order-level KPIs per production line."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall.functions.dates import working_day_cutoff
from shortfall.functions.quantities import total
from shortfall.operators.netting import join_supply, netting_total, weight_by_copies
from shortfall.operators.snapshots import Calendar, replicate_across_snapshots
from shortfall.operators.supply import STOCK_JOIN_KEYS
from shortfall.operators.workload import PartitioningPlan
from shortfall.vocabulary import kpi_column, kpi_sources


def line_totals(
    df: DataFrame,
    production_lines: DataFrame,
    calendar: Calendar,
    measures: Mapping[str, str],
) -> DataFrame:
    """Sum ``measures`` in whole units for every snapshot date and line, defaulting to zero.

    Each total is rounded down once, after aggregation.
    """
    group_keys = ["snapshot_date", "line"]
    totals = df.groupBy(*group_keys).agg(
        *[F.expr(f"sum({expr}) AS {name}") for name, expr in measures.items()]
    )
    return (
        replicate_across_snapshots(production_lines, calendar)
        .join(totals, group_keys, "left")
        .selectExpr(
            "snapshot_date",
            "department",
            "line",
            *[f"bigint(floor(coalesce({name}, 0))) AS {name}" for name in measures],
        )
    )


def line_kpis(
    netting: DataFrame,
    production_lines: DataFrame,
    calendar: Calendar,
    horizons: tuple[int, ...],
) -> DataFrame:
    """Return the ``netting_rows`` count and the units to produce per snapshot date and line."""
    measures = {
        kpi: weight_by_copies(source) for kpi, source in kpi_sources(horizons).items()
    }
    return line_totals(
        netting, production_lines, calendar, {"netting_rows": "copies", **measures}
    )


def horizon_steps(
    requirements: DataFrame,
    transit: DataFrame,
    stock: DataFrame,
    horizons: tuple[int, ...],
    workload: PartitioningPlan | None = None,
) -> DataFrame:
    """Compute the shortage increment (``step``) per snapshot date, line and ``first_horizon``.

    An order counts from the first horizon that covers its dispatch date. A netting row is only
    evaluated at the horizons where it gains orders, so the cost barely depends on the number of
    horizons. ``base`` is the shortage before any orders, caused by negative supply. Rows beyond
    the last horizon are filtered out unless they have transit or negative stock.
    """
    when_clauses = " ".join(
        f"WHEN dispatch_date <= {working_day_cutoff('snapshot_date', horizon)} THEN {horizon}"
        for horizon in sorted(horizons)
    )
    with_first_horizon = requirements.selectExpr(
        "*", f"CASE {when_clauses} END AS first_horizon"
    )
    workload = workload or PartitioningPlan.of(requirements, transit, stock)
    # Each task also aggregates and sorts its netting rows here, so use four times as many tasks.
    workload = replace(workload, tasks=4 * workload.tasks)
    return (
        join_supply(
            with_first_horizon,
            transit,
            stock,
            ["orders_quantity"],
            ["first_horizon"],
            workload,
            _compute_pool_steps,
        )
        .groupBy("snapshot_date", "line", "first_horizon")
        .agg(total("step"), total("base"))
    )


def _compute_pool_steps(supplied: DataFrame, place: Sequence[str]) -> DataFrame:
    """Compute each pool's ``step`` and ``base`` per horizon.

    No shuffle is needed when ``place`` holds the partition keys of ``supplied``.
    """
    pool_expr = f"if(reserved, NULL, struct({', '.join(STOCK_JOIN_KEYS)}, stock_quantity)) AS pool"
    supply_expr = "(transit_quantity + stock_quantity)"
    base_expr = f"greatest(-{supply_expr}, 0)"
    # Reserved rows are netted individually, so they are aggregated before the window over pools.
    horizon_totals = (
        supplied.where(
            "first_horizon IS NOT NULL OR transit_quantity <> 0 OR stock_quantity < 0"
        )
        .groupBy("snapshot_date", "line", "first_horizon", F.expr(pool_expr), *place)
        .agg(
            netting_total("orders_quantity"),
            netting_total("transit_quantity"),
            netting_total(
                f"(greatest(orders_quantity - {supply_expr}, 0) - {base_expr})",
                "own_step",
            ),
            netting_total(base_expr, "own_base"),
        )
    )
    window_keys = ", ".join([*place, "snapshot_date", "line", "pool"])
    pool_window = f"PARTITION BY {window_keys} ORDER BY first_horizon NULLS LAST"
    running_window = f"{pool_window} ROWS UNBOUNDED PRECEDING"
    unbounded_window = (
        f"{pool_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    pool_step_expr = (
        "greatest(due - supply, 0) - greatest(due - orders_quantity - supply, 0)"
    )
    return horizon_totals.selectExpr(
        "*",
        f"sum(orders_quantity) OVER ({running_window}) AS due",
        f"sum(transit_quantity) OVER ({unbounded_window}) + pool.stock_quantity AS supply",
        f"row_number() OVER ({pool_window}) = 1 AS opens",
    ).selectExpr(
        "snapshot_date",
        "line",
        "first_horizon",
        f"if(pool IS NULL, own_step, {pool_step_expr}) AS step",
        "if(pool IS NULL, own_base, if(opens, greatest(-supply, 0), 0)) AS base",
    )


def horizon_curve(
    steps: DataFrame,
    production_lines: DataFrame,
    calendar: Calendar,
    horizons: tuple[int, ...],
) -> DataFrame:
    """Accumulate ``horizon_steps`` into one row per snapshot date, line and horizon."""
    level_exprs = {
        kpi_column(h): f"base + if(first_horizon <= {h}, step, 0)" for h in horizons
    }
    stack_args = ", ".join(
        f"{h}, {working_day_cutoff('snapshot_date', h)}, {kpi_column(h)}"
        for h in horizons
    )
    return line_totals(steps, production_lines, calendar, level_exprs).selectExpr(
        "snapshot_date",
        "line",
        f"stack({len(horizons)}, {stack_args}) AS (horizon, cutoff_date, orders_level)",
    )
