"""Backward-schedule orders against the weekly transport timetable.

The timetable repeats every week, so an order's lead time depends only on its route and
requested weekday. Lead times are computed once per route and looked up per order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall.functions.quantities import total
from shortfall.operators.joins import broadcast_if_small
from shortfall.storage import checkpoint, write_out
from shortfall.vocabulary import ORDER_NUMBER

ROUTE_KEYS = ("production_site", "delivery_plant")

# Transit time of a leg: 1 to 7 days, since equal weekdays mean a full week.
TRAVEL_DAYS = "pmod(arrival_day - ship_day - 1, 7) + 1"
# For a given weekday: days since a leg's latest on-time departure, and days until its next one.
_LEAD_DAYS = "pmod({weekday} - arrival_day, 7) + " + TRAVEL_DAYS
_WAIT_DAYS = "pmod(ship_day - {weekday}, 7)"


def _min_days_per_weekday(
    route_legs: DataFrame, output_col: str, days_template: str
) -> DataFrame:
    """Return one row per route with an array of the minimum days across its legs, by weekday."""
    min_exprs = ", ".join(
        f"min({days_template.format(weekday=weekday)})" for weekday in range(7)
    )
    return route_legs.groupBy(*ROUTE_KEYS).agg(
        F.expr(f"array({min_exprs}) AS {output_col}")
    )


def weekly_lead_days(route_legs: DataFrame) -> DataFrame:
    """Compute ``lead_days[weekday]`` per route: the lead time for goods due on that day."""
    return _min_days_per_weekday(route_legs, "lead_days", _LEAD_DAYS)


def weekly_wait_days(route_legs: DataFrame) -> DataFrame:
    """Compute ``wait_days[weekday]`` per route: the days from that day to the next departure."""
    return _min_days_per_weekday(route_legs, "wait_days", _WAIT_DAYS)


def lead_days_by_weekday(route_legs: DataFrame) -> DataFrame:
    """Return one row per route and ``weekday`` with the minimum ``lead_days`` of a direct leg."""
    lead_times = weekly_lead_days(route_legs)
    return lead_times.selectExpr(
        *ROUTE_KEYS, "posexplode(lead_days) AS (weekday, lead_days)"
    )


def schedule_dispatch(orders: DataFrame, route_legs: DataFrame) -> DataFrame:
    """Add ``routable`` and ``dispatch_date``, the latest departure that arrives on time.

    An order delivered from its own production site keeps its requested date. An order without
    a direct route gets a null date.
    """
    is_same_site = "production_site = delivery_plant"
    lead_days = f"if({is_same_site}, 0, lead_days[weekday(dispatch_date_original)])"
    routes = broadcast_if_small(weekly_lead_days(route_legs))
    return orders.join(routes, list(ROUTE_KEYS), "left").selectExpr(
        *orders.columns,
        f"{is_same_site} OR lead_days IS NOT NULL AS routable",
        f"date_sub(dispatch_date_original, {lead_days}) AS dispatch_date",
    )


def missing_routes(prepared_orders: DataFrame) -> DataFrame:
    """Summarise, per snapshot, the routes that orders need but the timetable lacks."""
    return (
        prepared_orders.where("NOT routable")
        .groupBy("snapshot_date", *ROUTE_KEYS)
        .agg(
            F.expr("count(*) AS order_rows"),
            F.expr(f"count(DISTINCT {ORDER_NUMBER}) AS order_count"),
            total("orders_quantity"),
            F.expr(f"min({ORDER_NUMBER}) AS first_order"),
        )
    )


def compute_shortest_routes(route_legs: DataFrame) -> DataFrame:
    """Compute the minimum ``lead_days`` over all paths for each plant pair and ``weekday``.

    ``legs`` is the fewest legs that achieve it. Each iteration prepends one leg to the paths
    improved by the previous iteration, until convergence. A shortest path has no cycles, so
    the number of iterations is bounded by the number of plants.
    """
    keys = [*ROUTE_KEYS, "weekday"]
    feeder_legs = route_legs.withColumnRenamed("delivery_plant", "via")
    shortest_paths = lead_days_by_weekday(route_legs).withColumn("legs", F.lit(1))
    feeder_lead_days = _LEAD_DAYS.format(weekday="weekday - lead_days")
    frontier, num_legs = shortest_paths, 1
    while True:
        num_legs += 1
        extended_paths = (
            frontier.withColumnRenamed("production_site", "via")
            .join(feeder_legs, "via")
            .where("production_site <> delivery_plant")
            .selectExpr(
                *keys,
                f"lead_days + {feeder_lead_days} AS lead_days",
                f"{num_legs} AS legs",
            )
        )
        shortest_paths = checkpoint(
            shortest_paths.unionByName(extended_paths)
            .groupBy(*keys)
            .agg(F.expr("min(struct(lead_days, legs)) AS journey"))
            .selectExpr(*keys, "journey.*")
        )
        frontier = shortest_paths.where(F.col("legs") == num_legs)
        if frontier.isEmpty():
            return write_out(shortest_paths)
