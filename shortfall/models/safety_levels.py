"""Recommend safety stock levels from demand variability, transit times and past shortages."""

from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.functions.quantities import zero_if_null, total
from shortfall.models.arrivals import get_first_arrivals, overall_arrival_stats
from shortfall.models.transit_days import get_trips_with_known_start
from shortfall.operators.joins import broadcast_if_small, materialize_for_join
from shortfall.operators.netting import IS_MADE_TO_STOCK
from shortfall.operators.routes import ROUTE_KEYS, TRAVEL_DAYS
from shortfall.plans.production import ProductionPlan
from shortfall.sources.tables import Inputs
from shortfall.vocabulary import ORDER_KEYS, TOTAL_TYPE, shortage_column

_MATERIAL_PLANT_KEYS = ["mat_number", "delivery_plant"]

# Prior weights, in order items. They give a plant with no orders for an active material a nonzero
# arrival rate, and shrink each material's order size and spread towards the global values.
_PRIOR_ARRIVALS = 0.5
_PRIOR_SIZES = 1
_PRIOR_SPREADS = 20


def recommend_safety_levels(
    spark: SparkSession,
    data_dir: Inputs,
    service_levels: tuple[float, float] = (0.90, 0.98),
    production_days: float = 3.0,
) -> DataFrame:
    """Return the recommended and current safety stock for each make-to-stock material and plant.

    The level covers demand variability over the replenishment lead time: ``z * sqrt(L * var(D) +
    mean(D)^2 * var(L))`` for daily demand ``D`` and lead time ``L``, which is ``production_days``
    plus the observed transit time. ``z`` is interpolated between the lower and upper
    ``service_levels`` by the share of days with an urgent shortage at that plant. ``order_items``
    is the sample size behind a recommendation. Materials that are never stocked get no level.
    """
    plan = ProductionPlan.from_folder(spark, data_dir, horizons=[3])
    return recommend_levels(plan, service_levels, production_days)


def recommend_levels(
    plan: ProductionPlan, service_levels: tuple[float, float], production_days: float
) -> DataFrame:
    """Like ``recommend_safety_levels``, treating the plan's shortest horizon as urgent."""
    z_low, z_high = map(NormalDist().inv_cdf, service_levels)
    shortage_days = (
        plan.netting.where(
            f"{IS_MADE_TO_STOCK} AND {shortage_column(min(plan.horizons))} > 0"
        )
        .groupBy(*_MATERIAL_PLANT_KEYS)
        .agg(F.count_distinct("snapshot_date").alias("short_days"))
    )
    n_snapshots = max(len(plan.calendar), 1)
    model_inputs = (
        _with_transit(_estimate_daily_demand(plan), plan)
        .join(shortage_days, _MATERIAL_PLANT_KEYS, "left")
        .select(
            *_MATERIAL_PLANT_KEYS,
            "order_items",
            "daily_demand",
            "demand_deviation",
            (production_days + zero_if_null("transit_days")).alias("lead_days"),
            zero_if_null("transit_deviation").alias("lead_deviation"),
            (zero_if_null("short_days") / n_snapshots).alias("short_share"),
            "current_level",
        )
    )
    z = z_low + (z_high - z_low) * F.col("short_share")
    stddev = F.expr(
        "hypot(sqrt(lead_days) * demand_deviation, daily_demand * lead_deviation)"
    )
    return model_inputs.withColumn(
        "recommended_level", F.ceil(z * stddev).cast(TOTAL_TYPE)
    ).withColumn(
        "change",
        (F.col("recommended_level") - zero_if_null("current_level")).cast(TOTAL_TYPE),
    )


def _estimate_daily_demand(plan: ProductionPlan) -> DataFrame:
    """Estimate the mean and standard deviation of daily demand per material and plant.

    Covers every pair with orders or a ``current_level``. Arrivals are assumed to be independent.
    A single plant has too few items, so a material's item sizes are pooled across all plants.
    """
    arrivals = _get_make_to_stock_arrivals(plan)
    order_counts = arrivals.groupBy(*_MATERIAL_PLANT_KEYS).agg(
        F.expr("count(*) AS order_items"),
        F.mode("production_site", deterministic=True).alias("production_site"),
    )
    size_stats = arrivals.groupBy("mat_number").agg(
        F.expr("count(*) AS items"),
        F.expr("sum(ln(quantity)) AS log_sizes"),
        F.expr("count(*) * var_pop(ln(quantity)) AS log_squares"),
        *[F.expr(f"avg(pow(quantity, {power})) AS moment_{power}") for power in (1, 2)],
    )
    pooled_variance = size_stats.selectExpr(
        "coalesce(try_divide(sum(log_squares), sum(items - 1)), 0)"
    )
    current_levels = plan.targets.groupBy(
        "mat_number", F.col("plant").alias("delivery_plant")
    ).agg(F.expr("max(safety_stock) AS current_level"))

    arrival_rate = f"(order_items + {_PRIOR_ARRIVALS}) * overall.daily_share"
    return (
        order_counts.join(current_levels, _MATERIAL_PLANT_KEYS, "full")
        .join(size_stats, "mat_number", "left")
        .fillna({"order_items": 0})
        .withColumns(
            {
                "overall": overall_arrival_stats(arrivals),
                "usual_spread": pooled_variance.scalar(),
            }
        )
        .withColumns(
            {
                "daily_demand": zero_if_null(f"{arrival_rate} * {_size_moment(1)}"),
                "demand_deviation": zero_if_null(
                    f"sqrt({arrival_rate} * {_size_moment(2)})"
                ),
            }
        )
    )


def _get_make_to_stock_arrivals(plan: ProductionPlan) -> DataFrame:
    """Return the first-seen day and initial quantity of each make-to-stock order item."""
    item_keys = [*ORDER_KEYS, "mat_number"]
    make_to_stock_orders = plan.prepared.where(
        f"{IS_MADE_TO_STOCK} AND orders_quantity > 0 AND delivery_plant <> ''"
    ).where(~F.startswith("mat_number", F.lit(plan.tables.rules.not_stocked_prefix)))

    def aggregate_arrivals(orders: DataFrame) -> DataFrame:
        daily_orders = orders.groupBy(*item_keys, *ROUTE_KEYS, "snapshot_date").agg(
            total("orders_quantity")
        )
        return get_first_arrivals(daily_orders, "mat_number", *ROUTE_KEYS)

    def repartition_and_aggregate(orders: DataFrame) -> DataFrame:
        # Both aggregations reuse one shuffle, and an item's daily rows compress well together.
        return aggregate_arrivals(orders.repartition(plan.workload.tasks, *item_keys))

    return plan.workload.route(
        repartition_and_aggregate, aggregate_arrivals, make_to_stock_orders
    )


def _size_moment(power: int) -> str:
    """Build the SQL expression for the raw moment of order ``power`` of a material's item size.

    Small samples use a log-normal fit shrunk towards the global values. The observed moment gains
    weight as the sample grows, but is capped at the fit so a data entry error cannot inflate it.
    """
    log_mean = (
        f"(log_sizes + {_PRIOR_SIZES} * overall.log_size) / (items + {_PRIOR_SIZES})"
    )
    log_variance = f"(log_squares + {_PRIOR_SPREADS} * usual_spread) / (items - 1 + {_PRIOR_SPREADS})"
    fitted = f"exp({power} * {log_mean} + {power**2 / 2} * {log_variance})"
    observed = f"least(moment_{power}, {fitted})"
    return f"(items * {observed} + {_PRIOR_SPREADS} * {fitted}) / (items + {_PRIOR_SPREADS})"


def _with_transit(demand: DataFrame, plan: ProductionPlan) -> DataFrame:
    """Add the route's observed transit time, falling back to its schedule if it has no trips."""
    trips = (
        get_trips_with_known_start(plan.tables.in_transit)
        .where("NOT still_open AND export_site <> plant")
        .withColumnsRenamed(
            {"export_site": "production_site", "plant": "delivery_plant"}
        )
    )
    observed = trips.groupBy(*ROUTE_KEYS).agg(
        F.expr("avg(dwell_days) AS observed_days"),
        F.expr("stddev_pop(dwell_days) AS transit_deviation"),
    )
    scheduled = plan.tables.route_legs.groupBy(*ROUTE_KEYS).agg(
        F.expr(f"avg({TRAVEL_DAYS}) AS scheduled_days")
    )
    return (
        demand.join(materialize_for_join(observed), list(ROUTE_KEYS), "left")
        .join(broadcast_if_small(scheduled), list(ROUTE_KEYS), "left")
        .withColumn("transit_days", F.coalesce("observed_days", "scheduled_days"))
    )
