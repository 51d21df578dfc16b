"""Forecast each material's new order quantity for the coming week.

Most materials have intermittent demand, so order frequency and size are estimated separately, as
in Croston's method, and each is shrunk towards the global average where data is sparse.
The forecast targets the median weekly demand, which minimizes absolute error.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.functions.quantities import total
from shortfall.models.arrivals import get_first_arrivals, overall_arrival_stats
from shortfall.operators.timelines import aggregate_daily_quantities
from shortfall.sources.tables import Inputs, Tables

_WEEK = timedelta(days=7)

# Prior weight of the global average, in order items.
_PRIOR_ITEMS = 1.0
# The median weekly item count is below the mean. A backtest selects the offset from these values.
_MEDIAN_OFFSETS = (0.4, 0.2, 0.6, 0.0, 0.8, 1.0)


def forecast_material_demand(
    spark: SparkSession, data_dir: Inputs, week_start: date = date(2026, 6, 22)
) -> DataFrame:
    """Return each material's forecast and actual quantity for the week from ``week_start``.

    The forecast uses only earlier snapshots. ``last_week_quantity`` is the naive baseline.
    """
    arrivals = get_first_arrivals(
        aggregate_daily_quantities(Tables(spark, data_dir).open_orders), "mat_number"
    )
    errors = [
        F.sum(F.abs(_forecast(offset) - F.col("actual_quantity")))
        for offset in _MEDIAN_OFFSETS
    ]
    backtest_errors = (
        _estimate_material_rates(arrivals, week_start - _WEEK).agg(*errors).first()
    )
    best_offset, _ = min(
        zip(_MEDIAN_OFFSETS, backtest_errors), key=lambda trial: trial[1] or 0.0
    )
    return _estimate_material_rates(arrivals, week_start).select(
        "mat_number",
        "last_week_quantity",
        "actual_quantity",
        F.round(_forecast(best_offset), 3).alias("forecast_quantity"),
    )


def _forecast(median_offset: float) -> Column:
    return F.col("item_size") * F.greatest(
        F.col("weekly_items") - median_offset, F.lit(0.0)
    )


def _estimate_material_rates(arrivals: DataFrame, week_start: date) -> DataFrame:
    """Estimate ``weekly_items`` and ``item_size`` per material from data before ``week_start``."""
    is_historical = F.col("day") < week_start
    log_size = F.log("quantity")

    def sum_weekly_quantity(start: date, name: str) -> Column:
        return total(
            f"if(datediff(day, DATE '{start}') BETWEEN 0 AND 6, quantity, 0)", name
        )

    return (
        arrivals.groupBy("mat_number")
        .agg(
            F.count_if(is_historical).alias("items"),
            F.sum(F.when(is_historical, log_size)).alias("log_sizes"),
            F.var_pop(F.when(is_historical, log_size)).alias("log_spread"),
            sum_weekly_quantity(week_start - _WEEK, "last_week_quantity"),
            sum_weekly_quantity(week_start, "actual_quantity"),
        )
        .where("items > 0")
        .withColumn("overall", overall_arrival_stats(arrivals.where(is_historical)))
        .selectExpr(
            "*",
            "7 * items * overall.daily_share AS weekly_items",
            # Log-normal mean, with the variance capped so one data entry error cannot dominate it.
            f"""exp(
                (log_sizes + {_PRIOR_ITEMS} * overall.log_size) / (items + {_PRIOR_ITEMS})
                + least(log_spread, 1) / 2
            ) AS item_size""",
        )
    )
