"""Approximate statistics over the full order archive, in one pass that shuffles only sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.functions.dates import week_start
from shortfall.plans.production import ProductionPlan
from shortfall.sources.tables import Inputs, Tables
from shortfall.vocabulary import ORDER_NUMBER

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy within each group.
_QUANTILE_ACCURACY = 1_000


def approx_order_book_counts(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Estimate distinct orders, receivers and materials per controller and week.

    Rows with a null ``week_start`` merge the weekly sketches to cover the whole archive.
    """
    source_columns = {
        "order_count": ORDER_NUMBER,
        "receivers": "receiver",
        "materials": "mat_number",
    }
    # Hash values first because the sketch ignores empty strings.
    hashes = {
        name: F.expr(f"nvl2({column}, xxhash64({column}), NULL)")
        for name, column in source_columns.items()
    }
    weekly_sketches = (
        Tables(spark, data_dir)
        .open_orders.groupBy(
            "mrp_controller", week_start("snapshot_date").alias("week_start")
        )
        .agg(
            F.expr("count(*) AS order_rows"),
            *[
                F.hll_sketch_agg(hashes[name], _REGISTER_BITS).alias(name)
                for name in source_columns
            ],
        )
    )
    weekly_keys = ["mrp_controller", "week_start"]
    return weekly_sketches.groupingSets(
        [weekly_keys, ["mrp_controller"]], *weekly_keys
    ).agg(
        F.expr("sum(order_rows) AS order_rows"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in source_columns
        ],
    )


def approx_order_quantiles(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Estimate the p50, p90 and p99 of order quantity and days to dispatch per line."""
    demand = ProductionPlan.from_folder(spark, data_dir, horizons=()).demand
    measures = demand.selectExpr(
        "line",
        "double(orders_quantity) AS quantity",
        "double(datediff(dispatch_date, snapshot_date)) AS days_to_dispatch",
    )
    return (
        measures.unpivot("line", ["quantity", "days_to_dispatch"], "measure", "value")
        .groupBy("line", "measure")
        .agg(
            F.expr("count(value) AS value_count"),
            F.percentile_approx("value", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "at"
            ),
        )
        .where("value_count > 0")
        .selectExpr(
            "line", "measure", "value_count", "at[0] p50", "at[1] p90", "at[2] p99"
        )
    )


def approx_frequent_materials(
    spark: SparkSession, data_dir: Inputs, share: float = 0.01
) -> DataFrame:
    """Estimate the most frequent materials in each planning controller's order rows.

    Every material with at least ``share`` of a controller's rows is reported, and none with less
    than half of that. The sketch is sized for an error below a quarter of ``share``, so the
    threshold is set midway between the two bounds.
    """
    threshold = 0.75 * share
    top_k = int(2 / share)
    max_items_tracked = int(16 / share)
    return (
        Tables(spark, data_dir)
        .open_orders.where("mrp_controller IS NOT NULL AND mat_number IS NOT NULL")
        .groupBy("mrp_controller")
        .agg(
            F.expr(
                f"approx_top_k(mat_number, {top_k}, {max_items_tracked}) AS leaders"
            ),
            F.expr("count(*) AS controller_rows"),
        )
        .select(
            "mrp_controller",
            F.inline("leaders").alias("mat_number", "estimated_rows"),
            "controller_rows",
        )
        .where(F.col("estimated_rows") >= threshold * F.col("controller_rows"))
    )
