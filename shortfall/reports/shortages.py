"""Breakdown and trend reports for the shortage KPIs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shortfall.functions.quantities import total
from shortfall.operators.netting import netting_total, weight_by_copies
from shortfall.operators.snapshots import explode_snapshot_pairs, with_snapshot_index
from shortfall.plans.production import ProductionPlan
from shortfall.sources.tables import Inputs
from shortfall.vocabulary import GENERAL_STOCK, shortage_column

_PRODUCT_KEYS = ("line", "mat_number", "delivery_plant")


def kpi_trend(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Report line KPIs with the change since the last run, 7-day average and department rank."""
    kpis = ProductionPlan.from_folder(spark, data_dir, horizons=[3]).kpis
    line_window = Window.partitionBy("line").orderBy(F.unix_date("snapshot_date"))
    department_window = Window.partitionBy("snapshot_date", "department")
    total_level = F.col("orders_level_all")
    urgent_level = F.col("orders_level_gr_c_3")
    return kpis.drop("orders_level_gr_c").withColumns(
        {
            "change_all": total_level - F.lag(total_level).over(line_window),
            "change_gr_c_3": urgent_level - F.lag(urgent_level).over(line_window),
            "week_average_all": F.avg(total_level).over(
                line_window.rangeBetween(-6, 0)
            ),
            "department_rank": F.rank().over(
                department_window.orderBy(total_level.desc())
            ),
        }
    )


def top_shortages(
    spark: SparkSession, data_dir: Inputs, horizon: int = 5, top_n: int = 10
) -> DataFrame:
    """Report the largest material shortages per line and day, with their share of the total."""
    netting = ProductionPlan.from_folder(spark, data_dir, [horizon]).netting
    group_keys = ["snapshot_date", "line"]
    shortage_col = shortage_column(horizon)
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("shortage"), "mat_number"
    )
    # Compute the line total as a subtotal row with a null material, which ranks first. A window
    # sum would prevent Spark from applying the top-N limit within each task before the shuffle.
    return (
        netting.where(f"{shortage_col} > 0")
        .groupingSets(
            [group_keys, [*group_keys, "mat_number"]], *group_keys, "mat_number"
        )
        .agg(netting_total(shortage_col, "shortage"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n + 1)
        .withColumn("line_shortage", F.first("shortage").over(rank_window))
        .where("place > 1")
        .selectExpr(
            *group_keys,
            "place - 1 AS shortage_rank",
            "mat_number",
            "shortage",
            "double(shortage) / double(line_shortage) AS share",
        )
    )


def shortage_rollup(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Roll up daily quantities to produce by department, line, plant and stock class.

    ``depth`` is the number of these four dimensions that a row is grouped by.
    """
    netting = ProductionPlan.from_folder(spark, data_dir, horizons=()).netting
    dimensions = ["department", "line", "delivery_plant", "stock_class"]
    counts = ["netting_rows", "short_rows"]
    amounts = ["to_be_produced_all", "to_be_produced_gr_c"]
    is_general = F.col("special_stock_indicator") == GENERAL_STOCK
    base_totals = (
        netting.withColumn(
            "stock_class", F.when(is_general, "general").otherwise("special")
        )
        .groupBy("snapshot_date", *dimensions)
        .agg(
            F.expr("sum(copies) AS netting_rows"),
            F.expr("sum(if(to_be_produced_all > 0, copies, 0)) AS short_rows"),
            *[netting_total(name) for name in amounts],
        )
    )
    return (
        base_totals.rollup("snapshot_date", *dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
            *[F.sum(name).alias(name) for name in counts],
            *[total(name) for name in amounts],
        )
        .where("depth >= 0")
        .select("snapshot_date", "depth", *dimensions, *counts, *amounts)
    )


def shortage_changes(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Report shortage changes between consecutive snapshots, per line and product.

    Each row includes the changes in orders, safety stock, stock and transit.
    """
    plan = ProductionPlan.from_folder(spark, data_dir, horizons=())
    change_cols = {
        "shortage_change": "to_be_produced_all",
        "orders_change": "orders_quantity",
        "safety_change": "safety_stock",
        "stock_change": "stock_quantity",
        "transit_change": "transit_quantity",
    }

    def compute_deltas(netting: DataFrame, stock_keys: Sequence[str]) -> DataFrame:
        """Compute snapshot deltas per stock key. Unchanged keys add nothing and are dropped."""
        keys = list(dict.fromkeys(["snapshot_date", *_PRODUCT_KEYS, *stock_keys]))
        amounts = netting.selectExpr(
            *keys,
            *[
                f"{weight_by_copies(col)} AS {name}"
                for name, col in change_cols.items()
            ],
        )
        return (
            explode_snapshot_pairs(amounts, plan.calendar)
            .groupBy(*keys)
            .agg(
                *[total(f"if(is_later, {name}, -{name})", name) for name in change_cols]
            )
            .where(" OR ".join(f"{name} <> 0" for name in change_cols))
            .select("snapshot_date", *_PRODUCT_KEYS, *change_cols)
        )

    return (
        plan.condensed_netting(compute_deltas)
        .groupBy("snapshot_date", *_PRODUCT_KEYS)
        .agg(*map(total, change_cols))
        .where("shortage_change <> 0")
    )


def shortage_streaks(
    spark: SparkSession, data_dir: Inputs, horizon: int = 3
) -> DataFrame:
    """Return one row per streak of consecutive snapshots where a product has an urgent shortage."""
    plan = ProductionPlan.from_folder(spark, data_dir, [horizon])
    shortage_col = shortage_column(horizon)
    daily_shortages = (
        plan.netting.where(f"{shortage_col} > 0")
        .groupBy("snapshot_date", *_PRODUCT_KEYS)
        .agg(netting_total(shortage_col, "shortage"))
    )
    # Gaps and islands: the snapshot index minus the row number is constant within a streak.
    window = Window.partitionBy("mat_number", "delivery_plant", "line").orderBy(
        "snapshot_date"
    )
    return (
        with_snapshot_index(daily_shortages, plan.calendar)
        .withColumn("run", F.col("snapshot_index") - F.row_number().over(window))
        .groupBy(*_PRODUCT_KEYS, "run")
        .agg(
            F.expr("min(snapshot_date) AS first_date"),
            F.expr("max(snapshot_date) AS last_date"),
            F.count("*").cast("int").alias("snapshots"),
            F.expr("max(shortage) AS peak_shortage"),
            F.bool_or(F.col("next_snapshot").isNull()).alias("ongoing"),
        )
        .drop("run")
    )
