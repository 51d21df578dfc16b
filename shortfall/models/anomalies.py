"""Flag order rows that would distort the KPIs, such as mistyped quantities."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.operators.joins import skew_join
from shortfall.plans.production import ProductionPlan
from shortfall.sources.tables import Inputs
from shortfall.storage import checkpoint
from shortfall.vocabulary import ORDER_KEYS

# Prior weights: the number of orders a material or receiver needs to outweigh the global average.
_PRIOR_LEVEL_ORDERS = 1
_PRIOR_RECEIVER_ORDERS = 5
_PRIOR_SPREAD_ORDERS = 20

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Lower bound on the spread (natural log), even for a material with a constant order quantity.
_MIN_SPREAD = 0.4


def detect_order_anomalies(
    spark: SparkSession, data_dir: Inputs, threshold: float = 4.0
) -> DataFrame:
    """Return the anomalous order rows from all exports, each with a ``reason``.

    ``too_large`` and ``too_small`` quantities are more than ``threshold`` standard deviations
    (``score``) from the ``expected_quantity`` for their material and receiver, and shift demand by
    ``excess_quantity``. The other reasons are ``unreadable_quantity``, ``negative_quantity``,
    ``far_off_date`` and ``unreadable_date``; rows without a date are excluded from every horizon.
    """
    return flag_anomalies(ProductionPlan.from_folder(spark, data_dir).orders, threshold)


def flag_anomalies(orders: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Apply the ``detect_order_anomalies`` checks to any DataFrame of typed order rows."""
    # Coalesce null materials and receivers to an empty string so that they form their own group.
    keyed_orders = orders.selectExpr(
        "*",
        "coalesce(mat_number, '') AS material",
        "coalesce(receiver, '') AS customer",
        "abs(datediff(dispatch_date_original, snapshot_date)) AS days_away",
    )
    join_keys = ["material", "customer", "orders_quantity"]
    # Open items are exported daily. Deduplicate them so a repeated error cannot bias the baseline.
    items = checkpoint(
        keyed_orders.groupBy(*ORDER_KEYS, *join_keys)
        .agg(F.expr("max(days_away) AS days_away"))
        .drop(*ORDER_KEYS)
    )
    outliers = (
        score_quantities(items.where("orders_quantity > 0"))
        .where(F.abs("score") > threshold)
        .select(*join_keys, "expected_quantity", "score")
        .distinct()
    )
    days_away_threshold = items.agg(
        F.greatest(10 * F.percentile("days_away", 0.9), F.lit(365.0))
    )
    quantity = F.col("orders_quantity")
    score = F.col("score")
    reason = (
        F.when(quantity.isNull(), "unreadable_quantity")
        .when(quantity < 0, "negative_quantity")
        .when(score > 0, "too_large")
        .when(score < 0, "too_small")
        .when(F.col("dispatch_date_original").isNull(), "unreadable_date")
        .when(F.col("days_away") > days_away_threshold.scalar(), "far_off_date")
    )
    return (
        skew_join(keyed_orders, outliers, join_keys, "left")
        .select(
            "snapshot_date",
            *ORDER_KEYS,
            "mat_number",
            "receiver",
            quantity,
            "dispatch_date_original",
            reason.alias("reason"),
            F.round("expected_quantity", 3).alias("expected_quantity"),
            F.round(quantity - F.col("expected_quantity"), 3).alias("excess_quantity"),
            F.round(score, 2).alias("score"),
        )
        .where(F.col("reason").isNotNull())
    )


def score_quantities(items: DataFrame) -> DataFrame:
    """Add each item's ``expected_quantity`` and its deviation as a robust z-score (``score``).

    The log quantity is modelled as a global baseline plus a ``material`` effect and a
    ``customer`` effect. Effects are estimated with medians, which makes them robust to outliers.
    """
    log_quantity = F.log("orders_quantity")
    centred = items.withColumn(
        "rest", log_quantity - items.agg(F.median(_quantize_log(log_quantity))).scalar()
    )
    residuals = checkpoint(
        _subtract_group_effect(
            checkpoint(
                _subtract_group_effect(centred, "material", _PRIOR_LEVEL_ORDERS)
            ),
            "customer",
            _PRIOR_RECEIVER_ORDERS,
        )
    )
    residual = F.col("rest")
    n_orders = F.col("orders")
    quartiles = F.percentile(_quantize_log(residual), [0.25, 0.75])
    spread = (quartiles[1] - quartiles[0]) / _NORMAL_IQR
    material_stats = residuals.groupBy("material").agg(
        spread.alias("spread"), F.expr("count(*) AS orders")
    )
    smoothed_spread = (
        n_orders * F.col("spread")
        + _PRIOR_SPREAD_ORDERS * residuals.agg(spread).scalar()
    ) / (n_orders + _PRIOR_SPREAD_ORDERS)
    return skew_join(residuals, material_stats, ["material"]).select(
        *items.columns,
        F.exp(log_quantity - residual).alias("expected_quantity"),
        (residual / F.greatest(smoothed_spread, F.lit(_MIN_SPREAD))).alias("score"),
    )


def _subtract_group_effect(items: DataFrame, key: str, prior_orders: int) -> DataFrame:
    """Subtract the per-``key`` median from ``rest``, shrinking it towards zero for small groups."""
    n_orders = F.count("*")
    effect = (
        F.median(_quantize_log(F.col("rest"))) * n_orders / (n_orders + prior_orders)
    )
    return (
        skew_join(items, items.groupBy(key).agg(effect.alias("effect")), [key])
        .withColumn("rest", F.col("rest") - F.col("effect"))
        .drop("effect")
    )


def _quantize_log(log_value: Column) -> Column:
    """Round to 2% steps so that exact quantiles need at most a few thousand counters per group."""
    return F.rint(log_value * 50) / 50
