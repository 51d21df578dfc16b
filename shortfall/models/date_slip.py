"""Predict which new order items will have their requested date postponed within a week."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shortfall.operators.timelines import earliest_snapshot_value
from shortfall.plans.production import ProductionPlan
from shortfall.sources.tables import Inputs
from shortfall.storage import checkpoint
from shortfall.vocabulary import ORDER_KEYS

WINDOW_DAYS = 7

_CATEGORICAL_COLUMNS = ("mrp_controller", "special_stock_indicator")
# Inverse variance of the prior on each coefficient; it keeps rare controllers near the average.
_PRIOR_PRECISION = 2.0


def predict_date_slip(
    spark: SparkSession, data_dir: Inputs, cutoff: date = date(2026, 6, 15)
) -> DataFrame:
    """Train on snapshots up to ``cutoff`` and score the items first seen after it.

    ``postponed`` is the actual outcome within one week, or null if that week is incomplete.
    """
    plan = ProductionPlan.from_folder(spark, data_dir)
    return score_new_items(
        plan.prepared, cutoff, latest=max(plan.calendar, default=cutoff)
    )


def score_new_items(
    prepared_orders: DataFrame, cutoff: date, latest: date
) -> DataFrame:
    """Score new items by logistic regression on their initial controller, class, size and notice.

    The training set includes items observed for less than a week before the cutoff and the backlog
    in the earliest export; dedicated features control for their lower slip rates.
    ``latest`` is the date of the most recent export.
    """
    items = checkpoint(_get_first_observations(prepared_orders))
    first_seen = F.col("first_seen")
    slipped_on = F.col("slipped_on")
    week_end = F.date_add(first_seen, WINDOW_DAYS)
    is_training = first_seen < cutoff
    label = (slipped_on <= F.least(week_end, F.lit(cutoff))).eqNullSafe(True)
    earliest_date, n_examples, n_positives = items.agg(
        F.min(first_seen), F.count_if(is_training), F.count_if(is_training & label)
    ).first()

    new_items = items.where(first_seen > cutoff)
    if 0 < n_positives < n_examples:
        observed_days = F.least(
            F.datediff(F.lit(cutoff), first_seen), F.lit(WINDOW_DAYS)
        )
        training_items = _with_features(
            items.where(is_training), observed_days, first_seen == earliest_date
        )
        model = LogisticRegression(
            regParam=_PRIOR_PRECISION / n_examples,
            standardization=False,
            maxIter=50,
            tol=1e-3,
        ).fit(training_items.withColumn("label", label.cast("double")))
        new_items = model.transform(
            _with_features(new_items, F.lit(WINDOW_DAYS), F.lit(False))
        )
        probability = F.unwrap_udt("probability")["values"][1]
    else:
        probability = F.lit((n_positives + 1) / (n_examples + 2))

    return new_items.select(
        *ORDER_KEYS,
        first_seen,
        F.when(week_end <= latest, (slipped_on <= week_end).eqNullSafe(True)).alias(
            "postponed"
        ),
        F.round(probability, 6).alias("slip_probability"),
    )


def _get_first_observations(prepared_orders: DataFrame) -> DataFrame:
    """Return each item's initial values and the first snapshot with a later requested date."""
    daily_orders = (
        prepared_orders.groupBy(*ORDER_KEYS, "snapshot_date")
        .agg(
            F.expr("min(dispatch_date_original) AS requested"),
            F.sum("orders_quantity").cast("double").alias("quantity"),
            # Hash strings to integers to avoid a sort-based aggregation.
            *[F.expr(f"min(hash({name})) AS {name}") for name in _CATEGORICAL_COLUMNS],
        )
        .where("requested IS NOT NULL")
    )
    initial_requested_date = F.first("requested").over(
        Window.partitionBy(*ORDER_KEYS).orderBy("snapshot_date")
    )
    return (
        daily_orders.withColumn("is_later", F.col("requested") > initial_requested_date)
        .groupBy(*ORDER_KEYS)
        .agg(
            F.expr("min(snapshot_date) AS first_seen"),
            F.expr("min(snapshot_date) FILTER (WHERE is_later) AS slipped_on"),
            *[
                earliest_snapshot_value(name).alias(name)
                for name in ("requested", "quantity", *_CATEGORICAL_COLUMNS)
            ],
        )
    )


def _with_features(
    items: DataFrame, observed_days: Column, is_backlog: Column
) -> DataFrame:
    notice_days = F.least(
        F.greatest(F.datediff("requested", "first_seen"), F.lit(0)), F.lit(30)
    )
    backlog = is_backlog.cast("double")
    numeric_features = {
        "size": F.log1p(F.greatest("quantity", F.lit(0.0))),
        "notice": F.log1p(notice_days) * (1 - backlog),
        "backlog": backlog,
        "backlog_notice": F.log1p(notice_days) * backlog,
        "watched": F.log(observed_days / WINDOW_DAYS),
    }
    # Feature hashing needs no vocabulary, so unseen and missing categories need no special case.
    hasher = FeatureHasher(
        numFeatures=2**13,
        inputCols=[*_CATEGORICAL_COLUMNS, *numeric_features],
        categoricalCols=list(_CATEGORICAL_COLUMNS),
        outputCol="features",
    )
    return hasher.transform(items.withColumns(numeric_features))
