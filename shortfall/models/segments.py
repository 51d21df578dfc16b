"""Cluster materials by ordering behaviour to decide which ones to stock."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.plans.production import ProductionPlan
from shortfall.sources.tables import Inputs
from shortfall.storage import checkpoint
from shortfall.vocabulary import GENERAL_STOCK, ORDER_KEYS

_FEATURE_EXPRS = ("log1p(item_count)", "log1p(mean_quantity)", "special_share")
_SEEDS = range(5)


def segment_materials(
    spark: SparkSession, data_dir: Inputs, segments: int = 5
) -> DataFrame:
    """Return each material's ordering behaviour and its k-means ``segment``.

    The features are item count, mean quantity and make-to-order share, each standardised.
    Segments are numbered from the least to the most frequently ordered.
    """
    prepared_orders = ProductionPlan.from_folder(spark, data_dir).prepared
    return with_segment(checkpoint(ordering_behaviour(prepared_orders)), segments)


def ordering_behaviour(prepared_orders: DataFrame) -> DataFrame:
    """Compute item count, mean quantity and make-to-order share per material, for quantities > 0."""
    return (
        prepared_orders.where("orders_quantity > 0")
        .groupBy("mat_number", *ORDER_KEYS)
        .agg(
            F.expr("count(*) AS order_rows"),
            F.expr("sum(orders_quantity) AS quantity"),
            F.count_if(F.col("special_stock_indicator") != GENERAL_STOCK).alias(
                "special_rows"
            ),
        )
        .groupBy("mat_number")
        .agg(
            F.expr("count(*) AS item_count"),
            F.expr("double(sum(quantity)) / sum(order_rows) AS mean_quantity"),
            F.expr("sum(special_rows) / sum(order_rows) AS special_share"),
        )
    )


def with_segment(materials: DataFrame, segments: int) -> DataFrame:
    """Add a ``segment`` column to the output of ``ordering_behaviour``."""
    feature_stats = materials.selectExpr(
        *[
            f"struct(avg({feature}), stddev_pop({feature}))"
            for feature in _FEATURE_EXPRS
        ]
    ).first()
    scaled_features = [
        (F.expr(feature) - mean) / stddev
        for feature, (mean, stddev) in zip(_FEATURE_EXPRS, feature_stats)
        if stddev and stddev > 1e-12
    ]
    if not scaled_features:
        return materials.withColumn("segment", F.lit(0))

    points = materials.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = _fit_kmeans(points, segments)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(points).select(
        *materials.columns, F.get(segment_ids, "prediction").alias("segment")
    )


def _fit_kmeans(points: DataFrame, segments: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed in the rare case that a cluster is empty."""
    for seed in _SEEDS:
        model = KMeans(k=segments, seed=seed, maxIter=100, tol=0.01).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == segments:
            break
    return model
