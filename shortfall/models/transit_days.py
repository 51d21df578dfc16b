"""Predict the transit time of new shipments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shortfall.operators.joins import broadcast_if_small, materialize_for_join
from shortfall.operators.timelines import SHIPMENT_KEYS, summarise_shipments
from shortfall.sources.tables import Inputs, Tables
from shortfall.storage import write_out

# Grouping keys for comparable trips, from most to least specific, each with the minimum number
# of trips required to use its estimate.
_PEER_GROUPS = (
    (("export_site", "plant", "weekday"), 40),
    (("export_site", "plant"), 3),
    ((), 1),
)
_FEATURES = _PEER_GROUPS[0][0]


def predict_transit_days(
    spark: SparkSession, data_dir: Inputs, cutoff: date = date(2026, 6, 15)
) -> DataFrame:
    """Return predicted and actual transit days for completed trips that began after ``cutoff``.

    Netting assumes goods in transit are available immediately; this measures the actual delay.
    """
    in_transit = Tables(spark, data_dir).in_transit
    medians = fit_transit_medians(in_transit.where(F.col("snapshot_date") <= cutoff))
    completed_trips = summarise_shipments(in_transit).where(
        ~F.col("still_open") & (F.col("first_seen") > cutoff)
    )
    return with_predicted_days(completed_trips, medians).select(
        *SHIPMENT_KEYS, "first_seen", "dwell_days", "predicted_days"
    )


def get_trips_with_known_start(in_transit: DataFrame) -> DataFrame:
    """Return shipments with a known start date, excluding those in a site's earliest export."""
    earliest_snapshots = in_transit.groupBy("export_site").agg(
        F.expr("min(snapshot_date) AS earliest")
    )
    trips = summarise_shipments(in_transit).join(
        materialize_for_join(earliest_snapshots), "export_site"
    )
    return trips.where("first_seen > earliest")


def fit_transit_medians(in_transit: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier median transit time for each peer group.

    Trips still in transit are right-censored at their current duration. Excluding them would
    underestimate transit times on slow routes.
    """
    duration_counts = (
        get_trips_with_known_start(in_transit)
        .withColumn("weekday", F.weekday("first_seen"))
        .groupingSets(
            [[*keys, "dwell_days"] for keys, _ in _PEER_GROUPS],
            *_FEATURES,
            "dwell_days",
        )
        .agg(
            (len(_FEATURES) - F.bit_count(F.grouping_id())).alias("keys_used"),
            F.expr("count(*) AS trips"),
            F.count_if(~F.col("still_open")).alias("ended"),
        )
    )
    group_keys = ["keys_used", *_FEATURES]
    duration_window = Window.partitionBy(*group_keys).orderBy("dwell_days")
    n_longer_trips = F.sum("trips").over(
        duration_window.rowsBetween(1, Window.unboundedFollowing)
    )
    hazard = F.try_divide(
        "ended", F.col("ended") + F.coalesce(n_longer_trips, F.lit(0))
    )
    return write_out(
        duration_counts.withColumn("goes_on", 1 - F.coalesce(hazard, F.lit(0.0)))
        .withColumn("under_way", F.product("goes_on").over(duration_window))
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(trips) AS trips"),
            F.coalesce(
                F.expr("min(dwell_days) FILTER (WHERE under_way <= 0.5)"),
                F.max("dwell_days"),
            ).alias("median_days"),
        )
    )


def with_predicted_days(trips: DataFrame, medians: DataFrame) -> DataFrame:
    """Add ``predicted_days``: the median of the most specific peer group with enough trips."""
    scored = trips.withColumn("weekday", F.weekday("first_seen"))
    estimates = []
    for keys, min_trips in _PEER_GROUPS:
        eligible_medians = medians.where(
            (F.col("keys_used") == len(keys)) & (F.col("trips") >= min_trips)
        )
        if keys:
            median_column = f"median_by_{keys[-1]}"
            group_medians = eligible_medians.selectExpr(
                *keys, f"median_days AS {median_column}"
            )
            scored = scored.join(broadcast_if_small(group_medians), list(keys), "left")
            estimates.append(F.col(median_column))
        else:
            estimates.append(eligible_medians.select("median_days").scalar())
    predicted_days = F.coalesce(*estimates, F.lit(1)).cast("double")
    return scored.select(*trips.columns, predicted_days.alias("predicted_days"))
