"""Build an SCD Type 2 history of order items from the daily order snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from shortfall.operators.snapshots import get_snapshot_dates, with_snapshot_index
from shortfall.operators.timelines import (
    aggregate_item_snapshots,
    latest_snapshot_value,
)
from shortfall.sinks.merged import MergedTable
from shortfall.sources.schemas import build_schema
from shortfall.vocabulary import ORDER_KEYS, TOTAL_TYPE

_TRACKED_COLUMNS = ("orders_quantity", "requested_date")
_VERSIONS_SCHEMA = build_schema(
    *ORDER_KEYS,
    ("valid_from", DateType()),
    ("valid_to", DateType()),
    ("orders_quantity", TOTAL_TYPE),
    ("requested_date", DateType()),
)


class ItemVersions:
    """One row per order item and run of consecutive snapshots with the same quantity and date.

    ``valid_to`` is the first snapshot date after the run, or null for the current version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = MergedTable(
            spark, path, _VERSIONS_SCHEMA, [*ORDER_KEYS, "valid_from"]
        )

    def build(self, open_orders: DataFrame) -> None:
        """Backfill an empty table from the full snapshot archive in one pass."""
        if not self.table.read().isEmpty():
            raise FileExistsError(
                f"There are item versions at {self.table.path} already"
            )
        # Gaps and islands: snapshot index minus row number is constant within a run.
        state_window = Window.partitionBy(*ORDER_KEYS, *_TRACKED_COLUMNS).orderBy(
            "snapshot_date"
        )
        self.table.upsert(
            with_snapshot_index(
                aggregate_item_snapshots(open_orders), get_snapshot_dates(open_orders)
            )
            .withColumn(
                "run", F.col("snapshot_index") - F.row_number().over(state_window)
            )
            .groupBy(*ORDER_KEYS, *_TRACKED_COLUMNS, "run")
            .agg(
                F.expr("min(snapshot_date) AS valid_from"),
                latest_snapshot_value("next_snapshot").alias("valid_to"),
            )
        )

    def merge(self, open_orders: DataFrame, day: date) -> None:
        """Merge the snapshot for ``day``, closing outdated versions and inserting new ones.

        Re-merging the latest day is a no-op unless its rows have changed, for example due to
        late-arriving data, in which case that day's versions are corrected.

        Raises:
            FileNotFoundError: ``day`` has no rows; merging it would close every item.
            ValueError: The table already contains changes from a later day.
        """
        merge_date = F.lit(day)
        daily_orders = open_orders.where(F.col("snapshot_date") == merge_date)
        if daily_orders.isEmpty():
            raise FileNotFoundError(f"There is no order export for {day}")
        existing = self.table.read()
        (latest_date,) = existing.agg(
            F.max(F.greatest("valid_from", "valid_to"))
        ).first()
        if latest_date is not None and latest_date > day:
            raise ValueError(
                f"Cannot merge {day} into versions that reach {latest_date}"
            )

        version = F.struct("valid_from", "valid_to", *_TRACKED_COLUMNS)
        candidates = existing.where(
            F.col("valid_to").isNull() | (F.col("valid_to") == merge_date)
        )
        snapshot = aggregate_item_snapshots(daily_orders).withColumn(
            "exported", F.lit(True)
        )
        is_prior = F.col("valid_from") < merge_date
        is_existing = F.col("exported").isNull()
        items = (
            candidates.unionByName(
                snapshot.withColumnRenamed("snapshot_date", "valid_from"),
                allowMissingColumns=True,
            )
            .groupBy(*ORDER_KEYS)
            .agg(
                F.max(F.when(is_prior, version)).alias("earlier"),
                F.max(F.when(is_existing & ~is_prior, version)).alias("merged"),
                F.max(F.when(~is_existing, version)).alias("seen"),
            )
        )

        prior = F.col("earlier")
        merged = F.col("merged")
        incoming = F.col("seen")
        unchanged = F.expr(
            " AND ".join(f"earlier.{name} <=> seen.{name}" for name in _TRACKED_COLUMNS)
        )
        prior_after = prior.withField("valid_to", F.when(~unchanged, merge_date))
        # Soft-delete a version wrongly inserted by a previous merge of the same day by setting
        # valid_to equal to valid_from.
        merged_after = F.coalesce(
            F.when(~unchanged, incoming), merged.withField("valid_to", merge_date)
        )
        changed_versions = [
            F.when(~after.eqNullSafe(before), after)
            for before, after in ((prior, prior_after), (merged, merged_after))
        ]
        changes = items.select(*ORDER_KEYS, F.inline(F.array(*changed_versions)))
        self.table.upsert(changes.where("valid_from IS NOT NULL"))

    def read(self) -> DataFrame:
        """Return all versions except soft-deleted ones. An item's periods never overlap."""
        return self.table.read().where("valid_to IS DISTINCT FROM valid_from")
