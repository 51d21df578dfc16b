"""Co-locate rows that share a stock holder using a single shuffle.

Daily exports are highly repetitive. Partitioning by date scatters the repeated rows, whereas
partitioning by month keeps them together, so they compress well. Aggregating by pool and joining
to supply then need no further shuffle. Skewed materials, which exceed the per-task row limit, are
routed to a separate transform that splits them across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shortfall.operators.joins import join_within_groups, with_month

# The columns ``gather`` repartitions by. A grouping that includes all of them needs no shuffle.
PARTITION_KEYS = ("mat_number", "holder", "holder_position", "_month")

_ROWS_PER_TASK = 500_000
_MAX_SKEWED_MATERIALS = 1_000
_BUCKETS_PER_TASK = 4
# Partition counts reflect compressed bytes rather than rows, so use extra buckets as a margin.
_BUCKETS_PER_PARTITION = 16
_MAX_BUCKETS = 65_536

type Route = Callable[..., DataFrame]


@dataclass(frozen=True)
class PartitioningPlan:
    """The number of ``tasks`` to use and the skewed materials (``busy``) too large for one task.

    The plan only controls how rows are distributed. It does not affect results.
    """

    tasks: int
    busy: frozenset[str] = frozenset()

    @classmethod
    def of(cls, *tables: DataFrame, partitions: int | None = None) -> PartitioningPlan:
        """Build a plan from the row counts of tables with a ``mat_number`` column.

        At most 1,000 materials are marked as skewed. Any beyond that cap has under 0.1% of the rows.
        By default, one pass counts all rows to choose the number of buckets, and a second counts
        rows per bucket. If a suitable number of shuffle ``partitions`` is given, it determines the
        number of buckets, and a single pass yields both counts. The plan is the same either way.
        """
        materials_df = reduce(
            DataFrame.union, [table.select("mat_number") for table in tables]
        )
        parallelism = materials_df.sparkSession.sparkContext.defaultParallelism
        if partitions is None:
            num_tasks = max(
                parallelism, math.ceil(materials_df.count() / _ROWS_PER_TASK)
            )
            buckets, bucket_counts = (
                min(_BUCKETS_PER_TASK * num_tasks, _MAX_BUCKETS),
                None,
            )
        else:
            buckets = min(_BUCKETS_PER_PARTITION * partitions, _MAX_BUCKETS)
            bucket_counts = _count_rows_per_bucket(materials_df, buckets).collect()
            num_tasks = max(
                parallelism,
                math.ceil(sum(count for _, count in bucket_counts) / _ROWS_PER_TASK),
            )
        skewed_materials = (
            _filter_oversized_buckets(materials_df, buckets, bucket_counts)
            .groupBy("mat_number")
            .count()
            .where(f"count > {_ROWS_PER_TASK} AND mat_number IS NOT NULL")
            .orderBy(F.desc("count"))
            .take(_MAX_SKEWED_MATERIALS)
        )
        return cls(num_tasks, frozenset(row.mat_number for row in skewed_materials))

    def with_busy(self, materials: Iterable[str]) -> PartitioningPlan:
        """Return a copy of the plan with ``materials`` also marked as skewed."""
        return replace(self, busy=self.busy.union(materials) - {None})

    def route(
        self, default_transform: Route, skew_transform: Route, *tables: DataFrame
    ) -> DataFrame:
        """Apply ``skew_transform`` to skewed materials and ``default_transform`` to the rest, then union."""
        if not self.busy:
            return default_transform(*tables)
        material = F.col("mat_number")
        is_skewed = material.isin(sorted(self.busy))
        non_skewed_df = default_transform(
            *[table.where(material.isNull() | ~is_skewed) for table in tables]
        )
        return non_skewed_df.unionByName(
            skew_transform(*[table.where(is_skewed) for table in tables])
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by ``PARTITION_KEYS``. It must already have the stock holder columns.

        The partition count is explicit, as Spark would otherwise coalesce these highly compressed partitions.
        """
        return with_month(df).repartition(self.tasks, *PARTITION_KEYS)


def _bucket_expr(buckets: int) -> str:
    return f"pmod(hash(mat_number), {buckets})"


def _count_rows_per_bucket(df: DataFrame, buckets: int) -> DataFrame:
    return df.groupBy(F.expr(f"{_bucket_expr(buckets)} AS bucket")).count()


def _filter_oversized_buckets(
    df: DataFrame, buckets: int, bucket_counts: list[Row] | None = None
) -> DataFrame:
    """Return the rows whose material hash bucket exceeds the per-task row limit.

    Only these buckets can contain a skewed material. Counting every material would shuffle more
    rows as cardinality grows, because map-side aggregation becomes less effective.
    Pass ``bucket_counts`` to reuse per-bucket row counts that have already been collected.
    """
    if bucket_counts is None:
        bucket_counts = (
            _count_rows_per_bucket(df, buckets)
            .where(f"count > {_ROWS_PER_TASK}")
            .collect()
        )
    oversized_ids = ", ".join(
        str(bucket) for bucket, count in bucket_counts if count > _ROWS_PER_TASK
    )
    return df.where(
        f"{_bucket_expr(buckets)} IN ({oversized_ids})" if oversized_ids else "false"
    )


def with_partition_keys(*keys: str) -> list[str]:
    """Append any missing partition keys to ``keys``, so grouping after ``gather`` needs no shuffle."""
    return list(dict.fromkeys([*keys, *PARTITION_KEYS]))


def join_copartitioned(
    df: DataFrame, supply: DataFrame, keys: Iterable[str]
) -> DataFrame:
    """Left-join two DataFrames co-partitioned by ``gather`` on ``keys``, without a shuffle."""
    return join_within_groups(
        df,
        supply,
        PARTITION_KEYS,
        [key for key in keys if key not in PARTITION_KEYS],
        "left",
    )
