"""A crash-safe, merge-on-read Parquet table optimized for small upserts."""

import re
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shortfall.operators.joins import (
    broadcast_if_small,
    semi_join,
    skew_join,
    filter_to_range,
)
from shortfall.sources.schemas import empty_dataframe
from shortfall.storage import checkpoint, list_entries, make_empty_file

_COMPLETE = "_COMPLETE"
_VERSION_NAME = re.compile(r"(\d+)-(full|changes)")


class _Version(NamedTuple):
    number: int
    kind: str

    def __str__(self) -> str:
        return f"{self.number:08d}-{self.kind}"


class MergedTable:
    """A table stored as versioned folders at ``path``: a full snapshot plus one delta per upsert.

    Each key resolves to its rows in the latest version that contains it. Files are immutable, and
    a version is visible only once its commit marker exists. After ``max_changes`` deltas, the next
    upsert compacts into a new full snapshot; older versions are no longer read and may be expired.

    Concurrent writers are not supported. The ``keys`` columns must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        max_changes: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.max_changes = max_changes

    def read(self) -> DataFrame:
        """Read the current table state. Later upserts do not affect the returned DataFrame."""
        return self._resolve([self._rows_of(version) for version in self._current()])

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read a superset of the rows matching the keys in ``df``, pruning by key range."""
        return filter_to_range(self.read(), df, self.keys[0])

    def upsert(self, df: DataFrame) -> None:
        """Insert ``df``, replacing all existing rows with matching keys. Idempotent."""
        df = checkpoint(df.select(*self.schema.names))
        if df.isEmpty():
            return
        active_versions = self._current()
        if 0 < len(active_versions) <= self.max_changes:
            self._commit(df, "changes")
        else:
            # Sort by key so that merges can skip most of the table using Parquet statistics.
            compacted_df = self._resolve([*map(self._rows_of, active_versions), df])
            self._commit(compacted_df.orderBy(*self.keys), "full")

    def _resolve(self, version_dfs: list[DataFrame]) -> DataFrame:
        # Versions must be ordered from oldest to newest.
        if len(version_dfs) < 2:
            return (
                version_dfs[0]
                if version_dfs
                else empty_dataframe(self.spark, self.schema)
            )
        base_df, *delta_dfs = version_dfs
        changes_df = reduce(
            DataFrame.union,
            [df.withColumn("_age", F.lit(-i)) for i, df in enumerate(delta_dfs)],
        )
        latest_keys = changes_df.groupBy(*self.keys).agg(F.min("_age").alias("_age"))
        changed_df = semi_join(changes_df, latest_keys, [*self.keys, "_age"]).drop(
            "_age"
        )
        unchanged_df = skew_join(
            base_df, broadcast_if_small(latest_keys), self.keys, "left_anti"
        )
        return unchanged_df.unionByName(changed_df).select(*self.schema.names)

    def _commit(self, df: DataFrame, kind: str) -> None:
        """Commit a new version, numbered after any incomplete versions left by a crash."""
        version_numbers = [version.number for version in self._versions("[!._]*")]
        version_dir = (
            f"{self.path}/{_Version(max(version_numbers, default=0) + 1, kind)}"
        )
        df.write.parquet(version_dir)
        make_empty_file(self.spark, f"{version_dir}/{_COMPLETE}")

    def _current(self) -> list[_Version]:
        committed = self._versions(f"*/{_COMPLETE}")
        snapshot_indices = [
            i for i, version in enumerate(committed) if version.kind == "full"
        ]
        return committed[max(snapshot_indices, default=0) :]

    def _versions(self, pattern: str) -> list[_Version]:
        names = [
            entry.split("/")[0]
            for entry in list_entries(self.spark, self.path, pattern)
        ]
        matches = list(map(_VERSION_NAME.fullmatch, names))
        if not all(matches):
            raise FileExistsError(
                f"{self.path} holds more than the versions of a merged table"
            )
        return sorted(_Version(int(match[1]), match[2]) for match in matches)

    def _rows_of(self, version: _Version) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{version}")
