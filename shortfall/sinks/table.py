"""A partitioned Parquet table that supports appends and idempotent partition overwrites."""

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from shortfall.sources.schemas import empty_dataframe
from shortfall.storage import COMPACT_CODEC, count_entries, path_exists


class StoredTable:
    """A Parquet table at ``path``, partitioned by non-null columns.

    Spark stages every write and commits it after the last task, so a lost executor or a failed
    task leaves the table unchanged. Concurrent writers are not supported.

    Rows are rebalanced before writing, so small partitions produce one file and large ones are
    split across tasks. Use ``rebalance=False`` to skip this shuffle when the input is already
    grouped by partition, for example when it is read from daily files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *partition_by: str,
        rebalance: bool = True,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self.rebalance = rebalance

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return path_exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table. The explicit schema keeps partition values like ``0420`` as strings."""
        if not self.exists():
            return empty_dataframe(self.spark, self.schema)
        df = (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .selectExpr(*self._quoted())
        )
        # Spark writes empty strings to the null partition, so restore them on read.
        string_cols = [
            c for c in self.partition_by if self.schema[c].dataType == StringType()
        ]
        return df.fillna("", string_cols) if string_cols else df

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read only the top-level partitions whose values appear in ``df``."""
        partition_col = self.partition_by[0]
        partition_values = [
            value for (value,) in df.select(partition_col).distinct().collect()
        ]
        return self.read().where(F.col(partition_col).isin(partition_values))

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without modifying existing rows."""
        self._writer(df).mode("append").parquet(self.path)

    def replace_partitions(self, df: DataFrame) -> None:
        """Dynamically overwrite the partitions present in ``df``. Idempotent."""
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)

    def empty_partitions(self, partitions: Iterable[Sequence[object]]) -> None:
        """Truncate the given partitions, each identified by its partition values.

        This complements ``replace_partitions``, which cannot clear partitions absent from its input.
        """
        target_partitions = set(map(tuple, partitions))
        if not target_partitions:
            return
        top_level_values = [values[0] for values in target_partitions]
        existing_df = self.read().where(
            F.col(self.partition_by[0]).isin(top_level_values)
        )
        nonempty_partitions = (
            existing_df.select(*self.partition_by).distinct().collect()
        )
        for values in target_partitions & set(map(tuple, nonempty_partitions)):
            self._check_folder()
            view = f"stored_{uuid.uuid4().hex}"
            self.spark.read.schema(self.schema).parquet(self.path).createTempView(view)
            partition = ", ".join(f"{name} = :{name}" for name in self.partition_by)
            try:
                self.spark.sql(
                    f"INSERT OVERWRITE {view} PARTITION ({partition}) SELECT * FROM {{nothing}}",
                    {
                        name: str(value) or None
                        for name, value in zip(self.partition_by, values)
                    },
                    nothing=empty_dataframe(self.spark, self.schema).drop(
                        *self.partition_by
                    ),
                )
            finally:
                self.spark.catalog.dropTempView(view)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        self._check_folder()
        df = df.selectExpr(*self._quoted())
        if self.rebalance:
            df = df.hint("rebalance", *self.partition_by)
        return df.write.option("compression", COMPACT_CODEC).partitionBy(
            *self.partition_by
        )

    def _check_folder(self) -> None:
        """Raise if the folder has visible non-partition entries, which suggests a mistyped path."""
        partition_glob = f"{self.partition_by[0]}=*"
        visible_count = count_entries(self.spark, self.path, "[!._]*")
        if visible_count > count_entries(self.spark, self.path, partition_glob):
            raise FileExistsError(
                f"{self.path} holds more than folders named {partition_glob}"
            )

    def _quoted(self) -> list[str]:
        return [f"`{name}`" for name in self.schema.names]
