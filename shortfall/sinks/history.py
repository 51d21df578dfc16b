"""KPI history table: rows per run date and line, with the schema stored alongside the data."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructType

from shortfall.sinks.table import StoredTable
from shortfall.sources.schemas import empty_dataframe, build_schema
from shortfall.storage import path_exists
from shortfall.vocabulary import DEFAULT_HORIZONS, kpi_label, kpi_sources

# An empty partitioned table has no schema, so persist it as a zero-row file in this subfolder.
_COLUMNS_FOLDER = "_definition/columns"


def history_schema(horizons: Iterable[int] = DEFAULT_HORIZONS) -> StructType:
    """Return the default history schema: run date, line and all KPIs."""
    kpi_fields = [(name, LongType()) for name in kpi_sources(tuple(horizons))]
    return build_schema(("run_date", DateType()), "line", *kpi_fields)


def create_history(spark: SparkSession, path: str, schema: StructType) -> StoredTable:
    """Create an empty history table with ``schema``, or return the existing table unchanged."""
    if "run_date" not in schema.names:
        raise ValueError("A history needs a run_date column")
    schema_dir = f"{path}/{_COLUMNS_FOLDER}"
    if (
        path_exists(spark, schema_dir)
        and spark.read.schema(schema).parquet(schema_dir).inputFiles()
    ):
        return open_history(spark, path)
    empty_dataframe(spark, schema).write.mode("append").parquet(schema_dir)
    return StoredTable(spark, path, schema, "run_date")


def open_history(spark: SparkSession, path: str) -> StoredTable:
    """Open the history table at ``path`` using its stored schema.

    Raises:
        FileNotFoundError: The table does not exist. A mistyped path must not create a second one.
    """
    schema_dir = f"{path}/{_COLUMNS_FOLDER}"
    if not path_exists(spark, schema_dir):
        raise FileNotFoundError(f"There is no KPI history at {path}")
    return StoredTable(spark, path, spark.read.parquet(schema_dir).schema, "run_date")


def conform_to_history(kpis: DataFrame, history: StoredTable) -> DataFrame:
    """Conform KPI rows to the history schema, renaming ``snapshot_date`` to ``run_date``.

    Columns are matched by name or KPI label and cast to the target type, which may be string.
    Missing columns are filled with nulls, and extra columns are dropped.
    """
    df = kpis.withColumnRenamed("snapshot_date", "run_date")
    source_cols = {
        name: column for column in df.columns for name in (kpi_label(column), column)
    }
    return df.select(
        *[
            (df[source_cols[field.name]] if field.name in source_cols else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in history.schema
        ]
    )


def append_history(kpis: DataFrame, path: str) -> None:
    """Append KPI rows to an existing history table. Not idempotent: reruns append duplicates."""
    history = open_history(kpis.sparkSession, path)
    history.append(conform_to_history(kpis, history))
