"""The input tables of a planning run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType

from shortfall.functions.text import parse_day_first_date
from shortfall.operators.joins import estimated_bytes
from shortfall.session import (
    SKEW_DEFAULTS,
    TASK_DEFAULTS,
    scale_shuffle_partitions,
    set_defaults,
)
from shortfall.sources.schemas import SCHEMAS
from shortfall.vocabulary import NOT_STOCKED_PREFIX

# The input of a query or job: a folder of tables, or a configured Tables instance.
type Inputs = str | Tables

_REQUESTED_DATE_COLUMN = "dispatch_date_original"


@dataclass(frozen=True)
class Rules:
    """Site-specific ERP conventions.

    Attributes:
        further_date_formats: Fallback Spark date patterns for requested dates in nonstandard formats.
        not_stocked_prefix: Material number prefix that marks materials without safety stock.
    """

    further_date_formats: Sequence[str] = ()
    not_stocked_prefix: str = NOT_STOCKED_PREFIX


def table_path(folder: str, name: str) -> str:
    """Return the path of a table's Parquet file or (possibly partitioned) directory."""
    return f"{folder}/{name}.parquet"


class Tables:
    """Expose the input tables as attributes, for example ``tables.open_orders``.

    Tables are loaded lazily from the ``inputs`` folder with their declared schemas. DataFrames
    passed by keyword override the files, so a table can come from any Spark source. If ``inputs``
    is another ``Tables``, its configuration is inherited but stored tables are reloaded.

    Session defaults for skew handling and small tasks are applied unless already configured.
    The initial shuffle partition count is raised if a table's size requires it.
    """

    def __init__(
        self, spark: SparkSession, inputs: Inputs | None = None, **overrides: DataFrame
    ):
        _validate_table_names(overrides)
        set_defaults(spark, SKEW_DEFAULTS | TASK_DEFAULTS)
        self.spark = spark
        if isinstance(inputs, Tables):
            self.folder = inputs.folder
            self.rules = inputs.rules
            self.sources = inputs.sources
            self._given = inputs._given | overrides
        else:
            self.folder = inputs
            self.rules = Rules()
            self.sources = {}
            self._given = overrides
        self._read: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise ValueError(f"Unknown table: {name}")
        if name not in self._given and name not in self._read:
            self._read[name] = self._load(name)
        df = (self._read | self._given)[name]
        return self._with_usual_dates(df) if name == "open_orders" else df

    def path_of(self, name: str) -> str:
        """Return the Parquet path of a table that is not in the Spark catalog."""
        if path := self.sources.get(name, {}).get("path"):
            return path
        if self.folder is None:
            raise ValueError(
                f"Table {name} was not given and there is no folder to read"
            )
        return table_path(self.folder, name)

    def catalog_name_of(self, name: str) -> str | None:
        """Return the catalog table or view configured as a table's source, if any."""
        return self.sources.get(name, {}).get("table")

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the named tables replaced by the given DataFrames."""
        tables = Tables(self.spark, self, **overrides)
        tables._read = dict(self._read)
        return tables

    def with_settings(
        self,
        rules: Mapping[str, object] | None = None,
        sources: Mapping[str, Mapping[str, str]] | None = None,
        **rows_by_table: Sequence[Mapping[str, object]],
    ) -> Tables:
        """Return a copy with tables overridden by lists of rows, e.g. to try out lines or a timetable.

        ``rules`` overrides fields of ``Rules``. ``sources`` maps individual tables to a Parquet
        ``path`` or a catalog ``table`` to read instead of the input folder.
        """
        _validate_table_names(sources or {})
        overrides = {}
        for name, rows in rows_by_table.items():
            arrow_table = pa.Table.from_pylist(
                list(rows), to_arrow_schema(SCHEMAS[name])
            )
            overrides[name] = self.spark.createDataFrame(arrow_table, SCHEMAS[name])
        tables = Tables(self.spark, self, **overrides)
        tables.rules = replace(self.rules, **(rules or {}))
        tables.sources = {**self.sources, **(sources or {})}
        return tables

    def _load(self, name: str) -> DataFrame:
        if catalog_table := self.catalog_name_of(name):
            return self.spark.table(catalog_table).to(SCHEMAS[name])
        df = self.spark.read.schema(SCHEMAS[name]).parquet(self.path_of(name))
        scale_shuffle_partitions(self.spark, estimated_bytes(df))
        return df

    def _with_usual_dates(self, orders: DataFrame) -> DataFrame:
        """Normalize dates that match only a fallback format to ISO, so every job can parse them."""
        formats = self.rules.further_date_formats
        if (
            not formats
            or orders.schema[_REQUESTED_DATE_COLUMN].dataType != StringType()
        ):
            return orders
        fallback_date = F.when(
            parse_day_first_date(_REQUESTED_DATE_COLUMN).isNull(),
            parse_day_first_date(_REQUESTED_DATE_COLUMN, formats),
        )
        return orders.withColumn(
            _REQUESTED_DATE_COLUMN,
            F.coalesce(fallback_date.cast("string"), _REQUESTED_DATE_COLUMN),
        )


def _validate_table_names(tables: Mapping[str, object]) -> None:
    if unknown := sorted(tables.keys() - SCHEMAS.keys()):
        raise ValueError(f"Unknown tables: {', '.join(unknown)}")
