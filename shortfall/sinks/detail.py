"""Netting detail table, partitioned by line and holding each line's latest run."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructType

from shortfall.operators.joins import broadcast_if_small, anti_join
from shortfall.operators.netting import (
    LABEL_COLUMNS,
    order_quantity_columns,
    explode_copies,
)
from shortfall.sinks.table import StoredTable
from shortfall.sources.schemas import build_schema
from shortfall.vocabulary import DEFAULT_HORIZONS, TOTAL_TYPE, kpi_sources


def detail_schema(horizons: Iterable[int] = DEFAULT_HORIZONS) -> StructType:
    """Return the schema of the detail table."""
    horizons = tuple(horizons)
    quantities = [
        *order_quantity_columns(horizons),
        "safety_stock",
        "transit_quantity",
        "stock_quantity",
        *kpi_sources(horizons).values(),
    ]
    labels = [label for label in LABEL_COLUMNS if label != "snapshot_date"]
    return build_schema(
        ("run_date", DateType()),
        "controller_label",
        *labels,
        *[(q, TOTAL_TYPE) for q in quantities]
    )


def _line_labels(production_lines: DataFrame) -> DataFrame:
    return production_lines.selectExpr(
        "line", "array_join(controllers, '_') AS controller_label"
    )


def build_detail_rows(netting: DataFrame, production_lines: DataFrame) -> DataFrame:
    """Explode one day's netting into one row per copy and add controller labels for planners."""
    exploded_df = explode_copies(netting).drop("department")
    value_cols = [column for column in exploded_df.columns if column != "snapshot_date"]
    return exploded_df.join(
        broadcast_if_small(_line_labels(production_lines)), "line"
    ).selectExpr("snapshot_date AS run_date", "controller_label", *value_cols)


def write_detail(netting: DataFrame, production_lines: DataFrame, path: str) -> None:
    """Overwrite the partitions for ``production_lines``, leaving other lines unchanged.

    Lines without netting rows have their partitions truncated. ``netting`` is read more than
    once, so checkpoint it first.
    """
    detail_df = build_detail_rows(netting, production_lines)
    table = StoredTable(netting.sparkSession, path, detail_df.schema, "line")
    table_existed = table.exists()
    table.replace_partitions(detail_df)
    if table_existed:
        unmatched_lines = anti_join(production_lines.select("line"), netting, ["line"])
        table.empty_partitions(unmatched_lines.collect())


def read_detail(
    spark: SparkSession, path: str, horizons: Iterable[int] = DEFAULT_HORIZONS
) -> DataFrame:
    """Read the detail table for all lines. Filtering on ``line`` enables partition pruning."""
    return StoredTable(spark, path, detail_schema(horizons), "line").read()
