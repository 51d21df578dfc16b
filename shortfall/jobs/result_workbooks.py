"""Export and import the netting detail and KPI history as Excel workbooks for planners."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shortfall.operators.ordered import with_preceding_totals
from shortfall.sinks.history import conform_to_history
from shortfall.sinks.table import StoredTable
from shortfall.sinks.workbooks import build_cell_columns, write_workbooks
from shortfall.sources.workbooks import encode_for_filename, read_sheets, workbook_files
from shortfall.vocabulary import ORDER_KEYS, kpi_label

DETAIL_SHEET = "Netting detail"
HISTORY_SHEET = "KPI history"


def write_detail_workbooks(
    detail: DataFrame,
    production_lines: DataFrame,
    folder: str,
    rows_per_workbook: int = 100_000,
) -> None:
    """Write each line's detail rows, sorted by material, as ``detail_<line>.<n>.xlsx``.

    Lines exceeding ``rows_per_workbook`` are split across workbooks written by separate tasks.
    A line with no rows gets a header-only workbook.
    """

    def build_filename(part_expr: str) -> Column:
        return F.format_string(
            "detail_%s.%d.xlsx", encode_for_filename(F.col("line")), F.expr(part_expr)
        )

    sort_order = [
        F.asc(column) for column in ("mat_number", "delivery_plant", *ORDER_KEYS)
    ]
    numbered = with_preceding_totals(detail, ["line"], sort_order, {"place": "1"})
    write_workbooks(
        numbered.withColumn(
            "workbook", build_filename(f"place DIV {rows_per_workbook} + 1")
        ),
        folder,
        DETAIL_SHEET,
        build_cell_columns(detail),
        always=production_lines.withColumn("workbook", build_filename("1")),
    )


def read_detail_workbooks(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read detail workbooks and cast to ``schema``. Blank text cells become empty strings."""
    rows = read_sheets(workbook_files(spark, folder), DETAIL_SHEET, F.lit(schema.names))
    return rows.selectExpr(
        *[
            f"CAST(cells[{index}] AS {field.dataType.simpleString()}) AS {field.name}"
            for index, field in enumerate(schema)
        ]
    ).fillna("")


def write_history_workbooks(history: DataFrame, folder: str) -> None:
    """Write one ``history_<year>.xlsx`` per year, using the planners' column headers."""
    export_rows = history.withColumns(
        {
            "workbook": F.format_string("history_%d.xlsx", F.year("run_date")),
            "place": F.struct("run_date", F.struct("*")),
        }
    )
    cells = {
        kpi_label(name): cell for name, cell in build_cell_columns(history).items()
    }
    write_workbooks(export_rows, folder, HISTORY_SHEET, cells)


def import_history(
    history: StoredTable,
    folder: str,
    sheet: str = HISTORY_SHEET,
    date_heading: str = "RUN DATE",
) -> None:
    """Import KPI history from workbooks that use the planners' column headers.

    Existing rows for the imported dates are overwritten, so the import is idempotent. Dates may be
    ISO strings or Excel serial dates. Rows without a date are skipped.
    """
    headers = [
        date_heading if name == "run_date" else kpi_label(name)
        for name in history.schema.names
    ]
    raw = read_sheets(workbook_files(history.spark, folder), sheet, F.lit(headers))
    rows = raw.select(
        *[raw.cells[i].alias(name) for i, name in enumerate(history.schema.names)]
    )
    serial_date_expr = "date_add(DATE '1899-12-30', int(try_cast(run_date AS DOUBLE)))"
    parsed = rows.where("run_date IS NOT NULL").withColumn(
        "run_date", F.expr(f"coalesce({serial_date_expr}, date(run_date))")
    )
    history.replace_partitions(conform_to_history(parsed, history))
