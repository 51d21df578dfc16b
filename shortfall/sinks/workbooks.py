"""Write xlsx workbooks in parallel. Spark SQL renders the cell XML; Python only packages it."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from shortfall.sources import xlsx
from shortfall.storage import make_new_folder

_XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def text_cell(value: Column) -> Column:
    """Build the XML fragment for a verbatim text cell. Null values omit the cell."""
    text = value.cast("string")
    for character, entity in _XML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return F.concat(
        F.lit('t="inlineStr"><is><t xml:space="preserve">'), text, F.lit("</t></is>")
    )


def number_cell(value: Column) -> Column:
    """Build the XML fragment for a numeric cell. Null values omit the cell."""
    return F.concat(F.lit('t="n"><v>'), value.cast("string"), F.lit("</v>"))


def build_cell_columns(df: DataFrame) -> dict[str, Column]:
    """Map column names to cell expressions: numeric for numeric types, otherwise text."""
    cells = {}
    for field in df.schema:
        make_cell = (
            number_cell if isinstance(field.dataType, NumericType) else text_cell
        )
        cells[field.name] = make_cell(F.col(f"`{field.name}`"))
    return cells


def write_workbooks(
    df: DataFrame,
    folder: str,
    sheet: str,
    cells: Mapping[str, Column],
    always: DataFrame | None = None,
) -> None:
    """Write one workbook per distinct ``workbook`` value to a new ``folder``.

    Args:
        df: Input rows with ``workbook`` (file name) and ``place`` (sort key) columns. A sheet is
            limited to about a million rows, so split larger datasets across several file names.
        folder: Output path, accessible to PyArrow on the executors. It must not already exist.
        sheet: Name of the single worksheet.
        cells: Mapping of headers to ``text_cell`` or ``number_cell`` expressions.
        always: ``workbook`` values to write a file for even if they have no rows.
    """
    folder = make_new_folder(df.sparkSession, folder)
    output_df = df.withColumn("_is_row", F.lit(True))
    sort_cols = [F.asc("place")]
    if always is not None:
        output_df = output_df.unionByName(
            always.select("workbook"), allowMissingColumns=True
        )
        sort_cols.insert(0, F.desc_nulls_last("_is_row"))
    # Use as many partitions as workbooks so that per-task sort size does not grow with their count.
    num_partitions = max(output_df.select("workbook").distinct().count(), 1)

    data_row_number = F.row_number().over(
        Window.partitionBy("workbook").orderBy(*sort_cols)
    )
    cell_exprs = ", ".join(
        f"""concat('<c r="{xlsx.column_name(index)}', number, '" ', cells[{index}], '</c>')"""
        for index in range(len(cells))
    )
    row_expr = (
        f"""concat('<row r="', number, '">', concat_ws('', {cell_exprs}), '</row>')"""
    )
    write_batches = partial(
        xlsx.write_batches, folder=folder, sheet=sheet, headers=list(cells)
    )
    # Render after sorting, because the cell XML is several times larger than the raw values.
    (
        output_df.repartition(num_partitions, "workbook")
        .withColumn("_row", data_row_number + 1)
        .sortWithinPartitions("workbook", *sort_cols)
        .select(
            "workbook",
            F.col("_row").cast("string").alias("number"),
            F.when(F.col("_is_row"), F.array(*cells.values())).alias("cells"),
        )
        .selectExpr("workbook", f"if(cells IS NULL, '', {row_expr}) AS markup")
        .mapInArrow(write_batches, "workbook string")
        .write.format("noop")
        .mode("append")
        .save()
    )
