"""Read folders of stock, transit, safety and kanban workbooks.

A workbook's file name identifies its export::

    stock_20260626.xlsx              in_transit_20260626_0420.xlsx
    safety_stock_casework.xlsx       kanban.xlsx

Large exports are split into numbered parts such as ``stock_20260626.2.xlsx``. In site and
department names, characters other than letters, digits, ``_`` and ``-`` are percent-encoded.
Workbooks with other names can be read by mapping them to an export explicitly.
"""

import re
from collections.abc import Collection, Mapping, Sequence
from datetime import date, datetime
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote, unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from shortfall.operators.joins import broadcast_if_small, materialize_for_join
from shortfall.session import overriding
from shortfall.sources import xlsx
from shortfall.sources.schemas import SCHEMAS
from shortfall.storage import literal_pattern, path_exists, write_out
from shortfall.vocabulary import QUANTITY_TYPE

# The sheet name used by ERP exports, and the header-to-column mapping for each kind of export.
EXPORT_SHEET = "Exported data"
WORKBOOK_HEADERS = {
    "stock": {
        "Materiał": "mat_number",
        "Nieogr. wykorz.": "stock_quantity",
        "Dokument SD": "customer_order_number",
        "Pozycja": "customer_order_position",
        "Zakład": "delivery_plant",
        "Skład": "storage_location",
    },
    "in_transit": {
        "Materiał": "mat_number",
        "Zakład": "plant",
        "Zakład dostarczający": "supplying_plant",
        "Ilość": "transit_quantity",
        "Zapas specjalny": "special_stock_indicator",
        "Dok.zaopatrz.": "purchase_order_number",
        "Pozycja": "purchase_order_position",
    },
    "safety_stock": {
        "Materiał": "mat_number",
        "Zakład": "plant",
        "Opis": "mat_description",
        "Kontroler MRP": "mrp_controller",
        "Column": "stock_quantity",
        "Column 2": "safety_stock",
    },
    "kanban": {
        "NrMat.": "mat_number",
        "L.poj.aktiv": "num_of_containers",
        "Zawart pojemn": "container_capacity",
        "Krótki tekst mater.:": "mat_name",
    },
}

# The column that identifies the owning site or department, for kinds with several exports per day.
OWNER_COLUMNS = {"in_transit": "export_site", "safety_stock": "department"}

EXPORT = ("export_kind", "snapshot_date", "export_owner")

# Captures the kind, date, owner and part number from a file name.
_FILENAME_PATTERN = (
    r"^(stock|in_transit|safety_stock|kanban)"
    r"(?:(?<!safety_stock)_([0-9]{8}))?(?:_([^.]*))?(?:\.([0-9]+))?\.xlsx$"
)

# Parsing a workbook costs far more than reading it, so use one task per file.
TASK_PER_FILE = {"spark.sql.files.openCostInBytes": "1g"}


class Export(NamedTuple):
    """Identifies an export by kind and, where applicable, by date and site or department."""

    kind: str
    day: date | None = None
    owner: str | None = None


# Workbook locations keyed by (export, part number).
type Workbooks = dict[tuple[Export, int], str]


def workbook_name(kind: str, part: Column) -> Column:
    """Build the workbook file name for rows of table ``kind`` with the given ``part`` number."""
    components = [F.lit(kind)]
    if "snapshot_date" in SCHEMAS[kind].names:
        components.append(F.date_format("snapshot_date", "yyyyMMdd"))
    if kind in OWNER_COLUMNS:
        components.append(encode_for_filename(F.col(OWNER_COLUMNS[kind])))
    return F.concat_ws(
        ".", F.concat_ws("_", *components), part.cast("string"), F.lit("xlsx")
    )


def encode_for_filename(text: Column) -> Column:
    """URL-encode a string for safe use in a file name; ``url_decode`` restores it."""
    encoded = F.replace(F.url_encode(text), F.lit("."), F.lit("%2E"))
    return F.replace(encoded, F.lit("*"), F.lit("%2A"))


def workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively load the ``path`` and ``content`` of the workbooks in ``folder``."""
    reader = spark.read.format("binaryFile")
    return reader.load(folder, pathGlobFilter="[!~]*.xlsx", recursiveFileLookup=True)


def read_sheets(files: DataFrame, sheet: str, headers: Column, *keep: str) -> DataFrame:
    """Read one sheet of each file into a 1-based ``row`` number and the ``cells`` under ``headers``.

    The file-level columns in ``keep`` are passed through to every row.
    """
    schema = StructType([files.schema[column] for column in keep])
    return files.select(*keep, "path", "content", headers.alias("headers")).mapInArrow(
        partial(xlsx.read_batches, sheet=sheet, keep=keep),
        schema.add("row", LongType()).add("cells", ArrayType(StringType())),
    )


def find_workbooks(
    spark: SparkSession,
    folder: str,
    exports: Collection[Export] | None = None,
    explicit_files: Mapping[Export, Sequence[str]] | None = None,
) -> Workbooks:
    """Locate the workbooks in ``folder`` without opening them, optionally limited to ``exports``.

    ``explicit_files`` maps exports to arbitrarily named files in the folder, in part order.
    All other exports are identified by file name.

    Raises:
        FileNotFoundError: A file in ``explicit_files``, or a requested export's workbook, is missing.
        ValueError: A workbook is duplicated in the folder, or its name does not identify an export.
    """
    explicit_files, workbooks = explicit_files or {}, {}
    for export, names in explicit_files.items():
        for part, name in enumerate(names):
            if not path_exists(spark, location := f"{folder}/{name}"):
                raise FileNotFoundError(f"There is no workbook {location} for {export}")
            (workbooks[export, part],) = _read_binary_files(
                spark, [location]
            ).inputFiles()
    remaining_exports = (
        None if exports is None else set(exports) - {export for export, _ in workbooks}
    )
    if remaining_exports is None or remaining_exports:
        candidates = set(workbook_files(spark, folder).inputFiles()) - set(
            workbooks.values()
        )
        discovered = _select_workbooks(sorted(candidates), remaining_exports)
        workbooks |= {
            key: location
            for key, location in discovered.items()
            if key[0] not in explicit_files
        }
    return workbooks


def read_workbooks(spark: SparkSession, workbooks: Workbooks) -> dict[str, DataFrame]:
    """Parse the workbooks once, and return a typed table for each kind of export.

    ``source_row`` is the 1-based row number within an export. The job fails if a workbook lacks
    the sheet or a header, or contains a non-numeric quantity.
    """
    when_clauses = " ".join(
        f"WHEN '{kind}' THEN array{tuple(headers)}"
        for kind, headers in WORKBOOK_HEADERS.items()
    )
    headers = F.expr(f"CASE export_kind {when_clauses} END")
    metadata_columns = (*EXPORT, "export", "part")
    sheets = read_sheets(
        _read_files_with_metadata(spark, workbooks),
        EXPORT_SHEET,
        headers,
        *metadata_columns,
    )
    with overriding(spark, TASK_PER_FILE):
        raw_df = write_out(sheets, "export_kind")
    has_multipart_export = len({export for export, _ in workbooks}) < len(workbooks)
    numbered_df = (
        _with_source_row(raw_df)
        if has_multipart_export
        else raw_df.selectExpr("*", "row AS source_row")
    )
    return {kind: _cast_to_schema(numbered_df, kind) for kind in WORKBOOK_HEADERS}


def read_workbook_exports(
    spark: SparkSession,
    folder: str,
    exports: Collection[Export] | None = None,
    explicit_files: Mapping[Export, Sequence[str]] | None = None,
) -> dict[str, DataFrame]:
    """Locate workbooks with ``find_workbooks`` and parse them with ``read_workbooks``."""
    return read_workbooks(spark, find_workbooks(spark, folder, exports, explicit_files))


def _with_source_row(df: DataFrame) -> DataFrame:
    """Add ``source_row``: the workbook row number offset by the row count of the export's earlier parts."""
    cumulative_window = Window.partitionBy("export").orderBy("part")
    part_offsets = materialize_for_join(
        df.groupBy("export", "part")
        .agg(F.expr("max(row) AS part_rows"))
        .withColumn(
            "rows_before",
            F.sum("part_rows").over(cumulative_window) - F.col("part_rows"),
        )
    )
    joined_df = df.join(part_offsets, ["export", "part"])
    return joined_df.selectExpr("*", "rows_before + row AS source_row")


def _select_workbooks(
    locations: list[str], exports: Collection[Export] | None
) -> Workbooks:
    """Validate the file listing and return the workbooks of the requested exports."""
    selected = {}
    for location in locations:
        name = location.rpartition("/")[2]
        export, part = _parse_workbook_name(unquote(name))
        if exports is not None and export not in exports:
            continue
        if export is None:
            raise ValueError(
                f"The name of {location} does not say which export it holds"
            )
        if (export, part) in selected:
            raise ValueError(
                f"Workbook {location} is there twice and would be counted twice"
            )
        selected[export, part] = location
    if missing := set(exports or ()) - {export for export, _ in selected}:
        raise FileNotFoundError(
            f"No workbook for {', '.join(sorted(map(str, missing)))}"
        )
    return selected


def _parse_workbook_name(name: str) -> tuple[Export | None, int]:
    """Parse a file name into its export and part number, or ``(None, 0)`` if unrecognized."""
    match = re.match(_FILENAME_PATTERN, name)
    if match is None:
        return None, 0
    kind, day, owner, part = match.groups()
    expected = ("snapshot_date" in SCHEMAS[kind].names, kind in OWNER_COLUMNS)
    if (day is not None, owner is not None) != expected:
        return None, 0
    day = day and datetime.strptime(day, "%Y%m%d").date()
    return Export(kind, day, owner and unquote_plus(owner)), int(part or 0)


def _read_binary_files(spark: SparkSession, locations: list[str]) -> DataFrame:
    return spark.read.format("binaryFile").load(list(map(literal_pattern, locations)))


def _read_files_with_metadata(spark: SparkSession, workbooks: Workbooks) -> DataFrame:
    """Load each workbook's ``path`` and ``content``, joined with its export and part number."""
    # File listings return URIs, whereas the scan reports plain paths with no empty host part.
    paths = [
        unquote(location).replace(":///", ":/", 1) for location in workbooks.values()
    ]
    columns = ("path", *EXPORT, "export", "part")
    rows = [
        dict(
            zip(
                columns,
                (
                    path,
                    *export,
                    "_".join(str(value) for value in export if value),
                    part,
                ),
            )
        )
        for path, (export, part) in zip(paths, workbooks)
    ]
    types = dict.fromkeys(columns, pa.string()) | {
        "snapshot_date": pa.date32(),
        "part": pa.int64(),
    }
    file_metadata = spark.createDataFrame(pa.Table.from_pylist(rows, pa.schema(types)))
    return _read_binary_files(spark, paths).join(
        broadcast_if_small(file_metadata), "path", "left"
    )


def _cast_to_schema(df: DataFrame, kind: str) -> DataFrame:
    schema = SCHEMAS[kind]
    kind_filter = f"export_kind = '{kind}'"
    exprs = {
        "source_row": "source_row",
        "snapshot_date": "snapshot_date",
        **dict.fromkeys(OWNER_COLUMNS.values(), "export_owner"),
    }
    for index, column in enumerate(WORKBOOK_HEADERS[kind].values()):
        cell = exprs[column] = f"cells[{index}]"
        if schema[column].dataType == QUANTITY_TYPE:
            message = f"format_string('%s, row %d: %s is not a quantity', export, row, {cell})"
            # Spark may evaluate this before the filter below, so it must not raise for other kinds.
            error_expr = f"if({kind_filter} AND {cell} IS NOT NULL, raise_error({message}), NULL)"
            exprs[column] = (
                f"coalesce(try_cast({cell} AS {QUANTITY_TYPE.simpleString()}), {error_expr})"
            )
    return df.where(kind_filter).selectExpr(
        *[f"{exprs[name]} AS {name}" for name in schema.names]
    )
