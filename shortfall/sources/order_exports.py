"""Read a folder of order exports: semicolon-separated UTF-8 files named with a YYYYMMDD date."""

import posixpath
import re
from collections import Counter
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from shortfall.operators.joins import materialize_for_join
from shortfall.sources.records import file_id, read_records, split_fields, unquoted
from shortfall.sources.schemas import SCHEMAS, empty_dataframe

# Maps the headers of the ERP order export to column names.
ORDER_HEADERS = {
    "Odbiorca materiałów": "receiver",
    "Materiał": "mat_number",
    "Nazwa": "mat_description",
    "Dokument sprzedaży": "customer_order_number",
    "Pozycja": "customer_order_position",
    "Kontroler MRP": "mrp_controller",
    "Ilość zlecenia": "orders_quantity",
    "WADAT": "dispatch_date_original",
}

_FILENAME_DATE_PATTERN = r"(?<!\d)(\d{8})(?!\d)"


def list_export_dates(
    spark: SparkSession, folder: str, snapshot_date: date | None = None
) -> list[date]:
    """Return the sorted, distinct dates in the names of the files ``read_order_exports`` reads."""
    files = _build_reader(spark, snapshot_date).text(folder).inputFiles()
    return sorted({_parse_filename_date(posixpath.basename(file)) for file in files})


def read_order_exports(
    spark: SparkSession, folder: str, snapshot_date: date | None = None
) -> DataFrame:
    """Recursively read the ``.csv`` exports in ``folder``, optionally for one ``snapshot_date``.

    The result has the ``open_orders`` schema. Columns are resolved by header name in each file;
    unknown columns are ignored. Empty strings become null and all other values are unchanged.
    The files are scanned once, and large files are split across tasks.

    Raises:
        FileNotFoundError: There is no file for ``snapshot_date``.
        ValueError: A file lacks a required header, or its name does not contain exactly one date.
    """
    if not list_export_dates(spark, folder, snapshot_date):
        if snapshot_date is not None:
            raise FileNotFoundError(
                f"There is no order export for {snapshot_date} in {folder}"
            )
        return empty_dataframe(spark, SCHEMAS["open_orders"])

    headers, records = read_records(
        _build_reader(spark, snapshot_date).text(folder, lineSep="\n")
    )
    layouts = _resolve_file_layouts(
        _build_reader(spark, snapshot_date).format("binaryFile").load(folder), headers
    )
    # A record ends outside quotes, so a trailing carriage return is part of the line ending.
    text = F.when(
        F.col("ends_with_crlf"), _strip_carriage_return(F.col("text"))
    ).otherwise(F.col("text"))
    parsed_df = records.join(layouts, "file").withColumn("text", text)
    parsed_df = parsed_df.withColumn("fields", split_fields(F.col("text")))
    columns = list(ORDER_HEADERS.values())
    raw_fields = {
        name: F.get("fields", F.col("places")[i] - 1) for i, name in enumerate(columns)
    }
    return (
        parsed_df.withColumns(raw_fields)
        .withColumns({name: unquoted(F.col(name)) for name in columns})
        .replace("", None, columns)
        .select(*SCHEMAS["open_orders"].names)
    )


def _build_reader(spark: SparkSession, snapshot_date: date | None) -> DataFrameReader:
    pattern = (
        "*.csv"
        if snapshot_date is None
        else f"{{,*[!0-9]}}{snapshot_date:%Y%m%d}{{,[!0-9]*}}.csv"
    )
    return spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)


def _parse_filename_date(encoded_name: str) -> date:
    name = unquote(encoded_name)
    try:
        (digits,) = set(re.findall(_FILENAME_DATE_PATTERN, name))
        return date.fromisoformat(digits)
    except ValueError:
        raise ValueError(
            f"The file name {name} must hold one date, as YYYYMMDD"
        ) from None


def _strip_carriage_return(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _resolve_file_layouts(files: DataFrame, headers: DataFrame) -> DataFrame:
    """Return each file's date, arrival time, line ending and column positions (``places``)."""
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    file_metadata = files.select(
        file_id(),
        "_metadata.file_name",
        F.to_date(
            F.regexp_extract(file_name, _FILENAME_DATE_PATTERN, 1), "yyyyMMdd"
        ).alias("snapshot_date"),
        F.col("modificationTime").alias("received_at"),
    )
    header_names = F.transform(
        split_fields(_strip_carriage_return(F.col("text"))), unquoted
    )
    positions = [
        F.array_position("names", header).cast("int") for header in ORDER_HEADERS
    ]
    layouts = materialize_for_join(
        file_metadata.join(headers.withColumn("names", header_names), "file")
        .withColumns(
            {
                "places": F.array(*positions),
                "ends_with_crlf": F.col("text").endswith("\r"),
            }
        )
        .drop("text", "names")
    )
    has_missing_header = F.array_contains("places", 0)
    if layouts.where(~has_missing_header).count() == len(files.inputFiles()):
        return layouts
    if invalid_layout := layouts.where(has_missing_header).first():
        missing = [
            header
            for header, position in zip(ORDER_HEADERS, invalid_layout.places)
            if not position
        ]
        raise ValueError(
            f"Order export {unquote(invalid_layout.file_name)} lacks the headers {missing}"
        )
    listed_files = Counter(map(posixpath.basename, files.inputFiles()))
    headerless_files = listed_files - Counter(
        row.file_name for row in layouts.toLocalIterator()
    )
    raise ValueError(
        f"Order export {unquote(min(headerless_files))} has no header line"
    )
