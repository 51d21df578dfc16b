"""Minimal xlsx reader and writer for flat exports. This is the only workbook Python code run in tasks.

A workbook is a zip of XML parts and is not splittable, so each task streams whole workbooks row by
row. Spark distributes the workbooks across tasks and does all casting, numbering and joining.
"""

import io
import posixpath
import re
import shutil
import sys
import tempfile
import uuid
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from decimal import Decimal
from itertools import groupby, islice
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote
from xml.etree import ElementTree
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

MAX_SHEET_ROWS = 1_048_576
_BATCH_ROWS = 10_000
_WRITE_BATCH_ROWS = 256
_CHUNK_BYTES = 16_384

# Characters XML cannot represent are escaped as _xHHHH_, as is the "_" of text that resembles an escape.
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
_TO_ESCAPE = re.compile(
    r"[\x00-\x08\x0b-\x1f\U0000fffe\U0000ffff]|_(?=x[0-9A-Fa-f]{4})"
)

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>'


def column_name(index: int) -> str:
    """Convert a 0-based column index to its letters: A, B, ..., Z, AA."""
    quotient, remainder = divmod(index, 26)
    return (column_name(quotient - 1) if quotient else "") + chr(ord("A") + remainder)


_COLUMN_INDEX = {column_name(index): index for index in range(26)}


def _column_index(letters: str) -> int:
    if letters not in _COLUMN_INDEX:
        _COLUMN_INDEX[letters] = (_column_index(letters[:-1]) + 1) * 26 + _COLUMN_INDEX[
            letters[-1]
        ]
    return _COLUMN_INDEX[letters]


def read_batches(
    files: Iterable[pa.RecordBatch], sheet: str, keep: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Parse each file's ``content`` into batches with the ``keep`` columns, ``row`` and ``cells``."""
    for file in (
        batch.slice(index, 1) for batch in files for index in range(len(batch))
    ):
        rows = read_sheet(file["content"][0].as_py(), sheet, file["headers"][0].as_py())
        numbered_rows = enumerate(rows, start=1)
        try:
            while chunk := list(islice(numbered_rows, _BATCH_ROWS)):
                row_numbers, cells = zip(*chunk)
                yield pa.record_batch(
                    {
                        **{
                            column: pa.repeat(file[column][0], len(chunk))
                            for column in keep
                        },
                        "row": pa.array(row_numbers, pa.int64()),
                        "cells": pa.array(cells, pa.list_(pa.string())),
                    }
                )
        except (
            ValueError,
            KeyError,
            zipfile.BadZipFile,
            ElementTree.ParseError,
        ) as error:
            raise ValueError(
                f"Cannot read workbook {file['path'][0]}: {error}"
            ) from error


def read_sheet(
    content: bytes, sheet: str, headers: Sequence[str]
) -> Iterator[list[str | None]]:
    """Yield the text under ``headers`` for each row after the header row. Empty cells are ``None``."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        relationships = ElementTree.fromstring(
            archive.read("xl/_rels/workbook.xml.rels")
        )
        parts = {rel.get("Id"): _resolve_part_name(rel) for rel in relationships}
        shared_strings = [
            _rich_text(item)
            for rel in relationships
            if rel.get("Type").endswith("/sharedStrings")
            for item in _children(archive, _resolve_part_name(rel), "sst")
        ]
        rows = _parse_rows(
            _children(
                archive, parts[_find_sheet_relationship(archive, sheet)], "sheetData"
            ),
            shared_strings,
        )
        index_by_header = {
            text: index for index, text in reversed(next(rows, {}).items())
        }
        if missing := [header for header in headers if header not in index_by_header]:
            raise ValueError(f"it lacks the headers {missing}")
        column_indices = [index_by_header[header] for header in headers]
        for row in rows:
            yield [row.get(index) or None for index in column_indices]


def _resolve_part_name(relationship: ElementTree.Element) -> str:
    return posixpath.normpath(posixpath.join("/xl", relationship.get("Target"))).lstrip(
        "/"
    )


def _find_sheet_relationship(archive: zipfile.ZipFile, sheet: str) -> str:
    for entry in _children(archive, "xl/workbook.xml", "sheets"):
        if entry.get("name") == sheet:
            return next(value for key, value in entry.items() if key.endswith("}id"))
    raise ValueError(f"it has no sheet {sheet!r}")


def _children(
    archive: zipfile.ZipFile, part: str, parent_tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the children of a part's ``parent_tag`` element, keeping only a few in memory."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parent = None
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            parser.feed(chunk)
            if parent is None:
                parent = document.find(f".//{{*}}{parent_tag}")
            if parent is not None:
                # The last child may still be incomplete.
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from () if parent is None else parent


def _parse_rows(
    elements: Iterable[ElementTree.Element], shared_strings: list[str]
) -> Iterator[dict[int, str]]:
    """Yield each row's cell text keyed by column index. Rows omitted from the sheet yield empty dicts."""
    row_number = 0
    for element in elements:
        previous_number = row_number
        row_number = int(element.get("r", row_number + 1))
        if previous_number:
            yield from [{}] * (row_number - previous_number - 1)
        row, index = {}, -1
        for cell in element:
            address = cell.get("r")
            index = (
                _column_index(address.rstrip("0123456789")) if address else index + 1
            )
            if len(cell):
                row[index] = _cell_text(cell, shared_strings)
        yield row


def _cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str:
    cell_type, value = cell.get("t", "n"), cell[-1]
    if cell_type == "inlineStr":
        return _rich_text(value)
    if not value.text or not value.tag.endswith("}v") or cell_type == "e":
        return ""
    if cell_type == "s":
        return shared_strings[int(value.text)]
    if cell_type == "n" and not value.text.isdigit():
        # An identifier in a numeric cell may be stored as 6.4E9 or 1230.0.
        return format(Decimal(value.text).normalize(), "f")
    return _unescape(value.text)


def _rich_text(item: ElementTree.Element) -> str:
    if len(item) == 1 and item[0].tag.endswith("}t"):
        return _unescape(item[0].text or "")
    runs = [*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t")]
    return _unescape("".join(run.text or "" for run in runs))


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    code_units = _ESCAPED.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16-le", "surrogatepass").decode(
        "utf-16-le", "replace"
    )


def write_batches(
    batches: Iterable[pa.RecordBatch], folder: str, sheet: str, headers: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Write sorted ``(workbook, markup)`` rows to xlsx files and yield the file names.

    Each file is written to a temporary path and then renamed, so a retried task leaves no partial
    workbook.
    """
    filesystem, base_path = FileSystem.from_uri(quote(folder, safe=":/@"))
    filesystem.create_dir(base_path)
    chunks = (
        batch.slice(start, _WRITE_BATCH_ROWS)
        for batch in batches
        for start in range(0, len(batch), _WRITE_BATCH_ROWS)
    )
    rows = (row for chunk in chunks for row in zip(*chunk.to_pydict().values()))
    for name, workbook_rows in groupby(rows, key=itemgetter(0)):
        temp_path = f"{base_path}/.draft-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as stream:
            stream.write(
                build_workbook(sheet, headers, map(itemgetter(1), workbook_rows))
            )
        filesystem.move(temp_path, f"{base_path}/{name}")
        yield pa.record_batch({"workbook": [name]})


def build_workbook(sheet: str, headers: Sequence[str], rows: Iterable[str]) -> bytes:
    """Build a single-sheet workbook from its headers and the XML of its data rows.

    Only the compressed workbook is held in memory. The sheet is staged in a temporary file
    because its size determines whether ZIP64 is needed.
    """
    parts = {
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE_NS}/content-types">'
            f'<Default Extension="rels" ContentType="{_MEDIA_TYPE_PREFIX}-package.relationships+xml"/>'
            '<Override PartName="/xl/workbook.xml" '
            f'ContentType="{_MEDIA_TYPE_PREFIX}-officedocument.spreadsheetml.sheet.main+xml"/>'
            '<Override PartName="/xl/worksheets/sheet1.xml" '
            f'ContentType="{_MEDIA_TYPE_PREFIX}-officedocument.spreadsheetml.worksheet+xml"/></Types>'
        ),
        "_rels/.rels": _build_relationships_xml("officeDocument", "xl/workbook.xml"),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            "worksheet", "worksheets/sheet1.xml"
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
            f'<sheet name={quoteattr(sheet)} sheetId="1" r:id="rId1"/></sheets></workbook>'
        ),
    }
    content = io.BytesIO()
    with (
        tempfile.TemporaryFile() as sheet_file,
        zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive,
    ):
        for name, text in parts.items():
            archive.writestr(name, _XML_DECLARATION + text)
        _write_sheet(sheet_file, headers, rows)
        needs_zip64 = sheet_file.tell() > zipfile.ZIP64_LIMIT // 2
        sheet_file.seek(0)
        with archive.open(
            "xl/worksheets/sheet1.xml", "w", force_zip64=needs_zip64
        ) as part:
            shutil.copyfileobj(sheet_file, part)
    return content.getvalue()


def _write_sheet(stream: BinaryIO, headers: Sequence[str], rows: Iterable[str]) -> None:
    header_cells = "".join(
        f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>' for text in headers
    )
    opening_xml = f'{_XML_DECLARATION}<worksheet xmlns="{_MAIN_NS}"><sheetData><row r="1">{header_cells}</row>'
    stream.write(opening_xml.encode())
    for row_number, row in enumerate(filter(None, rows), start=2):
        if row_number > MAX_SHEET_ROWS:
            raise ValueError(
                f"A sheet holds at most {MAX_SHEET_ROWS - 1} rows below its headers"
            )
        stream.write(
            _TO_ESCAPE.sub(lambda match: f"_x{ord(match[0]):04X}_", row).encode()
        )
    stream.write(b"</sheetData></worksheet>")


def _build_relationships_xml(relationship_type: str, target: str) -> str:
    return (
        f'<Relationships xmlns="{_PACKAGE_NS}/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/{relationship_type}" Target="{target}"/></Relationships>'
    )


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
