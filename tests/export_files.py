"""Write export files as external systems do, without using the library's writers."""

import csv
import zipfile
from pathlib import Path
from xml.sax.saxutils import escape

from shortfall.sources.order_exports import ORDER_HEADERS
from shortfall.sources.workbooks import EXPORT_SHEET, WORKBOOK_HEADERS
from tests.builders import RUN_DAY, Rows

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def write_order_file(
    path: Path,
    rows: list[dict],
    headers=tuple(ORDER_HEADERS),
    line_end="\r\n",
    encoding="utf-8",
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding=encoding, newline="") as file:
        writer = csv.writer(file, delimiter=";", lineterminator=line_end)
        writer.writerow(headers)
        for row in rows:
            writer.writerow([row.get(ORDER_HEADERS.get(name), "x") for name in headers])


def write_sheet(
    path: Path, rows_xml: str, shared_strings_xml: str = "", sheet: str = EXPORT_SHEET
) -> None:
    """Write a workbook from raw XML. The target sheet is second, after one readers must ignore."""
    path.parent.mkdir(parents=True, exist_ok=True)
    parts = {
        "xl/workbook.xml": f"""<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>
            <sheet name="Notes" sheetId="1" r:id="a"/><sheet name="{sheet}" sheetId="2" r:id="b"/>
            </sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": f"""<Relationships
            xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
            <Relationship Id="a" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>
            <Relationship Id="b" Type="{_RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/data.xml"/>
            <Relationship Id="c" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/>
            </Relationships>""",
        "xl/worksheets/sheet1.xml": f"<worksheet {_MAIN_XMLNS}><sheetData><row/></sheetData></worksheet>",
        "xl/worksheets/data.xml": f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{shared_strings_xml}</sst>",
    }
    with zipfile.ZipFile(path, "w") as archive:
        for name, content in parts.items():
            archive.writestr(name, content)


def write_workbook(
    path: Path, kind: str, rows: list[dict], headers=None, **options
) -> None:
    """Write an XLSX export with shared strings. Columns are reversed unless ``headers`` is set."""
    columns = WORKBOOK_HEADERS[kind]
    headers = headers or ["Uwagi", *reversed(columns)]
    shared_strings: dict[str, int] = {}

    def render_cell(value) -> str:
        if isinstance(value, str):
            return f'<c t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    sheet_rows = [
        headers,
        *[[row.get(columns.get(header)) for header in headers] for row in rows],
    ]
    rows_xml = "".join(
        f"<row>{''.join(map(render_cell, values))}</row>" for values in sheet_rows
    )
    shared_strings_xml = "".join(
        f"<si><t>{escape(text)}</t></si>" for text in shared_strings
    )
    write_sheet(path, rows_xml, shared_strings_xml, **options)


def write_example_exports(
    folder: Path, tables: Rows, without: str | None = None
) -> str:
    """Write the worked example's export files, skipping the table named in ``without``."""
    if without != "open_orders":
        write_order_file(folder / f"orders_{RUN_DAY:%Y%m%d}.csv", tables["open_orders"])
    for kind, file_stem in {
        "stock": f"stock_{RUN_DAY:%Y%m%d}",
        "in_transit": f"in_transit_{RUN_DAY:%Y%m%d}_2750",
        "safety_stock": "safety_stock_casework",
        "kanban": "kanban",
    }.items():
        if kind != without:
            write_workbook(folder / f"{file_stem}.xlsx", kind, tables[kind])
    return str(folder)
