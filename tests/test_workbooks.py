"""Tests for reading and writing workbooks. The XML and edge-case strings are synthetic."""

import random
import tracemalloc
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shortfall import ProductionPlan, Tables
from shortfall.jobs.ingest import (
    load_order_exports,
    load_workbook_exports,
    union_workbook_tables,
)
from shortfall.jobs.result_workbooks import (
    import_history,
    read_detail_workbooks,
    write_detail_workbooks,
)
from shortfall.sinks.detail import build_detail_rows
from shortfall.sinks.history import create_history, history_schema
from shortfall.sinks.workbooks import text_cell, write_workbooks
from shortfall.sources import xlsx
from shortfall.sources.workbooks import EXPORT_SHEET, Export, read_workbook_exports
from tests.builders import RUN_DAY, make_example_tables, write_tables
from tests.comparing import to_sorted_tuples
from tests.export_files import write_example_exports, write_sheet, write_workbook
from tests.test_plans import physical_plan


def inline(text: str, address: str = "") -> str:
    ref_attr = f'r="{address}"' if address else ""
    return f'<c {ref_attr} t="inlineStr"><is><t>{text}</t></is></c>'


def materials(*mat_numbers: str) -> list[dict]:
    return [{"mat_number": mat_number} for mat_number in mat_numbers]


def test_reads_all_cell_types(tmp_path):
    cells = {
        '<c t="s"><v>0</v></c>': " 0042 ",
        '<c t="s"><v>1</v></c>': "bold and plain",
        '<c t="s"><v>2</v></c>': None,
        inline("a &amp; b_x000D__x005F_x0041_"): "a & b\r_x0041_",
        inline("_xD83D__xDCE6_"): "📦",
        "<c><v>6400000470</v></c>": "6400000470",
        "<c><v>6.4E9</v></c>": "6400000000",
        "<c><v>1230.0</v></c>": "1230",
        "<c><v>-1.25E-1</v></c>": "-0.125",
        "<c><f>1+1</f><v>2</v></c>": "2",
        '<c t="str"><f>A1</f><v>007</v></c>': "007",
        "<c><f>1+1</f></c>": None,
        '<c t="e"><v>#N/A</v></c>': None,
        '<c s="3"/>': None,
    }
    shared_strings = """<si><t xml:space="preserve"> 0042 </t></si>
        <si><r><rPr><b/></rPr><t>bold</t></r><r><t> and plain</t></r><rPh><t>x</t></rPh></si>
        <si><t/></si>"""
    path = tmp_path / "cells.xlsx"
    write_sheet(
        path,
        "".join(f"<row>{cell}</row>" for cell in [inline("H"), *cells]),
        shared_strings,
    )
    parsed_rows = xlsx.read_sheet(path.read_bytes(), EXPORT_SHEET, ["H"])
    assert [value for (value,) in parsed_rows] == list(cells.values())


def test_missing_cells_and_rows_are_read_as_null(tmp_path):
    path = tmp_path / "gaps.xlsx"
    write_sheet(
        path,
        f"""<row r="2">{inline("near", "B2")}{inline("far", "AB2")}</row>
            <row r="3">{inline("1", "AB3")}</row>
            <row r="5">{inline("x", "A5")}{inline("2")}</row>
            <row r="6"/>""",
    )
    assert list(xlsx.read_sheet(path.read_bytes(), EXPORT_SHEET, ["far", "near"])) == [
        ["1", None],
        [None, None],
        [None, "2"],
        [None, None],
    ]


def test_row_numbers_are_consecutive_across_export_parts(spark, tmp_path):
    for name, rows in {
        "in_transit_20260626_0420": materials("a", "b"),
        "in_transit_20260626_0420.2": [],
        "later/in_transit_20260626_0420.3": [{}, *materials("c")],
        "in_transit_20260626_0420.10": materials("d"),
        "in_transit_20260625_a%2Eb+c": materials("e"),
    }.items():
        write_workbook(tmp_path / f"{name}.xlsx", "in_transit", rows)
    (tmp_path / "~$in_transit_20260626_0420.xlsx").write_text(
        "lock file of a spreadsheet program"
    )

    tables = read_workbook_exports(spark, str(tmp_path))
    df = tables["in_transit"].select(
        "snapshot_date", "export_site", "source_row", "mat_number"
    )
    assert to_sorted_tuples(df) == [
        (date(2026, 6, 25), "a.b c", 1, "e"),
        *[
            (RUN_DAY, "0420", *row)
            for row in enumerate(["a", "b", None, "c", "d"], start=1)
        ],
    ]
    assert tables["stock"].isEmpty()


@pytest.mark.parametrize(
    ("name", "options", "complaint"),
    [
        (
            "kanban.xlsx",
            {"sheet": "Sheet1"},
            "kanban.xlsx: it has no sheet 'Exported data'",
        ),
        (
            "kanban.xlsx",
            {"headers": ["NrMat.", "L.poj.aktiv"]},
            "lacks the headers.*Zawart pojemn",
        ),
        ("kanban_old.xlsx", {}, "does not say which export"),
        ("copy/kanban.2.xlsx", {}, "twice"),
    ],
)
def test_invalid_workbook_raises(spark, tmp_path, name, options, complaint):
    write_workbook(tmp_path / "kanban.2.xlsx", "kanban", materials("a"))
    write_workbook(tmp_path / name, "kanban", materials("b"), **options)
    with pytest.raises(Exception, match=complaint):
        read_workbook_exports(spark, str(tmp_path))


def test_non_numeric_quantity_raises(spark, tmp_path):
    write_workbook(tmp_path / "kanban.xlsx", "kanban", [{"num_of_containers": "two"}])
    with pytest.raises(Exception, match="kanban, row 1: two is not a quantity"):
        read_workbook_exports(spark, str(tmp_path))["kanban"].collect()


def test_only_requested_workbooks_are_opened(spark, tmp_path):
    write_workbook(tmp_path / "safety_stock_a%2Fb.xlsx", "safety_stock", materials("a"))
    for ignored_file in ("safety_stock_other.xlsx", "notes.xlsx"):
        (tmp_path / ignored_file).write_text("not a workbook")
    requested_exports = [Export("safety_stock", owner="a/b")]
    df = read_workbook_exports(spark, str(tmp_path), requested_exports)["safety_stock"]
    assert to_sorted_tuples(df.select("department", "mat_number")) == [("a/b", "a")]
    with pytest.raises(FileNotFoundError, match="kanban"):
        read_workbook_exports(
            spark, str(tmp_path), [*requested_exports, Export("kanban")]
        )


def test_kpis_from_loaded_exports_match_original_tables(spark, tmp_path, example_dir):
    example = make_example_tables()
    exports_dir = write_example_exports(tmp_path / "exports", example)
    for _ in range(2):
        loaded = load_workbook_exports(spark, exports_dir, str(tmp_path / "tables"))
    assert union_workbook_tables(loaded).count() == sum(
        len(example[name]) for name in loaded
    )

    ingested = Tables(spark, str(tmp_path / "tables"))
    original = Tables(spark, example_dir)
    tables = original.replacing(
        open_orders=load_order_exports(
            spark, exports_dir, str(tmp_path / "orders")
        ).read(),
        **{name: ingested[name] for name in loaded},
    )
    assert to_sorted_tuples(ProductionPlan(tables).kpis) == to_sorted_tuples(
        ProductionPlan(original).kpis
    )


def test_load_overwrites_only_matching_partitions_even_when_export_is_empty(
    spark, tmp_path
):
    exports_dir = tmp_path / "exports"
    data_dir = str(tmp_path / "tables")
    for name in ("20260625_0420", "20260626_0420", "20260626_2750"):
        write_workbook(
            exports_dir / f"in_transit_{name}.xlsx", "in_transit", materials(name)
        )
    load_workbook_exports(spark, str(exports_dir), data_dir)

    def read_stored_materials() -> list[str]:
        df = spark.read.parquet(f"{data_dir}/in_transit.parquet").select("mat_number")
        return [material for (material,) in to_sorted_tuples(df)]

    (exports_dir / "in_transit_20260625_0420.xlsx").write_text(
        "another day's file is not opened"
    )
    write_workbook(exports_dir / "in_transit_20260626_0420.xlsx", "in_transit", [])
    load_workbook_exports(spark, str(exports_dir), data_dir, RUN_DAY)
    assert read_stored_materials() == ["20260625_0420", "20260626_2750"]

    write_workbook(
        exports_dir / "w drodze [100%].XLSX", "in_transit", materials("named")
    )
    files_by_export = {Export("in_transit", RUN_DAY, "2750"): ["w drodze [100%].XLSX"]}
    load_workbook_exports(spark, str(exports_dir), data_dir, named=files_by_export)
    assert read_stored_materials() == ["20260625_0420", "named"]


def test_folder_without_workbooks_loads_no_rows(spark, tmp_path):
    assert union_workbook_tables(
        load_workbook_exports(spark, str(tmp_path), f"{tmp_path}/tables")
    ).isEmpty()


def test_arbitrary_text_round_trips(spark, tmp_path):
    rng = random.Random(6)
    tokens = [
        *" <>&\"'\n\r\t\x00\x1f_aé📦",
        "_x0041_",
        "_x000D",
        "&amp;",
        "]]>",
        chr(0xFFFF),
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(1_000)]
    texts += [None, None]
    df = spark.createDataFrame(pa.table({"place": range(len(texts)), "text": texts}))
    output_dir = tmp_path / "new folder"
    write_args = (
        df.withColumn("workbook", F.lit("a.xlsx")),
        str(output_dir),
        'A "sheet"',
    )
    write_workbooks(*write_args, {"<Text>": text_cell(F.col("text"))})

    parsed_rows = xlsx.read_sheet(
        (output_dir / "a.xlsx").read_bytes(), 'A "sheet"', ["<Text>"]
    )
    assert [text for (text,) in parsed_rows] == texts
    with pytest.raises(FileExistsError):
        write_workbooks(*write_args, {})


def test_detail_over_row_limit_is_split_across_workbooks(spark, tmp_path):
    example = make_example_tables()
    line_without_products = example["production_lines"][0] | {
        "line": "NEW",
        "prefixes": [],
    }
    example["production_lines"].append(line_without_products)
    tables = Tables(spark, write_tables(tmp_path / "tables", example))
    detail_df = build_detail_rows(
        ProductionPlan(tables).detail, tables.production_lines
    )
    output_dir = tmp_path / "workbooks"
    write_detail_workbooks(
        detail_df, tables.production_lines, str(output_dir), rows_per_workbook=3
    )

    expected_files = ["detail_CAB1.1.xlsx", "detail_CAB1.2.xlsx", "detail_NEW.1.xlsx"]
    assert sorted(path.name for path in output_dir.iterdir()) == expected_files
    assert to_sorted_tuples(
        read_detail_workbooks(spark, str(output_dir), detail_df.schema)
    ) == to_sorted_tuples(detail_df)


def test_manual_history_import_is_idempotent(spark, tmp_path):
    rows = [
        map(inline, ["Day", "ORDERS LEVEL (GR C)", "LINE", "ORDERS LEVEL (ALL)"]),
        [inline("2026-06-25"), inline("7"), inline("007"), inline("9")],
        [],
        ["<c><v>46199</v></c>", "<c/>", inline("007"), "<c><v>12</v></c>"],
    ]
    path = tmp_path / "kept.xlsx"
    write_sheet(
        path, "".join(f"<row>{''.join(row)}</row>" for row in rows), sheet="Plant"
    )
    history = create_history(
        spark, str(tmp_path / "history"), history_schema(horizons=())
    )
    for _ in range(2):
        import_history(history, str(path), "Plant", date_heading="Day")
    assert to_sorted_tuples(history.read()) == [
        (date(2026, 6, 25), "007", 9, 7),
        (RUN_DAY, "007", 12, None),
    ]


def test_exceeding_sheet_row_limit_raises():
    with pytest.raises(ValueError, match="at most"):
        xlsx.build_workbook("Sheet", ["H"], ["<row/>"] * xlsx.MAX_SHEET_ROWS)


def test_build_workbook_does_not_buffer_sheet_xml_in_memory():
    rows = (f"<row>{inline(f'{number:01000d}')}</row>" for number in range(20_000))
    tracemalloc.start()
    try:
        content = xlsx.build_workbook("Sheet", ["H"], rows)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4_000_000
    assert [int(text) for (text,) in xlsx.read_sheet(content, "Sheet", ["H"])] == [
        *range(20_000)
    ]


def test_uses_one_partition_per_workbook_and_sorts_before_rendering(
    spark, tmp_path, monkeypatch
):
    df = spark.range(50).selectExpr(
        "id AS place", "concat(id % 5, '.xlsx') AS workbook"
    )
    plans, map_in_arrow = [], type(df).mapInArrow
    monkeypatch.setattr(
        type(df),
        "mapInArrow",
        lambda *args: plans.append(physical_plan(args[0])) or map_in_arrow(*args),
    )
    write_workbooks(
        df, str(tmp_path / "new"), "Sheet", {"H": text_cell(F.col("place"))}
    )
    _, pre_sort_plan = plans[0].split("- Sort ")
    assert (
        ", 5), REPARTITION_BY_NUM" in pre_sort_plan and "inlineStr" not in pre_sort_plan
    )
    parsed_rows = xlsx.read_sheet(
        (tmp_path / "new/3.xlsx").read_bytes(), "Sheet", ["H"]
    )
    assert [int(text) for (text,) in parsed_rows] == [*range(3, 50, 5)]
