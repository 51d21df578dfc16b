"""End-to-end CLI tests, from export files to the published history table."""

import pytest

from shortfall.catalog import discover_queries
from shortfall.cli import EXIT_REJECTED, main
from shortfall.jobs.result_workbooks import HISTORY_SHEET
from shortfall.sinks.history import open_history
from shortfall.sources.schemas import SCHEMAS
from shortfall.sources.tables import table_path
from shortfall.sources.workbooks import WORKBOOK_HEADERS
from shortfall.sources.xlsx import read_sheet
from tests.builders import (
    EXAMPLE_KPIS,
    RUN_DAY,
    make_dataframe,
    make_example_tables,
    write_tables,
)
from tests.comparing import to_sorted_tuples
from tests.export_files import write_example_exports, write_order_file, write_workbook


def run(command: str) -> int:
    return main(command.split())


def test_export_files_and_loaded_tables_publish_same_row(spark, tmp_path):
    example = make_example_tables()
    tables_dir = tmp_path / "tables"
    for name in SCHEMAS.keys() - {"open_orders", *WORKBOOK_HEADERS}:
        make_dataframe(spark, name, example.get(name, [])).write.parquet(
            table_path(str(tables_dir), name)
        )
    exports_dir = write_example_exports(tmp_path / "exports", example)
    history_arg = f"--history {tmp_path}/history"
    common_args = f"--tables {tables_dir} --detail {tmp_path}/detail {history_arg}"

    for command in (
        f"create-history {history_arg}",
        f"run-department --department casework --date {RUN_DAY} --exports {exports_dir} {common_args}",
        f"load-orders --exports {exports_dir} --into {tmp_path}/orders",
        f"load-workbooks --exports {exports_dir} --tables {tables_dir}",
        f"run-all --typed-orders {tmp_path}/orders {common_args}",
        f"write-workbooks --into {tmp_path}/workbooks {common_args}",
    ):
        assert run(command) == 0
    published_rows = to_sorted_tuples(open_history(spark, f"{tmp_path}/history").read())
    assert published_rows == [(RUN_DAY, "CAB1", *EXAMPLE_KPIS)] * 2

    assert (tmp_path / "workbooks/detail/detail_CAB1.1.xlsx").exists()
    workbook = (tmp_path / "workbooks/history/history_2026.xlsx").read_bytes()
    headers = ["RUN DATE", "LINE", "ORDERS LEVEL (ALL)", "ORDERS LEVEL (GR C - 10)"]
    sheet_rows = list(read_sheet(workbook, HISTORY_SHEET, headers))
    assert sheet_rows == [["2026-06-26", "CAB1", "1065", "1024"]] * 2

    run(f"create-history --history {tmp_path}/copy")
    run(
        f"import-history --history {tmp_path}/copy --workbooks {tmp_path}/workbooks/history"
    )
    assert (
        to_sorted_tuples(open_history(spark, f"{tmp_path}/copy").read())
        == published_rows
    )


def test_run_department_accepts_custom_workbook_paths(spark, tmp_path, example_dir):
    example, workbook_args = make_example_tables(), ""
    write_order_file(tmp_path / "in" / f"{RUN_DAY:%Y%m%d}.csv", example["open_orders"])
    for index, workbook_type in enumerate(WORKBOOK_HEADERS):
        write_workbook(
            tmp_path / "in" / str(index) / "export.xlsx",
            workbook_type,
            example[workbook_type],
        )
        workbook_args += f" --workbook {workbook_type} {index}/export.xlsx"
    output_args = f"--detail {tmp_path}/detail --history {tmp_path}/history"
    input_args = f"--date {RUN_DAY} --exports {tmp_path}/in --tables {example_dir} {workbook_args}"
    run(f"create-history --history {tmp_path}/history")
    assert run(f"run-department --department casework {input_args} {output_args}") == 0
    history = open_history(spark, f"{tmp_path}/history")
    assert to_sorted_tuples(history.read()) == [(RUN_DAY, "CAB1", *EXAMPLE_KPIS)]


def test_streams_and_queries_load_lines_rules_and_sources_from_settings_file(
    spark, tmp_path
):
    example = make_example_tables()
    example["open_orders"][5]["dispatch_date_original"] = "29.06.26"
    make_dataframe(
        spark, "order_items", example.pop("order_items")
    ).createOrReplaceTempView("erp_items")
    (tmp_path / "settings.toml").write_text("""
        rules = { further_date_formats = "dd.MM.yy", not_stocked_prefix = "00" }
        sources.order_items.table = "erp_items"

        [[production_lines]]
        line = "NEW"
        department = "casework"
        controllers = "C10"
        prefixes = "CB"
        """)
    tables_dir = write_tables(tmp_path / "in", example)
    input_args = f"--tables {tables_dir} --settings {tmp_path}/settings.toml"
    run(f"stream kpi-history {input_args} --into {tmp_path}/job")
    run(f"query order_level_kpis {input_args} --output {tmp_path}/kpis")
    # These settings include the sample's safety stock of 100 and parse the date for 4 more units.
    kpis = ("NEW", 1165, 1028, 10, 28, 1028)
    assert to_sorted_tuples(open_history(spark, f"{tmp_path}/job/history").read()) == [
        (RUN_DAY, *kpis)
    ]
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/kpis")) == [
        (RUN_DAY, "casework", *kpis)
    ]


def test_rejected_run_returns_rejected_exit_code(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path / "tables", make_example_tables() | {"route_legs": []}
    )
    common_args = f"--tables {tables_dir} --history {tmp_path}/history"
    assert (
        run(f"backfill {common_args} --refusals {tmp_path}/refusals") == EXIT_REJECTED
    )
    assert run(f"run-all {common_args} --detail {tmp_path}/detail") == EXIT_REJECTED


@pytest.mark.parametrize(
    ("command", "result", "rows"),
    [
        ("merge-items", "order_items/*", 8),
        ("item-versions", "*", 9),
        (f"item-versions --date {RUN_DAY}", "*", 9),
        ("stream line-demand", "line_demand", 1),
        ("stream reserved-stock", "matches", 1),
    ],
)
def test_incremental_jobs_write_expected_row_counts(
    spark, tmp_path, example_dir, command, result, rows
):
    assert run(f"{command} --tables {example_dir} --into {tmp_path}/out") == 0
    assert spark.read.parquet(f"{tmp_path}/out/{result}").count() == rows


def test_query_accepts_typed_parameters(spark, tmp_path, example_dir):
    query_args = (
        "--set prefixes ['CB4','CB7'] --set kanban_plant 0420 --set horizons [3,5,10]"
    )
    run(
        f"query adhoc_line_kpis --tables {example_dir} {query_args} --output {tmp_path}/kpis"
    )
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/kpis")) == [
        (RUN_DAY, *EXAMPLE_KPIS)
    ]


def test_query_prints_rows_and_rejects_unknown_parameters(spark, example_dir, capsys):
    run(f"query list_order_items --tables {example_dir} --set due_by 2026-06-26")
    stdout = capsys.readouterr().out
    assert "0000000004" in stdout and "0000000001" not in stdout
    with pytest.raises(SystemExit, match="colour"):
        run(f"query list_order_items --tables {example_dir} --set colour red")


def test_list_prints_every_query_with_description(capsys):
    assert run("list") == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()
