"""Test the output that jobs write on success, rejection, failure and rerun."""

from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shortfall import ProductionPlan, Tables
from shortfall.jobs.backfill import backfill
from shortfall.jobs.daily import (
    MissingRoutesError,
    Outputs,
    check_routes,
    run_all_departments,
    run_department,
)
from shortfall.jobs.intake import audit_intake
from shortfall.jobs.item_store import OrderItemStore
from shortfall.jobs.item_versions import ItemVersions
from shortfall.operators.snapshots import get_snapshot_dates
from shortfall.sinks.detail import read_detail, write_detail
from shortfall.sinks.history import (
    append_history,
    create_history,
    history_schema,
    open_history,
)
from shortfall.sinks.refusals import open_rejection_table
from shortfall.sinks.table import StoredTable
from shortfall.sources.schemas import DAILY_TABLES
from shortfall.statements import load_statement
from shortfall.storage import checkpoint
from tests.builders import (
    EXAMPLE_KPIS,
    RUN_DAY,
    erp_item,
    make_dataframe,
    order_row,
    make_rows,
    make_example_tables,
    write_tables,
)
from tests.comparing import assert_matches_sql, to_sorted_tuples
from tests.export_files import write_example_exports

HISTORY_ROW = (RUN_DAY, "CAB1", *EXAMPLE_KPIS)


def data_files(folder) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))


@pytest.fixture
def outputs(spark, tmp_path) -> Outputs:
    create_history(spark, str(tmp_path / "history"), history_schema())
    return Outputs(detail=str(tmp_path / "detail"), history=str(tmp_path / "history"))


def with_unroutable_orders() -> dict:
    """Return the example tables plus two orders with no production line or route to their plant."""
    tables = make_example_tables()
    for order_number, plant in ((21, "6210"), (22, "")):
        tables["open_orders"].append(
            order_row(RUN_DAY, order_number, mat_description="other")
        )
        tables["order_items"].append(erp_item(order_number, plant))
    return tables


def test_rerun_from_files_overwrites_detail_and_appends_history(
    spark, tmp_path, example_dir, outputs
):
    exports_dir = write_example_exports(tmp_path / "exports", make_example_tables())
    for _ in range(2):
        run_department(
            Tables(spark, example_dir), "casework", RUN_DAY, exports_dir, outputs
        )
    assert (
        to_sorted_tuples(open_history(spark, outputs.history).read())
        == [HISTORY_ROW] * 2
    )
    detail_df = read_detail(spark, outputs.detail).select(
        "run_date", "controller_label", "line"
    )
    assert to_sorted_tuples(detail_df) == [(RUN_DAY, "C10_C11", "CAB1")] * 4


def test_department_without_kanban_does_not_require_kanban_workbook(
    spark, tmp_path, outputs
):
    example = make_example_tables()
    example["departments"][0]["kanban_plant"] = None
    exports_dir = write_example_exports(tmp_path / "exports", example, without="kanban")
    tables = Tables(spark, write_tables(tmp_path / "tables", example))
    run = run_department(tables, "casework", RUN_DAY, exports_dir, outputs)
    assert run.published and run.kpis.first().orders_level_all == 1053


@pytest.mark.parametrize(
    "absent", ["open_orders", "stock", "in_transit", "safety_stock", "kanban"]
)
def test_missing_export_fails_run(spark, tmp_path, example_dir, outputs, absent):
    exports_dir = write_example_exports(
        tmp_path / "exports", make_example_tables(), without=absent
    )
    files_before = data_files(tmp_path)
    with pytest.raises(FileNotFoundError):
        run_department(
            Tables(spark, example_dir), "casework", RUN_DAY, exports_dir, outputs
        )
    assert data_files(tmp_path) == files_before


def test_unknown_department_is_noop(spark, tmp_path, example_dir, outputs):
    files_before = data_files(tmp_path)
    assert (
        run_department(Tables(spark, example_dir), "paint", RUN_DAY, "nowhere", outputs)
        is None
    )
    assert data_files(tmp_path) == files_before


def test_missing_routes_are_all_reported_and_nothing_is_written(
    spark, tmp_path, outputs, caplog
):
    example = with_unroutable_orders()
    tables = Tables(spark, write_tables(tmp_path / "tables", example))
    exports_dir = write_example_exports(tmp_path / "exports", example)
    files_before = data_files(tmp_path)

    with pytest.raises(MissingRoutesError) as exc_info:
        run_department(tables, "casework", RUN_DAY, exports_dir, outputs)
    assert [route.delivery_plant for route in exc_info.value.routes] == ["", "6210"]

    run = run_all_departments(tables, outputs)
    assert not run.published and run.kpis.first()[-5:] == EXAMPLE_KPIS
    assert "'2750' to '6210'" in caplog.text and "'2750' to ''" in caplog.text
    assert data_files(tmp_path) == files_before


def test_all_missing_routes_are_written_to_rejection_table(spark, tmp_path):
    example = make_example_tables()
    for order_number in range(100, 150):
        example["open_orders"].append(order_row(RUN_DAY, order_number))
        example["order_items"].append(erp_item(order_number, f"bad {order_number}"))
    tables = Tables(spark, write_tables(tmp_path / "tables", example))
    with pytest.raises(MissingRoutesError, match="and 30 more"):
        check_routes(ProductionPlan(tables), str(tmp_path / "refusals"))
    assert spark.read.parquet(str(tmp_path / "refusals")).count() == 50


@pytest.mark.parametrize("run_date", [RUN_DAY, None])
def test_daily_run_prunes_other_date_partitions(
    spark, tmp_path, example_dir, outputs, run_date
):
    tables, sources = Tables(spark, example_dir), {}
    for name in DAILY_TABLES:
        tables[name].write.partitionBy("snapshot_date").parquet(str(tmp_path / name))
        other_partition = tmp_path / name / "snapshot_date=2026-06-25"
        other_partition.mkdir()
        (other_partition / "part-0.parquet").write_text(
            "made up, so that opening it fails the run"
        )
        sources[name] = {"path": str(tmp_path / name)}
    run_all_departments(tables.with_settings(sources=sources), outputs, run_date)
    assert to_sorted_tuples(open_history(spark, outputs.history).read()) == [
        HISTORY_ROW
    ]


def test_all_departments_publish_from_tables(spark, example_dir, outputs):
    assert run_all_departments(Tables(spark, example_dir), outputs).published
    assert to_sorted_tuples(open_history(spark, outputs.history).read()) == [
        HISTORY_ROW
    ]
    assert read_detail(spark, outputs.detail).count() == 4


def test_date_without_order_export_fails_run(spark, example_dir, outputs):
    with pytest.raises(FileNotFoundError, match="2026-06-27"):
        run_all_departments(Tables(spark, example_dir), outputs, date(2026, 6, 27))


def test_missing_history_table_fails_before_any_write(spark, tmp_path, example_dir):
    invalid_outputs = Outputs(
        detail=str(tmp_path / "detail"), history=str(tmp_path / "mistyped")
    )
    with pytest.raises(FileNotFoundError, match="mistyped"):
        run_all_departments(Tables(spark, example_dir), invalid_outputs)
    assert not list(tmp_path.iterdir())


def test_history_schema_is_fixed_and_columns_resolve_by_name(spark, tmp_path):
    path = str(tmp_path / "history")
    schema = StructType.fromDDL(
        "`Remark no. 1` string, line string, run_date date, level bigint"
    )
    create_history(spark, path, schema)
    assert create_history(spark, path, history_schema()).schema == schema

    kpis_df = spark.sql(
        "SELECT 7 AS level, 'x' AS extra, DATE '2026-06-26' snapshot_date, '007' line"
    )
    append_history(kpis_df, path)
    assert to_sorted_tuples(open_history(spark, path).read()) == [
        (None, "007", RUN_DAY, 7)
    ]


def test_history_supports_planner_headers_and_string_columns(
    spark, tmp_path, example_dir
):
    schema_ddl = """
        run_date date, LINE string, `ORDERS LEVEL (GR C)` string, `ORDERS LEVEL (GR C - 5)` int
    """
    history = create_history(spark, str(tmp_path), StructType.fromDDL(schema_ddl))
    append_history(ProductionPlan.from_folder(spark, example_dir).kpis, str(tmp_path))
    assert to_sorted_tuples(history.read()) == [(RUN_DAY, "CAB1", "1028", 24)]


def test_write_detail_clears_line_without_rows_and_preserves_other_lines(
    spark, tmp_path, awkward_dir
):
    tables = Tables(spark, awkward_dir)
    path = str(tmp_path / "detail")
    detail_df = checkpoint(ProductionPlan(tables, days=[RUN_DAY]).detail)
    write_detail(detail_df, tables.production_lines, path)
    other_line_rows = to_sorted_tuples(read_detail(spark, path).where("line <> '007'"))
    assert 0 < len(other_line_rows) < read_detail(spark, path).count()

    write_detail(
        detail_df.limit(0), tables.production_lines.where("line = '007'"), path
    )
    assert to_sorted_tuples(read_detail(spark, path)) == other_line_rows
    assert spark.read.parquet(path).count() == len(other_line_rows)


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    df = spark.range(100).selectExpr("id", "string(id % 3) AS part")
    table = StoredTable(spark, str(tmp_path / "table"), df.schema, "part")
    table.append(df)
    failing_df = df.withColumn(
        "id", F.expr("if(id = 99, raise_error('disk full'), -id)")
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace_partitions(failing_df)
    assert to_sorted_tuples(table.read()) == to_sorted_tuples(df)


def test_truncating_partitions_with_special_characters_preserves_others(
    spark, tmp_path
):
    partition_values = ["", "..", "a/b", "it's", "007", "7", "a", "*"]
    df = spark.range(1).select("id", F.explode(F.lit(partition_values)).alias("part"))
    table = StoredTable(spark, str(tmp_path / "table"), df.schema, "part")
    table.append(df)
    table.empty_partitions([value] for value in [*partition_values[:5], "*", "absent"])
    assert to_sorted_tuples(table.read()) == [(0, "7"), (0, "a")]


def test_write_rejects_directory_with_unrelated_files(spark, tmp_path):
    target_dir = tmp_path / "reports [old]"
    target_dir.mkdir()
    (target_dir / "notes.txt").touch()
    df = spark.range(3).selectExpr("id", "id AS part")
    with pytest.raises(FileExistsError, match="part="):
        StoredTable(spark, str(target_dir), df.schema, "part").replace_partitions(df)


def test_backfill_resumes_after_crash_and_is_idempotent(
    spark, tmp_path, awkward_dir, monkeypatch
):
    tables = Tables(spark, awkward_dir)
    history_path = str(tmp_path / "history")
    rejections_path = str(tmp_path / "refusals")
    snapshot_dates = get_snapshot_dates(tables.open_orders)
    original_replace_partitions = StoredTable.replace_partitions

    def fail_on_second_batch(table, df):
        if table.path == history_path and not table.read().isEmpty():
            raise OSError("cluster lost")
        original_replace_partitions(table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StoredTable, "replace_partitions", fail_on_second_batch)
        backfill(tables, history_path, rejections_path, days_per_step=5)
    files_after_crash = data_files(tmp_path)

    assert backfill(tables, history_path, rejections_path).written == snapshot_dates[5:]
    files_after_resume = data_files(tmp_path)
    assert files_after_resume > files_after_crash
    sql = load_statement("backfill_kpi_history")
    assert_matches_sql(open_history(spark, history_path).read(), sql, awkward_dir)
    rejections_df = open_rejection_table(spark, rejections_path).read()
    assert_matches_sql(rejections_df, load_statement("unroutable_orders"), awkward_dir)

    rerun = backfill(tables, history_path, rejections_path)
    assert (rerun.written, rerun.refused, data_files(tmp_path)) == (
        [],
        [],
        files_after_resume,
    )


def test_rejected_dates_can_be_retried_after_adding_routes(spark, tmp_path):
    tables = Tables(spark, write_tables(tmp_path / "tables", with_unroutable_orders()))
    paths = str(tmp_path / "history"), str(tmp_path / "refusals")
    assert backfill(tables, *paths).refused == [RUN_DAY]

    new_legs = make_rows("route_legs", ("2750", "6210", 0, 1), ("2750", "", 0, 1))
    legs_df = tables.route_legs.union(make_dataframe(spark, "route_legs", new_legs))
    backfill(tables.replacing(route_legs=legs_df), *paths, retry_refused=True)
    assert to_sorted_tuples(open_history(spark, paths[0]).read()) == [HISTORY_ROW]
    assert spark.read.schema("order_rows long").parquet(paths[1]).isEmpty()


def test_intake_quarantine_preserves_raw_values(spark, tmp_path, example_dir):
    path = str(tmp_path / "quarantine")
    funnel_df = audit_intake(Tables(spark, example_dir), path)
    assert funnel_df.where("outcome = 'counted'").first()[2:] == (4, 1048.5)
    quarantined_df = spark.read.parquet(path).select(
        "outcome", "orders_quantity", "dispatch_date_original"
    )
    assert to_sorted_tuples(quarantined_df) == [
        ("bad_date", "4", "00.00.0000"),
        ("bad_quantity", "abc", "29.06.2026"),
        ("no_line", "90", "29.06.2026"),
        ("no_order_item", "80", "29.06.2026"),
        ("no_site", "70", "29.06.2026"),
    ]


def test_item_store_keeps_latest_record_and_quarantines_malformed_records(
    spark, tmp_path
):
    store = OrderItemStore(spark, str(tmp_path / "items"), str(tmp_path / "quarantine"))
    seed_rows = [
        erp_item(1, "2750", "E"),
        erp_item(1, "9999"),
        erp_item(2_000_000, "2750"),
    ]
    store.seed(make_dataframe(spark, "order_items", seed_rows))
    files_after_seed = data_files(tmp_path / "items")

    # Synthetic ERP responses: a newer record, a truncated one, and a late-arriving older one.
    responses = [
        (9, "0000000001§000010§0420§ "),
        (9, "0000000001§0000"),
        (8, "0000000001§000010§1630§E"),
    ]
    rows = [
        (datetime(2026, 6, day, tzinfo=UTC), "order_items", text)
        for day, text in responses
    ]
    records_df = make_dataframe(spark, "erp_records", make_rows("erp_records", *rows))
    store.merge(records_df.where("source_row < 7"))
    files_after_merge = data_files(tmp_path)
    assert files_after_seed and files_after_seed < files_after_merge

    store.merge(records_df)
    store.seed(make_dataframe(spark, "order_items", seed_rows))
    assert data_files(tmp_path) == files_after_merge
    assert to_sorted_tuples(store.read()) == [
        ("0000000001", "000010", "0420", "", rows[0][0]),
        ("0002000000", "000010", "2750", "", None),
    ]
    assert [row.raw_record for row in store.quarantine.read().collect()] == [
        "0000000001§0000"
    ]


def test_incremental_merge_matches_full_build(spark, tmp_path, awkward_dir):
    orders_df = Tables(spark, awkward_dir).open_orders
    versions = ItemVersions(spark, str(tmp_path))
    for snapshot_date in get_snapshot_dates(orders_df):
        versions.merge(orders_df, snapshot_date)
    assert_matches_sql(
        versions.read(), load_statement("order_item_history"), awkward_dir
    )

    files_before = data_files(tmp_path)
    versions.merge(orders_df, snapshot_date)
    assert data_files(tmp_path) == files_before
    with pytest.raises(ValueError, match="Cannot merge"):
        versions.merge(orders_df, date(2026, 6, 8))
    with pytest.raises(FileNotFoundError, match="2026-06-29"):
        versions.merge(orders_df, date(2026, 6, 29))
    with pytest.raises(FileExistsError):
        versions.build(orders_df)


def test_merging_same_date_again_includes_late_arriving_rows(
    spark, tmp_path, small_dir
):
    orders_df = Tables(spark, small_dir).open_orders
    latest_date = get_snapshot_dates(orders_df)[-1]
    versions = ItemVersions(spark, str(tmp_path))
    versions.build(orders_df.where(F.col("snapshot_date") < latest_date))
    versions.merge(orders_df.where("hash(mat_number) > 0").distinct(), latest_date)
    versions.merge(orders_df, latest_date)
    assert_matches_sql(versions.read(), load_statement("order_item_history"), small_dir)
