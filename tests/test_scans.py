"""Tests for how many times jobs scan their inputs before netting."""

from pathlib import Path

import pytest

from shortfall import Tables
from shortfall.jobs.daily import Outputs, run_department
from shortfall.operators import workload
from shortfall.operators.workload import PartitioningPlan
from shortfall.sinks.history import create_history, history_schema
from shortfall.streaming.landing import stream_table
from shortfall.streaming.orders import kpi_history_job
from tests.builders import (
    EXAMPLE_KPIS,
    RUN_DAY,
    Rows,
    order_row,
    make_example_tables,
    write_tables,
)
from tests.comparing import to_sorted_tuples
from tests.export_files import write_example_exports


@pytest.fixture
def lookups(spark, monkeypatch, configure) -> list[str]:
    """Record the physical plan of every DataFrame counted or collected during the test."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plans, df_class = [], type(spark.range(0))
    for action_name in ("count", "collect"):

        def spy_action(df, action=getattr(df_class, action_name)):
            plans.append(df._jdf.queryExecution().sparkPlan().toString())
            return action(df)

        monkeypatch.setattr(df_class, action_name, spy_action)
    return plans


def test_kpi_history_batch_is_sized_in_single_pass(
    spark, tmp_path, example_dir, lookups
):
    orders_stream = stream_table(spark, example_dir, "open_orders")
    history_df = kpi_history_job(orders_stream, example_dir, str(tmp_path)).catch_up()
    assert sum("safety_stock.parquet" in plan for plan in lookups) == 1
    assert [row[2:] for row in to_sorted_tuples(history_df)] == [EXAMPLE_KPIS]


@pytest.mark.parametrize("partitions", [1, 50])
def test_single_pass_matches_two_pass_on_null_and_duplicate_keys(
    spark, monkeypatch, partitions
):
    monkeypatch.setattr(workload, "_ROWS_PER_TASK", 10)
    material_expr = "CASE WHEN id < 11 THEN '' WHEN id < 21 THEN 'full' WHEN id > 50 THEN string(id) END"
    df = spark.range(3_001).selectExpr(f"{material_expr} AS mat_number")
    assert (
        PartitioningPlan.of(df, partitions=partitions)
        == PartitioningPlan.of(df)
        == PartitioningPlan(301, {""})
    )


def test_single_pass_on_empty_input_uses_default_parallelism(spark):
    empty_df = spark.range(0).selectExpr("string(id) AS mat_number")
    assert PartitioningPlan.of(empty_df, partitions=8) == PartitioningPlan(
        spark.sparkContext.defaultParallelism
    )


def test_department_run_scans_materialized_inputs(spark, tmp_path, lookups):
    example = make_example_tables()
    example["open_orders"] += [
        order_row(RUN_DAY, None),
        order_row(RUN_DAY, 1, mat_number=None),
    ]
    example["in_transit"].append(example["in_transit"][-1] | {"mat_number": None})
    example["po_assignments"] *= 2
    assert run_and_read_history(spark, tmp_path, example) == [EXAMPLE_KPIS]
    assert not [plan for plan in lookups if "MapInArrow" in plan]
    assert sum("po_assignments.parquet" in plan for plan in lookups) == 1


def test_department_run_handles_empty_supply_exports(spark, tmp_path):
    example = make_example_tables() | {"stock": [], "in_transit": []}
    assert run_and_read_history(spark, tmp_path, example) == [
        (1096, 1052, 18, 48, 1048)
    ]


def run_and_read_history(spark, folder: Path, example: Rows) -> list[tuple]:
    tables = Tables(spark, write_tables(folder / "tables", example))
    exports_dir = write_example_exports(folder / "exports", example)
    outputs = Outputs(detail=str(folder / "detail"), history=str(folder / "history"))
    history = create_history(spark, outputs.history, history_schema())
    run_department(tables, "casework", RUN_DAY, exports_dir, outputs)
    return [row[2:] for row in to_sorted_tuples(history.read())]
