"""Tests that streaming jobs match batch results despite late data, restarts and batch replays."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shortfall import Tables
from shortfall.sinks.merged import MergedTable
from shortfall.sources.tables import table_path
from shortfall.statements import load_statement
from shortfall.streaming.erp import item_changes_job, record_quality_job
from shortfall.streaming.item_tracker import item_tracker_job
from shortfall.streaming.landing import BatchLog, read_landing, stream_table
from shortfall.streaming.orders import (
    kpi_history_job,
    line_demand_job,
    order_intake_job,
)
from shortfall.streaming.reserved_stock import reserved_stock_job
from tests.builders import EXAMPLE_KPIS, make_arrow_table, make_example_tables
from tests.comparing import assert_matches_sql, to_sorted_tuples

NUM_BATCHES = 3

# Reference SQL name -> (job factory, streamed tables, whether the job reads lookup tables).
JOBS = {
    "prepare_open_orders": (order_intake_job, ["open_orders"], True),
    "line_demand": (line_demand_job, ["open_orders"], True),
    "kpi_history": (kpi_history_job, ["open_orders"], True),
    "tracked_items": (item_tracker_job, ["open_orders"], False),
    "reserved_stock_matches": (reserved_stock_job, ["open_orders", "stock"], False),
    "item_changes": (item_changes_job, ["erp_records"], False),
    "record_quality": (record_quality_job, ["erp_records"], False),
}


def write_landing_batch(
    data_dir: str, table: str, landing_dir: Path, batch_index: int
) -> None:
    """Write a random split of a table to ``landing_dir`` to simulate late data for every day."""
    arrow_table = pq.read_table(table_path(data_dir, table))
    indices = random.Random(7).sample(range(len(arrow_table)), len(arrow_table))
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table.take(indices[batch_index::NUM_BATCHES]),
        landing_dir / f"{batch_index}.parquet",
    )


@pytest.mark.parametrize("result", JOBS)
def test_job_matches_batch_result(
    spark, tmp_path, awkward_dir, monkeypatch, configure, result
):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    job_factory, source_tables, needs_lookups = JOBS[result]

    def create_job():
        streams = [
            read_landing(spark, str(tmp_path / table), table) for table in source_tables
        ]
        return job_factory(
            *streams, *([awkward_dir] if needs_lookups else []), str(tmp_path / "job")
        )

    for batch_index in range(NUM_BATCHES):
        for table in source_tables:
            write_landing_batch(awkward_dir, table, tmp_path / table, batch_index)
        job = create_job()
        if batch_index == 1:
            # The batch fails after its result is written, so the restart replays it.
            method = (
                "upsert" if isinstance(job.table, MergedTable) else "replace_partitions"
            )

            def write_then_crash(df, write=getattr(job.table, method)):
                write(df)
                raise OSError("cluster lost")

            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(job.table, method, write_then_crash)
                job.catch_up()
        else:
            job.catch_up()
    assert_matches_sql(job.result(), load_statement(result), awkward_dir)


def test_date_partitioned_table_can_be_streamed(spark, tmp_path, awkward_dir):
    orders_df = Tables(spark, awkward_dir).open_orders
    orders_df.write.partitionBy("snapshot_date").parquet(
        table_path(str(tmp_path), "open_orders")
    )
    job = item_tracker_job(
        stream_table(spark, str(tmp_path), "open_orders"), str(tmp_path / "job")
    )
    assert_matches_sql(job.catch_up(), load_statement("tracked_items"), awkward_dir)


def test_reserved_stock_batches_are_joined_incrementally(spark, tmp_path, monkeypatch):
    example = make_example_tables()
    plans = []
    original_add = BatchLog.add
    for table in ("open_orders", "stock"):
        (tmp_path / table).mkdir()
    streams = [
        read_landing(spark, str(tmp_path / name), name)
        for name in ("open_orders", "stock")
    ]
    job = reserved_stock_job(*streams, str(tmp_path / "job"))

    def spy_add(df, batch_id):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        original_add(job.table, df, batch_id)

    monkeypatch.setattr(job.table, "add", spy_add)
    for table, expected_matches in (("open_orders", 0), ("stock", 1)):
        pq.write_table(
            make_arrow_table(table, example[table]), tmp_path / table / "0.parquet"
        )
        assert job.catch_up().count() == expected_matches
    assert len(re.findall(r"Filter.*batch_id#\d+L = 1\).*\n.*Relation", plans[-1])) == 2


def test_intake_accepts_or_quarantines_every_row(spark, tmp_path, example_dir):
    for batch_index in range(NUM_BATCHES):
        write_landing_batch(
            example_dir, "open_orders", tmp_path / "landing", batch_index
        )
    orders_stream = read_landing(
        spark, str(tmp_path / "landing"), "open_orders", batch_bytes=1
    )
    job = order_intake_job(orders_stream, example_dir, str(tmp_path / "job"))

    assert job.catch_up().count() == 7
    assert job.table.read().select("batch_id").distinct().count() == NUM_BATCHES
    quarantine_df = spark.read.parquet(str(tmp_path / "job" / "quarantine"))
    assert to_sorted_tuples(quarantine_df.select("drop_reason", "orders_quantity")) == [
        ("no_order_item", "80"),
        ("no_site", "70"),
    ]


def test_late_rows_update_kpis_for_their_snapshot_date(spark, tmp_path, example_dir):
    on_time_row, *late_rows = make_example_tables()["open_orders"]
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    orders_stream = read_landing(spark, str(landing_dir), "open_orders")
    job = kpi_history_job(orders_stream, example_dir, str(tmp_path / "job"))

    pq.write_table(
        make_arrow_table("open_orders", [on_time_row]), landing_dir / "on_time.parquet"
    )
    assert [row[2:] for row in to_sorted_tuples(job.catch_up())] == [(27, 2, 2, 2, 2)]
    pq.write_table(
        make_arrow_table("open_orders", late_rows), landing_dir / "late.parquet"
    )
    assert [row[2:] for row in to_sorted_tuples(job.catch_up())] == [EXAMPLE_KPIS]
