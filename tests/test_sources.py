"""Tests for input tables, paginated reads and the shared checkpoint folder."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from shortfall import ProductionPlan, Tables
from shortfall.sources.erp_tables import conform_erp_table, get_page, read_table
from shortfall.storage import (
    CHECKPOINT_SETTING,
    checkpoint,
    make_scratch_folder,
    get_checkpoint_folder,
    write_out,
)
from tests.builders import EXAMPLE_KPIS
from tests.comparing import to_sorted_tuples


def test_unknown_or_missing_tables_and_columns_raise(spark, example_dir):
    with pytest.raises(ValueError, match="invoices"):
        Tables(spark, invoices=spark.range(1))
    with pytest.raises(ValueError, match="stock"):
        Tables(spark)["stock"]
    with pytest.raises(ValueError, match="invoices"):
        read_table(Tables(spark, example_dir), "invoices", ["number"])
    with pytest.raises(ValueError, match="colour"):
        read_table(
            Tables(spark, example_dir), "order_items", ["delivery_plant", "colour"]
        )


def test_plan_accepts_conformed_raw_erp_tables(spark, example_dir):
    tables = Tables(spark, example_dir)
    raw_items_df = tables.order_items.selectExpr(
        "customer_order_number || '  ' AS VBELN",
        "customer_order_position AS POSNR",
        "delivery_plant AS WERKS",
        "nullif(special_stock_indicator, '') AS SOBKZ",
        "'ignored' AS OTHER",
    )
    raw_assignments_df = tables.po_assignments.toDF("EBELN", "EBELP", "VBELN", "VBELP")
    conformed_tables = tables.replacing(
        order_items=conform_erp_table(raw_items_df.union(raw_items_df), "order_items"),
        po_assignments=conform_erp_table(raw_assignments_df, "po_assignments"),
    )
    assert ProductionPlan(conformed_tables).kpis.first()[3:] == EXAMPLE_KPIS


def test_read_table_supports_catalog_views(spark):
    spark.range(10).createOrReplaceTempView("deliveries")
    page_df = read_table(
        Tables(spark), "deliveries", ["id"], "id > 5", take=2, key="id"
    )
    assert to_sorted_tuples(page_df) == [(6,), (7,)]


def test_filter_is_applied_before_pagination(spark, example_dir):
    page_df = read_table(
        Tables(spark, example_dir),
        "order_items",
        ["customer_order_number"],
        "delivery_plant = '2750'",
        skip=1,
        take=2,
    )
    assert to_sorted_tuples(page_df) == [("0000000002",), ("0000000005",)]


@pytest.mark.parametrize(
    ("skip", "take"), [(0, 0), (0, 7), (40, 30), (90, 0), (90, 50), (100, 5)]
)
def test_pagination_matches_list_slicing(spark, as_if_large, skip, take):
    df = spark.range(100).selectExpr("id * id - 50 AS source_row").repartition(3)
    keys = [(number * number - 50,) for number in range(100)]
    assert to_sorted_tuples(get_page(df, skip, take)) == keys[skip:][: take or None]


def test_negative_page_offset_raises(spark):
    with pytest.raises(ValueError):
        get_page(spark.range(1), skip=-1, take=0, key="id")


def make_stub_session(master: str, conf: dict) -> tuple[SimpleNamespace, list[str]]:
    """Return a minimal SparkSession stub and a list recording the checkpoint folders set on it."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_uses_configured_checkpoint_folder():
    session, checkpoint_dirs = make_stub_session(
        "yarn", {CHECKPOINT_SETTING: "hdfs:///shared"}
    )
    assert [get_checkpoint_folder(session)] == checkpoint_dirs == ["hdfs:///shared"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_checkpoint_folder(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(make_stub_session(master, {})[0])


def test_local_mode_falls_back_to_temp_checkpoint_folder(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert (
        Path(get_checkpoint_folder(make_stub_session("local[2]", {})[0])).parent
        == tmp_path
    )


def test_scratch_folders_are_unique_and_created_under_checkpoint_folder(spark):
    first, second = (
        Path(urlsplit(make_scratch_folder(spark, "test")).path) for _ in range(2)
    )
    assert first != second and first.is_dir()
    assert first.parent == Path(urlsplit(get_checkpoint_folder(spark)).path)


@pytest.mark.parametrize("cut", [checkpoint, write_out])
def test_intermediate_results_are_materialized_to_checkpoint_folder_without_caching(
    spark, cut
):
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    checkpoint_dir = Path(urlsplit(get_checkpoint_folder(spark)).path)
    existing_paths = set(checkpoint_dir.glob("*/*"))

    df = cut(
        spark.range(20).selectExpr("reflect('java.util.UUID', 'randomUUID') AS token")
    )
    assert to_sorted_tuples(df) == to_sorted_tuples(df.select("token"))
    assert set(checkpoint_dir.glob("*/*")) - existing_paths
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids
