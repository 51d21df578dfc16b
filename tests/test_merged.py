"""Test that upserts write only changed rows and that a crash causes no data loss."""

from pathlib import Path

import pytest

from shortfall.sinks import merged
from shortfall.sinks.merged import MergedTable
from tests.comparing import to_sorted_tuples


def make_key_value_rows(spark, keys: range, value: str):
    return spark.range(keys.start, keys.stop).selectExpr(
        "id AS key", f"'{value}' AS value"
    )


@pytest.fixture
def table(spark, tmp_path) -> MergedTable:
    initial_df = make_key_value_rows(spark, range(1_000), "first")
    table = MergedTable(spark, str(tmp_path), initial_df.schema, ["key"], max_changes=2)
    table.upsert(initial_df)
    return table


def data_files(table: MergedTable) -> set[str]:
    return {str(path) for path in Path(table.path).rglob("*.parquet")}


def test_single_record_upsert_writes_one_row(spark, table):
    files_before = data_files(table)
    table.upsert(make_key_value_rows(spark, range(7, 8), "second"))
    assert files_before < data_files(table)
    assert to_sorted_tuples(spark.read.parquet(*data_files(table) - files_before)) == [
        (7, "second")
    ]
    assert to_sorted_tuples(table.read().where("key IN (6, 7)")) == [
        (6, "first"),
        (7, "second"),
    ]


def test_latest_upsert_replaces_all_rows_for_key_across_compactions(spark, table):
    expected = dict.fromkeys(range(1_000), ["first"])
    for step in range(5):
        keys = range(995 + step, 1_003)
        values = [f"a{step}", f"b{step}"][: 1 + step % 2]
        df = make_key_value_rows(spark, keys, values[0])
        table.upsert(
            df.union(make_key_value_rows(spark, keys, values[1])) if values[1:] else df
        )
        expected |= dict.fromkeys(keys, values)
        assert to_sorted_tuples(table.read()) == [
            (key, value) for key in expected for value in expected[key]
        ]
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3


@pytest.mark.parametrize("earlier_merges", [0, 2])
def test_crash_during_commit_causes_no_data_loss(
    spark, table, monkeypatch, earlier_merges
):
    for step in range(earlier_merges):
        table.upsert(make_key_value_rows(spark, range(step, step + 1), "earlier"))
    rows_before = to_sorted_tuples(table.read())

    def fail_commit(_, marker_path: str) -> None:
        (Path(marker_path).parent / "part-9.parquet").write_text(
            "made up: a half-written file"
        )
        raise OSError("cluster lost")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="cluster lost"):
        patch.setattr(merged, "make_empty_file", fail_commit)
        table.upsert(make_key_value_rows(spark, range(999, 1_001), "new"))
    assert to_sorted_tuples(table.read()) == rows_before

    table.upsert(make_key_value_rows(spark, range(999, 1_001), "new"))
    assert to_sorted_tuples(table.read()) == [
        *rows_before[:-1],
        (999, "new"),
        (1_000, "new"),
    ]


def test_upsert_rejects_directory_with_unrelated_files(spark, table):
    (Path(table.path) / "notes.txt").touch()
    with pytest.raises(FileExistsError, match="merged table"):
        table.upsert(make_key_value_rows(spark, range(1), "new"))
