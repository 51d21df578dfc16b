"""Tests for reading order exports written by Python's csv module. Edge-case text is synthetic."""

import random
from collections import Counter
from datetime import date

import pytest

from shortfall.jobs.ingest import load_order_exports
from shortfall.sources.order_exports import ORDER_HEADERS, read_order_exports
from tests.builders import RUN_DAY, order_row
from tests.comparing import to_sorted_tuples
from tests.export_files import write_order_file

HEADERS = list(ORDER_HEADERS)
DAY_BEFORE = date(2026, 6, 25)


def order_numbers_by_day(orders_df) -> list[tuple]:
    return to_sorted_tuples(
        orders_df.selectExpr("snapshot_date", "int(customer_order_number)")
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("block_bytes", ["128m", "7k"])
def test_arbitrary_text_round_trips(spark, tmp_path, configure, line_end, block_bytes):
    configure({"spark.sql.files.maxPartitionBytes": block_bytes})
    rng = random.Random(4)
    tokens = [
        *' ;;""\\\n\r\t\x00#,\'0aé📦',
        "\r\n",
        "WADAT",
        "null",
        "\N{LINE SEPARATOR}",
    ]
    rows = [
        {
            column: "".join(rng.choices(tokens, k=rng.randint(0, 5)))
            for column in ORDER_HEADERS.values()
        }
        for _ in range(2_000)
    ]
    rows += [
        dict.fromkeys(rows[0], ""),
        rows[0] | {"mat_description": "long " * 20_000},
    ]
    write_order_file(tmp_path / "orders_20260626.csv", rows, line_end=line_end)
    actual = (
        read_order_exports(spark, str(tmp_path))
        .select(*ORDER_HEADERS.values())
        .collect()
    )
    assert Counter(actual) == Counter(
        tuple(text or None for text in row.values()) for row in rows
    )


def test_large_unquoted_file_is_split_across_tasks(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "2m"})
    rows = [
        order_row(RUN_DAY, number, mat_description="x" * 400)
        for number in range(20_000)
    ]
    write_order_file(tmp_path / "orders_20260626.csv", rows)
    orders_df = read_order_exports(spark, str(tmp_path))
    assert len(orders_df.inputFiles()) > 4
    assert order_numbers_by_day(orders_df) == [
        (RUN_DAY, number) for number in range(20_000)
    ]


def test_quoted_multiline_field_is_not_split_into_records(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    texts = ["R1;800001;CB4;0000000009;000010;C10;1;30.06.2026\n" * 100, "plain"]
    rows = [order_row(RUN_DAY, 1, mat_description=text) for text in texts]
    write_order_file(tmp_path / "orders_20260626.csv", rows)
    orders_df = read_order_exports(spark, str(tmp_path))
    assert to_sorted_tuples(orders_df.select("mat_description")) == [
        (text,) for text in texts
    ]


def test_embedded_quote_is_literal_and_unclosed_quote_raises(spark, tmp_path):
    path = tmp_path / "orders_20260626.csv"
    path.write_text(
        ";".join(HEADERS) + '\nR1;1;5" pipe\nR1;2;7" pipe', encoding="utf-8"
    )
    orders_df = read_order_exports(spark, str(tmp_path))
    assert to_sorted_tuples(orders_df.select("mat_description")) == [
        ('5" pipe',),
        ('7" pipe',),
    ]
    path.write_text(
        ";".join(HEADERS) + '\nR1;1;"cut off\nR1;2;pipe\n', encoding="utf-8"
    )
    with pytest.raises(Exception, match="not closed"):
        read_order_exports(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_blank_lines_are_skipped(spark, tmp_path, line_end):
    path = tmp_path / "orders_20260626.csv"
    write_order_file(path, [order_row(RUN_DAY, 1)], line_end=line_end)
    path.write_bytes(path.read_bytes() + 2 * line_end.encode())
    assert order_numbers_by_day(read_order_exports(spark, str(tmp_path))) == [
        (RUN_DAY, 1)
    ]


def test_columns_are_resolved_by_header_per_file(spark, tmp_path):
    export_dir = tmp_path / "order files"
    rows = [order_row(RUN_DAY, number) for number in (1, 2, 3)]
    write_order_file(export_dir / "a_20260626.csv", rows[:1])
    reordered_headers = ["Uwagi; inne", *HEADERS[::-1], ""]
    write_order_file(
        export_dir / "zamówienia 100% 20260626+.csv", rows[1:2], reordered_headers
    )
    write_order_file(
        export_dir / "more" / "20260626_REP1.csv", rows[2:], encoding="utf-8-sig"
    )
    orders_df = read_order_exports(spark, str(export_dir)).drop("received_at")
    assert to_sorted_tuples(orders_df) == [
        tuple(row[column] for column in orders_df.columns) for row in rows
    ]


def test_date_filter_prunes_files_by_name(spark, tmp_path):
    write_order_file(tmp_path / "orders_20260626_a.csv", [order_row(RUN_DAY, 1)])
    write_order_file(tmp_path / "20260626.csv", [order_row(RUN_DAY, 2)])
    write_order_file(tmp_path / "orders_20260626_empty.csv", [])
    for ignored_file in (
        "orders_20260625.csv",
        "orders_20260624_1202606267.csv",
        "20260626.txt",
    ):
        (tmp_path / ignored_file).write_text("not an export")
    orders_df = read_order_exports(spark, str(tmp_path), RUN_DAY)
    assert order_numbers_by_day(orders_df) == [(RUN_DAY, 1), (RUN_DAY, 2)]
    with pytest.raises(FileNotFoundError, match="2026-06-27"):
        read_order_exports(spark, str(tmp_path), date(2026, 6, 27))


@pytest.mark.parametrize("lacking", ["Nazwa", "WADAT"])
def test_missing_header_column_raises(spark, tmp_path, lacking):
    rows = [order_row(RUN_DAY, 1, mat_description="WADAT")]
    write_order_file(tmp_path / "good_20260625.csv", rows)
    write_order_file(
        tmp_path / "bad_20260626.csv", rows, [h for h in HEADERS if h != lacking]
    )
    with pytest.raises(ValueError, match=f"bad_20260626.*{lacking}"):
        read_order_exports(spark, str(tmp_path))


def test_zero_byte_file_raises(spark, tmp_path):
    write_order_file(tmp_path / "good_20260625.csv", [])
    (tmp_path / "cut_20260626.csv").touch()
    with pytest.raises(ValueError, match="cut_20260626"):
        read_order_exports(spark, str(tmp_path))


@pytest.mark.parametrize("name", ["orders.csv", "orders_20260231.csv"])
def test_file_name_without_valid_date_raises(spark, tmp_path, name):
    write_order_file(tmp_path / name, [order_row(RUN_DAY, 1)])
    with pytest.raises(ValueError, match=name):
        read_order_exports(spark, str(tmp_path))


def test_reloading_a_date_overwrites_only_its_partition(spark, tmp_path):
    export_dir = tmp_path / "exports"
    output_path = str(tmp_path / "orders")
    write_order_file(export_dir / "orders_20260625.csv", [order_row(DAY_BEFORE, 1)])
    write_order_file(export_dir / "orders_20260626.csv", [order_row(RUN_DAY, 2)])
    load_order_exports(spark, str(export_dir), output_path)

    write_order_file(
        export_dir / "orders_20260626.csv", [order_row(RUN_DAY, 3, "1.234,5")] * 2
    )
    loaded_df = load_order_exports(spark, str(export_dir), output_path, RUN_DAY).read()
    assert order_numbers_by_day(loaded_df) == [
        (DAY_BEFORE, 1),
        (RUN_DAY, 3),
        (RUN_DAY, 3),
    ]
    typed_df = loaded_df.select("orders_quantity", "dispatch_date_original")
    assert to_sorted_tuples(typed_df)[-1] == (1234.5, date(2026, 6, 30))

    write_order_file(export_dir / "orders_20260626.csv", [])
    load_order_exports(spark, str(export_dir), output_path, RUN_DAY)
    assert order_numbers_by_day(spark.read.parquet(output_path)) == [(DAY_BEFORE, 1)]
