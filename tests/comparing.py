"""Compare Spark results with SQL run by DuckDB over the same Parquet files."""

from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shortfall.sources.schemas import SCHEMAS
from shortfall.sources.tables import table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
        return conn.sql(sql).to_arrow_table()


def write_sql_result(sql: str, path: str) -> None:
    with duckdb.connect() as conn:
        conn.execute(f"COPY ({sql}) TO '{path}' (FORMAT parquet)")


def to_sorted_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return all rows as sorted tuples, nulls last."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the SQL result, with a float tolerance."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(expected)
    if not all(
        map(_values_match, _sort_table(actual).columns, _sort_table(expected).columns)
    ):
        actual_rows = to_sorted_tuples(actual)
        expected_rows = to_sorted_tuples(expected)
        unexpected = Counter(actual_rows) - Counter(expected_rows)
        missing = Counter(expected_rows) - Counter(actual_rows)
        raise AssertionError(
            f"{len(actual_rows)} rows for {len(expected_rows)} expected\n"
            f"{unexpected.total()} unexpected: {list(unexpected)[:3]}\n"
            f"{missing.total()} missing: {list(missing)[:3]}"
        )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def _values_match(ours: pa.ChunkedArray, theirs: pa.ChunkedArray) -> bool:
    if not pa.types.is_floating(ours.type):
        return ours.equals(theirs.cast(ours.type))
    return ours.is_null().equals(theirs.is_null()) and np.allclose(
        ours.drop_null(), theirs.drop_null(), rtol=1e-9, atol=0
    )
