"""Check queries that have a SQL equivalent against DuckDB on real and edge-case tables."""

import pytest

from shortfall.catalog import discover_queries
from shortfall.statements import load_statement
from tests.comparing import assert_matches_sql

QUERIES = discover_queries()

# Estimates and ML models have no SQL equivalent and are tested for accuracy instead.
WITHOUT_SQL = {
    name
    for name, query in QUERIES.items()
    if query.__module__.startswith(("shortfall.models", "shortfall.reports.estimates"))
}
STATEMENT_NAMES = {
    "stream_line_demand": "line_demand",
    "stream_reserved_stock_match": "reserved_stock_matches",
    "stream_erp_record_quality": "record_quality",
}


def assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    sql = load_statement(STATEMENT_NAMES.get(name, name))
    assert_matches_sql(QUERIES[name](spark, data_dir), sql, data_dir)


def test_unknown_statement_raises():
    with pytest.raises(ValueError, match="no_such_thing"):
        load_statement("no_such_thing")
