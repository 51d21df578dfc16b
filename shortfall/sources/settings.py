"""Read lines, departments, sites and the timetable from a TOML file that planners can edit.

Each settings table is a TOML array of tables whose keys are the column names::

    [[production_lines]]
    line = "CAB1"
    department = "casework"
    controllers = ["C10", "C11"]
    prefixes = "CB4"

Array columns also accept a single string. Tables omitted from the file keep their stored contents.
Two more sections configure site-specific rules and override the sources of individual input tables::

    [rules]
    further_date_formats = ["dd.MM.yy"]
    not_stocked_prefix = "00"

    [sources]
    order_items = { table = "erp.order_items" }
    stock = { path = "s3a://warehouse/stock" }
"""

import tomllib
from collections import Counter
from pathlib import Path

from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField

from shortfall.sources.schemas import SCHEMAS, build_schema

# Maps each settings table to its unique key column, if any.
_UNIQUE_COLUMNS = {
    "controller_sites": "mrp_controller",
    "route_legs": None,
    "production_lines": "line",
    "departments": "department",
}
_OPTIONAL_COLUMNS = {"kanban_plant"}
_RULES_SCHEMA = build_schema(
    ("further_date_formats", ArrayType(StringType())), "not_stocked_prefix"
)


def read_settings(path: str) -> dict[str, list[dict] | dict]:
    """Read and validate a settings file for use with ``Tables.with_settings``.

    Raises:
        ValueError: The file has an unknown table or column, a missing value, a value of the
            wrong type, or a duplicate key.
    """
    sections = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    settings = {
        "rules": _validate_rules(sections.pop("rules", {})),
        "sources": _validate_sources(sections.pop("sources", {})),
    }
    for table, rows in sections.items():
        if table not in _UNIQUE_COLUMNS:
            raise ValueError(f"{table} is not a settings table")
        settings[table] = [_validate_row(table, row) for row in rows]
        if key := _UNIQUE_COLUMNS[table]:
            counts = Counter(row[key] for row in rows)
            if duplicates := [name for name, count in counts.items() if count > 1]:
                raise ValueError(
                    f"{table} defines {', '.join(duplicates)} more than once"
                )
    return settings


def _validate_rules(rules: dict) -> dict:
    if unknown := sorted(rules.keys() - set(_RULES_SCHEMA.names)):
        raise ValueError(f"There is no rule {', '.join(unknown)}")
    return {
        name: _validate_value(_RULES_SCHEMA[name], value)
        for name, value in rules.items()
    }


def _validate_sources(sources: dict) -> dict:
    for name, source in sources.items():
        if not isinstance(source, dict) or list(source) not in (["path"], ["table"]):
            raise ValueError(f"The source of {name} needs either a path or a table")
    return sources


def _validate_row(table: str, row: dict) -> dict:
    schema = SCHEMAS[table]
    if unknown := sorted(row.keys() - set(schema.names)):
        raise ValueError(f"{table} has no column {', '.join(unknown)}")
    if missing := sorted(set(schema.names) - _OPTIONAL_COLUMNS - row.keys()):
        raise ValueError(f"An entry of {table} lacks {', '.join(missing)}: {row}")
    return {
        column: _validate_value(schema[column], value) for column, value in row.items()
    }


def _validate_value(field: StructField, value: object) -> object:
    if isinstance(field.dataType, IntegerType):
        if value not in range(7):
            raise ValueError(
                f"{field.name} must be a weekday from 0 to 6, not {value!r}"
            )
        return value
    is_array = isinstance(field.dataType, ArrayType)
    items = value if is_array and isinstance(value, list) else [value]
    if not all(isinstance(item, str) for item in items):
        raise ValueError(f"{field.name} must be text in quotes, not {value!r}")
    return items if is_array else value
