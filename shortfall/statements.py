"""Reference SQL for the queries, in DuckDB's dialect, for cross-checking their results.

Each package keeps the statements for its queries in its ``sql`` folder. They are written for
clarity rather than speed. A statement may select from others by declaring them as dependencies
in a comment such as ``-- builds on: parse_open_orders, route_lead_days``.
"""

from pathlib import Path

_DEPENDENCY_PREFIX = "-- builds on:"


def load_statement(name: str) -> str:
    """Return the named statement with its dependencies as CTEs. It reads the input tables by name."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    if name in ctes:
        return
    path = next(Path(__file__).parent.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise ValueError(f"There is no statement named {name}")
    sql = path.read_text(encoding="utf-8")
    for line in sql.splitlines():
        if line.startswith(_DEPENDENCY_PREFIX):
            for dependency in line.removeprefix(_DEPENDENCY_PREFIX).split(","):
                _collect_dependencies(dependency.strip(), ctes)
    ctes[name] = sql
