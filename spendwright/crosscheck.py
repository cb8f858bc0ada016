"""Reference SQL for validating query results on a single machine.

Each package stores its statements in an ``sql`` folder, in the DuckDB dialect, written for clarity
rather than scale. A ``-- needs: a, b`` line declares a statement's dependencies, and ``{{name}}``
expands to a complete statement as a subquery, so that it can run against different input rows.
"""

import re
from functools import cache
from importlib.resources import files

_DEPENDENCY_PREFIX = "-- needs:"


@cache
def _load_statements() -> dict[str, str]:
    folders = [
        package / "sql"
        for package in files("spendwright").iterdir()
        if package.is_dir()
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for folder in folders
        if folder.is_dir()
        for file in folder.iterdir()
        if file.name.endswith(".sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    lines = [
        line
        for line in _load_statements()[name].splitlines()
        if line.startswith(_DEPENDENCY_PREFIX)
    ]
    dependencies = [
        dep
        for line in lines
        for dep in line.removeprefix(_DEPENDENCY_PREFIX).split(",")
    ]
    return [
        resolved
        for dep in dependencies
        for resolved in _resolve_dependencies(dep.strip())
    ] + [name]


def has_statement(name: str) -> bool:
    """Return whether the named query has a reference SQL statement."""
    return name in _load_statements()


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement over the input tables, with dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS MATERIALIZED (\n{_load_statements()[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    ]
    sql = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"({build_statement(match[1])})", sql)
