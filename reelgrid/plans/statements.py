"""Reference SQL statements that compute each job's expected result in DuckDB.

Each statement is written as directly as possible, without regard to performance, so it serves as
an independent check on the job. A ``-- uses: a, b`` line declares the statements it depends on.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def _parse_dependencies(sql: str) -> list[str]:
    lines = re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE)
    return [name for line in lines for name in line.split(", ")]


def complete(sql: str) -> str:
    """Prepend the transitive dependencies of ``sql`` as CTEs, so it needs only the raw tables."""
    dependencies = {}
    pending = _parse_dependencies(sql)
    while pending:
        name = pending.pop()
        dependencies[name] = _parse_dependencies(_SQL_FILES[name].read_text())
        pending += dependencies[name]
    ctes = [
        f"{name} AS (\n{_SQL_FILES[name].read_text()})"
        for name in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})" if ctes else sql


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` with its dependencies included as CTEs."""
    return complete(_SQL_FILES[name].read_text())
