"""Row-by-row DuckDB SQL reference implementations of the queries.

Each package stores its statements in a ``sql`` folder, and the tests compare the Spark results
against them. A statement reads the input tables by name. Its dependencies on other statements are
declared in a ``-- uses: a, b`` line and become common table expressions (CTEs).
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> frozenset[str]:
    """Return the names of all statements."""
    return frozenset(_load_sql_files())


def build_statement(name: str) -> str:
    """Build executable SQL for the named statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_files()[cte]})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep.strip()
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(",")
    ]
    all_deps = [
        dep for direct_dep in direct_deps for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*all_deps, name]))


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
