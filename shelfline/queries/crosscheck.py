"""Reference SQL statements used to cross-check the queries.

A statement declares its dependencies on other statements in a comment: ``-- uses: stock_rows, report_dates``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def crosscheck_sql(name: str) -> str:
    """Build a self-contained SQL statement for ``name`` over the source tables, with its dependencies as CTEs."""
    ctes = (
        f"{cte_name} AS (\n{statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


@cache
def statements() -> dict[str, str]:
    """Return the contents of every ``.sql`` file in this package, keyed by file stem."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep.strip()
        for line in _USES_PATTERN.findall(statements()[name])
        for dep in line.split(",")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    resolved_dep
                    for dep in direct_deps
                    for resolved_dep in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )
