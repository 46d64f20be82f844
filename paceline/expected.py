"""Reference DuckDB SQL that defines each query's expected result, used to test the Spark jobs.

A query's SQL is stored next to its code, in a file named after the query. It reads the input tables as views and may
reference shared CTEs, which are stored the same way next to the operators.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def has_sql(name: str) -> bool:
    return name in _SQL_FILES


def _collect_ctes(name: str, ctes: dict[str, str]) -> str:
    """Return the SQL for ``name``, adding the files it references to ``ctes`` in dependency order."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    for table_name in _TABLE_NAME_PATTERN.findall(sql):
        if table_name in _SQL_FILES and table_name not in ctes:
            ctes[table_name] = _collect_ctes(table_name, ctes)
    return sql


def build_sql(name: str) -> str:
    """Build a self-contained SQL statement for ``name``, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}
    sql = _collect_ctes(name, ctes)
    if not ctes:
        return sql
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{sql})"
