"""DuckDB reference queries used to cross-check job results independently.

Each package's `sql/` folder has one file per result, named after the function that computes it.
A query can reference another file's result as a table, using that file's name. Files in a `shared/`
subfolder are used only as dependencies. Raw inputs must be registered as views under their names.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in _PACKAGE_DIR.glob("*/sql/**/*.sql")
    }


def inline_dependencies(sql: str) -> str:
    """Return `sql` as a single statement with all the files it depends on inlined as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(query):
            if name in _load_sql_files() and name not in dependencies:
                collect_dependencies(_load_sql_files()[name])
                dependencies[name] = _load_sql_files()[name]

    collect_dependencies(sql)
    ctes = ",\n".join(f"{name} AS (\n{query})" for name, query in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if dependencies else sql


def load_statements() -> dict[str, str]:
    """Return each reference query as a standalone statement, keyed by result name."""
    names = sorted(path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql"))
    return {name: inline_dependencies(_load_sql_files()[name]) for name in names}
