"""Reference SQL statements, in the DuckDB dialect, that tests compare job results against.

A statement references the input tables by name. It may also depend on other statements, which it
declares in a comment line such as ``-- uses: conform_sales, conform_stock``.
"""

import re
from collections.abc import Mapping
from pathlib import Path

SQL_DIR = Path(__file__).parent

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def read_sql_sources(*directories: Path) -> dict[str, str]:
    """Return the contents of every ``.sql`` file under the directories, keyed by file stem."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for directory in directories
        for path in directory.rglob("*.sql")
    }


def compose_statement(name: str, sources: Mapping[str, str]) -> str:
    """Build a self-contained statement, with its dependencies as common table expressions."""
    ctes = [
        f"{cte_name} AS (\n{sources[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name, sources))
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str, sources: Mapping[str, str]) -> list[str]:
    direct_deps = [
        dep for line in _USES_PATTERN.findall(sources[name]) for dep in line.split(", ")
    ]
    return [
        *[
            resolved_dep
            for dep in direct_deps
            for resolved_dep in _resolve_dependencies(dep, sources)
        ],
        name,
    ]
