"""Reference SQL (DuckDB dialect) that defines the expected result of each query.

Every package has one file per query in its `sql` folder. A file declares its dependencies
in a `-- uses:` line. The tests compare the Spark queries with these statements.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def _list_sql_files(package: str) -> list[Path]:
    return sorted(Path(__file__).parent.glob(f"{package}/sql/*.sql"))


def list_definition_names(*packages: str) -> list[str]:
    """List the names of the SQL definitions in the given packages."""
    return [path.stem for package in packages for path in _list_sql_files(package)]


@cache
def _load_sql_statements() -> dict[str, str]:
    return {path.stem: path.read_text("utf-8") for path in _list_sql_files("*")}


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of `name` in topological order."""
    uses_match = re.search(
        r"^-- uses: (.+)$", _load_sql_statements()[name], re.MULTILINE
    )
    direct_deps = uses_match.group(1).split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            dep
            for parent in direct_deps
            for dep in [*_resolve_dependencies(parent), parent]
        )
    )


def build_definition_sql(name: str) -> str:
    """Build a self-contained SQL statement for the query `name`, over views named after the input tables."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_statements()[cte]})"
        for cte in [*_resolve_dependencies(name), name]
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
