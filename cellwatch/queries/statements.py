"""Load the DuckDB reference statements in the ``sql`` directory, used to test the queries.

Each file contains one SELECT, named for what it computes. It can read the input tables and, as
CTEs, the statements listed in its ``-- uses:`` directive. A file named ``<step>_of_input_rows`` is
a template: referencing it as ``scores_of_top_rows`` substitutes ``top_rows`` for ``input_rows``.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"
_USES_DIRECTIVE = "-- uses:"
_GENERIC_INPUT_NAME = "input_rows"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in _SQL_DIR.rglob("*.sql")}


def names() -> frozenset[str]:
    """Return the names of all statements."""
    return frozenset(_find_sql_files())


def read_statement_body(name: str) -> str:
    """Return the SQL text of a statement without its dependencies."""
    if name in _find_sql_files():
        return _find_sql_files()[name].read_text(encoding="utf-8")
    step, _, input_name = name.partition("_of_")
    return (
        _find_sql_files()[f"{step}_of_{_GENERIC_INPUT_NAME}"]
        .read_text(encoding="utf-8")
        .replace(_GENERIC_INPUT_NAME, input_name)
    )


def resolve_dependencies(name: str) -> list[str]:
    """Return the direct and transitive dependencies of ``name`` in topological order."""
    directives = (
        line.removeprefix(_USES_DIRECTIVE)
        for line in read_statement_body(name).splitlines()
        if line.startswith(_USES_DIRECTIVE)
    )
    direct_deps = [dep.strip() for line in directives for dep in line.split(",")]
    return list(
        dict.fromkeys(
            step for dep in direct_deps for step in (*resolve_dependencies(dep), dep)
        )
    )


def build_statement(name: str) -> str:
    """Build a self-contained statement that reads only the input tables."""
    ctes = (
        f"{step} AS MATERIALIZED (\n{read_statement_body(step)})"
        for step in (*resolve_dependencies(name), name)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
