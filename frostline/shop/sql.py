"""Load the DuckDB reference SQL stored alongside the queries, which defines expected results independently of Spark."""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def expand_dependencies(statement: str) -> str:
    """Prepend a CTE for each dependency listed in the statement's ``-- uses: name, name`` line."""
    uses_match = re.search(r"^-- uses: (.+)$", statement, re.MULTILINE)
    if not uses_match:
        return statement
    ctes = ",\n".join(
        f"{name} AS (\n{load(name)})" for name in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})\n"


def load(name: str) -> str:
    """Return the named statement with its dependencies expanded. It expects views named after the shop's tables."""
    return expand_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))
