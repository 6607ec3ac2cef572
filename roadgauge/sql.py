"""Reference SQL queries that define each job's expected output.

A ``.sql`` file next to a job defines its result in DuckDB's dialect, written for clarity rather
than scale. The tests compare every job against its reference query. A file declares the other
queries it depends on in a ``-- needs:`` line.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    match = re.search(r"^-- needs: (.+)$", _load_statements()[name], re.MULTILINE)
    direct_deps = match.group(1).split(", ") if match else []
    all_deps = [
        dep for direct_dep in direct_deps for dep in _resolve_dependencies(direct_dep)
    ]
    return [*dict.fromkeys(all_deps), name]


def build_query(name: str) -> str:
    """Return ``<name>.sql`` as a self-contained query that reads only the input tables."""
    # Materialized CTEs keep DuckDB from merging their joins into one enormous plan.
    ctes = [
        f"{s} AS MATERIALIZED (\n{_load_statements()[s]})"
        for s in _resolve_dependencies(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
