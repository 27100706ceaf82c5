"""Load the reference SQL queries that job results are tested against.

Each job's query is stored next to its module as ``sql/<job>.sql``. It is written for DuckDB, reads
the input tables by name, and may reference the views in ``sources/sql`` like tables. It omits
columns whose exact values are unspecified, such as surrogate keys.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_VIEWS = {
    path.stem: path
    for path in (Path(__file__).parent / "sources" / "sql").glob("*.sql")
}


def statement_path(job: Callable) -> Path:
    """Return the path of the reference query for ``job``. The file may not exist."""
    return Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"


def _resolve_view_dependencies(sql: str) -> dict[str, str]:
    """Return the views that ``sql`` references, directly or transitively, in dependency order."""
    views = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        if name in _VIEWS and name not in views:
            definition = _VIEWS[name].read_text(encoding="utf-8")
            views |= _resolve_view_dependencies(definition) | {name: definition}
    return views


def inline_views(sql: str) -> str:
    """Make ``sql`` self-contained by prepending the views it references as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{body})"
        for name, body in _resolve_view_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)" if ctes else sql


def load_statement(job: Callable) -> str:
    """Load the reference query for ``job`` with its views inlined."""
    return inline_views(statement_path(job).read_text(encoding="utf-8"))
