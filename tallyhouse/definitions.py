"""Reference DuckDB queries for validating job output on a small copy of the data.

A job's query is stored as ``<job name>.sql`` next to its module. It references tables by name and
may use the shared CTEs in ``definitions.sql``. Spark never runs these files.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path


def get_sql_definition(job: Callable) -> str | None:
    """Return the job's self-contained reference query, or None if its result is an estimate."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return with_shared_ctes(path.read_text(encoding="utf-8")) if path.exists() else None


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to the query."""
    shared_ctes = Path(__file__).with_suffix(".sql").read_text(encoding="utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{query})"
