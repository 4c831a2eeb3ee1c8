"""Reference SQL implementations of the jobs, in DuckDB's dialect.

These brute-force queries provide the expected results for tests and are not designed to scale.
Each job's query is stored in `sql/<job>.sql` next to its module.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def with_shared_tables(query: str) -> str:
    """Wrap `query` so that it can reference the tables defined in `shared_tables.sql`."""
    shared_sql = (files("shelfrank.plans") / "sql" / "shared_tables.sql").read_text()
    return f"{shared_sql}\nSELECT * FROM (\n{query}\n)"


def get_job_sql(job: Callable) -> str | None:
    """Return the reference SQL for `job`, or None if its result is model-based, random or approximate."""
    package = job.__module__.rpartition(".")[0]
    path = files(package) / "sql" / f"{job.__name__}.sql"
    return with_shared_tables(path.read_text()) if path.is_file() else None
