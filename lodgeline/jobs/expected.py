"""SQL statements of what jobs return, kept next to the jobs as ``<job>.sql`` files.

Each file is a DuckDB statement over the source tables, registered as views under their
own names. Tests run them as an independent second implementation of the job.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql(job: str) -> str:
    """The SQL text stating what ``job`` returns."""
    return (_HERE / f"{job}.sql").read_text()


def expected_sql_all() -> dict[str, str]:
    """Every job that has a SQL statement of its result, by job name."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
