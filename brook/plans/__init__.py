"""Ready jobs: each takes a SparkSession and a folder of input tables and returns a DataFrame.

``reference_sql(name)`` returns the SQL (DuckDB dialect, one view per input
table) that states what the job of that name returns, where one exists; the
tests compare each job with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


def reference_sql(name: str) -> str | None:
    """SQL stating the result of job ``name``, or None when the result is approximate."""
    path = SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def reference_sql_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
