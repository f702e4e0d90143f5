"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``sql/<job>.sql`` file states in plain SQL (DuckDB dialect) what the job
of the same name returns, over the raw tables registered as views under their
table names. ``sql/prepared_tables.sql`` holds the shared definitions
(prepared tables, status lookups, check results) as common table
expressions; each query runs inside it. Jobs whose results are estimates or
draws (sketches, samples) have no reference SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SHARED = "prepared_tables"


def reference_query(name: str) -> str:
    """The complete reference SQL of job ``name``."""
    shared = (SQL_DIR / f"{SHARED}.sql").read_text(encoding="utf-8")
    body = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip().rstrip(";")
    return f"WITH {shared}\nSELECT * FROM (\n{body}\n) AS result"


def reference_queries() -> dict[str, str]:
    """Reference SQL of every job that has one, by job name."""
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != SHARED)
    return {name: reference_query(name) for name in names}
