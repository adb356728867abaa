"""Reference SQL (DuckDB dialect) that states what a report returns, one file per report in ``sql/``.

Each file computes the report of the same name from the source tables,
registered as views under their table names. Tests compare the Spark jobs
with these statements.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_FOLDER.glob("*.sql"))}
