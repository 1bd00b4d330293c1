"""DuckDB SQL that states what a query returns, one ``sql/<query>.sql`` file per query.

The files run over the raw tables registered as views under their own names. They are
independent re-statements used to check the Spark jobs, not part of the jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
