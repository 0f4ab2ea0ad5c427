"""Job plans as functions of DataFrames.

Some plans carry a DuckDB statement that states what they compute over the
same tables; it lives in ``sql/<name>.sql`` and serves as an independent
check of the Spark plan.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def duckdb_sql(name: str) -> str:
    """The DuckDB statement for plan ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
