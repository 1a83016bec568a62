"""SQL statements (DuckDB dialect) that state what the report jobs return.

Each file in ``sql/`` is named after the report it describes and reads the
tables as views of the same names. The test suite runs them in DuckDB and
compares the results with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def statement(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
