"""Reference SQL (DuckDB dialect) stating what some queries return, used to
test the Spark plans. Each file in ``sql/`` computes one result over the raw
feeds registered as views under their table names."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
