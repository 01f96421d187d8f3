"""DuckDB statements that state what some jobs return, used to check them.

Each ``sql/<name>.sql`` file is a self-contained query over the input tables
registered as views under their own names.  They are independent, simple
statements of the results (often with whole-table windows that only suit
small inputs), not the way the jobs compute them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statement(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
