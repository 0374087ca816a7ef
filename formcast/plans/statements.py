"""SQL statements (DuckDB dialect) stating what some queries return, over the tables as views.

Each ``<name>.sql`` beside this module computes the same rows as the query of that name, written
independently of its Spark plan; the tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def statement(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
