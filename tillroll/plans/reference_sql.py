"""DuckDB SQL stating what several jobs return, over the same tables as views.

Each file in `sql/` is named after the job it describes.  The tests run the job
and the SQL on the same data and compare the rows; the SQL is a specification,
not an execution path of the library.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
