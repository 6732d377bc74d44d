"""DuckDB SQL that states what a job returns, used to test the Spark jobs.

Each ``sql/<job>.sql`` holds the statement for one job.  Most start with
``WITH __MODEL__``; the placeholder is replaced by ``sql/usage_model.sql``,
the shared relations (valid events, summary, current weights, the ordered
profile fold, store rows).  The input tables are expected as DuckDB views
named after them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
MODEL = "usage_model"
PLACEHOLDER = "__MODEL__"


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != MODEL)


def with_model(text: str) -> str:
    """``text`` with the shared relations substituted for the placeholder."""
    if PLACEHOLDER in text:
        text = text.replace(PLACEHOLDER, (SQL_DIR / f"{MODEL}.sql").read_text().rstrip())
    return text


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for job ``name``."""
    return with_model((SQL_DIR / f"{name}.sql").read_text())


def all_reference_sql() -> dict[str, str]:
    return {n: reference_sql(n) for n in names()}
