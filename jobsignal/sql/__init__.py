"""Reference SQL (DuckDB dialect) stating what each deterministic job returns.

Each ``<job>.sql`` file is a query body over the raw tables registered as
views under their own names; :func:`load` prefixes the shared CTEs of
``prelude.sql`` (current revisions, cohort, attached children, job state,
rules, noise, split, stand-in scores). The test suite runs these in DuckDB and
compares them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != "prelude")


def load(name: str) -> str:
    body = (HERE / f"{name}.sql").read_text()
    return (HERE / "prelude.sql").read_text() + "\n" + body


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
