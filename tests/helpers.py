"""Comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("job_changes", "quote_changes", "invoice_changes", "appointment_changes",
          "estimate_changes", "ui_actions", "cohort_members")


def duck(sf_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6):.6f}"))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same(df, sf_dir: str, sql: str, tol: float = 1e-9):
    """The Spark DataFrame and the DuckDB query return the same multiset of rows."""
    cols = df.columns
    spark_rows = [tuple(_norm(r[c]) for c in cols) for r in df.collect()]
    dcols, drows = duck(sf_dir, sql)
    assert dcols == cols, f"columns differ: spark {cols} vs sql {dcols}"
    duck_rows = [tuple(_norm(v) for v in r) for r in drows]
    assert len(spark_rows) == len(duck_rows), f"row counts differ: {len(spark_rows)} vs {len(duck_rows)}"
    spark_rows.sort(key=_key)
    duck_rows.sort(key=_key)
    for a, b in zip(spark_rows, duck_rows):
        for c, x, y in zip(cols, a, b):
            assert _close(x, y, tol), f"column {c}: spark {x!r} vs sql {y!r}\nspark row {a}\nsql row   {b}"
