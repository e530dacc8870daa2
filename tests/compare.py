"""Row-multiset comparison of a Spark result with a DuckDB result, with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["gauge_years", "gauges", "subdivisions", "national_years", "monthly_reports"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_cols: list[str], spark_rows: list[tuple], duck_cols: list[str], duck_rows_: list[tuple],
            rel: float = 1e-9, abs_: float = 1e-6) -> str | None:
    """None when equal as multisets of rows; else a short description of the first difference."""
    if list(spark_cols) != list(duck_cols):
        return f"columns differ: {spark_cols} vs {duck_cols}"
    if len(spark_rows) != len(duck_rows_):
        return f"row counts differ: {len(spark_rows)} vs {len(duck_rows_)}"
    a = sorted(([_norm(v) for v in r] for r in spark_rows), key=_key)
    b = sorted(([_norm(v) for v in r] for r in duck_rows_), key=_key)
    for ra, rb in zip(a, b):
        if not all(_close(x, y, rel, abs_) for x, y in zip(ra, rb)):
            return f"rows differ: {ra} vs {rb}"
    return None
