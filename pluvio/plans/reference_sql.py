"""DuckDB statements that state what a job returns, for checking jobs against an independent engine.

Each ``sql/<job>.sql`` file reads the tables registered as views under their
own names (gauge_years, gauges, subdivisions, national_years, monthly_reports).
Jobs whose result is not fixed exactly (models, approximations, k-means) have
no statement.
"""

from __future__ import annotations

import os

_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str | None:
    path = os.path.join(_DIR, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as f:
        return f.read()


def all_reference_sql() -> dict[str, str]:
    names = sorted(f[:-4] for f in os.listdir(_DIR) if f.endswith(".sql"))
    return {n: reference_sql(n) for n in names}
