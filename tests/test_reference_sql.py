"""Every job with a reference statement returns the same rows as DuckDB running that statement."""

import os

import pytest

from pluvio.cli import jobs
from pluvio.plans.reference_sql import all_reference_sql
from tests.compare import compare, duck_rows

STATEMENTS = all_reference_sql()


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference_sql(spark, data_root, out_dir, name, dataset):
    data_dir = os.path.join(data_root, dataset)
    df = jobs()[name](spark, data_dir) if "out_dir" not in jobs()[name].__code__.co_varnames else jobs()[name](
        spark, data_dir, out_dir=out_dir
    )
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duck_rows(data_dir, STATEMENTS[name])
    diff = compare(df.columns, rows, cols, expected)
    assert diff is None, diff


TIME_DEPENDENT = [
    "stream_late_report_counts",
    "report_validation",
    "report_latest_upsert",
    "report_completeness",
    "future_calendar",
    "forecast_for_year",
]
