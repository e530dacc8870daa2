"""The monsoon outlook against a plain version and its own promises. Altered and built measures are made up for the tests."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pluvio.functions.columns import MEASURES
from pluvio.operators.outlook import EARLY, outlook
from pluvio.plans.trend_forecast import monsoon_outlook
from pluvio.sources.archive import load_archive
from pluvio.sources.store import Outputs
from pluvio.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    return load_archive(spark, d), read_table(spark, d, "gauges")


def told(df):
    return {(r.gauge_id, r.year): r for r in df.collect()}


def plain_outlook(archive, gauges):
    """Least squares over all single gauge-years, without any grouping beforehand."""
    a = archive.toPandas().merge(gauges.select("gauge_id", "subdivision_id").toPandas(), on="gauge_id")
    past = a[a.year <= 2000].groupby("gauge_id")
    a["normal"] = a.gauge_id.map(past.jun_sep.mean())
    a = a[a.gauge_id.map(past.jun_sep.count()) >= 10].copy()
    normals = np.column_stack([a.gauge_id.map(past[m].mean()) for m in EARLY]).astype(float)
    mm = a[EARLY].to_numpy(float)
    known = ~np.isnan(mm) & ~np.isnan(normals)
    a["early"], a["expected"] = np.where(known, mm, 0).sum(axis=1), np.where(known, normals, 0).sum(axis=1)
    a["has"] = a.expected > 0
    region, nation = a.groupby(["subdivision_id", "year"]), a.groupby("year")
    a["nation"] = nation.early.transform("sum") / nation.expected.transform("sum") - 1
    n = region.has.transform("sum")
    a["local"] = ((region.early.transform("sum") / region.expected.transform("sum") - 1 - a.nation) * n / (n + 10)).fillna(0)
    x = np.column_stack([np.ones(len(a)), a.nation.fillna(0), a.local]) * a.normal.to_numpy()[:, None]
    train = ((a.year <= 2000) & a.jun_sep.notna()).to_numpy()
    weights = np.linalg.lstsq(x[train], (a.jun_sep - a.normal).to_numpy()[train], rcond=None)[0]
    a["predicted"] = np.maximum(0, a.normal + x @ weights)
    return {(r.gauge_id, r.year): (r.predicted, r.normal) for r in a[a.year > 2000].itertuples()}


def test_outlook_equals_least_squares_over_single_gauge_years(tables):
    found, expected = told(outlook(*tables)), plain_outlook(*tables)
    assert found.keys() == expected.keys() and found
    for key, r in found.items():
        assert (r.predicted_mm, r.normal_mm) == pytest.approx(expected[key], rel=1e-6)


def test_later_measures_leave_a_prediction_alone(tables):
    archive, gauges = tables
    year = 2007
    later = [F.when((F.col("year") > year) | ((F.col("year") == year) & F.lit(c not in EARLY)), F.col(c) * 3 + 50).otherwise(F.col(c)).alias(c) for c in MEASURES]
    before, after = told(outlook(archive, gauges)), told(outlook(archive.select("gauge_id", "year", *later), gauges))
    assert before.keys() == after.keys()
    for key, r in before.items():
        if key[1] <= year:
            assert after[key].predicted_mm == pytest.approx(r.predicted_mm, rel=1e-12)
    assert any(after[k].predicted_mm != pytest.approx(r.predicted_mm) for k, r in before.items() if k[1] > year)


def test_outlook_beats_the_normal_and_writes_both_errors(spark, data_root, out_dir):
    d = os.path.join(data_root, "sf0.01")
    rows = monsoon_outlook(spark, d, out_dir).collect()
    scored = [r for r in rows if r.actual_mm is not None]
    errors = spark.read.parquet(Outputs(spark, d, out_dir).path("monsoon_outlook_errors")).first()
    for c in ("predicted", "normal"):
        assert errors[f"rmse_{c}"] == pytest.approx(np.sqrt(np.mean([(r[f"{c}_mm"] - r.actual_mm) ** 2 for r in scored])))
    assert errors.n == len(scored) and errors.rmse_predicted < errors.rmse_normal


def test_missing_months_unlisted_gauges_and_empty_tables(spark, tables):
    archive, gauges = tables
    blank = archive.select("gauge_id", "year", "jun_sep", *[F.when(F.col("year") <= 2000, F.col(m)).alias(m) for m in EARLY])
    for rows in (told(outlook(blank, gauges)), told(outlook(archive, gauges.limit(0)))):
        assert rows.keys() == told(outlook(archive, gauges)).keys()
        assert all(r.predicted_mm is not None and r.predicted_mm >= 0 for r in rows.values())
    dry = archive.select("gauge_id", "year", *[F.lit(0.0).alias(c) for c in (*EARLY, "jun_sep")])
    assert {r.predicted_mm for r in told(outlook(dry, gauges)).values()} == {0.0}
    assert outlook(archive.limit(0), gauges).count() == 0
