"""Droughts, extremes, shifts, patterns and model choice against plain versions. Series that the tests build are made up."""

import math
import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pluvio.operators import areal, nearest, regimes, trend_solver
from pluvio.operators.patterns import shared_patterns
from pluvio.plans import  national, quality, regional, trend_forecast
from pluvio.plans.archive_analysis import standardize_features
from pluvio.sources.archive import load_archive
from pluvio.sources.csv import csv_scan
from pluvio.sources.store import Outputs
from pluvio.sources.tables import read_table


def test_neighbours_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BOX", 20)
    rng = np.random.default_rng(8)
    points = [(1000 - i, float(a), float(b)) for i, (a, b) in enumerate(np.round(rng.uniform([-80, -180], [80, 180], (150, 2)), 1))]
    points += [(i, 10.0, 20.0) for i in range(1, 40)] + [(i, 10.0 + i / 1e4, 20.0) for i in range(2000, 2060)]
    got = dict(nearest.nearest_neighbours(spark.createDataFrame(points, "gauge_id long, latitude double, longitude double"), 5).collect())
    lat, lon = np.radians([[p[1] for p in points], [p[2] for p in points]])
    for i, (key, _, _) in enumerate(points):
        arc = np.sin((lat - lat[i]) / 2) ** 2 + np.cos(lat) * np.cos(lat[i]) * np.sin((lon - lon[i]) / 2) ** 2
        near = sorted((round(a, 15), p[0]) for a, p in zip(arc, points, strict=True) if p[0] != key)[:5]
        distance = {p[0]: round(a, 15) for a, p in zip(arc, points, strict=True)}
        assert [distance[k] for k in got[key]] == pytest.approx([a for a, _ in near], abs=1e-13)
        if near[-1][0] == 0:
            assert got[key] == [k for _, k in near]


def test_a_planted_relocation_is_found(spark):
    rng = np.random.default_rng(5)
    rows = [(y, float(rng.normal(0.3 if y > 1950 else 0.0, 0.1))) for y in range(1901, 2000)]
    df = spark.createDataFrame([(1, *r) for r in rows] + [(2, y, 0.5) for y in range(1901, 2000)], "gauge_id long, year int, d double")
    (found,) = quality.shift_test(df).collect()
    assert (found.gauge_id, found.n_years, found.break_year) == (1, 99, 1950)


def test_yearly_differences_from_neighbours_and_their_shuffles(spark):
    series = {1: {1950: 1.0, 1951: 1.2, 1953: 0.8}, 2: {1949: 9.0, 1950: 0.5, 1953: 1.1}, 3: {1950: 0.7, 1952: 1.4, None: 1.0}, 4: {1950: 1.0}}
    ratios = spark.createDataFrame([(g, y, r) for g, own in series.items() for y, r in own.items()] + [(1, 1950, 1.0)], "gauge_id long, year int, ratio double")
    near = spark.createDataFrame([(1, [2, 3], 1950, 1953), (2, [1], 1949, 1953), (3, [4, 1], 1950, 1952), (4, [], 1950, 1950)], "gauge_id long, neighbours array<long>, first int, last int")
    differences = quality.departures(ratios, near)
    # Years that no neighbour has are left out, and a row that comes twice counts twice.
    wanted = [(1, 1950, 0.4), (1, 1950, 0.4), (1, 1953, -0.3), (2, 1950, -0.5), (2, 1953, 0.3), (3, 1950, -0.3)]
    assert sorted((r.gauge_id, r.year, round(r.d, 9)) for r in differences.collect()) == wanted
    # Neighbours meet their series, and what they say is moved once to the gauge.
    assert quality.shift_test(differences)._jdf.queryExecution().executedPlan().toString().count("Exchange") == 3


def test_planted_patterns_are_recovered(spark):
    rng = np.random.default_rng(6)
    waves = np.stack([np.sin(np.arange(60) / 3), np.cos(np.arange(60) / 7)])
    rows = [(g, 1950 + y, float(v)) for g in range(200) for y, v in enumerate(rng.normal([3, 1], 0.5) @ waves + rng.normal(0, 0.1, 60)) if (g + y) % 17]
    weights, yearly = shared_patterns(spark.createDataFrame(rows, "gauge_id long, year int, value double"))
    u = np.array([r.value for r in yearly.where("pattern = 1").orderBy("year").collect()])
    assert abs(np.corrcoef(u, waves[0])[0, 1]) > 0.9
    table = weights.toPandas()
    w = table.pivot(index="gauge_id", columns="pattern", values="weight").to_numpy()
    assert np.abs(w.T @ w - np.diag((w**2).sum(axis=0))).max() < 1e-6 * (w**2).sum()
    assert (w.sum(axis=0) > 0).all()
    shares = table.groupby("pattern")["explained_share"].first().to_numpy()
    assert (np.diff(shares) <= 0).all() and shares[0] > 0.5


def test_later_years_leave_earlier_forecasts_alone(spark):
    rng = np.random.default_rng(7)
    rows = [(1, y, float(500 + 3 * (y - 1920) + rng.normal(0, 5))) for y in range(1920, 1990)]
    changed = [(g, y, v if y <= 1970 else 0.0) for g, y, v in rows]

    def errors(part):
        return trend_forecast.method_errors(spark.createDataFrame(part, "gauge_id long, year int, annual double"), (1970,)).first()

    real, zero = errors(rows), errors(changed)
    assert real.n_test == 15 and real.mae_line < 10 < real.mae_mean
    known = [v for _, y, v in rows if y <= 1970]
    assert zero.mae_mean == pytest.approx(np.mean(known))
    slope, start = np.polyfit(range(1920, 1971), known, 1)
    assert zero.mae_line == pytest.approx(np.mean([start + slope * y for y in range(1971, 1986)]))


def test_past_forecasts_are_compared_without_joins(spark):
    rng = np.random.default_rng(11)
    values = {g: {y: float(rng.gamma(9, 100)) for y in range(1930, 1990) if (y + g) % 7} for g in (1, 2)}
    rows = [(g, y, v) for g, of in values.items() for y, v in of.items()]
    errors = trend_forecast.method_errors(spark.createDataFrame(rows, "gauge_id long, year int, annual double"), (1935, 1960, 1980))
    assert "Join" not in errors._jdf.queryExecution().executedPlan().toString()
    for r in errors.collect():
        of, mean, line = values[r.gauge_id], [], []
        for origin in (1960, 1980):  # up to 1935 there are too few values
            known = [y for y in of if y <= origin]
            slope, start = np.polyfit(known, [of[y] for y in known], 1)
            ahead = [y for y in of if origin < y <= origin + 15]
            mean += [abs(of[y] - np.mean([of[k] for k in known])) for y in ahead]
            line += [abs(of[y] - start - slope * y) for y in ahead]
        assert (r.n_test, r.mae_mean, r.mae_line) == (len(mean), pytest.approx(np.mean(mean)), pytest.approx(np.mean(line)))


def test_model_selection_writes_future_year_ends(spark, data_root, out_dir):
    d = os.path.join(data_root, "sf0.001")
    chosen = trend_forecast.forecast_model_selection(spark, d, out_dir=out_dir).collect()
    for r in chosen:
        errors = {"mean": r.mae_mean, "line": r.mae_line, "trend": r.mae_trend}
        assert r.best == min(errors, key=errors.get)
    written = spark.read.parquet(Outputs(spark, d, out_dir).path("selected_forecast"))
    assert {(r.gauge_id, r.best): r["count"] for r in written.groupBy("gauge_id", "best").count().collect()} == {(r.gauge_id, r.best): 45 for r in chosen}


def test_large_regions_are_searched_in_parts(spark, data_root, monkeypatch):
    d = os.path.join(data_root, "sf0.001")
    whole = sorted(map(tuple, regional.area_weighted_rainfall(spark, d).collect()))
    monkeypatch.setattr(areal, "PART", 2)
    for a, b in zip(whole, sorted(map(tuple, regional.area_weighted_rainfall(spark, d).collect())), strict=True):
        assert a == pytest.approx(b)


def test_text_dashboard_reads_its_summary_again(spark, data_root, out_dir):
    years = read_table(spark, os.path.join(data_root, "sf0.001"), "gauge_years")
    raw = years.select(*[F.col(c).alias({"jan_feb": "Jan-Feb", "mar_may": "Mar-May", "jun_sep": "Jun-Sep", "oct_dec": "Oct-Dec"}.get(c, c.upper())) for c in years.columns])
    raw.write.option("header", True).csv(os.path.join(out_dir, "raw", "gauge_years.csv"))
    raw.withColumnRenamed("ANNUAL", "TOTAL").write.option("header", True).csv(os.path.join(out_dir, "other", "gauge_years.csv"))
    first = sorted(map(tuple, national.national_csv_dashboard(spark, os.path.join(out_dir, "raw"), out_dir).collect()), key=str)
    want = {r.year: r.annual for r in regional.national_means(load_archive(spark, os.path.join(data_root, "sf0.001"))).collect()}
    assert {r[0]: r[1] for r in first} == want
    out = Outputs(spark, os.path.join(out_dir, "raw"), out_dir)
    assert csv_scan(spark, out.path("regimes_csv")).count() == 3
    assert csv_scan(spark, out.path("low_years_csv")).count() == sum(r[3] == "low" for r in first)
    raw.limit(0).write.mode("overwrite").option("header", True).csv(os.path.join(out_dir, "raw", "gauge_years.csv"))
    assert sorted(map(tuple, national.national_csv_dashboard(spark, os.path.join(out_dir, "raw"), out_dir).collect()), key=str) == first
    with pytest.raises(Exception, match="(?i)header|schema"):
        national.national_csv_dashboard(spark, os.path.join(out_dir, "other"), out_dir)


def test_standardized_features_match_numpy(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    features = ["jan_feb", "mar_may", "jun_sep", "oct_dec", "annual"]
    table = load_archive(spark, d).toPandas().set_index(["gauge_id", "year"]).dropna(subset=features)  # incomplete years stay out
    got = standardize_features(spark, d).toPandas().set_index(["gauge_id", "year"])
    for f in features:
        grouped = table[f].groupby("gauge_id")
        want = (table[f] - grouped.transform("mean")) / grouped.transform(lambda v: v.std(ddof=0))
        assert got[f"z_{f}"].notna().sum() == len(table)
        np.testing.assert_allclose(got[f"z_{f}"].reindex(want.index).to_numpy(dtype=float), want.to_numpy(), atol=1e-9)


def test_trend_prediction_follows_the_fitted_parameters(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    models = {r.gauge_id: r for r in trend_forecast.fit_trend(spark, d).collect()}
    for r in trend_forecast.trend_predict(spark, d).collect():
        m = models[r.gauge_id]
        t = (r.ds - m.first_ds).days / (m.last_ds - m.first_ds).days
        bends = sum(b * max(0.0, t - s) for s, b in zip(m.changepoints, m.deltas, strict=True))
        assert r.yhat == pytest.approx(m.y_scale * (m.m + m.k * t + bends))
        assert r.is_future == (r.ds > m.last_ds)


def test_unsettled_trend_fits_raise(monkeypatch):
    import pandas as pd

    fit = trend_solver.fit_arrays
    monkeypatch.setattr(trend_solver, "fit_arrays", lambda *a, **k: fit(*a, **k, max_outer=1))
    y = np.random.default_rng(0).normal(100, 10, 40)
    with pytest.raises(RuntimeError, match="did not settle"):
        trend_solver.fit_frame(pd.DataFrame({"g": [1], "days": [np.arange(40) * 365], "y": [y]}), ["g"], 25, 0.8, 0.5)


def test_an_empty_cluster_raises(spark, monkeypatch):
    class Summary:
        numIter, clusterSizes = 1, [3, 0, 0]

    class Model:
        summary = Summary()

    monkeypatch.setattr(regimes.KMeans, "fit", lambda self, rows: Model())
    with pytest.raises(RuntimeError, match="empty"):
        regimes.cluster_periods(spark.createDataFrame([(1.0,), (2.0,), (9.0,)], "x double"), ["x"])
