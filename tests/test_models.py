"""Changepoint trends and k-means regimes: planted structure is recovered and the stated laws hold."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pluvio.operators.changepoint import fit_changepoint_trend, predict_trend
from pluvio.operators.regimes import cluster_periods, label_regimes
from pluvio.plans import archive_analysis, forecast_reports, national, regimes, trend_forecast


def _planted_series(spark, seeds=(1, 2, 3)):
    rows = []
    years = np.arange(1901, 2016)
    base = np.where(years < 1958, 1000 + 2.0 * (years - 1901), 1000 + 2.0 * 57 - 3.0 * (years - 1958))
    for s in seeds:
        rng = np.random.default_rng(s)
        y = base + rng.normal(0, 40, len(years))
        rows += [(f"s{s}", dt.date(int(yr), 1, 1), float(v)) for yr, v in zip(years, y)]
    return spark.createDataFrame(rows, "series string, ds date, y double")


def test_planted_slope_change_is_recovered(spark):
    series = _planted_series(spark)
    model = fit_changepoint_trend(series, ["series"])
    rows = model.collect()
    assert len(rows) == 3 and all(r.converged for r in rows)
    fc = predict_trend(model, ["series"], 45, "year").orderBy("series", "ds").collect()
    for key in ("s1", "s2", "s3"):
        fut = [r for r in fc if r.series == key and r.is_future]
        slope = (fut[-1].yhat - fut[0].yhat) / (fut[-1].ds.year - fut[0].ds.year)
        assert slope == pytest.approx(-3.0, abs=1.0)
        widths = [r.yhat_upper - r.yhat_lower for r in fut]
        assert all(b >= a - 1e-9 for a, b in zip(widths, widths[1:]))
        assert all(r.yhat_lower <= r.yhat <= r.yhat_upper for r in fc if r.series == key)


def test_too_short_series_has_no_model(spark):
    df = spark.createDataFrame([("a", dt.date(2000, 1, 1), 1.0)], "series string, ds date, y double")
    assert fit_changepoint_trend(df, ["series"]).count() == 0


def test_key_clashing_with_model_column_is_rejected(spark):
    df = spark.createDataFrame([("a", dt.date(2000, 1, 1), 1.0)], "k string, ds date, y double")
    with pytest.raises(ValueError):
        fit_changepoint_trend(df, ["k"])


def _check_forecast_laws(fc, actual=None):
    rows = fc.orderBy("gauge_id", "ds").collect()
    assert rows
    assert all(r.yhat_lower <= r.yhat <= r.yhat_upper for r in rows)
    by = {}
    for r in rows:
        by.setdefault(r.gauge_id, []).append(r)
    for rs in by.values():
        # The last training date is the last 1 January; the future starts after it.
        last_train = max(r.ds for r in rs if r.ds.month == 1 and r.ds.day == 1)
        fut = [r for r in rs if r.ds > last_train]
        widths = [r.yhat_upper - r.yhat_lower for r in fut]
        assert all(b >= a - 1e-6 for a, b in zip(widths, widths[1:]))
        if len(fut) >= 3:
            t = np.array([(r.ds - last_train).days for r in fut], dtype=float)
            y = np.array([r.yhat for r in fut])
            coef = np.polyfit(t, y, 1)
            assert np.max(np.abs(np.polyval(coef, t) - y)) < 1e-6 * max(1.0, np.max(np.abs(y)))


def test_trend_interval_laws_and_coverage(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    fc = trend_forecast.trend_interval(spark, d)
    _check_forecast_laws(fc)
    from pluvio.sources.archive import load_archive

    act = load_archive(spark, d).filter((F.col("year") <= 2000) & F.col("annual").isNotNull()).select(
        "gauge_id", F.make_date("year", F.lit(1), F.lit(1)).alias("ds"), F.col("annual").alias("y")
    )
    j = fc.join(act, ["gauge_id", "ds"])
    inside = j.filter((F.col("y") >= F.col("yhat_lower")) & (F.col("y") <= F.col("yhat_upper"))).count()
    share = inside / j.count()
    assert 0.65 <= share <= 0.95


def test_forecast_full_and_monthly_laws(spark, data_root, out_dir):
    d = os.path.join(data_root, "sf0.001")
    _check_forecast_laws(trend_forecast.forecast_full(spark, d, out_dir=out_dir))
    monthly = trend_forecast.monthly_trend_forecast(spark, d)
    rows = monthly.collect()
    assert rows and all(r.yhat_lower <= r.yhat <= r.yhat_upper for r in rows)


def test_backtest_metrics(spark, data_root, out_dir):
    """The metrics equal those recomputed from the stored forecast and the archive."""
    from pluvio.sources.archive import load_archive
    from pluvio.sources.store import Outputs

    d = os.path.join(data_root, "sf0.001")
    metrics = trend_forecast.backtest_forecast(spark, d, out_dir=out_dir).collect()
    assert metrics
    stored = spark.read.parquet(Outputs(spark, d, out_dir).path("backtest_forecast")).collect()
    forecast = {(r.gauge_id, r.ds.year): r.yhat for r in stored if (r.ds.month, r.ds.day) == (12, 31)}
    train, pairs = {}, {}
    for r in load_archive(spark, d).select("gauge_id", "year", "annual").where("annual is not null").collect():
        if r.year <= 2000:
            train[r.gauge_id] = train.get(r.gauge_id, 0) + 1
        elif (r.gauge_id, r.year) in forecast:
            pairs.setdefault(r.gauge_id, []).append((r.annual, forecast[r.gauge_id, r.year]))
    for r in metrics:
        assert r.n_train == train[r.gauge_id]
        assert r.n_test == len(pairs.get(r.gauge_id, []))
        if r.n_test == 0:
            assert r.mae is None and r.rmse is None
            continue
        actual, guess = np.array(pairs[r.gauge_id]).T
        miss, some = np.abs(actual - guess), actual != 0
        assert r.mae == pytest.approx(miss.mean())
        assert r.rmse == pytest.approx(np.sqrt((miss**2).mean()))
        assert r.mape == pytest.approx(100 * (miss[some] / np.abs(actual[some])).mean())


def test_national_forecasts(spark, data_root, out_dir):
    d = os.path.join(data_root, "sf0.001")
    full = national.national_forecast_full(spark, d, out_dir=out_dir).orderBy("ds").collect()
    assert len(full) == 160 and full[-1].ds == dt.date(2059, 12, 31) and full[115].ds == dt.date(2015, 12, 31)
    bt = national.national_backtest(spark, d, out_dir=out_dir).collect()[0]
    assert bt.n_test == 15 and bt.mae <= bt.rmse


def test_training_cutoff_reaches_the_scan(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    for job in (trend_forecast.fit_trend, archive_analysis.future_calendar, forecast_reports.final_forecast):
        plan = job(spark, d)._jdf.queryExecution().executedPlan().toString()
        assert "LessThanOrEqual(year,2000)" in plan


def _assert_fixed_point(rows, feats):
    pts = np.array([[getattr(r, f) for f in feats] for r in rows])
    lab = np.array([r.cluster for r in rows])
    ks = sorted(set(lab))
    centres = {k: pts[lab == k].mean(axis=0) for k in ks}
    for p, c in zip(pts, lab):
        d = {k: float(np.sum((p - centres[k]) ** 2)) for k in ks}
        assert d[c] <= min(d.values()) * (1 + 1e-9) + 1e-12


def test_planted_regimes_are_recovered(spark):
    rng = np.random.default_rng(7)
    rows = []
    for centre, n in ((3.0, 20), (0.0, 30), (-3.0, 25)):
        for _ in range(n):
            rows.append(tuple(float(centre + rng.normal(0, 0.2)) for _ in range(2)))
    df = spark.createDataFrame(rows, "x double, z_annual double")
    got = label_regimes(cluster_periods(df, ["x", "z_annual"], k=3, seed=42), "z_annual").collect()
    mean = {}
    for r in got:
        mean.setdefault(r.category, []).append(r.z_annual)
    assert {k: len(v) for k, v in mean.items()} == {"Wet years": 20, "Normal years": 30, "Dry years": 25}
    _assert_fixed_point(got, ["x", "z_annual"])


def test_national_regimes_laws(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    reg = national._regimes(spark, d).collect()
    feats = [f"z_{f}" for f in national.FEATURES]
    done = [r for r in reg if r.cluster is not None]
    assert len({r.cluster for r in done}) == 3
    _assert_fixed_point(done, feats)
    desc = {r.category: r for r in national.national_regime_describe(spark, d).collect()}
    assert desc["Wet years"].mean > desc["Normal years"].mean > desc["Dry years"].mean
    assert sum(r["count"] for r in desc.values()) == len(done)
    for r in desc.values():
        assert r["min"] <= r.p25 <= r.p50 <= r.p75 <= r["max"]


def test_rainfall_regimes_fixed_point(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    from pluvio.sources.archive import load_archive

    reg = regimes.regimes_of(load_archive(spark, d)).filter(F.col("cluster").isNotNull()).collect()
    _assert_fixed_point(reg, regimes.Z_FEATURES)
    mix = regimes.zone_regime_mix(spark, d).collect()
    tot = {}
    for r in mix:
        tot[r.zone] = tot.get(r.zone, 0.0) + r.share
    assert all(abs(v - 1.0) < 1e-9 for v in tot.values())


def test_solver_meets_optimality_conditions():
    from pluvio.operators import trend_solver as ts

    rng = np.random.default_rng(3)
    n = 80
    t = np.linspace(0, 1, n)[None, :].repeat(4, axis=0)
    y = 0.6 + 0.2 * t - 0.3 * np.maximum(t - 0.5, 0) + rng.normal(0, 0.05, t.shape)
    y = y / np.abs(y).max(axis=1, keepdims=True)
    mask = np.ones_like(t)
    cpi = ts.changepoint_positions(n)
    cp = t[:, cpi]
    cpm = np.ones_like(cp)
    fit = ts.fit_arrays(t, y, mask, cp, cpm, tau=0.5)
    assert fit["converged"].all()
    x = ts._design(t, mask, cp, cpm)
    for b in range(t.shape[0]):
        beta = np.concatenate([[fit["k"][b], fit["m"][b]], fit["delta"][b]])
        s2 = fit["sigma"][b] ** 2
        resid = y[b] - x[b] @ beta
        # Gradient of RSS/2 + sigma^2 * ((k^2 + m^2) / 50 + sum|delta| / tau) in the coefficients.
        grad = -x[b].T @ resid
        grad[:2] += s2 * beta[:2] / 25.0
        l1 = s2 / 0.5
        scale = np.abs(x[b].T @ y[b]).max()
        assert np.all(np.abs(grad[:2]) <= 1e-4 * scale)
        d, gd = beta[2:], grad[2:]
        nz = np.abs(d) > 1e-10
        assert np.all(np.abs(gd[nz] + l1 * np.sign(d[nz])) <= 1e-4 * scale)
        assert np.all(np.abs(gd[~nz]) <= l1 + 1e-4 * scale)
        # sigma solves 4 s^2 + n s - RSS = 0 with s = sigma^2.
        rss = float(resid @ resid)
        assert abs(4 * s2 * s2 + n * s2 - rss) <= 1e-6 * max(rss, 1e-12) + 1e-12


def test_solver_settles_exactly_in_few_steps():
    from pluvio.operators import trend_solver as ts

    t = np.linspace(0, 1, 110)[None, :].repeat(256, axis=0)
    y = np.random.default_rng(5).gamma(9, 1.0, t.shape) + np.cumsum(np.random.default_rng(6).normal(0, 0.3, t.shape), axis=1)
    y = y / np.abs(y).max(axis=1, keepdims=True)
    mask, cp = np.ones_like(t), t[:, ts.changepoint_positions(110)]
    fit = ts.fit_arrays(t, y, mask, cp, np.ones_like(cp), max_steps=150)
    assert fit["converged"].all()
    beta = np.column_stack([fit["k"], fit["m"], fit["delta"]])
    x = ts._design(t, mask, cp, np.ones_like(cp))
    pull = np.einsum("bnp,bn->bp", x, y - np.einsum("bnp,bp->bn", x, beta))[:, 2:] / (fit["sigma"][:, None] ** 2 / 0.5)
    bent = fit["delta"] != 0
    # The last update of the noise moves the bound by a hundred-thousandth at most.
    np.testing.assert_allclose(pull[bent], np.sign(fit["delta"][bent]), rtol=2e-5)
    assert np.abs(pull[~bent]).max() <= 1 + 2e-5


def test_trend_adds_up_the_few_slope_changes(spark):
    from pluvio.operators import changepoint

    rng = np.random.default_rng(2)
    rows = [(g, dt.date(1920 + i, 1, 1), float(900 + 9 * abs(i - 40) + rng.normal(0, 30))) for g in (1, 2) for i in range(80)]
    model = changepoint.with_bends(changepoint.fit_changepoint_trend(spark.createDataFrame(rows, "g long, ds date, y double"), ["g"]))
    for r in model.select("*", changepoint.trend_value(F.lit(1.2)).alias("ahead")).collect():
        assert 0 < len(r.bends) == sum(d != 0 for d in r.deltas) < len(r.deltas)
        hinges = sum(d * max(0.0, 1.2 - s) for s, d in zip(r.changepoints, r.deltas, strict=True))
        assert r.ahead == pytest.approx(r.y_scale * (r.m + r.k * 1.2 + hinges))


def test_gathered_series_are_fitted_in_place(spark):
    from pluvio.operators import changepoint

    rng = np.random.default_rng(4)
    rows = [(g, dt.date(1930 + i, 1, 1), float(rng.gamma(9, 100))) for g in range(5) for i in range(30 + g)]
    series = spark.createDataFrame(rows, "g long, ds date, y double")
    pts = F.array_sort(F.collect_list(F.struct("ds", "y")))
    whole = series.groupBy("g").agg(pts.alias("p")).select("g", F.col("p.ds").alias("ds"), F.col("p.y").alias("y"), (F.col("g") * 2).alias("twice"))
    model = changepoint.fit_changepoint_trend(whole, ["g"], keep=["twice"])
    want = {r.g: r for r in changepoint.fit_changepoint_trend(series, ["g"]).collect()}
    for r in model.collect():
        same = want[r.g]
        assert (r.twice, r.n, r.first_ds, r.last_ds, r.history) == (2 * r.g, same.n, same.first_ds, same.last_ds, same.history)
        assert [r.y_scale, r.k, r.m, r.sigma, *r.changepoints, *r.deltas] == pytest.approx([same.y_scale, same.k, same.m, same.sigma, *same.changepoints, *same.deltas], abs=1e-9)
    # Fitting is the costly part; a filter on its results must not repeat it.
    plan = model.where("sigma > 0 and k > -9")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
