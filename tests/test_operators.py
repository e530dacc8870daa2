"""Edge cases of the keyed operators on small rows built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pluvio.functions.columns import MEASURES, mean_round_even, round_even
from pluvio.operators import anomalies, climatology, describe, forecast, windows
from pluvio.operators.regimes import standardize

D = dt.date


def test_rolling_mean_needs_full_window_and_skips_gaps(spark):
    vals = [1.0, 2.0, 3.0, None, 5.0, 6.0, 7.0]
    df = spark.createDataFrame([(i + 1, v) for i, v in enumerate(vals)], "p int, v double")
    got = [r.rolling_mean for r in windows.rolling_mean(df, "v", "p", [], 3).orderBy("p").collect()]
    assert got == [None, None, 2.0, None, None, None, 6.0]


def test_rolling_mean_is_per_key(spark):
    rows = [("a", i, float(i)) for i in range(1, 5)] + [("b", i, 10.0 * i) for i in range(1, 3)]
    df = spark.createDataFrame(rows, "k string, p int, v double")
    got = {(r.k, r.p): r.rolling_mean for r in windows.rolling_mean(df, "v", "p", ["k"], 2).collect()}
    assert got[("a", 1)] is None and got[("a", 2)] == 1.5 and got[("b", 2)] == 15.0


def test_record_periods_first_wins_ties_and_ignores_null(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 9.0), (3, 9.0), (4, None), (5, 5.0)], "year int, annual double")
    r = climatology.record_periods(df, "annual", "year").collect()[0]
    assert (r.wettest_year, r.wettest_annual, r.driest_year, r.driest_annual) == (2, 9.0, 1, 5.0)


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([("g", v) for v in (1.0, 2.0, 4.0, 8.0)], "g string, x double")
    r = describe.group_describe(df, "x", ["g"]).collect()[0]
    assert (r.p25, r.p50, r.p75) == (1.75, 3.0, 5.0)
    assert r["count"] == 4 and r["min"] == 1.0 and r["max"] == 8.0


def test_round_half_even_matches_binary_rounding(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (0.545,)], "x double")
    assert [r[0] for r in df.select(round_even("x", 2)).collect()] == [0.12, 1.01, 0.55]


def test_exact_mean_rounding_is_half_even_on_the_true_mean(spark):
    df = spark.createDataFrame([(1, 14.12), (1, 14.13), (2, 9.1), (2, 10.98), (2, 33.06), (2, 3.37), (3, None)], "k int, x double")
    got = {r.k: r.m for r in df.groupBy("k").agg(mean_round_even("x", 2).alias("m")).collect()}
    assert got == {1: 14.12, 2: 14.13, 3: None}


def test_correlation_with_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "jan_feb double, annual double")
    r = climatology.season_total_corr(df, [], ["jan_feb"]).collect()[0]
    assert r.correlation is None


def test_correlation_uses_complete_pairs(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, None), (None, 1.0), (4.0, 8.5)], "x double, annual double")
    r = climatology.season_total_corr(df, [], ["x"]).collect()[0]
    xs, ys = [1.0, 2.0, 4.0], [2.0, 4.0, 8.5]
    mx, my = sum(xs) / 3, sum(ys) / 3
    cov = sum((a - mx) * (b - my) for a, b in zip(xs, ys))
    expect = cov / math.sqrt(sum((a - mx) ** 2 for a in xs) * sum((b - my) ** 2 for b in ys))
    assert r.correlation == pytest.approx(expect, rel=1e-12)




def test_calendar_year_ends_from_january_first(spark):
    df = spark.createDataFrame([("a", D(1999, 1, 1), 1.0), ("a", D(2000, 1, 1), 2.0)], "k string, ds date, y double")
    cal = forecast.future_calendar(df, ["k"], 45, "year").orderBy("ds").collect()
    fut = [r.ds for r in cal if r.is_future]
    assert len(fut) == 45 and fut[0] == D(2000, 12, 31) and fut[-1] == D(2044, 12, 31)
    assert [r.ds for r in cal if not r.is_future] == [D(1999, 1, 1), D(2000, 1, 1)]


def test_calendar_month_ends(spark):
    df = spark.createDataFrame([("a", D(2024, 11, 1), 1.0), ("a", D(2024, 12, 1), 2.0)], "k string, ds date, y double")
    fut = [r.ds for r in forecast.future_calendar(df, ["k"], 3, "month").orderBy("ds").collect() if r.is_future]
    assert fut == [D(2024, 12, 31), D(2025, 1, 31), D(2025, 2, 28)]


def test_strict_bounds_give_no_anomaly(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0)], "year int, annual double")
    assert anomalies.flag_anomalies(df, "annual", [], k=1.0).filter(F.col("kind").isNotNull()).count() == 0


def test_single_value_series(spark):
    df = spark.createDataFrame([("g", 1, 5.0)], "g string, year int, annual double")
    base = anomalies.series_baseline(df, "annual", ["g"]).collect()[0]
    assert base.n == 1 and base.mean == 5.0 and base.std is None and base.threshold is None
    assert anomalies.flag_anomalies(df, "annual", ["g"]).filter(F.col("kind").isNotNull()).count() == 0
    assert forecast.fit_linear_trend(forecast.model_input(df, ["g"]), ["g"]).count() == 0


def test_anomaly_counts_keep_zero(spark):
    rows = [("a", y, v) for y, v in enumerate([10.0, 10.0, 10.0, 10.0, 10.0, 10.0, 50.0])] + [("b", 1, 3.0), ("b", 2, 3.0)]
    df = spark.createDataFrame(rows, "g string, year int, annual double")
    got = {r.g: (r.low_count, r.high_count) for r in anomalies.anomaly_counts(anomalies.flag_anomalies(df, "annual", ["g"]), ["g"]).collect()}
    assert got == {"a": (0, 1), "b": (0, 0)}


def test_ratio_of_means(spark):
    df = spark.createDataFrame([(1.0, 2.0), (9.0, 10.0)], "jun_sep double, annual double")
    assert climatology.season_share(df).collect()[0].share_pct == pytest.approx(83.3333333, rel=1e-6)


def test_each_measure_skips_its_own_gaps(spark):
    from pluvio.plans.regional import national_means

    df = spark.createDataFrame([(2000, 10.0, 20.0, 30.0), (2000, 30.0, None, None)], "year int, jan double, feb double, jan_feb double")
    r = national_means(df, ["jan", "feb", "jan_feb"]).collect()[0]
    assert (r.jan, r.feb, r.jan_feb) == (20.0, 20.0, 30.0)


def test_population_standardization(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, None)], "year int, x double")
    got = {r.year: r.z_x for r in standardize(df, ["x"], []).collect()}
    assert got[1] == pytest.approx(-1.2247449, rel=1e-6) and got[2] == 0.0 and got[3] == pytest.approx(1.2247449, rel=1e-6)
    assert got[4] is None


def test_constant_feature_scores_zero(spark):
    df = spark.createDataFrame([("g", 1, 4.0), ("g", 2, 4.0)], "g string, year int, x double")
    assert [r.z_x for r in standardize(df, ["x"], ["g"]).collect()] == [0.0, 0.0]


def test_forecast_errors(spark):
    fc = spark.createDataFrame(
        [("a", D(2001, 12, 31), 110.0, 0.0, 0.0), ("a", D(2002, 12, 31), 180.0, 0.0, 0.0), ("b", D(2001, 12, 31), 1.0, 0.0, 0.0)],
        "k string, ds date, yhat double, yhat_lower double, yhat_upper double",
    )
    act = spark.createDataFrame([("a", 2001, 100.0), ("a", 2002, 200.0)], "k string, year int, y_actual double")
    got = {r.k: r for r in forecast.forecast_errors(fc, act, ["k"]).collect()}
    assert got["a"].n_test == 2 and got["a"].mae == 15.0
    assert got["a"].rmse == pytest.approx(15.8113883, rel=1e-7) and got["a"].mape == pytest.approx(10.0)
    assert got["b"].n_test == 0 and got["b"].mae is None and got["b"].rmse is None and got["b"].mape is None


def test_zero_actual_is_skipped_by_mape(spark):
    fc = spark.createDataFrame([("a", D(2001, 12, 31), 10.0, 0.0, 0.0), ("a", D(2002, 12, 31), 10.0, 0.0, 0.0)],
                               "k string, ds date, yhat double, yhat_lower double, yhat_upper double")
    act = spark.createDataFrame([("a", 2001, 0.0), ("a", 2002, 20.0)], "k string, year int, y_actual double")
    r = forecast.forecast_errors(fc, act, ["k"]).collect()[0]
    assert r.n_test == 2 and r.n_mape == 1 and r.mape == pytest.approx(50.0)


def test_peak_months_tie_goes_to_earlier_month(spark):
    cols = {m: 5.0 for m in MEASURES if m in ("jan", "feb", "mar")}
    cols["feb"] = 9.0
    cols["mar"] = 9.0
    df = spark.createDataFrame([("g", cols["jan"], cols["feb"], cols["mar"])], "g string, jan double, feb double, mar double")
    r = climatology.peak_months(df, ["g"], ["jan", "feb", "mar"]).collect()[0]
    assert (r.wettest_month, r.driest_month) == ("feb", "jan")


def test_tail_and_band_outline_order(spark):
    rows = [("a", D(2010 + i, 12, 31), float(i), float(i) - 1, float(i) + 1) for i in range(8)]
    fc = spark.createDataFrame(rows, "k string, ds date, yhat double, yhat_lower double, yhat_upper double")
    tail = forecast.tail_rows(fc, "ds", ["k"], 5).orderBy("pos").collect()
    assert [r.pos for r in tail] == [1, 2, 3, 4, 5] and tail[0].ds == D(2013, 12, 31) and tail[-1].ds == D(2017, 12, 31)
    band = forecast.band_outline(fc, 2015, ["k"]).orderBy("vertex").collect()
    assert [(r.side, r.ds.year) for r in band] == [("upper", 2016), ("upper", 2017), ("lower", 2017), ("lower", 2016)]


def test_keyed_run_equals_separate_runs(spark):
    rows = [("a", y, float((y * 37) % 11)) for y in range(1, 30)] + [("b", y, float((y * 13) % 7)) for y in range(1, 20)]
    df = spark.createDataFrame(rows, "k string, year int, annual double")
    keyed = {(r.k, r.year): r.kind for r in anomalies.flag_anomalies(df, "annual", ["k"]).collect()}
    for key in ("a", "b"):
        single = anomalies.flag_anomalies(df.filter(F.col("k") == key), "annual", []).collect()
        assert {(key, r.year): r.kind for r in single} == {k: v for k, v in keyed.items() if k[0] == key}


def test_table_profile_counts_nan_as_value(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, None)], "a int, b double")
    got = {r.column_name: (r.data_type, r.non_null, r.row_count) for r in describe.table_profile(df).collect()}
    assert got == {"a": ("int", 2, 2), "b": ("double", 1, 2)}


def test_average_regions_per_key(spark):
    df = spark.createDataFrame(
        [("r", 2000, 10.0, 1.0), ("r", 2000, 20.0, None), ("s", 2000, 1.005, 3.0), (None, None, 5.0, 5.0)],
        "region string, year int, jan double, annual double",
    )
    got = {r.region: (r.jan, r.annual) for r in climatology.average_regions(df, ["region"], "year", ["jan", "annual"]).collect()}
    assert got == {"r": (15.0, 1.0), "s": (1.0, 3.0)}


def test_map_labels(spark):
    from pluvio.operators.regimes import map_labels

    df = spark.createDataFrame([(0,), (2,), (5,), (None,)], "cluster int")
    got = [r.category for r in map_labels(df, {0: "Wet years", 1: "Normal years", 2: "Dry years"}).collect()]
    assert got == ["Wet years", "Dry years", None, None]


def test_load_or_build_builds_once(spark, out_dir):
    import os

    from pluvio.sources.store import load_or_build

    path = os.path.join(out_dir, "summary")
    calls = []

    def build():
        calls.append(1)
        return spark.createDataFrame([(1,)], "x int")

    assert load_or_build(spark, path, build).count() == 1
    assert load_or_build(spark, path, build).count() == 1
    assert calls == [1]


def test_select_series(spark):
    df = spark.createDataFrame([(2000, 5.0, "x")], "year int, annual double, other string")
    out = forecast.select_series(df, {"year": "period", "annual": "y"})
    assert out.columns == ["period", "y"] and out.collect()[0] == (2000, 5.0)


def test_disaggregate_rounds_half_even(spark):
    point = spark.createDataFrame([("a", 1200.0), ("b", 100.0)], "k string, yhat double")
    shares = spark.createDataFrame([("a", 1, 0.5), ("a", 2, None), ("b", 1, 0.00125)], "k string, month int, share double")
    got = {(r.k, r.month): (r.month_mm, r.flat_mm) for r in forecast.disaggregate(point, shares, ["k"]).collect()}
    assert got == {("a", 1): (600.0, 100.0), ("a", 2): (None, 100.0), ("b", 1): (0.1, 8.3)}


def test_period_start_calendars(spark):
    df = spark.createDataFrame([("a", D(1999, 1, 1), 1.0), ("a", D(2000, 1, 1), 2.0)], "k string, ds date, y double")
    years = [r.ds for r in forecast.future_calendar(df, ["k"], 3, "year_start").collect() if r.is_future]
    assert sorted(years) == [D(2001, 1, 1), D(2002, 1, 1), D(2003, 1, 1)]
    months = [r.ds for r in forecast.future_calendar(df, ["k"], 2, "month_start").collect() if r.is_future]
    assert sorted(months) == [D(2000, 2, 1), D(2000, 3, 1)]


def test_head_rows_and_split(spark):
    df = spark.createDataFrame([("a", 1990 + i, float(i)) for i in range(8)] + [("b", 2001, 1.0)], "k string, year int, v double")
    got = forecast.head_rows(df, "year", ["k"], 3).orderBy("k", "pos").collect()
    assert [(r.k, r.year, r.pos) for r in got] == [("a", 1990, 1), ("a", 1991, 2), ("a", 1992, 3), ("b", 2001, 1)]
    series = forecast.model_input(df.withColumnRenamed("v", "annual"), ["k"])
    split = {(r.k, r.ds.year): r.split for r in forecast.time_split(series, 1995).collect()}
    assert split[("a", 1995)] == "train" and split[("a", 1996)] == "test" and split[("b", 2001)] == "test"


def test_first_anomalies_keep_the_earliest(spark):
    rows = [("g", y, 100.0) for y in range(2000, 2040)] + [("g", 1990 + i, 1000.0) for i in range(7)]
    df = spark.createDataFrame(rows, "g string, year int, annual double")
    first = anomalies.first_anomalies(anomalies.flag_anomalies(df, "annual", ["g"]), "year", ["g"], n=5).collect()
    assert sorted((r.kind, r.rank, r.year) for r in first) == [("high", i + 1, 1990 + i) for i in range(5)]


def test_mean_is_rounded_once(spark):
    df = spark.createDataFrame([(0.14,), (0.14,), (0.18,)], "x double")
    assert df.agg(mean_round_even("x", 1)).first()[0] == 0.2


def test_clusters_are_null_without_a_complete_row_and_caps_raise(spark):
    from pluvio.operators.regimes import cluster_periods

    none = spark.createDataFrame([(1.0, None), (None, 2.0)], "a double, b double")
    assert [r.cluster for r in cluster_periods(none, ["a", "b"]).collect()] == [None, None]
    some = spark.createDataFrame([(float(i * i % 17), float(i % 7)) for i in range(60)], "a double, b double")
    with pytest.raises(RuntimeError):
        cluster_periods(some, ["a", "b"], max_iter=1)
