"""Property tests: operators against brute-force pandas on random small tables with gaps and copies."""

import datetime as dt
import math

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from pluvio.operators import anomalies, climatology, windows
from pluvio.operators.reports import effective_reports
from pluvio.sources.archive import clean_archive
from pluvio.sources.schemas import GAUGE_YEARS, MONTHLY_REPORTS

SETTINGS = settings(max_examples=12, deadline=None)

values = st.one_of(st.none(), st.just(float("nan")), st.integers(0, 40).map(lambda v: v * 12.5))


@st.composite
def archives(draw):
    """Random gauge-years: up to 3 gauges, up to 12 years each, NULL/NaN values and exact copies."""
    rows = []
    for g in range(draw(st.integers(1, 3))):
        years = draw(st.lists(st.integers(1990, 2005), min_size=1, max_size=12, unique=True))
        for y in years:
            annual = draw(values)
            row = (1000 + g, "made-up name", y, *([None] * 12), annual, None, None, None, None)
            rows.append(row)
            if draw(st.booleans()) and draw(st.booleans()):
                rows.append(row)  # an exact re-exported copy
    return rows


def _clean_pd(rows):
    df = pd.DataFrame([(r[0], r[2], r[15]) for r in rows], columns=["gauge_id", "year", "annual"])
    df["annual"] = df["annual"].astype(float)
    return df.drop_duplicates(["gauge_id", "year"]).sort_values(["gauge_id", "year"]).reset_index(drop=True)


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and not (isinstance(b, float) and math.isnan(b)) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@SETTINGS
@given(archives())
def test_anomaly_flags_match_pandas(spark, rows):
    gy = clean_archive(spark.createDataFrame(rows, GAUGE_YEARS)).select("gauge_id", "year", "annual")
    got = {(r.gauge_id, r.year): r.kind for r in anomalies.flag_anomalies(gy, "annual", ["gauge_id"]).collect()}
    pdf = _clean_pd(rows)
    want = {}
    for g, part in pdf.groupby("gauge_id"):
        m, s = part["annual"].mean(), part["annual"].std(ddof=1)
        for y, v in zip(part["year"], part["annual"]):
            kind = None
            if not (math.isnan(v) or math.isnan(s)):
                kind = "low" if v < m - 1.5 * s else ("high" if v > m + 1.5 * s else None)
            want[(g, y)] = kind
    assert got == want


@SETTINGS
@given(archives(), st.integers(1, 4))
def test_rolling_mean_matches_pandas(spark, rows, window):
    gy = clean_archive(spark.createDataFrame(rows, GAUGE_YEARS)).select("gauge_id", "year", "annual")
    got = {(r.gauge_id, r.year): r.rolling_mean for r in windows.rolling_mean(gy, "annual", "year", ["gauge_id"], window).collect()}
    pdf = _clean_pd(rows)
    for g, part in pdf.groupby("gauge_id"):
        roll = part["annual"].rolling(window=window).mean()
        for y, v in zip(part["year"], roll):
            assert _close(None if math.isnan(v) else float(v), got[(g, y)])


@SETTINGS
@given(archives())
def test_records_and_baseline_match_pandas(spark, rows):
    gy = clean_archive(spark.createDataFrame(rows, GAUGE_YEARS)).select("gauge_id", "year", "annual")
    rec = {r.gauge_id: r for r in climatology.record_periods(gy, "annual", "year", ["gauge_id"]).collect()}
    base = {r.gauge_id: r for r in anomalies.series_baseline(gy, "annual", ["gauge_id"]).collect()}
    pdf = _clean_pd(rows)
    for g, part in pdf.groupby("gauge_id"):
        vals = part.dropna(subset=["annual"])
        assert base[g].n == len(vals)
        if len(vals) == 0:
            assert g not in rec
            continue
        hi = vals.loc[vals["annual"].idxmax()]
        lo = vals.loc[vals["annual"].idxmin()]
        assert (rec[g].wettest_year, rec[g].driest_year) == (int(hi["year"]), int(lo["year"]))
        assert _close(float(vals["annual"].mean()), base[g].mean)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(1, 3), st.integers(0, 2), st.integers(0, 5), st.booleans()), min_size=1, max_size=25))
def test_effective_report_matches_sort_and_is_order_free(spark, specs):
    # Made-up reports: (gauge, month, revision, receipt day, re-delivered?) per report id.
    rows = []
    for i, (g, m, rev, day, copy) in enumerate(specs):
        row = (i, g, None, 2020, m, float(i), None, rev, dt.datetime(2020, 6, 1 + day), "sms", None)
        rows.append(row)
        if copy:
            rows.append(row)
    df = spark.createDataFrame(rows, MONTHLY_REPORTS)
    got = {(r.gauge_id, r.month): r.report_id for r in effective_reports(df, ["report_id"]).collect()}
    shuffled = spark.createDataFrame(list(reversed(rows)), MONTHLY_REPORTS).repartition(3)
    assert got == {(r.gauge_id, r.month): r.report_id for r in effective_reports(shuffled, ["report_id"]).collect()}
    pdf = pd.DataFrame(rows, columns=[f.name for f in MONTHLY_REPORTS.fields])
    best = pdf.sort_values(["revision", "reported_at", "report_id"], ascending=False).groupby(["gauge_id", "month"]).head(1)
    assert got == {(int(g), int(m)): int(i) for g, m, i in zip(best["gauge_id"], best["month"], best["report_id"])}


@SETTINGS
@given(archives())
def test_row_order_does_not_matter(spark, rows):
    a = clean_archive(spark.createDataFrame(rows, GAUGE_YEARS)).select("gauge_id", "year", "annual")
    b = clean_archive(spark.createDataFrame(list(reversed(rows)), GAUGE_YEARS).repartition(4)).select("gauge_id", "year", "annual")
    fa = sorted(tuple(r) for r in anomalies.flag_anomalies(a, "annual", ["gauge_id"]).select("gauge_id", "year", "kind").collect())
    fb = sorted(tuple(r) for r in anomalies.flag_anomalies(b, "annual", ["gauge_id"]).select("gauge_id", "year", "kind").collect())
    assert fa == fb


@SETTINGS
@given(st.lists(st.lists(st.integers(0, 500_000), min_size=1, max_size=9), min_size=1, max_size=6))
def test_exact_mean_rounding_matches_decimal_arithmetic(spark, groups):
    from decimal import ROUND_HALF_EVEN, Decimal

    from pluvio.functions.columns import mean_round_even

    rows = [(g, c / 100.0) for g, cents in enumerate(groups) for c in cents]
    df = spark.createDataFrame(rows, "g int, x double")
    got = {r.g: r.m for r in df.groupBy("g").agg(mean_round_even("x", 2).alias("m")).collect()}
    for g, cents in enumerate(groups):
        exact = (Decimal(sum(cents)) / Decimal(100) / Decimal(len(cents))).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)
        assert got[g] == float(exact)
