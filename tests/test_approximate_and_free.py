"""Jobs without an exact statement: checked against brute force within their stated tolerances."""

import datetime
import os

import duckdb

from pluvio.plans import regimes, regional, report_feed
from pluvio.sources.store import Outputs
from pluvio.streaming import report_streams


def _duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("gauge_years", "gauges", "subdivisions", "monthly_reports"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).fetchall()


def _rank_ok(vals, p, q, slack=0.01):
    n = len(vals)
    below = sum(v < p for v in vals) / n
    at_or_below = sum(v <= p for v in vals) / n
    return p in vals and below <= q + slack and at_or_below >= q - slack


def test_annual_quantiles_within_rank_tolerance(spark, data_root):
    d = os.path.join(data_root, "odd")
    got = {r.subdivision_id: r for r in regional.annual_quantiles_approx(spark, d).collect()}
    rows = _duck(d, """
        SELECT g.subdivision_id, list(a.annual) FROM (
          SELECT DISTINCT gauge_id, year, CASE WHEN isnan(annual) THEN NULL ELSE annual END AS annual FROM gauge_years) a
        JOIN gauges g USING (gauge_id) WHERE a.annual IS NOT NULL GROUP BY 1""")
    assert len(rows) == len(got)
    for sub, vals in rows:
        r = got[sub]
        assert r.n == len(vals)
        for q, p in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(vals, p, q)


def test_distinct_gauges_within_five_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    got = {(r.year, r.month): r.gauges for r in report_feed.distinct_reporting_gauges_approx(spark, d).collect()}
    exact = dict(((y, m), n) for y, m, n in _duck(d, "SELECT year, month, count(DISTINCT gauge_id) FROM monthly_reports GROUP BY 1, 2"))
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_report_lag_quantiles_within_rank_tolerance(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    got = {r.channel: r for r in report_feed.report_lag_quantiles_approx(spark, d).collect()}
    rows = _duck(d, """
        SELECT lower(trim(channel)), list((epoch_us(reported_at) - epoch_us(make_timestamp(
                 CAST(year + month // 12 AS BIGINT), CAST(month % 12 + 1 AS BIGINT), 1, 0, 0, 0))) / 86400000000.0)
        FROM (SELECT DISTINCT report_id, channel, year, month, reported_at FROM monthly_reports WHERE revision = 0)
        GROUP BY 1""")
    assert len(rows) == len(got)
    for ch, lags in rows:
        r = got[ch]
        assert r.n == len(lags)
        for q, p in ((0.5, r.p50), (0.95, r.p95)):
            assert any(abs(p - v) < 1e-9 for v in lags)
            below = sum(v < p - 1e-9 for v in lags) / len(lags)
            at_or_below = sum(v <= p + 1e-9 for v in lags) / len(lags)
            assert below <= q + 0.01 and at_or_below >= q - 0.01


def _split_feed(spark, src, dst):
    """Copy the tables, with the report feed cut into one file per receipt year (arrival order)."""
    from pyspark.sql import functions as F

    mr = spark.read.parquet(os.path.join(src, "monthly_reports.parquet")).withColumn("__y", F.year("reported_at"))
    for (y,) in mr.select("__y").distinct().orderBy("__y").collect():
        mr.filter(F.col("__y") == y).drop("__y").coalesce(1).write.mode("append").parquet(os.path.join(dst, "monthly_reports.parquet"))
    for t in ("gauges", "subdivisions"):
        spark.read.parquet(os.path.join(src, f"{t}.parquet")).write.parquet(os.path.join(dst, f"{t}.parquet"))


def test_watermarked_totals_match_brute_force(spark, data_root, out_dir):
    d = os.path.join(data_root, "sf0.01")
    got = {(r.subdivision_id, r.year, r.month): (r.n_gauges, r.total_mm) for r in
           report_streams.stream_watermarked_month_totals(spark, d, allowance_days=30, out_dir=out_dir).collect()}
    split = os.path.join(out_dir, "split")
    _split_feed(spark, d, split)
    got_split = {
        (r.subdivision_id, r.year, r.month): (r.n_gauges, r.total_mm)
        for r in report_streams.stream_watermarked_month_totals(
            spark, split, allowance_days=30, out_dir=out_dir, max_files_per_trigger=1
        ).collect()
    }
    want = dict(((s, y, m), (n, t)) for s, y, m, n, t in _duck(d, """
        WITH ontime AS (
          SELECT r.*, g.subdivision_id AS gsub FROM monthly_reports r JOIN gauges g USING (gauge_id)
          WHERE epoch_us(r.reported_at) - epoch_us(make_timestamp(CAST(r.year + r.month // 12 AS BIGINT),
                 CAST(r.month % 12 + 1 AS BIGINT), 1, 0, 0, 0)) BETWEEN 0 AND 30 * 86400000000),
        eff AS (SELECT gsub, gauge_id, year, month,
                  arg_max_null(rain_mm, (revision, reported_at, report_id)) AS rain_mm FROM ontime GROUP BY ALL)
        SELECT gsub, year, month, count(rain_mm), sum(rain_mm) FROM eff GROUP BY ALL"""))
    assert got and got_split, "some months must close within the feed"
    newest = _duck(d, "SELECT max(epoch_us(reported_at)) FROM monthly_reports")[0][0] // 86_400_000_000
    ends = {k: (datetime.date(k[1] + k[2] // 12, k[2] % 12 + 1, 1) - datetime.date(1970, 1, 1)).days for k in want}
    closed = {k for k, end in ends.items() if end + 30 < newest - 1}
    assert closed <= set(got) and closed <= set(got_split)
    for result in (got, got_split):
        for k, (n, t) in result.items():
            wn, wt = want[k]
            assert n == wn and (t is None and wt is None or abs(t - wt) < 1e-6)


def test_regime_forecast_report(spark, data_root, out_dir):
    d = os.path.join(data_root, "sf0.001")
    tail = regimes.regime_forecast_report(spark, d, out_dir=out_dir).collect()
    by = {}
    for r in tail:
        by.setdefault(r.gauge_id, []).append(r)
    assert by and all(sorted(x.pos for x in rs) == list(range(1, len(rs) + 1)) and len(rs) <= 25 for rs in by.values())
    for rs in by.values():
        ordered = sorted(rs, key=lambda x: x.pos)
        assert [x.ds for x in ordered] == sorted(x.ds for x in rs)
    stats = spark.read.parquet(Outputs(spark, d, out_dir).path("regime_statistics"))
    assert set(stats.columns) >= {"gauge_id", "category", "count", "mean", "p25", "p50", "p75"}
