"""Report feed: superseding, audits, validation, upserts and the streaming jobs."""

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from pluvio.operators.reports import duplicate_audit, effective_reports, validate_reports
from pluvio.plans import report_feed
from pluvio.sources.schemas import GAUGES, MONTHLY_REPORTS
from pluvio.sources.batches import write_batch
from pluvio.streaming import report_streams

T = dt.datetime


def _reports(spark, rows):
    # Made-up reports for the test: (report_id, gauge_id, subdivision_id, year, month, rain_mm,
    # rainy_days, revision, reported_at, channel, remarks).
    return spark.createDataFrame(rows, MONTHLY_REPORTS)


def _rows():
    return [
        (1, 10, 5, 2020, 1, 12.0, 3, 0, T(2020, 2, 3), "sms", None),
        (1, 10, 5, 2020, 1, 12.0, 3, 0, T(2020, 2, 3), "sms", None),  # re-delivered copy
        (2, 10, 5, 2020, 1, 15.0, 4, 1, T(2020, 3, 1), "web", None),  # correction
        (3, 10, 5, 2020, 1, None, None, 1, T(2020, 3, 9), "web", None),  # later report, same revision, NULL value
        (4, 10, 5, 2020, 2, 7.5, 2, 0, T(2020, 3, 2), " AWS", "made-up remark"),
        (5, 11, 6, 2020, 1, 3.0, 1, 0, T(2020, 2, 10), "paper", None),
    ]


def test_effective_report_prefers_revision_then_time_then_id(spark):
    eff = {(r.gauge_id, r.month): r for r in effective_reports(_reports(spark, _rows()), ["report_id", "rain_mm", "revision"]).collect()}
    assert eff[(10, 1)].report_id == 3 and eff[(10, 1)].rain_mm is None
    assert eff[(10, 2)].report_id == 4 and eff[(11, 1)].report_id == 5


def test_duplicate_audit_counts(spark):
    got = {r.gauge_id: r for r in duplicate_audit(_reports(spark, _rows())).collect()}
    a = got[10]
    assert (a.n_rows, a.n_reports, a.redelivered, a.periods, a.superseded, a.same_revision_conflicts) == (5, 4, 1, 2, 2, 1)
    assert got[11].same_revision_conflicts == 0


def test_validation_reasons_in_order(spark):
    gauges = spark.createDataFrame([(10, "ABC-0000010", None, 5, 0.0, 0.0, None, 2000, 2021)], GAUGES)
    # Made-up reports, each failing one check (and some failing later checks too).
    rows = [
        (1, 99, None, 2020, 1, 1.0, 1, 0, T(2020, 2, 2), "sms", None),  # unknown gauge
        (2, 10, None, 2020, 13, -1.0, 1, 0, T(2021, 2, 2), "sms", None),  # bad month first
        (3, 10, 7, 1990, 1, -1.0, 1, 0, T(2020, 2, 2), "sms", None),  # outside service before mismatch
        (4, 10, 7, 2020, 1, 1.0, 1, 0, T(2020, 2, 2), "sms", None),  # subdivision mismatch
        (5, 10, None, 2020, 1, -0.1, 1, 0, T(2020, 2, 2), "sms", None),  # negative rain
        (6, 10, 5, 2020, 2, 1.0, 30, 0, T(2020, 3, 2), "sms", None),  # 2020 is a leap year: 29 days
        (7, 10, 5, 2020, 2, 1.0, 29, 0, T(2020, 2, 29, 23, 59), "sms", None),  # early report
        (8, 10, 5, 2021, 2, None, None, 0, T(2021, 3, 1), "sms", None),  # accepted, NULLs never fail
    ]
    got = {r.report_id: (r.status, r.reason) for r in validate_reports(_reports(spark, rows), gauges).collect()}
    assert got == {
        1: ("quarantined", "unknown_gauge"),
        2: ("quarantined", "bad_month"),
        3: ("quarantined", "outside_service"),
        4: ("quarantined", "subdivision_mismatch"),
        5: ("quarantined", "negative_rain"),
        6: ("quarantined", "bad_rainy_days"),
        7: ("quarantined", "early_report"),
        8: ("accepted", None),
    }


def test_upsert_is_idempotent_and_order_free(spark, out_dir):
    rows = _rows()
    a, b = _reports(spark, rows[:3]), _reports(spark, rows[3:])
    p1, p2, p3 = (os.path.join(out_dir, n) for n in ("one", "two", "three"))
    report_feed.upsert_reports(spark, _reports(spark, rows), p1)
    report_feed.upsert_reports(spark, b, p2)
    report_feed.upsert_reports(spark, a, p2)
    report_feed.upsert_reports(spark, a, p3)
    report_feed.upsert_reports(spark, b, p3)
    report_feed.upsert_reports(spark, b, p3)
    snap = [sorted(tuple(r) for r in report_feed.read_current(spark, p).collect()) for p in (p1, p2, p3)]
    assert snap[0] == snap[1] == snap[2]
    assert len(snap[0]) == 3


def test_stream_latest_survives_restart_and_batching(spark, data_root, out_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    first = sorted(tuple(r) for r in report_streams.report_stream_latest(spark, data_dir, out_dir=out_dir).collect())
    again = sorted(tuple(r) for r in report_streams.report_stream_latest(spark, data_dir, out_dir=out_dir).collect())
    batch = sorted(tuple(r) for r in report_feed.report_latest_upsert(spark, data_dir, out_dir=out_dir).collect())
    assert first == again == batch


def test_stream_feed_in_several_files_gives_the_same_tables(spark, data_root, out_dir):
    """The feed split into files by receipt month and read one file per micro-batch."""
    src = os.path.join(data_root, "sf0.001")
    feed_dir = os.path.join(out_dir, "feed")
    mr = spark.read.parquet(os.path.join(src, "monthly_reports.parquet"))
    ordered = mr.withColumn("bucket", F.year("reported_at"))
    for (bucket,) in ordered.select("bucket").distinct().orderBy("bucket").collect():
        ordered.filter(F.col("bucket") == bucket).drop("bucket").coalesce(1).write.mode("append").parquet(
            os.path.join(feed_dir, "monthly_reports.parquet")
        )
    for t in ("gauges", "subdivisions"):
        spark.read.parquet(os.path.join(src, f"{t}.parquet")).write.parquet(os.path.join(feed_dir, f"{t}.parquet"))
    stream = report_streams.report_feed_stream(spark, feed_dir, max_files_per_trigger=1)
    assert stream.isStreaming
    got = sorted(
        tuple(r)
        for r in report_streams.stream_subdivision_month_means(spark, feed_dir, out_dir=out_dir, max_files_per_trigger=1).collect()
    )
    want = sorted(tuple(r) for r in report_streams.stream_subdivision_month_means(spark, src, out_dir=out_dir).collect())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:4] == w[:4] and abs(g[4] - w[4]) < 1e-9
    late_split = sorted(
        tuple(r)
        for r in report_streams.stream_late_report_counts(spark, feed_dir, out_dir=out_dir, max_files_per_trigger=1).collect()
    )
    late_whole = sorted(tuple(r) for r in report_streams.stream_late_report_counts(spark, src, out_dir=out_dir).collect())
    assert late_split == late_whole


def test_stateful_streams_resume_without_double_counting(spark, data_root, out_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    late1 = sorted(tuple(r) for r in report_streams.stream_late_report_counts(spark, data_dir, out_dir=out_dir).collect())
    late2 = sorted(tuple(r) for r in report_streams.stream_late_report_counts(spark, data_dir, out_dir=out_dir).collect())
    assert late1 == late2 and sum(r[2] for r in late1) == spark.read.parquet(
        os.path.join(data_dir, "monthly_reports.parquet")
    ).select("report_id").distinct().count()
    tot1 = sorted(tuple(r) for r in report_streams.stream_watermarked_month_totals(spark, data_dir, out_dir=out_dir).collect())
    tot2 = sorted(tuple(r) for r in report_streams.stream_watermarked_month_totals(spark, data_dir, out_dir=out_dir).collect())
    assert tot1 == tot2
    keys = [(r[0], r[1], r[2]) for r in tot1]
    assert len(keys) == len(set(keys))


def test_late_counts_do_not_depend_on_arrival_order(spark, data_root, out_dir):
    """The feed dealt into files without regard to receipt time, one file per micro-batch."""
    src = os.path.join(data_root, "odd")
    feed = spark.read.parquet(os.path.join(src, "monthly_reports.parquet"))
    shuffled = os.path.join(out_dir, "shuffled")
    target = os.path.join(shuffled, "monthly_reports.parquet")
    feed.repartition(3, F.xxhash64("report_id", "rain_mm", "channel")).write.parquet(target)
    counts = report_streams.stream_late_report_counts(spark, shuffled, out_dir=out_dir, max_files_per_trigger=1)
    assert counts.agg(F.sum("n_reports")).first()[0] == feed.select("report_id").distinct().count()


def test_upsert_killed_while_writing_keeps_the_table(spark, out_dir):
    rows, path = _rows(), os.path.join(out_dir, "current")
    report_feed.upsert_reports(spark, _reports(spark, rows[:3]), path)
    before = sorted(map(tuple, report_feed.read_current(spark, path).collect()))
    failing = _reports(spark, rows[3:]).withColumn("rain_mm", F.raise_error(F.lit("killed")).cast("double"))
    with pytest.raises(Exception, match="killed"):
        write_batch(failing, path, "cut_off")
    assert sorted(map(tuple, report_feed.read_current(spark, path).collect())) == before
    report_feed.upsert_reports(spark, _reports(spark, rows[3:]), path)
    whole = os.path.join(out_dir, "whole")
    report_feed.upsert_reports(spark, _reports(spark, rows), whole)
    assert sorted(map(tuple, report_feed.read_current(spark, path).collect())) == sorted(map(tuple, report_feed.read_current(spark, whole).collect()))


def test_an_empty_feed_gives_an_empty_table(spark, data_root, out_dir):
    feed = spark.read.parquet(os.path.join(data_root, "sf0.001", "monthly_reports.parquet")).limit(0)
    feed.write.parquet(os.path.join(out_dir, "empty", "monthly_reports.parquet"))
    for job in (report_feed.report_latest_upsert, report_streams.report_stream_latest, report_streams.stream_late_report_counts):
        assert job(spark, os.path.join(out_dir, "empty"), out_dir=out_dir).count() == 0


def test_feed_jobs_leave_out_the_remarks(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    jobs = [
        report_feed.report_completeness, report_feed.rolling_monthly_mean, report_feed.monthly_report_anomalies,
        report_feed.archive_report_discrepancy, report_feed.report_monthly_climatology,
    ]
    for job in jobs:
        assert "remarks" not in job(spark, d)._jdf.queryExecution().executedPlan().toString()
