"""Side effects of the writing jobs: where rows land and that reruns change nothing."""

import glob
import os

from pyspark.sql import functions as F

from pluvio.plans import national, report_feed
from pluvio.sources.batches import name_of, read_batches, write_batch
from pluvio.sources.store import Outputs


def test_validation_lands_each_report_once(spark, data_root, out_dir):
    d = os.path.join(data_root, "odd")
    status = report_feed.report_validation(spark, d, out_dir=out_dir)
    out = Outputs(spark, d, out_dir)
    accepted = spark.read.parquet(out.path("reports")).select("report_id")
    quarantined = spark.read.parquet(out.path("reports_quarantine"))
    assert "reason" in quarantined.columns and quarantined.filter(F.col("reason").isNull()).count() == 0
    ids = accepted.unionByName(quarantined.select("report_id"))
    distinct = spark.read.parquet(os.path.join(d, "monthly_reports.parquet")).select("report_id").distinct()
    assert ids.count() == distinct.count() == status.count()
    assert ids.distinct().count() == ids.count()
    assert accepted.join(quarantined, "report_id").count() == 0


def test_national_csv_outputs(spark, data_root, out_dir):
    d = os.path.join(data_root, "sf0.001")
    national.national_backtest(spark, d, out_dir=out_dir)
    national.national_forecast_full(spark, d, out_dir=out_dir)
    out = Outputs(spark, d, out_dir)
    fc = spark.read.option("header", True).option("inferSchema", True).csv(out.path("national_backtest_forecast"))
    assert fc.count() == 100 + 45 and set(fc.columns) == {"ds", "year", "yhat", "yhat_lower", "yhat_upper"}
    tail = spark.read.option("header", True).option("inferSchema", True).csv(out.path("national_forecast_tail"))
    years = sorted(r.year for r in tail.collect())
    assert years == list(range(2035, 2060))


def test_batches_are_kept_apart_and_replace_themselves(spark, out_dir):
    path = os.path.join(out_dir, "t")
    assert read_batches(spark, path) is None
    first = spark.createDataFrame([(1, 10.0), (2, 20.0)], "k int, v double")
    write_batch(first, path, 0)
    stamps = {f: os.path.getmtime(f) for f in glob.glob(os.path.join(path, "batch=0", "*.parquet"))}
    second = spark.createDataFrame([(2, 22.0), (3, 30.0)], "k int, v double")
    write_batch(second, path, 1)
    write_batch(second, path, 1)
    assert {f: os.path.getmtime(f) for f in glob.glob(os.path.join(path, "batch=0", "*.parquet"))} == stamps
    assert sorted(map(tuple, read_batches(spark, path).collect())) == [(1, 10.0, 0), (2, 20.0, 0), (2, 22.0, 1), (3, 30.0, 1)]
    assert name_of(first) == name_of(first.orderBy(F.desc("k"))) != name_of(second)
