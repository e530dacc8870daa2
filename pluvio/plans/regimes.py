"""Wet, normal and dry regimes of gauge-years: one k-means model over per-gauge z-scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.operators import describe, forecast
from pluvio.operators.changepoint import fit_changepoint_trend, predict_trend
from pluvio.operators.regimes import cluster_periods, label_regimes, standardize
from pluvio.plans.regional import gauge_zones
from pluvio.sources.archive import load_archive
from pluvio.sources.store import Outputs, materialize, write_table

FEATURES = ["jan_feb", "mar_may", "jun_sep", "oct_dec", "annual"]
Z_FEATURES = [f"z_{f}" for f in FEATURES]


def regimes_of(archive: DataFrame, k: int = 3, seed: int = 42) -> DataFrame:
    """Every gauge-year with its z-scores, cluster and category (NULL when incomplete).

    The z-scores feed the k-means fit, the final assignment and the label
    ranking, so they are materialised once in the shared checkpoint folder
    instead of re-reading and re-de-duplicating the archive for each.
    """
    z = materialize(standardize(archive.select("gauge_id", "year", *FEATURES), FEATURES, ["gauge_id"]))
    clustered = cluster_periods(z, Z_FEATURES, k=k, seed=seed)
    return label_regimes(clustered, "z_annual")


def rainfall_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all gauge-years into 'Wet years', 'Normal years' and 'Dry years'."""
    return regimes_of(load_archive(spark, data_dir)).select("gauge_id", "year", "cluster", "category")


def zone_regime_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each zone's clustered gauge-years in each regime."""
    reg = regimes_of(load_archive(spark, data_dir)).filter(F.col("category").isNotNull())
    per_gauge = reg.groupBy("gauge_id", "category").agg(F.count(F.lit(1)).alias("n"))
    j = per_gauge.join(gauge_zones(spark, data_dir), "gauge_id", "inner")
    counts = j.groupBy("zone", "category").agg(F.sum("n").alias("n"))
    total = F.sum("n").over(Window.partitionBy("zone"))
    return counts.select(
        "zone", "category", F.col("n").cast("long").alias("n"), total.cast("long").alias("zone_total"),
    ).withColumn("share", F.col("n") / F.col("zone_total"))


def regime_forecast_report(spark: SparkSession, data_dir: str, n: int = 25, periods: int = 45, out_dir: str | None = None) -> DataFrame:
    """Per gauge: regime statistics and the last 25 rows of a full-history trend forecast.

    Writes ``regime_years`` (each gauge-year's regime), ``regime_statistics``
    (count, mean, std, min, quartiles and max of annual per gauge and regime)
    and returns each gauge's last `n` forecast rows in ascending date order.
    """
    out = Outputs(spark, data_dir, out_dir)
    gy = materialize(load_archive(spark, data_dir).select("gauge_id", "year", *FEATURES))
    reg = regimes_of(gy)
    write_table(reg.select("gauge_id", "year", "cluster", "category", *FEATURES), out.path("regime_years"))
    stored = spark.read.parquet(out.path("regime_years"))
    stats = describe.group_describe(stored.filter(F.col("category").isNotNull()), "annual", ["gauge_id", "category"])
    write_table(stats, out.path("regime_statistics"))
    model = fit_changepoint_trend(forecast.model_input(gy, ["gauge_id"]), ["gauge_id"])
    fc = predict_trend(model, ["gauge_id"], periods, "year")
    tail = forecast.tail_rows(fc, "ds", ["gauge_id"], n)
    return tail.select("gauge_id", "pos", "ds", F.year("ds").alias("year"), "yhat", "yhat_lower", "yhat_upper")
