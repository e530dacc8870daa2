"""The national yearly series: the single-series case of every operator (no keys).

The national table has one row per year and does not grow, so windows and
statistics over the whole series run in one partition by design.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.columns import MEASURES
from pluvio.operators import anomalies, climatology, describe, forecast, windows
from pluvio.operators.changepoint import fit_changepoint_trend, predict_trend
from pluvio.operators.regimes import cluster_periods, label_regimes, standardize
from pluvio.sources.archive import clean_archive, load_national
from pluvio.sources.csv import csv_export, read_archive_csv, read_wide_csv, write_wide_csv
from pluvio.sources.store import Outputs, exists, write_table

FEATURES = ["jan_feb", "mar_may", "jun_sep", "oct_dec", "annual"]
CUTOFF = 2000
PERIODS = 45


def national_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """National drought and extreme-rain years beyond 1.5 sample std of the annual total."""
    flagged = anomalies.flag_anomalies(load_national(spark, data_dir).select("year", "annual"), "annual", [], k=1.5)
    return flagged.filter(F.col("kind").isNotNull())


def national_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-year trailing mean of the national annual total; NULL until ten complete rows."""
    return windows.rolling_mean(load_national(spark, data_dir).select("year", "annual"), "annual", "year", [], 10)


def national_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasons against the annual total, and the monsoon against the other seasons."""
    nat = load_national(spark, data_dir)
    vs_total = climatology.season_total_corr(nat).withColumn("against", F.lit("annual"))
    vs_monsoon = climatology.season_cross_corr(nat).withColumn("against", F.lit("jun_sep"))
    return vs_total.unionByName(vs_monsoon).select("season", "against", "correlation")


def _regimes_of(nat: DataFrame) -> DataFrame:
    z = standardize(nat.select("year", *FEATURES), FEATURES, [])
    clustered = cluster_periods(z, [f"z_{f}" for f in FEATURES], k=3, seed=42)
    return label_regimes(clustered, "z_annual")


def _regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _regimes_of(load_national(spark, data_dir))


def national_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """National years grouped into wet, normal and dry regimes by k-means (k=3, seed 42)."""
    return _regimes(spark, data_dir).select("year", "cluster", "category")


def national_regime_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of annual within each national regime."""
    reg = _regimes(spark, data_dir).filter(F.col("category").isNotNull())
    return describe.group_describe(reg, "annual", ["category"])


def _national_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.model_input(load_national(spark, data_dir), [])


def national_csv_dashboard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The national dashboard from the raw archive as headed text, ``gauge_years.csv`` in the data folder.

    The archive is averaged to a yearly summary, exported as ``summary_csv``; a later run that finds it reads it instead
    of the raw files. Returns each year's annual total, ten-year mean, anomaly and regime. Also exports, as headed text,
    the annual totals of each regime described (``regimes_csv``), low and high years (``low_years_csv``,
    ``high_years_csv``) and the trend forecast from the years up to 2000 (``forecast_csv``).
    """
    out = Outputs(spark, data_dir, out_dir)
    if not exists(spark, out.path("summary_csv")):
        raw = read_archive_csv(spark, posixpath.join(data_dir.rstrip("/"), "gauge_years.csv"))
        write_wide_csv(climatology.average_regions(clean_archive(raw), [], "year", MEASURES, 2), out.path("summary_csv"))
    summary = read_wide_csv(spark, out.path("summary_csv"))
    annual = summary.select("year", "annual")
    flagged = anomalies.flag_anomalies(annual, "annual", []).select("year", F.col("kind").alias("anomaly"))
    regimes = _regimes_of(summary).select("year", "category")
    rows = windows.rolling_mean(annual, "annual", "year", [], 10).join(flagged, "year").join(regimes, "year")
    write_table(rows.select("year", "annual", "rolling_mean", "anomaly", "category"), out.path("csv_dashboard"))
    board = spark.read.parquet(out.path("csv_dashboard"))
    csv_export(describe.group_describe(board.where("category is not null"), "annual", ["category"]), out.path("regimes_csv"), ["category"])
    for kind in ("low", "high"):
        csv_export(board.where(F.col("anomaly") == kind).select("year", "annual"), out.path(f"{kind}_years_csv"), ["year"])
    model = fit_changepoint_trend(forecast.model_input(summary.where(F.col("year") <= CUTOFF), []), [])
    csv_export(predict_trend(model, [], PERIODS).select("ds", "yhat", "yhat_lower", "yhat_upper"), out.path("forecast_csv"), ["ds"])
    return board


def national_backtest(spark: SparkSession, data_dir: str, cutoff: int = CUTOFF, periods: int = PERIODS, out_dir: str | None = None) -> DataFrame:
    """Changepoint trend on national totals up to 2000, scored on the later years.

    Writes the forecast as headed CSV (``national_backtest_forecast``) and
    returns one row: n_test, mae, rmse and mape.
    """
    out = Outputs(spark, data_dir, out_dir)
    series = _national_series(spark, data_dir)
    model = fit_changepoint_trend(series.filter(F.year("ds") <= cutoff), [])
    fc = predict_trend(model, [], periods, "year").select(
        "ds", F.year("ds").alias("year"), "yhat", "yhat_lower", "yhat_upper"
    )
    write_table(fc, out.path("national_backtest_forecast_table"))
    stored = spark.read.parquet(out.path("national_backtest_forecast_table"))
    csv_export(stored, out.path("national_backtest_forecast"), order_by=["ds"])
    actual = series.filter(F.year("ds") > cutoff).select(F.year("ds").alias("year"), F.col("y").alias("y_actual"))
    errs = forecast.forecast_errors(stored.drop("year"), actual, [])
    return errs.select("n_test", "mae", "rmse", "mape")


def national_headline(spark: SparkSession, data_dir: str, cutoff: int = CUTOFF, periods: int = PERIODS) -> DataFrame:
    """Mean, wettest and driest years, monsoon share and the last year of a straight-line forecast."""
    nat = load_national(spark, data_dir)
    stats = nat.agg(
        F.avg("annual").alias("mean_annual"),
        *climatology.record_aggs("annual", "year"),
        (F.try_divide(F.avg("jun_sep"), F.avg("annual")) * F.lit(100.0)).alias("monsoon_share_pct"),
    ).select("mean_annual", *climatology.record_columns("annual", "year"), "monsoon_share_pct")
    model = forecast.fit_linear_trend(forecast.model_input(nat.filter(F.col("year") <= cutoff), []), [])
    fc = forecast.linear_forecast(model, [], periods, "year")
    last = forecast.final_forecast(fc, []).select(
        F.col("last_year").alias("last_forecast_year"), F.col("last_yhat").alias("last_forecast")
    )
    return stats.crossJoin(last)


def national_forecast_full(spark: SparkSession, data_dir: str, periods: int = PERIODS, tail: int = 25, out_dir: str | None = None) -> DataFrame:
    """Changepoint trend on the whole national series, 45 year-ends ahead with 80% bounds.

    Writes the forecast table and its last `tail` rows (ascending) as headed CSV
    (``national_forecast_tail``); returns the forecast.
    """
    out = Outputs(spark, data_dir, out_dir)
    model = fit_changepoint_trend(_national_series(spark, data_dir), [])
    fc = predict_trend(model, [], periods, "year").select(
        "ds", F.year("ds").alias("year"), "yhat", "yhat_lower", "yhat_upper"
    )
    write_table(fc, out.path("national_forecast_full"))
    stored = spark.read.parquet(out.path("national_forecast_full"))
    last = forecast.tail_rows(stored, "ds", [], tail).drop("pos")
    csv_export(last, out.path("national_forecast_tail"), order_by=["ds"])
    return stored
