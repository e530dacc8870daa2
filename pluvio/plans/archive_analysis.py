"""Per-gauge analyses of the gauge-year archive.

All jobs start from the clean archive (one row per gauge and year, NaN as NULL)
and compute per-gauge statistics with a single shuffle on ``gauge_id`` after the
de-duplication. A gauge holds at most one row per calendar year, so per-gauge
groups are bounded by the calendar whatever the size of the archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.functions.columns import MEASURES, MONTHS, round_even
from pluvio.operators import anomalies, climatology, describe, forecast, windows
from pluvio.operators.regimes import standardize
from pluvio.sources.archive import load_archive
from pluvio.sources.tables import read_table

G = ["gauge_id"]


def rolling_decade_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-row trailing mean of each gauge's annual total, NULL until ten complete rows."""
    gy = load_archive(spark, data_dir).select("gauge_id", "year", "annual")
    return windows.rolling_mean(gy, "annual", "year", G, window=10)


def _flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    gy = load_archive(spark, data_dir).select("gauge_id", "year", "annual")
    return anomalies.flag_anomalies(gy, "annual", G, k=1.5)


def low_anomaly_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drought years: annual strictly below the gauge mean minus 1.5 sample std."""
    return _flagged(spark, data_dir).filter(F.col("kind") == "low").select("gauge_id", "year", "annual")


def high_anomaly_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extreme-rain years: annual strictly above the gauge mean plus 1.5 sample std."""
    return _flagged(spark, data_dir).filter(F.col("kind") == "high").select("gauge_id", "year", "annual")


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drought and extreme-rain year counts per gauge, zeros kept."""
    return anomalies.anomaly_counts(_flagged(spark, data_dir), G)


def first_anomaly_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five earliest drought and five earliest extreme-rain years per gauge."""
    first = anomalies.first_anomalies(_flagged(spark, data_dir), "year", G, n=5)
    return first.select("gauge_id", "kind", F.col("rank").cast("int").alias("rank"), "year", "annual")


def season_total_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of each season total with the annual total, per gauge."""
    return climatology.season_total_corr(load_archive(spark, data_dir), G)


def monsoon_cross_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of the Jun-Sep monsoon with each other season, per gauge."""
    return climatology.season_cross_corr(load_archive(spark, data_dir), G)


def drought_extent_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: reporting gauges, gauges in drought or extreme rain, and the drought share.

    A gauge reports in a year when it has an annual value that year and at least
    two values overall (so its baseline exists).
    """
    gy = load_archive(spark, data_dir).select("gauge_id", "year", "annual")
    flagged = anomalies.flag_anomalies(gy, "annual", G).withColumn(
        "__n", F.count("annual").over(Window.partitionBy("gauge_id"))
    )
    rows = flagged.filter(F.col("annual").isNotNull())
    return rows.groupBy("year").agg(
        F.count_if(F.col("__n") >= 2).alias("reporting"),
        F.count_if(F.col("kind") == "low").alias("low_gauges"),
        F.count_if(F.col("kind") == "high").alias("high_gauges"),
    ).withColumn("low_share", F.try_divide(F.col("low_gauges").cast("double"), F.col("reporting").cast("double")))


def post_1960_trend(spark: SparkSession, data_dir: str, first_year: int = 1961, last_year: int = 2015) -> DataFrame:
    """Least-squares slope of annual on year (mm per year) over 1961-2015, per gauge."""
    gy = load_archive(spark, data_dir)
    rows = gy.filter(F.col("year").between(first_year, last_year) & F.col("annual").isNotNull())
    return rows.groupBy("gauge_id").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.regr_slope(F.col("annual"), F.col("year").cast("double")).alias("slope"),
    )


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years on file and the long-term mean of every month, season and the annual total."""
    means = climatology.measure_means(load_archive(spark, data_dir), MEASURES, G)
    order = [f"mean_{m}" for m in MONTHS] + ["mean_annual"] + [f"mean_{s}" for s in ("jan_feb", "mar_may", "jun_sep", "oct_dec")]
    return means.select("gauge_id", F.col("n_rows").alias("n_years"), *order)


def series_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample std and 1.5-std threshold of each gauge's annual total."""
    return anomalies.series_baseline(load_archive(spark, data_dir), "annual", G, k=1.5)


def monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each calendar month per gauge, beside the mean of the twelve means."""
    return climatology.monthly_climatology(load_archive(spark, data_dir), G)


def seasonal_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each supplied season total per gauge."""
    return climatology.seasonal_climatology(load_archive(spark, data_dir), G)


def monsoon_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monsoon percentage of annual rainfall per gauge, as a ratio of means."""
    return climatology.season_share(load_archive(spark, data_dir), G)


def monthly_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's mean over the mean annual total, per gauge."""
    return climatology.monthly_shares(load_archive(spark, data_dir), G)


def peak_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wettest and driest calendar month per gauge by long-term mean."""
    return climatology.peak_months(load_archive(spark, data_dir), G)


def record_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wettest and driest year per gauge with their annual totals; ties to the earliest year."""
    return climatology.record_periods(load_archive(spark, data_dir), "annual", "year", G)


def series_with_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gauge-year's annual total beside the gauge's long-term mean."""
    gy = load_archive(spark, data_dir).select("gauge_id", "year", "annual")
    return windows.series_with_mean(gy, "annual", G)


def gauge_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last archive year, years present, complete years and gaps per known gauge.

    The archive is reduced to one row per gauge before it meets the gauges table,
    so the join moves one row per gauge.
    """
    gy = load_archive(spark, data_dir)
    complete = F.lit(True)
    for m in MONTHS:
        complete = complete & F.col(m).isNotNull()
    per_gauge = gy.groupBy("gauge_id").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("years_present"),
        F.count_if(complete).alias("complete_years"),
    )
    gauges = read_table(spark, data_dir, "gauges").select("gauge_id")
    out = gauges.join(per_gauge, "gauge_id", "left")
    return out.select(
        "gauge_id",
        "first_year",
        "last_year",
        F.coalesce("years_present", F.lit(0)).cast("long").alias("years_present"),
        F.coalesce("complete_years", F.lit(0)).cast("long").alias("complete_years"),
        F.coalesce(F.col("last_year") - F.col("first_year") + 1 - F.col("years_present"), F.lit(0)).cast("long").alias("missing_years"),
    )


def total_consistency_audit(spark: SparkSession, data_dir: str, tolerance: float = 1.0) -> DataFrame:
    """Gauge-years whose supplied annual differs from the sum of its months by more than 1 mm."""
    gy = load_archive(spark, data_dir)
    full = F.col("annual").isNotNull()
    for m in MONTHS:
        full = full & F.col(m).isNotNull()
    total = F.lit(0.0)
    for m in MONTHS:
        total = total + F.col(m)
    rows = gy.filter(full).select("gauge_id", "year", "annual", round_even(total, 2).alias("month_sum"))
    rows = rows.withColumn("diff", round_even(F.col("annual") - F.col("month_sum"), 2))
    return rows.filter(F.abs("diff") > tolerance)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the archive as stored: per column its type and non-NULL count, and the row count."""
    return describe.table_profile(read_table(spark, data_dir, "gauge_years"))


def model_input_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gauge's annual totals as (ds = 1 January, y) model input; NULLs dropped."""
    return forecast.model_input(load_archive(spark, data_dir), G)


def train_test_split(spark: SparkSession, data_dir: str, cutoff: int = 2000) -> DataFrame:
    """Model input labelled 'train' up to the cutoff year and 'test' after it."""
    return forecast.time_split(forecast.model_input(load_archive(spark, data_dir), G), cutoff)


def future_calendar(spark: SparkSession, data_dir: str, cutoff: int = 2000, periods: int = 45) -> DataFrame:
    """Training dates up to the cutoff, then 45 year-ends from the last training year."""
    train = forecast.model_input(load_archive(spark, data_dir).filter(F.col("year") <= cutoff), G)
    return forecast.future_calendar(train, G, periods, "year")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-gauge z-scores (population std) of the four seasons and the annual total."""
    gy = load_archive(spark, data_dir)
    feats = ["jan_feb", "mar_may", "jun_sep", "oct_dec", "annual"]
    z = standardize(gy.select("gauge_id", "year", *feats), feats, G)
    return z.select("gauge_id", "year", *[f"z_{f}" for f in feats])
