"""Jobs over the monthly report feed.

The feed holds re-delivered copies, corrections and late arrivals; most jobs
first reduce it to the effective report per gauge and month (see
`pluvio.operators.reports`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.columns import MONTHS, SEASON_MONTHS, SEASONS
from pluvio.operators import anomalies, windows
from pluvio.operators.reports import (
    CURRENT_COLUMNS,
    completeness,
    duplicate_audit,
    effective_reports,
    lateness_micros,
    merge_current,
    normalized_channel,
    validate_reports,
)
from pluvio.sources.archive import load_archive
from pluvio.sources.batches import name_of, read_batches, write_batch
from pluvio.sources.store import Outputs, write_table
from pluvio.sources.tables import read_table

DAY_MICROS = 86_400_000_000


def _effective(spark: SparkSession, data_dir: str) -> DataFrame:
    return effective_reports(read_table(spark, data_dir, "monthly_reports"), ["rain_mm"])


def report_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gauge-year of the feed: months with an effective value, and the total when all twelve have one."""
    return completeness(_effective(spark, data_dir))


def rolling_monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-report trailing mean of each gauge's effective monthly rainfall."""
    eff = _effective(spark, data_dir).select("gauge_id", "year", "month", "rain_mm")
    return windows.rolling_mean(eff, "rain_mm", ["year", "month"], ["gauge_id"], window=10)


def monthly_report_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months beyond 1.5 sample std of the same calendar month at the same gauge."""
    eff = _effective(spark, data_dir).select("gauge_id", "year", "month", "rain_mm")
    flagged = anomalies.flag_anomalies(eff, "rain_mm", ["gauge_id", "month"], k=1.5)
    return flagged.filter(F.col("kind").isNotNull())


def archive_report_discrepancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive month values beside effective reports for the same gauge and month, with the difference.

    The reports are pivoted to one row per gauge-year and joined to the archive
    on (gauge_id, year), the archive's de-duplication key, so the archive side
    moves one row per gauge-year and only matched rows are unpivoted to months.
    """
    gy = load_archive(spark, data_dir).select("gauge_id", "year", *MONTHS)
    eff = _effective(spark, data_dir).filter(F.col("rain_mm").isNotNull())
    wide = eff.groupBy("gauge_id", "year").agg(
        *[F.max(F.when(F.col("month") == i + 1, F.col("rain_mm"))).alias(f"__r_{m}") for i, m in enumerate(MONTHS)]
    )
    j = gy.join(wide, ["gauge_id", "year"], "inner")
    pairs = F.array(
        *[
            F.struct(F.lit(i + 1).alias("month"), F.col(m).alias("archive_mm"), F.col(f"__r_{m}").alias("report_mm"))
            for i, m in enumerate(MONTHS)
        ]
    )
    months = j.select("gauge_id", "year", F.inline(pairs))
    months = months.filter(F.col("archive_mm").isNotNull() & F.col("report_mm").isNotNull())
    return months.select(
        "gauge_id", "year", "month", "archive_mm", "report_mm", (F.col("report_mm") - F.col("archive_mm")).alias("diff")
    )


def duplicate_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gauge: rows, distinct reports, re-deliveries, periods, superseded and same-revision conflicts."""
    return duplicate_audit(read_table(spark, data_dir, "monthly_reports"))


def report_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate each distinct report against its gauge and calendar.

    Accepted reports go to the ``reports`` table and quarantined ones, with
    their reason, to ``reports_quarantine``; each report lands in exactly one.
    Returns (report_id, status, reason).
    """
    out = Outputs(spark, data_dir, out_dir)
    checked = validate_reports(read_table(spark, data_dir, "monthly_reports"), read_table(spark, data_dir, "gauges"))
    write_table(checked, out.path("reports_validated"))
    stored = spark.read.parquet(out.path("reports_validated"))
    write_table(stored.filter(F.col("status") == "accepted").drop("status", "reason"), out.path("reports"))
    write_table(stored.filter(F.col("status") == "quarantined").drop("status"), out.path("reports_quarantine"))
    return stored.select("report_id", "status", "reason")


def upsert_reports(spark: SparkSession, batch: DataFrame, table_path: str) -> None:
    """Add a batch of received reports to the current-reports table at `table_path`.

    Only the reports that count within the batch are kept. Adding a batch again leaves the table unchanged.
    """
    effective = merge_current(None, batch)
    write_batch(effective, table_path, name_of(effective))


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """The superseding report of each gauge and month, over all batches."""
    return merge_current(None, read_batches(spark, table_path))


def report_latest_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the received reports into the ``current_reports`` table and return it.

    One row per (gauge_id, year, month): the superseding report, with its
    values unchanged (a NULL rain_mm overrides an earlier revision's value).
    """
    out = Outputs(spark, data_dir, out_dir)
    path = out.path("current_reports")
    upsert_reports(spark, read_table(spark, data_dir, "monthly_reports"), path)
    return read_current(spark, path)


def distinct_reporting_gauges_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting gauges per (year, month), HyperLogLog++ at 1% relative error."""
    mr = read_table(spark, data_dir, "monthly_reports")
    return mr.groupBy("year", "month").agg(F.approx_count_distinct("gauge_id", rsd).alias("gauges"))


def report_lag_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of first-report delay (days) per channel.

    Copies are removed by a distinct on the few columns used (copies agree on
    all of them), which keeps the step a map-side-combined hash aggregate.
    """
    mr = read_table(spark, data_dir, "monthly_reports").filter(F.col("revision") == 0)
    first = mr.select("report_id", "channel", "year", "month", "reported_at").distinct()
    lag = first.select(
        normalized_channel("channel").alias("channel"),
        (lateness_micros().cast("double") / F.lit(float(DAY_MICROS))).alias("lag_days"),
    )
    q = F.percentile_approx("lag_days", [0.5, 0.95], accuracy)
    return lag.groupBy("channel").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "channel", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p95")
    )


def report_monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-term mean of effective monthly rainfall per gauge and calendar month, from the report feed.

    The feed counterpart of the archive's monthly climatology: n_years counts the
    years with a non-NULL effective value; mean_mm is their mean.
    """
    eff = _effective(spark, data_dir)
    return eff.groupBy("gauge_id", "month").agg(
        F.count("rain_mm").alias("n_years"), F.avg("rain_mm").alias("mean_mm")
    )


def season_departure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each reported season departs from its long-term archive normal, per subdivision.

    A gauge counts in a season for which all months are reported, if the archive gives it a normal.
    """
    season_of = {MONTHS.index(m) + 1: s for s, months in SEASON_MONTHS.items() for m in months}
    season = F.create_map(*[F.lit(x) for pair in season_of.items() for x in pair])[F.col("month")]
    length = F.create_map(*[F.lit(x) for s, months in SEASON_MONTHS.items() for x in (s, len(months))])[F.col("season")]
    reported = _effective(spark, data_dir).where("month between 1 and 12 and rain_mm is not null").groupBy("gauge_id", "year", season.alias("season")).agg(
        F.count("*").alias("months"), F.sum("rain_mm").alias("total")
    )
    normals = load_archive(spark, data_dir).groupBy("gauge_id").agg(*[F.avg(s).alias(s) for s in SEASONS])
    gauges = read_table(spark, data_dir, "gauges").select("gauge_id", "subdivision_id")
    known = reported.where(F.col("months") == length).join(normals.join(gauges, "gauge_id"), "gauge_id")
    normal = F.create_map(*[x for s in SEASONS for x in (F.lit(s), F.col(s))])[F.col("season")]
    means = known.withColumn("normal", normal).where("normal is not null").groupBy("subdivision_id", "year", "season").agg(
        F.count("*").alias("n_gauges"), F.avg("total").alias("actual_mm"), F.avg("normal").alias("normal_mm")
    )
    departure = F.try_divide(100 * (F.col("actual_mm") - F.col("normal_mm")), F.col("normal_mm"))
    return means.withColumn("departure_pct", departure)
