"""Monthly report feed: effective reports, audits, validation and current-table upserts.

The effective report of a (gauge, year, month) is the one that supersedes all
others: the highest revision, then the latest receipt, then the highest
report id. Re-delivered copies share a report id and every field, so they tie
and count once. Because "supersedes" is a total order, reducing any union of
batches gives the same answer in any order and applying a batch twice changes
nothing; every upsert below relies on that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.functions.columns import days_in_month, period_end_micros

PERIOD = ["gauge_id", "year", "month"]
SUPERSEDE_ORDER = ["revision", "reported_at", "report_id"]
CURRENT_COLUMNS = [
    "gauge_id", "year", "month", "report_id", "revision", "reported_at", "rain_mm", "rainy_days", "subdivision_id",
]


def effective_reports(reports: DataFrame, columns: Sequence[str], keys: Sequence[str] = PERIOD) -> DataFrame:
    """One row per period: the superseding report, with `keys` and `columns` only.

    A grouped `max_by` with a partial (map-side) step, so copies and old
    revisions are reduced inside each input task before the shuffle.
    """
    cols = list(columns)
    order = F.struct(*[F.col(c) for c in SUPERSEDE_ORDER])
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("__e")
    return reports.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__e.{c}").alias(c) for c in cols])


def normalized_channel(c: str | Column = "channel") -> Column:
    """Channel name trimmed of surrounding white space and lower-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))


def lateness_micros(year: str = "year", month: str = "month", ts: str = "reported_at") -> Column:
    """Receipt time minus the first UTC instant after the reported month, in microseconds."""
    return F.unix_micros(F.col(ts)) - period_end_micros(year, month)


def completeness(effective: DataFrame) -> DataFrame:
    """Per gauge-year: months with an effective value, completeness, and the total when complete."""
    g = effective.groupBy("gauge_id", "year").agg(
        F.count("rain_mm").alias("months_reported"),
        F.sum("rain_mm").alias("__sum"),
    )
    complete = F.col("months_reported") == 12
    return g.select(
        "gauge_id", "year", "months_reported", complete.alias("complete"), F.when(complete, F.col("__sum")).alias("total_mm")
    )


def duplicate_audit(reports: DataFrame) -> DataFrame:
    """Per gauge: rows received, distinct reports, re-deliveries, periods, superseded reports
    and periods where two or more reports share the period's highest revision.

    Built bottom-up from report level; the first step collapses copies map-side.
    """
    per_report = reports.groupBy(*PERIOD, "revision", "report_id").agg(F.count(F.lit(1)).alias("copies"))
    per_rev = per_report.groupBy(*PERIOD, "revision").agg(
        F.count(F.lit(1)).alias("reports"), F.sum("copies").alias("rows")
    )
    per_period = per_rev.groupBy(*PERIOD).agg(
        F.sum("rows").alias("rows"),
        F.sum("reports").alias("reports"),
        F.max_by("reports", "revision").alias("at_top"),
    )
    g = per_period.groupBy("gauge_id").agg(
        F.sum("rows").alias("n_rows"),
        F.sum("reports").alias("n_reports"),
        F.count(F.lit(1)).alias("periods"),
        F.count_if(F.col("at_top") >= 2).alias("same_revision_conflicts"),
    )
    return g.select(
        "gauge_id",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_reports").cast("long").alias("n_reports"),
        (F.col("n_rows") - F.col("n_reports")).cast("long").alias("redelivered"),
        "periods",
        (F.col("n_reports") - F.col("periods")).cast("long").alias("superseded"),
        "same_revision_conflicts",
    )


# Validation checks in the order they are applied; the first failure is the reason.
CHECK_ORDER = [
    "unknown_gauge",
    "bad_month",
    "outside_service",
    "subdivision_mismatch",
    "negative_rain",
    "bad_rainy_days",
    "early_report",
]


def validate_reports(reports: DataFrame, gauges: DataFrame) -> DataFrame:
    """Distinct reports with `status` ('accepted' or 'quarantined') and the first failing check.

    `gauges` needs gauge_id, subdivision_id, opened_year and closed_year. The
    gauge attributes are joined on gauge_id after copies are removed. NULL
    rain, rainy days or subdivision never fail a check.
    """
    distinct = reports.dropDuplicates(["report_id"])
    g = gauges.select(
        "gauge_id",
        F.col("subdivision_id").alias("__g_sub"),
        F.col("opened_year").alias("__open"),
        F.col("closed_year").alias("__close"),
        F.lit(True).alias("__known"),
    )
    j = distinct.join(g, "gauge_id", "left")
    m = F.col("month")
    checks = [
        ("unknown_gauge", F.col("__known").isNull()),
        ("bad_month", m.isNull() | (m < 1) | (m > 12)),
        ("outside_service", (F.col("year") < F.col("__open")) | (F.col("__close").isNotNull() & (F.col("year") > F.col("__close")))),
        ("subdivision_mismatch", F.col("subdivision_id").isNotNull() & (F.col("subdivision_id") != F.col("__g_sub"))),
        ("negative_rain", F.col("rain_mm") < 0),
        ("bad_rainy_days", (F.col("rainy_days") < 0) | (F.col("rainy_days") > days_in_month("year", "month"))),
        ("early_report", lateness_micros() < 0),
    ]
    reason = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        reason = F.when(F.coalesce(failed, F.lit(False)), F.lit(name)).otherwise(reason)
    out = j.withColumn("reason", reason)
    out = out.withColumn("status", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantined")))
    return out.drop("__g_sub", "__open", "__close", "__known")


def merge_current(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The current-reports table after applying `batch`: the effective report per period.

    Idempotent and order-free: merging the same batch again, or the batches in
    another order or cut, gives the same table.
    """
    rows = batch.select(*CURRENT_COLUMNS)
    if current is not None:
        rows = current.select(*CURRENT_COLUMNS).unionByName(rows)
    return effective_reports(rows, [c for c in CURRENT_COLUMNS if c not in PERIOD]).select(*CURRENT_COLUMNS)
