"""The monthly report feed read as a stream.

Every job records its progress in a checkpoint folder beside its output
tables, so a stop and restart resumes where it left off. Sinks are either
numbered batches written by `foreachBatch` (a replayed micro-batch replaces
itself) or Spark's exactly-once file sink. The jobs run with an
``availableNow`` trigger: they consume whatever has arrived and stop, which is
how a scheduled refresh uses them; a long-running deployment only swaps the
trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.columns import period_end_micros, utc_date
from pluvio.operators.reports import (
    lateness_micros,
    merge_current,
    normalized_channel,
)
from pluvio.sources.batches import read_batches, write_batch
from pluvio.sources.schemas import MONTHLY_REPORTS
from pluvio.sources.store import Outputs
from pluvio.sources.tables import read_table

DAY_MICROS = 86_400_000_000


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def report_feed_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The report feed as a streaming DataFrame with its declared schema.

    Reads ``monthly_reports.parquet`` in `data_dir`: either a folder that new
    Parquet files land in, or a single file beside the other tables.
    """
    reader = spark.readStream.schema(MONTHLY_REPORTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{data_dir.rstrip('/')}/monthly_reports.parquet"
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", "monthly_reports.parquet").parquet(data_dir)


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _latest_reports(spark: SparkSession, data_dir: str, out: Outputs, name: str, max_files_per_trigger: int | None) -> DataFrame:
    """Read on in the feed, keep each micro-batch's effective reports, and return the superseding ones of all batches."""
    path = out.path(f"{name}_current_reports")
    feed = report_feed_stream(spark, data_dir, max_files_per_trigger)
    _run(feed.writeStream.foreachBatch(lambda batch, number: write_batch(merge_current(None, batch), path, number)), out.stream_state(name))
    stored = read_batches(spark, path)
    return merge_current(None, read_table(spark, data_dir, "monthly_reports").limit(0) if stored is None else stored)


def report_stream_latest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep a current-reports table up to date from the feed stream and return it.

    The superseding report per (gauge, year, month) is picked over all micro-batches on reading, so
    the result does not depend on batch boundaries, restarts or replays.
    """
    return _latest_reports(spark, data_dir, Outputs(spark, data_dir, out_dir), "report_stream_latest", max_files_per_trigger)


def stream_subdivision_month_means(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Mean monthly rainfall per subdivision, maintained from the feed stream.

    The means are taken over the superseding reports of all micro-batches, so a later
    revision replaces its gauge's earlier contribution whatever the batching.
    """
    current = _latest_reports(spark, data_dir, Outputs(spark, data_dir, out_dir), "stream_subdivision_month_means", max_files_per_trigger)
    gauges = read_table(spark, data_dir, "gauges").select("gauge_id", "subdivision_id")
    means = current.drop("subdivision_id").where("rain_mm is not null").join(gauges, "gauge_id").groupBy("subdivision_id", "year", "month")
    return means.agg(F.count("*").alias("n_gauges"), F.avg("rain_mm").alias("mean_mm"))


def stream_late_report_counts(
    spark: SparkSession, data_dir: str, late_days: int = 30, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Received and late reports per channel and receipt month, from the feed stream.

    Every micro-batch adds its reports (id, channel, late or not). Re-delivered copies agree with
    their original in all of these, and each report counts once, however late or out of order it arrives.
    """
    out = Outputs(spark, data_dir, out_dir)
    path = out.path("report_receipts")
    late = lateness_micros() > F.lit(late_days * DAY_MICROS)
    receipt = ["report_id", normalized_channel("channel").alias("channel"), late.alias("late"), F.trunc(utc_date("reported_at"), "month").alias("receipt_month")]
    feed = report_feed_stream(spark, data_dir, max_files_per_trigger)
    _run(
        feed.writeStream.foreachBatch(lambda batch, number: write_batch(batch.select(*receipt).dropDuplicates(["report_id"]), path, number)),
        out.stream_state("stream_late_report_counts"),
    )
    stored = read_batches(spark, path)
    if stored is None:
        return spark.createDataFrame([], "channel string, receipt_month date, n_reports bigint, n_late bigint")
    return stored.dropDuplicates(["report_id"]).groupBy("channel", "receipt_month").agg(F.count(F.lit(1)).alias("n_reports"), F.count_if("late").alias("n_late"))


def stream_watermarked_month_totals(
    spark: SparkSession,
    data_dir: str,
    allowance_days: int = 30,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Monthly subdivision totals that close `allowance_days` after each month ends.

    Reports received later than the allowance after their period end are
    dropped, decided on receipt time, as are reports received before the
    period ends. Within the allowance each gauge
    contributes its superseding report. A month's totals are emitted, through the
    exactly-once Parquet file sink, once a report has been received (for any month)
    at least a day past the allowance.
    Columns: subdivision_id, year, month, n_gauges, total_mm.
    """
    out = Outputs(spark, data_dir, out_dir)
    path = out.path("watermarked_month_totals")
    gauges = read_table(spark, data_dir, "gauges").select("gauge_id", F.col("subdivision_id").alias("gauge_subdivision"))
    feed = report_feed_stream(spark, data_dir, max_files_per_trigger)
    end = period_end_micros("year", "month")
    received = F.unix_micros("reported_at")
    on_time = (received >= end) & (received <= end + F.lit(allowance_days * DAY_MICROS))
    # Time moves on with every receipt, not only with the months reported: each report also
    # gives a marker at its receipt day less the allowance, and those drive the watermark.
    # An on-time report's month never ends before its own marker.
    day = F.lit(DAY_MICROS)
    marker = F.floor((received - F.lit(allowance_days * DAY_MICROS)) / day).cast("long") * day - day
    events = F.array(F.struct(F.lit(True).alias("marker"), marker.alias("at")), F.struct(F.lit(False).alias("marker"), F.when(on_time, end).alias("at")))
    rows = (
        feed.join(gauges, "gauge_id", "inner")
        .select("*", F.inline(events))
        .filter("at is not null")
        .withColumn("period_end", F.timestamp_micros("at"))
        .withWatermark("period_end", "0 seconds")
    )
    data = [F.when(~F.col("marker"), F.col(c)).alias(c) for c in ("gauge_subdivision", "gauge_id", "year", "month")]
    per_gauge = rows.select("marker", "period_end", *data, "rain_mm", "revision", "reported_at", "report_id").groupBy(
        "marker", "gauge_subdivision", "gauge_id", "period_end", "year", "month"
    ).agg(F.max_by("rain_mm", F.struct("revision", "reported_at", "report_id")).alias("rain_mm")).filter(~F.col("marker"))
    totals = per_gauge.groupBy("gauge_subdivision", "period_end", "year", "month").agg(
        F.count("rain_mm").alias("n_gauges"), F.sum("rain_mm").alias("total_mm")
    ).select(F.col("gauge_subdivision").alias("subdivision_id"), "year", "month", "n_gauges", "total_mm")
    _run(totals.writeStream.outputMode("append").format("parquet").option("path", path), out.stream_state("stream_watermarked_month_totals"))
    return spark.read.parquet(path)
