"""Subdivision and zone roll-ups of the gauge-year archive.

Gauge attributes (subdivision, zone) come from the gauges table. Where the
statistic is decomposable (sums and counts), the archive is first reduced to one
row per gauge so the join moves one row per gauge instead of one per gauge-year;
the hot subdivision then only affects map-side partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.functions.columns import MEASURES, SEASONS, mean_round_even
from pluvio.operators import anomalies, climatology, describe, windows
from pluvio.operators.areal import areal_means
from pluvio.operators.climatology import average_regions
from pluvio.sources.archive import load_archive
from pluvio.sources.store import Outputs, load_or_build, write_table
from pluvio.sources.tables import read_table


def gauge_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """gauge_id -> subdivision_id, zone for gauges whose subdivision is known."""
    g = read_table(spark, data_dir, "gauges").select("gauge_id", "subdivision_id")
    s = read_table(spark, data_dir, "subdivisions").select("subdivision_id", "zone")
    return g.join(s, "subdivision_id", "inner").select("gauge_id", "subdivision_id", "zone")


def regional_means(archive: DataFrame, gauges: DataFrame, measures=MEASURES, decimals: int | None = 2) -> DataFrame:
    """Per (subdivision_id, year): distinct gauges and the mean of each measure over its own non-NULL values."""
    j = archive.join(gauges.select("gauge_id", "subdivision_id"), "gauge_id", "inner")
    mean = (lambda m: F.avg(m)) if decimals is None else (lambda m: mean_round_even(m, decimals))
    return j.groupBy("subdivision_id", "year").agg(
        F.count(F.lit(1)).alias("n_gauges"), *[mean(m).alias(m) for m in measures]
    )


def subdivision_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drought and extreme-rain years of each subdivision's mean gauge annual total."""
    gy = load_archive(spark, data_dir).select("gauge_id", "year", "annual")
    gauges = read_table(spark, data_dir, "gauges")
    regional = (
        gy.join(gauges.select("gauge_id", "subdivision_id"), "gauge_id", "inner")
        .groupBy("subdivision_id", "year")
        .agg(F.avg("annual").alias("value"))
        .filter(F.col("value").isNotNull())
    )
    flagged = anomalies.flag_anomalies(regional, "value", ["subdivision_id"], k=1.5)
    return flagged.filter(F.col("kind").isNotNull()).select("subdivision_id", "year", "value", "kind")


def zone_monsoon_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monsoon share of annual rainfall per zone, pooling the zone's gauge-years (ratio of means)."""
    gy = load_archive(spark, data_dir)
    per_gauge = gy.groupBy("gauge_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("jun_sep").alias("s_mon"), F.count("jun_sep").alias("n_mon"),
        F.sum("annual").alias("s_ann"), F.count("annual").alias("n_ann"),
    )
    z = per_gauge.join(gauge_zones(spark, data_dir), "gauge_id", "inner").groupBy("zone").agg(
        F.sum("rows").alias("n_gauge_years"),
        F.sum("s_mon").alias("s_mon"), F.sum("n_mon").alias("n_mon"),
        F.sum("s_ann").alias("s_ann"), F.sum("n_ann").alias("n_ann"),
    )
    mean_mon = F.try_divide(F.col("s_mon"), F.col("n_mon").cast("double"))
    mean_ann = F.try_divide(F.col("s_ann"), F.col("n_ann").cast("double"))
    return z.select(
        "zone", F.col("n_gauge_years").cast("long").alias("n_gauge_years"),
        (F.try_divide(mean_mon, mean_ann) * F.lit(100.0)).alias("share_pct"),
    )


def zone_annual_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of gauge annual totals per zone."""
    gy = load_archive(spark, data_dir).select("gauge_id", "annual")
    j = gy.join(gauge_zones(spark, data_dir), "gauge_id", "inner")
    return describe.group_describe(j, "annual", ["zone"])


def annual_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of gauge annual totals per subdivision.

    `percentile_approx` keeps a mergeable sketch per group with rank error
    1/accuracy, so the hot subdivision is summarised map-side.
    """
    gy = load_archive(spark, data_dir).filter(F.col("annual").isNotNull()).select("gauge_id", "annual")
    g = read_table(spark, data_dir, "gauges").select("gauge_id", "subdivision_id")
    j = gy.join(g, "gauge_id", "inner")
    q = F.percentile_approx("annual", [0.1, 0.5, 0.9], accuracy)
    return j.groupBy("subdivision_id").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "subdivision_id", "n", F.col("__q")[0].alias("p10"), F.col("__q")[1].alias("p50"), F.col("__q")[2].alias("p90")
    )


def national_means(archive: DataFrame, measures=MEASURES, decimals: int = 2) -> DataFrame:
    """One row per year: unweighted mean over gauges of each measure, each skipping its own gaps."""
    return average_regions(archive, [], "year", measures, decimals)


def national_summary_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The national yearly summary table, built from the archive once and reused afterwards.

    If the ``national_summary`` table exists it is returned unchanged;
    otherwise the archive (read with its declared schema) is averaged over
    gauges, rounded half to even at 2 decimals, written, and read back.
    """
    out = Outputs(spark, data_dir, out_dir)
    return load_or_build(spark, out.path("national_summary"), lambda: national_means(load_archive(spark, data_dir)))


def subdivision_summary_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per (subdivision, year): gauges reporting and the mean of each of the 17 measures.

    Written as the ``subdivision_summary`` table, partitioned by nothing and
    sorted by subdivision and year, then read back.
    """
    out = Outputs(spark, data_dir, out_dir)
    path = out.path("subdivision_summary")
    gauges = read_table(spark, data_dir, "gauges")
    summary = regional_means(load_archive(spark, data_dir), gauges)
    write_table(summary.sortWithinPartitions("subdivision_id", "year"), path)
    return spark.read.parquet(path)


def subdivision_rolling_mean(spark: SparkSession, data_dir: str, window: int = 10) -> DataFrame:
    """Ten-row trailing mean of each subdivision's regional annual series.

    The regional value of a (subdivision, year) is the mean of its gauges'
    non-NULL annual totals; years without any are absent and skipped, and the
    mean is NULL until ten complete rows exist. The hot subdivision only meets
    partial aggregates: the window runs over at most one row per year.
    """
    gy = load_archive(spark, data_dir).select("gauge_id", "year", "annual")
    gauges = read_table(spark, data_dir, "gauges").select("gauge_id", "subdivision_id")
    regional = (
        gy.join(gauges, "gauge_id", "inner")
        .groupBy("subdivision_id", "year")
        .agg(F.avg("annual").alias("value"))
        .filter(F.col("value").isNotNull())
    )
    return windows.rolling_mean(regional, "value", "year", ["subdivision_id"], window)


def zone_seasonal_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each supplied season total per climatic zone, pooling the zone's gauge-years.

    Sums and counts are taken per gauge first, so the join with the zone table
    moves one row per gauge.
    """
    gy = load_archive(spark, data_dir)
    per_gauge = gy.groupBy("gauge_id").agg(
        *[F.sum(c).alias(f"s_{c}") for c in SEASONS], *[F.count(c).alias(f"n_{c}") for c in SEASONS]
    )
    z = per_gauge.join(gauge_zones(spark, data_dir), "gauge_id", "inner").groupBy("zone").agg(
        *[F.sum(f"s_{c}").alias(f"s_{c}") for c in SEASONS], *[F.sum(f"n_{c}").alias(f"n_{c}") for c in SEASONS]
    )
    wide = z.select("zone", *[F.try_divide(F.col(f"s_{c}"), F.col(f"n_{c}").cast("double")).alias(c) for c in SEASONS])
    return climatology.to_long(wide, ["zone"], SEASONS, label="season", value="mean_mm", ordinal="season_order").select(
        "zone", "season", "season_order", "mean_mm"
    )


def area_weighted_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual rainfall over the area of each subdivision and of the nation, so that crowded gauges don't outweigh sparsely gauged land."""
    annual = load_archive(spark, data_dir).where("annual is not null").select("gauge_id", "year", F.col("annual").alias("value"))
    gauges = read_table(spark, data_dir, "gauges").withColumnRenamed("subdivision_id", "region")
    areas = read_table(spark, data_dir, "subdivisions").select("subdivision_id", "area_km2")
    areal = areal_means(annual, gauges).withColumnRenamed("region", "subdivision_id").join(areas, "subdivision_id", "left")
    year = Window.partitionBy("year")
    weight = F.when(F.col("area_km2").isNotNull(), F.col("areal_mm") * F.col("area_km2"))
    national = F.try_divide(F.sum(weight).over(year), F.sum("area_km2").over(year))
    return areal.select("subdivision_id", "year", "n_gauges", "areal_mm", national.alias("national_mm"))
