"""Quality of the gauge record: shifts against neighbours, and gaps filled from the subdivision."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.functions.columns import MONTHS
from pluvio.operators.nearest import nearest_neighbours
from pluvio.sources.archive import load_archive
from pluvio.sources.store import Outputs, materialize, write_table
from pluvio.sources.tables import read_table


def shift_test(differences: DataFrame, fewest: int = 20) -> DataFrame:
    """The most likely shift of each gauge's series of yearly differences `d`: n_years, statistic and break_year.

    Standard normal homogeneity test: for each split of the standardized series, the squared means of both
    parts, weighted by their lengths. break_year is the last year before the largest.
    """
    gauge = Window.partitionBy("gauge_id")
    so_far = gauge.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    measured = differences.select("gauge_id", "year", "d", F.count("*").over(gauge).alias("n"), F.avg("d").over(gauge).alias("mean"), F.stddev_samp("d").over(gauge).alias("deviation"))
    # Equal differences may deviate in the last digit.
    scored = measured.where((F.col("n") >= fewest) & (F.col("deviation") > 1e-12)).withColumn("z", (F.col("d") - F.col("mean")) / F.col("deviation"))
    split = scored.select("gauge_id", "year", "n", F.count("*").over(so_far).alias("a"), F.sum("z").over(so_far).alias("before"), F.sum("z").over(gauge).alias("all"))
    after = F.col("all") - F.col("before")
    t = F.col("before") * F.col("before") / F.col("a") + after * after / (F.col("n") - F.col("a"))
    largest = split.where("a < n").groupBy("gauge_id").agg(F.first("n").alias("n_years"), F.max(F.struct(t.alias("t"), (-F.col("year")).alias("y"))).alias("best"))
    return largest.select("gauge_id", "n_years", F.col("best.t").alias("statistic"), (-F.col("best.y")).alias("break_year"))


def gauge_homogeneity_test(spark: SparkSession, data_dir: str, n_neighbours: int = 5) -> DataFrame:
    """Shifts of each gauge's annual rainfall against its nearest neighbours, as after a relocation.

    Every year's value is taken relative to the gauge's mean, less the same of those
    neighbours that have a value that year. Gauges with fewer than 20 such years have no row.
    """
    annual = load_archive(spark, data_dir).where("annual is not null").select("gauge_id", "year", "annual")
    located = read_table(spark, data_dir, "gauges").select("gauge_id", "latitude", "longitude")
    mean = F.avg("annual").over(Window.partitionBy("gauge_id"))
    ratios = annual.join(located, "gauge_id").withColumn("mean", mean).where("mean > 0")
    ratios = materialize(ratios.select("gauge_id", "year", "latitude", "longitude", (F.col("annual") / F.col("mean")).alias("ratio")))
    points = ratios.groupBy("gauge_id").agg(F.first("latitude").alias("latitude"), F.first("longitude").alias("longitude"), F.min("year").alias("first"), F.max("year").alias("last"))
    near = nearest_neighbours(points, n_neighbours).join(points.select("gauge_id", "first", "last"), "gauge_id")
    return shift_test(departures(ratios.select("gauge_id", "year", "ratio"), near))


def departures(ratios: DataFrame, near: DataFrame) -> DataFrame:
    """Each gauge's yearly ratio less the mean of those neighbours that have one that year: gauge_id, year, d.

    near: gauge_id, its neighbours, and the first and last year of its own ratios.
    """
    series = near.select(F.col("gauge_id").alias("asks"), "first", "last", F.explode(F.concat(F.array("gauge_id"), "neighbours")).alias("gauge_id"))
    # A neighbour's years outside the gauge's own record are of no use.
    wanted = series.join(ratios, "gauge_id").where("year between first and last").select(F.col("asks").alias("gauge_id"), "year", "ratio", (F.col("asks") == F.col("gauge_id")).alias("own"))
    # Dealt out by gauge alone, the rows stay in place for every later step on a gauge's series.
    around = F.avg(F.when(~F.col("own"), F.col("ratio"))).over(Window.partitionBy("gauge_id", "year"))
    compared = wanted.repartition("gauge_id").withColumn("around", around).where("own and around is not null")
    return compared.select("gauge_id", "year", (F.col("ratio") - F.col("around")).alias("d"))


def filled_months(archive: DataFrame, gauges: DataFrame) -> DataFrame:
    """Every month from a gauge's first to its last year, with missing ones estimated: gauge_id, year, month, rain_mm, source.

    An estimate is the gauge's normal for the month times the mean, over the subdivision's gauges with a
    value, of that value relative to its own normal. Only observed values enter normals and means.
    """
    known = archive.select("gauge_id", "year", F.array(*MONTHS).alias("mm")).join(gauges.select("gauge_id", "subdivision_id"), "gauge_id")
    # A gauge's years are bounded by the calendar, so one row holds them all.
    gathered = known.groupBy("gauge_id", "subdivision_id").agg(
        F.map_from_entries(F.collect_list(F.struct("year", "mm"))).alias("by_year"), F.min("year").alias("first"), F.max("year").alias("last"),
        F.array(*[F.avg(F.col("mm")[i]) for i in range(12)]).alias("normals"),
    )
    years = F.transform(F.sequence("first", "last"), lambda y: F.struct(y.alias("year"), F.try_element_at("by_year", y).alias("mm")))
    dense = materialize(gathered.select("gauge_id", "subdivision_id", "normals", F.explode(years).alias("y")).select("gauge_id", "subdivision_id", "normals", "y.*"))

    def relative(i: int) -> Column:
        return F.when(F.col("normals")[i] > 0, F.col("mm")[i] / F.col("normals")[i])

    # A gauge without a value is not in the mean of its subdivision, so nothing needs to be taken out.
    wetness = dense.groupBy("subdivision_id", "year").agg(F.array(*[F.avg(relative(i)) for i in range(12)]).alias("wetness"))
    months = F.posexplode(F.arrays_zip(F.coalesce("mm", F.array_repeat(F.lit(None).cast("double"), 12)).alias("mm"), F.col("normals").alias("normal"), F.col("wetness").alias("wetness")))
    long = dense.join(wetness, ["subdivision_id", "year"], "left").select("gauge_id", "year", months.alias("i", "m"))
    estimate = F.col("m.normal") * F.col("m.wetness")
    source = F.when(F.col("m.mm").isNotNull(), "observed").when(estimate.isNotNull(), "estimated")
    return long.select("gauge_id", "year", (F.col("i") + 1).alias("month"), F.coalesce("m.mm", estimate).alias("rain_mm"), source.alias("source"))


def archive_gap_fill(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The monthly archive without gaps, estimated months being marked. Writes it as ``completed_archive`` and returns that table."""
    path = Outputs(spark, data_dir, out_dir).path("completed_archive")
    write_table(filled_months(load_archive(spark, data_dir), read_table(spark, data_dir, "gauges")), path)
    return spark.read.parquet(path)
