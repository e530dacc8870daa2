"""The coming monsoon, foretold at the end of May from the rain since January."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.columns import MONTHS
from pluvio.sources.store import materialize

EARLY = MONTHS[:5]
UNLISTED = -1  # region of gauges that the gauge table lacks


def with_normals(archive: DataFrame, gauges: DataFrame, until: int, fewest: int) -> DataFrame:
    """Gauge-years beside what is normal there: gauge_id, region, year, jun_sep, normal, early and early_normal.

    Normals are means up to the year `until`; gauges with fewer than `fewest` monsoon totals by then are left out.
    `early` sums the known months from January to May, and early_normal the normals of those same months.
    """

    def past(c: str):
        return F.when(F.col("year") <= until, F.col(c))

    # A gauge's years are bounded by the calendar, so one row holds them all.
    gathered = archive.groupBy("gauge_id").agg(
        F.avg(past("jun_sep")).alias("normal"), F.count(past("jun_sep")).alias("n"), F.array(*[F.avg(past(m)) for m in EARLY]).alias("normals"),
        F.collect_list(F.struct("year", "jun_sep", F.array(*EARLY).alias("mm"))).alias("years"),
    )
    listed = gathered.where(F.col("n") >= fewest).join(gauges.select("gauge_id", F.col("subdivision_id").alias("region")), "gauge_id", "left")
    rows = listed.select("gauge_id", F.coalesce("region", F.lit(UNLISTED)).alias("region"), "normal", "normals", F.inline("years"))
    known = F.filter(F.arrays_zip("mm", "normals"), lambda m: m["mm"].isNotNull() & m["normals"].isNotNull())

    def total(part: str):
        return F.aggregate(known, F.lit(0.0), lambda sum_so_far, m: sum_so_far + m[part])

    return rows.select("gauge_id", "region", "year", "jun_sep", "normal", total("mm").alias("early"), total("normals").alias("early_normal"))


def early_signals(rows: DataFrame, prior: int = 10) -> DataFrame:
    """How wet each region's year began: region, year, nation and local, with the monsoon's `departure` and its `weight`.

    `nation` is the relative departure of the early rain of all gauges, and `local` what the region adds to it, drawn
    towards 0 as if `prior` further gauges had followed the nation. Both are 0 where nothing is known.
    """
    regional = rows.groupBy("region", "year").agg(
        F.sum("early").alias("early"), F.sum("early_normal").alias("expected"), F.count_if(F.col("early_normal") > 0).alias("n"),
        F.sum(F.when(F.col("jun_sep").isNotNull(), F.col("normal") * F.col("normal"))).alias("weight"),
        F.sum(F.col("normal") * (F.col("jun_sep") - F.col("normal"))).alias("excess"),
    )
    year = Window.partitionBy("year")
    nation = F.coalesce(F.try_divide(F.sum("early").over(year), F.sum("expected").over(year)) - 1, F.lit(0.0))
    signals = regional.withColumn("nation", nation)
    local = F.coalesce(F.try_divide("early", "expected") - 1 - F.col("nation"), F.lit(0.0)) * F.col("n") / (F.col("n") + prior)
    return signals.select("region", "year", "nation", local.alias("local"), F.try_divide("excess", "weight").alias("departure"), "weight")


def learn_outlook(signals: DataFrame) -> tuple[float, float, float]:
    """Intercept and the weights of `nation` and `local` that foretell the departure best, in squared millimetres.

    Gauges of one region and year share their signals, so their weighted mean stands for them all. Without any
    year to learn from, the outlook is the normal.
    """
    known = signals.where("weight > 0")
    if known.isEmpty():
        return 0.0, 0.0, 0.0
    rows = VectorAssembler(inputCols=["nation", "local"], outputCol="signals").transform(known)
    model = LinearRegression(featuresCol="signals", labelCol="departure", weightCol="weight", solver="normal").fit(rows)
    return float(model.intercept), *map(float, model.coefficients)


def outlook(archive: DataFrame, gauges: DataFrame, until: int = 2000, fewest: int = 10) -> DataFrame:
    """Predicted, normal and actual June-September total of every gauge-year after `until`.

    A year's prediction rests on its own January to May and on the years up to `until` alone. Where no month is
    known, it is the region's, the nation's or at last the normal departure that counts; it is never below 0.
    """
    rows = materialize(with_normals(archive, gauges, until, fewest))
    signals = materialize(early_signals(rows))
    base, nation, local = learn_outlook(signals.where(F.col("year") <= until))
    factor = F.greatest(F.lit(0.0), 1 + base + nation * F.col("nation") + local * F.col("local"))
    # One row a region and year: bounded by the map and the calendar, whatever the number of gauges.
    later = signals.where(F.col("year") > until).select("region", "year", factor.alias("factor"))
    told = rows.where(F.col("year") > until).join(later, ["region", "year"])
    return told.select("gauge_id", "year", (F.col("normal") * F.col("factor")).alias("predicted_mm"), F.col("normal").alias("normal_mm"), F.col("jun_sep").alias("actual_mm"))
