"""Rank trend tests of many series, and their correction for testing many at once."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.sources.store import materialize


def _mann_kendall(years: np.ndarray, values: np.ndarray) -> tuple[int, float, float]:
    """S (rises less falls over all pairs of years), the median slope a year, and the two-sided p-value."""
    n = len(years)
    early, late = np.triu_indices(n, 1)
    rise = values[late] - values[early]
    s = int(np.sign(rise).sum())
    ties = np.unique(values, return_counts=True)[1].astype(np.float64)
    variance = (n * (n - 1) * (2 * n + 5) - (ties * (ties - 1) * (2 * ties + 5)).sum()) / 18
    p = math.erfc((abs(s) - 1) / math.sqrt(2 * variance)) if s else 1.0
    return s, float(np.median(rise / (years[late] - years[early]))), p


def mann_kendall(series: DataFrame, key: str = "gauge_id", fewest: int = 10) -> DataFrame:
    """Mann-Kendall test and Sen's slope of each series with enough values: key, n_years, s, slope, p_value.

    series: key, year (once for each key) and value, never null.
    """

    @F.pandas_udf("s long, slope double, p_value double")
    def test(years: pd.Series, values: pd.Series) -> pd.DataFrame:
        rows = [_mann_kendall(np.asarray(y), np.asarray(v)) for y, v in zip(years, values, strict=True)]
        return pd.DataFrame(rows, columns=["s", "slope", "p_value"])

    gathered = series.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("year", "value"))).alias("points")).where(F.size("points") >= fewest)
    tested = gathered.select(key, F.size("points").cast("long").alias("n_years"), test(F.col("points.year"), F.col("points.value")).alias("t"))
    return tested.select(key, "n_years", "t.*")


def with_q_values(tests: DataFrame) -> DataFrame:
    """Adds q_value, the p_value corrected for the number of rows by Benjamini and Hochberg.

    Ranks are taken over the distinct p-values. A test's p-value depends only on the length of its series, its S and
    its ties, so their number is bounded by the calendar, however many series there are.
    """
    tests = materialize(tests)
    distinct = tests.groupBy("p_value").agg(F.count("*").alias("n"))
    upward = Window.orderBy("p_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    onward = Window.orderBy("p_value").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ranked = distinct.select("p_value", F.sum("n").over(upward).alias("rank"), F.sum("n").over(Window.partitionBy()).alias("all"))
    corrected = ranked.select("p_value", F.min(F.col("all") * F.col("p_value") / F.col("rank")).over(onward).alias("q_value"))
    # Rounding must not put a q-value below its p-value.
    return tests.join(corrected.withColumn("q_value", F.greatest("q_value", "p_value")), "p_value")
