"""Leading patterns of many series over the same years."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.sources.store import materialize


def standardized_rows(series: DataFrame, key: str = "gauge_id", fewest: int = 20) -> tuple[DataFrame, list[int]]:
    """Series with enough values, not all equal, as vectors `z` over all years, and those years.

    series: key, year (once for each key) and value, never null. Values are standardized within their series; missing years are 0.
    """
    low, high = series.agg(F.min("year"), F.max("year")).first()
    years = list(range(low, high + 1)) if low is not None else []
    gathered = series.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct("year", "value"))).alias("by_year"), F.count("*").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("deviation"), F.min("value").alias("least"), F.max("value").alias("most"),
    )
    z = F.transform(F.lit(years).cast("array<int>"), lambda y: F.coalesce((F.try_element_at("by_year", y) - F.col("mean")) / F.col("deviation"), F.lit(0.0)))
    return gathered.where((F.col("n") >= fewest) & (F.col("least") < F.col("most"))).select(key, z.alias("z")), years


def leading_patterns(rows: DataFrame, n_years: int, n_patterns: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors over the years (one a row) that explain most of the rows' squares, and the share of each.

    Each partition sums the products of its rows, year by year. So only a matrix of years by years
    reaches the driver, whatever the number of rows. A pattern's sign makes its weights' sum positive.
    """

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((n_years + 1, n_years))  # the last row sums the vectors
        for batch in batches:
            if len(batch):
                z = np.stack(batch["z"].to_numpy())
                total[:-1] += z.T @ z
                total[-1] += z.sum(axis=0)
        i, j = np.indices(total.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "v": total.ravel()})

    summed = rows.select("z").mapInPandas(products, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
    total = np.zeros((n_years + 1, n_years))
    total[summed["i"], summed["j"]] = summed["v"]
    if not total[:-1].any():
        return np.zeros((0, n_years)), np.zeros(0)
    squares, vectors = np.linalg.eigh(total[:-1])
    share = squares[::-1][:n_patterns] / squares.sum()
    patterns = vectors.T[::-1][:n_patterns]
    patterns = patterns * np.where(patterns @ total[-1] < 0, -1.0, 1.0)[:, None]
    real = share > 1e-12
    return patterns[real], share[real]


def shared_patterns(series: DataFrame, key: str = "gauge_id", n_patterns: int = 3) -> tuple[DataFrame, DataFrame]:
    """How strongly each series follows the leading patterns, and the patterns' yearly values.

    First table: key, pattern (from 1), weight, explained_share. Second: pattern, year, value.
    """
    rows, years = standardized_rows(series, key)
    rows = materialize(rows)
    patterns, shares = leading_patterns(rows, len(years), n_patterns)
    spark = series.sparkSession
    yearly = spark.createDataFrame([(p + 1, y, float(v)) for p, u in enumerate(patterns) for y, v in zip(years, u, strict=True)], "pattern int, year int, value double")

    def weight(u: np.ndarray):
        return F.aggregate(F.zip_with("z", F.lit(u.tolist()), lambda a, b: a * b), F.lit(0.0), lambda total, v: total + v)

    each = [F.struct(F.lit(p + 1).alias("pattern"), weight(u).alias("weight"), F.lit(float(s)).alias("explained_share")) for p, (u, s) in enumerate(zip(patterns, shares, strict=True))]
    none = F.array().cast("array<struct<pattern:int,weight:double,explained_share:double>>")
    return rows.select(key, F.inline(F.array(*each) if each else none)), yearly
