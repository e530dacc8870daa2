"""Series baselines and outlier periods beyond k sample standard deviations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.operators._keys import attach_stats, key_list


def series_baseline(df: DataFrame, value: str = "annual", keys: Sequence[str] = (), k: float = 1.5) -> DataFrame:
    """Per series: count of non-NULL values, mean, sample std and the k*std threshold."""
    ks = key_list(keys)
    out = df.groupBy(*ks).agg(
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
    )
    return out.withColumn("threshold", F.lit(k) * F.col("std"))


def flag_anomalies(
    df: DataFrame,
    value: str = "annual",
    keys: Sequence[str] = (),
    k: float = 1.5,
    kind: str = "kind",
) -> DataFrame:
    """Add `kind`: 'low' below mean - k*std, 'high' above mean + k*std, else NULL.

    Strict on both bounds. The statistics use the whole series, so filter after
    this step, never before. A series with fewer than two values has a NULL std
    and no anomalies; a NULL value is never anomalous.
    """
    m, s = "__mean", "__std"
    with_stats = attach_stats(df, keys, {m: F.avg(value), s: F.stddev_samp(value)})
    v = F.col(value)
    lo = F.col(m) - F.lit(k) * F.col(s)
    hi = F.col(m) + F.lit(k) * F.col(s)
    flag = F.when(v < lo, F.lit("low")).when(v > hi, F.lit("high"))
    return with_stats.withColumn(kind, flag).drop(m, s)


def low_anomalies(df: DataFrame, value: str = "annual", keys: Sequence[str] = (), k: float = 1.5) -> DataFrame:
    """Rows strictly below mean - k * sample std of their series (drought years)."""
    return flag_anomalies(df, value, keys, k).filter(F.col("kind") == "low").drop("kind")


def high_anomalies(df: DataFrame, value: str = "annual", keys: Sequence[str] = (), k: float = 1.5) -> DataFrame:
    """Rows strictly above mean + k * sample std of their series (extreme-rain years)."""
    return flag_anomalies(df, value, keys, k).filter(F.col("kind") == "high").drop("kind")


def anomaly_counts(flagged: DataFrame, keys: Sequence[str] = (), kind: str = "kind") -> DataFrame:
    """Number of 'low' and 'high' rows per series; series without any keep zeros."""
    ks = key_list(keys)
    return flagged.groupBy(*ks).agg(
        F.count_if(F.col(kind) == "low").alias("low_count"),
        F.count_if(F.col(kind) == "high").alias("high_count"),
    )


def first_anomalies(
    flagged: DataFrame, order: str = "year", keys: Sequence[str] = (), n: int = 5, kind: str = "kind"
) -> DataFrame:
    """The earliest `n` anomalies of each kind per series, ranked 1..n by `order`."""
    ks = key_list(keys)
    w = Window.partitionBy(*ks, kind).orderBy(F.col(order))
    return (
        flagged.filter(F.col(kind).isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
    )
