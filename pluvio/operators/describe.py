"""Descriptive statistics per group, and table profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions.columns import round_even
from pluvio.operators._keys import key_list


def group_describe(df: DataFrame, value: str, by: Sequence[str] = (), decimals: int | None = None) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of `value` per group.

    Quartiles interpolate linearly between order statistics (position
    q * (count - 1)), as pandas does. Spark's exact `percentile` keeps a
    value -> count map per group, so its memory follows the number of distinct
    values, not the rows, and it merges partial maps across tasks, so a hot group
    is not gathered in one place.
    """
    ks = key_list(by)
    v = F.col(value)
    q = F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    out = (
        df.filter(v.isNotNull())
        .groupBy(*ks)
        .agg(
            F.count(v).alias("count"),
            F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("std"),
            F.min(v).alias("min"),
            q.alias("__q"),
            F.max(v).alias("max"),
        )
        .select(
            *ks, "count", "mean", "std", "min",
            F.col("__q")[0].alias("p25"), F.col("__q")[1].alias("p50"), F.col("__q")[2].alias("p75"),
            "max",
        )
    )
    if decimals is not None:
        for c in ["mean", "std", "min", "p25", "p50", "p75", "max"]:
            out = out.withColumn(c, round_even(c, decimals))
    return out


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, Spark SQL type name, non-NULL count, and the table's row count.

    A single aggregation pass counts every column; NaN counts as a value.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)],
    )
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"c{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.inline(F.array(*entries)), F.col("__rows").alias("row_count"))
