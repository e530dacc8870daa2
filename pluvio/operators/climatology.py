"""Long-term means, shares, peaks, records and season correlations per series.

Each operator is one `groupBy(*keys).agg(...)` with partial (map-side)
aggregation; labelled vectors (a value per month or season) are produced by
`to_long` on the aggregated row, so the unpivot never touches raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.functions.columns import ANNUAL, MEASURES, MONSOON, MONTHS, SEASONS, mean_round_even, safe_corr
from pluvio.operators._keys import key_list


def to_long(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str],
    label: str = "label",
    value: str = "value",
    ordinal: str | None = None,
    labels: Sequence[str] | None = None,
) -> DataFrame:
    """One row per (ids, column): the column's label, its 1-based position and value.

    NULL values are kept. `labels` renames the columns in the output.
    """
    names = list(labels) if labels is not None else list(columns)
    entries = [
        F.struct(F.lit(n).alias(label), F.lit(i + 1).alias("__ord"), F.col(c).cast("double").alias(value))
        for i, (c, n) in enumerate(zip(columns, names))
    ]
    out = df.select(*ids, F.inline(F.array(*entries)))
    if ordinal:
        return out.withColumnRenamed("__ord", ordinal)
    return out.drop("__ord")


def average_regions(
    raw: DataFrame, keys: Sequence[str] = (), period: str = "year", measures: Sequence[str] = MEASURES, decimals: int | None = 2
) -> DataFrame:
    """Unweighted mean over rows (gauges, regions) of each measure per key and period.

    Each measure skips its own gaps, so supplied totals are averaged as given
    and need not equal the sum of the averaged months. Rows without a period
    are dropped. With `decimals`, means are rounded half to even exactly (see
    `mean_round_even`); with None they are left unrounded.
    """
    ks = key_list(keys)
    mean = (lambda m: F.avg(m)) if decimals is None else (lambda m: mean_round_even(m, decimals))
    return raw.filter(F.col(period).isNotNull()).groupBy(*ks, period).agg(*[mean(m).alias(m) for m in measures])


def measure_means(df: DataFrame, measures: Sequence[str] = MEASURES, keys: Sequence[str] = (), prefix: str = "mean_") -> DataFrame:
    """Mean of each measure over its own non-NULL values, with the row count `n_rows`."""
    ks = key_list(keys)
    return df.groupBy(*ks).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.avg(m).alias(f"{prefix}{m}") for m in measures],
    )


def _mean_of(values: list[Column]) -> Column:
    """Unweighted mean of the non-NULL entries of a small fixed list of columns."""
    arr = F.filter(F.array(*values), lambda x: x.isNotNull())
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    return F.try_divide(total, F.size(arr).cast("double"))


def monthly_climatology(df: DataFrame, keys: Sequence[str] = (), months: Sequence[str] = MONTHS) -> DataFrame:
    """Mean of each calendar month per series, beside the mean of those monthly means.

    The mean of means weights months equally; it is not the mean annual total.
    """
    ks = key_list(keys)
    means = df.groupBy(*ks).agg(*[F.avg(m).alias(m) for m in months])
    means = means.withColumn("mean_of_months", _mean_of([F.col(m) for m in months]))
    long = to_long(means, [*ks, "mean_of_months"], months, label="month_name", value="mean_mm", ordinal="month")
    return long.select(*ks, "month", "month_name", "mean_mm", "mean_of_months")


def seasonal_climatology(df: DataFrame, keys: Sequence[str] = (), seasons: Sequence[str] = SEASONS) -> DataFrame:
    """Mean of each supplied season total per series (never re-summed from months)."""
    ks = key_list(keys)
    means = df.groupBy(*ks).agg(*[F.avg(s).alias(s) for s in seasons])
    long = to_long(means, ks, seasons, label="season", value="mean_mm", ordinal="season_order")
    return long.select(*ks, "season", "season_order", "mean_mm")


def season_share(df: DataFrame, keys: Sequence[str] = (), season: str = MONSOON, total: str = ANNUAL) -> DataFrame:
    """Percentage of the total falling in `season`, as a ratio of long-term means.

    NULL when either mean is NULL or the total's mean is 0.
    """
    ks = key_list(keys)
    return df.groupBy(*ks).agg(
        (F.try_divide(F.avg(season), F.avg(total)) * F.lit(100.0)).alias("share_pct")
    )


def monthly_shares(df: DataFrame, keys: Sequence[str] = (), months: Sequence[str] = MONTHS, total: str = ANNUAL) -> DataFrame:
    """Each month's mean over the mean total; not rescaled to sum to 1."""
    ks = key_list(keys)
    shares = df.groupBy(*ks).agg(*[F.try_divide(F.avg(m), F.avg(total)).alias(m) for m in months])
    long = to_long(shares, ks, months, label="month_name", value="share", ordinal="month")
    return long.select(*ks, "month", "share")


def peak_months(df: DataFrame, keys: Sequence[str] = (), months: Sequence[str] = MONTHS) -> DataFrame:
    """Wettest and driest month by long-term mean; ties go to the earlier month.

    Months with no values are ignored; series with no month mean at all drop out.
    """
    ks = key_list(keys)
    means = df.groupBy(*ks).agg(*[F.avg(m).alias(m) for m in months])
    entries = F.filter(
        F.array(
            *[
                F.struct(F.col(m).alias("mean"), F.lit(i + 1).alias("ord"), F.lit(m).alias("name"))
                for i, m in enumerate(months)
            ]
        ),
        lambda s: s["mean"].isNotNull(),
    )
    # Largest mean, then smallest month number; and smallest mean, then smallest month number.
    wet = F.array_max(F.transform(entries, lambda s: F.struct(s["mean"].alias("mean"), (-s["ord"]).alias("neg"), s["name"].alias("name"))))
    dry = F.array_min(entries)
    return (
        means.select(*ks, wet.alias("w"), dry.alias("d"))
        .filter(F.col("w").isNotNull())
        .select(
            *ks,
            F.col("w.name").alias("wettest_month"),
            F.col("w.mean").alias("wettest_mean"),
            F.col("d.name").alias("driest_month"),
            F.col("d.mean").alias("driest_mean"),
        )
    )


def record_aggs(value: str = "annual", order: str = "year") -> list:
    """Aggregates for the largest and smallest non-NULL value with its period.

    Ties go to the earliest period. NULL values are masked out before the
    struct ordering, where a NULL field would otherwise sort first.
    """
    v, o = F.col(value), F.col(order)
    ok = v.isNotNull()
    return [
        F.min(F.when(ok, F.struct((-v).alias("neg"), o.alias("o")))).alias("__wet"),
        F.min(F.when(ok, F.struct(v.alias("v"), o.alias("o")))).alias("__dry"),
    ]


def record_columns(value: str = "annual", order: str = "year") -> list:
    return [
        F.col("__wet.o").alias(f"wettest_{order}"),
        (-F.col("__wet.neg")).alias(f"wettest_{value}"),
        F.col("__dry.o").alias(f"driest_{order}"),
        F.col("__dry.v").alias(f"driest_{value}"),
    ]


def record_periods(df: DataFrame, value: str = "annual", order: str = "year", keys: Sequence[str] = ()) -> DataFrame:
    """Largest and smallest non-NULL value per series, each with its period; ties to the earliest period.

    Series without any value drop out.
    """
    ks = key_list(keys)
    return (
        df.groupBy(*ks)
        .agg(*record_aggs(value, order))
        .filter(F.col("__wet").isNotNull())
        .select(*ks, *record_columns(value, order))
    )


def season_total_corr(df: DataFrame, keys: Sequence[str] = (), seasons: Sequence[str] = SEASONS, total: str = ANNUAL) -> DataFrame:
    """Pearson r of each season with the total over complete pairs; one row per season."""
    ks = key_list(keys)
    wide = df.groupBy(*ks).agg(*[safe_corr(s, total).alias(s) for s in seasons])
    return to_long(wide, ks, seasons, label="season", value="correlation")


def season_cross_corr(df: DataFrame, keys: Sequence[str] = (), anchor: str = MONSOON, seasons: Sequence[str] = SEASONS) -> DataFrame:
    """Pearson r of the anchor season with each other season of the same period."""
    ks = key_list(keys)
    others = [s for s in seasons if s != anchor]
    wide = df.groupBy(*ks).agg(*[safe_corr(anchor, s).alias(s) for s in others])
    return to_long(wide, ks, others, label="season", value="correlation")
