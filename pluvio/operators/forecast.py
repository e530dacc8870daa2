"""Forecast calendars, the straight-line trend model and forecast-table consumers.

A forecast table has the series keys plus ``ds DATE, yhat, yhat_lower,
yhat_upper DOUBLE``. Models are one row per series that also carries the
series' training dates (an array bounded by the calendar, at most one entry per
period), so the whole calendar is produced by `explode` on the model row: no
join, and the keys' partitioning from the fit carries through to every consumer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.columns import round_even, year_to_date
from pluvio.operators._keys import key_list

# Two-sided 80% normal quantile, used for the default prediction band.
Z80 = 1.28155


def model_input(df: DataFrame, keys: Sequence[str] = (), period: str = "year", value: str = "annual") -> DataFrame:
    """Dated model input: ds = 1 January of the period's year, y = value; NULL values dropped."""
    ks = key_list(keys)
    return df.filter(F.col(value).isNotNull()).select(
        *ks, year_to_date(period).alias("ds"), F.col(value).cast("double").alias("y")
    )


def select_series(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Pick and rename columns, {source: target}, e.g. {"year": "period", "annual": "y"}."""
    return df.select(*[F.col(src).alias(dst) for src, dst in columns.items()])


def time_split(series: DataFrame, cutoff: int, ds: str = "ds", label: str = "split") -> DataFrame:
    """Label rows 'train' when the year of `ds` <= cutoff, else 'test'."""
    return series.withColumn(label, F.when(F.year(ds) <= cutoff, F.lit("train")).otherwise(F.lit("test")))


def _period_end(d: Column, freq: str, i: Column) -> Column:
    """End (or start) of the i-th period counted from the period containing `d`."""
    if freq == "year":
        return F.make_date(F.year(d) + i, F.lit(12), F.lit(31))
    if freq == "year_start":
        return F.make_date(F.year(d) + i, F.lit(1), F.lit(1))
    if freq == "month":
        return F.last_day(F.add_months(d, i))
    if freq == "month_start":
        return F.add_months(F.trunc(d, "month"), i)
    raise ValueError(f"unknown frequency {freq!r}")


def future_dates(last_ds: Column, periods: int, freq: str = "year") -> Column:
    """The next `periods` period boundaries strictly after `last_ds`, as an array.

    ``freq="year"`` gives year-ends: from a last date of 2000-01-01, 45 periods run
    2000-12-31 to 2044-12-31 (the last training year appears twice).
    ``"month"`` gives month-ends; ``"year_start"``/``"month_start"`` period starts.
    """
    cand = F.transform(F.sequence(F.lit(0), F.lit(periods)), lambda i: _period_end(last_ds, freq, i))
    after = F.filter(cand, lambda d: d > last_ds)
    return F.slice(after, 1, periods)


def calendar_rows(model: DataFrame, keys: Sequence[str], periods: int, freq: str = "year", history: str = "history") -> DataFrame:
    """Explode a model row into its calendar: training dates, then `periods` future dates.

    Keeps every model column; adds ``ds DATE`` and ``is_future BOOLEAN``.
    """
    past = F.transform(F.col(history), lambda d: F.struct(d.alias("ds"), F.lit(False).alias("is_future")))
    fut = F.transform(
        future_dates(F.array_max(F.col(history)), periods, freq),
        lambda d: F.struct(d.alias("ds"), F.lit(True).alias("is_future")),
    )
    return model.select("*", F.inline(F.concat(past, fut)))


def future_calendar(series: DataFrame, keys: Sequence[str] = (), periods: int = 45, freq: str = "year", ds: str = "ds") -> DataFrame:
    """Each series' training dates (is_future false) followed by its future dates."""
    ks = key_list(keys)
    hist = series.groupBy(*ks).agg(F.array_sort(F.collect_set(ds)).alias("history"))
    return calendar_rows(hist, ks, periods, freq).select(*ks, "ds", "is_future")


def linear_trend_aggs(ds: str = "ds", y: str = "y", train: Column | None = None) -> list[Column]:
    """Aggregates of a least-squares line y = a + b * year(ds) over the rows where `train` holds.

    Usable inside any `groupBy(...).agg(...)`, so a model can share one pass with
    other per-series statistics. Rows outside `train` or with NULL y are ignored.
    """
    x = F.year(ds).cast("double")
    ok = F.col(y).isNotNull() if train is None else (train & F.col(y).isNotNull())
    yy = F.when(ok, F.col(y))
    return [
        F.regr_count(yy, x).alias("__n"),
        F.regr_slope(yy, x).alias("__b"),
        F.regr_intercept(yy, x).alias("__a"),
        F.regr_sxx(yy, x).alias("__sxx"),
        F.regr_syy(yy, x).alias("__syy"),
        F.regr_sxy(yy, x).alias("__sxy"),
        F.array_sort(F.collect_set(F.when(ok, F.col(ds)))).alias("__history"),
    ]


def linear_trend_columns() -> list[Column]:
    """Model columns (n, a, b, r, history) from `linear_trend_aggs` results."""
    rss = F.greatest(F.col("__syy") - F.try_divide(F.col("__sxy") * F.col("__sxy"), F.col("__sxx")), F.lit(0.0))
    r = F.coalesce(F.sqrt(F.try_divide(rss, F.col("__n") - 2)), F.lit(0.0))
    return [
        F.col("__n").alias("n"), F.col("__a").alias("a"), F.col("__b").alias("b"), r.alias("r"),
        F.col("__history").alias("history"),
    ]


def fit_linear_trend(series: DataFrame, keys: Sequence[str] = (), ds: str = "ds", y: str = "y", train: Column | None = None) -> DataFrame:
    """Least-squares line y = a + b * year(ds) per series, with residual scale r.

    r = sqrt(RSS / (n - 2)), 0 when n = 2. Series with fewer than two training
    points get no model. One aggregation pass; the training dates ride along as
    `history`. `train` restricts the fit to some rows without filtering the input.
    """
    ks = key_list(keys)
    stats = series.groupBy(*ks).agg(*linear_trend_aggs(ds, y, train))
    return stats.filter(F.col("__n") >= 2).select(*ks, *linear_trend_columns())


def linear_forecast(
    model: DataFrame, keys: Sequence[str] = (), periods: int = 45, freq: str = "year", z: float = Z80, keep: Sequence[str] = ()
) -> DataFrame:
    """Evaluate a straight-line model on its calendar, with a constant +/- z*r band.

    `keep` names extra model columns to carry onto every forecast row.
    """
    ks = key_list(keys)
    cal = calendar_rows(model, ks, periods, freq)
    yhat = F.col("a") + F.col("b") * F.year("ds").cast("double")
    half = F.lit(z) * F.col("r")
    return cal.select(
        *ks, "ds", yhat.alias("yhat"), (yhat - half).alias("yhat_lower"), (yhat + half).alias("yhat_upper"), *keep
    )


# ---- consumers of any forecast table ---------------------------------------------------------


def forecast_at(fc: DataFrame, year: int, keys: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """Estimate and bounds for one calendar year, from the earliest row in that year.

    Series without a row in that year have no result (and no error). `keep`
    names extra per-series columns to carry through.
    """
    ks = key_list(keys)
    cols = ["ds", "yhat", "yhat_lower", "yhat_upper", *keep]
    row = F.struct(*cols)
    return (
        fc.filter(F.year("ds") == year)
        .groupBy(*ks)
        .agg(F.min_by(row, F.col("ds")).alias("r"))
        .select(*ks, *[F.col(f"r.{c}").alias(c) for c in cols])
    )


def join_actuals(fc: DataFrame, actual: DataFrame, keys: Sequence[str] = (), period: str = "year", value: str = "y_actual") -> DataFrame:
    """Inner join of forecast rows with actuals on keys and calendar year (not date)."""
    ks = key_list(keys)
    left = fc.withColumn(period, F.year("ds"))
    return left.join(actual.select(*ks, period, value), [*ks, period], "inner")


def error_metrics(pairs: DataFrame, keys: Sequence[str] = (), value: str = "y_actual") -> DataFrame:
    """MAE, RMSE and MAPE per series from forecast rows carrying their actual (NULL when unpaired).

    n_test counts the pairs; MAPE is in percent and skips zero actuals (n_mape
    counts the pairs it used). Metrics are NULL when their count is 0.
    """
    ks = key_list(keys)
    e = F.col(value) - F.col("yhat")
    nz = F.when(F.col(value) != 0, F.abs(e / F.col(value)))
    return pairs.groupBy(*ks).agg(
        F.count(value).alias("n_test"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.count(nz).alias("n_mape"),
        (F.avg(nz) * F.lit(100.0)).alias("mape"),
    )


def forecast_errors(fc: DataFrame, actual: DataFrame, keys: Sequence[str] = (), period: str = "year", value: str = "y_actual") -> DataFrame:
    """MAE, RMSE and MAPE of a forecast against actuals paired on calendar year.

    One row per series in the forecast. Pairs come from a left join, so a series
    without any actual keeps a row with n_test = 0 and NULL metrics.
    """
    ks = key_list(keys)
    left = fc.withColumn(period, F.year("ds"))
    pairs = left.join(actual.select(*ks, period, value), [*ks, period], "left")
    return error_metrics(pairs, ks, value)


def horizon_mean(fc: DataFrame, after: int, keys: Sequence[str] = ()) -> DataFrame:
    """Mean prediction over rows whose year is after `after`, with their count."""
    ks = key_list(keys)
    return fc.filter(F.year("ds") > after).groupBy(*ks).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("yhat").alias("horizon_mean")
    )


def trend_direction(fc: DataFrame, after: int, keys: Sequence[str] = ()) -> DataFrame:
    """'slight decline' when the last prediction after `after` is below the first, else 'stable / slight increase'."""
    ks = key_list(keys)
    agg = fc.filter(F.year("ds") > after).groupBy(*ks).agg(
        F.max_by("yhat", "ds").alias("last"), F.min_by("yhat", "ds").alias("first")
    )
    label = F.when(F.col("last") < F.col("first"), F.lit("slight decline")).otherwise(F.lit("stable / slight increase"))
    return agg.select(*ks, label.alias("direction"))


def head_rows(df: DataFrame, order: Sequence[str] | str, keys: Sequence[str] = (), n: int = 5, pos: str = "pos") -> DataFrame:
    """The first `n` rows of each series by `order`, numbered 1..n."""
    ks = key_list(keys)
    ords = [order] if isinstance(order, str) else list(order)
    w = Window.partitionBy(*ks).orderBy(*ords)
    return df.withColumn(pos, F.row_number().over(w)).filter(F.col(pos) <= n)


def tail_rows(df: DataFrame, order: str, keys: Sequence[str] = (), n: int = 5, pos: str = "pos") -> DataFrame:
    """The last `n` rows of each series by `order`, numbered 1..n in ascending order."""
    ks = key_list(keys)
    w = Window.partitionBy(*ks).orderBy(F.col(order).desc())
    kept = df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= n)
    cnt = F.count(F.lit(1)).over(Window.partitionBy(*ks))
    return kept.withColumn(pos, (cnt - F.col("__rn") + 1).cast("int")).drop("__rn")


def final_forecast(fc: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Latest forecast year per series and the prediction of its earliest row in that year."""
    ks = key_list(keys)
    yr = F.year("ds")
    return fc.groupBy(*ks).agg(
        F.min(F.struct((-yr).alias("neg_year"), F.col("ds").alias("ds"), F.col("yhat").alias("yhat"))).alias("r")
    ).select(*ks, (-F.col("r.neg_year")).alias("last_year"), F.col("r.yhat").alias("last_yhat"))


def band_outline(fc: DataFrame, after: int, keys: Sequence[str] = ()) -> DataFrame:
    """Prediction band after `after` as a closed polygon: upper bounds forward, lower bounds back.

    Vertices 1..n hold yhat_upper in ascending ds; n+1..2n hold yhat_lower in
    descending ds.
    """
    ks = key_list(keys)
    w = Window.partitionBy(*ks).orderBy("ds")
    base = fc.filter(F.year("ds") > after).select(
        *ks, "ds", "yhat_upper", "yhat_lower",
        F.row_number().over(w).alias("i"),
        F.count(F.lit(1)).over(Window.partitionBy(*ks)).alias("n"),
    )
    # Each forecast row yields both of its vertices, so the band needs no union.
    vertices = F.array(
        F.struct(F.col("i").alias("vertex"), F.col("ds"), F.lit("upper").alias("side"), F.col("yhat_upper").alias("value")),
        F.struct(
            (2 * F.col("n") - F.col("i") + 1).cast("int").alias("vertex"), F.col("ds"),
            F.lit("lower").alias("side"), F.col("yhat_lower").alias("value"),
        ),
    )
    return base.select(*ks, F.inline(vertices))


def disaggregate(point: DataFrame, shares: DataFrame, keys: Sequence[str] = (), decimals: int = 1) -> DataFrame:
    """Split a yearly estimate into months by long-term shares, beside the flat 1/12 split.

    `point` has keys and `yhat` (one row per series); `shares` has keys, `month`
    and `share`. Both results are rounded half to even.
    """
    ks = key_list(keys)
    joined = point.select(*ks, F.col("yhat").alias("__f")).join(shares, ks, "inner") if ks else shares.crossJoin(
        F.broadcast(point.select(F.col("yhat").alias("__f")))
    )
    return joined.select(
        *ks,
        "month",
        round_even(F.col("share") * F.col("__f"), decimals).alias("month_mm"),
        round_even(F.col("__f") / F.lit(12.0), decimals).alias("flat_mm"),
    )
