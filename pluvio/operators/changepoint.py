"""Piecewise-linear changepoint trend: fit, predict and prediction interval.

The model, per series, on time scaled to t in [0, 1] over the training span and
values scaled by y_scale = max |y|:

    g(t) = m + k * t + sum_j delta_j * max(t - s_j, 0)

with up to `n_changepoints` changepoints s_j at evenly spaced training rows in
the first `changepoint_range` of the history. The fit is the posterior mode
under k, m ~ Normal(0, 5), delta_j ~ Laplace(0, changepoint_prior_scale),
noise sigma ~ HalfNormal(0.5): it minimises

    RSS / (2 sigma^2) + n ln(sigma) + 2 sigma^2 + (k^2 + m^2) / 50 + sum |delta| / tau

by alternating an exact active-set lasso step for (k, m, delta) with the closed-form sigma
update sigma^2 = 2 RSS / (n + sqrt(n^2 + 16 RSS)).

The prediction band adds to the noise variance the variance of future slope
changes arriving at the historical rate S with Laplace(0, b) sizes,
b = mean |delta|: v(t) = sigma^2 + (2/3) S b^2 max(t - 1, 0)^3. Bounds are
yhat -/+ z * y_scale * sqrt(v), so they never narrow into the future.

Spark side: each series is gathered into one row (its dated values as two
arrays, bounded by the calendar), and a pandas UDF fits whole Arrow batches of
series at once with batched NumPy linear algebra. Prediction is pure Spark SQL
on the model row, with no Python.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.operators import trend_solver
from pluvio.operators._keys import key_list
from pluvio.operators.forecast import Z80, calendar_rows

MODEL_COLUMNS = [
    "n", "first_ds", "last_ds", "y_scale", "k", "m", "sigma", "changepoints", "deltas", "converged", "history",
    "first_day", "last_day", "days", "y", "pts", "fit", "ds", "is_future", "bends",
]

FITTED = (
    "n long, first_day int, last_day int, y_scale double, k double, m double, sigma double, "
    "changepoints array<double>, deltas array<double>, converged boolean"
)

# Executors receive the solver by value, so the package need not be installed there.
cloudpickle.register_pickle_by_value(trend_solver)


def spread(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows dealt by key over all cores, for work that takes long a row.

    An explicit partition count keeps adaptive execution from merging small rows into a few tasks.
    The shuffle setting is sized to the data, the core count to the cluster.
    """
    if not keys:
        return series
    session = series.sparkSession
    n = max(int(session.conf.get("spark.sql.shuffle.partitions")), session.sparkContext.defaultParallelism)
    return series.repartition(n, *[F.col(k) for k in keys])


def fit_changepoint_trend(
    series: DataFrame,
    keys: Sequence[str] = (),
    ds: str = "ds",
    y: str = "y",
    changepoint_prior_scale: float = 0.5,
    n_changepoints: int = 25,
    changepoint_range: float = 0.8,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One model row per series with at least two distinct dates.

    series: a row per date, or a row per series with `ds` and `y` as arrays, in order of date and
    without missing values. Such rows are fitted where they are, and their columns named in `keep` stay on the model.

    Columns: keys, n, first_ds, last_ds, y_scale, k, m, sigma, changepoints
    (in scaled time), deltas, converged, history (the training dates).
    """
    ks = key_list(keys)
    clash = sorted({*ks, *keep} & set(MODEL_COLUMNS))
    if clash:
        raise ValueError(f"key columns {clash} clash with model columns; rename them first")
    if isinstance(series.schema[ds].dataType, T.ArrayType):
        gathered = series.select(*ks, *keep, F.transform(ds, lambda d: F.unix_date(d)).alias("days"), F.col(y).alias("y"))
    else:
        pts = F.array_sort(F.collect_list(F.struct(F.unix_date(F.col(ds)).alias("d"), F.col(y).cast("double").alias("v"))))
        known = spread(series, ks).filter(F.col(y).isNotNull() & ~F.isnan(F.col(y)) & F.col(ds).isNotNull())
        gathered = known.groupBy(*ks).agg(pts.alias("pts")).select(*ks, F.col("pts.d").alias("days"), F.col("pts.v").alias("y"))
    n_cp, cp_range, tau = n_changepoints, changepoint_range, changepoint_prior_scale

    @F.pandas_udf(FITTED)
    def fit(days: pd.Series, values: pd.Series) -> pd.DataFrame:
        return trend_solver.fit_frame(pd.DataFrame({"days": days, "y": values}), [], n_cp, cp_range, tau)

    # Only dates and values go to Python; the other columns wait beside it. As a function that Spark may not
    # move, it runs once even if models are then filtered by what was fitted.
    spans = F.try_element_at("days", F.lit(1)) < F.try_element_at("days", F.lit(-1))
    fitted = gathered.where(spans).withColumn("fit", fit.asNondeterministic()("days", "y"))
    return fitted.select(
        *ks,
        *keep,
        "fit.n",
        F.date_from_unix_date("fit.first_day").alias("first_ds"),
        F.date_from_unix_date("fit.last_day").alias("last_ds"),
        *[f"fit.{c}" for c in ("y_scale", "k", "m", "sigma", "changepoints", "deltas", "converged")],
        F.transform("days", lambda d: F.date_from_unix_date(d)).alias("history"),
    )


def scaled_time(ds: str = "ds") -> Column:
    """Time since the first training date as a fraction of the training span."""
    span = F.datediff("last_ds", "first_ds").cast("double")
    return F.datediff(F.col(ds), F.col("first_ds")).cast("double") / span


def with_bends(model: DataFrame) -> DataFrame:
    """Adds `bends`, the changepoints of each fitted model whose slope change is not 0; they are few."""
    pairs = F.zip_with("changepoints", "deltas", lambda s, d: F.struct(s.alias("s"), d.alias("d")))
    return model.withColumn("bends", F.filter(pairs, lambda c: c["d"] != 0))


def trend_value(t: Column) -> Column:
    """A fitted model's trend at scaled time `t`, from the columns of its row and its `bends`."""
    hinge = F.aggregate("bends", F.lit(0.0), lambda acc, c: acc + c["d"] * F.greatest(F.lit(0.0), t - c["s"]))
    return F.col("y_scale") * (F.col("m") + F.col("k") * t + hinge)


def predict_trend(
    model: DataFrame,
    keys: Sequence[str] = (),
    periods: int = 45,
    freq: str = "year",
    width: float = 0.8,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Evaluate a fitted model on its calendar: training dates then `periods` future dates.

    Returns keys, ds, is_future, yhat, yhat_lower, yhat_upper, plus the model
    columns named in `keep`. The band is the closed-form interval described in
    the module docstring at `width` coverage (0.8 uses z = 1.28155).
    """
    ks = key_list(keys)
    z = Z80 if abs(width - 0.8) < 1e-12 else _normal_quantile(0.5 + width / 2.0)
    t = scaled_time("ds")
    n_cp = F.size("changepoints").cast("double")
    b = F.coalesce(F.try_divide(F.aggregate("deltas", F.lit(0.0), lambda acc, d: acc + F.abs(d)), n_cp), F.lit(0.0)) + F.lit(1e-8)
    # What a model's dates share is computed once, before its calendar is laid out in rows.
    cal = calendar_rows(with_bends(model).withColumn("__spread", F.lit(2.0 / 3.0) * n_cp * b * b), ks, periods, freq)
    ahead = F.greatest(F.lit(0.0), F.col("__t") - F.lit(1.0))
    var = F.col("sigma") * F.col("sigma") + F.col("__spread") * ahead * ahead * ahead
    with_t = cal.withColumn("__t", t)
    yhat = trend_value(F.col("__t"))
    half = F.lit(z) * F.col("y_scale") * F.sqrt(var)
    return with_t.select(
        *ks, "ds", "is_future",
        yhat.alias("yhat"), (yhat - half).alias("yhat_lower"), (yhat + half).alias("yhat_upper"),
        *keep,
    )


def _normal_quantile(p: float) -> float:
    """Inverse standard normal CDF by bisection on erf (for non-default band widths)."""
    lo, hi = -10.0, 10.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if 0.5 * (1.0 + math.erf(mid / math.sqrt(2.0))) < p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2.0
