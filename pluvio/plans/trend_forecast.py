"""Changepoint trend forecasts per gauge: fit, predict, interval, backtest and full history.

Fitting runs in Python (NumPy inside a pandas UDF, many gauges per Arrow
batch); everything else is Spark SQL. Jobs that both write and return a
forecast write it first and read the table back, so the fit runs once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.columns import month_start, year_end, year_to_date
from pluvio.operators import forecast
from pluvio.operators.changepoint import fit_changepoint_trend, predict_trend, scaled_time, spread, trend_value, with_bends
from pluvio.operators.outlook import outlook
from pluvio.operators.reports import effective_reports
from pluvio.sources.archive import load_archive
from pluvio.sources.store import Outputs, materialize, write_table
from pluvio.sources.tables import read_table

G = ["gauge_id"]
CUTOFF = 2000
PERIODS = 45
ORIGINS = (1960, 1970, 1980, 1990, 2000)
FORECAST_COLUMNS = ["gauge_id", "ds", "year", "yhat", "yhat_lower", "yhat_upper"]


def _annual_series(spark: SparkSession, data_dir: str, cutoff: int | None) -> DataFrame:
    # Cut by the stored year, not by the derived date: that reaches the scan.
    archive = load_archive(spark, data_dir)
    return forecast.model_input(archive if cutoff is None else archive.filter(F.col("year") <= cutoff), G)


def _with_year(fc: DataFrame) -> DataFrame:
    return fc.select("gauge_id", "ds", F.year("ds").alias("year"), "yhat", "yhat_lower", "yhat_upper")


def fit_trend(spark: SparkSession, data_dir: str, cutoff: int = CUTOFF) -> DataFrame:
    """One changepoint-trend parameter row per gauge with at least two training years.

    Columns: gauge_id, n, first_ds, last_ds, y_scale, k, m, sigma, changepoints
    (scaled time), deltas, converged, history (training dates).
    """
    return fit_changepoint_trend(_annual_series(spark, data_dir, cutoff), G)


def trend_predict(spark: SparkSession, data_dir: str, cutoff: int = CUTOFF, periods: int = PERIODS) -> DataFrame:
    """Each gauge's trend evaluated at its training dates and the 45 following year-ends."""
    model = fit_changepoint_trend(_annual_series(spark, data_dir, cutoff), G)
    fc = predict_trend(model, G, periods, "year")
    return fc.select("gauge_id", "ds", F.year("ds").alias("year"), "is_future", "yhat")


def trend_interval(spark: SparkSession, data_dir: str, cutoff: int = CUTOFF, periods: int = PERIODS) -> DataFrame:
    """Trend forecast with 80% bounds that widen with the horizon."""
    model = fit_changepoint_trend(_annual_series(spark, data_dir, cutoff), G)
    return _with_year(predict_trend(model, G, periods, "year"))


def backtest_forecast(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF, periods: int = PERIODS, out_dir: str | None = None
) -> DataFrame:
    """Fit up to the cutoff, forecast 45 year-ends, and score on the years after it.

    Writes the forecast table (``backtest_forecast``) and the metrics table
    (``backtest_metrics``); returns the metrics: n_train, n_test, mae, rmse and
    mape (percent, over non-zero actuals). No refit uses test years.
    """
    gy = materialize(load_archive(spark, data_dir).select("gauge_id", "year", "annual"))
    return backtest_of(gy, Outputs(spark, data_dir, out_dir), cutoff, periods)


def backtest_of(gy: DataFrame, out: Outputs, cutoff: int = CUTOFF, periods: int = PERIODS) -> DataFrame:
    """The backtest from a clean archive (gauge_id, year, annual), writing under `out`."""
    spark = gy.sparkSession
    train = forecast.model_input(gy.filter(F.col("year") <= cutoff), G)
    model = fit_changepoint_trend(train, G)
    # The training size rides along on every forecast row, so the fit runs once.
    fc = predict_trend(model, G, periods, "year", keep=["n"]).select(
        "gauge_id", "ds", "yhat", "yhat_lower", "yhat_upper", F.col("n").alias("n_train")
    )
    write_table(fc, out.path("backtest_forecast"))
    stored = spark.read.parquet(out.path("backtest_forecast"))
    actual = gy.filter((F.col("year") > cutoff) & F.col("annual").isNotNull()).select(
        "gauge_id", "year", F.col("annual").alias("y_actual")
    )
    errs = forecast.forecast_errors(stored, actual, G)
    n_train = stored.groupBy("gauge_id").agg(F.max("n_train").alias("n_train"))
    metrics = n_train.join(errs, "gauge_id").select("gauge_id", "n_train", "n_test", "mae", "rmse", "mape")
    write_table(metrics, out.path("backtest_metrics"))
    return spark.read.parquet(out.path("backtest_metrics"))


def forecast_full(spark: SparkSession, data_dir: str, periods: int = PERIODS, out_dir: str | None = None) -> DataFrame:
    """Fit each gauge's whole annual history and forecast 45 year-ends with 80% bounds.

    Writes the forecast table (``forecast_full``) and returns it.
    """
    return forecast_full_of(load_archive(spark, data_dir), Outputs(spark, data_dir, out_dir), periods)


def forecast_full_of(gy: DataFrame, out: Outputs, periods: int = PERIODS) -> DataFrame:
    """The full-history forecast from a clean archive, writing under `out`."""
    model = fit_changepoint_trend(forecast.model_input(gy, G), G)
    write_table(_with_year(predict_trend(model, G, periods, "year")), out.path("forecast_full"))
    return gy.sparkSession.read.parquet(out.path("forecast_full"))


def monthly_series(reports: DataFrame, last_year: int = 2024) -> DataFrame:
    """Effective monthly totals per gauge as (gauge_id, ds = month start, y); NULLs dropped."""
    eff = effective_reports(reports, ["rain_mm"])
    return eff.filter((F.col("year") <= last_year) & F.col("rain_mm").isNotNull()).select(
        "gauge_id", month_start("year", "month").alias("ds"), F.col("rain_mm").alias("y")
    )


def monthly_trend_forecast(spark: SparkSession, data_dir: str, last_year: int = 2024, periods: int = PERIODS) -> DataFrame:
    """Changepoint trend on effective monthly report totals up to 2024, 45 month-ends ahead."""
    series = monthly_series(read_table(spark, data_dir, "monthly_reports"), last_year)
    model = fit_changepoint_trend(series, G)
    return _with_year(predict_trend(model, G, periods, "month"))


def yearly_records(annual: DataFrame, origins: tuple[int, ...]) -> DataFrame:
    """One row per gauge: its `record` (year, ds and annual of each year in order) and, for each origin, `sums` over the values up to it.

    The calendar bounds both. Years are counted from the origin in the sums, from which a least-squares line follows.
    """

    def sums(origin: int) -> Column:
        x, y, known = (F.col("year") - origin).cast("double"), F.col("annual"), F.col("year") <= origin
        parts = {"sx": x, "sy": y, "sxx": x * x, "sxy": x * y}
        return F.struct(F.lit(origin).alias("origin"), F.count(F.when(known, 1)).cast("int").alias("n_known"), *[F.sum(F.when(known, v)).alias(k) for k, v in parts.items()])

    record = F.array_sort(F.collect_list(F.struct("year", year_to_date("year").alias("ds"), "annual")))
    return spread(annual, G).groupBy("gauge_id").agg(record.alias("record"), F.array(*[sums(o) for o in origins]).alias("sums"))


def method_errors(annual: DataFrame, origins: tuple[int, ...], horizon: int = 15, fewest: int = 10) -> DataFrame:
    """Errors of three forecasts made at past origins, pooled over them: gauge_id, n_test, mae_mean, mae_line, mae_trend.

    annual: gauge_id, year and annual, never null. At each origin with enough values so far, the mean, the
    straight line and the changepoint trend of those values alone are compared with the next `horizon` years.
    """
    return record_errors(yearly_records(annual, origins), horizon, fewest)


def record_errors(records: DataFrame, horizon: int = 15, fewest: int = 10) -> DataFrame:
    """`method_errors` from the rows of `yearly_records`: forecasts are made and compared where their gauge's record is."""
    at = records.select("gauge_id", "record", F.inline("sums")).where(F.col("n_known") >= fewest)
    known = F.slice("record", F.lit(1), F.col("n_known"))
    ahead = F.filter(F.slice("record", F.col("n_known") + 1, F.lit(horizon)), lambda r: r["year"] <= F.col("origin") + horizon)
    sums = ["n_known", "sx", "sy", "sxx", "sxy"]
    series = at.select("gauge_id", "origin", *sums, known["ds"].alias("ds"), known["annual"].alias("y"), ahead.alias("ahead"))
    models = with_bends(fit_changepoint_trend(series.where(F.size("ahead") > 0), ["gauge_id", "origin"], keep=["ahead", *sums]))
    n, sx, sy, sxx, sxy = map(F.col, sums)
    lines = models.withColumns({"mean": sy / n, "slope": F.try_divide(n * sxy - sx * sy, n * sxx - sx * sx)})
    lines = lines.withColumn("level", F.col("mean") - F.col("slope") * sx / n).withColumn("r", F.explode("ahead"))
    pairs = lines.withColumns({"year": F.col("r.year"), "annual": F.col("r.annual"), "ds": year_end("r.year")})
    line = F.col("level") + F.col("slope") * (F.col("year") - F.col("origin"))
    pairs = pairs.select("gauge_id", "annual", "mean", line.alias("line"), trend_value(scaled_time("ds")).alias("trend"))
    return pairs.groupBy("gauge_id").agg(F.count("*").alias("n_test"), *[F.avg(F.abs(F.col("annual") - F.col(m))).alias(f"mae_{m}") for m in ("mean", "line", "trend")])


def forecast_model_selection(spark: SparkSession, data_dir: str, periods: int = PERIODS, out_dir: str | None = None) -> DataFrame:
    """Each gauge's best forecast method by its error at the origins 1960 to 2000.

    Writes the errors (``forecast_methods``), which it returns, and each gauge's forecast of 45 year-ends by its best
    method over its whole history (``selected_forecast``).
    """
    out = Outputs(spark, data_dir, out_dir)
    records = materialize(yearly_records(load_archive(spark, data_dir).where("annual is not null").select("gauge_id", "year", "annual"), ORIGINS))
    errors = record_errors(records)
    least = F.least("mae_mean", "mae_line", "mae_trend")
    best = F.when(F.col("mae_mean") == least, "mean").when(F.col("mae_line") == least, "line").otherwise("trend")
    write_table(errors.withColumn("best", best), out.path("forecast_methods"))
    chosen = spark.read.parquet(out.path("forecast_methods"))
    told = records.join(chosen.select("gauge_id", "best"), "gauge_id")
    keys = ["gauge_id", "best"]
    series = forecast.model_input(told.where("best <> 'trend'").select(*keys, F.explode("record").alias("r")).select(*keys, "r.year", "r.annual"), keys)
    line = forecast.fit_linear_trend(series, keys)
    flat = F.col("best") == "mean"
    middle = F.col("a") + F.col("b") * F.aggregate("history", F.lit(0.0), lambda s, d: s + F.year(d)) / F.size("history")
    line = line.withColumns({"a": F.when(flat, middle).otherwise(F.col("a")), "b": F.when(flat, 0.0).otherwise(F.col("b"))})
    simple = forecast.linear_forecast(line, ["gauge_id"], periods, keep=["best", "is_future"])
    dated = told.where("best = 'trend'").select(*keys, F.col("record.ds").alias("ds"), F.col("record.annual").alias("y"))
    bent = predict_trend(fit_changepoint_trend(dated, keys), keys, periods)
    columns = ["gauge_id", "ds", "best", "yhat"]
    write_table(simple.where("is_future").select(*columns).unionByName(bent.where("is_future").select(*columns)), out.path("selected_forecast"))
    return chosen


def monsoon_outlook(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each gauge's monsoon total as foretold at the end of May, for the years after 2000.

    Writes the outlook (``monsoon_outlook``), which it returns, and the root mean squared errors of the predictions
    and of the normals (``monsoon_outlook_errors``).
    """
    out = Outputs(spark, data_dir, out_dir)
    write_table(outlook(load_archive(spark, data_dir), read_table(spark, data_dir, "gauges")), out.path("monsoon_outlook"))
    told = spark.read.parquet(out.path("monsoon_outlook"))
    errors = [F.sqrt(F.avg(F.pow(F.col(c) - F.col("actual_mm"), 2))).alias(f"rmse_{c.removesuffix('_mm')}") for c in ("predicted_mm", "normal_mm")]
    write_table(told.agg(F.count("actual_mm").alias("n"), *errors), out.path("monsoon_outlook_errors"))
    return told
