"""Dashboard forecast reports over a straight-line stand-in forecast per gauge.

The stand-in is the least-squares line of annual on year over each gauge's
years up to the cutoff, evaluated at the training dates (1 January) and at 45
year-ends from the last training year, with a constant 80% band of
+/- 1.28155 * residual standard error. Every report below is a consumer of a
forecast table and would accept any other model's forecast unchanged.

The fit is one aggregation on ``gauge_id``; the forecast rows are generated
from the model row by `explode`, so they stay partitioned by gauge and the
per-gauge reports need no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.columns import MONTHS, round_even, year_to_date
from pluvio.operators import climatology, forecast
from pluvio.operators.climatology import to_long
from pluvio.sources.archive import load_archive

G = ["gauge_id"]
CUTOFF = 2000
PERIODS = 45


def stand_in_forecast(archive: DataFrame, cutoff: int = CUTOFF, periods: int = PERIODS) -> DataFrame:
    """Straight-line forecast per gauge (gauge_id, ds, yhat, yhat_lower, yhat_upper)."""
    train = forecast.model_input(archive.filter(F.col("year") <= cutoff), G)
    model = forecast.fit_linear_trend(train, G)
    return forecast.linear_forecast(model, G, periods, "year")


def forecast_for_year(spark: SparkSession, data_dir: str, target_year: int = 2026) -> DataFrame:
    """Each gauge's estimate and 80% bounds for the target year, from its earliest row in that year."""
    fc = stand_in_forecast(load_archive(spark, data_dir))
    return forecast.forecast_at(fc, target_year, G)


def _model_with_actuals(archive: DataFrame, cutoff: int = CUTOFF) -> DataFrame:
    """Per gauge: the stand-in model and its holdout actuals as a year -> annual map.

    One aggregation over the archive: the fit is restricted to training years by
    a predicate and the actuals (at most one per calendar year) ride along, so
    pairing forecasts with actuals needs neither a second scan nor a join.
    """
    series = archive.select("gauge_id", "year", "annual", year_to_date("year").alias("ds"))
    held = F.when((F.col("year") > cutoff) & F.col("annual").isNotNull(), F.struct("year", "annual"))
    agg = series.groupBy("gauge_id").agg(
        *forecast.linear_trend_aggs("ds", "annual", F.col("year") <= cutoff),
        F.map_from_entries(F.collect_list(held)).alias("actuals"),
    )
    return agg.filter(F.col("__n") >= 2).select("gauge_id", *forecast.linear_trend_columns(), "actuals")


def _paired(archive: DataFrame, cutoff: int = CUTOFF, periods: int = PERIODS) -> DataFrame:
    """Every stand-in forecast row with the actual of its calendar year (NULL when there is none)."""
    model = _model_with_actuals(archive, cutoff)
    fc = forecast.linear_forecast(model.withColumnRenamed("actuals", "__actuals"), G, periods, "year", keep=["__actuals"])
    return fc.withColumn("y_actual", F.try_element_at("__actuals", F.year("ds"))).drop("__actuals")


def forecast_actual_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast rows paired with holdout actuals of the same calendar year."""
    pairs = _paired(load_archive(spark, data_dir)).filter(F.col("y_actual").isNotNull())
    return pairs.select("gauge_id", F.year("ds").alias("year"), "ds", "yhat", "y_actual")


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout MAE, RMSE and MAPE of each gauge's forecast.

    The pairs are formed inside each gauge's row group, so the final per-gauge
    aggregation reuses the fit's partitioning.
    """
    pairs = _paired(load_archive(spark, data_dir))
    return forecast.error_metrics(pairs, G).select("gauge_id", "n_test", "mae", "rmse", "n_mape", "mape")


def monthly_disaggregation(spark: SparkSession, data_dir: str, target_year: int = 2026, cutoff: int = CUTOFF) -> DataFrame:
    """The target-year estimate split into months by long-term shares, beside the flat twelfth.

    Shares and the stand-in model come from one aggregation per gauge, and the
    shares ride along to the target-year row, so the archive is scanned once.
    """
    gy = load_archive(spark, data_dir)
    series = gy.select("gauge_id", "year", "annual", *MONTHS, year_to_date("year").alias("ds"))
    share_cols = [f"__share_{m}" for m in MONTHS]
    agg = series.groupBy("gauge_id").agg(
        *forecast.linear_trend_aggs("ds", "annual", F.col("year") <= cutoff),
        *[F.try_divide(F.avg(m), F.avg("annual")).alias(c) for m, c in zip(MONTHS, share_cols)],
    )
    model = agg.filter(F.col("__n") >= 2).select("gauge_id", *forecast.linear_trend_columns(), *share_cols)
    fc = forecast.linear_forecast(model, G, PERIODS, "year", keep=share_cols)
    point = forecast.forecast_at(fc, target_year, G, keep=share_cols)
    shares = to_long(point, ["gauge_id", "yhat"], share_cols, label="__m", value="share", ordinal="month")
    return shares.select(
        "gauge_id",
        "month",
        round_even(F.col("share") * F.col("yhat"), 1).alias("month_mm"),
        round_even(F.col("yhat") / F.lit(12.0), 1).alias("flat_mm"),
    )


def horizon_mean(spark: SparkSession, data_dir: str, after: int = 2015) -> DataFrame:
    """Mean forecast over forecast years after 2015, per gauge."""
    return forecast.horizon_mean(stand_in_forecast(load_archive(spark, data_dir)), after, G).select(
        "gauge_id", "n_rows", "horizon_mean"
    )


def trend_direction(spark: SparkSession, data_dir: str, after: int = 2015) -> DataFrame:
    """'slight decline' or 'stable / slight increase' for each gauge's forecast after 2015."""
    return forecast.trend_direction(stand_in_forecast(load_archive(spark, data_dir)), after, G)


def forecast_tail(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The last n forecast rows of each gauge, numbered in ascending date order."""
    tail = forecast.tail_rows(stand_in_forecast(load_archive(spark, data_dir)), "ds", G, n)
    return tail.select("gauge_id", "pos", "ds", F.year("ds").alias("year"), "yhat", "yhat_lower", "yhat_upper")


def final_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest forecast year of each gauge and the prediction of its earliest row in that year."""
    return forecast.final_forecast(stand_in_forecast(load_archive(spark, data_dir)), G)


def band_outline(spark: SparkSession, data_dir: str, after: int = 2015) -> DataFrame:
    """Prediction band after 2015 as an ordered polygon per gauge."""
    return forecast.band_outline(stand_in_forecast(load_archive(spark, data_dir)), after, G).select(
        "gauge_id", "vertex", "ds", "side", "value"
    )


def headline_summary(spark: SparkSession, data_dir: str, cutoff: int = CUTOFF, periods: int = PERIODS) -> DataFrame:
    """Per gauge: mean annual, wettest and driest years, monsoon share, last forecast year and value."""
    return headline_of(load_archive(spark, data_dir), cutoff, periods)


def headline_of(gy: DataFrame, cutoff: int = CUTOFF, periods: int = PERIODS) -> DataFrame:
    """Headline rows from a clean archive.

    The statistics and the stand-in model come from one aggregation per gauge
    (the fit is restricted to training years by a predicate, not a filter), so
    the archive is scanned and de-duplicated once; the last forecast date comes
    from the same calendar rule on that row.
    """
    series = gy.select("gauge_id", "year", "annual", "jun_sep", year_to_date("year").alias("ds"))
    per_gauge = series.groupBy("gauge_id").agg(
        F.avg("annual").alias("mean_annual"),
        *climatology.record_aggs("annual", "year"),
        (F.try_divide(F.avg("jun_sep"), F.avg("annual")) * F.lit(100.0)).alias("monsoon_share_pct"),
        *forecast.linear_trend_aggs("ds", "annual", F.col("year") <= cutoff),
    )
    # The latest calendar date is the last future date; the line is evaluated there.
    has_model = F.col("__n") >= 2
    model = per_gauge.select("*", *forecast.linear_trend_columns())
    last_ds = F.try_element_at(forecast.future_dates(F.array_max("history"), periods, "year"), F.lit(-1))
    last_year = F.when(has_model, F.year(last_ds))
    return model.filter(F.col("mean_annual").isNotNull()).select(
        "gauge_id",
        "mean_annual",
        *climatology.record_columns("annual", "year"),
        "monsoon_share_pct",
        last_year.alias("last_year"),
        F.when(has_model, F.col("a") + F.col("b") * last_year.cast("double")).alias("last_yhat"),
    )
