"""Command-line runner: ``python -m pluvio.cli <job> <data_dir> [--out DIR] [--show N]``.

Runs one job over a folder of tables and writes its result as Parquet (with
``--out``) or prints the first rows.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from pluvio.plans import (
    archive_analysis,
    extremes,
    forecast_reports,
    ingest,
    national,
    quality,
    regimes,
    regional,
    report_feed,
    trend_forecast,
    trends,
)
from pluvio.streaming import report_streams

_MODULES = [
    archive_analysis, extremes, forecast_reports, ingest, national, quality, regimes, regional, report_feed, trend_forecast, trends, report_streams,
]
# Public helpers in the job modules that are building blocks rather than jobs.
_NOT_JOBS = {
    "gauge_zones", "regional_means", "national_means", "stand_in_forecast", "regimes_of",
    "merge_archive_reports", "monthly_series", "upsert_reports", "read_current", "report_feed_stream",
    "shift_test", "departures", "filled_months", "method_errors", "yearly_records", "record_errors", "headline_of", "backtest_of", "forecast_full_of",
}


def jobs() -> dict:
    """Every job, by name: callables of (spark, data_dir)."""
    out = {}
    for mod in _MODULES:
        for name, fn in vars(mod).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == mod.__name__ and name not in _NOT_JOBS:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"pluvio-{args.job}").getOrCreate()
    df = jobs()[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
