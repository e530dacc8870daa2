"""Declared schemas of the rainfall tables."""

from __future__ import annotations

from pyspark.sql import types as T

from pluvio.functions.columns import MEASURES

_D = T.DoubleType()


def _measures() -> list[T.StructField]:
    return [T.StructField(m, _D, True) for m in MEASURES]


SUBDIVISIONS = T.StructType(
    [
        T.StructField("subdivision_id", T.LongType(), True),
        T.StructField("subdivision_name", T.StringType(), True),
        T.StructField("zone", T.StringType(), True),
        T.StructField("area_km2", _D, True),
    ]
)

NATIONAL_YEARS = T.StructType([T.StructField("year", T.IntegerType(), True), *_measures()])

GAUGES = T.StructType(
    [
        T.StructField("gauge_id", T.LongType(), True),
        T.StructField("gauge_code", T.StringType(), True),
        T.StructField("gauge_name", T.StringType(), True),
        T.StructField("subdivision_id", T.LongType(), True),
        T.StructField("latitude", _D, True),
        T.StructField("longitude", _D, True),
        T.StructField("elevation_m", _D, True),
        T.StructField("opened_year", T.IntegerType(), True),
        T.StructField("closed_year", T.IntegerType(), True),
    ]
)

GAUGE_YEARS = T.StructType(
    [
        T.StructField("gauge_id", T.LongType(), True),
        T.StructField("subdivision", T.StringType(), True),
        T.StructField("year", T.IntegerType(), True),
        *_measures(),
    ]
)

MONTHLY_REPORTS = T.StructType(
    [
        T.StructField("report_id", T.LongType(), True),
        T.StructField("gauge_id", T.LongType(), True),
        T.StructField("subdivision_id", T.LongType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("month", T.IntegerType(), True),
        T.StructField("rain_mm", _D, True),
        T.StructField("rainy_days", T.IntegerType(), True),
        T.StructField("revision", T.IntegerType(), True),
        T.StructField("reported_at", T.TimestampType(), True),
        T.StructField("channel", T.StringType(), True),
        T.StructField("remarks", T.StringType(), True),
    ]
)

DECLARED = {
    "subdivisions": SUBDIVISIONS,
    "national_years": NATIONAL_YEARS,
    "gauges": GAUGES,
    "gauge_years": GAUGE_YEARS,
    "monthly_reports": MONTHLY_REPORTS,
}

# Column names of the headed yearly CSV export, in file order, beside ours.
WIDE_CSV_HEADER = [
    "YEAR", "JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC",
    "ANNUAL", "Jan-Feb", "Mar-May", "Jun-Sep", "Oct-Dec",
]
WIDE_CSV_NAMES = ["year", *MEASURES]
