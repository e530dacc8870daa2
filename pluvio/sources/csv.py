"""Headed comma-separated files: declared-schema reads and ordered exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.sources.schemas import WIDE_CSV_HEADER, WIDE_CSV_NAMES


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headed CSV.

    With a schema, the header is checked against it (``enforceSchema=False``), so
    a file whose header names or column count differ fails instead of binding
    columns by position. Without one, types are inferred.
    """
    reader = spark.read.option("header", True).option("mode", "FAILFAST")
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).option("enforceSchema", False).csv(path)


def csv_export(df: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """Write headed CSV, replacing an earlier export at `path`.

    The output is a folder of part files, each with a header; with `order_by`
    the rows are range-partitioned and sorted, so reading the parts in name order
    gives the global order. Nothing is funnelled through a single task.
    """
    out = df.orderBy(*order_by) if order_by else df
    out.write.mode("overwrite").option("header", True).csv(path)


def wide_source_schema() -> T.StructType:
    """The yearly export as it is headed in the file: YEAR, JAN..DEC, ANNUAL, Jan-Feb..."""
    fields = [T.StructField(WIDE_CSV_HEADER[0], T.IntegerType(), True)]
    fields += [T.StructField(h, T.DoubleType(), True) for h in WIDE_CSV_HEADER[1:]]
    return T.StructType(fields)


def read_wide_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed yearly export and rename its columns to year, jan..dec, annual, jan_feb..."""
    raw = csv_scan(spark, path, wide_source_schema())
    return raw.select(*[F.col(f"`{src}`").alias(dst) for src, dst in zip(WIDE_CSV_HEADER, WIDE_CSV_NAMES)])


def read_archive_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw archive from headed text: GAUGE_ID and SUBDIVISION, then the columns of a yearly export. Any other header fails."""
    ids = [T.StructField("GAUGE_ID", T.LongType(), True), T.StructField("SUBDIVISION", T.StringType(), True)]
    raw = csv_scan(spark, path, T.StructType(ids + wide_source_schema().fields))
    return raw.toDF("gauge_id", "subdivision", *WIDE_CSV_NAMES)


def write_wide_csv(df: DataFrame, path: str) -> None:
    """Export a wide yearly table with the source header names, ordered by year."""
    out = df.select(*[F.col(dst).alias(src) for src, dst in zip(WIDE_CSV_HEADER, WIDE_CSV_NAMES)])
    csv_export(out, path, order_by=[WIDE_CSV_HEADER[0]])
