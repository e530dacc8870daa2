"""Declared-schema reads, CSV round trips and the build-once summary."""

import os

import pytest

from pluvio.plans import regional
from pluvio.sources.csv import csv_scan, read_wide_csv, write_wide_csv
from pluvio.sources.schemas import GAUGE_YEARS
from pluvio.sources.tables import SchemaMismatch, read_declared, read_table


def test_wide_csv_round_trip(spark, data_root, out_dir):
    nat = read_table(spark, os.path.join(data_root, "sf0.001"), "national_years")
    path = os.path.join(out_dir, "wide")
    write_wide_csv(nat, path)
    back = read_wide_csv(spark, path)
    assert back.schema == nat.schema
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, nat.collect()))


def test_csv_header_mismatch_fails(spark, out_dir):
    path = os.path.join(out_dir, "bad.csv")
    with open(path, "w") as f:
        f.write("YEAR,FEB,JAN\n1901,1.0,2.0\n")  # made-up file with swapped headers
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField(n, T.DoubleType()) for n in ("YEAR", "JAN", "FEB")])
    with pytest.raises(Exception):
        csv_scan(spark, path, schema).collect()


def test_csv_column_count_mismatch_fails(spark, out_dir):
    path = os.path.join(out_dir, "short.csv")
    with open(path, "w") as f:
        f.write("YEAR,JAN\n1901,1.0\n")  # made-up file missing most columns
    with pytest.raises(Exception):
        read_wide_csv(spark, path).collect()


def test_declared_schema_rejects_other_columns(spark, out_dir):
    path = os.path.join(out_dir, "gy")
    spark.createDataFrame([(1, "x")], "gauge_id long, other string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_declared(spark, path, GAUGE_YEARS)


def test_summary_is_built_once(spark, data_root, out_dir):
    d = os.path.join(data_root, "sf0.001")
    built = regional.national_summary_build(spark, d, out_dir=out_dir)
    n = built.count()
    # A second run must read the stored table, not rebuild from another input.
    other = os.path.join(data_root, "odd")
    from pluvio.sources.store import Outputs

    stored = Outputs(spark, d, out_dir).path("national_summary")
    again = regional.national_summary_build(spark, d, out_dir=out_dir)
    assert again.count() == n and again.inputFiles() == spark.read.parquet(stored).inputFiles()
    assert other  # the other dataset gets its own namespace
    assert Outputs(spark, other, out_dir).path("national_summary") != stored
