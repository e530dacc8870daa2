"""Read the rainfall tables with their declared schemas."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pluvio.sources.schemas import DECLARED


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Fail unless `actual` has exactly the declared column names and types.

    Nullability is not compared: Parquet writers differ on it.
    """
    got = [(f.name, f.dataType) for f in actual.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if sorted(got, key=lambda p: p[0]) != sorted(want, key=lambda p: p[0]):
        extra = sorted({n for n, _ in got} - {n for n, _ in want})
        missing = sorted({n for n, _ in want} - {n for n, _ in got})
        raise SchemaMismatch(
            f"{what}: columns differ from the declared schema "
            f"(unexpected {extra}, missing {missing}, or a type differs)"
        )


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at `path`, failing if its columns differ from `schema`.

    Only the footer is consulted for the check; the scan itself stays lazy and
    column-pruned.
    """
    df = spark.read.parquet(path)
    check_schema(df.schema, schema, path)
    return df.select(*[f.name for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the known tables from a folder of `<name>.parquet` files."""
    return read_declared(spark, table_path(data_dir, name), DECLARED[name])
