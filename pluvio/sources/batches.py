"""Tables that grow by batches of plain Parquet, each in a folder of its own.

A batch that is written again replaces itself, so replays and retries change nothing, and a
batch that was cut off is simply missing until its replay. Where batches hold several
versions of a row, an aggregate on reading picks the one that counts.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.sources.store import read_or_none


def write_batch(batch: DataFrame, table_path: str, name: str | int) -> None:
    batch.write.mode("overwrite").parquet(posixpath.join(table_path, f"batch={name}"))


def read_batches(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The rows of all batches, with the name of theirs as `batch`; None before the first."""
    return read_or_none(spark, table_path)


def name_of(batch: DataFrame) -> str:
    """A name that the same rows get in any order."""
    rows, total = batch.select(F.xxhash64(*batch.columns).alias("h")).agg(F.count("*"), F.sum(F.col("h").cast("decimal(38,0)"))).first()
    return f"{rows}_{int(total or 0) % (1 << 63):x}"
