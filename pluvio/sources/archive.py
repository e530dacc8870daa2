"""The gauge-year archive: cleaning and the clean-table view used by every analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.columns import MEASURES, nan_to_null
from pluvio.sources.tables import read_table


def clean_archive(raw: DataFrame, keys: tuple[str, ...] = ("gauge_id", "year")) -> DataFrame:
    """NaN measures become NULL and re-exported copies collapse to one row per key.

    Copies are exact, so any survivor is the row. The de-duplication is an
    aggregate with a map-side partial step, so even a key with a huge number of
    copies is reduced inside each input task before anything is shuffled.
    """
    cols = [nan_to_null(c).alias(c) if c in MEASURES else F.col(c) for c in raw.columns]
    return raw.select(*cols).dropDuplicates(list(keys))


def load_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean gauge-year archive: one row per (gauge_id, year), NaN as NULL."""
    return clean_archive(read_table(spark, data_dir, "gauge_years"))


def load_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """The national yearly series (one row per year), NaN as NULL."""
    raw = read_table(spark, data_dir, "national_years")
    return raw.select("year", *[nan_to_null(c).alias(c) for c in MEASURES])
