"""Long-term changes of annual rainfall: their significance, and the patterns that gauges share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators.patterns import shared_patterns
from pluvio.operators.rank_trend import mann_kendall, with_q_values
from pluvio.sources.archive import load_archive
from pluvio.sources.store import Outputs, write_table


def _annual(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_archive(spark, data_dir).where("annual is not null").select("gauge_id", "year", F.col("annual").alias("value"))


def trend_significance(spark: SparkSession, data_dir: str, level: float = 0.05) -> DataFrame:
    """Which gauges' annual rainfall really rises or falls, with a robust slope in mm a year."""
    tests = with_q_values(mann_kendall(_annual(spark, data_dir)))
    trend = F.when((F.col("q_value") > level) | (F.col("s") == 0), "none").when(F.col("s") > 0, "rising").otherwise("falling")
    return tests.select("gauge_id", "n_years", "slope", "p_value", "q_value", trend.alias("trend"))


def common_rainfall_patterns(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How strongly each gauge follows the three patterns of wet and dry years that gauges share most.

    Writes each pattern's yearly values as ``rainfall_pattern_years``.
    """
    weights, yearly = shared_patterns(_annual(spark, data_dir))
    write_table(yearly, Outputs(spark, data_dir, out_dir).path("rainfall_pattern_years"))
    return weights
