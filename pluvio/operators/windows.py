"""Row-based trailing windows and series-level columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.operators._keys import attach_stats, key_list


def rolling_mean(
    df: DataFrame,
    value: str,
    order: Sequence[str] | str,
    keys: Sequence[str] = (),
    window: int = 10,
    out: str = "rolling_mean",
) -> DataFrame:
    """Trailing mean over this row and the `window - 1` rows before it.

    Counted in rows, not time: absent periods are skipped, not filled. The
    result is NULL unless all `window` rows exist and have a value, so the first
    `window - 1` rows of each series are NULL.
    """
    ks = key_list(keys)
    ords = [order] if isinstance(order, str) else list(order)
    frame = Window.partitionBy(*ks).orderBy(*ords).rowsBetween(-(window - 1), 0)
    full = F.count(value).over(frame) == window
    return df.withColumn(out, F.when(full, F.avg(value).over(frame)))


def series_with_mean(df: DataFrame, value: str = "annual", keys: Sequence[str] = (), out: str = "long_term_mean") -> DataFrame:
    """Every row beside the mean of its series' non-NULL values."""
    return attach_stats(df, keys, {out: F.avg(value)})
