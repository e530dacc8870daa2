"""Helpers for operators that run per key or, with no keys, over one series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def key_list(keys: Sequence[str] | str | None) -> list[str]:
    if keys is None:
        return []
    if isinstance(keys, str):
        return [keys]
    return list(keys)


def series_window(keys: Sequence[str]) -> WindowSpec:
    """Window over one whole series; with no keys, over everything (one partition)."""
    ks = key_list(keys)
    return Window.partitionBy(*ks) if ks else Window.partitionBy()


def attach_stats(df: DataFrame, keys: Sequence[str], aggs: dict[str, Column]) -> DataFrame:
    """Add per-series aggregates, given as {name: aggregate}, to every row.

    Keyed, this is a window over the series (one shuffle on the keys, no join).
    Without keys the single stats row is computed once and cross-joined: it is
    one row, so broadcasting it is safe at any input size.
    """
    ks = key_list(keys)
    if ks:
        w = Window.partitionBy(*ks)
        return df.select("*", *[a.over(w).alias(n) for n, a in aggs.items()])
    stats = df.agg(*[a.alias(n) for n, a in aggs.items()])
    return df.crossJoin(F.broadcast(stats))
