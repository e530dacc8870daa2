"""Areal means: every point of a region counts as its nearest reporting gauge."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRID = 50  # cells along each side of a region's box
PART = 2000  # gauges of a region that one task places on the grid


def _sphere(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(lat), np.radians(lon)
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def _centres(box: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Latitude and longitude of the cells' centres."""
    steps = (np.arange(GRID) + 0.5) / GRID
    lat = box["south"] + steps * (box["north"] - box["south"])
    lon = box["west"] + steps * (box["east"] - box["west"])
    return np.repeat(lat, GRID), np.tile(lon, GRID)


def _nearest_by_year(gauges: pd.DataFrame) -> pd.DataFrame:
    """For each year, every cell's nearest gauge among these that has a value."""
    gauges = gauges.sort_values("gauge_id").reset_index(drop=True)
    cells, points = _sphere(*_centres(gauges.iloc[0])), _sphere(gauges["latitude"].to_numpy(), gauges["longitude"].to_numpy())
    away = sum((cells[i][:, None] - points[i]) ** 2 for i in range(3))
    order = np.argsort(away, axis=1, kind="stable")  # ties go to the smaller id
    owner = np.repeat(np.arange(len(gauges)), gauges["years"].map(len))
    year, value = np.concatenate(gauges["years"].to_numpy()), np.concatenate(gauges["amounts"].to_numpy())
    rows, ids = [], gauges["gauge_id"].to_numpy()
    for y in np.unique(year):
        mm = np.full(len(gauges), np.nan)
        mm[owner[year == y]] = value[year == y]
        has = ~np.isnan(mm)
        first = order[np.arange(len(order)), has[order].argmax(axis=1)]
        rows.append((gauges["region"][0], int(y), int(has.sum()), away[np.arange(len(order)), first], ids[first], mm[first], float(gauges["south"][0]), float(gauges["north"][0])))
    return pd.DataFrame(rows, columns=["region", "year", "n_gauges", "away", "nearest", "mm", "south", "north"])


def _areal_mean(parts: pd.DataFrame) -> pd.DataFrame:
    """One year's mean over a region's cells, each taking the nearest gauge of all parts."""
    best = parts.iloc[0]
    away, nearest, mm = (np.array(best[c]) for c in ("away", "nearest", "mm"))
    for _, part in parts.iloc[1:].iterrows():
        closer = (part["away"] < away) | ((part["away"] == away) & (part["nearest"] < nearest))
        away, nearest, mm = (np.where(closer, part[c], now) for c, now in (("away", away), ("nearest", nearest), ("mm", mm)))
    steps = (np.arange(GRID) + 0.5) / GRID
    weight = np.repeat(np.cos(np.radians(best["south"] + steps * (best["north"] - best["south"]))), GRID)
    return pd.DataFrame({"region": [best["region"]], "year": [best["year"]], "n_gauges": [parts["n_gauges"].sum()], "areal_mm": [float((weight * mm).sum() / weight.sum())]})


def areal_means(series: DataFrame, gauges: DataFrame) -> DataFrame:
    """Mean over each region's area for every year: region, year, n_gauges (with a value) and areal_mm.

    series: gauge_id, year and value, never null. gauges: gauge_id, region, latitude, longitude. A region is the
    smallest box around all its gauges, cut into equal cells that are weighted by the cosine of their latitude.
    Large regions are searched in parts, of which only each cell's nearest gauge is passed on.
    """
    boxes = gauges.groupBy("region").agg(
        F.min("latitude").alias("south"), F.max("latitude").alias("north"), F.min("longitude").alias("west"), F.max("longitude").alias("east"), F.ceil(F.count("*") / PART).alias("parts")
    )
    points = series.groupBy("gauge_id").agg(F.collect_list(F.struct("year", "value")).alias("p")).select("gauge_id", F.col("p.year").alias("years"), F.col("p.value").alias("amounts"))
    placed = points.join(gauges.select("gauge_id", "region", "latitude", "longitude"), "gauge_id").join(boxes, "region")
    placed = placed.withColumn("part", F.pmod(F.xxhash64("gauge_id"), F.col("parts")))
    nearest = placed.groupBy("region", "part").applyInPandas(
        _nearest_by_year, "region long, year int, n_gauges long, away array<double>, nearest array<long>, mm array<double>, south double, north double"
    )
    return nearest.groupBy("region", "year").applyInPandas(_areal_mean, "region long, year int, n_gauges long, areal_mm double")
