"""Nearest neighbours on the globe, without comparing all pairs.

Places are dealt into boxes that hold about as many places each. A first search in a place's own
box bounds how far its neighbours can be; a second one visits every box within that
distance, so the result is exact.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.sources.store import materialize

BOX = 1500  # places in a box
SAMPLE = 100_000  # places that the boxes are fitted to, at most


def _position(latitude: Column, longitude: Column) -> Column:
    """Point on the unit sphere; chords grow with great-circle distances."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))


def _split(points: np.ndarray, depth: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each level, the axis and the place at which each of its boxes is halved."""
    box, levels = np.zeros(len(points), dtype=np.int64), []
    for level in range(depth):
        axes, cuts = np.zeros(1 << level, dtype=np.int64), np.zeros(1 << level)
        for b in range(1 << level):
            inside = points[box == b]
            if len(inside):
                axes[b] = np.ptp(inside, axis=0).argmax()
                cuts[b] = np.median(inside[:, axes[b]])
        levels.append((axes, cuts))
        box = 2 * box + (points[np.arange(len(points)), axes[box]] > cuts[box])
    return levels


def _boxes(position: Column, reach: Column, levels: list[tuple[np.ndarray, np.ndarray]]) -> Column:
    """The boxes that a ball around each position touches."""

    @F.pandas_udf("array<int>")
    def touched(at: pd.Series, radius: pd.Series) -> pd.Series:
        if at.empty:
            return pd.Series([], dtype=object)
        point, far = np.stack(at.to_numpy()), radius.to_numpy()
        row, box = np.arange(len(point)), np.zeros(len(point), dtype=np.int64)
        for axes, cuts in levels:
            beyond = point[row, axes[box]] - cuts[box]
            left, right = beyond <= far[row], beyond > -far[row]
            row, box = np.concatenate((row[left], row[right])), np.concatenate((2 * box[left], 2 * box[right] + 1))
        order = np.argsort(row, kind="stable")
        return pd.Series(np.split(box[order], np.searchsorted(row[order], np.arange(1, len(point)))))

    return touched(position, reach)


def _search(visits: DataFrame, k: int) -> DataFrame:
    """The k nearest members of a box for each place that visits it: latitude, longitude, found (distance, id)."""

    def nearest(box: pd.DataFrame) -> pd.DataFrame:
        home = box[box["home"]]
        ids = np.concatenate([*home["ids"], np.zeros(0, dtype=np.int64)]).astype(np.int64)
        where = np.repeat(np.arange(len(home)), home["ids"].map(len).to_numpy(dtype=np.int64))
        order = np.argsort(ids)
        ids, points = ids[order], np.stack([*home["position"], np.zeros(3)])[where[order]]
        found = []
        for first in range(0, len(box), 256):
            asked = np.stack(box["position"].iloc[first : first + 256].to_numpy())
            away = sum((asked[:, i, None] - points[:, i]) ** 2 for i in range(3))
            best = np.argsort(away, axis=1, kind="stable")[:, :k]  # ties go to the smaller id
            found += [[{"away": float(d), "id": int(i)} for d, i in zip(row[b], ids[b], strict=True)] for row, b in zip(away, best, strict=True)]
        return pd.DataFrame({"latitude": box["latitude"], "longitude": box["longitude"], "found": found})

    return visits.groupBy("box").applyInPandas(nearest, "latitude double, longitude double, found array<struct<away: double, id: bigint>>")


def nearest_neighbours(points: DataFrame, k: int, key: str = "gauge_id") -> DataFrame:
    """The k other points nearest to each, by great-circle distance and then key: columns key and neighbours (fewer if there are fewer).

    points: a unique long key, latitude and longitude in degrees. Points at one place share a
    search, and only the k + 1 lowest keys of a place can be neighbours, so crowded places cost no more than others.
    """
    points = points.select(F.col(key).alias("id"), F.col("latitude").cast("double").alias("latitude"), F.col("longitude").cast("double").alias("longitude"))
    lowest = points.withColumn("n", F.row_number().over(Window.partitionBy("latitude", "longitude").orderBy("id"))).where(F.col("n") <= k + 1)
    places = lowest.groupBy("latitude", "longitude").agg(F.collect_list("id").alias("ids"))
    places = materialize(places.withColumn("position", _position(F.col("latitude"), F.col("longitude"))))
    n = places.count()
    drawn = places.where(F.pmod(F.xxhash64("latitude", "longitude"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, 0.9 * SAMPLE / max(1, n)))).select("position").limit(SAMPLE)
    sample = np.array([r[0] for r in drawn.collect()]).reshape(-1, 3)
    levels = _split(sample, max(0, math.ceil(math.log2(max(1, min(n, 16 * SAMPLE)) / BOX))))
    at_home = places.withColumn("box", _boxes(F.col("position"), F.lit(0.0), levels)[0]).withColumn("home", F.lit(True))
    near = _search(at_home, k + 1)
    # Without k + 1 points in its box, a place looks everywhere.
    reach = F.when(F.size("found") > k, F.sqrt(F.element_at("found", k + 1)["away"]) * (1 + 1e-9) + 1e-15).otherwise(3.0)
    bounded = at_home.withColumnRenamed("box", "own").join(near.select("latitude", "longitude", reach.alias("reach")), ["latitude", "longitude"])
    visits = bounded.withColumn("box", F.explode(_boxes(F.col("position"), F.col("reach"), levels))).withColumn("home", F.col("box") == F.col("own"))
    found = _search(visits.select("latitude", "longitude", "position", "ids", "home", "box"), k + 1)
    best = found.groupBy("latitude", "longitude").agg(F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k + 1)["id"].alias("near"))
    others = F.slice(F.filter("near", lambda i: i != F.col("id")), 1, k)
    return points.join(best, ["latitude", "longitude"]).select(F.col("id").alias(key), others.alias("neighbours"))
