"""Standardised features, k-means regimes and regime labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.operators._keys import attach_stats, key_list

# Regime names from the wettest to the driest cluster.
REGIME_LABELS = ["Wet years", "Normal years", "Dry years"]
SEEDS = 5  # tried in turn while a cluster ends without members


def standardize(df: DataFrame, features: Sequence[str], keys: Sequence[str] = (), prefix: str = "z_") -> DataFrame:
    """Z-scores with population std over each series' complete rows.

    A row is complete when every feature is non-NULL; incomplete rows get NULL
    z-scores, and a feature with zero deviation scores 0.
    """
    complete = F.lit(True)
    for f in features:
        complete = complete & F.col(f).isNotNull()
    marked = df.withColumn("__complete", complete)
    aggs = {}
    for f in features:
        v = F.when(F.col("__complete"), F.col(f))
        aggs[f"__m_{f}"] = F.avg(v)
        aggs[f"__s_{f}"] = F.stddev_pop(v)
    with_stats = attach_stats(marked, keys, aggs)
    out = with_stats
    for f in features:
        sd = F.col(f"__s_{f}")
        z = F.when(sd == 0, F.lit(0.0)).otherwise((F.col(f) - F.col(f"__m_{f}")) / sd)
        out = out.withColumn(f"{prefix}{f}", F.when(F.col("__complete"), z))
    drop = ["__complete"] + [f"__m_{f}" for f in features] + [f"__s_{f}" for f in features]
    return out.drop(*drop)


def cluster_periods(
    df: DataFrame,
    features: Sequence[str],
    k: int = 3,
    seed: int = 42,
    max_iter: int = 1000,
    cluster: str = "cluster",
) -> DataFrame:
    """Euclidean k-means over the rows whose features are all non-NULL; one model for all rows.

    MLlib's k-means|| initialisation and Lloyd iterations run distributed; only
    the assembled feature vectors are cached for the iterations. Rows with a
    missing feature keep a NULL cluster. The fit is iterated to a fixed point
    (tol 0), so every row is nearest its own cluster's mean; an error is raised if
    `max_iter` iterations do not get there. Without a complete row all clusters are NULL.
    """
    complete = F.lit(True)
    for f in features:
        complete = complete & F.col(f).isNotNull()
    full = df.filter(complete)
    if full.isEmpty():
        return df.withColumn(cluster, F.lit(None).cast("int"))
    # Every Lloyd iteration is a pass over the feature rows, which MLlib caches
    # itself and releases after the fit: pass stored rows, so that Spark has sized
    # their partitions. A longer k-means|| initialisation (5 steps) starts closer
    # to the fixed point, so fewer full passes are needed.
    vec = VectorAssembler(inputCols=list(features), outputCol="__features").transform(full)
    vec = vec.select("__features")
    for attempt in range(SEEDS):
        model = KMeans(
            k=k, seed=seed + attempt, maxIter=max_iter, tol=0.0, initSteps=5,
            featuresCol="__features", predictionCol="__cluster",
        ).fit(vec)
        if model.summary.numIter >= max_iter:
            raise RuntimeError(f"k-means reached no fixed point in {max_iter} iterations; raise max_iter")
        # A centre left without members breaks the partition into k regimes; the
        # training summary holds the sizes after one more pass. Fewer than k distinct points cannot fill k clusters.
        if min(model.summary.clusterSizes) > 0:
            break
    else:
        distinct = vec.distinct().limit(k).count()
        if distinct == k:
            raise RuntimeError(f"k-means left a cluster empty with each of {SEEDS} seeds; choose another seed or fewer clusters")
    # transform keeps every input column, so the rows need no join back.
    clustered = model.transform(VectorAssembler(inputCols=list(features), outputCol="__features").transform(full))
    clustered = clustered.withColumn(cluster, F.col("__cluster").cast("int")).drop("__features", "__cluster")
    rest = df.filter(~complete).withColumn(cluster, F.lit(None).cast("int"))
    return clustered.unionByName(rest)


def label_regimes(
    df: DataFrame,
    score: str,
    cluster: str = "cluster",
    labels: Sequence[str] = REGIME_LABELS,
    category: str = "category",
) -> DataFrame:
    """Name clusters by descending mean `score` of their members (wettest first).

    The ranking table has one row per cluster (k rows), so it is broadcast.
    """
    ranks = (
        df.filter(F.col(cluster).isNotNull())
        .groupBy(cluster)
        .agg(F.avg(score).alias("__score"))
        .withColumn("__rank", F.row_number().over(Window.orderBy(F.col("__score").desc(), F.col(cluster))))
    )
    names = F.array(*[F.lit(x) for x in labels])
    ranks = ranks.select(cluster, F.try_element_at(names, F.col("__rank").cast("int")).alias(category))
    return df.join(F.broadcast(ranks), cluster, "left")


def map_labels(df: DataFrame, mapping: dict[int, str], cluster: str = "cluster", category: str = "category") -> DataFrame:
    """Name clusters with a fixed {cluster id: label} mapping; unmapped ids get NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(int(k)), F.lit(v)]
    return df.withColumn(category, F.try_element_at(F.create_map(*pairs), F.col(cluster)))
