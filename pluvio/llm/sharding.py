"""Place records on weighted shards by rendezvous hashing, and number them within each shard.

Every shard draws a number from the record's key, stretched by the shard's weight;
the highest one takes the record. The draw of a shard does not depend on the other
shards, so adding one only moves records onto it and removing one only moves its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.sources.store import materialize


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0 to len(weights) - 1, that takes the record with this key.

    Shards receive records in proportion to their weights; a weight of 0 takes
    none. Equal keys always share a shard, and all null keys count as equal.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one must be above 0")
    taking = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights) if w > 0])

    def draw(s: Column) -> Column:
        even = (F.shiftrightunsigned(F.xxhash64(key, s["shard"]), 11) + F.lit(0.5)) / float(1 << 53)
        return F.struct((F.log(even) / s["weight"]).alias("draw"), (-s["shard"]).alias("shard"))

    return -F.array_max(F.transform(taking, draw))["shard"]


def number_in_shards(rows: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Add a gapless number from 0 to the rows of each shard.

    Equal rows are counted before they move and every shard is numbered in many
    blocks, each offset by the sizes of those before it, so neither a large shard
    nor a key that repeats without end meets in one task. Pass light rows: every
    column is compared. An earlier column named `slot` is replaced.
    """
    rows = rows.drop(slot)
    columns = rows.columns
    names = [f"c{i}" for i in range(len(columns))]
    at = names[columns.index(shard)]
    n_blocks = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = rows.toDF(*names).groupBy(*names).agg(F.count("*").alias("copies")).withColumn("block", F.pmod(F.xxhash64(*names), F.lit(n_blocks)))
    counted = materialize(counted)
    before = Window.partitionBy(at).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = counted.groupBy(at, "block").agg(F.sum("copies").alias("rows"))
    offsets = sizes.select(F.col(at).alias("at"), F.col("block").alias("of"), F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy(at, "block").orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    numbered = counted.withColumn("first", F.coalesce(F.sum("copies").over(within), F.lit(0))).join(offsets, F.col(at).eqNullSafe(F.col("at")) & (F.col("block") == F.col("of")))
    first = F.col("offset") + F.col("first")
    return numbered.select(*names, F.explode(F.sequence(first, first + F.col("copies") - 1)).alias(slot)).toDF(*columns, slot)
