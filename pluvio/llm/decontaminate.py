"""Find benchmark passages in documents with a prefix-filtered containment join.

Every benchmark item is cut into windows of `WINDOW` consecutive words (an item with
fewer words is one window). A document that contains a window contains each of its
words, so it is enough to look for one of them, the rarest in the corpus: that is the
window's necessary prefix. Words of documents are joined with those prefix words; a
match fixes where the window would have to start, and only if it fits into the
document there are the words compared one by one.

Documents are exploded, joined and compared within one stage, so their text is never
shuffled. Everything is built-in column functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.sources.store import materialize

WINDOW = 13
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BROADCAST_ROWS = 400_000  # windows, or distinct benchmark words, sent to every executor at once: about 100 MB


def words_of(text: Column) -> Column:
    """Words of a text: runs of ASCII letters (lower-cased), digits and all non-ASCII characters; none for null."""
    return F.array_remove(F.split(F.coalesce(F.translate(text, UPPER, LOWER), F.lit("")), BREAKS), "")


def _in_blocks(table: DataFrame, key: str, limit: int = BROADCAST_ROWS) -> list[DataFrame]:
    """The table, whole if it is small enough to broadcast, else in parts that are."""
    n = -(-table.count() // limit)
    return [table] if n <= 1 else [table.where(F.pmod(F.xxhash64(key, F.lit("part")), F.lit(2 * n)) == i) for i in range(2 * n)]


def benchmark_windows(items: DataFrame, item_id: str, text: str) -> DataFrame:
    """One row for each distinct window of each item: item, words (array) and size."""
    split = items.select(F.col(item_id).alias("item"), words_of(F.col(text)).alias("w")).where("size(w) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - WINDOW + 1, F.lit(1)))
    return split.select("item", F.explode(F.transform(starts, lambda i: F.slice("w", i, WINDOW))).alias("words")).distinct().withColumn("size", F.size("words"))


def _with_prefix(windows: DataFrame, corpus: DataFrame) -> DataFrame:
    """Each window with its rarest word in the corpus and that word's place; windows with a word the corpus lacks go."""
    spread = windows.select("item", "words", "size", F.posexplode("words").alias("place", "word"))
    vocabulary = materialize(spread.select(F.xxhash64("word").alias("prefix")).distinct())
    found = corpus.select(F.explode("w").alias("word")).select(F.xxhash64("word").alias("prefix"))
    counts = reduce(DataFrame.unionAll, [found.join(F.broadcast(v), "prefix").groupBy("prefix").agg(F.count("*").alias("n")) for v in _in_blocks(vocabulary, "prefix")])
    ranked = spread.withColumn("prefix", F.xxhash64("word")).join(counts, "prefix", "left")
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "prefix", "place")).alias("r")
    return ranked.groupBy("item", "words", "size").agg(rarest).where("r.n > 0").select("item", "words", "size", "r.prefix", "r.place")


def contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Overlap of every document with the benchmark.

    Returns one row for each row of `docs`: doc_id, text_hash (xxhash64 of the text),
    n_words, n_hit (words inside an occurrence of a window), items (ids of items with
    an occurring window, ascending as strings). Documents without words, and all
    documents if there are no items, have no hits; equal rows give equal results.
    """
    corpus = docs.select(F.col(doc_id).alias("doc"), F.xxhash64(F.col(text)).alias("text_hash"), words_of(F.col(text)).alias("w"))
    prefixes = materialize(_with_prefix(benchmark_windows(items, item_id, item_text), corpus))
    # An empty word stands after each document's last and matches one marker, so that documents without a hit are kept.
    marker = prefixes.sparkSession.range(1).select(
        F.lit(None).cast(prefixes.schema["item"].dataType).alias("item"), F.array(F.lit("")).alias("words"), F.lit(0).alias("size"), F.xxhash64(F.lit("")).alias("prefix"), F.lit(0).alias("place")
    )
    parts = _in_blocks(prefixes, "prefix")
    spread = corpus.select("doc", "text_hash", "w", F.size("w").alias("n_words"), F.posexplode(F.concat("w", F.array(F.lit("")))).alias("at", "word"))
    spread = spread.withColumn("key", F.xxhash64("word"))
    start = F.col("at") - F.col("place")
    fits = (start >= 0) & (start + F.col("size") <= F.col("n_words"))
    same = F.when(F.col("size") == 0, F.col("word") == "").otherwise(fits & (F.slice("w", F.greatest(start, F.lit(0)) + 1, F.col("size")) == F.col("words")))
    found = [
        spread.join(F.broadcast(part.unionAll(marker) if i == 0 else part), (F.col("key") == F.col("prefix")) & same)
        .select("doc", "text_hash", "n_words", F.when(F.col("size") > 0, F.struct(start.alias("from"), (start + F.col("size")).alias("to"))).alias("span"), F.col("item"))
        for i, part in enumerate(parts)
    ]
    merged = reduce(DataFrame.unionAll, found).groupBy("doc", "text_hash", "n_words").agg(
        F.sum(F.when(F.col("span").isNull(), 1).otherwise(0)).alias("rows"), F.collect_set("span").alias("spans"), F.collect_set("item").alias("items")
    )
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda t, s: F.struct((t["n"] + F.greatest(s["to"] - F.greatest(s["from"], t["end"]), F.lit(0))).alias("n"), F.greatest(t["end"], s["to"]).alias("end")),
    )
    return merged.select(
        F.col("doc").alias(doc_id), "text_hash", F.col("n_words").cast("long").alias("n_words"), covered["n"].cast("long").alias("n_hit"),
        F.array_sort(F.transform("items", lambda i: i.cast("string"))).alias("items"), F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))).alias("_copy"),
    ).drop("_copy")


def is_contaminated(n_hit: Column, n_words: Column, one_in: int = 20) -> Column:
    """Whether at least one word in `one_in` lies in a benchmark passage."""
    return (n_hit > 0) & (n_hit * one_in >= n_words)
