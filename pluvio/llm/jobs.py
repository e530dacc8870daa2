"""Jobs over a folder of text tables: `documents`, `labels`, `benchmark`, `pages` and `embeddings`.

Each takes (spark, data_dir) and returns one table over all rows of its input.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.decontaminate import contamination, is_contaminated
from pluvio.llm.embedding_links import embedding_links
from pluvio.llm.html_text import page_text
from pluvio.llm.language_crf import language_of, learn_languages
from pluvio.llm.near_duplicates import near_duplicates
from pluvio.llm.packing import Limits, ids_crc32, pack_documents
from pluvio.llm.quality import learn_quality, quality, statistics_of
from pluvio.llm.sharding import number_in_shards, rendezvous_shard
from pluvio.llm.toxicity import ToxicityModel, learn_toxicity, toxicity
from pluvio.llm.url_rules import host_of, matching_rule, path_of
from pluvio.sources.store import materialize

N_SHARDS = 40
TOKENIZER = "$TOKENIZER_DIR/word_bpe_49k.json"
END_ID = 2
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir.rstrip("/"), f"{name}.parquet"))


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document is kept from training: its id, as text, falls into `part` of `parts` by CRC-32."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document on one of 40 equal shards by its id, and show where it would go with 41."""
    docs = read_texts(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    light = docs.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1.0] * N_SHARDS).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (N_SHARDS + 1)).alias("grown_shard"),
    )
    return number_in_shards(light).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark passages, and from which items."""
    found = contamination(read_texts(spark, data_dir, "documents"), read_texts(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Learn toxicity from the labelled documents that are not held out."""
    labels = read_texts(spark, data_dir, "labels").where(~held_out(F.col("doc_id"), 5, 0)).select("doc_id", "toxic")
    return learn_toxicity(read_texts(spark, data_dir, "documents").select("doc_id", "text").join(labels, "doc_id"), "doc_id", "text", "toxic")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    scored = read_texts(spark, data_dir, "documents").select("doc_id", toxicity(F.col("text"), toxicity_model(spark, data_dir)).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality; 0.7 or more counts as good."""
    measured = materialize(read_texts(spark, data_dir, "documents").select("doc_id", statistics_of(F.col("text")).alias("statistics")))
    labels = read_texts(spark, data_dir, "labels").where(~held_out(F.col("doc_id"), 4, 2)).select("doc_id", "quality")
    model = learn_quality(measured.join(labels, "doc_id"), "statistics", "quality")
    scored = measured.select("doc_id", quality(F.col("statistics"), model).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 4096 tokens."""
    pieces = pack_documents(read_texts(spark, data_dir, "documents"), "doc_id", "text", TOKENIZER, END_ID, Limits())
    return pieces.select("doc_id", "start", "length", ids_crc32(F.col("ids")).alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near copies and number of links of every document."""
    return near_duplicates(read_texts(spark, data_dir, "documents")).select("doc_id", "class_id", "text_class", "n_links")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the longest rule that fits its URL; without one it is allowed."""
    pages = read_texts(spark, data_dir, "pages").select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = pages.withColumn("rule", matching_rule(F.col("host"), F.col("path"), list(URL_RULES)))
    verdict = F.create_map(*[F.lit(x) for pair in URL_RULES.items() for x in pair])[F.col("rule")]
    return judged.withColumn("verdict", F.coalesce(verdict, F.lit("allow")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return read_texts(spark, data_dir, "pages").select("page_id", "url", page_text(F.col("html")).alias("text"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document."""
    docs = read_texts(spark, data_dir, "documents")
    model = learn_languages(docs.where(~held_out(F.col("doc_id"), 4, 2)), "doc_id", "text", "lang")
    judged = docs.select("doc_id", language_of(F.col("text"), model).alias("judged"))
    return judged.select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), F.col("judged.lang").alias("lang_pred"), "judged.score")


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors with a cosine of 0.95 or more: links and component of each, and which one of a component to keep."""
    return embedding_links(read_texts(spark, data_dir, "embeddings"))
