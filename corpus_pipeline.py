"""From raw documents to packed training sequences, one written stage after another.

Every stage works on all rows that the one before it kept. All but the last return
the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.decontaminate import contamination, is_contaminated
from pluvio.llm.jobs import END_ID, TOKENIZER, held_out, read_texts, toxicity_model
from pluvio.llm.language_crf import UNDETERMINED, has_letter, language_of, learn_languages
from pluvio.llm.near_duplicates import near_duplicates
from pluvio.llm.packing import Limits, pack_documents
from pluvio.llm.toxicity import toxicity
from pluvio.sources.store import Outputs, write_table


def _same_row(found: DataFrame, docs: DataFrame):
    """Join condition between rows of a report on documents and the documents themselves."""
    return docs["doc_id"].eqNullSafe(found["found_id"]) & (F.xxhash64(docs["text"]) == found["found_hash"])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that score below 0.5 for toxicity."""
    return docs.where(toxicity(F.col("text"), toxicity_model(spark, sf_dir)) < 0.5)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents in which a known language can be made out; if none is known, all that have a letter."""
    model = learn_languages(docs.where(~held_out(F.col("doc_id"), 4, 2)), "doc_id", "text", "lang")
    if not model.languages:
        return docs.where(has_letter(F.col("text")))
    return docs.where(language_of(F.col("text"), model)["lang"] != UNDETERMINED)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies: the one with the lowest id."""
    first = near_duplicates(docs).groupBy("class_key").agg(F.min(F.struct("doc_id", "text_hash")).alias("r"))
    row = ["found id", "found hash", "found null"]
    kept = first.select(F.coalesce("r.doc_id", F.lit(0)).alias(row[0]), F.col("r.text_hash").alias(row[1]), F.col("r.doc_id").isNull().alias(row[2]))
    named = docs.withColumns({row[0]: F.coalesce("doc_id", F.lit(0)), row[1]: F.xxhash64("text"), row[2]: F.col("doc_id").isNull()})
    # The join and the removal of repeated rows share one shuffle of the texts.
    return named.join(kept, row, "left_semi").dropDuplicates(row).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents of which less than a twentieth repeats benchmark passages."""
    found = contamination(docs, read_texts(spark, sf_dir, "benchmark")).where(is_contaminated(F.col("n_hit"), F.col("n_words")))
    found = found.select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"))
    return docs.join(found, _same_row(found, docs), "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 4096 tokens."""
    return pack_documents(docs, "doc_id", "text", TOKENIZER, END_ID, Limits())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`; each one's result is written and read again by the next."""
    out = Outputs(spark, sf_dir)
    docs = read_texts(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = out.path(f"corpus_{name}")
        write_table(stage(spark, docs, sf_dir), path)
        docs = spark.read.parquet(path)
    return docs
