"""From raw documents to token ids, in five stages.

Toxic documents go first; then repeated lines, near duplicates and documents
with benchmark passages are removed, and what remains is tokenized. Each stage
takes (spark, documents, folder of tables) and sees only what the stage before
it kept. Rows that share doc_id and text count as one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm import bpe, decontamination, line_dedup, near_duplicates, toxicity
from closebook.llm.links import saved
from closebook.llm.queries import TOXIC_SCORE, held_out, vocabulary
from closebook.sources.tables import table_path


def _document() -> Column:
    """Identifies a document even where ids are missing or used twice."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_id"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).where(~held_out())
    scored = toxicity.score_texts(docs, toxicity.fit(docs, labels), score="_toxicity", keep_text=True)
    return scored.where(F.col("_toxicity") < TOXIC_SCORE).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier line of any document, up to one edit per 20 characters."""
    return line_dedup.drop_repeated_lines(docs, line_dedup.repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its five-word shingles."""
    groups = near_duplicates.near_duplicates(docs.select(_document().alias("doc_id"), "text"), percent=80)
    kept = groups.where("kept").select(F.col("doc_id").alias("_document"))
    return docs.withColumn("_document", _document()).join(kept.distinct(), "_document").dropDuplicates(["_document"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item, copied or reworded."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    leaks = decontamination.find_leaks(docs.select(_document().alias("doc_id"), "text"), benchmark)
    found = leaks.select(F.col("doc_id").alias("_document")).distinct()
    return docs.withColumn("_document", _document()).join(found, "_document", "left_anti").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether decoding them gives the text back."""
    spec = vocabulary("byte_bpe_50k.json")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    decoded = bpe.decode_ids(bpe.encode_texts(docs.select("doc_id", "text", digest.alias("digest")), spec), spec)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", (F.sha2("decoded", 256) == F.col("digest")).alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written and read again by the next."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
