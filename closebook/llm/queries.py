"""The text operators applied to the stored tables, one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm import bpe, decontamination, hard_negatives, license_scan, line_dedup, near_duplicates, prefix_trie, quality, repeats, shards, token_files, toxicity, url_rules
from closebook.session import scratch_path
from closebook.sources.tables import table_path


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def vocabulary(name: str) -> str:
    """The content of a vocabulary file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with the byte-level vocabulary: token counts and digests."""
    spec = vocabulary("byte_bpe_50k.json")
    encoded = bpe.encode_texts(_read(spark, folder, "documents").select("doc_id", "text"), spec)
    return bpe.digests(bpe.decode_ids(encoded, spec))


def corpus_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as binary token files, read them back, and give each
    document's place, length (with the end id) and checksum."""
    out = scratch_path(spark, "tokens")
    index = token_files.write_token_files(_read(spark, folder, "documents"), vocabulary("word_bpe_49k.json"), out, end_id=1)
    read = token_files.read_token_files(index, out)
    return read.select("doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), token_files.ids_crc32("ids").alias("ids_crc32"))


TOXIC_SCORE = 0.3

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every crawled page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_read(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents in 40 shards of equal row counts by language, source, length and id."""
    text = F.coalesce("text", F.lit(""))
    rows = _read(spark, folder, "documents").select(
        "doc_id", "lang", "source", "n_chars", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = shards.shard_rows(rows, ["lang", "source", "n_chars", "doc_id"], 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and keep those within the usual range of their language and source."""
    measured = quality.measure_texts(_read(spark, folder, "documents").select("doc_id", "lang", "source", "text"))
    path = scratch_path(spark, "quality")  # the texts are read once, for the ranges and the verdicts
    measured.write.parquet(path)
    return quality.judge_quality(spark.read.parquet(path)).drop("lang", "source")


def held_out() -> Column:
    """A fixed quarter of the documents that no model is fitted on."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.Model:
    """Fit on the labelled documents that are not held out."""
    return toxicity.fit(_read(spark, folder, "documents"), _read(spark, folder, "labels").where(~held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity."""
    model = toxicity_model(spark, folder)
    scored = toxicity.score_texts(_read(spark, folder, "documents").select("doc_id", "text"), model)
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose five-word shingles overlap by 85 percent or more."""
    return near_duplicates.near_duplicates(_read(spark, folder, "documents"), percent=85)


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the lines that repeat an earlier line, up to one edit per 20 characters."""
    documents = _read(spark, folder, "documents")
    return line_dedup.count_repeated_lines(documents, line_dedup.repeated_lines(documents))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, copied or reworded."""
    return decontamination.find_leaks(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every 100-byte string that occurs earlier in the corpus, and give the digest of what is left."""
    cleaned = repeats.remove_repeats(_read(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh vector stands under the next label."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _read(spark, folder, "embeddings").select("vec_id", label.alias("label"), "embedding")
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.scan_licenses(_read(spark, folder, "documents"))


def shared_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of first turns, where each conversation shares up to eight turns with the fifth one at or before it."""
    id = F.col("conv_id")
    return prefix_trie.prefix_trie(_read(spark, folder, "conversations"), F.crc32(id.cast("string")) % 9, id - id % 5)
