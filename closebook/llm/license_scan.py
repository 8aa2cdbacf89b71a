"""License notices in texts, found by votes of word pairs for diagonals.

All pairs of neighbouring words are joined by hash to the places where
templates hold them. A match at word w of a text and place p of a template
votes for the diagonal w - p. A diagonal with votes from all places is a
verbatim copy. Where words were added or left out, the copy goes on along a
neighbouring diagonal, so these are merged, and a span counts if enough of the
template's places are covered.

Only DataFrame functions are used. Texts are read once and never shuffled; what
moves is one narrow row per document and match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# What stands between words, once A-Z is lower-cased.
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that must stand word for word: label, words.
PHRASES = [
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
]

# Notices by which licenses are commonly declared: label, words.
NOTICES = [
    ("agpl-3.0", "licensed under the GNU Affero General Public License, version 3"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc-4.0", "licensed under CC BY-NC 4.0"),
    ("cc-by-sa-4.0", "licensed under CC BY-SA 4.0"),
    ("gpl-2.0", "licensed under the GNU General Public License, version 2"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    ("mit", "released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
]

# Words that may be added or left out between two matches of one copy.
SLACK = 8


def words_of(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, in lower case."""
    # Of all other characters only the Kelvin sign has an ASCII letter as its lower case.
    plain = F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("\u212b"))
    return F.array_remove(F.split(F.lower(plain), BREAK), "")


def _word_pairs(texts: DataFrame, kept: list[str]) -> DataFrame:
    """One row per word and the next: `kept`, at, and two hashes, `key` to find a pair and `sure` to confirm it.

    Each text has one row more, of no words, at -1.
    """
    # What is spread over the rows of a text must be small, or long texts would be copied once a word.
    # No array is empty; the plain form would compute each one again for a filter on its size.
    following = F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))).alias("next")
    none = F.expr("array(named_struct('words', cast(null as string), 'next', cast(null as string)))")
    pairs = texts.select(*kept, "words", following).select(*kept, F.concat(none, F.arrays_zip("words", "next")).alias("word_pairs"))
    rows = pairs.select(*kept, F.posexplode_outer("word_pairs").alias("at", "pair"))
    return rows.select(*kept, (F.col("at") - 1).alias("at"), F.xxhash64("pair.words", "pair.next").alias("key"), F.hash("pair.next", "pair.words").alias("sure"))


def template_pairs(spark: SparkSession, phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    """Word pairs of all templates: template, label, exact, pairs (their number), place, key and sure.

    One row, without a template, stands for the pair of no words.
    """
    rows = [(i, label, text, i < len(phrases)) for i, (label, text) in enumerate([*phrases, *notices])]
    words = spark.createDataFrame([*rows, (None, None, "", None)], "template int, label string, text string, exact boolean").withColumn("words", words_of(F.col("text")))
    pairs = _word_pairs(words.withColumn("pairs", F.expr("nullif(size(words) - 1, -1)")), ["template", "label", "exact", "pairs"]).withColumnRenamed("at", "place")
    return pairs.where("place between 0 and pairs - 1 or template is null")


def scan_licenses(documents: DataFrame, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES, percent: int = 80) -> DataFrame:
    """Places of license phrases and notices in each text.

    Templates have 2 to 64 words. Phrases are found where all their words stand
    one after the other, notices where `percent` of their word pairs do, in
    order and with at most SLACK other words between two of them. Returns one row
    per input row: doc_id, n_words, n_base (places of phrases), first_word and
    last_word (the smallest and largest start of one, in words from 0; else
    null), base_labels and labels (of phrases; of phrases and notices: distinct,
    sorted and comma-joined, or empty) and score (the largest share of a
    template that was found, 0 to 1).

    Null texts count as empty; texts of any length are read whole. Ties and
    repeated rows need no care, as rows are judged one by one, and columns other
    than doc_id and text are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.monotonically_increasing_id().alias("row"), words_of(F.col("text")).alias("words"))
    # The pair of no words always matches and so brings each document to the result without a second read.
    pairs = _word_pairs(texts.withColumn("n_words", F.size("words").cast("long")), ["doc_id", "row", "n_words"])
    votes = pairs.join(F.broadcast(template_pairs(spark, phrases, notices)), ["key", "sure"])
    # The templates are few and short, so all votes of a document fit in one task.
    votes = votes.select("row", "doc_id", "n_words", "template", "label", "exact", "pairs", "place", "at").repartition("row")

    keys = ["row", "doc_id", "n_words", "template", "label", "exact", "pairs"]
    covered = lambda places: F.bit_count(places) / F.col("pairs")
    place = F.expr("shiftleft(1L, place)")
    diagonals = votes.groupBy(*keys, (F.col("at") - F.col("place")).alias("diagonal")).agg(F.bit_or(place).alias("places"), F.min("at").alias("start"), F.max("at").alias("end"))
    by_start = Window.partitionBy("row", "template").orderBy("start", "diagonal")
    apart = (F.col("start") > F.lag("end").over(by_start) + SLACK) | (F.abs(F.col("diagonal") - F.lag("diagonal").over(by_start)) > SLACK)
    merged = diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("span", F.sum("apart").over(by_start))
    copy = F.col("exact") & (covered(F.col("places")) == 1)
    start = F.when(copy, F.col("diagonal"))
    spans = merged.groupBy(*keys, "span").agg(
        F.count(start).alias("n"), F.min(start).alias("first"), F.max(start).alias("last"), F.min("start").alias("start"), F.when(F.col("exact"), F.max(covered(F.col("places")))).otherwise(covered(F.bit_or("places"))).alias("share")
    )
    # Notices share their first words; of those that begin at one word, the most complete counts.
    best = F.max(F.when(~F.col("exact"), F.col("share"))).over(Window.partitionBy("row", "start"))
    spans = spans.withColumn("best", best)
    base = F.when(F.col("n") > 0, F.col("label"))
    found = F.when(~F.col("exact") & (F.col("share") == F.col("best")) & (F.col("share") * 100 >= percent), F.col("label"))
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    return spans.groupBy("row", "doc_id", "n_words").agg(
        F.sum("n").alias("n_base"), F.min("first").cast("long").alias("first_word"), F.max("last").cast("long").alias("last_word"),
        joined(F.collect_set(base)).alias("base_labels"), joined(F.array_union(F.collect_set(base), F.collect_set(found))).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
    ).drop("row")
