"""Token ids of a corpus in flat binary files, and reading them back.

Documents are range-partitioned by their key. Every task writes one file of
unsigned integers (16 bits where the vocabulary allows, else 32) and one file
of 64-bit document offsets; an index table, committed by Spark, lists where
each document lies. A document's position in the whole corpus is its offset
plus the tokens of all earlier partitions, a prefix sum over one row per file.

A task that runs again writes new files, and the index names only those of
the task that was committed, so a lost executor leaves no gap and no double.
"""

from __future__ import annotations

import functools
import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closebook.llm import textarrays as ta
from closebook.llm.bpe import SPACE, PieceCache, char_classes, char_values, codes, cut_at

_JOINED_WORDS = 2000


class WordTokenizer:
    """A tokenizers-library vocabulary that drops white space and marks word ends.

    Such a vocabulary never merges across white space or between letters and
    punctuation, so each distinct word is encoded by the library once.
    """

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a process per core
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.library = Tokenizer.from_str(spec)
        self.library.no_truncation()
        self.library.no_padding()
        # The same vocabulary for lower-case ASCII words, which need no cleaning.
        self.plain = Tokenizer.from_str(self.library.to_str())
        self.plain.normalizer, self.plain.pre_tokenizer = normalizers.Sequence([]), pre_tokenizers.WhitespaceSplit()
        spec = json.loads(spec)
        marks = [t["content"] for t in spec["added_tokens"]]
        self.special = frozenset(marks)
        self.marks = re.compile("(" + "|".join(map(re.escape, marks)) + ")") if marks else None
        self.word_end = np.zeros(self.library.get_vocab_size() + 1, bool)
        self.word_end[[i for t, i in spec["model"]["vocab"].items() if t.endswith(spec["model"]["end_of_word_suffix"])]] = True
        self.cache = PieceCache(self.encode_words)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and counts of distinct words. Plain words go to the library many at
        a time, as the word ends in the result tell them apart."""
        plain = np.array([w.isascii() and w.isalpha() for w in words], bool)
        lines = [words[i] for i in np.flatnonzero(plain)]
        lines = [" ".join(lines[i : i + _JOINED_WORDS]).lower() for i in range(0, len(lines), _JOINED_WORDS)]
        got = self.plain.encode_batch_fast(lines, add_special_tokens=False)
        first = np.array([i for e in got for i in e.ids], np.int64)
        ends = np.flatnonzero(self.word_end[first]) + 1
        got = [e.ids for e in self.library.encode_batch_fast([words[i] for i in np.flatnonzero(~plain)], add_special_tokens=False)]
        count = np.zeros(len(words), np.int64)
        count[plain] = np.diff(ends, prepend=0)
        count[~plain] = [len(g) for g in got]
        flat = np.empty(int(count.sum()), np.int64)
        by_word = np.repeat(plain, count)
        flat[by_word] = first
        flat[~by_word] = [i for g in got for i in g]
        return flat, count

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of the texts and each text's number of ids."""
        parts, owner = cut_at(self.marks, texts)
        joined, code, offsets = codes(parts)
        kind = char_classes()[code]
        visible = kind != SPACE
        first = np.zeros(len(code) + 1, bool)
        first[offsets] = True
        text_start = first[:-1].copy()
        # Before a plain character, where the class changes; apostrophes may
        # begin a contraction, and later code points may change in normalization.
        plain = (code < 0x80) & (code != 0x27)
        settled = (code < 0x130) & (code != 0x27)
        first[1:-1] |= (kind[1:] != kind[:-1]) & ((plain[1:] & settled[:-1]) | ~visible[1:] | ~visible[:-1])
        special = np.array([p in self.special for p in parts], bool)
        for p in np.flatnonzero(special):
            first[offsets[p] + 1 : offsets[p + 1]] = False
        starts = np.flatnonzero(first)
        starts, ends = starts[:-1], starts[1:]
        starts, ends = (x[visible[starts]] for x in (starts, ends))
        if not len(starts):
            return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
        hashes = ta.span_hashes(ta.running_hash(char_values(fold_case=True)[code]), starts, ends)
        flat, count = self.cache.ids(joined, hashes, starts, ends)
        part = np.searchsorted(np.flatnonzero(text_start), starts, "right") - 1
        filled = np.flatnonzero(np.diff(offsets) > 0)
        return flat, np.bincount(owner[filled[part]], weights=count, minlength=len(texts)).astype(np.int64)


@functools.lru_cache(2)
def _tokenizer(vocabulary: str) -> WordTokenizer:
    """One tokenizer, with the words it has met, per worker process and vocabulary."""
    return WordTokenizer(vocabulary)


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder)) if ":/" in folder else (fs.LocalFileSystem(), folder)


def write_token_files(df: DataFrame, vocabulary: str, folder: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, append `end_id`, and write ids in ascending key order.

    `vocabulary` is the content of a tokenizers JSON file, `folder` a new
    folder that all executors reach. Returns the index, one row per document:
    key, part (file number in key order), file, row (in the file), n_tokens.
    Null and empty texts hold the end id alone; null keys come first; rows that
    share a key follow each other in the order of their texts' hashes.
    """
    size = max([end_id, *(t["id"] for t in json.loads(vocabulary)["added_tokens"]), *json.loads(vocabulary)["model"]["vocab"].values()]) + 1
    width = np.dtype("<u2" if size <= 1 << 16 else "<u4")
    tie = F.xxhash64(text)
    ordered = df.select(key, text).repartitionByRange(key, tie).sortWithinPartitions(key, tie).withColumn("part", F.spark_partition_id())
    schema = ta.output_schema(ordered.select(key), (), part="int", file="string", row="int", n_tokens="long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, (store, path) = _tokenizer(vocabulary), _store(folder)
        name, offsets, row = f"tokens-{uuid.uuid4().hex}", [np.zeros(1, np.int64)], 0
        out = None
        for part in ta.text_slices(batches, text):
            if out is None:
                store.create_dir(path, recursive=True)
                out = store.open_output_stream(f"{path}/{name}.bin")
            flat, count = tokenizer.encode([t or "" for t in part.column(text).to_pylist()])
            ends = np.cumsum(count)
            out.write(np.insert(flat, ends, end_id).astype(width).tobytes())
            count = count + 1
            offsets.append(offsets[-1][-1] + np.cumsum(count))
            rows = np.arange(row, row := row + len(count), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([part.column(key), part.column("part"), pa.array([name] * len(count)), pa.array(rows), pa.array(count)], schema.names)
        if out is not None:
            out.close()
            with store.open_output_stream(f"{path}/{name}.{width.name}.offsets") as f:
                f.write(np.concatenate(offsets).astype("<i8").tobytes())

    index = f"{folder}/index"
    ordered.mapInArrow(run, schema).write.parquet(index)
    return df.sparkSession.read.parquet(index)


def with_starts(index: DataFrame) -> DataFrame:
    """Add `base`, the tokens in all earlier files, from a prefix sum over the files."""
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return index.join(files.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base")), "part")


def read_token_files(index: DataFrame, folder: str, key: str = "doc_id") -> DataFrame:
    """Read the files back: key, start (of the document in the whole corpus), ids.

    Files on a local or mounted disk are memory-mapped, others are read by range.
    """
    schema = ta.output_schema(index.select(key), (), start="long", ids="array<int>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        opener = store.open_input_file if not isinstance(store, fs.LocalFileSystem) else lambda p: pa.memory_map(p)
        width = {re.split(r"[/.]", f.path)[-3]: np.dtype(f.path.split(".")[-2]) for f in store.get_file_info(fs.FileSelector(path)) if f.path.endswith(".offsets")}
        for batch in batches:
            files = np.array(batch.column("file").to_pylist())
            edges = np.flatnonzero(np.append(True, files[1:] != files[:-1])) if len(files) else []
            for a, b in zip(edges, [*edges[1:], len(files)]):
                kind = width[files[a]]
                with opener(f"{path}/{files[a]}.{kind.name}.offsets") as f:
                    offsets = np.frombuffer(f.read(), "<i8")
                with opener(f"{path}/{files[a]}.bin") as tokens:
                    for start in range(a, b, 512):
                        part = batch.slice(start, min(512, b - start))
                        row = part.column("row").to_numpy()
                        begin, end = offsets[row], offsets[row + 1]
                        got = [np.frombuffer(tokens.read_at((z - y) * kind.itemsize, y * kind.itemsize), kind) for y, z in zip(begin.tolist(), end.tolist())]
                        ids = ta.list_array(np.concatenate(got).astype(np.int32), end - begin)
                        yield pa.RecordBatch.from_arrays([part.column(key), pa.array(part.column("base").to_numpy() + begin), ids], schema.names)

    return with_starts(index).select(key, "file", "row", "base").mapInArrow(run, schema)


@F.pandas_udf(T.LongType())
def ids_crc32(ids: pd.Series) -> pd.Series:
    """CRC-32 of token ids as little-endian unsigned 32-bit integers."""
    return ids.map(lambda x: zlib.crc32(np.asarray(x).astype("<u4").tobytes()))
