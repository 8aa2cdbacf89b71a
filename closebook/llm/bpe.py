"""Byte-level BPE encoding and decoding of text columns.

Texts are cut into pieces as the vocabulary's pattern does, each distinct
piece is merged once per slice, and a worker remembers the pieces it has met.
Merging runs in rounds over the symbols of many pieces in one flat array:
each round finds the lowest-rank pair of every piece by binary search over
the sorted pair keys and joins all its occurrences.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm import textarrays as ta

SPACE, LETTER, NUMBER, OTHER = range(4)
_NO_RANK = np.int64(1) << 40


@functools.cache
def char_classes() -> np.ndarray:
    """The class of every code point: white space, letter, number or other."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    out = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((SPACE, r"\p{White_Space}"), (LETTER, r"\p{L}"), (NUMBER, r"\p{N}")):
        out[[ord(c) for c in regex.findall(pattern, every)]] = kind
    return out


@functools.cache
def char_values(fold_case: bool = False) -> np.ndarray:
    """A random 64-bit value for every code point, to hash text by; A-Z can count as a-z."""
    out = ta.mix(np.arange(1, 0x110001, dtype=np.uint64))
    if fold_case:
        out[65:91] = out[97:123]
    return out


def codes(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """The joined texts, their code points and each text's offsets."""
    joined = "".join(texts)
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=offsets[1:])
    return joined, np.frombuffer(joined.encode("utf-32-le"), np.uint32), offsets


def piece_starts(code: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces start: contractions, then runs of letters, numbers or other
    characters, each with one space before it, then the remaining white space."""
    n = len(code)
    if not n:
        return np.zeros(0, np.int64)
    kind = char_classes()[code]
    first = np.zeros(n + 1, bool)
    first[offsets] = True
    text_start = first.copy()
    first[1:n] |= kind[1:] != kind[:-1]
    runs = np.flatnonzero(first[:n])
    ends = np.append(runs[1:], n)
    run_kind = kind[runs]
    # The last character of white space before other text is a piece of its own,
    # or, if it is a plain space, begins the next piece.
    gap = (run_kind == SPACE) & ~text_start[ends]
    last = ends[gap] - 1
    first[last] = True
    joins = code[last] == 0x20
    first[last[joins] + 1] = False
    # 's 't 'm 'd 're 've 'll: an apostrophe alone, with no space before it.
    alone = (code[runs] == 0x27) & (ends - runs == 1) & first[runs] & ~text_start[ends]
    at = runs[alone]
    if len(at):
        at = at[kind[at + 1] == LETTER]
        padded = np.append(code, [0, 0])
        one, two = padded[at + 1], padded[at + 2]
        two = np.where(text_start[np.minimum(at + 2, n)], 0, two)
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ~short & ((np.isin(one, [ord("r"), ord("v")]) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l"))))
        first[at[short | long] + 1] = False
        first[at[short] + 2] = True
        first[at[long] + 3] = True
    return np.flatnonzero(first[:n])


def cut_at(marks: re.Pattern | None, texts: list[str]) -> tuple[list[str], np.ndarray]:
    """Cut texts at the special tokens that `marks` captures; also the index of each part's text."""
    if marks is None or not any(map(marks.search, texts)):
        return texts, np.arange(len(texts))
    cut = [marks.split(t) for t in texts]
    return [p for c in cut for p in c], np.repeat(np.arange(len(texts)), [len(c) for c in cut])


class PieceCache:
    """Ids of pieces by hash; `encode` gives flat ids and counts for new pieces."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 400_000):
        self.encode, self.limit = encode, limit
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.at = self.count = np.zeros(0, np.int64)
        self.pool = [np.zeros(0, np.int32)]
        self.pooled = 0

    def ids(self, text: str, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of all pieces and each piece's number of ids."""
        if len(self.keys) > self.limit:
            self.clear()
        distinct, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self.keys, distinct)
        known = np.zeros(len(distinct), bool)
        inner = place < len(self.keys)
        known[inner] = self.keys[place[inner]] == distinct[inner]
        if not known.all():
            new = example[~known]
            flat, count = self.encode([text[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist())])
            where = place[~known]
            self.keys = np.insert(self.keys, where, distinct[~known])
            self.at = np.insert(self.at, where, self.pooled + np.cumsum(count) - count)
            self.count = np.insert(self.count, where, count)
            self.pool = [np.concatenate([*self.pool, flat.astype(np.int32)])] if len(self.pool) > 16 else [*self.pool, flat.astype(np.int32)]
            self.pooled += len(flat)
            place = np.searchsorted(self.keys, distinct)
        if len(self.pool) > 1:
            self.pool = [np.concatenate(self.pool)]
        count = self.count[place]
        picked = self.pool[0][ta.ranges(self.at[place], count)]
        begin = np.cumsum(count) - count
        return picked[ta.ranges(begin[which], count[which])], count[which]


class ByteBpe:
    """The tables of a byte-level BPE vocabulary in the tokenizers library's JSON format."""

    def __init__(self, spec: str):
        model = json.loads(spec)
        vocab, merges = model["model"]["vocab"], model["model"]["merges"]
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        names = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
        value = {name: b for b, name in names.items()}
        self.first = np.array([vocab[names[b]] for b in range(256)], np.int64)
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        size = max([*vocab.values(), *self.special.values()]) + 1
        spelled = [b""] * size
        for token, i in vocab.items():
            spelled[i] = bytes(value[c] for c in token)
        for token, i in self.special.items():
            spelled[i] = token.encode()
        self.token_bytes = np.frombuffer(b"".join(spelled), np.uint8)
        self.token_size = np.array([len(t) for t in spelled], np.int64)
        self.token_at = np.cumsum(self.token_size) - self.token_size
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        key = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(key)
        self.key, self.rank = key[order], order.astype(np.int64)
        self.joined = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.cache = PieceCache(self.merge)
        self.marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
        return np.where(self.key[at] == key, self.rank[at], _NO_RANK)

    def merge(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids and counts of the pieces, merged in rounds."""
        raw = [p.encode() for p in pieces]
        size = np.array([len(r) for r in raw], np.int64)
        symbol = self.first[np.frombuffer(b"".join(raw), np.uint8)]
        owner = np.repeat(np.arange(len(raw)), size)
        rank = np.full(len(symbol), _NO_RANK)
        same = owner[1:] == owner[:-1]
        rank[:-1][same] = self.ranks(symbol[:-1][same], symbol[1:][same])
        done_symbol, done_owner = [], []
        while len(symbol):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            count = np.diff(np.append(starts, len(owner)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), count)
            over = lowest == _NO_RANK
            if over.any():
                done_symbol.append(symbol[over])
                done_owner.append(owner[over])
                symbol, owner, rank, lowest = symbol[~over], owner[~over], rank[~over], lowest[~over]
                if not len(symbol):
                    break
            at = np.flatnonzero(rank == lowest)
            # Where occurrences overlap (a run of one symbol), join from the left.
            run = np.flatnonzero(np.append(True, np.diff(at) != 1))
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            symbol[at] = self.joined[rank[at]]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            place = (np.cumsum(keep) - 1)[at]
            symbol, owner, rank = symbol[keep], owner[keep], rank[keep]
            touched = np.zeros(len(symbol) + 1, bool)
            touched[place] = touched[place - 1] = True
            changed = np.flatnonzero(touched[:-1])
            after = np.minimum(changed + 1, len(symbol) - 1)
            whole = (owner[changed] == owner[after]) & (after > changed)
            rank[changed] = np.where(whole, self.ranks(symbol[changed], symbol[after]), _NO_RANK)
        if done_owner:
            symbol, owner = np.concatenate(done_symbol), np.concatenate(done_owner)
            order = np.argsort(owner, kind="stable")
            symbol, owner = symbol[order], owner[order]
        count = np.bincount(owner, minlength=len(raw)).astype(np.int64)
        return symbol, count

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of the texts and each text's number of ids."""
        parts, owner = cut_at(self.marks, texts)
        joined, code, offsets = codes(parts)
        starts = piece_starts(code, offsets)
        marks = np.array([p in self.special for p in parts], bool)
        if marks.any():  # a special token is one piece
            part = np.searchsorted(offsets, starts, "right") - 1
            starts = starts[~marks[part] | (offsets[part] == starts)]
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        ends = np.append(starts[1:], len(code))
        hashes = ta.span_hashes(ta.running_hash(char_values()[code]), starts, ends)
        flat, count = self.cache.ids(joined, hashes, starts, ends)
        part = np.searchsorted(offsets, starts, "right") - 1
        if marks.any():
            special = marks[part]
            flat_start = np.cumsum(count) - count
            keep = np.ones(len(flat), bool)
            keep[ta.ranges(flat_start[special] + 1, count[special] - 1)] = False
            flat[flat_start[special]] = [self.special[parts[p]] for p in part[special]]
            flat, count = flat[keep], np.where(special, 1, count)
        return flat, np.bincount(owner[part], weights=count, minlength=len(texts)).astype(np.int64)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts that consecutive pieces of `ids` spell; broken UTF-8 becomes U+FFFD."""
        size = self.token_size[ids]
        data = self.token_bytes[ta.ranges(self.token_at[ids], size)].tobytes()
        ends = np.append(0, np.cumsum(size))[np.cumsum(counts)].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip([0, *ends], ends)]


@functools.lru_cache(2)
def _tables(vocabulary: str) -> ByteBpe:
    """One set of tables per worker process and vocabulary."""
    return ByteBpe(vocabulary)


def encode_texts(df: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace the text column by its token ids (array of int).

    `vocabulary` is the content of a tokenizers JSON file with a byte-level BPE
    model. A null or empty text has no ids. Other columns are kept; one named
    like the output is replaced.
    """
    schema = ta.output_schema(df, (text,), **{ids: "array<int>"})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _tables(vocabulary)
        for part in ta.text_slices(batches, text):
            flat, count = tables.encode([t or "" for t in part.column(text).to_pylist()])
            yield pa.RecordBatch.from_arrays([*(part.column(n) for n in schema.names[:-1]), ta.list_array(flat, count)], schema.names)

    return df.mapInArrow(run, schema)


def decode_ids(df: DataFrame, vocabulary: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that each row's token ids spell; null ids spell the empty text."""
    schema = ta.output_schema(df, (), **{text: "string"})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _tables(vocabulary)
        for batch in batches:
            for start in range(0, batch.num_rows, 128):
                part = batch.slice(start, 128)
                column = part.column(ids)
                flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                count = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in schema.names[:-1]), pa.array(tables.decode(flat, count), pa.string())], schema.names)

    return df.mapInArrow(run, schema)


def digests(df: DataFrame, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Replace ids and decoded text by their number and SHA-256 digests."""
    return df.select(
        *(F.col(c) for c in df.columns if c not in (ids, decoded)),
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col(ids).cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col(decoded), 256).alias("decoded_sha256"),
    )
