"""Benchmark passages in documents, reworded ones included.

Benchmark items become TF-IDF vectors, with document frequencies counted over
all documents, and a randomised SVD gives them a latent space. Windows of every
document are folded into it, and those that point the way of an item are
candidates. A longest common subsequence of words then decides; where it is
short, as in a paraphrase, the item's answer must also stand in the window.

The benchmark is taken in blocks, so what tasks hold has a fixed bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm import textarrays as ta

# Items per pass over the documents, and words per half window.
BLOCK_ITEMS, HALF_WINDOW = 4000, 32
LATENT = 64
TELLING_WORDS = 12
# Part of an item's weight in rare words that a reworded copy must keep.
TOLD = 0.55
_WORD_BYTES = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
# Words are looked up in a table of this many bits before their full hash is compared.
_TABLE_BITS = np.uint64(22)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of lower-cased words (letters and digits) and the index of each text's first."""
    data, offsets = ta.utf8(texts)
    starts, ends = ta.spans(_WORD_BYTES[data], offsets)
    return ta.span_hashes(ta.running_hash(ta.FOLDED_BYTE_VALUES[data]), starts, ends), np.searchsorted(starts, offsets)


class Vocabulary:
    """Numbers for the benchmark's words; others are -1."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self.maybe = np.zeros(1 << int(_TABLE_BITS), bool)
        self.maybe[self.hashes >> (np.uint64(64) - _TABLE_BITS)] = True

    def numbers(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of known words and their numbers."""
        at = np.flatnonzero(self.maybe[hashes >> (np.uint64(64) - _TABLE_BITS)])
        number = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        known = self.hashes[number] == hashes[at]
        return at[known], number[known]


def document_frequencies(documents: DataFrame, vocabulary: Vocabulary) -> tuple[np.ndarray, int]:
    """In how many documents each benchmark word occurs, and the number of documents."""
    size = len(vocabulary.hashes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, np.int64)
        for part in ta.text_slices(batches):
            hashes, first = _words(part.column("text"))
            at, number = vocabulary.numbers(hashes)
            owner = np.searchsorted(first, at, "right") - 1
            total[:size] += np.bincount(np.unique(owner * size + number) % size, minlength=size)
            total[size] += part.num_rows
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["word", "rows"])

    out = np.zeros(size + 1, np.int64)
    for r in documents.select("text").mapInArrow(run, "word long, rows long").groupBy("word").agg(F.sum("rows").alias("rows")).collect():
        out[r.word] = r.rows
    return out[:size], int(out[size])


def latent_basis(items: DataFrame, vocabulary: Vocabulary, weight: np.ndarray, rank: int = LATENT) -> np.ndarray:
    """Leading right singular vectors (words x rank) of the items' TF-IDF matrix A.

    Tasks sum their rows' part of A'(A X), first for a random X and then for the
    basis of the result, so the matrix is never gathered.
    """
    size = len(weight)

    def product(x: np.ndarray) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(x)
            for part in ta.text_slices(batches):
                hashes, first = _words(part.column("text"))
                at, number = vocabulary.numbers(hashes)
                cuts = np.searchsorted(at, first)
                for a, b in zip(cuts, cuts[1:]):
                    words, times = np.unique(number[a:b], return_counts=True)
                    row = weight[words] * (1 + np.log(np.maximum(times, 1)))
                    total[words] += np.outer(row / max(np.linalg.norm(row), 1e-9), row / max(np.linalg.norm(row), 1e-9) @ x[words])
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

        parts = items.select("text").coalesce(16).mapInArrow(run, "part binary").toLocalIterator()
        return reduce(np.add, (np.frombuffer(r.part, np.float64).reshape(x.shape) for r in parts), np.zeros_like(x))

    rank = min(rank, size)
    basis = np.random.default_rng(0).standard_normal((size, rank))
    for _ in range(3):
        basis, _ = np.linalg.qr(product(basis))
    return basis.astype(np.float32)


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, one machine operation per word of `b`."""
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        if at := places.get(word):
            hit = row & at
            row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, cosine: float = 0.5, copied: float = 0.75, reworded: float = 0.5, answer: str | None = None
) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, share, one row per pair.

    `share` is the part of the item's words that the document has in order,
    within a stretch little longer than the item. From `copied` on it decides
    alone; from `reworded` on the answer must occur there too: four fifths of the
    words of the column `answer`. Without that column the item's own words are
    weighed by their rarity, and words of TOLD of that weight must occur, so
    that common words alone never make a find. Null and empty texts and items
    match nothing; repeated rows count once, and long texts are searched whole.
    """
    columns = ["item_id", "text", *([answer] if answer else [])]
    items = benchmark.select(*columns).where("length(trim(text)) > 0").dropDuplicates(["item_id", "text"])
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    found = [_search(documents, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b), cosine, copied, reworded, answer) for b in range(blocks)]
    return reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(F.max("share").alias("share"))


def _search(documents: DataFrame, items: DataFrame, cosine: float, copied: float, reworded: float, answer: str | None) -> DataFrame:
    held = items.toPandas()  # one block of the benchmark
    key = items.schema["item_id"].dataType.simpleString()
    doc_key = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_key}, item_id {key}, share double"
    hashes, first = _words(pa.array(held["text"], pa.string()))
    if not len(hashes):
        return documents.sparkSession.createDataFrame([], schema)
    vocabulary = Vocabulary(hashes)
    rows, n = document_frequencies(documents, vocabulary)
    weight = np.log((n + 1) / (rows + 1)) + 1e-3
    rarity = weight.copy()
    words = [hashes[a:b].tolist() for a, b in zip(first, first[1:])]
    numbers = [vocabulary.numbers(hashes[a:b])[1] for a, b in zip(first, first[1:])]
    # Only the rarest words of each item point to it; the others weigh nothing.
    telling = np.unique([i for w in numbers for i in sorted(set(w.tolist()), key=lambda i: (-weight[i], i))[:TELLING_WORDS]])
    weight[np.setdiff1d(np.arange(len(weight)), telling)] = 0
    basis = latent_basis(items, vocabulary, weight)
    vectors = np.stack([(weight[w][:, None] * basis[w]).sum(0) for w in numbers])
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    vectors = vectors.astype(np.float32)
    if answer:
        told, cut = _words(pa.array(held[answer], pa.string()))
        answers = [(dict.fromkeys(told[a:b].tolist(), 1.0), 0.8) for a, b in zip(cut, cut[1:])]
    else:
        answers = [(dict(zip(vocabulary.hashes[w].tolist(), rarity[w].tolist())), TOLD) for w in numbers]
    ids = held["item_id"].tolist()
    bags = [np.unique(w, return_counts=True) for w in numbers]
    sizes = np.diff(first)
    scaled = (weight[:, None] * basis).astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.zeros(len(weight), np.int64)
        for part in ta.text_slices(batches):
            hashes, first = _words(part.column("text"))
            known, name = vocabulary.numbers(hashes)
            telling = weight[name] > 0
            at, number = known[telling], name[telling]
            owner = np.searchsorted(first, at, "right") - 1
            # Half windows count from each document's start; a window is two neighbours.
            half = (first[owner] + HALF_WINDOW * owner) // HALF_WINDOW + 1 + (at - first[owner]) // HALF_WINDOW
            cuts = np.flatnonzero(np.diff(half, prepend=-1))
            out: dict[tuple[int, int], float] = {}
            for begin in range(0, len(cuts), 8192):
                chosen = cuts[begin : begin + 8193]  # one more, as the last one's neighbour
                end = cuts[begin + 8193] if begin + 8193 < len(cuts) else len(at)
                sums = np.add.reduceat(scaled[number[chosen[0] : end]], chosen - chosen[0], axis=0)
                window = sums.copy()
                next_ = np.flatnonzero((np.diff(half[chosen]) == 1) & (np.diff(owner[chosen]) == 0))
                window[next_] += sums[next_ + 1]
                both = np.concatenate([sums, window])
                near = both @ vectors.T >= cosine * np.linalg.norm(both, axis=1)[:, None]
                near = near[: len(sums)] | near[len(sums) :]
                k, item = np.nonzero(near)
                order = np.argsort(item, kind="stable")
                item, doc, word = item[order], owner[chosen[k[order]]], at[chosen[k[order]]]
                low = np.maximum(first[doc], word - sizes[item] - HALF_WINDOW)
                high = np.minimum(first[doc + 1], word + sizes[item] + 2 * HALF_WINDOW)
                near_enough = _share_enough_words(item, np.searchsorted(known, low), np.searchsorted(known, high), name, place, bags, reworded * sizes)
                for i in np.flatnonzero(near_enough):
                    pair = int(doc[i]), int(item[i])
                    if out.get(pair, 0) >= 0.999:
                        continue
                    share = _share(words[pair[1]], hashes[low[i] : high[i]].tolist(), answers[pair[1]], copied, reworded)
                    if share:
                        out[pair] = max(share, out.get(pair, 0))
            if out:
                docs = part.column("doc_id").take(pa.array([d for d, _ in out]))
                yield pa.RecordBatch.from_arrays([docs, pa.array([ids[i] for _, i in out]).cast(item_type), pa.array(list(out.values()))], ["doc_id", "item_id", "share"])

    item_type = pa.array(ids).type
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def _share_enough_words(
    item: np.ndarray, begin: np.ndarray, end: np.ndarray, name: np.ndarray, place: np.ndarray, bags: list, needed: np.ndarray
) -> np.ndarray:
    """Which candidates, sorted by item, have `needed` words of their item in any order.

    No common subsequence is longer than that, so the others need no closer
    look. `place` is all zeros and as long as the vocabulary.
    """
    enough = np.zeros(len(item), bool)
    starts = np.flatnonzero(np.diff(item, prepend=-1))
    for a, b in zip(starts, [*starts[1:], len(item)]):
        bag, times = bags[item[a]]
        place[bag] = np.arange(1, len(bag) + 1)
        for i in range(a, b):
            held = np.bincount(place[name[begin[i] : end[i]]], minlength=len(bag) + 1)[1:]
            enough[i] = np.minimum(held, times).sum() >= needed[item[a]]
        place[bag] = 0
    return enough


def _share(item: list[int], near: list[int], answer: tuple[dict[int, float], float], copied: float, reworded: float) -> float:
    """The item's share found in order in the best stretch of `near`; 0 if it does not decide.

    `answer` holds the weights of the words that a reworded copy keeps, and the part of them it needs.
    """
    weights, part = answer
    needed = part * sum(weights.values())
    size, best = len(item), 0.0
    room = size + max(2, size // 4)
    if common_subsequence(item, near) < reworded * size:
        return 0.0
    for start in range(0, max(1, len(near) - size + 1), max(1, size // 8)):
        stretch = near[start : start + room]
        share = common_subsequence(item, stretch) / size
        if share > best and (share >= copied or share >= reworded and sum(weights[w] for w in weights.keys() & set(stretch)) >= needed):
            best = share
    return best
