"""Hard negatives for contrastive training, by exact integer inner products.

Anchors are taken in blocks of bounded size, and every block is scored against
all rows. Tasks multiply tiles of int64 vectors by Strassen's recursion and keep
a heap per anchor: first of its best rows with the same label, its positives,
then, for each positive, of the best rows with other labels within a window of
scores below it. Heaps of different tiles and tasks merge, so no task holds more
than one tile of scores, and no list of pairs is ever written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.session import scratch_path

# Side up to which tiles are multiplied directly.
LEAF = 32
# Anchors that are sent to the executors at once, and the sides of a tile of scores.
BLOCK, ANCHORS, ROWS = 8192, 1024, 2048
FOUND = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices by Strassen's seven products of halves.

    Odd sides get a row or column of zeros. Sums wrap around at 64 bits, so the
    result is exact wherever its own values fit, whatever the sums between.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        x, y = a.astype(np.float64), b.astype(np.float64)
        # Below 2^53 the faster floating-point product is exact as well.
        exact = a.size and b.size and np.abs(x).max() * np.abs(y).max() * k < 2.0**53
        return (x @ y).astype(np.int64) if exact else a @ b
    a, b = np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2)))
    i, j, l = (m + 1) // 2, (k + 1) // 2, (n + 1) // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    p1 = multiply(a11 + a22, b11 + b22)
    p2 = multiply(a21 + a22, b11)
    p3 = multiply(a11, b12 - b22)
    p4 = multiply(a22, b21 - b11)
    p5 = multiply(a11 + a12, b22)
    p6 = multiply(a21 - a11, b11 + b12)
    p7 = multiply(a12 - a22, b21 + b22)
    out = np.empty((2 * i, 2 * l), np.int64)
    out[:i, :l], out[:i, l:] = p1 + p4 - p5 + p7, p3 + p5
    out[i:, :l], out[i:, l:] = p2 + p4, p1 - p2 + p3 + p6
    return out[:m, :n]


class Heaps:
    """The `size` best (score, id) of each group: high scores first, then small ids."""

    def __init__(self, groups: int, size: int):
        self.size = size
        self.group, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        # A group's worst kept score, once it has enough.
        self.floor = np.full(groups, np.iinfo(np.int64).min)

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(group):
            return
        group, score, ids = (np.concatenate(x) for x in ((self.group, group), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, ~score, group))
        group, score, ids = group[order], score[order], ids[order]
        new = np.append(True, (group[1:] != group[:-1]) | (score[1:] != score[:-1]) | (ids[1:] != ids[:-1]))
        group, score, ids = group[new], score[new], ids[new]
        rank = np.arange(len(group)) - np.searchsorted(group, group)
        last, kept = rank == self.size - 1, rank < self.size
        self.floor[group[last]] = score[last]
        self.group, self.score, self.id = group[kept], score[kept], ids[kept]


def whole_vectors(vectors: pa.Array, scale: int) -> np.ndarray:
    """One row of floor(scale * component) per vector; shorter vectors end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    count = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    out = np.zeros((len(count), int(count.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < count[:, None]] = np.clip(values, -(2.0**62), 2.0**62).astype(np.int64)
    return out


def _tiles(batches: Iterator[pa.RecordBatch], anchors: np.ndarray, scale: int) -> Iterator[tuple]:
    """Scores of tiles of anchors against tiles of rows: first anchor, scores, and the rows' ids and labels."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            rows = whole_vectors(part.column("vector"), scale)
            ids, labels = (part.column(c).to_numpy() for c in ("id", "label"))
            width = min(rows.shape[1], anchors.shape[1])
            for first in range(0, len(anchors), ANCHORS):
                yield first, multiply(anchors[first : first + ANCHORS, :width], rows[:, :width].T), ids, labels


def _best(found: DataFrame, keys: list[str], score: str, id: str, size: int) -> DataFrame:
    """Merge the tasks' heaps; only `size` rows of a key leave each task."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), id)
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def _blocks(anchors: DataFrame) -> Iterator[pa.Table]:
    """The anchors in order of their ids, BLOCK at a time."""
    block = anchors.orderBy("id").limit(BLOCK).toArrow()
    while block.num_rows:
        yield block
        block = anchors.where(F.col("id") > block.column("id")[-1].as_py()).orderBy("id").limit(BLOCK).toArrow()


def _positives(rows: DataFrame, anchors: tuple, size: int, scale: int) -> pa.Table:
    """The best `size` other rows of each anchor's label: anchor (its index), id, score, rank."""
    sent = rows.sparkSession.sparkContext.broadcast(anchors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors = sent.value
        heaps = Heaps(len(ids), size)
        for first, scores, row_ids, row_labels in _tiles(batches, vectors, scale):
            part = slice(first, first + len(scores))
            fits = (labels[part, None] == row_labels) & (ids[part, None] != row_ids) & (scores >= heaps.floor[part, None])
            a, r = np.nonzero(fits)
            heaps.add(first + a, scores[a, r], row_ids[r])
        yield pa.RecordBatch.from_arrays([pa.array(heaps.group), pa.array(heaps.id), pa.array(heaps.score)], ["anchor", "id", "score"])

    best = _best(rows.mapInArrow(run, "anchor long, id long, score long"), ["anchor"], "score", "id", size).toArrow()
    sent.destroy()
    return best


def _negatives(rows: DataFrame, anchors: tuple, positives: pa.Table, size: int, percent: int, scale: int) -> DataFrame:
    """For each positive, the best `size` rows of other labels that score `percent` to 100 percent of it."""
    anchor, positive, score, rank = (positives.column(c).to_numpy() for c in ("anchor", "id", "score", "rank"))
    # One row per rank; an anchor with fewer positives has an empty window there.
    shape = int(rank.max(initial=0)), len(anchors[0])
    low, high, chosen = np.ones(shape, np.int64), np.zeros(shape, np.int64), np.zeros(shape, np.int64)
    at = rank - 1, anchor
    # The least whole score of `percent` or more, without leaving 64 bits on the way.
    low[at] = score - (100 - percent) * (score // 100) - (100 - percent) * (score % 100) // 100
    high[at], chosen[at] = score, positive
    sent = rows.sparkSession.sparkContext.broadcast((*anchors, low, high, chosen))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors, low, high, chosen = sent.value
        heaps = [Heaps(len(ids), size) for _ in low]
        for first, scores, row_ids, row_labels in _tiles(batches, vectors, scale):
            part = slice(first, first + len(scores))
            other = labels[part, None] != row_labels
            for k, heap in enumerate(heaps):
                a, r = np.nonzero(other & (scores <= high[k, part, None]) & (scores >= np.maximum(low[k, part], heap.floor[part])[:, None]))
                heap.add(first + a, scores[a, r], row_ids[r])
        for k, heap in enumerate(heaps):
            columns = [ids[heap.group], chosen[k, heap.group], high[k, heap.group], heap.id, heap.score]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return _best(rows.mapInArrow(run, FOUND), ["anchor_id", "positive_id"], "negative_score", "negative_id", size)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256,
    id: str = "vec_id", label: str = "label", vector: str = "embedding",
) -> DataFrame:
    """For each anchor and positive, the hardest rows of other labels.

    A score is the inner product of vectors whose components x count as
    floor(scale * x). An anchor's positives are its `positives` best other rows
    of the same label; a positive's negatives are the `negatives` best rows of
    other labels that score at most as high, and at least `percent` of it. High
    scores come first, then small ids. Returns anchor_id, positive_id, rank
    (from 1), negative_id, positive_score and negative_score.

    Rows take no part if their id, label, vector or a component is null, or a
    component isn't finite. A vector counts as ending in zeros where another is
    longer. Rows that repeat an id and a score count once; of several anchors
    with one id, the first by label and vector counts. Scores must fit into 64
    bits. An empty table gives an empty result.
    """
    broken = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = F.col(id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & ~F.exists(vector, broken)
    rows = vectors.where(usable).select(F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"), is_anchor.alias("is_anchor"))
    path = scratch_path(vectors.sparkSession, "anchors")
    first = F.min(F.struct("label", "vector")).alias("first")
    rows.where("is_anchor").groupBy("id").agg(first).select("id", "first.*").write.parquet(path)
    rows = rows.drop("is_anchor")
    found = scratch_path(vectors.sparkSession, "negatives")
    vectors.sparkSession.createDataFrame([], FOUND + ", rank int").write.parquet(found)
    for block in _blocks(vectors.sparkSession.read.parquet(path)):
        anchors = (block.column("id").to_numpy(), block.column("label").to_numpy(), whole_vectors(block.column("vector"), scale))
        best = _positives(rows, anchors, positives, scale)
        if best.num_rows:
            _negatives(rows, anchors, best, negatives, percent, scale).write.mode("append").parquet(found)
    out = vectors.sparkSession.read.schema(FOUND + ", rank int").parquet(found)
    return out.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
