"""Near-duplicate texts by SetSketch registers of their word shingles.

A register holds the smallest of the shingles' exponentially distributed
hashes on a logarithmic scale, cut to 16 bits. Registers merge by maximum, and
two texts agree in one about as often as their shingle sets overlap. Texts
that agree in a band of registers become candidates, a joint likelihood of the
registers discards the unlikely ones, and full shingle sets confirm the rest.

Texts with one shingle set form a class and are compared once. Within a band's
bucket each class first meets one pivot; later comparisons are only made
between classes that no chain of links joins yet. A large group of copies so
needs about one comparison per class. What is still apart in a large bucket is
compared in blocks, so no link is lost and no group's pairs are written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm import textarrays as ta
from closebook.llm.links import components, saved

BANDS, ROWS = 16, 4
REGISTERS = BANDS * ROWS
# Base of the register scale; ratios of hashes below it are not told apart.
BASE = 1.001
# Up to this size a bucket's open pairs are joined; larger ones are compared in blocks of classes.
SMALL_BUCKET, BLOCK = 16, 512
_SEEDS = ta.mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
# A text's index in its slice takes the upper 12 bits of a sort key.
_HASH_BITS = np.uint64(52)


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, flat, and their number per text.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text with fewer than `size` words has its whole sequence as one shingle.
    """
    data, offsets = ta.utf8(texts)
    _, _, hashes, first = ta.words(data, offsets, fold_case=True)
    count = np.diff(first)
    per_text = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    starts = ta.ranges(first[:-1], per_text)
    owner = np.repeat(np.arange(len(texts)), per_text)
    spans = ta.span_hashes(ta.running_hash(hashes), starts, starts + np.minimum(count, size)[owner])
    keys = np.sort(owner.astype(np.uint64) << _HASH_BITS | spans >> np.uint64(12))
    keys = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
    return keys & np.uint64((1 << 52) - 1), np.bincount((keys >> _HASH_BITS).astype(np.int64), minlength=len(texts))


def registers(values: np.ndarray, count: np.ndarray) -> np.ndarray:
    """SetSketch registers, one row per text; zeros where a text has no shingles."""
    out = np.zeros((len(count), REGISTERS), np.uint16)
    filled = np.flatnonzero(count)
    if len(filled):
        starts = (np.cumsum(count) - count)[filled]
        values = ta.mix(values + np.uint64(1))
        for j, seed in enumerate(_SEEDS):
            least = np.minimum.reduceat(values * seed, starts)
            exponential = -np.log1p(-np.minimum((least.astype(np.float64) + 1) / 2.0**64, 1 - 2.0**-53))
            out[filled, j] = np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)) + 8000, 1, 65535)
    return out


def _set_ids(values: np.ndarray, count: np.ndarray) -> np.ndarray:
    """One number for each set of shingles."""
    sums = np.append(np.uint64(0), np.cumsum(ta.mix(values + np.uint64(7))))
    ends = np.cumsum(count)
    return ta.mix(sums[ends] - sums[ends - count] + count.astype(np.uint64)).view(np.int64)


def sketch_texts(df: DataFrame, text: str = "text", size: int = 5) -> DataFrame:
    """Replace the text by n_shingles, set_id (equal for equal shingle sets), registers and band values."""
    schema = ta.output_schema(df, (text,), n_shingles="long", set_id="long", registers="binary", bands="array<long>")
    kept = schema.names[:-4]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.text_slices(batches, text):
            values, count = shingles(part.column(text), size)
            sketch = registers(values, count)
            band = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(count), 1))
            for row in range(ROWS):
                band = ta.mix(band + sketch[:, row::ROWS].astype(np.uint64))
            columns = [pa.array(count.astype(np.int64)), pa.array(_set_ids(values, count)), pa.array([r.tobytes() for r in sketch], pa.binary())]
            columns.append(ta.list_array(band.ravel().view(np.int64), np.full(len(count), BANDS)))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *columns], schema.names)

    return df.mapInArrow(run, schema)


def _shingle_sets(documents: DataFrame, classes: DataFrame, size: int) -> DataFrame:
    """The full shingle set of each class, from the text of its smallest doc_id: columns id, shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.text_slices(batches):
            values, count = shingles(part.column("text"), size)
            yield pa.RecordBatch.from_arrays([pa.array(_set_ids(values, count)), ta.list_array(values.view(np.int64), count)], ["id", "shingles"])

    # Stored first, so that the join knows how few they are before it moves any text.
    keys = saved(classes.select(F.col("doc_id").alias("_key")).distinct(), "keys")
    wanted = documents.select("doc_id", "text").join(keys, F.col("doc_id").eqNullSafe(F.col("_key")), "left_semi")
    return wanted.select("text").mapInArrow(run, "id long, shingles array<long>").dropDuplicates(["id"])


def _likely(pairs: DataFrame, sketches: DataFrame, least: float) -> DataFrame:
    """Keep the pairs whose most likely similarity is `least` or more.

    Given both set sizes, the likelihood of a similarity follows from how many
    registers are equal, larger and smaller; it is concave, so the sign of its
    slope at `least` tells on which side the maximum lies.
    """
    one = lambda side: sketches.select(F.col("id").alias(side), F.col("n_shingles").alias(f"n{side}"), F.col("registers").alias(f"r{side}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ra, rb = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("ra", "rb"))
            na, nb = (batch.column(c).to_numpy().astype(float) for c in ("na", "nb"))
            only_a, only_b = na - least * nb, nb - least * na
            possible = (only_a >= 0) & (only_b >= 0)
            slope = (ra == rb).sum(1) / least - (ra > rb).sum(1) * nb / np.maximum(only_a, 1e-9) - (ra < rb).sum(1) * na / np.maximum(only_b, 1e-9)
            yield batch.select(["a", "b"]).filter(pa.array(possible & (slope >= 0)))

    return pairs.join(one("a"), "a").join(one("b"), "b").select("a", "b", "na", "nb", "ra", "rb").mapInArrow(run, "a long, b long")


def class_roots(sketches: DataFrame, documents: DataFrame, percent: int, size: int) -> DataFrame:
    """Roots of linked classes (columns item, root), given one sketch per class `id`."""
    rows = sketches.select(F.explode("bands").alias("bucket"), "id")
    shared = rows.groupBy("bucket").agg(F.min("id").alias("pivot"), F.max("id").alias("last")).where("pivot <> last").drop("last")
    members = saved(rows.join(shared, "bucket"), "buckets")
    sketches = saved(sketches.join(members.select("id").distinct(), "id", "left_semi").drop("bands"), "sketches")
    sets = saved(_shingle_sets(documents, sketches, size), "shingles")
    likely_from = max(percent / 100 - 0.25, 0.05)

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Links between classes, checked on their full sets."""
        likely = _likely(pairs, sketches, likely_from)
        full = likely.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), "a")
        full = full.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb")), "b")
        common = full.select("a", "b", F.size(F.array_intersect("sa", "sb")).alias("common"), (F.size("sa") + F.size("sb")).alias("both"))
        return common.where(f"100 * common >= {percent} * (both - common)").select("a", "b")

    # Each class meets one pivot, so most of a group of copies is linked after one comparison each.
    links = saved(confirmed(members.groupBy(F.col("id").alias("a")).agg(F.min("pivot").alias("b")).where("a <> b")), "confirmed")
    roots = components(links).withColumnRenamed("item", "id")
    placed = members.join(roots, "id", "left").select("bucket", "id", F.coalesce("root", "id").alias("root"))
    # Buckets whose classes are not all linked yet; the first root is the pivot's.
    unlinked = placed.groupBy("bucket").agg(F.min(F.struct("id", "root")).alias("first"), F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"))
    unlinked = unlinked.where("low <> high").select("bucket", F.col("first.root").alias("main"), "n")
    placed = saved(placed.join(unlinked, "bucket"), "unlinked")
    few = placed.where(f"n <= {SMALL_BUCKET}").select("bucket", "id", "root")
    other = few.select("bucket", F.col("id").alias("b"), F.col("root").alias("other"))
    pairs = few.withColumnRenamed("id", "a").join(other, "bucket").where("a > b and root <> other").select("a", "b").distinct()
    links = links.union(saved(confirmed(pairs).union(_block_links(placed.where(f"n > {SMALL_BUCKET}"), sets, percent)), "confirmed"))
    return components(links)


def _block_links(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links in large buckets, found block by block.

    Members are dealt into blocks of about BLOCK classes, and every two blocks
    that may hold a missing link are compared as one group: those of the
    pivot's linked group need no comparison with each other. A group gives
    only links that span what it found, not its pairs.
    """
    placed = placed.withColumn("apart", F.col("root") != F.col("main"))
    blocks = placed.groupBy("bucket").agg(*(F.ceil(F.sum(F.col("apart").cast("int") if apart else (~F.col("apart")).cast("int")) / BLOCK).alias(name) for apart, name in ((True, "own"), (False, "rest"))))
    dealt = placed.join(blocks, "bucket").withColumn("at", F.when(F.col("apart"), F.pmod(F.xxhash64("id"), "own")).otherwise(F.col("own") + F.pmod(F.xxhash64("id"), F.greatest("rest", F.lit(1)))))
    partners = F.sequence(F.lit(0).cast("long"), F.when(F.col("apart"), F.col("own") + F.col("rest")).otherwise(F.col("own")) - 1)
    dealt = dealt.select("bucket", "id", "at", F.explode(partners).alias("with"))
    dealt = dealt.select("bucket", F.least("at", "with").alias("i"), F.greatest("at", "with").alias("j"), "id").join(sets, "id")

    def compare(group: pa.Table) -> pa.Table:
        ids = group.column("id").to_numpy()
        flat = group.column("shingles").combine_chunks()
        count = flat.value_lengths().to_numpy()
        found, term = np.unique(flat.flatten().to_numpy(), return_inverse=True)
        row = np.repeat(np.arange(len(ids)), count)
        order = np.argsort(term, kind="stable")
        term, row = term[order], row[order]
        common = np.zeros((len(ids), len(ids)), np.float32)
        for start in range(0, len(found), 4096):  # bounds the memory of long texts
            a, b = np.searchsorted(term, [start, start + 4096])
            held = np.zeros((len(ids), 4096), np.float32)
            held[row[a:b], term[a:b] - start] = 1
            common += held @ held.T
        linked = 100 * common >= percent * (count[:, None] + count[None, :] - common)
        edges, left = [], np.ones(len(ids), bool)
        for first in range(len(ids)):
            if left[first]:
                group_, reach = np.zeros(len(ids), bool), linked[first]
                while (reach & ~group_).any():
                    new = reach & ~group_
                    group_ |= new
                    reach = linked[new].any(0)
                left &= ~group_
                edges += [(ids[first], ids[k]) for k in np.flatnonzero(group_) if k != first]
        return pa.table({"a": pa.array([a for a, _ in edges], pa.int64()), "b": pa.array([b for _, b in edges], pa.int64())})

    return dealt.groupBy("bucket", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """Group documents whose shingle sets overlap by `percent` of their union or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links
    reach, itself included) and kept (whether that is the document's own id),
    one row per input row. Texts without words are linked with nothing, not
    even with each other. Rows that share doc_id and text get equal results;
    a null doc_id is never the smallest, and is kept only where its group has
    no other.
    """
    sketched = saved(sketch_texts(documents.select("doc_id", "text"), size=size), "texts")
    filled = sketched.where("n_shingles > 0")
    classes = filled.groupBy(F.col("set_id").alias("id")).agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"), F.max("registers").alias("registers"), F.max("bands").alias("bands")
    )
    classes = saved(classes, "classes")
    roots = class_roots(classes, documents, percent, size).withColumnRenamed("item", "id")
    placed = saved(classes.select("id", "doc_id").join(roots, "id", "left").select("id", "doc_id", F.coalesce("root", "id").alias("root")), "roots")
    smallest = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = placed.join(smallest, "root").select(F.col("id").alias("set_id"), "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return sketched.join(groups, "set_id", "left").select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
