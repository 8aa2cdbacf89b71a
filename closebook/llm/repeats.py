"""Removal of long repeated byte strings, keeping the first occurrence.

A byte goes when a string of LENGTH bytes that covers it also starts earlier in
the corpus. Every window of that length has a smallest hashed k-gram; windows
with one such anchor lie in runs, and equal windows always lie in runs with
equal anchors. So only runs that share an anchor are brought together:

- runs of equal content repeat as a whole, and all but the first are removed;
- runs of different content are joined to one text in corpus order, its
  suffixes are sorted, and the longest-previous-factor rule is applied: the
  previous smaller position in suffix order tells whether a suffix begins with
  a string that already began earlier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm import textarrays as ta
from closebook.llm.links import saved

GRAM = 24
# Runs that are sorted together hold about this many bytes; one anchor's runs stay together.
SORT_BYTES = 8 << 20


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor.

    Gives for each run its text, start in the data, windows, anchor, content
    hash, and whether the anchor stands in the run twice: only then can a run
    repeat itself, as equal windows hold the anchor at the same offset.
    """
    empty = np.zeros(0, np.int64)
    if len(data) < length:
        return empty, empty, empty, empty.view(np.uint64), empty.view(np.uint64), empty.astype(bool)
    running = ta.running_hash(ta.BYTE_VALUES[data])
    at = np.arange(len(data) - GRAM + 1)
    least = grams = ta.span_hashes(running, at, at + GRAM)
    reach, wanted = 1, length - GRAM + 1
    while reach < wanted:  # least k-gram of `reach` neighbours, doubled until it spans a window
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
    starts = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])))
    ends = np.append(starts[1:], len(least))
    text = owner[starts]
    ends = np.minimum(ends, offsets[text + 1] - length + 1)  # windows end within their text
    whole = ends > starts
    starts, ends, text = starts[whole], ends[whole], text[whole]
    anchor = least[starts]
    return text, starts, ends - starts, anchor, ta.span_hashes(running, starts, ends + length - 1), _twice(grams, anchor, starts, ends - 1 + wanted)


def _twice(grams: np.ndarray, anchor: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each anchor is found at least twice among the grams from its start to its end."""
    if not len(anchor):
        return np.zeros(0, bool)
    # A table of low bits rules out most grams that are no anchor before the exact search.
    mask = np.uint64((1 << (16 * len(anchor)).bit_length()) - 1)
    known = np.zeros(int(mask) + 1, bool)
    known[anchor & mask] = True
    at = np.flatnonzero(known[grams & mask])
    values, kind = np.unique(grams[at], return_inverse=True)
    places = np.sort(kind * (len(grams) + 1) + at)  # by gram, then position
    base = np.searchsorted(values, anchor) * (len(grams) + 1)
    second = np.searchsorted(places, base + starts) + 1
    return np.append(places, np.iinfo(np.int64).max)[second] < base + ends


def earlier_matches(data: np.ndarray, length: int, places: np.ndarray) -> np.ndarray:
    """Which of the ascending `places` begin with `length` bytes that also begin at an earlier one.

    Suffixes are ranked by 8, 16, 32, ... bytes, each rank pair giving the next,
    and last by `length` bytes through two overlapping ranks. In that order,
    with equal ones by position, the neighbour before is the previous smaller
    position, and the common prefix with it is long enough where ranks agree.
    """
    out = np.zeros(len(places), bool)
    if not len(places):
        return out
    padded = np.append(data, np.zeros(8, np.uint8))
    rank = np.zeros(len(data), np.uint64)
    for i in range(8):
        rank = rank << np.uint64(8) | padded[i : i + len(data)]
    size = 8
    rank = np.unique(rank, return_inverse=True)[1]
    while size < length:
        step = min(size, length - size)
        pair = rank[:-step] * len(data) + rank[step:]
        rank = np.unique(pair, return_inverse=True)[1]
        size += step
    rank = rank[places]
    order = np.argsort(rank, kind="stable")
    out[order[1:]] = rank[order[1:]] == rank[order[:-1]]
    return out


_RUN = ("doc_id", "text_id", "start", "windows")


def _runs(documents: DataFrame, length: int) -> DataFrame:
    """Anchored runs of all texts; of equal runs in a slice only the first is compared further."""
    key = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.text_slices(batches):
            part = part.take(pc.sort_indices(pa.table({"d": part.column("doc_id"), "t": part.column("text_id")}), [("d", "ascending"), ("t", "ascending")], null_placement="at_start"))
            data, offsets = ta.utf8(part.column("text"))
            text, start, windows, anchor, content, loops = anchored_runs(data, offsets, length)
            order = np.lexsort((start, content, anchor))
            again = np.zeros(len(order), bool)
            again[order[1:]] = (anchor[order[1:]] == anchor[order[:-1]]) & (content[order[1:]] == content[order[:-1]])
            columns = [part.column("doc_id").take(pa.array(text)), part.column("text_id").take(pa.array(text)), pa.array((start - offsets[text]).astype(np.int32)), pa.array(windows.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(loops), pa.array(again)], [*_RUN, "anchor", "content", "loops", "again"])

    return documents.mapInArrow(run, f"doc_id {key}, text_id int, start int, windows int, anchor long, content long, loops boolean, again boolean")


def _compare_contents(runs: DataFrame) -> DataFrame:
    """Keep runs whose anchor occurs again: `again` where an earlier run is equal, else its content is yet to compare."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if rows is None or not rows.num_rows:
            return
        anchor, content, loops = (rows.column(c).to_numpy() for c in ("anchor", "content", "loops"))
        order = np.argsort(anchor, kind="stable")
        first = np.append(True, anchor[order[1:]] != anchor[order[:-1]])
        shared = order[~(first & np.append(first[1:], True)) | loops[order]]
        rows, anchor, content, loops = rows.take(pa.array(shared)), anchor[shared], content[shared], loops[shared]
        order = pc.sort_indices(rows, [(c, "ascending") for c in ("anchor", "content", "doc_id", "text_id", "start")], null_placement="at_start").to_numpy()
        anchor, content, loops = anchor[order], content[order], loops[order]
        again = np.append(False, (anchor[1:] == anchor[:-1]) & (content[1:] == content[:-1]))[: len(order)]
        group = np.cumsum(np.append(True, anchor[1:] != anchor[:-1])[: len(order)]) - 1
        several = np.bincount(group[~again], weights=1 + loops[~again], minlength=1)[group] > 1
        rows = rows.take(pa.array(order)).select([*_RUN, "anchor"]).append_column("again", pa.array(again))
        yield from rows.filter(pa.array(again | several)).to_batches(max_chunksize=50_000)

    schema = ta.output_schema(runs.select(*_RUN, "anchor"), (), again="boolean")
    return runs.select(*_RUN, "anchor", "content", "loops").repartition("anchor").mapInArrow(run, schema)


def _match_runs(texts: DataFrame, length: int) -> DataFrame:
    """Windows of runs with one anchor that begin earlier in another run."""

    def matches(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        rows = rows.take(pc.sort_indices(rows, [(c, "ascending") for c in ("doc_id", "text_id", "start")], null_placement="at_start"))
        body = rows.column("body").combine_chunks()
        data, offsets = ta.utf8(body.cast(pa.large_binary()).view(pa.large_string()))
        places = ta.ranges(offsets[:-1], rows.column("windows").to_numpy().astype(np.int64))
        found = np.zeros(len(data), bool)
        found[places[earlier_matches(data, length, places)]] = True
        begin, end = ta.spans(found, offsets)
        owner = np.searchsorted(offsets, begin, "right") - 1
        picked = rows.select(["doc_id", "text_id"]).take(pa.array(owner))
        start = rows.column("start").to_numpy()[owner] + begin - offsets[owner]
        out = picked.append_column("start", pa.array(start.astype(np.int32))).append_column("windows", pa.array((end - begin).astype(np.int32)))
        yield from out.to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            anchor = batch.column("anchor").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(anchor)) + 1).tolist(), len(anchor)]
            for a, b in zip(cuts, cuts[1:]):
                piece = batch.slice(a, b - a)
                if held and size > SORT_BYTES and held[-1].column("anchor")[-1] != piece.column("anchor")[0]:
                    yield from matches(pa.Table.from_batches(held))
                    held, size = [], 0
                held.append(piece)
                size += int(pc.sum(pc.binary_length(piece.column("body"))).as_py() or 0)
        if held:
            yield from matches(pa.Table.from_batches(held))

    schema = texts.select(*_RUN).schema
    return texts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, schema)


def _same(documents: DataFrame, found: DataFrame) -> DataFrame:
    """Join per-document lists to the texts, null ids included."""
    found = found.withColumnsRenamed({"doc_id": "_doc", "text_id": "_text"})
    return documents.join(found, F.col("doc_id").eqNullSafe(F.col("_doc")) & F.col("text_id").eqNullSafe(F.col("_text")), "left").drop("_doc", "_text")


def repeated_spans(documents: DataFrame, length: int = 100) -> DataFrame:
    """Windows of `length` bytes that start earlier in the corpus: doc_id, text_id and a list of (start, windows).

    Texts are UTF-8 bytes in the order of doc_id (null first), then text_id, a
    hash of the text; rows that share both are one document. Null texts and
    those shorter than `length` have no windows.
    """
    keyed = documents.select("doc_id", "text", F.hash("text").alias("text_id"))
    runs = saved(_runs(keyed, length), "runs")
    compared = saved(_compare_contents(runs.where("not again")), "compared")
    wanted = compared.where("not again").groupBy("doc_id", "text_id").agg(F.collect_set(F.struct("start", "windows", "anchor")).alias("runs"))
    cut = F.substring(F.encode("text", "UTF-8"), F.col("run.start") + 1, F.col("run.windows") + (length - 1))
    texts = _same(keyed, wanted).where("runs is not null").dropDuplicates(["doc_id", "text_id"]).select("doc_id", "text_id", "text", F.explode("runs").alias("run"))
    matched = _match_runs(texts.select("doc_id", "text_id", "run.*", cut.alias("body")), length)
    known = runs.where("again").select(*_RUN).union(compared.where("again").select(*_RUN))
    return known.union(matched).groupBy("doc_id", "text_id").agg(F.collect_set(F.struct("start", "windows")).alias("repeats"))


def remove_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """Remove repeated strings: doc_id, kept (the remaining bytes), n_bytes, n_removed and n_spans, one row per document."""
    found = saved(repeated_spans(documents, length), "repeats")
    joined = _same(documents.select("doc_id", "text", F.hash("text").alias("text_id")), found).select("doc_id", "text", "repeats")
    schema = ta.output_schema(documents.select("doc_id"), (), kept="binary", n_bytes="long", n_removed="long", n_spans="long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.text_slices(batches):
            data, offsets = ta.utf8(part.column("text"))
            repeats = part.column("repeats")
            count = repeats.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            flat = repeats.flatten()
            begin = flat.field("start").to_numpy() + np.repeat(offsets[:-1], count)
            edge = np.zeros(len(data) + 1, np.int64)
            np.add.at(edge, begin, 1)
            np.add.at(edge, begin + flat.field("windows").to_numpy() + length - 1, -1)
            gone = np.cumsum(edge)[:-1] > 0
            spans, _ = ta.spans(gone, offsets)
            removed = np.diff(np.append(0, np.cumsum(gone))[offsets])
            left, size = data[~gone].tobytes(), np.diff(offsets)
            ends = np.cumsum(size - removed).tolist()
            kept = [left[a:b] for a, b in zip([0, *ends], ends)]
            n_spans = np.bincount(np.searchsorted(offsets, spans, "right") - 1, minlength=len(size))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(kept, pa.binary()), pa.array(size), pa.array(removed), pa.array(n_spans)], schema.names)

    return joined.mapInArrow(run, schema)
