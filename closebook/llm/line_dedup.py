"""Repeated lines across documents, up to a number of edits that grows with the line.

Lines of n characters may differ by one inserted, deleted or replaced character
for every `chars_per_edit` of the shorter one. Near-equal lines have similar
lengths, so lines meet in groups by length. There the shorter line is cut into
one segment more than it may have edits: at least one of them stands unchanged
in the longer line, at about the same place. Letter counts and a
banded edit distance, taken for many pairs at once, confirm each pair.

A line goes to its own group and, if it is near the lower end, to the one
before. Very large groups are split into blocks of the shorter lines.
"""

from __future__ import annotations

import itertools
import zlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closebook.llm.textarrays import ranges, running_hash, window_hashes

# Characters of the lines that one task holds at a time.
BLOCK_CHARS = 1 << 26
# Characters hashed, pairs compared, and characters of pairs confirmed, at a time.
SLICE_CHARS = 1 << 17
SLICE_PAIRS = 1 << 17
CONFIRM_CHARS = 1 << 20
# Groups of rows that are only passed on, and of lines that only count where they are equal.
REPEATED, EQUAL_ONLY = -1, 0


def _starts(chars_per_edit: int) -> list[int]:
    """Shortest line of each group, from group 1."""
    starts = [chars_per_edit]
    while starts[-1] < 1 << 31:
        starts.append(starts[-1] + max(chars_per_edit, starts[-1] // 8))
    return starts


def _ranks(places: pa.StructArray) -> np.ndarray:
    """Each place's rank, nulls first; equal places share one."""
    table = pa.RecordBatch.from_struct_array(places)
    order = pc.sort_indices(table, sort_keys=[(name, "ascending") for name in table.schema.names], null_placement="at_start")
    new = np.zeros(len(places), np.int64)
    for column in table.take(order).columns:
        one, two = column[1:], column[:-1]
        differ = pc.fill_null(pc.not_equal(one, two), False).to_numpy(zero_copy_only=False)
        new[1:] |= differ | (one.is_null().to_numpy(zero_copy_only=False) != two.is_null().to_numpy(zero_copy_only=False))
    ranks = np.empty(len(places), np.int64)
    ranks[order.to_numpy()] = np.cumsum(new)
    return ranks


def _first_of_each(texts: list[str], ranks: np.ndarray) -> tuple[list[int], list[int]]:
    """Indexes of each text's earliest place, in order, and of its later places."""
    first: dict[str, int] = {}
    later = []
    for i in np.argsort(ranks, kind="stable").tolist():
        if ranks[first.setdefault(texts[i], i)] != ranks[i]:
            later.append(i)
    return list(first.values()), later


def _keys(lines: DataFrame, chars_per_edit: int, min_chars: int = 20, blocks: dict[int, int] | None = None) -> DataFrame:
    """Lines packed by the groups and blocks in which they are compared.

    All columns but `line` are the line's place. `held` marks the one group
    and block where a line is held as the shorter one of its pairs.
    """
    names = [name for name in lines.columns if name != "line"]
    place = T.StructType([lines.schema[name] for name in names])
    schema = T.StructType.fromDDL("group int, block int, held boolean, lines binary").add("places", T.ArrayType(place))
    starts, blocks = _starts(chars_per_edit), blocks or {}

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            texts, places = batch.column("line").to_pylist(), batch.select(names).to_struct_array()
            first, later = _first_of_each(texts, _ranks(places))
            parts = defaultdict(list)
            if later:
                parts[REPEATED, zlib.crc32(texts[later[0]].encode()) % 1024, True] = later
            for i in first:
                line, size = texts[i], len(texts[i])
                near = size >= chars_per_edit and len(line.strip(" ")) >= min_chars
                group = bisect_right(starts, size) if near else EQUAL_ONLY
                own = zlib.crc32(line.encode()) % blocks[group] if group in blocks else 0
                parts[group, own, True].append(i)
                if near:
                    for other in range(max(bisect_right(starts, size - size // chars_per_edit), 1), group + 1):
                        for block in range(blocks.get(other, 1)):
                            if (other, block) != (group, own):
                                parts[other, block, False].append(i)
            for (group, block, held), rows in parts.items():
                packed = b"" if group == REPEATED else pa.Codec("zstd", 1).compress("\n".join([texts[i] for i in rows]).encode(), asbytes=True)
                found = places.take(pa.array(rows))
                columns = [pa.array([group], pa.int32()), pa.array([block], pa.int32()), pa.array([held]), pa.array([packed], pa.binary()), pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), found)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return lines.mapInArrow(pack, schema)


def _within(pairs: list[tuple[str, str]], edits: np.ndarray) -> np.ndarray:
    """Whether at most `edits` edits lead from the first to the second line, as long or longer, of each pair."""
    return (_within_word if edits.max() < 32 else _within_band)(pairs, edits)


def _within_word(pairs: list[tuple[str, str]], edits: np.ndarray) -> np.ndarray:
    """`_within` for up to 31 edits, with the cells near the diagonal in the bits of one word.

    Bit 63 is the cell `band` places below the diagonal; `up` and `down` mark
    the cells that are one more or one less than the one above them.
    """
    band, out = int(edits.max()), np.zeros(len(pairs), bool)
    # A line often stands in many pairs, so each is read once.
    shorter, longer = ({line: i for i, line in enumerate(dict.fromkeys(x))} for x in zip(*pairs))
    short_sizes, long_sizes = (np.fromiter(map(len, x), np.int64, len(x)) for x in (shorter, longer))
    codes = np.frombuffer("".join([*longer, *shorter]).encode("utf-32-le"), np.uint32)
    known = np.zeros(int(codes.max()) + 1, bool)
    known[codes] = True
    letters, codes = np.flatnonzero(known), (np.cumsum(known) - 1)[codes]
    # Where each letter stands in each longer line, as bits that begin after one empty word.
    line, at = np.repeat(np.arange(len(longer)), long_sizes), ranges(np.full(len(longer), 64), long_sizes)
    places = np.zeros(((int(max(long_sizes.max(), short_sizes.max() + band)) >> 6) + 4, len(longer) * len(letters)), np.uint64)
    np.add.at(places.reshape(-1), (at >> 6) * places.shape[1] + line * len(letters) + codes[: len(at)], np.uint64(1) << (at & 63).astype(np.uint64))
    own, short = (np.fromiter((x[line] for line in lines), np.int64, len(pairs)) for x, lines in ((longer, (b for _, b in pairs)), (shorter, (a for a, _ in pairs))))
    keys, sizes = np.zeros((int(short_sizes.max()), len(shorter)), np.int64), short_sizes[short]
    keys[ranges(np.zeros(len(shorter), np.int64), short_sizes), np.repeat(np.arange(len(shorter)), short_sizes)] = codes[len(at) :]
    keys = keys.take(short, axis=1)
    keys += own * len(letters)
    one, top = np.uint64(1), np.uint64(63)
    left, beyond = np.arange(len(pairs)), band - (long_sizes[own] - sizes)
    up, down = np.full(len(pairs), (1 << 64) - (1 << (63 - band)), np.uint64), np.zeros(len(pairs), np.uint64)
    cost, finals = np.full(len(pairs), band, np.int64), set(sizes.tolist())
    for step in range(len(keys)):
        word, shift = divmod(step + band + 1, 64)
        same = places[word].take(keys[step]) >> np.uint64(shift)
        if shift:
            same |= places[word + 1].take(keys[step]) << np.uint64(64 - shift)
        level = (((same & up) + up) ^ up) | same | down
        right = down | ~(level | up)
        cost += (~level >> top).astype(np.int64)
        back = level & up
        level >>= one
        up, down = back | ~(level | right), level & right
        if step + 1 in finals:
            done = np.flatnonzero(sizes[left] == step + 1)
            # From the lowest cell back up to the end of the longer line.
            cells = ((one << beyond[done].astype(np.uint64)) - one) << (top - beyond[done].astype(np.uint64))
            last = cost[done] - np.bitwise_count(up[done] & cells) + np.bitwise_count(down[done] & cells)
            out[left[done]] = last <= edits[left[done]]
        if step % 32 == 31:
            alive = (cost <= edits[left] + beyond) & (sizes[left] > step + 1)
            if not alive.any():
                break
            if alive.sum() * 4 < len(left) * 3:
                keys, left, beyond, up, down, cost = keys[:, alive], left[alive], beyond[alive], up[alive], down[alive], cost[alive]
    return out


def _within_band(pairs: list[tuple[str, str]], edits: np.ndarray) -> np.ndarray:
    """`_within` for any number of edits, with one number for each cell near the diagonal."""
    band, out = int(edits.max()), np.zeros(len(pairs), bool)
    sizes = np.array([(len(a), len(b)) for a, b in pairs])
    rows = int(sizes.max()) + 2 * band + 4
    # Lines stand in columns, the first ones upside down, so that each step reads whole rows of both.
    one, two = np.full((len(pairs), rows), 0xFFFFFFFF, np.uint32), np.full((len(pairs), rows), 0xFFFFFFFE, np.uint32)
    for i, (a, b) in enumerate(pairs):
        one[i, band + 2 : band + 2 + len(a)] = np.frombuffer(a.encode("utf-32-le"), np.uint32)
        two[i, band + 2 : band + 2 + len(b)] = np.frombuffer(b.encode("utf-32-le"), np.uint32)
    one, two = np.ascontiguousarray(one[:, ::-1].T), np.ascontiguousarray(two.T)
    # Row r is the diagonal r - band - 1; the outermost rows are never within reach.
    diagonals = np.abs(np.arange(-band - 1, band + 2, dtype=np.int32))
    diagonals[[0, -1]] = 1 << 14 if band < 1 << 13 else 1 << 30
    cost = np.repeat(diagonals.astype(np.int16 if band < 1 << 13 else np.int32)[:, None], len(pairs), axis=1)
    left, ends, last = np.arange(len(pairs)), sizes.sum(axis=1), sizes[:, 1] - sizes[:, 0] + band + 1
    finals = set(ends.tolist())
    for step in range(1, int(ends.max()) + 1):
        low = 1 + (step + band) % 2
        count = (2 * band + 1 - low) // 2 + 1
        if count > 0:
            # Characters (step - d) / 2 of the first and (step + d) / 2 of the second line, for every other diagonal d.
            d = low - band - 1
            i, j = rows - 1 - ((step - d) // 2 + band + 1), (step + d) // 2 + band + 1
            i, j, skip = max(i, 0), max(j, 0), max(-i, -j, 0)
            count = min(count - skip, rows - i, rows - j)
            top, end = low + 2 * skip, low + 2 * (skip + count)
            best = np.minimum(cost[top - 1 : end - 1 : 2], cost[top + 1 : end + 1 : 2])
            best += 1
            same = cost[top:end:2] + (one[i : i + count] != two[j : j + count])
            cost[top:end:2] = np.minimum(best, same)
        if step in finals:
            at_end = np.flatnonzero(ends == step)
            out[left[at_end]] = cost[last[at_end], at_end] <= edits[left[at_end]]
        if step % 64 == 0:
            alive = (cost.min(axis=0) <= edits[left]) & (ends > step)
            if not alive.any():
                break
            if alive.sum() * 4 < len(left) * 3:
                one, two, cost = one[:, alive], two[:, alive], cost[:, alive]
                left, ends, last = left[alive], ends[alive], last[alive]
    return out


class _Lines:
    """Lines with their lengths, letter counts, ranks and whether an earlier line is near."""

    def __init__(self, texts: list[str]):
        self.texts = texts
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        # Modulo 256, which can only make two lines look more alike.
        self.letters = np.zeros((len(texts), 32), np.uint8)
        self.near = np.zeros(len(texts), bool)
        self.ranks = np.arange(len(texts))

    def slices(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """First line, offsets and running hashes of slices of bounded size."""
        ends = np.cumsum(self.sizes)
        start = 0
        while start < len(self.texts):
            before = ends[start] - self.sizes[start]
            end = max(int(np.searchsorted(ends, before + SLICE_CHARS, "right")), start + 1)
            codes = np.frombuffer("".join(self.texts[start:end]).encode("utf-32-le"), np.uint32)
            cells = np.repeat(np.arange(end - start) * 32, self.sizes[start:end]) + (codes & 31)
            self.letters[start:end] = np.bincount(cells, minlength=(end - start) * 32).reshape(-1, 32)
            values = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
            yield start, np.append(0, ends[start:end] - before), running_hash(values ^ (values >> np.uint64(29)))
            start = end


def _short_hashes(running: np.ndarray, width: int) -> np.ndarray:
    """The well mixed half of each window's hash; chance finds are rare and never pass the distance."""
    return (window_hashes(running, width) >> np.uint64(32)).astype(np.uint32)


class _Segments:
    """The segments of held lines, by hash; lines are given in the order of their places."""

    def __init__(self, lines: _Lines, width: int, chars_per_edit: int):
        self.lines, self.width, self.chars_per_edit = lines, width, chars_per_edit
        hashes, owners, places = [], [], []
        for start, offsets, running in lines.slices():
            counts = lines.sizes[start : start + len(offsets) - 1] // chars_per_edit + 1
            owner = np.repeat(np.arange(len(counts)), counts)
            place = ranges(np.zeros(len(counts), np.int64), counts) * width
            hashes.append(_short_hashes(running, width)[offsets[owner] + place])
            owners.append((owner + start).astype(np.int32))
            places.append(place.astype(np.int32))
        # Sorted together with their indexes, which takes less time and memory than sorting indexes by hash.
        both = np.concatenate(hashes).astype(np.uint64) << np.uint64(32)
        both |= np.arange(len(both), dtype=np.uint64)
        both.sort()
        order, hashes = both.astype(np.uint32), (both >> np.uint64(32)).astype(np.uint32)
        del both
        self.owners, self.places = np.concatenate(owners)[order], np.concatenate(places)[order]
        del order, owners, places
        # Segments from `runs[i]` to `runs[i + 1]` share the hash `distinct[i]`; the last entry only ends searches.
        new = np.append(True, hashes[1:] != hashes[:-1])
        self.distinct = np.append(hashes[new], ~np.uint32(0))
        self.runs = np.append(np.flatnonzero(new), [len(hashes)] * 2).astype(np.int32)
        # Hashes are spread evenly, so their first bits lead to the right place but for a few steps.
        bits = min(len(self.distinct).bit_length() - 1, 24)
        self.first_shift = np.uint32(32 - bits)
        self.first = np.searchsorted(self.distinct, np.arange(1 << bits, dtype=np.uint32) << self.first_shift).astype(np.int32)
        # Tells most other windows apart before they are searched for.
        self.shift = np.uint32(32 - min(len(hashes).bit_length() + 3, 24))
        self.known = np.zeros(1 << (32 - int(self.shift)), bool)
        self.known[self.distinct[:-1] >> self.shift] = True

    def _find(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first segment with each hash, and how many there are."""
        at = self.first[windows >> self.first_shift]
        behind = np.flatnonzero(self.distinct[at] < windows)
        while len(behind):
            at[behind] += 1
            behind = behind[self.distinct[at[behind]] < windows[behind]]
        low = self.runs[at].astype(np.int64)
        return low, np.where(self.distinct[at] == windows, self.runs[at + 1] - low, 0)

    def mark_near(self, others: _Lines) -> None:
        """Mark the later line of each near-equal pair of a held line and one of `others` that is as long or longer."""
        hits = []
        for start, offsets, running in others.slices():
            windows = _short_hashes(running, self.width)
            at = np.flatnonzero(self.known[windows >> self.shift])
            line = np.searchsorted(offsets, at, "right") - 1
            inside = at + self.width <= offsets[line + 1]
            at, line = at[inside], line[inside]
            low, count = self._find(windows[at])
            hit = count > 0
            if others is self.lines:  # most segments only meet themselves
                hit &= (count > 1) | (self.owners[np.minimum(low, len(self.owners) - 1)] != line + start)
            hits.append(np.stack([x[hit].astype(np.int32) for x in (line + start, at - offsets[line], low, count)]))
        line, at, low, count = np.concatenate(hits, axis=1)
        hits.clear()
        # Most copies of a line are near its first one, so that one is tried before all others.
        self._compare(others, line, at, low, np.ones_like(low))
        done = others.near[line]
        self._compare(others, line[~done], at[~done], low[~done], count[~done])
        # Lines that are settled by now may still be the earlier ones of a pair.
        line, at, low, count = line[done], at[done], low[done], count[done]
        open_before = np.append(0, np.cumsum(~self.lines.near[self.owners]))
        some = open_before[low + count] > open_before[low]
        line, at = line[some], at[some]
        still = np.flatnonzero(~self.lines.near[self.owners])
        first = open_before[low[some]]
        self._compare(others, line, at, first, open_before[low[some] + count[some]] - first, still)

    def _compare(self, others: _Lines, line: np.ndarray, at: np.ndarray, low: np.ndarray, count: np.ndarray, chosen: np.ndarray | None = None) -> None:
        """Compare lines with the owners of `count` segments each, from `low`."""
        total = np.cumsum(count, dtype=np.int64)
        start, pairs = 0, []
        while start < len(line):
            end = max(int(np.searchsorted(total, total[start] - count[start] + SLICE_PAIRS, "right")), start + 1)
            segment = ranges(low[start:end], count[start:end])
            segment = segment if chosen is None else chosen[segment]
            b = np.repeat(line[start:end], count[start:end])
            moved = np.repeat(at[start:end], count[start:end]) - self.places[segment]
            a = self.owners[segment].astype(np.int64)
            longer = others.sizes[b] - self.lines.sizes[a]
            # Edits before the segment move it, and those after it make up the rest of the difference.
            fits = (longer >= 0) & (np.abs(moved) + np.abs(longer - moved) <= self.lines.sizes[a] // self.chars_per_edit)
            fits &= self.lines.ranks[a] != others.ranks[b]
            fits &= ~np.where(self.lines.ranks[a] < others.ranks[b], others.near[b], self.lines.near[a])
            pairs.append(np.unique(a[fits] * len(others.texts) + b[fits]))
            start = end
            # Most slices leave few pairs, and many are confirmed in little more time than a few.
            if start == len(line) or sum(map(len, pairs)) >= SLICE_PAIRS:
                self._confirm(others, np.unique(np.concatenate(pairs)))
                pairs.clear()

    def _confirm(self, others: _Lines, pairs: np.ndarray) -> None:
        a, b = np.divmod(pairs, len(others.texts))
        edits = self.lines.sizes[a] // self.chars_per_edit
        # An edit changes at most two letter counts, by one each.
        parts = [slice(start, start + SLICE_CHARS) for start in range(0, len(a), SLICE_CHARS)]
        likely = [np.abs((self.lines.letters[a[part]] - others.letters[b[part]]).view(np.int8).astype(np.int16)).sum(axis=1) <= 2 * edits[part] for part in parts]
        if parts:
            a, b, edits = (x[np.concatenate(likely)] for x in (a, b, edits))
        first = self.lines.ranks[a] < others.ranks[b]
        later = np.where(first, b, a + len(others.texts))
        order = np.lexsort((np.where(first, self.lines.ranks[a], others.ranks[b]), later))
        a, b, edits, first, later = (x[order] for x in (a, b, edits, first, later))
        # One pair is enough for a line, so each has a few compared at a time.
        turn = 1
        while len(a):
            now = np.arange(len(a)) - np.searchsorted(later, later) < turn
            chosen = np.flatnonzero(now)
            chosen = chosen[np.argsort(edits[chosen], kind="stable")]
            start = 0
            while start < len(chosen):
                part = chosen[start : start + max(CONFIRM_CHARS // int(self.lines.sizes[a[chosen[start]]] + 100), 16)]
                near = part[_within([(self.lines.texts[i], others.texts[j]) for i, j in zip(a[part], b[part])], edits[part])]
                others.near[b[near[first[near]]]] = True
                self.lines.near[a[near[~first[near]]]] = True
                start += len(part)
            rest = ~now & ~np.where(first, others.near[b], self.lines.near[a])
            a, b, edits, first, later = (x[rest] for x in (a, b, edits, first, later))
            turn *= 4


def _compare_group(group: int, rows: Iterator[tuple], chars_per_edit: int) -> Iterator[pa.StructArray]:
    """Places of repeated lines among packed rows of (held, lines, places), held ones first."""

    def joined(rows: list[tuple]) -> tuple[list[str], pa.StructArray]:
        texts = (pa.input_stream(pa.py_buffer(packed), compression="zstd").read().decode() for _, packed, _ in rows)
        return [line for text in texts for line in text.split("\n")], pa.concat_arrays([places for *_, places in rows])

    held, rest = [], []
    for row in rows:
        if not row[0]:
            rest = [row]
            break
        held.append(row)
    if not held:
        return
    texts, places = joined(held)
    held.clear()
    first, later = _first_of_each(texts, _ranks(places))
    yield places.take(pa.array(later, pa.int64()))
    if group == EQUAL_ONLY:
        return
    places = places.take(pa.array(first, pa.int64()))
    lines = _Lines([texts[i] for i in first])
    edits = _starts(chars_per_edit)[group - 1] // chars_per_edit
    segments = _Segments(lines, chars_per_edit * edits // (edits + 1), chars_per_edit)
    segments.mark_near(lines)
    rows = itertools.chain(rest, rows)
    while True:
        part, size = [], 0
        for row in rows:
            part.append(row)
            size += len(row[1])
            if size > BLOCK_CHARS // 32:
                break
        if not part:
            break
        texts, others_places = joined(part)
        others = _Lines(texts)
        ranks = _ranks(pa.concat_arrays([places, others_places]))
        lines.ranks, others.ranks = ranks[: len(places)], ranks[len(places) :]
        segments.mark_near(others)
        yield others_places.filter(pa.array(others.near))
    yield places.filter(pa.array(lines.near))


def _repeated_places(keys: DataFrame, chars_per_edit: int) -> DataFrame:
    """Places of lines that equal or nearly equal one at an earlier place."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((batch.column("group")[i].as_py(), batch.column("block")[i].as_py(), batch.column("held")[i].as_py(), batch.column("lines")[i].as_py(), batch.column("places")[i].values) for batch in batches for i in range(batch.num_rows))
        for (group, _), members in itertools.groupby(rows, key=lambda row: row[:2]):
            members = (row[2:] for row in members)
            found = (places for *_, places in members) if group == REPEATED else _compare_group(group, members, chars_per_edit)
            for places in found:
                yield pa.RecordBatch.from_struct_array(places)

    # A set number of partitions, as Spark would merge small ones until a few tasks held all groups.
    parts = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = keys.repartition(parts, "group", "block").sortWithinPartitions("group", "block", F.desc("held"))
    return dealt.mapInArrow(compare, keys.schema["places"].dataType.elementType)


def _blocks(lines: DataFrame, chars_per_edit: int) -> dict[int, int]:
    """Number of blocks of each group that is too large for one task."""
    starts, chars = _starts(chars_per_edit), defaultdict(int)
    for size, count in lines.groupBy(F.length("line")).count().collect():
        chars[bisect_right(starts, size)] += size * count
    return {group: total // BLOCK_CHARS + 1 for group, total in chars.items() if total > BLOCK_CHARS}


def _lines(documents: DataFrame) -> DataFrame:
    """All lines but blank ones, which only set paragraphs apart."""
    split = documents.select("doc_id", F.xxhash64("text").alias("text_id"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    return split.where(F.col("line").rlike(r"\S"))


def repeated_lines(documents: DataFrame, min_chars: int = 20, chars_per_edit: int = 20) -> DataFrame:
    """Lines that an earlier line of any document equals or nearly equals.

    Returns doc_id, text_id (hash of the text) and `repeated`, the numbers of
    these lines from 0, for documents that have any. Lines come in the order
    of doc_id (null first), text_id and number, and are judged on the input: a line
    counts as repeated even where the earlier one is itself repeated. Lines of
    fewer than `min_chars` characters, spaces at the ends aside, only count
    where they are equal, and blank lines never do. Two lines are nearly equal up to one edit for every full
    `chars_per_edit` (2 or more) characters of the shorter one. Rows that share
    doc_id and text are one document.
    """
    lines = _lines(documents)
    found = _repeated_places(_keys(lines, chars_per_edit, min_chars, _blocks(lines, chars_per_edit)), chars_per_edit)
    return found.groupBy("doc_id", "text_id").agg(F.array_sort(F.collect_set("at")).alias("repeated"))


def _with_repeated(documents: DataFrame, repeated: DataFrame) -> DataFrame:
    found = repeated.select(F.col("doc_id").alias("_doc"), F.col("text_id").alias("_text"), F.col("repeated").alias("_repeated"))
    return documents.join(found, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_text_id") == F.col("_text")), "left")


def count_repeated_lines(documents: DataFrame, repeated: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_lines, n_repeated and the repeated lines' numbers."""
    counted = documents.select("doc_id", F.xxhash64("text").alias("_text_id"), F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    none = F.array().cast("array<int>")
    return _with_repeated(counted, repeated).select("doc_id", F.greatest("n_lines", F.lit(0)).alias("n_lines"), F.size(F.coalesce("_repeated", none)).alias("n_repeated"), F.coalesce("_repeated", none).alias("repeated"))


def drop_repeated_lines(documents: DataFrame, repeated: DataFrame) -> DataFrame:
    """Remove the repeated lines from the texts; a text may become empty. Columns stay as they are."""
    joined = _with_repeated(documents.withColumn("_text_id", F.xxhash64("text")), repeated)
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains("_repeated", at)), "\n")
    return joined.withColumn("text", F.when(F.col("_repeated").isNull(), F.col("text")).otherwise(kept)).select(*documents.columns)
