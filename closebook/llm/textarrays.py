"""Vectorised text helpers for Arrow batches.

Executors get text in Arrow batches. These helpers cut the batches to slices
of bounded size and work on all texts of a slice at once: word boundaries and
64-bit hashes of any spans, computed from one running sum over the slice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 1 << 20
# Slices hold at most this many texts, so a text's index fits in 12 bits.
SLICE_ROWS = 4096

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}

SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
# The same with A-Z read as a-z.
FOLDED_BYTE_VALUES = BYTE_VALUES.copy()
FOLDED_BYTE_VALUES[65:91] = BYTE_VALUES[97:123]


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about SLICE_BYTES of text; a longer text is a slice by itself."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        before = np.cumsum(sizes) - sizes
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(before, before[start] + SLICE_BYTES))
            end = min(max(end, start + 1), start + SLICE_ROWS, batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array and each text's offsets in it; nulls are empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def running_hash(values: np.ndarray) -> np.ndarray:
    """Running sums from which `span_hashes` takes the hash of any span of `values`."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=out[1:])
    return out


def span_hashes(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of spans; equal spans have equal hashes wherever they stand."""
    return mix((running[ends] - running[starts]) * _power(_INVERSE, len(running))[starts])


def window_hashes(running: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all spans of `width` values, in the order of their starts; the upper bits are the well mixed ones."""
    return (running[width:] - running[:-width]) * _power(_INVERSE, len(running))[:-width]


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true values; runs end where a text ends."""
    n = len(inside)
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | cut[1:n]
    last[:-1] &= ~inside[1:] | cut[1:n]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, ...]:
    """Words between ASCII white space: starts, ends, hashes, and the index of each text's first word."""
    starts, ends = spans(~SPACES[data], offsets)
    values = (FOLDED_BYTE_VALUES if fold_case else BYTE_VALUES)[data]
    return starts, ends, span_hashes(running_hash(values), starts, ends), np.searchsorted(starts, offsets)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The concatenated index ranges start, start + 1, ... of `counts` items each."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


def list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """An Arrow list column of consecutive pieces of `values`."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def output_schema(df: DataFrame, drop: tuple[str, ...], **added: str) -> T.StructType:
    """Schema of `df` without `drop` and with `added` columns, which replace their namesakes."""
    kept = [f for f in df.schema.fields if f.name not in drop and f.name not in added]
    return T.StructType(kept + T.StructType.fromDDL(", ".join(f"`{name}` {kind}" for name, kind in added.items())).fields)
