"""Quality rules whose thresholds adapt to each language and source.

Per text a few measures are taken. Mergeable quantile sketches of them are
built for every language and source; a text is dropped when it fails a fixed
base rule or lies far outside the usual range of its own group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm import textarrays as ta

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Measures of a text and how far each may leave its group's middle half at
# least, so that groups of near-identical texts do not reject small differences.
MEASURES = {
    "chars_per_word": ("word_chars / n_words", 2.0),
    "symbols_per_word": ("n_symbols / n_words", 0.1),
    "dup_lines_per_word": ("n_dup_lines / n_words", 0.02),
    "repeated_share": ("n_repeat_words / n_words", 0.4),
}


def _equal(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items have an equal one in their text, and which have an equal earlier one."""
    keys = ta.mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    any_, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    any_[order[1:]] = same
    any_[order[:-1]] |= same
    return any_, later


def counts(texts: pa.Array) -> list[np.ndarray]:
    """COUNTS of each text. Words are runs of anything but ASCII white space."""
    data, offsets = ta.utf8(texts)
    n = len(texts)
    starts, _, hashes, first = ta.words(data, offsets)
    n_words = np.diff(first)
    inside = ~ta.SPACES[data]
    sums = lambda flags: np.diff(np.append(0, np.cumsum(flags))[offsets])
    word_chars = sums(inside & ((data & 0xC0) != 0x80))
    line_start, line_end = ta.spans(data != 10, offsets)
    seen = np.append(0, np.cumsum(inside))
    full = seen[line_end] > seen[line_start]
    line_start, line_end = line_start[full], line_end[full]
    line_owner = np.searchsorted(offsets, line_start, "right") - 1
    _, later = _equal(line_owner, ta.span_hashes(ta.running_hash(ta.BYTE_VALUES[data]), line_start, line_end))
    owner = np.repeat(np.arange(n), n_words)
    repeated = np.zeros(len(starts), bool)
    if len(starts) > 2:
        a, b, c = hashes[:-2], hashes[1:-1], hashes[2:]
        whole = np.flatnonzero(owner[:-2] == owner[2:])
        twice, _ = _equal(owner[whole], ta.mix(ta.mix(ta.mix(a[whole]) + b[whole]) + c[whole]))
        for shift in range(3):
            repeated[whole[twice] + shift] = True
    return [n_words, word_chars, sums(_SYMBOLS[data]), np.bincount(line_owner[later], minlength=n), np.bincount(owner[repeated], minlength=n)]


def measure_texts(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by its COUNTS; a null text counts as empty."""
    schema = ta.output_schema(df, (text,), **{c: "long" for c in COUNTS})
    kept = schema.names[: -len(COUNTS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.text_slices(batches, text):
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *(pa.array(c.astype(np.int64)) for c in counts(part.column(text)))], schema.names)

    return df.mapInArrow(run, schema)


def thresholds(measured: DataFrame, groups: tuple[str, ...], least_rows: int, spread: float) -> DataFrame:
    """Lowest and highest accepted value of each measure per group.

    The range is the middle half of the group, widened by `spread` times its
    width. A group with fewer than `least_rows` rows takes the range of its
    first column's whole value, whose sketch is the merge of its groups'.
    """
    sketch = {m: F.kll_sketch_agg_double(F.expr(e).cast("double")) for m, (e, _) in MEASURES.items()}
    small = measured.groupBy(*groups).agg(F.count("*").alias("_n"), *(s.alias(m) for m, s in sketch.items()))
    wide = small.groupBy(F.col(groups[0]).alias("_wide")).agg(*(F.kll_merge_agg_double(m).alias(f"{m}_wide") for m in MEASURES))
    both = small.join(wide, F.col(groups[0]).eqNullSafe(F.col("_wide")))
    out = []
    for m, (_, slack) in MEASURES.items():
        use = F.when(F.col("_n") >= least_rows, F.col(m)).otherwise(F.col(f"{m}_wide"))
        low, high = (F.kll_sketch_get_quantile_double(use, F.lit(q)) for q in (0.25, 0.75))
        room = F.greatest((high - low) * spread, F.lit(slack))
        out += [(low - room).alias(f"{m}_low"), (high + room).alias(f"{m}_high")]
    return both.select(*(F.col(g).alias(f"_{g}") for g in groups), *out)


def judge_quality(measured: DataFrame, groups: tuple[str, ...] = ("lang", "source"), least_words: int = 50, least_rows: int = 100, spread: float = 3.0) -> DataFrame:
    """Add `base_failed` and `kept` to measured texts.

    The base rule fails texts of fewer than `least_words` words and those with
    over half of their words in repeated three-word windows. Ranges are learnt
    from the texts that pass it; null languages and sources form groups too.
    """
    base = measured.withColumn("base_failed", F.expr(f"n_words < {least_words} or 100 * n_repeat_words > 50 * n_words"))
    ranges = thresholds(base.where("not base_failed"), groups, least_rows, spread)
    usual = F.lit(True)
    for m, (e, _) in MEASURES.items():
        usual &= F.expr(e).between(F.col(f"{m}_low"), F.col(f"{m}_high"))
    same = F.lit(True)
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"_{g}"))
    judged = base.join(ranges, same, "left")
    return judged.select(*base.columns, (~F.col("base_failed") & F.coalesce(F.when(~F.col("base_failed"), usual), F.lit(False))).alias("kept"))
