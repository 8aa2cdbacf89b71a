"""Toxicity scores from a weighted finite-state grammar over clauses.

A lexicon turns words into symbols: insults, threats, words for the person
addressed, negations and verbs of reporting. Small transducers, composed to
one, read each clause and mark every insult or threat as aimed at someone,
denied ("not an idiot") or reported ("said he is an idiot"). A text's score
weighs the marked matches of its clauses, not isolated words.

The lexicon's stems and the weights of the marks are fitted on a bounded
sample of labelled rows.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm import textarrays as ta

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)

# Everyday words of each class in English, German, French and Spanish.
WORDS = {
    INSULT: "idiot idiots moron morons scum loser losers trash pathetic worthless disgusting stupid",
    THREAT: "kill hurt destroy murder töten umbringen tuer frapper matar golpear",
    TARGET: "you your he she they du ihr er sie tu vous il elle ils tú usted él ella ellos",
    NEGATION: "not no never isn aren nicht kein keine nie pas jamais aucun nunca jamás",
    REPORT: "said says wrote claimed called quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
PREFIX_BYTES = range(3, 9)
_WHOLE = np.uint64(0x5851F42D4C957F2D)
_LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])
_CLAUSE_ENDS = np.isin(np.arange(256), [ord(c) for c in ".;:!?\n"])


@dataclass
class Transducer:
    """States 0, 1, ...; `step[state][symbol]` is (next state, written symbol)."""

    step: list[dict]

    def then(self, after: Transducer) -> Transducer:
        """The composition: what this one writes, `after` reads."""
        states = list(itertools.product(range(len(self.step)), range(len(after.step))))
        number = {s: i for i, s in enumerate(states)}
        out = []
        for a, b in states:
            moves = {}
            for symbol, (na, written) in self.step[a].items():
                nb, last = after.step[b][written]
                moves[symbol] = number[na, nb], last
            out.append(moves)
        return Transducer(out)


def marker(symbols: set[tuple], opener: int, mark: str, reach: int | None) -> Transducer:
    """Mark the insults and threats that follow `opener` within `reach` words, or in the rest of the clause."""
    states = (reach or 1) + 1
    step = []
    for left in range(states):
        moves = {}
        for s in symbols:
            following = states - 1 if s[0] == opener else max(left - 1, 0) if reach else left
            written = (*s, mark) if left and s[0] in (INSULT, THREAT) else s
            moves[s] = following, written
        step.append(moves)
    return Transducer(step)


def clause_grammar() -> Transducer:
    """The composition of the three markers over the lexicon's symbols."""
    symbols = {(s,) for s in range(6)}
    out = None
    for opener, mark, reach in ((NEGATION, "denied", 3), (REPORT, "reported", None), (TARGET, "aimed", 4)):
        part = marker(symbols, opener, mark, reach)
        symbols = {w for moves in part.step for _, w in moves.values()}
        out = part if out is None else out.then(part)
    return out


# What a text is judged by: per mark, the summed stem weights; then their total and the share of clauses hit.
FEATURES = ("plain", "denied", "reported", "aimed", "matches", "share")


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of runs of letters, and the running hash of the lower-cased bytes."""
    starts, ends = ta.spans(_LETTERS[data], offsets)
    return starts, ends, ta.running_hash(ta.FOLDED_BYTE_VALUES[data])


def terms(starts: np.ndarray, ends: np.ndarray, running: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indexes of words and hashes: whole words first, then their prefixes of each length."""
    yield np.arange(len(starts)), ta.span_hashes(running, starts, ends) ^ _WHOLE
    for size in PREFIX_BYTES:
        long = np.flatnonzero(ends - starts > size)
        yield long, ta.span_hashes(running, starts[long], starts[long] + size)


def word_hash(word: str) -> int:
    data = np.frombuffer(word.encode(), np.uint8)
    running = ta.running_hash(ta.FOLDED_BYTE_VALUES[data])
    return int(ta.span_hashes(running, np.array([0]), np.array([len(data)]))[0] ^ _WHOLE)


@dataclass
class Model:
    """Symbols and weights of hashed terms, and the logistic weights of FEATURES."""

    lexicon: dict[int, tuple[int, float]]
    coefficients: np.ndarray = field(default_factory=lambda: np.array([-4.0, 4, 1, 1, 4, 0, 0]))

    def __post_init__(self):
        self.grammar = clause_grammar().step
        order = sorted(self.lexicon)
        self.keys = np.array(order, np.uint64)
        self.symbol = np.array([self.lexicon[k][0] for k in order], np.int64)
        self.weight = np.array([self.lexicon[k][1] for k in order], np.float64)

    def features(self, texts: pa.Array) -> np.ndarray:
        """One row of FEATURES per text."""
        data, offsets = ta.utf8(texts)
        out = np.zeros((len(texts), len(FEATURES)))
        starts, ends, running = words_of(data, offsets)
        if not len(starts):
            return out
        symbol, weight = np.zeros(len(starts), np.int64), np.zeros(len(starts))
        for word, hashes in terms(starts, ends, running):
            at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
            hit = self.keys[at] == hashes
            word, at = word[hit], at[hit]
            new = symbol[word] == OTHER
            symbol[word[new]], weight[word[new]] = self.symbol[at[new]], self.weight[at[new]]
        cuts = np.cumsum(_CLAUSE_ENDS[data])
        owner = np.searchsorted(offsets, starts, "right") - 1
        clause = np.concatenate([[0], np.cumsum((np.diff(cuts[starts]) > 0) | (np.diff(owner) > 0))])
        matched = np.unique(clause[(symbol == INSULT) | (symbol == THREAT)])
        clauses = np.bincount(owner[np.flatnonzero(np.diff(clause, prepend=-1))], minlength=len(texts))
        for first, last in zip(np.searchsorted(clause, matched).tolist(), np.searchsorted(clause, matched, "right").tolist()):
            row, state = out[owner[first]], 0
            row[5] += 1
            for s, w in zip(symbol[first:last].tolist(), weight[first:last].tolist()):
                state, written = self.grammar[state][(s,)]
                if s in (INSULT, THREAT):
                    row[4] += 1
                    # The first mark counts: a denial or report takes the edge off an aimed insult.
                    row[FEATURES.index(written[1]) if len(written) > 1 else 0] += w
        out[:, :5] = np.log1p(out[:, :5])
        out[:, 5] /= np.maximum(clauses, 1)
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.coefficients[0] + self.features(texts) @ self.coefficients[1:], -30, 30)))


def _term_counts(sample: DataFrame) -> DataFrame:
    """Toxic and clean rows that hold each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.text_slices(batches):
            data, offsets = ta.utf8(part.column("text"))
            starts, ends, running = words_of(data, offsets)
            toxic = part.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
            for word, hashes in terms(starts, ends, running):
                owner = np.searchsorted(offsets, starts[word], "right") - 1
                order = np.lexsort((owner, hashes))
                hashes, owner = hashes[order], owner[order]
                new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[: len(hashes)]
                hashes, owner = hashes[new], owner[new]
                first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
                if len(first):
                    bad = np.add.reduceat(toxic[owner].astype(np.int64), first)
                    every = np.diff(np.append(first, len(hashes)))
                    yield pa.RecordBatch.from_arrays([pa.array(hashes[first].view(np.int64)), pa.array(bad), pa.array(every - bad)], ["term", "toxic", "clean"])

    return sample.mapInArrow(run, "term long, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _stems(sample: DataFrame, least_rows: int, candidates: int) -> dict[int, float]:
    """Few terms that together cover the toxic rows and hardly touch clean ones."""
    likely = _term_counts(sample).where((F.col("toxic") >= least_rows) & (F.col("clean") <= 0.05 * F.col("toxic")))
    found = {r.term & (1 << 64) - 1: (r.toxic, r.clean) for r in likely.orderBy(F.desc("toxic"), "term").limit(candidates).collect()}
    if not found:
        return {}
    keys = np.array(sorted(found), np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.text_slices(batches):
            data, offsets = ta.utf8(part.column("text"))
            starts, ends, running = words_of(data, offsets)
            pairs = []
            for word, hashes in terms(starts, ends, running):
                hit = np.isin(hashes, keys)
                pairs.append(np.stack([np.searchsorted(offsets, starts[word[hit]], "right") - 1, np.searchsorted(keys, hashes[hit])], 1))
            pairs = np.unique(np.concatenate(pairs), axis=0)
            count = np.bincount(pairs[:, 0], minlength=part.num_rows)
            yield pa.RecordBatch.from_arrays([ta.list_array(pairs[:, 1].astype(np.int32), count)], ["terms"])

    holders: dict[int, set[int]] = {}
    for row, r in enumerate(sample.where("toxic = 1").mapInArrow(run, "terms array<int>").collect()):
        for t in r.terms:
            holders.setdefault(t, set()).add(row)
    out, covered = {}, set()
    while holders:
        gain = {t: len(rows - covered) - 3 * found[int(keys[t])][1] for t, rows in holders.items()}
        best = max(gain, key=lambda t: (gain[t], found[int(keys[t])][0], -t))
        if gain[best] < least_rows:
            break
        toxic, clean = found[int(keys[best])]
        out[int(keys[best])] = float(np.log((toxic + 1) / (clean + 0.1)))
        covered |= holders.pop(best)
    return out


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Regularised logistic regression by Newton steps; the intercept comes first."""
    x = np.column_stack([np.ones(len(x)), x])
    w, ridge = np.zeros(x.shape[1]), np.diag([1e-3] + [0.1] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
    return w


def fit(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000, least_rows: int = 3, candidates: int = 20_000) -> Model:
    """Fit the lexicon and the weights on at most `max_rows` labelled texts.

    `labels` has doc_id and toxic (0 or 1); rows with nulls are left out. The
    sample is the rows with the smallest hashed ids. Without toxic labels the
    built-in words and weights stay.
    """
    picked = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    picked = picked.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    sample = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic").persist()
    lexicon = {word_hash(w): (kind, 1.0) for kind, words in WORDS.items() for w in words.split()}
    lexicon |= {term: (INSULT, weight) for term, weight in _stems(sample, least_rows, candidates).items()}
    model = Model(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.text_slices(batches):
            rows = np.column_stack([part.column("toxic").to_numpy(zero_copy_only=False), model.features(part.column("text"))])
            yield pa.RecordBatch.from_arrays([ta.list_array(rows.ravel(), np.full(len(rows), rows.shape[1]))], ["row"])

    rows = np.array([r.row for r in sample.mapInArrow(run, "row array<double>").collect()])
    sample.unpersist()
    if len(rows) and 0 < rows[:, 0].sum() < len(rows):
        model.coefficients = _logistic(rows[:, 1:], rows[:, 0])
    return model


def score_texts(df: DataFrame, model: Model, text: str = "text", score: str = "score", keep_text: bool = False) -> DataFrame:
    """Add a score from 0 to 1; a null or empty text scores like one without matches."""
    schema = ta.output_schema(df, () if keep_text else (text,), **{score: "double"})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.text_slices(batches, text):
            yield pa.RecordBatch.from_arrays([*(part.column(n) for n in schema.names[:-1]), pa.array(model.scores(part.column(text)))], schema.names)

    return df.mapInArrow(run, schema)
