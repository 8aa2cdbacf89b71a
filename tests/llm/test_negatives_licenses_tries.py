"""Hard negatives, license notices and conversation tries against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from closebook.llm import hard_negatives, license_scan, prefix_trie


@pytest.mark.parametrize("shape", [(1, 1, 1), (3, 0, 2), (40, 64, 70), (65, 33, 129), (100, 100, 100)])
def test_products_are_exact(shape, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF", 8)
    rng = np.random.default_rng(1)
    m, k, n = shape
    for most in (300, 1 << 40):  # large values wrap around like the plain product
        a, b = rng.integers(-most, most, (m, k)), rng.integers(-most, most, (k, n))
        assert (hard_negatives.multiply(a, b) == a @ b).all()


def mined(rows, is_anchor, positives, negatives, percent, scale):
    ok = {}
    for i, label, v in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            ok[i] = label, [math.floor(scale * x) for x in v]
    out = set()
    for a, (label, v) in ok.items():
        if is_anchor(a):
            scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in ok.items() if i != a)
            for p, i, _ in [s for s in scored if s[2] == label][:positives]:
                fits = [(n, j) for n, j, other in scored if other != label and percent * -p <= 100 * -n <= 100 * -p]
                out |= {(a, i, k + 1, j, -p, -n) for k, (n, j) in enumerate(fits[:negatives])}
    return out


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 7)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 3)
    monkeypatch.setattr(hard_negatives, "ROWS", 11)
    rng = random.Random(2)
    rows = [(i, rng.choice([0, 0, 0, 1, 2]), [rng.uniform(-0.5, 1) for _ in range(5)]) for i in range(150)]
    rows += [(200 + i, i % 3, [0.5] * 5) for i in range(20)]  # ties
    rows += [(300, None, [1.0] * 5), (301, 1, None), (302, 1, [1.0, None]), (303, 2, [1.0, math.nan]), (304, 2, [math.inf]), (None, 1, [1.0] * 5), (305, 0, []), (306, 1, [0.9]), (307, 7, [0.1] * 5)]
    frame = spark.createDataFrame([(*r, "old") for r in [*rows, *rows[:9]]], "vec_id long, label int, embedding array<float>, rank string")
    exact = [(i, label, v and [None if x is None else float(np.float32(x)) for x in v]) for i, label, v in rows]
    got = [tuple(r) for r in hard_negatives.hard_negatives(frame, F.col("vec_id") % 5 == 0, 3, 4, 80, 256).collect()]
    assert len(got) == len(set(got)) and set(got) == mined(exact, lambda i: i % 5 == 0, 3, 4, 80, 256)
    assert hard_negatives.hard_negatives(frame.where("false"), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(frame, F.lit(False)).count() == 0


def phrase_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for label, phrase in license_scan.PHRASES for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in places]
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in places}))


def test_license_phrases(spark):
    rng = random.Random(3)
    some = "cc by general public license all rights reserved CC-BY all, rights: reserved Général publıc É 2 .. \n".split(" ")
    texts = [" ".join(rng.choices(some, k=rng.randrange(60))) for _ in range(200)]
    texts += [None, "", "cc", "by cc", " . ", "CC\u0000BY", texts[0], texts[0], "cc by " * 30000, ("word " * 50 + "all rights reserved ") * 5000]
    frame = spark.createDataFrame([(i if i % 50 else None, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    got = license_scan.scan_licenses(frame).collect()
    found = sorted((r.doc_id or 0, r.n_words, r.n_base, r.first_word if r.n_base else -1, r.last_word if r.n_base else -1, r.base_labels) for r in got)
    want = [(i if i % 50 else 0, *phrase_places(t)) for i, t in enumerate(texts)]
    assert found == sorted((i, n, k, a if k else -1, b if k else -1, labels) for i, n, k, a, b, labels in want)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in got)
    assert license_scan.scan_licenses(frame.where("false")).count() == 0


def test_license_notices(spark):
    texts = {
        "Licensed under the Apache License, Version 2.0.": "apache-2.0",
        "The file is licensed under the well-known Apache License, version 2.0": "apache-2.0",
        "Released under the MIT License.": "mit",
        "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0",
        "Permission is granted, free of charge, to any person obtaining a copy of this fine software": "mit",
        "The license of the driver was released under the bridge": "",
        "version 2.0 of the Apache helicopter": "",
    }
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in license_scan.scan_licenses(frame).collect()} == dict(enumerate(texts.values()))


def trie(rows, shared, source):
    own = {}
    for c, turn, role, text in rows:
        if c is not None:
            own.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [x[2:] for x in sorted(v)] for c, v in own.items()}
    rebuilt = {c: tuple(turns.get(source(c), [])[: shared(c)] + t[shared(c) :]) for c, t in turns.items()}
    nodes = {}
    for c, t in rebuilt.items():
        for d in range(len(t) + 1):
            nodes.setdefault(t[:d], []).append(c)
    children, leaves, saved = {}, {}, {}
    for path in sorted(nodes, key=len, reverse=True):
        leaves[path] = leaves.get(path, 0) or 1
        saved[path] = saved.get(path, 0) + (len(nodes[path]) - 1) * (len(path[-1][1].encode()) if path else 0)
        if path:
            up = path[:-1]
            children[up] = children.get(up, 0) + 1
            leaves[up], saved[up] = leaves.get(up, 0) + leaves[path], saved.get(up, 0) + saved[path]
    out = []
    for path, members in nodes.items():
        ends = ",".join(str(c) for c in sorted(members) if len(rebuilt[c]) == len(path))
        out.append((min(members), len(path), min(nodes[path[:-1]]) if path else -1, len(members), children.get(path, 0), leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out)


def test_prefix_trie(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "CHUNK", 16)
    rng = random.Random(4)
    # Invented turns; few different ones, so that conversations share their beginnings.
    rows = [(c, t, rng.choice(["user", "user", "assistant"]), rng.choice(["hi", "é", "", "no"])) for c in range(300) if c % 7 for t in range(rng.randrange(1, 12))]
    rows += [(1000, t, "user", str(t % 3)) for t in range(150)]  # one long chain, which many tasks share
    rows += [(c, t, "user", "same") for c in range(2000, 2100) for t in range(5)]
    rows += [(400, None, None, "x"), (400, 2, "user", None), (400, 2, "user", None), (None, 1, "user", "x"), (401, 9, "user", "z" * 100000)]
    frame = spark.createDataFrame([(*r, 5) for r in rows], "conv_id long, turn long, role string, text string, depth int")
    id = F.col("conv_id")
    shared = lambda c: zlib.crc32(str(c).encode()) % 9
    for got, want in [
        (prefix_trie.prefix_trie(frame, F.crc32(id.cast("string")) % 9, id - id % 5), trie(rows, shared, lambda c: c - c % 5)),
        (prefix_trie.prefix_trie(frame), trie(rows, lambda c: 0, lambda c: c)),
    ]:
        assert sorted(tuple(-1 if x is None else x for x in r) for r in got.collect()) == want
    assert prefix_trie.prefix_trie(frame.where("false")).count() == 0
