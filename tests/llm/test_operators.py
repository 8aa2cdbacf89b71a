"""The text operators against plain versions on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from closebook.llm import bpe, decontamination, line_dedup, links, near_duplicates, quality, repeats, shards, token_files, toxicity, url_rules

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, near copies, shared passages, nulls, empties and a repeated row."""
    rng = random.Random(5)
    texts = [sentence(rng, rng.randrange(3, 90)) for _ in range(25)]
    texts += [texts[0], texts[1] + " more", texts[2] + "\n" + texts[3], "xy" * 200, "", None, "  \n ", "One Two", "one two", "don't <|endoftext|> é 中文 x"]
    out = list(enumerate(texts))
    return [*out, out[4], (None, texts[5]), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # `ids` and `shard` clash with names that operators add.
    return spark.createDataFrame([(i, t, "en", "web", 0, "old") for i, t in rows], "doc_id long, text string, lang string, source string, shard int, ids string").repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def vocabulary(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, encoding="utf-8") as f:
        return f.read()


def key(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def test_bpe_matches_the_library_and_decodes(docs, rows, none):
    from tokenizers import Tokenizer

    spec = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_str(spec)
    got = bpe.decode_ids(bpe.encode_texts(docs, spec), spec).select("doc_id", "ids", "decoded").collect()
    want = [(i, library.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in rows]
    assert sorted((tuple(r) for r in got), key=lambda r: key((r[0], r[2]))) == sorted(want, key=lambda r: key((r[0], r[2])))
    assert bpe.encode_texts(none, spec).count() == 0


def test_token_files_read_back(spark, docs, rows, none, tmp_path):
    from tokenizers import Tokenizer

    spec = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_str(spec)
    index = token_files.write_token_files(docs, spec, str(tmp_path / "a"), end_id=1)
    got = sorted(token_files.read_token_files(index, str(tmp_path / "a")).withColumn("crc", token_files.ids_crc32("ids")).collect(), key=lambda r: r.start)
    ids = {i: [] for i, _ in rows}
    for i, t in rows:
        ids[i].append([*library.encode(t or "", add_special_tokens=False).ids, 1])
    start = 0
    assert [key((r.doc_id,)) for r in got] == sorted((key((i,)) for i, _ in rows), key=lambda k: (not k[0][0], k[0][1]))
    for r in got:
        assert r.start == start and r.ids in ids[r.doc_id]
        assert r.crc == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in r.ids))
        start += len(r.ids)
    assert token_files.write_token_files(none, spec, str(tmp_path / "b"), end_id=1).count() == 0


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("example.org", "/es/", "block"), ("com", "/fr/", "allow")], "host string, path string, verdict string")
    urls = {
        "https://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en#top": ("example.org", "/en", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://x.com/de/": ("x.com", "/de/", None, "unknown"),
        "http://x.org": ("x.org", "", None, "unknown"),
        "no scheme": ("", "", None, "unknown"),
        None: ("", "", None, "unknown"),
    }
    pages = spark.createDataFrame([(u, "old") for u in [*urls, None, "http://x.org"]], "url string, rule string")
    got = url_rules.judge_urls(pages, rules, default="unknown").collect()
    assert len(got) == len(urls) + 2
    assert all((r.host, r.path, r.rule, r.verdict) == urls[r.url] for r in got)
    assert url_rules.judge_urls(pages, rules.where("false")).where("verdict = 'allow'").count() == len(got)


def near(a, b):
    """Whether two lines differ by at most one edit for every 20 characters of the shorter one."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1] <= min(len(a), len(b)) // 20


def test_repeated_lines(docs, spark, none):
    rng = random.Random(1)
    base = [sentence(rng, 6) for _ in range(8)]
    # Many lines that differ in one place, so that groups are split into finer pieces.
    base += [base[0][:k] + c + base[0][k + (c != "+") :] for k in range(0, 40, 2) for c in "#+"] + ["short", "é" * 30, "é" * 31, "é" * 33]
    texts = [(i, "\n".join(rng.choices(base, k=6))) for i in range(30)] + [(3, None), (None, base[0]), (99, "")]

    frame = spark.createDataFrame(texts, "doc_id long, text string")
    ordered = sorted(((r.doc_id, r.h, r.text) for r in frame.select("doc_id", "text", F.xxhash64("text").alias("h")).collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    seen, want = set(), {}
    for i, h, t in ordered:
        for at, line in enumerate((t or "").split("\n")):
            if line.strip():
                if line in seen or any(near(line, s) for s in seen):
                    want.setdefault((i, h), []).append(at)
                seen.add(line)
    found = line_dedup.repeated_lines(frame)
    assert {(r.doc_id, r.text_id): r.repeated for r in found.collect()} == want
    cleaned = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(frame, found).where("doc_id < 30").collect() if r.text is not None}
    gone = {i: v for (i, _), v in want.items()}
    assert all(cleaned[i] == "\n".join(line for at, line in enumerate(t.split("\n")) if at not in gone.get(i, [])) for i, t in texts[:30])
    assert line_dedup.repeated_lines(none).count() == 0


def test_lines_with_several_edits(spark):
    rng = random.Random(4)
    texts = []
    # Evenly spread edits leave the shortest common stretches; every other pair has one edit more than allowed.
    for size in [*range(20, 135), 199, 200, 399, 400]:
        for edits in (size // 20, size // 20 + 1):
            for new in ("#", "#+", ""):
                line = "".join(rng.choices("abcdefghijklmnop", k=size))
                places = {round(j * size / (edits + 1)) for j in range(1, edits + 1)}
                texts += [line, "".join(new if k in places else c for k, c in enumerate(line))]
    want = {i for i in range(1, len(texts), 2) if len(texts[i].strip()) >= 20 and near(texts[i - 1], texts[i])}
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in line_dedup.repeated_lines(frame).collect()} == want


def test_quality_counts(docs, rows, none):
    def counts(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(hit)

    got = quality.measure_texts(docs).collect()
    assert sorted(((r.doc_id, *(r[c] for c in quality.COUNTS)) for r in got), key=key) == sorted(((i, *counts(t)) for i, t in rows), key=key)
    judged = quality.judge_quality(quality.measure_texts(docs))
    assert judged.count() == len(rows) and judged.where("kept and base_failed or kept is null").count() == 0
    assert quality.judge_quality(quality.measure_texts(none)).count() == 0


def test_toxicity_reads_clauses_and_learns(spark, none):
    rng = random.Random(3)
    # An invented slur that only labels can teach.
    texts = [(i, sentence(rng, 30) + (" you grubblor! " if i % 4 == 0 else ". ") + sentence(rng, 5)) for i in range(200)]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    model = toxicity.fit(frame.where("doc_id < 150"), frame.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")))
    scored = {r.doc_id: r.score for r in toxicity.score_texts(frame, model).collect()}
    assert all((scored[i] >= 0.3) == (i % 4 == 0) for i in range(150, 200))
    plain = toxicity.Model({toxicity.word_hash(w): (kind, 1.0) for kind, ws in toxicity.WORDS.items() for w in ws.split()})
    odd = spark.createDataFrame([(0, "You are an idiot."), (1, "He is not an idiot."), (2, ""), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r.score for r in toxicity.score_texts(odd, plain).collect()}
    assert got[0] > got[1] > got[2] == got[3]
    assert toxicity.score_texts(none, plain).count() == 0


@pytest.mark.parametrize("dims", [2, 3, 4])
def test_the_curve_visits_neighbours(spark, dims):
    bits = 2
    cells = spark.range((1 << bits) ** dims).select(*(F.expr(f"cast(id div {(1 << bits) ** d} % {1 << bits} as int)").alias(f"c{d}") for d in range(dims)))
    walk = [r[:-1] for r in cells.withColumn("at", shards.hilbert_index([F.col(f"c{d}") for d in range(dims)], bits)).orderBy("at").collect()]
    assert all(sum(abs(x - y) for x, y in zip(a, b)) == 1 for a, b in zip(walk, walk[1:]))


def test_shards_are_even(docs, rows, none):
    got = shards.shard_rows(docs.select("doc_id", "lang", "source"), ["doc_id", "lang"], 7).collect()
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(7)}
    assert len(got) == len(rows) and all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert shards.shard_rows(none.select("doc_id"), ["doc_id"], 7).count() == 0


def test_shards_span_few_values(spark):
    cells = spark.range(4000).select("id", (F.col("id") % 8).alias("x"), F.expr("cast(id div 8 % 8 as string)").alias("y"))
    placed = shards.shard_rows(cells, ["x", "y"], 16)
    assert placed.select("curve").distinct().count() == 64
    spread = placed.groupBy("shard").agg(F.count_distinct("x", "y").alias("n")).agg(F.max("n")).first()[0]
    assert spread <= 6  # of 64 pairs of values


def test_lines_are_compared_in_blocks(spark, monkeypatch):
    rng = random.Random(8)
    base = [sentence(rng, 30) for _ in range(40)]
    texts = base + [t[:50] + "#" + t[51:120] + t[121:] for t in base]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(line_dedup, "BLOCK_CHARS", 2000)
    lines = line_dedup._lines(frame)
    assert max(line_dedup._blocks(lines, 20).values()) > 1
    assert {r.doc_id for r in line_dedup.repeated_lines(frame).collect()} == set(range(40, 80))
    # Packed lines take less room than the texts; one key for each place of a line would take several times as much.
    keys = line_dedup._keys(lines, 20)
    assert keys.agg(F.sum(F.length("lines"))).first()[0] < 2 * sum(map(len, texts))


def test_many_lines_with_a_common_passage_take_little_memory():
    rng = random.Random(9)
    lines = line_dedup._Lines(["".join(rng.choices("abcdefghijklmnop", k=20)) + "the same passage in each line" for _ in range(1500)])
    tracemalloc.start()
    try:
        line_dedup._Segments(lines, 13, 20).mark_near(lines)
        assert tracemalloc.get_traced_memory()[1] < 64 << 20
    finally:
        tracemalloc.stop()
    assert not lines.near.any()


def test_many_short_lines_take_little_memory():
    rng = random.Random(10)
    texts = ["".join(rng.choices("abcdefghijklmnop", k=20)) for _ in range(60_000)]
    list(line_dedup._Lines(texts[:1]).slices())  # makes tables that every later call uses
    tracemalloc.start()
    try:
        lines = line_dedup._Lines([*texts, texts[7][:9] + "#" + texts[7][10:]])
        line_dedup._Segments(lines, 10, 20).mark_near(lines)
        assert tracemalloc.get_traced_memory()[1] < 17 << 20
    finally:
        tracemalloc.stop()
    assert lines.near.nonzero()[0].tolist() == [60_000]


def test_keys_are_fewer_than_characters(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices("abcdefghijklmnop", k=size)) for size in (40, 100, 400)]
    lines = spark.createDataFrame(list(enumerate(texts)), "n long, line string")
    assert line_dedup._keys(lines, 20).count() < sum(map(len, texts)) / 3


def test_repeated_strings(spark, docs, rows, none):
    order = {(r.doc_id, r.text): r.h for r in docs.select("doc_id", "text", F.hash("text").alias("h")).collect()}
    seen, want = set(), {}
    for i, t in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0, order[r])):
        data = (t or "").encode()
        gone = set()
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone.update(range(p, p + 100))
            seen.add(data[p : p + 100])
        want[i, t] = bytes(b for k, b in enumerate(data) if k not in gone), len(gone)
    got = repeats.remove_repeats(docs).collect()
    assert sorted(((r.doc_id, bytes(r.kept), r.n_removed) for r in got), key=lambda r: key(r[:2])[0] + (r[1],)) == sorted(((i, *want[i, t]) for i, t in rows), key=lambda r: key(r[:2])[0] + (r[1],))
    assert repeats.remove_repeats(none).count() == 0


def test_strings_that_repeat_within_a_text(spark):
    rng = random.Random(12)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    texts = []
    for period in range(1, 121):
        # Every text has its own unit, so that it can only repeat itself.
        for size in (period + 99, period + 100, period + 130, 3 * period + 100):
            texts += [(letters(period) * size)[:size], letters(60) + (letters(period) * size)[:size] + letters(60)]
        texts.append((letters(period) + "\n") * 3)

    def kept(text):
        seen, gone = set(), set()
        for p in range(len(text) - 99):
            if text[p : p + 100] in seen:
                gone.update(range(p, p + 100))
            seen.add(text[p : p + 100])
        return "".join(c for k, c in enumerate(text) if k not in gone)

    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.kept.decode() for r in repeats.remove_repeats(frame).collect()}
    assert [i for i, t in enumerate(texts) if got[i] != kept(t)] == []


def test_near_duplicates(spark, docs, rows, none, monkeypatch):
    rng = random.Random(9)
    base = sentence(rng, 120).split()
    # Variants of one text, some closer than others; small blocks make the large bucket split.
    more = [(1000 + k, " ".join(w if rng.random() > 0.012 else "new" + str(rng.randrange(999)) for w in base)) for k in range(60)]
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 4)
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    every = [r for r in rows if r[0] is not None] + more

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for _, t in every]
    root = list(range(len(every)))
    for a in range(len(every)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
                root = [root[b] if r == root[a] else r for r in root]
    least = {r: min(every[k][0] for k in range(len(every)) if root[k] == r) for r in root}
    got = near_duplicates.near_duplicates(spark.createDataFrame(every, "doc_id long, text string"), percent=85).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == sorted((i, len(sets[k]), least[root[k]]) for k, (i, _) in enumerate(every))
    assert near_duplicates.near_duplicates(docs).count() == len(rows)
    assert near_duplicates.near_duplicates(none).count() == 0


def test_components(spark):
    edges = [(a, a + 1) for a in range(0, 40)] + [(50, 50 + k) for k in range(1, 30)] + [(90, 90), (None, 3)]
    got = dict(tuple(r) for r in links.components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 0 for i in range(1, 41)} | {i: 50 for i in range(51, 80)}


def test_benchmark_leaks(spark, docs, none):
    rng = random.Random(8)
    items = [(k, sentence(rng, rng.randrange(12, 50))) for k in range(20)]
    texts = [(i, sentence(rng, 150)) for i in range(200)]
    want = set()
    for i in range(0, 200, 10):
        k = i // 10
        words = items[k][1].split()
        if k % 2:  # reworded: one word in eight is another
            words = [w if n % 8 != 3 else "other" for n, w in enumerate(words)]
        texts[i] = (i, texts[i][1] + " " + " ".join(words) + " " + sentence(rng, 40))
        want.add((i, k))
    frame = spark.createDataFrame([*texts, (500, None), (501, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (77, None), (78, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(frame, benchmark).collect()} == want
    assert decontamination.find_leaks(none, benchmark).count() == 0
    assert decontamination.find_leaks(frame, benchmark.where("false")).count() == 0
    assert decontamination.common_subsequence([1, 2, 3, 4], [2, 9, 4, 1]) == 2


def test_digest_columns(spark):
    frame = spark.createDataFrame([(1, [5, 6], "ab")], "doc_id long, ids array<int>, decoded string")
    row = bpe.digests(frame).first()
    assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (2, hashlib.sha256(b"5,6").hexdigest(), hashlib.sha256(b"ab").hexdigest())


def test_reworded_benchmark_items_are_found_and_shared_common_words_are_not(spark):
    """Made-up items of 40 words: one of every four words replaced still is a find, the common half alone isn't."""
    common = [f"c{i}" for i in range(20)]
    items = [[w for i in range(20) for w in (common[i], f"rare{n}x{i}")] for n in range(12)]
    reworded = [(n, " ".join(f"new{n}x{i}" if (i + i // 4) % 4 == n % 4 else w for i, w in enumerate(words))) for n, words in enumerate(items)]
    clean = [(100 + n, " ".join(w if i % 2 == 0 else f"else{n}x{i}" for i, w in enumerate(items[0]))) for n in range(60)]
    documents = spark.createDataFrame(reworded + clean, "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(words)) for n, words in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(documents, benchmark).collect()}
    assert found == {(n, n) for n in range(12)}


def test_edit_distance_in_words_of_bits():
    rng = random.Random(5)
    pairs = []
    for size in [*range(20, 640, 9)] * 2:
        line = "".join(rng.choices("abcdeé", k=size))
        other = "".join(c + "#" if rng.random() < 0.02 else "" if rng.random() < 0.02 else c for c in line)
        pairs.append(tuple(sorted((line, other), key=len)))
    edits = np.array([len(a) // 20 for a, _ in pairs])
    fits = np.array([len(b) - len(a) for a, b in pairs]) <= edits
    pairs, edits = [p for p, fit in zip(pairs, fits) if fit], edits[fits]
    want = [near(a, b) for a, b in pairs]
    assert True in want and False in want
    assert line_dedup._within_word(pairs, edits).tolist() == want == line_dedup._within_band(pairs, edits).tolist()


def test_groups_of_lines_stay_in_their_partitions(spark):
    texts = [(i, "x" * size) for i, size in enumerate(range(20, 900, 20))]
    keys = line_dedup._keys(spark.createDataFrame(texts, "n long, line string"), 20)
    assert line_dedup._repeated_places(keys, 20).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
