"""Properties of the cession, reserve, totals and closing rules on generated rows.

All rows are generated (made up) for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import builders as B
from closebook.plans import close, filing, reinsurance, reserves
from closebook.rules import WHITESPACE_CHARS

LINES = {1: "INCENDIO", 2: "AUTOMOVIL", 3: "FIANZAS", 4: "OTRO", 5: None}
MAPPING = [("INCENDIO", "Incendio"), ("AUTOMOVIL", "Automóviles"), ("FIANZAS", "Fianzas"),
           ("Responsabilidad Civil Vehículos", "Responsabilidad Civil Vehículos")]

day = st.dates(min_value=dt.date(2025, 6, 1), max_value=dt.date(2027, 6, 1))
money = st.one_of(st.none(), st.decimals(min_value=Decimal("-5000"), max_value=Decimal("100000"), places=2))
receipt = st.fixed_dictionaries(
    {
        "cramo": st.sampled_from([1, 2, 3, 4, 5, None]),
        "fdesde": st.one_of(st.none(), day),
        "fhasta": st.one_of(st.none(), day),
        "gross": money,
        "cover": st.sampled_from([None, "1", "2", "15", " 2 "]),
    }
)


def _detail(spark, rows):
    recs, covers = [], []
    for i, r in enumerate(rows):
        recs.append(
            dict(
                cnrecibo=f"R{i}",
                cramo=r["cramo"],
                fdesde=None if r["fdesde"] is None else f"{r['fdesde']} 00:00:00",
                fhasta=None if r["fhasta"] is None else f"{r['fhasta']} 00:00:00",
                gross=r["gross"],
            )
        )
        if r["cover"] is not None:
            covers.append((f"R{i}", r["cover"]))
    return close.technical_receipt_detail(
        B.receipts(spark, recs), B.lines(spark, LINES), B.covers(spark, covers), B.dictionary(spark, MAPPING)
    )


@settings(max_examples=12, deadline=None)
@given(st.lists(receipt, min_size=0, max_size=25))
def test_cession_and_reserve_laws(spark, rows):
    detail = _detail(spark, rows)
    ces = reinsurance.quota_share_cession(detail).collect()
    for r in ces:
        if r["gross"] is not None:
            assert r["ceded"] + r["retained"] == r["gross"]
        else:
            assert r["ceded"] is None and r["retained"] is None
    early = reserves.unearned_premium_reserve(reinsurance.cession_detail(detail), dt.date(2026, 1, 31))
    late = reserves.unearned_premium_reserve(reinsurance.cession_detail(detail), dt.date(2026, 9, 30))
    a = {r["cnrecibo"]: r for r in early.collect()}
    b = {r["cnrecibo"]: r for r in late.collect()}
    for k, r in a.items():
        assert 0.0 <= r["fraction"] <= 1.0
        assert b[k]["fraction"] <= r["fraction"]
        assert r["reserve_ceded"] + r["reserve_retained"] == r["reserve"]
    report = reserves.unearned_premium_by_line(early).collect()
    total, body = report[-1], report[:-1]
    assert total["is_total"] and not any(r["is_total"] for r in body)
    for c in reserves.RESERVE_MEASURES:
        assert total[c] == sum((r[c] for r in body), Decimal(0))


@settings(max_examples=12, deadline=None)
@given(st.lists(receipt, min_size=1, max_size=25), st.integers(min_value=1, max_value=7))
def test_results_do_not_depend_on_partitioning(spark, rows, parts):
    detail = _detail(spark, rows)
    a = sorted(map(tuple, reinsurance.reinsurance_bordereau(detail).collect()), key=str)
    b = sorted(map(tuple, reinsurance.reinsurance_bordereau(detail.repartition(parts)).collect()), key=str)
    assert a == b


amount_text = st.one_of(
    st.none(),
    st.just(""),
    st.just("#N/A"),
    st.just("1.234,50"),
    st.decimals(min_value=Decimal("-99999"), max_value=Decimal("99999"), places=2).map(str),
)
sheet_row = st.tuples(st.sampled_from(["220101", "440101", "441001", "330101", "339501", "550101", "559501", "999999"]), amount_text, amount_text, amount_text)


@settings(max_examples=12, deadline=None)
@given(st.lists(sheet_row, min_size=0, max_size=30))
def test_closing_entries_balance_and_counts_add_up(spark, rows):
    keys = B.keys(spark, ["220101", "440101", "441001", "330101", "339501", "550101", "559501"])
    sheet = B.sheet(spark, rows) if rows else B.sheet(spark, [("999999", None, None, None)])
    for r in filing.closing_entries(sheet, keys).groupBy("entidad").agg(F.sum("debit").alias("d"), F.sum("credit").alias("c")).collect():
        assert r["d"] == r["c"]
    for r in filing.filings_all_entities_control(sheet, keys).collect():
        assert r["n_rows"] == r["n_unlisted"] + r["n_no_opening"] + r["n_reported"]
    control = filing.balance_control(filing.account_class_totals(filing.regulatory_filing_run(sheet, keys))).collect()
    assert all(r["result_difference"] == 0 for r in control)


keyed_rows = st.lists(
    st.tuples(st.sampled_from([1, 1, 1, 1, 2, 3, None]), st.integers(min_value=0, max_value=50)),
    min_size=0,
    max_size=60,
)


@settings(max_examples=10, deadline=None)
@given(keyed_rows, st.integers(min_value=1, max_value=9))
def test_distributed_operators_match_brute_force(spark, rows, parts):
    import numpy as np

    from closebook.operators.relational import consecutive_ids, exact_quantiles, with_neighbors

    data = [(k, t, i) for i, (k, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "k int, t int, seq int")
    # Consecutive ids follow (t, seq) order from the start value.
    ids = {r["seq"]: r["rid"] for r in consecutive_ids(df, ["t", "seq"], "rid", start=5, partitions=parts).collect()}
    expected = {seq: 5 + pos for pos, (_, _, seq) in enumerate(sorted(data, key=lambda x: (x[1], x[2])))}
    assert ids == expected
    # Neighbors within a key, in (t, seq) order.
    got = {r["seq"]: (r["prev_t"], r["next_seq"]) for r in with_neighbors(df, "k", ["t", "seq"], prev=["t"], nxt=["seq"], partitions=parts).collect()}
    for key in {k for k, _, _ in data}:
        series = sorted((x for x in data if x[0] == key), key=lambda x: (x[1], x[2]))
        for j, (_, t, seq) in enumerate(series):
            prev_t = series[j - 1][1] if j > 0 else None
            next_seq = series[j + 1][2] if j + 1 < len(series) else None
            if key is None:
                prev_t, next_seq = None, None
            assert got[seq] == (prev_t, next_seq)
    # Exact quantiles per key from counts.
    counts = df.where("k IS NOT NULL").groupBy("k", "t").count().withColumnRenamed("count", "n").withColumn("t", F.col("t").cast("double"))
    q = {r["k"]: (r["q0"], r["q1"]) for r in exact_quantiles(counts, "k", "t", "n", [0.1, 0.5]).collect()}
    for key in {k for k, _, _ in data if k is not None}:
        vals = [t for k, t, _ in data if k == key]
        assert np.allclose(q[key], np.percentile(vals, [10, 50]))


code_text = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(["1", "2", "5", "9", "A", "a", "\x00", "é", "Ω", "日", " "]), min_size=0, max_size=10),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["R1", "R2", " R3", "R4 "]), code_text), min_size=0, max_size=40))
def test_smallest_code_matches_binary_string_order(spark, rows):
    covers = spark.createDataFrame([(k, c, None) for k, c in rows], "cnrecibo string, ccober string, mprimacob decimal(18,2)")
    got = {r["cnrecibo"]: (r["ccober"], r["n_rows"], r["n_codes"]) for r in close.coverage_pick(covers).collect()}
    ws = WHITESPACE_CHARS
    expected = {}
    for k, c in rows:
        key = k.strip(ws)
        codes = expected.setdefault(key, [])
        codes.append(None if c is None else c.strip(ws))
    assert set(got) == set(expected)
    for key, codes in expected.items():
        present = [c for c in codes if c is not None]
        smallest = min(present, key=lambda s: s.encode("utf-8")) if present else None
        assert got[key] == (smallest, len(codes), len(set(present)))


def test_smallest_code_with_long_codes(spark):
    # Made-up codes longer than seven bytes, sharing prefixes with short ones.
    rows = [("R1", "ABCDEFGHIJ"), ("R1", "ABCDEFGH"), ("R1", "ABCDEFG"), ("R2", "ZZZZZZZZZ1"), ("R2", "ZZZZZZZZZ0"), ("R3", "B"), ("R3", "AAAAAAAAAAAA")]
    covers = spark.createDataFrame([(k, c, None) for k, c in rows], "cnrecibo string, ccober string, mprimacob decimal(18,2)")
    got = {r["cnrecibo"]: r["ccober"] for r in close.coverage_pick(covers).collect()}
    assert got == {"R1": "ABCDEFG", "R2": "ZZZZZZZZZ0", "R3": "AAAAAAAAAAAA"}
