"""Column functions on small rows built here, odd cases included."""

from __future__ import annotations

from pyspark.sql import functions as F

from closebook.functions.text import (
    account_line_name,
    commission_name,
    lenient_amount,
    normalized_status,
    premium_name,
    receipt_number,
    trim_ws,
)


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_trim_removes_unicode_white_space(spark):
    got = _one(spark, trim_ws, ["\xa0FIANZAS\xa0\xa0", " SALUD\t", "  ", None, "a b"])
    assert got == ["FIANZAS", "SALUD", "", None, "a b"]


def test_status_ignores_case_and_padding(spark):
    assert _one(spark, normalized_status, ["c", "C ", " C", "P", None]) == ["C", "C", "C", "P", None]


def test_receipt_number_rules(spark):
    values = [
        "RECIBO 18-0000000123 pago",
        "Cobro Nro_Recibo 05-1 x",
        "RECIBO  18-1",  # two spaces: no number
        "recibo 18-1",  # lower case: no number
        "Asiento 1 RECIBO X RECIBO 19-2",
        None,
        "",
    ]
    assert _one(spark, receipt_number, values) == ["18-0000000123", "05-1", None, None, "19-2", None, None]


def test_account_names(spark):
    values = ["PRIMAS COBRADAS - Incendio ", "Prima Cobrada - Crédito", "Comisiones - Bancarios", "CAJA", "PRIMAS COBRADAS -X"]
    assert _one(spark, premium_name, values) == ["Incendio", "Crédito", None, None, None]
    assert _one(spark, commission_name, values) == [None, None, "Bancarios", None, None]
    assert _one(spark, lambda c: premium_name(c, trim=False), values)[0] == "Incendio "
    assert _one(spark, account_line_name, values) == ["Incendio", "Crédito", "Bancarios", None, None]


def test_lenient_amounts(spark):
    values = ["-1234.50", " 12.5 ", "1.234,50", "#N/A", "", None, "7", "1.", ".5", "--1"]
    got = _one(spark, lenient_amount, values)
    assert [None if g is None else str(g) for g in got] == ["-1234.50", "12.50", None, None, None, None, "7.00", None, None, None]


def test_neighbors_split_a_hot_key_across_partitions(spark):
    from pyspark.sql import Window

    from closebook.operators.relational import with_neighbors

    # One key holds most rows; with 7 range partitions its rows span several of them.
    rows = [(1 if i % 10 else (i % 3) + 2, i // 2, i, f"s{i % 5}") for i in range(400)]
    df = spark.createDataFrame(rows, "k int, t int, seq int, v string")
    got = with_neighbors(df, "k", ["t", "seq"], prev=["v"], nxt=["t"], partitions=7)
    w = Window.partitionBy("k").orderBy("t", "seq")
    want = df.select("k", "t", "seq", "v", F.lag("v").over(w).alias("prev_v"), F.lead("t").over(w).alias("next_t"))
    key = lambda r: (r["k"], r["t"], r["seq"])
    assert sorted([(key(r), r["prev_v"], r["next_t"]) for r in got.collect()]) == sorted(
        [(key(r), r["prev_v"], r["next_t"]) for r in want.collect()]
    )


def test_exact_quantiles_match_linear_interpolation(spark):
    import numpy as np

    from closebook.operators.relational import exact_quantiles

    # Groups with repeats, a single value and a long run of one value.
    values = {"a": [5, 1, 1, 3, 9, 9, 9, 2], "b": [7], "c": [4] * 50 + [100]}
    rows = []
    for g, vs in values.items():
        for v in set(vs):
            rows.append((g, float(v), vs.count(v)))
    counts = spark.createDataFrame(rows, "g string, v double, n long")
    got = {r["g"]: (r["q0"], r["q1"], r["q2"]) for r in exact_quantiles(counts, "g", "v", "n", [0.25, 0.5, 0.75]).collect()}
    for g, vs in values.items():
        assert np.allclose(got[g], np.percentile(vs, [25, 50, 75]))


def test_clean_names(spark):
    from closebook.operators.relational import clean_names

    df = spark.createDataFrame([(1, 2, 3, 4)], ["Código", "Saldo Inicial", "saldo_inicial", "DebeTotal"])
    assert clean_names(df).columns == ["codigo", "saldo_inicial", "saldo_inicial_2", "debe_total"]


def test_net_ledger_premium_offsets_reversals(spark):
    import builders as B
    from closebook.plans import close

    accounts = B.accounts(spark, [("P1", "PRIMAS COBRADAS - Incendio"), ("C1", "Comisiones - Incendio")])
    ledger = B.ledger(
        spark,
        [("P1", "2026-01-10 00:00:00", None, 0, 3650), ("P1", "2026-01-11 00:00:00", None, 100, 0), ("C1", "2026-01-10 00:00:00", None, 365, 0)],
    )
    mapping = B.dictionary(spark, [("Incendio", "Incendio")])
    gross = close.accounting_premiums_by_line(ledger, accounts, mapping).first()
    net = close.accounting_premiums_by_line(ledger, accounts, mapping, net=True).first()
    assert (str(gross["premium"]), str(net["premium"]), str(net["commission"])) == ("3750.00", "3550.00", "365.00")


def test_missing_profile_on_a_wide_frame(spark):
    from closebook.plans.profiling import profile_missing

    # 70 made-up columns, more than one null bitmask holds; nulls on a pattern.
    n_cols, n_rows = 70, 23
    rows = [tuple([f"k{r:03d}"] + [None if (r * (c + 1)) % 7 == 0 else c for c in range(n_cols)]) for r in range(n_rows)]
    schema = "key string, " + ", ".join(f"c{c} int" for c in range(n_cols))
    df = spark.createDataFrame(rows, schema)
    got = {(r["band"], r["column"]): (r["n_rows"], r["null_share"]) for r in profile_missing(df, "key", bins=4).collect()}
    ordered = sorted(rows)
    for rank, row in enumerate(ordered, start=1):
        band = (rank - 1) * 4 // n_rows + 1
        assert (band, "key") in got
    for band in range(1, 5):
        members = [row for rank, row in enumerate(ordered, start=1) if (rank - 1) * 4 // n_rows + 1 == band]
        for c in range(n_cols):
            share = sum(1 for m in members if m[c + 1] is None) / len(members)
            assert got[(band, f"c{c}")] == (len(members), share)
