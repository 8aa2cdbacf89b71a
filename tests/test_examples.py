"""Worked examples with results derived by hand from the close's formulas.

The receipts, journal lines and sheets here are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

import builders as B
from closebook.plans import close, filing, reinsurance, reserves

LINES = {1: "INCENDIO  ", 2: "AUTOMOVIL", 3: "\xa0FIANZAS", 4: "DESCONOCIDO", 5: "Funerarios Individual"}
MAPPING = [
    ("INCENDIO", "Incendio"),
    ("Incendio", "Incendio"),
    ("AUTOMOVIL", "Automóviles"),
    ("Responsabilidad Civil Vehículos", "Responsabilidad Civil Vehículos"),
    ("FIANZAS", "Fianzas"),
    ("Funerarios Individual", "Servicios Funerarios"),
    ("Funerarios Individual", "Servicios Funerarios"),
]


def _inputs(spark):
    receipts = B.receipts(
        spark,
        [
            dict(cnrecibo="R1 ", cramo=1, fdesde="2026-01-01 00:00:00", fhasta="2027-01-01 00:00:00", gross=3650),
            dict(cnrecibo="R2", cramo=2, fdesde="2026-01-21 00:00:00", fhasta="2026-02-20 00:00:00", gross=300),
            dict(cnrecibo="R3", cramo=2, fdesde="2026-02-10 00:00:00", fhasta="2026-03-12 00:00:00", gross=100),
            dict(cnrecibo="R4", cramo=2, fdesde="2026-01-01 00:00:00", fhasta="2026-01-31 00:00:00", gross=200),
            dict(cnrecibo="R5", cramo=3, fdesde="2026-02-05 00:00:00", fhasta="2026-02-05 00:00:00", gross=1000, status="c "),
            dict(cnrecibo="R6", cramo=4, fdesde="2026-01-31 00:00:00", fhasta="2026-02-10 00:00:00", gross=50, fcobro="2026-01-31 23:59:00"),
            # Outside the close: pending, and collected the day after the period.
            dict(cnrecibo="R7", cramo=1, gross=999, status="P"),
            dict(cnrecibo="R8", cramo=1, gross=999, fcobro="2026-02-01 00:00:00"),
        ],
    )
    covers = B.covers(spark, [("R2", "1 "), ("R2", "1 "), (" R3", "15"), ("R3", None), ("R9", "1")])
    return receipts, B.lines(spark, LINES), covers, B.dictionary(spark, MAPPING)


def test_reserve_example(spark):
    receipts, lines, covers, mapping = _inputs(spark)
    detail = close.technical_receipt_detail(receipts, lines, covers, mapping)
    res = reserves.unearned_premium_reserve(reinsurance.cession_detail(detail))
    got = {r["cnrecibo"]: r for r in res.collect()}
    assert set(got) == {"R1", "R2", "R3", "R4", "R5", "R6"}
    expect = {
        "R1": ("Incendio", "2920.00", 335, 365, "3350.00", "2680.00"),
        "R2": ("Automóviles", "0.00", 20, 30, "200.00", "0.00"),
        "R3": ("Responsabilidad Civil Vehículos", "70.00", 30, 30, "100.00", "70.00"),
        "R4": ("Responsabilidad Civil Vehículos", "140.00", 0, 30, "0.00", "0.00"),
        "R5": ("Fianzas", "450.00", 0, 0, "0.00", "0.00"),
        "R6": (None, "0.00", 10, 10, "50.00", "0.00"),
    }
    for k, (line, ceded, left, term, reserve, reserve_ceded) in expect.items():
        r = got[k]
        assert (r["standard_line"], str(r["ceded"]), r["unexpired_days"], r["term_days"]) == (line, ceded, left, term)
        assert (str(r["reserve"]), str(r["reserve_ceded"])) == (reserve, reserve_ceded)
        assert r["reserve_ceded"] + r["reserve_retained"] == r["reserve"]
    report = reserves.unearned_premium_by_line(res).collect()
    total = report[-1]
    assert total["is_total"] and total["line"] is None
    assert [str(total[c]) for c in ("premium", "reserve", "ceded", "reserve_ceded", "retained", "reserve_retained")] == [
        "5300.00", "3700.00", "3580.00", "2750.00", "1720.00", "950.00",
    ]


def test_reconciliation_example(spark):
    receipts, lines, covers, mapping = _inputs(spark)
    accounts = B.accounts(
        spark,
        [
            ("P1", "PRIMAS COBRADAS - Incendio "),
            ("C1", "Comisiones - Incendio"),
            ("P2", "Prima Cobrada - Funerarios Individual"),
            ("C2", "Comisiones - Bancarios"),
            ("P3", "PRIMAS COBRADAS - Desconocido"),
        ],
    )
    ledger = B.ledger(
        spark,
        [
            ("P1", "2026-01-10 00:00:00", "RECIBO R1", 0, 3650),
            ("P1", "2026-01-20 00:00:00", "reverso", 100, 0),
            ("C1", "2026-01-10 00:00:00", None, 365, 0),
            ("P2", "2026-01-31 18:00:00", "Nro_Recibo 77", 0, 80),
            ("C2", "2026-01-10 00:00:00", None, 9, 0),
            ("P3", "2026-01-10 00:00:00", None, 0, 50),
            ("P1", "2026-02-01 00:00:00", "next period", 0, 1),
            ("ZZ", "2026-01-10 00:00:00", "unknown account", 0, 5),
        ],
    )
    report = close.month_end_premium_close(receipts, lines, covers, mapping, ledger, accounts)
    rows = report.collect()
    diff = {(r["line"], r["is_total"]): r["premium_difference"] for r in rows}
    assert diff == {
        ("Automóviles", False): Decimal("-300.00"),
        ("Fianzas", False): Decimal("-1000.00"),
        ("Incendio", False): Decimal("100.00"),
        ("Responsabilidad Civil Vehículos", False): Decimal("-300.00"),
        ("Servicios Funerarios", False): Decimal("80.00"),
        (None, False): Decimal("-50.00"),
        (None, True): Decimal("-1470.00"),
    }
    assert [r["line"] for r in rows][-2:] == [None, None] and rows[-1]["is_total"]
    incendio = next(r for r in rows if r["line"] == "Incendio")
    assert incendio["accounting_commission"] == Decimal("365.00")
    drill = close.reconciliation_drilldown(receipts, lines, covers, mapping, ledger, accounts, "Incendio").collect()
    assert sum(r["premium"] for r in drill if r["source"] == "premium") == Decimal("3750.00")
    assert sum(r["premium"] for r in drill if r["source"] == "technical") == Decimal("3650.00")
    legacy = {r["line"]: r for r in close.legacy_premium_close(receipts, lines, covers, mapping, ledger, accounts).collect() if not r["is_total"]}
    # The previous close system doubled a raw name listed twice and missed the untrimmed premium name.
    assert legacy["Servicios Funerarios"]["accounting_premium"] == Decimal("160.00")
    assert "Incendio" in legacy and legacy["Incendio"]["accounting_premium"] == Decimal("0.00")
    # R6 was collected at 23:59 on the last day: kept by the close, missed by the previous system.
    assert None not in legacy


def test_empty_period_gives_zero_totals_row(spark):
    receipts, lines, covers, mapping = _inputs(spark)
    empty_ledger = B.ledger(spark, [])
    accounts = B.accounts(spark, [("P1", "PRIMAS COBRADAS - Incendio")])
    rows = close.month_end_premium_close(receipts, lines, covers, mapping, empty_ledger, accounts, "2020-01-01", "2020-01-31").collect()
    assert len(rows) == 1 and rows[0]["is_total"] and all(rows[0][c] == 0 for c in close.MEASURES)


SHEET = [
    ("220101", "1000", "500", "200"),
    ("220102", "", "7", "0"),
    ("440101", "-1000", "0", "0"),
    ("330101", "0", "200", "0"),
    ("550101", "0", "0", "500"),
    ("999999", "1", "1", "1"),
]
KEYS = ["220101", "220102", "440101", "330101", "550101"]


def test_filing_profit_example(spark):
    rows, keys = B.sheet(spark, SHEET), B.keys(spark, KEYS)
    got = [
        ";".join([r["clave"], r["fecha"], r["saldo_inicial"], r["debe"], r["haber"]])
        for r in filing.regulatory_filing_run(rows, keys).orderBy("line_no").collect()
    ]
    assert got == [
        "220101;31-01-2026;1000.00;500.00;200.00",
        "440101;31-01-2026;1000.00;0.00;0.00",
        "330101;31-01-2026;0.00;200.00;0.00",
        "550101;31-01-2026;0.00;0.00;500.00",
        "44090302;31-01-2026;0.00;0.00;300.00",
        "339502;31-01-2026;0.00;300.00;0.00",
    ]
    control = filing.balance_control(filing.account_class_totals(filing.regulatory_filing_run(rows, keys))).first()
    assert [str(control[c]) for c in ("assets", "liabilities_equity", "income", "expense")] == ["1300.00", "1300.00", "500.00", "500.00"]
    assert control["balance_difference"] == control["result_difference"] == control["control"] == 0
    summary = filing.filings_all_entities_control(rows, keys).first()
    assert (summary["n_rows"], summary["n_unlisted"], summary["n_no_opening"], summary["n_reported"]) == (6, 1, 1, 4)


def test_filing_loss_example(spark):
    loss = [("220101", "1000", "500", "800"), SHEET[1], SHEET[2], ("330101", "0", "800", "0"), SHEET[4], SHEET[5]]
    rows, keys = B.sheet(spark, loss), B.keys(spark, KEYS)
    closing = filing.closing_entries(rows, keys).orderBy("seq").collect()
    assert [(r["clave"], str(r["debit"]), str(r["credit"])) for r in closing] == [
        ("44090403", "300.00", "0.00"),
        ("559502", "0.00", "300.00"),
    ]
    control = filing.balance_control(filing.account_class_totals(filing.regulatory_filing_run(rows, keys))).first()
    assert [str(control[c]) for c in ("assets", "liabilities_equity", "income", "expense")] == ["700.00", "700.00", "800.00", "800.00"]
    assert control["control"] == 0


def test_sheet_without_reportable_rows_files_only_closing_rows(spark):
    rows, keys = B.sheet(spark, [("999999", "1", "1", "1")]), B.keys(spark, KEYS)
    got = filing.regulatory_filing_run(rows, keys).orderBy("line_no").collect()
    assert [(r["line_no"], r["clave"], r["haber"]) for r in got] == [(1, "44090302", "0.00"), (2, "339502", "0.00")]


def test_drilldowns_add_up_to_their_report_rows(spark, sf0001):
    from closebook import jobs

    report = {(r["line"], r["is_total"]): r for r in jobs.month_end_premium_close(spark, sf0001).collect()}
    lines = [k[0] for k in report if not k[1]]
    for line in [None, *sorted(x for x in lines if x is not None)[:2]]:
        if (line, False) not in report:
            continue
        rows = jobs.reconciliation_drilldown(spark, sf0001, line).collect()
        row = report[(line, False)]

        def total(source, col):
            return sum((r[col] or 0 for r in rows if r["source"] == source), Decimal(0))

        assert total("technical", "premium") == row["technical_premium"]
        assert total("technical", "commission") == row["technical_commission"]
        assert total("premium", "premium") == row["accounting_premium"]
        assert total("commission", "commission") == row["accounting_commission"]


def test_filing_legacy_missing_movement_gives_na_closing_rows(spark):
    # A made-up sheet whose income row has no credit amount.
    rows = B.sheet(spark, [("550101", "0", "0", "#N/A"), ("330101", "0", "200", "0")])
    keys = B.keys(spark, ["550101", "330101"])
    current = filing.regulatory_filing_run(rows, keys).orderBy("line_no").collect()
    legacy = filing.regulatory_filing_run(rows, keys, legacy=True).orderBy("line_no").collect()
    assert [(r["clave"], r["debe"], r["haber"]) for r in current[-2:]] == [("44090403", "200.00", "0.00"), ("559502", "0.00", "200.00")]
    assert [(r["clave"], r["debe"], r["haber"]) for r in legacy[-2:]] == [("44090302", "0.00", "NA"), ("339502", "NA", "0.00")]
    assert filing.period_result(rows, keys, legacy=True).first()["result"] is None
