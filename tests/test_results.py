"""The loss ratio and the reserve for unreported claims on rows worked out by hand.

All claims and receipts here are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

import builders as B
from closebook import schemas
from closebook.plans import results


def claims(spark, rows):
    """rows: dicts with any of the claims' columns."""
    names = [f.name for f in schemas.CLAIMS.fields]
    return spark.createDataFrame([tuple({"nsiniestro": i, "cramo": 1, **r}.get(n) for n in names) for i, r in enumerate(rows)], schemas.CLAIMS)


def test_unreported_claims_follow_the_triangle(spark):
    lines, mapping = B.lines(spark, {1: "INCENDIO"}), B.dictionary(spark, [("INCENDIO", "Incendio")])
    # Occurrence month, notice month, estimate. Reported after 0, 1, 2 months: October 100, 150, 165; November 200, 250; December 80.
    cells = [("10", "10", 100), ("10", "11", 50), ("10", "12", 15), ("11", "11", 200), ("11", "12", 50), ("12", "12", 80)]
    rows = [{"focurrencia": B.ts(f"2025-{o}-05"), "fnotificacion": B.ts(f"2025-{n}-20"), "mestimado": B.d(x)} for o, n, x in cells]
    rows.append({"focurrencia": B.ts("2025-12-31"), "fnotificacion": B.ts("2026-01-01"), "mestimado": B.d(999)})  # not yet known
    got = {str(r.occurrence_month): r for r in results.ibnr_reserve_by_line(claims(spark, rows), lines, mapping, "2025-12-31").collect()}
    first, second = (150 + 250) / (100 + 200), 165 / 150
    assert {k: r.reported for k, r in got.items()} == {"2025-10-01": 165, "2025-11-01": 250, "2025-12-01": 80}
    assert [round(got[f"2025-{m}-01"].factor, 9) for m in ("10", "11", "12")] == [1, round(second, 9), round(first * second, 9)]
    assert [got[f"2025-{m}-01"].ibnr for m in ("10", "11", "12")] == [0, 25, Decimal("37.33")]


def test_loss_ratio_of_a_period(spark):
    lines, mapping = B.lines(spark, {1: "INCENDIO"}), B.dictionary(spark, [("INCENDIO", "Incendio")])
    receipts = B.receipts(spark, [
        {"cnrecibo": "1", "cramo": 1, "gross": 100, "fdesde": "2025-12-22", "fhasta": "2026-01-11", "fcobro": "2025-12-20"},  # 10 of 20 days
        {"cnrecibo": "2", "cramo": 1, "gross": 30, "fdesde": None, "fhasta": None},  # without a term, collected in the period
        {"cnrecibo": "3", "cramo": 1, "gross": 30, "fdesde": None, "fhasta": None, "fcobro": "2025-12-20"},
        {"cnrecibo": "4", "cramo": 2, "gross": 50, "fdesde": "2026-02-01", "fhasta": "2026-03-01"},  # not begun, no line
        {"cnrecibo": "5", "cramo": 1, "gross": 500, "fdesde": "2026-01-01", "fhasta": "2026-02-01", "status": "P"},
    ])
    paid = lambda *days: [(i, B.ts(day), B.d(x)) for i, (day, x) in enumerate(days)]
    cost = claims(spark, [
        {"fnotificacion": B.ts("2025-12-01"), "mestimado": B.d(60), "pagos": paid(("2026-01-10", 20)) * 2},  # paid 20 once, reserve 60 to 40
        {"fnotificacion": B.ts("2026-01-05"), "mestimado": B.d(24)},  # reserve 0 to 24
    ])
    got = {(r.line, r.is_total): tuple(r)[2:] for r in results.loss_ratio_by_line(receipts, lines, B.covers(spark, [("1", "1")]), mapping, cost).collect()}
    assert got == {("Incendio", False): (80, 20, 4, 24, 0.3), (None, False): (0, 0, 0, 0, None), (None, True): (80, 20, 4, 24, 0.3)}
