"""Small input tables built in the tests, with the library's declared schemas.

Every row these helpers build is made up for the tests: receipt numbers,
policies, accounts and amounts are invented, not real records.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from closebook import schemas


def d(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def ts(s: str | None) -> dt.datetime | None:
    return None if s is None else dt.datetime.fromisoformat(s)


def receipts(spark, rows):
    """rows: dicts with cnrecibo, cramo, status, fcobro, fdesde, fhasta, gross and optional extras."""
    names = [f.name for f in schemas.POLICY_RECEIPTS.fields]
    out = []
    for r in rows:
        rec = dict.fromkeys(names)
        rec.update(
            cnrecibo=r["cnrecibo"],
            cnpoliza=r.get("cnpoliza", "P-1"),
            cramo=r.get("cramo"),
            iestadorec=r.get("status", "C"),
            ctenedor=r.get("ctenedor", "V-1"),
            fcobro=ts(r.get("fcobro", "2026-01-15 10:00:00")),
            fdesde=ts(r.get("fdesde")),
            fhasta=ts(r.get("fhasta")),
            mprimabruta=d(r.get("gross")),
            mcomision=d(r.get("commission")),
            mpcedida=d(r.get("ceded")),
            xplan=r.get("xplan"),
        )
        out.append(tuple(rec[n] for n in names))
    return spark.createDataFrame(out, schemas.POLICY_RECEIPTS)


def lines(spark, mapping: dict[int, str | None]):
    return spark.createDataFrame(list(mapping.items()), schemas.BUSINESS_LINES)


def covers(spark, rows):
    return spark.createDataFrame([(a, b, None) for a, b in rows], schemas.RECEIPT_COVERS)


def dictionary(spark, rows):
    return spark.createDataFrame(rows, schemas.LINE_MAPPING)


def ledger(spark, rows):
    """rows: (co_cue, fec_emis, descri, debit, credit)."""
    return spark.createDataFrame(
        [(c, ts(f), ts(f), t, d(a), d(b)) for c, f, t, a, b in rows], schemas.LEDGER_ENTRIES
    )


def accounts(spark, rows):
    return spark.createDataFrame(rows, schemas.LEDGER_ACCOUNTS)


def sheet(spark, rows, entidad="E1", fecha=dt.date(2026, 1, 31)):
    """rows: (Codigo, Saldo_inicial, Debe, Haber) as text."""
    return spark.createDataFrame(
        [(entidad, fecha, f"balance_{entidad}.xlsx", i + 1, c, o, de, h, None) for i, (c, o, de, h) in enumerate(rows)],
        schemas.TRIAL_BALANCE_ROWS,
    )


def keys(spark, codes):
    return spark.createDataFrame([(c, i + 1) for i, c in enumerate(codes)], schemas.FILING_KEYS)
