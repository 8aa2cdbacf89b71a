"""Expressions shared by the DuckDB statements of each job's result.

These statements restate each job's result in plain SQL over the same
tables, so tests can compare the Spark plan with an independent engine.
"""

from __future__ import annotations

from closebook import rules

# Unicode white space as a DuckDB string expression, for trim(x, chars).
WS = "(" + "||".join(f"chr({ord(c)})" for c in rules.WHITESPACE_CHARS) + ")"

# Period bounds of the default close as timestamp literals.
F1 = "TIMESTAMP '2026-01-01 00:00:00'"
F2_NEXT = "TIMESTAMP '2026-02-01 00:00:00'"
F2 = "TIMESTAMP '2026-01-31 00:00:00'"


def trim(x: str) -> str:
    """Unicode white space removed from both ends of a text expression."""
    return f"trim({x}, {WS})"


def receipt_no(x: str) -> str:
    """Receipt number after `Nro_Recibo` or `RECIBO` and one white-space character; null if none."""
    return f"nullif(regexp_extract({x}, '(?:Nro_Recibo|RECIBO){rules.WHITESPACE_CLASS}([0-9-]+)', 1), '')"


def premium_name(x: str, trimmed: bool = True) -> str:
    """Line name of a premium account name; null if it is not one."""
    e = f"nullif(regexp_extract({x}, '(?:PRIMAS COBRADAS -|Prima Cobrada -){rules.WHITESPACE_CLASS}(.*)', 1), '')"
    return trim(e) if trimmed else e


def commission_name(x: str, trimmed: bool = True) -> str:
    """Line name of a commission account name; null if it is not one."""
    e = f"nullif(regexp_extract({x}, '(?:Comisiones -){rules.WHITESPACE_CLASS}(.*)', 1), '')"
    return trim(e) if trimmed else e


NON_LINE_COMMISSIONS = ", ".join(f"'{n}'" for n in rules.NON_LINE_COMMISSIONS)

CESSION_RATE_CASE = (
    "CASE "
    + " ".join(f"WHEN {{line}} = '{k}' THEN CAST({v} AS DECIMAL(5,4))" for k, v in rules.CESSION_RATES.items())
    + " ELSE CAST(0 AS DECIMAL(5,4)) END"
)


def collected(where_period: str) -> str:
    """Receipt status C (any case or padding) and a period predicate."""
    return f"upper({trim('iestadorec')}) = 'C' AND {where_period}"


# Policy-side detail of the close for a period predicate on fcobro: every
# collected receipt with raw line, chosen coverage, line and standard line.
def technical_detail_cte(period: str) -> str:
    """Common table expressions ending in `tech`, the classified receipts of a period."""
    return f"""
r AS (
  SELECT {trim('cnrecibo')} AS cnrecibo, cnpoliza, ctenedor, cramo, fcobro, fdesde, fhasta, xplan,
         mprimabruta AS gross, mcomision AS commission, mpcedida AS ceded
  FROM policy_receipts
  WHERE {collected(period)}
),
cov AS (
  SELECT {trim('cnrecibo')} AS cnrecibo, min({trim('ccober')}) AS ccober FROM receipt_covers GROUP BY 1
),
dict AS (SELECT DISTINCT ramo_original, ramo_estandar FROM line_mapping),
d AS (
  SELECT r.*, {trim('b.xdescripcion_l')} AS raw_line, cov.ccober
  FROM r LEFT JOIN business_lines b ON r.cramo = b.cramo LEFT JOIN cov ON r.cnrecibo = cov.cnrecibo
),
l AS (
  SELECT *, CASE WHEN raw_line = 'AUTOMOVIL' AND NOT coalesce(ccober IN ('1', '2'), false)
                 THEN 'Responsabilidad Civil Vehículos' ELSE raw_line END AS line
  FROM d
),
tech AS (
  SELECT l.*, dict.ramo_estandar AS standard_line FROM l LEFT JOIN dict ON l.line = dict.ramo_original
)"""


DEFAULT_PERIOD = f"fcobro >= {F1} AND fcobro < {F2_NEXT}"


# Ledger accounts classified once: premium and commission accounts of insurance
# lines with their standard line (unmapped names kept with a null line).
ACCOUNT_LINES_CTE = f"""
acc_named AS (
  SELECT co_cue, des_cue, 'premium' AS kind, {premium_name('des_cue')} AS name
  FROM ledger_accounts WHERE {premium_name('des_cue')} IS NOT NULL
  UNION ALL
  SELECT co_cue, des_cue, 'commission' AS kind, {commission_name('des_cue')} AS name
  FROM ledger_accounts
  WHERE {commission_name('des_cue')} IS NOT NULL AND {commission_name('des_cue')} NOT IN ({NON_LINE_COMMISSIONS})
),
acc AS (
  SELECT a.*, m.ramo_estandar AS standard_line
  FROM acc_named a LEFT JOIN (SELECT DISTINCT ramo_original, ramo_estandar FROM line_mapping) m
    ON a.name = m.ramo_original
)"""

LEDGER_PERIOD = f"fec_emis >= {F1} AND fec_emis < {F2_NEXT}"
