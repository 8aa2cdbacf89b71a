"""Further views of the period's premium: refunds, tariff coverages and late journal lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook import rules, sqlparts as S
from closebook.functions.dates import as_date, ts_literal
from closebook.functions.text import trim_ws
from closebook.operators.dictionary import checked_dictionary
from closebook.operators.relational import bounded_broadcast, sum_or_zero, with_totals_row
from closebook.plans.close import account_lines, collected_receipts, ledger_in_period, line_amount

DEFAULT_REPORTED = dt.date(2026, 2, 5)


def premium_refunds_by_line(detail: DataFrame) -> DataFrame:
    """Premium collected, refunded through credit notes (negative receipts) and net, per standard line, with totals."""
    gross = F.col("gross")
    by_line = detail.groupBy(F.col("standard_line").alias("line")).agg(
        sum_or_zero(F.when(gross > 0, gross)).alias("collected"),
        sum_or_zero(F.when(gross < 0, -gross)).alias("refunded"),
        sum_or_zero(gross).alias("net"),
        F.count_if(gross < 0).alias("n_refunds"),
    )
    report = with_totals_row(by_line, "line", ["collected", "refunded", "net", "n_refunds"])
    return report.withColumn("n_refunds", F.col("n_refunds").cast("long"))


def premium_by_coverage(receipts: DataFrame, covers: DataFrame, master: DataFrame, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2) -> DataFrame:
    """Premium collected in the period per tariff coverage code, described from the coverage master.

    Codes that the master lacks are kept and marked. Coverages are summed per
    receipt first, so counting a code's receipts needs no distinct count.
    """
    paid = collected_receipts(receipts, f1, f2).select(trim_ws("cnrecibo").alias("cnrecibo"))
    rows = covers.select(trim_ws("cnrecibo").alias("cnrecibo"), trim_ws("ccober").alias("ccober"), "mprimacob")
    per_receipt = rows.join(paid, "cnrecibo", "left_semi").distinct().groupBy("cnrecibo", "ccober").agg(F.sum("mprimacob").alias("premium"))
    per_code = per_receipt.groupBy("ccober").agg(F.count(F.lit(1)).alias("n_receipts"), sum_or_zero("premium").alias("premium"))
    described = master.groupBy(trim_ws("ccobertura").alias("ccober")).agg(
        F.min_by(F.struct(trim_ws("xdescripcion").alias("description"), F.col("xtipo").alias("type")), F.col("ccobertura")).alias("_m")
    )
    return per_code.join(bounded_broadcast(described), "ccober", "left").select(
        "ccober", "_m.description", "_m.type", F.col("_m").isNotNull().alias("listed"), "n_receipts", "premium"
    )


def close_restatement_by_line(
    ledger: DataFrame, accounts: DataFrame, mapping: DataFrame, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2, reported=DEFAULT_REPORTED
) -> DataFrame:
    """Ledger premium and commission per line, apart for lines registered after the day the close was reported."""
    named = account_lines(accounts, checked_dictionary(mapping)).where(F.col("standard_line").isNotNull())
    late = F.coalesce(F.col("fec_reg") >= ts_literal(as_date(reported) + dt.timedelta(days=1)), F.lit(False))
    rows = ledger_in_period(ledger, f1, f2).select("co_cue", line_amount().alias("amount"), late.alias("late")).join(bounded_broadcast(named), "co_cue")
    measures = {
        f"{kind}_{name}": sum_or_zero(F.when((F.col("kind") == kind) & (F.col("late") == is_late), F.col("amount")))
        for kind in ("premium", "commission")
        for name, is_late in (("reported", False), ("late", True))
    }
    by_line = rows.groupBy(F.col("standard_line").alias("line")).agg(*[m.alias(n) for n, m in measures.items()], F.count_if("late").alias("n_late"))
    return with_totals_row(by_line, "line", [*measures, "n_late"]).withColumn("n_late", F.col("n_late").cast("long"))


# Expected results as DuckDB SQL.
PREMIUM_REFUNDS_BY_LINE_SQL = f"""
WITH {S.technical_detail_cte(S.DEFAULT_PERIOD)}
SELECT standard_line AS line, grouping(standard_line) = 1 AS is_total,
       CAST(coalesce(sum(greatest(gross, 0)), 0) AS DECIMAL(28,2)) AS collected,
       CAST(coalesce(sum(greatest(-gross, 0)), 0) AS DECIMAL(28,2)) AS refunded,
       CAST(coalesce(sum(gross), 0) AS DECIMAL(28,2)) AS net, count(*) FILTER (gross < 0) AS n_refunds
FROM tech GROUP BY GROUPING SETS ((standard_line), ())
"""

PREMIUM_BY_COVERAGE_SQL = f"""
WITH c AS (
  SELECT DISTINCT {S.trim('cnrecibo')} AS cnrecibo, {S.trim('ccober')} AS ccober, mprimacob FROM receipt_covers
  WHERE {S.trim('cnrecibo')} IN (SELECT {S.trim('cnrecibo')} FROM policy_receipts WHERE {S.collected(S.DEFAULT_PERIOD)})
),
m AS (SELECT * FROM coverages QUALIFY row_number() OVER (PARTITION BY {S.trim('ccobertura')} ORDER BY ccobertura) = 1)
SELECT c.ccober, {S.trim('any_value(m.xdescripcion)')} AS description, any_value(m.xtipo) AS type, count(m.ccobertura) > 0 AS listed,
       count(DISTINCT cnrecibo) AS n_receipts, CAST(coalesce(sum(mprimacob), 0) AS DECIMAL(28,2)) AS premium
FROM c LEFT JOIN m ON {S.trim('m.ccobertura')} = c.ccober GROUP BY c.ccober
"""

CLOSE_RESTATEMENT_BY_LINE_SQL = f"""
WITH {S.ACCOUNT_LINES_CTE},
e AS (
  SELECT a.standard_line AS line, a.kind, abs(monto_d - monto_h) AS v, coalesce(fec_reg >= TIMESTAMP '2026-02-06 00:00:00', false) AS late
  FROM ledger_entries l JOIN acc a ON l.co_cue = a.co_cue WHERE a.standard_line IS NOT NULL AND {S.LEDGER_PERIOD}
)
SELECT line, grouping(line) = 1 AS is_total,
       CAST(coalesce(sum(v) FILTER (kind = 'premium' AND NOT late), 0) AS DECIMAL(28,2)) AS premium_reported,
       CAST(coalesce(sum(v) FILTER (kind = 'premium' AND late), 0) AS DECIMAL(28,2)) AS premium_late,
       CAST(coalesce(sum(v) FILTER (kind = 'commission' AND NOT late), 0) AS DECIMAL(28,2)) AS commission_reported,
       CAST(coalesce(sum(v) FILTER (kind = 'commission' AND late), 0) AS DECIMAL(28,2)) AS commission_late,
       count(*) FILTER (late) AS n_late
FROM e GROUP BY GROUPING SETS ((line), ())
"""
