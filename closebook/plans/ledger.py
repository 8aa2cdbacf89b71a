"""General-ledger jobs: period extracts, receipt matching and account movements.

Journal lines are the largest input. Every job filters them at the Parquet
scan (by posting date) before anything else, joins accounts by broadcast
after a size check, and aggregates partially before any shuffle. The
operating bank account alone holds a large share of the lines; grouping by
account is still safe because partial aggregation collapses it map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook import rules, sqlparts as S
from closebook.functions.dates import as_date, in_days
from closebook.functions.text import receipt_number, trim_ws
from closebook.operators.dictionary import checked_dictionary
from closebook.operators.relational import bounded_broadcast, sum_or_zero
from closebook.plans.close import account_lines, collected_receipts, ledger_in_period, line_amount, named_accounts
from closebook.schemas import TOTAL


def ledger_detail_export(ledger: DataFrame, accounts: DataFrame, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2) -> DataFrame:
    """The period's journal lines with account name, balance and receipt number."""
    acc = bounded_broadcast(accounts.select("co_cue", "des_cue"))
    return (
        ledger_in_period(ledger, f1, f2)
        .join(acc, "co_cue", "left")
        .select(
            "co_cue",
            "des_cue",
            receipt_number("descri").alias("receipt_no"),
            "fec_emis",
            "descri",
            "monto_d",
            "monto_h",
            (F.col("monto_d") - F.col("monto_h")).cast("decimal(18,2)").alias("saldo"),
        )
    )


def _kind_detail(ledger, accounts, mapping, kind: str, name_col: str, f1, f2) -> DataFrame:
    dictionary = checked_dictionary(mapping)
    acc = bounded_broadcast(
        account_lines(accounts, dictionary)
        .where((F.col("kind") == kind) & F.col("standard_line").isNotNull())
        .select("co_cue", "des_cue", F.col("name").alias(name_col), "standard_line")
    )
    saldo = (F.col("monto_d") - F.col("monto_h")).cast("decimal(18,2)")
    return (
        ledger_in_period(ledger, f1, f2)
        .join(acc, "co_cue")
        .select(
            "co_cue",
            "des_cue",
            name_col,
            "standard_line",
            receipt_number("descri").alias("receipt_no"),
            "fec_emis",
            "descri",
            "monto_d",
            "monto_h",
            saldo.alias("saldo"),
            F.abs(saldo).alias("amount"),
        )
    )


def ledger_premium_detail(ledger, accounts, mapping, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2) -> DataFrame:
    """Journal lines of the period on premium accounts, with receipt number and standard line."""
    return _kind_detail(ledger, accounts, mapping, "premium", "premium_name", f1, f2)


def ledger_commission_detail(ledger, accounts, mapping, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2) -> DataFrame:
    """Journal lines of the period on commission accounts of insurance lines."""
    return _kind_detail(ledger, accounts, mapping, "commission", "commission_name", f1, f2)


def extract_receipt_numbers(ledger: DataFrame) -> DataFrame:
    """Receipt number per distinct description over the whole ledger.

    Descriptions are grouped first, so the pattern runs once per distinct
    text rather than once per journal line.
    """
    return (
        ledger.groupBy("descri")
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .select("descri", receipt_number("descri").alias("receipt_no"), "n_lines")
    )


def _premium_lines(ledger, accounts, f1, f2) -> DataFrame:
    """In-period journal lines on premium accounts (before any dictionary)."""
    acc = bounded_broadcast(named_accounts(accounts).where(F.col("kind") == "premium").select("co_cue").distinct())
    return ledger_in_period(ledger, f1, f2).join(acc, "co_cue")


def receipt_level_reconciliation(receipts, ledger, accounts, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2) -> DataFrame:
    """Each receipt number's premium in the policy system against the ledger's premium lines."""
    tech = (
        collected_receipts(receipts, f1, f2)
        .groupBy(trim_ws("cnrecibo").alias("receipt_no"))
        .agg(sum_or_zero("mprimabruta").alias("technical_premium"))
        .withColumn("_t", F.lit(True))
    )
    led = (
        _premium_lines(ledger, accounts, f1, f2)
        .select(receipt_number("descri").alias("receipt_no"), line_amount().alias("amount"))
        .where(F.col("receipt_no").isNotNull())
        .groupBy("receipt_no")
        .agg(sum_or_zero("amount").alias("ledger_premium"), F.count(F.lit(1)).alias("n_ledger_lines"))
        .withColumn("_l", F.lit(True))
    )
    j = tech.join(led, "receipt_no", "full")
    tp = F.coalesce(F.col("technical_premium"), F.lit(0)).cast(TOTAL)
    lp = F.coalesce(F.col("ledger_premium"), F.lit(0)).cast(TOTAL)
    return j.select(
        "receipt_no",
        tp.alias("technical_premium"),
        lp.alias("ledger_premium"),
        (lp - tp).cast(TOTAL).alias("difference"),
        F.coalesce(F.col("n_ledger_lines"), F.lit(0)).alias("n_ledger_lines"),
        F.when(F.col("_t") & F.col("_l"), "matched").when(F.col("_l"), "ledger_only").otherwise("technical_only").alias("status"),
    )


def unmatched_ledger_receipts(receipts, ledger, accounts, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2) -> DataFrame:
    """Premium lines whose receipt number is missing or names no receipt collected in the period.

    Lines without a number never enter the join: a null key would send all of
    them to one task. Numbered lines are anti-joined to the period's receipts.
    """
    known = collected_receipts(receipts, f1, f2).select(trim_ws("cnrecibo").alias("receipt_no")).distinct()
    lines = _premium_lines(ledger, accounts, f1, f2).select(
        "co_cue", "fec_emis", "descri", receipt_number("descri").alias("receipt_no"), line_amount().cast("decimal(18,2)").alias("amount")
    )
    no_number = lines.where(F.col("receipt_no").isNull()).withColumn("reason", F.lit("no_number"))
    not_collected = (
        lines.where(F.col("receipt_no").isNotNull())
        .join(known, "receipt_no", "left_anti")
        .withColumn("reason", F.lit("not_collected"))
    )
    cols = ["co_cue", "fec_emis", "descri", "receipt_no", "amount", "reason"]
    return no_number.select(*cols).unionByName(not_collected.select(*cols))


def account_open_close(ledger: DataFrame, accounts: DataFrame, d_open=dt.date(2026, 1, 2), d_close=dt.date(2026, 1, 30)) -> DataFrame:
    """Net movement per account on an opening and a closing day, for accounts that moved on the first.

    One conditional aggregation reads both days at once, so the two sums can
    never fan out against each other.
    """
    d_open, d_close = as_date(d_open), as_date(d_close)
    on_open = in_days("fec_emis", d_open, d_open)
    on_close = in_days("fec_emis", d_close, d_close)
    net = F.col("monto_d") - F.col("monto_h")
    per_account = (
        ledger.where(on_open | on_close)
        .groupBy("co_cue")
        .agg(
            F.count(F.when(on_open, F.lit(1))).alias("_n_open"),
            sum_or_zero(F.when(on_open, net)).alias("opening"),
            sum_or_zero(F.when(on_close, net)).alias("closing"),
        )
        .where(F.col("_n_open") > 0)
    )
    acc = bounded_broadcast(accounts.select("co_cue", "des_cue"))
    return per_account.join(acc, "co_cue", "left").select("co_cue", "des_cue", "opening", "closing")


def ledger_daily_movement(ledger: DataFrame) -> DataFrame:
    """Daily debit, credit and net per account, with the running net per account.

    The running sum windows over the daily rows of one account (one row per
    day), after aggregation, so even the busiest account is a short series.
    """
    daily = ledger.groupBy("co_cue", F.to_date("fec_emis").alias("posting_date")).agg(
        sum_or_zero("monto_d").alias("debit"),
        sum_or_zero("monto_h").alias("credit"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    w = Window.partitionBy("co_cue").orderBy("posting_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "co_cue",
        "posting_date",
        "debit",
        "credit",
        (F.col("debit") - F.col("credit")).cast(TOTAL).alias("net"),
        "n_lines",
        F.sum(F.col("debit") - F.col("credit")).over(w).cast(TOTAL).alias("cumulative_net"),
    )


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL, for the default period
# ---------------------------------------------------------------------------

LEDGER_DETAIL_EXPORT_SQL = f"""
SELECT e.co_cue, a.des_cue, {S.receipt_no('e.descri')} AS receipt_no, e.fec_emis, e.descri, e.monto_d, e.monto_h,
       CAST(e.monto_d - e.monto_h AS DECIMAL(18,2)) AS saldo
FROM ledger_entries e LEFT JOIN ledger_accounts a ON e.co_cue = a.co_cue
WHERE {S.LEDGER_PERIOD}
"""


def _kind_detail_sql(kind: str, name_col: str) -> str:
    return f"""
WITH {S.ACCOUNT_LINES_CTE}
SELECT e.co_cue, a.des_cue, a.name AS {name_col}, a.standard_line, {S.receipt_no('e.descri')} AS receipt_no,
       e.fec_emis, e.descri, e.monto_d, e.monto_h,
       CAST(e.monto_d - e.monto_h AS DECIMAL(18,2)) AS saldo, CAST(abs(e.monto_d - e.monto_h) AS DECIMAL(18,2)) AS amount
FROM ledger_entries e JOIN acc a ON e.co_cue = a.co_cue
WHERE {S.LEDGER_PERIOD} AND a.kind = '{kind}' AND a.standard_line IS NOT NULL
"""


LEDGER_PREMIUM_DETAIL_SQL = _kind_detail_sql("premium", "premium_name")
LEDGER_COMMISSION_DETAIL_SQL = _kind_detail_sql("commission", "commission_name")

EXTRACT_RECEIPT_NUMBERS_SQL = f"""
SELECT descri, {S.receipt_no('descri')} AS receipt_no, count(*) AS n_lines FROM ledger_entries GROUP BY descri
"""

_PREMIUM_LINES = f"""
prem_acc AS (SELECT DISTINCT co_cue FROM ledger_accounts WHERE {S.premium_name('des_cue')} IS NOT NULL),
pl AS (
  SELECT e.co_cue, e.fec_emis, e.descri, {S.receipt_no('e.descri')} AS receipt_no,
         CAST(abs(e.monto_d - e.monto_h) AS DECIMAL(18,2)) AS amount
  FROM ledger_entries e JOIN prem_acc p ON e.co_cue = p.co_cue
  WHERE {S.LEDGER_PERIOD}
),
tech AS (
  SELECT {S.trim('cnrecibo')} AS receipt_no, coalesce(sum(mprimabruta), 0) AS technical_premium
  FROM policy_receipts WHERE {S.collected(S.DEFAULT_PERIOD)} GROUP BY 1
)"""

RECEIPT_LEVEL_RECONCILIATION_SQL = f"""
WITH {_PREMIUM_LINES},
led AS (
  SELECT receipt_no, coalesce(sum(amount), 0) AS ledger_premium, count(*) AS n_ledger_lines
  FROM pl WHERE receipt_no IS NOT NULL GROUP BY receipt_no
)
SELECT coalesce(t.receipt_no, l.receipt_no) AS receipt_no,
       CAST(coalesce(t.technical_premium, 0) AS DECIMAL(28,2)) AS technical_premium,
       CAST(coalesce(l.ledger_premium, 0) AS DECIMAL(28,2)) AS ledger_premium,
       CAST(coalesce(l.ledger_premium, 0) - coalesce(t.technical_premium, 0) AS DECIMAL(28,2)) AS difference,
       coalesce(l.n_ledger_lines, 0) AS n_ledger_lines,
       CASE WHEN t.receipt_no IS NOT NULL AND l.receipt_no IS NOT NULL THEN 'matched'
            WHEN l.receipt_no IS NOT NULL THEN 'ledger_only' ELSE 'technical_only' END AS status
FROM tech t FULL JOIN led l ON t.receipt_no = l.receipt_no
"""

UNMATCHED_LEDGER_RECEIPTS_SQL = f"""
WITH {_PREMIUM_LINES}
SELECT co_cue, fec_emis, descri, receipt_no, amount,
       CASE WHEN receipt_no IS NULL THEN 'no_number' ELSE 'not_collected' END AS reason
FROM pl WHERE receipt_no IS NULL OR receipt_no NOT IN (SELECT receipt_no FROM tech)
"""

ACCOUNT_OPEN_CLOSE_SQL = """
WITH s AS (
  SELECT co_cue,
         count(*) FILTER (WHERE CAST(fec_emis AS DATE) = DATE '2026-01-02') AS n_open,
         coalesce(sum(monto_d - monto_h) FILTER (WHERE CAST(fec_emis AS DATE) = DATE '2026-01-02'), 0) AS opening,
         coalesce(sum(monto_d - monto_h) FILTER (WHERE CAST(fec_emis AS DATE) = DATE '2026-01-30'), 0) AS closing
  FROM ledger_entries GROUP BY co_cue
)
SELECT s.co_cue, a.des_cue, CAST(opening AS DECIMAL(28,2)) AS opening, CAST(closing AS DECIMAL(28,2)) AS closing
FROM s LEFT JOIN ledger_accounts a ON s.co_cue = a.co_cue WHERE n_open > 0
"""

LEDGER_DAILY_MOVEMENT_SQL = """
WITH d AS (
  SELECT co_cue, CAST(fec_emis AS DATE) AS posting_date,
         CAST(coalesce(sum(monto_d), 0) AS DECIMAL(28,2)) AS debit,
         CAST(coalesce(sum(monto_h), 0) AS DECIMAL(28,2)) AS credit, count(*) AS n_lines
  FROM ledger_entries GROUP BY 1, 2
)
SELECT co_cue, posting_date, debit, credit, CAST(debit - credit AS DECIMAL(28,2)) AS net, n_lines,
       CAST(sum(debit - credit) OVER (PARTITION BY co_cue ORDER BY posting_date) AS DECIMAL(28,2)) AS cumulative_net
FROM d
"""
