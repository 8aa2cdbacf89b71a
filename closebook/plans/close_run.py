"""The whole month-end close in one run, sharing one receipt base.

The premium reconciliation, the bordereau, the cession variances, the reserve and
the refunds all start from the same classified receipts of the period. The run
builds that base once, stores it as a table keyed by period in the output folder
(which also cuts the lineage), and derives every report from the stored copy, so
receipts and coverages are scanned and shuffled once per close instead of once
per report.

Row counts and control totals are observed while each report is written, so the
control sheet costs no further pass.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from closebook import rules
from closebook.functions.dates import as_date
from closebook.operators.dictionary import checked_dictionary
from closebook.plans import claims, close, filing, landing, ledger, premiums, reinsurance, reserves
from closebook.sinks import files
from closebook.sources.tables import Tables, open_tables


def stored_control(spark: SparkSession, path: str, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2) -> DataFrame:
    """The control sheet of a stored close: report, n_rows and amount."""
    return spark.read.parquet(path).where(F.col("period") == files.period_label(f1, f2)).drop("period")


def run_month_end_close(
    spark: SparkSession,
    source: str | Tables,
    out: str,
    f1=rules.DEFAULT_F1,
    f2=rules.DEFAULT_F2,
    valuation=None,
    with_filings: bool = True,
) -> dict[str, str]:
    """Compute and store every close report for the period; return report name → path.

    `source` is a folder of tables or another provider of them, such as a
    database. All inputs are opened, and so checked for their required columns,
    before anything is written. Each report is stored keyed by its period:
    rerunning a period replaces that period's rows and leaves earlier closes in
    place.
    """
    f1, f2 = as_date(f1), as_date(f2)
    t = open_tables(spark, source)
    inputs = (t.policy_receipts, t.business_lines, t.receipt_covers, t.line_mapping, t.ledger_entries, t.ledger_accounts, t.claims)
    receipts, lines, covers, mapping, journal, accounts, notified = inputs
    dictionary = checked_dictionary(mapping)
    paths: dict[str, str] = {}
    control: list[tuple[str, Observation]] = []

    def store(report: DataFrame, name: str, amount: Column | None = None, listed: str | None = None) -> None:
        """Write a report; with an amount, it stands in the control sheet, as `listed` or under its own name."""
        paths[name] = os.path.join(out, name)
        if amount is not None:
            seen = Observation(name)
            report = report.observe(seen, F.count(F.lit(1)).alias("n_rows"), F.sum(amount).cast("decimal(28,2)").alias("amount"))
            control.append((listed or name, seen))
        files.write_period_report(report, paths[name], f1, f2)

    def stored(name: str) -> DataFrame:
        return spark.read.parquet(paths[name]).where(F.col("period") == files.period_label(f1, f2)).drop("period")

    total = lambda measure: F.when(F.col("is_total"), F.col(measure))

    landed = os.path.join(out, "landed")
    files.land_receipts(landing.receipts_landing(receipts, f1, f2), os.path.join(landed, "receipts"), os.path.join(landed, "receipts_quarantine"), f1, f2)
    files.land_ledger(landing.ledger_landing(journal, accounts, f1, f2), os.path.join(landed, "ledger"), f1, f2)

    store(close.technical_receipt_detail(receipts, lines, covers, mapping, f1, f2, dictionary), "receipt_base")
    base = stored("receipt_base")
    report = close.premium_reconciliation(
        close.technical_premiums_by_line(base), close.accounting_premiums_by_line(journal, accounts, mapping, f1, f2, dictionary)
    )
    store(report, "premium_close", total("technical_premium"))
    store(reinsurance.reinsurance_bordereau(base), "reinsurance_bordereau", total("gross"), "bordereau")
    store(reinsurance.cession_variance_by_receipt(base), "cession_variance")
    reserve = reserves.unearned_premium_reserve(reinsurance.cession_detail(base), valuation, f2)
    store(reserves.unearned_premium_by_line(reserve), "unearned_premium_by_line", total("premium"), "unearned_premium")
    store(premiums.premium_refunds_by_line(base), "refunds", total("net"))
    store(claims.claims_reserve_by_line(notified, lines, mapping, valuation or f2), "claims_reserve", total("outstanding"))
    labelled = close.receipt_detail(receipts, lines, f1, f2).select(*(F.col(c).alias(label) for c, label in rules.RECEIPT_LABELS.items()))
    store(labelled, "receipts", F.col(rules.RECEIPT_LABELS["mprimabruta"]))
    store(ledger.ledger_detail_export(journal, accounts, f1, f2), "ledger", F.col("saldo"))
    paths["ledger_extract"] = files.write_extract(stored("ledger"), out)
    if with_filings:
        paths["filings"] = os.path.join(out, "filings")
        files.write_filings(filing.regulatory_filing_run(t.trial_balance_rows, t.filing_keys), paths["filings"])

    rows = [(name, seen.get["n_rows"], seen.get["amount"] or 0) for name, seen in control]
    sheet = spark.createDataFrame([(name, n, str(amount)) for name, n, amount in rows], "report string, n_rows bigint, amount string")
    store(sheet.withColumn("amount", F.col("amount").cast("decimal(28,2)")), "control")
    return paths


# The control sheet as DuckDB SQL, for the default period: each report's own
# statement, its rows counted and its control total taken.
_REPORTS = [
    ("premium_close", close.MONTH_END_PREMIUM_CLOSE_SQL, "technical_premium", "is_total"),
    ("bordereau", reinsurance.REINSURANCE_BORDEREAU_SQL, "gross", "is_total"),
    ("unearned_premium", reserves.UNEARNED_PREMIUM_BY_LINE_SQL, "premium", "is_total"),
    ("refunds", premiums.PREMIUM_REFUNDS_BY_LINE_SQL, "net", "is_total"),
    ("claims_reserve", claims.CLAIMS_RESERVE_BY_LINE_SQL, "outstanding", "is_total"),
    ("receipts", close.RECEIPT_DETAIL_SQL, "mprimabruta", "true"),
    ("ledger", ledger.LEDGER_DETAIL_EXPORT_SQL, "saldo", "true"),
]

MONTH_END_CLOSE_RUN_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS n_rows, CAST(coalesce(sum({amount}) FILTER ({counted}), 0) AS DECIMAL(28,2)) AS amount FROM ({sql})"
    for name, sql, amount, counted in _REPORTS
)
