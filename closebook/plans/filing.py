"""Regulatory trial-balance filing, for every uploaded sheet in one job.

A sheet is the rows of one entity and report date. Each sheet is restricted
to the regulator's reportable accounts, its period result (income minus
expense) decides two balancing closing entries, and the filing lists the
reportable rows in the regulator's order followed by the closing rows.

Plan shape: the account list is a fixed, size-checked broadcast; every
per-sheet figure comes from one aggregation over the sheet rows (partial
aggregation first, one shuffle on the sheet key), and the branch on the
sign of the result is a column expression, so nothing returns to the
driver. Only the filing's row numbering sorts, within each sheet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook import rules, sqlparts as S
from closebook.functions.text import lenient_amount, trim_ws
from closebook.operators.relational import bounded_broadcast, sum_or_zero
from closebook.schemas import TOTAL

SHEET = ("entidad", "fecha_reporte")
MONEY = "decimal(18,2)"


def _class_pattern(name: str) -> str:
    return rules.ACCOUNT_CLASSES[name][0]


def _signed(name: str, opening: Column, debit: Column, credit: Column) -> Column:
    """Balance of a row in its class's natural sign."""
    side = rules.ACCOUNT_CLASSES[name][1]
    return opening + debit - credit if side == "debit" else opening + credit - debit


def normalize_trial_balance(rows: DataFrame) -> DataFrame:
    """Parse text amounts leniently, take absolute values, format the date and compute the balance."""
    opening = F.abs(lenient_amount("Saldo_inicial"))
    debit = F.abs(lenient_amount("Debe"))
    credit = F.abs(lenient_amount("Haber"))
    return rows.select(
        *SHEET,
        "row_no",
        F.col("Codigo").alias("codigo"),
        F.date_format("fecha_reporte", "dd-MM-yyyy").alias("fecha"),
        opening.cast(MONEY).alias("opening"),
        debit.cast(MONEY).alias("debit"),
        credit.cast(MONEY).alias("credit"),
        (opening + debit - credit).cast(MONEY).alias("calc_balance"),
    )


def trial_balance_quarantine(rows: DataFrame) -> DataFrame:
    """Cells whose amount does not read as a number, with sheet, row number and raw text."""
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("cell"), F.col(c).alias("raw"), lenient_amount(c).isNull().alias("bad"))
            for c in ("Saldo_inicial", "Debe", "Haber")
        ]
    )
    return (
        rows.select(*SHEET, "source_file", "row_no", F.inline(cells))
        .where("bad")
        .select(
            *SHEET,
            "source_file",
            "row_no",
            "cell",
            "raw",
            F.when(F.col("raw").isNull() | (trim_ws("raw") == ""), "blank").otherwise("unreadable").alias("reason"),
        )
    )


def _listed(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Normalized rows with the filing key's order; `ord` is null for unlisted codes."""
    k = bounded_broadcast(keys.select("clave", "ord"))
    n = normalize_trial_balance(rows)
    return n.join(k, n["codigo"] == k["clave"], "left")


def reportable_accounts(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows whose code is on the reportable list and that have an opening balance."""
    return (
        _listed(rows, keys)
        .where(F.col("clave").isNotNull() & F.col("opening").isNotNull())
        .select(*SHEET, "row_no", "clave", "ord", "opening", "debit", "credit")
    )


def sheet_summary(rows: DataFrame, keys: DataFrame, legacy: bool = False) -> DataFrame:
    """One row per sheet: row counts by outcome, income, expense and the period result.

    Null debit or credit counts as 0. With `legacy=True` a null debit or
    credit on an income or expense row voids that total and the result, as
    the previous filing system did; the closing rows then take the profit
    branch with NA amounts.
    """
    j = _listed(rows, keys)
    listed = F.col("clave").isNotNull()
    reportable = listed & F.col("opening").isNotNull()
    op = F.col("opening")
    de = F.col("debit") if legacy else F.coalesce(F.col("debit"), F.lit(0))
    cr = F.col("credit") if legacy else F.coalesce(F.col("credit"), F.lit(0))
    is_income = reportable & F.col("clave").rlike(_class_pattern("income"))
    is_expense = reportable & F.col("clave").rlike(_class_pattern("expense"))

    def total(cond: Column, amount: Column) -> Column:
        if not legacy:
            return sum_or_zero(F.when(cond, amount))
        voided = F.max(F.when(cond & amount.isNull(), F.lit(1)))
        return F.when(voided.isNull(), sum_or_zero(F.when(cond, amount)))

    return (
        j.groupBy(*SHEET)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(~listed).alias("n_unlisted"),
            F.count_if(listed & F.col("opening").isNull()).alias("n_no_opening"),
            F.count_if(reportable).alias("n_reported"),
            total(is_income, _signed("income", op, de, cr)).alias("income"),
            total(is_expense, _signed("expense", op, de, cr)).alias("expense"),
        )
        .withColumn("result", (F.col("income") - F.col("expense")).cast(TOTAL))
    )


def period_result(rows: DataFrame, keys: DataFrame, legacy: bool = False) -> DataFrame:
    """Income minus expense over each sheet's reportable accounts."""
    return sheet_summary(rows, keys, legacy).select(*SHEET, "income", "expense", "result")


def _closing_from(summary: DataFrame) -> DataFrame:
    zero = F.lit(0).cast(MONEY)
    amount = F.abs(F.col("result")).cast(MONEY)

    def entry(seq: int, code: str, side: str) -> Column:
        return F.struct(
            F.lit(seq).alias("seq"),
            F.lit(code).alias("clave"),
            zero.alias("opening"),
            (amount if side == "debit" else zero).alias("debit"),
            (amount if side == "credit" else zero).alias("credit"),
        )

    loss = F.array(*[entry(i + 1, c, s) for i, (c, s) in enumerate(rules.LOSS_CLOSING)])
    profit = F.array(*[entry(i + 1, c, s) for i, (c, s) in enumerate(rules.PROFIT_CLOSING)])
    return summary.select(*SHEET, "n_reported", F.inline(F.when(F.col("result") < 0, loss).otherwise(profit)))


def closing_entries(rows: DataFrame, keys: DataFrame, legacy: bool = False) -> DataFrame:
    """Two balancing entries per sheet chosen by the sign of the period result."""
    return _closing_from(sheet_summary(rows, keys, legacy)).select(*SHEET, "seq", "clave", "opening", "debit", "credit")


def _text(c: Column) -> Column:
    """Two decimals, `.` as decimal mark, no grouping; null as NA."""
    return F.coalesce(c.cast(MONEY).cast("string"), F.lit("NA"))


def filing_rows(rows: DataFrame, keys: DataFrame, legacy: bool = False) -> DataFrame:
    """Reportable rows and closing rows of every sheet, numbered, amounts still decimal."""
    summary = sheet_summary(rows, keys, legacy)
    w = Window.partitionBy(*SHEET).orderBy("ord", "row_no")
    body = reportable_accounts(rows, keys).select(
        *SHEET, F.row_number().over(w).alias("line_no"), "clave", "opening", "debit", "credit"
    )
    closing = _closing_from(summary).select(
        *SHEET, (F.col("n_reported") + F.col("seq")).cast("int").alias("line_no"), "clave", "opening", "debit", "credit"
    )
    return body.unionByName(closing)


def regulatory_filing_run(rows: DataFrame, keys: DataFrame, legacy: bool = False) -> DataFrame:
    """The regulator's filing of every sheet, as text in filing order.

    `legacy=True` reproduces the previous system's closing rows when a
    movement is missing (see `sheet_summary`).
    """
    return filing_rows(rows, keys, legacy).select(
        *SHEET,
        F.col("line_no").cast("int").alias("line_no"),
        "clave",
        F.date_format("fecha_reporte", "dd-MM-yyyy").alias("fecha"),
        _text(F.col("opening")).alias("saldo_inicial"),
        _text(F.col("debit")).alias("debe"),
        _text(F.col("credit")).alias("haber"),
    )


def account_class_totals(filing: DataFrame) -> DataFrame:
    """Four signed class totals per filing, closing rows included, amounts read back from text."""

    def num(c: str) -> Column:
        return F.coalesce(F.col(c).try_cast(MONEY), F.lit(0).cast(MONEY))

    op, de, cr = num("saldo_inicial"), num("debe"), num("haber")
    aggs = [
        sum_or_zero(F.when(F.col("clave").rlike(_class_pattern(name)), _signed(name, op, de, cr))).alias(name)
        for name in rules.ACCOUNT_CLASSES
    ]
    return filing.groupBy(*SHEET).agg(*aggs)


def balance_control(totals: DataFrame) -> DataFrame:
    """Class totals with the balance-sheet difference, the result difference and their difference."""
    bal = (F.col("assets") - F.col("liabilities_equity")).cast(TOTAL)
    res = (F.col("income") - F.col("expense")).cast(TOTAL)
    return totals.select(
        *SHEET,
        "assets",
        "liabilities_equity",
        "expense",
        "income",
        bal.alias("balance_difference"),
        res.alias("result_difference"),
        (bal - res).cast(TOTAL).alias("control"),
    )


def filings_all_entities_control(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """One control line per sheet: rows read, unlisted, without opening, reported, result and control."""
    summary = sheet_summary(rows, keys)
    control = balance_control(account_class_totals(regulatory_filing_run(rows, keys))).select(*SHEET, "control")
    return summary.join(control, list(SHEET), "left").select(
        *SHEET, "n_rows", "n_unlisted", "n_no_opening", "n_reported", "result", "control"
    )


def filing_page(filing: DataFrame, page: int = 1, size: int = rules.PAGE_SIZE) -> DataFrame:
    """Rows `size × (page − 1) + 1` to `size × page` of each filing."""
    first = size * (page - 1) + 1
    return filing.where(F.col("line_no").between(first, first + size - 1))


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL
# ---------------------------------------------------------------------------

_NUM = r"^-?[0-9]+(\.[0-9]+)?$"


def _amount(c: str) -> str:
    t = S.trim(c)
    return f"abs(CASE WHEN regexp_matches({t}, '{_NUM}') THEN TRY_CAST({t} AS DECIMAL(18,2)) END)"


_NORMALIZED = f"""
norm AS (
  SELECT entidad, fecha_reporte, row_no, Codigo AS codigo, strftime(fecha_reporte, '%d-%m-%Y') AS fecha,
         {_amount('Saldo_inicial')} AS opening, {_amount('Debe')} AS debit, {_amount('Haber')} AS credit
  FROM trial_balance_rows
),
listed AS (SELECT n.*, k.clave, k.ord FROM norm n LEFT JOIN filing_keys k ON n.codigo = k.clave),
rep AS (SELECT * FROM listed WHERE clave IS NOT NULL AND opening IS NOT NULL),
summary AS (
  SELECT entidad, fecha_reporte, count(*) AS n_rows,
         count(*) FILTER (WHERE clave IS NULL) AS n_unlisted,
         count(*) FILTER (WHERE clave IS NOT NULL AND opening IS NULL) AS n_no_opening,
         count(*) FILTER (WHERE clave IS NOT NULL AND opening IS NOT NULL) AS n_reported,
         CAST(coalesce(sum(opening + coalesce(credit, 0) - coalesce(debit, 0)) FILTER (
              WHERE clave IS NOT NULL AND opening IS NOT NULL AND regexp_matches(clave, '{_class_pattern('income')}')), 0) AS DECIMAL(28,2)) AS income,
         CAST(coalesce(sum(opening + coalesce(debit, 0) - coalesce(credit, 0)) FILTER (
              WHERE clave IS NOT NULL AND opening IS NOT NULL AND regexp_matches(clave, '{_class_pattern('expense')}')), 0) AS DECIMAL(28,2)) AS expense
  FROM listed GROUP BY entidad, fecha_reporte
),
pr AS (SELECT *, CAST(income - expense AS DECIMAL(28,2)) AS result FROM summary),
closing AS (
  SELECT entidad, fecha_reporte, n_reported, 1 AS seq, CASE WHEN result < 0 THEN '44090403' ELSE '44090302' END AS clave,
         CAST(0 AS DECIMAL(18,2)) AS opening,
         CAST(CASE WHEN result < 0 THEN abs(result) ELSE 0 END AS DECIMAL(18,2)) AS debit,
         CAST(CASE WHEN result < 0 THEN 0 ELSE abs(result) END AS DECIMAL(18,2)) AS credit
  FROM pr
  UNION ALL
  SELECT entidad, fecha_reporte, n_reported, 2, CASE WHEN result < 0 THEN '559502' ELSE '339502' END,
         CAST(0 AS DECIMAL(18,2)),
         CAST(CASE WHEN result < 0 THEN 0 ELSE abs(result) END AS DECIMAL(18,2)),
         CAST(CASE WHEN result < 0 THEN abs(result) ELSE 0 END AS DECIMAL(18,2))
  FROM pr
),
filing AS (
  SELECT entidad, fecha_reporte,
         CAST(row_number() OVER (PARTITION BY entidad, fecha_reporte ORDER BY ord, row_no) AS INTEGER) AS line_no,
         clave, opening, debit, credit
  FROM rep
  UNION ALL
  SELECT entidad, fecha_reporte, CAST(n_reported + seq AS INTEGER), clave, opening, debit, credit FROM closing
),
filing_text AS (
  SELECT entidad, fecha_reporte, line_no, clave, strftime(fecha_reporte, '%d-%m-%Y') AS fecha,
         coalesce(CAST(opening AS VARCHAR), 'NA') AS saldo_inicial,
         coalesce(CAST(debit AS VARCHAR), 'NA') AS debe, coalesce(CAST(credit AS VARCHAR), 'NA') AS haber
  FROM filing
),
totals AS (
  SELECT entidad, fecha_reporte,
         {', '.join(
             f"CAST(coalesce(sum(CASE WHEN regexp_matches(clave, '{p}') THEN "
             + ("o + d - c" if side == 'debit' else "o + c - d")
             + f" END), 0) AS DECIMAL(28,2)) AS {name}"
             for name, (p, side) in rules.ACCOUNT_CLASSES.items())}
  FROM (SELECT entidad, fecha_reporte, clave,
               coalesce(TRY_CAST(saldo_inicial AS DECIMAL(18,2)), 0) AS o,
               coalesce(TRY_CAST(debe AS DECIMAL(18,2)), 0) AS d,
               coalesce(TRY_CAST(haber AS DECIMAL(18,2)), 0) AS c FROM filing_text)
  GROUP BY entidad, fecha_reporte
),
control AS (
  SELECT *, CAST(assets - liabilities_equity AS DECIMAL(28,2)) AS balance_difference,
         CAST(income - expense AS DECIMAL(28,2)) AS result_difference,
         CAST((assets - liabilities_equity) - (income - expense) AS DECIMAL(28,2)) AS control
  FROM totals
)"""

NORMALIZE_TRIAL_BALANCE_SQL = f"""
WITH {_NORMALIZED}
SELECT entidad, fecha_reporte, row_no, codigo, fecha, opening, debit, credit,
       CAST(opening + debit - credit AS DECIMAL(18,2)) AS calc_balance
FROM norm
"""

REPORTABLE_ACCOUNTS_SQL = f"""
WITH {_NORMALIZED}
SELECT entidad, fecha_reporte, row_no, clave, ord, opening, debit, credit FROM rep
"""

PERIOD_RESULT_SQL = f"""
WITH {_NORMALIZED}
SELECT entidad, fecha_reporte, income, expense, result FROM pr
"""

CLOSING_ENTRIES_SQL = f"""
WITH {_NORMALIZED}
SELECT entidad, fecha_reporte, seq, clave, opening, debit, credit FROM closing
"""

REGULATORY_FILING_RUN_SQL = f"""
WITH {_NORMALIZED}
SELECT * FROM filing_text
"""

ACCOUNT_CLASS_TOTALS_SQL = f"""
WITH {_NORMALIZED}
SELECT entidad, fecha_reporte, assets, liabilities_equity, expense, income FROM totals
"""

BALANCE_CONTROL_SQL = f"""
WITH {_NORMALIZED}
SELECT entidad, fecha_reporte, assets, liabilities_equity, expense, income, balance_difference, result_difference, control
FROM control
"""

FILINGS_ALL_ENTITIES_CONTROL_SQL = f"""
WITH {_NORMALIZED}
SELECT p.entidad, p.fecha_reporte, n_rows, n_unlisted, n_no_opening, n_reported, result, c.control
FROM pr p LEFT JOIN control c ON p.entidad = c.entidad AND p.fecha_reporte = c.fecha_reporte
"""

FILING_PAGE_SQL = f"""
WITH {_NORMALIZED}
SELECT * FROM filing_text WHERE line_no BETWEEN 1 AND 10
"""
