"""Unearned-premium reserve by daily pro rata over each receipt's own term.

The reserve is a per-row projection of the cession rows (no join, no
shuffle); only the report by line and the month-end history aggregate.
Amounts are exact decimals: the product gross × unexpired days is divided
by the term once and rounded to cents, halves away from zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook import rules, sqlparts as S
from closebook.functions.dates import as_date
from closebook.operators.relational import sum_or_zero, with_totals_row
from closebook.plans.close import classified_history
from closebook.plans.reinsurance import cession_detail

MONEY = "decimal(18,2)"
RESERVE_MEASURES = ("premium", "reserve", "ceded", "reserve_ceded", "retained", "reserve_retained")


def _pro_rata(amount: Column, unexpired: Column, term: Column) -> Column:
    """amount × unexpired / term in cents, halves away from zero; 0 when the term is 0 or null."""
    exact = amount * unexpired.cast("decimal(10,0)") / term.cast("decimal(10,0)")
    return F.coalesce(F.when(term != 0, F.round(exact, 2)), F.lit(0)).cast(MONEY)


def unearned_premium_reserve(
    cessions: DataFrame, valuation: Column | dt.date | None = None, f2=rules.DEFAULT_F2, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Reserve per receipt at the valuation date (default: the period's last day).

    `valuation` may be a date or a column (one valuation date per row);
    `extra` columns of the input are carried along.
    """
    v = valuation if isinstance(valuation, Column) else F.lit(as_date(valuation or f2))
    start, end = F.to_date("fdesde"), F.to_date("fhasta")
    term = F.datediff(end, start)
    unexpired = (
        F.when(start.isNull() | end.isNull(), 0)
        .when(end <= v, 0)
        .when(start > v, term)
        .when(end > v, F.datediff(end, v))
        .otherwise(0)
    )
    fraction = F.coalesce(F.try_divide(unexpired.cast("double"), term.cast("double")), F.lit(0.0))
    reserve = _pro_rata(F.col("gross"), unexpired, term)
    reserve_ceded = _pro_rata(F.col("ceded"), unexpired, term)
    return cessions.select(
        "cnrecibo",
        "standard_line",
        term.alias("term_days"),
        unexpired.cast("int").alias("unexpired_days"),
        fraction.alias("fraction"),
        "gross",
        "ceded",
        reserve.alias("reserve"),
        reserve_ceded.alias("reserve_ceded"),
        F.coalesce(F.col("gross") - F.col("ceded"), F.lit(0)).cast(MONEY).alias("retained"),
        (reserve - reserve_ceded).cast(MONEY).alias("reserve_retained"),
        F.year("fcobro").alias("year"),
        F.month("fcobro").alias("month"),
        *extra,
    )


def _by_line(reserves: DataFrame, keys: list) -> DataFrame:
    return reserves.groupBy(*keys).agg(
        sum_or_zero("gross").alias("premium"),
        sum_or_zero("reserve").alias("reserve"),
        sum_or_zero("ceded").alias("ceded"),
        sum_or_zero("reserve_ceded").alias("reserve_ceded"),
        sum_or_zero("retained").alias("retained"),
        sum_or_zero("reserve_retained").alias("reserve_retained"),
    )


def unearned_premium_by_line(reserves: DataFrame) -> DataFrame:
    """Premium, reserve, ceded and retained parts per standard line, with a totals row."""
    return with_totals_row(_by_line(reserves, [F.col("standard_line").alias("line")]), "line", RESERVE_MEASURES)


def reserve_by_month_end(
    receipts: DataFrame,
    lines: DataFrame,
    covers: DataFrame,
    mapping: DataFrame,
    first_month: dt.date = rules.HISTORY_FIRST_MONTH,
    last_month: dt.date = rules.HISTORY_LAST_MONTH,
) -> DataFrame:
    """Premium and reserve per month and standard line, each month valued at its last day.

    One pass: each receipt is valued at the end of its own collection month.
    """
    detail = classified_history(receipts, lines, covers, mapping, first_month, last_month)
    res = unearned_premium_reserve(cession_detail(detail), valuation=F.last_day(F.to_date("fcobro")), extra=("fcobro",))
    out = _by_line(res, [F.trunc(F.to_date("fcobro"), "month").alias("month"), F.col("standard_line").alias("line")])
    return out.select("month", "line", "premium", "reserve", "reserve_ceded", "reserve_retained")


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL
# ---------------------------------------------------------------------------


def _reserve_cte(period: str, valuation: str) -> str:
    return f"""{S.technical_detail_cte(period)},
ces AS (
  SELECT cnrecibo, standard_line, fcobro, CAST(fdesde AS DATE) AS s, CAST(fhasta AS DATE) AS e, gross,
         CAST(round(gross * {S.CESSION_RATE_CASE.format(line='standard_line')}, 2) AS DECIMAL(18,2)) AS ceded,
         {valuation} AS v
  FROM tech
),
u AS (
  SELECT *, CAST(date_diff('day', s, e) AS INTEGER) AS term,
         CAST(CASE WHEN s IS NULL OR e IS NULL THEN 0 WHEN e <= v THEN 0 WHEN s > v THEN date_diff('day', s, e)
              WHEN e > v THEN date_diff('day', v, e) ELSE 0 END AS INTEGER) AS unexpired
  FROM ces
),
res AS (
  SELECT cnrecibo, standard_line, term AS term_days, unexpired AS unexpired_days,
         coalesce(CAST(unexpired AS DOUBLE) / nullif(term, 0), 0.0) AS fraction, gross, ceded,
         CAST(coalesce(CASE WHEN term <> 0 THEN
              CAST(sign(CAST(gross * 100 AS HUGEINT) * unexpired) * sign(term) *
                   ((abs(CAST(gross * 100 AS HUGEINT) * unexpired) * 2 + abs(term)) // (2 * abs(term))) AS DECIMAL(20,0)) * 0.01
              END, 0) AS DECIMAL(18,2)) AS reserve,
         CAST(coalesce(CASE WHEN term <> 0 THEN
              CAST(sign(CAST(ceded * 100 AS HUGEINT) * unexpired) * sign(term) *
                   ((abs(CAST(ceded * 100 AS HUGEINT) * unexpired) * 2 + abs(term)) // (2 * abs(term))) AS DECIMAL(20,0)) * 0.01
              END, 0) AS DECIMAL(18,2)) AS reserve_ceded,
         CAST(coalesce(gross - ceded, 0) AS DECIMAL(18,2)) AS retained,
         CAST(year(fcobro) AS INTEGER) AS year, CAST(month(fcobro) AS INTEGER) AS month, fcobro
  FROM u
)"""


UNEARNED_PREMIUM_RESERVE_SQL = f"""
WITH {_reserve_cte(S.DEFAULT_PERIOD, "DATE '2026-01-31'")}
SELECT cnrecibo, standard_line, term_days, unexpired_days, fraction, gross, ceded, reserve, reserve_ceded, retained,
       CAST(reserve - reserve_ceded AS DECIMAL(18,2)) AS reserve_retained, year, month
FROM res
"""

UNEARNED_PREMIUM_BY_LINE_SQL = f"""
WITH {_reserve_cte(S.DEFAULT_PERIOD, "DATE '2026-01-31'")},
body AS (
  SELECT standard_line AS line, false AS is_total,
         CAST(coalesce(sum(gross), 0) AS DECIMAL(28,2)) AS premium, CAST(sum(reserve) AS DECIMAL(28,2)) AS reserve,
         CAST(coalesce(sum(ceded), 0) AS DECIMAL(28,2)) AS ceded, CAST(sum(reserve_ceded) AS DECIMAL(28,2)) AS reserve_ceded,
         CAST(sum(retained) AS DECIMAL(28,2)) AS retained, CAST(sum(reserve - reserve_ceded) AS DECIMAL(28,2)) AS reserve_retained
  FROM res GROUP BY standard_line
)
SELECT * FROM body
UNION ALL
SELECT NULL, true, CAST(coalesce(sum(premium), 0) AS DECIMAL(28,2)), CAST(coalesce(sum(reserve), 0) AS DECIMAL(28,2)),
       CAST(coalesce(sum(ceded), 0) AS DECIMAL(28,2)), CAST(coalesce(sum(reserve_ceded), 0) AS DECIMAL(28,2)),
       CAST(coalesce(sum(retained), 0) AS DECIMAL(28,2)), CAST(coalesce(sum(reserve_retained), 0) AS DECIMAL(28,2))
FROM body
"""

RESERVE_BY_MONTH_END_SQL = f"""
WITH {_reserve_cte("fcobro >= TIMESTAMP '2025-07-01 00:00:00' AND fcobro < TIMESTAMP '2026-04-01 00:00:00'", "last_day(CAST(fcobro AS DATE))")}
SELECT date_trunc('month', fcobro)::DATE AS month, standard_line AS line,
       CAST(coalesce(sum(gross), 0) AS DECIMAL(28,2)) AS premium, CAST(sum(reserve) AS DECIMAL(28,2)) AS reserve,
       CAST(sum(reserve_ceded) AS DECIMAL(28,2)) AS reserve_ceded,
       CAST(sum(reserve - reserve_ceded) AS DECIMAL(28,2)) AS reserve_retained
FROM res GROUP BY ALL
"""
