"""What the business earned and what claims cost it, reported and not yet reported.

The loss ratio sets the claims of a period against the premium that the cover of
its days earned. The reserve for unreported claims extends each month's claims
by the delays with which earlier months were notified (chain ladder).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook import rules, sqlparts as S
from closebook.functions.dates import as_date, in_days, ts_literal
from closebook.operators.dictionary import checked_dictionary, standardize
from closebook.operators.relational import sum_or_zero, with_totals_row
from closebook.plans import claims as claim_plans
from closebook.plans.close import classify_receipts, collected_between

TOTAL = "decimal(28,2)"


def earned_premium(f1: dt.date, f2: dt.date) -> Column:
    """The part of a receipt's gross premium that its cover earned from f1 to f2, in cents.

    Premium accrues evenly over the days from fdesde to the day before fhasta.
    Without a term of at least one day it is earned when it is collected.
    """
    start, end = F.to_date("fdesde"), F.to_date("fhasta")
    term = F.datediff(end, start)
    within = F.greatest(F.datediff(F.least(end, F.lit(f2 + dt.timedelta(days=1))), F.greatest(start, F.lit(f1))), F.lit(0))
    gross = F.coalesce("gross", F.lit(0)).cast("decimal(18,2)")
    over_term = F.round(gross * within.cast("decimal(10,0)") / term.cast("decimal(10,0)"), 2)
    return F.when(term >= 1, over_term).when(in_days("fcobro", f1, f2), gross).otherwise(0).cast(TOTAL)


def loss_ratio_by_line(
    receipts: DataFrame, lines: DataFrame, covers: DataFrame, mapping: DataFrame, claims: DataFrame, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2
) -> DataFrame:
    """Earned premium, claims paid, change of the claims reserve and their ratio per standard line, with totals.

    Receipts and claims are each read once and reduced to lines before they meet.
    """
    f1, f2 = as_date(f1), as_date(f2)
    collected = collected_between(receipts, dt.date(1, 1, 1), f2 + dt.timedelta(days=1))
    classified = standardize(classify_receipts(collected, lines, covers), "line", checked_dictionary(mapping))
    none = F.lit(0).cast(TOTAL)
    earned = classified.select(F.col("standard_line").alias("line"), earned_premium(f1, f2).alias("earned"), none.alias("paid"), none.alias("reserve_change"))

    start, end = ts_literal(f1), ts_literal(f2 + dt.timedelta(days=1))
    before, after = claim_plans.outstanding(start), claim_plans.outstanding(end)
    moved = before.isNotNull() | after.isNotNull() | F.coalesce(F.exists("pagos", lambda p: (p["fpago"] >= start) & (p["fpago"] < end)), F.lit(False))
    paid = (claim_plans.paid_before(end) - claim_plans.paid_before(start)).cast(TOTAL)
    change = (F.coalesce(after, none) - F.coalesce(before, none)).cast(TOTAL)
    cost = claim_plans.claims_by_line(claims.where(moved), lines, mapping).select(F.col("standard_line").alias("line"), none.alias("earned"), paid.alias("paid"), change.alias("reserve_change"))

    amounts = ["earned", "paid", "reserve_change"]
    by_line = earned.unionByName(cost).groupBy("line").agg(*(sum_or_zero(a).alias(a) for a in amounts))
    report = with_totals_row(by_line.withColumn("incurred", F.col("paid") + F.col("reserve_change")), "line", [*amounts, "incurred"])
    return report.withColumn("loss_ratio", F.try_divide(F.col("incurred").cast("double"), F.col("earned").cast("double")))


def ibnr_reserve_by_line(claims: DataFrame, lines: DataFrame, mapping: DataFrame, valuation=rules.DEFAULT_F2) -> DataFrame:
    """Claims incurred but not yet reported at the end of `valuation`, per standard line and month of occurrence.

    A development factor says how much a line's claims grew from one month of
    delay to the next, over the months of occurrence old enough to tell. A
    month's reported claims grow by all factors still ahead of it. Claims are
    first summed to one row per line, month and delay.
    """
    v = as_date(valuation)
    end = ts_literal(v + dt.timedelta(days=1))
    months = lambda c: F.year(c) * 12 + F.month(c)
    known = claims.where((F.col("focurrencia") < end) & (F.col("fnotificacion") < end))
    delay = F.greatest(months("fnotificacion") - months("focurrencia"), F.lit(0))
    cells = claim_plans.claims_by_line(known, lines, mapping).groupBy(
        F.col("standard_line").alias("line"), F.trunc(F.to_date("focurrencia"), "month").alias("occurrence_month"), delay.alias("delay")
    ).agg(sum_or_zero("mestimado").alias("amount"))
    cells = cells.withColumn("age", F.lit(v.year * 12 + v.month) - months("occurrence_month"))

    # A claim with delay d counts as reported by month j of a factor's lower sum if d <= j, of its upper one if d <= j + 1.
    steps = F.when(F.col("age") > 0, F.sequence(F.greatest(F.col("delay") - 1, F.lit(0)), F.col("age") - 1))
    ahead = cells.select("line", "delay", "amount", "age", F.explode(steps).alias("j")).where("j >= delay - 1 and j < age")
    sums = ahead.groupBy("line", "j").agg(F.sum("amount").alias("upper"), sum_or_zero(F.when(F.col("delay") <= F.col("j"), F.col("amount"))).alias("lower"))
    factors = sums.select(F.col("line").alias("_line"), "j", F.coalesce(F.try_divide(F.col("upper").cast("double"), F.col("lower").cast("double")), F.lit(1.0)).alias("f"))

    reported = cells.groupBy("line", "occurrence_month", "age").agg(sum_or_zero("amount").alias("reported"))
    grown = reported.join(factors, F.col("line").eqNullSafe(F.col("_line")) & (F.col("j") >= F.col("age")), "left")
    out = grown.groupBy("line", "occurrence_month", "reported").agg(F.coalesce(F.product("f"), F.lit(1.0)).alias("factor"))
    ibnr = F.round(F.col("reported").cast("double") * (F.col("factor") - 1), 2).cast(TOTAL)
    return out.select("line", "occurrence_month", F.col("reported").cast(TOTAL).alias("reported"), "factor", ibnr.alias("ibnr"))


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL
# ---------------------------------------------------------------------------

LOSS_RATIO_BY_LINE_SQL = f"""
WITH {S.technical_detail_cte(f"fcobro < {S.F2_NEXT}")}, {claim_plans.CLAIMS_CTE},
terms AS (
  SELECT standard_line AS line, CAST(coalesce(gross, 0) * 100 AS HUGEINT) AS cents, fcobro,
         date_diff('day', CAST(fdesde AS DATE), CAST(fhasta AS DATE)) AS term,
         greatest(date_diff('day', greatest(CAST(fdesde AS DATE), DATE '2026-01-01'), least(CAST(fhasta AS DATE), DATE '2026-02-01')), 0) AS within
  FROM tech
),
earned AS (
  SELECT line, CAST(CASE WHEN term >= 1 THEN sign(cents) * ((abs(cents) * within * 2 + term) // (2 * term))
                         WHEN fcobro >= {S.F1} THEN cents ELSE 0 END AS DECIMAL(28,0)) * 0.01 AS earned
  FROM terms
),
paid AS (SELECT nsiniestro, sum(monto) FILTER (fpago < {S.F1}) AS before, sum(monto) FILTER (fpago < {S.F2_NEXT}) AS after,
                count(*) FILTER (fpago >= {S.F1} AND fpago < {S.F2_NEXT}) AS n FROM pay GROUP BY 1),
cost AS (
  SELECT line, coalesce(after, 0) - coalesce(before, 0) AS paid, n,
         CASE WHEN fnotificacion < {S.F1} AND (fcierre IS NULL OR fcierre >= {S.F1})
              THEN greatest(coalesce(mestimado, 0) - coalesce(before, 0), 0) END AS opening,
         CASE WHEN fnotificacion < {S.F2_NEXT} AND (fcierre IS NULL OR fcierre >= {S.F2_NEXT})
              THEN greatest(coalesce(mestimado, 0) - coalesce(after, 0), 0) END AS closing
  FROM cl LEFT JOIN paid USING (nsiniestro)
),
amounts AS (
  SELECT line, earned, 0 AS paid, 0 AS reserve_change FROM earned
  UNION ALL
  SELECT line, 0, paid, coalesce(closing, 0) - coalesce(opening, 0) FROM cost WHERE n > 0 OR opening IS NOT NULL OR closing IS NOT NULL
)
SELECT line, grouping(line) = 1 AS is_total, CAST(coalesce(sum(earned), 0) AS DECIMAL(28,2)) AS earned, CAST(coalesce(sum(paid), 0) AS DECIMAL(28,2)) AS paid,
       CAST(coalesce(sum(reserve_change), 0) AS DECIMAL(28,2)) AS reserve_change,
       CAST(coalesce(sum(paid + reserve_change), 0) AS DECIMAL(28,2)) AS incurred,
       CAST(sum(paid + reserve_change) AS DOUBLE) / nullif(CAST(sum(earned) AS DOUBLE), 0) AS loss_ratio
FROM amounts GROUP BY GROUPING SETS ((line), ())
"""

IBNR_RESERVE_BY_LINE_SQL = f"""
WITH {claim_plans.CLAIMS_CTE},
c AS (
  SELECT coalesce(line, '?') AS line, CAST(date_trunc('month', focurrencia) AS DATE) AS i, coalesce(mestimado, 0) AS amount,
         greatest(date_diff('month', focurrencia, fnotificacion), 0) AS delay, date_diff('month', focurrencia, DATE '2026-01-31') AS age
  FROM cl WHERE focurrencia < {S.F2_NEXT} AND fnotificacion < {S.F2_NEXT}
),
steps AS (SELECT DISTINCT line, unnest(range(0, (SELECT max(age) FROM c))) AS j FROM c),
f AS (
  SELECT s.line, s.j, coalesce(CAST(sum(amount) FILTER (delay <= j + 1) AS DOUBLE) / nullif(CAST(sum(amount) FILTER (delay <= j) AS DOUBLE), 0), 1) AS f
  FROM steps s JOIN c ON c.line = s.line AND c.age > s.j GROUP BY ALL
),
r AS (SELECT line, i, age, sum(amount) AS reported FROM c GROUP BY ALL),
g AS (SELECT r.line, i, reported, coalesce(product(f), 1) AS factor FROM r LEFT JOIN f ON f.line = r.line AND f.j >= r.age GROUP BY ALL)
SELECT nullif(line, '?') AS line, i AS occurrence_month, CAST(reported AS DECIMAL(28,2)) AS reported, factor,
       CAST(round(CAST(reported AS DOUBLE) * (factor - 1), 2) AS DECIMAL(28,2)) AS ibnr
FROM g
"""
