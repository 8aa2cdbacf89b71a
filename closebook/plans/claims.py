"""Outstanding claims per line, and the accounts with reinsurers.

A claim carries its payments as a list, so what has been paid on it up to a
date is an expression on its own row: no payment is exploded or shuffled to
find the reserve.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook import rules, sqlparts as S
from closebook.functions.dates import as_date, in_days, ts_literal
from closebook.functions.text import trim_ws
from closebook.operators.dictionary import checked_dictionary, standardize
from closebook.operators.relational import bounded_broadcast, sum_or_zero, with_totals_row
from closebook.plans.close import line_names, motor_line

TOTAL = "decimal(28,2)"


def claims_by_line(claims: DataFrame, lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Claims with their `standard_line`, found as for receipts but from the claim's own coverage."""
    named = claims.join(line_names(lines), "cramo", "left").withColumn("_line", motor_line(F.col("raw_line"), trim_ws("ccober")))
    return standardize(named, "_line", checked_dictionary(mapping)).drop("raw_line", "_line")


def paid_before(end: Column) -> Column:
    """What was paid on a claim before `end`; a payment listed twice counts once, a null amount as 0."""
    payments = F.filter(F.array_distinct("pagos"), lambda p: p["fpago"] < end)
    total = F.aggregate(payments, F.lit(0).cast(TOTAL), lambda s, p: (s + F.coalesce(p["monto"], F.lit(0))).cast(TOTAL))
    return F.coalesce(total, F.lit(0).cast(TOTAL))


def outstanding(end: Column) -> Column:
    """Estimate of a claim less what has been paid on it, never negative; null unless it is open at `end`."""
    still_open = (F.col("fnotificacion") < end) & (F.col("fcierre").isNull() | (F.col("fcierre") >= end))
    return F.when(still_open, F.greatest(F.coalesce("mestimado", F.lit(0)).cast(TOTAL) - paid_before(end), F.lit(0)).cast(TOTAL))


def claims_reserve_by_line(claims: DataFrame, lines: DataFrame, mapping: DataFrame, valuation=rules.DEFAULT_F2) -> DataFrame:
    """Outstanding reserve of the claims open at the end of `valuation`, per standard line, with totals.

    A claim's reserve is its estimate less what has been paid on it, and never negative.
    """
    end = ts_literal(as_date(valuation) + dt.timedelta(days=1))
    still_open = claims.where((F.col("fnotificacion") < end) & (F.col("fcierre").isNull() | (F.col("fcierre") >= end)))
    estimated = F.coalesce("mestimado", F.lit(0)).cast(TOTAL)
    amounts = claims_by_line(still_open, lines, mapping).select(
        F.col("standard_line").alias("line"), estimated.alias("estimated"), paid_before(end).alias("paid")
    )
    by_line = amounts.groupBy("line").agg(
        F.count(F.lit(1)).alias("n_claims"),
        F.sum("estimated").alias("estimated"),
        F.sum("paid").alias("paid"),
        F.sum(F.greatest(F.col("estimated") - F.col("paid"), F.lit(0))).alias("outstanding"),
    )
    report = with_totals_row(by_line, "line", ["n_claims", "estimated", "paid", "outstanding"])
    return report.withColumn("n_claims", F.col("n_claims").cast("long"))


def reinsurer_accounts(
    detail: DataFrame, claims: DataFrame, lines: DataFrame, mapping: DataFrame, rates: DataFrame, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2
) -> DataFrame:
    """Premium ceded to and claims recovered from each reinsurer per line, and the balance due.

    `detail` holds the period's classified receipts. A treaty covers receipts
    whose term starts, and claims that occurred, while it was in force; every
    treaty in `rates` gets a row, also without movements.
    """
    first, last = as_date(f1), as_date(f2)
    payments = claims_by_line(claims.withColumn("_p", F.explode(F.array_distinct("pagos"))), lines, mapping)
    moves = detail.select(F.col("standard_line").alias("line"), F.to_date("fdesde").alias("day"), F.col("gross").alias("amount"), F.lit(True).alias("premium"))
    moves = moves.unionByName(
        payments.withColumn("fpago", F.col("_p.fpago")).where(in_days("fpago", first, last)).select(
            F.col("standard_line").alias("line"), F.to_date("focurrencia").alias("day"), F.col("_p.monto").alias("amount"), F.lit(False).alias("premium")
        )
    )
    treaties = rates.select(F.col("Reasegurador").alias("reinsurer"), F.col("ramo_estandar").alias("line"), "desde", "hasta", "tasa")
    shares = moves.join(bounded_broadcast(treaties), "line").where("day BETWEEN desde AND hasta").select(
        "reinsurer", "line", "premium", F.round(F.col("tasa") * F.col("amount"), 2).alias("share")
    )
    every = treaties.select("reinsurer", "line", F.lit(None).cast("boolean").alias("premium"), F.lit(0).cast(TOTAL).alias("share"))
    accounts = shares.unionByName(every).groupBy("reinsurer", "line").agg(
        sum_or_zero(F.when(F.col("premium"), F.col("share"))).alias("ceded"),
        sum_or_zero(F.when(~F.col("premium"), F.col("share"))).alias("recovered"),
    )
    return accounts.withColumn("balance", (F.col("ceded") - F.col("recovered")).cast(TOTAL))


# Expected results as DuckDB SQL.
CLAIMS_CTE = f"""
named AS (
  SELECT c.*, CASE WHEN {S.trim('b.xdescripcion_l')} = 'AUTOMOVIL' AND NOT coalesce({S.trim('c.ccober')} IN ('1', '2'), false)
                   THEN 'Responsabilidad Civil Vehículos' ELSE {S.trim('b.xdescripcion_l')} END AS name
  FROM claims c LEFT JOIN business_lines b ON c.cramo = b.cramo
),
cl AS (
  SELECT n.*, m.ramo_estandar AS line
  FROM named n LEFT JOIN (SELECT DISTINCT ramo_original, ramo_estandar FROM line_mapping) m ON n.name = m.ramo_original
),
pay AS (SELECT nsiniestro, p.fpago AS fpago, p.monto AS monto FROM (SELECT DISTINCT nsiniestro, unnest(pagos) AS p FROM claims))"""

CLAIMS_RESERVE_BY_LINE_SQL = f"""
WITH {CLAIMS_CTE},
o AS (
  SELECT cl.line, coalesce(mestimado, 0) AS estimated,
         coalesce((SELECT sum(monto) FROM pay WHERE pay.nsiniestro = cl.nsiniestro AND fpago < {S.F2_NEXT}), 0) AS paid
  FROM cl WHERE fnotificacion < {S.F2_NEXT} AND (fcierre IS NULL OR fcierre >= {S.F2_NEXT})
)
SELECT line, grouping(line) = 1 AS is_total, count(*) AS n_claims, CAST(coalesce(sum(estimated), 0) AS DECIMAL(28,2)) AS estimated,
       CAST(coalesce(sum(paid), 0) AS DECIMAL(28,2)) AS paid,
       CAST(coalesce(sum(greatest(estimated - paid, 0)), 0) AS DECIMAL(28,2)) AS outstanding
FROM o GROUP BY GROUPING SETS ((line), ())
"""

REINSURER_ACCOUNTS_SQL = f"""
WITH {S.technical_detail_cte(S.DEFAULT_PERIOD)}, {CLAIMS_CTE},
ceded AS (SELECT t.id_tasa, sum(round(t.tasa * tech.gross, 2)) AS v FROM treaty_rates t JOIN tech
      ON tech.standard_line = t.ramo_estandar AND CAST(tech.fdesde AS DATE) BETWEEN t.desde AND t.hasta GROUP BY 1),
recovered AS (SELECT t.id_tasa, sum(round(t.tasa * pay.monto, 2)) AS v FROM treaty_rates t JOIN cl
      ON cl.line = t.ramo_estandar AND CAST(cl.focurrencia AS DATE) BETWEEN t.desde AND t.hasta
      JOIN pay ON pay.nsiniestro = cl.nsiniestro AND pay.fpago >= {S.F1} AND pay.fpago < {S.F2_NEXT} GROUP BY 1)
SELECT Reasegurador AS reinsurer, ramo_estandar AS line, CAST(coalesce(sum(ceded.v), 0) AS DECIMAL(28,2)) AS ceded,
       CAST(coalesce(sum(recovered.v), 0) AS DECIMAL(28,2)) AS recovered, CAST(coalesce(sum(ceded.v), 0) - coalesce(sum(recovered.v), 0) AS DECIMAL(28,2)) AS balance
FROM treaty_rates t LEFT JOIN ceded ON ceded.id_tasa = t.id_tasa LEFT JOIN recovered ON recovered.id_tasa = t.id_tasa GROUP BY 1, 2
"""
