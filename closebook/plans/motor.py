"""Alternative motor-line classifications and policy coverage lookups.

The close splits motor receipts by tariff coverage; these jobs split them
by the policy's coverage table or by the plan sold, and pick one
representative coverage row per receipt or policy. "First row" always
means the smallest source row number, found with a `min_by` aggregate that
combines partially on the map side, so a fleet policy with a large share of
the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook import rules, sqlparts as S
from closebook.functions.text import trim_ws
from closebook.operators.relational import first_per_key
from closebook.plans.close import collected_receipts, line_names


def _policy_month(covers: DataFrame, year: int, month: int) -> DataFrame:
    return covers.where((F.col("fanopol") == year) & (F.col("fmespol") == month))


def policy_coverage_lookup(covers: DataFrame, year: int = 2026, month: int = 1) -> DataFrame:
    """One described coverage per receipt for a policy year and month: its first row."""
    pc = _policy_month(covers, year, month).select(
        trim_ws("crecibo").alias("crecibo"),
        trim_ws("cnpoliza").alias("cnpoliza"),
        "ccober",
        "tipo_de_ramo",
        "cobertura",
        "row_no",
    )
    return first_per_key(pc, ["crecibo"], ["row_no"])


def first_cover_per_policy(covers: DataFrame) -> DataFrame:
    """Each policy's first coverage row in source order, with the policy's row count."""
    pc = covers.select(
        trim_ws("cnpoliza").alias("cnpoliza"), "crecibo", "ccober", "fanopol", "fmespol", "tipo_de_ramo", "cobertura", "row_no"
    )
    return first_per_key(pc, ["cnpoliza"], ["row_no"], count_as="n_rows")


def motor_by_policy(
    receipts: DataFrame,
    lines: DataFrame,
    covers: DataFrame,
    f1=rules.DEFAULT_F1,
    f2=rules.DEFAULT_F2,
    year: int = 2026,
    month: int = 1,
) -> DataFrame:
    """Motor receipts as liability when the policy's first row is Automovil / RCV, else own damage."""
    r = (
        collected_receipts(receipts, f1, f2)
        .join(line_names(lines), "cramo", "left")
        .where(F.col("raw_line") == rules.MOTOR_LINE)
        .select(
            trim_ws("cnrecibo").alias("cnrecibo"),
            "cnpoliza",
            trim_ws("cnpoliza").alias("_policy"),
            F.col("mprimabruta").alias("gross"),
        )
    )
    first = first_per_key(
        _policy_month(covers, year, month).select(trim_ws("cnpoliza").alias("_policy"), "tipo_de_ramo", "cobertura", "row_no"),
        ["_policy"],
        ["row_no"],
    )
    # Adaptive execution broadcasts this side when it turns out small, and
    # otherwise splits the partition of a fleet policy's many receipts.
    j = r.join(first, "_policy", "left")
    liability = (F.col("tipo_de_ramo") == "Automovil") & (F.col("cobertura") == "RCV")
    line = F.when(F.coalesce(liability, F.lit(False)), F.lit(rules.MOTOR_LIABILITY_LINE)).otherwise(F.lit(rules.OWN_DAMAGE_LINE))
    return j.select("cnrecibo", "cnpoliza", "cobertura", line.alias("line"), "gross")


def motor_by_plan(receipts: DataFrame, lines: DataFrame, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2) -> DataFrame:
    """Receipts sold under the basic liability plans; their motor rows become motor liability."""
    r = collected_receipts(receipts, f1, f2).withColumn("xplan", trim_ws("xplan")).where(
        F.col("xplan").isin(*rules.BASIC_LIABILITY_PLANS)
    )
    r = r.join(line_names(lines), "cramo", "left")
    line = F.when(F.col("raw_line") == rules.MOTOR_LINE, F.lit(rules.MOTOR_LIABILITY_LINE)).otherwise(F.col("raw_line"))
    return r.select(trim_ws("cnrecibo").alias("cnrecibo"), "xplan", "raw_line", line.alias("line"), F.col("mprimabruta").alias("gross"))


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL
# ---------------------------------------------------------------------------

POLICY_COVERAGE_LOOKUP_SQL = f"""
SELECT {S.trim('crecibo')} AS crecibo,
       arg_min_null({S.trim('cnpoliza')}, row_no) AS cnpoliza, arg_min_null(ccober, row_no) AS ccober,
       arg_min_null(tipo_de_ramo, row_no) AS tipo_de_ramo, arg_min_null(cobertura, row_no) AS cobertura, min(row_no) AS row_no
FROM (SELECT * FROM policy_covers WHERE fanopol = 2026 AND fmespol = 1)
GROUP BY 1
"""

FIRST_COVER_PER_POLICY_SQL = f"""
SELECT {S.trim('cnpoliza')} AS cnpoliza,
       arg_min_null(crecibo, row_no) AS crecibo, arg_min_null(ccober, row_no) AS ccober, arg_min_null(fanopol, row_no) AS fanopol,
       arg_min_null(fmespol, row_no) AS fmespol, arg_min_null(tipo_de_ramo, row_no) AS tipo_de_ramo,
       arg_min_null(cobertura, row_no) AS cobertura, min(row_no) AS row_no, count(*) AS n_rows
FROM policy_covers GROUP BY 1
"""

MOTOR_BY_POLICY_SQL = f"""
WITH r AS (
  SELECT {S.trim('p.cnrecibo')} AS cnrecibo, p.cnpoliza, {S.trim('p.cnpoliza')} AS policy, p.mprimabruta AS gross
  FROM policy_receipts p LEFT JOIN business_lines b ON p.cramo = b.cramo
  WHERE {S.collected(S.DEFAULT_PERIOD)} AND {S.trim('b.xdescripcion_l')} = 'AUTOMOVIL'
),
f AS (
  SELECT {S.trim('cnpoliza')} AS policy, arg_min_null(tipo_de_ramo, row_no) AS tipo_de_ramo, arg_min_null(cobertura, row_no) AS cobertura
  FROM policy_covers WHERE fanopol = 2026 AND fmespol = 1 GROUP BY 1
)
SELECT r.cnrecibo, r.cnpoliza, f.cobertura,
       CASE WHEN f.tipo_de_ramo = 'Automovil' AND f.cobertura = 'RCV' THEN 'Responsabilidad Civil Vehículos' ELSE 'Casco' END AS line,
       r.gross
FROM r LEFT JOIN f ON r.policy = f.policy
"""

MOTOR_BY_PLAN_SQL = f"""
SELECT {S.trim('p.cnrecibo')} AS cnrecibo, {S.trim('p.xplan')} AS xplan, {S.trim('b.xdescripcion_l')} AS raw_line,
       CASE WHEN {S.trim('b.xdescripcion_l')} = 'AUTOMOVIL' THEN 'Responsabilidad Civil Vehículos'
            ELSE {S.trim('b.xdescripcion_l')} END AS line,
       p.mprimabruta AS gross
FROM policy_receipts p LEFT JOIN business_lines b ON p.cramo = b.cramo
WHERE {S.collected(S.DEFAULT_PERIOD)}
  AND {S.trim('p.xplan')} IN ({', '.join(f"'{p}'" for p in rules.BASIC_LIABILITY_PLANS)})
"""
