"""Quota-share reinsurance: cession per receipt, the bordereau and cession variances.

All three start from the close's receipt detail. The rate lookup is a
column expression over a fixed treaty table, so cession adds no join and no
shuffle; only the bordereau aggregates, on about twenty standard lines.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook import rules, sqlparts as S
from closebook.operators.dictionary import cession_rate
from closebook.plans.close import classified_history
from closebook.operators.relational import sum_or_zero, with_totals_row

MONEY = "decimal(18,2)"


def quota_share_cession(detail: DataFrame, rates: Mapping[str, object] | None = None) -> DataFrame:
    """Treaty rate of each receipt's standard line and its ceded and retained premium.

    Money is rounded to cents, halves away from zero; retained is gross minus
    the rounded ceded amount, so ceded + retained = gross exactly. `rates` maps
    standard lines to other rates than those of the treaty in force.
    """
    rate = cession_rate(F.col("standard_line"), rates)
    ceded = F.round(F.col("gross") * rate, 2).cast(MONEY)
    return detail.select(
        "cnrecibo",
        "standard_line",
        "gross",
        rate.alias("rate"),
        ceded.alias("ceded"),
        (F.col("gross") - ceded).cast(MONEY).alias("retained"),
    )


def cession_detail(detail: DataFrame, rates: Mapping[str, object] | None = None) -> DataFrame:
    """Cession rows that also carry the recorded ceded premium and the receipt dates."""
    rate = cession_rate(F.col("standard_line"), rates)
    ceded = F.round(F.col("gross") * rate, 2).cast(MONEY)
    return detail.select(
        "cnrecibo",
        "standard_line",
        "fcobro",
        "fdesde",
        "fhasta",
        "gross",
        rate.alias("rate"),
        ceded.alias("ceded"),
        (F.col("gross") - ceded).cast(MONEY).alias("retained"),
        F.col("ceded").alias("recorded_ceded"),
    )


def reinsurance_bordereau(detail: DataFrame, rates: Mapping[str, object] | None = None) -> DataFrame:
    """Per standard line: gross, recorded ceded, computed ceded and their difference; totals row."""
    c = cession_detail(detail, rates)
    by_line = c.groupBy(F.col("standard_line").alias("line")).agg(
        sum_or_zero("gross").alias("gross"),
        sum_or_zero("recorded_ceded").alias("recorded_ceded"),
        sum_or_zero("ceded").alias("computed_ceded"),
    ).withColumn("difference", F.col("recorded_ceded") - F.col("computed_ceded"))
    return with_totals_row(by_line, "line", ["gross", "recorded_ceded", "computed_ceded", "difference"])


def bordereau_by_month(detail_with_month: DataFrame) -> DataFrame:
    """Per month and standard line: gross, recorded ceded, computed ceded and their difference.

    `detail_with_month` holds classified receipts of several months with a
    `month` column; one pass groups them all, no totals rows.
    """
    rate = cession_rate(F.col("standard_line"))
    ceded = F.round(F.col("gross") * rate, 2).cast(MONEY)
    return (
        detail_with_month.groupBy("month", F.col("standard_line").alias("line"))
        .agg(
            sum_or_zero("gross").alias("gross"),
            sum_or_zero("ceded").alias("recorded_ceded"),
            sum_or_zero(ceded).alias("computed_ceded"),
        )
        .withColumn("difference", (F.col("recorded_ceded") - F.col("computed_ceded")).cast("decimal(28,2)"))
    )


def bordereau_history(
    receipts: DataFrame,
    lines: DataFrame,
    covers: DataFrame,
    mapping: DataFrame,
    first_month=None,
    last_month=None,
) -> DataFrame:
    """The bordereau for every month of the data, or from `first_month` to `last_month`, each
    receipt in the month it was collected, from one read of the receipts."""
    return bordereau_by_month(classified_history(receipts, lines, covers, mapping, first_month, last_month))


def cession_variance_by_receipt(detail: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Recorded against computed cession per receipt, banded under / ok / over at ± one cent."""
    c = cession_detail(detail)
    recorded = F.coalesce(F.col("recorded_ceded"), F.lit(0)).cast(MONEY)
    computed = F.coalesce(F.col("ceded"), F.lit(0)).cast(MONEY)
    diff = (recorded - computed).cast(MONEY)
    tol = F.lit(tolerance).cast(MONEY)
    return c.select(
        "cnrecibo",
        "standard_line",
        recorded.alias("recorded"),
        computed.alias("computed"),
        diff.alias("difference"),
        F.when(diff <= -tol, "under").when(diff <= tol, "ok").otherwise("over").alias("band"),
    )


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL, for the default period
# ---------------------------------------------------------------------------

_CESSION_CTE = f"""{S.technical_detail_cte(S.DEFAULT_PERIOD)},
ces AS (
  SELECT cnrecibo, standard_line, gross, ceded AS recorded_ceded,
         {S.CESSION_RATE_CASE.format(line='standard_line')} AS rate
  FROM tech
),
ces2 AS (
  SELECT *, CAST(round(gross * rate, 2) AS DECIMAL(18,2)) AS ceded_c FROM ces
)"""

QUOTA_SHARE_CESSION_SQL = f"""
WITH {_CESSION_CTE}
SELECT cnrecibo, standard_line, gross, rate, ceded_c AS ceded, CAST(gross - ceded_c AS DECIMAL(18,2)) AS retained
FROM ces2
"""

REINSURANCE_BORDEREAU_SQL = f"""
WITH {_CESSION_CTE},
body AS (
  SELECT standard_line AS line, false AS is_total,
         CAST(coalesce(sum(gross), 0) AS DECIMAL(28,2)) AS gross,
         CAST(coalesce(sum(recorded_ceded), 0) AS DECIMAL(28,2)) AS recorded_ceded,
         CAST(coalesce(sum(ceded_c), 0) AS DECIMAL(28,2)) AS computed_ceded
  FROM ces2 GROUP BY standard_line
)
SELECT line, is_total, gross, recorded_ceded, computed_ceded, CAST(recorded_ceded - computed_ceded AS DECIMAL(28,2)) AS difference FROM body
UNION ALL
SELECT NULL, true, CAST(coalesce(sum(gross), 0) AS DECIMAL(28,2)), CAST(coalesce(sum(recorded_ceded), 0) AS DECIMAL(28,2)),
       CAST(coalesce(sum(computed_ceded), 0) AS DECIMAL(28,2)),
       CAST(coalesce(sum(recorded_ceded - computed_ceded), 0) AS DECIMAL(28,2))
FROM body
"""

BORDEREAU_BY_MONTH_SQL = f"""
WITH {S.technical_detail_cte("fcobro IS NOT NULL")},
c AS (
  SELECT date_trunc('month', fcobro)::DATE AS month, standard_line, gross, ceded AS recorded_ceded,
         CAST(round(gross * {S.CESSION_RATE_CASE.format(line='standard_line')}, 2) AS DECIMAL(18,2)) AS computed
  FROM tech
)
SELECT month, standard_line AS line,
       CAST(coalesce(sum(gross), 0) AS DECIMAL(28,2)) AS gross,
       CAST(coalesce(sum(recorded_ceded), 0) AS DECIMAL(28,2)) AS recorded_ceded,
       CAST(coalesce(sum(computed), 0) AS DECIMAL(28,2)) AS computed_ceded,
       CAST(coalesce(sum(recorded_ceded), 0) - coalesce(sum(computed), 0) AS DECIMAL(28,2)) AS difference
FROM c GROUP BY ALL
"""

CESSION_VARIANCE_BY_RECEIPT_SQL = f"""
WITH {_CESSION_CTE},
v AS (
  SELECT cnrecibo, standard_line, CAST(coalesce(recorded_ceded, 0) AS DECIMAL(18,2)) AS recorded,
         CAST(coalesce(ceded_c, 0) AS DECIMAL(18,2)) AS computed
  FROM ces2
)
SELECT cnrecibo, standard_line, recorded, computed, CAST(recorded - computed AS DECIMAL(18,2)) AS difference,
       CASE WHEN recorded - computed <= -0.01 THEN 'under' WHEN recorded - computed <= 0.01 THEN 'ok' ELSE 'over' END AS band
FROM v
"""
