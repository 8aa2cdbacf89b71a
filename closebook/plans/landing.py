"""Landing the source extracts for a close period.

Landing turns the raw extracts into typed, trimmed tables partitioned by
month (receipts) or day (journal lines), so that every later job prunes
partitions instead of scanning history. Rows that cannot take part in the
close are set aside with their reason rather than dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook import rules, sqlparts as S
from closebook.functions.dates import as_date, in_days, ts_literal
from closebook.functions.text import normalized_status, trim_ws
from closebook.operators.relational import bounded_broadcast


# Receipts as they are stored, by collection month.
LANDED_RECEIPTS = (
    "cnrecibo string, status string, cnpoliza string, cramo int, fcobro timestamp_ntz, fdesde timestamp_ntz, fhasta timestamp_ntz, "
    "mprimabruta decimal(18,2), mcomision decimal(18,2), mpcedida decimal(18,2), collection_month date"
)


def receipts_landing(receipts: DataFrame, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2) -> DataFrame:
    """Receipts collected in the period (any status), typed and flagged for quarantine."""
    key = trim_ws("cnrecibo")
    quarantined = (key == "") | F.col("mprimabruta").isNull() | F.col("fdesde").isNull() | F.col("fhasta").isNull()
    return receipts.where(in_days("fcobro", as_date(f1), as_date(f2))).select(
        key.alias("cnrecibo"),
        normalized_status("iestadorec").alias("status"),
        "cnpoliza",
        "cramo",
        "fcobro",
        "fdesde",
        "fhasta",
        "mprimabruta",
        "mcomision",
        "mpcedida",
        F.trunc(F.to_date("fcobro"), "month").alias("collection_month"),
        F.coalesce(quarantined, F.lit(False)).alias("quarantined"),
    )


def quarantine_reason() -> F.Column:
    """Why a landed receipt row was set aside."""
    return (
        F.when(F.col("cnrecibo") == "", "empty receipt number")
        .when(F.col("mprimabruta").isNull(), "no gross premium")
        .when(F.col("fdesde").isNull() | F.col("fhasta").isNull(), "no receipt term")
    )


def ledger_landing(ledger: DataFrame, accounts: DataFrame, f1=rules.DEFAULT_F1, f2=rules.DEFAULT_F2) -> DataFrame:
    """Journal lines posted in the period, late registrations included, unknown accounts flagged."""
    f2 = as_date(f2)
    known = bounded_broadcast(accounts.select("co_cue").distinct().withColumn("_known", F.lit(True)))
    after = ts_literal(f2 + dt.timedelta(days=1))
    return (
        ledger.where(in_days("fec_emis", as_date(f1), f2))
        .join(known, "co_cue", "left")
        .select(
            "co_cue",
            F.to_date("fec_emis").alias("posting_date"),
            "fec_emis",
            "fec_reg",
            "descri",
            "monto_d",
            "monto_h",
            (F.col("monto_d") - F.col("monto_h")).cast("decimal(18,2)").alias("saldo"),
            F.coalesce(F.col("_known"), F.lit(False)).alias("known_account"),
            F.coalesce(F.col("fec_reg") >= after, F.lit(False)).alias("late"),
        )
    )


RECEIPTS_LANDING_SQL = f"""
SELECT {S.trim('cnrecibo')} AS cnrecibo, upper({S.trim('iestadorec')}) AS status, cnpoliza, cramo, fcobro, fdesde, fhasta,
       mprimabruta, mcomision, mpcedida, date_trunc('month', fcobro)::DATE AS collection_month,
       coalesce({S.trim('cnrecibo')} = '' OR mprimabruta IS NULL OR fdesde IS NULL OR fhasta IS NULL, false) AS quarantined
FROM policy_receipts WHERE {S.DEFAULT_PERIOD}
"""

LEDGER_LANDING_SQL = f"""
SELECT e.co_cue, CAST(e.fec_emis AS DATE) AS posting_date, e.fec_emis, e.fec_reg, e.descri, e.monto_d, e.monto_h,
       CAST(e.monto_d - e.monto_h AS DECIMAL(18,2)) AS saldo,
       e.co_cue IN (SELECT co_cue FROM ledger_accounts) AS known_account,
       coalesce(e.fec_reg >= {S.F2_NEXT}, false) AS late
FROM ledger_entries e WHERE {S.LEDGER_PERIOD}
"""
