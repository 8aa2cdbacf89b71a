"""Taking in uploaded trial-balance sheets, complete or not.

Entities upload the same five columns under headers of their own. A sheet that
has them all is accepted; one that lacks a column is set aside with the names it
lacks, so that nobody files a balance with a column of nulls.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.text import trim_ws
from closebook.schemas import TRIAL_BALANCE_CELLS
from closebook.sinks.files import replace_sheets
from closebook.session import scratch_path


def intake_control(uploads: DataFrame) -> DataFrame:
    """One row per uploaded sheet: whether it is accepted, what it lacks, and how many rows, codes and openings it has.

    `uploads` comes from `sources.sheets.read_uploaded_sheets`.
    """
    filled = lambda c: F.count_if(F.coalesce(trim_ws(c) != "", F.lit(False)))
    sheets = uploads.groupBy("entidad", "fecha_reporte").agg(
        F.max("missing").alias("missing"), F.count_if(F.col("row_no") > 0).alias("n_rows"), filled("Codigo").alias("n_codes"), filled("Saldo_inicial").alias("n_openings")
    )
    return sheets.select("entidad", "fecha_reporte", F.col("missing").isNull().alias("accepted"), "missing", "n_rows", "n_codes", "n_openings")


def store_intake(uploads: DataFrame, out: str) -> DataFrame:
    """Store accepted rows under `out`/accepted and rejected sheets under `out`/quarantine; return the control rows.

    The files are parsed once. A sheet that is uploaded again replaces its
    earlier upload in either table, so a corrected one leaves quarantine.
    """
    staged = scratch_path(uploads.sparkSession, "intake")
    uploads.write.parquet(staged)
    uploads = uploads.sparkSession.read.schema(uploads.schema).parquet(staged)
    control = intake_control(uploads)
    sheets = control.select("entidad", "fecha_reporte")
    rows = uploads.where("row_no > 0").select("entidad", "fecha_reporte", "source_file", "row_no", *TRIAL_BALANCE_CELLS, "missing")
    replace_sheets(rows.where("missing is null").drop("missing"), sheets, os.path.join(out, "accepted"))
    # A rejected sheet without rows is kept by its header.
    rejected = uploads.where("missing is not null").select(*rows.columns)
    replace_sheets(rejected, sheets, os.path.join(out, "quarantine"))
    return control
