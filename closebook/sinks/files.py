"""Writing reports, landed tables, filings and extracts.

Reruns replace exactly what they produce: a rerun of one period, month, day or
sheet rewrites only its own rows or file and leaves the others in place.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closebook.functions.dates import as_date, in_days
from closebook.session import scratch_path

# Most files that one landed day or month is written to.
FILES_PER_DAY = 4


def _overwrite_partitions(df: DataFrame, path: str, *partition_cols: str, fmt: str = "parquet", **options) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.format(fmt).save(path)


def period_label(f1, f2) -> str:
    """How a period is written in stored reports."""
    return f"{as_date(f1).isoformat()}_{as_date(f2).isoformat()}"


def write_period_report(df: DataFrame, path: str, f1, f2) -> None:
    """Store a report keyed by its period (`period=<f1>_<f2>`); a rerun replaces that period only."""
    _overwrite_partitions(df.withColumn("period", F.lit(period_label(f1, f2))), path, "period")


def write_monthly_history(df: DataFrame, path: str) -> None:
    """Store a by-month history partitioned by `month`; rerunning a month replaces only that month."""
    _overwrite_partitions(df, path, "month")


def _replace_period(rows: DataFrame, path: str, partition: str, posted: str, f1, f2) -> None:
    """Replace exactly the rows with `posted` from f1 to f2 in a table partitioned by `partition`.

    A partition may reach beyond the period (a month landed in two halves):
    its stored rows outside the period are written back with the new ones. A
    partition of the period that no longer has rows is left empty.
    """
    spark = rows.sparkSession
    stored_dates = _partition_dates(spark, path, partition)
    first, last = as_date(f1), as_date(f2)
    start = first.replace(day=1) if partition == "collection_month" else first
    touched = [d for d in stored_dates if start <= d <= last]
    if touched:
        stored = spark.read.schema(rows.schema).parquet(path).where(F.col(partition).isin(touched))
        outside = stored.where(~F.coalesce(in_days(posted, first, last), F.lit(False)))
        rows = rows.unionByName(outside.select(*rows.columns))
    _replace_partitions(rows, path, partition, touched)


def _replace_partitions(rows: DataFrame, path: str, partition: str, touched: list[dt.date]) -> None:
    """Overwrite the partitions of `rows`, which may read the table itself; empty those of `touched` without rows."""
    spark = rows.sparkSession
    staged = scratch_path(spark, "landing")
    rows.write.parquet(staged)  # read from here, as the table is about to change
    rows = spark.read.schema(rows.schema).parquet(staged)
    # Dealt out by day and a hash, so that a day has a few files and a large day several tasks.
    spread = F.pmod(F.xxhash64(*(c for c in rows.columns if c != partition)), F.lit(FILES_PER_DAY))
    _overwrite_partitions(rows.repartition(partition, spread), path, partition)
    filled = {r[0] for r in rows.where(F.col(partition).isin(touched)).select(partition).distinct().collect()} if touched else set()
    for day in touched:
        if day not in filled:
            rows.drop(partition).limit(0).write.mode("overwrite").parquet(os.path.join(path, f"{partition}={day.isoformat()}"))


def _partition_dates(spark, path: str, partition: str) -> list[dt.date]:
    """Dates of the partition folders under `path` (a file listing; none if the table is new)."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = hpath(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(hpath(path, f"{partition}=*-*")) or []
    return sorted(dt.date.fromisoformat(st.getPath().getName().split("=", 1)[1]) for st in found)


def replace_sheets(rows: DataFrame, sheets: DataFrame, path: str) -> None:
    """Replace the sheets named in `sheets` (entidad, fecha_reporte) by `rows` in a table partitioned by date.

    Other sheets of the same dates are written back; dates without an upload
    aren't touched. A date whose last sheet has gone is left empty.
    """
    spark = rows.sparkSession
    dates = [r[0] for r in sheets.select("fecha_reporte").distinct().collect()]
    touched = [d for d in _partition_dates(spark, path, "fecha_reporte") if d in dates]
    if touched:
        stored = spark.read.schema(rows.schema).parquet(path).where(F.col("fecha_reporte").isin(touched))
        rows = rows.unionByName(stored.join(F.broadcast(sheets), ["entidad", "fecha_reporte"], "left_anti"))
    _replace_partitions(rows, path, "fecha_reporte", touched)


def land_receipts(landed: DataFrame, path: str, quarantine_path: str, f1, f2) -> None:
    """Store the period's landed receipts by collection month, and quarantined rows with their reason apart.

    A rerun replaces the period's rows in both tables, so a receipt that has
    been corrected leaves quarantine.
    """
    from closebook.plans.landing import quarantine_reason

    good = landed.where(~F.col("quarantined")).drop("quarantined")
    bad = landed.where(F.col("quarantined")).drop("quarantined").withColumn("reason", quarantine_reason())
    _replace_period(good, path, "collection_month", "fcobro", f1, f2)
    _replace_period(bad, quarantine_path, "collection_month", "fcobro", f1, f2)


def land_ledger(landed: DataFrame, path: str, f1, f2) -> None:
    """Store the period's journal lines by posting date; a rerun replaces exactly the period's days."""
    _replace_period(landed, path, "posting_date", "fec_emis", f1, f2)


def write_filings(filing: DataFrame, path: str) -> list[str]:
    """Write one `;`-delimited file per sheet, without header, rows in filing order.

    Each sheet becomes `<path>/entidad=<entity>/D<ddmmyyyy>.csv`; a rerun
    replaces that file. Rows are shuffled by sheet and sorted within it, so one
    task writes each file, first in a folder of this run's own. Returns the
    files written.
    """
    ordered = filing.repartition("entidad", "fecha_reporte").sortWithinPartitions("entidad", "fecha_reporte", "line_no")
    cols = ["entidad", "fecha_reporte", "clave", "fecha", "saldo_inicial", "debe", "haber"]
    staged = os.path.join(path, f"_staged-{uuid.uuid4().hex}")
    ordered.select(*cols).write.partitionBy("entidad", "fecha_reporte").options(sep=";", header="false", nullValue="NA").csv(staged)
    return _publish_filings(filing.sparkSession, staged, path)


def _publish_filings(spark, staged: str, path: str) -> list[str]:
    """Move each sheet's file from this run's folder to its entity's folder, replacing an earlier one."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.hadoop.fs
    fs = hadoop.Path(path).getFileSystem(conf)
    context = hadoop.FileContext.getFileContext(fs.getUri(), conf)
    rename = getattr(hadoop, "Options$Rename")
    replace = spark.sparkContext._gateway.new_array(rename, 1)
    replace[0] = rename.OVERWRITE
    written = []
    for status in fs.globStatus(hadoop.Path(staged, "entidad=*/fecha_reporte=*/part-*")) or []:
        part = status.getPath()
        day = dt.date.fromisoformat(part.getParent().getName().split("=", 1)[1])
        entity = hadoop.Path(path, part.getParent().getParent().getName())
        fs.mkdirs(entity)
        target = hadoop.Path(entity, f"D{day.strftime('%d%m%Y')}.csv")
        context.rename(fs.makeQualified(part), fs.makeQualified(target), replace)
        written.append(target.toString())
    fs.delete(hadoop.Path(staged), True)
    return written


def write_extract(df: DataFrame, folder: str, run_date: dt.date | None = None) -> str:
    """The close's downloadable extract: `;`-delimited with header, text in double quotes, nulls as NA.

    Text values are quoted (inner quotes doubled) and numbers are not; nulls
    are written bare as NA. Written in parallel as the parts of
    `datos-extraidos-<yyyy-mm-dd>.csv`, which in the order of their names are
    one file: the first part holds the header.
    """
    day = as_date(run_date or dt.date.today())
    target = os.path.join(folder, f"datos-extraidos-{day.isoformat()}.csv")
    cells = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            cell = F.concat(F.lit('"'), F.replace(f.name, F.lit('"'), F.lit('""')), F.lit('"'))
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cell = F.date_format(f.name, "yyyy-MM-dd HH:mm:ss")
        else:
            cell = F.col(f.name).cast("string")
        cells.append(F.coalesce(cell, F.lit("NA")))
    header = df.sparkSession.createDataFrame([(";".join(df.columns),)], "value string").coalesce(1)
    header.union(df.select(F.concat_ws(";", *cells).alias("value"))).write.mode("overwrite").text(target)
    return target
