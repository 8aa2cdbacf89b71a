"""Ledger premium and commission per posting month, maintained as journal lines arrive.

Journal lines are read as a file stream. Each line is classified against
the broadcast premium and commission accounts (a stream-static join) and
added to a running aggregate per posting month and standard line, kept in
Spark's fault-tolerant state store. Lines registered weeks late simply
update their month's totals: no watermark drops them, and the state stays
small because its key space is months × standard lines.

Progress lives in the checkpoint folder, so a restart resumes after the last
committed batch; each batch's result is written to its own folder keyed by
batch id, so a replayed batch rewrites the same output instead of adding to it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closebook import schemas, sqlparts as S
from closebook.operators.dictionary import checked_dictionary
from closebook.operators.relational import bounded_broadcast, sum_or_zero
from closebook.plans.close import account_lines, line_amount


def start_ledger_premium_stream(
    spark: SparkSession,
    source_dir: str,
    accounts: DataFrame,
    mapping: DataFrame,
    checkpoint_dir: str,
    output_dir: str,
    path_glob: str = "*.parquet",
    files_per_trigger: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; results land in `output_dir/batch=<id>`, one full table per batch."""
    acc = bounded_broadcast(
        account_lines(accounts, checked_dictionary(mapping)).where(F.col("standard_line").isNotNull()).select(
            "co_cue", "kind", "standard_line"
        )
    )
    lines = (
        spark.readStream.schema(schemas.LEDGER_ENTRIES)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("pathGlobFilter", path_glob)
        .parquet(source_dir)
    )
    totals = (
        lines.select("co_cue", F.trunc(F.to_date("fec_emis"), "month").alias("month"), line_amount().alias("amount"))
        .join(acc, "co_cue")
        .groupBy("month", "standard_line")
        .agg(
            sum_or_zero(F.when(F.col("kind") == "premium", F.col("amount"))).alias("premium"),
            sum_or_zero(F.when(F.col("kind") == "commission", F.col("amount"))).alias("commission"),
        )
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(output_dir, f"batch={batch_id}"))

    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_batch(spark: SparkSession, output_dir: str) -> DataFrame:
    """The most recent batch's table from a folder of `batch=<id>` results."""
    all_batches = spark.read.parquet(output_dir)
    last = all_batches.agg(F.max("batch")).first()[0]
    return all_batches.where(F.col("batch") == last).drop("batch")


# Expected result as DuckDB SQL: the final result over the whole journal-line table.
LEDGER_PREMIUM_STREAM_SQL = f"""
WITH {S.ACCOUNT_LINES_CTE}
SELECT date_trunc('month', e.fec_emis)::DATE AS month, a.standard_line,
       CAST(coalesce(sum(CASE WHEN a.kind = 'premium' THEN abs(e.monto_d - e.monto_h) END), 0) AS DECIMAL(28,2)) AS premium,
       CAST(coalesce(sum(CASE WHEN a.kind = 'commission' THEN abs(e.monto_d - e.monto_h) END), 0) AS DECIMAL(28,2)) AS commission
FROM ledger_entries e JOIN acc a ON e.co_cue = a.co_cue
WHERE a.standard_line IS NOT NULL
GROUP BY ALL
"""
