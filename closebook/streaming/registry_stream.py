"""Keep the document registry current as change-feed files arrive.

The change feed is read as a file stream and folded into per-document state:
the latest state change (greatest `changed_at`, then `seq`) and whether any
delete arrived. Both are associative, so late rows and rows delivered twice
give the same state whatever the batch boundaries. Each batch adds its changes
to the state that the batch before it left in the checkpoint folder, joins the
stored registry with the result and writes a snapshot keyed by batch id. A
replayed batch rewrites its own state and snapshot. The state is one small
table, not a streaming state store, which costs several files per shuffle
partition in every batch however few documents change.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closebook import rules, schemas
from closebook.plans.registry import REGISTRY_AFTER_CHANGES_SQL
from closebook.schemas import REGISTRY_COLUMNS


LATEST_TYPE = "struct<changed_at: timestamp_ntz, seq: long, Estado: string>"
STATE_SCHEMA = f"id long, latest {LATEST_TYPE}, deleted int"


def no_state(spark: SparkSession) -> DataFrame:
    """The state before the first change."""
    return spark.range(0).select("id", F.lit(None).cast(LATEST_TYPE).alias("latest"), F.lit(None).cast("int").alias("deleted"))


def change_state(past: DataFrame, changes: DataFrame) -> DataFrame:
    """Per document: latest state change as (changed_at, seq, Estado), and whether it was deleted.

    `past` is the state before `changes`.
    """
    latest = F.when(F.col("accion") == rules.SET_STATE_ACTION, F.struct("changed_at", "seq", "Estado"))
    deleted = (F.col("accion") == rules.DELETE_ACTION).cast("int")
    rows = past.unionByName(changes.select("id", latest.alias("latest"), deleted.alias("deleted")))
    return rows.groupBy("id").agg(F.max("latest").alias("latest"), F.max("deleted").alias("deleted"))


def apply_state(registry: DataFrame, state: DataFrame) -> DataFrame:
    """The registry with each document's latest state, without deleted documents."""
    j = registry.join(state, "id", "left").where(F.coalesce(F.col("deleted"), F.lit(0)) == 0)
    estado = F.when(F.col("latest").isNotNull(), F.col("latest.Estado")).otherwise(F.col("Estado"))
    return j.select(*[estado.alias(c) if c == "Estado" else F.col(c) for c in REGISTRY_COLUMNS])


def start_registry_refresh(
    spark: SparkSession,
    registry: DataFrame,
    source_dir: str,
    checkpoint_dir: str,
    output_dir: str,
    path_glob: str = "*.parquet",
    files_per_trigger: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the refresh; snapshots land in `output_dir/batch=<id>`, the state in `checkpoint_dir/documents/batch=<id>`."""
    changes = (
        spark.readStream.schema(schemas.DOCUMENT_CHANGES)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("pathGlobFilter", path_glob)
        .parquet(source_dir)
    )

    def state_path(batch_id: int) -> str:
        return os.path.join(checkpoint_dir, "documents", f"batch={batch_id}")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        stored = spark.read.schema(STATE_SCHEMA)
        past = stored.parquet(state_path(batch_id - 1)) if batch_id else no_state(spark)
        change_state(past, batch).write.mode("overwrite").parquet(state_path(batch_id))
        state = stored.parquet(state_path(batch_id))
        apply_state(registry, state).write.mode("overwrite").parquet(os.path.join(output_dir, f"batch={batch_id}"))

    writer = changes.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Expected result as DuckDB SQL: once the whole feed has arrived, the registry
# after state updates and deletions.
REGISTRY_REFRESH_STREAM_SQL = REGISTRY_AFTER_CHANGES_SQL
