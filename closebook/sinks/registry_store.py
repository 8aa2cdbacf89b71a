"""Versioned storage of the document registry and its attachments.

Parquet tables cannot be updated in place, so each run writes a whole new
version (see `sinks.versions`) and never touches the one it reads. A run that
stops before committing leaves nothing that is read, and one that finds its
version taken by another run starts again from that one, so ids and rows are
never duplicated or lost. Every version also keeps the ids of all uploads ever
registered, so running the same batch again after a commit adds nothing, and
the id high-water mark at which each change first arrived: a change concerns
documents that existed then, never one that got its id later.

Attachments are stored once, by the version that took them in; a version lists
the uploads whose files it still holds.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook import schemas
from closebook.plans import registry as reg
from closebook.sinks.versions import Versions

ATTACHMENT_SCHEMA = "upload_id long, file_name string, stored_name string, n_bytes long, sha256 string, empty boolean, content binary"
CHANGE_MARKS_SCHEMA = "seq long, mark long"


class RegistryStore:
    """The registry's committed versions under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.versions = Versions(spark, root)

    def committed_versions(self) -> list[int]:
        """Numbers of the committed versions, ascending."""
        return self.versions.committed()

    def create_if_missing(self, initial: DataFrame | None = None) -> int:
        """Create version 0 when no version exists: `initial` (an existing registry) or an
        empty typed registry, with its id high-water mark."""
        versions = self.committed_versions()
        if versions:
            return versions[-1]
        registry = initial if initial is not None else self.spark.createDataFrame([], schemas.PRODUCT_DOCUMENTS)
        none = self.spark.createDataFrame([], "upload_id long")
        self._commit(0, {
            "registry": registry.select(*schemas.REGISTRY_COLUMNS),
            "attachments": self.spark.createDataFrame([], ATTACHMENT_SCHEMA),
            "attachments_held": none,
            "uploads_seen": none,
            "change_marks": self.spark.createDataFrame([], CHANGE_MARKS_SCHEMA),
        })
        return 0

    def read(self, version: int | None = None) -> tuple[DataFrame, DataFrame, int]:
        """(registry, attachments, id high-water mark) of a committed version (default: the latest)."""
        registry, attachments, _, _, hwm = self._read_all(version)
        return registry, attachments, hwm

    def _read_all(self, version: int | None = None):
        versions = self.committed_versions()
        if not versions:
            raise FileNotFoundError(f"no committed registry version under {self.root}")
        v = versions[-1] if version is None else version
        base = self.versions.folder(v)
        stored = [os.path.join(self.versions.folder(n), "attachments") for n in versions if n <= v]
        held = self.spark.read.schema("upload_id long").parquet(os.path.join(base, "attachments_held"))
        return (
            self.spark.read.schema(schemas.PRODUCT_DOCUMENTS).parquet(os.path.join(base, "registry")),
            self.spark.read.schema(ATTACHMENT_SCHEMA).parquet(*stored).join(held, "upload_id", "left_semi"),
            self.spark.read.schema("upload_id long").parquet(os.path.join(base, "uploads_seen")),
            self.spark.read.schema(CHANGE_MARKS_SCHEMA).parquet(os.path.join(base, "change_marks")),
            self.spark.read.parquet(os.path.join(base, "mark")).first()["high_water_mark"],
        )

    def _commit(self, version: int, tables: dict[str, DataFrame], high_water_mark: int = 0) -> bool:
        """Write a version's tables and the highest id given out; False if another run was first."""
        highest = F.greatest(F.coalesce(F.max("id"), F.lit(0)), F.lit(high_water_mark)).cast("long")
        return self.versions.commit(version, {**tables, "mark": tables["registry"].agg(highest.alias("high_water_mark"))})

    def apply(self, uploads: DataFrame, changes: DataFrame, initial: DataFrame | None = None) -> int:
        """Write the next version from the latest one, an upload batch and the change feed.

        New uploads get ids above the stored high-water mark, their files join
        the attachment table, state changes and deletions apply to stored
        documents, and deleted documents' files leave the attachment table.
        `initial` seeds version 0 when the store is new. Returns the new
        version number.
        """
        while (version := self._next(uploads, changes, initial)) is None:
            pass  # another run was first; go on from its version
        return version

    def _next(self, uploads: DataFrame, changes: DataFrame, initial: DataFrame | None) -> int | None:
        current = self.create_if_missing(initial)
        registry, attachments, seen, marks, hwm = self._read_all(current)
        fresh = uploads.join(seen, "upload_id", "left_anti")
        new_marks = changes.select("seq").distinct().join(marks, "seq", "left_anti").withColumn("mark", F.lit(hwm).cast("long"))
        marks = marks.unionByName(new_marks)
        known = changes.join(marks, "seq").where(F.col("id") <= F.col("mark")).select(*changes.columns)
        held = reg.remove_attachments(attachments, registry, known).select("upload_id")
        committed = self._commit(current + 1, {
            "registry": reg.next_snapshot(registry, fresh, known, hwm),
            "attachments": reg.attachment_table(fresh),
            "attachments_held": held.unionByName(fresh.select("upload_id")),
            "uploads_seen": seen.unionByName(fresh.select("upload_id")),
            "change_marks": marks,
        }, hwm)
        return current + 1 if committed else None
