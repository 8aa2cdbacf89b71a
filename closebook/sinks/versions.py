"""Versions of a stored table family, of which one writer each can commit.

A run writes its tables to a folder of its own and then renames that folder to
the version's. A rename fails where the version exists, and on HDFS is atomic, so
of two runs that start from one version only one commits the next. Readers see
whole versions only; what a stopped run left behind is never read.
"""

from __future__ import annotations

import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


class Versions:
    """The committed versions under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._hadoop.Path(root).getFileSystem(self._conf)

    def committed(self) -> list[int]:
        """Numbers of the committed versions, ascending."""
        found = self._fs.globStatus(self._hadoop.Path(self.root, "version=*/committed")) or []
        return sorted(int(st.getPath().getParent().getName().split("=", 1)[1]) for st in found)

    def folder(self, version: int) -> str:
        """Where a committed version's tables are."""
        return os.path.join(self.root, f"version={version}", "committed")

    def commit(self, version: int, tables: dict[str, DataFrame], bucketed: dict[str, tuple[str, int]] | None = None) -> bool:
        """Write the tables as this version; False if another run has committed it first.

        `bucketed` names tables to store in buckets, each with its column and number of buckets.
        """
        attempt = os.path.join(self.root, f"version={version}", f"attempt={uuid.uuid4().hex}")
        for name, table in tables.items():
            path = os.path.join(attempt, name)
            if name in (bucketed or {}):
                self._write_bucketed(table, path, *bucketed[name])
            else:
                table.write.parquet(path)
        context = self._hadoop.FileContext.getFileContext(self._fs.getUri(), self._conf)
        no_options = self.spark.sparkContext._gateway.new_array(getattr(self._hadoop, "Options$Rename"), 0)
        source, target = (self._fs.makeQualified(self._hadoop.Path(p)) for p in (attempt, self.folder(version)))
        try:
            context.rename(source, target, no_options)
        except Py4JJavaError as error:
            if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
                return False
            raise
        return True

    def _write_bucketed(self, table: DataFrame, path: str, column: str, buckets: int) -> None:
        """Write one file per bucket, through a table of this run's own: Spark buckets only those in its catalog."""
        name = f"bucketed_{uuid.uuid4().hex}"
        table.repartition(buckets, column).write.bucketBy(buckets, column).sortBy(column).option("path", path).format("parquet").saveAsTable(name)
        self.spark.sql(f"DROP TABLE {name}")  # the files are outside the warehouse and stay
