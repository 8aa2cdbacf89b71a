"""The close's inputs as landed tables, laid out so that a close reads only its period.

Receipts and journal lines are stored by month and day (see `sinks.files`), so a
close lists the partitions of its period and no others. Coverages carry no date:
they are stored in buckets of their trimmed receipt number, so that they meet a
period's receipts without being shuffled. Coverages and the small tables are
written as whole versions, which readers never see half done.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook import schemas
from closebook.functions.text import TRIMMED, trim_ws
from closebook.plans import landing
from closebook.sinks import files
from closebook.sinks.versions import Versions
from closebook.sources.tables import Tables

# Tables without a period that are stored as they are.
SMALL_TABLES = ("business_lines", "line_mapping", "ledger_accounts")


def land(tables: Tables, root: str, f1, f2, buckets: int | None = None) -> None:
    """Store the period's receipts and journal lines, and the current coverages and small tables, under `root`.

    A rerun replaces exactly the period. `buckets` should be no smaller than the
    shuffle partitions of the sessions that read, which is its default here;
    with fewer, Spark shuffles the coverages after all.
    """
    spark = tables.spark
    receipts = landing.receipts_landing(tables.policy_receipts, f1, f2)
    files.land_receipts(receipts, os.path.join(root, "receipts"), os.path.join(root, "receipts_quarantine"), f1, f2)
    files.land_ledger(landing.ledger_landing(tables.ledger_entries, tables.ledger_accounts, f1, f2), os.path.join(root, "ledger"), f1, f2)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    covers = tables.receipt_covers.select(trim_ws("cnrecibo").alias("cnrecibo"), trim_ws("ccober").alias("ccober"))
    stored = {name: getattr(tables, name) for name in SMALL_TABLES}
    stored |= {"receipt_covers": covers, "layout": spark.createDataFrame([(buckets,)], "buckets int")}
    versions = Versions(spark, os.path.join(root, "reference"))
    while not versions.commit((versions.committed() or [-1])[-1] + 1, stored, {"receipt_covers": ("cnrecibo", buckets)}):
        pass  # another run was first


class LandedTables(Tables):
    """The inputs of the premium, cession and reserve jobs, read from what `land` stored.

    It has the receipt fields that landing keeps; a job that needs others (the
    receipt report) stops with an unresolved column.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        versions = Versions(spark, os.path.join(root, "reference"))
        committed = versions.committed()
        if not committed:
            raise FileNotFoundError(f"nothing landed under {root}")
        self._reference = versions.folder(committed[-1])

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in (*SMALL_TABLES, "policy_receipts", "ledger_entries", "receipt_covers"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = getattr(self, f"_read_{name}", lambda: self._small(name))()
        return self._cache[name]

    def _small(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.TABLES[name]).parquet(os.path.join(self._reference, name))

    def _read_policy_receipts(self) -> DataFrame:
        # Quarantine is for review; the close counts these receipts as it does from the source.
        good, bad = (self.spark.read.schema(landing.LANDED_RECEIPTS).parquet(os.path.join(self.folder, part)) for part in ("receipts", "receipts_quarantine"))
        return good.unionByName(bad).withColumnRenamed("status", "iestadorec")

    def _read_ledger_entries(self) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.folder, "ledger"))

    def _read_receipt_covers(self) -> DataFrame:
        """The coverages as a bucketed table; only a table declared in the catalog tells Spark of its buckets."""
        path = os.path.join(self._reference, "receipt_covers")
        buckets = self.spark.read.parquet(os.path.join(self._reference, "layout")).first()["buckets"]
        table = f"landed_covers_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        if not self.spark.catalog.tableExists(table):
            location = path.replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table} (cnrecibo STRING, ccober STRING) USING parquet "
                f"CLUSTERED BY (cnrecibo) SORTED BY (cnrecibo) INTO {buckets} BUCKETS LOCATION '{location}'"
            )
        return self.spark.table(table).select(F.col("cnrecibo").alias("cnrecibo", metadata={TRIMMED: True}), "ccober")
