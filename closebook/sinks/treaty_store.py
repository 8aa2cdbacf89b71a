"""Stored registry of reinsurance contracts, kept current from batches of its feed.

Each version holds what the feed has said about every contract so far, the
snapshot for readers and the highest id given out. A batch is merged into that
by the first entry, the latest state and any deletion of each contract, so a
batch that comes twice changes nothing, and a state may arrive before its
contract.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook import schemas
from closebook.plans import treaties
from closebook.sinks.versions import Versions


class TreatyStore:
    """The treaty registry's versions under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = Versions(spark, root)

    def create_if_missing(self) -> int:
        """Commit an empty typed registry as version 0 if there is none; return the latest version."""
        if not self.versions.committed():
            nothing = treaties.numbered(treaties.known_contracts(self.spark.createDataFrame([], schemas.TREATY_CHANGES)), 0)
            self.versions.commit(0, self._tables(nothing, 0))
        return self.versions.committed()[-1]

    def _tables(self, contracts: DataFrame, mark: int) -> dict[str, DataFrame]:
        highest = contracts.agg(F.greatest(F.coalesce(F.max("id"), F.lit(0)), F.lit(mark)).cast("long").alias("high_water_mark"))
        return {"contracts": contracts, "snapshot": treaties.current_contracts(contracts), "mark": highest}

    def _table(self, version: int, name: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.versions.folder(version), name))

    def read(self, version: int | None = None) -> tuple[DataFrame, int]:
        """(snapshot, id high-water mark) of a version, by default the latest."""
        version = self.create_if_missing() if version is None else version
        return self._table(version, "snapshot"), self._table(version, "mark").first()[0]

    def apply(self, changes: DataFrame) -> int:
        """Merge a batch of the feed into the registry as a new version; return its number.

        If another run commits that version first, the batch is merged into that one's result.
        """
        while True:
            latest = self.create_if_missing()
            mark = self._table(latest, "mark").first()[0]
            merged = treaties.merged_contracts(self._table(latest, "contracts"), treaties.known_contracts(changes))
            if self.versions.commit(latest + 1, self._tables(treaties.numbered(merged, mark), mark)):
                return latest + 1
