"""Groups of linked items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.session import scratch_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write to the shared folder and read back, which cuts the lineage and keeps one copy of the work."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Each linked item and the smallest item that it reaches: columns item, root.

    Links are rewired in turns until every item points at its root: each item
    hands its larger neighbours to its smallest one, then its smaller ones.
    The number of turns grows with the logarithm of the longest chain, and an
    item with many links is never gathered in one place. Links with a null
    end and links to itself don't count.
    """
    edges = saved(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(f"{a} <> {b}").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = saved(small.union(least).distinct(), "links")
        if before is None and edges.isEmpty():
            return edges.select(F.col("u").alias("item"), F.col("v").alias("root"))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("item"), F.col("v").alias("root"))
        before = now
