"""Shards of rows that lie close together in several metadata columns.

Every column is quantised by its own quantiles, the cells are numbered along a
Hilbert curve, and rows sorted by that number are cut into runs of equal
length. A file then spans a small box of values in all columns at once, so
Parquet statistics prune files for filters on any of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closebook.session import scratch_path


def curve_tables(dims: int) -> tuple[list[int], list[int]]:
    """For each state (corner, axis) and cell of a cube: its place on the curve, and the next state."""
    side = 1 << dims

    def turn(x: int, by: int) -> int:
        by %= dims
        return (x << by | x >> (dims - by)) & (side - 1)

    def trailing_ones(x: int) -> int:
        return ((x + 1) & ~x).bit_length() - 1

    place, following = [], []
    for corner in range(side):
        for axis in range(dims):
            for cell in range(side):
                code = turn(cell ^ corner, -(axis + 1))
                w = code
                for shift in range(1, dims):
                    w ^= code >> shift
                enter = 0 if w == 0 else (2 * ((w - 1) // 2)) ^ (2 * ((w - 1) // 2)) >> 1
                along = 0 if w == 0 else trailing_ones(w if w % 2 else w - 1)
                place.append(w)
                following.append((corner ^ turn(enter, axis + 1)) * dims + (axis + along + 1) % dims)
    return place, following


def hilbert_index(cells: list[Column], bits: int) -> Column:
    """Number of a cell along the Hilbert curve; each coordinate has `bits` bits."""
    dims = len(cells)
    place, following = (F.lit(t) for t in curve_tables(dims))
    levels = [sum(F.shiftleft(F.shiftright(c, b).bitwiseAND(F.lit(1)), i) for i, c in enumerate(cells)) for b in reversed(range(bits))]
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).alias("state"))

    def step(acc: Column, cell: Column) -> Column:
        entry = acc["state"] * (1 << dims) + cell
        return F.struct((acc["at"] * (1 << dims) + F.get(place, entry)).alias("at"), F.get(following, entry).alias("state"))

    return F.aggregate(F.array(*levels), start, step, lambda acc: acc["at"])


def _number(df: DataFrame, name: str) -> Column:
    """An order-preserving number: text counts by its first seven bytes."""
    kind = df.schema[name].dataType
    if isinstance(kind, T.NumericType):
        return F.col(name).cast("double")
    if isinstance(kind, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.unix_timestamp(F.col(name).cast("timestamp")).cast("double")
    return F.conv(F.rpad(F.substring(F.hex(F.col(name).cast("string")), 1, 14), 14, "0"), 16, 10).cast("double")


def _below(bounds: list[float], number: Column) -> Column:
    """How many of the bounds lie below a number."""
    # In an array of one, so that the number is worked out once and not for every bound.
    return F.coalesce(F.transform(F.array(number), lambda once: F.size(F.filter(F.lit(bounds), lambda bound: bound < once)))[0], F.lit(0))


def shard_rows(df: DataFrame, by: list[str], shards: int, bits: int = 5) -> DataFrame:
    """Add `curve` (long), `shard` (0 to shards - 1) and `slot` (0, 1, ... in its shard).

    Shard sizes differ by one row at most. Nulls in a column sort before its
    values. Rows in one cell are spread by a hash of all their columns, so a
    cell or value that holds much of the table is cut like any other run, and
    equal rows stay neighbours. An empty table gives an empty result. Keep the
    input narrow: sort keys and sizes, not the texts themselves.
    """
    spark = df.sparkSession
    numbers = [_number(df, c) for c in by]
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    # A fixed number of quantiles for each column, from mergeable summaries of all rows.
    bounds = df.select(*(F.percentile_approx(n, steps, 1000).alias(f"q{i}") for i, n in enumerate(numbers))).first()
    cells = [_below(q, n) if q else F.lit(0) for n, q in zip(numbers, bounds)]
    cells = [F.when(n.isNull(), 0).otherwise(c) for n, c in zip(numbers, cells)]
    kept = [c for c in df.columns if c not in ("curve", "shard", "slot")]
    # Columns of their own, as the curve reads every bit of a cell apart.
    places = [f"_cell{i}" for i in range(len(by))]
    keyed = df.select(*kept, *(c.alias(p) for c, p in zip(cells, places)), F.xxhash64(*kept).alias("_tie"), F.monotonically_increasing_id().alias("_row"))
    keyed = keyed.select(*kept, hilbert_index([F.col(p) for p in places], bits).alias("curve"), "_tie", "_row")
    order = ["curve", "_tie", "_row"]
    # Written once: the place in its partition and the partitions' sizes must come from the same run.
    path = scratch_path(spark, "shards")
    ordered = keyed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    ordered.drop("_tie", "_row").write.parquet(path)
    placed = spark.read.parquet(path).withColumns({"_part": F.shiftright("_at", 33), "_at": F.col("_at").bitwiseAND((1 << 33) - 1)})
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"), F.sum("count").over(Window.partitionBy()).alias("_rows"))
    ranked = placed.join(F.broadcast(parts), "_part").withColumn("_rank", F.col("_before") + F.col("_at"))
    shard = F.expr(f"_rank * {shards} div _rows")
    return ranked.withColumn("shard", shard.cast("int")).select(*kept, "curve", "shard", (F.col("_rank") - F.expr(f"(shard * _rows + {shards - 1}) div {shards}")).alias("slot"))


def write_shards(df: DataFrame, sharded: DataFrame, key: str, folder: str) -> None:
    """Write the rows of `df` to one folder per shard, in curve order, as `sharded` places their keys."""
    placed = df.join(sharded.select(key, "shard", "slot"), key)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
