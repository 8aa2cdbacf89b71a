"""Relational building blocks shared by the close jobs."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook import rules
from closebook.schemas import TOTAL
from closebook.session import checkpoint_root


def clean_names(df: DataFrame) -> DataFrame:
    """Headers as ASCII snake_case (accents dropped); repeated names get `_2`, `_3`, ..."""
    seen: dict[str, int] = {}
    names = []
    for name in df.columns:
        ascii_name = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode()
        snake = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", ascii_name)
        snake = re.sub(r"[^0-9a-zA-Z]+", "_", snake).strip("_").lower() or "x"
        if snake[0].isdigit():
            snake = f"x{snake}"
        seen[snake] = seen.get(snake, 0) + 1
        names.append(snake if seen[snake] == 1 else f"{snake}_{seen[snake]}")
    return df.toDF(*names)


# Results of small checks (row counts, dictionary validation) by plan and by
# the version of every input file, so unchanged inputs are checked once.
_CHECKS: dict[tuple, object] = {}


def input_version(df: DataFrame) -> tuple | None:
    """The plan's semantic hash and each input file's modification time; None for in-memory data."""
    files = df.inputFiles()
    if not files:
        return None
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    stamps = []
    for f in sorted(files):
        path = jvm.org.apache.hadoop.fs.Path(f)
        stamps.append((f, int(path.getFileSystem(conf).getFileStatus(path).getModificationTime())))
    return (df.semanticHash(), tuple(stamps))


def checked_once(df: DataFrame, name: str, compute):
    """`compute(df)` for this plan and input version, computed once per process."""
    version = input_version(df)
    if version is None:
        return compute(df)
    key = (name, version)
    if key not in _CHECKS:
        _CHECKS[key] = compute(df)
    return _CHECKS[key]


def bounded_broadcast(df: DataFrame, limit: int = rules.BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark a dimension for broadcast only after counting it under `limit` rows.

    Beyond the limit the table is returned unmarked and joins fall back to a
    shuffle (or to adaptive execution's own choice at run time).
    """
    n = checked_once(df, "rows", lambda d: d.count())
    return F.broadcast(df) if n <= limit else df


def with_totals_row(
    by_key: DataFrame,
    key: str,
    measures: Sequence[str],
    key_type: str = "string",
) -> DataFrame:
    """Append a totals row (`is_total` true, null key) that sums each measure.

    `by_key` holds one row per key. Empty input still yields a totals row of
    zeros. Rows come out in report order: key ascending, null key last, the
    totals row at the end.
    """
    rows = by_key.select(F.col(key), F.lit(False).alias("is_total"), *[F.col(m).cast(TOTAL).alias(m) for m in measures])
    total = by_key.agg(*[F.coalesce(F.sum(m), F.lit(0)).cast(TOTAL).alias(m) for m in measures]).select(
        F.lit(None).cast(key_type).alias(key), F.lit(True).alias("is_total"), *measures
    )
    return rows.unionByName(total).orderBy("is_total", F.asc_nulls_last(key))


def sum_or_zero(c: Column | str) -> Column:
    """SQL sum that ignores nulls and gives 0, not null, for a group without values."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL)


def strict_sum(c: Column | str) -> Column:
    """Sum that is null as soon as one value of the group is null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.count(col) == F.count(F.lit(1)), F.sum(col))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], count_as: str | None = None) -> DataFrame:
    """The row with the smallest `order` per key, as an aggregate.

    `min_by` aggregates partially on the map side, so a key holding a large
    share of the rows never lands whole in one task the way a ranking window
    would put it. `order` must be unique within a key for a deterministic pick.
    """
    others = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order])
    aggs = [F.min_by(F.struct(*[F.col(c) for c in others]), ordering).alias("_first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in others], *([count_as] if count_as else []))


def consecutive_ids(df: DataFrame, order: Sequence[str], id_col: str, start: Column | int = 1, partitions: int | None = None) -> DataFrame:
    """Number rows `start`, `start + 1`, ... in the order of `order` (a unique key).

    Rows are range-partitioned and sorted, each partition counts its rows,
    and a running sum over those counts (one row per partition) gives every
    partition its offset. No step puts all rows in one task. The tagged rows
    are checkpointed once, so the counts and the numbering read the very same
    partitions even if a task is retried.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_mid", 33))
        .checkpoint()
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), 33)
    start_col = F.lit(start) if isinstance(start, int) else start
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(id_col, (start_col + F.col("_offset") + local).cast("long"))
        .drop("_mid", "_pid", "_offset")
    )


def with_neighbors(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    prev: Sequence[str] = (),
    nxt: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Add `prev_<c>` and `next_<c>`: values of the previous and next row of the same key.

    Rows are ordered by `order` within each key; (key, order) must be unique.
    Unlike a window partitioned by the key, this never puts one key in one
    task: rows are range-partitioned on (key, order), so a key holding a large
    share of the rows spreads over several partitions. Each partition finds
    neighbors locally, and its first and last rows take the missing neighbor
    from the adjacent partition's edge row (one row per partition, broadcast).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [key, *order]
    tagged = (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint()
    )
    carried = list(dict.fromkeys([key, *prev, *nxt]))
    w = Window.partitionBy("_pid").orderBy(*sort_cols)
    local = tagged.select(
        *df.columns,
        "_pid",
        *[F.lag(c).over(w).alias(f"_lp_{c}") for c in dict.fromkeys([key, *prev])],
        *[F.lead(c).over(w).alias(f"_ln_{c}") for c in dict.fromkeys([key, *nxt])],
        F.row_number().over(w).alias("_rn"),
        F.count(F.lit(1)).over(Window.partitionBy("_pid")).alias("_cnt"),
    )
    ordering = F.struct(*sort_cols)
    payload = F.struct(*carried)
    edge_order = Window.orderBy("_pid")
    edges = (
        tagged.groupBy("_pid")
        .agg(F.min_by(payload, ordering).alias("_first"), F.max_by(payload, ordering).alias("_last"))
        .select("_pid", F.lag("_last").over(edge_order).alias("_before"), F.lead("_first").over(edge_order).alias("_after"))
    )
    j = local.join(F.broadcast(edges), "_pid")
    first, last = F.col("_rn") == 1, F.col("_rn") == F.col("_cnt")
    prev_key = F.when(first, F.col(f"_before.{key}")).otherwise(F.col(f"_lp_{key}"))
    next_key = F.when(last, F.col(f"_after.{key}")).otherwise(F.col(f"_ln_{key}"))
    same_prev = prev_key.eqNullSafe(F.col(key)) & prev_key.isNotNull()
    same_next = next_key.eqNullSafe(F.col(key)) & next_key.isNotNull()
    out = [F.col(c) for c in df.columns]
    for c in prev:
        v = F.when(first, F.col(f"_before.{c}")).otherwise(F.col(f"_lp_{c}"))
        out.append(F.when(same_prev, v).alias(f"prev_{c}"))
    for c in nxt:
        v = F.when(last, F.col(f"_after.{c}")).otherwise(F.col(f"_ln_{c}"))
        out.append(F.when(same_next, v).alias(f"next_{c}"))
    out.append(same_prev.alias("has_prev"))
    return j.select(*out)


def range_tagged(df: DataFrame, order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted by `order`, tagged with their partition in `_pid`,
    and checkpointed so every later read sees the same partitions."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("_pid", F.spark_partition_id()).checkpoint()


def running_total(
    df: DataFrame, order: Sequence[str], weight: str, out_col: str, partitions: int | None = None, tagged: bool = False
) -> DataFrame:
    """Running sum of `weight` in the order of `order` (a unique key), on every row.

    Same scheme as `consecutive_ids`: range partitions sum locally, and each
    partition adds the total of the partitions before it. With `tagged=True`
    the input already comes from `range_tagged` on the same order.
    """
    tagged = df if tagged else range_tagged(df, order, partitions)
    local = tagged.withColumn(
        "_local",
        F.sum(weight).over(Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    offsets = (
        tagged.groupBy("_pid")
        .agg(F.sum(weight).alias("_s"))
        .select(
            "_pid",
            F.coalesce(F.sum("_s").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        )
    )
    return local.join(F.broadcast(offsets), "_pid").withColumn(out_col, F.col("_off") + F.col("_local")).drop("_pid", "_local", "_off")


def exact_quantiles(
    counts: DataFrame, group: str, value: str, weight: str, probabilities: Sequence[float], tagged: bool = False
) -> DataFrame:
    """Exact quantiles per group from (group, value, count) rows, with linear interpolation.

    For n values the quantile p sits at 1-based rank 1 + p × (n − 1), between
    the values at its floor and ceiling ranks. Ranks come from a running count
    over range-partitioned (group, value) order, so no group's values are ever
    gathered in one task. Returns one row per group with a column `q<i>` per
    probability.
    """
    ranked = running_total(counts, [group, value], weight, "_end", tagged=tagged)
    base = ranked.groupBy(group).agg(F.min(F.col("_end") - F.col(weight)).alias("_base"), F.sum(weight).alias("_n"))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    targets = base.select(group, "_base", "_n", F.posexplode(probs).alias("_i", "_p"))
    pos = F.lit(1.0) + F.col("_p") * (F.col("_n") - 1)
    targets = targets.select(
        group, "_i", "_base", F.floor(pos).cast("long").alias("_lo"), F.ceil(pos).cast("long").alias("_hi"), (pos - F.floor(pos)).alias("_frac")
    )
    r = ranked.join(F.broadcast(targets), group)
    start = F.col("_end") - F.col("_base") - F.col(weight) + 1
    end = F.col("_end") - F.col("_base")
    hits_lo = (start <= F.col("_lo")) & (F.col("_lo") <= end)
    hits_hi = (start <= F.col("_hi")) & (F.col("_hi") <= end)
    picked = (
        r.where(hits_lo | hits_hi)
        .groupBy(group, "_i")
        .agg(
            F.max(F.when(hits_lo, F.col(value))).alias("_vlo"),
            F.max(F.when(hits_hi, F.col(value))).alias("_vhi"),
            F.first("_frac").alias("_frac"),
        )
        .withColumn("_q", F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo")))
    )
    return picked.groupBy(group).agg(*[F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(f"q{i}") for i in range(len(probabilities))])
