"""The trie of conversations' first turns, with totals over every subtree.

A node stands for one sequence of first turns. It is named by the running XOR of
hashes of (place, turn), so a long conversation is numbered and hashed piecewise,
and a node's parent follows from its own name. Subtree totals come from tree
contraction: rounds of joins add leaves to their parents and cut nodes with one
child out of their chains, and are then undone to give every node its total. The
number of rounds grows with the logarithm of the tree, however deep it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.llm import textarrays as ta
from closebook.llm.links import saved

# Conversation ids that are joined to one piece of text before it is hashed.
CHUNK = 4096
# The name of the empty sequence.
ROOT = "named_struct('a', 0L, 'b', 0L)"


def running(df: DataFrame, key: str, order: list[str], values: tuple[str, ...] = ()) -> DataFrame:
    """Number each key's rows in order from 0, as `at`, and replace `values` (longs) by their running XOR.

    Rows are dealt out by ranges of (key, order), so a key may span many tasks.
    Each task runs over its own part; keys that go on in the next part then take
    along what came before.
    """
    schema = ta.output_schema(df, ("at",), at="long", _part="int")
    kept = [c for c in df.columns if c != "at"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, before, carry = TaskContext.get().partitionId(), None, 0, [0] * len(values)
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(key).to_numpy()
            index = np.arange(len(keys))
            # Each row's first row of its key in this batch; -1 where the key began earlier.
            start = np.maximum.accumulate(np.where(np.append(keys[0] != last, keys[1:] != keys[:-1]), index, -1))
            at = np.where(start < 0, index + before, index - start)
            columns = {name: batch.column(name) for name in kept}
            for i, name in enumerate(values):
                along = np.append(0, np.bitwise_xor.accumulate(columns[name].to_numpy()))
                out = along[1:] ^ np.where(start < 0, carry[i], along[start])
                columns[name], carry[i] = pa.array(out), out[-1]
            last, before = keys[-1], at[-1] + 1
            yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(at), pa.array(np.full(len(keys), part, np.int32))], schema.names)

    ranged = df.select(*kept, *(["at"] if "at" in order else [])).repartitionByRange(key, *order).sortWithinPartitions(key, *order)
    local = saved(ranged.select(*kept).mapInArrow(run, schema), "running")
    # At most two keys of a part go on in another one.
    ends = local.groupBy("_part").agg(F.min(key).alias("least"), F.max(key).alias("most"))
    ends = ends.select("_part", F.explode(F.array_distinct(F.array("least", "most"))).alias(key))
    totals = local.join(F.broadcast(ends), ["_part", key]).groupBy("_part", key).agg((F.max("at") + 1).alias("_n"), *(F.max_by(v, "at").alias(v) for v in values))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select("_part", key, F.sum("_n").over(before).alias("_n"), *(F.bit_xor(v).over(before).alias(f"_{v}") for v in values)).where("_n is not null")
    joined = local.join(F.broadcast(carried), ["_part", key], "left")
    same = [F.col(c).bitwiseXOR(F.coalesce(f"_{c}", F.lit(0).cast("long"))).alias(c) if c in values else F.col(c) for c in kept]
    return joined.select(*same, (F.col("at") + F.coalesce("_n", F.lit(0))).alias("at"))


def rebuilt_turns(turns: DataFrame, ids: DataFrame, shared: Column, source: Column) -> DataFrame:
    """Turns of conversations whose first `shared` (at most 8) turns are those of conversation `source`.

    `turns` has conv_id, turn, a, b (hashes of the turn) and size; both columns
    are computed from conv_id. Returns conv_id, at, a, b and size.
    """
    own = saved(running(turns, "conv_id", ["turn", "a", "b"]), "turns")
    heads = own.where("at < 8").select(F.col("conv_id").alias("source"), "at", "a", "b", "size")
    taken = ids.select("conv_id", source.alias("source"), shared.alias("shared")).join(heads, "source").where("at < shared")
    rest = own.where(F.col("at") >= shared)
    both = taken.select("conv_id", F.lit(0).alias("part"), "at", "a", "b", "size").union(rest.select("conv_id", F.lit(1), "at", "a", "b", "size"))
    return running(both.withColumnRenamed("at", "rank"), "conv_id", ["part", "rank"]).drop("part", "rank")


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """Sum longs over every node's subtree: node and `values`, given node, parent (null at a root) and `values`.

    In each round, leaves add their totals to their parents. Nodes that keep one
    child are then cut out, if a coin says so for them and not for their
    parents; the child's edge remembers what they held. A cut node's total is
    that of its child and what lay between, so rounds are undone from the last
    to the first. A node with any number of children is only met in sums.
    """
    edge = [f"edge_{v}" for v in values]
    children = tree.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"))
    live = tree.join(children, "node", "left").select("node", "parent", *values, *(F.lit(0).cast("long").alias(e) for e in edge), F.coalesce("children", F.lit(0)).alias("children"))
    live = saved(live, "tree")
    rounds = []
    while not live.isEmpty():
        leaf = F.col("children") == 0
        below = live.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.count_if(~leaf).alias("left"), F.max(F.when(~leaf, F.struct("node", *edge))).alias("only"),
            *(F.coalesce(F.sum(F.when(leaf, F.col(v) + F.col(e))), F.lit(0)).alias(f"raked_{v}") for v, e in zip(values, edge)),
        )
        coin = lambda node: F.xxhash64(node, F.lit(len(rounds))) % 2 == 0
        inner = live.where(~leaf).join(below, "node").withColumns({v: F.col(v) + F.col(f"raked_{v}") for v in values})
        cut = F.coalesce((F.col("left") == 1) & F.col("parent").isNotNull() & coin("node") & ~coin("parent"), F.lit(False))
        inner = inner.withColumn("cut", cut)
        # What a cut node leaves to its child: the way to its own parent, and all that it held.
        passed = inner.where("cut").select(
            F.col("only.node").alias("node"), F.col("parent").alias("_parent"), *((F.col(f"only.{e}") + F.col(v) + F.col(e)).alias(f"_{e}") for v, e in zip(values, edge))
        )
        kept = inner.where("not cut").join(passed, "node", "left").select(
            "node", F.coalesce("_parent", "parent").alias("parent"), *values, *(F.coalesce(f"_{e}", e).alias(e) for e in edge), F.col("left").alias("children"), F.lit("live").alias("state")
        )
        cuts = inner.where("cut").select("node", F.col("only.node"), *((F.col(v) + F.col(f"only.{e}")).alias(v) for v, e in zip(values, edge)), *edge, "left", F.lit("cut"))
        after = saved(kept.union(cuts).union(live.where(leaf).withColumn("state", F.lit("done"))), "tree")
        rounds.append(after)
        live = after.where("state = 'live'").drop("state")
    known = tree.select("node", *values).where("false")
    for after in reversed(rounds):
        cuts = after.where("state = 'cut'").select(F.col("node").alias("_cut"), F.col("parent").alias("node"), *(F.col(v).alias(f"_{v}") for v in values))
        restored = cuts.join(known, "node").select(F.col("_cut").alias("node"), *((F.col(v) + F.col(f"_{v}")).alias(v) for v in values))
        known = known.union(saved(restored.union(after.where("state = 'done'").select("node", *values)), "totals"))
    return known


def joined_ids_sha256(members: DataFrame) -> DataFrame:
    """SHA-256 of each node's comma-joined, ascending conv_ids: columns node and ends_sha256.

    Ids are first joined in chunks of CHUNK neighbouring numbers. A node's chunks
    then stream through one digest, so that no list of its ids is held.
    """
    ids = F.array_join(F.array_sort(F.collect_set("conv_id")), ",")
    chunks = members.groupBy("node", F.floor(F.col("conv_id") / CHUNK).alias("chunk")).agg(ids.alias("ids"))
    schema = ta.output_schema(chunks.select("node"), (), ends_sha256="string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            nodes, found = [], []
            for new, text in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if new == node:
                    digest.update(b",")
                else:
                    if node is not None:
                        nodes.append(node)
                        found.append(digest.hexdigest())
                    node, digest = new, hashlib.sha256()
                digest.update(text.encode())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, batch.column("node").type), pa.array(found, pa.string())], schema.names)
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.struct([("a", pa.int64()), ("b", pa.int64())])), pa.array([digest.hexdigest()])], schema.names)

    return chunks.repartition("node").sortWithinPartitions("node", "chunk").mapInArrow(run, schema)


def with_parent_ids(nodes: DataFrame) -> DataFrame:
    """Add parent_conv_id, the conv_id of each node's parent."""
    named = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    # Fewer than 1000 nodes can have over a thousandth of all nodes as children.
    wide = F.broadcast(named.join(F.broadcast(nodes.agg(F.count("*").alias("all"))), F.expr("n_children * 1000 > all")).select("parent", "parent_conv_id"))
    rest = nodes.join(wide, "parent", "left_anti").join(named.drop("n_children"), "parent", "left")
    return nodes.join(wide, "parent").unionByName(rest)


def prefix_trie(conversations: DataFrame, shared: Column | None = None, source: Column | None = None) -> DataFrame:
    """All sequences of first turns, with the work that sharing them would save.

    Turns (role, text) of a conversation come in the order of `turn`, null first.
    With `shared` (0 to 8) and `source`, both computed from conv_id, a
    conversation first takes so many turns of that other conversation, and then
    its own turns after as many. Every distinct sequence of first turns is a
    node, from the empty one (depth 0). Returns per node conv_id (its smallest
    conversation), depth, parent_conv_id (the parent's, null at the root),
    n_convs, n_children, n_leaves (childless nodes in its subtree, itself
    included), saved_tokens (over its subtree, the bytes of each node's last text
    times its conversations but one) and ends_sha256 (digest of the
    conversations that end there, ascending and comma-joined).

    A null role or text counts as empty; rows with a null conv_id take no part.
    Turns with one number come in an order set by their content, and repeated
    rows are turns of their own. An empty table has no nodes.
    """
    rows = conversations.where("conv_id is not null")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = rows.select("conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit(1), role).alias("b"), F.octet_length(text).cast("long").alias("size"))
    ids = saved(rows.select("conv_id").distinct(), "ids")
    found = rebuilt_turns(turns, ids, F.lit(0) if shared is None else shared, F.col("conv_id") if source is None else source)
    # Hashes of the turn at its place; their XOR names the sequence.
    placed = found.withColumns({"a": F.xxhash64("a", "b", "at"), "b": F.xxhash64("b", "at", "a")})
    named = running(placed.withColumns({"xa": F.col("a"), "xb": F.col("b"), "place": F.col("at")}), "conv_id", ["place"], ("xa", "xb"))
    parent = F.struct(F.col("xa").bitwiseXOR(F.col("a")).alias("a"), F.col("xb").bitwiseXOR(F.col("b")).alias("b"))
    paths = saved(named.select("conv_id", (F.col("at") + 1).alias("depth"), F.struct(F.col("xa").alias("a"), F.col("xb").alias("b")).alias("node"), parent.alias("parent"), "size"), "paths")

    nodes = paths.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.count("*").alias("n_convs"), F.first("size").alias("size"))
    none = F.lit(0).cast("long")
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    nodes = nodes.unionByName(root.select(F.expr(ROOT).alias("node"), "conv_id", none.alias("depth"), F.lit(None).cast("struct<a: long, b: long>").alias("parent"), "n_convs", none.alias("size")))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = saved(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", none)), "nodes")

    saving = (F.col("n_convs") - 1) * F.col("size")
    totals = subtree_totals(nodes.select("node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"), saving.alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    last = paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ends = joined_ids_sha256(ids.join(last, "conv_id", "left").select("conv_id", F.coalesce("node", F.expr(ROOT)).alias("node")))
    out = with_parent_ids(nodes).join(totals, "node").join(ends, "node", "left")
    return out.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
