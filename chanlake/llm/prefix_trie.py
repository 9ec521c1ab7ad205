"""Prefix trie of conversations: how many share their first turns, and what sharing those would save.

A distributed burst trie.  The upper trie is a set of heads; below each hangs
a container with the rest of the conversations that start with it.  Containers
that grow too large burst: their conversations move one level down, into
containers of the next turn.  What is left is dealt to shards by head, sorted,
and swept once, where neighbours show which turns they share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chanlake.session import checkpoint_root

ID_BYTES = 16   # a turn's id: MD5 over role and text
ID_BITS = 12    # conversation ids that differ only in these bits are joined to one text before hashing
SWEPT = pa.schema({"path": pa.binary(), "depth": pa.int64(), "conv_id": pa.int64(), "parent_conv_id": pa.int64(),
                   "n_convs": pa.int64(), "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64(),
                   "size": pa.int64(), "ends_sha256": pa.string(), "upper": pa.bool_()})
NODES_AT_ONCE = 10_000
NO_ENDS = hashlib.sha256(b"").hexdigest()


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, path, sizes)``: the ids of a conversation's turns in one binary, and the lengths of their texts."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    code = F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text))
    turn = F.struct("turn", role.alias("role"), code.alias("code"), F.length(text).cast("bigint").alias("size"))
    paths = (turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint"), turn.alias("turn"))
             .groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
             .select("conv_id", F.unhex(F.array_join("turns.code", "")).alias("path"), F.col("turns.size").alias("sizes")))
    if conversations is None:
        return paths
    known = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint")).distinct()
    return (known.join(paths, "conv_id", "full")
            .select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"),
                    F.coalesce("sizes", F.array().cast("array<bigint>")).alias("sizes")))


def _head(depth: Column | int) -> Column:
    """The first ``depth`` turns of a path."""
    return F.substring("path", 1, depth * ID_BYTES)


def burst(paths: DataFrame, container: int) -> DataFrame:
    """``paths`` with ``depth``, the length of the head whose container each is in.

    The root always bursts.  Then every container of more than ``container``
    rows does, until none is left; a conversation that ends at a burst head
    stays there.  Each round only reads what burst in the round before.
    """
    settled, moving, depth = [], paths, 1
    while True:
        head = F.md5(_head(depth))
        full = (moving.where(F.length("path") >= depth * ID_BYTES).groupBy(head.alias("head")).count()
                .where(F.col("count") > container).select("head").checkpoint())
        if full.isEmpty():
            break
        marked = moving.withColumn("head", head)
        settled.append(marked.join(F.broadcast(full), "head", "left_anti").drop("head").withColumn("depth", F.lit(depth)))
        moving = marked.join(F.broadcast(full), "head", "left_semi").drop("head").checkpoint()
        depth += 1
    found = moving.withColumn("depth", F.lit(depth))
    for part in settled:
        found = found.unionByName(part)
    return found


class Node:
    """A node while its subtree is swept.

    ``place`` is the own path of an upper node, and the parent's path of a node right below one.
    """
    __slots__ = ("turn", "place", "depth", "upper", "parent", "size", "low", "convs", "children", "leaves", "saved", "ends")

    def __init__(self, path: bytes, depth: int, head: int, parent: Node | None, size: int):
        self.turn = path[(depth - 1) * ID_BYTES:depth * ID_BYTES] if depth else b""
        self.place = path[:min(depth, head - 1) * ID_BYTES] if depth <= head else None
        self.depth, self.upper, self.parent, self.size = depth, depth < head, parent, size
        self.low: int | None = None
        self.convs = self.children = self.leaves = self.saved = 0
        self.ends = None

    def close(self) -> None:
        """Complete a node whose subtree was swept, and add it to its parent."""
        if not self.upper:
            self.leaves = self.leaves or 1
            self.saved += (self.convs - 1) * self.size
        if self.parent:
            self.parent.low = self.low if self.parent.low is None else min(self.low, self.parent.low)
            self.parent.convs += self.convs
            self.parent.leaves += self.leaves
            self.parent.saved += self.saved
            self.parent.children += not self.upper

    def row(self) -> tuple:
        """The parent's smallest conversation is final once the head's whole subtree is closed."""
        parent = self.parent.low if self.parent and not self.parent.upper else None
        digest = self.ends.hexdigest() if self.ends else None
        return (self.place, self.depth, self.low, parent, self.convs, self.children, self.leaves, self.saved, self.size,
                digest, self.upper)


def sweep(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Nodes of the sorted ``(path, sizes, depth, low, convs, ids)`` of a shard.

    Nodes shorter than the heads are upper ones: other shards hold more of them.
    """
    stack: list[Node] = []
    closed: list[Node] = []
    last = None
    for path, sizes, head, low, convs, ids in rows:
        if path != last:
            common, most = 0, min(len(stack) - 1, len(sizes))
            while common < most and stack[common + 1].turn == path[common * ID_BYTES:(common + 1) * ID_BYTES]:
                common += 1
            yield from _close(stack, common + 1, closed)
            for depth in range(len(stack), len(sizes) + 1):
                stack.append(Node(path, depth, head, stack[-1] if stack else None, sizes[depth - 1] if depth else 0))
            last = path
        end = stack[-1]
        end.convs += convs
        end.low = low if end.low is None else min(low, end.low)
        if end.ends:
            end.ends.update(b",")
        else:
            end.ends = hashlib.sha256()
        end.ends.update(ids.encode())
    yield from _close(stack, 0, closed)


def _close(stack: list[Node], keep: int, closed: list[Node]) -> Iterator[tuple]:
    while len(stack) > keep:
        node = stack.pop()
        node.close()
        closed.append(node)
        if node.parent is None or node.parent.upper:
            yield from (done.row() for done in closed)
            closed.clear()


def _sweep_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    nodes = sweep(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    while found := list(islice(nodes, NODES_AT_ONCE)):
        columns = [pa.array(values, type=kind) for values, kind in zip(zip(*found), SWEPT.types)]
        yield pa.RecordBatch.from_arrays(columns, schema=SWEPT)


def merge_upper(parts: DataFrame) -> DataFrame:
    """Upper nodes from what each shard knows of them, with the sums over their subtrees."""
    merged = (parts.groupBy("path", "depth")
              .agg(F.min("conv_id").alias("conv_id"), *(F.sum(name).alias(name) for name in
                   ("n_convs", "n_children", "n_leaves", "saved_tokens")),
                   F.max("size").alias("size"), F.max("ends_sha256").alias("ends_sha256")).checkpoint())
    parent = F.substring("path", F.lit(1), F.length("path") - ID_BYTES)
    below = merged.where("depth > 0").groupBy(parent.alias("path")).agg(F.count("*").alias("upper_children"))
    full = merged.join(below, "path", "left").withColumn(
        "n_children", F.col("n_children") + F.coalesce("upper_children", F.lit(0))).drop("upper_children")
    own = full.select(
        F.explode(F.sequence(F.lit(0), "depth")).alias("above"), "path",
        ((F.col("n_convs") - 1) * F.col("size")).alias("own_saved"), (F.col("n_children") == 0).cast("int").alias("own_leaf"))
    sums = (own.groupBy(_head(F.col("above")).alias("path"))
            .agg(F.sum("own_saved").alias("own_saved"), F.sum("own_leaf").alias("own_leaves")))
    lows = merged.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("parent_conv_id"))
    return (full.join(sums, "path").withColumn("parent_path", F.when(F.col("depth") > 0, parent))
            .join(lows, "parent_path", "left")
            .select("path", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children",
                    (F.col("n_leaves") + F.col("own_leaves")).alias("n_leaves"),
                    (F.col("saved_tokens") + F.col("own_saved")).alias("saved_tokens"), "ends_sha256"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, heads: int = 20_000,
               least: int = 100) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    ``conversations`` may name further conversations (conv_id), which count
    even without turns.  Turns go by number (nulls first), equal ones by role,
    then by text hash; repeated rows are repeated turns; a null role or text
    is an empty one.  Rows without a conversation id are in no conversation.
    Without any conversation there are no nodes.

    Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens`` (both over
    the subtree; the characters of a shared last text count once for every
    further member), and ``ends_sha256`` over the ids of the members that end
    here, ascending, comma-joined.

    A container bursts at more than one in ``heads`` of all conversations, and
    ``least``, so fewer than ``heads`` burst per level and fit in a broadcast.
    Texts never leave the task that reads them; only their ids do.
    """
    checkpoint_root(turns.sparkSession)
    spans = (turn_paths(turns, conversations)
             .groupBy("path", F.shiftright("conv_id", ID_BITS).alias("span"))
             .agg(F.first("sizes").alias("sizes"), F.min("conv_id").alias("low"), F.count("*").alias("convs"),
                  F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")).checkpoint())
    placed = burst(spans, max(least, spans.count() // heads))
    shards = (placed.repartition(F.md5(_head(F.col("depth")))).sortWithinPartitions("path", "span")
              .select("path", "sizes", "depth", "low", "convs", "ids"))
    nodes = shards.mapInArrow(_sweep_batches, from_arrow_schema(SWEPT)).checkpoint()
    upper = merge_upper(nodes.where("upper")).checkpoint()
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    lows = upper.select("path", F.col("conv_id").alias("upper_conv_id"))
    lower = (nodes.where("NOT upper").join(F.broadcast(lows), "path", "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "upper_conv_id")))
    return (lower.select(*columns).union(upper.select(*columns))
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS))))
