"""Count what conversations share: a trie of their turns, aggregated by ROLLUP.

Each conversation becomes rows of a few columns, which hold the ids of its turns by position. ``ROLLUP`` over these
columns groups the conversations by all their prefixes at once, and ``grouping_id`` tells a prefix's length. A
conversation with more turns than columns goes on in further rows, grouped by the node that the one before ended in.

A node belongs to its smallest conversation. What a conversation owns is the end of its path, so sums over a subtree
are sums over its conversations: of the leaves that they own, and of the text before what they own.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmart.llm.common import stored
from riskmart.llm.turns import in_order, joined_digests

#: Positions in one row of turn ids.
WIDTH = 4

#: Rows of one conversation that a task goes through at a time to find where each begins.
STRETCH = 1024

_TURN = "struct<a:bigint,b:bigint,bytes:bigint>"


def _xor(columns: list[Column]) -> Column:
    return functools.reduce(lambda x, y: x.bitwiseXOR(y), columns)


def _before(rows: DataFrame, order: str, sums: dict[str, Column]) -> DataFrame:
    """``rows`` with what the rows before in the conversation come to, for each name in ``sums``.

    Long conversations are cut into stretches: each stretch is summed up, and those before it are added.
    """
    rows = rows.withColumn("stretch", F.expr(f"{order} div {STRETCH}"))
    totals = rows.groupBy("conv_id", "stretch").agg(*[value.alias(name) for name, value in sums.items()])
    outer = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    inner = Window.partitionBy("conv_id", "stretch").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    combine = {name: (F.bit_xor if name in "ab" else F.sum) for name in sums}
    # only conversations of several stretches have any before
    earlier = totals.select("conv_id", "stretch", *[combine[n](n).over(outer).alias(f"earlier_{n}") for n in sums]).where("stretch > 0")
    rows = rows.select("*", *[value.over(inner).alias(f"own_{n}") for n, value in sums.items()]).join(earlier, ["conv_id", "stretch"], "left")
    zero = F.lit(0).cast("long")
    own, more = (lambda n: F.coalesce(f"own_{n}", zero)), (lambda n: F.coalesce(f"earlier_{n}", zero))
    total = {n: own(n).bitwiseXOR(more(n)) if n in "ab" else own(n) + more(n) for n in sums}
    return rows.withColumn("prior", F.struct(*[total[n].cast("long").alias(n) for n in sums])).drop(
        "stretch", *[f"{kind}_{n}" for kind in ("own", "earlier") for n in sums]
    )


def _positions(turns: DataFrame) -> DataFrame:
    """conv_id, position from 0, key and bytes of each turn."""
    pieces = turns.groupBy("conv_id", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.select("conv_id", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"))
    return turns.join(pieces, ["conv_id", "part"]).select("conv_id", (F.col("at") + F.col("shift")).alias("position"), "key", "bytes")


def _blocks(positions: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``WIDTH`` turn ids, with the node before them; conversations without turns have an empty one."""
    # An id stands for a turn at its position, so a sum of ids in any order stands for the sequence.
    turn = F.struct(F.xxhash64("key", "position").alias("a"), F.xxhash64("position", "key").alias("b"), "bytes")
    rows = positions.select("conv_id", F.expr(f"position div {WIDTH}").alias("block"), (F.col("position") % WIDTH).alias("slot"), turn.alias("turn"))
    rows = rows.unionByName(ids.select("conv_id", F.lit(0).cast("long").alias("block")), allowMissingColumns=True)
    columns = [F.max(F.when(F.col("slot") == i, F.col("turn"))).alias(f"t{i}") for i in range(WIDTH)]
    blocks = stored(rows.groupBy("conv_id", "block").agg(*columns), "blocks")
    part = lambda name: [F.coalesce(F.col(f"t{i}")[name], F.lit(0)) for i in range(WIDTH)]
    sums = {"a": F.bit_xor(_xor(part("a"))), "b": F.bit_xor(_xor(part("b"))), "bytes": F.sum(functools.reduce(operator.add, part("bytes")))}
    return stored(_before(blocks, "block", sums), "blocks")


def _rolled_up(blocks: DataFrame, aggregates: str) -> DataFrame:
    """``aggregates`` of the conversations below every node, with the node's id, depth, parent and the bytes before it."""
    columns = ", ".join(f"t{i}" for i in range(WIDTH))
    found = blocks.sparkSession.sql(
        f"SELECT block, prior, {columns}, {WIDTH} - bit_count(grouping_id()) AS level, {aggregates} "
        f"FROM {{blocks}} GROUP BY block, prior, ROLLUP({columns})",
        blocks=blocks,
    )
    turns = F.array(*[F.col(f"t{i}") for i in range(WIDTH)])
    last = F.when(F.col("level") > 0, F.get(turns, F.col("level") - 1))
    # no turn at the last position: conversations that ended earlier; no position: the node that the row began with
    found = found.withColumn("last", last.cast(_TURN)).where("last IS NOT NULL OR (level = 0 AND block = 0)")
    node = {n: _xor([F.col("prior")[n], *[F.coalesce(F.col(f"t{i}")[n], F.lit(0)) for i in range(WIDTH)]]) for n in "ab"}
    parent = {n: node[n].bitwiseXOR(F.col("last")[n]) for n in "ab"}
    read = functools.reduce(operator.add, [F.coalesce(F.col(f"t{i}")["bytes"], F.lit(0)) for i in range(WIDTH)], F.col("prior")["bytes"])
    return found.select(
        F.struct(*[c.alias(n) for n, c in node.items()]).alias("node"),
        F.when(F.col("last").isNotNull(), F.struct(*[c.alias(n) for n, c in parent.items()])).alias("parent"),
        (F.col("block") * WIDTH + F.col("level")).alias("depth"),
        (read - F.coalesce(F.col("last")["bytes"], F.lit(0))).alias("above"),
        *[F.col(c) for c in found.columns if c not in {"block", "prior", "level", "last", *columns.split(", ")}],
    )


def prefix_trie(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns of ``conversations`` (conv_id, turn, role, text).

    ``conv_id`` is the smallest conversation that begins so, ``depth`` the number of turns, ``parent_conv_id`` the parent's
    conv_id (null for the root, which has no turns). ``n_convs`` conversations begin so; ``n_children`` nodes follow it
    directly; ``n_leaves`` nodes of its subtree, itself included, have no children. ``saved_tokens`` are the bytes of
    text that writing each node of the subtree once saves. ``ends_sha256`` is the digest of the conv_ids, ascending and
    joined by commas, of the conversations that end there.

    ``ids`` (conv_id) may name conversations without turns. Turns go by ``turn``, null first; rows that repeat it are
    turns each, by role and text. Null roles and texts are empty ones, and rows without a conv_id are left out. An
    empty table gives an empty result. Other columns may have any name.
    """
    size = F.octet_length(F.coalesce(F.col("text"), F.lit(""))).cast("long").alias("bytes")
    positions = _positions(in_order(conversations, size))
    known = (ids if ids is not None else conversations).where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    blocks = _blocks(positions, known)

    nodes = stored(_rolled_up(blocks, "min(conv_id) AS conv_id, count(*) AS n_convs"), "nodes")
    children = stored(nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children")), "children")
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    nodes = stored(nodes, "nodes")

    # what each conversation owns: the text before it, and at most one leaf
    owned = nodes.groupBy("conv_id").agg(F.min("above").alias("shared"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    xor = lambda n: F.bit_xor(_xor([F.coalesce(F.col(f"t{i}")[n], F.lit(0)) for i in range(WIDTH)])).alias(n)
    whole = functools.reduce(operator.add, [F.coalesce(F.col(f"t{i}")["bytes"], F.lit(0)) for i in range(WIDTH)])
    ways = blocks.groupBy("conv_id").agg(F.struct(xor("a"), xor("b")).alias("node"), F.sum(whole).alias("bytes"))
    ways = ways.join(owned, "conv_id", "left").select(
        "conv_id", "node", F.coalesce("shared", "bytes").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf")
    )
    ways = stored(ways, "ways")
    below = _rolled_up(
        blocks.join(ways.select("conv_id", "shared", "leaf"), "conv_id"),
        "sum(leaf) AS n_leaves, sum(shared) AS shared, min_by(shared, conv_id) AS own_shared",
    ).select("node", "n_leaves", (F.col("shared") - F.col("own_shared")).alias("shared"))

    # conv_ids are distinct, so a list has at most 4,096 of them
    lists = ways.groupBy("node", F.shiftright("conv_id", 12).alias("range")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    lists = lists.select(F.col("node.a").alias("a"), F.col("node.b").alias("b"), "range", "ids")
    ends = joined_digests(lists, ["a", "b"], ["range"], "ids", ",").select(F.struct("a", "b").alias("node"), F.col("sha256").alias("ends_sha256"))

    return _with_parents(nodes).join(below, "node").join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("shared") - (F.col("n_convs") - 1) * F.col("above")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def _with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the conv_id of their parents.

    Fewer than 1,000 nodes can have more than a thousandth of all children each. They go to all tasks, so that
    no task gets all children of one node.
    """
    many = nodes.count() / 1000
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    busy = F.broadcast(parents.where(F.col("n_children") > many).select("parent", F.col("parent_conv_id").alias("busy")))
    rows = nodes.join(busy, "parent", "left")
    others = parents.where(F.col("n_children") <= many).drop("n_children")
    found = rows.where("busy is null and parent is not null").join(others, "parent").drop("busy")
    return found.unionByName(rows.where("busy is not null or parent is null").withColumnRenamed("busy", "parent_conv_id"))
