"""Format conversations as prefix trees, so that turns which conversations share are written once.

A node of a tree is a turn with everything before it. Nodes are written depth-first: a turn follows the one
it answers, and a whole branch comes before the next. A model that reads the written characters in order has
to see, for each node, only the turns that lead to it. So each node has its position within its conversation,
and the ranges of its ancestors, to which attention is confined beside the node itself.

A turn is written as ``<|im_start|>role``, a line feed, its text, ``<|im_end|>`` and a line feed. Control strings inside
roles and texts get a backslash after their ``<``, in front of those they have already; reading takes it off.
Positions and ranges count characters (code points).

A node belongs to the first conversation that has it. What a conversation owns is the end of its path, so each
adds one unbroken branch at most, and the ancestors of a node are a range in each branch on its way. Long
conversations are numbered in pieces, which tasks share.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskmart.llm.common import stored

START, END = "<|im_start|>", "<|im_end|>"

#: Modulus of the hash that stands for a turn with everything before it.
PRIME = 2**127 - 1

_RANGES = "array<struct<start:bigint,end:bigint>>"

def escape(text: Column) -> Column:
    """``text`` without control strings: one backslash more in each ``<|``, ``<\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _numbered(conversations: DataFrame, base: int) -> DataFrame:
    """Each turn with its depth, position and hash within its piece of the conversation, as stored rows.

    ``part`` and ``at`` tell the piece's partition and the row's place there; ``conv`` is conv_id, or "" for null.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    conv = F.coalesce(F.col("conv_id").cast("long").cast("string"), F.lit("")).alias("conv")
    rows = conversations.select(conv, F.col("turn").alias("turn"), role, text)
    # The beginning of a text sorts as the text does, and is enough to part the rows of a turn.
    rows = rows.repartitionByRange("conv", "turn", "role", F.substring("text", 1, 64)).sortWithinPartitions("conv", "turn", "role", "text")
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit("\n"))
    rows = rows.select("conv", "role", F.concat(head, escape(F.col("text")), F.lit(END + "\n")).alias("segment"), F.char_length(head).alias("text_from"))
    # role and text are told apart by the place where the text begins
    own = F.substring(F.sha2(F.concat_ws(" ", F.col("text_from"), F.col("segment")), 256), 1, 31)
    rows = rows.select("*", F.char_length("segment").cast("long").alias("length"), own.alias("own"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at, last, depth, position, key = TaskContext.get().partitionId(), 0, None, 0, 0, 0
        for batch in batches:
            found = []
            for conv, length, own in zip(*[batch.column(c).to_pylist() for c in ("conv", "length", "own")], strict=True):
                if conv != last:
                    last, depth, position, key = conv, 0, 0, 0
                depth, key, at = depth + 1, (key * base + int(own, 16)) % PRIME, at + 1
                found.append((part, at, depth, position, f"{key:032x}"))
                position += length
            if found:
                columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string()), strict=True)]
                yield pa.record_batch([*batch.columns[:5], *columns], [*batch.schema.names[:5], "part", "at", "depth", "position", "key"])

    schema = "conv string, role string, segment string, text_from int, length long, part int, at long, depth long, position long, key string"
    return stored(rows.mapInArrow(number, schema), "turns")


def _carried(turns: DataFrame, base: int) -> dict[int, tuple[str, int, int, int]]:
    """For each partition that begins within a conversation: that one, and its depth, position and hash so far."""
    end = F.struct("conv", "depth", (F.col("position") + F.col("length")).alias("position"), "key")
    pieces = turns.groupBy("part").agg(F.min_by("conv", "at").alias("first"), F.max_by(end, "at").alias("end")).orderBy("part").collect()
    carried, before = {}, None
    for piece in pieces:  # one row for each partition
        conv, depth, position, key = piece.end.conv, piece.end.depth, piece.end.position, int(piece.end.key, 16)
        if before and before[0] == piece.first:
            carried[piece.part] = before
            if conv == piece.first:
                key = (before[3] * pow(base, depth, PRIME) + key) % PRIME
                depth, position = depth + before[1], position + before[2]
        before = (conv, depth, position, key)
    return carried


def _merged(ranges: Column) -> Column:
    """Sorted ``ranges`` (start, end) with those that touch made one."""

    def add(done: Column, r: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(F.struct(last["start"].alias("start"), r["end"].alias("end"))))
        return F.when(last["end"] == r["start"], longer).otherwise(F.concat(done, F.array(r)))

    return F.aggregate(ranges, F.array().cast(_RANGES), add)


def _starts(branches: DataFrame) -> DataFrame:
    """owner and start of each branch (conv, size, order), laid out in that order."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            ends = before + np.cumsum(sizes)
            if len(ends):
                before = int(ends[-1])
                yield pa.record_batch([*batch.columns, pa.array(np.full(len(ends), part, np.int32)), pa.array(ends - sizes)], ["owner", "size", "part", "first"])

    ordered = branches.repartitionByRange("order").sortWithinPartitions("order").select(F.col("conv").alias("owner"), "size")
    placed = stored(ordered.mapInArrow(place, "owner string, size long, part int, first long"), "branches")
    base = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    bases = placed.groupBy("part").agg(F.sum("size").alias("size")).select("part", F.coalesce(base, F.lit(0)).alias("base"))
    return placed.join(F.broadcast(bases), "part").select("owner", (F.col("base") + F.col("first")).alias("start"))  # one row for each part written


def write(conversations: DataFrame, path: str, learn: tuple[str, ...] = ("assistant",)) -> None:
    """Write ``conversations`` (conv_id, turn, role, text) as prefix trees under ``path``.

    ``path``/nodes has each shared turn once, in depth-first order. ``path``/conversations has each conversation's last
    node and the range of each branch that leads to it. The loss mask covers the text of turns whose role is in
    ``learn``. Turns go by ``turn``; rows that repeat it are turns each, in the order of role and text. Null roles and
    texts are empty ones; rows with a null conv_id make up one conversation. An empty table gives empty files. Other
    columns are left out.
    """
    spark = conversations.sparkSession
    base = secrets.randbelow(PRIME - 2) + 2  # drawn anew, so that no text can be made to share another's hash
    turns = _numbered(conversations, base)
    carried = _carried(turns, base)

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_pylist()
            for i, (part, conv, depth) in enumerate(zip(*[batch.column(c).to_pylist() for c in ("part", "conv", "depth")], strict=True)):
                if part in carried and carried[part][0] == conv:
                    keys[i] = f"{(carried[part][3] * pow(base, depth, PRIME) + int(keys[i], 16)) % PRIME:032x}"
            yield pa.record_batch([*batch.columns[:-1], pa.array(keys, pa.string())], batch.schema.names)

    more = spark.createDataFrame([(part, *c[:3]) for part, c in carried.items()], "part int, conv string, more_depth long, more_position long")
    turns = turns.join(F.broadcast(more), ["part", "conv"], "left").withColumns(
        {c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in ("depth", "position")}
    )
    local = F.col("depth") - F.coalesce("more_depth", F.lit(0))
    keyed = turns.select("part", "conv", F.col("depth").alias("deep"), local.alias("depth"), "position", "length", "key")
    keyed = stored(keyed.mapInArrow(complete, keyed.schema), "keys")

    owners = keyed.groupBy("key").agg(F.min("conv").alias("owner"))
    stretches = keyed.join(owners, "key").groupBy("conv", "owner").agg(
        F.max("deep").alias("deep"), F.min("position").alias("first"), F.max("position").alias("last"), F.max(F.col("position") + F.col("length")).alias("end")
    )
    stretches = stored(stretches, "stretches")
    ways = stretches.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("deep", "owner", "first", "end"))).alias("way"))
    # Depth-first: after a branch come those that leave it, the deepest first, each with its own.
    order = F.transform("way", lambda s, i: F.struct(F.when(i > 0, -F.get("way", i - 1)["deep"]).otherwise(0).alias("up"), s["owner"].alias("owner")))
    own = F.element_at("way", -1)
    starts = _starts(ways.where(own["owner"] == F.col("conv")).select("conv", (own["end"] - own["first"]).alias("size"), order.alias("order")))

    span = F.struct("start", (F.col("start") + F.col("end") - F.col("first")).alias("end"))
    at_end = F.struct("owner", "first", "start", (F.col("start") + F.col("last") - F.col("first")).alias("last"))
    routes = stretches.join(starts, "owner").groupBy("conv").agg(F.array_sort(F.collect_list(span)).alias("route"), F.max_by(at_end, "deep").alias("at"))
    routes = stored(routes, "routes")

    branches = routes.where(F.col("at.owner") == F.col("conv")).select(
        "conv", F.col("at.first").alias("first"), F.col("at.start").alias("branch"), _merged(F.slice("route", 1, F.size("route") - 1)).alias("above")
    )
    start = F.col("branch") + F.col("position") - F.col("first")
    before = F.when(F.col("start") > F.col("branch"), F.array(F.struct(F.col("branch").alias("start"), F.col("start").alias("end"))))
    nodes = turns.join(branches, "conv").where("position >= first").withColumn("start", start).select(
        "start", "length", "position", _merged(F.concat("above", F.coalesce(before, F.array().cast(_RANGES)))).alias("attends"),
        F.col("depth").cast("int").alias("depth"), "segment", "text_from", (F.col("length") - len(END) - 1).cast("int").alias("text_to"),
        F.col("role").isin(*learn).alias("learn"), "branch",
    )
    nodes.repartitionByRange("start").sortWithinPartitions("start").write.parquet(f"{path}/nodes")
    conv_id = F.when(F.col("conv") != "", F.col("conv").cast("long")).alias("conv_id")
    routes.select(conv_id, F.col("at.last").alias("last"), "route").write.parquet(f"{path}/conversations")


def read(spark: SparkSession, path: str) -> DataFrame:
    """conv_id and turns (role, text, learn, length) of every conversation, from the files that ``write`` made."""
    nodes, conversations = (spark.read.parquet(f"{path}/{name}") for name in ("nodes", "conversations"))
    # Conversations with the same turns share their last node, so each path is put together once.
    ways = conversations.dropDuplicates(["last"]).select("last", F.explode("route").alias("range"))
    ways = ways.select("last", F.col("range.start").alias("branch"), F.col("range.end").alias("until"))
    between = lambda first, last: F.substring(F.col("segment"), first + 1, last - first)
    turn = F.struct(
        "position", unescape(between(F.lit(len(START)), F.col("text_from") - 1)).alias("role"),
        unescape(between(F.col("text_from"), F.col("text_to"))).alias("text"), "learn", "length",
    )
    turns = ways.join(nodes.select("branch", "start", turn.alias("turn")), "branch").where("start < until")
    whole = turns.groupBy("last").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return conversations.join(whole, "last").select("conv_id", "turns")
