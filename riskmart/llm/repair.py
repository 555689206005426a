"""Repair the structure of conversations with the cheapest edits.

A repaired conversation is empty, or user and assistant take turns after at most one system turn, and the assistant has
the last word. Rows may be kept, given the role that is due, or deleted, and empty turns may be inserted. Four states
tell what is due: a beginning, a user after the system's turn, an assistant, a user after an assistant.

From the end backwards, the cost of the rest is worked out for each row and state. The edits that keep to the least cost
are arcs between such nodes. Arcs that leave a node differ in their letter, so the rank of a node's least next edit settles
which one it takes. Pointers over one edit, then two, four and so on lead from there through the whole audit at once.

Tasks share a long conversation: pieces of it are summed up by what each costs from any state to any other.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.llm.common import stored
from riskmart.llm.turns import in_order, turn_key

#: States: the beginning, after the system's turn, after a user's, after an assistant's. What follows when the turn due is given.
START, SYSTEM, USER, ASSISTANT = range(4)
DUE = (USER, USER, ASSISTANT, USER)

#: Costs of the edits, and of leaving a truncated text in.
RENAME, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: Kinds of rows: 0 has to go; 1 to 8 are the initials s, u, a and others, each complete or truncated; 9 is a conversation's end.
GONE, INITIALS, END = 0, "sua", 9

#: Rows that a task ranks at a time.
BLOCK = 1 << 15

NONE = float("inf")
Costs = tuple[float, ...]


def _arcs(kind: int, state: int) -> list[tuple[str, int, float]]:
    """Edit, next state and cost of what can be done with a row of a kind; inserting doesn't use the row up."""
    if kind == END:
        return [("|", START, 0)] if state in (START, ASSISTANT) else []
    out = [("D", state, DELETE)]
    if kind != GONE:
        initial, truncated = divmod(kind - 1, 2)
        kept = {0: SYSTEM if state == START else None, 1: USER if state != USER else None, 2: ASSISTANT if state == USER else None}.get(initial)
        if kept is not None:
            out.append(("K", kept, truncated * TRUNCATED))
        out.append(("R", DUE[state], RENAME + truncated * TRUNCATED))
    return out


@functools.cache
def _step(after: Costs, kind: int) -> tuple[Costs, tuple[str, ...], tuple[int, ...]]:
    """Costs of the rest from each state before a row, given those after it, and the least edit of each with its next state."""
    arcs = [[(edit, to, cost + (0 if kind == END else after[to])) for edit, to, cost in _arcs(kind, state)] for state in range(4)]
    costs = [min((cost for *_, cost in found), default=NONE) for found in arcs]
    for _ in range(3):  # at most two inserts lead anywhere
        costs = [min(cost, INSERT + costs[DUE[state]]) for state, cost in enumerate(costs)]
    best = []
    for state, found in enumerate(arcs):
        found.append(("I", DUE[state], INSERT + costs[DUE[state]]))
        # of the edits that cost least, the first by letter: the rank of one edit
        best.append(min(((edit, to) for edit, to, cost in found if cost == costs[state] < NONE), default=("|", state)))
    return tuple(costs), tuple(edit for edit, _ in best), tuple(to for _, to in best)


def _level(costs: Costs) -> Costs:
    """Costs less the least of them: few such tuples occur, so steps are worked out once."""
    least = min(costs)
    return costs if least == NONE else tuple(c - least for c in costs)


def _backward(kinds: list[int], after: Costs) -> tuple[list[Costs], Costs]:
    """The levelled costs after each row, and those before the first row in full."""
    behind, total = [], 0.0
    for kind in reversed(kinds):
        behind.append(after)
        costs = _step(after, kind)[0]
        after = _level(costs)
        total = (0.0 if kind == END else total) + (min(costs) if min(costs) < NONE else 0.0)
    return behind[::-1], tuple(c + total for c in after)


def _least_path(kinds: list[int], behind: list[Costs], state: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Row, state and edit (as a character code) of each step of the least audit from ``state``, and the state that it ends in."""
    n = len(kinds)
    steps = {pair: i for i, pair in enumerate(dict.fromkeys(zip(behind, kinds, strict=True)))}
    found = [_step(*pair) for pair in steps]
    which = np.fromiter((steps[pair] for pair in zip(behind, kinds, strict=True)), np.int64, n)
    edits = np.array([[ord(e) for e in edit] for _, edit, _ in found], np.int64)[which].ravel()
    ahead = np.array([to for *_, to in found], np.int64)[which].ravel() + 4 * np.repeat(np.arange(n), 4)
    ahead += 4 * (edits != ord("I"))  # all edits but inserting lead to the next row
    pointers = [np.append(ahead, 4 * n + np.arange(4))]  # the four last nodes are the ends
    while pointers[-1][state] < 4 * n:
        pointers.append(pointers[-1][pointers[-1]])
    path = np.array([state])
    for pointer in reversed(pointers[:-1]):  # nodes 2^k edits apart, then those halfway between
        path = np.stack([path, pointer[path]], axis=1).ravel()
    path = path[path < 4 * n]
    return path // 4, path % 4, edits[path], int(pointers[-1][state]) - 4 * n


def _edit(kinds: list[int], after: Costs, state: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """The least audit of all rows, ranked in blocks so that the pointers stay small."""
    behind, _ = _backward(kinds, after)
    parts = []
    for start in range(0, len(kinds), BLOCK):
        rows, states, edits, state = _least_path(kinds[start : start + BLOCK], behind[start : start + BLOCK], state)
        parts.append((rows + start, states, edits))
    return *(np.concatenate(c) for c in zip(*parts, strict=True)), state


def _pieces(rows: DataFrame, body: Callable[[int, list[int]], list[tuple]], schema: str) -> list:
    """``body`` of each piece (part and kinds) of conversations that lie in several parts; a few rows for each part."""

    def run(piece: pa.Table) -> pa.Table:
        piece = piece.sort_by("at")
        return pa.Table.from_pylist([dict(zip(names, row, strict=True)) for row in body(piece["part"][0].as_py(), piece["kind"].to_pylist())], types)

    empty = rows.sparkSession.createDataFrame([], schema)
    names = empty.columns
    types = pa.schema([(f.name, pa.int32() if f.dataType.typeName() == "integer" else pa.list_(pa.float64())) for f in empty.schema])
    return rows.select("part", "at", "kind").groupBy("part").applyInArrow(run, schema).collect()


def _borders(rows: DataFrame) -> dict[int, tuple[int, str | None, Costs, bool]]:
    """For each part: the state and the initial before its first row, the levelled costs after its last, and whether a conversation ends there.

    Only conversations that go on from one part to the next need any work. Spark's driver gets a few rows a part.
    """
    first, last = F.min_by(F.struct("conv_id"), "at"), F.max_by(F.struct("conv_id", "initial"), "at")
    edges = rows.groupBy("part").agg(first.alias("first"), last.alias("last")).orderBy("part").collect()
    if not edges:
        return {}
    goes_on = [a.last.conv_id == b.first.conv_id for a, b in zip(edges, edges[1:], strict=False)] + [False]
    ends = {e.part: (END,) if not on else () for e, on in zip(edges, goes_on, strict=True)}
    state, after, initial = dict.fromkeys(ends, START), dict.fromkeys(ends, (0.0,) * 4), dict.fromkeys(ends)
    shared = [(e.part, e.last.conv_id) for e, on in zip(edges, goes_on, strict=True) if on]
    if shared:
        spark = rows.sparkSession
        heads = [(b.part, b.first.conv_id) for b, on in zip(edges[1:], goes_on, strict=False) if on]
        in_parts = lambda found: rows.join(F.broadcast(spark.createDataFrame(found, "part int, conv_id long")), ["part", "conv_id"])
        unit = [tuple(0.0 if i == j else NONE for i in range(4)) for j in range(4)]
        across = _pieces(in_parts(heads), lambda part, kinds: [(part, j, list(_backward(kinds, unit[j])[1])) for j in range(4)], "part int, leave int, costs array<double>")
        across = {(r.part, r["leave"]): r.costs for r in across}
        # backwards: what the rest of the conversation costs from each state at a part's end
        for e, following, on in reversed(list(zip(edges, edges[1:], goes_on, strict=False))):
            if on:
                whole = following.first.conv_id == following.last.conv_id and not ends[following.part]
                rest = after[following.part] if whole else _step((0.0,) * 4, END)[0]
                after[e.part] = _level(tuple(min(across[following.part, j][i] + rest[j] for j in range(4)) for i in range(4)))
        leave = _pieces(in_parts(shared), lambda part, kinds: [(part, i, _edit(kinds, after[part], i)[-1]) for i in range(4)], "part int, enter int, leave int")
        leave = {(r.part, r.enter): r["leave"] for r in leave}
        for e, following, on in zip(edges, edges[1:], goes_on, strict=False):
            if on:
                whole = e.first.conv_id == e.last.conv_id
                state[following.part] = leave[e.part, state[e.part] if whole else START]
                initial[following.part] = e.last.initial
    return {part: (state[part], initial[part], after[part], bool(ends[part])) for part in ends}


def edits(conversations: DataFrame, parts: int | None = None) -> DataFrame:
    """The cheapest edits that repair ``conversations`` (conv_id, turn, role, text): one stored row for each.

    ``edit`` is K (keep), R (give the role that is due), D (delete) or I (insert an empty turn); ``place`` is its order, and of
    equally cheap audits the first by letters is taken. ``role`` is the role afterwards, null where the row's own stays;
    ``key`` finds the row's text. ``fault`` is the row's first: blank, duplicate (role and text came before) or truncated (ends
    without one of ``.!?``). Blank rows and duplicates have to go. ``illegal`` marks a row whose role can't follow the one before,
    ``cost`` what the edit costs.

    Turns go by ``turn``, null first; rows that repeat it go by role and text. Null roles and texts are empty ones, and
    rows without a conv_id are left out. An empty table gives an empty result. Other columns may have any name.
    ``parts`` is the number of stretches that tasks share, Spark's choice if not given.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    last = F.substring(F.rtrim(text, F.lit(" \t\n\v\f\r")), -1, 1)
    rows = in_order(conversations, F.substring(role, 1, 1).alias("initial"), last.alias("last"), parts=parts)
    again = rows.groupBy("conv_id", "key").agg(F.min("at").alias("seen"), F.count("*").alias("n")).where("n > 1").drop("n")
    fault = F.when(F.col("last") == "", "blank").when(F.col("at") > F.col("seen"), "duplicate").when(~F.col("last").isin(*".!?"), "truncated")
    initial = F.coalesce(*[F.when(F.col("initial") == c, F.lit(i)) for i, c in enumerate(INITIALS)], F.lit(3))
    kind = F.when(F.col("fault").isin("blank", "duplicate"), GONE).otherwise(1 + 2 * initial + F.col("fault").isNotNull().cast("int"))
    rows = rows.join(again, ["conv_id", "key"], "left").withColumn("fault", fault).withColumn("kind", kind)
    rows = stored(rows.select("conv_id", "part", "at", "key", "initial", "fault", "kind"), "rows")
    borders = rows.sparkSession.sparkContext.broadcast(_borders(rows))

    def repair(part: pa.Table) -> pa.Table:
        part = part.sort_by("at")
        state, initial, after, ends = borders.value[part["part"][0].as_py()]
        ids, kinds = part["conv_id"].to_numpy(), part["kind"].to_numpy()
        new = np.flatnonzero(np.diff(ids)) + 1  # rows that begin a conversation
        with_ends = np.insert(kinds, [*new, len(ids)] if ends else new, END)
        row_of = np.insert(np.arange(len(ids)), [*new, len(ids)] if ends else new, [*(new - 1), len(ids) - 1] if ends else new - 1)
        at, states, letters, _ = _edit(with_ends.tolist(), after, state)
        steps = letters != ord("|")
        at, states, letters = at[steps], states[steps], letters[steps]
        of_row, is_row = row_of[at], letters != ord("I")
        initials = np.array(part["initial"].to_pylist(), object)
        before = np.concatenate([[initial], initials[:-1]])
        before[new] = None  # the first row of a conversation follows none
        legal = np.array([b is None or b + c in ("su", "ua", "au") for b, c in zip(before, initials, strict=True)])
        due = np.array(["user", "user", "assistant", "user"], object)[states]
        cost = np.select([letters == ord("D"), letters == ord("I"), letters == ord("R")], [DELETE, INSERT, RENAME], 0)
        truncated = (kinds[of_row] != GONE) & (kinds[of_row] % 2 == 0) & is_row & (letters != ord("D"))
        only = lambda name: pa.array(np.where(is_row, np.array(part[name].to_pylist(), object)[of_row], None), pa.string())
        return pa.table({
            "conv_id": ids[of_row], "place": part["at"].to_numpy()[of_row], "step": np.arange(len(at)),
            "edit": pa.array([chr(e) for e in letters], pa.string()),
            "role": pa.array(np.where(np.isin(letters, [ord("I"), ord("R")]), due, None), pa.string()),
            "key": only("key"), "fault": only("fault"), "illegal": is_row & ~legal[of_row], "cost": cost + TRUNCATED * truncated,
        })

    schema = "conv_id long, place long, step long, edit string, role string, key string, fault string, illegal boolean, cost long"
    return stored(rows.groupBy("part").applyInArrow(repair, schema), "edits")


def repaired(conversations: DataFrame, found: DataFrame) -> DataFrame:
    """conv_id, place, step, role and text of the turns that ``edits`` leaves of ``conversations``, in that order."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    texts = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), turn_key(role, text).alias("key"), role.alias("own"), text.alias("text")
    )
    texts = texts.groupBy("conv_id", "key").agg(F.first("own").alias("own"), F.first("text").alias("text"))
    left = found.where("edit <> 'D'").join(texts, ["conv_id", "key"], "left")
    return left.select("conv_id", "place", "step", F.coalesce("role", "own").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def report(conversations: DataFrame, found: DataFrame) -> DataFrame:
    """One row for each conversation: gaps in its turns, faults, illegal successions, and the cost and audit of its ``edits``.

    ``gaps`` counts the turns missing between the first and the last; turns that are null don't count.
    """
    turns = conversations.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    counts = found.groupBy("conv_id").agg(
        *[F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"), F.sum("cost").alias("cost"),
    )
    # letters of a few thousand edits each, then these
    spell = lambda order, letters: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(*order, letters))), lambda e: e[letters]), "")
    numbered = found.withColumn("piece", F.shiftright("place", 12))
    pieces = numbered.groupBy("conv_id", "piece").agg(spell(["place", "step"], "edit").alias("edits"))
    audits = pieces.groupBy("conv_id").agg(spell(["piece"], "edits").alias("audit"))
    return turns.join(counts, "conv_id").join(audits, "conv_id")
