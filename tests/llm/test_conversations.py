"""Prefix trie and repair of conversations against brute force. All turns are made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from riskmart.llm import prefix_trie, queries, repair, turns

SCHEMA = "conv_id long, turn long, role string, text string, key string, part int, at long"
ROLES = ["system", "user", "assistant", "user", "assistant", None, "", "other"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def invented(seed=1, n=40, longest=9):
    """Conversations that repeat each other's turns, with null and repeated turns, roles and texts, and one long conversation."""
    pick = random.Random(seed)
    lengths = [pick.randint(1, longest) for _ in range(n)] + [150]
    rows = []
    for conv, length in enumerate(lengths):
        for turn in range(length):
            text = pick.choice(["Yes.", "no", "", " \n", None, "Ça va?", "Right. \t\n", "so on"] if length < 100 else [f"{turn}."] * 5 + ["", "same!"])
            rows.append((conv, pick.choice([turn] * 20 + [turn + 1, None]), pick.choice(ROLES[1:3] * 3 + ROLES), text))
    return rows + rows[:7]


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA).repartition(3)


def in_order(rows):
    found = defaultdict(list)
    for conv, turn, role, text in rows:
        found[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: sorted(r) for conv, r in found.items()}


def trie(conversations):
    """All nodes by their sequence of turns."""
    members, children, out = defaultdict(list), defaultdict(list), {}
    for conv, rows in conversations.items():
        for d in range(len(rows) + 1):
            members[tuple(r[2:] for r in rows[:d])].append(conv)
    below = {}
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        kids = [below[k] for k in children[node]]
        below[node] = (sum(k[0] for k in kids) or 1, saved + sum(k[1] for k in kids))
        if node:
            children[node[:-1]].append(node)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out[min(members[node]), len(node)] = (parent, len(members[node]), len(kids), *below[node], sha(ends))
    return out


def test_trie_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "STRETCH", 3)  # so that conversations have several stretches
    rows = invented()
    conversations = in_order(rows) | {900: [], 4096: [], 5000: []}
    ids = spark.createDataFrame([(c,) for c in [*conversations, 900, None]], "conv_id long")
    got = prefix_trie.prefix_trie(frame(spark, [*rows, (None, 0, "user", "lost")]), ids).collect()
    assert len(got) == len({(r.conv_id, r.depth) for r in got})
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in got} == trie(conversations)
    assert prefix_trie.prefix_trie(frame(spark, rows).limit(0)).count() == 0


def test_positions_go_on_from_part_to_part(spark):
    rows = invented(2)
    placed = turns.in_order(frame(spark, rows), F.lit(1).cast("long").alias("bytes"), parts=6)
    assert placed.select("part").distinct().count() > 3
    got = defaultdict(dict)
    for r in prefix_trie._positions(placed).collect():
        got[r.conv_id][r.position] = r.key
    for conv, expected in in_order(rows).items():
        keys = [hashlib.sha256(f"{len(role)} {role} {text}".encode()).hexdigest()[:32] for *_, role, text in expected]
        assert [got[conv][i] for i in range(len(keys))] == keys and len(got[conv]) == len(keys)


def cheapest(rows):
    """Faults, cost, audit and repaired turns, from the costs of all ways to go on after each row."""
    after, due = {"": "su", "s": "u", "u": "a", "a": "u"}, {"": "u", "s": "u", "u": "a", "a": "u"}
    faults, seen = [], set()
    for role, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
    best = {"": (0, ""), "a": (0, ""), "s": (10**9, ""), "u": (10**9, "")}
    insert = lambda costs: {s: min(c, (3 + costs[due[s]][0], "I" + costs[due[s]][1])) for s, c in costs.items()}
    best = insert(insert(insert(best)))
    for (role, _), fault in list(zip(rows, faults, strict=True))[::-1]:
        now, more = {}, 3 * (fault == "truncated")
        for state in after:
            ways = [(4 + best[state][0], "D" + best[state][1])]
            if fault not in ("blank", "duplicate"):
                if role[:1] and role[:1] in after[state]:
                    ways.append((more + best[role[:1]][0], "K" + best[role[:1]][1]))
                ways.append((3 + more + best[due[state]][0], "R" + best[due[state]][1]))
            now[state] = min(ways)
        best = insert(insert(insert(now)))
    cost, audit = best[""]
    out, state, left = [], "", iter(rows)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)
        if edit != "D":
            role = role if edit == "K" else {"u": "user", "a": "assistant"}[due[state]]
            state = role[:1]
            out.append(f"{role}:{text}")
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    return faults.count("blank"), faults.count("duplicate"), faults.count("truncated"), illegal, cost, audit, sha("\n".join(out))


@pytest.mark.parametrize("parts", [None, 7])
def test_repair_equals_brute_force(spark, monkeypatch, parts):
    monkeypatch.setattr(repair, "BLOCK", 16)
    found = repair.edits
    monkeypatch.setattr(repair, "edits", lambda conversations: found(conversations, parts=parts))
    rows = invented(3)
    ids = spark.createDataFrame([(c,) for c in range(42)], "conv_id long")  # the last has no rows
    got = {r.conv_id: r for r in queries.repair_conversations(frame(spark, [*rows, (None, 0, "user", "lost")]), ids).collect()}
    assert len(got) == 42 and tuple(got[41])[1:] == (0,) * 6 + ("", sha(""))
    for conv, expected in in_order(rows).items():
        known = [r[1] for r in expected if r[0]]
        gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
        assert tuple(got[conv])[1:] == (gaps, *cheapest([r[2:] for r in expected]))


def test_repair_of_an_empty_table(spark):
    none = frame(spark, invented()).limit(0)
    found = repair.edits(none)
    assert found.count() == repair.repaired(none, found).count() == repair.report(none, found).count() == 0
