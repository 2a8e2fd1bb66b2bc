"""Conversation repair against a plain search over all edits, on made-up turns."""

import hashlib
import random
from collections import defaultdict

import pytest
import xxhash

from boardwalk.llm.conversations import Repair, transcript_digests

SCHEMA = "conv_id long, turn long, role string, text string, at string, conv string"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
EMPTY = {"u": "user:", "a": "assistant:"}


def _tag(text):
    value = xxhash.xxh64_intdigest(text.encode(), 42)
    return value - (1 << 64) if value >> 63 else value


def _with_inserts(best):
    for _ in range(3):
        for state, then in NEXT.items():
            cost, edits, lines = best[then]
            best[state] = min(best[state], (cost + 3, "I" + edits, (EMPTY[then], *lines)))
    return best


def repaired_by_search(turns):
    """Faults, cost, edits and digest of one conversation, given as (turn, role, text)."""
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), _tag(t[2])))
    seen, judged, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in turns:
        shown = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None
        if fault:
            faults[fault] += 1
        seen.add((role, text))
        judged.append((role, text, fault))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:], strict=False))
    never = (1 << 40, "", ())
    best = _with_inserts({"": (0, "", ()), "a": (0, "", ()), "u": never, "s": never})
    for role, text, fault in reversed(judged):
        found = {}
        for state in NEXT:
            cost, edits, lines = best[state]
            ways = [(cost + 4, "D" + edits, lines)]
            if fault not in ("blank", "duplicate"):
                cut, own = 3 * (fault == "truncated"), role[:1]
                if (own, state) in {("s", ""), ("u", ""), ("u", "s"), ("u", "a"), ("a", "u")}:
                    cost, edits, lines = best[own]
                    ways.append((cost + cut, "K" + edits, (f"{role}:{text}", *lines)))
                cost, edits, lines = best[NEXT[state]]
                ways.append((cost + cut + 3, "R" + edits, (EMPTY[NEXT[state]] + text, *lines)))
            found[state] = min(ways)
        best = _with_inserts(found)
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, edits, lines = best[""]
    return (gaps, *faults.values(), illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def _conversation(draw, length):
    turns = []
    for i in range(length):
        role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""])
        text = draw.choice([f"Answer {i}.", f"Answer {i}!", f"cut off {i}", "Yes.", "", " \n", None, "Why? \t"])
        turns.append((draw.choice([i, i, i, i + 3, None]), role, text))
    return turns


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_a_search_over_all_edits(spark, seed):
    draw = random.Random(seed)
    given = {i: _conversation(draw, draw.randint(1, 12)) for i in range(120)}
    given[None] = _conversation(draw, 9)
    given[500] = _conversation(draw, 900)  # goes over several tasks
    given[501] = [(1, "user", "Again.")] * 300
    given[502] = [(1, "user", "x" * 200_000 + "."), (2, "assistant", "Fine.")]
    rows = [(conv, *turn, "clash", None) for conv, turns in given.items() for turn in turns]
    repair = Repair(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert repair.turns.where("conv = 500").selectExpr("count(distinct at >> 33)").first()[0] > 1
    digests = {r.conv_id: r.sha256 for r in transcript_digests(repair.repaired()).collect()}
    nothing = hashlib.sha256().hexdigest()
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, digests.get(r.conv_id, nothing)) for r in repair.reports().collect()}
    assert found == {conv: repaired_by_search(turns) for conv, turns in given.items()}


def test_repaired_turns_alternate(spark):
    draw = random.Random(3)
    rows = [(i, *turn, None, None) for i in range(50) for turn in _conversation(draw, 10)]
    turns = defaultdict(list)
    for row in Repair(spark.createDataFrame(rows, SCHEMA)).repaired().orderBy("conv_id", "at", "step").collect():
        turns[row.conv_id].append(row.role[:1])
    for roles in turns.values():
        spoken = "".join(roles[roles[0] == "s" :])
        assert spoken == "ua" * (len(spoken) // 2) and spoken


def test_empty_table(spark):
    repair = Repair(spark.createDataFrame([], SCHEMA))
    assert repair.reports().count() == repair.repaired().count() == transcript_digests(repair.repaired()).count() == 0
