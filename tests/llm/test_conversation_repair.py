"""Repaired conversations against all ways to edit them. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from tradebook.llm.conversation_repair import repair_report, repaired_turns

TURNS = "conv_id long, turn long, role string, text string, edit string"
NEXT = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def cheapest(turns):
    """(cost, letters, repaired turns) of the best edits, from the last turn back; `turns` come with
    their faults."""

    def inserted(best):
        for _ in range(3):
            for q in best:
                cost, letters, rest = best[NEXT[q][0]]
                best[q] = min(best[q], (cost + 5, "I" + letters, [NEXT[q] + ":", *rest]))
        return best

    never = (10**9, "", [])
    best = inserted({"": (0, "", []), "s": never, "u": never, "a": (0, "", [])})
    for role, text, fault in reversed(turns):
        before = {}
        for q, (cost, letters, rest) in best.items():
            ways = [(cost + 2, "D" + letters, rest)]
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                if role[:1] == NEXT[q][0] or (q == "" and role[:1] == "s"):
                    to = best[role[0]]
                    ways.append((to[0] + more, "K" + to[1], [f"{role}:{text}", *to[2]]))
                to = best[NEXT[q][0]]
                ways.append((to[0] + more + 1, "R" + to[1], [f"{NEXT[q]}:{text}", *to[2]]))
            before[q] = min(ways)
        best = inserted(before)
    return best[""]


def expected(rows):
    found = {}
    for name in {r[0] for r in rows}:
        turns, seen = [], set()
        own = sorted((r for r in rows if r[0] == name), key=lambda r: (r[1] is not None, r[1] or 0))
        for _, _, role, text, _ in own:
            role, text = role or "", text or ""
            fault = "blank" if not text.strip() else "duplicate" if (role, text) in seen else None if text.strip()[-1] in ".!?" else "truncated"
            seen.add((role, text))
            turns.append((role, text, fault))
        numbers = {r[1] for r in own if r[1] is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        faults = [sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")]
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        cost, letters, repaired = cheapest(turns)
        found[name] = (gaps, *faults, illegal, cost, letters, hashlib.sha256("\n".join(repaired).encode()).hexdigest())
    return found


def made_up(seed, conversations, turns):
    draw = random.Random(seed)
    rows = []
    for name in range(conversations):
        for turn in range(draw.randint(1, turns)):
            role = draw.choice(["user", "assistant"] * 4 + ["system", "tool", "", None])
            text = draw.choice([f"Number {draw.randint(0, 40)}{draw.choice('..!?,')}"] * 9 + ["", " \n", None])
            rows.append((name, turn * draw.choice([1, 1, 1, 3]) if turn else None, role, text, "x"))
    # Turns of equal number have no order of their own here, so each conversation has a number once.
    return list({r[:2]: r for r in rows}.values())


@pytest.mark.parametrize(("conversations", "turns"), [(300, 12), (2, 2500)])
def test_cheapest_edits(spark, conversations, turns):
    """Many short conversations, and two that run over many ranges."""
    rows = made_up(turns, conversations, turns)
    report = repair_report(repaired_turns(spark.createDataFrame(rows, TURNS).repartition(6)))
    assert {r[0]: tuple(r)[1:] for r in report.collect()} == expected(rows)


def test_repeated_rows_and_no_rows(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hello.", "x")] * 3 + [(1, 1, "assistant", "Yes.", "x"), (None, 0, "user", "Lost.", "x")], TURNS)
    found = repaired_turns(turns).orderBy("step").collect()
    assert [(r["edit"], r["role"], r["text"]) for r in found] == [("K", "user", "Hello."), ("D", None, None), ("D", None, None), ("K", "assistant", "Yes.")]
    assert repair_report(repaired_turns(turns.where("false"))).count() == 0
