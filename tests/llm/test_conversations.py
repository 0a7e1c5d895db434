"""Conversation repair against a plain search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import pytest

from panelflow.llm import conversations
from panelflow.llm.conversations import plan_repairs, repair_conversations, repaired_digests

ROLES = {"": "user", "s": "user", "u": "assistant", "a": "user"}
KEEP = {"": "su", "s": "u", "u": "a", "a": "u"}


def expected(turns):
    """Counts, cost, letters and repaired turns of one conversation, whose turns stand in order."""
    faults, seen = [], set()
    for _, role, text in turns:
        characters = re.findall(r"[^\x20\x09-\x0D]", text or "")
        faults.append("blank" if not characters else "duplicate" if (role or "", text) in seen else
                      "truncated" if characters[-1] not in ".!?" else "")
        seen.add((role or "", text))

    @cache
    def best(k, state, inserted=0):
        """Cheapest edits from turn k on: cost, letters, repaired turns."""
        found = [(0, "", ())] if k == len(turns) and state in ("", "a") else []
        if inserted < 2:
            cost, letters, rest = best(k, ROLES[state][0], inserted + 1) or (10**9, "", ())
            found.append((cost + 5, "I" + letters, ((ROLES[state], ""), *rest)))
        if k < len(turns):
            _, role, text = turns[k]
            moves = [(2, "D", state, ())]
            if faults[k] in ("", "truncated"):
                more = 5 * bool(faults[k])
                if role and role[0] in KEEP[state]:
                    moves.append((more, "K", role[0], ((role, text),)))
                moves.append((more + 1, "R", ROLES[state][0], ((ROLES[state], text),)))
            for cost, letter, then, written in moves:
                rest = best(k + 1, then)
                if rest:
                    found.append((cost + rest[0], letter + rest[1], written + rest[2]))
        return min(found, default=None)

    cost, audit, repaired = best(0, "")
    initials = [(role or "")[:1] for _, role, _ in turns]
    numbers = {t for t, _, _ in turns if t is not None}
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit), repaired


def made_up(seed, n, longest):
    rng, rows = random.Random(seed), []
    texts = ["Yes.", "No!", "Why?", "so and", "", " \n", None, "x.\t", "ж", *(f"Line {k}." for k in range(12))]
    for conv in range(n):
        turn = 0
        for _ in range(rng.randint(1, longest)):
            turn += rng.choice([1, 1, 1, 1, 2, 5])
            number = turn if rng.random() > 0.05 or turn < 3 else None
            rows.append((conv, number, rng.choice(["user", "assistant", "user", "assistant", "system", None, " ", "tool"]), rng.choice(texts)))
    return rows


def in_order(spark, rows):
    """Turns of each conversation in the operator's order; only turns with the same number depend on more than `turn`."""
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = {}
    for r in df.select("*", conversations._digest().alias("same")).sort(*conversations._in_order()).collect():
        out.setdefault(r.conv_id, []).append((r.turn, r.role, r.text))
    return out


@pytest.mark.parametrize(("bits", "longest"), [(10, 9), (2, 9), (3, 60)])
def test_equals_search_over_all_edits(spark, bits, longest):
    """Small blocks cut most conversations into many."""
    rows = made_up(bits * longest, 120, longest) + [(None, 1, "user", "No id."), (None, 2, "user", "No id.")]
    rows += [(500, 1, "user", "Again and again.")] * 50
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, audit string, kind int").repartition(5)
    plans = plan_repairs(turns, bits).cache()
    repaired = repair_conversations(turns, plans)
    written = {}
    for r in repaired.collect():
        written.setdefault(r.conv_id, []).append((r.place, r.role, r.text))
    digests = {r.conv_id: r.sha256 for r in repaired_digests(repaired).collect()}
    plans = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    wanted = in_order(spark, rows)
    assert set(plans) == set(wanted)
    for conv, turns_ in wanted.items():
        plan, texts = expected(turns_)
        assert plans[conv] == plan, turns_
        assert written.get(conv, []) == [(k, *t) for k, t in enumerate(texts, 1)]
        if texts:
            assert digests[conv] == hashlib.sha256("\n".join(f"{role}:{text or ''}" for role, text in texts).encode()).hexdigest()
    assert set(digests) == set(written)


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    plans = plan_repairs(turns)
    assert plans.count() == 0 and repaired_digests(repair_conversations(turns, plans)).count() == 0
