"""Conversation repair against a search over all edits.  All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

import numpy as np
import pytest

from rewardlens.llm import conversations

BLANK = " \t\n\v\f\r"


def plainly(turns):
    """Cost, audit and repaired lines of turns in order, by trying every edit."""
    faults, seen = [], set()
    for role, text in turns:
        bare = text.strip(BLANK)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))

    @lru_cache(None)
    def best(i, said, spare):
        """Least (cost, audit, lines) from turn i on; ``said`` holds the initials so far, shortened."""
        found = []
        if i == len(turns) and said in ("", "a"):
            found.append((0, "", ()))
        follow = "a" if said == "u" else "u"
        name = {"u": "user", "a": "assistant"}[follow]

        def add(cost, letter, line, rest):
            if rest:
                found.append((cost + rest[0], letter + rest[1], ((line,) if line is not None else ()) + rest[2]))
        if spare:
            add(5, "I", f"{name}:", best(i, follow, spare - 1))
        if i < len(turns):
            (role, text), fault = turns[i], faults[i]
            add(2, "D", None, best(i + 1, said, spare))
            if fault in ("", "truncated"):
                more = 5 if fault else 0
                add(1 + more, "R", f"{name}:{text}", best(i + 1, follow, spare))
                if role[:1] == follow or (role[:1] == "s" and said == ""):
                    add(more, "K", f"{role}:{text}", best(i + 1, role[:1], spare))
        return min(found) if found else None

    cost, audit, lines = best(0, "", 3)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (*[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)


def made(seed):
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "well", " \n", "", "Fine. ", "é", "é."]
    return [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), rng.choice(texts) if rng.random() < .5 else f"Number {k}.")
            for k in range(rng.randrange(1, 9))]


@pytest.mark.parametrize("block", [3, 1 << 14])
def test_repairs_equal_a_search_over_all_edits(spark, monkeypatch, block):
    cases = {seed: made(seed) for seed in range(150)}
    rows = [(2 ** 62 + seed, 2 * k, role, text, "more") for seed, turns in cases.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    monkeypatch.setattr(conversations, "_BLOCK", block)
    audits, repaired = conversations.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string"))
    digests = dict(map(tuple, conversations.conversation_digests(repaired).collect()))
    found = {r["conv_id"] - 2 ** 62: r for r in audits.collect()}
    assert found.keys() == cases.keys()
    for seed, turns in cases.items():
        r = found[seed]
        assert r["gaps"] == len(turns) - 1
        got = (r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"], digests.get(2 ** 62 + seed))
        assert got == plainly(tuple(turns)), turns


def test_pieces_of_a_long_conversation_join(monkeypatch):
    rng = np.random.default_rng(0)
    long = [rng.integers(0, 16, n) for n in (1, 7, 500, 64)]
    whole = conversations.cheapest_edits(long)
    monkeypatch.setattr(conversations, "_BLOCK", 5)
    parts = conversations.cheapest_edits(long)
    assert whole[1] == parts[1] and list(whole[0]) == list(parts[0])
    assert all(len(re.sub("I", "", a)) == len(c) for a, c in zip(whole[1], long))


def test_odd_rows_have_defined_results(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, None, None, None), (1, None, None, None), (None, 3, "user", "Hi."), (None, 9, "assistant", "Ho. " * 20_000),
            (2, 5, "user", "So?"), (2, 5, "user", "So?"), (2, 8, "assistant", "So.")]
    audits, repaired = conversations.repair_conversations(spark.createDataFrame(rows, schema))
    found = {r["conv_id"]: (r["gaps"], r["blank"], r["duplicate"], r["cost"], r["audit"]) for r in audits.collect()}
    assert found == {1: (0, 2, 0, 4, "DD"), None: (5, 0, 0, 0, "KK"), 2: (2, 0, 1, 2, "KDK")}
    assert {r["conv_id"] for r in repaired.collect()} == {None, 2}
    empty, none = conversations.repair_conversations(spark.createDataFrame([], schema))
    assert empty.count() == 0 and conversations.conversation_digests(none).count() == 0
