"""Conversation repair against a plain search. All turns here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

import pytest

from changefeed.llm.conversation_repair import repair_reports, repaired_turns

TURNS = "conv_id long, turn long, role string, text string, fault int, prices string"


@pytest.fixture()
def make_turns(spark):
    """Turns from (conv_id, turn, role, text), with extra columns named like the operator's own."""
    return lambda rows: spark.createDataFrame([(*row, 1, "p") for row in rows], TURNS)


def _expected(rows):
    """Faults, least cost and first of the cheapest repairs of one conversation, by trying all edits."""
    rows = sorted(((turn, role or "", text or "") for turn, role, text in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    seen, faults = set(), []
    for _, role, text in rows:
        words = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))

    @lru_cache(maxsize=None)
    def best(i, roles, inserted):
        options = []
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            options.append((0, "", ()))
        state = roles[-3:] if len(roles) > 3 else roles
        add = lambda cost, letter, line, rest: options.append((cost + rest[0], letter + rest[1], line + rest[2]))
        if inserted < 3:
            for role in ("user", "assistant"):
                if re.fullmatch("s?(ua)*u?", roles + role[0]):
                    add(3, "I", (f"{role}:",), best(i, (roles + role[0])[-4:] if roles[:1] != "s" else roles + role[0], inserted + 1))
        if i < len(rows):
            _, role, text = rows[i]
            add(4, "D", (), best(i + 1, roles, 0))
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 * (faults[i] == "truncated")
                for letter, cost, new in (("K", 0, role), ("R", 3, "user"), ("R", 3, "assistant")):
                    if re.fullmatch("s?(ua)*u?", roles + (new[:1] or "?")):
                        add(cost + extra, letter, (f"{new}:{text}",), best(i + 1, roles + new[0], 0))
        return min(options, default=(10**6, "", ()))

    cost, audit, lines = best(0, "", 0)
    pairs = [(a[1][:1] + b[1][:1]) for a, b in zip(rows, rows[1:])]
    numbers = {turn for turn, *_ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    counts = [faults.count(fault) for fault in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, sum(pair not in ("su", "ua", "au") for pair in pairs), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repairs_equal_a_plain_search(make_turns):
    chance = random.Random(5)
    texts = ["Hello there.", "Why?", "and then", " ", None, "", "Fine! \n", "café"]
    conversations = {
        i: [(chance.choice([*range(6), None]), chance.choice(["user", "assistant", "assistant", "user", "system", None, "tool"]), chance.choice(texts)) for _ in range(chance.randint(1, 7))]
        for i in range(120)
    }
    found = {row[0]: tuple(row)[1:] for row in repair_reports(make_turns([(i, *turn) for i, turns in conversations.items() for turn in turns])).collect()}
    assert found == {i: _expected(turns) for i, turns in conversations.items()}


def test_edits_of_one_conversation(make_turns):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "user", "Are you there?"), (1, 2, "user", "Are you there?"), (1, 5, "assistant", "Yes, I")]
    edits = [tuple(row)[1:] for row in repaired_turns(make_turns(rows)).orderBy("step").collect()]
    assert edits == [
        (0, "K", "system", "Be kind.", 0, None),
        (1, "K", "user", "Hi.", 1, None),
        (2, "I", "assistant", "", 2, None),
        (3, "K", "user", "Are you there?", 2, None),
        (4, "D", "user", "Are you there?", 2, "duplicate"),
        (5, "K", "assistant", "Yes, I", 5, "truncated"),
    ]


def test_a_long_conversation_and_no_conversation(make_turns):
    rows = [(7, i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(1, 30_001)]
    (row,) = repair_reports(make_turns(rows)).collect()
    assert (row["cost"], row["audit"]) == (0, "K" * 30_000)
    assert repair_reports(make_turns([])).count() == repaired_turns(make_turns([])).count() == 0
