"""Conversation repair against a search of all edits. Every turn here is made up for the test."""

import hashlib
import heapq
import random
import re

import pytest

from firstpitch.llm import conversations
from firstpitch.llm.conversations import Conversation, repair


def cheapest(turns):
    """(cost, audit, roles and texts) by trying edits in order of cost, then of audit."""
    seen, faults = set(), []
    for role, text in turns:
        solid = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, ())], set()
    while heap:
        cost, audit, i, out = heapq.heappop(heap)
        initials = "".join(role[:1] or "-" for role, _ in out)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, out
        if not re.fullmatch("s?(ua)*u?", initials) or (i, len(out), initials[-1:], audit) in done:
            continue
        done.add((i, len(out), initials[-1:], audit))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, audit + "I", i, (*out, (role, ""))))
        if i < len(turns):
            (role, text), fault = turns[i], faults[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, out))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                heapq.heappush(heap, (cost + extra, audit + "K", i + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + extra + 3, audit + "R", i + 1, (*out, (new, text))))


def made_up(dice, n):
    roles = ["user", "assistant", "user", "assistant", "system", " ", "tool"]
    return [(dice.choice(roles), dice.choice(["Yes.", "No!", "Why? ", "cut", "", " \n", f"t{dice.randrange(99)}."])) for _ in range(n)]


def found(turns):
    reader = Conversation(1)
    for i, (role, text) in enumerate(turns):
        reader.add(i, role, text)
    return reader.result()


@pytest.mark.parametrize("block", [16, 3, 1])
def test_edits_are_the_cheapest(monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)  # short blocks: drafts are carried over
    dice = random.Random(block)
    for _ in range(150):
        turns = made_up(dice, dice.randrange(7))
        cost, audit, out = cheapest(turns)
        got = found(turns)
        assert got[6:8] == (cost, audit), turns
        assert got[8] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()


def test_long_conversations_take_time_in_proportion():
    turns = made_up(random.Random(5), 20_000)
    result = found(turns)
    assert len(result[7].replace("I", "")) == len(turns)
    assert result[6] >= 4 * (result[2] + result[3]) + 3 * result[4]


def test_rows_and_odd_values(spark):
    rows = [(1, 0, "user", "Hello."), (1, 1, "assistant", "Hi."), (1, 5, "user", "And?"), (1, 5, "user", "And?"), (2, None, None, None)]
    rows += [(3, 2, None, "Lost."), (3, None, "user", None), (4, 0, "assistant", "a" * 100_000 + "."), (4, 0, "user", "First by role?")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, cost string")
    got = {r.conv_id: r for r in repair(turns).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(got[1])[1:8] == (3, 0, 1, 0, 1, 7, "KKKDI")
    assert tuple(got[2])[1:] == (0, 0, 0, 0, 0, 0, "", empty)
    assert tuple(got[3])[1:8] == (0, 1, 0, 0, 1, 8, "DD")
    assert tuple(got[4])[1:8] == (0, 0, 0, 0, 0, 6, "IKKI")
    assert repair(turns.limit(0)).count() == 0
