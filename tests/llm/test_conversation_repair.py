"""Conversation repair against an uninformed cheapest-path search. All chat turns here are made up."""

from __future__ import annotations

import heapq
import random

import pytest

from tabfeed.llm.conversation_repair import cheapest_edits, first_faults, repaired_conversations

NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def plain_search(initials, faults):
    """All edits in order of (cost, edits so far); ``last`` is the last speaker's initial."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, last = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(initials) and last in ("", "a"):
            return cost, audit
        for speaker in NEXT[last].keys() - {"s"}:
            heapq.heappush(heap, (cost + 3, audit + "I", at, speaker))
        if at < len(initials):
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, last))
            if faults[at] in ("", "truncated"):
                more = 3 if faults[at] else 0
                if initials[at] in NEXT[last]:
                    heapq.heappush(heap, (cost + more, audit + "K", at + 1, initials[at]))
                for speaker in NEXT[last].keys() - {"s"}:
                    heapq.heappush(heap, (cost + 3 + more, audit + "R", at + 1, speaker))


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(3)
    for _ in range(1500):
        n = rng.randrange(14)
        initials = [rng.choice("suauaua ") for _ in range(n)]
        faults = [rng.choice(["", "", "", "blank", "duplicate", "truncated"]) for _ in range(n)]
        assert cheapest_edits(initials, faults) == plain_search(initials, faults)


def test_long_conversation_is_searched_quickly():
    rng = random.Random(4)
    initials = [rng.choice("ua") for _ in range(3000)]
    faults = [rng.choice(["", "", "", "blank", "truncated"]) for _ in range(3000)]
    assert cheapest_edits(initials, faults) == plain_search(initials, faults)


def test_first_fault_counts():
    rows = [("user", " \n"), ("user", " \n"), ("user", "Hi!"), ("user", "Hi!"), ("user", "Hi"), ("user", "Hi")]
    assert first_faults(rows) == ["blank", "blank", "", "duplicate", "truncated", "duplicate"]


@pytest.fixture
def turns(spark):
    rows = [
        (1, 0, "system", "Be brief.", 1), (1, 1, "user", "Why?", 1), (1, 3, "assistant", "So.", 1),
        (2, 2, "assistant", "Yes.", 1), (2, None, "user", "Well?", 1), (2, 2, "assistant", "Yes.", 1),
        (3, None, None, None, 1), (None, 5, "user", "Odd. " * 50_000, 1), (4, 7, "tool", "Done", 1),
    ]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int")


def test_repaired_conversations(turns):
    found = {r["conv_id"]: r for r in repaired_conversations(turns).collect()}
    assert len(found) == 5
    whole = found[1]
    assert (whole["gaps"], whole["cost"], whole["audit"], whole["illegal"]) == (1, 0, "KKK", 0)
    assert [tuple(m) for m in whole["repaired"]] == [
        ("system", "Be brief."), ("user", "Why?"), ("assistant", "So.")]
    assert (found[2]["duplicate"], found[2]["audit"], found[2]["cost"]) == (1, "KKD", 4)
    assert (found[3]["blank"], found[3]["gaps"], found[3]["repaired"]) == (1, 0, [])
    assert (found[None]["audit"], found[None]["cost"]) == ("KI", 3)
    assert tuple(found[None]["repaired"][1]) == ("assistant", "")
    assert (found[4]["truncated"], found[4]["audit"], found[4]["cost"]) == (1, "D", 4)


def test_no_conversations(turns):
    assert repaired_conversations(turns.where("false")).collect() == []
