"""Repair of chat conversations: the cheapest edits that make speakers take turns again.

A conversation should hold an optional system message and then user and assistant messages in
turn, the assistant last. Messages can be kept, given the other role, deleted, or inserted empty.
The edits are found by depth-first branch and bound, which proves that none are cheaper.

Conversations are spread over the cluster and read one after the other from sorted rows; only the
one at hand is in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: White space that does not make a message: space, tab, line feed to carriage return.
SPACES = " \t\n\x0b\x0c\r"
RETAG, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
#: What the repaired conversation ends with so far.
NOTHING, SYSTEM, QUESTION, ANSWER = range(4)
#: Where a kept message of the given initial leads to; other messages cannot stand there.
KEPT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): QUESTION, (SYSTEM, "u"): QUESTION,
        (ANSWER, "u"): QUESTION, (QUESTION, "a"): ANSWER}
#: Where a message by whoever is due leads to, and who that is.
DUE = (QUESTION, QUESTION, ANSWER, QUESTION)
SPEAKER = {QUESTION: "user", ANSWER: "assistant"}
#: Cost of the messages still missing at the end.
CLOSING = (0, 2 * INSERT, INSERT, 0)
LEGAL = {"su", "ua", "au"}

REPORT = pa.schema([
    ("conv_id", pa.int64()), ("gaps", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()),
    ("truncated", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()),
    ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


def first_faults(messages: list[tuple[str, str]]) -> list[str]:
    """Per message: ``blank``, ``duplicate``, ``truncated`` or nothing, whichever comes first."""
    seen, found = set(), []
    for message in messages:
        text = message[1].rstrip(SPACES)
        if not text:
            found.append("blank")
        elif message in seen:
            found.append("duplicate")
        else:
            found.append("" if text[-1] in ".!?" else "truncated")
        seen.add(message)
    return found


def lower_bounds(initials: list[str], faults: list[str]) -> list[tuple[int, ...]]:
    """For every message and state, a cost that repairing the rest cannot undercut.

    A message that does not fit costs one edit, after which any state is taken to be possible.
    """
    bounds = [CLOSING]
    for initial, fault in zip(reversed(initials), reversed(faults)):
        rest = bounds[-1]
        if fault in ("blank", "duplicate"):
            bounds.append(tuple(DELETE + r for r in rest))
            continue
        edited = min(rest) + min(DELETE, RETAG + UNFINISHED * bool(fault))
        bounds.append(tuple(
            min(edited, UNFINISHED * bool(fault) + rest[KEPT[s, initial]]) if (s, initial) in KEPT else edited
            for s in range(4)))
    return bounds[::-1]


def edits_of(state: int, initial: str, fault: str) -> list[tuple[str, int, int, int]]:
    """Possible edits at a message: initial of the edit, messages consumed, next state, cost."""
    edits = [("D", 1, state, DELETE), ("I", 0, DUE[state], INSERT)]
    if fault not in ("blank", "duplicate"):
        extra = UNFINISHED * bool(fault)
        if (state, initial) in KEPT:
            edits.append(("K", 1, KEPT[state, initial], extra))
        edits.append(("R", 1, DUE[state], RETAG + extra))
    return edits


def greedy_cost(initials: list[str], faults: list[str], bounds: list[tuple[int, ...]]) -> int:
    """Cost of a good repair, found by taking what looks cheapest at every message."""
    total, state = 0, NOTHING
    for at, (initial, fault) in enumerate(zip(initials, faults), 1):
        options = []
        for _, consumed, after, cost in edits_of(state, initial, fault):
            if consumed:
                options.append((cost + bounds[at][after], cost, after))
            else:
                options += [(cost + c + bounds[at][s], cost + c, s)
                            for _, n, s, c in edits_of(after, initial, fault) if n]
        _, cost, state = min(options)
        total += cost
    return total + CLOSING[state]


def cheapest_edits(initials: list[str], faults: list[str]) -> tuple[int, str]:
    """The least cost and its edits' initials; of equally cheap ones, the first in ASCII order.

    The search tries edits in ASCII order. So of all prefixes that reach a message and state at the same
    cost, and of all repairs of the same cost, the first one found is the one to report, and later
    ones must be cheaper to be followed.
    """
    bounds = lower_bounds(initials, faults)
    reached = [[1 << 62] * 4 for _ in bounds]
    # Repairs must cost less than this; the greedy one's own edits are not known to come first.
    limit, best = greedy_cost(initials, faults, bounds) + 1, None
    stack = [(0, NOTHING, 0, None)]
    while stack:
        at, state, cost, trail = stack.pop()
        if cost >= reached[at][state] or cost + bounds[at][state] >= limit:
            continue
        reached[at][state] = cost
        if at == len(initials):
            if CLOSING[state] == 0:
                limit, best = cost, trail
                continue
            stack.append((at, DUE[state], cost + INSERT, ("I", trail)))
            continue
        for edit, consumed, after, extra in reversed(edits_of(state, initials[at], faults[at])):
            stack.append((at + consumed, after, cost + extra, (edit, trail)))
    letters = []
    while best:
        letters.append(best[0])
        best = best[1]
    return limit, "".join(reversed(letters))


def edited(messages: list[tuple[str, str]], audit: str) -> list[dict[str, str]]:
    """The conversation after the edits."""
    made, state, rows = [], NOTHING, iter(messages)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        state = KEPT[state, role[:1]] if edit == "K" else DUE[state]
        made.append({"role": role if edit == "K" else SPEAKER[state], "text": text})
    return made


def report(conv_id: int | None, turns: list[int | None], messages: list[tuple[str, str]]) -> dict:
    """One row of ``repaired_conversations``."""
    faults, initials = first_faults(messages), [role[:1] for role, _ in messages]
    cost, audit = cheapest_edits(initials, faults)
    numbers = {t for t in turns if t is not None}
    return {"conv_id": conv_id,
            "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit, "repaired": edited(messages, audit)}


def repaired_conversations(rows: DataFrame) -> DataFrame:
    """Find the faults of every conversation and repair it at the least cost.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``. A null role or text counts as one space;
    messages go by turn, null first, then by role and text, so that results don't depend on how
    rows are stored. Rows without ``conv_id`` form one conversation. Keeping a message is free,
    changing its role costs 3, deleting it 4, inserting an empty one 3, and leaving one unfinished 3.
    Messages without text and repeated ones must go.

    Returns one row per conversation: ``gaps`` (turns missing between the first and the last),
    ``blank``, ``duplicate`` and ``truncated`` messages, ``illegal`` neighbours, ``cost``, ``audit``
    (initials of Keep, Rerole, Delete and Insert, in order) and ``repaired``, the new messages.
    """
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        messages = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        done, size = [], 0
        for conv_id, own in groupby(messages, lambda row: row[0]):
            _, turns, roles, texts = zip(*own)
            done.append(report(conv_id, turns, list(zip(roles, texts))))
            size += sum(map(len, texts)) + len(texts)
            if size > 1_000_000:
                yield pa.RecordBatch.from_pylist(done, REPORT)
                done, size = [], 0
        yield pa.RecordBatch.from_pylist(done, REPORT)

    one_space = [F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]
    light = rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *one_space)
    together = light.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    return together.mapInArrow(
        repair, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                "cost long, audit string, repaired array<struct<role: string, text: string>>")
