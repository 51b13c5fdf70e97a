"""Collocations against counting every phrase of every text at once."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tabfeed.llm.phrase_mining import collocations

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows, least, longest, top, inside):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(FOLD)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                counts["und" if lang is None else lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    made = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in found.items():
            if any(len(q) > len(p) and 100 * b >= inside * a and any(
                    q[i:i + len(p)] == p for i in range(len(q))) for q, b in found.items()):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(c for p, c in f.items() if len(p) == 1)
        made += [(lang, i, p.decode(), -a, left, right, n, -score)
                 for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(made)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    common = ["New York City", "as soon as", "É té", "of the", "of the same", "a\tb", "x.y"]
    made = []
    for i in range(400):
        words = [rng.choice(common) if rng.random() < 0.3 else rng.choice("abcdefg") + rng.choice(["", ",", "\n", "!"])
                 for _ in range(rng.randrange(60))]
        made.append((rng.choice(["en", "de", None, ""]), " ".join(words)))
    return made + [("en", None), ("en", ""), ("fr", " .. "), ("en", "the the " * 3000), ("de", "z" * 4000)] + made[:20]


@pytest.mark.parametrize("shards, least", [(1, 8), (3, 8), (4, 30)])
def test_collocations_equal_plain_counts(spark, rows, shards, least):
    docs = spark.createDataFrame([(a, b, 1) for a, b in rows], "lang string, text string, n long")
    found = collocations(docs.repartition(3), least=least, top=40, shards=shards)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, least, 4, 40, 80)


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
