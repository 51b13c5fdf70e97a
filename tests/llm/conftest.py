"""Small document tables made up for the tests."""

from __future__ import annotations

import random

import pytest


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["the", "of"]) + str(rng.randrange(400)) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Texts with copies, near copies, a shared passage, odd spaces, empty, null and long ones."""
    rng = random.Random(7)
    made: dict[int, str | None] = {i: sentence(rng, rng.randrange(1, 160)) for i in range(60)}
    passage = sentence(rng, 30)
    long = sentence(rng, 150).split(" ")
    for i in range(60, 70):  # near copies: one word changed
        words = list(long)
        words[rng.randrange(150)] = f"new{i}"
        made[i] = " ".join(words)
    for i in range(70, 76):
        made[i] = f"{sentence(rng, 15)} {passage}\n{sentence(rng, 10)} {passage}"
    made |= {80: made[3], 81: made[3].replace(" ", "\t\n ", 2), 82: made[3], 83: "", 84: None, 85: " \t",
             86: "one", 87: "One two", 88: "one two", 89: "x" * 5000, 90: sentence(rng, 4000),
             91: "Ünïcode ΣΑΣ don't... stop,now 12345 ﬁn x <|endoftext|> é"}
    return made


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, 7) for i, t in texts.items()]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n long").repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
