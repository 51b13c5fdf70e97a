"""Toxicity scores from the nearest labelled examples.

A bounded set of labelled documents is indexed by all its words; those that tell toxic from clean
examples weigh more, and so do telling word beginnings. Every document is then compared with its nearest examples by exact TF-IDF
cosine, and their labels vote, weighted by closeness. The index keeps, for each frequent term and
block of examples, the largest weight: blocks that cannot reach the nearest found so far are
skipped without loss.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfeed.llm.common import documents, stored, text_or_empty
from tabfeed.llm.tokens import portions
from tabfeed.sources.files import read_table

MARKS = ".,;:!?\"'()[]{}*#%&|<>-"
BLOCK = 64
#: Terms that more than one in so many examples holds are stored densely, block by block.
FREQUENT = 20
#: How much more a telling term weighs than another word that is as rare.
TELLING = 100.0
#: Blocks compared before any is skipped.
FIRST_BLOCKS = 8
#: Cosines closer than this count as equal.
EQUAL = 1e-6


def word_terms(word: str) -> tuple[str, ...]:
    """A word without outer marks, and its first five letters with a space for inflected forms."""
    word = word.lower().strip(MARKS)
    return (word, f"{word[:5]} ") if len(word) > 5 else (word,) if word else ()


class WordTerms(dict):
    """Maps words to the numbers of their index terms, remembering each word seen."""

    def __init__(self, terms: dict[str, int], most: int = 200_000):
        super().__init__()
        self.terms, self.most = terms, most

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= self.most:
            self.clear()
        found = self[word] = tuple(self.terms[t] for t in word_terms(word) if t in self.terms)
        return found

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The index terms of a whole text, sorted, and how often each occurs."""
        found = [np.fromiter(chain.from_iterable(map(self.__getitem__, part.lower().split())), np.int32)
                 for part in portions(text, 500_000)]
        return np.unique(np.concatenate(found) if found else np.zeros(0, np.int32), return_counts=True)


class ExampleIndex:
    """Inverted index of labelled examples, with the largest weight per frequent term and block."""

    def __init__(self, weights: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]],
                 labels: list[int], ids: list[int]):
        self.weights = weights
        unit = [self.unit(*v) for v in vectors]
        held = np.bincount(np.concatenate([t for t, _ in unit] or [np.zeros(0, np.int32)]), minlength=len(weights))
        frequent = held * FREQUENT > len(unit)
        # Examples led by the same frequent term lie together, so that few blocks matter to a query.
        lead = [int(t[np.argmax(w * frequent[t])]) if len(t) else -1 for t, w in unit]
        order = sorted(range(len(unit)), key=lambda i: (lead[i], ids[i]))
        self.labels = np.array([labels[i] for i in order], float)
        self.ids = np.array([ids[i] for i in order], np.int64)
        self.blocks = max(1, -(-len(order) // BLOCK))
        sizes = [len(unit[i][0]) for i in order]
        term = np.concatenate([unit[i][0] for i in order] or [np.zeros(0, np.int32)])
        weight = np.concatenate([unit[i][1] for i in order] or [np.zeros(0)]).astype(np.float32)
        at = np.repeat(np.arange(len(order), dtype=np.int32), sizes)
        self.row = np.where(frequent, np.cumsum(frequent) - 1, -1).astype(np.int32)
        dense = frequent[term]
        self.dense = np.zeros((int(frequent.sum()), self.blocks * BLOCK), np.float32)
        self.dense[self.row[term[dense]], at[dense]] = weight[dense]
        self.dense = self.dense.reshape(-1, self.blocks, BLOCK)
        self.most = self.dense.max(2)
        by_term = np.argsort(term[~dense], kind="stable")
        self.at, self.weight = at[~dense][by_term], weight[~dense][by_term]
        self.stop = np.cumsum(np.where(frequent, 0, held))

    def unit(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Terms and TF-IDF weights of length 1."""
        weights = (1 + np.log(counts)) * self.weights[terms]
        return terms, weights / max(np.linalg.norm(weights), 1e-300)

    def nearest(self, terms: np.ndarray, counts: np.ndarray, k: int,
                leave_out: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the ``k`` nearest examples; ties go to the smaller id.

        Examples without a shared term are never near.
        """
        terms, weights = self.unit(terms, counts)
        row = self.row[terms]
        rare = row < 0
        stop = self.stop[terms[rare]]
        sizes = stop - np.where(terms[rare] > 0, self.stop[terms[rare] - 1], 0)
        postings = np.arange(sizes.sum()) + np.repeat(stop - np.cumsum(sizes), sizes)
        scores = np.bincount(self.at[postings], self.weight[postings] * np.repeat(weights[rare], sizes),
                             self.blocks * BLOCK).astype(float, copy=False).reshape(-1, BLOCK)
        row, weights = row[~rare], weights[~rare].astype(np.float32)
        bound = scores.max(1) + weights @ self.most[row]
        order = np.argsort(-bound, kind="stable")

        def compare(blocks: np.ndarray) -> None:
            scores[blocks] += (weights @ self.dense[row[:, None], blocks].reshape(len(row), len(blocks) * BLOCK)).reshape(-1, BLOCK)
            if leave_out >= 0:
                scores[leave_out // BLOCK, leave_out % BLOCK] = 0

        first, rest = order[:FIRST_BLOCKS], order[FIRST_BLOCKS:]
        compare(first)
        found = scores[first].ravel()
        least = np.partition(found, -k)[-k] if len(found) >= k else 0
        rest = rest[bound[rest] > max(least - 2 * EQUAL, 0)]
        compare(rest)
        seen = np.concatenate([first, rest])
        near, at = scores[seen].ravel(), (seen[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        least = np.partition(near, -k)[-k] if len(near) >= k else 0
        own = np.flatnonzero((near > 0) & (near >= least - 2 * EQUAL))
        near, at = near[own], at[own]
        own = np.lexsort((self.ids[at], -np.round(near / EQUAL)))[:k]
        return at[own], near[own]

    def vote(self, at: np.ndarray, near: np.ndarray) -> float:
        """Share of toxic among the nearest, weighted by closeness; -1 without neighbours."""
        weight = near / (1.05 - np.minimum(near, 1.0))
        return float(weight @ self.labels[at] / weight.sum()) if len(at) else -1.0


def calibration(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising steps from vote to observed share of toxic examples (pooled neighbours)."""
    pools: list[list[float]] = []  # highest vote, examples, toxic ones
    for v in np.unique(votes):
        same = labels[votes == v]
        pools.append([float(v), len(same) + 0.02, float(same.sum()) + 0.01])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            top = pools.pop()
            pools[-1] = [top[0], pools[-1][1] + top[1], pools[-1][2] + top[2]]
    return np.array([p[0] for p in pools]), np.array([p[2] / p[1] for p in pools])


def held_out() -> Column:
    """Rows whose labels are never learned from: one in five by the CRC of the id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0


def example_terms(examples: DataFrame) -> tuple[dict[str, int], np.ndarray]:
    """Words and telling beginnings of the examples, numbered, and how much each weighs.

    A term tells when it speaks for toxic examples beyond chance, by the log-likelihood ratio
    against toxic and clean examples holding it alike. It then weighs ``TELLING``, other words 1.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                terms = list({t for w in set(text.lower().split()) for t in word_terms(w)})
                yield pd.DataFrame({"term": pd.Series(terms, dtype=object), "toxic": toxic})

    n = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    clean, toxic = n.get(0, 0), n.get(1, 0)
    if not clean or not toxic:
        return {}, np.zeros(0)
    found = (examples.mapInPandas(count, "term string, toxic int").groupBy("term")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic")).orderBy("term").toArrow())
    held, rude = found["n"].to_numpy(), found["toxic"].to_numpy()
    base, share = toxic / (clean + toxic), rude / held
    with np.errstate(divide="ignore", invalid="ignore"):
        evidence = (np.where(rude > 0, rude * np.log(share / base), 0)
                    + np.where(held > rude, (held - rude) * np.log((1 - share) / (1 - base)), 0))
    # The best of so many unrelated terms reaches about the logarithm of their number by chance.
    telling = (rude > 1) & (share > base) & (evidence > np.log(2.0 + np.count_nonzero(rude > 1)))
    names = found["term"].to_pylist()
    kept = [i for i, t in enumerate(names) if telling[i] or not t.endswith(" ")]
    return {names[i]: at for at, i in enumerate(kept)}, np.where(telling, TELLING, 1.0)[kept]


def vectors_of(texts: DataFrame, terms: Broadcast[dict[str, int]]) -> DataFrame:
    """``doc_id`` with the index ``terms`` of each whole text and their ``counts``, both packed."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordTerms(terms.value)
        for batch in batches:
            found = [words.vector(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "terms": [t.tobytes() for t, _ in found],
                                "counts": [n.astype("<i4").tobytes() for _, n in found]})

    return texts.mapInPandas(read, "doc_id long, terms binary, counts binary")


def unpacked(numbers: bytes) -> np.ndarray:
    return np.frombuffer(numbers, "<i4")


def document_counts(vectors: DataFrame, terms: int) -> np.ndarray:
    """In how many of all documents each index term occurs."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(terms, np.int64)
        for batch in batches:
            for own in batch["terms"]:
                held[unpacked(own)] += 1
        own = np.flatnonzero(held)
        yield pd.DataFrame({"term": own, "n": held[own]})

    found = (vectors.select("terms").mapInPandas(count, "term int, n long")
             .groupBy("term").agg(F.sum("n").alias("n")).toArrow())
    held = np.zeros(terms, np.int64)
    held[found["term"].to_numpy()] = found["n"].to_numpy()
    return held


def toxicity(docs: DataFrame, labels: DataFrame, examples: int = 8000, k: int = 15) -> DataFrame:
    """Score every document for toxicity.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; others are ignored). Labels are learned from
    at most ``examples`` rows, chosen by a hash of the id among those not held out; term
    statistics cover all documents. Only the text counts. Returns ``doc_id``, ``held_out``,
    ``score`` (0 to 1), ``predicted``, and as evidence the nearest examples' ``neighbours`` and
    ``cosines``. Every text that shares a term with an example has neighbours; others, such as
    empty and null ones, get the lowest score. Without labels of both kinds every score is 0.
    """
    some = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
            .select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples))
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    chosen = stored(texts.join(F.broadcast(some), "doc_id"), "labelled-examples")
    numbers, telling = example_terms(chosen)
    context = docs.sparkSession.sparkContext
    vectors = stored(vectors_of(texts, context.broadcast(numbers)), "term-counts")
    weights = telling * np.log((1.0 + vectors.count()) / np.maximum(document_counts(vectors, len(numbers)), 1))
    examples_held = (vectors.join(F.broadcast(chosen.select("doc_id", "toxic").distinct()), "doc_id")
                     .orderBy("doc_id", "toxic", "terms"))
    rows = examples_held.collect() if numbers else []
    index = context.broadcast(ExampleIndex(
        weights, [(unpacked(r["terms"]), unpacked(r["counts"])) for r in rows],
        [r["toxic"] for r in rows], [r["doc_id"] for r in rows]))

    def try_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = index.value
        place = {int(i): at for at, i in enumerate(own.ids)}
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "vote": [
                own.vote(*own.nearest(unpacked(t), unpacked(n), k, place[i]))
                for i, t, n in zip(batch["doc_id"], batch["terms"], batch["counts"])]})

    steps, shares = np.array([1.0]), np.array([0.0])
    if rows:
        tried = examples_held.mapInPandas(try_out, "toxic int, vote double").toArrow()
        steps, shares = calibration(tried["vote"].to_numpy(), tried["toxic"].to_numpy().astype(float))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = index.value
        done: dict[bytes, tuple] = {}  # copies are compared once
        for batch in batches:
            made = []
            for terms, counts in zip(batch["terms"], batch["counts"]):
                key = xxhash.xxh3_128_digest(terms + counts)
                if key not in done:
                    at, near = own.nearest(unpacked(terms), unpacked(counts), k)
                    step = min(int(np.searchsorted(steps, own.vote(at, near))), len(steps) - 1)
                    if len(done) > 20_000:
                        done.clear()
                    done[key] = float(shares[step]), own.ids[at], near
                made.append(done[key])
            scores, ids, near = zip(*made) if made else ((), (), ())
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": scores,
                                "neighbours": ids, "cosines": near})

    scored = vectors.mapInPandas(
        score, "doc_id long, score double, neighbours array<long>, cosines array<double>")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         "neighbours", "cosines")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the ``documents`` table, learned from the ``labels`` table."""
    return toxicity(documents(spark, folder), read_table(spark, folder, "labels"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents not predicted toxic, with all their columns.

    Needs distinct ``doc_id`` values; a row without one always stays.
    """
    toxic = toxicity(docs, labels).where("predicted = 1").select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(*docs.columns)
