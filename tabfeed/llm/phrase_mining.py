"""Word phrases that stand together more often than apart, by dynamic itemset counting.

The corpus is dealt into shards that are scanned in turn, over and over. A scan counts phrases of
all lengths at once: a longer phrase is counted from the moment when its first and its last words
are both known to be frequent, for exactly one full cycle of shards. So a long phrase need not wait
until all shorter ones are done, and most phrases are never counted at all.

What is known travels to the tasks as a table of fixed size: for every slot of a phrase hash, the
scan after which a phrase there became frequent. Two phrases in one slot only cost extra counting.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabfeed.llm.common import documents, share_package, stored, text_or_empty
from tabfeed.workspace import run_folder

#: Marks that end a piece of text; phrases do not reach across them.
MARKS = b".,;:!?\n\x0b\x0c\r"
UPPER, LOWER = bytes(range(65, 91)), bytes(range(97, 123))
PLAIN = bytes.maketrans(MARKS + b"\t" + UPPER, b"." * len(MARKS) + b" " + LOWER)
#: Slots of the table of frequent phrases, one byte each.
SLOT_BITS = 23
#: Bytes of text gathered by a task before their phrases are counted.
PORTION = 6_000_000
STEP = np.uint64(0x9E3779B97F4A7C15)

COUNTS = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("since", pa.int32()), ("n", pa.int64())])


def slots(hashes: np.ndarray) -> np.ndarray:
    """The slot of each phrase by its combined hash."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def word_hashes(lang: str, words: list[bytes]) -> np.ndarray:
    seed = xxhash.xxh32_intdigest(lang)
    return np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in words), np.uint64, len(words))


def counted(lang: str, phrases: Iterable[bytes], since: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Rows of phrases with their counts, and the scan after which they were first counted."""
    texts = pa.array(phrases, pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_arrays(
        [pa.repeat(pa.scalar(lang, pa.string()), len(n)), texts, pa.array(since.astype(np.int32)),
         pa.array(n.astype(np.int64))], schema=COUNTS)


def distinct(columns: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct rows of columns of small whole numbers, and how often each occurs.

    As many columns as fit go into one number, as sorting plain numbers is fastest.
    """
    sizes = [int(c.max()) + 1 for c in columns]
    code, room, used = columns[0].astype(np.int64), sizes[0], 1
    while used < len(columns) and room * sizes[used] < 1 << 63:
        code = code * sizes[used] + columns[used]
        room *= sizes[used]
        used += 1
    if used < len(columns):
        values, number = np.unique(code, return_inverse=True)
        (number, *rest), n = distinct([number, *columns[used:]])
        code = values[number]
    else:
        code.sort()
        first = np.flatnonzero(np.diff(code, prepend=-1))
        code, n, rest = code[first], np.diff(first, append=len(code)), []
    made = []
    for size in sizes[used - 1:0:-1]:
        code, last = np.divmod(code, size)
        made.append(last)
    return [code, *made[::-1], *rest], n


class LanguageWords:
    """The words of one language's texts, with a full stop between pieces."""

    def __init__(self) -> None:
        self.parts, self.size = [b""], 0

    def add(self, text: str) -> None:
        self.parts.append(text.encode("utf-8", "surrogatepass").translate(PLAIN))
        self.size += len(self.parts[-1])

    def numbered(self) -> tuple[np.ndarray, list[bytes]]:
        """All words in order as numbers, and the word behind each number; 0 is the full stop."""
        run = b".".join([*self.parts, b""]).replace(b".", b" . ")
        words = pc.split_pattern(pa.array([run], pa.large_binary()), b" ").flatten()
        found = words.filter(pc.greater(pc.binary_length(words), 0)).dictionary_encode()
        return found.indices.to_numpy().astype(np.int64), found.dictionary.to_pylist()

    def counts(self, lang: str, reached: np.ndarray, scan: int, shards: int,
               longest: int) -> Iterator[pa.RecordBatch]:
        """Occurrences of all phrases that are due in this scan."""
        own, names = self.numbered()
        if scan <= shards:
            n = np.bincount(own, minlength=len(names))[1:]
            yield counted(lang, names[1:], np.zeros(len(n), np.int64), n)
        each = word_hashes(lang, names)[own]
        inside = own > 0
        known, hashes = np.where(inside, reached[slots(each)], 0), each
        whole = inside
        for length in range(2, longest + 1):
            # ``known`` has the scan after which the phrase one word shorter became frequent.
            since = np.maximum(known[:-1], known[1:])
            whole = whole[:-1] & inside[length - 1:]
            at = np.flatnonzero(whole & (known[:-1] > 0) & (known[1:] > 0) & (since >= scan - shards))
            if len(at):
                words, n = distinct([since[at], *(own[at + k] for k in range(length))])
                texts = [map(names.__getitem__, w.tolist()) for w in words[1:]]
                yield counted(lang, map(b" ".join, zip(*texts)), words[0], n)
            if length < longest:
                hashes = hashes[:-1] * STEP + each[length - 1:]
                known = np.where(whole, reached[slots(hashes)], 0)


def scanned(shard: DataFrame, reached: np.ndarray, scan: int, shards: int, longest: int) -> DataFrame:
    """Count the phrases due in this scan over one shard."""
    shared = shard.sparkSession.sparkContext.broadcast(reached)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs: dict[str, LanguageWords] = {}

        def finished(least: int) -> Iterator[pa.RecordBatch]:
            for lang in [k for k, v in langs.items() if v.size >= least]:
                yield from langs.pop(lang).counts(lang, shared.value, scan, shards, longest)

        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = langs.setdefault(lang, LanguageWords())
                words.add(text)
                if words.size >= PORTION:
                    yield from finished(PORTION)
        yield from finished(0)

    return shard.mapInArrow(count, "lang string, phrase string, since int, n long")


def slots_of(phrases: DataFrame) -> np.ndarray:
    """Whether each slot holds one of the phrases."""
    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for lang, phrase in zip(batch["lang"], batch["phrase"]):
                total = np.zeros(1, np.uint64)
                for own in word_hashes(lang, phrase.encode().split(b" ")):
                    total = total * STEP + own
                found.append(total)
            yield pd.DataFrame({"slot": slots(np.concatenate(found or [np.zeros(0, np.uint64)])) + 1})

    maps = (phrases.select("lang", "phrase").mapInPandas(places, "slot long")
            .groupBy(F.bitmap_bucket_number("slot").alias("block"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    found = np.zeros(1 << SLOT_BITS, bool)
    for row in maps:
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little").astype(bool)
        start = (row["block"] - 1) * len(bits)
        found[start:start + len(bits)] = bits[:len(found) - start]
    return found


def phrase_counts(docs: DataFrame, least: int, longest: int, shards: int) -> tuple[DataFrame, DataFrame]:
    """All frequent phrases (``lang``, ``phrase``, ``n``), and the words of each language (``lang``, ``n``)."""
    dealt = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_or_empty().alias("text"),
                        (F.monotonically_increasing_id() % shards).cast("int").alias("shard"))
    share_package(docs.sparkSession)
    folder = run_folder(docs.sparkSession, "phrase-shards")
    dealt.write.partitionBy("shard").parquet(folder)
    corpus = docs.sparkSession.read.schema(dealt.schema).parquet(folder)

    reached, scans, complete, scan = np.zeros(1 << SLOT_BITS, np.uint8), [], [], 0
    while scan < shards or reached.max() > scan - shards:
        scan += 1
        shard = corpus.where(F.col("shard") == (scan - 1) % shards).select("lang", "text")
        scans.append(stored(scanned(shard, reached, scan, shards, longest), "phrase-counts"))
        # Phrases first counted one cycle ago are complete. Of the others, counts far below the threshold
        # wait until then, which keeps the many rare phrases out of all but one shuffle.
        done = F.col("since") == scan - shards
        known = reduce(DataFrame.unionByName, scans[-shards:]).where(
            done | ((F.col("since") > scan - shards) & (F.col("n") >= -(-least // 8))))
        frequent = stored(known.groupBy("lang", "phrase").agg(
            F.sum("n").alias("n"), F.max("since").alias("since")).where(F.col("n") >= least), "frequent-phrases")
        complete.append(frequent.where(done).drop("since"))
        extensible = frequent.where(F.regexp_count("phrase", F.lit(" ")) < longest - 1)
        reached[slots_of(extensible) & (reached == 0)] = scan
    words = reduce(DataFrame.unionByName, scans[:shards]).where("since = 0").groupBy("lang")
    return reduce(DataFrame.unionByName, complete), words.agg(F.sum("n").alias("n"))


def parts_of(phrase: str, start: str, length: str) -> Column:
    return F.array_join(F.slice(phrase, F.expr(start), F.expr(length)), " ")


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, top: int = 2000,
                 inside: int = 80, shards: int = 3) -> DataFrame:
    """The phrases of each language whose words belong together most.

    Needs ``text`` and ``lang``; a null text is empty, a null language is ``und``. A to Z are
    lower-cased; phrases of two to ``longest`` words lie between punctuation marks and line breaks and
    occur at least ``least`` times. A phrase is as strong as its weakest cut: twice its own count
    over the sum of both parts' counts, in millionths. Phrases that mostly (``inside`` percent)
    occur within a longer one are left out.

    Returns the first ``top`` of each language: ``lang``, ``rank``, ``phrase``, ``a`` (its count),
    ``l`` and ``r`` (counts of the parts), ``n`` (words of the language) and ``score``.
    """
    frequent, words = phrase_counts(docs, least, longest, shards)
    split = frequent.withColumns({"w": F.split("phrase", " "), "a": F.col("n")}).withColumn("size", F.size("w"))
    phrases = split.where("size > 1").drop("n")

    ends = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k", F.explode(F.array(
            F.struct(F.lit(True).alias("first"), parts_of("w", "1", "k").alias("part")),
            F.struct(F.lit(False).alias("first"), parts_of("w", "k + 1", "size - k").alias("part")))).alias("end"))
    known = frequent.select("lang", F.col("phrase").alias("part"), "n")
    cuts = (ends.select("lang", "phrase", "a", "k", "end.*").join(known, ["lang", "part"])
            .groupBy("lang", "phrase", "a", "k")
            .agg(F.max(F.when(F.col("first"), F.col("n"))).alias("l"),
                 F.max(F.when(~F.col("first"), F.col("n"))).alias("r")))
    exact = "cast({} as decimal(20, 0))"
    score = F.expr(f"(2000000 * {exact.format('a')}) div ({exact.format('l')} + {exact.format('r')})")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    within = phrases.where("size > 2").withColumn(
        "length", F.explode(F.sequence(F.lit(2), F.col("size") - 1))).withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1))).groupBy(
        "lang", parts_of("w", "start", "length").alias("phrase")).agg(F.max("a").alias("longer"))
    mostly = F.expr(f"100 * {exact.format('longer')} >= {int(inside)} * {exact.format('a')}")
    left = weakest.join(within, ["lang", "phrase"], "left").where(~F.coalesce(mostly, F.lit(False)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases per language of the ``documents`` table."""
    return collocations(documents(spark, folder))
