"""Mixing sources to target weights by repeating and thinning whole documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfeed.llm.common import WORD, documents, join_per_key, numbered, stored, text_or_empty

def word_count(text: Column) -> Column:
    """Number of words of a text."""
    return F.regexp_count(text, F.lit(WORD)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   most: float) -> DataFrame:
    """Words that the mix wants of each source.

    ``sizes`` has one row per source: ``no_source``, ``source_name``, ``source_size``,
    ``n_docs``. The sources take ``weights`` in turn, in code point order with null last, and
    share ``share`` times all words by weight. A target stops at ``most`` times its source's
    size; what is left over is shared by the others in the same way. Adds ``target`` and
    ``rate``, the copies wanted per document.
    """
    placed = numbered(sizes, [F.col("no_source"), F.col("source_name")], "place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("place") % len(weights) + 1).cast("int"))
    placed = placed.withColumns({"weight": weight, "limit": F.col("source_size") * float(most)})
    total = share * (placed.agg(F.sum("source_size")).first()[0] or 0)
    # Raise the words per unit of weight until no further source reaches its limit.
    level, full = 0.0, -1
    while True:
        capped = F.col("limit") <= F.col("weight") * F.lit(level)
        now, taken, free = placed.agg(
            F.count_if(capped), F.sum(F.when(capped, F.col("limit"))),
            F.sum(F.when(~capped, F.col("weight")))).first()
        if now == full or not free:
            break
        full, level = now, (total - (taken or 0.0)) / free
    target = F.least(F.col("limit"), F.col("weight") * F.lit(level))
    if not free:
        target = F.col("limit")
    return placed.select("no_source", "source_name", "source_size", "n_docs", target.alias("target"),
                         F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0)).alias("rate"))


def copies(seed: Column, rate: str = "rate") -> Column:
    """How often a document is taken: its ``rate`` rounded down, plus one by a draw on the rest.

    The draw hashes the seed and ``doc_id``, so reruns agree whatever the partitioning.
    """
    draw = F.pmod(F.xxhash64(seed, F.col("doc_id")), F.lit(1 << 32)) / float(1 << 32)
    whole = F.floor(rate)
    return whole + (draw < F.col(rate) - whole).cast("int")


def sized(docs: DataFrame) -> DataFrame:
    """One light row per document: id, source and ``size`` in words.

    Null sources form one source of their own; a flag keeps it apart from the empty name.
    """
    return docs.select("doc_id", F.col("source").isNull().alias("no_source"),
                       F.coalesce("source", F.lit("")).alias("source_name"),
                       word_count(text_or_empty()).alias("size"))


def source_rates(light: DataFrame, weights: Sequence[float], share: float, most: float,
                 seeds: Sequence[int]) -> DataFrame:
    """``source_targets`` of documents reduced by ``sized``, as a stored table, with a ``seed`` each.

    A source of few or uneven documents can miss its target by chance. So all ``seeds`` are tried in
    one pass, and each source takes the one that brings it nearest.
    """
    keys = ["no_source", "source_name"]
    sizes = light.groupBy(*keys).agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    rates = stored(source_targets(sizes, weights, share, most), "source-rates")
    tried = join_per_key(light, rates, keys, "n_docs").groupBy(*keys).agg(F.array(*[
        F.sum(F.col("size") * copies(F.lit(seed))) for seed in seeds]).alias("taken"))
    options = F.array(*[F.struct(F.abs(F.col("taken")[i] - F.col("target")).alias("off"), F.lit(seed).alias("seed"))
                        for i, seed in enumerate(seeds)])
    return stored(rates.join(tried, keys).withColumn("seed", F.array_min(options)["seed"]).drop("taken"),
                  "source-seeds")


def mix_plan(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
             most: float = 2.0, seeds: Sequence[int] = tuple(range(32))) -> DataFrame:
    """What the mix takes of every document.

    Needs ``doc_id``, ``text`` and ``source``; a null text has no words, a null source counts as
    a source. Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken``
    (words, repeats counted), one row per input row. Rows repeating a ``doc_id`` are drawn alike.
    """
    light = stored(sized(docs), "document-sizes")
    rates = source_rates(light, weights, share, most, seeds)
    joined = join_per_key(light, rates, ["no_source", "source_name"], "n_docs")
    return joined.withColumn("copies", copies(F.col("seed"))).select(
        "doc_id", "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).cast("bigint").alias("taken"))


def mixed(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
          most: float = 2.0, seeds: Sequence[int] = tuple(range(32))) -> DataFrame:
    """The mix itself: the columns of ``docs``, each document as often as it is taken."""
    rates = source_rates(stored(sized(docs), "document-sizes"), weights, share, most, seeds)
    keyed = docs.select("doc_id", F.col("source").isNull().alias("no_source"),
                        F.coalesce("source", F.lit("")).alias("source_name"), F.struct("*").alias("document"))
    joined = join_per_key(keyed, rates, ["no_source", "source_name"], "n_docs")
    times = F.array_repeat(F.lit(0), copies(F.col("seed")).cast("int"))
    return joined.withColumn("copy", F.explode(times)).select("document.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of the ``documents`` table at weights 3, 1, 2 and 150% of its words."""
    return mix_plan(documents(spark, folder))
