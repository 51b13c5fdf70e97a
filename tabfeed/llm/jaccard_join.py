"""Documents that share most of their word shingles, by a grouped prefix join.

Two sets with a Jaccard similarity of at least t share a shingle within the first
(1 - t) part of both, in any common order; rare shingles come first, so few documents meet.
Documents with equal sets form one class, and classes with the same size and prefix one group.
Groups that meet under a shared shingle are filtered by size, position and a short bitmap of
their sets, then expanded. Long sets fill that bitmap and meet by chance more often as the table
grows, so pairs of classes pass a bitmap as wide as their sets before they are compared set by set.

In a tight cluster nearly every pair is similar. There, all are first compared with one hub;
afterwards only pairs that are not yet connected remain, and each set is compared with a few others
before the rest, so work stays near the cluster's size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabfeed.llm.common import documents, join_per_key, stored
from tabfeed.llm.components import components
from tabfeed.llm.shingles import WordHashes, shingle_set

#: Shingles known to be frequent; more of them only save work, they change no result.
FREQUENT = 200_000
#: Postings compared by one task.
BUCKET = 250_000
#: Bits of the bitmap; two sets differ in at least as many shingles as their bitmaps in bits.
BITS = 512
#: Classes that each one is compared with before all others it met.
FEW = 8


def bitmap(shingles: np.ndarray, bits: int = BITS) -> bytes:
    """For each of ``bits`` buckets of hashes, whether it holds an odd number of shingles."""
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def wide_bitmap(shingles: np.ndarray) -> bytes:
    """A bitmap with a bit or more for each shingle, its size a power of two."""
    return bitmap(shingles, max(BITS, 1 << len(shingles).bit_length()))


def least_apart(x: bytes, y: bytes) -> int:
    """How many shingles two sets don't share, at least, by their wide bitmaps."""
    short, long = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
    while len(long) > len(short):  # both halves together are the bitmap of half the size
        long = long[:len(long) // 2] ^ long[len(long) // 2:]
    return int(np.bitwise_count(short ^ long).sum())


def frequent_shingles(docs: DataFrame, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of shingles that many documents share, sorted, with their document counts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, some = WordHashes(fold=True), []
        for batch in batches:
            some += [shingle_set(hashes.of(t), length) for t in batch["text"]]
            if sum(map(len, some)) > 4_000_000:
                yield repeated(some)
                some = []
        yield repeated(some)

    def repeated(sets: list[np.ndarray]) -> pd.DataFrame:
        found, n = np.unique(np.concatenate(sets or [np.zeros(0, np.uint64)]), return_counts=True)
        return pd.DataFrame({"h": found[n > 3].view(np.int64), "n": n[n > 3]})

    top = (docs.select("text").mapInPandas(count, "h long, n long").groupBy("h").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "h").limit(FREQUENT).toPandas())
    hashes, n = top["h"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    order = np.argsort(hashes)
    return hashes[order], n[order]


def set_prefixes(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Per document: ``n`` shingles, a ``digest`` of the set, its ``prefix``, rarest first, and that one's ``head`` digest.

    ``marks`` and ``wide`` are the short and the wide bitmap of the set.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, length))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        common, counts = shared.value
        hashes = WordHashes(fold=True)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                own = shingle_set(hashes.of(text), length)
                rank = np.zeros(len(own), np.int64)
                if len(common) and len(own):
                    at = np.minimum(np.searchsorted(common, own), len(common) - 1)
                    rank = np.where(common[at] == own, counts[at], 0)
                first = np.argsort(rank, kind="stable")[:len(own) - -(-percent * len(own) // 100) + 1]
                prefix = own[first].view(np.int64) if len(own) else np.zeros(0, np.int64)
                digest, head = (blake2b(s.tobytes(), digest_size=16).digest() for s in (own, prefix))
                rows.append((len(own), digest, head, prefix, bitmap(own), wide_bitmap(own)))
            n, digest, head, prefix, marks, wide = zip(*rows) if rows else ((), (), (), (), (), ())
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n": n, "digest": digest,
                                "head": head, "prefix": prefix, "marks": marks, "wide": wide})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        read, "doc_id long, n long, digest binary, head binary, prefix array<long>, marks binary, wide binary")


def usual_label(run: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Whether each row has the most frequent label of its run."""
    order = np.lexsort([label, run])
    new = np.concatenate([[True], (np.diff(run[order]) != 0) | (np.diff(label[order]) != 0)])
    kind = np.empty(len(run), np.int64)
    kind[order] = np.cumsum(new) - 1
    size, first = np.bincount(kind), order[new]
    best = np.lexsort([-size, run[first]])
    best = best[np.concatenate([[True], np.diff(run[first][best]) != 0])]
    return np.isin(kind, best)


def different_pairs(run: np.ndarray, label: np.ndarray, start: np.ndarray, stop: np.ndarray,
                    most: int = 200_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows ``i`` and ``j`` with ``start[i] <= j < stop[i]`` and different labels.

    Rows with the usual label of their run never start a pair, so a large connected cluster costs
    nothing on its own. About ``most`` pairs are formed at a time.
    """
    if not len(run):
        return
    usual = usual_label(run, label)
    others = np.flatnonzero(~usual)
    before = np.concatenate([[0], np.cumsum(stop[others] - start[others])])
    at = 0
    while at < len(others):
        end = max(at + 1, int(np.searchsorted(before, before[at] + most, "right")) - 1)
        k = np.repeat(np.arange(at, end), np.diff(before[at:end + 1]))
        i, j = others[k], start[others[k]] + np.arange(len(k)) - (before[k] - before[at])
        keep = (label[i] != label[j]) & (usual[j] | (i < j))
        yield i[keep], j[keep]
        at = end


def first_of_each(run: np.ndarray, stop: np.ndarray, fits: Callable[[np.ndarray, np.ndarray], np.ndarray],
                  ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The first row of each run with the later ones that fit it; then so on with the others."""
    rest = np.arange(len(run))
    while len(rest):
        first = np.concatenate([[True], run[rest[1:]] != run[rest[:-1]]])
        hub = rest[first][np.cumsum(first) - 1]
        k = np.flatnonzero(~first & (rest < stop[hub]))
        k = k[fits(hub[k], rest[k])]
        yield hub[k], rest[k]
        first[k] = True
        rest = rest[~first]


def meeting_pairs(postings: DataFrame, groups: DataFrame, percent: int, hubs: bool) -> DataFrame:
    """Pairs of groups that meet under a shingle and may be similar by size and position.

    ``postings`` has ``h``, ``at`` (position) and ``id``; ``groups`` has per ``id`` the size ``n`` of its
    sets, a ``label`` and, as ``marks``, the bitmap of a group of one set (null for others, which then
    pass that filter). With ``hubs`` each group only meets the first one it fits under each shingle;
    else all that have other labels.
    """
    buckets = max(1, -(-postings.count() // BUCKET))

    def meet(rows: pa.Table) -> pa.Table:
        h, n, at, ids, label = (rows[c].to_numpy() for c in ("h", "n", "at", "id", "label"))
        order = np.lexsort([ids, n, h])
        h, n, at, ids, label = h[order], n[order], at[order], ids[order], label[order]
        left = n - at  # shingles from this one on
        one = rows["marks"].is_valid().to_numpy()[order]
        filled = rows["marks"].fill_null(bytes(BITS // 8)).cast(pa.binary(BITS // 8)).combine_chunks()
        marks = np.frombuffer(filled.buffers()[1], np.uint64).reshape(-1, BITS // 64)[filled.offset:][order]
        run = np.cumsum(np.concatenate([[0], h[1:] != h[:-1]]))  # rows with the same shingle
        # Rows from here on have another shingle or are too large to be similar.
        place = run * (1 << 40)
        stop = np.searchsorted(place + n, place + n * 100 // percent, "right")
        start = np.searchsorted(place + n, place - -n * percent // 100, "left")

        def fits(i: np.ndarray, j: np.ndarray) -> np.ndarray:
            both = n[i] + n[j]
            # 100 * common >= percent * (a + b - common)
            good = (100 + percent) * np.minimum(left[i], left[j]) >= percent * both
            # Similar sets differ in at most this share of all their shingles.
            k = np.flatnonzero(good & one[i] & one[j])
            apart = np.bitwise_count(marks[i[k]] ^ marks[j[k]]).sum(1, dtype=np.int64)
            good[k] = apart * (100 + percent) <= (100 - percent) * both[k]
            return good

        found = []
        for i, j in first_of_each(run, stop, fits) if hubs else different_pairs(run, label, start, stop):
            good = slice(None) if hubs else fits(i, j)
            found.append(np.stack([ids[i[good]], ids[j[good]]]))
        a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)}).group_by(["a", "b"]).aggregate([])

    return (postings.join(groups, "id").groupBy(F.pmod(F.xxhash64("h"), F.lit(buckets)))
            .applyInArrow(meet, "a long, b long").distinct())


def close_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose wide bitmaps leave room for a similarity of ``percent``.

    ``sets`` has ``doc_id``, ``n`` and ``wide``. A pair stays if any rows with its two ids fit.
    """
    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            apart = np.array([least_apart(x, y) for x, y in zip(batch["wide_a"], batch["wide_b"])], np.int64)
            yield batch.loc[apart * (100 + percent) <= (100 - percent) * batch["n"], ["a", "b"]]

    a, b = (sets.select(F.col("doc_id").alias(c), F.col("n").alias(f"n_{c}"), F.col("wide").alias(f"wide_{c}"))
            for c in "ab")
    both = pairs.join(a, "a").join(b, "b").select("a", "b", (F.col("n_a") + F.col("n_b")).alias("n"), "wide_a", "wide_b")
    return both.mapInPandas(fit, "a long, b long").distinct()


def unconnected(pairs: DataFrame, found: DataFrame) -> DataFrame:
    """The pairs that lie in different components; an id that ``found`` lacks is one of its own."""
    for end in "ab":
        own = found.select(F.col("id").alias(end), F.col("component").alias(f"component_{end}"))
        pairs = pairs.join(own, end, "left").withColumn(f"component_{end}", F.coalesce(f"component_{end}", end))
    return pairs.where("component_a != component_b").select("a", "b")


def packed(shingles: np.ndarray) -> bytes:
    """The upper 48 bits of each sorted hash as differences, equal bytes of all together.

    That takes five bytes a shingle. Two different ones of a pair of sets look equal about once in
    10^8 pairs of a thousand shingles each.
    """
    steps = np.diff(shingles >> np.uint64(16), prepend=np.uint64(0)).astype("<u8")
    return steps.view(np.uint8).reshape(-1, 8)[:, :6].T.tobytes()


def unpacked(steps: bytes) -> np.ndarray:
    wide = np.zeros((len(steps) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(steps, np.uint8).reshape(6, -1).T
    return np.cumsum(wide.view("<u8").ravel(), dtype=np.uint64)


def similar(pairs: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs whose shingle sets have a similarity of at least ``percent``."""
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes(fold=True)
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "own": [
                packed(shingle_set(hashes.of(t), length)) for t in batch["text"]]})

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["set_a"], batch["set_b"]):
                x, y = unpacked(x), unpacked(y)
                both = np.intersect1d(x, y, assume_unique=True).size
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.loc[np.array(keep, bool), ["a", "b"]]

    named = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    own = stored(docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(named, "id")
                 .mapInPandas(sets, "id long, own binary"), "shingle-sets")
    both = (pairs.join(own.select(F.col("id").alias("a"), F.col("own").alias("set_a")), "a")
            .join(own.select(F.col("id").alias("b"), F.col("own").alias("set_b")), "b"))
    return both.mapInPandas(verify, "a long, b long")


def near_copies(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of ``length``-word shingles are ``percent`` similar or more.

    Needs ``doc_id`` and ``text``. Words are split at white space and A to Z lower-cased. Returns
    per input row ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    reachable by links. A text shorter than a shingle is one shingle; a null or empty text has
    none and is linked with nothing, nor is a row without ``doc_id``.
    """
    sets = stored(set_prefixes(docs, length, percent).withColumn("row", F.monotonically_increasing_id()),
                  "shingle-prefixes")
    usable = sets.where("n > 0 AND doc_id IS NOT NULL")
    classes = stored(usable.groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.min(F.struct("doc_id", "row")).alias("first"), F.count(F.lit(1)).alias("members"),
        F.first("n").alias("n"), F.first("head").alias("head"),
        F.first("marks").alias("marks")), "shingle-classes")
    # Classes with the same size and prefix meet other groups as one.
    groups = stored(classes.groupBy("n", "head").agg(
        F.min("id").alias("group"), F.min("first")["row"].alias("row"), F.collect_set("id").alias("ids"),
        F.when(F.count(F.lit(1)) == 1, F.first("marks")).alias("marks")), "prefix-groups")
    members = groups.select("group", F.explode("ids").alias("id"))
    sizes = groups.select(F.col("group").alias("id"), "n", "marks")
    # One row stands for each group. Most rows do, so the few others are taken out, and prefixes stay
    # where they are. Most of their shingles occur in no other group and are dropped where the
    # postings of a shingle first come together.
    spare = stored(usable.select("row").join(groups.select("row"), "row", "left_anti"), "spare-rows")
    prefixes = usable.join(spare, "row", "left_anti").withColumnRenamed("doc_id", "id")
    postings = prefixes.select("id", F.posexplode("prefix").alias("at", "h"))
    postings = stored(postings.withColumn("_groups", F.count(F.lit(1)).over(Window.partitionBy("h")))
                      .where("_groups > 1").drop("_groups"), "postings")

    def expanded(pairs: DataFrame) -> DataFrame:
        """Pairs of classes from pairs of groups, each once."""
        left = pairs.join(members.select(F.col("group").alias("a"), F.col("id").alias("x")), "a")
        both = left.join(members.select(F.col("group").alias("b"), F.col("id").alias("y")), "b")
        return both.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))

    within = members.where("id != group").select(F.col("group").alias("a"), F.col("id").alias("b"))
    pairs = stored(expanded(meeting_pairs(
        postings, sizes.withColumn("label", F.col("id")), percent, True)).unionByName(within), "pairs")
    close = stored(close_pairs(pairs, sets, percent), "close-pairs")
    links = stored(similar(close, docs, length, percent), "similar-pairs")
    found = stored(components(links), "components")
    # The rest: classes that met but are not connected yet. A group whose members lie in several
    # components counts as different from all others.
    placed = stored(members.join(found, "id", "left").withColumn(
        "component", F.coalesce("component", "id")), "group-components")
    label = placed.groupBy(F.col("group").alias("id")).agg(F.when(
        F.min("component") == F.max("component"), F.min("component")).alias("known"))
    relabelled = sizes.join(label, "id").withColumn("label", F.coalesce("known", -1 - F.col("id"))).drop("known")
    apart = placed.alias("x").join(placed.alias("y"), "group").where(
        "x.id < y.id AND x.component != y.component").select(
        F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    more = expanded(meeting_pairs(postings, relabelled, percent, False)).unionByName(apart)
    turn = F.row_number().over(Window.partitionBy("b").orderBy("a"))
    more = stored(more.join(pairs, ["a", "b"], "left_anti").withColumn("turn", turn), "pairs")
    # A few links for each class connect most of a cluster; only what they leave apart needs the others.
    for some in (more.where(F.col("turn") <= FEW), more.where(F.col("turn") > FEW)):
        close = stored(close_pairs(unconnected(some, found), sets, percent), "close-pairs")
        if not close.isEmpty():
            links = found.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(
                similar(close, docs, length, percent))
            found = stored(components(links), "components")
    labelled = stored(classes.join(found, "id", "left").select(
        "digest", "members", F.coalesce("component", "id").alias("component_id")), "class-components")
    linked = join_per_key(usable.drop("row", "head", "prefix", "marks", "wide"), labelled, ["digest"], "members")
    others = sets.where("n = 0 OR doc_id IS NULL").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", F.col("n").alias("n_shingles"), "component_id"]
    return linked.select(*columns).unionByName(others.select(*columns))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, with all its columns.

    Needs distinct ``doc_id`` values; a row without one always stays.
    """
    dropped = near_copies(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies in the ``documents`` table: four-word shingles, similarity 0.85 or more."""
    return near_copies(documents(spark, folder), length=4, percent=85)
