"""Packing tokenised documents into sequences of fixed length, improved by local search.

Documents are encoded where they lie. Their pieces are dealt into groups of bounded size, and each
group is packed on its own: best fit first, then exchanges between underfull sequences that empty
the emptiest ones. More data means more groups, each of which wastes less than a sequence or so.
The token ids, which take as much room as the texts, move only once, with their pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfeed.llm.common import documents, share_package, text_or_empty
from tabfeed.llm.tokens import word_encoder

PIECES = "doc_id long, piece int, start long, length long, ids array<int>"
#: On their way to a group, ids are bytes: two each where the vocabulary allows, else four.
MOVED = PIECES.replace("array<int>", "binary")
#: Token ids that a task gathers before it passes them on.
PORTION = 500_000
#: Documents packed together by one task, and characters of text where those are long.
GROUP, GROUP_CHARS = 10_000, 50_000_000


def token_pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """Cut each document's ids, closed by ``end_id``, into pieces of at most ``length``."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer)
        end = np.array([end_id], "<u4")
        kind = "<u2" if max(len(encoder.ends) - 1, end_id) < 1 << 16 else "<u4"
        for batch in batches:
            rows, size = [], 0
            for doc_id, ids in zip(batch["doc_id"], encoder.encode(batch["text"])):
                ids = np.concatenate([ids, end])
                for piece, at in enumerate(range(0, len(ids), length)):
                    part = ids[at:at + length]
                    rows.append((doc_id, piece, at, len(part), part.astype(kind).tobytes()))
                    size += len(part)
                    if size >= PORTION:
                        yield table(rows)
                        rows, size = [], 0
            yield table(rows)

    def table(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"]).astype({"doc_id": "Int64"})

    return (docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
            .mapInPandas(cut, MOVED))


def id_lists(moved: pa.ChunkedArray, lengths: np.ndarray) -> pa.Array:
    """The ids of each piece as a list of numbers, from their bytes."""
    data = b"".join(moved.to_pylist())
    ids = np.frombuffer(data, f"<u{len(data) // max(1, int(lengths.sum()))}" if data else "<u4").astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(ids))


def best_fit(lengths: Sequence[int], size: int) -> list[list[int]]:
    """Bins of item numbers: longest items first, each into the fullest bin that takes it."""
    bins: list[list[int]] = []
    by_gap: list[list[int]] = [[] for _ in range(size + 1)]
    gaps = 0  # bit g is set when some bin has exactly g free places
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        n = lengths[item]
        rest = gaps >> n
        if rest:
            gap = n + (rest & -rest).bit_length() - 1
            at = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps &= ~(1 << gap)
        else:
            gap, at = size, len(bins)
            bins.append([])
        bins[at].append(item)
        if gap > n:
            by_gap[gap - n].append(at)
            gaps |= 1 << (gap - n)
    return bins


def best_exchange(lengths: np.ndarray, where: np.ndarray, fill: np.ndarray, size: int,
                  donor: int) -> tuple[list[int], int, int] | None:
    """The exchange that takes most out of ``donor`` and raises the sum of squared fills.

    Returns the donor's items to give, the item to take back (-1: none, a plain move) and the
    receiving bin. One or two given items may be exchanged for one.
    """
    own = np.flatnonzero(where == donor)
    others = np.flatnonzero((where != donor) & (fill[where] < size))
    open_bins = np.flatnonzero((fill > 0) & (fill < size))
    open_bins = open_bins[open_bins != donor]
    if not len(own) or not len(open_bins):
        return None
    gives = [([i], int(lengths[i])) for i in own]
    gives += [([i, j], int(lengths[i] + lengths[j])) for k, i in enumerate(own) for j in own[:k]]
    # A move is an exchange for an item of length 0.
    back = np.concatenate([np.full(len(open_bins), -1), others])
    to = np.concatenate([open_bins, where[others]])
    back_length = np.where(back >= 0, lengths[back], 0)
    best, found = 0, None
    for items, n in gives:
        gain = n - back_length
        squared = gain * (fill[to] - fill[donor] + gain)
        fits = (gain > 0) & (fill[to] + gain <= size) & (squared > 0)
        if len(items) == 2:
            fits &= back >= 0
        if fits.any():
            k = int(np.argmax(np.where(fits, squared, 0)))
            if squared[k] > best:
                best, found = int(squared[k]), (items, int(back[k]), int(to[k]))
    return found


def local_search(lengths: Sequence[int], bins: list[list[int]], size: int,
                 sweeps: int = 3) -> list[list[int]]:
    """Empty bins by exchanges between underfull ones, until none helps or none can be spared.

    After ``sweeps`` turns over all underfull bins in which none became empty, the search ends.
    """
    lengths = np.asarray(lengths, np.int64)
    where = np.empty(len(lengths), np.int64)
    for at, items in enumerate(bins):
        where[items] = at
    fill = np.bincount(where, lengths, len(bins)).astype(np.int64)
    least = -(-int(lengths.sum()) // size)
    tried: set[int] = set()
    changed = False
    while np.count_nonzero(fill) > least:
        left = [b for b in np.flatnonzero((fill > 0) & (fill < size)) if b not in tried]
        if not left:
            sweeps -= 1
            if not changed or sweeps <= 0:
                break
            changed = False
            tried.clear()
            continue
        donor = min(left, key=lambda b: fill[b])
        while fill[donor] and (found := best_exchange(lengths, where, fill, size, donor)):
            items, back, to = found
            where[items] = to
            if back >= 0:
                where[back] = donor
            fill = np.bincount(where, lengths, len(bins)).astype(np.int64)
            changed = True
        if fill[donor]:
            tried.add(donor)
    order = np.argsort(where, kind="stable")
    return [b.tolist() for b in np.split(order, np.flatnonzero(np.diff(where[order])) + 1)]


def packed_group(pieces: pd.DataFrame, size: int) -> pd.DataFrame:
    """Add ``bin`` and ``offset`` to the pieces of one group."""
    lengths = pieces["length"].tolist()
    bins = local_search(lengths, best_fit(lengths, size), size)
    number, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for at, items in enumerate(bins):
        number[items] = at
        offset[items] = np.cumsum([0] + [lengths[i] for i in items[:-1]])
    return pieces.assign(bin=number, offset=offset)


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all documents into few sequences of at most ``length`` tokens.

    ``tokenizer`` is a tokenizer file of the ``tokenizers`` library that splits at white space;
    each document ends with ``end_id``, so an empty or null text still takes one place. Only
    longer documents are cut; the last piece may be shorter. Returns one row per piece:
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids`` (its token ids), ``sequence_id`` and
    ``offset``. Repeated rows are packed once each.
    """
    share_package(docs.sparkSession)
    rows, chars = docs.agg(F.count(F.lit(1)), F.sum(F.length("text"))).first()
    groups = max(1, -(-rows // GROUP), -(-(chars or 0) // GROUP_CHARS))
    size = length  # for the closure below

    def solve(key: tuple, group: pa.Table) -> pa.Table:
        lengths = group["length"].to_pandas()
        full = lengths == size
        # A full piece is a sequence of its own, with a negative number.
        places = pd.DataFrame({"length": lengths, "bin": full.cumsum() - 1, "offset": 0})
        if not full.all():
            places.loc[~full, ["bin", "offset"]] = packed_group(places[~full], size)[["bin", "offset"]]
        number = places["bin"] * groups + key[0].as_py()
        group = group.set_column(group.column_names.index("ids"), "ids", id_lists(group["ids"], lengths.to_numpy()))
        return group.drop_columns(["_group"]).append_column(
            "sequence_id", pa.array(number.where(~full, -1 - number), pa.int64())).append_column(
            "offset", pa.array(places["offset"], pa.int64()))

    dealt = token_pieces(docs, tokenizer, length, end_id).withColumn(
        "_group", F.monotonically_increasing_id() % groups)
    return dealt.groupBy("_group").applyInArrow(solve, PIECES + ", sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Pack the ``documents`` table into sequences of 2,048 tokens.

    Instead of its ids, each piece has ``ids_crc32``, of them as little-endian 32-bit numbers.
    The tokenizer defaults to ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["ids"] = [crc32(np.asarray(ids, "<i4").tobytes()) for ids in batch["ids"]]
            yield batch.rename(columns={"ids": "ids_crc32"}).astype({"doc_id": "Int64"})

    return pack(documents(spark, folder), path).mapInPandas(
        digest, PIECES.replace("ids array<int>", "ids_crc32 long") + ", sequence_id long, offset long")
