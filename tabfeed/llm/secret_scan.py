"""Secrets in texts: strings of known forms, and strings that nothing around them explains.

A string near a word such as "key" or "credential" is compressed twice: with the text around it,
and that text alone, both on top of a dictionary of the identifiers that the corpus uses in such
places. The difference is what the string itself adds. Names and paths repeat what is known and add
little; a random key can't be compressed, so it adds about as much as it holds.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfeed.llm.common import documents, stored, text_or_empty

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Kinds of finds, in the order in which those with one start are listed.
KINDS = ("assign", "access", "hex", "novel")

#: Words that make their surroundings sensitive, and the strings looked at there.
SENSITIVE = re.compile(r"pass|pwd|secret|token|key|cred|auth|private|bearer|login", re.I | re.A)
STRING = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
MIXED = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])")
#: Characters after a sensitive word in which a string must start, and those kept on both sides of it.
REACH, AROUND = 64, 160
PART = re.compile(r"[A-Za-z][a-z]{2,}(?:[A-Z][a-z]{2,}|[_-][a-z]{2,})*|[A-Z]{3,}")

SPANS = "array<struct<kind: string, start: long, end: long, novelty: double>>"
SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("novelty", pa.float64())])
OPEN = pa.struct([("start", pa.int64()), ("before", pa.string()), ("string", pa.string()), ("after", pa.string())])


def known_forms(text: str) -> list[tuple[str, int, int]]:
    """Spans of assignments to secrets, access keys and long hexadecimal numbers."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def open_strings(text: str, known: list[tuple[str, int, int]]) -> list[dict]:
    """Strings in sensitive places that have no known form, with the text around them."""
    found, last = [], 0
    taken = sorted(span[1:] for span in known)
    for word in SENSITIVE.finditer(text):
        for start in (m.start() for m in STRING.finditer(text, max(word.end(), last), word.end() + REACH)):
            if start < last:
                continue
            last = STRING.match(text, start).end()
            own = text[start:last]
            if MIXED.match(own) and not any(a < last and start < b for a, b in taken):
                found.append({"start": start, "before": text[max(0, start - AROUND):start], "string": own,
                              "after": text[last:last + AROUND]})
    return found


def identifier_dictionary(strings: DataFrame, size: int) -> bytes:
    """Names used in sensitive places of five texts or more, up to ``size`` bytes, the commonest last."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = Counter(part for own in batch.column(0).to_pylist() for part in {
                part for s in own for part in PART.findall(f"{s['before']} {s['string']} {s['after']}")})
            yield pa.RecordBatch.from_pydict({"part": pa.array(n.keys(), pa.string()), "n": pa.array(n.values(), pa.int64())})

    # A part has three bytes or more and a space, so no further rows can fit.
    top = (strings.select("open").where("size(open) > 0").mapInArrow(parts, "part string, n long")
           .groupBy("part").agg(F.sum("n").alias("n")).where("n >= 5")
           .orderBy(F.desc("n"), "part").limit(size // 4).collect())
    text = " ".join(row["part"] for row in top)[:size]
    return " ".join(reversed(text.split(" "))).encode()


class Novelty:
    """Measures what a string adds to its surroundings, in compressed bytes per character."""

    def __init__(self, dictionary: bytes):
        # A raw dictionary needs eight bytes at least.
        known = zstandard.ZstdCompressionDict(dictionary.rjust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compress = zstandard.ZstdCompressor(level=19, dict_data=known, write_content_size=False).compress

    def __call__(self, before: str, string: str, after: str) -> float:
        around = (after + "\n" + before).encode("utf-8", "surrogatepass")
        return (len(self.compress(around + string.encode())) - len(self.compress(around))) / len(string)


def find_secrets(docs: DataFrame, novelty: float = 0.75, dictionary_size: int = 32_768) -> DataFrame:
    """Find secrets in every whole text.

    Needs ``doc_id`` and ``text``; a null text is empty. Returns per input row ``doc_id`` and
    ``secrets``, sorted by ``start``: ``kind`` (``assign``, ``access``, ``hex`` or ``novel``), ``start``
    and ``end`` (code points, end exclusive) and, for ``novel`` ones, ``novelty``: the compressed
    bytes per character that the string adds, at least the parameter of that name. The identifier
    dictionary has at most ``dictionary_size`` bytes.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, others = [], []
            for text in batch.column(1).to_pylist():
                own = known_forms(text)
                others.append(open_strings(text, own))
                known.append([{"kind": k, "start": a, "end": b, "novelty": None} for k, a, b in own])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "known": pa.array(known, pa.list_(SPAN)),
                "open": pa.array(others, pa.list_(OPEN))})

    found = stored(docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(
        scan, f"doc_id long, known {SPANS}, "
              "open array<struct<start: long, before: string, string: string, after: string>>"), "secret-spans")
    dictionary = identifier_dictionary(found, dictionary_size)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        added = Novelty(dictionary)
        for batch in batches:
            made = []
            for known, others in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                for s in others:
                    bytes_each = added(s["before"], s["string"], s["after"])
                    if bytes_each >= novelty:
                        known.append({"kind": "novel", "start": s["start"], "end": s["start"] + len(s["string"]),
                                      "novelty": bytes_each})
                made.append(sorted(known, key=lambda s: (s["start"], KINDS.index(s["kind"]))))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "secrets": pa.array(made, pa.list_(SPAN))})

    return found.mapInArrow(judge, f"doc_id long, secrets {SPANS}")


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of secrets by known form in ``documents``, and where all secrets stand."""
    found = find_secrets(documents(spark, folder))
    counts = [F.expr(f"cast(size(filter(secrets, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")
              for kind in KINDS]
    known = F.filter("secrets", lambda s: s["kind"] != "novel")
    return found.select("doc_id", *counts[:3], F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"), counts[3])
