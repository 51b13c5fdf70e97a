"""Document fingerprints that reveal which paragraphs differ between two versions.

A fingerprint is an invertible Bloom lookup table: each paragraph's digest is added into one cell
of each of three parts. Subtracting two tables cancels what the versions share; cells that then
hold a single digest give it away, and taking it out of its other cells uncovers more. Where that
ends early, the digests are dealt over many tables instead, until all differences are recovered.
Everything runs in the JVM, with work in proportion to the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfeed.llm.common import documents, numbered, stored, text_or_empty

#: A paragraph runs to a full stop or line break after 80 characters, or has 400 characters.
PARAGRAPH = r"(?s).{80,399}?[.!?\n]|.{1,400}"
#: A table has three parts of eight cells; bits 0-2, 3-5 and 6-8 of a digest name its cells.
CELLS = 24
#: Turns of peeling before a table counts as failed, and digests per table when dealt out.
TURNS, PER_TABLE = 6, 6

#: Where cell ``i`` would hold digest ``d``.
HOLDS = "(shiftright({d}, 3 * (i div 8)) & 7) = i % 8"
CHECK = "(xxhash64({d}) & 2147483647)"
#: Cells as (number of digests, their sum, sum of their checks).
TABLE = f"""transform(sequence(0, {CELLS - 1}), i -> aggregate({{digests}},
    named_struct('n', 0L, 's', 0L, 'c', 0L),
    (t, d) -> if({HOLDS.format(d='d')},
        named_struct('n', t.n + 1L, 's', t.s + d, 'c', t.c + {CHECK.format(d='d')}), t)))"""
MINUS = "zip_with({a}, {b}, (x, y) -> named_struct('n', x.n - y.n, 's', x.s - y.s, 'c', x.c - y.c))"
#: Recovered digests: how many more times the first version has each (negative: the second).
FOUND = "array<struct<d:bigint,n:bigint>>"
#: Digests found in cells that hold one digest only (any number of times), with that number.
SINGLE = f"""array_distinct(transform(filter(t.cells, x -> x.n != 0 AND x.s % x.n = 0
        AND {CHECK.format(d='(x.s div x.n)')} * x.n = x.c),
    x -> named_struct('d', x.s div x.n, 'n', x.n)))"""
PEELED = f"""aggregate(sequence(1, {TURNS}),
    named_struct('cells', {{cells}}, 'found', CAST(array() AS {FOUND}), 'single', {SINGLE.replace('t.cells', '{cells}')}),
    (t, turn) -> if(size(t.single) = 0, t, transform(array(named_struct(
        'cells', transform(t.cells, (x, i) -> aggregate(t.single, x, (y, p) -> if({HOLDS.format(d='p.d')},
            named_struct('n', y.n - p.n, 's', y.s - p.n * p.d, 'c', y.c - p.n * {CHECK.format(d='p.d')}), y))),
        'found', CAST(concat(t.found, t.single) AS {FOUND}))),
        t -> named_struct('cells', t.cells, 'found', t.found, 'single', {SINGLE}))[0]),
    t -> if(forall(t.cells, x -> x.n = 0 AND x.s = 0 AND x.c = 0), t.found, NULL))"""


def digests(text: Column) -> Column:
    """A 40-bit digest per paragraph; an empty text has none."""
    return F.transform(F.regexp_extract_all(text, F.lit(PARAGRAPH), F.lit(0)),
                       lambda p: F.xxhash64(p).bitwiseAND((1 << 40) - 1))


def fingerprint(name: str) -> Column:
    """The table of a column of digests, as text."""
    return F.expr(f"""array_join(transform({TABLE.format(digests=name)},
        x -> concat_ws('.', hex(x.n), hex(x.s), hex(x.c))), ' ')""")


def differences(pairs: DataFrame) -> DataFrame:
    """Which paragraphs differ between two versions, recovered from their tables.

    ``pairs`` has ``id``, and the digests ``a`` and ``b``. Returns ``id`` and ``found``: each
    differing digest ``d`` with ``n``, how many more times ``a`` has it than ``b``. A failed
    table is dealt out over more, by further bits of the digests, so no pair stays undecided.
    """
    def decoded(rows: DataFrame) -> DataFrame:
        # One generated row keeps the table from being computed anew wherever it is used.
        cells = MINUS.format(a=TABLE.format(digests="a"), b=TABLE.format(digests="b"))
        return (rows.withColumn("cells", F.explode(F.array(F.expr(cells))))
                .withColumn("found", F.expr(PEELED.format(cells="cells"))).drop("cells"))

    tried = stored(decoded(pairs.withColumn("tables", F.lit(1).cast("long"))), "differences")
    done = tried.where("found IS NOT NULL").select("id", "found")
    while not (failed := tried.where("found IS NULL")).isEmpty():
        more = F.greatest(F.col("tables") * 4, F.ceil((F.size("a") + F.size("b")) / PER_TABLE))
        sided = failed.select("id", more.alias("tables"), F.explode(F.concat(
            F.transform("a", lambda d: F.struct(d.alias("d"), F.lit(True).alias("first"))),
            F.transform("b", lambda d: F.struct(d.alias("d"), F.lit(False).alias("first"))))).alias("one"))
        dealt = sided.groupBy("id", "tables", (F.shiftright("one.d", 9) % F.col("tables")).alias("table")).agg(
            F.collect_list(F.when(F.col("one.first"), F.col("one.d"))).alias("a"),
            F.collect_list(F.when(~F.col("one.first"), F.col("one.d"))).alias("b"))
        tried = stored(decoded(dealt.drop("table")), "differences")
        done = done.unionByName(tried.where("found IS NOT NULL").select("id", "found"))
    return done.groupBy("id").agg(F.array_sort(F.flatten(F.collect_list("found"))).alias("found"))


def edited_versions(docs: DataFrame) -> DataFrame:
    """Each text, its edited version and the next document, reduced to digests.

    The edited version ends with the beginning of the next document, in descending order of
    ``doc_id``, in place of its own last third.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"),
                        text_or_empty().alias("text"))
    placed = numbered(texts.select("doc_id", F.length("text").alias("n_chars")),
                      [F.desc("doc_id")], "place")
    total = placed.count()
    after = placed.select(F.col("doc_id").alias("next_id"),
                          F.pmod(F.col("place") - 1, F.lit(max(1, total))).alias("place"))
    links = placed.join(after, "place").withColumn("cut", F.floor(F.col("n_chars") / 3).cast("int"))
    heads = links.join(texts.withColumnRenamed("doc_id", "next_id"), "next_id").select(
        "doc_id", "n_chars", "cut", F.left("text", F.col("cut")).alias("head"),
        digests(F.col("text")).alias("next"))
    edited = F.concat(F.left("text", F.col("n_chars") - F.col("cut")), F.col("head"))
    return (texts.join(heads, "doc_id").withColumn("edited_text", edited)
            .select("doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"),
                    digests(F.col("text")).alias("own"), digests(F.col("edited_text")).alias("edited"),
                    "next"))


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and its edited version, and compare it with two others.

    Needs distinct ``doc_id`` values (one may be null and comes last) and ``text``; null counts as
    empty. Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and the likeness of its fingerprint to those of the edited version
    (``near_edited``) and the next document (``near_next``): the share of paragraphs, of both
    versions together, that do not differ. Two empty texts are alike.
    """
    versions = stored(edited_versions(docs), "paragraph-digests")
    pairs = versions.select(F.explode(F.array(*[
        F.struct(F.struct("doc_id", F.lit(kind).alias("kind")).alias("id"), F.col("own").alias("a"),
                 F.col(kind).alias("b")) for kind in ("edited", "next")])).alias("p")).select("p.*")
    found = differences(pairs).groupBy("id.doc_id").agg(*[
        F.max(F.when(F.col("id.kind") == kind, F.expr("aggregate(found, 0L, (k, p) -> k + abs(p.n))")))
        .alias(f"{kind}_found")
        for kind in ("edited", "next")])

    def near(kind: str) -> Column:
        both = F.size("own") + F.size(kind)
        return F.coalesce(1 - F.try_divide(F.col(f"{kind}_found"), both), F.lit(1.0)).alias(f"near_{kind}")

    return versions.join(found, "doc_id").select(
        F.nullif(F.col("doc_id"), F.lit(-(1 << 63))).alias("doc_id"),
        F.col("n_chars").cast("long").alias("n_chars"), "edited_sha256",
        fingerprint("own").alias("fingerprint"), fingerprint("edited").alias("edited_fingerprint"),
        near("edited"), near("next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the texts of ``documents``."""
    return fingerprints(documents(spark, folder))
