"""Exact deduplication of texts through recipes of content-defined chunks.

A text without its white space is cut where its own content says so: at the first
punctuation mark after 256 characters, or after 1,024 characters where there is none. Copies
are therefore cut alike. Chunks are shortened to 128-bit identifiers, the distinct chunks are
compared once to verify that no two of them share an identifier, and from then on only the
ordered lists of identifiers move: about 5% of the text. Everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfeed.llm.common import SPACES, documents, join_per_key, stored, text_or_empty

CHUNK = r"(?s).{256,1023}?[\p{Punct}\p{IsPunctuation}]|.{1,1024}"


def chunk_ids(chunk: Column) -> Column:
    """The two 64-bit halves of a chunk's identifier."""
    return F.array(F.xxhash64(chunk), F.xxhash64(F.lit("second half"), chunk))


def chunks(text: Column) -> Column:
    """The text's chunks in order; their concatenation is the text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def shared_identifiers(texts: DataFrame, column: str = "normalised") -> DataFrame:
    """Chunks whose identifier also belongs to a different chunk: ``ids``, ``chunk``.

    Each distinct chunk travels once, however many documents hold it.
    """
    distinct = (texts.select(F.explode(chunks(F.col(column))).alias("chunk")).distinct()
                .withColumn("ids", chunk_ids(F.col("chunk"))))
    clashing = distinct.groupBy("ids").count().where("count > 1").select("ids")
    return distinct.join(clashing, "ids")


def recipes(texts: DataFrame, column: str = "normalised") -> Column:
    """Ordered chunk identifiers of a text, verified against all chunks of ``texts``.

    Should two different chunks share an identifier, the SHA-256 digest of the chunk takes its
    place, as text, in every recipe.
    """
    short = F.transform(chunks(F.col(column)), lambda c: F.concat_ws(
        ",", chunk_ids(c).cast("array<string>")))
    if shared_identifiers(texts, column).isEmpty():
        return short
    return F.transform(chunks(F.col(column)), lambda c: F.sha2(c, 256))


def copy_groups(docs: DataFrame) -> DataFrame:
    """Which documents are the same text, and which of them stays.

    Takes any table with ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``. Texts are
    equal when they are identical without white space; null counts as empty, and all empty texts
    are equal. Of equal texts the longest original stays, then the smallest ``doc_id`` (null ids
    last). Rows that repeat a ``doc_id`` with the same text are all marked kept when it stays.
    """
    normalised = F.regexp_replace(text_or_empty(), f"[{SPACES}]+", "")
    texts = docs.select("doc_id", normalised.alias("normalised"),
                        F.length(text_or_empty()).alias("n_chars"))
    light = stored(texts.select(
        "doc_id", "n_chars", F.sha2("normalised", 256).alias("text_sha256"),
        recipes(texts).alias("recipe")), "chunk-recipes")
    # The first of a group: longest text, then smallest id; one ordered value per row.
    rank = F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("missing"),
                    F.col("doc_id").alias("id"))
    groups = stored(light.groupBy("recipe").agg(
        F.min(rank)["id"].alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "copy-groups")
    return join_per_key(light, groups, ["recipe"], "group_size").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns.

    Needs distinct ``doc_id`` values; a row without one always stays.
    """
    dropped = copy_groups(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Copy groups of the ``documents`` table."""
    return copy_groups(documents(spark, folder))


#: The same result in DuckDB SQL over ``documents``.
EXACT_COPIES_SQL = r"""
WITH t AS (
  SELECT doc_id, length(coalesce(text, '')) AS n,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g') AS norm
  FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY norm ORDER BY n DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY norm) AS group_size,
       doc_id = first_value(doc_id) OVER (PARTITION BY norm ORDER BY n DESC, doc_id) AS kept,
       sha256(norm) AS text_sha256
FROM t
"""
