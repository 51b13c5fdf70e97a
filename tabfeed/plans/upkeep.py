"""Jobs that keep the stored feeds in order: repeated files, replayed rows, column types."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tabfeed.functions.text import DECIMAL_TEXT, strip_trailing_cr
from tabfeed.functions.times import utc_date
from tabfeed.operators.clean import evaluate_once
from tabfeed.plans import listings as L
from tabfeed.plans.feeds import (
    clean_listings,
    file_rows,
    landed_listings,
    spool_lines,
    timed_feeds,
    union_raw_feeds,
)
from tabfeed.schema import FILE_HEADER, LISTING_FIELDS, MODEL_DROPPED
from tabfeed.workspace import run_folder


def repeated_files(lines: DataFrame) -> DataFrame:
    """Files whose lines equal those of another file, line by line.

    ``lines`` has ``file_path``, ``line_no`` (from 1 in each file) and ``line``; one carriage
    return at a line's end is ignored. Returns one row per file: ``file_path``, ``lines``,
    ``first_path`` (the lowest path with the same content) and ``repeated``.

    A file's content is told by its number of lines and a 128-bit fingerprint. The fingerprint
    combines a hash of every numbered line in any order, so even a huge file is reduced where
    its lines lie and only one row per file and task is shuffled.
    """
    line = strip_trailing_cr("line")
    files = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.bit_xor(F.xxhash64("line_no", line)).alias("_first_half"),
        F.bit_xor(F.xxhash64(F.lit("second half"), "line_no", line)).alias("_second_half"))
    same = Window.partitionBy("lines", "_first_half", "_second_half")
    return files.withColumn("first_path", F.min("file_path").over(same)).select(
        "file_path", "lines", "first_path", (F.col("first_path") != F.col("file_path")).alias("repeated"))


def find_repeated_spool_files(spark: SparkSession, base: str) -> DataFrame:
    """Spool files that were dropped again under another name."""
    return repeated_files(spool_lines(spark, base))


def distinct_by_day(landed: DataFrame) -> DataFrame:
    """Each distinct row once, with its UTC ``day`` and in order of days within every partition.

    Rows move once, into stretches of time of similar size, where copies lie side by side. The sort
    that finds them is the one that writing by day needs. All copies of one row meet in one task.
    """
    columns = ["timestamp", *(c for c in landed.columns if c != "timestamp")]
    rows = landed.repartitionByRange(*columns).withColumn("day", utc_date("timestamp"))
    copies = Window.partitionBy("day", *columns).orderBy("day")
    return rows.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")


def compact_landed(landed: DataFrame, path: str) -> DataFrame:
    """Rewrite a landed table to ``path`` by UTC day of ``timestamp``, each distinct row once.

    A quiet day is one file and a busy one a few, however many batches landed it. The old table is
    only read; switch readers over once this returns. The new table has the old columns and ``day``.
    """
    distinct_by_day(landed).write.partitionBy("day").parquet(path)
    schema = StructType([*landed.schema.fields, StructField("day", DateType())])
    return landed.sparkSession.read.schema(schema).parquet(path)


def compact_landed_listings(spark: SparkSession, base: str) -> DataFrame:
    """The landed listings by day and without the rows that replayed batches repeated."""
    return compact_landed(landed_listings(spark, base), run_folder(spark, "compact_landed"))


#: Types that a text column can have, from the narrowest to the widest.
TYPES = ("bigint", "double", "string")


def value_type(text: Column) -> Column:
    """Place in ``TYPES`` of the narrowest type that reads a value; null for null and blank texts."""
    value = F.nullif(F.trim(text), F.lit(""))
    whole = value.rlike(r"^[+-]?\d+$") & value.try_cast("bigint").isNotNull()
    decimal = value.rlike(DECIMAL_TEXT) | (value == "NaN")
    return F.when(whole, 0).when(decimal, 1).when(value.isNotNull(), 2)


def type_name(place: Column) -> Column:
    return F.get(F.array(*[F.lit(t) for t in TYPES]), place)


def inferred_type(text: Column) -> Column:
    """Aggregate: the narrowest of bigint, double and string that reads every value of a column.

    Null and blank texts say nothing; a column without other values is text.
    """
    return type_name(F.coalesce(F.max(value_type(text)), F.lit(2)))


def is_header(rows: DataFrame) -> Column:
    """Whether all 13 fields of a listing line are the file header's."""
    same = [rows[name].eqNullSafe(F.lit(title)) for name, title in zip(LISTING_FIELDS, FILE_HEADER)]
    return reduce(lambda a, b: a & b, same)


def types_per_file(lines: DataFrame) -> DataFrame:
    """Inferred type of every column of every listing file, beside that over all files.

    ``lines`` has ``file_path`` and ``line``. Returns 13 rows per file, also for files without
    listings: ``file_path``, ``position``, ``column_name``, ``data_type`` (null without values),
    ``merged_type`` (the widest of any file), ``usual_type`` (of most single values, ties to the
    wider) and ``misfits``, the file's values that are wider than usual.

    Every line is read once. Values are counted by type per file before anything is shuffled; the
    totals of the 13 columns are broadcast.
    """
    rows = evaluate_once(L.file_feed(lines, keep=["file_path"]))
    body = rows.where(~is_header(rows))
    counts = [F.array(*[F.count_if(value_type(F.col(name)) == t) for t in range(3)]) for name in LISTING_FIELDS]
    counted = body.groupBy("file_path").agg(F.array(*counts).alias("columns"))
    nothing = F.array(*[F.array(*[F.lit(0).cast("long")] * 3)] * 13)
    files = lines.select("file_path").distinct().join(counted, "file_path", "left").select(
        "file_path", F.posexplode(F.coalesce("columns", nothing)).alias("at", "n"))
    totals = files.groupBy("at").agg(*[F.sum(F.col("n")[t]).alias(f"n{t}") for t in range(3)])

    def widest(n: list[Column]) -> Column:
        return F.when(n[2] > 0, 2).when(n[1] > 0, 1).when(n[0] > 0, 0)

    total = [F.col(f"n{t}") for t in range(3)]
    most = F.greatest(*total)
    usual = F.when(most == 0, None).when(total[2] == most, 2).when(total[1] == most, 1).otherwise(0)
    kinds = totals.select("at", F.coalesce(widest(total), F.lit(2)).alias("merged"), usual.alias("usual"))
    own = [F.col("n")[t] for t in range(3)]
    wider = F.when(F.col("usual") == 0, own[1] + own[2]).when(F.col("usual") == 1, own[2]).otherwise(0)
    return files.join(F.broadcast(kinds), "at").select(
        "file_path", (F.col("at") + 1).alias("position"),
        F.get(F.array(*[F.lit(t) for t in FILE_HEADER]), F.col("at")).alias("column_name"),
        type_name(widest(own)).alias("data_type"), type_name(F.col("merged")).alias("merged_type"),
        type_name(F.col("usual")).alias("usual_type"), wider.cast("long").alias("misfits"))


def infer_types_per_spool_file(spark: SparkSession, base: str) -> DataFrame:
    """Column types of every spool file, to name the files whose values don't fit the others."""
    return types_per_file(spool_lines(spark, base).select("file_path", "line"))


def column_types_by_stage(spark: SparkSession, base: str) -> DataFrame:
    """Name and type of every column at each stage, from files read with inferred types on.

    One row per stage and column. Types of the file feed are inferred in one pass over all its
    lines, header lines left out; those of later stages are declared.
    """
    rows = evaluate_once(file_rows(spark, base))
    types = rows.where(~is_header(rows)).agg(*[inferred_type(F.col(c)).alias(c) for c in LISTING_FIELDS])
    cleaned = clean_listings(spark, base)
    declared = {
        "stream_feed": landed_listings(spark, base),
        "union": union_raw_feeds(spark, base).drop("source"),
        "cleaned": cleaned,
        "model_table": cleaned.drop(*MODEL_DROPPED),
    }
    found = [("file_feed", at, title, F.col(name))
             for at, (name, title) in enumerate(zip(LISTING_FIELDS, FILE_HEADER), 1)]
    found += [(stage, at, name, F.lit(kind)) for stage, df in declared.items()
              for at, (name, kind) in enumerate(df.dtypes, 1)]
    return types.select(F.inline(F.array(*[
        F.struct(F.lit(stage).alias("stage"), F.lit(at).cast("int").alias("position"),
                 F.lit(name).alias("column_name"), kind.alias("data_type"))
        for stage, at, name, kind in found])))


def dirty_days(records: DataFrame, days: int = 7, deviations: float = 3.0) -> DataFrame:
    """Days on which a column fails the cleaning rules more often than in the ``days`` before.

    ``records`` has the raw text fields and ``timestamp``. Returns 13 rows per UTC day with records:
    ``day``, ``column_name``, ``records``, ``failed`` (null or NaN once cleaned), ``usual_share`` of
    failures in the calendar days before (null if they have no records) and ``flagged``: whether the
    day's share exceeds it by more than ``deviations`` standard deviations. Records are counted per day
    before the shuffle, so a busy day costs no more than others.
    """
    failed = L.failed_columns(records)
    daily = evaluate_once(L.apply_rules(records)).select(
        utc_date("timestamp").alias("day"), failed.alias("columns")).groupBy("day").agg(
        F.count(F.lit(1)).alias("records"),
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.count_if(F.array_contains("columns", c)).alias("failed"))
                  for c in LISTING_FIELDS]).alias("columns"))
    counts = daily.select("day", "records", F.inline("columns"))
    before = Window.partitionBy("column_name").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    share = F.try_divide(F.sum("failed").over(before), F.sum("records").over(before))
    spread = F.sqrt(F.col("usual_share") * (1 - F.col("usual_share")) / F.col("records"))
    above = F.col("failed") / F.col("records") - F.col("usual_share") > deviations * spread
    return counts.withColumn("usual_share", share).select(
        "day", "column_name", "records", "failed", "usual_share", F.coalesce(above, F.lit(False)).alias("flagged"))


def flag_dirty_feed_days(spark: SparkSession, base: str) -> DataFrame:
    """Days on which landed rows and messages arrived with a dirtier column than in the week before."""
    return dirty_days(timed_feeds(spark, base))


# ---------------------------------------------------------------- the same results in SQL

FIND_REPEATED_SPOOL_FILES_SQL = f"""
WITH files AS (
  SELECT file_path, count(*) AS lines,
         string_agg({L._sql_strip_cr('line')}, chr(10) ORDER BY line_no) AS content
  FROM spool_lines GROUP BY file_path
),
placed AS (SELECT file_path, lines, min(file_path) OVER (PARTITION BY content) AS first_path FROM files)
SELECT file_path, lines, first_path, first_path <> file_path AS repeated FROM placed"""

COMPACT_LANDED_LISTINGS_SQL = """
SELECT DISTINCT *, CAST(timezone('UTC', CAST(timestamp AS TIMESTAMPTZ)) AS DATE) AS day
FROM landed_listings"""
