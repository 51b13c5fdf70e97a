"""Jobs over the raw feeds: parsing, stacking, cleaning, quarantine and feed profiles.

Each public job takes a session and the folder holding the feed tables
(``spool_lines``, ``landed_listings``, ``feed_messages``) and returns a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tabfeed.functions.text import decode_utf8, field_count, parse_decimal
from tabfeed.operators.clean import evaluate_once
from tabfeed.operators.profile import column_profile, preview
from tabfeed.operators.sequence import previous_in_order
from tabfeed.plans import listings as L
from tabfeed.schema import FILE_HEADER, LISTING_FIELDS, MODEL_DROPPED
from tabfeed.sources.files import read_table, write_table
from tabfeed.workspace import run_folder


# ---------------------------------------------------------------- feed loaders

def spool_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "spool_lines")


def landed_listings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "landed_listings")


def feed_messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feed_messages")


def file_rows(spark: SparkSession, base: str) -> DataFrame:
    """The file feed as 13 raw text fields (only the ``line`` column is read)."""
    return L.file_feed(spool_lines(spark, base).select("line"))


def stream_rows(spark: SparkSession, base: str) -> DataFrame:
    """The landed stream feed as 13 raw text fields, timestamp dropped."""
    return L.stream_feed(landed_listings(spark, base))


def message_rows(spark: SparkSession, base: str) -> DataFrame:
    """The message feed as 13 raw text fields."""
    return L.message_feed(feed_messages(spark, base).select("value"))


# ---------------------------------------------------------------- jobs

def union_raw_feeds(spark: SparkSession, base: str) -> DataFrame:
    """File lines and landed rows stacked by position as 13 text fields, tagged by source."""
    return L.union_raw({"file": file_rows(spark, base), "stream": stream_rows(spark, base)})


def clean_listings(spark: SparkSession, base: str) -> DataFrame:
    """Both feeds merged into one complete, typed 13-column listings table.

    Every field is read as text, the feeds are stacked by position with repeats kept, and
    the cleaning rules drop records with any null or unparsable field.
    """
    return L.clean(union_raw_feeds(spark, base)).select(*LISTING_FIELDS)


def three_feeds(spark: SparkSession, base: str) -> DataFrame:
    """Raw text fields of spool lines, landed rows and topic messages, tagged by ``source``."""
    return L.union_raw({
        "file": file_rows(spark, base),
        "landed": stream_rows(spark, base),
        "message": message_rows(spark, base),
    })


def timed_feeds(spark: SparkSession, base: str) -> DataFrame:
    """Raw text fields of landed rows and topic messages with their ``timestamp``."""
    keep = ("timestamp",)
    return L.stream_feed(landed_listings(spark, base), keep=keep).unionByName(
        L.message_feed(feed_messages(spark, base).select("value", *keep), keep=keep))


def clean_all_sources(spark: SparkSession, base: str) -> DataFrame:
    """Spool lines, landed rows and topic messages cleaned into one table with its source.

    The cleaned rows are written as a Parquet table under the session's checkpoint folder
    and returned as read back from it.
    """
    cleaned = L.clean(three_feeds(spark, base)).select(*LISTING_FIELDS, "source")
    return write_table(cleaned, run_folder(spark, "clean_all_sources"))


def quarantine(raw: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write clean and rejected rows apart, in one pass over ``raw``.

    Rows go to ``<path>/status=clean`` (typed fields) or ``<path>/status=rejected`` (raw
    text plus the failed columns); the other fields are null. One scan and no shuffle. Returns
    both tables as read back.
    """
    typed_names = [f"_typed_{c}" for c in LISTING_FIELDS]
    both = raw.select(
        "source", *LISTING_FIELDS,
        *[F.col(c).alias(t) for c, t in zip(LISTING_FIELDS, typed_names)],
    )
    renamed = both.select(
        "source", *[F.col(c).alias(f"_raw_{c}") for c in LISTING_FIELDS],
        *[F.col(t).alias(c) for c, t in zip(LISTING_FIELDS, typed_names)],
    )
    typed = evaluate_once(L.apply_rules(renamed))
    checked = evaluate_once(typed.withColumn("failed_columns", L.failed_columns(typed)))
    passed = F.size("failed_columns") == 0
    marked = checked.select(
        "source",
        *[F.when(~passed, F.col(f"_raw_{c}")).alias(f"_raw_{c}") for c in LISTING_FIELDS],
        *[F.when(passed, F.col(c)).alias(c) for c in LISTING_FIELDS],
        "failed_columns",
        F.when(passed, "clean").otherwise("rejected").alias("status"),
    )
    marked.write.partitionBy("status").parquet(path)
    spark = raw.sparkSession
    # With its schema given, a table without any rows can be read back too.
    stored = spark.read.schema(marked.schema).parquet(path)
    clean_rows = stored.where(F.col("status") == "clean").select(*LISTING_FIELDS)
    rejected_rows = stored.where(F.col("status") == "rejected").select(
        "source", *[F.col(f"_raw_{c}").alias(c) for c in LISTING_FIELDS], "failed_columns"
    )
    return clean_rows, rejected_rows


def rejected_listing_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every raw record that cleaning drops, with its raw fields and the columns that failed.

    Clean and rejected rows are written apart under the session's checkpoint folder.
    """
    _, rejected_rows = quarantine(union_raw_feeds(spark, base), run_folder(spark, "quarantine"))
    return rejected_rows


def parse_listing_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every message decoded and split into 13 positional text fields, with position and time."""
    return L.message_fields(feed_messages(spark, base), LISTING_FIELDS,
                            keep=("partition", "offset", "timestamp"))


def field_count_profile(spark: SparkSession, base: str) -> DataFrame:
    """How many tab-separated fields spool lines and message payloads carry."""
    spool = spool_lines(spark, base).select(
        F.lit("spool").alias("source"), field_count(F.col("line")).alias("fields"))
    msgs = feed_messages(spark, base).select(
        F.lit("message").alias("source"), field_count(decode_utf8(F.col("value"))).alias("fields"))
    return spool.unionByName(msgs).groupBy("source", "fields").agg(F.count(F.lit(1)).alias("lines"))


# A repeated payload counts as a producer retry when sent within this many seconds.
RETRY_WINDOW_SECONDS = 60


def message_delivery_profile(spark: SparkSession, base: str,
                             retry_window_seconds: int = RETRY_WINDOW_SECONDS) -> DataFrame:
    """Per topic partition: repeated payloads, quick retries and out-of-order message times.

    Each message is compared with the previous offset of its partition: ``repeated_payloads``
    counts identical payload bytes, ``retries`` those sent within ``retry_window_seconds``,
    ``out_of_order`` messages timed earlier than their predecessor, and ``max_delay_seconds``
    the largest such gap. The predecessor is found in sorted parts, so a partition holding
    most of the topic is still spread over many tasks.
    """
    messages = feed_messages(spark, base).select(
        "topic", "partition", "offset", "value", "timestamp")
    paired = previous_in_order(messages, ["topic", "partition"], "offset", ["value", "timestamp"])
    gap = F.col("prev_timestamp").cast("double") - F.col("timestamp").cast("double")
    same = F.col("value") == F.col("prev_value")
    return paired.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(same).alias("repeated_payloads"),
        F.count_if(same & (-gap <= F.lit(retry_window_seconds))).alias("retries"),
        F.count_if(gap > 0).alias("out_of_order"),
        F.max(F.when(gap > 0, gap)).alias("max_delay_seconds"),
    )


def feed_shapes(spark: SparkSession, base: str) -> DataFrame:
    """Row and column counts of each feed, their union, the cleaned table and the model table.

    All five counts come from one aggregation over the tagged union, so the feeds are
    scanned once.
    """
    raw = union_raw_feeds(spark, base)
    typed = L.apply_rules(raw)
    complete = F.lit(True)
    for c in LISTING_FIELDS:
        ok = F.col(c).isNotNull()
        if typed.schema[c].dataType == DoubleType():
            ok = ok & ~F.isnan(F.col(c))
        complete = complete & ok
    counts = typed.agg(
        F.count_if(F.col("source") == "file").alias("file_feed"),
        F.count_if(F.col("source") == "stream").alias("stream_feed"),
        F.count(F.lit(1)).alias("union"),
        F.count_if(complete).alias("cleaned"),
    )
    width = len(LISTING_FIELDS)
    model_width = width - len(MODEL_DROPPED)
    stages = [("file_feed", width), ("stream_feed", width), ("union", width),
              ("cleaned", width), ("model_table", model_width)]
    rows = [
        F.struct(F.lit(s).alias("stage"),
                 F.col("cleaned" if s == "model_table" else s).alias("row_count"),
                 F.lit(w).cast("int").alias("column_count"))
        for s, w in stages
    ]
    return counts.select(F.inline(F.array(*rows)))


def listing_columns_by_stage(spark: SparkSession, base: str) -> DataFrame:
    """Every column of each feed, their union and the cleaned and model tables: its position,
    name, type and number of values that are not null, to see what cleaning changes."""
    cleaned = clean_listings(spark, base)
    stages = {
        "file_feed": file_rows(spark, base),
        "stream_feed": stream_rows(spark, base),
        "union": union_raw_feeds(spark, base),
        "cleaned": cleaned,
        "model_table": cleaned.drop(*MODEL_DROPPED),
    }
    return reduce(DataFrame.unionByName, [column_profile(df, stage) for stage, df in stages.items()])


def repeated_listing_rows(spark: SparkSession, base: str) -> DataFrame:
    """Per feed: records, distinct records over the 13 text fields, and the repeats.

    Identical records are collapsed by a map-side partial aggregation before the shuffle,
    so heavily repeated records cost one row per task, not one per copy.
    """
    raw = union_raw_feeds(spark, base)
    per_record = raw.groupBy("source", *LISTING_FIELDS).agg(F.count(F.lit(1)).alias("copies"))
    return per_record.groupBy("source").agg(
        F.sum("copies").alias("records"),
        F.count(F.lit(1)).alias("distinct_records"),
    ).withColumn("repeated", F.col("records") - F.col("distinct_records"))


def _dated_feeds(spark: SparkSession, base: str) -> DataFrame:
    """Raw file and landed rows with when and where each was seen.

    File lines are dated by the drop date in their folder name (``spool/2018-07-14/...``)
    and placed by file and line number; landed rows by their message time.
    """
    lines = spool_lines(spark, base).select(
        F.try_to_timestamp(F.regexp_extract("file_path", r"(\d{4}-\d{2}-\d{2})", 1),
                           F.lit("yyyy-MM-dd")).alias("seen_at"),
        F.col("file_path").alias("origin"), F.col("line_no").alias("position"), "line")
    keep = ("seen_at", "origin", "position")
    files = L.file_feed(lines, keep=keep).select(F.lit("file").alias("source"), *keep,
                                                  *LISTING_FIELDS)
    landed = landed_listings(spark, base).withColumns({
        "seen_at": F.col("timestamp"),
        "origin": F.lit(None).cast("string"),
        "position": F.lit(None).cast("bigint"),
    })
    stream = L.stream_feed(landed, keep=keep).select(F.lit("stream").alias("source"), *keep,
                                                      *LISTING_FIELDS)
    return files.unionByName(stream)


def latest_listing_per_app(spark: SparkSession, base: str) -> DataFrame:
    """Each app's most recent cleaned listing, with when and in which feed it was seen.

    Listings of one app recur with changed counts; this keeps the latest per app (exact
    name) by time, then feed, file or partition, position and finally the fields
    themselves, so the pick is repeatable. It is one grouped maximum over a struct, which
    combines map-side: an app holding a large share of all rows still sends one partial
    row per task through the shuffle.
    """
    cleaned = L.clean(_dated_feeds(spark, base))
    others = [c for c in LISTING_FIELDS if c != "app"]
    ordered = F.struct("seen_at", "source", "origin", "position", *others)
    latest = cleaned.groupBy("app").agg(F.max(ordered).alias("_latest"),
                                        F.count(F.lit(1)).alias("listings"))
    return latest.select("app", *[F.col(f"_latest.{c}").alias(c) for c in others],
                         F.col("_latest.source").alias("source"),
                         F.col("_latest.seen_at").alias("seen_at"), "listings")


def review_growth(listings: DataFrame) -> DataFrame:
    """Per app, its reviews when first and last seen and how many it ``gained`` in between.

    ``listings`` has ``app``, ``reviews`` and ``timestamp``. Where several listings share the
    first or last time, the highest number of reviews counts. Both ends are grouped extremes
    that combine before the shuffle, so a very frequent app costs one row per task.
    """
    first = F.min(F.struct("timestamp", (-F.col("reviews")).alias("less")))
    last = F.max(F.struct("timestamp", "reviews"))
    ends = listings.groupBy("app").agg(first.alias("_first"), last.alias("_last"))
    return ends.select(
        "app", F.col("_first.timestamp").alias("first_seen"), F.col("_last.timestamp").alias("last_seen"),
        (-F.col("_first.less")).alias("first_reviews"), F.col("_last.reviews").alias("last_reviews"),
        (F.col("_last.reviews") + F.col("_first.less")).alias("gained"))


def fastest_growing_apps(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` apps that gained most reviews over the landed rows and messages; ties by name."""
    growth = review_growth(L.clean(timed_feeds(spark, base)).select("app", "reviews", "timestamp"))
    return growth.orderBy(F.desc("gained"), "app").limit(k)


def listing_changes_per_app(spark: SparkSession, base: str) -> DataFrame:
    """Per app, how often reviews, rating and current version change between listings.

    Listings of an app are ordered as in ``latest_listing_per_app`` (time seen, then feed,
    file or partition, position and the fields). Exact copies are collapsed first, by a
    map-side-combined count, since a copy changes nothing; each distinct listing is then
    paired with its predecessor in sorted parts of similar size, so an app holding a large
    share of all listings, or a busy day, still spreads over many tasks. One row per app: listings (copies included),
    distinct_listings, and the number of successive pairs whose reviews, rating or current
    version differ.
    """
    cleaned = L.clean(_dated_feeds(spark, base))
    record = ["source", "seen_at", "origin", "position", *LISTING_FIELDS]
    distinct = cleaned.groupBy(*record).agg(F.count(F.lit(1)).alias("copies"))
    others = [c for c in LISTING_FIELDS if c != "app"]
    paired = previous_in_order(distinct, ["app"], "seen_at", ["reviews", "rating", "current_ver"],
                               tiebreak=["source", "origin", "position", *others])

    def changed(c: str) -> F.Column:
        return F.count_if(F.col(f"prev_{c}").isNotNull() & (F.col(c) != F.col(f"prev_{c}")))

    return paired.groupBy("app").agg(
        F.sum("copies").alias("listings"),
        F.count(F.lit(1)).alias("distinct_listings"),
        changed("reviews").alias("reviews_changes"),
        changed("rating").alias("rating_changes"),
        changed("current_ver").alias("version_changes"),
    )


def preview_listings(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The first ``n`` cleaned listings ordered by every column in table order."""
    return preview(clean_listings(spark, base), n, order_by=LISTING_FIELDS)


# Declared schema of the listing files: rating and reviews as numbers, the rest as text.
LISTING_FILE_SCHEMA = StructType([
    StructField(name, DoubleType() if name in ("rating", "reviews") else StringType(), True)
    for name in LISTING_FIELDS
])


def _is_header(df: DataFrame) -> F.Column:
    cond = F.lit(True)
    for name, header in zip(LISTING_FIELDS, FILE_HEADER):
        cond = cond & (F.col(name) == F.lit(header))
    return cond


def read_listing_lines(lines: DataFrame, schema: StructType | None = None,
                       line_col: str = "line") -> DataFrame:
    """Listing-file lines as a table under a declared schema.

    Fields are split as in the file feed (tab-separated, double-quoted fields may hold
    tabs), empty lines and header lines are dropped, empty fields are null, and a field
    that does not read as its declared numeric type is null while its row is kept.
    """
    schema = schema or LISTING_FILE_SCHEMA
    fields = L.file_feed(lines, line_col)
    body = fields.where(~F.coalesce(_is_header(fields), F.lit(False)))
    body = body.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in LISTING_FIELDS})
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            cols.append(c.alias(f.name))
        else:
            cols.append(parse_decimal(c).cast(f.dataType).alias(f.name))
    return body.select(*cols)


def read_spool_listings(spark: SparkSession, base: str) -> DataFrame:
    """Spool listing lines read with every field as text, header lines dropped."""
    schema = StructType([StructField(n, StringType(), True) for n in LISTING_FIELDS])
    return read_listing_lines(spool_lines(spark, base).select("line"), schema)


def read_spool_listings_with_schema(spark: SparkSession, base: str) -> DataFrame:
    """Spool listing lines read under the declared listing-file schema, no inference."""
    return read_listing_lines(spool_lines(spark, base).select("line"), LISTING_FILE_SCHEMA)


# ---------------------------------------------------------------- the feed jobs in SQL
# DuckDB statements of the same results, over the feed tables; see listings.LISTINGS_WITH_SQL.

_W = L.LISTINGS_WITH_SQL
_FIELDS = ", ".join(LISTING_FIELDS)

UNION_RAW_FEEDS_SQL = L.UNION_RAW_FEEDS_SQL
CLEAN_LISTINGS_SQL = L.CLEAN_LISTINGS_SQL

FEED_SHAPES_SQL = f"""{_W}
SELECT 'file_feed' AS stage, count(*) AS row_count, CAST(13 AS INTEGER) AS column_count
  FROM raw_union WHERE source = 'file'
UNION ALL SELECT 'stream_feed', count(*), 13 FROM raw_union WHERE source = 'stream'
UNION ALL SELECT 'union', count(*), 13 FROM raw_union
UNION ALL SELECT 'cleaned', count(*), 13 FROM clean
UNION ALL SELECT 'model_table', count(*), 8 FROM clean"""

REPEATED_LISTING_ROWS_SQL = f"""{_W}
SELECT source, CAST(sum(n) AS BIGINT) AS records, count(*) AS distinct_records,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated
FROM (SELECT source, {_FIELDS}, count(*) AS n FROM raw_union GROUP BY ALL)
GROUP BY source"""

PREVIEW_LISTINGS_SQL = f"""{_W}
SELECT {_FIELDS} FROM clean ORDER BY {_FIELDS} LIMIT 5"""

REJECTED_LISTING_ROWS_SQL = f"""WITH {L.RAW_FEEDS_CTES_SQL},
numbered AS (SELECT row_number() OVER () AS rid, * FROM raw_union),
b AS (SELECT rid, {L._BLANK} FROM numbered),
s AS (SELECT rid, {L._STRIPPED} FROM b),
f AS (SELECT rid, {L._FILLED} FROM s),
t AS (SELECT rid, {L._TYPED} FROM f),
checked AS (
  SELECT rid, list_filter([{", ".join(
      f"CASE WHEN {c} IS NULL OR isnan({c}) THEN '{c}' END" if c in L.NUMERIC_FIELDS
      else f"CASE WHEN {c} IS NULL THEN '{c}' END"
      for c in LISTING_FIELDS)}], lambda x: x IS NOT NULL) AS failed_columns
  FROM t
)
SELECT n.source, {", ".join(f"n.{c}" for c in LISTING_FIELDS)}, c.failed_columns
FROM numbered n JOIN checked c USING (rid) WHERE len(c.failed_columns) > 0"""

FIELD_COUNT_PROFILE_SQL = """
SELECT 'spool' AS source,
       CAST(length(line) - length(replace(line, chr(9), '')) + 1 AS INTEGER) AS fields,
       count(*) AS lines
FROM spool_lines GROUP BY 1, 2
UNION ALL
SELECT 'message',
       CAST(CASE WHEN value IS NOT NULL THEN
         len(list_filter(regexp_extract_all(hex(value), '..'), lambda b: b = '09')) + 1 END
         AS INTEGER),
       count(*)
FROM feed_messages GROUP BY 1, 2"""

_HEADER_MATCH = " AND ".join(
    f"{c} IS NOT DISTINCT FROM '{h}'" for c, h in zip(LISTING_FIELDS, FILE_HEADER)
)
_SPOOL_BODY = f"""WITH {L.RAW_FEEDS_CTES_SQL},
body AS (SELECT {", ".join(f"nullif({c}, '') AS {c}" for c in LISTING_FIELDS)}
         FROM file_rows WHERE NOT ({_HEADER_MATCH}))"""

READ_SPOOL_LISTINGS_SQL = f"{_SPOOL_BODY}\nSELECT {_FIELDS} FROM body"

READ_SPOOL_LISTINGS_WITH_SCHEMA_SQL = f"""{_SPOOL_BODY}
SELECT {", ".join(
    f"{L._sql_decimal(c)} AS {c}" if c in ("rating", "reviews") else c for c in LISTING_FIELDS)}
FROM body"""

_DATED_CTES = f"""
dated_lines AS (
  SELECT CAST(try_strptime(regexp_extract(file_path, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1), '%Y-%m-%d')
              AS TIMESTAMPTZ) AS seen_at,
         file_path AS origin, line_no AS position, {L._sql_strip_cr('line')} AS line
  FROM spool_lines
),
dated_parts AS (
  SELECT seen_at, origin, position, {L._sql_file_parts('line')} AS p
  FROM dated_lines WHERE line <> ''
),
raw_union AS (
  SELECT 'file' AS source, seen_at, origin, position,
         {", ".join(f"p[{i + 1}] AS {n}" for i, n in enumerate(LISTING_FIELDS))}
  FROM dated_parts
  UNION ALL
  SELECT 'stream', CAST(timestamp AS TIMESTAMPTZ), CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT),
         {L._STREAM_PARTS}
  FROM landed_listings
),
typed AS (
  SELECT source, seen_at, origin, position, {L._TYPED}
  FROM (SELECT source, seen_at, origin, position, {L._FILLED}
        FROM (SELECT source, seen_at, origin, position, {L._STRIPPED}
              FROM (SELECT source, seen_at, origin, position, {L._BLANK} FROM raw_union)))
),
clean_dated AS (SELECT * FROM typed WHERE {L._COMPLETE})"""

_LATEST_OTHERS = [c for c in LISTING_FIELDS if c != "app"]

LATEST_LISTING_PER_APP_SQL = f"""WITH {_DATED_CTES},
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY app) AS listings,
         row_number() OVER (PARTITION BY app ORDER BY seen_at DESC NULLS LAST,
           source DESC, origin DESC NULLS LAST, position DESC NULLS LAST,
           {", ".join(f"{c} DESC NULLS LAST" for c in _LATEST_OTHERS)}) AS rn
  FROM clean_dated
)
SELECT app, {", ".join(_LATEST_OTHERS)}, source, seen_at, listings FROM ranked WHERE rn = 1"""

MESSAGE_DELIVERY_PROFILE_SQL = f"""
WITH paired AS (
  SELECT topic, partition, value, timestamp,
         lag(value) OVER w AS prev_value, lag(timestamp) OVER w AS prev_timestamp
  FROM feed_messages
  WINDOW w AS (PARTITION BY topic, partition ORDER BY "offset")
),
gaps AS (
  SELECT *, epoch(prev_timestamp) - epoch(timestamp) AS gap, value = prev_value AS same
  FROM paired
)
SELECT topic, partition, count(*) AS messages,
       count_if(same) AS repeated_payloads,
       count_if(same AND -gap <= {RETRY_WINDOW_SECONDS}) AS retries,
       count_if(gap > 0) AS out_of_order,
       max(CASE WHEN gap > 0 THEN gap END) AS max_delay_seconds
FROM gaps GROUP BY topic, partition"""

_RECORD = ["source", "seen_at", "origin", "position", *LISTING_FIELDS]

LISTING_CHANGES_PER_APP_SQL = f"""WITH {_DATED_CTES},
records AS (
  SELECT {", ".join(_RECORD)}, count(*) AS copies FROM clean_dated GROUP BY ALL
),
paired AS (
  SELECT *, lag(reviews) OVER w AS prev_reviews, lag(rating) OVER w AS prev_rating,
         lag(current_ver) OVER w AS prev_current_ver
  FROM records
  WINDOW w AS (PARTITION BY app ORDER BY seen_at ASC NULLS FIRST, source ASC NULLS FIRST,
               origin ASC NULLS FIRST, position ASC NULLS FIRST,
               {", ".join(f"{c} ASC NULLS FIRST" for c in _LATEST_OTHERS)})
)
SELECT app, CAST(sum(copies) AS BIGINT) AS listings, count(*) AS distinct_listings,
       count_if(prev_reviews IS NOT NULL AND reviews <> prev_reviews) AS reviews_changes,
       count_if(prev_rating IS NOT NULL AND rating <> prev_rating) AS rating_changes,
       count_if(prev_current_ver IS NOT NULL AND current_ver <> prev_current_ver)
         AS version_changes
FROM paired GROUP BY app"""
