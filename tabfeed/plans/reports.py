"""Reports over cleaned listings: counts and rating, install, price and size summaries.

Every report is one grouped aggregation over the cleaned table. Groups are exact text,
repeated listings count each time, and aggregates are computed partially on the map side,
so the shuffle carries one row per group per task whatever the skew of the data.

Each report has two forms: ``<report>_of(listings)`` takes a cleaned listings frame (for
example one written once with ``sources.files.write_table`` and shared by many reports),
and ``<report>(spark, base)`` cleans the feed tables under ``base`` first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfeed.operators.clean import size_in_megabytes
from tabfeed.operators.profile import (
    approx_quantiles,
    distinct_counts,
    histogram_counts,
    summary_stats,
)
from tabfeed.plans import listings as L
from tabfeed.plans.feeds import clean_listings, union_raw_feeds
from tabfeed.schema import MODEL_COLUMNS, NUMERIC_FIELDS


def _rows():
    return F.count(F.lit(1))


def complete_listings_per_content_rating_of(listings: DataFrame) -> DataFrame:
    """Complete, cleaned listings per content rating."""
    return histogram_counts(listings, "content_rating", "listings")


def complete_listings_per_content_rating(spark: SparkSession, base: str) -> DataFrame:
    """Complete, cleaned listings per content rating.

    Cleans the feed tables under ``base`` first.
    """
    return complete_listings_per_content_rating_of(clean_listings(spark, base))


def rating_by_category_of(listings: DataFrame) -> DataFrame:
    """Listings and average, lowest and highest rating per category."""
    return listings.groupBy("category").agg(
        _rows().alias("listings"),
        F.avg("rating").alias("avg_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def rating_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Listings and average, lowest and highest rating per category.

    Cleans the feed tables under ``base`` first.
    """
    return rating_by_category_of(clean_listings(spark, base))


def rating_by_content_rating_and_type_of(listings: DataFrame) -> DataFrame:
    """Listings and average rating of free and paid listings per content rating."""
    return listings.groupBy("content_rating", "type").agg(
        _rows().alias("listings"), F.avg("rating").alias("avg_rating"))


def rating_by_content_rating_and_type(spark: SparkSession, base: str) -> DataFrame:
    """Listings and average rating of free and paid listings per content rating.

    Cleans the feed tables under ``base`` first.
    """
    return rating_by_content_rating_and_type_of(clean_listings(spark, base))


def installs_by_category_of(listings: DataFrame) -> DataFrame:
    """Listings, total and largest install counts per category."""
    return listings.groupBy("category").agg(
        _rows().alias("listings"),
        F.sum("installs").alias("total_installs"),
        F.max("installs").alias("max_installs"),
    )


def installs_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Listings, total and largest install counts per category.

    Cleans the feed tables under ``base`` first.
    """
    return installs_by_category_of(clean_listings(spark, base))


def paid_price_summary_by_category_of(listings: DataFrame) -> DataFrame:
    """Paid listings and their lowest, average and highest price per category."""
    paid = listings.where(F.col("type") == 1.0)
    return paid.groupBy("category").agg(
        _rows().alias("paid_listings"),
        F.min("price").alias("min_price"),
        F.avg("price").alias("avg_price"),
        F.max("price").alias("max_price"),
    )


def paid_price_summary_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Paid listings and their lowest, average and highest price per category.

    Cleans the feed tables under ``base`` first.
    """
    return paid_price_summary_by_category_of(clean_listings(spark, base))


def rating_by_install_level_of(listings: DataFrame) -> DataFrame:
    """Listings and average rating at each cleaned install count."""
    return listings.groupBy("installs").agg(
        _rows().alias("listings"), F.avg("rating").alias("avg_rating"))


def rating_by_install_level(spark: SparkSession, base: str) -> DataFrame:
    """Listings and average rating at each cleaned install count.

    Cleans the feed tables under ``base`` first.
    """
    return rating_by_install_level_of(clean_listings(spark, base))


def top_reviewed_apps_of(listings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` apps with the most reviews; ties by app name in code point order.

    Per-app maxima are combined map-side, so an app that fills a third of the table still
    sends one partial row per task; the top ``k`` is then a bounded top-k merge.
    """
    per_app = listings.groupBy("app").agg(
        F.max("reviews").alias("max_reviews"), _rows().alias("listings"))
    return per_app.orderBy(F.desc("max_reviews"), F.asc("app")).limit(k)


def top_reviewed_apps(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` apps with the most reviews; ties by app name in code point order.

    Cleans the feed tables under ``base`` first.
    """
    return top_reviewed_apps_of(clean_listings(spark, base), k)


def average_size_mb_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Average size in megabytes per category, ``k`` sizes as kilobytes, unknown sizes left out.

    Each record keeps its raw size text next to the cleaned number; both come from one
    pass over the feeds.
    """
    raw = union_raw_feeds(spark, base).withColumn("_raw_size", F.col("size"))
    cleaned = L.clean(raw)
    sized = cleaned.select(
        "category", size_in_megabytes(F.col("_raw_size"), F.col("size")).alias("size_mb")
    ).where(F.col("size_mb").isNotNull())
    return sized.groupBy("category").agg(
        _rows().alias("sized_listings"), F.avg("size_mb").alias("avg_size_mb"))


def genre_histogram_of(listings: DataFrame) -> DataFrame:
    """Cleaned listings per genres text; a multi-genre string is one value."""
    return histogram_counts(listings, "genres", "listings")


def genre_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned listings per genres text; a multi-genre string is one value.

    Cleans the feed tables under ``base`` first.
    """
    return genre_histogram_of(clean_listings(spark, base))


def rating_quantiles_by_category_of(listings: DataFrame) -> DataFrame:
    """Approximate rating quartiles and median per category (rank error at most n/10000)."""
    return approx_quantiles(listings, "rating", [0.25, 0.5, 0.75],
                            by=["category"], names=["p25", "p50", "p75"])


def rating_quantiles_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Approximate rating quartiles and median per category (rank error at most n/10000).

    Cleans the feed tables under ``base`` first.
    """
    return rating_quantiles_by_category_of(clean_listings(spark, base))


def model_table_summary_of(listings: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each numeric model column."""
    return summary_stats(listings, list(NUMERIC_FIELDS))


def model_table_summary(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each numeric model column.

    Cleans the feed tables under ``base`` first.
    """
    return model_table_summary_of(clean_listings(spark, base))


def model_table_distinct_counts_of(listings: DataFrame) -> DataFrame:
    """Distinct values of every model-table column, in one row."""
    return distinct_counts(listings, list(MODEL_COLUMNS))


def model_table_distinct_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct values of every model-table column, in one row.

    Cleans the feed tables under ``base`` first.
    """
    return model_table_distinct_counts_of(clean_listings(spark, base))


# Listing attributes that should not vary between listings of one app.
STABLE_ATTRIBUTES = ("category", "content_rating", "type", "price")


def inconsistent_app_listings_of(listings: DataFrame) -> DataFrame:
    """Apps whose cleaned listings disagree on an attribute that should be stable.

    An app keeps its category, content rating, type and price across listings; more than
    one distinct value points at dirt that survived cleaning, such as a shifted line. One
    row per such app: its listings and the distinct values of each attribute. The distinct
    counts are two-level aggregations that drop repeated (app, value) pairs map-side, so
    an app with a large share of all listings stays cheap.
    """
    counted = listings.groupBy("app").agg(
        _rows().alias("listings"),
        *[F.count_distinct(c).alias(f"{c}_values") for c in STABLE_ATTRIBUTES],
    )
    varying = F.lit(False)
    for c in STABLE_ATTRIBUTES:
        varying = varying | (F.col(f"{c}_values") > 1)
    return counted.where(varying)


def inconsistent_app_listings(spark: SparkSession, base: str) -> DataFrame:
    """Apps whose cleaned listings disagree on an attribute that should be stable.

    Cleans the feed tables under ``base`` first.
    """
    return inconsistent_app_listings_of(clean_listings(spark, base))


# ---------------------------------------------------------------- the reports in SQL
# DuckDB statements of the same results, over the feed tables; see listings.LISTINGS_WITH_SQL.

_W = L.LISTINGS_WITH_SQL

COMPLETE_LISTINGS_PER_CONTENT_RATING_SQL = f"""{_W}
SELECT content_rating, count(*) AS listings FROM clean GROUP BY content_rating"""

RATING_BY_CATEGORY_SQL = f"""{_W}
SELECT category, count(*) AS listings, avg(rating) AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM clean GROUP BY category"""

RATING_BY_CONTENT_RATING_AND_TYPE_SQL = f"""{_W}
SELECT content_rating, type, count(*) AS listings, avg(rating) AS avg_rating
FROM clean GROUP BY content_rating, type"""

INSTALLS_BY_CATEGORY_SQL = f"""{_W}
SELECT category, count(*) AS listings, sum(installs) AS total_installs,
       max(installs) AS max_installs
FROM clean GROUP BY category"""

PAID_PRICE_SUMMARY_BY_CATEGORY_SQL = f"""{_W}
SELECT category, count(*) AS paid_listings, min(price) AS min_price,
       avg(price) AS avg_price, max(price) AS max_price
FROM clean WHERE type = 1 GROUP BY category"""

RATING_BY_INSTALL_LEVEL_SQL = f"""{_W}
SELECT installs, count(*) AS listings, avg(rating) AS avg_rating
FROM clean GROUP BY installs"""

TOP_REVIEWED_APPS_SQL = f"""{_W}
SELECT app, max(reviews) AS max_reviews, count(*) AS listings
FROM clean GROUP BY app ORDER BY max_reviews DESC, app ASC LIMIT 20"""

AVERAGE_SIZE_MB_BY_CATEGORY_SQL = f"""{_W},
sized AS (
  SELECT category,
         CASE WHEN strpos(raw_size, 'k') > 0 THEN size / 1024.0
              WHEN strpos(raw_size, 'M') > 0 THEN size END AS size_mb
  FROM clean
)
SELECT category, count(*) AS sized_listings, avg(size_mb) AS avg_size_mb
FROM sized WHERE size_mb IS NOT NULL GROUP BY category"""

GENRE_HISTOGRAM_SQL = f"""{_W}
SELECT genres, count(*) AS listings FROM clean GROUP BY genres"""

MODEL_TABLE_SUMMARY_SQL = f"""{_W}
{" UNION ALL ".join(
    f"SELECT '{c}' AS column, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"min({c}) AS min, max({c}) AS max FROM clean"
    for c in NUMERIC_FIELDS)}"""

MODEL_TABLE_DISTINCT_COUNTS_SQL = f"""{_W}
SELECT {", ".join(f"count(DISTINCT {c}) AS {c}" for c in MODEL_COLUMNS)} FROM clean"""

INCONSISTENT_APP_LISTINGS_SQL = f"""{_W}
SELECT * FROM (
  SELECT app, count(*) AS listings,
         {", ".join(f"count(DISTINCT {c}) AS {c}_values" for c in STABLE_ATTRIBUTES)}
  FROM clean GROUP BY app
) WHERE {" OR ".join(f"{c}_values > 1" for c in STABLE_ATTRIBUTES)}"""
