"""Each batch job returns the same rows as an independent SQL statement of its result."""

from __future__ import annotations

import pytest

from tabfeed.plans import feeds, raw_profiles, reports
from tests.compare import assert_same_rows
from tests.conftest import duck_for, table_dir

CASES = {
    "union_raw_feeds": (feeds.union_raw_feeds, feeds.UNION_RAW_FEEDS_SQL),
    "clean_listings": (feeds.clean_listings, feeds.CLEAN_LISTINGS_SQL),
    "feed_shapes": (feeds.feed_shapes, feeds.FEED_SHAPES_SQL),
    "repeated_listing_rows": (feeds.repeated_listing_rows, feeds.REPEATED_LISTING_ROWS_SQL),
    "preview_listings": (feeds.preview_listings, feeds.PREVIEW_LISTINGS_SQL),
    "latest_listing_per_app": (feeds.latest_listing_per_app, feeds.LATEST_LISTING_PER_APP_SQL),
    "listing_changes_per_app": (feeds.listing_changes_per_app,
                                feeds.LISTING_CHANGES_PER_APP_SQL),
    "message_delivery_profile": (feeds.message_delivery_profile,
                                 feeds.MESSAGE_DELIVERY_PROFILE_SQL),
    "rejected_listing_rows": (feeds.rejected_listing_rows, feeds.REJECTED_LISTING_ROWS_SQL),
    "field_count_profile": (feeds.field_count_profile, feeds.FIELD_COUNT_PROFILE_SQL),
    "read_spool_listings": (feeds.read_spool_listings, feeds.READ_SPOOL_LISTINGS_SQL),
    "read_spool_listings_with_schema": (feeds.read_spool_listings_with_schema,
                                        feeds.READ_SPOOL_LISTINGS_WITH_SCHEMA_SQL),
    "complete_listings_per_content_rating": (reports.complete_listings_per_content_rating,
                                             reports.COMPLETE_LISTINGS_PER_CONTENT_RATING_SQL),
    "rating_by_category": (reports.rating_by_category, reports.RATING_BY_CATEGORY_SQL),
    "rating_by_content_rating_and_type": (reports.rating_by_content_rating_and_type,
                                          reports.RATING_BY_CONTENT_RATING_AND_TYPE_SQL),
    "installs_by_category": (reports.installs_by_category, reports.INSTALLS_BY_CATEGORY_SQL),
    "paid_price_summary_by_category": (reports.paid_price_summary_by_category,
                                       reports.PAID_PRICE_SUMMARY_BY_CATEGORY_SQL),
    "rating_by_install_level": (reports.rating_by_install_level,
                                reports.RATING_BY_INSTALL_LEVEL_SQL),
    "top_reviewed_apps": (reports.top_reviewed_apps, reports.TOP_REVIEWED_APPS_SQL),
    "average_size_mb_by_category": (reports.average_size_mb_by_category,
                                    reports.AVERAGE_SIZE_MB_BY_CATEGORY_SQL),
    "genre_histogram": (reports.genre_histogram, reports.GENRE_HISTOGRAM_SQL),
    "inconsistent_app_listings": (reports.inconsistent_app_listings,
                                  reports.INCONSISTENT_APP_LISTINGS_SQL),
    "model_table_summary": (reports.model_table_summary, reports.MODEL_TABLE_SUMMARY_SQL),
    "model_table_distinct_counts": (reports.model_table_distinct_counts,
                                    reports.MODEL_TABLE_DISTINCT_COUNTS_SQL),
    "raw_size_counts": (raw_profiles.raw_size_counts, raw_profiles.RAW_SIZE_COUNTS_SQL),
    "stripped_size_counts": (raw_profiles.stripped_size_counts,
                             raw_profiles.STRIPPED_SIZE_COUNTS_SQL),
    "price_counts": (raw_profiles.price_counts, raw_profiles.PRICE_COUNTS_SQL),
    "content_rating_counts": (raw_profiles.content_rating_counts,
                              raw_profiles.CONTENT_RATING_COUNTS_SQL),
    "raw_type_counts": (raw_profiles.raw_type_counts, raw_profiles.RAW_TYPE_COUNTS_SQL),
    "recoded_type_counts": (raw_profiles.recoded_type_counts,
                            raw_profiles.RECODED_TYPE_COUNTS_SQL),
    "raw_numeric_summary": (raw_profiles.raw_numeric_summary,
                            raw_profiles.RAW_NUMERIC_SUMMARY_SQL),
    "raw_size_distinct_count": (raw_profiles.raw_size_distinct_count,
                                raw_profiles.RAW_SIZE_DISTINCT_COUNT_SQL),
    "distinct_raw_sizes": (raw_profiles.distinct_raw_sizes, raw_profiles.DISTINCT_RAW_SIZES_SQL),
    "missing_counts_raw": (raw_profiles.missing_counts_raw, raw_profiles.MISSING_COUNTS_RAW_SQL),
    "missing_counts_by_stage": (raw_profiles.missing_counts_by_stage,
                                raw_profiles.MISSING_COUNTS_BY_STAGE_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, tables):
    folder = table_dir(tables)
    job, sql = CASES[name]
    df = job(spark, folder)
    con = duck_for(folder)
    expected = con.sql(sql)
    assert df.columns == expected.columns
    assert_same_rows(df.collect(), expected.fetchall())
