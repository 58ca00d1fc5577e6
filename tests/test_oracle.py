"""Every query with a DuckDB statement returns exactly what that statement returns."""

import pytest

from hearth.plans import bronze, gold, marts, reports, silver, validation
from tests.oracle import compare, duck

CASES = {
    "clean_text_fields": (silver.clean_text_fields, silver.CLEAN_TEXT_FIELDS_SQL),
    "clean_url_fields": (silver.clean_url_fields, silver.CLEAN_URL_FIELDS_SQL),
    "clean_address_fields": (silver.clean_address_fields, silver.CLEAN_ADDRESS_FIELDS_SQL),
    "clean_description_fields": (silver.clean_description_fields, silver.CLEAN_DESCRIPTION_FIELDS_SQL),
    "title_case_categories": (silver.title_case_categories, silver.TITLE_CASE_CATEGORIES_SQL),
    "cast_count_fields": (silver.cast_count_fields, silver.CAST_COUNT_FIELDS_SQL),
    "decode_amenity_lists": (silver.decode_amenity_lists, silver.DECODE_AMENITY_LISTS_SQL),
    "dedupe_image_paths": (silver.dedupe_image_paths, silver.DEDUPE_IMAGE_PATHS_SQL),
    "parse_modified_time": (silver.parse_modified_time, silver.PARSE_MODIFIED_TIME_SQL),
    "parse_listing_timestamps": (silver.parse_listing_timestamps, silver.PARSE_LISTING_TIMESTAMPS_SQL),
    "parse_month_year_fields": (silver.parse_month_year_fields, silver.PARSE_MONTH_YEAR_FIELDS_SQL),
    "validate_listing_rules": (validation.validate_listing_rules, silver.VALIDATE_LISTING_RULES_SQL),
    "current_listing_versions": (gold.current_listing_versions, gold.CURRENT_LISTING_VERSIONS_SQL),
    "listing_unit_prices": (gold.listing_unit_prices, gold.LISTING_UNIT_PRICES_SQL),
    "listing_outlier_mask": (gold.listing_outlier_mask, gold.LISTING_OUTLIER_MASK_SQL),
    "listing_buckets": (gold.listing_buckets, gold.LISTING_BUCKETS_SQL),
    "listing_flags": (gold.listing_flags, gold.LISTING_FLAGS_SQL),
    "listing_possession": (gold.listing_possession, gold.LISTING_POSSESSION_SQL),
    "listing_ages": (gold.listing_ages, gold.LISTING_AGES_SQL),
    "listing_vs_locality_median": (gold.listing_vs_locality_median, gold.LISTING_VS_LOCALITY_MEDIAN_SQL),
    "city_median_price": (marts.city_median_price, marts.CITY_MEDIAN_PRICE_SQL),
    "city_price_spread": (marts.city_price_spread, marts.CITY_PRICE_SPREAD_SQL),
    "market_inventory": (marts.market_inventory_job, marts.MARKET_INVENTORY_SQL),
    "segment_medians": (marts.segment_medians, marts.SEGMENT_MEDIANS_SQL),
    "segment_benchmark_confidence": (marts.segment_benchmark_confidence, marts.SEGMENT_BENCHMARK_CONFIDENCE_SQL),
    "segment_ppsf_quantiles": (marts.segment_ppsf_quantiles, marts.SEGMENT_PPSF_QUANTILES_SQL),
    "locality_ppsf_premium": (marts.locality_ppsf_premium, marts.LOCALITY_PPSF_PREMIUM_SQL),
    "locality_distinct_counts": (marts.locality_distinct_counts, marts.LOCALITY_DISTINCT_COUNTS_SQL),
    "locality_mix_shares": (marts.locality_mix_shares, marts.LOCALITY_MIX_SHARES_SQL),
    "project_listing_counts": (marts.project_listing_counts, marts.PROJECT_LISTING_COUNTS_SQL),
    "freshness_summary": (marts.freshness_summary, marts.FRESHNESS_SUMMARY_SQL),
    "listing_version_history": (reports.listing_version_history, reports.LISTING_VERSION_HISTORY_SQL),
    "top_sellers_by_city": (reports.top_sellers_by_city, reports.TOP_SELLERS_BY_CITY_SQL),
    "city_locality_rollup": (reports.city_locality_rollup, reports.CITY_LOCALITY_ROLLUP_SQL),
    "price_bucket_pivot": (reports.price_bucket_pivot, reports.PRICE_BUCKET_PIVOT_SQL),
    "new_listings_weekly": (reports.new_listings_weekly, reports.NEW_LISTINGS_WEEKLY_SQL),
    "listing_completeness_by_source": (reports.listing_completeness_by_source,
                                       reports.LISTING_COMPLETENESS_BY_SOURCE_SQL),
    "quarantine_summary": (reports.quarantine_summary, reports.QUARANTINE_SUMMARY_SQL),
    "raw_file_checks": (bronze.raw_file_checks, bronze.RAW_FILE_CHECKS_SQL),
    "json_only_scan": (bronze.json_only_scan, bronze.JSON_ONLY_SCAN_SQL),
    "fan_in_sources": (bronze.fan_in_sources, bronze.FAN_IN_SOURCES_SQL),
    "duplicate_file_deliveries": (bronze.duplicate_file_deliveries, bronze.DUPLICATE_FILE_DELIVERIES_SQL),
    "page_listing_counts": (bronze.page_listing_counts, bronze.PAGE_LISTING_COUNTS_SQL),
}


@pytest.fixture(scope="module")
def con(small_tables):
    return duck(small_tables)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, small_tables, con, name):
    job, sql = CASES[name]
    df = job(spark, small_tables)
    columns, expected, got = compare(df, con, sql)
    assert df.columns == columns
    assert got == expected
