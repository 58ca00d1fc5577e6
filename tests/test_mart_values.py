"""Marts of four made-up listings, with expected values worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hearth.functions import derive
from hearth.plans import bronze, gold, marts, silver
from hearth.session import materialize
from tests.test_pipeline import LISTING, page

NOW = dt.datetime(2026, 6, 30, 12, 0)

# All have two bedrooms and 1,000 square feet, so the price per square foot is the price / 1,000.
LISTINGS = [
    dict(LISTING, id="1", price=5_000_000, prjname="Lake View", propTypeD="apartment", landmark="Old Mill"),
    dict(LISTING, id="2", price=6_000_000, prjname=" Lake View ", propTypeD="Apartment"),
    dict(LISTING, id="3", price=10_000_000, prjname=" ", propTypeD="apartment", pmtLat=None),
    dict(LISTING, id="4", price=9_000_000, lmtDName="New Town", propTypeD="apartment", devName="Builders", landmark="Mill", seoDesc="Sunny",
         amenities='["Lift"]', luxAmenitiesD='["Pool"]', floorNo="2", floors="5", bathD="2", oname="Sam", prjname="Riverside", companyname="Homes"),
]


@pytest.fixture(scope="module")
def master(spark):
    files = spark.createDataFrame([("/landing/src_a/p.json", "p.json", 1, NOW, page(*LISTINGS))],
                                  "file_path string, file_name string, file_size bigint, mod_time timestamp, content string")
    sources = spark.createDataFrame([("src_a", "github", "Alpha", "/landing/src_a/")], "source_name string, source_type string, city string, landing_uri string")
    flat = bronze.flatten_pages(bronze.raw_rows(files, sources, F.lit(NOW)))
    valid, _ = silver.route(silver.judge(silver.clean_listings(flat)))
    return materialize(gold.listing_master(valid), "test-master")


def rows(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def agree(row, **expected):
    assert {name: row[name] for name in expected} == expected


def test_master_has_segment_medians(master):
    got = rows(master, "listing_id")
    assert len(master.columns) == 118
    agree(got[3], segment_median_price=6_000_000, segment_median_price_per_sqft=6000.0, locality_median_price=6_000_000, price_vs_locality_median_pct=66.67)
    agree(got[4], segment_median_price=9_000_000, segment_median_price_per_sqft=9000.0, price_vs_locality_median_pct=0.0)


def test_city_and_locality_summary(master):
    city = rows(marts.city_summary(master), "city_name")["Testville"]
    agree(city, listing_count=4, locality_count=2, avg_price=7_500_000.0, median_price=6_000_000, min_price=5_000_000, max_price=10_000_000,
          apartment_listing_count=4, villa_listing_count=0, pct_with_coordinates=75.0, pct_with_project_name=75.0)
    old = rows(marts.locality_summary(master), "locality_name")["Old Town"]
    agree(old, listing_count=3, avg_price=7_000_000.0, median_price=6_000_000)


def test_price_benchmark(master):
    got = rows(marts.price_benchmark(master), "locality_name")
    agree(got["Old Town"], listing_count=3, stddev_price=2645751.31, avg_price_per_sqft=7000.0, median_price_per_sqft=6000.0, p25_price_per_sqft=5000.0,
          p75_price_per_sqft=10000.0, city_median_ppsf_for_same_segment=6000.0, locality_ppsf_premium_vs_city_pct=0.0, benchmark_confidence="Low")
    agree(got["New Town"], median_price_per_sqft=9000.0, locality_ppsf_premium_vs_city_pct=50.0, stddev_price=None)


def test_project_summary(master):
    got = rows(marts.project_summary(master), "project_name")
    assert set(got) == {"Lake View", "Riverside"}
    agree(got["Lake View"], listing_count=2, bedroom_config_count=1, avg_price=5_500_000.0, median_price=5_000_000, min_price=5_000_000,
          max_price=6_000_000, pct_with_coordinates=100.0)


def test_quality_coverage(master):
    got = rows(marts.quality_coverage_mart(master), "locality_name")
    # All but the carpet area: 14 of 15 fields.
    agree(got["New Town"], pct_with_carpet_area=0.0, pct_with_bathrooms=100.0, quality_score=93.33, quality_band="High")
    # Coordinates and project 66.67 each, images, area and benchmark 100 each, landmark 33.33: 466.67 / 15.
    agree(got["Old Town"], pct_with_coordinates=66.67, pct_with_landmark=33.33, quality_score=31.11, quality_band="Low")


def test_quality_band_edges(spark):
    scores = spark.createDataFrame([(85.0,), (84.99,), (65.0,), (64.99,)], "s double")
    assert [r[0] for r in scores.select(derive.score_band("s")).collect()] == ["High", "Medium", "Medium", "Low"]
