"""Bronze to gold on hand-made pages, rules on edge values, and invariants on the table sets."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from hearth.operators.groups import compare_to_parent
from hearth.plans import bronze, gold, marts, runner, silver
from hearth.session import scratch_path
from hearth.sources.layers import Layout

T0 = dt.datetime(2026, 6, 30, 12, 0)

# Made-up listings and pages for these tests; hosts use the reserved .example domain.
LISTING = {"id": "101", "encId": "E1", "url": "https://homes.example/p/101", "propertyTitle": "2 BHK Flat in Testville",
           "ctName": "Testville", "lmtDName": "Old Town", "price": 5000000, "caSqFt": 1000.0, "bedroomD": "2",
           "imgCt": 3, "modifiedDate": "Today", "pmtLat": 12.0, "pmtLong": 77.0}


def page(*listings, indent=2, **extra):
    return json.dumps({"resultList": list(listings), **extra}, indent=indent)


PAGES = {
    "/landing/src_a/p1.json": page(LISTING, dict(LISTING, id="102", encId="E2")),
    "/landing/src_a/truncated.json": page(LISTING)[:40],
    "/landing/src_a/empty_object.json": "{}",
    "/landing/src_a/empty_list.json": page(),
    "/landing/src_b/with_null.json": page(dict(LISTING, id="103"), None),
    "/landing/src_b/failed_pages.txt": "page 7 failed: timeout\n",
    "/landing/src_b/minified.json": json.dumps({"resultList": [dict(LISTING, id="104", price="85 Lac", extra=1)],
                                                "meta": {"page": 3}}),
    "/landing/src_b/zero.json": "",
}


@pytest.fixture(scope="module")
def files(spark):
    rows = [(p, p.rsplit("/", 1)[1], len(c.encode()), T0, c) for p, c in PAGES.items()]
    return spark.createDataFrame(rows, "file_path string, file_name string, file_size bigint, "
                                       "mod_time timestamp, content string")


@pytest.fixture(scope="module")
def sources(spark):
    return spark.createDataFrame([("src_a", "aws_s3", "Alpha", "/landing/src_a/"),
                                  ("src_b", "github", "Beta", "/landing/src_b/")],
                                 "source_name string, source_type string, city string, landing_uri string")


def test_raw_rows_one_per_nonempty_file(spark, files, sources):
    raw = bronze.raw_rows(files, sources, F.lit(T0))
    assert raw.columns == list(bronze.RAW_COLUMNS)
    got = {r["source_file_path"]: r for r in raw.collect()}
    assert set(got) == set(PAGES) - {"/landing/src_b/zero.json"}
    assert got["/landing/src_a/p1.json"]["raw_json"] == PAGES["/landing/src_a/p1.json"]
    assert got["/landing/src_b/minified.json"]["city"] == "Beta"


def test_page_counts_and_flatten(spark, files, sources):
    raw = bronze.raw_rows(files, sources, F.lit(T0))
    counts = {r[0]: (r[1], r[2]) for r in bronze.page_counts(raw).collect()}
    assert counts == {
        "/landing/src_a/p1.json": (2, 0), "/landing/src_a/truncated.json": (1, 1),
        "/landing/src_a/empty_object.json": (1, 1), "/landing/src_a/empty_list.json": (1, 1),
        "/landing/src_b/with_null.json": (2, 1), "/landing/src_b/failed_pages.txt": (1, 1),
        "/landing/src_b/minified.json": (1, 0)}
    flat = bronze.flatten_pages(raw)
    assert len(flat.columns) == 76
    assert flat.count() == sum(n for n, _ in counts.values())
    wrong_type = flat.filter(F.col("listing_id") == "104").first()
    assert wrong_type["price"] is None and wrong_type["enc_id"] == "E1"


def test_null_rows_fail_seven_rules(spark, files, sources):
    raw = bronze.raw_rows(files, sources, F.lit(T0))
    judged = silver.judge(silver.clean_listings(bronze.flatten_pages(raw)))
    empty = judged.filter(F.col("source_file_path") == "/landing/src_a/empty_object.json").first()
    assert empty["failed_expectations"] == ["listing_id_exists", "listing_id_positive", "price_reasonable",
                                            "bedrooms_valid", "title_length", "url_valid", "has_images"]
    valid, bad = silver.route(judged, F.lit(T0))
    assert valid.count() + bad.count() == judged.count()
    assert "is_valid" not in valid.columns and "quarantine_timestamp" in bad.columns


def rule_failures(spark, **values):
    row = {"listing_id": 1, "price": 5_000_000, "covered_area_sqft": 1000.0, "bedrooms": 2, "bathrooms": 2,
           "floor_no": 1, "total_floors": 4, "property_title": "A long enough title", "url": "https://x.example",
           "latitude": 12.0, "longitude": 77.0, "image_count": 1}
    row.update(values)
    ddl = ("listing_id long, price long, covered_area_sqft double, bedrooms long, bathrooms long, floor_no long, "
           "total_floors long, property_title string, url string, latitude double, longitude double, image_count int")
    return silver.judge(spark.createDataFrame([tuple(row.values())], ddl)).first()["failed_expectations"]


def test_rule_edges(spark):
    assert rule_failures(spark, price=499_999) == ["price_reasonable"]
    assert rule_failures(spark, price=500_000) == []
    assert rule_failures(spark, price=1_000_000_000) == []
    assert rule_failures(spark, price=None) == ["price_reasonable"]
    assert rule_failures(spark, floor_no=None) == []
    assert rule_failures(spark, floor_no=5) == ["floor_within_building"]
    assert rule_failures(spark, url="2-BHK-flat") == []
    assert rule_failures(spark, url="httpx") == []
    assert rule_failures(spark, url="HTTP://a") == ["url_valid"]
    assert rule_failures(spark, url="/a") == ["url_valid"]
    assert rule_failures(spark, latitude=12.0, longitude=None) == []
    assert rule_failures(spark, latitude=95.0, longitude=None) == ["coordinates_valid_if_present"]
    assert rule_failures(spark, latitude=0.0, longitude=0.0) == []
    assert rule_failures(spark, covered_area_sqft=None, bathrooms=None) == []


def test_older_valid_version_beats_newer_invalid(spark, files, sources):
    older = dict(LISTING, id="500", encId="E-old", modifiedDate="Jun 01, '26")
    newer = dict(LISTING, id="500", encId="E-new", modifiedDate="Jun 20, '26", price=10)
    rows = [("/landing/src_a/v1.json", "v1.json", 1, T0, page(older)),
            ("/landing/src_a/v2.json", "v2.json", 1, T0, page(newer))]
    f = spark.createDataFrame(rows, files.schema)
    judged = silver.judge(silver.clean_listings(bronze.flatten_pages(bronze.raw_rows(f, sources, F.lit(T0)))))
    valid, _ = silver.route(judged, F.lit(T0))
    master = gold.listing_master(valid)
    assert [r["enc_id"] for r in master.collect()] == ["E-old"]


def test_null_property_type_keeps_row_without_city_median(spark):
    child = spark.createDataFrame([("C", None, 2, 10.0), ("C", "Villa", 2, 12.0)],
                                  "city_name string, property_type string, bedrooms long, m double")
    parent = spark.createDataFrame([("C", None, 2, 99.0), ("C", "Villa", 2, 11.0)],
                                   "city_name string, property_type string, bedrooms long, cm double")
    got = {r["property_type"]: r["cm"] for r in
           compare_to_parent(child, parent, ["city_name", "property_type", "bedrooms"]).collect()}
    assert got == {None: None, "Villa": 11.0}


def test_full_refresh_rerun_adds_nothing(spark, files, sources):
    root = scratch_path(spark, "test-refresh")
    first = {r[0]: r[1] for r in runner.full_refresh(spark, files, sources, root).collect()}
    second = {r[0]: r[1] for r in runner.full_refresh(spark, files, sources, root).collect()}
    assert first == second
    assert first["listings_raw"] == 7 and first["bronze_flattened"] == 9 == first["silver_cleaned"]
    assert first["silver_validated"] + first["silver_quarantine"] == first["silver_cleaned"]


def test_invariants_on_tables(spark, small_tables):
    records = silver.records(spark, small_tables)
    cleaned = silver.cleaned_records(spark, small_tables)
    assert cleaned.count() == records.select("record_id").distinct().count()
    judged = silver.judge(cleaned)
    valid, bad = silver.route(judged)
    assert valid.count() + bad.count() == cleaned.count()
    master = gold.listing_master_current(spark, small_tables)
    n = master.count()
    assert master.select("listing_id").distinct().count() == n
    assert len(master.columns) == 118
    assert "validated_timestamp" in master.columns and "is_valid" not in master.columns
    for name, build in marts.MARTS.items():
        total = build(master).agg(F.sum("listing_count")).first()[0]
        if name != "gold_project_summary":
            assert total == n, name


def test_repartitioning_changes_nothing(spark, small_tables):
    base = marts.city_median_price(spark, small_tables).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        again = marts.city_median_price(spark, small_tables).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert sorted(base) == sorted(again)


def test_approx_sellers_within_bound(spark, data_root):
    from hearth.plans import reports
    tables = f"{data_root}/sf0.01"
    approx = {r["city_name"]: r["approx_seller_count"]
              for r in reports.approx_distinct_sellers_by_city(spark, tables).collect()}
    exact = {r["city_name"]: r["n"] for r in gold.current_listings(spark, tables).groupBy("city_name")
             .agg(F.count_distinct("owner_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for city, n in exact.items():
        assert abs(approx[city] - n) <= 0.15 * n, city


def test_raw_ingest_rerun_appends_nothing(spark, files, sources):
    from hearth.sources.layers import Layout, read_layer
    layout = Layout(scratch_path(spark, "test-raw-ingest"))
    first = runner.ingest_raw(spark, files, sources, layout, runner.run_clock(spark))
    assert first["files"] == 7 and first["raw_json_not_empty_failures"] == 0
    second = runner.ingest_raw(spark, files, sources, layout, runner.run_clock(spark))
    assert second["files"] == 0
    assert read_layer(spark, layout.table("bronze", "listings_raw")).count() == 7


def test_stopped_runs_are_completed(spark, files, sources):
    whole, stopped = Layout(scratch_path(spark, "test-whole")), Layout(scratch_path(spark, "test-stopped"))
    runner.ingest(spark, files, sources, whole, F.lit(T0))
    expected = runner.table_counts(spark, whole).collect()
    # A first run that ends after the raw table, and a second one that ends after the flat table.
    runner.ingest_raw(spark, files, sources, stopped, F.lit(T0))
    raw = runner.read_layer(spark, stopped.table(runner.BRONZE, runner.RAW))
    runner.append_layer(bronze.flatten_pages(raw), stopped.table(runner.BRONZE, runner.FLAT))
    for _ in range(2):
        runner.ingest(spark, files, sources, stopped, F.lit(T0))
    assert runner.table_counts(spark, stopped).collect() == expected
    assert runner.read_layer(spark, stopped.table(runner.BRONZE, runner.RAW_CHECKS)).count() == 3
