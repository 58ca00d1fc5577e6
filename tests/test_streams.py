"""Streams: equal to batch, restart-safe, and incremental."""

import os

from pyspark.sql import functions as F

from hearth.plans import bronze, gold, silver
from hearth.session import scratch_path
from hearth.sources.files import scan_files
from hearth.sources.layers import Layout, read_layer
from hearth.streaming import ingest, merge


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def write_file(root, rel, text):
    target = local(root) + rel
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target, "w", encoding="utf-8") as fh:
        fh.write(text)


# Made-up pages for these tests.
PAGE = '{\n  "resultList": [\n    {"id": "%d", "price": 5000000, "propertyTitle": "A long enough title",\n' \
       '     "url": "https://homes.example/p", "bedroomD": "2", "imgCt": 2}\n  ]\n}'


def sources(spark):
    return spark.createDataFrame([("src_a", "aws_s3", "Alpha", "/landing/src_a/"),
                                  ("src_b", "github", "Beta", "/landing/src_b/")],
                                 "source_name string, source_type string, city string, landing_uri string")


def test_landing_stream_restarts_and_matches_batch(spark):
    root = scratch_path(spark, "test-landing")
    layout = Layout(scratch_path(spark, "test-stream-tables"))
    src = sources(spark)
    write_file(root, "/landing/src_a/d1/page_0001.json", PAGE % 1)
    write_file(root, "/landing/src_b/d1/page_0001.json", PAGE % 2)
    write_file(root, "/landing/src_b/d1/empty.json", "")
    ingest.stream_landing(spark, root, src, layout)
    raw_path = layout.table("bronze", "listings_raw")
    assert read_layer(spark, raw_path).count() == 2
    # A run with no new files adds nothing.
    ingest.stream_landing(spark, root, src, layout)
    assert read_layer(spark, raw_path).count() == 2
    # A new file adds exactly its own row, whole (line breaks kept).
    write_file(root, "/landing/src_a/d2/page_0001.json", PAGE % 3)
    ingest.stream_landing(spark, root, src, layout)
    raw = read_layer(spark, raw_path)
    assert raw.count() == 3
    new = raw.filter(F.col("source_file_path") == "/landing/src_a/d2/page_0001.json").first()
    assert new["raw_json"] == PAGE % 3 and new["city"] == "Alpha"
    # Every micro-batch has its check counts.
    checks = ingest.batch_checks(spark, layout).orderBy("ingestion_time").collect()
    assert [(r["files"], r["city_present_failures"]) for r in checks] == [(2, 0), (1, 0)]
    batch = bronze.raw_rows(scan_files(spark, root), src).drop("ingestion_time")
    assert sorted(batch.collect()) == sorted(raw.drop("ingestion_time").collect())


def test_a_source_joins_later_with_its_own_checkpoint(spark):
    first, late = (scratch_path(spark, "test-landing") for _ in range(2))
    old, new = (Layout(scratch_path(spark, "test-stream-tables")) for _ in range(2))
    write_file(first, "/landing/src_a/page_0001.json", PAGE % 1)
    ingest.stream_bronze_to_silver(spark, first, sources(spark), old)
    before = {path: os.stat(path).st_mtime_ns for root, _, names in os.walk(local(old.root)) for path in (os.path.join(root, n) for n in names)}
    write_file(late, "/landing/src_c/page_0001.json", PAGE % 2)
    joined = spark.createDataFrame([("src_c", "rest_api", "Gamma", "/landing/src_c/")], sources(spark).schema)
    for _ in range(2):
        ingest.stream_bronze_to_silver(spark, late, joined, new)
    assert before == {path: os.stat(path).st_mtime_ns for root, _, names in os.walk(local(old.root)) for path in (os.path.join(root, n) for n in names)}
    for table in (("bronze", "listings_raw"), ("silver", "silver_validated")):
        rows = ingest.read_all(spark, [old, new], *table)
        assert sorted(r["source_name"] for r in rows.collect()) == ["src_a", "src_c"]


def test_chained_streams_split_flat_rows(spark):
    root = scratch_path(spark, "test-landing-chain")
    layout = Layout(scratch_path(spark, "test-chain-tables"))
    src = sources(spark)
    write_file(root, "/landing/src_a/page_0001.json", PAGE % 1)
    write_file(root, "/landing/src_b/broken.json", '{"resultList": [')
    ingest.stream_bronze_to_silver(spark, root, src, layout)
    write_file(root, "/landing/src_b/page_0002.json", PAGE % 2)
    ingest.stream_bronze_to_silver(spark, root, src, layout)
    counts = {r["source_name"]: r.asDict() for r in ingest.source_counts(spark, layout, src).collect()}
    assert counts["src_a"]["raw_files"] == 1 and counts["src_b"]["raw_files"] == 2
    for row in counts.values():
        assert row["valid_rows"] + row["quarantined_rows"] == row["flattened_rows"]
    assert counts["src_b"]["flattened_rows"] == 2 and counts["src_b"]["quarantined_rows"] == 1


def test_merge_equals_batch_and_replay_is_harmless(spark, small_tables):
    records = silver.records(spark, small_tables)
    state = scratch_path(spark, "test-merge")
    cuts = sorted(r[0] for r in records.select("ingestion_time").distinct().collect())
    bounds = [cuts[0], cuts[len(cuts) // 3], cuts[2 * len(cuts) // 3], cuts[-1]]
    batches = [records.filter(F.col("ingestion_time") <= bounds[1]),
               records.filter((F.col("ingestion_time") > bounds[1]) & (F.col("ingestion_time") <= bounds[2])),
               records.filter(F.col("ingestion_time") > bounds[2])]
    for i, b in enumerate(batches):
        merge.merge_batch(b, i, state)
    first = sorted(merge.current_table(spark, state).collect())
    merge.merge_batch(batches[-1], len(batches) - 1, state)
    assert sorted(merge.current_table(spark, state).collect()) == first
    expected = gold.current_listing_versions(spark, small_tables).select(*merge.OUTPUT_COLUMNS)
    assert first == sorted(expected.collect())
    # A small batch rewrites only the buckets it touches.
    one = records.filter(F.col("record_id") == records.agg(F.max("record_id")).first()[0])
    merge.merge_batch(one, len(batches), state)
    written = merge._ids(spark, f"{state}/current/batch_id={len(batches)}", "bucket=")
    assert len(written) == 1
    # It also reads only that bucket of the version history.
    history = merge.seen_versions(spark, state, len(batches), {written[0]}).withColumn("file", F.input_file_name())
    assert all(f"/bucket={written[0]}/" in r["file"] for r in history.select("file").distinct().collect())
    assert sorted(merge.current_table(spark, state).collect()) == first


def test_merge_reads_and_cleans_a_batch_once(spark, small_tables):
    records, read = silver.records(spark, small_tables), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    merge.merge_batch(records.mapInArrow(counted, records.schema), 0, scratch_path(spark, "test-merge-once"))
    assert read.value == records.count()


def test_glob_keeps_only_json_names(spark):
    from hearth.sources.files import glob_to_regex, name_matches
    root = scratch_path(spark, "test-glob")
    write_file(root, "/landing/src_a/page_0001.json", PAGE % 1)
    write_file(root, "/landing/src_a/failed_pages.txt", "page 2 failed\n")  # made-up failure log
    write_file(root, "/landing/src_a/PAGE_0003.JSON", PAGE % 3)
    names = sorted(r["file_name"] for r in scan_files(spark, root, glob="*.json").collect())
    assert names == ["page_0001.json"]
    assert glob_to_regex("*.json") == r"^[^/]*\.json$"
    df = spark.createDataFrame([("a.json",), ("b.txt",), ("c.JSON",)], "n string")
    assert [r[0] for r in df.filter(name_matches(F.col("n"), "*.json")).collect()] == ["a.json"]
