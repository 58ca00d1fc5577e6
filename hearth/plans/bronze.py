"""Bronze layer: land every file as one raw row, then flatten pages into listing rows.

Raw rows carry file lineage and source tags; the five raw checks only count failures. Flattening
parses each page once against the fixed listing schema and explodes only the outer array, so a
bad, empty or non-JSON page yields exactly one all-NULL row and no page is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import quality
from hearth.operators.nested import explode_records, parse_envelope, project_fields
from hearth.plans import fields
from hearth.session import prepare_session
from hearth.sources.files import attach_source, name_matches
from hearth.sources.tables import load, spread

RAW_COLUMNS = ("raw_json", "source_file_name", "source_file_path", "source_file_size", "source_mod_time",
               "city", "source_name", "source_type", "ingestion_time")


def raw_rows(files: DataFrame, sources: DataFrame, now: Column | None = None) -> DataFrame:
    """One raw row per non-empty file: its whole text, lineage, source tags and the run clock."""
    now = F.current_timestamp() if now is None else now
    tagged = attach_source(files.filter(F.col("file_size") > 0), sources)
    return tagged.select(
        F.col("content").alias("raw_json"),
        F.col("file_name").alias("source_file_name"),
        F.col("file_path").alias("source_file_path"),
        F.col("file_size").alias("source_file_size"),
        F.col("mod_time").alias("source_mod_time"),
        F.col("city"), F.col("source_name"), F.col("source_type"),
        now.alias("ingestion_time"),
    )


def raw_checks() -> dict[str, Column]:
    """The five checks on raw rows (a NULL outcome counts as a failure)."""
    c = F.col
    return {
        "raw_json_not_empty": c("raw_json").isNotNull() & (F.length(F.trim(c("raw_json"))) > 0),
        "city_present": c("city").isNotNull(),
        "source_file_present": c("source_file_name").isNotNull(),
        "source_path_present": c("source_file_path").isNotNull(),
        "ingestion_time_present": c("ingestion_time").isNotNull(),
    }


def flatten_pages(raw: DataFrame) -> DataFrame:
    """One flat row per listing occurrence: 8 lineage columns, then the 68 listing fields."""
    parsed = parse_envelope(raw, "raw_json", fields.page_schema(), into="__page")
    exploded = explode_records(parsed, F.col("__page.resultList"), into="__listing")
    return project_fields(exploded, "__listing", fields.listing_key_map(), carry=fields.LINEAGE_RENAMES)


def page_counts(raw: DataFrame, *carry: Column | str) -> DataFrame:
    """Per raw page: flat rows it yields, and how many of them hold no listing. No shuffle."""
    parsed = parse_envelope(raw, "raw_json", fields.page_schema(), into="__page")
    arr = F.col("__page.resultList")
    n = F.coalesce(F.array_size(arr), F.lit(0))
    return parsed.select(
        "source_file_path", *carry,
        F.when(n > 0, n).otherwise(F.lit(1)).cast("long").alias("listing_rows"),
        F.when(n > 0, F.array_size(F.filter(arr, lambda x: x.isNull()))).otherwise(F.lit(1))
        .cast("long").alias("null_listing_rows"),
    )


# ---- jobs over a landing-file inventory table ---------------------------------------------------------

def landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing-file inventory (file frame columns plus ``landed_at``)."""
    prepare_session(spark)
    return spread(load(spark, tables_dir, "landing_files"))


def feed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "feed_sources")


def raw_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows for every landing file, all sources in one job."""
    return raw_rows(landing_files(spark, tables_dir), feed_sources(spark, tables_dir))


def raw_file_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure counts of the five raw checks; rows are only counted."""
    return quality.expectation_counts(raw_table(spark, tables_dir), raw_checks())


def json_only_scan(spark: SparkSession, tables_dir: str, pattern: str = "*.json") -> DataFrame:
    """Non-empty landing files whose name matches ``pattern``, with their source."""
    files = landing_files(spark, tables_dir)
    files = files.filter((F.col("file_size") > 0) & name_matches(F.col("file_name"), pattern))
    return attach_source(files, feed_sources(spark, tables_dir)).select(
        F.col("file_path").alias("source_file_path"), "source_name", F.col("file_size").alias("source_file_size"))


def fan_in_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each source contributed to the single raw table (sources without files show 0)."""
    per_source = (raw_table(spark, tables_dir).groupBy("source_name")
                  .agg(F.count(F.lit(1)).alias("file_count"), F.sum("source_file_size").alias("total_bytes")))
    sources = feed_sources(spark, tables_dir)
    return (sources.join(per_source, "source_name", "left")
            .select("source_name", "city", "source_type",
                    F.coalesce(F.col("file_count"), F.lit(0)).cast("long").alias("file_count"),
                    F.coalesce(F.col("total_bytes"), F.lit(0)).cast("long").alias("total_bytes")))


def flatten_listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat listing table of every landing page."""
    return flatten_pages(raw_table(spark, tables_dir))


def page_listing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat rows per landing page, including the single NULL row of a bad or empty page."""
    return page_counts(raw_table(spark, tables_dir))


def duplicate_file_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of non-empty files with identical bytes under different paths.

    Files are grouped by a SHA-256 digest and the size, so only the digest crosses the shuffle,
    never the file text.
    """
    files = attach_source(landing_files(spark, tables_dir).filter(F.col("file_size") > 0),
                          feed_sources(spark, tables_dir))
    keyed = files.select(F.sha2(F.col("content"), 256).alias("digest"), "file_size", "file_path",
                         "landed_at", "source_name")
    groups = keyed.groupBy("digest", "file_size").agg(
        F.min(F.struct("landed_at", "file_path")).alias("first"),
        F.count(F.lit(1)).alias("copy_count"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.count_distinct("source_name").alias("source_count"))
    return groups.filter(F.col("copy_count") >= 2).select(
        F.col("first.file_path").alias("first_file_path"), "copy_count", "first_landed_at", "last_landed_at",
        "source_count")


# ---- DuckDB statements of the file reports (used by tests) ---------------------------------------------

_FILES = """WITH files AS (
  SELECT f.*, s.source_name, s.city, s.source_type FROM landing_files f
  LEFT JOIN feed_sources s ON starts_with(f.file_path, s.landing_uri)
  WHERE f.file_size > 0
)
"""

RAW_FILE_CHECKS_SQL = _FILES + """SELECT count(*) AS files,
  count_if(content IS NULL OR length(trim(content)) = 0) AS raw_json_not_empty_failures,
  count_if(city IS NULL) AS city_present_failures, count_if(file_name IS NULL) AS source_file_present_failures,
  count_if(file_path IS NULL) AS source_path_present_failures, CAST(0 AS BIGINT) AS ingestion_time_present_failures
FROM files"""

JSON_ONLY_SCAN_SQL = _FILES + """SELECT file_path AS source_file_path, source_name, file_size AS source_file_size
FROM files WHERE file_name LIKE '%.json'"""

FAN_IN_SOURCES_SQL = _FILES + """SELECT s.source_name, s.city, s.source_type, count(f.file_path) AS file_count,
  CAST(coalesce(sum(f.file_size), 0) AS BIGINT) AS total_bytes
FROM feed_sources s LEFT JOIN files f USING (source_name) GROUP BY s.source_name, s.city, s.source_type"""

DUPLICATE_FILE_DELIVERIES_SQL = _FILES + """SELECT arg_min(file_path, (landed_at, file_path)) AS first_file_path,
  count(*) AS copy_count, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
  count(DISTINCT source_name) AS source_count
FROM files GROUP BY content HAVING count(*) >= 2"""

PAGE_LISTING_COUNTS_SQL = """WITH pages AS (
  SELECT file_path, CASE WHEN json_valid(content) AND json_type(content) = 'OBJECT'
                         THEN json_extract(content, '$.resultList') END AS result_list
  FROM landing_files WHERE file_size > 0
), arrays AS (
  SELECT file_path, CASE WHEN json_type(result_list) = 'ARRAY' THEN from_json(result_list, '["JSON"]') END AS arr
  FROM pages
)
SELECT file_path AS source_file_path,
  CAST(CASE WHEN len(arr) > 0 THEN len(arr) ELSE 1 END AS BIGINT) AS listing_rows,
  CAST(CASE WHEN len(arr) > 0 THEN len(list_filter(arr, lambda x: x IS NULL OR json_type(x) = 'NULL')) ELSE 1 END
       AS BIGINT) AS null_listing_rows
FROM arrays"""
