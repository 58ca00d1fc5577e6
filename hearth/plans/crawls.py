"""Reports on fetched result pages: which to fetch again, and where they depart from the listing schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType, StructField, StructType, VariantType

from hearth.functions.arrays import json_whole
from hearth.plans import bronze, fields
from hearth.session import prepare_session
from hearth.sources.files import attach_source
from hearth.sources.tables import load, spread

c = F.col

PAGE_NAME = r"^page_([0-9]+)\.json$"
GIVEN_UP_LOG = "failed_pages.txt"

# Outcomes of an attempt at a page, in the order they count when they happen at the same time.
NOT_DELIVERED, NO_LISTINGS, GOOD = 0, 1, 2


# ---- pages to fetch again ----------------------------------------------------------------------------

def page_attempts(files: DataFrame, sources: DataFrame) -> DataFrame:
    """Every attempt at a result page: (source_name, page_no, at, outcome).

    A page file is an attempt, good if it yields a listing. Each page number in a log of given-up pages
    is one too; a number that repeats in a log counts once.
    """
    tagged = attach_source(files, sources).filter(c("source_name").isNotNull())
    pages = tagged.filter(c("file_name").rlike(PAGE_NAME)).withColumn(
        "page_no", F.regexp_extract("file_name", PAGE_NAME, 1).try_cast("bigint"))
    listed = bronze.page_counts(pages.withColumnsRenamed({"content": "raw_json", "file_path": "source_file_path"}),
                                "source_name", "page_no", c("landed_at").alias("at"), "file_size")
    good = (c("file_size") > 0) & (c("listing_rows") > c("null_listing_rows"))
    fetched = listed.select("source_name", "page_no", "at", F.when(good, GOOD).otherwise(NO_LISTINGS).alias("outcome"))

    numbers = F.transform(F.split("content", r"\r?\n"), lambda line: F.regexp_extract(line, r"^ *([0-9]+) *$", 1).try_cast("bigint"))
    given_up = tagged.filter(c("file_name") == GIVEN_UP_LOG).select(
        "source_name", F.explode(F.array_distinct(numbers)).alias("page_no"), c("landed_at").alias("at"), F.lit(NOT_DELIVERED).alias("outcome"))
    return fetched.unionByName(given_up).filter(c("page_no").isNotNull())


def pages_to_fetch(attempts: DataFrame) -> DataFrame:
    """Pages whose last attempt was not good, with the reason and the attempts since the last good one."""
    times = attempts.groupBy("source_name", "page_no", "at").agg(
        F.max("outcome").alias("outcome"), F.count_if(c("outcome") != GOOD).alias("bad"))
    last_good = F.max(F.when(c("outcome") == GOOD, c("at"))).over(Window.partitionBy("source_name", "page_no"))
    pages = times.withColumn("last_good_at", last_good).groupBy("source_name", "page_no", "last_good_at").agg(
        F.max("at").alias("last_attempt_at"), F.max_by("outcome", "at").alias("outcome"),
        F.sum(F.when(c("last_good_at").isNull() | (c("at") > c("last_good_at")), c("bad"))).alias("bad_attempts"))
    reason = F.when(c("outcome") == NOT_DELIVERED, "not delivered").otherwise("no listings")
    return pages.filter(c("outcome") != GOOD).select(
        "source_name", "page_no", reason.alias("reason"), "last_attempt_at", "bad_attempts", "last_good_at")


def page_recrawl_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result pages to fetch again, over the files of all crawls."""
    prepare_session(spark)
    return pages_to_fetch(page_attempts(spread(load(spark, tables_dir, "crawl_files")), bronze.feed_sources(spark, tables_dir)))


# ---- schema drift ------------------------------------------------------------------------------------

def json_type(value: Column) -> Column:
    """The JSON type of a variant value."""
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return (F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "ARRAY", "array")
            .when(kind == "OBJECT", "object").when(kind == "VOID", "null").otherwise("number"))


def expected_types() -> dict[str, str]:
    """JSON key -> JSON type of the listing schema."""
    def name(kind) -> str:
        return "array" if isinstance(kind, ArrayType) else "number" if isinstance(kind, NumericType) else "string"
    return {key: name(kind) for key, kind, _ in fields.LISTING_FIELDS}


def schema_drift(files: DataFrame) -> DataFrame:
    """Per key and JSON type found in the listings of well-formed pages: how often, in how many files, since when.

    ``expected_type`` is NULL for a key that the schema lacks. Where a listing repeats a key, its last value counts.
    """
    page = json_whole(c("content"), StructType([StructField("resultList", ArrayType(VariantType()))]))
    listings = files.select("file_path", "landed_at", F.explode(page["resultList"]).alias("listing"))
    listings = listings.filter(F.startswith(F.schema_of_variant("listing"), F.lit("OBJECT")))
    values = listings.lateralJoin(files.sparkSession.tvf.variant_explode(c("listing").outer()))
    per_file = values.groupBy("file_path", "landed_at", c("key").alias("raw_key"), json_type(c("value")).alias("json_type")).agg(
        F.count(F.lit(1)).alias("n"))
    expected = F.create_map(*[F.lit(x) for pair in expected_types().items() for x in pair])
    return per_file.groupBy("raw_key", "json_type").agg(
        F.sum("n").alias("listing_count"), F.count(F.lit(1)).alias("file_count"), F.min("landed_at").alias("first_landed_at")).select(
        "raw_key", "json_type", F.try_element_at(expected, c("raw_key")).alias("expected_type"), "listing_count", "file_count", "first_landed_at")


def feed_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema drift over all landing files."""
    files = bronze.landing_files(spark, tables_dir)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return schema_drift(files.filter(c("file_size") > 0))
