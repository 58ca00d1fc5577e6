"""Silver layer: clean every flat listing row, judge it against the listing rules, and route it.

Cleaning never drops a row. Each column goes through its stages in a fixed order, because later
stages read earlier results: text cleaning, then the integer cast, timestamp, month-year date,
amenity array, link, address or description cleaning, image de-duplication, and finally title case;
the relative modified time reads the cleaned modified text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions import arrays, dates, text
from hearth.operators import quality
from hearth.operators.groups import broadcast_if_small, join_on_keys
from hearth.operators.quality import optional, required
from hearth.plans import fields
from hearth.session import materialize, prepare_session
from hearth.sources.tables import load, spread


def _column_steps(name: str) -> list[Callable[[Column], Column]]:
    """The cleaning steps of one column, in stage order."""
    steps: list[Callable[[Column], Column]] = []
    if name in fields.TEXT_COLUMNS:
        steps.append(text.clean_text)
    if name in fields.LONG_COLUMNS:
        steps.append(text.to_long)
    if name in fields.TIMESTAMP_COLUMNS:
        steps.append(dates.parse_timestamp)
    if name == "available_from":
        steps.append(dates.parse_month_year)
    if name in fields.AMENITY_COLUMNS:
        steps.append(arrays.decode_string_array)
    if name in fields.URL_COLUMNS:
        steps.append(text.clean_url)
    if name in fields.ADDRESS_COLUMNS:
        steps.append(text.clean_address)
    if name in fields.DESCRIPTION_COLUMNS:
        steps.append(text.clean_description)
    if name == "all_image_paths":
        steps.append(arrays.distinct_elements)
    if name in fields.CATEGORY_COLUMNS:
        steps.append(text.title_case)
    if name == "price":
        # Already a 64-bit number; the cast only pins the type.
        steps.append(lambda c: c.cast("long"))
    return steps


def _cleaned(name: str) -> Column:
    expr = F.col(name)
    for step in _column_steps(name):
        expr = step(expr)
    return expr.alias(name)


def clean_listings(flat: DataFrame) -> DataFrame:
    """The silver table: every flat row, cleaned in place, plus ``modified_ts``.

    Each column's steps are composed into one expression and the whole stage is one projection
    (columns not in the listing record, such as lineage, pass through). ``modified_ts`` reads the
    cleaned modified text, anchored on the file's modification date.
    """
    modified = dates.parse_relative_timestamp(text.clean_text(F.col("modified_date_raw")),
                                              F.col("source_file_modification_time"))
    return flat.select(*[_cleaned(name) for name in flat.columns], modified.alias("modified_ts"))


# Rule thresholds (inclusive ranges).
PRICE_MIN, PRICE_MAX = 500_000, 1_000_000_000
AREA_MIN = 100
ROOMS_MIN, ROOMS_MAX = 1, 10
TITLE_MIN_CHARS = 15


def listing_rules() -> list[quality.Rule]:
    """The eleven listing rules, in reporting order. Required rules fail on NULL."""
    c = F.col
    return [
        required("listing_id_exists", c("listing_id").isNotNull()),
        required("listing_id_positive", c("listing_id") > 0),
        required("price_reasonable", c("price").between(PRICE_MIN, PRICE_MAX)),
        optional("covered_area_valid", c("covered_area_sqft") >= AREA_MIN),
        required("bedrooms_valid", c("bedrooms").between(ROOMS_MIN, ROOMS_MAX)),
        optional("bathrooms_valid", c("bathrooms").between(ROOMS_MIN, ROOMS_MAX)),
        optional("floor_within_building", c("floor_no") <= c("total_floors")),
        required("title_length", F.length(F.trim(c("property_title"))) >= TITLE_MIN_CHARS),
        required("url_valid", c("url").rlike("^(http|[0-9])")),
        optional("coordinates_valid_if_present",
                 c("latitude").between(-90, 90) & c("longitude").between(-180, 180)),
        required("has_images", c("image_count") > 0),
    ]


def judge(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows plus ``failed_expectations``, ``failed_expectation_count`` and ``is_valid``."""
    return quality.evaluate_rules(cleaned, listing_rules())


def route(judged: DataFrame, now: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """(validated, quarantine): complementary, so each judged row lands in exactly one."""
    now = F.current_timestamp() if now is None else now
    return quality.validated(judged, now), quality.quarantined(judged, now)


# ---- the row feed ------------------------------------------------------------------------------

def records(spark: SparkSession, tables_dir: str, table: str = "listing_records") -> DataFrame:
    """The delivered listing records (flat rows with lineage and a delivery ``record_id``)."""
    prepare_session(spark)
    return spread(load(spark, tables_dir, table))


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per ``record_id``: a redelivered record is an exact copy of its first delivery."""
    return df.dropDuplicates(["record_id"])


def distinct_wide_records(df: DataFrame) -> DataFrame:
    """``distinct_records`` for whole rows of a stored table: only redelivered records are shuffled and sorted.

    Which records these are is found from the ids alone.
    """
    again = broadcast_if_small(materialize(df.groupBy("record_id").count().filter("count > 1").select("record_id"), "redelivered"))
    once, repeated = (join_on_keys(df, again, ["record_id"], how) for how in ("left_anti", "left_semi"))
    return once.unionByName(distinct_records(repeated))


def cleaned_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows of the record feed, one per delivered record."""
    return clean_listings(distinct_wide_records(records(spark, tables_dir)))


def cleaned_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows of every delivery, redelivered copies included (cleaning is per row, so copies
    stay identical); reports project their few columns first and then keep one row per record, so
    the de-duplication shuffle carries only those columns."""
    return clean_listings(records(spark, tables_dir))


# ---- per-stage reports over the record feed ---------------------------------------------------

def _stage(spark: SparkSession, tables_dir: str, columns: tuple[str, ...]) -> DataFrame:
    return distinct_records(cleaned_deliveries(spark, tables_dir).select("record_id", *columns))


def clean_listing_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole silver table: every delivered record once, all fields cleaned."""
    return cleaned_records(spark, tables_dir).drop("record_id")


def clean_text_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null tokens and whitespace cleaned in free-text fields."""
    return _stage(spark, tables_dir, ("city_name", "locality_name", "owner_name", "company_name",
                                      "contact_name", "posted_label"))


def clean_url_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links with every whitespace character removed."""
    return _stage(spark, tables_dir, fields.URL_COLUMNS)


def clean_address_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses with whitespace before commas removed."""
    return _stage(spark, tables_dir, fields.ADDRESS_COLUMNS)


def clean_description_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions and titles with lower-case line-break tags replaced by spaces."""
    return _stage(spark, tables_dir, fields.DESCRIPTION_COLUMNS)


def title_case_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categorical fields in title case."""
    return _stage(spark, tables_dir, fields.CATEGORY_COLUMNS)


def cast_count_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id and count text as 64-bit integers."""
    return _stage(spark, tables_dir, fields.LONG_COLUMNS + ("price",))


def decode_amenity_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amenity text as clean, repeat-free arrays with their sizes."""
    return (_stage(spark, tables_dir, fields.AMENITY_COLUMNS)
            .withColumn("amenity_count", arrays.element_count("amenities"))
            .withColumn("lux_amenity_count", arrays.element_count("lux_amenities")))


def dedupe_image_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image lists without repeated links; the stated image count is kept."""
    return _stage(spark, tables_dir, ("all_image_paths", "image_count"))


def parse_modified_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative or absolute modified text as a timestamp anchored on the file's date."""
    return _stage(spark, tables_dir, ("modified_ts",))


def parse_listing_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting, last-access and last-contact text as timestamps."""
    return _stage(spark, tables_dir, fields.TIMESTAMP_COLUMNS)


def parse_month_year_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-year text as the first day of that month."""
    return distinct_records(cleaned_deliveries(spark, tables_dir).select(
        "record_id", "available_from", dates.parse_month_year(F.col("possession_status")).alias("possession_month")))


# ---- DuckDB statement of the same cleaning and rules (tests compare the Spark jobs with it) ----------

def _sql_text(col: str) -> str:
    """clean_text in DuckDB: tokens first, then whitespace runs (Java's \\s includes \\v) to one space."""
    return (f"CASE WHEN lower(trim({col})) IN ('', 'null', 'none', 'na', 'n/a') THEN NULL "
            f"ELSE trim(regexp_replace({col}, '[\\s\\v]+', ' ', 'g')) END")


_SQL_ISO = "'^\\d{4}-\\d{2}-\\d{2}([ T]\\d{2}:\\d{2}(:\\d{2}(\\.\\d+)?)?)?(Z|[+-]\\d{2}(:?\\d{2})?)?$'"


def _sql_iso(v: str) -> str:
    return f"CASE WHEN regexp_matches({v}, {_SQL_ISO}) THEN TRY_CAST(regexp_replace({v}, 'Z$', '') AS TIMESTAMP) END"


def _sql_month_year(v: str) -> str:
    return (f"CASE WHEN regexp_matches({v}, '^[A-Za-z]{{3}} ''[0-9]{{2}}$') "
            f"THEN CAST(try_strptime('01 ' || {v}, '%d %b ''%y') AS DATE) END")


def _sql_ordered_distinct(lst: str) -> str:
    return f"list_filter({lst}, lambda e, i: list_position({lst}, e) = i)"


def _sql_title(v: str) -> str:
    return (f"CASE WHEN {v} IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower({v}), ' '), "
            f"lambda w: upper(w[1]) || w[2:]), ' ') END")


def _cleaned_select() -> str:
    out = []
    for col in ("record_id", "source_file_name", "source_file_path", "source_file_size",
                "source_file_modification_time", "source_city", "source_name", "source_type", "ingestion_time"):
        out.append(col)
    for _, _, name in fields.LISTING_FIELDS:
        v = _sql_text(name) if name in fields.TEXT_COLUMNS else name
        if name in fields.LONG_COLUMNS:
            expr = f"CASE WHEN regexp_matches({v}, '^[+-]?[0-9]+$') THEN TRY_CAST({v} AS BIGINT) END"
        elif name in fields.TIMESTAMP_COLUMNS:
            expr = _sql_iso(f"({v})")
        elif name == "available_from":
            expr = _sql_month_year(f"({v})")
        elif name in fields.AMENITY_COLUMNS:
            parsed = (f"CASE WHEN json_valid({v}) AND json_type({v}) = 'ARRAY' "
                      f"THEN from_json({v}, '[\"VARCHAR\"]') END")
            lst = f"list_filter(list_transform(COALESCE({parsed}, [({v})]), lambda e: {_sql_text('e')}), lambda e: e IS NOT NULL)"
            expr = f"CASE WHEN ({v}) IS NULL THEN NULL ELSE {lst} END"
        elif name in fields.URL_COLUMNS:
            expr = f"regexp_replace({v}, '[\\s\\v]+', '', 'g')"
        elif name in fields.ADDRESS_COLUMNS:
            expr = f"regexp_replace({v}, '[\\s\\v]+,', ',', 'g')"
        elif name in fields.DESCRIPTION_COLUMNS:
            expr = f"regexp_replace(regexp_replace({v}, '<br[\\s\\v]*/?>', ' ', 'g'), '[\\s\\v]+', ' ', 'g')"
        elif name in fields.CATEGORY_COLUMNS:
            expr = _sql_title(f"({v})")
        else:
            expr = v
        out.append(f"{expr} AS {name}")
    m = _sql_text("modified_date_raw")
    day = "CAST(timezone('UTC', source_file_modification_time) AS DATE)"
    modified = (
        f"CASE WHEN lower(trim({m})) = 'today' THEN CAST({day} AS TIMESTAMP) "
        f"WHEN lower(trim({m})) = 'yesterday' THEN CAST({day} - 1 AS TIMESTAMP) "
        f"ELSE COALESCE("
        f"CASE WHEN regexp_matches({m}, '^[A-Za-z]{{3}} [0-9]{{2}}, ''[0-9]{{2}}$') THEN try_strptime({m}, '%b %d, ''%y') END, "
        f"CASE WHEN regexp_matches({m}, '^[A-Za-z]{{3}} ''[0-9]{{2}}$') THEN try_strptime({m}, '%b ''%y') END, "
        f"{_sql_iso(m)}) END")
    out.append(f"{modified} AS modified_ts")
    return ",\n  ".join(out)


def _rules_sql() -> str:
    tests = [
        ("listing_id_exists", "listing_id IS NOT NULL", "false"),
        ("listing_id_positive", "listing_id > 0", "false"),
        ("price_reasonable", f"price BETWEEN {PRICE_MIN} AND {PRICE_MAX}", "false"),
        ("covered_area_valid", f"covered_area_sqft >= {AREA_MIN}", "true"),
        ("bedrooms_valid", f"bedrooms BETWEEN {ROOMS_MIN} AND {ROOMS_MAX}", "false"),
        ("bathrooms_valid", f"bathrooms BETWEEN {ROOMS_MIN} AND {ROOMS_MAX}", "true"),
        ("floor_within_building", "floor_no <= total_floors", "true"),
        ("title_length", f"length(trim(property_title)) >= {TITLE_MIN_CHARS}", "false"),
        ("url_valid", "regexp_matches(url, '^(http|[0-9])')", "false"),
        ("coordinates_valid_if_present", "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180", "true"),
        ("has_images", "image_count > 0", "false"),
    ]
    items = ", ".join(f"CASE WHEN NOT coalesce({t}, {d}) THEN '{n}' END" for n, t, d in tests)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


# CTEs over the DuckDB view ``listing_records``: ``cleaned0`` (every delivery, cleaned), ``cleaned``
# (arrays de-duplicated in first-seen order) and ``judged`` (plus the rule outcome columns).
CLEANED_RECORDS_CTE = f"""cleaned0 AS (
  SELECT
  {_cleaned_select()}
  FROM listing_records
),
cleaned AS (
  SELECT * REPLACE (
    {_sql_ordered_distinct('amenities')} AS amenities,
    {_sql_ordered_distinct('lux_amenities')} AS lux_amenities,
    {_sql_ordered_distinct('all_image_paths')} AS all_image_paths)
  FROM cleaned0
),
judged AS (
  SELECT *, len(failed_expectations)::INTEGER AS failed_expectation_count,
         len(failed_expectations) = 0 AS is_valid
  FROM (SELECT *, {_rules_sql()} AS failed_expectations FROM cleaned)
),
records_once AS (
  SELECT * FROM judged QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY record_id) = 1
)"""


def _per_record_sql(columns: str) -> str:
    return f"WITH {CLEANED_RECORDS_CTE}\nSELECT record_id, {columns} FROM records_once"


CLEAN_TEXT_FIELDS_SQL = _per_record_sql("city_name, locality_name, owner_name, company_name, contact_name, posted_label")
CLEAN_URL_FIELDS_SQL = _per_record_sql("url, seo_url, image")
CLEAN_ADDRESS_FIELDS_SQL = _per_record_sql("address_google, address_full, landmark")
CLEAN_DESCRIPTION_FIELDS_SQL = _per_record_sql("auto_desc, seo_desc, detail_desc, property_title")
TITLE_CASE_CATEGORIES_SQL = _per_record_sql(", ".join(fields.CATEGORY_COLUMNS))
CAST_COUNT_FIELDS_SQL = _per_record_sql(", ".join(fields.LONG_COLUMNS) + ", price")
DECODE_AMENITY_LISTS_SQL = _per_record_sql(
    "amenities, lux_amenities, coalesce(len(amenities), 0)::INTEGER AS amenity_count, "
    "coalesce(len(lux_amenities), 0)::INTEGER AS lux_amenity_count")
DEDUPE_IMAGE_PATHS_SQL = _per_record_sql("all_image_paths, image_count")
PARSE_MODIFIED_TIME_SQL = _per_record_sql("modified_ts")
PARSE_LISTING_TIMESTAMPS_SQL = _per_record_sql(", ".join(fields.TIMESTAMP_COLUMNS))
PARSE_MONTH_YEAR_FIELDS_SQL = _per_record_sql(f"available_from, {_sql_month_year('possession_status')} AS possession_month")
VALIDATE_LISTING_RULES_SQL = _per_record_sql("failed_expectations, failed_expectation_count, is_valid")
