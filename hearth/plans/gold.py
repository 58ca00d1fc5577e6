"""Gold layer, part one: the current version of each listing and the listing master.

Current state keeps one version per listing id among *valid* rows only: an older valid version
beats a newer invalid one. Versions are ordered by modified time, ingestion time, encoded id,
file path and finally the delivery id (or a row hash when rows carry no delivery id), each
latest first with NULLs last, so the winner never depends on row order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions import arrays, dates, derive, measures, text
from hearth.operators.groups import broadcast_if_small, join_on_keys, with_group_stats
from hearth.operators.latest import latest_per_key
from hearth.operators.quality import IS_VALID
from hearth.plans import fields, silver
from hearth.session import materialize

# Default snapshot date of the published marts.
DEFAULT_AS_OF = dt.date(2026, 7, 1)

UNKNOWN_CITY = "Unknown City"
UNKNOWN_LOCALITY = "Unknown Locality"

LOCALITY_KEYS = ("city_name", "locality_name")
SEGMENT_KEYS = ("city_name", "locality_name", "property_type", "bedrooms")
INVENTORY_KEYS = SEGMENT_KEYS + ("bedroom_bucket",)


def as_of_date(as_of: dt.date | str | None) -> Column:
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


def version_order(columns: list[str]) -> list[Column]:
    """Latest first, NULLs last; ends with the delivery id, or a hash of the row without one."""
    order = [F.col("modified_ts").desc_nulls_last(), F.col("ingestion_time").desc_nulls_last(),
             F.col("enc_id").desc_nulls_last(), F.col("source_file_path").desc_nulls_last()]
    if "record_id" in columns:
        order.append(F.col("record_id").desc_nulls_last())
    else:
        order.append(F.xxhash64(*[F.col(c) for c in fields.LISTING_COLUMNS]).desc())
    return order


def current_versions(valid: DataFrame) -> DataFrame:
    """One row per ``listing_id``: the winning valid version, all of its columns."""
    return latest_per_key(valid, ["listing_id"], version_order(valid.columns))


def judged_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows of the record feed with their rule outcome (redelivered copies included)."""
    return silver.judge(silver.clean_listings(silver.records(spark, tables_dir)))


def current_valid_versions(judged: DataFrame) -> DataFrame:
    """The winning valid version per ``listing_id`` of rows that the rules have judged.

    Valid rows rank before all others and the test comes last. A filter on ``is_valid`` in front of the
    ranking would be moved below the cleaning, which then runs once for the filter and once for the rows.
    """
    order = [F.col(IS_VALID).desc(), *version_order(judged.columns)]
    return latest_per_key(judged, ["listing_id"], order).filter(F.col(IS_VALID))


def valid_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows of the record feed (redelivered copies included; they never change a winner)."""
    return judged_records(spark, tables_dir).filter(F.col(IS_VALID))


# Version order as struct fields: Spark orders structs field by field with NULL lowest, so the
# max() of this struct is the first version under ``version_order`` (latest first, NULLs last).
VERSION_FIELDS = ("modified_ts", "ingestion_time", "enc_id", "source_file_path", "record_id")


def current_listing_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winning valid version per listing id, with the number of distinct valid deliveries.

    One grouped aggregate: the winner is the max of the version-order struct and the version count a
    distinct count, both combined per map task before the shuffle, so a listing delivered very many
    times never gathers its rows in one task and the feed is scanned once.
    """
    rows = judged_records(spark, tables_dir)
    valid = lambda value: F.when(F.col(IS_VALID), value)
    agg = rows.groupBy("listing_id").agg(
        F.max(valid(F.struct(*[F.col(f) for f in VERSION_FIELDS]))).alias("w"),
        F.count_distinct(valid(F.col("record_id"))).alias("valid_versions"))
    return agg.filter(F.col("w").isNotNull()).select("listing_id", F.col("w.record_id").alias("record_id"), F.col("w.modified_ts").alias("modified_ts"),
                      F.col("w.ingestion_time").alias("ingestion_time"), "valid_versions")


# ---- the listing master --------------------------------------------------------------------------

def enrich(current: DataFrame, as_of: dt.date | str | None = DEFAULT_AS_OF,
           now: Column | None = None) -> DataFrame:
    """Per-listing derived columns of the master (everything except the group medians)."""
    c = F.col
    snap = as_of_date(as_of)
    validated_ts = c("validated_timestamp") if "validated_timestamp" in current.columns else (
        F.current_timestamp() if now is None else now)
    df = current.withColumns({
        "ingestion_ts": c("ingestion_time"),
        "validated_ts": validated_ts,
        "modified_ts_clean": c("modified_ts"),
    })
    df = df.withColumns({
        "snapshot_date": snap,
        "city_name": text.fill_blank(c("city_name"), UNKNOWN_CITY),
        "locality_name": text.fill_blank(c("locality_name"), UNKNOWN_LOCALITY),
        "project_name": F.trim(c("project_name")),
        "dev_name": F.trim(c("dev_name")),
        "property_type": F.trim(c("property_type")),
        "user_type": F.trim(c("user_type")),
    })
    df = df.withColumns({
        "price_per_sqft": derive.unit_price(c("price"), c("covered_area_sqft"), c("sqft_price")),
        "carpet_area_sqft": derive.area_in_unit(c("carpet_area_raw"), c("carpet_area_unit")),
    })
    possession = dates.parse_month_year(c("possession_status"))
    status = F.lower(c("possession_status"))
    seller = F.lower(c("user_type"))
    df = df.withColumns({
        "carpet_price_per_sqft": derive.unit_price(c("price"), c("carpet_area_sqft")),
        "has_coordinates": derive.usable_coordinates(c("latitude"), c("longitude")),
        "has_project": text.has_text(c("project_name")),
        "has_developer": text.has_text(c("dev_name")),
        "has_landmark": text.has_text(c("landmark")),
        "has_description": (text.has_text(c("auto_desc")) | text.has_text(c("seo_desc"))
                            | text.has_text(c("detail_desc"))),
        "has_images": c("image_count") > 0,
        "amenity_count": arrays.element_count(c("amenities")),
        "lux_amenity_count": arrays.element_count(c("lux_amenities")),
        "is_owner_listing": seller == "owner",
        "is_broker_listing": seller.isin("agent", "broker"),
        "is_builder_listing": seller == "builder",
        "possession_month": possession,
        "possession_category": (
            F.when(status.isin("ready to move", "ready-to-move"), F.lit("Ready to Move"))
            .when(status.isin("under construction", "under-construction"), F.lit("Under Construction"))
            .when(possession.isNotNull(), F.lit("Under Construction"))
            .otherwise(F.lit("Unknown"))),
        "posted_date": F.to_date(c("posted_date_raw")),
    })
    df = df.withColumns({
        "available_from_date": F.coalesce(c("available_from"), c("possession_month")),
        "listing_age_days": dates.days_between(snap, c("posted_date")),
        "days_since_modified": dates.days_between(
            snap, F.to_date(F.coalesce(c("modified_ts_clean"), c("source_file_modification_time")))),
    })
    df = df.withColumns({
        "is_stale_30d": c("listing_age_days") > 30,
        "is_stale_60d": c("listing_age_days") > 60,
        "is_stale_90d": c("listing_age_days") > 90,
        "price_bucket": derive.bucketize(c("price"), derive.PRICE_EDGES, derive.PRICE_LABELS),
        "covered_area_bucket": derive.bucketize(c("covered_area_sqft"), derive.AREA_EDGES, derive.AREA_LABELS,
                                                null_label="Unknown"),
        "bedroom_bucket": derive.capped_label(c("bedrooms")),
        "is_ppsf_outlier": derive.outlier_flag(c("price_per_sqft"), c("covered_area_sqft")),
    })
    return df.withColumn("benchmark_price_per_sqft",
                         derive.mask_outliers(c("price_per_sqft"), c("is_ppsf_outlier")))


def with_locality_medians(df: DataFrame) -> DataFrame:
    """Locality and segment medians of price and benchmark ppsf, plus gaps to the locality ones.

    Both median tables are aggregated from ``df`` itself and joined back on their keys.
    """
    locality = df.groupBy(*LOCALITY_KEYS).agg(
        measures.median("price").alias("locality_median_price"),
        measures.median("benchmark_price_per_sqft").alias("locality_median_price_per_sqft"))
    segment = df.groupBy(*SEGMENT_KEYS).agg(
        measures.median("price").alias("segment_median_price"),
        measures.median("benchmark_price_per_sqft").alias("segment_median_price_per_sqft"))
    out = join_on_keys(df, broadcast_if_small(locality), LOCALITY_KEYS, "left", null_safe=True)
    out = join_on_keys(out, broadcast_if_small(segment), SEGMENT_KEYS, "left", null_safe=True)
    return out.withColumns({
        "price_vs_locality_median_pct": derive.pct_difference(F.col("price"), F.col("locality_median_price")),
        "ppsf_vs_locality_median_pct": derive.pct_difference(F.col("price_per_sqft"),
                                                             F.col("locality_median_price_per_sqft")),
    })


def listing_master(validated: DataFrame, as_of: dt.date | str | None = DEFAULT_AS_OF) -> DataFrame:
    """The current listing master: winning versions, derived columns and locality medians.

    The per-listing part is written once to the shared checkpoint folder; the median aggregates
    read only their key and value columns from it and are joined back (broadcast after a size
    check), so the deduplication shuffle runs once and the wide rows are never shuffled again.
    """
    return master_of(current_versions(validated), as_of)


def master_of(current: DataFrame, as_of: dt.date | str | None = DEFAULT_AS_OF) -> DataFrame:
    """The master of rows that are the winning versions already."""
    return with_locality_medians(materialize(enrich(current, as_of), "listing-master-base"))


def current_listings(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = DEFAULT_AS_OF) -> DataFrame:
    """Current listings of the record feed with every per-listing derived column (no medians)."""
    return enrich(current_valid_versions(judged_records(spark, tables_dir)), as_of)


# ---- per-listing reports ---------------------------------------------------------------------------

def listing_master_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full current listing master of the record feed, in the columns of the published table."""
    valid, _ = silver.route(current_valid_versions(judged_records(spark, tables_dir)))
    return master_of(valid).drop("record_id")


def listing_unit_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_listings(spark, tables_dir).select(
        "listing_id", "price", "price_per_sqft", "carpet_area_sqft", "carpet_price_per_sqft")


def listing_outlier_mask(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_listings(spark, tables_dir).select(
        "listing_id", "price_per_sqft", "covered_area_sqft", "is_ppsf_outlier", "benchmark_price_per_sqft")


def listing_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_listings(spark, tables_dir).select(
        "listing_id", "price_bucket", "covered_area_bucket", "bedroom_bucket")


def listing_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_listings(spark, tables_dir).select(
        "listing_id", "has_coordinates", "has_project", "has_developer", "has_landmark", "has_description",
        "has_images", "is_owner_listing", "is_broker_listing", "is_builder_listing")


def listing_possession(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_listings(spark, tables_dir).select(
        "listing_id", "possession_month", "possession_category", "available_from_date")


def listing_ages(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = DEFAULT_AS_OF) -> DataFrame:
    return current_listings(spark, tables_dir, as_of).select(
        "listing_id", "posted_date", "listing_age_days", "days_since_modified",
        "is_stale_30d", "is_stale_60d", "is_stale_90d")


def listing_vs_locality_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locality medians attached to each current listing, with the listing's gap to them.

    The needed columns of the current listings are written once; the median aggregate and the
    join back both read that table.
    """
    cols = ("listing_id", *LOCALITY_KEYS, "price", "price_per_sqft", "benchmark_price_per_sqft")
    current = materialize(current_listings(spark, tables_dir).select(*cols), "locality-median-input")
    df = with_group_stats(current, LOCALITY_KEYS, [
        measures.median("price").alias("locality_median_price"),
        measures.median("benchmark_price_per_sqft").alias("locality_median_price_per_sqft"),
    ])
    return df.select(
        "listing_id", "city_name", "locality_name", "locality_median_price", "locality_median_price_per_sqft",
        derive.pct_difference(F.col("price"), F.col("locality_median_price")).alias("price_vs_locality_median_pct"),
        derive.pct_difference(F.col("price_per_sqft"), F.col("locality_median_price_per_sqft"))
        .alias("ppsf_vs_locality_median_pct"))


# ---- DuckDB statement of current listings and their derived columns (used by tests) -------------------

def sql_round(expr: str, scale: int = 2) -> str:
    """Spark rounds a double half away from zero on its shortest decimal form; so does this."""
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,18)), {scale}) AS DOUBLE)"


def _sql_has_text(col: str) -> str:
    return f"coalesce(length(trim({col})) > 0, false)"


_SQL_PPSF = f"""CASE WHEN covered_area_sqft > 0 THEN {sql_round('price / covered_area_sqft')} ELSE {sql_round('sqft_price')} END"""

# CTEs ``current`` (winning valid version per listing id) and ``listings`` (with derived columns),
# following ``silver.CLEANED_RECORDS_CTE``. ``as_of`` is fixed at the default snapshot date.
CURRENT_LISTINGS_CTE = silver.CLEANED_RECORDS_CTE + f""",
current AS (
  SELECT * FROM judged WHERE is_valid
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY modified_ts DESC NULLS LAST,
    ingestion_time DESC NULLS LAST, enc_id DESC NULLS LAST, source_file_path DESC NULLS LAST,
    record_id DESC NULLS LAST) = 1
),
base AS (
  SELECT * REPLACE (
      coalesce(nullif(trim(city_name), ''), '{UNKNOWN_CITY}') AS city_name,
      coalesce(nullif(trim(locality_name), ''), '{UNKNOWN_LOCALITY}') AS locality_name,
      trim(project_name) AS project_name, trim(dev_name) AS dev_name,
      trim(property_type) AS property_type, trim(user_type) AS user_type),
    DATE '{DEFAULT_AS_OF}' AS snapshot_date,
    {_SQL_PPSF} AS price_per_sqft,
    CASE WHEN lower(carpet_area_unit) IN ('sq-ft', 'sqft', 'sq ft', 'square feet')
         AND regexp_matches(trim(carpet_area_raw), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
         THEN TRY_CAST(trim(carpet_area_raw) AS DOUBLE) END AS carpet_area_sqft,
    {silver._sql_month_year('possession_status')} AS possession_month,
    CAST(posted_date_raw AS DATE) AS posted_date
  FROM current
),
listings AS (
  SELECT *,
    CASE WHEN carpet_area_sqft > 0 THEN {sql_round('price / carpet_area_sqft')} END AS carpet_price_per_sqft,
    coalesce(latitude IS NOT NULL AND longitude IS NOT NULL AND latitude BETWEEN -90 AND 90
      AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0), false) AS has_coordinates,
    {_sql_has_text('project_name')} AS has_project,
    {_sql_has_text('dev_name')} AS has_developer,
    {_sql_has_text('landmark')} AS has_landmark,
    ({_sql_has_text('auto_desc')} OR {_sql_has_text('seo_desc')} OR {_sql_has_text('detail_desc')}) AS has_description,
    image_count > 0 AS has_images,
    coalesce(len(amenities), 0)::INTEGER AS amenity_count,
    coalesce(len(lux_amenities), 0)::INTEGER AS lux_amenity_count,
    lower(user_type) = 'owner' AS is_owner_listing,
    lower(user_type) IN ('agent', 'broker') AS is_broker_listing,
    lower(user_type) = 'builder' AS is_builder_listing,
    CASE WHEN lower(possession_status) IN ('ready to move', 'ready-to-move') THEN 'Ready to Move'
         WHEN lower(possession_status) IN ('under construction', 'under-construction') THEN 'Under Construction'
         WHEN possession_month IS NOT NULL THEN 'Under Construction' ELSE 'Unknown' END AS possession_category,
    coalesce(available_from, possession_month) AS available_from_date,
    CAST(snapshot_date - posted_date AS INTEGER) AS listing_age_days,
    CAST(snapshot_date - CAST(coalesce(modified_ts, timezone('UTC', source_file_modification_time)) AS DATE) AS INTEGER)
      AS days_since_modified,
    CASE WHEN price < 5000000 THEN '<50L' WHEN price < 10000000 THEN '50L-1Cr' WHEN price < 20000000 THEN '1Cr-2Cr'
         WHEN price < 50000000 THEN '2Cr-5Cr' WHEN price < 100000000 THEN '5Cr-10Cr' ELSE '10Cr+' END AS price_bucket,
    CASE WHEN covered_area_sqft IS NULL THEN 'Unknown' WHEN covered_area_sqft < 500 THEN '<500 sqft'
         WHEN covered_area_sqft < 1000 THEN '500-999 sqft' WHEN covered_area_sqft < 1500 THEN '1000-1499 sqft'
         WHEN covered_area_sqft < 2500 THEN '1500-2499 sqft' WHEN covered_area_sqft < 5000 THEN '2500-4999 sqft'
         ELSE '5000+ sqft' END AS covered_area_bucket,
    CASE WHEN bedrooms IS NULL THEN 'Unknown' WHEN bedrooms <= 4 THEN CAST(bedrooms AS VARCHAR) || ' BHK'
         ELSE '5+ BHK' END AS bedroom_bucket,
    (price_per_sqft IS NULL OR price_per_sqft > {derive.PPSF_MAX} OR price_per_sqft < {derive.PPSF_MIN}
      OR covered_area_sqft > {derive.AREA_MAX}) AS is_ppsf_outlier
  FROM base
),
master AS (
  SELECT *, listing_age_days > 30 AS is_stale_30d, listing_age_days > 60 AS is_stale_60d,
    listing_age_days > 90 AS is_stale_90d,
    CASE WHEN NOT is_ppsf_outlier THEN price_per_sqft END AS benchmark_price_per_sqft
  FROM listings
)"""


def _listing_sql(columns: str) -> str:
    return f"WITH {CURRENT_LISTINGS_CTE}\nSELECT listing_id, {columns} FROM master"


CURRENT_LISTING_VERSIONS_SQL = f"""WITH {silver.CLEANED_RECORDS_CTE},
valid AS (SELECT * FROM judged WHERE is_valid),
winners AS (
  SELECT listing_id, record_id, modified_ts, ingestion_time FROM valid
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY modified_ts DESC NULLS LAST,
    ingestion_time DESC NULLS LAST, enc_id DESC NULLS LAST, source_file_path DESC NULLS LAST,
    record_id DESC NULLS LAST) = 1
)
SELECT w.*, v.valid_versions FROM winners w
JOIN (SELECT listing_id, count(DISTINCT record_id) AS valid_versions FROM valid GROUP BY listing_id) v
USING (listing_id)"""

LISTING_UNIT_PRICES_SQL = _listing_sql("price, price_per_sqft, carpet_area_sqft, carpet_price_per_sqft")
LISTING_OUTLIER_MASK_SQL = _listing_sql("price_per_sqft, covered_area_sqft, is_ppsf_outlier, benchmark_price_per_sqft")
LISTING_BUCKETS_SQL = _listing_sql("price_bucket, covered_area_bucket, bedroom_bucket")
LISTING_FLAGS_SQL = _listing_sql(
    "has_coordinates, has_project, has_developer, has_landmark, has_description, has_images, "
    "is_owner_listing, is_broker_listing, is_builder_listing")
LISTING_POSSESSION_SQL = _listing_sql("possession_month, possession_category, available_from_date")
LISTING_AGES_SQL = _listing_sql(
    "posted_date, listing_age_days, days_since_modified, is_stale_30d, is_stale_60d, is_stale_90d")
LISTING_VS_LOCALITY_MEDIAN_SQL = f"""WITH {CURRENT_LISTINGS_CTE},
med AS (
  SELECT city_name, locality_name, quantile_disc(price, 0.5) AS locality_median_price,
    {sql_round('quantile_disc(benchmark_price_per_sqft, 0.5)')} AS locality_median_price_per_sqft
  FROM master GROUP BY ALL
)
SELECT listing_id, city_name, locality_name, locality_median_price, locality_median_price_per_sqft,
  CASE WHEN locality_median_price > 0 THEN
    {sql_round('100.0 * (price - locality_median_price) / locality_median_price')} END AS price_vs_locality_median_pct,
  CASE WHEN locality_median_price_per_sqft > 0 THEN
    {sql_round('100.0 * (price_per_sqft - locality_median_price_per_sqft) / locality_median_price_per_sqft')} END
    AS ppsf_vs_locality_median_pct
FROM master JOIN med USING (city_name, locality_name)"""
