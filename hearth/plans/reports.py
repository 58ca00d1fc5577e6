"""Reports over the record feed: version history, seller rankings, roll-ups, cross-tabs, weekly
postings, per-source completeness and quarantine breakdowns.

Each is a grouped aggregate (partially aggregated before its shuffle); per-group rankings use
``row_number`` limits, which Spark also applies before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions import derive, dates
from hearth.functions.measures import mean, pct_where
from hearth.operators.quality import FAILED, FAILED_COUNT, IS_VALID
from hearth.plans import gold, silver
from hearth.plans.marts import sql_mean, sql_round
from hearth.session import materialize

c = F.col



def listing_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing id: valid versions, modified-time span, and the price move from the oldest
    version to the current one. The max of the version-order struct is the current version and its
    min the oldest (the last under the same order, where NULLs sort last)."""
    valid = gold.valid_records(spark, tables_dir)
    ranked = F.struct(*[c(f) for f in gold.VERSION_FIELDS], c("price").alias("price"))
    agg = valid.groupBy("listing_id").agg(
        F.count_distinct("record_id").alias("versions"),
        F.min("modified_ts").alias("first_modified_ts"),
        F.max("modified_ts").alias("last_modified_ts"),
        F.min(ranked).alias("oldest"),
        F.max(ranked).alias("current"),
        F.count_distinct("price").alias("distinct_prices"),
    )
    first, current = c("oldest.price"), c("current.price")
    return agg.select(
        "listing_id", "versions", "first_modified_ts", "last_modified_ts",
        first.alias("first_price"), current.alias("current_price"), "distinct_prices",
        F.when(first != 0, F.round(F.lit(100.0) * (current - first) / first, 2)).alias("price_change_pct"))


# Relative standard error of the distinct-seller sketch (HyperLogLog++).
SELLER_SKETCH_RSD = 0.02


def approx_distinct_sellers_by_city(spark: SparkSession, tables_dir: str,
                                    rsd: float = SELLER_SKETCH_RSD) -> DataFrame:
    """Exact listing count and a HyperLogLog++ estimate of distinct sellers per city."""
    return gold.current_listings(spark, tables_dir).groupBy("city_name").agg(
        F.count(F.lit(1)).alias("listing_count"),
        F.approx_count_distinct("owner_id", rsd).alias("approx_seller_count"))


def top_sellers_by_city(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` sellers with most current listings per city (ties to the smaller seller id).

    One aggregate per (city, seller), the NULL seller included, is written once and feeds both the
    city totals and the ranking, so the current listings are computed once; the ranking keeps ``k``
    rows per city in each task before its shuffle.
    """
    per_seller = materialize(gold.current_listings(spark, tables_dir).groupBy("city_name", "owner_id").agg(
        F.count(F.lit(1)).alias("listing_count")), "seller-counts")
    totals = per_seller.groupBy("city_name").agg(F.sum("listing_count").alias("__city_total"))
    # The NULL seller ranks after every real seller, so dropping it after ranking leaves ranks 1..k
    # of real sellers; filtering it first would diverge from the totals branch and repeat the scan.
    w = Window.partitionBy("city_name").orderBy(c("owner_id").isNull(), c("listing_count").desc(),
                                                c("owner_id").asc())
    top = (per_seller.withColumn("seller_rank", F.row_number().over(w))
           .filter((c("seller_rank") <= k) & c("owner_id").isNotNull()))
    top = top.join(totals, "city_name", "left")
    return top.select("city_name", c("seller_rank").cast("int").alias("seller_rank"), "owner_id", "listing_count",
                      F.round(c("listing_count") / c("__city_total"), 4).alias("share_of_city"))


def city_locality_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing count and mean price per locality, per city, and overall, in one result."""
    df = gold.current_listings(spark, tables_dir).rollup("city_name", "locality_name").agg(
        F.count(F.lit(1)).alias("listing_count"), mean("price").alias("avg_price"),
        F.grouping_id().alias("__gid"))
    level = (F.when(c("__gid") == 0, F.lit("locality")).when(c("__gid") == 1, F.lit("city"))
             .otherwise(F.lit("all")))
    return df.select(level.alias("level"), "city_name", "locality_name", "listing_count", "avg_price")


# Output column per price band, in band order.
PRICE_BAND_COLUMNS = ("bucket_lt_50l", "bucket_50l_1cr", "bucket_1cr_2cr", "bucket_2cr_5cr",
                      "bucket_5cr_10cr", "bucket_10cr_plus")


def price_bucket_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current listings per city and price band, one column per band."""
    df = gold.current_listings(spark, tables_dir).groupBy("city_name").pivot(
        "price_bucket", list(derive.PRICE_LABELS)).agg(F.count(F.lit(1)))
    bands = [F.coalesce(c(f"`{label}`"), F.lit(0)).cast("long").alias(name)
             for label, name in zip(derive.PRICE_LABELS, PRICE_BAND_COLUMNS)]
    out = df.select("city_name", *bands)
    total = c(PRICE_BAND_COLUMNS[0])
    for name in PRICE_BAND_COLUMNS[1:]:
        total = total + c(name)
    return out.withColumn("listing_count", total)


def new_listings_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New postings per city and week (weeks start on Monday), with a running total per city."""
    weekly = (gold.current_listings(spark, tables_dir).filter(c("posted_date").isNotNull())
              .groupBy("city_name", dates.week_start(c("posted_date")).alias("week_start"))
              .agg(F.count(F.lit(1)).alias("new_listings")))
    w = (Window.partitionBy("city_name").orderBy("week_start")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return weekly.withColumn("cumulative_listings", F.sum("new_listings").over(w))


def listing_completeness_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: how complete and valid its delivered records are (each record counted once)."""
    judged = silver.judge(silver.clean_listings(silver.records(spark, tables_dir)))
    tests = judged.select(
        "record_id", "source_name",
        c("listing_id").isNotNull().alias("t_id"), c("price").isNotNull().alias("t_price"),
        derive.usable_coordinates(c("latitude"), c("longitude")).alias("t_coords"),
        (c("image_count") > 0).alias("t_images"), c(IS_VALID).alias("t_valid"))
    return silver.distinct_records(tests).groupBy("source_name").agg(
        F.count(F.lit(1)).alias("records"),
        pct_where(c("t_id")).alias("pct_with_listing_id"),
        pct_where(c("t_price")).alias("pct_with_price"),
        pct_where(c("t_coords")).alias("pct_with_coordinates"),
        pct_where(c("t_images")).alias("pct_with_images"),
        pct_where(c("t_valid")).alias("pct_valid"))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined records per source and failed rule, with the source's quarantined total.

    Each failing record contributes one row per failed rule plus one marker row (NULL rule); a
    single aggregate then yields the per-rule counts and, from the markers, the per-source totals,
    spread over each source's few rule rows by a window.
    """
    judged = silver.judge(silver.clean_listings(silver.records(spark, tables_dir)))
    failing = silver.distinct_records(
        judged.filter(c(FAILED_COUNT) > 0).select("record_id", "source_name", FAILED))
    rules = F.concat(c(FAILED), F.array(F.lit(None).cast("string")))
    counts = (failing.select("source_name", F.explode(rules).alias("rule_name"))
              .groupBy("source_name", "rule_name").agg(F.count(F.lit(1)).alias("failed_records")))
    per_source = Window.partitionBy("source_name")
    marker = F.max(F.when(c("rule_name").isNull(), c("failed_records"))).over(per_source)
    return (counts.withColumn("quarantined_records", marker).filter(c("rule_name").isNotNull())
            .select("source_name", "rule_name", "failed_records", "quarantined_records"))


# ---- DuckDB statements of the reports (used by tests) ------------------------------------------------

_VALID = f"WITH {silver.CLEANED_RECORDS_CTE},\nvalid AS (SELECT * FROM judged WHERE is_valid)\n"
_ORDER = ("modified_ts DESC NULLS LAST, ingestion_time DESC NULLS LAST, enc_id DESC NULLS LAST, "
          "source_file_path DESC NULLS LAST, record_id DESC NULLS LAST")

LISTING_VERSION_HISTORY_SQL = _VALID + f"""SELECT listing_id, count(DISTINCT record_id) AS versions,
  min(modified_ts) AS first_modified_ts, max(modified_ts) AS last_modified_ts,
  arg_max(price, rn) AS first_price, arg_min(price, rn) AS current_price,
  count(DISTINCT price) AS distinct_prices,
  CASE WHEN arg_max(price, rn) <> 0 THEN
    {sql_round('100.0 * (arg_min(price, rn) - arg_max(price, rn)) / arg_max(price, rn)')} END AS price_change_pct
FROM (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY {_ORDER}) AS rn FROM valid)
GROUP BY listing_id"""

TOP_SELLERS_BY_CITY_SQL = f"WITH {gold.CURRENT_LISTINGS_CTE}\n" + """, totals AS (
  SELECT city_name, count(*) AS total FROM master GROUP BY city_name
), sellers AS (
  SELECT city_name, owner_id, count(*) AS listing_count FROM master WHERE owner_id IS NOT NULL
  GROUP BY city_name, owner_id
)
SELECT city_name, CAST(seller_rank AS INTEGER) AS seller_rank, owner_id, listing_count,
  """ + sql_round("listing_count / total", 4) + """ AS share_of_city
FROM (SELECT s.*, t.total, row_number() OVER (PARTITION BY s.city_name ORDER BY listing_count DESC, owner_id)
        AS seller_rank FROM sellers s JOIN totals t USING (city_name))
WHERE seller_rank <= 10"""

CITY_LOCALITY_ROLLUP_SQL = f"WITH {gold.CURRENT_LISTINGS_CTE}\n" + f"""SELECT
  CASE grouping(city_name, locality_name) WHEN 0 THEN 'locality' WHEN 1 THEN 'city' ELSE 'all' END AS level,
  city_name, locality_name, count(*) AS listing_count, {sql_mean('price')} AS avg_price
FROM master GROUP BY ROLLUP (city_name, locality_name)"""

PRICE_BUCKET_PIVOT_SQL = f"WITH {gold.CURRENT_LISTINGS_CTE}\n" + "SELECT city_name, " + ", ".join(
    f"count_if(price_bucket = '{label}') AS {name}"
    for label, name in zip(derive.PRICE_LABELS, PRICE_BAND_COLUMNS)) + ", count(*) AS listing_count FROM master GROUP BY city_name"

NEW_LISTINGS_WEEKLY_SQL = f"WITH {gold.CURRENT_LISTINGS_CTE}\n" + """SELECT *, sum(new_listings) OVER (
    PARTITION BY city_name ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
    AS cumulative_listings
FROM (SELECT city_name, CAST(date_trunc('week', posted_date) AS DATE) AS week_start, count(*) AS new_listings
      FROM master WHERE posted_date IS NOT NULL GROUP BY ALL)"""

LISTING_COMPLETENESS_BY_SOURCE_SQL = f"WITH {silver.CLEANED_RECORDS_CTE}\n" + f"""SELECT source_name, count(*) AS records,
  {sql_round('100.0 * count_if(listing_id IS NOT NULL) / count(*)')} AS pct_with_listing_id,
  {sql_round('100.0 * count_if(price IS NOT NULL) / count(*)')} AS pct_with_price,
  {sql_round('100.0 * count_if(coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0), false)) / count(*)')} AS pct_with_coordinates,
  {sql_round('100.0 * count_if(coalesce(image_count > 0, false)) / count(*)')} AS pct_with_images,
  {sql_round('100.0 * count_if(is_valid) / count(*)')} AS pct_valid
FROM records_once GROUP BY source_name"""

QUARANTINE_SUMMARY_SQL = f"WITH {silver.CLEANED_RECORDS_CTE}\n" + """, bad AS (
  SELECT * FROM records_once WHERE failed_expectation_count > 0
)
SELECT b.source_name, rule_name, count(*) AS failed_records, any_value(q.quarantined_records) AS quarantined_records
FROM (SELECT source_name, unnest(failed_expectations) AS rule_name FROM bad) b
JOIN (SELECT source_name, count(*) AS quarantined_records FROM bad GROUP BY source_name) q USING (source_name)
GROUP BY b.source_name, rule_name"""
