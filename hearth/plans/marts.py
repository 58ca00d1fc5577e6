"""Gold layer, part two: the seven summary marts over the listing master, and focused reports
derived from them.

Every mart is one grouped aggregate (partial aggregation before the shuffle). Percentiles of one
column share a single sketch. The price benchmark adds one more aggregate at city-segment level and
joins it back to the locality segments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions import derive, measures
from hearth.functions.measures import count_where, mean, median, pct_where, share_where
from hearth.functions.text import has_text
from hearth.operators.groups import compare_to_parent
from hearth.plans import gold
from hearth.plans.gold import DEFAULT_AS_OF, INVENTORY_KEYS, LOCALITY_KEYS
from hearth.session import materialize

c = F.col


def _price() -> list[Column]:
    return [mean("price").alias("avg_price"), median("price").alias("median_price")]


def _range() -> list[Column]:
    return [F.min("price").alias("min_price"), F.max("price").alias("max_price")]


def _ppsf() -> list[Column]:
    return [mean("benchmark_price_per_sqft").alias("avg_price_per_sqft"),
            median("benchmark_price_per_sqft").alias("median_price_per_sqft")]


def _area() -> list[Column]:
    return [mean("covered_area_sqft").alias("avg_covered_area_sqft"),
            median("covered_area_sqft").alias("median_covered_area_sqft")]


def _mix() -> list[Column]:
    return [count_where(c("possession_category") == "Ready to Move").alias("ready_to_move_count"),
            count_where(c("possession_category") == "Under Construction").alias("under_construction_count"),
            count_where(c("is_owner_listing")).alias("owner_listing_count"),
            count_where(c("is_broker_listing")).alias("broker_listing_count"),
            count_where(c("is_builder_listing")).alias("builder_listing_count")]


def _distinct(*pairs: tuple[str, str]) -> list[Column]:
    return [F.count_distinct(c(col)).alias(name) for col, name in pairs]


_PROJECTS = ("project_name", "distinct_project_count")
_DEVELOPERS = ("dev_id", "distinct_developer_count")
_SELLERS = ("owner_id", "distinct_seller_count")

def _count() -> Column:
    return F.count(F.lit(1)).alias("listing_count")


def city_summary(master: DataFrame) -> DataFrame:
    """Per city: counts, distinct counts, price/ppsf/area statistics, type, possession, seller and
    furnishing mix, and coverage percentages (28 columns)."""
    return master.groupBy("snapshot_date", "city_name").agg(
        _count(),
        F.count_distinct("locality_name").alias("locality_count"),
        *_distinct(_PROJECTS, _DEVELOPERS, _SELLERS),
        *_price(), *_range(), *_ppsf(), *_area(),
        count_where(c("property_type") == "Apartment").alias("apartment_listing_count"),
        count_where(c("property_type") == "Villa").alias("villa_listing_count"),
        count_where(c("property_type").isin("Residential House", "Builder Floor Apartment"))
        .alias("house_or_builder_floor_count"),
        *_mix(),
        count_where(c("furnished_status") == "Furnished").alias("furnished_listing_count"),
        count_where(c("furnished_status") == "Semi-furnished").alias("semi_furnished_listing_count"),
        count_where(c("furnished_status") == "Unfurnished").alias("unfurnished_listing_count"),
        pct_where(c("has_coordinates")).alias("pct_with_coordinates"),
        pct_where(c("has_project")).alias("pct_with_project_name"),
    )


def locality_summary(master: DataFrame) -> DataFrame:
    """Per locality: distinct counts, price quartiles, ppsf and area statistics, mix shares and
    coverage percentages (27 columns)."""
    q = measures.quantiles("price", (0.25, 0.75))
    return master.groupBy("snapshot_date", *LOCALITY_KEYS).agg(
        _count(),
        *_distinct(_PROJECTS, _DEVELOPERS, _SELLERS),
        *_price(),
        F.round(q[0], 2).alias("p25_price"), F.round(q[1], 2).alias("p75_price"),
        *_range(), *_ppsf(), *_area(),
        share_where(c("is_owner_listing")).alias("owner_share"),
        share_where(c("is_broker_listing")).alias("broker_share"),
        share_where(c("is_builder_listing")).alias("builder_share"),
        share_where(c("possession_category") == "Ready to Move").alias("ready_to_move_share"),
        share_where(c("possession_category") == "Under Construction").alias("under_construction_share"),
        share_where(c("property_type") == "Apartment").alias("apartment_share"),
        share_where(c("property_type") == "Villa").alias("villa_share"),
        share_where(c("furnished_status") == "Furnished").alias("furnished_share"),
        pct_where(c("has_coordinates")).alias("pct_with_coordinates"),
        pct_where(c("has_project")).alias("pct_with_project_name"),
    )


def _confidence(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "benchmark_confidence": derive.sample_confidence(c("listing_count")),
        "is_dashboard_benchmark": c("listing_count") >= 5,
    })


def market_inventory(master: DataFrame) -> DataFrame:
    """Per locality segment: price, ppsf, area, possession and seller mix, benchmark confidence."""
    df = master.groupBy("snapshot_date", *INVENTORY_KEYS).agg(
        _count(), *_distinct(_SELLERS, _PROJECTS), *_price(), *_ppsf(), *_area(), *_mix())
    return _confidence(df).select(
        "snapshot_date", *INVENTORY_KEYS, "listing_count", "distinct_seller_count", "distinct_project_count",
        "avg_price", "median_price", "avg_price_per_sqft", "median_price_per_sqft", "avg_covered_area_sqft",
        "median_covered_area_sqft", "ready_to_move_count", "under_construction_count", "owner_listing_count",
        "broker_listing_count", "builder_listing_count", "benchmark_confidence", "is_dashboard_benchmark")


CITY_SEGMENT_KEYS = ("snapshot_date", "city_name", "property_type", "bedrooms")


def price_benchmark(master: DataFrame) -> DataFrame:
    """Per locality segment: price and ppsf statistics, ppsf percentiles, premium over the same
    segment city-wide (from listings, not from locality medians), dispersion and confidence."""
    q = measures.quantiles("benchmark_price_per_sqft", (0.10, 0.25, 0.5, 0.75, 0.90))
    segment = master.groupBy("snapshot_date", *INVENTORY_KEYS).agg(
        _count(), *_price(), measures.stddev("price").alias("stddev_price"), *_range(),
        mean("benchmark_price_per_sqft").alias("avg_price_per_sqft"),
        q.alias("__q"))
    segment = segment.select(
        *[x for x in segment.columns if x != "__q"],
        F.round(c("__q")[2], 2).alias("median_price_per_sqft"),
        F.round(c("__q")[0], 2).alias("p10_price_per_sqft"),
        F.round(c("__q")[1], 2).alias("p25_price_per_sqft"),
        F.round(c("__q")[3], 2).alias("p75_price_per_sqft"),
        F.round(c("__q")[4], 2).alias("p90_price_per_sqft"))
    city = master.groupBy(*CITY_SEGMENT_KEYS).agg(
        median("benchmark_price_per_sqft").alias("city_median_ppsf_for_same_segment"))
    joined = compare_to_parent(segment, city, CITY_SEGMENT_KEYS)
    joined = joined.withColumns({
        "locality_ppsf_premium_vs_city_pct": derive.pct_difference(c("median_price_per_sqft"),
                                                                   c("city_median_ppsf_for_same_segment")),
        "price_dispersion_index": derive.dispersion_index(c("p25_price_per_sqft"), c("median_price_per_sqft"),
                                                          c("p75_price_per_sqft")),
    })
    return _confidence(joined).select(
        *CITY_SEGMENT_KEYS, "locality_name", "bedroom_bucket", "listing_count", "avg_price", "median_price",
        "stddev_price", "min_price", "max_price", "avg_price_per_sqft", "median_price_per_sqft",
        "p10_price_per_sqft", "p25_price_per_sqft", "p75_price_per_sqft", "p90_price_per_sqft",
        "city_median_ppsf_for_same_segment", "locality_ppsf_premium_vs_city_pct", "price_dispersion_index",
        "benchmark_confidence", "is_dashboard_benchmark")


PROJECT_KEYS = ("city_name", "locality_name", "project_name", "dev_id", "dev_name")


def project_summary(master: DataFrame) -> DataFrame:
    """Listings naming a project, per locality, project and developer (24 columns)."""
    return master.filter(has_text(c("project_name"))).groupBy("snapshot_date", *PROJECT_KEYS).agg(
        _count(),
        *_distinct(_SELLERS, ("property_type", "property_type_count"), ("bedrooms", "bedroom_config_count")),
        *_price(), *_range(), *_ppsf(), *_area(), *_mix(),
        pct_where(c("has_coordinates")).alias("pct_with_coordinates"),
    )


def freshness_summary_mart(master: DataFrame) -> DataFrame:
    """Per locality: new, recently modified and stale counts, ages and shares (17 columns)."""
    age, modified = c("listing_age_days"), c("days_since_modified")
    return master.groupBy("snapshot_date", *LOCALITY_KEYS).agg(
        _count(),
        count_where(age <= 7).alias("new_last_7d_count"),
        count_where(age <= 30).alias("new_last_30d_count"),
        count_where(modified <= 7).alias("modified_last_7d_count"),
        count_where(modified <= 30).alias("modified_last_30d_count"),
        count_where(c("is_stale_30d")).alias("stale_30d_count"),
        count_where(c("is_stale_60d")).alias("stale_60d_count"),
        count_where(c("is_stale_90d")).alias("stale_90d_count"),
        mean("listing_age_days").alias("avg_listing_age_days"),
        median("listing_age_days").alias("median_listing_age_days"),
        median("days_since_modified").alias("median_days_since_modified"),
        share_where(age <= 30).alias("new_30d_share"),
        share_where(c("is_stale_60d")).alias("stale_60d_share"),
        share_where(c("is_stale_90d")).alias("stale_90d_share"),
    )


COVERAGE_COLUMNS = (
    "pct_with_coordinates", "pct_with_images", "pct_with_project_name", "pct_with_developer_name",
    "pct_with_landmark", "pct_with_description", "pct_with_amenities", "pct_with_lux_amenities",
    "pct_with_floor_info", "pct_with_bathrooms", "pct_with_covered_area", "pct_with_carpet_area",
    "pct_with_owner_name", "pct_with_company_name", "pct_usable_for_ppsf_benchmark",
)


def quality_coverage_mart(master: DataFrame) -> DataFrame:
    """Per locality: fifteen completeness percentages, a plain-mean quality score and its band."""
    tests = (
        c("has_coordinates"), c("has_images"), c("has_project"), c("has_developer"), c("has_landmark"),
        c("has_description"), c("amenity_count") > 0, c("lux_amenity_count") > 0,
        c("floor_no").isNotNull() & c("total_floors").isNotNull(), c("bathrooms").isNotNull(),
        c("covered_area_sqft").isNotNull(), c("carpet_area_sqft").isNotNull(), has_text(c("owner_name")),
        has_text(c("company_name")), ~c("is_ppsf_outlier"),
    )
    df = master.groupBy("snapshot_date", *LOCALITY_KEYS).agg(
        _count(), *[pct_where(t).alias(name) for t, name in zip(tests, COVERAGE_COLUMNS)])
    df = df.withColumn("quality_score", derive.coverage_score(list(COVERAGE_COLUMNS)))
    return df.withColumn("quality_band", derive.score_band(c("quality_score")))


MARTS = {
    "gold_city_summary": city_summary,
    "gold_locality_summary": locality_summary,
    "gold_market_inventory": market_inventory,
    "gold_price_benchmark": price_benchmark,
    "gold_project_summary": project_summary,
    "gold_freshness_summary": freshness_summary_mart,
    "gold_quality_coverage": quality_coverage_mart,
}


# ---- jobs over the record feed ---------------------------------------------------------------------

def _current(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = DEFAULT_AS_OF) -> DataFrame:
    return gold.current_listings(spark, tables_dir, as_of)


BENCHMARK_COLUMNS = ("snapshot_date", *INVENTORY_KEYS, "price", "benchmark_price_per_sqft")


def _current_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark's inputs, written once: segment and city-segment aggregates both read them."""
    return materialize(_current(spark, tables_dir).select(*BENCHMARK_COLUMNS), "benchmark-input")


def city_median_price(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = DEFAULT_AS_OF) -> DataFrame:
    """Median asking price per city over current valid listings."""
    return (_current(spark, tables_dir, as_of).groupBy("snapshot_date", "city_name")
            .agg(_count(), median("price").alias("median_price")))


def city_price_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average, range and spread of asking prices per city."""
    return _current(spark, tables_dir).groupBy("city_name").agg(
        _count(), mean("price").alias("avg_price"), *_range(), measures.stddev("price").alias("stddev_price"),
        mean("benchmark_price_per_sqft").alias("avg_price_per_sqft"))


def city_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_summary(_current(spark, tables_dir))


def locality_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return locality_summary(_current(spark, tables_dir))


def market_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market_inventory(_current(spark, tables_dir))


def price_benchmark_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_benchmark(_current_for_benchmark(spark, tables_dir))


def project_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_summary(_current(spark, tables_dir))


def freshness_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return freshness_summary_mart(_current(spark, tables_dir))


def quality_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_coverage_mart(_current(spark, tables_dir))


def segment_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median price and benchmark ppsf per locality segment of property type and bedrooms."""
    return _current(spark, tables_dir).groupBy(*gold.SEGMENT_KEYS).agg(
        _count(), median("price").alias("segment_median_price"),
        median("benchmark_price_per_sqft").alias("segment_median_price_per_sqft"))


def segment_benchmark_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark confidence of each locality segment from its sample size."""
    df = _current(spark, tables_dir).groupBy(*INVENTORY_KEYS).agg(_count())
    return _confidence(df)


def segment_ppsf_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """p10, p25, median, p75 and p90 of benchmark ppsf per locality segment (one sketch)."""
    q = measures.quantiles("benchmark_price_per_sqft", (0.10, 0.25, 0.5, 0.75, 0.90))
    df = _current(spark, tables_dir).groupBy(*INVENTORY_KEYS).agg(q.alias("__q"))
    names = ("p10_price_per_sqft", "p25_price_per_sqft", "median_price_per_sqft", "p75_price_per_sqft",
             "p90_price_per_sqft")
    return df.select(*INVENTORY_KEYS, *[F.round(c("__q")[i], 2).alias(n) for i, n in enumerate(names)])


def locality_ppsf_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each locality segment's median ppsf against the same segment city-wide, and its spread."""
    return price_benchmark(_current_for_benchmark(spark, tables_dir)).select(
        *INVENTORY_KEYS, "median_price_per_sqft", "city_median_ppsf_for_same_segment",
        "locality_ppsf_premium_vs_city_pct", "price_dispersion_index")


def locality_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings and distinct projects, developers and sellers per locality."""
    return _current(spark, tables_dir).groupBy(*LOCALITY_KEYS).agg(
        _count(), *_distinct(_PROJECTS, _DEVELOPERS, _SELLERS))


def locality_mix_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seller, possession, type and furnishing shares per locality."""
    return locality_summary(_current(spark, tables_dir)).select(
        *LOCALITY_KEYS, "listing_count", "owner_share", "broker_share", "builder_share", "ready_to_move_share",
        "under_construction_share", "apartment_share", "villa_share", "furnished_share")


def project_listing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings, sellers and configurations per named project, with its price range."""
    return project_summary(_current(spark, tables_dir)).select(
        *PROJECT_KEYS, "listing_count", "distinct_seller_count", "property_type_count", "bedroom_config_count",
        "min_price", "max_price", "avg_price")


# ---- DuckDB statements of the marts (used by tests) ---------------------------------------------------

sql_round = gold.sql_round


def sql_mean(col: str, scale: int = 2) -> str:
    """Exact mean rounded half away from zero, in integer arithmetic on the 8-decimal values."""
    s = f"CAST(sum(CAST({col} AS DECIMAL(28,8))) * 100000000 AS HUGEINT)"
    n = f"CAST(count({col}) AS HUGEINT)"
    unit = 10 ** (8 - scale)
    q = (f"(CASE WHEN {s} >= 0 THEN (2 * {s} + {n} * {unit}) // (2 * {n} * {unit}) "
         f"ELSE -((-2 * {s} + {n} * {unit}) // (2 * {n} * {unit})) END)")
    return f"CASE WHEN count({col}) > 0 THEN CAST({q} AS DOUBLE) / {10 ** scale} END"


def _sql_med(col: str) -> str:
    return sql_round(f"quantile_disc({col}, 0.5)")


def _sql_q(col: str, q: float) -> str:
    return sql_round(f"quantile_disc({col}, {q})")


def _cnt(cond: str) -> str:
    return f"CAST(count_if(coalesce({cond}, false)) AS BIGINT)"


def _share(cond: str) -> str:
    return sql_round(f"count_if(coalesce({cond}, false)) / count(*)", 4)


def _pct(cond: str) -> str:
    return sql_round(f"100.0 * count_if(coalesce({cond}, false)) / count(*)", 2)


_SQL_PRICE = f"{sql_mean('price')} AS avg_price, quantile_disc(price, 0.5) AS median_price"
_SQL_RANGE = "min(price) AS min_price, max(price) AS max_price"
_SQL_PPSF = (f"{sql_mean('benchmark_price_per_sqft')} AS avg_price_per_sqft, "
             f"{_sql_med('benchmark_price_per_sqft')} AS median_price_per_sqft")
_SQL_AREA = (f"{sql_mean('covered_area_sqft')} AS avg_covered_area_sqft, "
             f"{_sql_med('covered_area_sqft')} AS median_covered_area_sqft")
_SQL_MIX = (f"{_cnt(chr(39).join(['possession_category = ', 'Ready to Move', '']))} AS ready_to_move_count, "
            f"{_cnt(chr(39).join(['possession_category = ', 'Under Construction', '']))} AS under_construction_count, "
            f"{_cnt('is_owner_listing')} AS owner_listing_count, {_cnt('is_broker_listing')} AS broker_listing_count, "
            f"{_cnt('is_builder_listing')} AS builder_listing_count")
_SQL_CONF = ("CASE WHEN listing_count >= 20 THEN 'High' WHEN listing_count >= 5 THEN 'Medium' ELSE 'Low' END "
             "AS benchmark_confidence, listing_count >= 5 AS is_dashboard_benchmark")
_W = f"WITH {gold.CURRENT_LISTINGS_CTE}\n"
_INV = "city_name, locality_name, property_type, bedrooms, bedroom_bucket"

CITY_MEDIAN_PRICE_SQL = _W + """SELECT snapshot_date, city_name, count(*) AS listing_count,
  quantile_disc(price, 0.5) AS median_price FROM master GROUP BY snapshot_date, city_name"""

CITY_PRICE_SPREAD_SQL = _W + f"""SELECT city_name, count(*) AS listing_count, {sql_mean('price')} AS avg_price,
  {_SQL_RANGE}, {sql_round('stddev_samp(price)')} AS stddev_price, {sql_mean('benchmark_price_per_sqft')} AS avg_price_per_sqft
FROM master GROUP BY city_name"""

MARKET_INVENTORY_SQL = _W + f"""SELECT *, {_SQL_CONF} FROM (
  SELECT snapshot_date, {_INV}, count(*) AS listing_count, count(DISTINCT owner_id) AS distinct_seller_count,
    count(DISTINCT project_name) AS distinct_project_count, {_SQL_PRICE}, {_SQL_PPSF}, {_SQL_AREA}, {_SQL_MIX}
  FROM master GROUP BY snapshot_date, {_INV})"""

SEGMENT_MEDIANS_SQL = _W + f"""SELECT city_name, locality_name, property_type, bedrooms, count(*) AS listing_count,
  quantile_disc(price, 0.5) AS segment_median_price, {_sql_med('benchmark_price_per_sqft')} AS segment_median_price_per_sqft
FROM master GROUP BY city_name, locality_name, property_type, bedrooms"""

SEGMENT_BENCHMARK_CONFIDENCE_SQL = _W + f"""SELECT *, {_SQL_CONF} FROM (
  SELECT {_INV}, count(*) AS listing_count FROM master GROUP BY {_INV})"""

SEGMENT_PPSF_QUANTILES_SQL = _W + f"""SELECT {_INV},
  {_sql_q('benchmark_price_per_sqft', 0.1)} AS p10_price_per_sqft, {_sql_q('benchmark_price_per_sqft', 0.25)} AS p25_price_per_sqft,
  {_sql_q('benchmark_price_per_sqft', 0.5)} AS median_price_per_sqft, {_sql_q('benchmark_price_per_sqft', 0.75)} AS p75_price_per_sqft,
  {_sql_q('benchmark_price_per_sqft', 0.9)} AS p90_price_per_sqft
FROM master GROUP BY {_INV}"""

LOCALITY_PPSF_PREMIUM_SQL = _W + f""", seg AS (
  SELECT {_INV}, {_sql_q('benchmark_price_per_sqft', 0.25)} AS p25, {_sql_med('benchmark_price_per_sqft')} AS med,
    {_sql_q('benchmark_price_per_sqft', 0.75)} AS p75 FROM master GROUP BY {_INV}
), city AS (
  SELECT city_name, property_type, bedrooms, {_sql_med('benchmark_price_per_sqft')} AS cmed
  FROM master GROUP BY city_name, property_type, bedrooms
)
SELECT s.city_name, s.locality_name, s.property_type, s.bedrooms, s.bedroom_bucket, s.med AS median_price_per_sqft,
  c.cmed AS city_median_ppsf_for_same_segment,
  CASE WHEN c.cmed > 0 THEN {sql_round('100.0 * (s.med - c.cmed) / c.cmed')} END AS locality_ppsf_premium_vs_city_pct,
  CASE WHEN s.med > 0 THEN {sql_round('(s.p75 - s.p25) / s.med', 4)} END AS price_dispersion_index
FROM seg s LEFT JOIN city c ON s.city_name = c.city_name AND s.property_type = c.property_type
  AND s.bedrooms = c.bedrooms"""

LOCALITY_DISTINCT_COUNTS_SQL = _W + """SELECT city_name, locality_name, count(*) AS listing_count,
  count(DISTINCT project_name) AS distinct_project_count, count(DISTINCT dev_id) AS distinct_developer_count,
  count(DISTINCT owner_id) AS distinct_seller_count FROM master GROUP BY city_name, locality_name"""

LOCALITY_MIX_SHARES_SQL = _W + f"""SELECT city_name, locality_name, count(*) AS listing_count,
  {_share('is_owner_listing')} AS owner_share, {_share('is_broker_listing')} AS broker_share,
  {_share('is_builder_listing')} AS builder_share,
  {_share("possession_category = 'Ready to Move'")} AS ready_to_move_share,
  {_share("possession_category = 'Under Construction'")} AS under_construction_share,
  {_share("property_type = 'Apartment'")} AS apartment_share, {_share("property_type = 'Villa'")} AS villa_share,
  {_share("furnished_status = 'Furnished'")} AS furnished_share
FROM master GROUP BY city_name, locality_name"""

PROJECT_LISTING_COUNTS_SQL = _W + f"""SELECT city_name, locality_name, project_name, dev_id, dev_name,
  count(*) AS listing_count, count(DISTINCT owner_id) AS distinct_seller_count,
  count(DISTINCT property_type) AS property_type_count, count(DISTINCT bedrooms) AS bedroom_config_count,
  {_SQL_RANGE}, {sql_mean('price')} AS avg_price
FROM master WHERE coalesce(length(trim(project_name)) > 0, false)
GROUP BY city_name, locality_name, project_name, dev_id, dev_name"""

FRESHNESS_SUMMARY_SQL = _W + f"""SELECT snapshot_date, city_name, locality_name, count(*) AS listing_count,
  {_cnt('listing_age_days <= 7')} AS new_last_7d_count, {_cnt('listing_age_days <= 30')} AS new_last_30d_count,
  {_cnt('days_since_modified <= 7')} AS modified_last_7d_count, {_cnt('days_since_modified <= 30')} AS modified_last_30d_count,
  {_cnt('is_stale_30d')} AS stale_30d_count, {_cnt('is_stale_60d')} AS stale_60d_count, {_cnt('is_stale_90d')} AS stale_90d_count,
  {sql_mean('listing_age_days')} AS avg_listing_age_days,
  quantile_disc(listing_age_days, 0.5) AS median_listing_age_days,
  quantile_disc(days_since_modified, 0.5) AS median_days_since_modified,
  {_share('listing_age_days <= 30')} AS new_30d_share, {_share('is_stale_60d')} AS stale_60d_share,
  {_share('is_stale_90d')} AS stale_90d_share
FROM master GROUP BY snapshot_date, city_name, locality_name"""
