"""Fair price per square foot: a regression of log benchmark ppsf on locality, property type, size
and amenities, used to flag listings priced well above or below what comparable listings ask.

Training and scoring run on Spark ML: categorical columns are indexed and one-hot encoded (sparse),
and the linear model is fitted with L-BFGS, whose gradient is a distributed aggregation over the
training rows. Unseen categories at scoring time fall into a shared extra slot.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.plans import gold
from hearth.session import materialize

CATEGORICAL = ("locality_key", "property_type_key")
NUMERIC = ("log_area", "bedrooms_f", "amenity_count_f", "lux_amenity_count_f", "has_project_f")

# A listing asking more than OVER times (or less than UNDER times) its expected ppsf is flagged.
OVER, UNDER = 1.25, 0.8


def features(listings: DataFrame) -> DataFrame:
    """Model inputs derived from current-listing columns (NULL-safe)."""
    c = F.col
    return listings.withColumns({
        "locality_key": F.concat_ws(" / ", c("city_name"), c("locality_name")),
        "property_type_key": F.coalesce(c("property_type"), F.lit("Unknown")),
        "log_area": F.log(F.greatest(F.coalesce(c("covered_area_sqft"), F.lit(1000.0)), F.lit(1.0))),
        "bedrooms_f": F.coalesce(c("bedrooms").cast("double"), F.lit(2.0)),
        "amenity_count_f": c("amenity_count").cast("double"),
        "lux_amenity_count_f": c("lux_amenity_count").cast("double"),
        "has_project_f": c("has_project").cast("double"),
        "label": F.log(c("benchmark_price_per_sqft")),
    })


def fit(training: DataFrame, reg: float = 0.01) -> PipelineModel:
    """Fit on listings with a usable benchmark ppsf (the label)."""
    stages = [StringIndexer(inputCol=col, outputCol=f"{col}_idx", handleInvalid="keep") for col in CATEGORICAL]
    stages.append(OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                                outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + list(NUMERIC),
                                  outputCol="features"))
    stages.append(LinearRegression(featuresCol="features", labelCol="label", predictionCol="log_expected",
                                   regParam=reg, elasticNetParam=0.0, solver="l-bfgs", maxIter=200))
    rows = features(training).filter(F.col("label").isNotNull())
    return Pipeline(stages=stages).fit(rows)


def score(model: PipelineModel, listings: DataFrame) -> DataFrame:
    """Expected ppsf, the asking-to-expected ratio and a pricing flag per listing."""
    scored = model.transform(features(listings))
    expected = F.round(F.exp(F.col("log_expected")), 2)
    ratio = F.round(F.col("benchmark_price_per_sqft") / F.col("expected_price_per_sqft"), 4)
    flag = (F.when(F.col("price_ratio").isNull(), F.lit(None).cast("string"))
            .when(F.col("price_ratio") > OVER, F.lit("over"))
            .when(F.col("price_ratio") < UNDER, F.lit("under"))
            .otherwise(F.lit("fair")))
    return (scored.withColumn("expected_price_per_sqft", expected)
            .withColumn("price_ratio", ratio)
            .withColumn("pricing_flag", flag)
            .select("listing_id", "city_name", "locality_name", "property_type", "bedrooms",
                    "benchmark_price_per_sqft", "expected_price_per_sqft", "price_ratio", "pricing_flag"))


def fair_ppsf_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on all current listings with a usable ppsf, then score every current listing."""
    listings = gold.current_listings(spark, tables_dir)
    cols = ["listing_id", "city_name", "locality_name", "property_type", "bedrooms", "covered_area_sqft",
            "amenity_count", "lux_amenity_count", "has_project", "benchmark_price_per_sqft"]
    listings = materialize(listings.select(*cols))
    return score(fit(listings), listings)
