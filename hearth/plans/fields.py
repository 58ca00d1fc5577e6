"""The listing record: its 68 JSON keys, their Spark types and the flat column names.

The field table drives both the JSON parse schema and the flattening projection, so the two
cannot drift apart.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, DataType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

S, L, D, I, A = StringType(), LongType(), DoubleType(), IntegerType(), ArrayType(StringType())

# (JSON key, JSON type, flat column name), in record order. "defaultAdddressGoogle" is the real key.
LISTING_FIELDS: tuple[tuple[str, DataType, str], ...] = (
    ("id", S, "listing_id"),
    ("encId", S, "enc_id"),
    ("url", S, "url"),
    ("seoURL", S, "seo_url"),
    ("propertyTitle", S, "property_title"),
    ("ctName", S, "city_name"),
    ("loc", L, "locality_id"),
    ("lmtDName", S, "locality_name"),
    ("locSeoName", S, "locality_seo_name"),
    ("defaultAdddressGoogle", S, "address_google"),
    ("catAdd1", S, "address_full"),
    ("landmark", S, "landmark"),
    ("pmtLat", D, "latitude"),
    ("pmtLong", D, "longitude"),
    ("landmarkDetails", A, "landmark_details"),
    ("price", L, "price"),
    ("priceD", S, "price_display"),
    ("sqFtPrice", D, "sqft_price"),
    ("minPrice", L, "min_price"),
    ("maxPrice", L, "max_price"),
    ("caSqFt", D, "covered_area_sqft"),
    ("coveredArea", S, "covered_area_raw"),
    ("carpetArea", S, "carpet_area_raw"),
    ("carpAreaUnit", S, "carpet_area_unit"),
    ("propTypeD", S, "property_type"),
    ("bedroomD", S, "bedrooms"),
    ("bathD", S, "bathrooms"),
    ("balconiesD", S, "balconies"),
    ("adroomD", S, "additional_room"),
    ("floorNo", S, "floor_no"),
    ("floors", S, "total_floors"),
    ("facingD", S, "facing"),
    ("flooringTyD", S, "flooring_type"),
    ("furnishedD", S, "furnished_status"),
    ("transactionTypeD", S, "transaction_type"),
    ("transType", S, "transaction_category"),
    ("possStatusD", S, "possession_status"),
    ("availableFrom", S, "available_from"),
    ("acD", S, "age_of_construction"),
    ("OwnershipTypeD", S, "ownership_type"),
    ("waterStatus", S, "water_status"),
    ("powerStatusD", S, "power_status"),
    ("postDateT", S, "posted_date_raw"),
    ("postedLabelD", S, "posted_label"),
    ("lastAccessDate", S, "last_access_date_raw"),
    ("modifiedDate", S, "modified_date_raw"),
    ("lCtDate", S, "last_contacted_date_raw"),
    ("userType", S, "user_type"),
    ("oid", S, "owner_id"),
    ("oname", S, "owner_name"),
    ("companyname", S, "company_name"),
    ("contName", S, "contact_name"),
    ("reraValidity", S, "rera_validity"),
    ("devId", S, "dev_id"),
    ("devName", S, "dev_name"),
    ("prjname", S, "project_name"),
    ("projectSocietyLink", S, "project_society_link"),
    ("psmid", S, "psm_id"),
    ("psmAdd", S, "psm_address"),
    ("image", S, "image"),
    ("imgCt", I, "image_count"),
    ("allImgPath", A, "all_image_paths"),
    ("amenities", S, "amenities"),
    ("luxAmenitiesD", S, "lux_amenities"),
    ("psmAmenDesc", A, "psm_amenity_desc"),
    ("auto_desc", S, "auto_desc"),
    ("seoDesc", S, "seo_desc"),
    ("dtldesc", S, "detail_desc"),
)

LISTING_COLUMNS = tuple(name for _, _, name in LISTING_FIELDS)

# Lineage columns carried by every flat row (raw-table name -> flat name).
LINEAGE_RENAMES = (
    ("source_file_name", "source_file_name"),
    ("source_file_path", "source_file_path"),
    ("source_file_size", "source_file_size"),
    ("source_mod_time", "source_file_modification_time"),
    ("city", "source_city"),
    ("source_name", "source_name"),
    ("source_type", "source_type"),
    ("ingestion_time", "ingestion_time"),
)
LINEAGE_COLUMNS = tuple(flat for _, flat in LINEAGE_RENAMES)


def listing_struct() -> StructType:
    """Schema of one listing object inside a page."""
    return StructType([StructField(key, dtype, True) for key, dtype, _ in LISTING_FIELDS])


def page_schema() -> StructType:
    """Schema of one page document: ``{"resultList": [listing, ...]}``; other keys are ignored."""
    return StructType([StructField("resultList", ArrayType(listing_struct()), True)])


def listing_key_map() -> dict[str, str]:
    """JSON key -> flat column name."""
    return {key: name for key, _, name in LISTING_FIELDS}


# ---- column groups used by the silver cleaning stages ----------------------------------------

# Cast from whole-number text to bigint (price is already a number and passes through).
LONG_COLUMNS = ("listing_id", "bedrooms", "bathrooms", "balconies", "floor_no", "total_floors",
                "owner_id", "dev_id", "psm_id")
# Timestamps parsed in place.
TIMESTAMP_COLUMNS = ("posted_date_raw", "last_access_date_raw", "last_contacted_date_raw")
URL_COLUMNS = ("url", "seo_url", "image")
ADDRESS_COLUMNS = ("address_google", "address_full", "landmark")
DESCRIPTION_COLUMNS = ("auto_desc", "seo_desc", "detail_desc", "property_title")
CATEGORY_COLUMNS = ("property_type", "furnished_status", "transaction_type", "transaction_category",
                    "ownership_type", "user_type", "facing", "flooring_type")
AMENITY_COLUMNS = ("amenities", "lux_amenities")
# Every string listing field is text-cleaned except the shown price.
TEXT_COLUMNS = tuple(name for _, dtype, name in LISTING_FIELDS
                     if isinstance(dtype, StringType) and name != "price_display")
