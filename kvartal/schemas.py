"""Declared schemas and column lists of every table the engine reads or writes.

Schemas are always declared, never inferred: the raw log arrives as CSV or
Parquet from several crawler generations, and inference would type the same
column differently from one file to the next.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 extracted listing columns, in the crawler's canonical output order.
RAW_COLUMNS = [
    "listing_id",
    "source",
    "seller_type",
    "housing_type",
    "region",
    "district",
    "rooms",
    "living_area_m2",
    "kitchen_area_m2",
    "total_area_m2",
    "floor",
    "total_floors",
    "building_type",
    "layout",
    "build_year",
    "ceiling_height",
    "bathroom",
    "furnished",
    "renovation",
    "commission",
    "amenities",
    "nearby",
    "negotiable",
    "price",
    "currency",
    "published_date",
    "description",
    "date_scraped",
    "url",
]

_INT_COLUMNS = {"rooms", "floor", "total_floors", "build_year", "furnished", "commission", "negotiable"}
_DOUBLE_COLUMNS = {"living_area_m2", "kitchen_area_m2", "total_area_m2", "ceiling_height", "price"}


def _raw_type(name: str) -> T.DataType:
    if name in _INT_COLUMNS:
        return T.IntegerType()
    if name in _DOUBLE_COLUMNS:
        return T.DoubleType()
    return T.StringType()


# The stored log: load order first, then the 29 extracted columns.
LOG_COLUMNS = ["ingest_seq", *RAW_COLUMNS]
LOG_SCHEMA = T.StructType(
    [T.StructField("ingest_seq", T.LongType(), True)]
    + [T.StructField(c, _raw_type(c), True) for c in RAW_COLUMNS]
)
# Columns that identify a record, i.e. everything but the load order.
RECORD_COLUMNS = list(RAW_COLUMNS)
NUMERIC_DOUBLE_COLUMNS = sorted(_DOUBLE_COLUMNS)

# Fetched pages, as the crawler lands them.
PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType(), True),
        T.StructField("run_id", T.LongType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("kind", T.StringType(), True),
        T.StructField("url", T.StringType(), True),
        T.StructField("page_no", T.IntegerType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("html", T.StringType(), True),
    ]
)

# Exported tag flags: the amenity tags and the nearby tags that become 0/1 columns.
AMENITY_TAGS = [
    "Air Conditioning",
    "Balcony",
    "Cable TV",
    "Internet",
    "Kitchen",
    "Refrigerator",
    "TV",
    "Telephone",
    "Washing Machine",
]
NEARBY_TAGS = [
    "Bus Stop",
    "Cafe",
    "Clinic",
    "Entertainment",
    "Green Area",
    "Hospital",
    "Kindergarten",
    "Park",
    "Parking",
    "Playground",
    "Restaurant",
    "School",
    "Shops",
    "Supermarket",
]
# Nearby tags kept by the whitelist; Metro is kept but not exported as a flag.
NEARBY_WHITELIST = [*NEARBY_TAGS, "Metro"]


def flag_name(prefix: str, tag: str) -> str:
    """Column name of a tag flag: prefix, underscore, lower snake case tag."""
    return f"{prefix}_{tag.lower().strip().replace(' ', '_')}"


AMENITY_FLAGS = [flag_name("amenity", t) for t in AMENITY_TAGS]
NEARBY_FLAGS = [flag_name("nearby", t) for t in NEARBY_TAGS]
TAG_FLAGS = [*AMENITY_FLAGS, *NEARBY_FLAGS]
ALL_FLAGS = [*TAG_FLAGS, "near_metro_mentioned"]

# The 51-column analysis view.
ANALYSIS_COLUMNS = [
    "listing_id",
    "url",
    "listing_type",
    "seller_type",
    "housing_type",
    "region",
    "district",
    "rooms",
    "total_area_m2",
    "price",
    "currency",
    "price_usd",
    "price_per_sqr",
    "floor",
    "total_floors",
    "building_type",
    "layout",
    "build_year",
    "age",
    "ceiling_height",
    "bathroom",
    "furnished",
    "renovation",
    *ALL_FLAGS,
    "commission",
    "negotiable",
    "published_date",
    "date_scraped",
]

# The 50-column warehouse view: fact columns, property, seller, location, flags.
WAREHOUSE_COLUMNS = [
    "listing_id",
    "price_usd",
    "price_per_sqr",
    "listing_type",
    "commission",
    "negotiable",
    "published_date",
    "date_scraped",
    "url",
    "description",
    "housing_type",
    "rooms",
    "total_area_m2",
    "floor",
    "total_floors",
    "building_type",
    "layout",
    "build_year",
    "age",
    "ceiling_height",
    "bathroom",
    "furnished",
    "renovation",
    "seller_type",
    "region",
    "district",
    *ALL_FLAGS,
]

PROPERTY_ATTRIBUTES = ["housing_type", "building_type", "layout", "bathroom", "furnished", "renovation"]
LOCATION_ATTRIBUTES = ["region", "district"]

PROPERTY_DIM_SCHEMA = T.StructType(
    [T.StructField("property_dim_id", T.IntegerType(), True)]
    + [
        T.StructField(c, T.BooleanType() if c == "furnished" else T.StringType(), True)
        for c in PROPERTY_ATTRIBUTES
    ]
)
LOCATION_DIM_SCHEMA = T.StructType(
    [
        T.StructField("location_dim_id", T.IntegerType(), True),
        T.StructField("region", T.StringType(), True),
        T.StructField("district", T.StringType(), True),
    ]
)
