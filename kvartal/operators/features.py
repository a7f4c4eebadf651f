"""Model-ready listings: filled gaps, derived measures and what the price depends on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kvartal import schemas as S
from kvartal.operators.logs import published_on_expr
from kvartal.operators.stats import exact_quantiles

FILLED_NUMBERS = ["age", "ceiling_height"]
FILLED_CATEGORIES = ["housing_type", "building_type", "layout", "bathroom", "renovation"]
FEATURE_SOURCES = [
    "listing_id", "listing_type", "price_usd", "region", "district", "seller_type", "rooms", "total_area_m2", "floor", "total_floors",
    *FILLED_NUMBERS, *FILLED_CATEGORIES, "furnished", "commission", "negotiable", "published_date", "date_scraped", *S.ALL_FLAGS,
]
DRIVER_NUMBERS = [
    "rooms", "total_area_m2", "floor", "total_floors", "age", "ceiling_height", "furnished", "commission", "negotiable", *S.ALL_FLAGS,
]
DRIVER_CATEGORIES = ["region", "district", *FILLED_CATEGORIES, "seller_type"]


def flag_count(flags: Sequence[str]) -> Column:
    """How many of the 0/1 flags are set."""
    return sum((F.coalesce(f, F.lit(0)) for f in flags), F.lit(0)).cast("int")


def gap_values(listings: DataFrame, numbers: Sequence[str] = FILLED_NUMBERS, categories: Sequence[str] = FILLED_CATEGORIES) -> dict:
    """What stands in for missing values: exact medians and most frequent categories, the alphabetically first among equals.

    Columns without any value have no entry.
    """
    medians = {c: exact_quantiles(listings, c, [0.5])[0] for c in numbers}
    counts = listings.select(*categories).unpivot([], list(categories), "column", "value").groupBy("column", "value").count()
    modes = counts.filter("value IS NOT NULL").groupBy("column").agg(F.min_by("value", F.struct(-F.col("count"), F.col("value"))))
    return {c: v for c, v in [*medians.items(), *modes.collect()] if v is not None}


def fill_gaps(listings: DataFrame, values: dict) -> DataFrame:
    """Missing values replaced by `values`; numbers get a flag `<name>_missing` that tells where."""
    numbers = [c for c in FILLED_NUMBERS if c in listings.columns]
    gap = lambda c: F.col(c).isNull() & F.lit(c in values)
    flags = {f"{c}_missing": gap(c).cast("int") for c in numbers}
    filled = {c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()}
    return listings.withColumns(flags).withColumns(filled)


def derived_measures(listings: DataFrame) -> DataFrame:
    """Adds the relative height of the floor and the numbers of amenities and of places nearby."""
    ratio = F.when(F.col("total_floors") != 0, F.col("floor") / F.col("total_floors"))
    counts = {"amenity_count": flag_count(S.AMENITY_FLAGS), "nearby_count": flag_count(S.NEARBY_FLAGS)}
    return listings.withColumns({"floor_ratio": ratio, **counts})


def listing_features(clean: DataFrame) -> DataFrame:
    """One row per cleaned listing without gaps in age, ceiling height and categories, ready for a model.

    `days_since_posted` counts from the publication date, which may be written
    relative to the scrape date; it is null if that cannot be read.
    """
    scraped = F.try_to_date("date_scraped", "yyyy-MM-dd")
    posted = F.date_diff(scraped, published_on_expr(F.col("published_date"), scraped))
    rows = derived_measures(fill_gaps(clean.withColumn("age", F.col("age").cast("double")), gap_values(clean)))
    return rows.withColumn("days_since_posted", posted).select(
        "listing_id", "listing_type", "price_usd", "region", "district", "seller_type", "rooms", "total_area_m2", "floor", "total_floors",
        "floor_ratio", "age", "age_missing", "ceiling_height", "ceiling_height_missing", *FILLED_CATEGORIES,
        "furnished", "commission", "negotiable", "days_since_posted", "amenity_count", "nearby_count", "near_metro_mentioned",
    )


def price_drivers(sales: DataFrame) -> DataFrame:
    """The listings' attributes by the share of the price's variance that each explains.

    For numbers and flags that is the squared correlation, for categories the
    variance of the group means. Each attribute counts the rows that have it,
    and one without two different values, or without two prices, explains null.
    All attributes are measured in one pass, as (attribute, category) groups.
    """
    number = lambda c: F.struct(F.lit(c).alias("attribute"), F.col(c).cast("double").alias("number"), F.lit(None).cast("string").alias("category"))
    category = lambda c: F.struct(F.lit(c).alias("attribute"), F.lit(None).cast("double").alias("number"), F.col(c).alias("category"))
    values = F.array(*[number(c) for c in DRIVER_NUMBERS], *[category(c) for c in DRIVER_CATEGORIES])
    rows = sales.filter("price_usd IS NOT NULL").select("price_usd", F.inline(values)).filter("number IS NOT NULL OR category IS NOT NULL")
    price = F.col("price_usd")
    groups = rows.groupBy("attribute", "category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(price).alias("mean"),
        F.var_pop(price).alias("variance"),
        F.try_divide(F.covar_pop("number", price), F.stddev_pop("number") * F.stddev_pop(price)).alias("correlation"),
        (F.min("number") < F.max("number")).alias("varies"),
        F.min(price).alias("low"),
        F.max(price).alias("high"),
    )
    # A window over the groups, one row per attribute and category.
    whole = Window.partitionBy("attribute")
    centre = F.sum(F.col("rows") * F.col("mean")).over(whole) / F.sum("rows").over(whole)
    between = F.col("rows") * (F.col("mean") - F.col("centre")) ** 2
    measured = groups.withColumn("centre", centre).groupBy("attribute").agg(
        F.sum("rows").alias("n"),
        F.max(F.when(F.col("varies"), F.col("correlation"))).alias("correlation"),
        F.try_divide(F.sum(between), F.sum(between) + F.sum(F.col("rows") * F.col("variance"))).alias("by_groups"),
        (F.count("category") > 1).alias("varies"),
        (F.min("low") < F.max("high")).alias("priced"),
    )
    kinds = [(c, "number") for c in DRIVER_NUMBERS] + [(c, "category") for c in DRIVER_CATEGORIES]
    named = sales.sparkSession.createDataFrame(kinds, "attribute string, kind string").join(measured, "attribute", "left")
    correlation = F.when(F.col("priced") & (F.col("kind") == "number"), F.col("correlation"))
    explained = F.when(F.col("kind") == "number", correlation**2).when(F.col("priced") & F.col("varies"), F.col("by_groups"))
    ranked = named.select("attribute", "kind", F.coalesce("n", F.lit(0)).alias("n"), correlation.alias("correlation"), explained.alias("explained"))
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("explained"), "attribute"))
    return ranked.withColumn("strength_rank", rank)
