"""Market statistics over the cleaned listings.

Inputs are the cleaned table (`kvartal.plans.cleaning.clean_listings`), sales
only unless a function says otherwise. Rows with a null group key are dropped,
medians and quartiles are exact and interpolated, and top-k ties are broken by
the group key. Every aggregate runs map-side before its shuffle; windows only
ever run over the small per-group results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kvartal import schemas as S
from kvartal.functions.text import round_half_even
from kvartal.operators.stats import box_stats, group_quantiles, histogram, share

DEFAULT_REGION = "Tashkent Region"
APPROX_ACCURACY = 10000


def _with_quantiles(counts: DataFrame, rows: DataFrame, groups, value: str, probs: dict, n_name: str = "_qn") -> DataFrame:
    """Per-group counts joined (null-safe, left) with exact quantiles of `value` over the same rows."""
    q = group_quantiles(rows, groups, value, probs, count_name=n_name)
    renamed = q.select(*[F.col(g).alias(f"_k_{g}") for g in groups], *[c for c in q.columns if c not in groups])
    cond = None
    for g in groups:
        e = counts[g].eqNullSafe(renamed[f"_k_{g}"])
        cond = e if cond is None else cond & e
    j = counts.join(renamed, cond, "left")
    return j.drop(*[f"_k_{g}" for g in groups])


def _top_rank(order_cols) -> Window:
    # Ranking over per-group aggregates (one row per region/district/...).
    return Window.orderBy(*order_cols)


def region_volume_price(sales: DataFrame, k: int = 10) -> DataFrame:
    """Regions with most sale listings, with their median sale price in USD."""
    rows = sales.filter(F.col("region").isNotNull())
    counts = rows.groupBy("region").agg(F.count(F.lit(1)).alias("listings"))
    g = _with_quantiles(counts, rows, ["region"], "price_usd", {"median_price_usd": 0.5})
    ranked = g.withColumn("rank", F.row_number().over(_top_rank([F.desc("listings"), F.asc("region")])))
    return ranked.filter(F.col("rank") <= k).select(
        F.col("rank").cast("int"), "region", F.col("listings").cast("long"), "median_price_usd"
    )


def district_extremes(sales: DataFrame, k: int = 5, dear_min: int = 20, cheap_min: int = 30) -> DataFrame:
    """Dearest districts (n > 20) and cheapest (n > 30) by median price per m2."""
    g = group_quantiles(sales.filter(F.col("district").isNotNull()), ["district"], "price_per_sqr", {"median_price_per_sqr": 0.5})
    dear = g.filter(F.col("n") > dear_min).withColumn(
        "rank", F.row_number().over(_top_rank([F.desc("median_price_per_sqr"), F.asc("district")]))
    )
    cheap = g.filter(F.col("n") > cheap_min).withColumn(
        "rank", F.row_number().over(_top_rank([F.asc("median_price_per_sqr"), F.asc("district")]))
    )
    cols = [F.col("rank").cast("int"), "district", "median_price_per_sqr", F.col("n").cast("long")]
    return (
        dear.filter(F.col("rank") <= k)
        .select(F.lit("dearest").alias("side"), *cols)
        .unionByName(cheap.filter(F.col("rank") <= k).select(F.lit("cheapest").alias("side"), *cols))
    )


def region_price_per_sqm(sales: DataFrame) -> DataFrame:
    """Median price per m2 per region, flagged at or above the median of medians."""
    rows = sales.filter(F.col("region").isNotNull())
    regions = rows.select("region").distinct()
    g = _with_quantiles(regions, rows, ["region"], "price_per_sqr", {"median_price_per_sqr": 0.5})
    # The median of the regional medians: one value per region, a bounded set.
    bench = g.agg(F.percentile("median_price_per_sqr", F.lit(0.5))).scalar()
    return g.select(
        "region",
        "median_price_per_sqr",
        bench.alias("benchmark"),
        (F.col("median_price_per_sqr") >= bench).alias("at_or_above"),
    )


def sale_rent_mix(clean: DataFrame) -> DataFrame:
    """Per region, sale share to 2 decimals; null shares for a region with no sales."""
    g = (
        clean.filter(F.col("region").isNotNull())
        .groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_if(F.col("listing_type") == "Sale").alias("sales"),
        )
    )
    pct = F.when(F.col("sales") > 0, share(F.col("sales"), F.col("listings"), 2))
    return g.select(
        "region",
        F.col("listings").cast("long"),
        F.col("sales").cast("long"),
        pct.alias("sale_pct"),
        (F.lit(100.0) - pct).alias("rent_pct"),
    )


def price_distribution(sales: DataFrame, bins: int = 50) -> DataFrame:
    """Mean, median and an equal-width histogram of sale prices."""
    median = group_quantiles(sales, [], "price_usd", {"median": 0.5}).select("median").scalar()
    h = histogram(sales, "price_usd", bins, extra_aggs=[F.avg("_v").alias("mean")])
    return h.select("bin", "lo", "hi", "count", "mean", median.alias("median"))


def price_by_rooms(sales: DataFrame, rooms: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Box statistics of sale price for 1, 2 and 3 rooms."""
    return box_stats(sales.filter(F.col("rooms").isin(list(rooms))), ["rooms"], "price_usd")


def negotiable_prices(sales: DataFrame, bins: int = 50) -> DataFrame:
    """Median and histogram of price, negotiable vs fixed, each on its own range."""
    rows = sales.filter(F.col("negotiable").isNotNull())
    h = histogram(rows, "price_usd", bins, groups=["negotiable"])
    med = group_quantiles(rows, ["negotiable"], "price_usd", {"median": 0.5}).drop("n")
    return h.join(med, "negotiable", "left").select("negotiable", "bin", "lo", "hi", "count", "median")


def metro_premium(clean: DataFrame, rooms: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Median price by rooms and metro mention, for sales and rents."""
    rows = clean.filter(
        F.col("listing_type").isin("Sale", "Rent")
        & F.col("rooms").isin(list(rooms))
        & F.col("price_usd").isNotNull()
        & F.col("near_metro_mentioned").isNotNull()
    )
    return group_quantiles(rows, ["listing_type", "rooms", "near_metro_mentioned"], "price_usd", {"median_price_usd": 0.5})


def _floor_rows(sales: DataFrame, top: int = 16) -> DataFrame:
    return sales.filter(
        F.col("price_per_sqr").isNotNull()
        & F.col("floor").isNotNull()
        & F.col("total_floors").isNotNull()
        & F.col("floor").between(1, top)
    )


def price_by_floor(sales: DataFrame) -> DataFrame:
    """Median price per m2 for floors 1 to 16 (total floors known)."""
    return group_quantiles(_floor_rows(sales), ["floor"], "price_per_sqr", {"median_price_per_sqr": 0.5})


def price_by_floor_position(sales: DataFrame) -> DataFrame:
    """Median price per m2 on the first, top and middle floors."""
    pos = (
        F.when(F.col("floor") == 1, "first")
        .when(F.col("floor") == F.col("total_floors"), "last")
        .otherwise("middle")
    )
    rows = _floor_rows(sales).withColumn("position", pos)
    return group_quantiles(rows, ["position"], "price_per_sqr", {"median_price_per_sqr": 0.5})


def popular_sizes(sales: DataFrame, k: int = 10) -> DataFrame:
    """Most frequent (rooms, area rounded half-to-even) pairs; rank 1 is the mode."""
    g = (
        sales.filter(F.col("rooms").isNotNull() & F.col("total_area_m2").isNotNull())
        .withColumn("area_int", F.rint("total_area_m2").cast("int"))
        .groupBy("rooms", "area_int")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    ranked = g.withColumn(
        "rank", F.row_number().over(_top_rank([F.desc("count"), F.asc("rooms"), F.asc("area_int")]))
    )
    return ranked.filter(F.col("rank") <= k).select(
        F.col("rank").cast("int"),
        "rooms",
        "area_int",
        F.col("count").cast("long"),
        F.format_string("%d xonali, %d m²", F.col("rooms"), F.col("area_int")).alias("label"),
    )


def price_by_building_type(sales: DataFrame) -> DataFrame:
    """Median and box statistics of price per building type."""
    return box_stats(sales.filter(F.col("building_type").isNotNull()), ["building_type"], "price_usd")


def price_per_sqm_by_renovation(sales: DataFrame) -> DataFrame:
    """Median and box statistics of price per m2 per renovation class."""
    return box_stats(sales.filter(F.col("renovation").isNotNull()), ["renovation"], "price_per_sqr")


def age_mix(clean: DataFrame, new_from: int = 1, new_to: int = 10, middle_to: int = 30) -> DataFrame:
    """Share of new, middle-aged and old buildings (age 0 counts as old)."""
    a = F.col("age")
    cat = (
        F.when(a.between(new_from, new_to), "new")
        .when(a.between(new_to + 1, middle_to), "middle")
        .otherwise("old")
    )
    rows = clean.filter(a.isNotNull())
    total = rows.agg(F.count(F.lit(1))).scalar()
    g = rows.groupBy(cat.alias("category")).agg(F.count(F.lit(1)).alias("n"))
    return g.select("category", F.col("n").cast("long"), share(F.col("n"), total, 1).alias("share"))


def ceiling_price_trend(sales: DataFrame, points: int = 100) -> DataFrame:
    """Least-squares line of price on ceiling height at `points` even steps."""
    pairs = sales.filter(F.col("ceiling_height").isNotNull() & F.col("price_usd").isNotNull())
    fit = pairs.agg(
        F.regr_slope("price_usd", "ceiling_height").alias("slope"),
        F.regr_intercept("price_usd", "ceiling_height").alias("intercept"),
        F.min("ceiling_height").alias("xmin"),
        F.max("ceiling_height").alias("xmax"),
        F.count_distinct("ceiling_height").alias("nx"),
    ).filter(F.col("nx") >= 2)
    i = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i")
    grid = fit.select("*", i)
    x = F.col("xmin") + F.col("i") * (F.col("xmax") - F.col("xmin")) / F.lit(float(points - 1))
    return grid.select(
        F.col("i").cast("int"),
        x.alias("x"),
        (F.col("slope") * x + F.col("intercept")).alias("y"),
        "slope",
        "intercept",
    )


def _flag_sums(df: DataFrame, flags: Sequence[str], value_name: str) -> DataFrame:
    sums = df.agg(*[F.coalesce(F.sum(f), F.lit(0)).cast("long").alias(f) for f in flags])
    return sums.unpivot([], list(flags), "amenity", value_name)


def amenity_prevalence(sales: DataFrame, region: str = DEFAULT_REGION) -> DataFrame:
    """Sales per amenity in one region, flagged at or above the mean of the nine."""
    sums = _flag_sums(sales.filter(F.col("region") == region), S.AMENITY_FLAGS, "listings")
    mean = sums.agg(F.avg("listings")).scalar()
    return sums.select(
        "amenity", "listings", mean.alias("mean_listings"), (F.col("listings") >= mean).alias("at_or_above")
    )


def price_by_furnished(sales: DataFrame) -> DataFrame:
    """Count, median and box statistics of price, furnished vs not."""
    rows = sales.filter(F.col("furnished").isNotNull())
    counts = rows.groupBy("furnished").agg(F.count(F.lit(1)).alias("listings"))
    box = box_stats(rows, ["furnished"], "price_usd")
    return counts.join(box, "furnished", "left").select(
        "furnished",
        F.col("listings").cast("long"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "q1",
        "median",
        "q3",
        "whisker_lo",
        "whisker_hi",
    )


def amenity_count_expr():
    total = F.lit(0)
    for f in S.AMENITY_FLAGS:
        total = total + F.coalesce(F.col(f), F.lit(0))
    return total


def price_by_amenity_count(sales: DataFrame) -> DataFrame:
    """By number of amenities, medians for all counts, box stats above zero."""
    rows = sales.withColumn("amenity_count", amenity_count_expr().cast("int"))
    box = box_stats(rows, ["amenity_count"], "price_usd")
    zero = F.col("amenity_count") == 0
    return box.select(
        "amenity_count",
        "n",
        *[F.when(~zero, F.col(c)).alias(c) for c in ["q1"]],
        "median",
        *[F.when(~zero, F.col(c)).alias(c) for c in ["q3", "whisker_lo", "whisker_hi"]],
    )


def seller_mix(sales: DataFrame) -> DataFrame:
    """Share of each seller type (1 decimal) with box statistics of price."""
    rows = sales.filter(F.col("seller_type").isNotNull())
    total = rows.agg(F.count(F.lit(1))).scalar()
    counts = rows.groupBy("seller_type").agg(F.count(F.lit(1)).alias("listings"))
    box = box_stats(rows, ["seller_type"], "price_usd")
    return counts.join(box, "seller_type", "left").select(
        "seller_type",
        F.col("listings").cast("long"),
        share(F.col("listings"), total, 1).alias("share"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "q1",
        "median",
        "q3",
        "whisker_lo",
        "whisker_hi",
    )


def commission_by_district(sales: DataFrame, region: str = DEFAULT_REGION, k: int = 15) -> DataFrame:
    """Per district of a region, commission count and rate; top k by count marked."""
    g = (
        sales.filter((F.col("region") == region) & F.col("district").isNotNull())
        .groupBy("district")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.coalesce(F.sum("commission"), F.lit(0)).alias("commission_count"),
            (F.lit(100.0) * F.avg("commission")).alias("commission_rate"),
        )
    )
    rank = F.row_number().over(_top_rank([F.desc("commission_count"), F.asc("district")]))
    return g.withColumn("_rank", rank).select(
        "district",
        F.col("listings").cast("long"),
        F.col("commission_count").cast("long"),
        "commission_rate",
        (F.col("_rank") <= k).alias("in_top"),
    )


def district_price_per_sqm(sales: DataFrame) -> DataFrame:
    """Median, range and count of price per m2 for every (region, district)."""
    rows = sales.filter(
        F.col("region").isNotNull() & F.col("district").isNotNull() & F.col("price_per_sqr").isNotNull()
    )
    keys = ["region", "district"]
    counts = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("price_per_sqr").alias("min_price_per_sqr"),
        F.max("price_per_sqr").alias("max_price_per_sqr"),
    )
    g = _with_quantiles(counts, rows, keys, "price_per_sqr", {"median_price_per_sqr": 0.5}, "_n1")
    g = _with_quantiles(g, rows, keys, "price_usd", {"median_price_usd": 0.5}, "_n2")
    return g.select(*keys, "n", "median_price_per_sqr", "min_price_per_sqr", "max_price_per_sqr", "median_price_usd")


def rent_price_by_region(rents: DataFrame) -> DataFrame:
    """Rent listings and quartiles of monthly rent in USD per region."""
    rows = rents.filter(F.col("region").isNotNull())
    counts = rows.groupBy("region").agg(F.count(F.lit(1)).alias("listings"))
    g = _with_quantiles(counts, rows, ["region"], "price_usd", {"q1": 0.25, "median_price_usd": 0.5, "q3": 0.75})
    return g.select("region", F.col("listings").cast("long"), "q1", "median_price_usd", "q3")


def amenity_price_effect(sales: DataFrame) -> DataFrame:
    """Median sale price with and without each amenity, in one pass over the flags.

    The nine flags are unpivoted into (amenity, has) rows, so one grouped
    aggregate computes all eighteen medians.
    """
    rows = sales.filter(F.col("price_usd").isNotNull()).select("price_usd", *S.AMENITY_FLAGS)
    long = rows.unpivot(["price_usd"], list(S.AMENITY_FLAGS), "amenity", "has").filter(F.col("has").isin(0, 1))
    q = group_quantiles(long, ["amenity", "has"], "price_usd", {"median": 0.5})
    g = q.groupBy("amenity").agg(
        F.max(F.when(F.col("has") == 1, F.col("n"))).alias("n_with"),
        F.max(F.when(F.col("has") == 1, F.col("median"))).alias("median_with"),
        F.max(F.when(F.col("has") == 0, F.col("n"))).alias("n_without"),
        F.max(F.when(F.col("has") == 0, F.col("median"))).alias("median_without"),
    )
    names = sales.sparkSession.createDataFrame([(f,) for f in S.AMENITY_FLAGS], "amenity string")
    return names.join(g, "amenity", "left").select(
        "amenity",
        F.coalesce(F.col("n_with"), F.lit(0)).cast("long").alias("n_with"),
        "median_with",
        F.coalesce(F.col("n_without"), F.lit(0)).cast("long").alias("n_without"),
        "median_without",
    )


def region_price_per_sqm_approx(sales: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate median price per m2 per region with bounded memory per group."""
    rows = sales.filter(F.col("region").isNotNull() & F.col("price_per_sqr").isNotNull())
    return rows.groupBy("region").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price_per_sqr", 0.5, accuracy).alias("approx_median"),
    )


def district_price_per_sqm_approx(sales: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate quartiles of price per m2 per (region, district), bounded memory."""
    rows = sales.filter(
        F.col("region").isNotNull() & F.col("district").isNotNull() & F.col("price_per_sqr").isNotNull()
    )
    g = rows.groupBy("region", "district").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price_per_sqr", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return g.select(
        "region",
        "district",
        "n",
        F.col("_q")[0].alias("approx_q1"),
        F.col("_q")[1].alias("approx_median"),
        F.col("_q")[2].alias("approx_q3"),
    )




def price_by_region_and_rooms(sales: DataFrame, rooms_max: int = 6) -> DataFrame:
    """Median sale price per m2 for every (region, rooms) cell, rooms 1..rooms_max."""
    rows = sales.filter(
        F.col("region").isNotNull() & F.col("rooms").between(1, rooms_max) & F.col("price_per_sqr").isNotNull()
    )
    return group_quantiles(rows, ["region", "rooms"], "price_per_sqr", {"median_price_per_sqr": 0.5})


def value_for_money(sales: DataFrame) -> DataFrame:
    """Each sale's price per m² against its district's median, and its rank there, cheapest first.

    Ranks are counted over the distinct prices of a district, not its listings.
    """
    rows = sales.filter(F.col("district").isNotNull() & F.col("price_per_sqr").isNotNull()).select(
        "listing_id", "region", "district", "price_per_sqr"
    )
    medians = group_quantiles(rows, ["district"], "price_per_sqr", {"district_median": 0.5}, count_name="district_listings")
    lower = Window.partitionBy("district").orderBy("price_per_sqr").rowsBetween(Window.unboundedPreceding, -1)
    prices = rows.groupBy("district", "price_per_sqr").agg(F.count(F.lit(1)).alias("_n"))
    ranks = prices.select("district", "price_per_sqr", (F.coalesce(F.sum("_n").over(lower), F.lit(0)) + 1).cast("int").alias("district_rank"))
    return rows.join(ranks, ["district", "price_per_sqr"]).join(medians, "district").select(
        "listing_id",
        "region",
        "district",
        "price_per_sqr",
        "district_median",
        "district_listings",
        (F.col("price_per_sqr") / F.col("district_median")).alias("ratio"),
        "district_rank",
    )


APOSTROPHES = "`‘’ʻʼ"


def description_price_words(sales: DataFrame) -> DataFrame:
    """Every word of the ads' descriptions with the ads that use it and their median price against their district.

    A word is a run of letters in lower case; one apostrophe between letters
    belongs to it. Above 1, the word goes with ads dearer than usual.
    """
    rated = value_for_money(sales).select("listing_id", "ratio")
    text = F.translate(F.lower("description"), APOSTROPHES, "'" * len(APOSTROPHES))
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(r"(\p{L}+(?:'\p{L}+)*)"), 1))
    used = sales.filter("description IS NOT NULL").select("listing_id", words.alias("words")).join(rated, "listing_id")
    return group_quantiles(used.select("ratio", F.explode("words").alias("word")), ["word"], "ratio", {"median_ratio": 0.5}, "listings")


def seller_activity(listings: DataFrame) -> DataFrame:
    """Listings per seller type and region, with the shares that negotiate the price and charge commission."""
    known = listings.filter(F.col("seller_type").isNotNull() & F.col("region").isNotNull())
    return known.groupBy("seller_type", "region").agg(
        F.count(F.lit(1)).alias("listings"),
        (100 * F.avg("negotiable")).alias("negotiable_share"),
        (100 * F.avg("commission")).alias("commission_share"),
    )
