"""Offers compared: scores, the ones that nothing beats, what comparable ones cost, and a cube of market prices."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kvartal import schemas as S
from kvartal.operators.features import flag_count
from kvartal.operators.stats import group_quantiles

# Shares of the score, which add up to 100.
SCORE_WEIGHTS = {"price": 50.0, "amenities": 20.0, "nearby": 10.0, "renovation": 20.0}
# The price per m2 that earns half of the price's share.
TYPICAL_PRICE_PER_SQR = 1000.0
RENOVATION_VALUE = {
    "designer_renovation": 1.0,
    "euro_renovation": 0.9,
    "average_condition": 0.5,
    "pre_finished": 0.3,
    "shell_and_core": 0.1,
    "needs_renovation": 0.0,
}
UNKNOWN_RENOVATION = 0.4
WELL_RENOVATED = ["euro_renovation", "designer_renovation"]
CUBE_DIMENSIONS = ["region", "district", "building_type", "rooms"]


def listing_score(sales: DataFrame, weights: dict[str, float] = SCORE_WEIGHTS) -> DataFrame:
    """Sale listings scored from 0 to 100 by price per m2, amenities, places nearby and renovation.

    Each part rises with its measure without limit steps, so of two listings
    that differ in one of them only, the better one always scores higher.
    """
    rows = sales.filter("price_per_sqr IS NOT NULL").select(
        "listing_id", "price_per_sqr", flag_count(S.AMENITY_FLAGS).alias("amenity_count"), flag_count(S.NEARBY_FLAGS).alias("nearby_count"), "renovation"
    )
    known = F.create_map(*[F.lit(x) for pair in RENOVATION_VALUE.items() for x in pair])
    parts = {
        "price": 1 / (1 + F.col("price_per_sqr") / TYPICAL_PRICE_PER_SQR),
        "amenities": F.col("amenity_count") / len(S.AMENITY_FLAGS),
        "nearby": F.col("nearby_count") / len(S.NEARBY_FLAGS),
        "renovation": F.coalesce(F.try_element_at(known, F.col("renovation")), F.lit(UNKNOWN_RENOVATION)),
    }
    return rows.withColumn("score", sum((F.lit(weights[p]) * value for p, value in parts.items()), F.lit(0.0)))


def best_offers(sales: DataFrame) -> DataFrame:
    """Sale listings that no other one in their district beats on price, area, amenities and renovation together.

    Only the largest area per price and quality class is compared: there are
    twenty classes (amenities, well renovated or not), and within a district a
    listing is beaten if a class at least as good offers as much for no more.
    """
    rows = sales.filter("region IS NOT NULL AND district IS NOT NULL").select(
        "listing_id", "region", "district", "price_usd", "total_area_m2", flag_count(S.AMENITY_FLAGS).alias("amenity_count"),
        F.coalesce(F.col("renovation").isin(WELL_RENOVATED), F.lit(False)).alias("well_renovated"), "url",
    )
    place = ["region", "district"]
    classes = [(a, w) for a in range(len(S.AMENITY_FLAGS) + 1) for w in (False, True)]
    as_good = lambda a, w: (F.col("amenity_count") >= a) & (F.col("well_renovated") | F.lit(not w))
    # One row per price of a district, with the largest area of every class at that price and below it.
    same = F.array(*[F.max(F.when(as_good(a, w), F.col("total_area_m2"))) for a, w in classes]).alias("same")
    prices = rows.groupBy(*place, "price_usd").agg(same)
    below = Window.partitionBy(*place).orderBy("price_usd").rowsBetween(Window.unboundedPreceding, -1)
    cheaper = F.array(*[F.max(F.col("same")[i]).over(below) for i in range(len(classes))]).alias("cheaper")
    own = 2 * F.col("amenity_count") + F.col("well_renovated").cast("int")
    area = F.col("total_area_m2")
    beaten = (
        (F.get("cheaper", own) >= area)
        | (F.get("same", own) > area)
        | (F.get("same", own + 2) >= area)
        | (F.when(~F.col("well_renovated"), F.get("same", own + 1)) >= area)
    )
    return rows.join(prices.select("*", cheaper), [*place, "price_usd"]).filter(~F.coalesce(beaten, F.lit(False))).select(*rows.columns)


def comparable_sales(sales: DataFrame, k: int = 5) -> DataFrame:
    """What each sale listing should cost, by the `k` listings of its district and room count with the nearest areas.

    Areas are told apart to hundredths of a square metre. The k nearest then lie
    on the listing's own area and the k + 1 next ones on either side, and of each
    area only the k + 1 lowest ids can be among them. So windows run over
    distinct areas, with a bounded number of listings each, however many share one.
    """
    market = ["region", "district", "rooms"]
    rows = sales.filter("region IS NOT NULL AND district IS NOT NULL AND price_per_sqr IS NOT NULL").select(
        "listing_id", "price_usd", "price_per_sqr", "total_area_m2", *market, F.round("total_area_m2", 2).alias("area")
    )
    rows = rows.withColumn("rooms", F.coalesce("rooms", F.lit(-1)))
    lowest = F.row_number().over(Window.partitionBy(*market, "area").orderBy("listing_id"))
    listing = F.struct("area", "listing_id", "price_per_sqr")
    areas = rows.withColumn("place", lowest).filter(F.col("place") <= k + 1).groupBy(*market, "area").agg(F.collect_list(listing).alias("members"))
    around = Window.partitionBy(*market).orderBy("area").rowsBetween(-k - 1, k + 1)
    near = areas.select(*market, "area", F.flatten(F.collect_list("members").over(around)).alias("near"))

    others = F.filter("near", lambda x: x["listing_id"] != F.col("listing_id"))
    gap = lambda x: F.round(F.abs(x["area"] - F.col("area")), 2).alias("gap")
    ranked = F.slice(F.array_sort(F.transform(others, lambda x: F.struct(gap(x), x["listing_id"].alias("id"), x["price_per_sqr"].alias("price")))), 1, k)
    prices = F.array_sort(F.transform("nearest", lambda x: x["price"]))
    middle = lambda shift: F.get(prices, F.floor((F.size("nearest") - shift) / 2).cast("int"))
    found = rows.join(near, [*market, "area"]).withColumn("nearest", ranked)
    found = found.withColumn("estimate_usd", F.when(F.size("nearest") > 0, (middle(1) + middle(0)) / 2 * F.col("total_area_m2")))
    ids = F.transform("nearest", lambda x: x["id"]).alias("comparable_ids")
    return found.select("listing_id", "price_usd", ids, "estimate_usd", F.try_divide("price_usd", "estimate_usd").alias("ratio"))


def market_cube(sales: DataFrame) -> DataFrame:
    """Price per m2 and amenities for every combination of region, district, building type and rooms, with subtotals.

    Equal listings are counted once before they are spread over the sixteen
    groupings. Rows lacking a dimension are left out of the groupings by it.
    """
    value = "price_per_sqr"
    counted = sales.filter(f"{value} IS NOT NULL").groupBy(*CUBE_DIMENSIONS, value).agg(
        F.count(F.lit(1)).alias("n"), F.sum(flag_count(S.AMENITY_FLAGS)).alias("amenities")
    )
    sets = [c for size in range(len(CUBE_DIMENSIONS) + 1) for c in combinations(CUBE_DIMENSIONS, size)]
    types = {f.name: f.dataType for f in counted.schema}
    grouping = lambda names: F.when(
        sum((F.col(c).isNull().cast("int") for c in names), F.lit(0)) == 0,
        F.struct(F.lit(",".join(names) or "all").alias("grouped_by"), *[(F.col(c) if c in names else F.lit(None).cast(types[c])).alias(c) for c in CUBE_DIMENSIONS]),
    )
    spread = counted.select(value, "n", "amenities", F.explode(F.array_compact(F.array(*[grouping(s) for s in sets]))).alias("of"))
    rows = spread.select("of.*", value, "n", "amenities")
    keys = ["grouped_by", *CUBE_DIMENSIONS]
    medians = group_quantiles(rows, keys, value, {"median_price_per_sqr": 0.5}, "listings", times="n")
    means = rows.groupBy(*keys).agg((F.sum("amenities") / F.sum("n")).alias("mean_amenities"))
    same = [F.col(f"m.{k}").eqNullSafe(F.col(f"a.{k}")) for k in keys]
    joined = medians.alias("m").join(means.alias("a"), same).select("m.*", "mean_amenities")
    rank = F.rank().over(Window.partitionBy("grouped_by").orderBy(F.round("median_price_per_sqr", 4)))
    return joined.select(*keys, "listings", "median_price_per_sqr", "mean_amenities", rank.cast("long").alias("price_rank"))
