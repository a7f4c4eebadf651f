"""Which stored listings are one and the same ad, apartment or district."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kvartal.operators.graph import linked_groups
from kvartal.operators.ingest import SITE_A, url_id
from kvartal.plans.storage import materialize


def resolve_listing_identity(log: DataFrame) -> DataFrame:
    """Each stored (source, listing_id) with the `ad_id` that all ids of its ad share.

    An ad may be stored under the id in its URL, under the id embedded in its
    page or under the whole URL. Rows of one site belong together if a listing
    id or URL id of one is such an id of the other, directly or over further
    rows. The ad is named by the listing id it was first stored under. Rows
    without a source come from site A's older log.
    """
    source = F.coalesce("source", F.lit(SITE_A))
    ids = log.select(source.alias("source"), "listing_id", F.nullif(url_id(source, F.col("url")), F.lit("")).alias("url_id"), "ingest_seq")
    stored = ids.groupBy("source", "listing_id", "url_id").agg(F.count(F.lit(1)).alias("rows"), F.min("ingest_seq").alias("first"))
    stored = materialize(stored, "stored-ids")
    node = lambda name: F.struct("source", F.col(name).alias("id"))
    groups = linked_groups(stored.filter("url_id IS NOT NULL").select(node("listing_id").alias("a"), node("url_id").alias("b")), "a", "b")
    listings = stored.groupBy("source", "listing_id").agg(F.sum("rows").alias("rows"), F.min("first").alias("first"))
    listings = listings.withColumn("node", node("listing_id")).join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    ads = listings.groupBy("group").agg(F.min_by("listing_id", "first").alias("ad_id"), F.count(F.lit(1)).alias("ad_listing_ids"))
    return listings.join(ads, "group").select("source", "listing_id", "ad_id", "rows", "ad_listing_ids")


def merge_district_spellings(clean: DataFrame) -> DataFrame:
    """Each district of a region with the name that all spellings of the same place share.

    Spellings are compared by their letters alone, and may differ in a quarter
    of them. The place takes its most frequent spelling as name. Two keys so
    close always have two neighbouring letters in common, so only such pairs
    are compared.
    """
    place = ["region", "district"]
    counts = clean.filter("region IS NOT NULL AND district IS NOT NULL").groupBy(*place).agg(F.count(F.lit(1)).alias("listings"))
    letters = F.regexp_replace(F.regexp_replace(F.lower("district"), r"(?U)\btumani\b", ""), "[^a-z]", "")
    # A name without such letters stands for itself, marked so that it equals no key.
    counts = materialize(counts.withColumn("key", F.when(letters != "", letters).otherwise(F.concat(F.lit("="), "district"))), "districts")
    keys = counts.select("region", "key").distinct()
    pairs = F.transform(F.sequence(F.lit(1), F.length("key") - 1), lambda i: F.substring("key", i, F.lit(2)))
    parts = keys.filter("length(key) > 1 AND key NOT LIKE '=%'").select("region", "key", F.explode(F.array_distinct(pairs)).alias("part"))
    both = parts.join(parts.withColumnRenamed("key", "other"), ["region", "part"]).filter("key < other").select("region", "key", "other").distinct()
    close = both.filter(4 * F.levenshtein("key", "other") <= F.greatest(F.length("key"), F.length("other")))
    node = lambda name: F.struct("region", F.col(name).alias("key"))
    groups = linked_groups(close.select(node("key").alias("a"), node("other").alias("b")), "a", "b")
    named = counts.withColumn("node", node("key")).join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    merged = named.groupBy("group").agg(
        F.min_by("district", F.struct(-F.col("listings"), F.col("district"))).alias("merged_district"),
        F.count(F.lit(1)).alias("spellings"),
        F.sum("listings").alias("merged_listings"),
    )
    return named.join(merged, "group").select(*place, "listings", "merged_district", "spellings", "merged_listings")


FLAT = ["region", "listing_type", "rooms", "floor", "total_floors"]
AREA_GAP_M2 = 1.0
PRICE_GAP_SHARE = 0.05


def cross_site_matches(clean: DataFrame) -> DataFrame:
    """Pairs of listings, one from each site, that offer the same apartment; each listing has one partner at most.

    Pairs agree in region, type, rooms and floors, and nearly in area and price.
    The closest are taken first: every round accepts the pairs that are the
    closest for both their listings, and drops what these rule out.
    """
    gap = lambda a, b: F.round(F.abs(F.col(a) - F.col(b)), 2)
    rows = clean.filter("region IS NOT NULL").select("listing_id", "total_area_m2", "price_usd", F.contains("url", F.lit("/property-info/")).alias("on_b"), *FLAT)
    # Areas at most one apart lie at most two whole square metres apart, and close prices in neighbouring steps of six percent.
    metre, step = F.floor("total_area_m2"), F.floor(F.log(F.greatest("price_usd", F.lit(1.0))) / 0.06)
    a = rows.filter("NOT on_b").select(*FLAT, F.col("listing_id").alias("site_a_id"), F.col("total_area_m2").alias("area"), F.col("price_usd").alias("price"),
                                       F.explode(F.sequence(metre - 2, metre + 2)).alias("metre"), F.sequence(step - 1, step + 1).alias("steps"))
    a = a.withColumn("step", F.explode("steps"))
    b = rows.filter("on_b").select(*FLAT, F.col("listing_id").alias("site_b_id"), "total_area_m2", "price_usd", metre.alias("metre"), step.alias("step"))
    pairs = a.join(b, [*FLAT, "metre", "step"]).withColumns({"price_gap_usd": gap("price", "price_usd"), "area_gap_m2": gap("area", "total_area_m2")})
    near = (F.col("area_gap_m2") <= AREA_GAP_M2) & (F.col("price_gap_usd") <= PRICE_GAP_SHARE * F.greatest("price", "price_usd"))
    columns = ["site_a_id", "site_b_id", "region", "listing_type", "price_gap_usd", "area_gap_m2"]
    left = materialize(pairs.filter(near).select(*columns), "possible-matches")
    order = F.struct("price_gap_usd", "area_gap_m2", "site_a_id", "site_b_id")
    accepted = None
    while accepted is None or not left.isEmpty():
        first = lambda side: F.min(order).over(Window.partitionBy(side))
        best = left.withColumns({"of_a": first("site_a_id"), "of_b": first("site_b_id")}).filter(F.col("of_a") == F.col("of_b"))
        best = materialize(best.select(*columns), "accepted-matches")
        left = left.join(best.select("site_a_id"), "site_a_id", "left_anti").join(best.select("site_b_id"), "site_b_id", "left_anti")
        left = materialize(left, "possible-matches")
        accepted = best if accepted is None else accepted.unionByName(best)
    return accepted
