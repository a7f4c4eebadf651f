"""Listings over time: who was online on which day, at what price, and on what terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kvartal.operators.clean import price_usd_expr
from kvartal.operators.stats import group_quantiles
from kvartal.plans.storage import materialize, path_exists

TERMS = ["price", "currency", "seller_type", "negotiable", "commission"]


def active_listings_by_day(log: DataFrame, clean: DataFrame) -> DataFrame:
    """Listings online, first seen, last seen and their median asking price, per day, region and listing type.

    A listing is online from its first to its last scrape in `log`, also on
    days without one, and asks the price of its latest scrape that has one.
    `clean` tells which listings count, and their region and type. Listings with
    the same days (and price) are counted together before they are spread over
    these days, so the rows grow with the different spans and not with the listings.
    """
    kept = clean.filter("region IS NOT NULL").select("listing_id", "region", "listing_type")
    day = F.try_to_date("date_scraped", "yyyy-MM-dd").alias("day")
    price = price_usd_expr()
    priced_at = F.when(price.isNotNull(), F.col("ingest_seq"))
    scrapes = log.select("listing_id", day, "ingest_seq", "price", "currency").groupBy("listing_id", "day").agg(F.max_by(price, priced_at).alias("price_usd"))
    of_listing = Window.partitionBy("listing_id")
    later = of_listing.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    next_price = F.last(F.when(F.col("price_usd").isNotNull(), F.col("day")), ignorenulls=True).over(later)
    days = scrapes.filter("day IS NOT NULL").select(
        "*", F.min("day").over(of_listing).alias("first"), F.max("day").over(of_listing).alias("last"), next_price.alias("next")
    )
    days = materialize(days.join(kept, "listing_id"), "listing-days")

    group = ["region", "listing_type"]
    each_day = lambda start, end: F.explode(F.sequence(start, end)).alias("day")
    spans = days.filter("day = first").groupBy(*group, "first", "last").agg(F.count(F.lit(1)).alias("n"))
    online = spans.select(*group, "first", "last", "n", each_day("first", "last")).groupBy("day", *group).agg(
        F.sum("n").alias("active"),
        F.sum(F.when(F.col("day") == F.col("first"), F.col("n")).otherwise(0)).alias("first_seen"),
        F.sum(F.when(F.col("day") == F.col("last"), F.col("n")).otherwise(0)).alias("last_seen"),
    )
    until = F.coalesce(F.date_sub("next", 1), "last").alias("until")
    asked = days.filter("price_usd IS NOT NULL").groupBy(*group, "price_usd", "day", until).agg(F.count(F.lit(1)).alias("n"))
    asked = asked.select(*group, "price_usd", "n", F.explode(F.sequence("day", "until")).alias("day"))
    medians = group_quantiles(asked, ["day", *group], "price_usd", {"median_price_usd": 0.5}, "priced", times="n").drop("priced")
    return online.join(medians, ["day", *group], "left").select("day", *group, "active", "first_seen", "last_seen", "median_price_usd")


KEY = ["source", "listing_id"]


def terms_by_day(log: DataFrame) -> DataFrame:
    """The terms of every listing on each scraped day, those of the day's last row. Rows without a source are site A's."""
    named = log.withColumn("source", F.coalesce("source", F.lit("site_a"))).withColumn("day", F.try_to_date("date_scraped", "yyyy-MM-dd"))
    last = F.max_by(F.struct("ingest_seq", F.struct(*TERMS).alias("terms")), "ingest_seq").alias("last")
    return named.filter("day IS NOT NULL").groupBy(*KEY, "day").agg(last).select(*KEY, "day", "last.*")


def versions(days: DataFrame) -> DataFrame:
    """The versions of every listing's terms, each with the days on which it held.

    A version begins when the terms differ from the scraped day before, and the
    last one stays open (`valid_to` null).
    """
    in_time = Window.partitionBy(*KEY).orderBy("day")
    begins = (F.row_number().over(in_time) == 1) | ~F.lag("terms").over(in_time).eqNullSafe(F.col("terms"))
    version = F.sum(F.col("begins").cast("int")).over(in_time).cast("int")
    found = days.withColumn("begins", begins).withColumn("version", version).groupBy(*KEY, "version").agg(
        F.min("day").alias("valid_from"), F.count(F.lit(1)).alias("scraped_days"), F.min_by("terms", "day").alias("terms")
    )
    valid_to = F.date_sub(F.lead("valid_from").over(Window.partitionBy(*KEY).orderBy("version")), 1)
    return found.withColumn("valid_to", valid_to).select(*KEY, "version", "valid_from", "valid_to", "scraped_days", "terms.*")


def load_history(log: DataFrame, path: str) -> int:
    """Bring the history stored under `path` up to date with rows of the log, in any order; returns the listings changed.

    Both tables there only grow. `days` has the terms of each day, and
    `versions` gets a new history, under the next load number, of every listing
    for which a day is new or has a later row. A load that was cut off is made
    up for by the next one, and rows loaded before change nothing.
    """
    spark = log.sparkSession
    days = terms_by_day(log)
    if path_exists(spark, f"{path}/days"):
        known = spark.read.parquet(f"{path}/days")
        seen = known.groupBy(*KEY, "day").agg(F.max("ingest_seq").alias("seen"))
        fresh = materialize(days.join(seen, [*KEY, "day"], "left").filter("seen IS NULL OR ingest_seq > seen").drop("seen"), "history-days")
        changed = fresh.select(*KEY).distinct()
        every = known.join(changed, KEY, "left_semi").unionByName(fresh)
        latest = F.max_by(F.struct("ingest_seq", "terms"), "ingest_seq").alias("last")
        every = every.groupBy(*KEY, "day").agg(latest).select(*KEY, "day", "last.*")
    else:
        every = fresh = materialize(days, "history-days")
    n = fresh.select(*KEY).distinct().count()
    if n:
        load = spark.read.parquet(f"{path}/versions").agg(F.max("load")).first()[0] + 1 if path_exists(spark, f"{path}/versions") else 0
        versions(every).withColumn("load", F.lit(load)).write.mode("append").parquet(f"{path}/versions")
        fresh.write.mode("append").parquet(f"{path}/days")
    return n


def stored_history(spark: SparkSession, path: str) -> DataFrame:
    """The current history under `path`: of each listing the versions of its latest load."""
    stored = spark.read.parquet(f"{path}/versions")
    latest = stored.groupBy(*KEY).agg(F.max("load").alias("load"))
    return stored.join(latest, [*KEY, "load"], "left_semi").drop("load")
