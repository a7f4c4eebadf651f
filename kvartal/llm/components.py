"""Connected components of a link table, by alternating large-star and small-star rounds.

Each round points every node's larger neighbours at its least one, so links
turn into stars around the least node of a component after a few rounds. A
round is two grouped minima and two joins; no component is ever gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvartal.plans.storage import materialize


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("root"))
    inner = links.join(least, "a").filter("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return inner.unionAll(least.select("a", F.col("root").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """`node` and `root`, the least node of its component, for every linked node but the roots.

    `links` holds pairs (`a`, `b`) of numbers; their order, repeats and loops
    do not matter, and pairs with a null are ignored.
    """
    ordered = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars, seen = materialize(ordered, "links"), None
    while True:
        mark = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = mark
        stars = materialize(_small_star(_large_star(stars)), "links")
