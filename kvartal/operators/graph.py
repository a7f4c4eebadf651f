"""Groups of linked things: connected components of a graph given as pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvartal.plans.storage import materialize


def _with_least(pairs: DataFrame) -> DataFrame:
    """The pairs of a node `u` and a partner `v`, with the least of the node and all its partners."""
    least = pairs.groupBy("u").agg(F.min("v").alias("least"))
    return pairs.join(least.select("u", F.least("u", "least").alias("least")), "u")


def linked_groups(links: DataFrame, a: str, b: str) -> DataFrame:
    """Each `node` of the links between columns `a` and `b`, with its `group`: the least node it is linked to over any number of links.

    Every round hangs each node's greater partners, then its smaller ones, on
    the least node around it, which about halves the distance to the group's
    least node. Long chains thus need few rounds, and no group is gathered: the
    rows are links, not groups. Links to oneself and nulls are left out.
    """
    high, low = F.greatest(a, b), F.least(a, b)
    edges = links.filter(F.col(a) != F.col(b)).select(high.alias("high"), low.alias("low")).distinct()
    seen = None
    while True:
        edges = materialize(edges, "links")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == seen:
            break
        seen = state
        both = edges.select(F.col("high").alias("u"), F.col("low").alias("v")).unionByName(
            edges.select(F.col("low").alias("u"), F.col("high").alias("v"))
        )
        moved = _with_least(both).filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        ends = F.explode(F.array("u", "v"))
        edges = _with_least(moved).select(ends.alias("high"), F.col("least").alias("low")).filter("high > low").distinct()
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("group")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("group")).unionByName(roots)
