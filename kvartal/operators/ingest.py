"""Incremental ingestion as set operations: known ids, anti joins and keep-oldest merges.

The store itself is the memory of which listings were seen: every batch is
anti-joined against it, so knowledge never expires and a replayed batch adds
nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvartal import schemas as S
from kvartal.sources.tables import conform_log

SITE_A = "site_a"
SITE_B = "site_b"


def site_a_url_id(url: Column) -> Column:
    """Letters and digits between '-ID' and '.html', else the whole URL."""
    found = F.regexp_extract(url, r"-ID([A-Za-z0-9]+)\.html", 1)
    return F.when(found != "", found).otherwise(url)


def site_b_url_id(url: Column) -> Column:
    """Last non-empty path segment of the URL (trailing slashes ignored)."""
    path = F.coalesce(F.try_parse_url(url, F.lit("PATH")), F.lit(""))
    path = F.regexp_replace(path, "/+$", "")
    return F.substring_index(path, "/", -1)


def url_id(source: Column, url: Column) -> Column:
    """Listing id implied by a page URL; null-source rows come from site A's older log."""
    return F.when(source == SITE_B, site_b_url_id(url)).otherwise(site_a_url_id(url))


def known_id_rows(stored: DataFrame) -> DataFrame:
    """Every (source, listing_id) under which a stored row is known, with repeats.

    Site A (and null source) knows stored ids and ids re-derived from stored
    URLs; site B knows stored ids only. Null ids are dropped.
    """
    src = F.coalesce(F.col("source"), F.lit(SITE_A))
    ids = F.when(
        src == SITE_B, F.array(F.col("listing_id"))
    ).otherwise(F.array(F.col("listing_id"), site_a_url_id(F.col("url"))))
    return stored.select(src.alias("source"), F.explode(F.array_distinct(ids)).alias("listing_id")).filter(F.col("listing_id").isNotNull())


def known_ids(stored: DataFrame) -> DataFrame:
    """Distinct (source, listing_id) the crawler must skip."""
    return known_id_rows(stored).distinct()


def new_listings(candidates: DataFrame, known: DataFrame, order: str = "page_id") -> DataFrame:
    """Candidates whose (source, url_id) is unknown, first per id in `order`.

    `candidates` needs columns source and url_id. The anti join runs before
    the keep-first aggregate so known listings never reach the shuffle of it.
    """
    fresh = candidates.join(
        known.select(F.col("source").alias("_ks"), F.col("listing_id").alias("_kid")),
        (candidates.source == F.col("_ks")) & (candidates.url_id == F.col("_kid")),
        "left_anti",
    )
    cols = fresh.columns
    packed = F.struct(*[F.col(c) for c in cols])
    return fresh.groupBy("source", "url_id").agg(F.min_by(packed, F.col(order)).alias("_r")).select(
        *[F.col(f"_r.{c}").alias(c) for c in cols]
    )


def merge_listings(stored: DataFrame, batch: DataFrame, fresh: bool = False) -> DataFrame:
    """Union by name, keep the oldest row per (listing_id, source), nulls equal.

    Any stored row beats any batch row; within a side the lowest ingest_seq
    wins. `fresh=True` returns only the surviving batch rows.
    """
    s = conform_log(stored).withColumn("_side", F.lit(0))
    b = conform_log(batch).withColumn("_side", F.lit(1))
    both = s.unionByName(b)
    packed = F.struct(*[F.col(c) for c in S.LOG_COLUMNS], F.col("_side"))
    order = F.struct(F.col("_side"), F.col("ingest_seq"))
    kept = both.groupBy("listing_id", "source").agg(F.min_by(packed, order).alias("_r")).select("_r.*")
    if fresh:
        kept = kept.filter(F.col("_side") == 1)
    return kept.select(*S.LOG_COLUMNS)
