"""Jobs that write: folder tables as streams, repeated loads, and results that no plan detail may change."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F
from kvartal.operators.stats import group_quantiles
from kvartal.plans import pages


def in_parts(spark, folder, out):
    """A copy of the listing tables with each large one in three part files."""
    for name in ("listing_log", "listing_pages"):
        spark.read.parquet(f"{folder}/{name}.parquet").repartition(3).write.parquet(f"{out}/{name}.parquet")
    for name in ("location_dim_current", "property_dim_current"):
        shutil.copy(os.path.join(folder, f"{name}.parquet"), out)
    return str(out)


def test_second_crawl_batch_appends_nothing(spark, sf0001, tmp_path):
    path = str(tmp_path / "appended")
    assert pages.ingest_crawl_batch(spark, sf0001, path).count() > 0
    assert pages.ingest_crawl_batch(spark, sf0001, path).count() == 0


def test_quantiles_do_not_depend_on_exchange_reuse(spark):
    values = spark.range(200_000).select((F.col("id") % 2).alias("g"), (F.xxhash64("id") % 1_000_003).cast("double").alias("v"))
    expected = {r["g"]: r["m"] for r in values.groupBy("g").agg(F.percentile("v", 0.5).alias("m")).collect()}
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = {r["g"]: r["m"] for r in group_quantiles(values, ["g"], "v", {"m": 0.5}).collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert got == expected
