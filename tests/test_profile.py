"""Profiles, samples, approximate quantiles and crawl summaries on hand-worked rows."""

from __future__ import annotations

import datetime as dt
import os

from kvartal import schemas as S
from kvartal.operators import market, profile
from kvartal.plans import pages
from tests.helpers import log_rows


def test_missing_values_by_group(spark):
    rows = [("R", 1.0, "a"), ("R", float("nan"), None), ("R", None, "b"), ("R", 2.0, "c"), ("Q", None, None), (None, 3.0, "d")]
    df = spark.createDataFrame(rows, "region string, area double, layout string")
    got = {(r["group_value"], r["column_name"]): (r["group_by"], r["rows"], r["null_pct"]) for r in profile.missing_profile_by_group(df, "region").collect()}
    assert got == {
        ("R", "area"): ("region", 4, 50.0),
        ("R", "layout"): ("region", 4, 25.0),
        ("Q", "area"): ("region", 1, 100.0),
        ("Q", "layout"): ("region", 1, 100.0),
    }
    whole = {r["column_name"]: (r["position"], r["data_type"], r["nulls"]) for r in profile.missing_profile(df).collect()}
    assert whole == {"region": (1, "string", 1), "area": (2, "double", 3), "layout": (3, "string", 2)}


def test_values_rank_by_count_and_then_by_bytes(spark):
    rows = [{"region": r, "layout": v} for r, v in zip("bbaaBc", ["x", "x", None, None, None, "y"], strict=True)]
    got = sorted(tuple(r) for r in profile.value_counts(log_rows(spark, rows), ["region", "layout", "district"]).collect())
    assert got == [("layout", "x", 2, 1), ("layout", "y", 1, 2), ("region", "B", 1, 3), ("region", "a", 2, 1), ("region", "b", 2, 2), ("region", "c", 1, 4)]


def test_samples_do_not_depend_on_partitions(spark):
    df = log_rows(spark, [{"listing_id": str(i), "ingest_seq": 99 - i} for i in range(100)])
    assert sorted(r["ingest_seq"] for r in profile.sample_rows(df, 5).collect()) == [0, 1, 2, 3, 4]
    draw = lambda rows, seed=1: {r["ingest_seq"] for r in profile.sample_rows(rows, 20, "random", seed).collect()}
    assert len(draw(df)) == 20 and draw(df) == draw(df.repartition(7)) != draw(df, 2)
    assert profile.sample_rows(df, 500, "random").count() == 100


def test_approximate_quantiles_of_small_groups_are_exact(spark):
    rows = [("R", "D", float(v)) for v in range(1, 12)] + [("R", None, 100.0), (None, "D", 1.0), ("Q", "E", None)]
    sales = spark.createDataFrame(rows, "region string, district string, price_per_sqr double")
    assert [tuple(r) for r in market.region_price_per_sqm_approx(sales).collect()] == [("R", 12, 6.0)]
    assert [tuple(r) for r in market.district_price_per_sqm_approx(sales).collect()] == [("R", "D", 11, 3.0, 6.0, 9.0)]


def test_crawl_runs_are_summed_up(spark, tmp_path):
    at = lambda hour: dt.datetime(2026, 5, 1, hour)
    site = "https://www.site-a.example/d/obyavlenie/"
    links = f"<a href='{site}x-IDa.html'>a</a><a href='{site}x-IDb.html'>b</a><a href='/help'>c</a>"
    rows = [
        (1, 1, "site_a", "index", f"{site}?page=1", 1, at(1), links),
        (1, 1, "site_a", "index", f"{site}?page=1", 1, at(1), links),
        (2, 1, "site_a", "detail", f"{site}x-IDa.html", None, at(3), ""),
        (3, 1, "site_a", "detail", f"{site}x-IDb.html", None, at(2), ""),
        (4, 2, "site_b", "detail", "https://site-b.example/property-info/5/", None, at(4), ""),
    ]
    spark.createDataFrame(rows, S.PAGE_SCHEMA).write.parquet(os.path.join(tmp_path, "listing_pages.parquet"))
    log_rows(spark, [{"listing_id": "a", "source": None, "url": f"{site}x-IDa.html"}]).write.parquet(os.path.join(tmp_path, "listing_log.parquet"))
    got = sorted(tuple(r) for r in pages.crawl_run_summary(spark, str(tmp_path)).collect())
    assert got == [(1, "site_a", 1, 2, 2, 1, at(1), at(3)), (2, "site_b", 0, 1, 0, 0, at(4), at(4))]
