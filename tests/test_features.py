"""Features, price drivers, clusters and the price model. All listings here are made up."""

from __future__ import annotations

import math
import os
import random
import statistics

import pytest
from pyspark.ml import PipelineModel

from kvartal import schemas as S
from kvartal.operators import features as X
from kvartal.operators.stats import exact_quantiles
from kvartal.plans import clusters, jobs
from kvartal.plans import price_model as PM

TYPES = {
    **dict.fromkeys(["listing_id", "listing_type", "region", "district", "seller_type", "published_date", "date_scraped", *X.FILLED_CATEGORIES], "string"),
    **dict.fromkeys(["price_usd", "total_area_m2", "ceiling_height"], "double"),
    **dict.fromkeys(["rooms", "floor", "total_floors", "age", "furnished", "commission", "negotiable", *S.ALL_FLAGS], "int"),
}


def listings(spark, rows):
    full = [tuple(r.get(c, 0 if c in S.ALL_FLAGS else None) for c in TYPES) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} {t}" for c, t in TYPES.items()))


def test_gaps_take_medians_and_most_frequent_values(spark):
    rows = [
        {"listing_id": "a", "age": 10, "layout": "b", "floor": 2, "total_floors": 4, "date_scraped": "2026-05-02", "published_date": "вчера", "amenity_tv": 1},
        {"listing_id": "b", "age": 13, "layout": "a", "floor": 2, "total_floors": 0, "date_scraped": "2026-05-02", "published_date": "05/05/2026", "nearby_park": 1},
        {"listing_id": "c", "layout": "b", "date_scraped": "2026-05-02", "published_date": "soon"},
        {"listing_id": "d", "layout": "a"},
        {"listing_id": "e"},
    ]
    got = {r["listing_id"]: r for r in X.listing_features(listings(spark, rows)).collect()}
    assert [(got[i]["age"], got[i]["age_missing"]) for i in "abcde"] == [(10.0, 0), (13.0, 0), (11.5, 1), (11.5, 1), (11.5, 1)]
    # Both layouts occur twice, so the alphabetically first fills the gap.
    assert [got[i]["layout"] for i in "abcde"] == ["b", "a", "b", "a", "a"]
    assert (got["a"]["ceiling_height"], got["a"]["ceiling_height_missing"], got["a"]["bathroom"]) == (None, 0, None)
    assert [got[i]["floor_ratio"] for i in "abc"] == [0.5, None, None]
    assert [got[i]["days_since_posted"] for i in "abcd"] == [1, -3, None, None]
    assert (got["a"]["amenity_count"], got["a"]["nearby_count"], got["b"]["nearby_count"]) == (1, 0, 1)


def test_drivers_equal_plain_statistics(spark):
    prices = [10.0, 20.0, 60.0, 70.0, 40.0]
    regions, floors = ["R", "R", "Q", "Q", None], [1, 2, 5, None, 4]
    rows = [{"price_usd": p, "region": r, "floor": f, "rooms": 2, "district": "D"} for p, r, f in zip(prices, regions, floors, strict=True)]
    got = {r["attribute"]: r for r in X.price_drivers(listings(spark, rows)).collect()}
    assert len(got) == len(X.DRIVER_NUMBERS) + len(X.DRIVER_CATEGORIES)
    floor = statistics.correlation([1, 2, 5, 4], [10.0, 20.0, 60.0, 40.0])
    assert got["floor"]["correlation"] == pytest.approx(floor) and got["floor"]["explained"] == pytest.approx(floor**2)
    known = prices[:4]
    assert got["region"]["explained"] == pytest.approx(25.0**2 / statistics.pvariance(known)) and got["region"]["correlation"] is None
    assert (got["region"]["n"], got["floor"]["n"], got["layout"]["n"]) == (4, 4, 0)
    # A constant attribute and one without values explain nothing, and come last by name.
    constant = [a for a, r in got.items() if r["explained"] is None]
    assert {"rooms", "district", "layout", "age"} <= set(constant) and len(constant) == len(got) - 2
    assert sorted(constant, key=lambda a: got[a]["strength_rank"]) == sorted(constant) and got["floor"]["strength_rank"] == 1


def test_exact_quantiles_equal_statistics(spark):
    rng = random.Random(8)
    values = [round(rng.lognormvariate(4, 2), 1) for _ in range(3000)] + [50.0] * 900
    df = spark.createDataFrame([(v,) for v in [*values, None]], "v double")
    for probs in ([0.5], [0.25, 0.75], [0.0, 0.001, 1.0]):
        expected = [statistics.quantiles(values, n=1000, method="inclusive")[round(p * 1000) - 1] if 0 < p < 1 else (min, max)[int(p)](values) for p in probs]
        # A coarse sketch forces wider brackets and gives the same values.
        assert exact_quantiles(df, "v", probs) == pytest.approx(expected) == exact_quantiles(df, "v", probs, accuracy=20)
    assert exact_quantiles(df.filter("v IS NULL"), "v", [0.5]) == [None]


def test_clusters_are_tight_and_settled(spark):
    rng = random.Random(2)
    centres = [(4.5, 1.5, 0), (4.5, 1.5, 8), (5.5, 2.2, 1), (5.5, 2.2, 7)]
    rows = []
    for i in range(200):
        price, area, n = centres[i % 4]
        rows.append({"listing_id": str(i), "price_usd": 10 ** rng.gauss(price, 0.05), "total_area_m2": 10 ** rng.gauss(area, 0.03), **dict.fromkeys(S.AMENITY_FLAGS[:n], 1)})
    found = {r["listing_id"]: r["cluster"] for r in clusters.listing_clusters(listings(spark, rows), starts=3).collect()}
    assert len({(int(i) % 4, c) for i, c in found.items()}) == 4 and set(found.values()) == {1, 2, 3, 4}
    same = clusters.listing_clusters(listings(spark, rows[:1] * 3), starts=1).collect()
    assert len(same) == 3 and len({r["cluster"] for r in same}) == 1


def test_model_beats_the_median_and_is_stored(spark, sf001, tmp_path):
    got = jobs.price_model(spark, sf001, str(tmp_path / "prices"))
    rows = got.collect()
    assert len({r["listing_id"] for r in rows}) == len(rows) and all(r["predicted_usd"] > 0 and math.isfinite(r["predicted_usd"]) for r in rows)
    assert 0.1 < sum(r["held_out"] for r in rows) / len(rows) < 0.3
    guess = statistics.median(r["price_usd"] for r in rows if not r["held_out"])
    error = lambda f: statistics.median(abs(f(r) - r["price_usd"]) / r["price_usd"] for r in rows if r["held_out"])
    assert error(lambda r: r["predicted_usd"]) <= 0.75 * error(lambda r: guess)
    stored = spark.read.parquet(str(tmp_path / "prices" / "errors")).first()
    assert stored["median_error"] == pytest.approx(error(lambda r: r["predicted_usd"]))
    assert PipelineModel.load(str(tmp_path / "prices" / "model")).stages


def test_one_listing_cannot_train_a_model(spark, tmp_path):
    with pytest.raises(ValueError, match="no listings"):
        PM.price_model(listings(spark, []), str(tmp_path / "none"))


def test_warehouse_load_adds_nothing_twice(spark, sf0001, tmp_path):
    first = {r["table_name"]: r for r in jobs.warehouse_load(spark, sf0001, str(tmp_path)).collect()}
    facts = spark.read.parquet(os.path.join(tmp_path, "listing_fact"))
    assert (first["location_dim"]["rows_before"], first["property_dim"]["rows_before"], first["listing_fact"]["rows_before"]) == (29, 60, 0)
    assert first["listing_fact"]["rows_added"] == first["listing_attributes"]["rows_added"] == facts.count() > 0
    keys = facts.select("location_dim_id").distinct()
    stored = spark.read.parquet(os.path.join(tmp_path, "location_dim"))
    assert keys.join(stored, "location_dim_id", "left_anti").count() == 0 and stored.select("location_dim_id").distinct().count() == stored.count()
    again = jobs.warehouse_load(spark, sf0001, str(tmp_path)).collect()
    assert all(r["rows_added"] == 0 and r["rows_before"] == first[r["table_name"]]["rows_after"] for r in again)


def test_crawl_reaches_the_warehouse_once(spark, sf0001, tmp_path):
    first = {r["table_name"]: r for r in jobs.crawl_to_warehouse(spark, sf0001, str(tmp_path)).collect()}
    assert first["listing_log"]["rows_added"] > 0 and first["listing_fact"]["rows_added"] == first["listing_attributes"]["rows_added"] > 0
    assert all(r["rows_added"] == 0 for r in jobs.crawl_to_warehouse(spark, sf0001, str(tmp_path)).collect())
