"""Market statistics on small cleaned-looking tables built here."""

from __future__ import annotations

from kvartal import schemas as S
from kvartal.operators import market as M


def _sales(spark, rows):
    cols = ["listing_type", "region", "district", "rooms", "total_area_m2", "price_usd", "price_per_sqr", "floor",
            "total_floors", "age", "commission", "negotiable", "seller_type", *S.AMENITY_FLAGS]
    schema = ", ".join(
        f"{c} {'string' if c in ('listing_type', 'region', 'district', 'seller_type') else ('double' if c in ('total_area_m2', 'price_usd', 'price_per_sqr') else 'int')}"
        for c in cols
    )
    full = []
    for r in rows:
        d = {c: None for c in cols}
        d["listing_type"] = "Sale"
        for f in S.AMENITY_FLAGS:
            d[f] = 0
        d.update(r)
        full.append(tuple(d[c] for c in cols))
    return spark.createDataFrame(full, schema)


def test_district_extremes_thresholds(spark):
    rows = []
    for district, n, price in [("d20", 20, 900.0), ("d21", 21, 800.0), ("d30", 30, 700.0), ("d31", 31, 600.0)]:
        rows += [{"district": district, "price_per_sqr": price}] * n
    out = {(r.side, r.district) for r in M.district_extremes(_sales(spark, rows)).collect()}
    assert out == {("dearest", "d21"), ("dearest", "d30"), ("dearest", "d31"), ("cheapest", "d31")}


def test_floor_position(spark):
    rows = [
        {"floor": 1, "total_floors": 1, "price_per_sqr": 1.0},
        {"floor": 9, "total_floors": 9, "price_per_sqr": 2.0},
        {"floor": 5, "total_floors": 9, "price_per_sqr": 3.0},
        {"floor": 17, "total_floors": 20, "price_per_sqr": 4.0},
        {"floor": 4, "total_floors": None, "price_per_sqr": 5.0},
    ]
    out = {r.position: r.n for r in M.price_by_floor_position(_sales(spark, rows)).collect()}
    assert out == {"first": 1, "last": 1, "middle": 1}


def test_popular_sizes_round_half_even(spark):
    rows = [{"rooms": 2, "total_area_m2": 52.5}] * 3 + [{"rooms": 2, "total_area_m2": 53.5}] * 2
    out = [(r["rank"], r.area_int, r["count"], r.label) for r in M.popular_sizes(_sales(spark, rows)).collect()]
    assert out == [(1, 52, 3, "2 xonali, 52 m²"), (2, 54, 2, "2 xonali, 54 m²")]


def test_age_mix(spark):
    rows = [{"age": a} for a in [0, 1, 10, 11, 30, 31, None]]
    out = {r.category: (r.n, r.share) for r in M.age_mix(_sales(spark, rows)).collect()}
    assert out == {"old": (2, 33.3), "new": (2, 33.3), "middle": (2, 33.3)}


def test_commission_by_district(spark):
    rows = [{"region": "Tashkent Region", "district": "a", "commission": c} for c in [1, 0, None]]
    rows += [{"region": "Tashkent City", "district": "b", "commission": 1}]
    out = [(r.district, r.listings, r.commission_count, r.commission_rate, r.in_top) for r in M.commission_by_district(_sales(spark, rows)).collect()]
    assert out == [("a", 3, 1, 50.0, True)]


def test_sale_rent_mix_null_share(spark):
    rows = [{"region": "r1", "listing_type": "Rent"}, {"region": "r2"}, {"region": "r2", "listing_type": "Rent"}]
    out = {r.region: (r.sale_pct, r.rent_pct) for r in M.sale_rent_mix(_sales(spark, rows)).collect()}
    assert out == {"r1": (None, None), "r2": (50.0, 50.0)}


def test_region_price_per_sqm_benchmark(spark):
    rows = [{"region": "a", "price_per_sqr": 1.0}, {"region": "b", "price_per_sqr": 3.0}, {"region": "c", "price_per_sqr": None}]
    out = {r.region: (r.benchmark, r.at_or_above) for r in M.region_price_per_sqm(_sales(spark, rows)).collect()}
    assert out == {"a": (2.0, False), "b": (2.0, True), "c": (2.0, None)}


def test_amenity_effect_and_prevalence(spark):
    rows = [
        {"region": "Tashkent Region", "price_usd": 100.0, "amenity_tv": 1},
        {"region": "Tashkent Region", "price_usd": 300.0, "amenity_tv": 0},
        {"region": "Tashkent City", "price_usd": 500.0, "amenity_tv": 1},
    ]
    eff = {r.amenity: (r.n_with, r.median_with, r.n_without, r.median_without) for r in M.amenity_price_effect(_sales(spark, rows)).collect()}
    assert eff["amenity_tv"] == (2, 300.0, 1, 300.0)
    assert eff["amenity_balcony"] == (0, None, 3, 300.0)
    prev = {r.amenity: (r.listings, r.at_or_above) for r in M.amenity_prevalence(_sales(spark, rows)).collect()}
    assert prev["amenity_tv"] == (1, True) and prev["amenity_balcony"] == (0, False)


def test_ceiling_trend_needs_two_heights(spark):
    flat = _sales(spark, [{"price_usd": 1.0}])
    assert M.ceiling_price_trend(flat.withColumn("ceiling_height", flat.price_usd * 0 + 2.7)).count() == 0
