"""Scores, unbeaten offers and the market cube against brute force over made-up listings."""

from __future__ import annotations

import random
import statistics
from itertools import combinations

import pytest

from kvartal import schemas as S
from kvartal.operators import offers

FLAGS = ", ".join(f"{f} int" for f in S.TAG_FLAGS)
SCHEMA = f"listing_id string, region string, district string, building_type string, rooms int, price_usd double, price_per_sqr double, total_area_m2 double, renovation string, url string, {FLAGS}"


@pytest.fixture(scope="module")
def sales():
    rng = random.Random(4)
    pick = lambda *values: rng.choice(values)
    rows = []
    for i in range(160):
        flags = [int(rng.random() < 0.3) for _ in S.TAG_FLAGS]
        price, area = pick(100.0, 200.0, 300.0, 400.0), pick(30.0, 40.0, 50.0, 60.0, 45.5, 54.5)
        rows.append((f"l{i:03d}", pick("R", "Q", None), pick("D", "E", None), pick("brick", None), pick(1, 2), price, pick(price / area, None), area,
                     pick("euro_renovation", "needs_renovation", "average_condition", None), "u", *flags))
    return rows


def named(rows):
    names = [part.split()[0] for part in SCHEMA.split(", ")]
    out = [dict(zip(names, r, strict=True)) for r in rows]
    for r in out:
        r["amenities"], r["nearby"] = sum(r[f] for f in S.AMENITY_FLAGS), sum(r[f] for f in S.NEARBY_FLAGS)
    return out


def test_best_offers_equal_brute_force(spark, sales):
    got = {r["listing_id"] for r in offers.best_offers(spark.createDataFrame(sales, SCHEMA)).collect()}
    rows = [r for r in named(sales) if r["region"] and r["district"]]
    value = lambda r: (-r["price_usd"], r["total_area_m2"], r["amenities"], r["renovation"] in offers.WELL_RENOVATED)
    beats = lambda a, b: value(a) != value(b) and all(x >= y for x, y in zip(value(a), value(b), strict=True))
    same_place = lambda a, b: (a["region"], a["district"]) == (b["region"], b["district"])
    assert got == {b["listing_id"] for b in rows if not any(same_place(a, b) and beats(a, b) for a in rows)}


def test_market_cube_equals_brute_force(spark, sales):
    got = {tuple(r[k] for k in ("grouped_by", *offers.CUBE_DIMENSIONS)): r for r in offers.market_cube(spark.createDataFrame(sales, SCHEMA)).collect()}
    rows = [r for r in named(sales) if r["price_per_sqr"] is not None]
    expected = {}
    for names in [c for n in range(5) for c in combinations(offers.CUBE_DIMENSIONS, n)]:
        for r in rows:
            if all(r[c] is not None for c in names):
                key = (",".join(names) or "all", *[r[c] if c in names else None for c in offers.CUBE_DIMENSIONS])
                expected.setdefault(key, []).append(r)
    assert set(got) == set(expected)
    medians = {k: statistics.median(r["price_per_sqr"] for r in group) for k, group in expected.items()}
    for key, group in expected.items():
        assert got[key]["listings"] == len(group)
        assert got[key]["median_price_per_sqr"] == pytest.approx(medians[key])
        assert got[key]["mean_amenities"] == pytest.approx(sum(r["amenities"] for r in group) / len(group))
        assert got[key]["price_rank"] == 1 + sum(k[0] == key[0] and round(m, 4) < round(medians[key], 4) for k, m in medians.items())


def test_comparables_equal_brute_force(spark, sales):
    got = {r["listing_id"]: r for r in offers.comparable_sales(spark.createDataFrame(sales, SCHEMA)).collect()}
    rows = [r for r in named(sales) if r["region"] and r["district"] and r["price_per_sqr"] is not None]
    assert set(got) == {r["listing_id"] for r in rows}
    for r in rows:
        peers = [x for x in rows if x is not r and all(x[c] == r[c] for c in ("region", "district", "rooms"))]
        peers = sorted(peers, key=lambda x: (round(abs(x["total_area_m2"] - r["total_area_m2"]), 2), x["listing_id"]))[:5]
        found = got[r["listing_id"]]
        assert found["comparable_ids"] == [x["listing_id"] for x in peers]
        if peers:
            estimate = statistics.median(x["price_per_sqr"] for x in peers) * r["total_area_m2"]
            assert found["estimate_usd"] == pytest.approx(estimate) and found["ratio"] == pytest.approx(r["price_usd"] / estimate)
        else:
            assert found["estimate_usd"] is None and found["ratio"] is None


def test_better_listings_score_higher(spark, sales):
    got = {r["listing_id"]: r for r in offers.listing_score(spark.createDataFrame(sales, SCHEMA)).collect()}
    rows = [r for r in named(sales) if r["price_per_sqr"] is not None]
    assert set(got) == {r["listing_id"] for r in rows} and all(0 <= r["score"] <= 100 for r in got.values())
    value = lambda r: (-r["price_per_sqr"], r["amenities"], r["nearby"])
    for a, b in combinations(rows, 2):
        if a["renovation"] == b["renovation"]:
            for x, y in ((a, b), (b, a)):
                if all(p >= q for p, q in zip(value(x), value(y), strict=True)):
                    better = got[x["listing_id"]]["score"] - got[y["listing_id"]]["score"]
                    assert better > 0 if value(x) != value(y) else better == 0
