"""Connected components, and ads stored under several ids. All listings here are made up."""

from __future__ import annotations

import random

from kvartal.operators.graph import linked_groups
from kvartal.operators.identity import cross_site_matches, merge_district_spellings, resolve_listing_identity
from tests.helpers import log_rows

SITE = "https://www.site-a.example/d/obyavlenie/"


def brute_force(pairs):
    group = {n: n for p in pairs for n in p if p[0] != p[1]}
    for _ in group:
        for a, b in pairs:
            if a != b:
                group[a] = group[b] = min(group[a], group[b])
    return group


def test_groups_equal_brute_force(spark):
    rng = random.Random(1)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    pairs += [(1000 + i, 1001 + i) for i in range(40)] + [(2000, 2000), (3000, 2999), (2999, 3000)] + [(4000, 4000 + i) for i in range(1, 60)]
    links = spark.createDataFrame([*pairs, (None, 5), (6, None)], "a long, b long")
    assert {r["node"]: r["group"] for r in linked_groups(links, "a", "b").collect()} == brute_force(pairs)


def test_no_links(spark):
    assert linked_groups(spark.createDataFrame([], "a string, b string"), "a", "b").count() == 0


def test_chain_of_forty_ids_is_one_ad(spark):
    # Each row is stored under one id while its URL names the next; the earliest row stands in the middle.
    rows = [{"listing_id": f"n{i:02d}", "source": "site_a", "url": f"{SITE}x-IDn{i + 1:02d}.html", "ingest_seq": (i - 20) % 40} for i in range(40)]
    got = resolve_listing_identity(log_rows(spark, rows)).collect()
    assert len(got) == 40 and {(r["ad_id"], r["rows"], r["ad_listing_ids"]) for r in got} == {("n20", 1, 40)}


def test_sites_case_and_missing_ids_stay_apart(spark):
    rows = [
        {"listing_id": "ab", "source": None, "url": f"{SITE}x-IDab.html"},
        {"listing_id": "ab", "source": "site_a", "url": f"{SITE}x-IDab.html"},
        {"listing_id": "AB", "source": "site_a", "url": f"{SITE}x-IDAB.html"},
        {"listing_id": f"{SITE}plain.html", "source": "site_a", "url": f"{SITE}plain.html"},
        {"listing_id": "77", "source": "site_a", "url": f"{SITE}plain.html"},
        {"listing_id": "ab", "source": "site_b", "url": "https://site-b.example/property-info/ab/"},
        {"listing_id": "5", "source": "site_b", "url": "https://site-b.example/"},
        {"listing_id": "6", "source": "site_b", "url": "https://site-b.example"},
    ]
    got = {(r["source"], r["listing_id"]): (r["ad_id"], r["rows"], r["ad_listing_ids"]) for r in resolve_listing_identity(log_rows(spark, rows)).collect()}
    whole = f"{SITE}plain.html"
    assert got == {
        ("site_a", "ab"): ("ab", 2, 1),
        ("site_a", "AB"): ("AB", 1, 1),
        ("site_a", whole): (whole, 1, 2),
        ("site_a", "77"): (whole, 1, 2),
        ("site_b", "ab"): ("ab", 1, 1),
        ("site_b", "5"): ("5", 1, 1),
        ("site_b", "6"): ("6", 1, 1),
    }


def test_close_spellings_are_one_district(spark):
    names = ["Yunusobod Tumani", "Yunusabad", "Yunusabad", "YUNUS-ABAD", "Chilanzar", "Chilonzor", "Olmazor", "Центр", "Центр!", "Uch", "Uchi", "Urgut"]
    rows = [("R", n) for n in names] + [("Q", "Yunusobod"), (None, "Yunusabad"), ("Q", None)]
    got = {(r["region"], r["district"]): tuple(r)[2:] for r in merge_district_spellings(spark.createDataFrame(rows, "region string, district string")).collect()}
    assert got["R", "Yunusobod Tumani"] == (1, "Yunusabad", 3, 4) and got["R", "Yunusabad"] == (2, "Yunusabad", 3, 4)
    assert got["R", "Chilonzor"] == (1, "Chilanzar", 2, 2) and got["Q", "Yunusobod"] == (1, "Yunusobod", 1, 1)
    assert got["R", "Центр"] == (1, "Центр", 1, 1) and got["R", "Центр!"][1] == "Центр!"
    assert got["R", "Uch"] == (1, "Uch", 2, 2) and got["R", "Urgut"][2] == 1 and len(got) == 12


def test_matches_equal_greedy_pairing(spark):
    rng = random.Random(6)
    rows = []
    for i in range(120):
        site = rng.choice(["d/obyavlenie", "property-info"])
        rows.append((f"l{i:03d}", f"https://x/{site}/{i}", rng.choice(["R", None]), "Sale", rng.choice([1, 2]), 3, 9, round(50 + rng.random() * 3, 1), float(rng.choice([1000, 1010, 1049, 1052, 1100]))))
    schema = "listing_id string, url string, region string, listing_type string, rooms int, floor int, total_floors int, total_area_m2 double, price_usd double"
    got = {(r["site_a_id"], r["site_b_id"]) for r in cross_site_matches(spark.createDataFrame(rows, schema)).collect()}
    pairs = []
    for a in rows:
        for b in rows:
            price, area = round(abs(a[8] - b[8]), 2), round(abs(a[7] - b[7]), 2)
            if "property-info" in b[1] and "property-info" not in a[1] and a[2] and a[2:7] == b[2:7] and area <= 1 and price <= 0.05 * max(a[8], b[8]):
                pairs.append((price, area, a[0], b[0]))
    expected, used = set(), set()
    for *_, a, b in sorted(pairs):
        if not {a, b} & used:
            expected.add((a, b))
            used |= {a, b}
    assert got == expected and len(got) > 10
