"""Days online and versions of terms on hand-worked scrapes. All listings here are made up."""

from __future__ import annotations

import datetime as dt

from kvartal.operators import history
from tests.helpers import log_rows

DAY = {n: dt.date(2026, 4, n) for n in range(1, 31)}


def scrape(listing_id, day, price, seq, currency="USD", **more):
    return {"listing_id": listing_id, "date_scraped": f"2026-04-{day:02d}", "price": price, "currency": currency, "ingest_seq": seq, **more}


def test_listings_stay_online_between_scrapes(spark):
    rows = [
        scrape("a", 1, None, 0), scrape("a", 3, 100.0, 1), scrape("a", 3, 120.0, 2), scrape("a", 3, None, 3), scrape("a", 6, 2540000.0, 4, "UZS"),
        scrape("b", 5, 300.0, 5), scrape("b", 2, 500.0, 6), scrape("c", 3, 9.0, 7), scrape("gone", 3, 9.0, 8),
    ]
    clean = spark.createDataFrame([("a", "R", "Sale"), ("b", "R", "Sale"), ("c", None, "Sale")], "listing_id string, region string, listing_type string")
    got = history.active_listings_by_day(log_rows(spark, rows), clean).orderBy("day").collect()
    assert [tuple(r)[0:1] + tuple(r)[3:] for r in got] == [
        (DAY[1], 1, 1, 0, None),
        (DAY[2], 2, 1, 0, 500.0),
        (DAY[3], 2, 0, 0, 310.0),
        (DAY[4], 2, 0, 0, 310.0),
        (DAY[5], 2, 0, 1, 210.0),
        (DAY[6], 1, 0, 1, 200.0),
    ]


def test_versions_follow_days_and_come_back(spark, tmp_path):
    rows = [
        scrape("a", 1, 100.0, 0), scrape("a", 2, 100.0, 1, source="site_a"), scrape("a", 9, 100.0, 9), scrape("a", 4, 120.0, 3), scrape("a", 4, 130.0, 4),
        scrape("a", 6, 130.0, 2, negotiable=1), scrape("a", 1, 100.0, 5, source="site_b"), scrape("n", 3, None, 6, None), scrape("n", 5, None, 7, None),
    ]
    log, path = log_rows(spark, rows), str(tmp_path)
    # Loaded in parts: the second brings late rows and repeats, the third nothing new.
    assert history.load_history(log.filter("ingest_seq IN (0, 9, 3, 5, 6)"), path) == 3
    assert history.load_history(log.filter("ingest_seq NOT IN (5, 6)"), path) == 2
    assert history.load_history(log, path) == 0
    assert history.stored_history(spark, path).exceptAll(history.versions(history.terms_by_day(log))).count() == 0
    got = history.stored_history(spark, path).orderBy("source", "listing_id", "version").collect()
    assert [(r["source"], r["listing_id"], r["version"], r["valid_from"], r["valid_to"], r["scraped_days"], r["price"]) for r in got] == [
        ("site_a", "a", 1, DAY[1], DAY[3], 2, 100.0),
        ("site_a", "a", 2, DAY[4], DAY[5], 1, 130.0),
        ("site_a", "a", 3, DAY[6], DAY[8], 1, 130.0),
        ("site_a", "a", 4, DAY[9], None, 1, 100.0),
        ("site_a", "n", 1, DAY[3], None, 2, None),
        ("site_b", "a", 1, DAY[1], None, 1, 100.0),
    ]
