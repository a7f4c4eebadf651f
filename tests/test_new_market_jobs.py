"""Price changes, value for money and seller activity on hand-worked rows."""

from __future__ import annotations

import pytest

from kvartal.operators import market


def test_value_for_money_ranks_ties_alike(spark):
    rows = [("a", "R", "D", 10.0), ("b", None, "D", 10.0), ("c", "R", "D", 40.0), ("d", "R", "D", 20.0), ("e", "R", "E", 7.0), ("f", "R", None, 7.0)]
    sales = spark.createDataFrame(rows, "listing_id string, region string, district string, price_per_sqr double")
    got = {r["listing_id"]: (r["district_rank"], r["district_median"], r["district_listings"], r["ratio"]) for r in market.value_for_money(sales).collect()}
    assert got["a"][:3] == got["b"][:3] == (1, 15.0, 4)
    assert got["d"][0] == 3 and got["c"][0] == 4 and got["c"][3] == pytest.approx(40 / 15)
    assert got["e"] == (1, 7.0, 1, 1.0) and "f" not in got


def test_seller_activity_ignores_null_flags(spark):
    rows = [("private", "R", 1, None), ("private", "R", 0, None), ("private", "R", None, None), (None, "R", 1, 1)]
    got = market.seller_activity(spark.createDataFrame(rows, "seller_type string, region string, negotiable int, commission int")).collect()
    assert [tuple(r) for r in got] == [("private", "R", 3, 50.0, None)]


def test_words_take_the_ratios_of_their_ads(spark):
    rows = [("a", "D", 10.0, "Yangi YANGI bog‘cha, uy-joy 2xona"), ("b", "D", 20.0, "bog'cha a''b ʻuy"), ("c", "D", 40.0, None), ("d", None, 1.0, "yangi")]
    sales = spark.createDataFrame(rows, "listing_id string, district string, price_per_sqr double, description string").selectExpr("*", "'R' AS region")
    got = {r["word"]: (r["listings"], r["median_ratio"]) for r in market.description_price_words(sales).collect()}
    assert got == {"yangi": (1, 0.5), "bog'cha": (2, 0.75), "uy": (2, 0.75), "joy": (1, 0.5), "xona": (1, 0.5), "a": (1, 1.0), "b": (1, 1.0)}
