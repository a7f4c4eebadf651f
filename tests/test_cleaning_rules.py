"""Edge cases of the cleaning rules, each on rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kvartal.operators import clean as C
from kvartal.operators.stats import box_stats, histogram
from kvartal.plans import cleaning as PL
from tests.helpers import log_rows, one_col


def _map(spark, values, expr):
    df = one_col(spark, values)
    return [r[0] for r in df.select(expr).collect()]


def test_district_cleaning(spark):
    got = _map(
        spark,
        ["Алмазарский район", "Янгиюльский район", "Qo'qon", ".css-1x", "  ", None, "Mirzo-Ulugbek District", "ab-cd  x"],
        C.clean_district_expr("v"),
    )
    assert got == ["Almazar", "Yangiyul", "Qo'Qon", None, None, None, "Mirzo Ulugbek", "Ab-Cd X"]


def test_district_strips_no_break_space(spark):
    assert _map(spark, [" Чиланзарский район "], C.clean_district_expr("v")) == ["Chilanzar"]


@pytest.mark.parametrize(
    "column,raw,expected",
    [
        ("layout", "Смежно-раздельная", "adjacent_separate"),
        ("layout", "Смежная", "adjacent"),
        ("layout", "separate", "separate"),
        ("layout", "-", None),
        ("bathroom", "2 санузла", "2+ bathrooms"),
        ("bathroom", "Совмещённый", "combined"),
        ("bathroom", "2.0", None),
        ("bathroom", "2", "2+ bathrooms"),
        ("renovation", "Нет", "needs_renovation"),
        ("renovation", "Евро люкс", "euro_renovation"),
        ("renovation", "good", None),
        ("renovation", "есть", "average_condition"),
        ("building_type", "Panel ", "panel"),
        ("building_type", "Кирпичный", "brick"),
        ("building_type", ".css-abc panel", None),
        ("housing_type", "Новостройка", "new building"),
        ("housing_type", "resale ", None),
        ("housing_type", "Вторичка,кирпичный дом.", "new building"),
    ],
)
def test_category_rules(spark, column, raw, expected):
    assert _map(spark, [raw], C.clean_category_expr(column, "v")) == [expected]


def test_price_in_usd_and_rounding(spark):
    df = log_rows(
        spark,
        [
            {"price": 635000000.0, "currency": "UZS"},
            {"price": 500.0, "currency": "EUR"},
            {"price": 12700 * 1000.25, "currency": "UZS"},
            {"price": 12700 * 1000.35, "currency": "UZS"},
            {"price": 42.0, "currency": None},
        ],
    )
    got = [r.price_usd for r in C.price_in_usd(df).orderBy("ingest_seq").collect()]
    assert got == [50000.0, 500.0, 1000.2, 1000.4, 42.0]


def test_intent_scores_and_classification(spark):
    df = log_rows(
        spark,
        [
            {"description": "ijaraga beriladi", "price": 500.0, "currency": "USD"},
            {"description": "продается квартира", "price": 1999.0, "currency": "USD"},
            {"description": "продается квартира", "price": 2000.0, "currency": "USD"},
            {"description": "сдается, продается", "price": 9999.0, "currency": "USD"},
            {"description": "сдается", "price": 10000.0, "currency": "USD"},
            {"description": None, "url": "https://x/for sale", "price": 3000.0, "currency": "USD"},
        ],
    )
    scored = C.intent_scores(C.price_in_usd(df)).withColumn(
        "listing_type", C.listing_type_expr(F.col("rent_score"), F.col("sale_score"))
    )
    rows = scored.orderBy("ingest_seq").collect()
    assert rows[0].rent_score == 9
    assert [r.listing_type for r in rows] == ["Rent", "Rent", "Sale", "Rent", "Sale", "Sale"]


def test_price_cap_keeps_null(spark):
    df = log_rows(
        spark,
        [
            {"listing_id": "a", "description": "продам", "price": 50000.0 * 10, "currency": "USD", "total_area_m2": 10.0},
            {"listing_id": "b", "description": "продам", "price": 500000.1, "currency": "USD", "total_area_m2": 10.0},
            {"listing_id": "c", "description": "продам", "price": 500000.0, "currency": "USD", "total_area_m2": None},
        ],
    )
    out = C.dedupe_within_cap(PL.classified_rows(C.price_in_usd(df)))
    assert sorted(r.listing_id for r in out.collect()) == ["a", "c"]


def test_keep_first_within_cap_takes_next_row(spark):
    # The first row of listing x is over the cap, so its second row survives.
    df = log_rows(
        spark,
        [
            {"listing_id": "x", "price": 10_000_000.0, "currency": "USD", "total_area_m2": 10.0},
            {"listing_id": "x", "price": 20000.0, "currency": "USD", "total_area_m2": 50.0},
            {"listing_id": None, "price": 100.0, "currency": "USD"},
            {"listing_id": None, "price": 200.0, "currency": "USD"},
        ],
    )
    out = C.dedupe_within_cap(PL.classified_rows(C.price_in_usd(df))).orderBy("ingest_seq").collect()
    assert [(r.listing_id, r.ingest_seq) for r in out] == [("x", 1), (None, 2)]


def test_short_job_and_full_job_disagree_on_null_first_price(spark):
    rows = [
        {"listing_id": "p", "price": None, "rooms": 2, "total_area_m2": 50.0, "floor": 2, "total_floors": 5},
        {"listing_id": "p", "price": 30000.0, "currency": "USD", "rooms": 2, "total_area_m2": 50.0, "floor": 2, "total_floors": 5},
        {"listing_id": "q", "price": 40000.0, "currency": "USD", "rooms": 3, "total_area_m2": 60.0, "floor": 1, "total_floors": 5},
    ]
    df = log_rows(spark, rows)
    short = {r.listing_id for r in PL.basic_etl_table(df).collect()}
    folded = {r.listing_id for r in PL.basic_etl(df).collect()}
    full = {r.listing_id: r.ingest_seq for r in PL.clean_listings(df).collect()}
    assert short == folded == {"q"}
    assert full == {"p": 1, "q": 2}


def test_building_age(spark):
    df = log_rows(spark, [{"build_year": y} for y in [2026, 1900, 1899, 2027, None]])
    got = [r.age for r in C.building_age(df).orderBy("ingest_seq").collect()]
    assert got == [0, 126, None, None, None]


def test_rooms_and_floors(spark):
    df = log_rows(spark, [{"rooms": r} for r in [0, 6, 7, None]])
    assert sorted(r.rooms for r in C.filter_rooms(df).collect()) == [0, 6]
    df = log_rows(spark, [{"floor": 99, "total_floors": 99}, {"floor": 100, "total_floors": 5}, {"floor": 3, "total_floors": None}])
    assert [r.floor for r in C.filter_floors(df).collect()] == [99]


def test_area_fence(spark):
    areas = [1.0, 2.0, 4.0, 10.0, 100.0, None]
    df = log_rows(spark, [{"total_area_m2": a} for a in areas])
    bounds = C.area_bounds(df).collect()[0]
    assert (bounds.q1, bounds.q3) == (2.0, 10.0)
    assert bounds.applied_lower == 10.0
    kept = sorted(r.total_area_m2 for r in C.filter_area(df).collect())
    assert kept == [10.0, 100.0]


def test_metro_flag_and_tags(spark):
    df = log_rows(
        spark,
        [
            {"description": "Рядом МЕТРО", "amenities": "Internet, Balcony ,internet", "nearby": "Метро, Park, Unknown"},
            {"description": "250 метров", "nearby": "metro"},
            {"url": "https://x/metro-1", "amenities": None, "nearby": None},
            {"description": "quiet"},
        ],
    )
    out = C.tag_flags(C.metro_mention(df)).orderBy("ingest_seq").collect()
    assert [r.near_metro_mentioned for r in out] == [1, 1, 1, 0]
    assert (out[0].amenity_internet, out[0].amenity_balcony, out[0].amenity_tv) == (1, 1, 0)
    assert out[0].nearby_park == 1 and out[2].nearby_park == 0


def test_box_stats_whiskers(spark):
    df = spark.createDataFrame([(1, float(v)) for v in [1, 2, 4, 10, 100]], "g int, v double")
    r = box_stats(df, ["g"], "v").collect()[0]
    assert (r.q1, r.median, r.q3, r.whisker_lo, r.whisker_hi, r.n) == (2.0, 4.0, 10.0, 1.0, 10.0, 5)


def test_histogram_counts_and_flat_range(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 10]], "v double")
    h = histogram(df, "v", 5).orderBy("bin").collect()
    assert [r["count"] for r in h] == [2, 2, 0, 0, 1]
    assert h[-1].hi == 10.0
    flat = histogram(spark.createDataFrame([(7.0,), (7.0,)], "v double"), "v", 4).orderBy("bin").collect()
    assert [r["count"] for r in flat] == [0, 0, 2, 0]
    assert flat[0].lo == 6.5 and flat[-1].hi == 7.5


def test_clean_does_not_depend_on_partitioning(spark, sf0001):
    from kvartal.sources.tables import log_from_dir

    log = log_from_dir(spark, sf0001)
    a = PL.clean_listings(log)
    b = PL.clean_listings(log.repartition(7, "district"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
