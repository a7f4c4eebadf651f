"""Extraction round trips: known listing values rendered into pages, then extracted.

The pages below are made up for the test in the two sites' layouts.
"""

from __future__ import annotations

import datetime as dt
import json

from kvartal import schemas as S
from kvartal.operators import extract as X
from kvartal.operators.html import page_elements, parse_nodes
from kvartal.plans.pages import ingest_batch, listing_links, parsed_pages

FETCHED = dt.datetime(2026, 5, 1, 10, 0, 0)


def _pages(spark, rows):
    full = []
    for i, r in enumerate(rows):
        d = {"page_id": i, "run_id": 0, "source": "site_a", "kind": "detail", "url": None, "page_no": None,
             "fetched_at": FETCHED, "html": ""}
        d.update(r)
        full.append(tuple(d[f.name] for f in S.PAGE_SCHEMA.fields))
    return spark.createDataFrame(full, S.PAGE_SCHEMA)


STATE = {
    "props": {
        "pageProps": {
            "ad": {
                "id": 800000154,
                "price": {"value": 228000, "currency": "USD"},
                "description": "  Продается квартира у метро  ",
                "params": [
                    {"key": "Общая площадь", "value": {"label": "111,7 м²"}},
                    {"key": "Этаж", "value": {"label": "2"}},
                    {"key": "Этажность дома", "value": {"label": "14"}},
                    {"key": "Тип строения", "value": {"label": "Панельный"}},
                    {"key": "Меблирована", "value": {"label": "Да"}},
                    {"key": "Комиссионные", "value": {"label": "Нет"}},
                    {"key": "Высота потолков", "value": {"label": "280"}},
                    {"key": "Год постройки/сдачи", "value": {"label": "1990 - 2000"}},
                    {"key": "Этаж", "value": {"label": "3"}},
                ],
                "location": {"region": {"name": "Ташкентская область"}, "district": {"name": ""}, "city": {"name": "Чирчик"}},
            }
        }
    }
}

SITE_A_PAGE = (
    "<html><head><script>var x = '</p>';</script></head><body>"
    f'<script id="__NEXT_DATA__" type="application/json">{json.dumps(STATE, ensure_ascii=False)}</script>'
    "<nav><ol><li>Главная</li><li>Продажа - Ташкентская область</li><li>Чирчик</li></ol></nav>"
    "<div class='price'><strong>228 000 у.е.</strong></div><span>Договорная</span>"
    "<div class='seller'><h4>Частное лицо</h4></div>"
    "<ul><li><div><span>Количество комнат</span></div><div>3</div></li><li><p>Планировка: Раздельная</p></li></ul>"
    "<p>В квартире есть: кондиционер, Телефон, кондиционер, сауна"
    "<p>Рядом есть: Парковка, Стоянка, Остановка, Остановки, Озеро"
    "<div><span>Опубликовано вчера в 10:00</span></div>"
    "</body></html>"
)

SITE_A_HTML_ONLY = (
    "<html><body>"
    '<script id="__NEXT_DATA__">{"props": {"pageProps": {"ad": {"id": 1, "price": </script>'
    "<div><strong>850 000 000 сум</strong></div>"
    "<p>Опубликовано 29 апреля 2026 г.</p>"
    "<div data-cy='ad_description'><div>Сдается квартира на долгий срок, без посредников</div></div>"
    "</body></html>"
)

SITE_B_PAGE = (
    "<html><head><meta name='description' content='Maydoni 54 kv.m'>"
    '<script type="application/ld+json">{"@type": "BreadcrumbList"}</script>'
    '<script type="application/ld+json">[{"@type": "RealEstateListing"}]</script>'
    '<script type="application/ld+json">{"@type": "RealEstateListing", "description": "Sotiladi", '
    '"datePosted": "2026-04-29T23:30:00-05:00", "offers": {"price": "65 000", "priceCurrency": "USD"}, '
    '"address": {"addressRegion": "Toshkent  shahri", "addressLocality": "Yunusobod tumani"}}</script>'
    "</head><body><div class='flex justify-between'><p>Maydoni (m²):</p><span>106 m²</span></div>"
    "<div class='flex'><p>Kvartira qavati:</p><span>5</span></div>"
    "<div class='flex'><p>Kvartira qavati:</p><span>6</span></div>"
    "<div class='flex-col'><p>Ta'mir:</p><span>A'lo</span></div>"
    "<div class='flexible'><p>Xonalar soni:</p><span>9</span></div>"
    "<section><h3>Sharoitlari</h3><div>Konditsioner, Wifi, Sauna</div></section>"
    "</body></html>"
)


def test_page_is_read_on_after_odd_declarations():
    # Broken declarations made up for the test.
    for odd in ("<![foo[x]]>", "<![ x]>", "<![]>", "<![if x>", "<![CDATA[x>", "<![endif]>", "<!x>"):
        texts = [n["text"] for n in parse_nodes(f"<p>a</p>{odd}<p>b</p>") if n["tag"] == "p"]
        assert texts == ["a", "b"], odd


def test_parser_closes_paragraphs_and_skips_script_text():
    nodes = parse_nodes("<p>one<div>two</div><script>var a='</p>';</script><p>three")
    ps = [n for n in nodes if n["tag"] == "p"]
    assert [p["text"] for p in ps] == ["one", "three"]
    assert all("var" not in n["text"] for n in nodes if n["tag"] != "script")


def test_site_a_page_rules(spark):
    pages = page_elements(_pages(spark, [{"url": "https://www.site-a.example/d/obyavlenie/kv-ID4mJXy.html", "html": SITE_A_PAGE}]))
    st = X.embedded_state_fields(pages).collect()[0]
    assert (st.ad_id, st.price, st.currency, st.district_name) == ("800000154", 228000.0, "USD", "Чирчик")
    assert st.description == "Продается квартира у метро" and st.params["Этаж"] == "3"
    attrs = X.state_attributes(pages).collect()[0]
    assert (attrs.total_area_m2, attrs.floor, attrs.building_type, attrs.furnished, attrs.commission) == (111.7, 3, "panel", 1, 0)
    assert (attrs.ceiling_height, attrs.build_year) == (2.8, 2000)
    tags = X.page_tag_lines(pages).collect()[0]
    assert tags.amenities == "Air Conditioning, Telephone, сауна"
    assert tags.nearby == "Park, Parking, Bus Stop, Озеро"
    sn = X.page_seller_negotiable(pages).collect()[0]
    assert (sn.seller_type, sn.negotiable) == ("private", 1)
    rec = X.extract_site_a(pages).collect()[0]
    assert (rec.listing_id, rec.rooms, rec.layout, rec.published_date) == ("800000154", 3, "separate", "30/04/2026")
    assert (rec.region, rec.district) == ("Tashkent Region", "Чирчик")


def test_site_a_fallbacks_when_state_is_broken(spark):
    pages = page_elements(_pages(spark, [{"url": "https://www.site-a.example/d/obyavlenie/kv-IDab12.html", "html": SITE_A_HTML_ONLY}]))
    assert X.embedded_state_fields(pages).count() == 0
    rec = X.extract_site_a(pages).collect()[0]
    assert (rec.listing_id, rec.price, rec.currency) == ("ab12", 850000000.0, "UZS")
    assert rec.published_date == "29/04/2026"
    assert rec.description.startswith("Сдается квартира")


def test_places_come_from_links_or_a_short_text(spark):
    link = lambda *names: "".join(f"<a href='/x'>{n}</a>" for n in names)
    htmls = [
        f"<ul><li>Количество комнат: 3</li><li>Этаж: 2</li></ul><nav>{link('Главная', 'Продажа - город  Ташкент', 'Чиланзарский район')}</nav>",
        f"<nav>{link('Главная', 'Самаркандская область')}</nav>",
        f"<ol>{link('Недвижимость', 'Старый город', 'Махалля')}</ol><nav>{link('Ташкент')}</nav>",
        f"<nav>{link('Главная', 'Квартиры')}</nav><div>{'x' * 90} район</div><p> Юнусабадский <b>РАЙОН</b></p><span>другой район</span>",
        "<ul><li>Ташкент</li><li>Этаж: 2</li></ul>",
    ]
    got = {r.page_id: (r.region, r.district) for r in X.page_location(page_elements(_pages(spark, [{"html": h} for h in htmls]))).collect()}
    assert got == {
        0: ("Tashkent City", "Chilanzar District"),
        1: ("Samarkand Region", None),
        2: ("Старый город", "Махалля"),
        3: (None, "ЮнусабадскийРАЙОН"),
        4: (None, None),
    }


def test_publication_dates_of_both_sites(spark):
    posted = lambda d: f'<script type="application/ld+json">{{"@type": "RealEstateListing", "datePosted": "{d}"}}</script>'
    a = ["<div>Опубликовано</div><p>ОПУБЛИКОВАНО сегодня в 09:00</p>", "<p>Published yesterday</p>", "<span>Опубликовано 5 мая 2026 г.</span>", "<p>Published soon</p>", ""]
    b = [posted("2026-04-29T23:30:00-05:00"), posted("5 May 2026"), posted("e'lon: 07  sentyabr 2025 yil"), posted("5 foo 2026"), posted("31 fevral 2026"), ""]
    rows = [{"html": h} for h in a] + [{"html": h, "source": "site_b", "url": "https://site-b.example/property-info/1/"} for h in b]
    got = X.page_published_date(page_elements(_pages(spark, rows))).orderBy("page_id").collect()
    day = dt.date
    assert [r.published_on for r in got] == [
        day(2026, 5, 1), day(2026, 4, 30), day(2026, 5, 5), None, None,
        day(2026, 4, 29), day(2026, 5, 5), day(2025, 9, 7), None, None, None,
    ]
    assert [r.source for r in got] == ["site_a"] * 5 + ["site_b"] * 6


def test_price_text_rules(spark):
    price, currency = X.price_sql("t")
    df = spark.createDataFrame([("70 000 у.е.",), ("850 000 000 сум",), ("$1,200",), ("€ 5",)], "t string")
    got = [(r.p, r.c) for r in df.selectExpr(f"{price} AS p", f"{currency} AS c").collect()]
    assert got == [(70000.0, "USD"), (850000000.0, "UZS"), (1.2, "USD"), (5.0, "EUR")]


def test_site_b_page_rules(spark):
    pages = page_elements(
        _pages(spark, [{"source": "site_b", "url": "https://site-b.example/property-info/flat-x1/", "html": SITE_B_PAGE}])
    )
    ld = X.json_ld_fields(pages).collect()[0]
    assert (ld.description, ld.published_date, ld.price, ld.currency) == ("Sotiladi", "29/04/2026", 65000.0, "USD")
    facts = {r.label: r.value for r in X.fact_rows(pages).collect()}
    assert facts == {"Maydoni": "106 m²", "Kvartira qavati": "6", "Ta'mir": "A'lo"}
    fa = X.fact_attributes(pages).collect()[0]
    assert (fa.total_area_m2, fa.floor, fa.renovation, fa.rooms, fa.apartment) == (106.0, 6, "excellent", None, True)
    rec = X.extract_site_b(pages).collect()[0]
    assert (rec.listing_id, rec.region, rec.district) == ("flat-x1", "Tashkent City", "Yunusabad District")
    assert rec.amenities == "Air Conditioning, Internet, Sauna"


def test_site_b_number_rule(spark):
    df = spark.createDataFrame([("65 000",), ("1.200.000",), ("52,5 м²",), (None,)], "t string")
    assert [r[0] for r in df.selectExpr(X.site_b_number("t")).collect()] == [65000.0, None, 52.5, None]


def test_link_discovery_limits(spark):
    a1 = "<a href='/d/obyavlenie/x-IDa1.html?r=1'>1</a><a href='/d/obyavlenie/x-IDa1.html'>1</a><a href='/help'>h</a>"
    a2 = "<a href='https://www.site-a.example/d/obyavlenie/x-IDa2.html#photo'>2</a>"
    # A relative link without the leading marker slash is not a candidate.
    b1 = "<a href='/property-info/10/?x=1'>a</a><a href='property-info/11/'>b</a>"
    b2 = "<a href='/property-info/10/'>again</a>"
    rows = [
        {"page_id": 1, "run_id": 1, "kind": "index", "page_no": 1, "html": a1},
        {"page_id": 2, "run_id": 1, "kind": "index", "page_no": 2, "html": "<p>empty</p>"},
        {"page_id": 3, "run_id": 1, "kind": "index", "page_no": 3, "html": a2},
        {"page_id": 4, "run_id": 2, "source": "site_b", "kind": "index", "page_no": 1, "html": b1},
        {"page_id": 5, "run_id": 2, "source": "site_b", "kind": "index", "page_no": 2, "html": b2},
        {"page_id": 5, "run_id": 2, "source": "site_b", "kind": "index", "page_no": 2, "html": b2},
    ]
    out = sorted((r.run_id, r.page_no, r.pos, r.url, r.listing_id) for r in listing_links(_pages(spark, rows)).collect())
    assert out == [
        (1, 1, 0, "https://www.site-a.example/d/obyavlenie/x-IDa1.html", "a1"),
        (2, 1, 0, "https://site-b.example/property-info/10/", "10"),
    ]


def test_batch_ingest_skips_known_and_repeats(spark):
    from tests.helpers import log_rows

    store = log_rows(spark, [{"ingest_seq": 10, "listing_id": "800000154", "source": "site_a",
                              "url": "https://www.site-a.example/d/obyavlenie/kv-IDold1.html"}])
    rows = [
        {"page_id": 1, "url": "https://www.site-a.example/d/obyavlenie/kv-IDold1.html", "html": SITE_A_HTML_ONLY},
        {"page_id": 2, "url": "https://www.site-a.example/d/obyavlenie/kv-IDnew1.html", "html": SITE_A_HTML_ONLY},
        {"page_id": 3, "url": "https://www.site-a.example/d/obyavlenie/kv-IDnew1.html", "html": SITE_A_HTML_ONLY},
        {"page_id": 4, "source": "site_b", "url": "https://site-b.example/property-info/flat-x1/", "html": SITE_B_PAGE},
    ]
    pages = _pages(spark, rows)
    appended = ingest_batch(pages, store).orderBy("ingest_seq").collect()
    assert [(r.ingest_seq, r.url.rsplit("/", 2)[-2:]) for r in appended] == [
        (11, ["obyavlenie", "kv-IDnew1.html"]),
        (12, ["flat-x1", ""]),
    ]
    again = ingest_batch(pages, store.unionByName(spark.createDataFrame(appended, S.LOG_SCHEMA)))
    assert again.count() == 0


def test_parsed_pages_dedupes_replays(spark):
    rows = [{"page_id": 7, "html": "<p>x</p>"}, {"page_id": 7, "html": "<p>x</p>"}]
    assert parsed_pages(_pages(spark, rows)).count() == 1


def test_store_append_is_idempotent_and_refuses_broken_store(spark):
    import os
    import tempfile

    import pytest

    from kvartal.plans.pages import append_crawl_batch

    root = tempfile.mkdtemp(prefix="kvartal-store-")
    store = os.path.join(root, "store")
    pages = _pages(spark, [{"page_id": 1, "url": "https://www.site-a.example/d/obyavlenie/kv-IDs1.html", "html": SITE_A_HTML_ONLY}])
    assert append_crawl_batch(spark, pages, store) == 1
    assert append_crawl_batch(spark, pages, store) == 0
    assert spark.read.parquet(store).count() == 1
    broken = os.path.join(root, "broken")
    os.makedirs(broken)
    # A made-up corrupt file standing in for an unreadable store.
    with open(os.path.join(broken, "part-0.parquet"), "wb") as fh:
        fh.write(b"not parquet")
    with pytest.raises(Exception):
        append_crawl_batch(spark, pages, broken)
    assert os.listdir(broken) == ["part-0.parquet"]


def test_apartment_filter_does_not_repeat_the_node_lookups(spark):
    pages = page_elements(spark.createDataFrame([], S.PAGE_SCHEMA))
    plan = X.extract_site_b(pages)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter (" in line]
    assert filters and not any("lambda" in line for line in filters)


def test_node_lookup_stops_at_its_first_match(spark):
    els = page_elements(_pages(spark, [{"html": "<p>one</p><p>two</p><b>three</b>"}]))
    second = X.first("CASE WHEN e.text = 'three' THEN raise_error('looked too far') ELSE e.text = 'two' END")
    assert els.selectExpr(f"{second}.text AS text").first()["text"] == "two"
    assert els.selectExpr(f"{X.first('e.tag = ' + repr('table'))}.text AS text").first()["text"] is None
