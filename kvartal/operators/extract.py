"""Extraction jobs: page node arrays (see `html.page_elements`) to listing fields.

Every rule is a SQL higher-order expression over the per-page array `els`, so
extraction is a narrow projection: no shuffle, no Python after the parse.
"First" always means document order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvartal import schemas as S
from kvartal.functions import sqltext as Q
from kvartal.functions import vocab as V
from kvartal.operators.ingest import SITE_A, SITE_B, site_a_url_id, site_b_url_id

SITE_A_BASE = "https://www.site-a.example"
SITE_B_BASE = "https://site-b.example/"
SITE_A_MARKER = "/d/obyavlenie/"
SITE_B_MARKER = "/property-info/"
MAX_PAGES = 25
MAX_CANDIDATES = 500
STATE_DESCRIPTION_LIMIT = 1000

STATE_SCHEMA = (
    "struct<props: struct<pageProps: struct<ad: struct<"
    "id: string, price: map<string, string>, description: string, "
    "params: array<struct<key: string, value: struct<label: string>>>, "
    "location: struct<region: struct<name: string>, district: struct<name: string>, city: struct<name: string>>"
    ">>>>"
)
JSON_LD_SCHEMA = (
    "struct<description: string, datePosted: string, "
    "offers: struct<price: string, priceCurrency: string>, "
    "address: struct<addressRegion: string, addressLocality: string>>"
)


# ---- node-array helpers (SQL text) ----------------------------------------------


def attr(name: str, e: str = "e") -> str:
    return f"try_element_at({e}.attrs, {Q.q(name)})"


def first(cond: str) -> str:
    """The first node `e` that meets the condition, which is not evaluated for the nodes behind it."""
    return node_at(f"aggregate(els, CAST(NULL AS INT), (found, e) -> CASE WHEN found IS NOT NULL THEN found WHEN {cond} THEN e.pos END)")


def tag_in(tags, e: str = "e") -> str:
    return f"{e}.tag IN ({', '.join(Q.q(t) for t in tags)})"


def node_at(pos: str) -> str:
    return f"try_element_at(els, ({pos}) + 1)"


def strip(x: str) -> str:
    return Q.strip_ws(x)


def first_int(x: str) -> str:
    return f"CAST(nullif(regexp_extract({x}, '([0-9]+)', 1), '') AS INT)"


def site_a_number(x: str) -> str:
    """First run of digits, dots and commas, comma read as a point; null if not a number."""
    return f"try_cast(replace(nullif(regexp_extract({x}, '([0-9.,]+)', 1), ''), ',', '.') AS DOUBLE)"


def site_b_number(x: str) -> str:
    """Digit groups joined by one space, dot or comma; spaces removed, comma read as a point."""
    m = f"regexp_extract({x}, {Q.q('(?U)([0-9]+(?:[\\s.,][0-9]+)*)')}, 1)"
    return f"try_cast(replace(replace(nullif({m}, ''), ' ', ''), ',', '.') AS DOUBLE)"


def rule_tags_sql(items: str, rule_list) -> str:
    """Each item takes the tag of the first (key, tag) rule whose key it contains, else itself."""
    cases = " ".join(f"WHEN instr(lower(t), {Q.q(k)}) > 0 THEN {Q.q(tag)}" for k, tag in rule_list)
    return f"array_distinct(transform({items}, t -> CASE {cases} ELSE t END))"


# ---- staging -----------------------------------------------------------------------
#
# A node lookup (`filter(els, ...)`) is computed once as its own column; later
# stages only read that column. Referencing a lookup twice inside one
# expression would evaluate it twice, and inside a lambda once per element.


def stage(df: DataFrame, exprs: dict[str, str]) -> DataFrame:
    return df.select("*", *[F.expr(e).alias(n) for n, e in exprs.items()])


def last_per_key_sql(arr: str, key: str) -> str:
    """Entries of an already-computed array column whose key has no later duplicate."""
    return f"filter({arr}, (x, i) -> NOT exists(slice({arr}, i + 2, size({arr}) + 1), y -> y.{key} = x.{key}))"


# ---- site A: embedded state ------------------------------------------------------

NEXT_DATA = f"e.tag = 'script' AND {attr('id')} = '__NEXT_DATA__'"


def with_state(els_pages: DataFrame) -> DataFrame:
    """Adds `_ad` (the parsed props.pageProps.ad, null when absent or bad) and `_p` (its params)."""
    s1 = stage(els_pages, {"_state_raw": first(NEXT_DATA) + ".raw"})
    s2 = stage(
        s1,
        {
            "_ad": (
                "CASE WHEN json_object_keys(get_json_object(_state_raw, '$.props.pageProps.ad')) IS NOT NULL "
                f"THEN from_json(_state_raw, {Q.q(STATE_SCHEMA)}).props.pageProps.ad END"
            )
        },
    )
    return stage(s2, {"_p": params_entries_sql()})


def params_entries_sql(ad: str = "_ad") -> str:
    """(key, label) entries of the ad's params in array order; a missing label is ''."""
    return (
        f"filter(transform(coalesce({ad}.params, array()), x -> named_struct('key', x.key, "
        "'value', coalesce(x.value.label, ''))), x -> x.key IS NOT NULL)"
    )


STATE_PRICE = "CASE WHEN _ad.price IS NOT NULL AND size(_ad.price) > 0 THEN try_cast(_ad.price['value'] AS DOUBLE) END"
STATE_CURRENCY = (
    "CASE WHEN _ad.price IS NOT NULL AND size(_ad.price) > 0 THEN coalesce(try_element_at(_ad.price, 'currency'), 'USD') END"
)


def embedded_state_fields(els_pages: DataFrame) -> DataFrame:
    """Listing id, price, currency, description, params map and raw place names of the state."""
    st = with_state(els_pages).filter(F.col("_ad").isNotNull())
    desc = strip("_ad.description")
    return st.select(
        "page_id",
        F.expr("_ad.id").alias("ad_id"),
        F.expr(STATE_PRICE).alias("price"),
        F.expr(STATE_CURRENCY).alias("currency"),
        F.expr(f"nullif(substring({desc}, 1, {STATE_DESCRIPTION_LIMIT}), '')").alias("description"),
        F.expr(f"map_from_entries({last_per_key_sql('_p', 'key')})").alias("params"),
        F.expr("_ad.location.region.name").alias("region_name"),
        F.expr("coalesce(nullif(_ad.location.district.name, ''), _ad.location.city.name)").alias("district_name"),
    )


def typed_value_sql(field: str, v: str, translations: dict) -> str:
    """One attribute value typed for its field (numbers, ceiling, year, flags, categories)."""
    v = strip(v)
    if field in ("rooms", "floor", "total_floors"):
        return first_int(v)
    if field in ("living_area_m2", "total_area_m2", "kitchen_area_m2"):
        return site_a_number(v)
    if field == "ceiling_height":
        n = site_a_number(v)
        scaled = f"CASE WHEN {n} >= 100 THEN {n} / 100.0 WHEN {n} >= 10 THEN {n} / 10.0 ELSE {n} END"
        return f"CASE WHEN ({scaled}) BETWEEN 2.0 AND 6.0 THEN rint(({scaled}) * 100.0) / 100.0 END"
    if field == "build_year":
        years = f"regexp_extract_all({v}, {Q.q('(?U)\\b((?:19|20)[0-9]{2})\\b')}, 1)"
        return f"CAST(array_max(transform({years}, y -> CAST(y AS INT))) AS INT)"
    if field == "furnished":
        return f"CASE WHEN {Q.in_list(f'lower({v})', V.FURNISHED_YES)} THEN 1 ELSE 0 END"
    if field == "commission":
        return f"CASE WHEN {Q.in_list(f'lower({v})', V.COMMISSION_NO)} THEN 0 ELSE 1 END"
    mapping = translations.get(field, {})
    if mapping:
        return f"coalesce({Q.map_get(f'lower({v})', mapping)}, {v})"
    return v


STATE_FIELDS = [
    "housing_type", "seller_type", "rooms", "living_area_m2", "total_area_m2", "kitchen_area_m2", "floor",
    "total_floors", "building_type", "layout", "build_year", "ceiling_height", "bathroom", "furnished",
    "renovation", "commission",
]


def _labels_for(field: str, labels: dict[str, str]) -> list[str]:
    return [k for k, f in labels.items() if f == field]


def with_state_attributes(st: DataFrame, prefix: str = "_st_") -> DataFrame:
    """Per field, the typed value of the last param that sets it (null without one)."""
    raw = {}
    for field in STATE_FIELDS:
        keys = _labels_for(field, V.SITE_A_LABELS)
        raw[f"{prefix}raw_{field}"] = f"try_element_at(filter(_p, x -> {Q.in_list('x.key', keys)}), -1).value"
    s = stage(st, raw)
    typed = {
        f"{prefix}{f}": f"CAST(CASE WHEN {prefix}raw_{f} IS NOT NULL THEN "
        f"{typed_value_sql(f, f'{prefix}raw_{f}', V.SITE_A_TRANSLATIONS)} END AS {S.LOG_SCHEMA[f].dataType.simpleString()})"
        for f in STATE_FIELDS
    }
    return stage(s, typed)


def state_attributes(els_pages: DataFrame) -> DataFrame:
    """The state's attribute params typed per field; the last param setting a field wins."""
    st = with_state_attributes(with_state(els_pages).filter(F.col("_ad").isNotNull()))
    return st.select("page_id", *[F.col(f"_st_{f}").alias(f) for f in STATE_FIELDS])


# ---- site A: page fallbacks --------------------------------------------------------

PRICE_PATTERN = "(?iU)(?:[$€£]\\s*[\\d\\s.,]+|[\\d\\s.,]+(?:у\\.е\\.|сум|UZS|USD|EUR|RUB|руб|\\$|€|£))"
PRICE_NUMBER = "(?U)([\\d\\s]+(?:[.,]\\d+)?)"
SELLER_TAGS = ["span", "p", "div", "strong", "h4", "h3"]
NEGOTIABLE_TAGS = ["span", "p", "div", "strong"]


def price_sql(text: str) -> tuple[str, str]:
    """(price, currency) of a price text: currency by keyword, first digit run as the number."""
    low = f"lower({text})"
    currency = (
        f"CASE WHEN instr({low}, 'сум') > 0 OR instr({low}, 'uzs') > 0 THEN 'UZS' "
        f"WHEN instr({low}, 'rub') > 0 OR instr({low}, 'руб') > 0 THEN 'RUB' "
        f"WHEN instr({low}, 'eur') > 0 OR instr({text}, '€') > 0 THEN 'EUR' "
        f"WHEN instr({low}, 'gbp') > 0 OR instr({text}, '£') > 0 THEN 'GBP' ELSE 'USD' END"
    )
    num = f"regexp_extract({text}, {Q.q(PRICE_NUMBER)}, 1)"
    price = f"try_cast(replace(replace(nullif({num}, ''), ' ', ''), ',', '.') AS DOUBLE)"
    return price, currency


def heading_pattern(heading: str) -> str:
    return "(?iU)^" + _regex_escape(heading) + "\\s*(.+)"


def _regex_escape(s: str) -> str:
    return "".join("\\" + c if c in ".^$*+?()[]{}|\\" else c for c in s)


def site_a_lookups() -> dict[str, str]:
    """Stage 1 of the site A page rules: one node lookup per rule."""
    price_cond = f"{tag_in(['strong', 'span', 'div', 'p'])} AND char_length(e.text) < 40 AND e.text RLIKE {Q.q(PRICE_PATTERN)}"
    kws = [k for k, _ in V.SELLER_KEYWORDS]
    seller_cond = f"{tag_in(SELLER_TAGS)} AND char_length(e.text) <= 60 AND {Q.any_contains('lower(e.text)', kws)}"
    neg = f"exists(els, e -> {tag_in(NEGOTIABLE_TAGS)} AND char_length(e.text) < 60 AND instr(lower(e.text), 'договорн') > 0)"
    list_tags = tag_in(["li", "p", "span", "div"])
    return {
        "_price_text": first(price_cond) + ".text",
        "_seller_text": first(seller_cond) + ".text",
        "_negotiable": f"CAST({neg} AS INT)",
        "_amen_text": first(f"{list_tags} AND e.text RLIKE {Q.q(heading_pattern(V.SITE_A_AMENITY_HEADING))}") + ".text",
        "_near_text": first(f"{list_tags} AND e.text RLIKE {Q.q(heading_pattern(V.SITE_A_NEARBY_HEADING))}") + ".text",
    }


def seller_sql(text: str = "_seller_text") -> str:
    cases = " ".join(f"WHEN instr(lower({text}), {Q.q(k)}) > 0 THEN {Q.q(v)}" for k, v in V.SELLER_KEYWORDS)
    return f"CASE {cases} END"


def heading_list_sql(text: str, heading: str, rule_list) -> str:
    """Items after the heading, trimmed, translated by the first matching rule, deduplicated."""
    rest = f"regexp_extract({text}, {Q.q(heading_pattern(heading))}, 1)"
    items = f"transform(split({rest}, ','), t -> {strip('t')})"
    return f"CASE WHEN {text} IS NOT NULL THEN array_join({rule_tags_sql(items, rule_list)}, ', ') END"


def _page_fallback_cols(df: DataFrame) -> DataFrame:
    s = stage(df, site_a_lookups())
    price, currency = price_sql("_price_text")
    return stage(
        s,
        {
            "_page_price": f"CASE WHEN _price_text IS NOT NULL THEN {price} END",
            "_page_currency": f"CASE WHEN _price_text IS NOT NULL THEN {currency} ELSE 'USD' END",
            "_page_seller": seller_sql(),
            "_page_amenities": heading_list_sql("_amen_text", V.SITE_A_AMENITY_HEADING, V.SITE_A_AMENITY_RULES),
            "_page_nearby": heading_list_sql("_near_text", V.SITE_A_NEARBY_HEADING, V.SITE_A_NEARBY_RULES),
        },
    )


def page_price(els_pages: DataFrame) -> DataFrame:
    """Visible price and currency from the first short price-like element of a site A page."""
    s = _page_fallback_cols(els_pages)
    return s.select("page_id", F.col("_page_price").alias("price"), F.col("_page_currency").alias("currency"))


def page_seller_negotiable(els_pages: DataFrame) -> DataFrame:
    """Seller type from the seller card and the negotiable mark of each site A page."""
    s = _page_fallback_cols(els_pages)
    return s.select("page_id", F.col("_page_seller").alias("seller_type"), F.col("_negotiable").alias("negotiable"))


def page_tag_lines(els_pages: DataFrame) -> DataFrame:
    """Amenity and nearby lists of each site A page, translated into English tags."""
    s = _page_fallback_cols(els_pages)
    return s.select("page_id", F.col("_page_amenities").alias("amenities"), F.col("_page_nearby").alias("nearby"))


def with_labelled_attributes(df: DataFrame, prefix: str = "_lb_") -> DataFrame:
    """Site A attribute labels on the page, typed per field.

    A text node that is exactly the label (optionally with ':') takes the text
    of its parent's next sibling, else its grandparent's; only without such a
    node is a 'Label: value' text node used. Per field the first label (in
    label order) giving a value wins.
    """
    labels = list(V.SITE_A_LABELS)
    spellings = ", ".join(Q.q(lab + end) for end in ("", ":") for lab in labels)
    exact = f"(nullif(array_position(array({spellings}), e.text), 0) - 1) % {len(labels)}"
    combined_re = "(?U)^(" + "|".join(_regex_escape(lab) for lab in labels) + "):\\s*.+"
    s0 = stage(
        df,
        {
            "_label_hits": (
                "filter(transform(filter(els, e -> e.tag = '#text' AND e.text != ''), e -> named_struct("
                f"'x', {exact}, "
                f"'c', CASE WHEN contains(e.text, ':') THEN nullif(regexp_extract(e.text, {Q.q(combined_re)}, 1), '') END, "
                "'parent', e.parent, 'text', e.text)), h -> h.x IS NOT NULL OR h.c IS NOT NULL)"
            )
        },
    )
    s0 = stage(s0, {"_label_xs": "_label_hits.x", "_label_cs": "_label_hits.c"})
    hit = lambda column, value: f"try_element_at(_label_hits, CAST(nullif(array_position({column}, {value}), 0) AS INT))"
    look = {}
    for i, lab in enumerate(labels):
        look[f"{prefix}x{i}"] = hit("_label_xs", f"{i}L") + ".parent"
        look[f"{prefix}c{i}"] = hit("_label_cs", Q.q(lab)) + ".text"
    s1 = stage(s0, look)
    parents = {f"{prefix}p{i}": f"CASE WHEN {prefix}x{i} >= 0 THEN {node_at(f'{prefix}x{i}')} END" for i in range(len(labels))}
    s2 = stage(s1, parents)
    vals = {}
    for i, _ in enumerate(labels):
        par = f"{prefix}p{i}"
        grand = f"CASE WHEN {par}.parent >= 0 THEN {node_at(f'{par}.parent')} END"
        sib = (
            f"CASE WHEN {par}.next >= 0 THEN {node_at(f'{par}.next')}.text "
            f"WHEN ({grand}).next >= 0 THEN {node_at(f'({grand}).next')}.text END"
        )
        after = strip(f"substring({prefix}c{i}, instr({prefix}c{i}, ':') + 1)")
        vals[f"{prefix}v{i}"] = (
            f"CASE WHEN {prefix}x{i} IS NOT NULL THEN nullif({sib}, '') WHEN {prefix}c{i} IS NOT NULL THEN {after} END"
        )
    s3 = stage(s2, vals)
    per_field = {}
    for field in STATE_FIELDS:
        idx = [i for i, lab in enumerate(labels) if V.SITE_A_LABELS[lab] == field]
        per_field[f"{prefix}raw_{field}"] = (
            f"{prefix}v{idx[0]}" if len(idx) == 1 else f"coalesce({', '.join(f'{prefix}v{i}' for i in idx)})"
        )
    s4 = stage(s3, per_field)
    typed = {
        f"{prefix}{f}": f"CAST(CASE WHEN {prefix}raw_{f} IS NOT NULL THEN "
        f"{typed_value_sql(f, f'{prefix}raw_{f}', V.SITE_A_TRANSLATIONS)} END AS {S.LOG_SCHEMA[f].dataType.simpleString()})"
        for f in STATE_FIELDS
    }
    return stage(s4, typed)


PUBLISHED_MARK = "(?iU)(?:Опубликовано|Published)\\s*(\\S.*)"
DAY_MONTH_YEAR = "(?U)([0-9]{1,2})\\s+([а-яa-z]+)\\s+([0-9]{4})"


def with_published(df: DataFrame, as_of: str) -> DataFrame:
    """Site A 'Published' line: today, yesterday or 'd month yyyy'; other text kept as written."""
    s1 = stage(df, {"_pub_el": first(f"{tag_in(['span', 'div', 'p'])} AND e.text RLIKE {Q.q(PUBLISHED_MARK)}") + ".text"})
    raw = strip(f"regexp_extract(_pub_el, {Q.q(PUBLISHED_MARK)}, 1)")
    s2 = stage(s1, {"_pub_raw": f"CASE WHEN _pub_el IS NOT NULL THEN {raw} END"})
    from kvartal.operators.logs import MONTHS

    low = "lower(_pub_raw)"
    month_word = f"regexp_extract({low}, {Q.q(DAY_MONTH_YEAR)}, 2)"
    month = f"coalesce({Q.map_get(month_word, {k: str(v) for k, v in MONTHS.items()})}, '1')"
    named = (
        f"format_string('%02d/%02d/%s', CAST(regexp_extract({low}, {Q.q(DAY_MONTH_YEAR)}, 1) AS INT), "
        f"CAST({month} AS INT), regexp_extract({low}, {Q.q(DAY_MONTH_YEAR)}, 3))"
    )
    return stage(
        s2,
        {
            "_published": (
                "CASE WHEN _pub_raw IS NULL THEN NULL "
                f"WHEN instr({low}, 'сегодня') > 0 OR instr({low}, 'today') > 0 THEN date_format({as_of}, 'dd/MM/yyyy') "
                f"WHEN instr({low}, 'вчера') > 0 OR instr({low}, 'yesterday') > 0 THEN date_format(date_sub({as_of}, 1), 'dd/MM/yyyy') "
                f"WHEN {low} RLIKE {Q.q(DAY_MONTH_YEAR)} THEN {named} ELSE _pub_raw END"
            )
        },
    )


def with_description(df: DataFrame) -> DataFrame:
    """Site A description: marked containers first, else the longest plain text block."""
    id_cond = "lower(coalesce(" + attr("id") + ", '')) LIKE '%description%' AND char_length(e.text_sp) > 20"
    class_cond = (
        tag_in(["div", "section", "article"])
        + " AND instr(lower(coalesce(" + attr("class") + ", '')), 'description') > 0"
        + " AND char_length(e.text_sp) > 20"
    )
    price_like = Q.q("([0-9]{5,}|USD|UZS|у\\.е\\.)")
    no_block = "NOT exists(els, x -> x.pos > e.pos AND x.pos <= e.last AND x.tag IN ('nav', 'ul', 'ol', 'table'))"
    blocks = (
        "filter(els, e -> e.tag IN ('div', 'section', 'article', 'p') AND char_length(e.text_sp) > 60 "
        f"AND NOT substring(e.text_sp, 1, 50) RLIKE {price_like} AND {no_block})"
    )
    s1 = stage(
        df,
        {
            "_d1": first(attr("data-cy") + " = 'ad_description'") + ".text_sp",
            "_d2": first(attr("itemprop") + " = 'description'") + ".text_sp",
            "_d3": first(id_cond) + ".text_sp",
            "_d4": first(class_cond) + ".text_sp",
            "_d5": f"array_max(transform({blocks}, e -> named_struct('n', char_length(e.text_sp), 'p', -e.pos, 't', e.text_sp))).t",
        },
    )
    pick = (
        "coalesce(CASE WHEN char_length(_d1) > 20 THEN _d1 END, "
        "CASE WHEN char_length(_d2) > 20 THEN _d2 END, _d3, _d4, _d5)"
    )
    return stage(s1, {"_page_description": pick})


def normalize_place_sql(x: str) -> str:
    """Site A place name: spaces collapsed, sale/rent prefixes dropped, aliases applied."""
    cleaned = f"regexp_replace(regexp_replace({Q.collapse_ws(x)}, '^[ ,]+|[ ,]+$', ''), {Q.q('(?iU)^(?:Продажа|Аренда(?:\\s+долгосрочная)?|Посуточно)\\s*-\\s*')}, '')"
    return (
        f"transform(array({cleaned}), c -> CASE WHEN nullif(c, '') IS NULL "
        f"OR {Q.in_list(_fold('c'), V.BREADCRUMB_SKIP)} THEN NULL "
        f"ELSE coalesce({Q.map_get(_fold('c'), V.SITE_A_PLACE_ALIASES)}, c) END)[0]"
    )


def _fold(c: str) -> str:
    return f"replace(replace(lower({c}), '’', ''''), '`', '''')"


def with_breadcrumb(df: DataFrame) -> DataFrame:
    """Region and district from the links of the first list that names a region or has two places.

    Without such a list the district is the first short text that names a район.
    """
    regions = Q.in_list("lower(t)", V.SITE_A_REGIONS)
    crumbs = "transform(filter(els, x -> x.pos > c.pos AND x.pos <= c.last AND x.tag = 'a'), x -> x.text)"
    named = f"filter(transform({crumbs}, t -> {normalize_place_sql('t')}), t -> t IS NOT NULL)"
    lists = f"filter(transform(filter(els, c -> {tag_in(['nav', 'ol', 'ul'], 'c')}), c -> {named}), n -> size(n) >= 2 OR exists(n, t -> {regions}))"
    raion = f"{tag_in(['p', 'span', 'div'])} AND char_length(e.text) < 80 AND instr(lower(e.text), 'район') > 0"
    s1 = stage(df, {"_crumbs": f"try_element_at({lists}, 1)"})
    s2 = stage(
        s1,
        {
            "_crumb_reg_pos": f"array_position(transform(_crumbs, t -> {regions}), true)",
            "_raion": f"CASE WHEN _crumbs IS NULL THEN {first(raion)}.text END",
        },
    )
    return stage(
        s2,
        {
            "_crumb_region": "CASE WHEN _crumb_reg_pos > 0 THEN element_at(_crumbs, CAST(_crumb_reg_pos AS INT)) ELSE try_element_at(_crumbs, -2) END",
            "_crumb_district": (
                "CASE WHEN _crumbs IS NULL THEN _raion "
                "WHEN _crumb_reg_pos > 0 THEN CASE WHEN size(_crumbs) > _crumb_reg_pos THEN element_at(_crumbs, -1) END "
                "ELSE try_element_at(_crumbs, -1) END"
            ),
        },
    )


def page_location(els_pages: DataFrame) -> DataFrame:
    """Region and district that site A pages show outside their embedded state."""
    return with_breadcrumb(els_pages).select("page_id", F.col("_crumb_region").alias("region"), F.col("_crumb_district").alias("district"))


def extract_site_a(els_pages: DataFrame) -> DataFrame:
    """Whole site A records: embedded state first, then labelled attributes, then page fallbacks.

    Price and currency fall back as a pair; if region or district is missing
    from the state, a breadcrumb that names a place replaces both.
    """
    df = els_pages.withColumn("_as_of", F.to_date("fetched_at"))
    df = with_state_attributes(with_state(df))
    df = with_labelled_attributes(df)
    df = _page_fallback_cols(df)
    df = with_published(df, "_as_of")
    df = with_description(df)
    df = with_breadcrumb(df)
    df = stage(
        df,
        {
            "_region_st": normalize_place_sql("_ad.location.region.name"),
            "_district_st": normalize_place_sql("coalesce(nullif(_ad.location.district.name, ''), _ad.location.city.name)"),
            "_state_price": STATE_PRICE,
            "_state_currency": STATE_CURRENCY,
            "_state_description": f"nullif({strip('_ad.description')}, '')",
        },
    )
    loc_missing = F.col("_region_st").isNull() | F.col("_district_st").isNull()
    crumbs_found = F.col("_crumb_region").isNotNull() | F.col("_crumb_district").isNotNull()
    use_crumb = loc_missing & crumbs_found
    state_priced = F.col("_state_price").isNotNull()
    fields = {f: F.coalesce(F.col(f"_st_{f}"), F.col(f"_lb_{f}")) for f in STATE_FIELDS}
    fields["seller_type"] = F.coalesce(fields["seller_type"], F.col("_page_seller"))
    cols = {
        "listing_id": F.coalesce(F.expr("_ad.id"), site_a_url_id(F.col("url"))),
        "source": F.lit(SITE_A),
        **fields,
        "region": F.when(use_crumb, F.coalesce("_crumb_region", "_region_st")).otherwise(F.col("_region_st")),
        "district": F.when(use_crumb, F.coalesce("_crumb_district", "_district_st")).otherwise(F.col("_district_st")),
        "amenities": F.col("_page_amenities"),
        "nearby": F.col("_page_nearby"),
        "negotiable": F.col("_negotiable"),
        "price": F.when(state_priced, F.col("_state_price")).otherwise(F.col("_page_price")),
        "currency": F.when(state_priced, F.col("_state_currency")).otherwise(F.col("_page_currency")),
        "published_date": F.col("_published"),
        "description": F.coalesce(F.col("_state_description"), F.col("_page_description")),
        "date_scraped": F.date_format("_as_of", "yyyy-MM-dd"),
        "url": F.col("url"),
    }
    return df.select("page_id", *[cols[c].cast(S.LOG_SCHEMA[c].dataType).alias(c) for c in S.RAW_COLUMNS])


# ---- site B ---------------------------------------------------------------------------

LD_BLOCK = (
    "e.tag = 'script' AND " + attr("type") + " = 'application/ld+json' "
    "AND json_object_keys(e.raw) IS NOT NULL AND get_json_object(e.raw, '$[''@type'']') = 'RealEstateListing'"
)


def with_json_ld(df: DataFrame) -> DataFrame:
    """Adds `_ld`: the first JSON-LD object whose @type is exactly RealEstateListing."""
    s = stage(df, {"_ld_raw": first(LD_BLOCK) + ".raw"})
    return stage(s, {"_ld": f"from_json(_ld_raw, {Q.q(JSON_LD_SCHEMA)})"})


def iso_date_sql(x: str) -> str:
    d = f"try_to_date(regexp_extract({x}, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), 'yyyy-MM-dd')"
    return f"date_format({d}, 'dd/MM/yyyy')"


def posted_on_sql(x: str) -> str:
    """Date of a site B posting: the ISO date it starts with, else day, Uzbek month name and year."""
    iso = f"try_to_date(regexp_extract({x}, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), 'yyyy-MM-dd')"
    pattern = Q.q(f"(?i)([0-9]{{1,2}})\\s+({'|'.join(V.SITE_B_MONTHS)})\\s+([0-9]{{4}})")
    day, word, year = (f"regexp_extract({x}, {pattern}, {i})" for i in (1, 2, 3))
    month = Q.map_get(f"lower({word})", {k: f"{v:02d}" for k, v in V.SITE_B_MONTHS.items()})
    return f"coalesce({iso}, try_to_date(concat({year}, '-', {month}, '-', lpad({day}, 2, '0')), 'yyyy-MM-dd'))"


def page_published_date(els_pages: DataFrame) -> DataFrame:
    """Publication date of the detail pages of both sites, relative dates counted from the UTC day of the fetch."""
    from kvartal.operators.logs import published_on_expr

    fetched = F.to_date(F.to_utc_timestamp("fetched_at", F.current_timezone()))
    a = with_published(els_pages.filter(F.col("source") == SITE_A).withColumn("_as_of", fetched), "_as_of")
    b = with_json_ld(els_pages.filter(F.col("source") == SITE_B))
    return a.select("page_id", "source", published_on_expr(F.col("_pub_raw"), F.col("_as_of")).alias("published_on")).unionByName(
        b.select("page_id", "source", F.expr(posted_on_sql("_ld.datePosted")).alias("published_on"))
    )


def json_ld_fields(els_pages: DataFrame) -> DataFrame:
    """Description, posting date, offer price and currency, raw region and locality of site B pages."""
    ld = with_json_ld(els_pages).filter(F.col("_ld").isNotNull())
    return ld.select(
        "page_id",
        F.expr("nullif(_ld.description, '')").alias("description"),
        F.expr(iso_date_sql("_ld.datePosted")).alias("published_date"),
        F.expr(site_b_number("_ld.offers.price")).alias("price"),
        F.expr("_ld.offers.priceCurrency").alias("currency"),
        F.expr("_ld.address.addressRegion").alias("region_raw"),
        F.expr("_ld.address.addressLocality").alias("locality_raw"),
    )


FLEX_DIV = "d.tag = 'div' AND exists(split(coalesce(try_element_at(d.attrs, 'class'), ''), '\\\\s+'), t -> t RLIKE '\\\\bflex\\\\b')"


def with_facts(df: DataFrame) -> DataFrame:
    """Adds `_facts`: (label, value) of every div.flex row, the last duplicate label winning."""
    p = "try_element_at(filter(els, x -> x.pos > d.pos AND x.pos <= d.last AND x.tag = 'p'), 1).text_sp"
    span = "try_element_at(filter(els, x -> x.pos > d.pos AND x.pos <= d.last AND x.tag = 'span'), 1).text_sp"
    s1 = stage(df, {"_fact_raw": f"transform(filter(els, d -> {FLEX_DIV}), d -> named_struct('p', {p}, 'v', {span}))"})
    no_colon = strip("replace(r.p, ':', '')")
    label = strip(f"regexp_replace({no_colon}, {Q.q('(?U)\\s*\\(m²\\)\\s*')}, '')")
    s2 = stage(
        s1,
        {
            "_fact_all": (
                f"filter(transform(_fact_raw, r -> named_struct('label', {label}, 'value', r.v)), "
                "r -> r.label IS NOT NULL AND r.label != '' AND r.value IS NOT NULL AND r.value != '')"
            )
        },
    )
    return stage(s2, {"_facts": last_per_key_sql("_fact_all", "label")})


def fact_rows(els_pages: DataFrame) -> DataFrame:
    """One row per (page, fact label) of site B pages."""
    return with_facts(els_pages).select("page_id", F.explode("_facts").alias("r")).select(
        "page_id", F.col("r.label").alias("label"), F.col("r.value").alias("value")
    )


FACT_FIELDS = ["total_area_m2", "total_floors", "floor", "rooms", "renovation", "building_type"]


def with_fact_attributes(df: DataFrame, prefix: str = "_fa_") -> DataFrame:
    raw = {}
    for field in FACT_FIELDS:
        label = _labels_for(field, V.SITE_B_LABELS)[0]
        raw[f"{prefix}raw_{field}"] = strip(f"try_element_at(filter(_facts, r -> r.label = {Q.q(label)}), 1).value")
    s = stage(df, raw)
    typed = {}
    for field in FACT_FIELDS:
        v = f"{prefix}raw_{field}"
        if field == "total_area_m2":
            e = site_b_number(v)
        elif field in ("total_floors", "floor", "rooms"):
            e = first_int(v)
        else:
            e = f"coalesce({Q.map_get(f'lower({v})', V.SITE_B_TRANSLATIONS[field])}, {v})"
        typed[f"{prefix}{field}"] = f"CAST(CASE WHEN {v} IS NOT NULL THEN {e} END AS {S.LOG_SCHEMA[field].dataType.simpleString()})"
    return stage(s, typed)


def fact_attributes(els_pages: DataFrame) -> DataFrame:
    """Typed site B facts per page, with the apartment flag (area and floor both present)."""
    f = with_fact_attributes(with_facts(els_pages))
    typed = f.select("page_id", *[F.col(f"_fa_{k}").alias(k) for k in FACT_FIELDS])
    return typed.withColumn("apartment", F.col("total_area_m2").isNotNull() & F.col("floor").isNotNull())


def with_site_b_list(df: DataFrame, name: str, heading: str, rule_list) -> DataFrame:
    """Items of the nearest of 4 ancestors of the heading text node that holds more than it."""
    s1 = stage(df, {f"_{name}_h": first(f"e.tag = '#text' AND e.text = {Q.q(heading)}") + ".parent"})
    levels = {}
    prev = f"_{name}_h"
    for k in range(4):
        levels[f"_{name}_l{k}"] = f"CASE WHEN {prev} >= 0 THEN {node_at(prev)} END"
        prev = f"_{name}_l{k}.parent"
    s2 = s1
    for n, e in levels.items():
        s2 = stage(s2, {n: e})
    conds = [
        (f"_{name}_l{k}.text_sp", f"instr(_{name}_l{k}.text_sp, {Q.q(heading)}) > 0 AND char_length(_{name}_l{k}.text_sp) > {len(heading)}")
        for k in range(4)
    ]
    pick = "CASE " + " ".join(f"WHEN {c} THEN {t}" for t, c in conds) + " END"
    s3 = stage(s2, {f"_{name}_text": pick})
    t = f"_{name}_text"
    raw = f"overlay({t} PLACING '' FROM instr({t}, {Q.q(heading)}) FOR {len(heading)})"
    items = f"filter(transform(split({raw}, ','), t -> regexp_replace(t, '^[ ,]+|[ ,]+$', '')), t -> t != '')"
    s4 = stage(s3, {f"_{name}_tags": rule_tags_sql(items, rule_list)})
    tags = f"_{name}_tags"
    return stage(s4, {f"_{name}": f"CASE WHEN {t} IS NOT NULL AND size({tags}) > 0 THEN array_join({tags}, ', ') END"})


SITE_B_PRICE = "(?iU)[\\d\\s]+(?:sh\\.b|so'm|сум|USD|UZS)"


def site_b_place_sql(x: str, mapping: dict) -> str:
    cleaned = strip(Q.collapse_ws(x))
    return f"CASE WHEN nullif({x}, '') IS NULL THEN NULL ELSE coalesce({Q.map_get(f'lower({cleaned})', mapping)}, {cleaned}) END"


def extract_site_b(els_pages: DataFrame, apartments_only: bool = True) -> DataFrame:
    """Whole site B records: JSON-LD, fact rows, tag lists, visible price, meta description."""
    df = els_pages.withColumn("_as_of", F.to_date("fetched_at"))
    df = with_fact_attributes(with_facts(with_json_ld(df)))
    df = with_site_b_list(df, "amen", V.SITE_B_AMENITY_HEADING, V.SITE_B_AMENITY_RULES)
    df = with_site_b_list(df, "near", V.SITE_B_NEARBY_HEADING, V.SITE_B_NEARBY_RULES)
    price_cond = f"{tag_in(['h1', 'h2', 'h3', 'p', 'span', 'div'])} AND char_length(e.text_sp) < 80 AND e.text_sp RLIKE {Q.q(SITE_B_PRICE)}"
    df = stage(
        df,
        {
            "_bprice_text": first(price_cond) + ".text_sp",
            "_meta_desc": attr("content", first(f"e.tag = 'meta' AND {attr('name')} = 'description'")),
            "_ld_price": site_b_number("_ld.offers.price"),
        },
    )
    low = "lower(_bprice_text)"
    page_cur = f"CASE WHEN _bprice_text IS NULL THEN NULL WHEN instr({low}, 'so''m') > 0 OR instr({low}, 'сум') > 0 THEN 'UZS' ELSE 'USD' END"
    offer = "_ld.offers IS NOT NULL AND _ld_price IS NOT NULL"
    cols = {
        "listing_id": site_b_url_id(F.col("url")),
        "source": F.lit(SITE_B),
        **{f: F.col(f"_fa_{f}") for f in FACT_FIELDS},
        "region": F.expr(site_b_place_sql("_ld.address.addressRegion", V.SITE_B_REGIONS)),
        "district": F.expr(site_b_place_sql("_ld.address.addressLocality", V.SITE_B_DISTRICTS)),
        "amenities": F.col("_amen"),
        "nearby": F.col("_near"),
        "price": F.expr(f"CASE WHEN {offer} THEN _ld_price ELSE {site_b_number('_bprice_text')} END"),
        "currency": F.expr(f"CASE WHEN {offer} THEN coalesce(_ld.offers.priceCurrency, {page_cur}) ELSE {page_cur} END"),
        "published_date": F.date_format(F.expr(posted_on_sql("_ld.datePosted")), "dd/MM/yyyy"),
        "description": F.expr("coalesce(nullif(_ld.description, ''), _meta_desc)"),
        "date_scraped": F.date_format("_as_of", "yyyy-MM-dd"),
        "url": F.col("url"),
    }
    out = df.select(
        "page_id", *[(cols[c] if c in cols else F.lit(None)).cast(S.LOG_SCHEMA[c].dataType).alias(c) for c in S.RAW_COLUMNS]
    )
    if apartments_only:
        # Spark moves a filter below the lookups and so repeats them per element, but not below row numbers that it reads.
        numbered = out.withColumn("_row", F.monotonically_increasing_id())
        out = numbered.filter(F.col("total_area_m2").isNotNull() & F.col("floor").isNotNull() & (F.col("_row") >= 0)).drop("_row")
    return out


# ---- index pages -------------------------------------------------------------------------


def page_links(index_pages: DataFrame) -> DataFrame:
    """The `links` of each index page: `a_pos` and `href` of every a element with an href, in document order."""
    linked = "filter(els, e -> e.tag = 'a' AND try_element_at(e.attrs, 'href') IS NOT NULL)"
    links = f"transform({linked}, a -> named_struct('a_pos', a.pos, 'href', a.attrs['href']))"
    return index_pages.select("run_id", "source", "page_no", "page_id", F.expr(links).alias("links"))


def resolve_site_b(href):
    """urljoin against the site B base for absolute, root-relative and relative links."""
    host = SITE_B_BASE.rstrip("/")
    return (
        F.when(href.rlike("^[a-zA-Z][a-zA-Z0-9+.-]*:"), href)
        .when(href.startswith("//"), F.concat(F.lit("https:"), href))
        .when(href.startswith("/"), F.concat(F.lit(host), href))
        .otherwise(F.concat(F.lit(SITE_B_BASE), href))
    )

