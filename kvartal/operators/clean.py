"""Cleaning operators: each takes a listing DataFrame and returns one.

Row order does not exist in Spark, so "first" always means lowest ingest_seq.
Keep-first steps are aggregations (min_by) rather than windows: Spark combines
them map-side, so a listing that fills a third of the log never lands in one
task as a third of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvartal import schemas as S
from kvartal.functions import vocab as V
from kvartal.functions import sqltext as Q
from kvartal.functions.text import _CASED, round_half_even
from kvartal.operators.stats import exact_quantiles

USD_RATE = 12700
RENT_MAX_PRICE = 2000
SALE_MIN_PRICE = 10000
MAX_PRICE_PER_SQR = 50000
ROOMS_BELOW = 7
FLOORS_BELOW = 100
AREA_K = 1.5
AREA_MIN = 10.0
AREA_MAX = 400.0
AS_OF_YEAR = 2026
OLDEST_YEAR = 1900


def keep_first(
    df: DataFrame, keys: Sequence[str], order: str = "ingest_seq", keep: Column | None = None, columns: Sequence[str] | None = None
) -> DataFrame:
    """One row per key (nulls form one group): the row with the lowest `order`, or its `columns`.

    A partial min_by aggregate runs before the shuffle, so hot keys are reduced
    to one row per map task before they move. With `keep`, only rows where it
    holds compete (the others get a null order, which min_by never picks), and
    keys with no such row disappear: a filter applied inside the aggregate, so
    it is evaluated once and never pushed below expensive projections.
    """
    packed = F.struct(*[F.col(Q.ident(c)) for c in columns or df.columns])
    place = F.col(Q.ident(order))
    agg = F.min_by(packed, place if keep is None else F.when(keep, place))
    out = df.groupBy(*keys).agg(agg.alias("_first"))
    if keep is not None:
        out = out.filter(F.col("_first").isNotNull())
    return out.select("_first.*")


def drop_exact_duplicates(df: DataFrame, ignore: Sequence[str] = ("ingest_seq",)) -> DataFrame:
    """One row per identical record (nulls equal), the earliest by ingest_seq."""
    keys = [c for c in df.columns if c not in ignore]
    return keep_first(df, keys)


def drop_missing_price(df: DataFrame) -> DataFrame:
    """Drop rows without a price."""
    return df.filter(F.col("price").isNotNull())


def price_usd_expr(rate: float = USD_RATE) -> Column:
    return F.when(
        F.col("currency") == "UZS", round_half_even(F.col("price") / F.lit(float(rate)), 1)
    ).otherwise(F.col("price"))


def price_in_usd(df: DataFrame, rate: float = USD_RATE) -> DataFrame:
    """UZS prices divided by the rate to one decimal; any other currency copied."""
    return df.withColumn("price_usd", price_usd_expr(rate))


LOWER_TEXT = {"_desc_lc": "lower(coalesce(description, ''))", "_url_lc": "lower(coalesce(url, ''))"}


def with_lower_text(df: DataFrame) -> DataFrame:
    """Adds the lower-cased description and URL once, for the keyword rules to share."""
    return df.withColumns({k: F.expr(v) for k, v in LOWER_TEXT.items()})


def intent_score_exprs(
    rent_words: Sequence[str] = V.RENT_WORDS,
    sale_words: Sequence[str] = V.SALE_WORDS,
    lowered: bool = False,
) -> tuple[Column, Column]:
    """3 per keyword in the description plus 1 per keyword in the URL (lower-cased, null as empty).

    With `lowered`, the expressions read `_desc_lc` and `_url_lc` from `with_lower_text`.
    """
    desc = "_desc_lc" if lowered else LOWER_TEXT["_desc_lc"]
    url = "_url_lc" if lowered else LOWER_TEXT["_url_lc"]
    rent = f"({Q.count_contains(desc, rent_words)} * 3 + {Q.count_contains(url, rent_words)})"
    sale = f"({Q.count_contains(desc, sale_words)} * 3 + {Q.count_contains(url, sale_words)})"
    return F.expr(rent), F.expr(sale)


def intent_scores(df: DataFrame) -> DataFrame:
    rent, sale = intent_score_exprs()
    return df.withColumns({"rent_score": rent, "sale_score": sale})


def listing_type_expr(
    rent_score: Column,
    sale_score: Column,
    rent_max: float = RENT_MAX_PRICE,
    sale_min: float = SALE_MIN_PRICE,
) -> Column:
    """'Sale' from sale_min up, or from rent_max up when sale words win; else 'Rent'."""
    p = F.col("price_usd")
    is_sale = (p >= F.lit(sale_min)) | ((p >= F.lit(rent_max)) & (sale_score > rent_score))
    return F.when(is_sale, F.lit("Sale")).otherwise(F.lit("Rent"))


def classify_listing_type(df: DataFrame) -> DataFrame:
    """Adds listing_type; the texts are lower-cased once and the helper columns dropped."""
    rent, sale = intent_score_exprs(lowered=True)
    typed = with_lower_text(df).withColumn("listing_type", listing_type_expr(rent, sale))
    return typed.drop(*LOWER_TEXT)


def price_per_sqm(df: DataFrame) -> DataFrame:
    """Price_usd per m2 to 2 decimals, for sales with a positive area."""
    ok = (F.col("listing_type") == "Sale") & (F.col("total_area_m2") > 0)
    return df.withColumn(
        "price_per_sqr", F.when(ok, round_half_even(F.col("price_usd") / F.col("total_area_m2"), 2))
    )


def within_price_cap(cap: float = MAX_PRICE_PER_SQR) -> Column:
    """True unless a sale is above the per-m2 cap; rows without a value survive."""
    bad = (F.col("listing_type") == "Sale") & (F.col("price_per_sqr") > F.lit(float(cap)))
    return ~F.coalesce(bad, F.lit(False))


def drop_price_outliers(df: DataFrame, cap: float = MAX_PRICE_PER_SQR) -> DataFrame:
    """Drop sales above the per-m2 cap; rows without a value survive."""
    return df.filter(within_price_cap(cap))


def dedupe_within_cap(df: DataFrame, cap: float = MAX_PRICE_PER_SQR, columns: Sequence[str] | None = None) -> DataFrame:
    """Price cap and keep-first in one aggregate: the earliest row per listing_id among rows within the cap."""
    return keep_first(df, ["listing_id"], keep=within_price_cap(cap), columns=columns)


def dedupe_by_id(df: DataFrame) -> DataFrame:
    """Earliest row per listing_id; null ids share one group."""
    return keep_first(df, ["listing_id"])


def clean_housing_type_sql(x: str) -> str:
    """Case-sensitive whitelist; anything else becomes null."""
    return Q.map_get(x, V.HOUSING_TYPES)


def clean_housing_type_expr(x: str = "housing_type") -> Column:
    return F.expr(clean_housing_type_sql(x))


def clean_housing_type(df: DataFrame) -> DataFrame:
    return df.withColumn("housing_type", clean_housing_type_expr("housing_type"))


def title_case_sql(x: str) -> str:
    """Upper-case the first letter of every run of cased letters, lower-case the rest.

    "qo'qon" gives "Qo'Qon" and "ab-cd" gives "Ab-Cd", where Spark's initcap
    only starts a word after white space.
    """
    runs = f"regexp_extract_all(lower({x}), {Q.q(f'([{_CASED}]+|[^{_CASED}]+)')}, 1)"
    cap = (
        f"CASE WHEN r RLIKE {Q.q(f'^[{_CASED}]')} "
        "THEN concat(upper(substring(r, 1, 1)), substring(r, 2)) ELSE r END"
    )
    return f"array_join(transform({runs}, r -> {cap}), '')"


def transliterate_sql(x: str, mapping: dict[str, str]) -> str:
    """Multi-letter and deleting replacements first, then one translate for the rest."""
    out = x
    src, dst = [], []
    for a, b in mapping.items():
        if len(b) == 1:
            src.append(a)
            dst.append(b)
        else:
            out = f"replace({out}, {Q.q(a)}, {Q.q(b)})"
    return f"translate({out}, {Q.q(''.join(src))}, {Q.q(''.join(dst))})"


def clean_district_sql(x: str) -> str:
    """Overrides, generic words removed, Cyrillic transliterated, title case."""
    value = Q.strip_ws(x)
    key = f"lower({value})"
    stem = key
    for word in V.DISTRICT_REMOVALS:
        stem = f"replace({stem}, {Q.q(word)}, '')"
    stem = Q.strip_ws(Q.collapse_ws(transliterate_sql(stem, V.CYRILLIC_TO_LATIN)))
    return (
        f"CASE WHEN {value} = '' OR instr({key}, 'css') > 0 THEN NULL "
        f"ELSE coalesce({Q.map_get(key, V.DISTRICT_OVERRIDES)}, {title_case_sql(stem)}) END"
    )


def clean_district_expr(x: str = "district") -> Column:
    return F.expr(clean_district_sql(x))


def clean_district(df: DataFrame) -> DataFrame:
    return df.withColumn("district", clean_district_expr("district"))


def drop_sparse_columns(df: DataFrame) -> DataFrame:
    """The two mostly-empty area columns."""
    return df.drop("living_area_m2", "kitchen_area_m2")


def filter_rooms(df: DataFrame, below: int = ROOMS_BELOW) -> DataFrame:
    """Keep fewer than `below` rooms; null rooms are dropped, 0 is kept."""
    return df.filter(F.col("rooms") < below)


def area_fence(df: DataFrame, k: float = AREA_K, minimum: float = AREA_MIN) -> dict[str, float | None]:
    """The exact interpolated quartiles of total area and the fences; all None if no area is known."""
    q1, q3 = exact_quantiles(df, "total_area_m2", [0.25, 0.75])
    if q1 is None:
        return dict.fromkeys(["q1", "q3", "iqr", "lower", "upper", "applied_lower"])
    lower, upper = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
    return {"q1": q1, "q3": q3, "iqr": q3 - q1, "lower": lower, "upper": upper, "applied_lower": max(lower, minimum)}


def area_bounds(df: DataFrame, k: float = AREA_K, minimum: float = AREA_MIN) -> DataFrame:
    """One-row table of `area_fence`."""
    fence = area_fence(df, k, minimum)
    return df.sparkSession.range(1).select(*[F.lit(v).cast("double").alias(name) for name, v in fence.items()])


def within_area(lower: float | None, maximum: float = AREA_MAX) -> Column:
    """Whether the area is known and between the bounds."""
    a = F.col("total_area_m2")
    return F.coalesce((a >= F.lit(lower)) & (a <= F.lit(float(maximum))), F.lit(False))


def filter_area(
    df: DataFrame, k: float = AREA_K, minimum: float = AREA_MIN, maximum: float = AREA_MAX
) -> DataFrame:
    """Drop null areas, then keep max(q1 - k*IQR, minimum) <= area <= maximum.

    The quartiles are computed at once, over the same rows, so `df` should be cheap to read.
    """
    lower = area_fence(df, k, minimum)["applied_lower"]
    return df.filter(F.col("total_area_m2").between(lower, float(maximum)))


def filter_floors(df: DataFrame, below: int = FLOORS_BELOW) -> DataFrame:
    """Floor and total_floors both under `below`; nulls dropped."""
    return df.filter((F.col("floor") < below) & (F.col("total_floors") < below))


def category_sql(x: str, rule_list, strip_dots: bool = False) -> str:
    """Ordered substring rules on the lower-cased, trimmed value; 'css' debris is null."""
    v = Q.strip_ws(f"lower({x})")
    if strip_dots:
        v = f"replace({v}, '.', '')"
    return f"CASE WHEN instr({v}, 'css') > 0 THEN NULL ELSE {Q.rules(v, rule_list)} END"


def clean_category_sql(column: str, x: str) -> str:
    if column == "housing_type":
        return clean_housing_type_sql(x)
    return category_sql(x, V.CATEGORY_RULES[column], strip_dots=column == "bathroom")


def clean_category_expr(column: str, x: str | None = None) -> Column:
    return F.expr(clean_category_sql(column, x or column))


def clean_categories(df: DataFrame) -> DataFrame:
    """Building type, layout, bathroom and renovation classes."""
    return df.withColumns({c: clean_category_expr(c) for c in ["building_type", "layout", "bathroom", "renovation"]})


def building_age(df: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Age in years, null for years before 1900 or after the as-of year."""
    y = F.col("build_year").cast("int")
    ok = (y >= OLDEST_YEAR) & (y <= as_of_year)
    return df.withColumns({"build_year": y, "age": F.when(ok, F.lit(as_of_year) - y)})


def metro_mention_expr() -> Column:
    desc = "lower(coalesce(description, ''))"
    url = "lower(coalesce(url, ''))"
    return F.expr(f"CAST({Q.any_contains(desc, V.METRO_WORDS)} OR {Q.any_contains(url, V.METRO_WORDS)} AS INT)")


def metro_mention(df: DataFrame) -> DataFrame:
    """1 when description or URL mentions the metro, in any case."""
    return df.withColumn("near_metro_mentioned", metro_mention_expr())


def tag_items_sql(x: str, allowed: Sequence[str] | None = None) -> str:
    """Comma-split, trimmed items with metro spellings aliased; null gives []."""
    items = f"transform(split({x}, ','), t -> {Q.strip_ws('t')})"
    items = f"transform({items}, t -> coalesce({Q.map_get('lower(t)', V.METRO_ALIASES)}, t))"
    if allowed is not None:
        items = f"filter({items}, t -> {Q.in_list('t', allowed)})"
    return f"CASE WHEN {x} IS NULL THEN array() ELSE {items} END"


def multi_hot_exprs(items: str, prefix: str, tags: Sequence[str]) -> dict[str, Column]:
    """One 0/1 column per tag, named prefix_lower_snake, from an item-array column."""
    return {S.flag_name(prefix, t): F.expr(f"CAST(array_contains({items}, {Q.q(t)}) AS INT)") for t in tags}


def tag_flags(df: DataFrame) -> DataFrame:
    """Amenity and nearby flags, for the lists that `df` has; each list is split once, then probed per tag."""
    kinds = {"amenities": ("amenity", S.AMENITY_TAGS, None), "nearby": ("nearby", S.NEARBY_TAGS, S.NEARBY_WHITELIST)}
    items, flags = {}, {}
    for column in [c for c in kinds if c in df.columns]:
        prefix, tags, allowed = kinds[column]
        items[f"_{column}_items"] = F.expr(tag_items_sql(column, allowed))
        flags |= multi_hot_exprs(f"_{column}_items", prefix, tags)
    return df.withColumns(items).withColumns(flags).drop(*items)


def analysis_view(df: DataFrame) -> DataFrame:
    """The 51-column analysis projection."""
    return df.select(*S.ANALYSIS_COLUMNS)


def warehouse_view(df: DataFrame) -> DataFrame:
    """The 50-column warehouse projection, with description, without price."""
    return df.select(*S.WAREHOUSE_COLUMNS)
