"""Composed cleaning jobs over the raw listing log.

`clean_listings` shuffles once, on listing_id (partial min_by aggregation), and
writes what remains; the area fence and all later steps read those rows. The
exact-duplicate pass is skipped there because keeping the first row per
listing_id after row-local filters already removes every exact copy;
`stage_audit` still counts it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from kvartal import schemas as S
from kvartal.operators import clean as C
from kvartal.plans.storage import materialize

TableFn = Callable[[DataFrame], DataFrame]

BASIC_STEPS: list[TableFn] = [
    C.drop_sparse_columns,
    C.drop_exact_duplicates,
    C.dedupe_by_id,
    C.drop_missing_price,
    C.price_in_usd,
    C.clean_housing_type,
    C.filter_rooms,
]


def basic_etl(log: DataFrame, steps: Sequence[TableFn] | None = None) -> DataFrame:
    """The short cleaning job: a fold of table functions over the log.

    Default: drop sparse columns, exact then id duplicates, null prices, USD,
    housing whitelist, fewer than seven rooms. Ids are deduplicated before null
    prices are dropped, so a listing whose first row has no price is lost.
    """
    df = log
    for step in steps or BASIC_STEPS:
        df = df.transform(step)
    return df


def counted_etl(log: DataFrame) -> tuple[DataFrame, list[tuple[str, Observation]]]:
    """basic_etl, observing the rows of the log and those that each step leaves.

    The counts are there once the table has been computed.
    """
    counts: list[tuple[str, Observation]] = []

    def counted(df: DataFrame, name: str) -> DataFrame:
        counts.append((name, Observation(name)))
        return df.observe(counts[-1][1], F.count(F.lit(1)).alias("rows"))

    df = counted(log, "log")
    for step in BASIC_STEPS:
        df = counted(df.transform(step), step.__name__)
    return df, counts


def basic_etl_table(log: DataFrame) -> DataFrame:
    """basic_etl, with the exact-duplicate pass folded into the id pass."""
    df = C.drop_sparse_columns(log)
    df = C.dedupe_by_id(df)
    df = C.drop_missing_price(df)
    df = C.price_in_usd(df)
    df = C.clean_housing_type(df)
    return C.filter_rooms(df)


def priced_rows(log: DataFrame, rate: float = C.USD_RATE, drop_exact: bool = True) -> DataFrame:
    """The log after exact-duplicate removal, the null-price drop and the USD step."""
    df = C.drop_exact_duplicates(log) if drop_exact else log
    return C.price_in_usd(C.drop_missing_price(df), rate)


def classified_rows(priced: DataFrame) -> DataFrame:
    """Priced rows with listing_type and price per m2, before the price cap."""
    return C.price_per_sqm(C.classify_listing_type(priced))


# Columns that the last steps derive, with what they need; all others keep their names.
MADE_FROM = {"age": "build_year", **dict.fromkeys(S.AMENITY_FLAGS, "amenities"), **dict.fromkeys(S.NEARBY_FLAGS, "nearby")}
FILTERED = ["rooms", "total_area_m2", "floor", "total_floors"]


def pre_area_rows(
    log: DataFrame, rate: float = C.USD_RATE, drop_exact: bool = False, columns: Sequence[str] | None = None
) -> DataFrame:
    """The rows the full cleaning job holds just before its area filter, or those of their `columns` it still needs.

    After the keep-first aggregate, housing type and district are handled in
    one projection. The metro flag is computed before it, so that descriptions
    only move if they are asked for.
    """
    df = C.metro_mention(classified_rows(priced_rows(C.drop_sparse_columns(log), rate, drop_exact)))
    if columns is not None:
        columns = list(dict.fromkeys([*FILTERED, *[MADE_FROM.get(c, c) for c in columns]]))
    df = C.dedupe_within_cap(df, columns=columns)
    cleaned = {"housing_type": C.clean_housing_type_expr, "district": C.clean_district_expr}
    return C.filter_rooms(df.withColumns({c: f(c) for c, f in cleaned.items() if c in df.columns}))


def finish_clean(df: DataFrame, as_of_year: int = C.AS_OF_YEAR) -> DataFrame:
    """Area and floor filters, then categories, age and tag flags, as far as `df` has their columns."""
    df = C.filter_floors(C.filter_area(df))
    categories = [c for c in ("building_type", "layout", "bathroom", "renovation") if c in df.columns]
    df = df.withColumns({c: C.clean_category_expr(c) for c in categories})
    if "build_year" in df.columns:
        df = C.building_age(df, as_of_year)
    return C.tag_flags(df)


def clean_listings(
    log: DataFrame, as_of_year: int = C.AS_OF_YEAR, rate: float = C.USD_RATE, columns: Sequence[str] | None = None
) -> DataFrame:
    """Full cleaning job: one row per surviving listing_id, all derived columns or only `columns`.

    All columns are those of the analysis and the warehouse view. Who needs a
    few should name them: the log is then read and shuffled for these alone.
    The deduplicated rows are written once, since the area filter needs their
    quartiles first and callers often read the result several times.
    """
    clean = finish_clean(materialize(pre_area_rows(log, rate, columns=columns), "deduplicated-listings"), as_of_year)
    return clean if columns is None else clean.select(*columns)


def analysis_table(log: DataFrame, as_of_year: int = C.AS_OF_YEAR) -> DataFrame:
    return C.analysis_view(clean_listings(log, as_of_year))


def warehouse_table(log: DataFrame, as_of_year: int = C.AS_OF_YEAR) -> DataFrame:
    return C.warehouse_view(clean_listings(log, as_of_year))


def sales(clean: DataFrame) -> DataFrame:
    """The sale segment."""
    return clean.filter(F.col("listing_type") == "Sale")


def rents(clean: DataFrame) -> DataFrame:
    """The rent segment."""
    return clean.filter(F.col("listing_type") == "Rent")


STAGES = [
    (1, "exact_duplicates"),
    (2, "null_price"),
    (3, "price_per_sqr_cap"),
    (4, "duplicate_listing_id"),
    (5, "rooms"),
    (6, "area"),
    (7, "floors"),
]


def stage_audit(log: DataFrame, rate: float = C.USD_RATE) -> DataFrame:
    """Rows before, removed and after each row-removing step of `clean_listings`.

    Steps 1-3 are tagged in one projection (exact copies found by a map-side
    combined min per record), and that narrow table of tags is written once;
    steps 4-7 then work on it alone. A single aggregate counts the tags.
    """
    firsts = log.groupBy(*S.RECORD_COLUMNS).agg(F.min("ingest_seq").alias("ingest_seq")).select(
        "ingest_seq", F.lit(True).alias("_kept1")
    )
    rent, sale = C.intent_score_exprs()
    priced = C.price_in_usd(log.join(firsts, "ingest_seq", "left"), rate)
    typed = priced.withColumn("listing_type", C.listing_type_expr(rent, sale))
    typed = C.price_per_sqm(typed)
    step = (
        F.when(F.col("_kept1").isNull(), 1)
        .when(F.col("price").isNull(), 2)
        .when(~C.within_price_cap(), 3)
    )
    tags = materialize(
        typed.select("ingest_seq", "listing_id", "rooms", "total_area_m2", "floor", "total_floors", step.alias("_step")),
        "stage_audit",
    )
    live = tags.filter(F.col("_step").isNull())
    firsts_by_id = live.groupBy("listing_id").agg(F.min("ingest_seq").alias("ingest_seq")).select(
        "ingest_seq", F.lit(True).alias("_first")
    )
    tags = tags.join(firsts_by_id, "ingest_seq", "left").withColumn(
        "_step",
        F.coalesce(
            F.col("_step"),
            F.when(F.col("_first").isNull(), 4).when(~F.coalesce(F.col("rooms") < C.ROOMS_BELOW, F.lit(False)), 5),
        ),
    )
    in_area = C.within_area(C.area_fence(tags.filter(F.col("_step").isNull()))["applied_lower"])
    floors_ok = F.coalesce((F.col("floor") < C.FLOORS_BELOW) & (F.col("total_floors") < C.FLOORS_BELOW), F.lit(False))
    tags = tags.withColumn("_step", F.coalesce(F.col("_step"), F.when(~in_area, 6).when(~floors_ok, 7).otherwise(8)))
    counts = tags.groupBy("_step").agg(F.count(F.lit(1)).alias("n"))
    spine = log.sparkSession.createDataFrame(STAGES, "step int, step_name string")
    total = log.agg(F.count(F.lit(1))).scalar()
    removed = spine.join(counts, spine.step == counts._step, "left").select(
        "step", "step_name", F.coalesce(F.col("n"), F.lit(0)).alias("removed")
    )
    # A running sum over the seven audit rows, not over listings.
    w = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    out = removed.select(
        "step",
        "step_name",
        (total - F.coalesce(F.sum("removed").over(w), F.lit(0))).alias("rows_before"),
        F.col("removed"),
    )
    return out.select(
        F.col("step").cast("int"),
        "step_name",
        F.col("rows_before").cast("long"),
        F.col("removed").cast("long"),
        (F.col("rows_before") - F.col("removed")).cast("long").alias("rows_after"),
    )
