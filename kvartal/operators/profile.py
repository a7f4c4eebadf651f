"""Profiling and data-quality jobs over the raw log or any cleaning stage.

Each profile is one aggregate (map-side combined), then an unpivot of the
one-row or per-group result, so the cost is one scan plus a small shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kvartal.operators.clean import intent_score_exprs
from kvartal.operators.numbering import consecutive_ids
from kvartal.operators.stats import group_quantiles, histogram


def _is_missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_profile(df: DataFrame) -> DataFrame:
    """Per column: position, type name, rows, nulls (NaN counts) and null percentage."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(_is_missing(df, c)).alias(f"_n{i}") for i, c in enumerate(cols)
    ]
    one = df.agg(*aggs)
    meta = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.col(f"_n{i}").alias("nulls"),
        )
        for i, c in enumerate(cols)
    ]
    long = one.select(F.col("_rows").alias("rows"), F.explode(F.array(*meta)).alias("m"))
    return long.select(
        "m.column_name",
        F.col("m.position").cast("int").alias("position"),
        "m.data_type",
        F.col("rows").cast("long"),
        F.col("m.nulls").cast("long").alias("nulls"),
        (F.lit(100.0) * F.col("m.nulls") / F.col("rows")).alias("null_pct"),
    )


def missing_profile_by_group(df: DataFrame, group_by: str) -> DataFrame:
    """Null percentage of every other column within each non-null value of `group_by`."""
    cols = [c for c in df.columns if c != group_by]
    g = df.filter(F.col(group_by).isNotNull()).groupBy(group_by).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(_is_missing(df, c)).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    meta = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(cols)]
    long = g.select(F.col(group_by).alias("group_value"), "_rows", F.explode(F.array(*meta)).alias("m"))
    return long.select(
        F.lit(group_by).alias("group_by"),
        F.col("group_value").cast("string"),
        "m.column_name",
        F.col("_rows").cast("long").alias("rows"),
        (F.lit(100.0) * F.col("m.nulls") / F.col("_rows")).alias("null_pct"),
    )


def duplicate_profile(df: DataFrame, keys: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """Rows, distinct keys, surplus rows and repeated keys for each key definition."""
    if keys is None:
        keys = {"record": [c for c in df.columns if c != "ingest_seq"], "listing_id": ["listing_id"]}
    parts = []
    for name, cols in keys.items():
        per_key = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
        parts.append(
            per_key.agg(
                F.sum("_c").alias("rows"),
                F.count(F.lit(1)).alias("distinct_keys"),
                F.count_if(F.col("_c") > 1).alias("repeated_keys"),
            ).select(
                F.lit(name).alias("key_name"),
                F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
                F.col("distinct_keys").cast("long"),
                (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_keys")).cast("long").alias("surplus_rows"),
                F.col("repeated_keys").cast("long"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_rows(df: DataFrame, key: str = "listing_id") -> DataFrame:
    """Every row whose key occurs more than once, with its group size (null is a key).

    Group sizes come from a map-side combined count joined back on the key
    (null-safe), not from a window, so a hot key is never one task's burden
    to count; the join itself is split by adaptive skew handling.
    """
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    sizes = sizes.withColumnRenamed(key, "_k")
    joined = df.join(sizes, df[key].eqNullSafe(sizes["_k"]), "inner")
    return joined.select(*df.columns, F.col("copies").cast("long"))


VALUE_COUNT_COLUMNS = [
    "seller_type",
    "housing_type",
    "region",
    "district",
    "building_type",
    "layout",
    "bathroom",
    "renovation",
    "currency",
    "source",
]


def value_counts(df: DataFrame, columns: Sequence[str] = VALUE_COUNT_COLUMNS, top: int | None = None) -> DataFrame:
    """Frequencies per column, most frequent first (ties by value); nulls dropped."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value"
    )
    g = long.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    # All values are numbered in one order by ranges, and each column's ranks start at its first number.
    placed = consecutive_ids(g, [F.col("column_name"), F.desc("count"), F.col("value")], 0, "_at")
    firsts = placed.groupBy("column_name").agg(F.min("_at").alias("_first"))
    out = placed.join(firsts, "column_name").withColumn("rank", (F.col("_at") - F.col("_first") + 1).cast("int"))
    if top is not None:
        out = out.filter(F.col("rank") <= top)
    return out.select("column_name", "value", F.col("count").cast("long"), "rank")


DESCRIBE_COLUMNS = [
    "rooms",
    "living_area_m2",
    "kitchen_area_m2",
    "total_area_m2",
    "floor",
    "total_floors",
    "build_year",
    "ceiling_height",
    "price",
]


def describe_numeric(df: DataFrame, columns: Sequence[str] = DESCRIBE_COLUMNS) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per column."""
    vals = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "v"
    )
    vals = vals.filter(F.col("v").isNotNull() & ~F.isnan("v"))
    g = vals.groupBy("column_name").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    q = group_quantiles(vals, ["column_name"], "v", {"q25": 0.25, "q50": 0.5, "q75": 0.75}).drop("n")
    return g.join(q, "column_name").select(
        "column_name",
        F.col("count").cast("long"),
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        "q25",
        "q50",
        "q75",
        "max",
    )


def iqr_fences(df: DataFrame, column: str = "total_area_m2", k: float = 1.5, minimum: float = 10.0, maximum: float = 400.0) -> DataFrame:
    """Quartiles, IQR, Tukey fences and the bounds the area filter applies."""
    q = group_quantiles(df, [], column, {"_q1": 0.25, "_q3": 0.75})
    q1, q3 = F.col("_q1"), F.col("_q3")
    return q.select(
        F.lit(column).alias("column_name"),
        q1.alias("q1"),
        q3.alias("q3"),
        (q3 - q1).alias("iqr"),
        (q1 - F.lit(k) * (q3 - q1)).alias("lower"),
        (q3 + F.lit(k) * (q3 - q1)).alias("upper"),
        F.greatest(q1 - F.lit(k) * (q3 - q1), F.lit(minimum)).alias("applied_lower"),
        F.lit(maximum).alias("applied_upper"),
    )


def log_histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width histogram of log10(x + 1) over non-null x > -1."""
    v = df.filter(F.col(column) > -1).select(F.log10(F.col(column) + 1).alias("_lv"))
    h = histogram(v, "_lv", bins)
    return h.select(F.lit(column).alias("column_name"), "bin", "lo", "hi", "count")


SUSPECT_PRICE_RULES = {
    "null_price": lambda: F.col("price").isNull(),
    "uzs": lambda: F.col("currency") == "UZS",
    "usd_3000_30000": lambda: (F.col("price_usd") > 3000) & (F.col("price_usd") < 30000),
    "usd_3000_5000": lambda: (F.col("price_usd") > 3000) & (F.col("price_usd") < 5000),
}
SUSPECT_CLEAN_RULES = {
    "area_over_125": lambda: F.col("total_area_m2") > 125,
    "floor_over_30": lambda: F.col("floor") > 30,
    "null_build_year": lambda: F.col("build_year").isNull(),
    "sale_over_500000": lambda: (F.col("listing_type") == "Sale") & (F.col("price_usd") > 500000),
}
SUSPECT_COLUMNS = ["ingest_seq", "listing_id", "price", "currency", "price_usd", "total_area_m2", "floor", "build_year"]


def suspect_rows(priced: DataFrame, clean: DataFrame) -> DataFrame:
    """Review slices: price rules over the priced rows, the others over the cleaned rows.

    Each side is scanned once: every row carries the array of rules it hits,
    which is exploded, instead of one filter pass per rule.
    """

    def tagged(df: DataFrame, rules) -> DataFrame:
        hits = F.array(*[F.when(F.coalesce(r(), F.lit(False)), F.lit(name)) for name, r in rules.items()])
        return df.select(F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("rule"), *SUSPECT_COLUMNS)

    return tagged(priced, SUSPECT_PRICE_RULES).unionByName(tagged(clean, SUSPECT_CLEAN_RULES))


def sample_rows(df: DataFrame, n: int = 20, mode: str = "head", seed: int = 42) -> DataFrame:
    """n rows for review: the first n by ingest_seq, or a seeded pseudo-random draw.

    The random draw orders rows by a hash of (seed, ingest_seq), so it depends
    only on the data and the seed, never on partitioning; top-n runs as a
    bounded per-partition heap before its merge.
    """
    if mode == "head":
        order = [F.col("ingest_seq")]
    elif mode == "random":
        order = [F.xxhash64(F.lit(seed), F.col("ingest_seq")), F.col("ingest_seq")]
    else:
        raise ValueError(f"unknown sample mode {mode!r}")
    return df.orderBy(*order).limit(n).withColumn("mode", F.lit(mode))


def classification_audit(priced: DataFrame) -> DataFrame:
    """Rows per listing type, rows hitting both keyword lists, rows hitting neither."""
    from kvartal.operators.clean import listing_type_expr

    rent, sale = intent_score_exprs()
    scored = priced.select(
        listing_type_expr(rent, sale).alias("listing_type"), rent.alias("_r"), sale.alias("_s")
    )
    return scored.groupBy("listing_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((F.col("_r") > 0) & (F.col("_s") > 0)).alias("both_hit"),
        F.count_if((F.col("_r") == 0) & (F.col("_s") == 0)).alias("no_hit"),
    )

