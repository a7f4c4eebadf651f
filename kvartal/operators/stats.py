"""Statistics shared by the market and profiling jobs.

Exact quantiles come from `group_quantiles`: ranks are computed over
range-partitioned (group, value) counts, so no group is ever gathered in one
task, and the result interpolates linearly between order statistics exactly
like Spark's `percentile` (the pandas and NumPy default).
Box statistics and histograms need a second look at the values (whiskers,
bins); they join the small per-group result back to the values instead of
running a window over listing-level rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kvartal.plans.storage import materialize

WHISKER_K = 1.5


def quantiles(v: Column, probs: Sequence[float]) -> Column:
    """Exact quantiles as one aggregate; fine for bounded groups (see `group_quantiles`)."""
    return F.percentile(v, F.array(*[F.lit(float(p)) for p in probs]))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], accuracy: int = 10_000) -> list[float | None]:
    """Exact, linearly interpolated quantiles of one column as numbers; None for a column without values.

    A sketch brackets each quantile first. The second pass counts the values
    inside the brackets one by one and those between them as a whole, so only a
    few ten-thousandths of the distinct values ever leave their tasks.
    """
    v = df.select(F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
    margin = 2 / accuracy
    while True:
        edges = [max(0.0, p - margin) for p in sorted(probs)], [min(1.0, p + margin) for p in sorted(probs)]
        n, low, high = v.agg(F.count("v"), *[F.percentile_approx("v", e, accuracy) for e in edges]).first()
        if not n:
            return [None for _ in probs]
        inside = F.array_max(F.array(*[F.col("v").between(a, b) for a, b in zip(low, high, strict=True)]))
        passed = F.aggregate(F.array(*[(F.col("v") > b).cast("int") for b in high]), F.lit(0), lambda a, b: a + b)
        parts = v.groupBy(passed.alias("passed"), F.when(inside, F.col("v")).alias("inside"))
        rows = parts.agg(F.count("v").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).collect()
        ends: dict[int, float] = {}
        before = 0
        for r in sorted(rows, key=lambda r: r["low"]):
            ends |= {before: r["low"], before + r["n"] - 1: r["high"]}
            before += r["n"]
            # A value that repeats stands at all places from its first to its last.
            if r["low"] == r["high"]:
                ends |= {i: r["low"] for p in probs for i in places(p, n) if before - r["n"] <= i < before}
        if all(i in ends for p in probs for i in places(p, n)):
            return [interpolated(p * (n - 1), *[ends[i] for i in places(p, n)]) for p in probs]
        margin *= 4


def places(p: float, n: int) -> tuple[int, int]:
    """0-based places, among n sorted values, of the two values around a quantile."""
    return math.floor(p * (n - 1)), math.ceil(p * (n - 1))


def interpolated(at: float, low: float, high: float) -> float:
    lower, upper = math.floor(at), math.ceil(at)
    return low if lower == upper or low == high else (upper - at) * low + (at - lower) * high


def box_stats(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    k: float = WHISKER_K,
    value_alias: str | None = None,
) -> DataFrame:
    """n, q1, median, q3 and Tukey whiskers of `value` per group (non-null values).

    whisker_lo is the smallest value >= q1 - k*IQR, whisker_hi the largest
    value <= q3 + k*IQR. Groups are expected to be non-null.
    """
    groups = list(groups)
    vals = df.select(*groups, F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    q = group_quantiles(vals, groups, "_v", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    fences = q.select(
        *groups,
        (F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    whiskers = (
        vals.join(fences, groups)
        .groupBy(*groups)
        .agg(
            F.min(F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))).alias("whisker_lo"),
            F.max(F.when(F.col("_v") <= F.col("_hi"), F.col("_v"))).alias("whisker_hi"),
        )
    )
    return q.join(whiskers, groups).select(*groups, "n", "q1", "median", "q3", "whisker_lo", "whisker_hi")


def _edge(lo: Column, hi: Column, i: Column, bins: int) -> Column:
    step = (hi - lo) / F.lit(float(bins))
    return F.when(i >= F.lit(bins), hi).otherwise(lo + i.cast("double") * step)


def bin_index(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    """0-based equal-width bin of v in [lo, hi], the last bin closed on the right.

    Same rule as NumPy: a first guess from the scaled offset, then a correction
    against the exact bin edges lo + i * (hi - lo) / bins.
    """
    guess = F.floor((v - lo) * (F.lit(float(bins)) / (hi - lo))).cast("int")
    guess = F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1))
    down = v < _edge(lo, hi, guess, bins)
    up = (v >= _edge(lo, hi, guess + 1, bins)) & (guess != F.lit(bins - 1))
    return F.when(down, guess - 1).when(up, guess + 1).otherwise(guess)


def histogram(
    df: DataFrame,
    value: str,
    bins: int,
    groups: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Equal-width histogram of non-null `value` per group, every bin present.

    Bins run from the group's min to its max (a flat range is widened by 0.5
    each side); `bin` is 1-based, `lo`/`hi` are the bin edges. `extra_aggs`
    are computed over the same values and repeated on each bin row.
    """
    groups = list(groups)
    vals = df.select(*groups, F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    rng = vals.groupBy(*groups).agg(F.min("_v").alias("_min"), F.max("_v").alias("_max"), *extra_aggs)
    flat = F.col("_min") == F.col("_max")
    rng = rng.withColumns(
        {
            "_lo": F.when(flat, F.col("_min") - 0.5).otherwise(F.col("_min")),
            "_hi": F.when(flat, F.col("_max") + 0.5).otherwise(F.col("_max")),
        }
    )
    if groups:
        ranged = vals.join(rng.select(*groups, "_lo", "_hi"), groups)
    else:
        # One range for all values: two scalar subqueries, no join.
        ranged = vals.withColumns({"_lo": rng.select("_lo").scalar(), "_hi": rng.select("_hi").scalar()})
    counted = (
        ranged
        .select(*groups, (bin_index(F.col("_v"), F.col("_lo"), F.col("_hi"), bins) + 1).alias("bin"))
        .groupBy(*groups, "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    extra_names = [c for c in rng.columns if c not in set(groups) | {"_min", "_max", "_lo", "_hi"}]
    spine = rng.select(*groups, "_lo", "_hi", *extra_names, F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = spine.join(counted, [*groups, "bin"], "left")
    return out.select(
        *groups,
        F.col("bin").cast("int"),
        _edge(F.col("_lo"), F.col("_hi"), F.col("bin") - 1, bins).alias("lo"),
        _edge(F.col("_lo"), F.col("_hi"), F.col("bin"), bins).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        *extra_names,
    )


def share(n: Column, total: Column, digits: int) -> Column:
    from kvartal.functions.text import round_half_even

    return round_half_even(F.lit(100.0) * n / total, digits)


def group_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probs: dict[str, float],
    count_name: str = "n",
    times: str | None = None,
) -> DataFrame:
    """Exact, linearly interpolated quantiles of `value` per group, fully distributed.

    Returns the groups, the count of non-null values (`count_name`) and one
    column per entry of `probs`. With `times`, each row stands for that many
    equal ones. The value at 0-based rank r is found without
    gathering a group in one task:

    1. (group, value) pairs are counted map-side, so repeats collapse early;
    2. the pairs are range-partitioned by (group, value), which splits even a
       group holding a third of the data across many tasks;
    3. each partition runs a cumulative count per group (a window bounded by
       the partition), and adds the counts of the group in earlier partitions,
       taken from a per-(partition, group) total table;
    4. the two order statistics around p * (n - 1) are picked by rank range
       and interpolated as Spark's `percentile` does.
    """
    groups = list(groups)
    weight = F.lit(1) if times is None else F.col(times)
    vals = df.select(*groups, F.col(value).cast("double").alias("_v"), weight.alias("_w")).filter(F.col("_v").isNotNull())
    pairs = vals.groupBy(*groups, "_v").agg(F.sum("_w").alias("_c"))
    # Stored once: the range boundaries are sampled, so a second evaluation could place values differently.
    ranged = materialize(pairs.repartitionByRange(*groups, "_v").withColumn("_pid", F.spark_partition_id()), "ranked-values")
    within = Window.partitionBy("_pid", *groups).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_cum", F.sum("_c").over(within))
    totals = local.groupBy("_pid", *groups).agg(F.sum("_c").alias("_ptot"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid",
        *groups,
        F.coalesce(F.sum("_ptot").over(before), F.lit(0)).alias("_off"),
        F.sum("_ptot").over(Window.partitionBy(*groups)).alias("_n"),
    )
    offsets = offsets.select(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(["_pid", *groups])], "_off", "_n")
    cond = None
    for i, c in enumerate(["_pid", *groups]):
        e = local[c].eqNullSafe(F.col(f"_o{i}"))
        cond = e if cond is None else cond & e
    ranked = local.join(offsets, cond).select(
        *groups,
        "_v",
        "_n",
        (F.col("_off") + F.col("_cum") - F.col("_c")).alias("_first"),
        (F.col("_off") + F.col("_cum") - 1).alias("_last"),
    )
    aggs = [F.max("_n").alias(count_name)]
    for name, p in probs.items():
        pos = (F.col("_n") - 1) * F.lit(float(p))
        for side, r in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = (F.col("_first") <= r) & (r <= F.col("_last"))
            aggs.append(F.max(F.when(hit, F.col("_v"))).alias(f"_{name}_{side}"))
    picked = ranked.groupBy(*groups).agg(*aggs)
    out = [*groups, F.col(count_name).cast("long").alias(count_name)]
    for name, p in probs.items():
        pos = (F.col(count_name) - 1) * F.lit(float(p))
        lo, hi = F.floor(pos), F.ceil(pos)
        v_lo, v_hi = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        interp = F.when(lo == hi, v_lo).otherwise((hi - pos) * v_lo + (pos - lo) * v_hi)
        out.append(interp.alias(name))
    return picked.select(*out)
