"""Column expressions shared by the cleaning, profiling and extraction jobs.

All of them are native Spark expressions, so they stay inside whole-stage
code generation or, for the array forms, inside the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace sees it: Unicode White_Space plus the
# four ASCII information separators. Spark's own trim only removes spaces.
WS_CLASS = r"[\s\x{1c}-\x{1f}]"
_EDGE_WS = rf"(?U)^{WS_CLASS}+|{WS_CLASS}+$"
_ANY_WS = rf"(?U){WS_CLASS}+"
# Letters that have case; a run of them is one word for title casing.
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space, including no-break spaces."""
    return F.regexp_replace(col_of(c), _EDGE_WS, "")


def collapse_ws(c: str | Column) -> Column:
    """Replace every run of white space by one ordinary space."""
    return F.regexp_replace(col_of(c), _ANY_WS, " ")


def title_case(c: str | Column) -> Column:
    """Upper-case the first letter of every run of cased letters, lower-case the rest.

    "qo'qon" gives "Qo'Qon" and "ab-cd" gives "Ab-Cd", where Spark's initcap
    only starts a word after a space.
    """
    runs = F.regexp_extract_all(F.lower(col_of(c)), F.lit(f"([{_CASED}]+|[^{_CASED}]+)"), 1)
    cap = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(f"^[{_CASED}]"), F.concat(F.upper(F.substring(r, 1, 1)), F.substring(r, 2, 1 << 30))
        ).otherwise(r),
    )
    return F.when(col_of(c).isNotNull(), F.array_join(cap, ""))


def round_half_even(c: str | Column, digits: int) -> Column:
    """Scale, round half to even, scale back: the rounding of NumPy and pandas."""
    scale = float(10**digits)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


def contains_any(c: str | Column, words: Iterable[str]) -> Column:
    words = list(words)
    expr = F.lit(False)
    for w in words:
        expr = expr | col_of(c).contains(w)
    return expr


def count_present(c: str | Column, words: Iterable[str]) -> Column:
    """Number of words that occur in the text at least once (each counts once)."""
    total = F.lit(0)
    for w in words:
        total = total + col_of(c).contains(w).cast("int")
    return total


def ordered_rules(value: Column, rules: Sequence[tuple[str, Sequence[str], Sequence[str]]]) -> Column:
    """First matching (class, exact values, substrings) rule wins; no match gives null."""
    expr = None
    for label, exact, subs in rules:
        cond = F.lit(False)
        if exact:
            cond = cond | value.isin(list(exact))
        if subs:
            cond = cond | contains_any(value, subs)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def map_lookup(value: Column, mapping: dict[str, str]) -> Column:
    """Exact lookup in a literal map; null when the key is absent or null."""
    if not mapping:
        return F.lit(None).cast("string")
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.try_element_at(m, value)


def translate_letters(value: Column, mapping: dict[str, str]) -> Column:
    """Replace characters by strings; multi-letter and deleting entries first, then a translate."""
    out = value
    single_src, single_dst = [], []
    for src, dst in mapping.items():
        if len(dst) == 1:
            single_src.append(src)
            single_dst.append(dst)
        else:
            out = F.replace(out, F.lit(src), F.lit(dst))
    return F.translate(out, "".join(single_src), "".join(single_dst))


def nan_to_null(c: str | Column) -> Column:
    """A number, or null for NaN. Being a product, it lets filters for non-null values reach the scan."""
    cc = col_of(c)
    return cc * F.when(~F.isnan(cc), F.lit(1.0))
