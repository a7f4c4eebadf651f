"""SQL-text builders for expressions with many literals.

A keyword list of twenty words becomes one SQL expression string and one
`F.expr` call, instead of a hundred Column objects built one by one; the
resulting plan is the same.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from kvartal.functions.text import _ANY_WS, _EDGE_WS


def q(s: str) -> str:
    """A Spark SQL string literal."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def strip_ws(x: str) -> str:
    return f"regexp_replace({x}, {q(_EDGE_WS)}, '')"


def collapse_ws(x: str) -> str:
    return f"regexp_replace({x}, {q(_ANY_WS)}, ' ')"


def any_contains(x: str, words: Iterable[str]) -> str:
    parts = [f"contains({x}, {q(w)})" for w in words]
    return "(" + " OR ".join(parts) + ")" if parts else "false"


def _common_prefix(words: list[str]) -> str:
    first, last = min(words), max(words)
    n = 0
    while n < min(len(first), len(last)) and first[n] == last[n]:
        n += 1
    return first[:n]


def count_contains(x: str, words: Iterable[str], guard_len: int = 3) -> str:
    """Number of words that occur in x, each counted once.

    Words sharing their first `guard_len` letters are tested only when their
    common prefix occurs, so a text with none of them pays one scan for the
    group instead of one per word; the count is the same.
    """
    groups: dict[str, list[str]] = {}
    for w in words:
        groups.setdefault(w[:guard_len] if len(w) >= guard_len else w, []).append(w)
    parts = []
    for members in groups.values():
        hits = " + ".join(f"CAST(contains({x}, {q(w)}) AS INT)" for w in members)
        prefix = _common_prefix(members)
        if len(members) == 1 or len(prefix) < guard_len:
            parts.append(f"({hits})")
        else:
            parts.append(f"(CASE WHEN contains({x}, {q(prefix)}) THEN {hits} ELSE 0 END)")
    return "(" + " + ".join(parts) + ")" if parts else "0"


def in_list(x: str, values: Iterable[str]) -> str:
    vals = list(values)
    return f"{x} IN ({', '.join(q(v) for v in vals)})" if vals else "false"


def rules(v: str, rule_list: Sequence[tuple[str, Sequence[str], Sequence[str]]]) -> str:
    """CASE over ordered (class, exact values, substrings) rules; no match is null."""
    whens = []
    for label, exact, subs in rule_list:
        conds = []
        if exact:
            conds.append(in_list(v, exact))
        if subs:
            conds.append(any_contains(v, subs))
        whens.append(f"WHEN {' OR '.join(conds)} THEN {q(label)}")
    return "CASE " + " ".join(whens) + " END"


def map_get(v: str, mapping: dict[str, str]) -> str:
    """Exact lookup in a literal map; null when absent."""
    pairs = ", ".join(f"{q(k)}, {q(val)}" for k, val in mapping.items())
    return f"try_element_at(map({pairs}), {v})"


def col(sql: str) -> Column:
    return F.expr(sql)
