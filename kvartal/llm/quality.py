"""Quality rules judged per document and per host.

A document fails by its own text (too few words, too much repetition). Beyond
that, rule failures are counted by host, each host's failure rate is shrunk
towards the rate of all hosts with an empirical beta prior, and documents of
hosts whose shrunk rate is too high are dropped as well. Small hosts thus need
more evidence than large ones.

Everything is built from SQL functions over a row's own word array: no word
ever crosses a shuffle, only counts by host do.

Defined results: a null text has no words and fails; repeated rows are judged
one by one; documents without a host form one host of their own; an empty
table gives an empty result; columns of the input that bear the name of a
measure are replaced by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvartal.plans.storage import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_SYMBOL_SHARE = 0.1
MAX_DUPLICATE_LINE_SHARE = 0.3
MAX_HOST_FAILURE_RATE = 0.5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "base_failed", "rule_failed")


def _window_hashes(words: Column, width: int) -> Column:
    first = F.slice(words, F.lit(1), F.greatest(F.size(words) - (width - 1), F.lit(0)))
    return F.transform(first, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, width)]))


def _covered(starts: Column, width: int) -> Column:
    """Words that windows of `width` words at the ordered `starts` cover together."""
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda acc, at: F.struct((acc["n"] + at + width - F.greatest(at, acc["end"])).alias("n"), (at + width).alias("end")),
        lambda acc: acc["n"],
    )


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with the columns of MEASURES, computed from the whole text of each row.

    Repeated windows are found by sorting a row's window hashes, so the cost of
    a long, repetitive text stays near-linear. Arrays that later steps read more
    than once are columns of their own, which Spark evaluates once per row.
    """
    own = [F.col(f"`{c}`") for c in docs.columns if c not in MEASURES]
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(
        *own,
        F.regexp_extract_all(body, F.lit(WORD), F.lit(0)).alias("_words"),
        F.regexp_count(body, F.lit(SYMBOL)).alias("_symbols"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD)).alias("_lines"),
    )
    hashed = split.select("*", _window_hashes(F.col("_words"), WINDOW).alias("_hashes"))
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    ranked = hashed.select(
        "*", F.when(repeats, F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("_ranked")
    )
    near = F.col("_ranked")
    twice = F.filter(near, lambda x, j: (x["h"] == F.get(near, j - 1)["h"]) | (x["h"] == F.get(near, j + 1)["h"]))
    starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
    measured = ranked.select(
        *own,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.col("_symbols").cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_covered(starts, WINDOW), F.lit(0)).cast("long").alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return measured.select("*", failed.alias("base_failed")).select(
        "*",
        (
            F.col("base_failed")
            | (F.col("n_symbols") > MAX_SYMBOL_SHARE * F.col("word_chars"))
            | (F.col("n_dup_lines") > MAX_DUPLICATE_LINE_SHARE * F.col("n_lines"))
        ).alias("rule_failed"),
    )


def host_verdicts(judged: DataFrame, host: str = "source", max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate and whether the host is accepted.

    The beta prior comes from the hosts themselves by the method of moments:
    its mean is the failure rate of all documents and its weight grows as the
    hosts' rates agree beyond what chance alone would leave.
    """
    hosts = judged.groupBy(F.col(host).alias("host")).agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("rule_failed").cast("long")).alias("n_failed")
    )
    # Small, read several times, and joined by its true size.
    hosts = materialize(hosts, "quality-hosts")
    rate = F.col("n_failed") / F.col("n_docs")
    total = hosts.agg(
        (F.sum("n_failed") / F.sum("n_docs")).alias("mean"), F.sum("n_docs").alias("n"), F.count(F.lit(1)).alias("k")
    )
    spread = hosts.withColumn("_mean", total.select("mean").scalar()).agg(
        F.first("_mean").alias("mean"),
        (F.sum(F.col("n_docs") * (rate - F.col("_mean")) ** 2) / F.sum("n_docs")).alias("seen"),
        (F.first("_mean") * (1 - F.first("_mean")) * F.count(F.lit(1)) / F.sum("n_docs")).alias("chance"),
    )
    # Var(beta) = mean (1 - mean) / (weight + 1); without spread beyond chance, hosts count as alike.
    between = F.greatest(F.col("seen") - F.col("chance"), F.lit(1e-6))
    prior = spread.select("mean", F.greatest(F.col("mean") * (1 - F.col("mean")) / between - 1, F.lit(1.0)).alias("weight"))
    shrunk = (F.col("n_failed") + F.col("_mean") * F.col("_weight")) / (F.col("n_docs") + F.col("_weight"))
    return hosts.withColumns({"_mean": prior.select("mean").scalar(), "_weight": prior.select("weight").scalar()}).select(
        "host", "n_docs", "n_failed", shrunk.alias("failure_rate"), (shrunk <= max_rate).alias("host_accepted")
    )


def _with_verdict(measured: DataFrame, verdicts: DataFrame, host: str) -> DataFrame:
    by_host = verdicts.select(F.col("host").alias("_host"), "host_accepted")
    joined = measured.join(by_host, F.col(host).eqNullSafe(F.col("_host")), "left").drop("_host")
    return joined.withColumn("kept", ~F.col("base_failed") & F.col("host_accepted"))


def judge(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """`docs` without its text, with the measures, `host_accepted` and `kept`.

    The measured rows are stored once, since both the host counts and the
    result read them.
    """
    measured = materialize(with_measures(docs.drop("host_accepted", "kept"), text).drop(text), "quality-measures")
    return _with_verdict(measured, host_verdicts(measured, host), host)


def keep_good(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents that pass their own rules and come from an accepted host, with the columns of `docs`.

    The texts are measured twice, for the hosts and for the result, rather than
    stored in between. The observed counts also keep Spark from moving the
    filter below the measures, which would evaluate them anew for every word.
    """
    packed = docs.select(F.col(text).alias("text"), F.col(host).alias("host"), F.struct("*").alias("row"))
    measured = with_measures(packed)
    verdicts = host_verdicts(measured, "host")
    failed = F.sum(F.col("base_failed").cast("long")).alias("n_failed")
    measured = measured.observe("quality_rules", F.count(F.lit(1)).alias("n_docs"), failed)
    return _with_verdict(measured, verdicts, "host").filter("kept").select("row.*")
