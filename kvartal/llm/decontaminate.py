"""Benchmark texts inside a training corpus, found with a positional inverted index.

The corpus is stored once as postings (text, position, term) of the terms that
benchmark items use. A passage of an item is then looked up by its two rarest
terms: their posting lists, shifted by the terms' offsets in the item, meet in
one start position where the passage occurs, and within a few words where an
edited version of it does. Only the texts so found are compared word by word.

Postings are keyed by the digest of their text, so repeated rows share them
and rows without an id work alike.

Defined results: a null or empty text has no words and is never hit; an item
without words matches nothing; an item without an id marks words but is not
listed; repeated items count once; an empty corpus or benchmark gives no hits.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kvartal.plans.storage import materialize

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW = 10
SLOP = 10


def words_of(text: Column) -> Column:
    """Words of a text, with A-Z in lower case."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase), F.lit(WORD), F.lit(0))


def text_key(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def benchmark_items(benchmark: DataFrame, id: str = "item_id", text: str = "text") -> DataFrame:
    """Items with words: `item` (a key of its own), `item_id` as string, `words`."""
    items = benchmark.select(F.col(id).cast("string").alias("item_id"), words_of(F.col(text)).alias("words"))
    return items.filter(F.size("words") > 0).distinct().select(F.xxhash64("item_id", "words").alias("item"), "*")


def positional_index(docs: DataFrame, terms: DataFrame, text: str = "text") -> DataFrame:
    """Stored postings (`key`, `pos`, `term`) of the given distinct terms in every text of `docs`."""
    tokens = docs.select(text_key(F.col(text)).alias("key"), words_of(F.col(text)).alias("words"))
    postings = tokens.select("key", F.posexplode("words").alias("pos", "term"))
    return materialize(postings.join(terms, "term").select("key", "pos", "term"), "postings")


def rarest_pairs(items: DataFrame, index: DataFrame, window: int = WINDOW) -> DataFrame:
    """The two rarest terms of each window of each item: one row per `item`, `pair`, `role`, `term` and `offset`.

    Windows with a term that the corpus lacks cannot occur and are left out.
    Neighbouring windows mostly share their rarest terms and so one pair.
    """
    found = index.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    terms = items.select("item", F.posexplode("words").alias("offset", "term")).join(found, "term", "left")
    ranked = terms.groupBy("item").agg(F.sort_array(F.collect_list(F.struct("offset", "n", "term"))).alias("terms"))
    width = F.least(F.size("terms"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("terms") - width + 1)
    windows = ranked.select("item", "terms", width.alias("width"), F.explode(starts).alias("start")).select(
        "item", F.slice("terms", F.col("start"), F.col("width")).alias("terms")
    )
    possible = windows.filter(F.forall("terms", lambda t: t["n"].isNotNull()))
    order = F.sort_array(F.transform("terms", lambda t: F.struct(t["n"].alias("n"), t["offset"].alias("offset"), t["term"].alias("term"))))
    pairs = possible.select("item", order.alias("terms")).select(
        "item", F.get("terms", F.lit(0)).alias("a"), F.coalesce(F.get("terms", F.lit(1)), F.get("terms", F.lit(0))).alias("b")
    )
    pairs = pairs.select("item", F.struct(F.col("a.offset").alias("a"), F.col("b.offset").alias("b")).alias("pair"), "a", "b").distinct()
    roles = F.array(
        F.struct(F.lit(0).alias("role"), F.col("a.term").alias("term"), F.col("a.offset").alias("offset")),
        F.struct(F.lit(1).alias("role"), F.col("b.term").alias("term"), F.col("b.offset").alias("offset")),
    )
    return pairs.select("item", "pair", F.inline(roles))


def intersect(index: DataFrame, pairs: DataFrame, slop: int = SLOP) -> DataFrame:
    """Places where both terms of a pair occur: `key`, `item`, `start` of the item in the text, `exact`.

    `exact` holds where both lists give the same start; otherwise the terms
    stand up to `slop` words nearer or farther than in the item.
    """
    shifted = index.join(pairs, "term").select("key", "item", "pair", "role", (F.col("pos") - F.col("offset")).alias("start"))
    before = Window.partitionBy("key", "item", "pair").orderBy("start", "role")
    last = lambda role: F.last(F.when(F.col("role") == role, F.col("start")), ignorenulls=True).over(before)
    gap = F.col("start") - F.when(F.col("role") == 1, last(0)).otherwise(last(1))
    near = shifted.select("key", "item", "start", gap.alias("gap")).filter(F.col("gap") <= slop)
    return near.groupBy("key", "item", "start").agg((F.min("gap") == 0).alias("exact"))


def _window_starts(place: Column, words: Column, window: int) -> Column:
    """Positions in `words` where a whole window of the place's item occurs, as (at, width)."""
    width = F.least(F.size(place["words"]), F.lit(window))
    inside = lambda j: (place["start"] + j >= 0) & (place["start"] + j + width <= F.size(words))
    same = lambda j: F.slice(place["words"], j + 1, width) == F.slice(words, F.greatest(place["start"] + j, F.lit(0)) + 1, width)
    starts = F.filter(F.sequence(F.lit(0), F.size(place["words"]) - width), lambda j: F.when(inside(j), same(j)).otherwise(False))
    return F.transform(starts, lambda j: F.struct((place["start"] + j).alias("at"), width.alias("width")))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW, slop: int = SLOP) -> DataFrame:
    """Texts of `docs` that hold benchmark passages, one row per distinct text.

    `key` (see `text_key`), `n_hit` words inside an occurring window, `items`
    (ids with an occurring window, sorted as strings) and `near_items` (ids of
    which only an edited passage occurs).
    """
    items = materialize(benchmark_items(benchmark), "benchmark-items")
    terms = items.select(F.explode("words").alias("term")).distinct()
    index = positional_index(docs, terms, text)
    pairs = materialize(rarest_pairs(items, index, window), "rarest-pairs")
    places = intersect(index, pairs, slop).join(items, "item")
    place = F.struct("item_id", "start", "exact", F.when(F.col("exact"), F.col("words")).alias("words"))
    found = materialize(places.groupBy("key").agg(F.collect_list(place).alias("places")), "places")
    # Short hashes in a table of their own: Spark sees its size and need not shuffle the texts while it is small.
    wanted = materialize(found.select(F.xxhash64("key").alias("short")), "wanted-texts")
    texts = docs.select(text_key(F.col(text)).alias("key"), F.col(text).alias("text"))
    texts = texts.join(wanted, F.xxhash64("key") == F.col("short"), "left_semi").dropDuplicates(["key"])
    checked = texts.select("key", words_of(F.col("text")).alias("words")).join(found, "key").select(
        "key",
        "places",
        F.transform(
            F.filter("places", lambda p: p["exact"]),
            lambda p: F.struct(p["item_id"].alias("item_id"), _window_starts(p, F.col("words"), window).alias("at")),
        ).alias("exact"),
    )
    occurring = checked.select("key", "places", F.filter("exact", lambda p: F.size(p["at"]) > 0).alias("exact"))
    spans = F.array_distinct(F.flatten(F.transform("exact", lambda p: p["at"])))
    hit = F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["at"], s["at"] + s["width"] - 1))))
    ids = lambda places: F.array_sort(F.array_distinct(F.array_compact(F.transform(places, lambda p: p["item_id"]))))
    return occurring.select("key", F.size(hit).cast("long").alias("n_hit"), ids("exact").alias("items"), ids("places").alias("all")).select(
        "key", "n_hit", "items", F.array_except("all", "items").alias("near_items")
    )


def contamination(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its id, `n_words`, `n_hit`, `items` and `near_items`."""
    hits = materialize(benchmark_hits(docs, benchmark, text), "benchmark-hits")
    counted = docs.select(
        id, text_key(F.col(text)).alias("key"), F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD_ANY_CASE)).cast("long").alias("n_words")
    )
    none = F.array().cast("array<string>")
    return counted.join(hits, "key", "left").select(
        id,
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"),
        F.coalesce("near_items", none).alias("near_items"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of `docs` whose text holds no window of any benchmark item."""
    hits = materialize(benchmark_hits(docs, benchmark, text).filter(F.col("n_hit") > 0).select("key"), "contaminated-texts")
    return docs.join(hits, text_key(docs[text]) == hits["key"], "left_anti")
