"""Passages that repeat across documents, near copies included, by shared anchors.

Of every thirteen runs of thirteen words in a row, the one with the least hash
is an anchor of its text. Two texts that have 25 words in a row in common
therefore have an anchor in common, and so do all near copies of a passage:
at a similarity of 0.8, changes leave at least 25 words in a row as they were.

The texts of an anchor are first compared with one leading text, word by word,
with words replaced, inserted or left out. Where an anchor then still lies
outside all passages found in its text, the texts that hold it are compared
with each other around it, in blocks of bounded size, and each such place is
confirmed with the texts that reach furthest to its left, to its right and in
all. A place that none of these settles is confirmed with every text that could
share a passage there. So each anchor ends inside a passage or has been compared
with all texts that hold it.

Defined results: null texts and texts shorter than a passage have none; rows
with equal texts repeat each other as a whole; a passage that repeats only
within its own text is not reported; parts more than fifty words apart are
passages of their own; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kvartal.llm.text import STEP, mixed, span_hashes, text_slices, word_spans
from kvartal.plans.storage import materialize

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORDS = 50
WIDTH = 5
SHINGLES = WORDS - WIDTH + 1
SIMILARITY = 0.8
# Every similar passage has this many equal words in a row: changes closer to each other leave too few shingles.
LEAST_RUN = WORDS // 2
# Some fifty words of it have this many in common: one gap of six words needs a passage with runs of 44 beside it.
LEAST_MATCHED = 44
# Shingles that two similar passages of the least length have in common.
LEAST_SHARED = math.ceil(2 * SHINGLES * SIMILARITY / (1 + SIMILARITY))
ANCHOR = 13
REACH = 13
# Of 25 equal words in a row, an anchor leaves this many on one of its sides.
BESIDE = 6
# Words by which the parts of a passage may shift without an anchor in each part.
DRIFT = 3
BLOCK = 512


def least_positions(keys: np.ndarray, owner: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the least key of some stretch of `width` within one text."""
    if len(keys) < width:
        return np.zeros(0, np.int64)
    low, size = keys, 1
    while size * 2 <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    rest = width - size
    low = np.minimum(low[: len(low) - rest], low[rest:])
    inside = owner[: len(low)] == owner[width - 1 :]
    # The lower half of a key is its position.
    return np.unique((low[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64))


def run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every `width` numbers in a row."""
    if len(hashes) < width:
        return hashes[:0]
    size = 1
    while size * 2 <= width:
        hashes = mixed(hashes[:-size] * STEP + hashes[size:])
        size *= 2
    rest = width - size
    return mixed(hashes[:-rest] * STEP + hashes[rest:]) if rest else hashes


def anchors(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of each anchor; of 25 words in a row within one text, some 13 are an anchor."""
    hashes = run_hashes(words, ANCHOR)
    inside = np.flatnonzero(owner[: len(hashes)] == owner[ANCHOR - 1 :]) if len(hashes) else np.zeros(0, np.int64)
    hashes = hashes[inside]
    keys = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    at = least_positions(keys, owner[inside], REACH)
    return inside[at], hashes[at]


def thinned(at: np.ndarray, values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which anchors to keep: where a text repeats a phrase over and over, the first, the last and one of every few between."""
    order = np.lexsort((at, values, owner))
    at, values, owner = at[order], values[order], owner[order]
    follows = (values[1:] == values[:-1]) & (owner[1:] == owner[:-1]) & (at[1:] - at[:-1] <= ANCHOR)
    inner = np.zeros(len(at), bool)
    inner[1:-1] = follows[:-1] & follows[1:] & (at[1:-1] // ANCHOR == at[:-2] // ANCHOR)
    return np.sort(order[~inner])


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        data, starts, ends, owner = word_spans(part.column("text"))
        at, values = anchors(span_hashes(data, starts, ends), owner)
        counts = np.bincount(owner, minlength=part.num_rows)
        long = np.flatnonzero(counts[owner[at]] >= WORDS)
        long = long[thinned(at[long], values[long], owner[at[long]])]
        at, values = at[long], values[long]
        begin = np.cumsum(counts) - counts
        columns = [values.view(np.int64), part.column("id").to_numpy()[owner[at]], (at - begin[owner[at]]).astype(np.int32)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["value", "id", "at"])


def _word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        data, starts, ends, owner = word_spans(part.column("text"))
        words = (span_hashes(data, starts, ends) >> np.uint64(32)).astype(np.uint32).view(np.int32)
        counts = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=part.num_rows))])
        yield pa.RecordBatch.from_arrays([part.column("id"), pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pa.array(words))], ["id", "words"])


def equal_runs(a: np.ndarray, b: np.ndarray, offset: int) -> list[tuple[int, int, int]]:
    """Start and end in `a` of each five or more words that `b` has `offset` words earlier, with the offset."""
    begin, end = max(0, offset), min(len(a), len(b) + offset)
    if end - begin < WIDTH:
        return []
    equal = a[begin:end] == b[begin - offset : end - offset]
    if np.count_nonzero(equal) < WIDTH:
        return []
    same = np.zeros(end - begin + 2, bool)
    same[1:-1] = equal
    edges = (same[1:] != same[:-1]).nonzero()[0] + begin
    return [(s, e, offset) for s, e in edges.reshape(-1, 2)[edges[1::2] - edges[::2] >= WIDTH].tolist()]


def dense_stretches(runs: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """Runs cut where no chain can go on, without the stretches that share too little for a passage."""
    stretch: list[tuple[int, int, int]] = []
    shared = longest = reached = 0
    for run in [*sorted(runs), None]:
        if stretch and (run is None or run[0] - reached > WORDS):
            if shared >= LEAST_SHARED and longest >= LEAST_RUN:
                yield stretch
            stretch, shared, longest, reached = [], 0, 0, 0
        if run:
            stretch.append(run)
            shared += run[1] - run[0] - WIDTH + 1
            longest, reached = max(longest, run[1] - run[0]), max(reached, run[1])


def chained(runs: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Runs that follow each other in both texts, as chains."""
    chains: list[list[tuple[int, int, int]]] = []
    open_chains: list[list[tuple[int, int, int]]] = []
    for start, end, offset in sorted(runs):
        open_chains = [c for c in open_chains if start - c[-1][1] <= WORDS]
        fits = []
        for chain in open_chains:
            _, last, before = chain[-1]
            first = max(start, last, last - before + offset)
            if end - first >= WIDTH and first - last <= WORDS and first - offset - last + before <= WORDS:
                fits.append((abs(offset - before), first, chain))
        if fits:
            _, first, chain = min(fits, key=lambda f: f[:2])
            chain.append((first, end, offset))
        else:
            open_chains.append([(start, end, offset)])
            chains.append(open_chains[-1])
    return chains


def similar_parts(chain: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """The longest parts of a chain that are similar passages: start and end in the first text and in the second."""
    if sum(end - start - WIDTH + 1 for start, end, _ in chain) < LEAST_SHARED:
        return []
    if len(chain) == 1:
        start, end, offset = chain[0]
        return [(start, end, start - offset, end - offset)] if end - start >= WORDS else []
    start, end, offset = np.array(chain).T
    shared = np.concatenate([[0], np.cumsum(end - start - WIDTH + 1)])
    found: list[tuple[int, int, int, int]] = []
    reached = -1
    for i in range(len(chain)):
        of_a = end[i:] - start[i] - WIDTH + 1
        of_b = of_a - offset[i:] + offset[i]
        both = shared[i + 1 :] - shared[i]
        good = np.flatnonzero((np.minimum(of_a, of_b) >= SHINGLES) & (both >= SIMILARITY * (of_a + of_b - both)))
        if len(good) and (j := i + int(good[-1])) > reached:
            reached = j
            found.append((int(start[i]), int(end[j]), int(start[i] - offset[i]), int(end[j] - offset[j])))
        if reached == len(chain) - 1:
            break
    return found


def common_passages(a: np.ndarray, b: np.ndarray, seeds: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
    """Similar passages of two texts around the places (`seeds`) where they have an anchor in common."""
    found: list[tuple[int, int, int, int]] = []
    offsets = Counter(p - q for p, q in seeds)
    if len(offsets) <= BLOCK // 16:
        groups = [list(offsets)]
    else:
        # Texts of one repeated phrase match at very many offsets; those that add nothing are passed over.
        places: dict[int, list[tuple[int, int]]] = {}
        for p, q in seeds:
            places.setdefault(p - q, []).append((p, q))
        groups = [[offset] for offset, _ in offsets.most_common()]
    in_a, in_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    runs: dict[int, list[tuple[int, int, int]]] = {}
    for group in groups:
        if len(groups) > 1 and all(in_a[p : p + ANCHOR].all() and in_b[q : q + ANCHOR].all() for p, q in places[group[0]]):
            continue
        near = {offset + d for offset in group for d in range(-DRIFT, DRIFT + 1)}
        for offset in near - runs.keys():
            runs[offset] = equal_runs(a, b, offset)
        close = [run for offset in near for run in runs[offset]]
        if all(end - start < LEAST_RUN for start, end, _ in close):
            continue
        chains = [chain for stretch in dense_stretches(close) for chain in chained(stretch)]
        for chain in sorted(chains, key=lambda c: c[0][0] - c[-1][1]):
            (s, _, before), (_, e, after) = chain[0], chain[-1]
            # Texts that repeat themselves match in many ways; what lies inside passages found adds nothing.
            if in_a[s:e].all() and in_b[s - before : e - after].all():
                continue
            for s, e, t, f in similar_parts(chain):
                found.append((s, e, t, f))
                in_a[s:e] = in_b[t:f] = True
    return found


def seed_places(ps: list[int], qs: list[int]) -> set[tuple[int, int]]:
    """Pairs of places of one anchor in two texts; where one text repeats it closely, the ends stand for all places between."""
    ps, qs = sorted(ps), sorted(qs)
    far = lambda xs, i, j: not 0 <= j < len(xs) or abs(xs[i] - xs[j]) > 2 * ANCHOR
    ends = lambda xs: [x for i, x in enumerate(xs) if far(xs, i, i - 1) or far(xs, i, i + 1)]
    return {(p, q) for p in ps for q in ends(qs)} | {(p, q) for p in ends(ps) for q in qs}


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        a, b = batch.column("words"), batch.column("other_words")
        for i, (id, other, places) in enumerate(zip(*[batch.column(c).to_pylist() for c in ("id", "other", "places")], strict=True)):
            seeds = set().union(*[seed_places(x["ps"], x["qs"]) for x in places])
            for s, e, t, f in common_passages(a[i].values.to_numpy(), b[i].values.to_numpy(), list(seeds)):
                rows += [(id, other, s, e), (other, id, t, f)]
        columns = list(zip(*rows, strict=True)) if rows else [[], [], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "other", "start", "end"])


def shingles_around(around: np.ndarray) -> np.ndarray:
    """One number for every five words in a row of each row, 0 where the text ends among them."""
    width = around.shape[1] - WIDTH + 1
    numbers = np.zeros((len(around), width), np.uint32)
    whole = np.ones(numbers.shape, bool)
    for k in range(WIDTH):
        words = around[:, k : k + width]
        numbers = (numbers ^ (numbers >> np.uint32(15))) * np.uint32(0x2C1B3C6D) + words.view(np.uint32)
        whole &= words != 0
    return np.where(whole, numbers | np.uint32(1), np.uint32(0))


def common_shingles(own: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which shingles of `own` each of `others` has at their place or a small shift from it."""
    found = np.zeros(others.shape, bool)
    for d in range(-DRIFT, DRIFT + 1):
        mine, theirs = slice(max(0, d), len(own) + min(0, d)), slice(max(0, -d), len(own) + min(0, -d))
        found[:, mine] |= own[mine] == others[:, theirs]
    return found & (own != 0)


def matched(common: np.ndarray) -> np.ndarray:
    """Which words lie in common shingles."""
    found = np.zeros((len(common), common.shape[1] + WIDTH - 1), bool)
    for k in range(WIDTH):
        found[:, k : k + common.shape[1]] |= common
    return found


def may_share(words: np.ndarray) -> np.ndarray:
    """Which rows of matched words around an anchor leave room for a similar passage that holds the anchor.

    One run of equal words that is too short for a passage, with nothing in
    common on either side of it, leaves none.
    """
    sums = np.pad(words.cumsum(axis=1, dtype=np.int16), ((0, 0), (1, 0)))
    dense = (sums[:, WORDS:] - sums[:, :-WORDS]).max(axis=1) >= LEAST_MATCHED
    parts = np.count_nonzero(words[:, 1:] & ~words[:, :-1], axis=1) + words[:, 0]
    return dense & ((parts > 1) | words[:, 0] | words[:, -1] | (sums[:, -1] >= WORDS))


def beside(words: np.ndarray) -> np.ndarray:
    """One number for the words of each row, 0 where the text ends among them."""
    numbers = mixed(words[:, 0].astype(np.uint64))
    for column in words.T[1:]:
        numbers = mixed(numbers * STEP + column.astype(np.uint64))
    return np.where((words != 0).all(axis=1), numbers, np.uint64(0))


def alike_around(shingles: np.ndarray) -> Callable[[int], np.ndarray]:
    """For a row of `shingles` around one anchor, the rows that may share a passage with it.

    Where the anchor is one word over and over, its neighbours look alike in
    texts that have nothing else in common. Such texts share a passage only if
    they have another shingle in common, or both repeat the word often enough.
    """
    core = shingles[0, WORDS : WORDS + ANCHOR - WIDTH + 1]
    if (core != core[0]).any():
        every = np.arange(len(shingles))
        return lambda i: every
    often = (shingles == core[0]).sum(axis=1) >= LEAST_MATCHED - 2 * (WIDTH - 1)
    row, column = np.nonzero((shingles != core[0]) & (shingles != 0))
    values = shingles[row, column]
    order = np.argsort(values, kind="stable")
    values, row = values[order], row[order]

    def alike(i: int) -> np.ndarray:
        own = np.unique(shingles[i])
        own = own[(own != core[0]) & (own != 0)]
        found = often & often[i]
        for low, high in zip(np.searchsorted(values, own), np.searchsorted(values, own, side="right"), strict=True):
            found[row[low:high]] = True
        return np.flatnonzero(found)

    return alike


def _settle(block: pa.Table, every: bool) -> pa.Table:
    """For the loose places of a block the texts to confirm them with: `every` possible one, or those that reach furthest.

    `more` tells whether a place has further possible texts.
    """
    id, at, loose, part = (block.column(c).to_numpy() for c in ("id", "at", "loose", "part"))
    around = block.column("around").combine_chunks().flatten().to_numpy().reshape(len(id), -1)
    across = part.min() != part.max()
    sides = beside(around[:, WORDS - BESIDE : WORDS]), beside(around[:, WORDS + ANCHOR : WORDS + ANCHOR + BESIDE])
    met = np.zeros(len(id), bool)
    for side in sides:
        _, place, count = np.unique(side, return_inverse=True, return_counts=True)
        met |= (count[place] > 1) & (side != 0)
    rows, shingles = [], shingles_around(around)
    alike = alike_around(shingles)
    for i in np.flatnonzero(loose & met):
        j = alike(i)
        near = np.logical_or(*[(side[j] == side[i]) & (side[i] != 0) for side in sides])
        j = j[near & (id[j] != id[i]) & ((part[j] != part[i]) | (not across))]
        equal = (around[j] == around[i]) & (around[i] != 0)
        run = sum(np.logical_and.accumulate(side, axis=1).sum(axis=1) for side in (equal[:, WORDS - 1 :: -1], equal[:, WORDS + ANCHOR :]))
        j = j[run + ANCHOR >= LEAST_RUN]
        if not len(j):
            continue
        words = matched(common_shingles(shingles[i], shingles[j]))
        left, right = words[:, :WORDS].sum(axis=1), words[:, WORDS + ANCHOR :].sum(axis=1)
        enough = np.flatnonzero(may_share(words))
        if not len(enough):
            continue
        best = enough if every else {int(enough[np.argmax(score[enough])]) for score in (left, right, left + right)}
        more = len(best) < len(enough)
        rows += [(int(id[i]), int(id[j[k]]), int(at[i]), int(at[j[k]]), more) for k in best]
    columns = list(zip(*rows, strict=True)) if rows else [[], [], [], [], []]
    kinds = {"id": pa.int64(), "other": pa.int64(), "p": pa.int32(), "q": pa.int32(), "more": pa.bool_()}
    return pa.table({name: pa.array(c, kind) for (name, kind), c in zip(kinds.items(), columns, strict=True)})


def _passages(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Passages of the text pairs (`id`, `other`, `places`) that the words of both confirm."""
    both = pairs.join(words, "id").join(words.select(F.col("id").alias("other"), F.col("words").alias("other_words")), "other")
    return both.mapInArrow(_confirm, "id long, other long, start long, end long").distinct()


def _outside(places: DataFrame, spans: DataFrame) -> DataFrame:
    """Anchor places with whether they are `loose`: outside all `spans` of their text."""
    known = spans.groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    covered = F.exists("spans", lambda s: (s["start"] <= F.col("at")) & (s["end"] >= F.col("at") + ANCHOR))
    return places.join(known, "id", "left").withColumn("loose", ~F.coalesce(covered, F.lit(False))).drop("spans")


def _partners(places: DataFrame, words: DataFrame, every: bool) -> DataFrame:
    """Texts to confirm the loose ones of `places` with, by the words around them: `every` possible one, or the furthest reaching."""
    wanted = places.filter("loose").select("value").distinct()
    parts = F.ceil(F.col("n") / BLOCK)
    split = places.join(wanted, "value").select("*", F.pmod(F.xxhash64("id"), parts).alias("part"), parts.alias("parts"))
    # The anchor with the fifty words before and after it, zeros beyond the ends of the text.
    edge = F.array_repeat(F.lit(0), WORDS)
    padded = words.select("id", F.concat(edge, "words", edge).alias("padded"))
    window = F.slice("padded", F.col("at") + 1, 2 * WORDS + ANCHOR)
    around = split.join(padded, "id").select("value", "id", "at", "loose", "part", "parts", window.alias("around"))
    blocks = around.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("with"))
    blocks = blocks.withColumn("i", F.least("part", "with")).withColumn("j", F.greatest("part", "with")).drop("parts", "with")
    settle = lambda block: _settle(block, every)
    return blocks.groupBy("value", "i", "j").applyInArrow(settle, "id long, other long, p int, q int, more boolean")


def _text_pairs(partners: DataFrame) -> DataFrame:
    """Each two texts once, with the places to compare them around."""
    swapped = F.col("id") > F.col("other")
    place = F.struct(F.array(F.when(swapped, F.col("q")).otherwise(F.col("p"))).alias("ps"), F.array(F.when(swapped, F.col("p")).otherwise(F.col("q"))).alias("qs"))
    pairs = partners.select(F.least("id", "other").alias("id"), F.greatest("id", "other").alias("other"), place.alias("place"))
    return pairs.groupBy("id", "other").agg(F.collect_set("place").alias("places"))


def _settled(shared: DataFrame, first: DataFrame, words: DataFrame) -> DataFrame:
    """Passages around the anchors that lie outside the `first` passages of their text."""
    places = shared.filter("n > 2").select("value", "id", "n", F.explode("ps").alias("at"))
    places = materialize(_outside(places, first), "anchor-places")
    furthest = materialize(_partners(places, words, every=False), "furthest-texts")
    second = materialize(_passages(_text_pairs(furthest), words), "further-passages")
    unsure = furthest.filter("more").select("id", F.col("p").alias("at")).distinct()
    unsure = _outside(unsure, second).filter("loose").select("id", "at", F.lit(True).alias("unsure"))
    rest = places.join(unsure, ["id", "at"], "left").withColumn("loose", F.coalesce("unsure", F.lit(False))).drop("unsure")
    return second.unionAll(_passages(_text_pairs(_partners(rest, words, every=True)), words))


def shared_passages(texts: DataFrame) -> DataFrame:
    """Passages (`id`, `other`, `start`, `end` in words) that two different texts of (`id`, `text`) share."""
    found = materialize(texts.mapInArrow(_anchors, "value long, id long, at int"), "anchors")
    leaders = found.groupBy("value").agg(F.min("id").alias("other"), F.max("id").alias("top")).filter("other != top")
    places = found.join(leaders.select("value", "other"), "value").groupBy("value", "id", "other").agg(F.collect_set("at").alias("ps"))
    places = materialize(places, "shared-anchors")
    sizes = places.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    leading = places.filter("id = other").select("value", F.col("ps").alias("qs"))
    pairs = places.filter("id != other").join(leading, "value").groupBy("id", "other").agg(F.collect_list(F.struct("ps", "qs")).alias("places"))
    wanted = places.select("id").distinct().hint("merge")
    distinct = texts.groupBy("id").agg(F.first("text").alias("text")).join(wanted, "id").select("id", "text")
    words = materialize(distinct.mapInArrow(_word_hashes, "id long, words array<int>"), "passage-words")
    first = materialize(_passages(pairs, words), "leader-passages")
    return first.unionAll(_settled(places.join(sizes, "value"), first, words))


def merged(spans: DataFrame) -> DataFrame:
    """Overlapping spans of an `id` as one, with the least `other_id` of theirs."""
    # Texts that very many others quote have the same span many times.
    spans = spans.groupBy("id", "start", "end").agg(F.min("other_id").alias("other_id"))
    before = Window.partitionBy("id").orderBy("start", "end")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    marked = spans.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    numbered = marked.withColumn("island", F.sum("new").over(before.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    parts = numbered.groupBy("id", "island").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("other_id").alias("other_id"))
    return parts.drop("island")


def repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (`id`, `start_word`, `end_word`, `other_id`): a passage of a document and the least document that shares it.

    Words are runs of letters and digits, counted from 0, the end exclusive.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.xxhash64(body).alias("id"), body.alias("text"))
    spans = shared_passages(texts)
    owners = materialize(docs.select(F.xxhash64(body).alias("text_id"), F.col(id).alias("doc")), "text-owners")
    firsts = owners.groupBy("text_id").agg(F.min("doc").alias("least"), F.max("doc").alias("top"), F.count(F.lit(1)).alias("n"))
    # Counting words is slow, so only texts that repeat as a whole are counted.
    copies = firsts.filter("n > 1")
    repeated = texts.join(copies.select(F.col("text_id").alias("id")), "id", "left_semi")
    counted = repeated.select(F.col("id").alias("text_id"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"))
    copies = copies.join(counted.groupBy("text_id").agg(F.first("n_words").alias("n_words")), "text_id").filter(F.col("n_words") >= WORDS)
    whole = copies.select(
        F.col("text_id").alias("id"), F.lit(0).cast("long").alias("start"), F.col("n_words").alias("end"), F.col("least").alias("other_id"), "top"
    )
    named = spans.join(firsts, spans["other"] == firsts["text_id"]).select("id", "start", "end", F.col("least").alias("other_id"))
    found = merged(named).withColumn("top", F.col("other_id")).unionByName(whole)
    other = F.when(F.col("doc") == F.col("other_id"), F.col("top")).otherwise(F.col("other_id"))
    return owners.join(found, owners["text_id"] == found["id"]).select(
        F.col("doc").alias(id), F.col("start").alias("start_word"), F.col("end").alias("end_word"), other.alias("other_id")
    )
