"""Near-duplicate texts by weighted MinHash signatures made of darts.

A text is a weighted set: its five-word shingles, weighted by how often they
occur. Each unit of weight is a region that receives one hashed dart per round
of time; a dart falls on one coordinate of the signature at some moment of the
round, and a coordinate keeps its earliest dart. Two texts agree on a
coordinate with the probability of their weighted Jaccard similarity. The work
per text is its length plus the number of darts that fill all coordinates, not
the product of both.

Signatures are cut into bands. Texts that share a band value are compared
exactly, on their whole shingle sets, first with one leader per value; this
links any number of copies in one pass and emits no pairs among them. Values
whose texts still belong to different groups afterwards are settled in blocks
of bounded size, which count the shared shingles of all their texts at once
and return only the links that join groups.

Defined results: texts without words are alike only if they are equal; a text
of fewer than five words is a single shingle; repeated rows and rows with a
null id belong to the group of their text; an empty table gives no groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvartal.llm.components import components
from kvartal.llm.text import STEP, mixed, shingle_hashes, span_hashes, text_slices, word_spans
from kvartal.plans.storage import materialize

WIDTH = 5
SIMILARITY = 0.8
BANDS, ROWS = 32, 6
BLOCK = 512
SLICE = 1 << 20
NEVER = np.uint64((1 << 64) - 1)


def weighted_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text index of each unit of weight: the n-th occurrence of a shingle in its text."""
    data, starts, ends, owner = word_spans(texts)
    hashes, owner = shingle_hashes(span_hashes(data, starts, ends), owner, WIDTH)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    at = np.arange(len(hashes))
    occurrence = at - np.maximum.accumulate(np.where(new, at, 0))
    return mixed(hashes + occurrence.astype(np.uint64) * STEP), owner


def dart_signatures(regions: np.ndarray, owner: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """One row of `size` earliest darts per text; rows of texts without regions stay at NEVER."""
    signature = np.full(n_texts * size, NEVER)
    counts = np.bincount(owner, minlength=n_texts)
    darts = size * (math.log(size) + 4.6)
    begin = np.zeros(n_texts, np.int64)
    rounds = np.ceil(darts / np.maximum(counts, 1)).astype(np.int64)
    while len(regions):
        n = rounds[owner]
        which = np.repeat(np.arange(len(regions)), n)
        turn = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n) + begin[owner][which]
        thrown = mixed(regions[which] ^ mixed(turn.astype(np.uint64) + STEP))
        coordinate = ((thrown >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)
        moment = (turn.astype(np.uint64) << np.uint64(32)) | (thrown & np.uint64(0xFFFFFFFF))
        np.minimum.at(signature, owner[which] * size + coordinate.astype(np.int64), moment)
        open_texts = (signature.reshape(n_texts, size) == NEVER).any(axis=1)
        again = open_texts[owner]
        regions, owner = regions[again], owner[again]
        begin = begin + rounds
    return signature.reshape(n_texts, size)


def band_hashes(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One number per text and band, different between bands."""
    parts = signatures.reshape(len(signatures), -1, rows)
    out = np.broadcast_to(mixed(np.arange(parts.shape[1], dtype=np.uint64) + np.uint64(1)), parts.shape[:2]).copy()
    for k in range(rows):
        out = mixed(out * STEP + parts[:, :, k])
    return out.view(np.int64)


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, limit=SLICE):
        regions, owner = weighted_shingles(part.column("text"))
        bands = band_hashes(dart_signatures(regions, owner, part.num_rows, BANDS * ROWS), ROWS)
        some = np.bincount(owner, minlength=part.num_rows) > 0
        lists = _lists(bands[some].ravel(), some * BANDS)
        yield pa.RecordBatch.from_arrays([part.column("row"), part.column("id"), part.column("key"), lists], ["row", "id", "key", "bands"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        regions, owner = weighted_shingles(part.column("text"))
        short = (regions >> np.uint64(32)).astype(np.uint32).view(np.int32)
        yield pa.RecordBatch.from_arrays([part.column("row"), _lists(short, np.bincount(owner, minlength=part.num_rows))], ["row", "shingles"])


def _keyed(docs: DataFrame, text: str) -> DataFrame:
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.unhex(F.md5(body)).alias("key"), body.alias("text"))


def sketches(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Stored rows (`row`, `id`, `key`, `bands`): a number per row, the text's digest and its band values."""
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id).alias("id"), F.unhex(F.md5(body)).alias("key"), body.alias("text"))
    kind = docs.schema[id].dataType.simpleString()
    return materialize(rows.mapInArrow(_sketch, f"row long, id {kind}, key binary, bands array<long>"), "sketches")


def _similar(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs (`a`, `b`) of texts whose weighted Jaccard similarity reaches `least`."""
    side = lambda name: sets.select(F.col("row").alias(name), F.col("shingles").alias(f"of_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.filter(shared >= least * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


def shared_shingles(counts: np.ndarray, shingles: np.ndarray, columns: int = 8192) -> np.ndarray:
    """Matrix of the number of shingles that each two of a block's texts share."""
    owner = np.repeat(np.arange(len(counts)), counts)
    _, column, times = np.unique(shingles, return_inverse=True, return_counts=True)
    several = times[column] > 1
    column, owner = np.unique(column[several], return_inverse=True)[1], owner[several]
    shared = np.zeros((len(counts), len(counts)), np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, columns):
        i, j = np.searchsorted(column, [begin, begin + columns])
        present = np.zeros((len(counts), columns), np.float32)
        present[owner[i:j], column[i:j] - begin] = 1
        shared += present @ present.T
    return shared


def _settle(least: float):
    def links(block: pa.Table) -> pa.Table:
        row, root, part = (block.column(c).to_numpy() for c in ("row", "root", "part"))
        lists = block.column("shingles").combine_chunks()
        counts = np.diff(lists.offsets.to_numpy())
        shared = shared_shingles(counts, lists.flatten().to_numpy())
        apart = (root[:, None] < root[None]) & ((part[:, None] != part[None]) | (part.min() == part.max()))
        a, b = np.nonzero(apart & (shared >= least * (counts[:, None] + counts[None] - shared)))
        _, one = np.unique(np.stack([root[a], root[b]], 1), axis=0, return_index=True)
        return pa.table({"a": row[a[one]], "b": row[b[one]]})

    return links


def similar_links(bands: DataFrame, sets: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Links (`a`, `b`) that connect all texts which a chain of similar pairs connects.

    `bands` holds (`band`, `row`, `leader`, `n`) for the band values that n > 1
    distinct texts share, `sets` the `shingles` of these texts.
    """
    pairs = bands.filter("row != leader").select(F.col("row").alias("a"), F.col("leader").alias("b")).distinct()
    links = materialize(_similar(pairs, sets, least), "leader-links")
    classes = components(links)
    rooted = bands.filter("n > 2").join(classes, bands["row"] == classes["node"], "left")
    rooted = rooted.select("band", "row", "n", F.coalesce("root", "row").alias("root"))
    several = rooted.groupBy("band").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).filter("lo != hi").select("band")
    parts = F.ceil(F.col("n") / BLOCK)
    split = rooted.join(several, "band").select("band", "row", "root", F.pmod(F.xxhash64("row"), parts).alias("part"), parts.alias("parts"))
    blocks = split.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    blocks = blocks.select("band", "row", "root", "part", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    settled = blocks.join(sets, "row").groupBy("band", "i", "j").applyInArrow(_settle(least), "a long, b long")
    return links.unionAll(materialize(settled, "settled-links"))


def text_groups(docs: DataFrame, sketched: DataFrame, text: str = "text", least: float = SIMILARITY) -> DataFrame:
    """Stored rows, one per distinct text: its digest `key`, `least_id`, and whether it is the group's first (`row` = `root`)."""
    firsts = materialize(sketched.groupBy("key").agg(F.min("row").alias("row"), F.min("id").alias("least_id")), "distinct-texts")
    bands = sketched.join(firsts.select("row"), "row").select("row", F.explode("bands").alias("band"))
    leaders = bands.groupBy("band").agg(F.min("row").alias("leader"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = materialize(bands.join(leaders, "band"), "shared-bands")
    # Copies are reduced to one text per task before the shuffle. The texts wanted grow with the corpus, so none are broadcast.
    wanted = firsts.join(shared.select("row").distinct(), "row").select("key", "row").hint("merge")
    texts = _keyed(docs, text).groupBy("key").agg(F.first("text").alias("text")).join(wanted, "key").select("row", "text")
    sets = materialize(texts.mapInArrow(_shingle_sets, "row long, shingles array<int>"), "shingle-sets")
    classes = components(similar_links(shared, sets, least))
    rooted = firsts.join(classes, firsts["row"] == classes["node"], "left").select("key", "least_id", "row", F.coalesce("root", "row").alias("root"))
    return materialize(rooted, "text-groups")


def duplicate_classes(docs: DataFrame, id: str = "doc_id", text: str = "text", least: float = SIMILARITY) -> DataFrame:
    """Per row of `docs` its `id` and the least id of its group as `class_id`."""
    sketched = sketches(docs, id, text)
    groups = text_groups(docs, sketched, text, least)
    named = groups.groupBy("root").agg(F.min("least_id").alias("class_id"))
    of_text = groups.select("key", "root").join(named, "root").select("key", "class_id")
    return sketched.select(F.col("id").alias(id), "key").join(of_text, "key").drop("key")


def keep_one(docs: DataFrame, text: str = "text", least: float = SIMILARITY) -> DataFrame:
    """One row of `docs` for each group of near copies, with all its columns."""
    sketched = sketches(docs.select(F.col(text).alias("text"), F.lit(0).alias("id")), "id")
    kept = text_groups(docs, sketched, text, least).filter("row = root").select("key").hint("merge")
    key = F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))
    rows = docs.select(key.alias("key"), F.struct("*").alias("of")).groupBy("key").agg(F.first("of").alias("of"))
    return rows.join(kept, "key").select("of.*")
