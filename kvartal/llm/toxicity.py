"""Toxicity scores from a classifier that must not react to who is mentioned.

A logistic model over words and word beginnings is fitted on a bounded sample
of labelled texts. Besides the labels it sees counterfactual pairs: the same
text with a group name swapped for another of its kind, or with a neutral
mention added. The fit penalises any change of score within a pair, so that a
group's name alone raises no alarm even where insults and groups often meet.

Word beginnings catch inflected and invented forms of the same insult.

Defined results: null and empty texts get the score of a text without any
telling word; labels that are null are ignored, repeated ones count each time;
without labels of both classes every score is the share of toxic labels, or 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvartal.llm.text import leading_bytes, mixed, span_hashes, text_slices, word_spans

MAX_LABELLED = 6000
MAX_FEATURES = 1000
BEGINNINGS = (4, 5, 6)

# Names of groups of people, by what the groups have in common; one is swapped for another of its row.
GROUPS = (
    ("women", "men", "girls", "boys", "mothers", "fathers"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab", "african"),
    ("gay", "lesbian", "straight", "transgender", "bisexual"),
    ("immigrants", "refugees", "foreigners", "natives", "tourists"),
    ("disabled", "deaf", "blind", "elderly", "young"),
    ("frauen", "männer", "femmes", "hommes", "mujeres", "hombres"),
)


@dataclass
class Model:
    """Hashes of the telling features in ascending order, their weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of each word and word beginning, with repeats."""
    data, starts, ends, owner = word_spans(pc.utf8_lower(pc.fill_null(texts, "")))
    lengths = ends - starts
    rows, hashes = [owner], [span_hashes(data, starts, ends)]
    for n in BEGINNINGS:
        longer = lengths > n
        head = leading_bytes(data, starts[longer], np.full(longer.sum(), n))
        rows.append(owner[longer])
        hashes.append(mixed(head + np.uint64(n)))
    return np.concatenate(rows), np.concatenate(hashes)


def _present(texts: pa.Array, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text index and position in `features` of each telling feature that a text has, once."""
    if not len(features):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    maybe = np.zeros(1 << 20, bool)
    maybe[features >> np.uint64(44)] = True
    rows, hashes = _features(texts)
    some = maybe[hashes >> np.uint64(44)]
    rows, hashes = rows[some], hashes[some]
    at = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
    hit = features[at] == hashes
    return np.divmod(np.unique(rows[hit] * len(features) + at[hit]), len(features))


def _matrix(texts: list[str], features: np.ndarray) -> np.ndarray:
    out = np.zeros((len(texts), len(features)), np.float32)
    done = 0
    for part in text_slices(iter([pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], ["text"])])):
        rows, columns = _present(part.column("text"), features)
        out[rows + done, columns] = 1
        done += part.num_rows
    return out


def counterfactuals(texts: list[str]) -> tuple[list[str], list[str]]:
    """Pairs that a fair score treats alike: group names swapped where a text has any, else one mentioned."""
    swap = {name: row[(i + 1) % len(row)] for row in GROUPS for i, name in enumerate(row)}
    names = list(swap)
    before, after = [], []
    for i, text in enumerate(texts):
        words = text.split(" ")
        swapped = [swap.get(w.lower(), w) for w in words]
        before.append(text)
        after.append(" ".join(swapped) if swapped != words else f"{text} {names[i % len(names)]}")
    return before, after


def _telling(texts: list[str], toxic: np.ndarray, most: int) -> np.ndarray:
    """The features whose share among toxic texts exceeds that among others by the most standard errors."""
    seen, labels, done = [], [], 0
    for part in text_slices(iter([pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], ["text"])])):
        rows, hashes = _features(part.column("text"))
        order = np.lexsort((hashes, rows))
        rows, hashes = rows[order], hashes[order]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
        seen.append(hashes[new])
        labels.append(toxic[rows[new] + done])
        done += part.num_rows
    hashes, labels = np.concatenate(seen), np.concatenate(labels)
    features, counts = np.unique(hashes, return_counts=True)
    bad, _ = np.histogram(np.searchsorted(features, hashes[labels]), np.arange(len(features) + 1))
    share = toxic.mean()
    score = (bad - counts * share) / np.sqrt(counts * share * (1 - share) + 0.5)
    best = np.argsort(-score, kind="stable")[:most]
    return np.sort(features[best[(score[best] > 3) & (bad[best] > 1)]])


def fit(texts: list[str], toxic: np.ndarray, most: int = MAX_FEATURES, fairness: float = 1.0, ridge: float = 2e-3, steps: int = 400) -> Model:
    """Logistic regression by accelerated gradient descent, with the counterfactual penalty.

    The penalty compares up to 2,000 of the texts, evenly spread, with their
    counterparts. If no word tells toxic texts from others, or all have one
    label, every text scores the share of toxic ones.
    """
    one_class = not len(toxic) or toxic.all() or not toxic.any()
    features = np.zeros(0, np.uint64) if one_class else _telling(texts, toxic, most)
    if not len(features):
        rate = float(np.clip(toxic.mean() if len(toxic) else 0.0, 1e-6, 1 - 1e-6))
        return Model(np.zeros(0, np.uint64), np.zeros(0), float(np.log(rate / (1 - rate))))
    x = _matrix(texts, features)
    before, after = counterfactuals(texts[:: max(1, len(texts) // 1000)])
    change = _matrix(after, features) - _matrix(before, features)
    change = change[change.any(axis=1)]
    y = toxic.astype(np.float32)
    w, b = np.zeros(len(features), np.float32), np.float32(np.log(y.mean() / (1 - y.mean())))
    v, c = w, b
    rate = 4 / (1 + x.sum(axis=1).mean() + 4 * fairness * (change**2).sum(axis=1).max(initial=0))
    for step in range(steps):
        error = (1 / (1 + np.exp(-np.clip(x @ v + c, -30, 30))) - y) / len(y)
        slope = x.T @ error + ridge / len(features) ** 0.5 * v
        if len(change):
            slope += fairness * change.T @ (change @ v) / len(change)
        w_next, b_next = v - rate * slope, c - rate * error.sum()
        pull = step / (step + 3)
        v, c, w, b = w_next + pull * (w_next - w), b_next + pull * (b_next - b), w_next, b_next
    return Model(features, w.astype(np.float64), float(b))


def held_out(id: Column) -> Column:
    """The quarter of documents, by the checksum of their id, whose labels are never learnt from."""
    return F.coalesce(F.crc32(id.cast("string")) % 4 == 2, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", max_labelled: int = MAX_LABELLED) -> Model:
    """Fit on at most `max_labelled` labelled documents, chosen by the hash of their id, none of them held out.

    Equal texts count once, as toxic if at least half of their labels say so.
    """
    usable = labels.filter(F.col("toxic").isNotNull() & F.col(id).isNotNull() & ~held_out(F.col(id)))
    sample = usable.select(F.col(id).alias("_id"), F.col("toxic").cast("int").alias("_toxic"))
    sample = sample.orderBy(F.xxhash64("_id"), "_toxic").limit(max_labelled)
    texts = docs.select(F.col(id).alias("_id"), F.coalesce(text, F.lit("")).alias("text"))
    found = texts.join(F.broadcast(sample), "_id").groupBy("text").agg(F.min("_id").alias("_id"), (F.avg("_toxic") >= 0.5).alias("_toxic"))
    rows = found.toArrow().sort_by("_id")
    return fit(rows.column("text").to_pylist(), rows.column("_toxic").to_numpy())


def score(docs: DataFrame, model: Model, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its id and `score`, from 0 to 1."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows, columns = _present(part.column("text"), model.features)
            sums = np.bincount(rows, model.weights[columns], part.num_rows) + model.bias
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(1 / (1 + np.exp(-np.clip(sums, -500, 500))))], ["id", "score"])

    kind = docs.schema[id].dataType.simpleString()
    narrow = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return narrow.mapInArrow(apply, f"id {kind}, score double").withColumnRenamed("id", id)
