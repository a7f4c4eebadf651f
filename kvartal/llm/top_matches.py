"""Exact search for the vectors with the largest inner products, by a table of distances to pivots.

With one more coordinate that gives all items the same norm, a larger inner
product is a smaller distance. The distances of every item to a few dozen
pivots are computed once. By the triangle inequality each pivot bounds the
distance of an item from a query, and the best of these bounds puts the items
in order: a search can stop at the first item whose bound is below the results
found so far. Bounds only decide how early a search stops, never its result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kvartal.llm.vectors import LARGEST, comparable, matrix
from kvartal.plans.storage import materialize

PIVOTS = 32
# Pivots are chosen from so many items; any choice gives the same result.
PIVOT_SAMPLE = 1024
BLOCK_ITEMS = 8192
BLOCK_QUERIES = 32768
# Items evaluated at a time, in the order of their bounds.
STEP = 256


def inner(items: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact; beyond 64 bits the nearest number of 64 bits."""
    if float(np.abs(items).max(initial=0)) * float(np.abs(query).sum()) < LARGEST:
        return (items.astype(float) @ query.astype(float)).astype(np.int64)
    whole = items.astype(object) @ query.astype(object)
    return np.clip(whole, -(1 << 63), (1 << 63) - 1).astype(np.int64)


def far_apart(points: np.ndarray, n: int) -> np.ndarray:
    """Indexes of up to n different points, each the farthest from those before it."""
    chosen, nearest = [0], np.full(len(points), np.inf)
    while len(chosen) < n:
        nearest = np.minimum(nearest, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
        if not nearest.max():
            break
        chosen.append(int(nearest.argmax()))
    return np.array(chosen)


def best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the k largest scores, smaller ids first among equals."""
    return np.lexsort((ids, -scores))[:k]


class PivotTable:
    """Bounds of inner products from distances to pivots. `largest` is the greatest squared norm of an item."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, largest: float, k: int):
        self.ids, self.points, self.largest, self.k = ids, points, largest, k
        self.norms = (points.astype(float) ** 2).sum(axis=1)

    def _distances(self, points: np.ndarray, extra: np.ndarray) -> np.ndarray:
        x = points.astype(float)
        square = (x**2).sum(axis=1)[:, None] + self.norms - 2 * x @ self.points.T.astype(float)
        return np.sqrt(np.maximum(square, 0) + (extra[:, None] - self._extra(self.norms)) ** 2).astype(np.float32)

    def _extra(self, norms: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.largest - norms, 0))

    def of_items(self, points: np.ndarray) -> np.ndarray:
        return self._distances(points, self._extra((points.astype(float) ** 2).sum(axis=1)))

    def of_queries(self, points: np.ndarray) -> np.ndarray:
        return self._distances(points, np.zeros(len(points)))

    def search(self, query_id: int, query: np.ndarray, to_pivots: np.ndarray, ids: np.ndarray, items: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best of `items` for the query; those that k pivots surpass may be missing."""
        size = float((query.astype(float) ** 2).sum()) + self.largest
        apart = np.abs(table - to_pivots).max(axis=1).astype(float)
        # Distances are rounded to 24 bits, and the slack is far above what that can change.
        bounds = (size - apart**2) / 2 + 1e-5 * size + 1
        known = np.sort(inner(self.points[self.ids != query_id], query))[::-1]
        least = int(known[self.k - 1]) if len(known) >= self.k else -(1 << 63)
        order = np.flatnonzero((bounds >= least) & (ids != query_id))
        order = order[np.argsort(-bounds[order])]
        best, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for start in range(0, len(order), STEP):
            if bounds[order[start]] < least:
                break
            part = order[start : start + STEP]
            best, scores = np.append(best, ids[part]), np.append(scores, inner(items[part], query))
            top = best_of(best, scores, self.k)
            best, scores = best[top], scores[top]
            if len(scores) == self.k:
                least = max(least, int(scores[-1]))
        return best, scores


def top_matches(items: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", points: str = "points", pivots: int = PIVOTS) -> DataFrame:
    """For each query the k items with the largest inner products: `query_id`, `rank`, `key`, `score`.

    `items` and `queries` have a whole number `key` and vectors of whole numbers
    `points`. Equal scores rank by key. An item with the key of a query is that
    query itself and never its match. If rows repeat a key, the one with the
    least vector counts. Rows with a null key, a null or empty vector, or one of
    another length than most items have, take no part. A query with fewer than
    k items to match gets all of them. Scores beyond 64 bits are given as the
    nearest number of 64 bits.

    Items and queries meet in blocks of bounded size, as many as needed.
    """
    name = f"`{key}`"
    once = lambda df: df.filter(F.col(name).isNotNull()).groupBy(F.col(name).cast("long").alias("id")).agg(F.min(f"`{points}`").alias("points"))
    stored = materialize(once(comparable(items.select(name, F.col(f"`{points}`").alias(points)), points)), "search-items")
    square = F.aggregate("points", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    n_items, largest = stored.agg(F.count(F.lit(1)), F.max(square)).first()
    result = f"query_id long, rank int, {name} long, score long"
    if not n_items:
        return items.sparkSession.createDataFrame([], result)

    sample = stored.orderBy(F.xxhash64("id"), "id").limit(PIVOT_SAMPLE).toArrow()
    sampled = matrix(sample.column("points").combine_chunks())
    chosen = far_apart(sampled.astype(float), pivots)
    table = PivotTable(sample.column("id").to_numpy()[chosen], sampled[chosen], largest, k)
    wanted = materialize(once(queries).filter(F.size("points") == sampled.shape[1]), "search-queries")
    item_blocks = F.lit(math.ceil(n_items / BLOCK_ITEMS))
    query_blocks = F.lit(max(1, math.ceil(wanted.count() / BLOCK_QUERIES)))

    def measured(rows: DataFrame, of_queries: bool) -> DataFrame:
        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                if b.num_rows:
                    found = (table.of_queries if of_queries else table.of_items)(matrix(b.column("points")))
                    ends = pa.array(np.arange(b.num_rows + 1) * found.shape[1], pa.int32())
                    columns = [b.column("id"), b.column("points"), pa.ListArray.from_arrays(ends, pa.array(found.ravel()))]
                    yield pa.RecordBatch.from_arrays(columns, ["id", "points", "distances"])

        return rows.mapInArrow(measure, "id long, points array<long>, distances array<float>")

    every = lambda blocks: F.explode(F.sequence(F.lit(0), blocks - 1))
    own = lambda blocks: F.pmod(F.xxhash64("id"), blocks).cast("int")
    left = measured(stored, False).withColumn("item_block", own(item_blocks)).withColumn("query_block", every(query_blocks))
    right = measured(wanted, True).withColumn("query_block", own(query_blocks)).withColumn("item_block", every(item_blocks))

    def search(items: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[int, np.ndarray, np.ndarray]] = []
        if items.num_rows and queries.num_rows:
            ids = items.column("id").to_numpy()
            x, y = (matrix(t.column("points").combine_chunks()) for t in (items, queries))
            near, far = (matrix(t.column("distances").combine_chunks()) for t in (items, queries))
            for i, q in enumerate(queries.column("id").to_pylist()):
                found.append((q, *table.search(q, y[i], far[i], ids, x, near)))
        sizes = [len(f[1]) for f in found]
        flat = lambda j: np.concatenate([f[j] for f in found]) if found else np.zeros(0, np.int64)
        return pa.table({"query_id": np.repeat(np.array([f[0] for f in found], np.int64), sizes), "id": flat(1), "score": flat(2)})

    blocks = ["item_block", "query_block"]
    found = left.groupBy(*blocks).cogroup(right.groupBy(*blocks)).applyInArrow(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
