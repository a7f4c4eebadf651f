"""Whitening and exact search against plain numpy over small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kvartal.llm.top_matches import top_matches
from kvartal.llm.vectors import grid_points
from kvartal.llm.whitening import whiten
from tests.llm.helpers import by_id

ODD = [[None, 1.0, 2.0], [float("nan"), 1.0, 2.0], [float("inf"), 0.0, 0.0], None, [], [1.0]]


def vectors(spark, rows, extra=""):
    return spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "vec_id long, embedding array<float>").withColumn(
        "points", grid_points(F.col("embedding"), 16)
    )


def some_vectors(n, size, seed=5):
    rng = np.random.default_rng(seed)
    mixed = rng.normal(size=(n, size)) @ rng.normal(size=(size, size))
    return [[float(x) for x in v] for v in mixed.round(2)]


def test_grid_points_drop_broken_vectors_and_limit_huge_entries(spark):
    got = by_id(vectors(spark, [[0.06, -0.01, 3e38], *ODD]), "vec_id")
    assert got[0]["points"] == [0, -1, 1 << 53]
    assert [got[i]["points"] for i in range(1, 5)] == [None] * 4


@pytest.mark.parametrize("by_row", [True, False])
def test_whitening_equals_numpy(spark, by_row):
    rows = some_vectors(60, 3)
    # One vector holds a third of all rows.
    rows = rows + [rows[0]] * 30 + ODD
    given = vectors(spark, rows).withColumn("n", F.lit("replaced")).withColumn("row", F.lit("kept"))
    got = by_id(whiten(given, components=2, by_row=by_row), "vec_id")
    assert sorted(got) == list(range(90))
    x = np.floor(np.array(rows[:90], np.float32).astype(float) * 16)
    fitted = x if by_row else np.unique(x, axis=0)
    mean, n = fitted.mean(axis=0), len(fitted)
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    expected = np.abs((x - mean) @ axes[:, ::-1][:, :2] / np.sqrt(values[::-1][:2]))
    white = np.array([got[i]["whitened"] for i in range(90)])
    assert np.allclose(np.abs(white), expected)
    assert np.allclose(got[0]["explained"], values[::-1][:2] / values.sum())
    assert got[0]["n"] == n and got[0]["identity_error"] < 1e-9 and got[0]["row"] == "kept"
    total = fitted.sum(axis=0).astype(int)
    assert [got[i]["deviation"] for i in range(90)] == [int(((n * v - total) ** 2).sum()) for v in x.astype(int)]


def test_whitening_of_equal_vectors_and_of_none(spark):
    same = whiten(vectors(spark, [[1.0, 2.0]] * 3)).collect()
    assert [(r["whitened"], r["deviation"], r["n"]) for r in same] == [([], 0, 3)] * 3
    assert whiten(vectors(spark, [None, []])).count() == 0
    flat = whiten(vectors(spark, [[1.0, 2.0], [3.0, 2.0]])).collect()
    assert sorted(round(r["whitened"][0], 9) for r in flat) in ([-1.0, 1.0],) and all(len(r["whitened"]) == 1 for r in flat)


def brute_force(points, queries, k):
    rows = []
    for q in queries:
        scores = sorted((-int(np.dot(points[q].astype(object), points[i].astype(object))), i) for i in points if i != q)
        rows += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("k", [1, 5])
def test_search_equals_brute_force(spark, monkeypatch, k):
    monkeypatch.setattr("kvartal.llm.top_matches.BLOCK_ITEMS", 90)
    monkeypatch.setattr("kvartal.llm.top_matches.BLOCK_QUERIES", 20)
    rows = some_vectors(300, 4)
    # Ties: forty copies of one vector, a zero vector, and one far longer than all others.
    rows = rows + [rows[7]] * 40 + [[0.0] * 4, [900.0, -900.0, 5.0, 1.0]] + [[None, 1.0, 1.0, 1.0], None, [1.0]]
    items = vectors(spark, rows).withColumn("score", F.lit("ignored"))
    got = top_matches(items, items.filter("vec_id % 7 = 0"), k)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    points = {i: np.floor(np.array(v, np.float32).astype(float) * 16).astype(int) for i, v in enumerate(rows[:342])}
    assert sorted(map(tuple, got.collect())) == brute_force(points, range(0, 342, 7), k)


def test_search_of_few_repeated_and_huge_vectors(spark):
    few = vectors(spark, [[1.0, 1.0], [2.0, 0.0], [3e38, 3e38]])
    got = sorted(map(tuple, top_matches(few.union(few), few).collect()))
    assert got[:2] == [(0, 1, 2, 2 * 16 << 53), (0, 2, 1, 512)]
    assert got[4:] == [(2, 1, 0, 2 * 16 << 53), (2, 2, 1, 32 << 53)]
    assert top_matches(few.limit(1), few.limit(1)).count() == 0
    assert top_matches(few.filter("false"), few.filter("false")).count() == 0
