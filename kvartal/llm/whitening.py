"""Whitening of embeddings: uncorrelated components of variance one.

Equal vectors are grouped first. Covariance, projection and checks then work on
distinct vectors with their multiplicities as weights, and every row takes the
result of its vector by a join. Sums and products of matrices are added up in
the tasks, so the driver only sees one matrix of dimensions x dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvartal.llm.vectors import comparable, matrix
from kvartal.plans.storage import materialize

MADE = {"n": "long", "deviation": "long", "whitened": "array<double>", "explained": "array<double>", "identity_error": "double"}
# Vectors that hold more than this share of the rows are spread over several tasks in the join; there are fewer than 1 / SHARE.
SHARE = 0.001


def summed(table: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], exact: bool = False) -> np.ndarray:
    """Sum of the arrays that `measure` makes of the batches of `table`; whole numbers of any size if `exact`."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0)
        for b in batches:
            if b.num_rows:
                total = measure(b) + (total if total.size else 0)
        values = pa.array([Decimal(int(v)) for v in total.ravel()], pa.decimal128(38)) if exact else pa.array(total.ravel())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), values], ["at", "value"])

    parts = table.mapInArrow(add, "at long, value " + ("decimal(38)" if exact else "double"))
    rows = sorted(parts.groupBy("at").agg(F.sum("value")).collect())
    return np.array([int(v) if exact else v for _, v in rows], object if exact else float)


def weighted_total(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The sum of the weights, then the weighted sum of each dimension, exactly."""
    ones = np.column_stack([np.ones(len(points), np.int64), points])
    if max(int(ones.max()), -int(ones.min())) * int(weights.sum()) >= 1 << 63:
        ones, weights = ones.astype(object), weights.astype(object)
    return (weights @ ones).astype(object)


def deviations(points: np.ndarray, n: int, mean: np.ndarray, rest: np.ndarray) -> list[int | None]:
    """Sum over the dimensions of (n * x - total) ** 2, where total = n * mean + rest; None beyond 64 bits."""
    near = points - mean
    reach = n * (max(int(near.max()), -int(near.min())) + 1)
    if reach * reach * points.shape[1] >= 1 << 63:
        near, rest = near.astype(object), rest.astype(object)
    sums = ((n * near - rest) ** 2).sum(axis=1).tolist()
    return [s if s < 1 << 63 else None for s in sums]


def whiten(rows: DataFrame, points: str = "points", components: int = 32, by_row: bool = True) -> DataFrame:
    """`rows` with their vectors of whole numbers projected on the principal components, each scaled to variance one.

    The fit is over all rows, or with `by_row` off over the distinct vectors.
    Adds `n` (vectors fitted), `deviation` (squared distance of n times the
    vector from the vectors' total), `whitened` and `explained` (per component,
    by falling variance, the value and the share of the variance) and
    `identity_error` (how far the covariance of the fitted whitened vectors is
    from the identity). Columns of `rows` with these names are replaced.

    Rows with a null or empty vector, or one of another length than most, are
    left out. Components without variance are left out too, so equal vectors
    alone give empty arrays. A `deviation` beyond 64 bits is null.
    """
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in (points, *MADE)]
    given = comparable(rows.select(F.struct(*kept or [F.lit(0).alias("none")]).alias("row"), F.col(f"`{points}`").alias("points")))
    groups = materialize(given.groupBy("points").agg(F.count(F.lit(1)).alias("copies")), "distinct-vectors")

    weight = lambda b: b.column("copies").to_numpy() if by_row else np.ones(b.num_rows, np.int64)
    totals = summed(groups, lambda b: weighted_total(matrix(b.column("points")), weight(b)), exact=True)
    if not len(totals):
        return given.limit(0).select("row.*", *[F.lit(None).cast(t).alias(c) for c, t in MADE.items()])
    n = int(totals[0])
    mean, rest = (totals[1:] // n).astype(np.int64), (totals[1:] % n).astype(np.int64)
    centred = lambda b: (matrix(b.column("points")) - mean) - rest / n

    def products(batch: pa.RecordBatch) -> np.ndarray:
        x = centred(batch)
        return x.T @ (x * weight(batch)[:, None])

    covariance = summed(groups, products).reshape(len(mean), -1) / n
    variances, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > max(variances.max(), 0) * len(mean) * np.finfo(float).eps]
    scaled, explained = axes[:, order] / np.sqrt(variances[order]), variances[order] / max(np.trace(covariance), 1e-300)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                white = centred(b) @ scaled
                ends = pa.array(np.arange(b.num_rows + 1) * len(order), pa.int32())
                far = pa.array(deviations(matrix(b.column("points")), n, mean, rest), pa.int64())
                columns = [b.column("points"), b.column("copies"), far, pa.ListArray.from_arrays(ends, pa.array(white.ravel()))]
                yield pa.RecordBatch.from_arrays(columns, ["points", "copies", "deviation", "whitened"])

    schema = "points array<long>, copies long, deviation long, whitened array<double>"
    white = materialize(groups.mapInArrow(project, schema), "whitened-vectors")

    def white_products(batch: pa.RecordBatch) -> np.ndarray:
        x = np.column_stack([np.ones(batch.num_rows), matrix(batch.column("whitened"))])
        return x.T @ (x * weight(batch)[:, None])

    error = 0.0
    if len(order):
        found = summed(white, white_products).reshape(len(order) + 1, -1) / n
        error = float(np.abs(found[1:, 1:] - np.outer(found[0, 1:], found[0, 1:]) - np.eye(len(order))).max())
    constants = {"n": F.lit(n), "explained": F.array(*[F.lit(float(v)) for v in explained]).cast("array<double>"), "identity_error": F.lit(error)}
    return join_back(given, white, groups).select("row.*", *[constants.get(c, F.col(c)).cast(t).alias(c) for c, t in MADE.items()])


def join_back(rows: DataFrame, results: DataFrame, groups: DataFrame) -> DataFrame:
    """Each row with the result of its vector; a vector of very many rows meets them in several tasks."""
    share = groups.agg(F.greatest(F.ceil(F.sum("copies") * SHARE), F.lit(1))).scalar()
    frequent = groups.filter(F.col("copies") > share).select("points", F.ceil(F.col("copies") / share).alias("parts"))
    spread = rows.join(F.broadcast(frequent), "points", "left").withColumn(
        "part", F.pmod(F.xxhash64("row"), F.coalesce("parts", F.lit(1)))
    )
    copies = results.withColumn("part", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("copies") / share), F.lit(1)) - 1)))
    return spread.join(copies.drop("copies"), ["points", "part"])
