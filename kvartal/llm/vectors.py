"""Vectors of whole numbers, shared by whitening and exact search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whole numbers up to here are exact as doubles.
LARGEST = float(1 << 53)


def grid_points(vector: Column, steps: float, shift: int = 0) -> Column:
    """Each entry as floor(entry * steps) + shift; null if the vector is null or holds null or non-finite entries.

    Entries beyond 2**53 steps count as 2**53 steps.
    """
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False)))
    inside = lambda c: F.greatest(F.least(c.cast("double") * steps, F.lit(LARGEST)), F.lit(-LARGEST))
    return F.when(finite, F.transform(vector, lambda c: F.floor(inside(c)) + shift))


def comparable(rows: DataFrame, points: str = "points") -> DataFrame:
    """The rows whose vector has the length that most vectors have, the greater one if two are equally frequent."""
    lengths = rows.filter(F.size(points) > 0).groupBy(F.size(points).alias("length")).count()
    usual = lengths.agg(F.max_by("length", F.struct("count", "length")).alias("length"))
    return rows.filter(F.size(points) == usual.scalar())


def matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list column, all of one length."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
