"""Natural groups of sale listings."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvartal import schemas as S
from kvartal.operators.features import flag_count
from kvartal.plans.storage import materialize

MEASURES = ["price", "area", "amenities"]


def listing_clusters(sales: DataFrame, k: int = 4, starts: int = 4) -> DataFrame:
    """Sale listings in `k` clusters by price, area and number of amenities, numbered from 1.

    The three measures weigh alike: logarithms of price and area, and the
    amenity count, each scaled to mean 0 and deviation 1. Clustering runs from
    several starts and the tightest result is kept.
    """
    rows = sales.select("listing_id", "price_usd", "total_area_m2", flag_count(S.AMENITY_FLAGS).alias("amenity_count"))
    raw = {"price": F.log10(F.col("price_usd") + 1), "area": F.log10(F.col("total_area_m2") + 1), "amenities": F.col("amenity_count").cast("double")}
    rows = materialize(rows.withColumns(raw), "cluster-measures")
    spread = rows.agg(*[f(m).alias(f"{m}_{name}") for m in MEASURES for name, f in (("mean", F.avg), ("deviation", F.stddev_pop))]).first()
    if spread["price_mean"] is None:
        return rows.select("listing_id", "price_usd", "total_area_m2", "amenity_count", F.lit(1).alias("cluster"))
    scale = lambda m: (F.col(m) - spread[f"{m}_mean"]) / spread[f"{m}_deviation"] if spread[f"{m}_deviation"] > 1e-12 else F.lit(0.0)
    points = VectorAssembler(inputCols=MEASURES, outputCol="point").transform(rows.withColumns({m: scale(m) for m in MEASURES})).persist()
    models = [KMeans(k=k, featuresCol="point", predictionCol="cluster", maxIter=100, seed=seed).fit(points) for seed in range(starts)]
    # Starts on the same points may leave a cluster without members, so more clusters win over a smaller sum.
    best = min(models, key=lambda m: (-sum(n > 0 for n in m.summary.clusterSizes), m.summary.trainingCost))
    points.unpersist()
    return best.transform(points).select("listing_id", "price_usd", "total_area_m2", "amenity_count", (F.col("cluster") + 1).alias("cluster"))
