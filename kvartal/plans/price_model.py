"""A model of sale prices: trained on most listings, stored, and measured on the others."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvartal import schemas as S
from kvartal.operators.features import FILLED_CATEGORIES, FILLED_NUMBERS, derived_measures, fill_gaps, gap_values
from kvartal.operators.stats import exact_quantiles
from kvartal.plans.storage import materialize

NUMBERS = ["rooms", "floor", "total_floors", "age", "ceiling_height", "furnished", "commission", "negotiable"]
CATEGORIES = ["region", "district", "seller_type", *FILLED_CATEGORIES]
MODEL_COLUMNS = ["listing_id", "price_usd", "total_area_m2", *NUMBERS, *CATEGORIES, *S.ALL_FLAGS]
# One listing in five measures the model and never trains it.
HELD_OUT_ONE_IN = 5


def held_out(listing_id: Column) -> Column:
    """Whether a listing is left out of the training, by a hash of its id."""
    return F.pmod(F.xxhash64(listing_id), F.lit(HELD_OUT_ONE_IN)) == 0


def _inputs(listings: DataFrame, gaps: dict) -> DataFrame:
    """The listings with the logarithm of their area and without gaps."""
    area = F.log(F.greatest(F.col("total_area_m2"), F.lit(1.0)))
    rows = listings.withColumn("log_area", area).withColumns({c: F.col(c).cast("double") for c in NUMBERS})
    rows = derived_measures(fill_gaps(rows, gaps))
    return rows.fillna(0.0, [*NUMBERS, "log_area", "floor_ratio"]).fillna("unknown", CATEGORIES)


def fit_price_model(sales: DataFrame) -> tuple[PipelineModel, dict]:
    """A model of the logarithm of the price, and what fills the gaps of its inputs; both from these listings alone."""
    gaps = gap_values(sales, [*NUMBERS, *[c for c in FILLED_NUMBERS if c not in NUMBERS]])
    codes, encoded = [f"{c}_code" for c in CATEGORIES], [f"{c}_flags" for c in CATEGORIES]
    numbers = ["log_area", *NUMBERS, *[f"{c}_missing" for c in FILLED_NUMBERS], "floor_ratio", "amenity_count", "nearby_count", *S.ALL_FLAGS]
    stages = [
        StringIndexer(inputCols=CATEGORIES, outputCols=codes, handleInvalid="keep"),
        OneHotEncoder(inputCols=codes, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=[*numbers, *encoded], outputCol="inputs"),
        LinearRegression(featuresCol="inputs", labelCol="log_price", predictionCol="log_predicted", regParam=0.01),
    ]
    return Pipeline(stages=stages).fit(_inputs(sales, gaps).withColumn("log_price", F.log("price_usd"))), gaps


def price_model(sales: DataFrame, path: str) -> DataFrame:
    """Every sale listing with its price, the price predicted from its other attributes, and whether it was held out.

    The fitted model is stored under `path`, its errors on the held-out listings
    beside it, and the predictions come from the stored model.
    """
    rows = materialize(sales.select(*MODEL_COLUMNS, held_out(F.col("listing_id")).alias("held_out")), "sale-listings")
    known = rows.filter(~F.col("held_out"))
    if known.isEmpty():
        raise ValueError("no listings to train a price model on")
    model, gaps = fit_price_model(known)
    model.write().save(f"{path}/model")
    predicted = PipelineModel.load(f"{path}/model").transform(_inputs(rows, gaps))
    result = materialize(predicted.select("listing_id", "price_usd", F.exp("log_predicted").alias("predicted_usd"), "held_out"), "predicted-prices")
    prediction_errors(result).write.parquet(f"{path}/errors")
    return result


def prediction_errors(predicted: DataFrame) -> DataFrame:
    """Median relative error on the held-out listings, of the model and of guessing the median price of the others."""
    guess = exact_quantiles(predicted.filter("NOT held_out"), "price_usd", [0.5])[0]
    tested = predicted.filter("held_out")
    errors = []
    for value in (F.col("predicted_usd"), F.lit(guess)):
        error = F.abs(value - F.col("price_usd")) / F.col("price_usd")
        errors += exact_quantiles(tested.select(error.alias("error")), "error", [0.5])
    return predicted.sparkSession.createDataFrame([tuple(errors)], "median_error double, median_error_of_guess double")
