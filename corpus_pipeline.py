"""A corpus from raw documents to training tokens, stage by stage.

Each stage is a function of (spark, docs, data_dir). Its result is written as
Parquet and read again as the next stage's documents, so a lost executor costs
no more than a part of one stage. All stages but the last return the columns
of `documents`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kvartal.llm import decontaminate, near_duplicates, pieces, quality, secret_scan
from kvartal.plans.storage import materialize
from kvartal.sources.tables import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, or whose host mostly does."""
    return quality.keep_good(docs)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.keep_one(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def secret_masking(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords, keys and random strings in the texts by what they are."""
    return secret_scan.mask_secrets(docs)


def piece_encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn each text into SentencePiece ids, with its next best segmentations for sampling."""
    return pieces.encode_texts(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", quality_rules),
    ("near_duplicate_removal", near_duplicate_removal),
    ("benchmark_decontamination", benchmark_decontamination),
    ("secret_masking", secret_masking),
    ("piece_encoding", piece_encoding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus-{name.replace('_', '-')}")
    return docs
