"""Runnable jobs over the tables of a folder: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvartal.llm import decontaminate, near_duplicates, passages, personal_data, pieces, quality, secret_scan, token_lengths, top_matches, toxicity, whitening
from kvartal.llm.vectors import grid_points
from kvartal.plans.storage import materialize
from kvartal.sources.tables import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def _spans(spans: Column) -> Column:
    """`kind:start:end` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_report(found: DataFrame, base: tuple[str, ...], plain: Callable[[Column], Column] = lambda span: F.lit(True)) -> DataFrame:
    """Counts of the `plain` spans of the `base` kinds, the digest of these spans, and all spans as text."""
    of = lambda kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds) & plain(s))
    return found.select(
        "doc_id",
        *[F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(_spans(of(base)), 256).alias("base_sha256"),
        _spans(F.col("spans")).alias("spans"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its quality measures and whether it is kept, by its own text and by its host's record."""
    docs = documents(spark, data_dir).select("doc_id", "text", "source")
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return quality.judge(docs).select(*columns)


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the passwords, keys and random strings in its text."""
    return _span_report(secret_scan.find_secrets(documents(spark, data_dir)), ("assign", "access", "hex"))


def token_length_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every token length that occurs, what a context limit at that length would cut off."""
    lengths = token_lengths.token_lengths(documents(spark, data_dir))
    # Stored, since the table reads it twice and the lengths come from encoding the whole corpus.
    return token_lengths.limit_table(materialize(token_lengths.length_histogram(lengths), "token-lengths"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the words that also stand in benchmark passages of ten words, and the items concerned."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    found = decontaminate.contamination(documents(spark, data_dir), benchmark)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the probability that its text is toxic, and whether it reaches the reporting threshold of 0.3."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    scored = toxicity.score(docs, toxicity.fit_on_labels(docs, labels))
    return scored.select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the group of texts that near copies connect it to, named by the group's least document id."""
    return near_duplicates.duplicate_classes(documents(spark, data_dir))


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the SentencePiece ids of its text, the three best segmentations, and whether the ids decode to the text."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return pieces.encode_texts(docs, check=True).withColumn("n_tokens", F.size("piece_ids").cast("long"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the email and IP addresses, card and phone numbers in its text, plain or disguised."""
    docs = documents(spark, data_dir)
    found = personal_data.find_personal_data(docs, personal_data.train_on(docs))
    return _span_report(found, personal_data.KINDS, lambda span: span["plain"])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of fifty words or more that stand in another document too, with one document that shares them."""
    return passages.repeated_passages(documents(spark, data_dir))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding on the 32 strongest principal components, scaled to variance one, one row per component."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    points = vectors.select("vec_id", grid_points(F.col("embedding"), 64, 1_000_000).alias("points"))
    found = whitening.whiten(points)
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part")
    found = found.select("vec_id", "n", "deviation", "identity_error", parts)
    component = (F.col("at") + 1).cast("int").alias("component")
    return found.select("vec_id", component, "n", "deviation", "part.whitened", "part.explained", "identity_error")


def embedding_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding the five others with the largest inner products."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    points = vectors.select("vec_id", grid_points(F.col("embedding"), 256).alias("points"))
    return top_matches.top_matches(points, points.filter(F.col("vec_id") % 50 == 0))
