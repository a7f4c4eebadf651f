"""Token lengths of a corpus as an exact histogram that answers every context limit.

Documents are reduced to one count per encoded length. Sums over all longer
lengths then tell, for any limit, how many documents exceed it, how many
tokens survive truncation and which share of documents fits, without reading
a text again.

Defined results: a null or empty text has length 0; repeated rows count each
time; an empty table gives an empty histogram.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kvartal.llm.secret_scan import byte_pair_encoding
from kvartal.llm.text import text_slices, tokenizer_file

BLOCK = 256


def token_lengths(docs: DataFrame, text: str = "text", ranks: str | None = None) -> DataFrame:
    """`n_tokens` of every document's whole text under a byte-pair vocabulary."""
    path = ranks or tokenizer_file("byte_bpe_50k.tiktoken")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_pair_encoding(path).encode_ordinary
        for part in text_slices(batches):
            lengths = [len(encode(t)) for t in pc.fill_null(part.column("text"), "").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], ["n_tokens"])

    return docs.select(F.col(text).alias("text")).mapInArrow(count, "n_tokens long")


def length_histogram(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """`n_docs` by `n_tokens`."""
    return lengths.groupBy(F.col(length).alias("n_tokens")).agg(F.count(F.lit(1)).alias("n_docs"))


def limit_table(histogram: DataFrame) -> DataFrame:
    """For each length that occurs, what a context limit of that many tokens would do to the corpus.

    Columns: `n_tokens`, `n_docs` of that very length, `docs_over` (longer
    documents), `tokens_over` (their tokens), `truncated_tokens` (tokens left if
    every document is cut to the limit), `total_tokens` (without a limit) and
    `share_fitting` (documents of at most that length: the length is the quantile
    of that share). The limits between two lengths follow from the row below, see
    `at_limits`.

    The sums run inside blocks of lengths and over one total per block, so no
    task ever holds more than a block.
    """
    blocks = histogram.withColumn("_block", F.floor(F.col("n_tokens") / BLOCK))
    sums = [F.sum("n_docs").alias("_docs"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("_tokens")]
    later = Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = blocks.groupBy("_block").agg(*sums).select(
        "_block",
        F.coalesce(F.sum("_docs").over(later), F.lit(0)).alias("_docs_later"),
        F.coalesce(F.sum("_tokens").over(later), F.lit(0)).alias("_tokens_later"),
        F.sum("_docs").over(every).alias("_all_docs"),
        F.sum("_tokens").over(every).alias("total_tokens"),
    )
    longer = Window.partitionBy("_block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    suffix = blocks.join(totals, "_block").select(
        "n_tokens",
        "n_docs",
        (F.coalesce(F.sum("n_docs").over(longer), F.lit(0)) + F.col("_docs_later")).alias("docs_over"),
        (F.coalesce(F.sum(F.col("n_docs") * F.col("n_tokens")).over(longer), F.lit(0)) + F.col("_tokens_later")).alias("tokens_over"),
        "total_tokens",
        "_all_docs",
    )
    return suffix.select(
        "n_tokens",
        "n_docs",
        "docs_over",
        "tokens_over",
        (F.col("total_tokens") - F.col("tokens_over") + F.col("docs_over") * F.col("n_tokens")).alias("truncated_tokens"),
        "total_tokens",
        (1 - F.col("docs_over") / F.col("_all_docs")).alias("share_fitting"),
    )


def at_limits(table: DataFrame, limits: list[int]) -> DataFrame:
    """`limit`, `docs_over` and `truncated_tokens` for any stated limits, from the rows of `limit_table`."""
    out = []
    for limit in limits:
        longer = F.col("n_tokens") > limit
        out.append(
            table.agg(
                F.lit(limit).cast("long").alias("limit"),
                F.coalesce(F.sum(F.when(longer, F.col("n_docs"))), F.lit(0)).alias("docs_over"),
                F.coalesce(F.sum(F.col("n_docs") * F.least(F.col("n_tokens"), F.lit(limit))), F.lit(0)).alias("truncated_tokens"),
            )
        )
    result = out[0]
    for more in out[1:]:
        result = result.unionAll(more)
    return result


def length_quantile(table: DataFrame, share: float) -> DataFrame:
    """One row with `n_tokens`, the least length that at least `share` of the documents do not exceed."""
    return table.filter(F.col("share_fitting") >= share).agg(F.min("n_tokens").alias("n_tokens"))
