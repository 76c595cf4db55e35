"""Exact token counts of a corpus for every context limit, from one histogram of document lengths.

Documents are tokenised once and aggregated by encoded length.  Sums over the
histogram's upper end then answer, for any limit, how many documents are longer
and how many tokens remain when they are truncated.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm.tokens import Encoder, read_ranks
from llm.words import chunks
from tiered.session import materialize

BLOCK = 1024
CHUNK_BYTES = 8 << 20


def length_histogram(docs: DataFrame, ranks: bytes | None = None) -> DataFrame:
    """``n_tokens`` and the number of ``documents`` of that length; a missing or empty text has length 0.

    ``ranks`` is the tokenizer's rank file (see ``read_ranks``).  Only the
    column ``text`` is read; an empty table gives an empty histogram.
    """
    ranks = ranks or read_ranks()

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks)
        for batch in batches:
            for part in chunks(batch, limit=CHUNK_BYTES):
                yield pa.RecordBatch.from_arrays([pa.array(encoder.lengths(part.column("text")))], ["n_tokens"])

    counted = docs.select("text").mapInArrow(lengths, "n_tokens long")
    return counted.groupBy("n_tokens").agg(F.count("*").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each context limit costs, for every length that occurs.

    Returns, per ``context_limit``: the ``documents`` of exactly that length,
    ``longer_documents``, ``share_within`` (the part of all documents that fit,
    so the smallest limit with at least q is the q-quantile),
    ``truncated_tokens`` (all tokens left when longer documents are cut at the
    limit) and ``total_tokens``.  Between two listed limits truncated_tokens
    grows by longer_documents per token.
    """
    tokens = F.col("n_tokens") * F.col("documents")
    sized = histogram.select("n_tokens", "documents", tokens.alias("tokens"), F.floor(F.col("n_tokens") / BLOCK).alias("block"))
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    blocks = sized.groupBy("block").agg(F.sum("documents").alias("block_documents"), F.sum("tokens").alias("block_tokens"))
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("block_documents").over(above), F.lit(0)).alias("documents_above"),
        F.coalesce(F.sum("block_tokens").over(above), F.lit(0)).alias("tokens_above"),
        F.sum("block_documents").over(whole).alias("all_documents"),
        F.sum("block_tokens").over(whole).alias("total_tokens"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    summed = sized.join(blocks, "block").select(
        "*",
        (F.coalesce(F.sum("documents").over(longer), F.lit(0)) + F.col("documents_above")).alias("longer_documents"),
        (F.coalesce(F.sum("tokens").over(longer), F.lit(0)) + F.col("tokens_above")).alias("longer_tokens"),
    )
    return summed.select(
        F.col("n_tokens").alias("context_limit"),
        "documents",
        "longer_documents",
        (1 - F.col("longer_documents") / F.col("all_documents")).alias("share_within"),
        (F.col("total_tokens") - F.col("longer_tokens") + F.col("longer_documents") * F.col("n_tokens")).alias("truncated_tokens"),
        "total_tokens",
    )


def token_count_report(spark: SparkSession, root: str) -> DataFrame:
    """Token totals of the documents of ``root`` under every context limit."""
    histogram = length_histogram(spark.read.parquet(f"{root}/documents.parquet"))
    return context_limits(materialize(histogram, "length-histogram"))  # read twice, so stored
