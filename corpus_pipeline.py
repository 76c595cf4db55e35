"""From raw documents to packed training sequences, in five stages.

Each stage gets everything its predecessor kept, as a stored table, and returns
the documents to go on with; the last returns the packed pieces.  A stage whose
executors are lost starts again from the table before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.exact_copies import drop_exact_copies
from llm.language import with_known_languages
from llm.near_copies import drop_near_copies
from llm.own_ids import with_own_ids
from llm.packing import pack_documents
from llm.repeated_passages import STAGE_WINDOW_WORDS, cut_repeats
from tiered.session import materialize


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Reject texts in no language, and predict the language of those that name none."""
    return with_known_languages(docs)


def without_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first of equal texts."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds; a document of which nothing is left goes."""

    def cut(docs: DataFrame) -> DataFrame:
        left = cut_repeats(docs, STAGE_WINDOW_WORDS).filter("n_removed = 0 or n_removed < n_words")
        if "n_chars" in docs.columns:
            left = left.withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.length("text")))
        return left.select(docs.columns)

    return with_own_ids(docs, cut)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut and pack the tokens of what is left into sequences of 1,024."""
    return pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed pieces of the documents of ``root`` after all stages."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
