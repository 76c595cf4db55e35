"""Exact duplicates among documents, with the most frequent texts settled without a shuffle.

Two texts are equal when they are identical after each run of white space
(space and 0x09 to 0x0D) is replaced by one space; a missing text counts as
empty.  Texts are compared by SHA-256.

A Misra-Gries summary (Spark's ``approx_top_k`` keeps one) names the digests
that may be frequent; their exact sizes are then counted.  These winners are at
most ``HEAVY_DIGESTS`` rows, so they are broadcast and their documents leave
before the shuffle, whatever share of the table they hold.  Every other digest
is rare enough for ordinary grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.own_ids import with_own_ids
from tiered.session import materialize

SPACES = r"[\x20\x09-\x0D]+"

#: Digests the summary reports, and those it tracks to find them.
HEAVY_DIGESTS = 1000
TRACKED_DIGESTS = 16384

EXACT_COPY_REPORT_SQL = r"""
WITH d AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       text_sha256
FROM d WINDOW same AS (PARTITION BY text_sha256)
"""


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 of the white-space-normalised text."""
    plain = F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " ")
    return docs.select("doc_id", F.sha2(plain, 256).alias("text_sha256"))


def _groups(digests: DataFrame) -> DataFrame:
    return digests.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))


def exact_copies(docs: DataFrame) -> DataFrame:
    """For each document, the copy that stays and the size of its group.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    doc_id, keep_id (the smallest id among equal texts), group_size, kept and
    text_sha256, one row per input row.  A row without an id is counted and
    never stays unless all its copies lack one too; then keep_id is null and
    kept false.  Rows that repeat an id are reported alike.  An empty table
    gives an empty result.
    """
    digests = materialize(text_digests(docs), "text-digests")
    frequent = digests.agg(F.expr(f"approx_top_k(text_sha256, {HEAVY_DIGESTS}, {TRACKED_DIGESTS})").alias("top"))
    frequent = frequent.select(F.explode("top.item").alias("text_sha256"))
    winners = _groups(digests.join(F.broadcast(frequent), "text_sha256", "left_semi")).filter("group_size > 1")
    winners = F.broadcast(materialize(winners, "frequent-texts"))
    heavy = digests.join(winners, "text_sha256")
    rare = digests.join(winners, "text_sha256", "left_anti")
    rare = rare.join(_groups(rare), "text_sha256")
    kept = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept")
    return heavy.unionByName(rare).select("doc_id", "keep_id", "group_size", kept, "text_sha256")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, one with the smallest id; rows without an id stay."""

    def drop(docs: DataFrame) -> DataFrame:
        dropped = exact_copies(docs).filter("not kept and keep_id is not null").select("doc_id")
        return docs.join(dropped.hint("merge"), "doc_id", "left_anti").select(docs.columns)

    return with_own_ids(docs, drop)


def exact_copy_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document of ``root`` with the copy that stays in its place."""
    return exact_copies(spark.read.parquet(f"{root}/documents.parquet"))
