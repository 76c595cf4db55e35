"""Streaming search and recommendation reports, and the streaming profile upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiered.functions.text import normal_form
from tiered.plans.accounts import compact_profiles, pending_merges, upsert_profiles
from tiered.streaming.common import append_unseen, file_stream, latest_by_key, run_available_now, update_log


def dedup_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    silver: str,
    checkpoint: str,
    keys: list[str],
    time_col: str,
    max_files_per_trigger: int | None = None,
):
    """Drop copies (identical rows sharing ``keys`` and ``time_col``) as they arrive, however late (see :func:`append_unseen`)."""
    stream = file_stream(spark, landing, schema, max_files_per_trigger=max_files_per_trigger)
    return run_available_now(stream.writeStream.foreachBatch(append_unseen(silver, keys, time_col)), checkpoint)


def search_trending(spark: SparkSession, silver: str, schema: StructType, target: str, checkpoint: str):
    """Searches per normalised term over one-hour windows sliding every fifteen minutes.

    Counts add up, so a micro-batch writes only its own to the update log at
    ``target`` and the stream keeps no state; a late search counts in its windows
    however late it arrives.  :func:`search_trending_current` adds the counts.
    """
    write = update_log(target)

    def add(batch: DataFrame, batch_id: int) -> None:
        terms = batch.withColumn("term", normal_form("query_text")).filter(F.col("term").isNotNull() & (F.col("term") != ""))
        counts = terms.groupBy(F.window("searched_at", "1 hour", "15 minutes").alias("w"), "term").agg(F.count(F.lit(1)).alias("searches"))
        write(counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "term", "searches"), batch_id)

    return run_available_now(file_stream(spark, silver, schema).writeStream.foreachBatch(add), checkpoint)


def search_trending_current(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).groupBy("window_start", "window_end", "term").agg(F.sum("searches").alias("searches"))


def recommendation_ctr(spark: SparkSession, silver: str, schema: StructType, target: str, checkpoint: str):
    """Running impressions and clicks per algorithm over the deduplicated impression stream."""
    shown = file_stream(spark, silver, schema).filter(F.col("clicked").isNotNull())
    counts = shown.groupBy("algorithm").agg(F.count(F.lit(1)).alias("impressions"), F.count_if(F.col("clicked")).alias("clicks"))
    return run_available_now(counts.writeStream.outputMode("update").foreachBatch(update_log(target)), checkpoint)


def recommendation_ctr_current(spark: SparkSession, target: str) -> DataFrame:
    current = latest_by_key(spark, target, ["algorithm"])
    return current.withColumn("ctr", F.col("clicks") / F.col("impressions"))


def users_upsert(
    spark: SparkSession, landing: str, schema: StructType, table_dir: str, checkpoint: str,
    max_files_per_trigger: int | None = None, compact_after: int = 50,
):
    """Merge each micro-batch of profile changes into the stored current-profile table.

    The merge keeps the newest version per account, so a batch replayed after a
    restart changes nothing.  Once ``compact_after`` merges have gathered, they
    are compacted into one.
    """
    changes = file_stream(spark, landing, schema, max_files_per_trigger=max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_profiles(spark, table_dir, batch)
        if pending_merges(spark, table_dir) >= compact_after:
            compact_profiles(spark, table_dir)

    return run_available_now(changes.writeStream.foreachBatch(merge), checkpoint)
