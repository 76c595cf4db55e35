"""Silver playback events: keyed on the event id, optionally partitioned by event date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiered.functions.time import utc_date
from tiered.plans.bronze import run_concurrently
from tiered.plans.shared import distinct_plays, with_identity
from tiered.plans.tables import load
from tiered.sinks.parquet import WriteResult, parquet_overwrite, parquet_replace_partitions

# What identifies a row of each event table.
EVENT_KEYS = {
    "watch_history": ["watch_id"],
    "reviews": ["review_id"],
    "recommendation_logs": ["request_id", "position"],
    "search_logs": ["search_id"],
}


def write_event_silver(spark: SparkSession, root: str, silver_dir: str, parallelism: int = 4) -> None:
    """Write every export to ``<silver_dir>/<table>.parquet`` without its repeated rows.

    Event tables keep one row per event and say so in their schema, so reports
    that read them do not look for repeats again.
    """

    def one(item) -> WriteResult:
        name, df = item
        unique = with_identity(df, EVENT_KEYS[name]) if name in EVENT_KEYS else df.distinct()
        return parquet_overwrite(unique, f"{silver_dir.rstrip('/')}/{name}.parquet")

    run_concurrently(one, list(load(spark, root).items()), parallelism)


def write_silver_events(watch_history: DataFrame, silver_dir: str) -> WriteResult:
    """Write ``<silver_dir>/watch_history``: one row per ``watch_id``, nothing else dropped.

    Redelivered copies are identical, so the result does not depend on which
    copy survives; rows with null keys are kept.
    """
    return parquet_overwrite(distinct_plays(watch_history), f"{silver_dir.rstrip('/')}/watch_history")


def write_events_by_date(watch_history: DataFrame, target: str) -> WriteResult:
    """Write distinct events partitioned by UTC ``event_date``.

    Only the dates present in the input are replaced, so a late batch rewrites
    its own days and leaves the rest; date filters on the result read only the
    matching folders.  Rows are clustered by date before the write so each
    task writes few files; a large day is split over several tasks.
    """
    events = distinct_plays(watch_history).withColumn("event_date", utc_date("started_at"))
    return parquet_replace_partitions(events.hint("rebalance", "event_date"), target, ["event_date"])


def events_per_date(spark: SparkSession, target: str) -> DataFrame:
    """``event_date, events`` read back from a date-partitioned event table."""
    return spark.read.parquet(target).groupBy("event_date").agg(F.count_distinct("watch_id").alias("events"))
