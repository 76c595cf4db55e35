"""Carry loads of playback events through bronze, silver and gold, touching only the days they bring.

Layers under ``root``:

* ``bronze/watch_history/load=<load>`` holds each load's rows as they came;
* ``silver/watch_history/event_date=<day>/load=<load>`` holds each event once;
* ``gold/user_engagement_daily/event_date=<day>`` is rebuilt for the days that a load touches;
* ``loads/load=<load>`` says what each finished load did.

Every step writes folders that belong to its load or its days alone, and writes
them whole, so a load that was stopped is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiered.functions.time import utc_date
from tiered.plans.engagement import engagement_per_day
from tiered.plans.shared import distinct_plays
from tiered.session import glob_paths, path_exists
from tiered.sinks.parquet import parquet_overwrite, parquet_replace_partitions, table_complete

LOAD_REPORT = "load string, event_date date, new_events bigint, gold_viewers bigint, gold_minutes double"


def _of_days(table: DataFrame, days: DataFrame) -> DataFrame:
    """The rows of some days of a table partitioned by ``event_date``; only their folders are read."""
    return table.filter(F.col("event_date").isin([r.event_date for r in days.collect()]))  # one value per day


def _new_events(spark: SparkSession, rows: DataFrame, silver: str, load: str) -> DataFrame:
    """The distinct events of a load that no other load has brought."""
    events = distinct_plays(rows).withColumn("event_date", utc_date("started_at")).withColumn("load", F.lit(load))
    if not path_exists(spark, silver):
        return events
    stored = _of_days(spark.read.schema(events.schema).parquet(silver), events.select("event_date").distinct())
    known = stored.filter(F.col("load") != load).select("watch_id", "event_date")
    return events.join(known, ["watch_id", "event_date"], "left_anti")


def unfinished_loads(spark: SparkSession, root: str) -> list[str]:
    """Loads that reached bronze but not yet gold, in order."""
    stored = [path.rsplit("load=", 1)[1].split("/")[0] for path in glob_paths(spark, f"{root.rstrip('/')}/bronze/watch_history/load=*/_SUCCESS")]
    return [load for load in stored if not table_complete(spark, f"{root.rstrip('/')}/loads/load={load}")]


def run_load(spark: SparkSession, root: str, load: str, rows: DataFrame | None = None) -> DataFrame:
    """Bring the playback events ``rows`` into all layers under ``root`` as the load named ``load``.

    Returns what the load did, one row per event date for which it brings events
    of known viewers: load, event_date, new_events, and gold's viewers and
    minutes of that date after this load.  A finished load is left as it is.  A
    load that stopped after it reached bronze can be run without ``rows``.  One
    load runs at a time; loads that were stopped must be finished before others.
    """
    root = root.rstrip("/")
    bronze, silver = f"{root}/bronze/watch_history/load={load}", f"{root}/silver/watch_history"
    gold, done = f"{root}/gold/user_engagement_daily", f"{root}/loads/load={load}"
    if not table_complete(spark, done):
        others = [other for other in unfinished_loads(spark, root) if other != load]
        if others:
            raise RuntimeError(f"finish these loads first: {', '.join(others)}")
        if not table_complete(spark, bronze):
            if rows is None:
                raise ValueError(f"load {load} has not reached bronze, so its rows are needed")
            parquet_overwrite(rows, bronze)
        events = _new_events(spark, spark.read.parquet(bronze), silver, load)
        parquet_replace_partitions(events.hint("rebalance", "event_date"), silver, ["event_date", "load"])

        known_viewers = spark.read.schema(events.schema).parquet(silver).filter(F.col("user_id").isNotNull())
        fresh = known_viewers.filter(F.col("load") == load).groupBy("event_date").agg(F.count(F.lit(1)).alias("new_events"))
        engagement = engagement_per_day(_of_days(known_viewers, fresh))
        parquet_replace_partitions(engagement.hint("rebalance", "event_date"), gold, ["event_date"])

        days = _of_days(spark.read.schema(engagement.schema).parquet(gold), fresh).groupBy("event_date")
        days = days.agg(F.count(F.lit(1)).alias("gold_viewers"), F.sum("minutes").alias("gold_minutes"))
        parquet_overwrite(fresh.join(days, "event_date"), done)
    return load_reports(spark, root).filter(F.col("load") == load)


def load_reports(spark: SparkSession, root: str) -> DataFrame:
    """What each finished load did, by load and event date."""
    stored = spark.read.schema(LOAD_REPORT).parquet(f"{root.rstrip('/')}/loads")
    return stored.select("load", "event_date", "new_events", "gold_viewers", "gold_minutes")
