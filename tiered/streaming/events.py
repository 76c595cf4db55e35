"""Streaming jobs over playback events landing as files.

* :func:`ingest_events` – files to a bronze table partitioned by arrival date.
* :func:`dedup_events` – redelivered copies dropped as they arrive.
* :func:`title_minutes_hourly` – hourly plays and minutes per title, late events included.
* :func:`user_sessions` – viewer sessions kept current as events arrive.
* :func:`late_events_report` – hourly plays with a one-hour watermark and the rows it discards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiered.functions.measures import valid_minutes
from tiered.functions.time import utc_date
from tiered.operators.sessions import sessions_within_hours, stitch_sessions
from tiered.session import glob_paths, materialize
from tiered.streaming.common import append_unseen, file_stream, run_available_now, update_log


def ingest_events(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    bronze: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
):
    """Append landing files to ``bronze`` partitioned by ``ingest_date`` (UTC date of ``ingested_at``).

    The file sink commits each batch in its metadata log together with the
    checkpoint, so a stop and restart neither loses nor repeats a file's rows.
    """
    events = file_stream(spark, landing, schema, fmt, max_files_per_trigger).withColumn("ingest_date", utc_date("ingested_at"))
    writer = events.writeStream.format("parquet").outputMode("append").partitionBy("ingest_date").option("path", bronze)
    return run_available_now(writer, checkpoint)


def dedup_events(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    silver: str,
    checkpoint: str,
    key: str = "watch_id",
    arrival: str = "ingested_at",
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
):
    """Keep the first delivery of each event id, also of events whose file lands days late (see :func:`append_unseen`)."""
    stream = file_stream(spark, landing, schema, fmt, max_files_per_trigger)
    return run_available_now(stream.writeStream.foreachBatch(append_unseen(silver, [key], arrival)), checkpoint)


def title_minutes_hourly(spark: SparkSession, silver: str, schema: StructType, target: str, checkpoint: str):
    """Hourly plays and valid minutes per title from the deduplicated event stream.

    Plays and minutes add up, so a micro-batch writes only its own sums to the
    update log at ``target`` and the stream keeps no state; a late event counts in
    its hour however late it arrives.  :func:`title_minutes_current` adds the sums.
    """
    events = file_stream(spark, silver, schema).filter(F.col("movie_id").isNotNull())
    write = update_log(target)

    def add(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy("movie_id", F.window("started_at", "1 hour").alias("w")).agg(
            F.count(F.lit(1)).alias("plays"), F.coalesce(F.sum(valid_minutes()), F.lit(0.0)).alias("minutes")
        )
        write(sums.select("movie_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "plays", "minutes"), batch_id)

    return run_available_now(events.writeStream.foreachBatch(add), checkpoint)


def title_minutes_current(spark: SparkSession, target: str) -> DataFrame:
    sums = spark.read.parquet(target).groupBy("movie_id", "window_start", "window_end")
    return sums.agg(F.sum("plays").alias("plays"), F.sum("minutes").alias("minutes"))


def user_sessions(spark: SparkSession, silver: str, schema: StructType, target: str, checkpoint: str, gap_minutes: int = 30):
    """Keep every viewer's sessions current as deduplicated events arrive; nothing is dropped for lateness.

    For each viewer a micro-batch touches, only the sessions its events can
    change are rebuilt: from the viewer's first stored session that ends
    within ``gap_minutes`` of the batch's earliest event (or from that event).
    Earlier sessions end more than a gap before any new event, so they stand.
    The rebuild reads the stored events from that point on (a time filter that
    reaches the Parquet scan) and writes the sessions to the update log with
    the point it rebuilt from; :func:`user_sessions_current` resolves the log.
    The log is partitioned by the day a session ends, and a micro-batch reads it
    only from the day its earliest event can reach back to.
    """
    events = file_stream(spark, silver, schema).filter(F.col("user_id").isNotNull())
    gap_micros = gap_minutes * 60 * 1_000_000

    def rebuild(batch: DataFrame, batch_id: int) -> None:
        touched = materialize(batch.groupBy("user_id").agg(F.min("started_at").alias("t_min")), "touched-viewers")
        earliest = touched.agg(F.date_format(utc_date(F.min("t_min") - F.expr(f"interval {gap_minutes} minutes")), "yyyy-MM-dd")).first()[0]
        if earliest is None:
            return
        if glob_paths(spark, f"{target.rstrip('/')}/batch_id=*/_SUCCESS"):
            stored = user_sessions_current(spark, target, since=earliest).join(touched, "user_id")
            reach = stored.filter(F.unix_micros("session_end") >= F.unix_micros("t_min") - F.lit(gap_micros))
            first_hit = reach.groupBy("user_id").agg(F.min("session_start").alias("s0"))
            start = F.least("t_min", F.coalesce("s0", "t_min"))
            ranges = touched.join(first_hit, "user_id", "left").select("user_id", start.alias("range_start"))
        else:
            ranges = touched.select("user_id", F.col("t_min").alias("range_start"))
        ranges = materialize(ranges, "session-ranges")
        lowest = ranges.agg(F.min("range_start")).first()[0]
        history = spark.read.schema(schema).parquet(silver).filter(F.col("user_id").isNotNull() & (F.col("started_at") >= F.lit(lowest)))
        # Summed by hour before the join by viewer, so no task holds all plays of a busy viewer.
        # No session goes on across the point that its viewer is rebuilt from.
        local = sessions_within_hours(history, ["user_id"], "started_at", gap_minutes, [("minutes", valid_minutes())])
        local = local.join(ranges, "user_id").filter(F.col("session_start") >= F.col("range_start"))
        sessions = stitch_sessions(local, ["user_id", "range_start"], gap_minutes, ["minutes"])
        rows = sessions.withColumn("end_date", utc_date("session_end")).hint("rebalance", "end_date")
        rows.write.mode("overwrite").partitionBy("end_date").parquet(f"{target.rstrip('/')}/batch_id={batch_id}")

    writer = events.select("user_id", "started_at").writeStream.foreachBatch(rebuild)
    return run_available_now(writer, checkpoint)


def user_sessions_current(spark: SparkSession, target: str, since: str | None = None) -> DataFrame:
    """The current sessions in an update log written by :func:`user_sessions`, or those ending on the day ``since`` or later.

    A session row of batch ``b`` stands unless a later batch rebuilt its
    viewer from a point at or before the session's start.  A rebuild goes on to
    the viewer's last event, so whatever replaces a session ends no earlier and
    is read with it.
    """
    log = spark.read.parquet(target)
    if since is not None:
        log = log.filter(F.col("end_date") >= F.lit(since).cast("date"))
    later = Window.partitionBy("user_id").orderBy(F.col("batch_id").desc()).rangeBetween(Window.unboundedPreceding, -1)
    current = log.withColumn("later_start", F.min("range_start").over(later)).filter(
        F.col("later_start").isNull() | (F.col("session_start") < F.col("later_start"))
    )
    return current.select("user_id", "session_start", "session_end", "plays", "minutes")


def late_events_report(
    spark: SparkSession, landing: str, schema: StructType, target: str, checkpoint: str, delay: str = "1 hour",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly title plays under a watermark on event time, with the rows it discarded as too late.

    Windows are emitted once the watermark passes their end.  The counts compare
    what has landed with the windows emitted so far, so they cover every run of
    the stream: ``events_read`` rows landed, ``plays_counted`` plays in
    ``windows_emitted`` windows, and ``dropped_late`` distinct plays of titles that
    came too late for their window.
    """
    events = file_stream(spark, landing, schema, max_files_per_trigger=max_files_per_trigger).filter(F.col("movie_id").isNotNull())
    unique = events.withWatermark("started_at", delay).dropDuplicates(["watch_id", "started_at"])
    counts = unique.groupBy("movie_id", F.window("started_at", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("plays"))
    rows = counts.select("movie_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "plays")
    writer = rows.writeStream.format("parquet").outputMode("append").option("path", target)
    run_available_now(writer, checkpoint)

    landed = spark.read.schema(schema).parquet(landing)
    plays = landed.filter(F.col("movie_id").isNotNull() & F.col("started_at").isNotNull())
    watermark = plays.agg(F.unix_micros(F.max("started_at") - F.expr(f"interval {delay}"))).first()[0]
    closed = plays.filter(F.unix_micros(F.window("started_at", "1 hour").end) <= F.lit(watermark))
    closed_plays = closed.select("watch_id", "started_at").distinct().count()
    counted = F.coalesce(F.sum("plays"), F.lit(0))
    return spark.read.schema(rows.schema).parquet(target).agg(
        F.lit(landed.count()).alias("events_read"),
        counted.alias("plays_counted"),
        F.count(F.lit(1)).alias("windows_emitted"),
        (F.lit(closed_plays) - counted).alias("dropped_late"),
    )
