"""Gap-based sessionisation that stays balanced when one user has a huge share of events.

A session ends when the next event starts more than ``gap`` after the previous
one (an event exactly ``gap`` later stays in the session).  Sessions are first
built per (key, UTC hour) with Spark's ``session_window`` aggregation, which
splits a heavy user's history into one group per hour; the hour-local
sessions (at most a few per hour, however many events) are then stitched
across hour boundaries with a running sum over each key's local sessions, so
no task ever orders one user's raw events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiered.functions.time import MICROS_PER_HOUR


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_minutes: int = 30,
    measures: Sequence[tuple[str, Column]] = (),
) -> DataFrame:
    """One row per session: ``keys, session_start, session_end, plays`` plus summed measures.

    ``measures`` are ``(name, column)`` pairs summed per session (nulls skipped,
    0.0 when all are null).  ``session_start``/``session_end`` are the first and
    last event times.
    """
    local = sessions_within_hours(events, keys, time_col, gap_minutes, measures)
    return stitch_sessions(local, keys, gap_minutes, [name for name, _ in measures])


def sessions_within_hours(
    events: DataFrame, keys: Sequence[str], time_col: str, gap_minutes: int = 30, measures: Sequence[tuple[str, Column]] = ()
) -> DataFrame:
    """The sessions of :func:`sessionize`, each cut where an hour ends; a measure is null when all its values are."""
    hour = F.floor(F.unix_micros(time_col) / F.lit(MICROS_PER_HOUR))
    return (
        events.withColumn("__hour", hour)
        .groupBy(*keys, "__hour", F.session_window(time_col, f"{gap_minutes} minutes").alias("__sw"))
        .agg(
            F.min(time_col).alias("session_start"),
            F.max(time_col).alias("session_end"),
            F.count(F.lit(1)).alias("plays"),
            *[F.sum(col).alias(name) for name, col in measures],
        )
        .drop("__sw", "__hour")
    )


def stitch_sessions(local: DataFrame, keys: Sequence[str], gap_minutes: int, measures: Sequence[str]) -> DataFrame:
    """Whole sessions from those of :func:`sessions_within_hours`."""
    w = Window.partitionBy(*keys).orderBy("session_start")
    gap_micros = gap_minutes * 60 * 1_000_000
    previous_end = F.lag("session_end").over(w)
    starts_new = previous_end.isNull() | (F.unix_micros("session_start") - F.unix_micros(previous_end) > gap_micros)
    numbered = local.withColumn("__new", starts_new.cast("int")).withColumn(
        "__sid", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(*keys, "__sid").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("plays").alias("plays"),
        *[F.coalesce(F.sum(name), F.lit(0.0)).alias(name) for name in measures],
    ).drop("__sid")
