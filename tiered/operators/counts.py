"""Counts of events as of a point in time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLOT_MICROS = 86_400 * 1_000_000


def count_before(probes: DataFrame, events: DataFrame, on: Sequence[str], probe_time: str, event_time: str, out: str) -> DataFrame:
    """Add ``out``: how many ``events`` with the probe's keys have an ``event_time`` before its ``probe_time``.

    Probes and events are scanned once in time order with a running sum, a day at a
    time, and the sums of earlier days are added, so no pairs are formed and a key with
    many events is split over tasks.  A missing key or time gives 0.
    """
    on = list(on)
    known = events.select(*on, F.col(event_time).alias("__t")).dropna()
    known = known.groupBy(*on, "__t").agg(F.count(F.lit(1)).alias("__n"))
    marks = probes.withColumn("__t", F.col(probe_time)).withColumn("__n", F.lit(None).cast("bigint"))
    rows = marks.unionByName(known, allowMissingColumns=True).withColumn("__slot", F.floor(F.unix_micros("__t") / SLOT_MICROS))

    days = rows.groupBy(*on, "__slot").agg(F.sum("__n").alias("__day"))
    earlier = Window.partitionBy(*on).orderBy("__slot").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*on, "__slot", F.sum("__day").over(earlier).alias("__earlier"))
    # At equal times probes come first, so an event at exactly the probe's time does not count.
    so_far = Window.partitionBy(*on, "__slot").orderBy("__t", F.col("__n").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    counted = rows.withColumn("__today", F.sum("__n").over(so_far)).filter(F.col("__n").isNull())
    total = F.coalesce("__today", F.lit(0)) + F.coalesce("__earlier", F.lit(0))
    return counted.join(days, [*on, "__slot"], "left").select(*probes.columns, total.alias(out))
