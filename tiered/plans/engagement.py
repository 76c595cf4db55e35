"""Viewing engagement reports over playback events.

Events are distinct ``watch_id`` (redelivered copies are identical).  Minutes
count only when valid: present, a number and not negative.  Days and hours are
UTC.  Aggregations by user run a partial aggregate before the shuffle, so the
shared lobby account, which holds a large share of all plays, sends one row per
task rather than all its events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiered.functions.measures import device_label, is_valid_minutes, valid_minutes
from tiered.functions.time import MICROS_PER_DAY, utc_date, utc_hour
from tiered.operators.quantiles import exact_percentiles
from tiered.operators.sessions import sessionize
from tiered.plans.shared import distinct_plays
from tiered.sources.parquet import read_table

# SQL pieces shared by the statements below (views are named after the tables).
_EVENTS_SQL = "SELECT * FROM watch_history QUALIFY row_number() OVER (PARTITION BY watch_id) = 1"
_VALID_SQL = "CASE WHEN watch_minutes IS NOT NULL AND NOT isnan(watch_minutes) AND watch_minutes >= 0 THEN watch_minutes END"
_DATE_SQL = "CAST(timezone('UTC', started_at) AS DATE)"


def _plays(spark: SparkSession, root: str, where: Column | None = None) -> DataFrame:
    """Distinct playback events, optionally filtered.

    Copies of an event are identical, so the filter runs before the
    deduplication, where it reaches the Parquet scan.
    """
    wh = read_table(spark, root, "watch_history")
    return distinct_plays(wh if where is None else wh.filter(where))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct viewers per UTC day."""
    wh = read_table(spark, root, "watch_history").filter(F.col("user_id").isNotNull())
    return wh.groupBy(utc_date("started_at").alias("event_date")).agg(F.count_distinct("user_id").alias("active_users"))


DAILY_ACTIVE_USERS_SQL = f"""
SELECT {_DATE_SQL} AS event_date, count(DISTINCT user_id) AS active_users
FROM watch_history WHERE user_id IS NOT NULL GROUP BY 1
"""


def user_engagement_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per viewer and day: plays, valid minutes and distinct titles."""
    return engagement_per_day(_plays(spark, root, F.col("user_id").isNotNull()))


def engagement_per_day(plays: DataFrame) -> DataFrame:
    """Plays, valid minutes and distinct titles per viewer and day, for distinct plays of known viewers."""
    return plays.groupBy("user_id", utc_date("started_at").alias("event_date")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.coalesce(F.sum(valid_minutes()), F.lit(0.0)).alias("minutes"),
        F.count_distinct("movie_id").alias("titles"),
    )


USER_ENGAGEMENT_DAILY_SQL = f"""
WITH e AS ({_EVENTS_SQL})
SELECT user_id, {_DATE_SQL} AS event_date, count(*) AS plays,
       coalesce(sum({_VALID_SQL}), 0.0) AS minutes, count(DISTINCT movie_id) AS titles
FROM e WHERE user_id IS NOT NULL GROUP BY 1, 2
"""


def title_watch_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per title: plays, distinct viewers, valid minutes, completions and completion rate."""
    plays = _plays(spark, root, F.col("movie_id").isNotNull())
    stats = plays.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("user_id").alias("viewers"),
        F.coalesce(F.sum(valid_minutes()), F.lit(0.0)).alias("minutes"),
        F.count_if(F.col("completed")).alias("completions"),
        F.count("completed").alias("__known"),
    )
    return stats.withColumn("completion_rate", F.try_divide(F.col("completions"), F.col("__known"))).drop("__known")


TITLE_WATCH_STATS_SQL = f"""
WITH e AS ({_EVENTS_SQL})
SELECT movie_id, count(*) AS plays, count(DISTINCT user_id) AS viewers,
       coalesce(sum({_VALID_SQL}), 0.0) AS minutes,
       count(*) FILTER (WHERE completed) AS completions,
       CASE WHEN count(completed) > 0 THEN (count(*) FILTER (WHERE completed)) / count(completed) END AS completion_rate
FROM e WHERE movie_id IS NOT NULL GROUP BY 1
"""


def device_watch_share(spark: SparkSession, root: str) -> DataFrame:
    """Plays, valid minutes and share of plays per device label."""
    per_device = _plays(spark, root).groupBy(device_label().alias("device")).agg(
        F.count(F.lit(1)).alias("plays"), F.sum(valid_minutes()).alias("minutes")
    )
    # One row per device: the share's total runs over that small result only.
    return per_device.withColumn("play_share", F.col("plays") / F.sum("plays").over(Window.partitionBy()))


_TRIM_DEVICE_SQL = "lower(regexp_replace(device, '^\\s+|\\s+$', '', 'g'))"
_DEVICE_SQL = f"CASE WHEN {_TRIM_DEVICE_SQL} IS NULL OR {_TRIM_DEVICE_SQL} = '' THEN 'unknown' ELSE {_TRIM_DEVICE_SQL} END"
DEVICE_WATCH_SHARE_SQL = f"""
WITH e AS ({_EVENTS_SQL}),
d AS (SELECT {_DEVICE_SQL} AS device, count(*) AS plays, sum({_VALID_SQL}) AS minutes FROM e GROUP BY 1)
SELECT device, plays, minutes, plays / sum(plays) OVER () AS play_share FROM d
"""


def hourly_viewing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Plays and mean valid minutes per UTC hour of day."""
    return _plays(spark, root).groupBy(utc_hour("started_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("plays"), F.avg(valid_minutes()).alias("avg_minutes")
    )


HOURLY_VIEWING_PROFILE_SQL = f"""
WITH e AS ({_EVENTS_SQL})
SELECT CAST(hour(timezone('UTC', started_at)) AS INTEGER) AS hour, count(*) AS plays, avg({_VALID_SQL}) AS avg_minutes
FROM e GROUP BY 1
"""


def peak_concurrent_plays(spark: SparkSession, root: str, slot_minutes: int = 10) -> DataFrame:
    """The most plays running at one moment of each UTC day, and the first moment at which that many run.

    Plays with more than 0 and at most 1,440 minutes count, from their start up
    to, but not at, their end.  Each start adds one and each end takes one away.
    Running sums are built within time slots, to which the sum of all earlier
    slots is added, so no task orders a whole day.
    """
    minutes = F.col("watch_minutes")
    usable = _plays(spark, root, minutes.isNotNull() & ~F.isnan(minutes) & (minutes > 0) & (minutes <= 1440))
    start = F.unix_micros("started_at")
    ends = usable.select(start.alias("start"), (start + F.round(minutes * 60_000_000).cast("bigint")).alias("end"))
    # Each day that a play touches also gets a change of nothing at midnight, where its count begins.
    midnights = "start - pmod(start, {0}) AS at, 0 AS change", "end - pmod(end, {0}) AS at, 0 AS change"
    parts = ["start AS at, 1 AS change", "end AS at, -1 AS change", *(m.format(MICROS_PER_DAY) for m in midnights)]
    changes = ends.select(F.expr("inline(array(" + ", ".join(f"struct({part})" for part in parts) + "))"))
    slot = F.floor(F.col("at") / F.lit(slot_minutes * 60_000_000)).alias("slot")
    changes = changes.groupBy(slot, "at").agg(F.sum("change").alias("change"))

    # One row per slot: their running sum is small enough for one task.
    totals = changes.groupBy("slot").agg(F.sum("change").alias("total"))
    earlier = F.sum("total").over(Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1))
    totals = totals.select("slot", F.coalesce(earlier, F.lit(0)).alias("carried"))
    within = F.sum("change").over(Window.partitionBy("slot").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = changes.withColumn("within", within).join(totals, "slot").withColumn("plays", F.col("within") + F.col("carried"))
    peak = F.max(F.struct("plays", -F.col("at"))).alias("peak")
    days = running.groupBy(utc_date(F.timestamp_micros("at")).alias("play_date")).agg(peak).filter("peak.plays > 0")
    return days.select("play_date", F.col("peak.plays").alias("peak_plays"), F.timestamp_micros(-F.col("peak.col2")).alias("peak_at"))


PEAK_CONCURRENT_PLAYS_SQL = f"""
WITH e AS ({_EVENTS_SQL}),
p AS (SELECT epoch_us(started_at) AS a, epoch_us(started_at) + CAST(round(watch_minutes * 60000000) AS BIGINT) AS b
      FROM e WHERE watch_minutes > 0 AND watch_minutes <= 1440 AND NOT isnan(watch_minutes)),
c AS (SELECT a AS t, 1 AS d FROM p UNION ALL SELECT b, -1 FROM p
      UNION ALL SELECT a // 86400000000 * 86400000000, 0 FROM p UNION ALL SELECT b // 86400000000 * 86400000000, 0 FROM p),
r AS (SELECT t, sum(sum(d)) OVER (ORDER BY t) AS n FROM c GROUP BY t)
SELECT CAST(make_timestamp(t) AS DATE) AS play_date, CAST(n AS BIGINT) AS peak_plays, make_timestamp(t) AS peak_at
FROM r WHERE n > 0 QUALIFY row_number() OVER (PARTITION BY t // 86400000000 ORDER BY n DESC, t) = 1
"""


def first_watch_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Each viewer's first play by ``started_at``, ties to the smallest ``watch_id``.

    A ``min`` over ``(started_at, watch_id, movie_id)`` structs: a partial
    aggregate, so no user's events are gathered in one place.
    """
    wh = read_table(spark, root, "watch_history").filter(F.col("user_id").isNotNull())
    first = wh.groupBy("user_id").agg(F.min(F.struct("started_at", "watch_id", "movie_id")).alias("f"))
    return first.select("user_id", "f.watch_id", "f.movie_id", "f.started_at")


FIRST_WATCH_PER_USER_SQL = """
SELECT user_id, watch_id, movie_id, started_at FROM watch_history WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY started_at, watch_id) = 1
"""


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Viewer sessions split by more than 30 minutes without a new play."""
    plays = _plays(spark, root, F.col("user_id").isNotNull())
    return sessionize(plays, ["user_id"], "started_at", 30, [("minutes", valid_minutes())])


USER_SESSIONS_SQL = f"""
WITH e AS (SELECT user_id, started_at, {_VALID_SQL} AS m FROM ({_EVENTS_SQL}) WHERE user_id IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(started_at) OVER w IS NULL
                       OR epoch_us(started_at) - epoch_us(lag(started_at) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY started_at)),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY started_at ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT user_id, min(started_at) AS session_start, max(started_at) AS session_end, count(*) AS plays,
       coalesce(sum(m), 0.0) AS minutes
FROM s GROUP BY user_id, sid
"""


def user_cumulative_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Per viewer and active day: that day's valid minutes and the running total."""
    plays = _plays(spark, root, F.col("user_id").isNotNull())
    daily = plays.groupBy("user_id", utc_date("started_at").alias("event_date")).agg(
        F.coalesce(F.sum(valid_minutes()), F.lit(0.0)).alias("day_minutes")
    )
    # After the daily aggregate a user has at most one row per day.
    w = Window.partitionBy("user_id").orderBy("event_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_minutes", F.sum("day_minutes").over(w))


USER_CUMULATIVE_MINUTES_SQL = f"""
WITH e AS ({_EVENTS_SQL}),
d AS (SELECT user_id, {_DATE_SQL} AS event_date, coalesce(sum({_VALID_SQL}), 0.0) AS day_minutes
      FROM e WHERE user_id IS NOT NULL GROUP BY 1, 2)
SELECT user_id, event_date, day_minutes,
       sum(day_minutes) OVER (PARTITION BY user_id ORDER BY event_date ROWS UNBOUNDED PRECEDING) AS cumulative_minutes
FROM d
"""


def rolling_weekly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct viewers over the seven days ending on each day, every day of the range included.

    Each distinct (viewer, day) counts toward that day and the six after it; the
    calendar spans the first to the last active day.
    """
    wh = read_table(spark, root, "watch_history").filter(F.col("user_id").isNotNull())
    active = wh.select("user_id", utc_date("started_at").alias("day")).distinct()
    spread = active.select("user_id", F.explode(F.sequence(F.col("day"), F.date_add("day", 6))).alias("event_date"))
    counts = spread.groupBy("event_date").agg(F.count_distinct("user_id").alias("weekly_active_users"))
    calendar = active.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("event_date")
    )
    return calendar.join(counts, "event_date", "left").select(
        "event_date", F.coalesce("weekly_active_users", F.lit(0)).cast("bigint").alias("weekly_active_users")
    )


ROLLING_WEEKLY_ACTIVE_USERS_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, {_DATE_SQL} AS day FROM watch_history WHERE user_id IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS event_date FROM d)
SELECT cal.event_date, count(DISTINCT d.user_id) AS weekly_active_users
FROM cal LEFT JOIN d ON d.day BETWEEN cal.event_date - 6 AND cal.event_date
GROUP BY 1
"""


def user_title_watch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per viewer and title: plays, valid minutes, first and last play, furthest progress."""
    plays = _plays(spark, root, F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    progress = F.when(~F.isnan("progress_pct"), F.col("progress_pct"))
    return plays.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.coalesce(F.sum(valid_minutes()), F.lit(0.0)).alias("minutes"),
        F.min("started_at").alias("first_played_at"),
        F.max("started_at").alias("last_played_at"),
        F.max(progress).alias("max_progress_pct"),
    )


USER_TITLE_WATCH_SUMMARY_SQL = f"""
WITH e AS ({_EVENTS_SQL})
SELECT user_id, movie_id, count(*) AS plays, coalesce(sum({_VALID_SQL}), 0.0) AS minutes,
       min(started_at) AS first_played_at, max(started_at) AS last_played_at,
       max(CASE WHEN NOT isnan(progress_pct) THEN progress_pct END) AS max_progress_pct
FROM e WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY 1, 2
"""


def watch_minutes_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of valid minutes per device."""
    plays = _plays(spark, root, is_valid_minutes()).select(device_label().alias("device"), valid_minutes().alias("m"))
    out = exact_percentiles(plays, "device", "m", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])
    return out.select("device", F.col("n").alias("plays"), "p50", "p90", "p99")


WATCH_MINUTES_PERCENTILES_SQL = f"""
WITH e AS (SELECT {_DEVICE_SQL} AS device, {_VALID_SQL} AS m FROM ({_EVENTS_SQL})),
r AS (SELECT device, m, row_number() OVER (PARTITION BY device ORDER BY m) AS rn, count(*) OVER (PARTITION BY device) AS n
      FROM e WHERE m IS NOT NULL)
SELECT device, any_value(n) AS plays,
       min(m) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50,
       min(m) FILTER (WHERE rn >= ceil(0.9 * n)) AS p90,
       min(m) FILTER (WHERE rn >= ceil(0.99 * n)) AS p99
FROM r GROUP BY device
"""


def approx_watch_minutes_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of valid minutes per device from mergeable quantile sketches.

    ``percentile_approx`` with accuracy 10,000 keeps the rank error near 0.0001.
    """
    plays = _plays(spark, root, is_valid_minutes()).select(device_label().alias("device"), valid_minutes().alias("m"))
    q = plays.groupBy("device").agg(
        F.count(F.lit(1)).alias("plays"), F.percentile_approx("m", [0.5, 0.9, 0.99], 10000).alias("q")
    )
    return q.select("device", "plays", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
