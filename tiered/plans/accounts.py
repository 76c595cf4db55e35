"""Account reports: current profiles, profile history, upserts, plan mix, cohorts and churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiered.functions.measures import valid_minutes
from tiered.functions.time import month_start
from tiered.plans.engagement import _EVENTS_SQL, _VALID_SQL
from tiered.plans.shared import PROFILE_TIE_BREAK, distinct_impressions, distinct_plays, latest_profiles, tidy_profile
from tiered.session import glob_paths
from tiered.sources.parquet import read_table

PROFILE_COLUMNS = [
    "user_id", "display_name", "email", "country", "age", "subscription_plan", "signup_date", "is_active", "updated_at",
]
PROFILE_SCHEMA = (
    "user_id bigint, display_name string, email string, country string, age int, subscription_plan string, "
    "signup_date date, is_active boolean, updated_at timestamp"
)


def users_latest_profile(spark: SparkSession, root: str) -> DataFrame:
    """One current, tidied profile per account."""
    return latest_profiles(read_table(spark, root, "users")).select(*PROFILE_COLUMNS)


_STRIP = "regexp_replace({}, '^\\s+|\\s+$', '', 'g')"
_TIDY_SQL = f"""
CASE WHEN upper({_STRIP.format('country')}) = '' THEN NULL ELSE upper({_STRIP.format('country')}) END AS country,
CASE WHEN lower({_STRIP.format('subscription_plan')}) = '' THEN NULL
     ELSE lower({_STRIP.format('subscription_plan')}) END AS subscription_plan"""
_TIE_SQL = ", ".join(f"{c} ASC NULLS LAST" for c in PROFILE_TIE_BREAK)
_LATEST_SQL = f"""
SELECT user_id, display_name, email, {_TIDY_SQL}, age, signup_date, is_active, updated_at
FROM users WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, {_TIE_SQL}) = 1
"""
USERS_LATEST_PROFILE_SQL = f"""
SELECT user_id, display_name, email, country, age, subscription_plan, signup_date, is_active, updated_at
FROM ({_LATEST_SQL})
"""


def users_profile_history(spark: SparkSession, root: str) -> DataFrame:
    """Every account's profile versions as validity intervals ``[valid_from, valid_to)``."""
    users = tidy_profile(read_table(spark, root, "users").filter(F.col("user_id").isNotNull()))
    pick = Window.partitionBy("user_id", "updated_at").orderBy(*[F.col(c).asc_nulls_last() for c in PROFILE_TIE_BREAK])
    versions = users.withColumn("__r", F.row_number().over(pick)).filter(F.col("__r") == 1)
    w = Window.partitionBy("user_id").orderBy("updated_at")
    return versions.select(
        "user_id",
        "country",
        "subscription_plan",
        "is_active",
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(w).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


USERS_PROFILE_HISTORY_SQL = f"""
WITH t AS (
  SELECT user_id, {_TIDY_SQL}, is_active, updated_at, display_name, email, age, signup_date
  FROM users WHERE user_id IS NOT NULL),
v AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY user_id, updated_at ORDER BY {_TIE_SQL}) = 1)
SELECT user_id, country, subscription_plan, is_active, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) IS NULL AS is_current
FROM v
"""


def _profile_folders(spark: SparkSession, table_dir: str) -> list[str]:
    """The folders that hold the table now, oldest first: the newest complete base and the complete deltas after it."""
    markers = glob_paths(spark, f"{table_dir.rstrip('/')}/merge-*/_SUCCESS")
    complete = [marker.rsplit("/", 1)[0] for marker in markers]
    bases = [i for i, folder in enumerate(complete) if folder.endswith("-base")]
    return complete[bases[-1] :] if bases else complete


def _write_merge(spark: SparkSession, table_dir: str, rows: DataFrame, kind: str) -> str:
    """Store ``rows`` as the next merge; folders that a stopped merge left behind keep their number and are never read."""
    root = table_dir.rstrip("/")
    taken = [int(path.rsplit("/merge-", 1)[1].split("-")[0]) for path in glob_paths(spark, f"{root}/merge-*")]
    number = max(taken, default=0) + 1
    target = f"{root}/merge-{number:09d}-{kind}"
    rows.select(*PROFILE_COLUMNS, F.lit(number).cast("bigint").alias("merge")).write.parquet(target)
    return target


def read_current_profiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored current-profile table: each account's newest version, the first one stored if several are equally new."""
    folders = _profile_folders(spark, table_dir)
    if not folders:
        return spark.createDataFrame([], PROFILE_SCHEMA)
    stored = spark.read.schema(f"{PROFILE_SCHEMA}, merge bigint").parquet(*folders)
    if len(folders) > 1:
        newest = Window.partitionBy("user_id").orderBy(F.col("updated_at").desc(), "merge")
        stored = stored.withColumn("__r", F.row_number().over(newest)).filter(F.col("__r") == 1)
    return stored.select(*PROFILE_COLUMNS)


def upsert_profiles(spark: SparkSession, table_dir: str, batch: DataFrame) -> str:
    """Merge ``batch`` into the stored current-profile table at ``table_dir``; returns the folder written.

    A merge stores only the latest version of each account in the batch, so it
    costs what the batch costs; readers resolve the versions.  An older version
    arriving late never wins, and merging a batch again changes nothing.  A merge
    counts once its ``_SUCCESS`` marker is written.  One writer at a time.
    """
    return _write_merge(spark, table_dir, latest_profiles(batch), "delta")


def compact_profiles(spark: SparkSession, table_dir: str) -> list[str]:
    """Store the resolved table as a new base, so that readers need no earlier merge.

    Returns the folders that new readers no longer open.  They are left in place
    for readers that started before; delete them once those are done.
    """
    replaced = _profile_folders(spark, table_dir)
    if len(replaced) < 2:
        return []
    _write_merge(spark, table_dir, read_current_profiles(spark, table_dir), "base")
    return replaced


def pending_merges(spark: SparkSession, table_dir: str) -> int:
    """How many stored merges a reader has to resolve."""
    return len(_profile_folders(spark, table_dir))


def plan_mix_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Current accounts per country and plan, with each plan's share of its country."""
    profiles = latest_profiles(read_table(spark, root, "users"))
    counts = profiles.groupBy("country", "subscription_plan").agg(F.count(F.lit(1)).alias("accounts"))
    # One row per (country, plan) here, so the per-country total is a small window.
    return counts.withColumn("share_in_country", F.col("accounts") / F.sum("accounts").over(Window.partitionBy("country")))


PLAN_MIX_BY_COUNTRY_SQL = f"""
WITH p AS ({_LATEST_SQL}),
c AS (SELECT country, subscription_plan, count(*) AS accounts FROM p GROUP BY 1, 2)
SELECT country, subscription_plan, accounts,
       accounts / sum(accounts) OVER (PARTITION BY country) AS share_in_country FROM c
"""


def signup_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per signup-month cohort and viewing month: active accounts and their share of the cohort."""
    profiles = latest_profiles(read_table(spark, root, "users")).select(
        "user_id", F.trunc("signup_date", "month").alias("cohort_month")
    )
    sizes = profiles.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        read_table(spark, root, "watch_history")
        .filter(F.col("user_id").isNotNull())
        .select("user_id", month_start("started_at").alias("activity_month"))
        .distinct()
    )
    per_cohort = active.join(profiles, "user_id").groupBy("cohort_month", "activity_month").agg(
        F.count(F.lit(1)).alias("active_users")
    )
    return per_cohort.join(sizes, "cohort_month").select(
        "cohort_month", "activity_month", "cohort_size", "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"),
    )


SIGNUP_COHORT_RETENTION_SQL = f"""
WITH p AS (SELECT user_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month FROM ({_LATEST_SQL})),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM p GROUP BY 1),
a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', timezone('UTC', started_at)) AS DATE) AS activity_month
      FROM watch_history WHERE user_id IS NOT NULL),
c AS (SELECT p.cohort_month, a.activity_month, count(*) AS active_users FROM a JOIN p ON a.user_id = p.user_id GROUP BY 1, 2)
SELECT c.cohort_month, c.activity_month, s.cohort_size, c.active_users, c.active_users / s.cohort_size AS retention
FROM c JOIN s ON c.cohort_month = s.cohort_month
"""

# The churn window: the last 30 days of the period, [2026-06-01, 2026-07-01) UTC.
CHURN_WINDOW_START = "2026-06-01T00:00:00Z"
CHURN_WINDOW_END = "2026-07-01T00:00:00Z"


def inactive_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """Active accounts with no play in the churn window, with their last play (null if none)."""
    lo = F.lit(CHURN_WINDOW_START).cast("timestamp")
    hi = F.lit(CHURN_WINDOW_END).cast("timestamp")
    per_user = (
        read_table(spark, root, "watch_history")
        .filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.max("started_at").alias("last_watch_at"),
            F.count_if((F.col("started_at") >= lo) & (F.col("started_at") < hi)).alias("recent"),
        )
    )
    accounts = latest_profiles(read_table(spark, root, "users")).filter(F.col("is_active")).select("user_id")
    joined = accounts.join(per_user, "user_id", "left")
    return joined.filter(F.coalesce("recent", F.lit(0)) == 0).select("user_id", "last_watch_at")


INACTIVE_SUBSCRIBERS_SQL = f"""
WITH p AS ({_LATEST_SQL}),
w AS (SELECT user_id, max(started_at) AS last_watch_at,
             count(*) FILTER (WHERE started_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00'
                                AND started_at < TIMESTAMPTZ '2026-07-01 00:00:00+00') AS recent
      FROM watch_history WHERE user_id IS NOT NULL GROUP BY 1)
SELECT p.user_id, w.last_watch_at FROM p LEFT JOIN w ON p.user_id = w.user_id
WHERE p.is_active AND coalesce(w.recent, 0) = 0
"""


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per current account: plays, valid minutes, reviews, searches and recommendation clicks.

    Each activity is aggregated per user on its own (partial aggregates), and
    the per-user results, one row per user each, are joined to the accounts.
    """
    accounts = latest_profiles(read_table(spark, root, "users")).select("user_id")
    plays = distinct_plays(read_table(spark, root, "watch_history")).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"), F.sum(valid_minutes()).alias("minutes")
    )
    reviews = read_table(spark, root, "reviews").groupBy("user_id").agg(F.count_distinct("review_id").alias("reviews"))
    searches = read_table(spark, root, "search_logs").groupBy("user_id").agg(F.count_distinct("search_id").alias("searches"))
    clicks = (
        distinct_impressions(read_table(spark, root, "recommendation_logs"))
        .filter(F.col("clicked"))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("rec_clicks"))
    )
    out = accounts
    for part in (plays, reviews, searches, clicks):
        out = out.join(part, "user_id", "left")
    return out.select(
        "user_id",
        F.coalesce("plays", F.lit(0)).cast("bigint").alias("plays"),
        F.coalesce("minutes", F.lit(0.0)).alias("minutes"),
        F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"),
        F.coalesce("searches", F.lit(0)).cast("bigint").alias("searches"),
        F.coalesce("rec_clicks", F.lit(0)).cast("bigint").alias("rec_clicks"),
    )


USER_ACTIVITY_SUMMARY_SQL = f"""
WITH p AS ({_LATEST_SQL}),
w AS (SELECT user_id, count(*) AS plays, sum({_VALID_SQL}) AS minutes FROM ({_EVENTS_SQL}) GROUP BY 1),
r AS (SELECT user_id, count(DISTINCT review_id) AS reviews FROM reviews GROUP BY 1),
s AS (SELECT user_id, count(DISTINCT search_id) AS searches FROM search_logs GROUP BY 1),
c AS (SELECT user_id, count(*) AS rec_clicks FROM
        (SELECT * FROM recommendation_logs QUALIFY row_number() OVER (PARTITION BY request_id, position) = 1)
      WHERE clicked GROUP BY 1)
SELECT p.user_id, coalesce(w.plays, 0) AS plays, coalesce(w.minutes, 0.0) AS minutes,
       coalesce(r.reviews, 0) AS reviews, coalesce(s.searches, 0) AS searches, coalesce(c.rec_clicks, 0) AS rec_clicks
FROM p LEFT JOIN w ON p.user_id = w.user_id LEFT JOIN r ON p.user_id = r.user_id
LEFT JOIN s ON p.user_id = s.user_id LEFT JOIN c ON p.user_id = c.user_id
"""
