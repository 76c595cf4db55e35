"""Training tables for ranking models, free of later knowledge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiered.functions.text import tidy_code
from tiered.operators.counts import count_before
from tiered.operators.joins import salted_lookup
from tiered.plans.shared import distinct_impressions, distinct_plays
from tiered.sources.parquet import read_table

HABIT_DAYS = 30


def _plays_lately(shown: DataFrame, plays: DataFrame, key: str, out: str) -> DataFrame:
    """Add ``out``: plays with the impression's ``key`` that arrived in the ``HABIT_DAYS`` before it was served."""
    counted = count_before(shown, plays, [key], "served_at", "ingested_at", "__until")
    counted = counted.withColumn("__start", F.col("served_at") - F.expr(f"INTERVAL {HABIT_DAYS * 24} HOURS"))
    counted = count_before(counted, plays, [key], "__start", "ingested_at", "__before")
    return counted.withColumn(out, F.col("__until") - F.col("__before")).drop("__until", "__start", "__before")


def recommendation_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Each served recommendation with what was known of its viewer and title at that moment, and whether it was clicked.

    A play is known from its arrival, a profile version from its update.  Versions
    that share an update time count as one with the least plan.
    """
    logs = read_table(spark, root, "recommendation_logs").filter(F.col("clicked").isNotNull())
    shown = distinct_impressions(logs).select("request_id", "position", "user_id", "movie_id", "served_at", "clicked")
    plays = distinct_plays(read_table(spark, root, "watch_history")).select("user_id", "movie_id", "ingested_at")
    shown = _plays_lately(shown, plays, "user_id", "viewer_plays")
    shown = _plays_lately(shown, plays, "movie_id", "title_plays")

    first = plays.dropna().groupBy("user_id", "movie_id").agg(F.min("ingested_at").alias("__first"))
    shown = shown.join(first, ["user_id", "movie_id"], "left")

    plan = F.min(tidy_code("subscription_plan", "lower")).alias("plan")
    versions = read_table(spark, root, "users").dropna(subset=["user_id", "updated_at"]).groupBy("user_id", "updated_at").agg(plan)
    versions = versions.groupBy("user_id").agg(F.collect_list(F.struct("updated_at", "plan")).alias("__versions"))
    shown = salted_lookup(shown, versions, ["user_id"], ["request_id", "position"])
    return shown.select(
        "request_id", "position", "viewer_plays", "title_plays",
        F.coalesce(F.col("__first") < F.col("served_at"), F.lit(False)).alias("seen_before"),
        F.expr("array_max(filter(__versions, v -> v.updated_at < served_at)).plan").alias("subscription_plan"),
        "clicked",
    )


RECOMMENDATION_TRAINING_SET_SQL = """
WITH i AS (SELECT * FROM recommendation_logs WHERE clicked IS NOT NULL QUALIFY row_number() OVER (PARTITION BY request_id, position) = 1),
p AS (SELECT DISTINCT watch_id, user_id, movie_id, ingested_at FROM watch_history),
v AS (SELECT request_id, position, count(*) AS n FROM i JOIN p ON p.user_id = i.user_id
      AND p.ingested_at >= served_at - INTERVAL 30 DAY AND p.ingested_at < served_at GROUP BY ALL),
t AS (SELECT request_id, position, count(*) AS n FROM i JOIN p ON p.movie_id = i.movie_id
      AND p.ingested_at >= served_at - INTERVAL 30 DAY AND p.ingested_at < served_at GROUP BY ALL),
s AS (SELECT DISTINCT request_id, position FROM i JOIN p ON p.user_id = i.user_id AND p.movie_id = i.movie_id AND p.ingested_at < served_at),
u AS (SELECT user_id, updated_at, min(nullif(lower(regexp_replace(subscription_plan, '^\\s+|\\s+$', '', 'g')), '')) AS plan FROM users GROUP BY ALL)
SELECT i.request_id, i.position, coalesce(v.n, 0) AS viewer_plays, coalesce(t.n, 0) AS title_plays,
       s.request_id IS NOT NULL AS seen_before, u.plan AS subscription_plan, i.clicked
FROM i ASOF LEFT JOIN u ON i.user_id = u.user_id AND i.served_at > u.updated_at
LEFT JOIN v ON v.request_id = i.request_id AND v.position = i.position
LEFT JOIN t ON t.request_id = i.request_id AND t.position = i.position
LEFT JOIN s ON s.request_id = i.request_id AND s.position = i.position
"""
