"""Recommendation reports: click-through, attribution to plays, and catalog coverage.

Impressions are distinct served slots ``(request_id, position)``; copies are
identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiered.operators.joins import next_event_after
from tiered.plans.shared import distinct_impressions
from tiered.sources.parquet import read_table

_IMPRESSIONS_SQL = "SELECT * FROM recommendation_logs QUALIFY row_number() OVER (PARTITION BY request_id, position) = 1"


def recommendation_ctr(spark: SparkSession, root: str) -> DataFrame:
    """Impressions, clicks and click-through rate per algorithm and slate position."""
    shown = distinct_impressions(read_table(spark, root, "recommendation_logs").filter(F.col("clicked").isNotNull()))
    per_slot = shown.groupBy("algorithm", "position").agg(
        F.count(F.lit(1)).alias("impressions"), F.count_if(F.col("clicked")).alias("clicks")
    )
    return per_slot.withColumn("ctr", F.col("clicks") / F.col("impressions"))


RECOMMENDATION_CTR_SQL = f"""
SELECT algorithm, position, count(*) AS impressions, count(*) FILTER (WHERE clicked) AS clicks,
       (count(*) FILTER (WHERE clicked)) / count(*) AS ctr
FROM ({_IMPRESSIONS_SQL}) WHERE clicked IS NOT NULL GROUP BY 1, 2
"""

ATTRIBUTION_WINDOW_MICROS = 6 * 3600 * 1_000_000


def recommendation_watch_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Per algorithm: clicked impressions and those followed by a play of the title within six hours."""
    clicked_by_user = F.col("clicked") & F.col("user_id").isNotNull()
    clicked = distinct_impressions(read_table(spark, root, "recommendation_logs").filter(clicked_by_user))
    probes = clicked.select("request_id", "position", "algorithm", "user_id", "movie_id", "served_at")
    plays = read_table(spark, root, "watch_history").filter(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    looked_up = next_event_after(probes, plays, ["user_id", "movie_id"], "served_at", "started_at", "next_play", ATTRIBUTION_WINDOW_MICROS)
    attributed = F.col("next_play").isNotNull() & (
        F.unix_micros("next_play") - F.unix_micros("served_at") <= ATTRIBUTION_WINDOW_MICROS
    )
    per_algorithm = looked_up.groupBy("algorithm").agg(
        F.count(F.lit(1)).alias("clicked"), F.count_if(attributed).alias("attributed")
    )
    return per_algorithm.withColumn("attribution_rate", F.col("attributed") / F.col("clicked"))


RECOMMENDATION_WATCH_ATTRIBUTION_SQL = f"""
WITH c AS (SELECT * FROM ({_IMPRESSIONS_SQL}) WHERE clicked AND user_id IS NOT NULL),
a AS (SELECT c.*, EXISTS (SELECT 1 FROM watch_history w WHERE w.user_id = c.user_id AND w.movie_id = c.movie_id
                          AND w.started_at >= c.served_at AND w.started_at <= c.served_at + INTERVAL 6 HOUR) AS att
      FROM c)
SELECT algorithm, count(*) AS clicked, count(*) FILTER (WHERE att) AS attributed,
       (count(*) FILTER (WHERE att)) / count(*) AS attribution_rate
FROM a GROUP BY 1
"""


def recommendation_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per algorithm: catalog titles it showed, their share of the catalog, and unknown titles shown."""
    catalog = read_table(spark, root, "movies").filter(F.col("movie_id").isNotNull()).select("movie_id").distinct()
    catalog_size = catalog.count()
    shown = read_table(spark, root, "recommendation_logs").select("algorithm", "movie_id").distinct()
    flagged = shown.join(catalog.withColumn("__in", F.lit(True)), "movie_id", "left")
    per_algorithm = flagged.groupBy("algorithm").agg(
        F.count_if(F.col("__in").isNotNull()).alias("titles_shown"),
        F.count_if(F.col("__in").isNull()).alias("unknown_titles"),
    )
    return per_algorithm.select(
        "algorithm", "titles_shown", F.try_divide("titles_shown", F.lit(catalog_size)).alias("catalog_share"), "unknown_titles"
    )


RECOMMENDATION_COVERAGE_SQL = """
WITH cat AS (SELECT DISTINCT movie_id FROM movies WHERE movie_id IS NOT NULL),
s AS (SELECT DISTINCT algorithm, movie_id FROM recommendation_logs)
SELECT s.algorithm, count(cat.movie_id) AS titles_shown,
       count(cat.movie_id) / (SELECT count(*) FROM cat) AS catalog_share,
       count(*) FILTER (WHERE cat.movie_id IS NULL) AS unknown_titles
FROM s LEFT JOIN cat ON s.movie_id = cat.movie_id GROUP BY 1
"""


CONTROL = "holdout_random"


def recommendation_holdout_lift(spark: SparkSession, root: str, control: str = CONTROL) -> DataFrame:
    """Clicks per slate of each algorithm against those of the random control, with a 95 % interval.

    A slate is one request's impressions of one algorithm.  The standard error is
    that of a difference of two means with unequal variances; it needs two slates
    on either side.
    """
    shown = distinct_impressions(read_table(spark, root, "recommendation_logs").filter(F.col("clicked").isNotNull()))
    slates = shown.groupBy("request_id", "algorithm").agg(F.count_if("clicked").alias("clicks"))
    stats = slates.groupBy("algorithm").agg(
        F.count(F.lit(1)).alias("slates"), F.avg("clicks").alias("clicks_per_slate"), F.var_samp("clicks").alias("variance")
    )
    is_control = F.coalesce(F.col("algorithm") == control, F.lit(False))
    base = stats.filter(is_control).agg(  # one row, also without a control
        F.max("clicks_per_slate").alias("base"), F.max(F.col("variance") / F.col("slates")).alias("base_error")
    )
    compared = stats.filter(~is_control).crossJoin(base)
    lift, error = F.col("clicks_per_slate") - F.col("base"), F.sqrt(F.col("variance") / F.col("slates") + F.col("base_error"))
    compared = compared.withColumn("lift", lift).withColumn("std_error", error)
    margin = 1.96 * F.col("std_error")
    return compared.select(
        "algorithm", "slates", "clicks_per_slate", "lift", "std_error",
        (F.col("lift") - margin).alias("lift_low"), (F.col("lift") + margin).alias("lift_high"),
    )


RECOMMENDATION_HOLDOUT_LIFT_SQL = """
WITH i AS (SELECT DISTINCT request_id, position, algorithm, clicked FROM recommendation_logs WHERE clicked IS NOT NULL),
s AS (SELECT request_id, algorithm, count(*) FILTER (WHERE clicked) AS clicks FROM i GROUP BY 1, 2),
a AS (SELECT algorithm, count(*) AS n, avg(clicks) AS m, var_samp(clicks) AS v FROM s GROUP BY 1),
c AS (SELECT max(m) AS m0, max(v / n) AS e0 FROM a WHERE algorithm = 'holdout_random')
SELECT algorithm, n, m, m - m0, sqrt(v / n + e0), m - m0 - 1.96 * sqrt(v / n + e0), m - m0 + 1.96 * sqrt(v / n + e0)
FROM a, c WHERE algorithm IS DISTINCT FROM 'holdout_random'
"""
