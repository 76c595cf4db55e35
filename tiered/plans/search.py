"""Search reports: normalised terms, zero-result terms, click-through and conversion.

A term is the query text in Unicode NFKC, case-folded, trimmed, with runs of
white space made one space; null and empty terms are left out.  Searches are
distinct ``search_id`` (copies are identical).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiered.functions.measures import device_label
from tiered.functions.text import normal_form
from tiered.functions.time import utc_date
from tiered.operators.joins import next_event_after
from tiered.operators.matching import best_matches
from tiered.operators.spelling import close_pairs
from tiered.plans.engagement import _DEVICE_SQL
from tiered.plans.shared import one_row_per
from tiered.session import materialize
from tiered.sources.parquet import read_table


def distinct_searches(spark: SparkSession, root: str, where: Column | None = None) -> DataFrame:
    """Distinct searches, optionally filtered first (copies are identical, so the order does not matter)."""
    logs = read_table(spark, root, "search_logs")
    return one_row_per(logs if where is None else logs.filter(where), ["search_id"])


def with_terms(searches: DataFrame) -> DataFrame:
    """Searches with their normalised ``term``; null and empty terms dropped."""
    return searches.withColumn("term", normal_form("query_text")).filter(F.col("term").isNotNull() & (F.col("term") != ""))


def search_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per term: searches and distinct signed-in users."""
    return with_terms(distinct_searches(spark, root)).groupBy("term").agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("user_id").alias("users")
    )


def zero_result_searches(spark: SparkSession, root: str) -> DataFrame:
    """The fifty most frequent terms whose searches returned nothing (ties by term)."""
    zero = distinct_searches(spark, root, F.col("results_count") == 0)
    counts = with_terms(zero).groupBy("term").agg(F.count(F.lit(1)).alias("searches"))
    top = counts.orderBy(F.col("searches").desc(), F.col("term").asc()).limit(50)
    # At most fifty rows remain, so numbering them in one partition is cheap.
    return top.select(
        F.row_number().over(Window.orderBy(F.col("searches").desc(), F.col("term").asc())).alias("rank"), "term", "searches"
    )


def search_term_corrections(spark: SparkSession, root: str) -> DataFrame:
    """For each term that never found anything, the closest term that did, at most two edits away.

    Ties go to the term with more searches, then to the first by code point.
    Each distinct query text is normalised once.
    """
    counted = distinct_searches(spark, root, F.col("results_count").isNotNull())
    typed = counted.groupBy("query_text").agg(F.count(F.lit(1)).alias("searches"), F.bool_or(F.col("results_count") > 0).alias("known"))
    terms = with_terms(typed).groupBy("term").agg(F.sum("searches").alias("searches"), F.bool_or("known").alias("known"))
    terms = materialize(terms, "search-terms")
    known = terms.filter("known").select(F.col("term").alias("suggestion"), F.col("searches").alias("found"))
    pairs = close_pairs(terms.filter("not known").drop("known"), known, "term", "suggestion")
    best = F.min(F.struct("distance", -F.col("found"), "suggestion")).alias("best")
    return pairs.groupBy("term", "searches").agg(best).select("term", "searches", "best.suggestion", "best.distance")


def search_replay(spark: SparkSession, root: str) -> DataFrame:
    """The ten titles that match each typed term best, to judge a search that often finds nothing.

    A title listed under several names counts with the first of them by code point.
    """
    typed = with_terms(read_table(spark, root, "search_logs").select("query_text").distinct()).select("term").distinct()
    titles = read_table(spark, root, "movies").filter(F.col("movie_id").isNotNull())
    titles = titles.select("movie_id", normal_form("title").alias("title")).filter(F.col("title") != "")
    titles = titles.groupBy("movie_id").agg(F.min("title").alias("title"))
    return best_matches(typed, "term", titles, "movie_id", "title")


def search_click_through(spark: SparkSession, root: str) -> DataFrame:
    """Per device label: searches, searches with an opened result, click rate and zero-result rate."""
    per_device = distinct_searches(spark, root).groupBy(device_label().alias("device")).agg(
        F.count(F.lit(1)).alias("searches"),
        F.count("clicked_movie_id").alias("clicked"),
        F.count_if(F.col("results_count") == 0).alias("__zero"),
    )
    return per_device.select(
        "device", "searches", "clicked",
        (F.col("clicked") / F.col("searches")).alias("click_rate"),
        (F.col("__zero") / F.col("searches")).alias("zero_result_rate"),
    )


SEARCH_CLICK_THROUGH_SQL = f"""
WITH s AS (SELECT * FROM search_logs QUALIFY row_number() OVER (PARTITION BY search_id) = 1)
SELECT {_DEVICE_SQL} AS device, count(*) AS searches, count(clicked_movie_id) AS clicked,
       count(clicked_movie_id) / count(*) AS click_rate,
       (count(*) FILTER (WHERE results_count = 0)) / count(*) AS zero_result_rate
FROM s GROUP BY 1
"""

CONVERSION_WINDOW_MICROS = 24 * 3600 * 1_000_000


def search_to_watch_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC search day: searches with a clicked title, and those followed by a play of it within 24 hours.

    Each search looks up the viewer's next play of the clicked title at or after
    the search (a linear as-of scan per viewer and title, no pairing of
    searches with plays).
    """
    searches = distinct_searches(spark, root, F.col("user_id").isNotNull() & F.col("clicked_movie_id").isNotNull())
    probes = searches.select("search_id", "user_id", F.col("clicked_movie_id").alias("movie_id"), "searched_at")
    plays = read_table(spark, root, "watch_history").filter(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    looked_up = next_event_after(probes, plays, ["user_id", "movie_id"], "searched_at", "started_at", "next_play", CONVERSION_WINDOW_MICROS)
    converted = F.col("next_play").isNotNull() & (
        F.unix_micros("next_play") - F.unix_micros("searched_at") <= CONVERSION_WINDOW_MICROS
    )
    per_day = looked_up.groupBy(utc_date("searched_at").alias("search_date")).agg(
        F.count(F.lit(1)).alias("searches"), F.count_if(converted).alias("converted")
    )
    return per_day.withColumn("conversion_rate", F.col("converted") / F.col("searches"))


SEARCH_TO_WATCH_CONVERSION_SQL = """
WITH s AS (SELECT * FROM search_logs WHERE user_id IS NOT NULL AND clicked_movie_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY search_id) = 1),
c AS (SELECT s.*, EXISTS (SELECT 1 FROM watch_history w WHERE w.user_id = s.user_id AND w.movie_id = s.clicked_movie_id
                          AND w.started_at >= s.searched_at AND w.started_at <= s.searched_at + INTERVAL 24 HOUR) AS conv
      FROM s)
SELECT CAST(timezone('UTC', searched_at) AS DATE) AS search_date, count(*) AS searches,
       count(*) FILTER (WHERE conv) AS converted, (count(*) FILTER (WHERE conv)) / count(*) AS conversion_rate
FROM c GROUP BY 1
"""


def title_search_demand(spark: SparkSession, root: str) -> DataFrame:
    """Per title: searches that opened it and its plays, missing sides counted as 0."""
    clicks = (
        read_table(spark, root, "search_logs")
        .filter(F.col("clicked_movie_id").isNotNull())
        .groupBy(F.col("clicked_movie_id").alias("movie_id"))
        .agg(F.count_distinct("search_id").alias("search_clicks"))
    )
    plays = (
        read_table(spark, root, "watch_history")
        .filter(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count_distinct("watch_id").alias("plays"))
    )
    return clicks.join(plays, "movie_id", "full").select(
        "movie_id",
        F.coalesce("search_clicks", F.lit(0)).cast("bigint").alias("search_clicks"),
        F.coalesce("plays", F.lit(0)).cast("bigint").alias("plays"),
    )


TITLE_SEARCH_DEMAND_SQL = """
WITH c AS (SELECT clicked_movie_id AS movie_id, count(DISTINCT search_id) AS search_clicks FROM search_logs
           WHERE clicked_movie_id IS NOT NULL GROUP BY 1),
p AS (SELECT movie_id, count(DISTINCT watch_id) AS plays FROM watch_history WHERE movie_id IS NOT NULL GROUP BY 1)
SELECT coalesce(c.movie_id, p.movie_id) AS movie_id, coalesce(c.search_clicks, 0) AS search_clicks,
       coalesce(p.plays, 0) AS plays
FROM c FULL OUTER JOIN p ON c.movie_id = p.movie_id
"""
