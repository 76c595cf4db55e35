"""Approximate reports from mergeable sketches: cheap enough to run over all history.

HyperLogLog sketches estimate distinct counts with a fixed memory per group and
merge across partitions and days; a frequent-items sketch finds heavy-hitter
search terms in one pass with a bounded number of counters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiered.functions.time import utc_date
from tiered.plans.search import distinct_searches, with_terms
from tiered.sources.parquet import read_table

# log2 of the register count of the daily sketches (2^14 registers, about 0.8% relative error).
SKETCH_LG_K = 14
# Per-title sketches use 2^16 registers (about 0.4% error): there are many titles, and each estimate must hold.
TITLE_SKETCH_LG_K = 16


def approx_distinct_viewers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct viewers per title from mergeable HLL sketches.

    A title's sketch stays an exact short list until it has many viewers, so
    small titles are counted exactly; repeated rows never change a sketch.
    """
    wh = read_table(spark, root, "watch_history").filter(F.col("movie_id").isNotNull())
    return wh.groupBy("movie_id").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", TITLE_SKETCH_LG_K)), F.lit(0)).alias("viewers_estimate")
    )


def daily_viewer_sketches(watch_history: DataFrame) -> DataFrame:
    """``event_date, sketch``: one serialised HLL sketch of viewers per UTC day.

    Stored sketches merge with ``hll_union_agg``, so weekly or monthly
    estimates come from the daily sketches without rereading events.
    """
    wh = watch_history.filter(F.col("user_id").isNotNull())
    return wh.groupBy(utc_date("started_at").alias("event_date")).agg(F.hll_sketch_agg("user_id", SKETCH_LG_K).alias("sketch"))


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct viewers per day from the daily sketches."""
    sketches = daily_viewer_sketches(read_table(spark, root, "watch_history"))
    return sketches.select("event_date", F.hll_sketch_estimate("sketch").alias("active_users_estimate"))


def merged_viewers(sketches: DataFrame, group: str) -> DataFrame:
    """Estimated distinct viewers per ``group`` by merging stored daily sketches."""
    return sketches.groupBy(group).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("viewers_estimate"))


# Terms that a summary tracks: estimates are off by at most 3.5 / HEAVY_HITTER_COUNTERS of all searches.
HEAVY_HITTER_COUNTERS = 10_000
# Report terms whose estimate reaches this share of all searches.
HEAVY_HITTER_REPORT_SHARE = 0.0075


def heavy_hitters(terms: DataFrame, k: int = HEAVY_HITTER_COUNTERS, share: float = HEAVY_HITTER_REPORT_SHARE) -> DataFrame:
    """``term, searches_estimate`` for terms whose estimated share of all rows reaches ``share``.

    One pass with a mergeable frequent-items sketch of ``k`` counters.  Little more
    than ``1 / share`` terms can reach the share, so the sketch is asked for twice
    as many.  Missing terms count as rows but are not reported.
    """
    most = min(k, int(2 / share))
    top = terms.agg(F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(term, {most}, {k})").alias("top"))
    found = top.select("total", F.inline("top").alias("term", "searches_estimate"))
    return found.filter(F.col("term").isNotNull() & (F.col("searches_estimate") >= F.lit(share) * F.col("total"))).drop("total")


def approx_top_search_terms(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-hitter search terms with estimated search counts."""
    return heavy_hitters(with_terms(distinct_searches(spark, root)))
