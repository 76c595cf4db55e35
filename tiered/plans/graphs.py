"""Co-watch graph reports: the most shared title pairs, title clusters and title centrality.

A viewer watched a title if some playback row has both ids.  Two titles are
joined by an edge when at least three viewers watched both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiered.operators.graph import co_occurrence, connected_components, pagerank
from tiered.session import checkpoint_dir, materialize
from tiered.sources.parquet import read_table

MIN_SHARED_VIEWERS = 3


def viewer_titles(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ``(user_id, movie_id)`` pairs with both ids present, written once and reused.

    Every graph report reads this incidence several times (degrees, seeds,
    both sides of the pairing), so it is stored in the checkpoint folder.
    """
    checkpoint_dir(spark)
    wh = read_table(spark, root, "watch_history")
    pairs = wh.filter(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()).select("user_id", "movie_id").distinct()
    return materialize(pairs, "viewer-titles")


# Most-watched titles whose pairs give the first lower bound for the top pairs.
SEED_TITLES = 64
TOP_PAIRS = 100


def co_watched_title_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The 100 title pairs with the most viewers in common (ties by the ids).

    Exact with far fewer pairs than the full co-watch counts: the pairs of the
    ``SEED_TITLES`` most-watched titles give a lower bound ``L`` on the
    hundredth-best count, and a pair can reach ``L`` only if both titles have
    at least ``L`` viewers, so only those titles are paired.
    """
    incidence = viewer_titles(spark, root)
    viewers = incidence.groupBy("movie_id").agg(F.count(F.lit(1)).alias("v"))
    seed = viewers.orderBy(F.col("v").desc(), "movie_id").limit(SEED_TITLES).select("movie_id")
    seed_counts = co_occurrence(incidence.join(seed, "movie_id", "left_semi"), "user_id", "movie_id")
    best = seed_counts.orderBy(F.col("n").desc()).limit(TOP_PAIRS).agg(F.min("n"), F.count(F.lit(1))).first()
    bound = best[0] if best[1] == TOP_PAIRS else 1
    candidates = viewers.filter(F.col("v") >= bound).select("movie_id")
    counts = co_occurrence(incidence.join(candidates, "movie_id", "left_semi"), "user_id", "movie_id", bound)
    top = counts.orderBy(F.col("n").desc(), "item_a", "item_b").limit(TOP_PAIRS)
    # At most a hundred rows remain, so numbering them in one partition is cheap.
    w = Window.orderBy(F.col("n").desc(), "item_a", "item_b")
    return top.select(
        F.row_number().over(w).alias("rank"),
        F.col("item_a").alias("movie_id_a"),
        F.col("item_b").alias("movie_id_b"),
        F.col("n").alias("co_viewers"),
    )


CO_WATCHED_TITLE_PAIRS_SQL = """
WITH v AS (SELECT DISTINCT user_id, movie_id FROM watch_history WHERE user_id IS NOT NULL AND movie_id IS NOT NULL),
p AS (SELECT a.movie_id AS movie_id_a, b.movie_id AS movie_id_b, count(*) AS co_viewers
      FROM v a JOIN v b ON a.user_id = b.user_id AND a.movie_id < b.movie_id GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY co_viewers DESC, movie_id_a, movie_id_b) AS INTEGER) AS rank,
       movie_id_a, movie_id_b, co_viewers
FROM p ORDER BY rank LIMIT 100
"""


def co_watch_edges(spark: SparkSession, root: str) -> DataFrame:
    """``src, dst, w``: title pairs with at least three shared viewers, weighted by that number.

    A title with fewer than three viewers can have no edge, so it is left out
    before titles are paired.
    """
    incidence = viewer_titles(spark, root)
    viewers = incidence.groupBy("movie_id").agg(F.count(F.lit(1)).alias("v"))
    eligible = viewers.filter(F.col("v") >= MIN_SHARED_VIEWERS).select("movie_id")
    counts = co_occurrence(incidence.join(eligible, "movie_id", "left_semi"), "user_id", "movie_id", MIN_SHARED_VIEWERS)
    return counts.select(F.col("item_a").alias("src"), F.col("item_b").alias("dst"), F.col("n").alias("w"))


def co_watch_components(spark: SparkSession, root: str) -> DataFrame:
    """Each title's cluster: the smallest title id connected to it through co-watch edges."""
    nodes = read_table(spark, root, "watch_history").filter(F.col("movie_id").isNotNull()).select(
        F.col("movie_id").alias("node")
    ).distinct()
    labels = connected_components(nodes, co_watch_edges(spark, root))
    return labels.select(F.col("node").alias("movie_id"), F.col("component").alias("component_id"))


CO_WATCH_COMPONENTS_SQL = """
WITH RECURSIVE v AS (SELECT DISTINCT user_id, movie_id FROM watch_history WHERE user_id IS NOT NULL AND movie_id IS NOT NULL),
e AS (SELECT a.movie_id AS s, b.movie_id AS d FROM v a JOIN v b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
      GROUP BY 1, 2 HAVING count(*) >= 3),
n AS (SELECT DISTINCT movie_id FROM watch_history WHERE movie_id IS NOT NULL),
r(node, reach) AS (
  SELECT movie_id, movie_id FROM n
  UNION
  SELECT r.node, e.d FROM r JOIN e ON r.reach = e.s)
SELECT node AS movie_id, min(reach) AS component_id FROM r GROUP BY 1
"""


def title_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of titles in the weighted co-watch graph (damping 0.85)."""
    ranks = pagerank(co_watch_edges(spark, root))
    return ranks.select(F.col("node").alias("movie_id"), F.col("rank").alias("rank_score"))
