"""Held-out quality of the models on the sample tables (June is never seen in training)."""

import datetime as dt

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.linalg import SparseVector
from pyspark.sql import Window
from pyspark.sql import functions as F

from tiered.plans import models
from tiered.session import materialize
from tiered.sources.parquet import read_table

JUNE_START = "2026-06-01T00:00:00Z"


def june():
    return F.lit(JUNE_START).cast("timestamp")


def test_click_model_ranks_clicks_first(spark, sf001):
    scored = models.recommendation_click_model(spark, sf001)
    logs = read_table(spark, sf001, "recommendation_logs").dropDuplicates(["request_id", "position"])
    truth = logs.filter(F.col("clicked").isNotNull() & (F.col("served_at") >= june())).select(
        "request_id", "position", F.col("clicked").cast("double").alias("label")
    )
    joined = scored.join(truth, ["request_id", "position"])
    assert joined.count() == truth.count() == scored.count()
    assert joined.filter((F.col("click_probability") < 0) | (F.col("click_probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="click_probability", labelCol="label").evaluate(joined)
    assert auc >= 0.68


def test_rating_model_separates_good_from_bad(spark, sf001):
    predicted = models.review_rating_model(spark, sf001)
    reviews = read_table(spark, sf001, "reviews").dropDuplicates(["review_id"]).select("review_id", "rating")
    rated = predicted.join(reviews, "review_id").filter(F.col("rating").isin(1, 2, 4, 5))
    rated = rated.withColumn("label", (F.col("rating") >= 4).cast("double"))
    assert predicted.filter((F.col("predicted_rating") < 1) | (F.col("predicted_rating") > 5)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="predicted_rating", labelCol="label").evaluate(rated)
    assert auc >= 0.8


def test_rating_prediction_ignores_case_and_padding(spark, sf001, tmp_folder):
    reviews = read_table(spark, sf001, "reviews").dropDuplicates(["review_id"])
    again = reviews.filter(F.col("created_at") >= june()).select(
        *[F.concat(F.lit(" \n"), F.upper("review_text"), F.lit("  ")).alias(c) if c == "review_text"
          else (-F.col(c)).alias(c) if c == "review_id" else F.col(c) for c in reviews.columns]
    )
    reviews.unionByName(again).write.parquet(f"{tmp_folder}/reviews.parquet")
    predicted = {r.review_id: r.predicted_rating for r in models.review_rating_model(spark, tmp_folder).collect()}
    assert predicted and all(1.0 <= v <= 5.0 for v in predicted.values())
    assert all(abs(v - predicted[-i]) < 1e-9 for i, v in predicted.items())


def test_recommendations_fill_up_with_unplayed_titles(spark, tmp_folder):
    start = dt.datetime(2026, 1, 1)
    # Viewer 1 has nine played titles left; the tenth is one that nobody played.
    plays = [(1, m) for m in range(1, 7)] + [(2, m) for m in range(1, 16)] + [(3, m) for m in range(1, 5)]
    rows = [(i, user, title, start) for i, (user, title) in enumerate(plays)]
    spark.createDataFrame(rows, "watch_id long, user_id long, movie_id long, started_at timestamp").write.parquet(
        f"{tmp_folder}/watch_history.parquet"
    )
    spark.range(1, 31).withColumnRenamed("id", "movie_id").write.parquet(f"{tmp_folder}/movies.parquet")
    found = {}
    for r in models.watch_recommendations_als(spark, tmp_folder).collect():
        found.setdefault(r.user_id, {})[r.rank] = r.movie_id
    assert set(found) == {1, 2}
    assert {found[1][rank] for rank in range(1, 10)} == set(range(7, 16)) and found[1][10] > 15
    assert len(set(found[2].values())) == 10 and min(found[2].values()) > 15


def test_best_titles_are_those_of_all_titles(monkeypatch):
    monkeypatch.setattr(models, "TITLE_BLOCK", 16)
    random = np.random.default_rng(1)
    for size in (0, 5, 16, 90):
        viewers = random.integers(-3, 4, (12, 3)).astype("float32")
        titles = random.integers(-2, 3, (size, 3)).astype("float32")
        added, numbers = -np.sort(-random.integers(0, 40, size) / 4), random.permutation(size)
        seen = [random.permutation(size)[:random.integers(0, size + 1)] for _ in viewers]
        rows, found, _ = models.best_titles(viewers, seen, titles, added, numbers, 2.0, 10)
        scores = viewers @ titles.T / 2 + added
        for v in range(len(viewers)):
            unseen = sorted((-scores[v, t], numbers[t]) for t in range(size) if t not in seen[v])
            assert found[rows == v].tolist() == [number for _, number in unseen[:10]]
        by_length = titles[np.argsort(-np.linalg.norm(titles, axis=1))]
        assert models.largest_score(viewers, by_length) == (viewers @ titles.T).max(initial=-np.inf)


def test_recommendations_beat_most_of_the_popularity_baseline(spark, sf001):
    recs = models.watch_recommendations_als(spark, sf001).cache()
    per_user = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("movie_id").alias("d"))
    assert per_user.filter((F.col("n") != 10) | (F.col("d") != 10)).count() == 0
    wh = read_table(spark, sf001, "watch_history").filter(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    catalog = read_table(spark, sf001, "movies").filter(F.col("movie_id").isNotNull()).select("movie_id").distinct()
    train = wh.filter(F.col("started_at") < june()).join(catalog, "movie_id", "left_semi")
    seen = train.select("user_id", "movie_id").distinct()
    assert recs.join(seen, ["user_id", "movie_id"]).count() == 0
    held_out = wh.filter(F.col("started_at") >= june()).select("user_id", "movie_id").distinct()
    users = recs.select("user_id").distinct().join(held_out.select("user_id").distinct(), "user_id")
    n = users.count()
    hit = recs.join(held_out, ["user_id", "movie_id"]).select("user_id").distinct().count() / n
    popular = train.groupBy("movie_id").agg(F.count(F.lit(1)).alias("c"))
    # The baseline: each user's ten most played training titles they have not played (test-only pairing).
    candidates = users.crossJoin(popular).join(seen, ["user_id", "movie_id"], "left_anti")
    w = Window.partitionBy("user_id").orderBy(F.col("c").desc(), "movie_id")
    baseline = candidates.withColumn("r", F.row_number().over(w)).filter(F.col("r") <= 10)
    base_hit = baseline.join(held_out, ["user_id", "movie_id"]).select("user_id").distinct().count() / n
    assert hit >= 0.8 * base_hit


def test_taste_clusters_cover_viewers(spark, sf001):
    clusters = models.user_taste_clusters(spark, sf001)
    assert clusters.select("cluster").distinct().count() == models.TASTE_CLUSTERS
    assert clusters.groupBy("user_id").count().filter(F.col("count") > 1).count() == 0


def test_lapse_model_ranks_viewers_and_ignores_what_comes_later(spark, sf001, tmp_folder):
    found = models.viewer_lapse_model(spark, sf001).collect()
    lapsed, stayed = ([r.lapse_probability for r in found if r.lapsed is flag] for flag in (True, False))
    pairs = [(a > b) + (a == b) / 2 for a in lapsed for b in stayed]
    assert len(found) > 1000 and sum(pairs) / len(pairs) >= 0.6

    plays = spark.read.parquet(f"{sf001}/watch_history.parquet")
    later = F.col("started_at") >= F.lit("2026-06-01T00:00:00Z").cast("timestamp")
    plays.filter(~later | (F.col("watch_id") % 3 == 0)).withColumn("user_id", F.when(later, F.col("user_id") + 1).otherwise(F.col("user_id"))).write.parquet(
        f"{tmp_folder}/watch_history.parquet"
    )
    changed = {r.user_id: r.lapse_probability for r in models.viewer_lapse_model(spark, tmp_folder).collect()}
    assert changed == {r.user_id: r.lapse_probability for r in found}


def test_taste_clusters_keep_only_the_genres_that_a_viewer_watches(spark, sf001, monkeypatch):
    kept = []
    monkeypatch.setattr(models, "materialize", lambda df, label: kept.append(materialize(df, label)) or kept[-1])
    models.user_taste_clusters(spark, sf001)
    assert all(isinstance(row.features, SparseVector) for row in kept[-1].limit(50).collect())
