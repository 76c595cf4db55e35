"""Models trained with Spark ML on the exports: title recommendations, click
probabilities, ratings from review text, and viewer taste clusters.

Training and scoring are distributed; only model parameters live on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, Normalizer, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.recommendation import ALS
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tiered.functions.measures import strip_ws, valid_minutes
from tiered.operators.joins import salted_join
from tiered.plans.shared import distinct_impressions, distinct_plays, distinct_reviews, genre_bridge
from tiered.session import checkpoint_dir, materialize
from tiered.sources.parquet import read_table

# Training uses events before this instant; June is held out for evaluation.
TRAIN_CUTOFF = "2026-06-01T00:00:00Z"


def _cutoff():
    return F.lit(TRAIN_CUTOFF).cast("timestamp")


def dense_index(ids: DataFrame, column: str, index: str) -> DataFrame:
    """Number the distinct values of ``column`` 0, 1, 2 ... (ALS needs 32-bit ids; ours are 64-bit).

    ``zipWithIndex`` numbers rows partition by partition, so no single task
    sees all ids.  The numbers follow the order in which rows arrive, so they
    are stored once; every reader must see the same ones.
    """
    distinct = ids.select(column).distinct()
    schema = StructType(distinct.schema.fields + [StructField(index, IntegerType(), False)])
    return materialize(distinct.rdd.zipWithIndex().map(lambda pair: (*pair[0], pair[1])).toDF(schema), f"{column}-numbers")


RECOMMENDATIONS_PER_USER = 10
MIN_TRAINING_TITLES = 5
# Weight of a title's popularity (log play count, scaled to at most 1) added to its scaled ALS score.
POPULARITY_WEIGHT = 2.0


# Viewers and titles whose scores are worked out at a time.
VIEWER_BLOCK, TITLE_BLOCK = 1024, 4096


def largest_score(viewers: np.ndarray, titles: np.ndarray, known: float = -np.inf) -> float:
    """The largest product of a row of ``viewers`` and a row of ``titles``, or ``known`` if none is larger.

    ``titles`` are sorted by falling length, as no product exceeds that of the lengths.
    """
    lengths = np.linalg.norm(viewers, axis=1) * 1.0001  # for rounding
    for start in range(0, len(titles), TITLE_BLOCK):
        block = titles[start:start + TITLE_BLOCK]
        able = lengths * np.linalg.norm(block[0]) >= known
        viewers, lengths = viewers[able], lengths[able]
        if not len(viewers):
            break
        known = max(known, float((viewers @ block.T).max(initial=-np.inf)))
    return known


def best_titles(viewers: np.ndarray, seen: list[np.ndarray], titles: np.ndarray, added: np.ndarray, numbers: np.ndarray, scale: float, k: int):
    """Each viewer's ``k`` best unseen titles by product over ``scale`` plus what is ``added`` for a title, best first.

    ``titles`` are sorted by falling ``added``, so the rest is left out for viewers whose
    ``k``-th best it can't reach.  Equal scores go by the titles' ``numbers``.  ``seen`` holds places in ``titles``.
    Returns viewers' rows, numbers and scores.
    """
    lengths = np.linalg.norm(viewers, axis=1) / abs(scale) * 1.0001  # for rounding
    longest = np.maximum.accumulate(np.linalg.norm(titles, axis=1)[::-1])[::-1]  # from each title on
    last, best = np.full(len(viewers), -np.inf), [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    seen_rows, seen = np.repeat(np.arange(len(seen)), [len(s) for s in seen]), np.concatenate([np.zeros(0, np.int64), *seen])
    for start in range(0, len(titles), TITLE_BLOCK):
        able = np.flatnonzero(lengths * longest[start] + added[start] >= last)
        if not len(able):
            break
        block, place = slice(start, start + TITLE_BLOCK), np.full(len(viewers), -1)
        place[able] = np.arange(len(able))
        scores = (viewers[able] @ titles[block].T).astype(np.float64) / scale + added[block]
        here = (seen >= start) & (seen < start + TITLE_BLOCK) & (place[seen_rows] >= 0)
        scores[place[seen_rows[here]], seen[here] - start] = np.nan
        if scores.shape[1] > k:  # the block's own k-th best leaves few to sort
            last[able] = np.maximum(last[able], -np.partition(np.where(np.isnan(scores), np.inf, -scores), k - 1, axis=1)[:, k - 1])
        rows, places = np.nonzero(scores >= last[able, None])
        rows, found, scores = (np.concatenate(c) for c in zip(best, (able[rows], numbers[start + places], scores[rows, places])))
        order = np.lexsort((found, -scores, rows))
        rows, found, scores = rows[order], found[order], scores[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        last[rows[rank == k - 1]] = scores[rank == k - 1]
        best = [c[rank < k] for c in (rows, found, scores)]
    return best


def watch_recommendations_als(spark: SparkSession, root: str) -> DataFrame:
    """Ten unseen catalog titles per viewer from implicit-feedback ALS blended with title popularity.

    Training: play counts per (viewer, title) before June, titles in the
    catalog.  A title's score for a viewer is its ALS score divided by the
    largest ALS score of all, plus ``POPULARITY_WEIGHT`` times its scaled
    popularity.  Viewers with at least five training titles get exactly ten
    unseen titles, ranked 1 to 10, as long as the catalog has them; titles that
    nobody played come last.

    The result is the exact top ten.  The played titles' factors go to all tasks,
    each of which ranks the titles for its own viewers, so only the ten best
    leave it.
    """
    checkpoint_dir(spark)
    catalog = read_table(spark, root, "movies").filter(F.col("movie_id").isNotNull()).select("movie_id").distinct()
    plays = read_table(spark, root, "watch_history").filter(
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & (F.col("started_at") < _cutoff())
    )
    counts = plays.join(catalog, "movie_id", "left_semi").groupBy("user_id", "movie_id").agg(
        F.count_distinct("watch_id").alias("plays")
    )
    users = dense_index(counts, "user_id", "u")
    items = dense_index(catalog, "movie_id", "i")
    training = materialize(
        counts.join(users, "user_id").join(items, "movie_id").withColumn("strength", F.log1p("plays")), "als-training"
    )
    als = ALS(
        rank=10, maxIter=15, regParam=1.0, alpha=40.0, implicitPrefs=True, userCol="u", itemCol="i",
        ratingCol="strength", seed=42,
    )
    model = als.fit(training)
    popularity = materialize(training.groupBy("i").agg(F.sum("plays").alias("c")), "title-plays")
    unplayed = [r.i for r in items.join(popularity, "i", "left_anti").orderBy("i").limit(RECOMMENDATIONS_PER_USER).collect()]
    played = model.itemFactors.join(popularity, F.col("id") == F.col("i")).select("i", "features", "c").toArrow().combine_chunks()
    numbers, plays_of = played.column("i").to_numpy(), played.column("c").to_numpy()
    factors = _matrix(played.column("features").combine_chunks())
    added = POPULARITY_WEIGHT * np.log1p(plays_of) / np.log1p(plays_of.max(initial=1))
    order = np.lexsort((numbers, -added))
    numbers, factors, added = numbers[order], factors[order], added[order]
    shared = spark.sparkContext.broadcast((numbers, factors, added))

    seen = training.groupBy("u").agg(F.collect_list("i").alias("seen")).filter(F.size("seen") >= MIN_TRAINING_TITLES)
    eligible = materialize(seen.join(model.userFactors.withColumnRenamed("id", "u"), "u"), "viewer-factors")

    def largest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        titles, known = shared.value[1], -np.inf
        titles = titles[np.argsort(-np.linalg.norm(titles, axis=1))]
        for batch in batches:
            for start in range(0, batch.num_rows, VIEWER_BLOCK):
                known = largest_score(_matrix(batch.column("features").slice(start, VIEWER_BLOCK)), titles, known)
        if known > -np.inf:
            yield pa.RecordBatch.from_pydict({"als": [known]})

    scale = eligible.select("features").mapInArrow(largest, "als double").agg(F.max("als")).first()[0] or 1.0

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, factors, added = shared.value
        by_number = np.argsort(numbers)
        for batch in batches:
            for start in range(0, batch.num_rows, VIEWER_BLOCK):
                part = batch.slice(start, VIEWER_BLOCK)
                seen = part.column("seen")
                places = by_number[np.searchsorted(numbers, seen.flatten().to_numpy(), sorter=by_number)]
                seen = np.split(places, np.cumsum(seen.value_lengths().to_numpy())[:-1])
                rows, found, scores = best_titles(_matrix(part.column("features")), seen, factors, added, numbers, scale, RECOMMENDATIONS_PER_USER)
                # Titles that nobody played fill up what is missing.
                missing = np.clip(RECOMMENDATIONS_PER_USER - np.bincount(rows, minlength=part.num_rows), 0, len(unplayed))
                filled = np.repeat(np.arange(part.num_rows), missing)
                fill = np.array(unplayed, np.int64)[np.arange(len(filled)) - np.searchsorted(filled, filled)]
                rows, found = np.append(rows, filled), np.append(found, fill)
                order = np.argsort(rows, kind="stable")
                rows, found = rows[order], found[order]
                ranks = np.arange(len(rows)) - np.searchsorted(rows, rows) + 1
                columns = [part.column("u").take(pa.array(rows)), pa.array(ranks, pa.int32()), pa.array(found, pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, ["u", "rank", "i"])

    ranked = eligible.select("u", "seen", "features").mapInArrow(rank, "u int, rank int, i int")
    return ranked.join(users, "u").join(items, "i").select("user_id", "rank", "movie_id")


def _matrix(features: pa.Array) -> np.ndarray:
    """The rows of a column of equally long lists."""
    return features.flatten().to_numpy().reshape(len(features), -1) if len(features) else np.zeros((0, 1), np.float32)


def recommendation_click_model(spark: SparkSession, root: str) -> DataFrame:
    """Click probability of each impression served from June on, from a model trained on earlier impressions.

    Logistic regression on the model score, the slate position and the
    algorithm, each position and algorithm one-hot encoded.
    """
    shown = distinct_impressions(read_table(spark, root, "recommendation_logs").filter(F.col("clicked").isNotNull()))
    shown = shown.withColumn("label", F.col("clicked").cast("double")).withColumn(
        "score_filled", F.when(F.col("score").isNull() | F.isnan("score"), F.lit(-1.0)).otherwise(F.col("score"))
    ).withColumn("score_missing", (F.col("score").isNull() | F.isnan("score")).cast("double"))
    train = shown.filter(F.col("served_at") < _cutoff())
    test = shown.filter(F.col("served_at") >= _cutoff())
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=["algorithm"], outputCols=["algorithm_ix"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["algorithm_ix", "position"], outputCols=["algorithm_vec", "position_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=["score_filled", "score_missing", "algorithm_vec", "position_vec"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=100),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test)
    return scored.select("request_id", "position", vector_to_array("probability")[1].alias("click_probability"))


def review_rating_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted star rating of each written review from June on, from its text.

    Words (case-folded, surrounding spaces ignored) are hashed into term
    frequencies scaled to sum to 1, so a long review weighs like a short one;
    a multinomial naive Bayes model over the five ratings gives class
    probabilities whose expectation is the prediction, in [1, 5].
    """
    reviews = distinct_reviews(read_table(spark, root, "reviews"))
    written = reviews.withColumn("text", F.lower(strip_ws("review_text"))).filter(
        F.col("text").isNotNull() & (F.col("text") != "")
    )
    train = written.filter((F.col("created_at") < _cutoff()) & F.col("rating").between(1, 5)).withColumn(
        "label", (F.col("rating") - 1).cast("double")
    )
    test = written.filter(F.col("created_at") >= _cutoff())
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="words", pattern=r"(?U)\W+", minTokenLength=1),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 18),
            Normalizer(inputCol="tf", outputCol="features", p=1.0),
            NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0, modelType="multinomial"),
        ]
    )
    model = pipeline.fit(train)
    probs = vector_to_array(F.col("probability"))
    expected = sum((probs[k] * F.lit(float(k + 1)) for k in range(5)), F.lit(0.0))
    return model.transform(test).select("review_id", expected.alias("predicted_rating"))


TASTE_CLUSTERS = 8
# Genres are hashed into this many features, so stray genre names do not widen the model.
GENRE_FEATURES = 512


def user_taste_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Eight taste clusters of viewers by their share of valid minutes per genre (k-means, seeded).

    Returns ``user_id, cluster`` and the viewer's top genre share, for every
    viewer with valid minutes in a genre-tagged title.
    """
    both_ids = F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
    plays = distinct_plays(read_table(spark, root, "watch_history").filter(both_ids))
    per_pair = plays.groupBy("user_id", "movie_id").agg(F.sum(valid_minutes()).alias("m"))
    bridge = genre_bridge(read_table(spark, root, "movies"))
    totals = salted_join(per_pair, bridge, ["movie_id"], ["user_id"]).groupBy("user_id", "genre").agg(F.sum("m").alias("m"))
    feature = F.pmod(F.xxhash64("genre"), F.lit(GENRE_FEATURES)).cast("int")
    per_feature = totals.filter(F.col("m") > 0).groupBy("user_id", feature.alias("feature")).agg(
        F.sum("m").alias("m"), F.max("m").alias("top")
    )
    viewers = per_feature.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("feature", "m"))).alias("minutes"),
        F.sum("m").alias("total"),
        F.max("top").alias("top"),
    )
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(GENRE_FEATURES - 1)), lambda i: F.coalesce(F.col("minutes")[i], F.lit(0.0)) / F.col("total")
    )
    viewers = viewers.select("user_id", (F.col("top") / F.col("total")).alias("top_genre_share"), array_to_vector(shares).alias("shares"))
    # The assembler stores only shares above 0; k-means keeps all vectors in memory, and most of their places are empty.
    assembled = VectorAssembler(inputCols=["shares"], outputCol="features").transform(viewers).drop("shares")
    features = materialize(assembled, "viewer-genre-shares")
    model = KMeans(k=TASTE_CLUSTERS, seed=42, featuresCol="features", predictionCol="cluster").fit(features)
    return model.transform(features).select("user_id", F.col("cluster").cast("int"), "top_genre_share")


def viewing_before(plays: DataFrame, moment: str) -> DataFrame:
    """What was known of each viewer's habits at ``moment``, for those with a play in the three months before.

    Only plays started earlier are read, so later ones can't leak into it.
    """
    at = F.lit(moment).cast("timestamp")
    age = (F.unix_seconds(at) - F.unix_seconds("started_at")) / 86400
    earlier = plays.filter(F.col("started_at") < at).withColumn("age", age)
    recent = [F.count_if(F.col("age") <= days).alias(f"plays_{days}") for days in (7, 14, 30, 60)]
    habits = earlier.groupBy("user_id").agg(
        F.min("age").alias("idle_days"), F.max("age").alias("known_days"), F.count(F.lit(1)).alias("plays"), *recent,
        F.max("started_at").alias("last_play"),
    )
    logs = [F.log1p(c).alias(c) for c in habits.columns if c not in ("user_id", "last_play")]
    return habits.filter(F.col("last_play") >= F.add_months(F.lit(moment[:10]).cast("date"), -3)).select("user_id", F.array(*logs).alias("habits"))


def _lapsed(viewers: DataFrame, plays: DataFrame, begin: str, end: str) -> DataFrame:
    """``viewers`` with whether they have no play from ``begin`` up to ``end``."""
    during = plays.filter((F.col("started_at") >= F.lit(begin).cast("timestamp")) & (F.col("started_at") < F.lit(end).cast("timestamp")))
    active = during.select("user_id").distinct().withColumn("active", F.lit(True))
    return viewers.join(active, "user_id", "left").withColumn("lapsed", F.col("active").isNull()).drop("active")


LAPSE_MONTHS = ("2026-05-01T00:00:00Z", "2026-06-01T00:00:00Z", "2026-07-01T00:00:00Z")


def viewer_lapse_model(spark: SparkSession, root: str, months: tuple[str, str, str] = LAPSE_MONTHS) -> DataFrame:
    """How likely each recent viewer is to watch nothing in the last of two months, and whether that came true.

    A logistic regression learns from the habits before the first month and who
    lapsed in it, and is applied to the habits before the second one.
    """
    learn, score, end = months
    plays = distinct_plays(read_table(spark, root, "watch_history").filter(F.col("user_id").isNotNull())).select("user_id", "started_at")
    known = _lapsed(viewing_before(plays, learn), plays, learn, score)
    train = materialize(known.select(F.col("lapsed").cast("double").alias("label"), array_to_vector("habits").alias("features")), "lapse-training")
    viewers = viewing_before(plays, score).withColumn("features", array_to_vector("habits"))
    model = LogisticRegression(regParam=0.001, maxIter=100).fit(train)
    chance = F.round(vector_to_array("probability")[1], 6)  # beyond that, the order of the rows counts
    scored = model.transform(viewers).select("user_id", chance.alias("lapse_probability"))
    return _lapsed(scored, plays, score, end)
