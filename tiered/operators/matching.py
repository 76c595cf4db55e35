"""Full-text matching of many short queries against many short texts, ranked by BM25.

Each query needs only its best few texts, so words that occur in a large share
of the texts must not bring all of these along.  A word contributes at most its
greatest weight, and the tenth-best text of any one word of a query is a lower
bound for the query's tenth-best score.  A text is a candidate only if it can
still reach that bound; the scores of candidates are then added up in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiered.operators.joins import salted_lookup
from tiered.session import materialize

# A word: letters, marks and digits of any script.
WORD = r"[\p{L}\p{M}\p{Nd}]+"
# How fast repeats of a word stop counting, and how much long texts are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75
DECIMALS = 6
ROUNDING = 1e-5


def words_of(text: str) -> Column:
    return F.regexp_extract_all(F.col(text), F.lit(WORD), F.lit(0))


def word_weights(texts: DataFrame, key: str, text: str) -> DataFrame:
    """``word, <key>, weight``: what each word of a text adds to its BM25 score."""
    split = materialize(texts.select(key, words_of(text).alias("words")), "text-words")
    size = split.agg(F.count(F.lit(1)).alias("texts"), F.avg(F.size("words")).alias("length")).first()
    found = split.select(key, F.size("words").alias("length"), F.explode("words").alias("word"))
    found = found.groupBy("word", key, "length").agg(F.count(F.lit(1)).alias("f"))
    spread = found.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (F.lit(size.texts) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    held_back = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(size.length))
    weight = rarity * (SATURATION + 1) * F.col("f") / (F.col("f") + held_back)
    return salted_lookup(found, spread, ["word"], [key]).select("word", key, weight.alias("weight"))


def best_matches(queries: DataFrame, query: str, texts: DataFrame, key: str, text: str, top: int = 10) -> DataFrame:
    """``<query>, rank, <key>, score``: the ``top`` texts that share a word with each query.

    ``queries`` holds distinct values of ``query``; ``texts`` is unique on ``key``.
    Equal scores, rounded to six decimals, are ranked by ``key``.  Queries that
    match nothing have no rows, and so do all if either table is empty.
    """
    weights = materialize(word_weights(texts, key, text), "word-weights")
    by_weight = Window.partitionBy("word").orderBy(F.round("weight", DECIMALS).desc(), key)
    leading = weights.withColumn("place", F.row_number().over(by_weight)).filter(F.col("place") <= top)
    leading = materialize(leading, "leading-texts")
    bounds = leading.groupBy("word").agg(
        F.max("weight").alias("most"), F.coalesce(F.min(F.when(F.col("place") == top, F.col("weight"))), F.lit(0.0)).alias("sure")
    )

    # Queries with the same known words have the same matches.
    asked = queries.select(query, F.explode(F.array_distinct(words_of(query))).alias("word"))
    asked = salted_lookup(asked, bounds, ["word"], [query], "inner")
    known = F.sort_array(F.collect_list(F.struct("most", "word", "sure"))).alias("known")
    asked = asked.groupBy(query).agg(known).withColumn("words", F.array_join("known.word", " "))
    asked = materialize(asked, "known-words")

    # A text is found through the last of the query's words that it has, in order of their greatest weights.
    parts = asked.select("words", "known").distinct().select(
        "words", "known", F.array_max("known.sure").alias("floor"), F.posexplode("known").alias("at", "part")
    )
    before = F.aggregate(F.slice("known", F.lit(1), F.col("at")), F.lit(0.0), lambda total, part: total + part["most"])
    parts = parts.select("words", "floor", "at", F.col("part.word").alias("word"), before.alias("before"))
    can_win = F.col("weight") + F.col("before") >= F.col("floor") - ROUNDING
    alone = parts.filter("at = 0").join(leading.drop("place"), "word")
    joined = parts.filter("at > 0").join(weights, "word")
    candidates = alone.unionByName(joined).filter(can_win).select("words", key).distinct()

    scored = candidates.withColumn("word", F.explode(F.split("words", " "))).join(weights, ["word", key])
    scored = scored.groupBy("words", key).agg(F.round(F.sum("weight"), DECIMALS).alias("score"))
    rank = F.row_number().over(Window.partitionBy("words").orderBy(F.col("score").desc(), key))
    ranked = scored.withColumn("rank", rank).filter(F.col("rank") <= top)
    return asked.select(query, "words").join(ranked, "words").select(query, "rank", key, "score")
