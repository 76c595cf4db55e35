"""Ranked matches compared with scores of every query and text."""

import math
import random
from collections import Counter

import regex

from tests.helpers import bag
from tiered.operators.matching import best_matches
from tiered.plans.search import search_replay, search_term_counts


def brute_force(queries, texts, top=10):
    """BM25 of every pair of a query and a text, from its definition."""
    words = {key: regex.findall(r"[\p{L}\p{M}\p{Nd}]+", text) for key, text in texts}
    n = Counter(word for found in words.values() for word in set(found))
    mean = sum(map(len, words.values())) / len(words)
    rows = []
    for query in queries:
        asked, scores = set(regex.findall(r"[\p{L}\p{M}\p{Nd}]+", query)), []
        for key, found in words.items():
            if asked & set(found):
                score = 0.0
                for word in asked & set(found):
                    f, rarity = found.count(word), math.log(1 + (len(words) - n[word] + 0.5) / (n[word] + 0.5))
                    score += rarity * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(found) / mean))
                scores.append((-round(score, 6), key))
        rows += [(query, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:top], 1)]
    return rows


def test_best_matches_equal_all_pairs(spark):
    pick = random.Random(7)
    common, rare = ["the", "of", "and"], [f"w{i}" for i in range(60)] + ["été", "ete", "東京", "7"]
    texts = [
        (i, " ".join(pick.choices(common, k=pick.randrange(4)) + pick.choices(rare, k=pick.randrange(3)))) for i in range(400)
    ] + [(1000, "!!!"), (1001, "the-the: the?")]
    queries = {" ".join(pick.choices(common + rare, k=pick.randrange(1, 5))) for _ in range(300)}
    queries |= {"the", "of the", "the of", "the the", "unknown", "the unknown", "...", "été", "the of and"}
    found = best_matches(
        spark.createDataFrame([(q,) for q in queries], "term string"), "term", spark.createDataFrame(texts, "id long, text string"), "id", "text"
    )
    assert found.columns == ["term", "rank", "id", "score"]
    assert bag(found.collect()) == bag(brute_force(queries, texts))


def test_no_texts_or_no_queries(spark):
    none, one = spark.createDataFrame([], "term string"), spark.createDataFrame([("a",)], "term string")
    texts = spark.createDataFrame([(1, "a")], "id long, text string")
    assert best_matches(one, "term", texts.limit(0), "id", "text").collect() == []
    assert best_matches(none, "term", texts, "id", "text").collect() == []


def test_typed_terms_find_titles(spark, odd_dir):
    found = search_replay(spark, odd_dir).collect()
    terms = {r.term for r in search_term_counts(spark, odd_dir).collect()}
    assert found and {r.term for r in found} <= terms
    assert len({(r.term, r["rank"]) for r in found}) == len({(r.term, r.movie_id) for r in found}) == len(found)
