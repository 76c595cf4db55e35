"""Texts within two edits, compared with a search over all pairs."""

import random

from tiered.operators.spelling import close_pairs
from tiered.plans.search import search_term_corrections


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def edited(pick, text):
    for _ in range(pick.randrange(4)):
        i = pick.randrange(len(text) + 1)
        text = pick.choice([text[:i] + pick.choice("abé日😀") + text[i:], text[: max(i - 1, 0)] + text[i:], text[:i] + "b" + text[i + 1 :]])
    return text


def test_pairs_match_a_search_over_all_pairs(spark):
    pick = random.Random(7)
    left = ["", "a", "ab", *("".join(pick.choice("abcdé日😀 ") for _ in range(pick.choice([3, 5, 17, 18, 20, 21, 22, 23, 24, 60]))) for _ in range(90))]
    right = sorted({edited(pick, text) for text in left for _ in range(3)})
    left = sorted(set(left))
    pairs = close_pairs(
        spark.createDataFrame([(t,) for t in [*left, None]], "a string"), spark.createDataFrame([(t,) for t in [*right, None]], "b string"), "a", "b"
    )
    expected = {(a, b, distance(a, b)) for a in left for b in right if abs(len(a) - len(b)) <= 2 and 0 < distance(a, b) <= 2}
    assert len(expected) > 100 and {tuple(r) for r in pairs.collect()} == expected


# Made up for the test.
SEARCHES = [
    (1, "Star  Wars", 5), (1, "Star  Wars", 5), (2, "star wars", 0), (3, "stra wars", 0), (4, "STRA wars ", 0), (5, "star wors", 2),
    (6, "star worsx", 0), (7, "amélie", 3), (8, "amelie", 0), (9, "nothing like it", 0), (10, "star wxrs", None), (11, "", 0), (12, None, 0),
]


def test_corrections_prefer_close_then_frequent_terms(spark, tmp_folder):
    rows = [(i, text, n, None) for i, text, n in SEARCHES]
    spark.createDataFrame(rows, "search_id long, query_text string, results_count int, user_id long").write.parquet(
        f"{tmp_folder}/search_logs.parquet"
    )
    found = {tuple(r) for r in search_term_corrections(spark, tmp_folder).collect()}
    assert found == {("stra wars", 2, "star wars", 2), ("star worsx", 1, "star wors", 1), ("amelie", 1, "amélie", 1)}
