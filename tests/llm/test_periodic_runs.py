import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from llm.periodic_runs import find_runs, periodic_runs, run_report
from tests.llm.odd_rows import TEXTS, documents


def slow_runs(words, min_length=6, min_periods=4):
    """Every stretch with its smallest period, found by trying all periods."""
    found, n = set(), len(words)
    for period in range(1, n // min_periods + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            stretch = words[start : start + length]
            if length >= max(min_length, min_periods * period) and not any(
                stretch[q:] == stretch[:-q] for q in range(1, period)
            ):
                found.add((start, length, period))
            start = max(end, start + 1) if end == start else end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


blocks = st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=5), st.integers(1, 9)), max_size=6)


@settings(deadline=None, max_examples=400)
@given(blocks, st.sampled_from([(6, 4), (2, 2), (9, 3)]))
def test_runs_match_a_search_over_all_periods(parts, limits):
    codes = [code for block, times in parts for code in block * times]
    found = find_runs(np.array([*codes, 99]), *limits)
    assert list(map(tuple, found.tolist())) == slow_runs(codes, *limits)


# Made up for the test.
REPETITIVE = [
    (20, "no no no no no no", "en"),
    (21, "no no no no no", "en"),
    (22, " so  it\tgoes on so it goes on so it goes on so it goes on so it ends ends ends ends ends ends ends", "en"),
    (23, "a b " * 300 + "c", "en"),
    (24, "a b " * 300 + "c", "en"),
    (24, "a b a b a b a b b b b b b b", "en"),
]


def test_every_text_on_its_own_and_odd_rows(spark):
    rows = TEXTS + REPETITIVE
    found = periodic_runs(documents(spark, rows)).collect()
    expected = []
    for doc_id, text, _ in rows:
        words = (text or "").split()
        runs = slow_runs(words) if len(words) < 10_000 else []
        expected.append((doc_id, len(words), runs, collapsed(words, runs)))
    assert sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.text) for r in found), key=repr) == sorted(expected, key=repr)
    assert periodic_runs(documents(spark, [])).count() == 0


def test_report_names_the_longest_run(spark):
    found = {r.doc_id: r for r in run_report(documents(spark, REPETITIVE[:4] + TEXTS[1:2])).collect()}
    assert tuple(found[22])[1:6] == (2, 0, 18, 4, 4500)
    assert found[22].runs_sha256 == hashlib.sha256(b"0,18,4\n18,7,1\n").hexdigest()
    assert found[22].collapsed_sha256 == hashlib.sha256(b"so it goes on ends").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(found[2]) == (2, 0, None, None, None, None, empty, empty)
