import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from llm import word_model
from llm.word_model import Totals, score_texts, seat, word_model_report
from tests.llm.odd_rows import TEXTS, documents


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")) + [None]


def test_counts_and_base_scores_match_brute_force_and_held_out_texts_gain(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    counts = Counter(w for i, t in rows if zlib.crc32(str(i).encode()) % 10 for w in words(t))
    total = sum(counts.values())
    found = {r.doc_id: r for r in word_model_report(spark, sf001).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        own, r = words(text), found[i]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert abs(r.base_score - base) < 1e-6 * abs(base) and r.score < 0
    held = [r for r in found.values() if r.held_out]
    assert sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)


def test_the_bound_on_sent_words_does_not_change_scores(spark, monkeypatch):
    docs = documents(spark, [(i, f"the cat {i % 7} sat on a mat {i % 3}", "en") for i in range(60)])
    many = {r.doc_id: r.score for r in score_texts(docs, docs).collect()}
    monkeypatch.setattr(word_model, "SENT_PAIRS", 20)
    few = {r.doc_id: r.score for r in score_texts(docs, docs).collect()}
    assert all(abs(many[i] - few[i]) < 1e-4 for i in many)


def test_words_that_are_looked_up_travel_in_bundles():
    """One row for each block of words, however many tokens it has, and every token in it."""
    rng = np.random.default_rng(1)
    ids, rows = pa.array([7, None, 9, 10]), np.sort(rng.integers(4, size=5000))
    hashes, contexts = rng.integers(-(1 << 63), 1 << 63, size=300)[rng.integers(300, size=5000)], rng.integers(50_257, size=5000)
    bundles = word_model._bundled(ids, rows, hashes, contexts, 3).to_pylist()
    assert [b["block"] for b in bundles] == list(range(8))
    found = Counter()
    for b in bundles:
        words = np.repeat(b["words"], b["times"])
        assert len(b["words"]) == len(set(b["words"])) and {w % (1 << 64) >> 61 for w in b["words"]} == {b["block"]}
        found.update((b["ids"][place], int(word), context % (1 << 16)) for place, word, context in zip(b["places"], words, b["contexts"]))
    assert found == Counter(zip(ids.take(pa.array(rows)).to_pylist(), hashes.tolist(), contexts.tolist()))


@pytest.mark.parametrize("bundled_texts, held", [(1 << 15, 1 << 21), (3, 10)])
def test_looked_up_words_count_as_others_do(spark, monkeypatch, bundled_texts, held):
    rows = [(i % 50 or None, f"a{i % 7} b{i % 11} c{i} a{i % 7}", "en") for i in range(60)]
    docs, training = documents(spark, rows), documents(spark, rows[:40])
    sent = sorted(map(tuple, score_texts(docs, training).collect()), key=str)
    monkeypatch.setattr(word_model, "SENT_PAIRS", 0)
    monkeypatch.setattr(word_model, "BUNDLED_TEXTS", bundled_texts)
    monkeypatch.setattr(word_model, "HELD_PAIRS", held)
    looked_up = sorted(map(tuple, score_texts(docs, training).collect()), key=str)
    assert [r[:4] for r in looked_up] == [r[:4] for r in sent] and len(sent) == 50
    assert np.allclose([r[4:] for r in looked_up], [r[4:] for r in sent], atol=1e-4)


@pytest.mark.parametrize("least_share", [50_000, 1])
def test_probabilities_of_every_context_add_up_to_one(spark, monkeypatch, least_share):
    """Also where no word has a context of its own and words that end alike share one."""
    monkeypatch.setattr(word_model, "LEAST_SHARE", least_share)
    known = [f"w{i}{'abc'[i % 3]}" for i in range(30)]
    docs = documents(spark, [(i, " ".join(known[i * k % 30] for k in range(1, 1 + i % 9)), "en") for i in range(900)])
    leading = word_model.leading_words(docs)
    assert len(leading) == (30 if least_share > 1 else 0)
    words = word_model.count_customers(docs, leading)
    states = word_model.restaurant_totals(words, word_model.SHARED_CONTEXTS + len(leading))
    model = word_model.word_probabilities(words, states).collect()
    shares = np.mean([t.new_table() for t in states[1:]], axis=0)
    new_word = np.mean([t.unseen() for t in states[1:]])
    assert len(model) == 31
    for context in np.flatnonzero(states[0].customers):
        inside = [{e.context: 10**e.p for e in r.inside}.get(context, shares[context] * 10**r.parent) for r in model]
        assert abs(sum(inside) + shares[context] * new_word - 1) < 1e-5


def test_word_order_is_learned(spark):
    docs = documents(spark, [(i, f"red fish{i % 5} blue bird{i % 7}", "en") for i in range(300)])
    texts = ["red fish1 blue bird1", "red bird1 blue fish1"]
    right, wrong = sorted(score_texts(documents(spark, [(i, t, "en") for i, t in enumerate(texts)]), docs).collect())
    assert right.base_score == pytest.approx(wrong.base_score) and right.score > wrong.score + 3


def test_seating_opens_as_many_tables_as_one_by_one():
    rng = np.random.default_rng(0)
    totals = Totals(np.array([1000.0]), np.array([400.0]), 50, 0.5, 0.5)
    n, draw = 300, 0.02
    keys = rng.integers(1 << 63, size=2000, dtype=np.uint64)
    grouped = seat(keys, np.full(2000, n), np.full(2000, draw), totals, np.zeros(2000, dtype=np.int64)).mean()
    singly = []
    for _ in range(400):
        tables = 1
        for seated in range(1, n):
            new = (1 + 0.5 * 400) * draw
            tables += rng.random() < new / (new + seated - 0.5 * tables)
        singly.append(tables)
    assert abs(grouped - np.mean(singly)) < 0.05 * np.mean(singly)


def test_odd_rows(spark):
    docs = documents(spark)
    found = {r.doc_id: r for r in score_texts(docs, docs).collect()}
    assert {i: r.n_tokens for i, r in found.items()} == {i: len(words(t)) for i, t, _ in TEXTS}
    assert all(r.n_known == r.n_tokens for r in found.values())
    untrained = score_texts(docs, docs.limit(0)).collect()
    assert all(r.n_known == r.train_tokens == 0 and math.isfinite(r.score) for r in untrained)
    assert score_texts(documents(spark, []), docs).count() == 0
