import itertools
import random
import re

from pyspark.sql import functions as F

from llm import near_copies as near_copies_module
from llm.near_copies import drop_near_copies, near_copies
from tests.llm.odd_rows import TEXTS, documents


def shingles(text, size):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size=4, percent=80):
    sets = {i: shingles(t, size) for i, t in rows if i is not None}
    component = {i: i for i in sets}

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    by_size = sorted(sets, key=lambda i: len(sets[i]))
    for a, b in itertools.combinations(by_size, 2):
        small, large = len(sets[a]), len(sets[b])
        if small and 100 * small >= percent * large:
            both = len(sets[a] & sets[b])
            if 100 * both >= percent * (small + large - both):
                low, high = sorted((root(a), root(b)))
                component[high] = low
    return {(i, len(sets[i]), root(i), root(i) == i) for i in sets}


def edited(rng, words, times):
    words = list(words)
    for _ in range(times):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def test_groups_match_all_pairs_in_a_large_group_of_edited_copies(spark):
    rng = random.Random(3)
    base = [f"w{rng.randrange(3000)}" for _ in range(140)]
    rows = [(i, edited(rng, base, i % 7)) for i in range(700)]
    rows += [(1000 + i, " ".join(f"v{rng.randrange(50)}" for _ in range(60))) for i in range(200)]
    found = near_copies(documents(spark, [(i, t, "en") for i, t in rows])).collect()
    assert {tuple(r) for r in found} == brute_force(rows)


def test_documents_match_all_pairs(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert {tuple(r) for r in near_copies(docs).collect()} == brute_force(rows)


def test_odd_rows(spark):
    found = near_copies(documents(spark)).collect()
    assert len(found) == len(TEXTS)
    rows = [(i, t) for i, t, _ in TEXTS]
    assert {tuple(r) for r in found if r.doc_id is not None} == brute_force(rows)
    assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(None, False)]


def test_one_of_each_group_stays(spark):
    kept = drop_near_copies(documents(spark))
    assert kept.columns == documents(spark).columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 8, 10, 11, 13]
    assert near_copies(documents(spark, [])).count() == 0


def test_blocks_of_long_copies_are_bounded_by_bytes(spark, monkeypatch):
    rng, limit = random.Random(5), 8 * 140 * 12
    base = [f"w{rng.randrange(3000)}" for _ in range(140)]
    rows = [(i, edited(rng, base, i % 7)) for i in range(120)]
    monkeypatch.setattr(near_copies_module, "BLOCK_BYTES", limit)
    compared, blocks = [], near_copies_module._blocks

    def recorded(sets, percent):
        compared.append(blocks(sets, percent))
        return compared[0]

    monkeypatch.setattr(near_copies_module, "_blocks", recorded)
    found = near_copies(documents(spark, [(i, t, "en") for i, t in rows])).collect()
    assert {tuple(r) for r in found} == brute_force(rows)
    sizes = [r.bytes for r in compared[0].groupBy("cluster", "task").agg(F.sum(F.length("shingles")).alias("bytes")).collect()]
    assert len(sizes) > 20 and max(sizes) < 5 * limit  # two blocks, which a hash fills unevenly
