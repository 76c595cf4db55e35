import random
import re

from llm.repeated_passages import cut_repeats
from tests.llm.odd_rows import TEXTS, documents


def brute_force(rows, size=13):
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(split):
        for k in range(len(split[i]) - size + 1):
            first.setdefault(tuple(split[i][k : k + size]), i)
    out = set()
    for i, words in split.items():
        gone = set()
        for k in range(len(words) - size + 1):
            if first[tuple(words[k : k + size])] < i:
                gone.update(range(k, k + size))
        out.add((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return out


def found(docs):
    rows = cut_repeats(docs).select("doc_id", "n_words", "n_removed", "text").collect()
    return {(i, n, r, " ".join(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for i, n, r, t in rows}


def test_passages_of_many_lengths_in_many_documents(spark):
    rng = random.Random(5)
    passages = [[f"p{rng.randrange(40)}" for _ in range(n)] for n in (11, 12, 13, 14, 20, 60)]
    rows = []
    for i in range(400):
        words = [f"w{rng.randrange(60)}" for _ in range(rng.randrange(30))]
        for _ in range(rng.randrange(3)):
            at, passage = rng.randrange(len(words) + 1), rng.choice(passages)
            words[at:at] = passage[rng.randrange(3) :]
        rows.append((i, rng.choice([" ", "\n", "  "]).join(words)))
    assert found(documents(spark, [(i, t, "en") for i, t in rows])) == brute_force(rows)


def test_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert found(docs) == brute_force([tuple(r) for r in docs.select("doc_id", "text").collect()])


def test_odd_rows(spark):
    docs = documents(spark)
    cut = cut_repeats(docs)
    assert cut.columns == [*docs.columns, "n_words", "n_removed"]
    rows = cut.collect()
    assert len(rows) == len(TEXTS) and all(r.kept == "b" for r in rows)
    same = [(i, t) for i, t, _ in TEXTS if i is not None]
    assert found(docs.filter("doc_id is not null")) == brute_force(same)
    assert [(r.text, r.n_removed) for r in rows if r.doc_id is None] == [("One two three", 0)]
    assert cut_repeats(documents(spark, [])).count() == 0
