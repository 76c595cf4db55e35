import numpy as np
import pyarrow as pa

from pyspark.sql import functions as F

from llm import embedding_links as links_module
from llm.embedding_links import MEETING, audited_recall, distinct_vectors, embedding_links

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


def brute_force(rows, least=0.93):
    usable = {}
    for i, v, label, _ in rows:
        if v and label is not None and None not in v and np.isfinite(v).all() and np.any(v):
            v = np.array(v, dtype=np.float32).astype(np.float64)
            usable[i] = (label, v / np.linalg.norm(v))
    ids = sorted(usable)
    units, labels = np.array([usable[i][1] for i in ids]), np.array([usable[i][0] for i in ids])
    near = (units @ units.T >= least) & (labels[:, None] == labels[None, :])
    group = np.arange(len(ids))
    while (new := np.where(near, group[None, :], len(ids)).min(axis=1)).tolist() != group.tolist():
        group = new
    found = {i: (i, int(near[k].sum()) - 1, ids[group[k]]) for k, i in enumerate(ids)}
    return {found.get(i, (i, 0, i)) for i, *_ in rows}


def made_vectors(seed=1):
    rng = np.random.default_rng(seed)
    rows, n = [], 0
    for size, noise in [(2500, 0.02), (40, 0.03), (1, 0), (2, 0.02)] + [(1, 0)] * 2500 + [(2, 0.03)] * 60:
        base = rng.normal(size=16)
        for _ in range(size):
            rows.append((n, (base + noise * rng.normal(size=16)).tolist(), n % 2 if size == 1 else 0, "x"))
            n += 1
    copy = rows[5][1]
    return rows + [(n + 1 + i, copy, 0, "x") for i in range(30)]


def test_links_match_brute_force(spark):
    rows = made_vectors()
    vectors = spark.createDataFrame(rows, SCHEMA)
    links = embedding_links(vectors).cache()
    found = {(r.vec_id, r.n_links, r.component_id) for r in links.collect()}
    assert len(found) == len(rows)
    assert len(found & brute_force(rows)) >= 0.99 * len(rows)
    assert audited_recall(vectors, links) > 0.99


def test_odd_rows(spark):
    one = [1.0] * 8
    rows = [(1, one, 1, "x"), (2, None, 1, "x"), (3, [], 1, "x"), (4, [0.0] * 8, 1, "x"), (5, [float("nan")] + one[1:], 1, "x")]
    rows += [(6, [None] + one[1:], 1, "x"), (7, one, None, "x"), (8, one, 2, "x"), (9, [2.0] * 8, 1, "x"), (10, one, 1, "x")]
    found = {(r.vec_id, r.n_links, r.component_id, r.kept) for r in embedding_links(spark.createDataFrame(rows, SCHEMA)).collect()}
    linked = {(1, 2, 1, True), (9, 2, 1, False), (10, 2, 1, False)}
    assert found == linked | {(i, 0, i, True) for i in (2, 3, 4, 5, 6, 7, 8)}
    assert embedding_links(spark.createDataFrame([], SCHEMA)).count() == 0


def test_neighbours_meet_in_a_label_of_many_vectors(spark):
    rng = np.random.default_rng(3)
    pairs, size = 50_000, 64
    first = rng.normal(size=(pairs, size))
    first /= np.linalg.norm(first, axis=1)[:, None]
    aside = rng.normal(size=(pairs, size))
    aside -= (aside * first).sum(axis=1)[:, None] * first
    second = 0.935 * first + (1 - 0.935**2) ** 0.5 * aside / np.linalg.norm(aside, axis=1)[:, None]
    table = pa.table({"vec_id": np.arange(2 * pairs), "embedding": pa.array(list(np.concatenate([first, second]).astype(np.float32)))})
    classes = distinct_vectors(spark.createDataFrame(table).withColumn("label", F.lit(0)).repartition(8)).cache()
    placed = links_module._clustered(classes, 0.93).select((F.col("leader") % pairs).alias("pair"), "shard")
    met = placed.groupBy("pair", "shard").count().filter("count = 2").select("pair").distinct().count()
    assert met >= (MEETING - 0.02) * pairs


def test_shards_that_draw_too_few_centres_draw_again(spark, monkeypatch):
    rng = np.random.default_rng(4)
    monkeypatch.setattr(links_module, "SHARD_ROWS", 20)
    rows = [(i, rng.normal(size=8).tolist(), 0, "x") for i in range(1500)]
    monkeypatch.setattr(links_module, "CENTRES", 2)
    placed = links_module._clustered(distinct_vectors(spark.createDataFrame(rows, SCHEMA)).cache(), 0.93)
    assert placed.filter("not endswith(shard, '!')").groupBy("shard").count().agg(F.max("count")).first()[0] <= 20


def test_later_rounds_carry_only_vectors_of_large_shards(spark, monkeypatch):
    rng = np.random.default_rng(5)
    carried, store = [], links_module.materialize

    def counted(rows, label):
        stored = store(rows, label)
        if label == "vector-shards":
            carried.append(stored.count())
        return stored

    monkeypatch.setattr(links_module, "SHARD_ROWS", 100)
    monkeypatch.setattr(links_module, "materialize", counted)
    rows = [(i, rng.normal(size=8).tolist(), 0, "x") for i in range(1000)]
    placed = links_module._clustered(distinct_vectors(spark.createDataFrame(rows, SCHEMA)).cache(), 0.999)
    assert carried[-1] < carried[0]
    assert placed.select("leader").distinct().count() == len(rows)
