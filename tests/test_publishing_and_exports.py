import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck
from tiered.operators.counts import count_before
from tiered.plans.exports import ACTIVITY_TABLES, RESEARCH_PROFILES_SQL, export_for_research
from tiered.plans.publishing import publish_delivery, read_published
from tiered.plans.training import RECOMMENDATION_TRAINING_SET_SQL, recommendation_training_set
from tiered.sources.parquet import read_table


def bag(rows):
    return Counter(tuple(r) for r in rows)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_training_set_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert bag(recommendation_training_set(spark, root).collect()) == bag(duck(root, RECOMMENDATION_TRAINING_SET_SQL))


def test_counts_before_a_moment(spark):
    at = F.timestamp_seconds(F.col("s")).alias("at")
    day = 86_400
    events = spark.createDataFrame([("a", 5), ("a", 5), ("a", day), ("a", 3 * day), ("b", 1), (None, 1), ("b", None)], "k string, s long")
    probes = [("a", 5), ("a", 6), ("a", 2 * day), ("a", 9 * day), ("b", 1), ("b", 9 * day), ("c", day), (None, day), ("a", None)]
    counted = count_before(
        spark.createDataFrame(probes, "k string, s long").select("k", "s", at), events.select("k", at), ["k"], "at", "at", "n"
    )
    assert {(r.k, r.s): r.n for r in counted.collect()} == dict(zip(probes, [0, 2, 3, 4, 0, 1, 0, 0, 0]))


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_exported_tables_join_as_before_and_hold_no_texts(spark, request, tmp_folder, folder):
    root = request.getfixturevalue(folder)
    profiles = export_for_research(spark, root, f"{tmp_folder}/export", "export-key:")
    assert bag(profiles.collect()) == bag(duck(root, RESEARCH_PROFILES_SQL))
    for name, texts in ACTIVITY_TABLES.items():
        table, exported = read_table(spark, root, name), spark.read.parquet(f"{tmp_folder}/export/{name}")
        assert set(exported.columns) == set(table.columns) - {"user_id", *texts} | {"viewer"}
        plain = Counter(r.user_id for r in table.select("user_id").collect())
        hashed = {i if i is None else hashlib.sha256(f"export-key:{i}".encode()).hexdigest(): n for i, n in plain.items()}
        assert Counter(r.viewer for r in exported.select("viewer").collect()) == hashed


def test_a_broken_delivery_leaves_the_published_table(spark, tmp_folder):
    def delivered(ids):
        return publish_delivery(spark, {"users": spark.createDataFrame([(i,) for i in ids], "user_id long")}, tmp_folder).first()

    assert read_published(spark, tmp_folder, "users") is None
    assert tuple(delivered([])) == ("users", 0, 0, False, 0)
    assert tuple(delivered([1, 2, 3, 4, 4, None])) == ("users", 0, 4, True, 4)
    assert tuple(delivered([5])) == ("users", 4, 1, False, 4)
    assert {r.user_id for r in read_published(spark, tmp_folder, "users").collect()} == {1, 2, 3, 4}
    assert tuple(delivered([6, 7])) == ("users", 4, 2, True, 2)  # exactly half is enough
    assert {r.user_id for r in read_published(spark, tmp_folder, "users").collect()} == {6, 7}
