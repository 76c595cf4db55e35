import resource

import numpy as np
from pyspark.sql import functions as F

from llm.language import LetterVectors, language_prototypes, language_report, predict_language, with_known_languages
from tests.llm.odd_rows import TEXTS, documents


def test_held_out_accuracy(spark, sf001):
    labels = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    held = [r for r in language_report(spark, sf001).collect() if r.held_out]
    assert len(held) > 100 and sum(labels[r.doc_id] == r.lang_pred for r in held) > 0.98 * len(held)


def test_odd_rows(spark):
    docs = documents(spark)
    prototypes = language_prototypes(docs)
    assert set(prototypes) == {"en", "ja"}
    found = {r.doc_id: r for r in predict_language(docs.select("doc_id", "text"), prototypes).collect()}
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {2, 3, 4, 11}
    assert found[10].lang_pred == "ja" and all(0 <= r.score <= 1 for r in found.values())
    assert with_known_languages(docs).count() == len(TEXTS) - 4
    nothing = predict_language(docs.select("doc_id", "text"), {}).collect()
    assert {r.lang_pred for r in nothing} == {"und"} and {r.score for r in nothing} == {0.0}
    assert language_prototypes(documents(spark, [])) == {}


def test_missing_languages_are_predicted(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").filter("lang is not null and text rlike '[a-z]'")
    hidden = docs.withColumn("lang", F.when(F.col("doc_id") % 5 > 0, F.col("lang")))
    found = with_known_languages(hidden)
    assert found.columns == docs.columns
    right = found.alias("f").join(docs.alias("d"), "doc_id").filter("f.lang = d.lang").count()
    assert right > 0.99 * docs.count() and found.count() == docs.count()


def test_a_text_of_many_letters_is_bundled_in_slices():
    pick = np.random.default_rng(3)
    text = "".join(map(chr, pick.integers(0x4E00, 0x9000, 300_000)))
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    letters = LetterVectors()
    whole = letters.bundles([text, "abc"])
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 400_000  # kilobytes
    rows, codes, distinct = letters.grams([text[:3000], "abc"])
    plain = np.zeros((2, letters.dimensions))
    np.add.at(plain, rows, letters.vectors(distinct)[codes])
    assert np.allclose(letters.bundles([text[:3000], "abc"]), plain) and np.allclose(whole[1], plain[1])
