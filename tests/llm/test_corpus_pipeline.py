import corpus_pipeline
from tests.llm.odd_rows import documents


def test_each_stage_keeps_the_columns_and_the_clean_documents(spark):
    docs = documents(spark)
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, "")
        assert after.schema.names == docs.schema.names
        kept[name] = {r.doc_id for r in after.collect()}
        docs = spark.createDataFrame(after.collect(), docs.schema)
    assert kept["language"] == {1, 5, 6, 7, 8, 9, 10, 12, 13, None}
    assert kept["exact copies"] == {1, 5, 8, 9, 10, 13, None}
    assert kept["near copies"] == kept["repeated passages"] == {1, 5, 8, 10, 13, None}
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() > 6


def test_rows_that_repeat_an_id_are_documents_of_their_own(spark):
    x, y, z = (" ".join(f"{name}{i}" for i in range(120)) for name in "xyz")
    near = x.replace("x60 ", "other ")
    passage = " ".join(x.split()[:55])
    rows = [(1, x), (5, x), (5, y), (5, near), (7, z), (7, z), (9, z), (9, passage + " rest"), (9, "short")]
    docs = documents(spark, [(i, t, "en") for i, t in rows])
    expected = [
        {(1, x), (5, y), (5, near), (7, z), (9, passage + " rest"), (9, "short")},
        {(1, x), (5, y), (7, z), (9, passage + " rest"), (9, "short")},
        {(1, x), (5, y), (7, z), (9, "rest"), (9, "short")},
    ]
    for (_, stage), wanted in zip(corpus_pipeline.STAGES[1:4], expected):
        after = stage(spark, docs, "")
        kept = after.collect()
        assert sorted((r.doc_id, r.text) for r in kept) == sorted(wanted)
        docs = spark.createDataFrame(kept, after.schema)


def test_whole_run(spark, sf001):
    pieces = corpus_pipeline.run(spark, sf001)
    assert {"doc_id", "sequence_id", "offset", "ids"} <= set(pieces.columns) and pieces.count() > 500
