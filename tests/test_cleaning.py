import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tiered.operators.cleaning import clean_keys, deduplicate, drop_null_keys, key_columns, min_rows_gate, stamp_processed_at

KEY_ORDER_ROWS = [
    (1, "u1", None),
    (2, "u1", "m2"),
    (3, "u2", "m1"),
    (4, "u3", "m1"),
    (5, None, "m3"),
    (6, "u4", "m3"),
    (7, "u2", "m1"),
    (8, None, None),
]


def _seqs(df):
    return sorted(r.seq for r in df.select("seq").collect())


def test_sequential_follows_column_order(spark):
    users_first = spark.createDataFrame(KEY_ORDER_ROWS, "seq int, user_id string, movie_id string")
    movies_first = users_first.select("seq", "movie_id", "user_id")
    assert _seqs(clean_keys(users_first, order_by=["seq"])) == [3, 6]
    assert _seqs(clean_keys(movies_first, order_by=["seq"])) == [2, 3]


def test_composite_mode_keeps_one_row_per_pair(spark):
    df = spark.createDataFrame(KEY_ORDER_ROWS, "seq int, user_id string, movie_id string")
    assert _seqs(clean_keys(df, mode="composite", order_by=["seq"])) == [2, 3, 4, 6]


def test_null_filter_is_not_moved_above_dedup(spark):
    df = spark.createDataFrame(KEY_ORDER_ROWS, "seq int, user_id string, movie_id string")
    wrong = deduplicate(drop_null_keys(drop_null_keys(df, ["user_id"]), ["movie_id"]), ["user_id"], ["seq"])
    wrong = deduplicate(wrong, ["movie_id"], ["seq"])
    assert _seqs(wrong) == [2, 3, 6]
    assert _seqs(clean_keys(df, order_by=["seq"])) == [3, 6]


def test_nan_counts_as_missing_in_float_keys(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "k double")
    assert [r.k for r in drop_null_keys(df, ["k"]).collect()] == [1.0]


def test_blank_strings_are_values(spark):
    df = spark.createDataFrame([("",), (" ",), ("NaN",), (None,)], "k string")
    assert sorted(r.k for r in drop_null_keys(df, ["k"]).collect()) == ["", " ", "NaN"]


def test_dedup_keeps_one_null_group(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,), (float("nan"),), (float("nan"),), (None,), (None,)], "k double")
    assert deduplicate(df, ["k"]).count() == 3


def test_key_names_match_case_sensitively(spark):
    df = spark.createDataFrame([(1,), (1,), (None,)], "User_ID int")
    assert key_columns(df) == []
    assert clean_keys(df).count() == 3


def test_row_gate_needs_two_rows(spark):
    df = spark.range(5)
    assert [min_rows_gate(df.limit(n)) for n in (0, 1, 2, 5)] == [False, False, True, True]


def test_stamp_is_one_instant_and_replaces_existing(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id int, processed_at string")
    stamped = stamp_processed_at(df, at="2026-07-01T00:00:00Z")
    assert stamped.columns == ["id", "processed_at"]
    values = {r.processed_at for r in stamped.collect()}
    assert values == {dt.datetime(2026, 7, 1)}
    live = stamp_processed_at(spark.range(100).repartition(4))
    assert live.select("processed_at").distinct().count() == 1


rows = st.lists(
    st.tuples(st.integers(0, 1000), st.one_of(st.none(), st.integers(0, 4)), st.one_of(st.none(), st.integers(0, 4))),
    max_size=30,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_clean_keys_laws(spark, data):
    df = spark.createDataFrame(data, "seq int, user_id int, movie_id int")
    out = clean_keys(df).cache()
    got = [tuple(r) for r in out.collect()]
    source = [tuple(r) for r in data]
    assert all(r in source for r in got)
    assert out.filter(F.col("user_id").isNull() | F.col("movie_id").isNull()).count() == 0
    assert out.select("user_id").distinct().count() == len(got)
    assert out.select("movie_id").distinct().count() == len(got)
    assert sorted(tuple(r) for r in clean_keys(out).collect()) == sorted(got)
    ordered = clean_keys(df, order_by=["seq", "user_id", "movie_id"])
    shuffled = clean_keys(df.repartition(3), order_by=["seq", "user_id", "movie_id"])
    assert sorted(tuple(r) for r in ordered.collect()) == sorted(tuple(r) for r in shuffled.collect())
