"""Physical-plan properties: pushed filters, shuffles per key, per-key limits, no Python in the hot path."""

import os

from tiered.operators.cleaning import clean_keys, drop_null_keys
from tiered.plans import engagement, quality


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_null_key_filter_reaches_the_scan(spark, tmp_folder):
    path = os.path.join(tmp_folder, "t")
    spark.createDataFrame([(1, 2, "a"), (None, 3, "b")], "user_id long, movie_id long, v string").write.parquet(path)
    df = spark.read.parquet(path)
    assert "PushedFilters: [IsNotNull(user_id)]" in plan(drop_null_keys(df, ["user_id"]))
    both = plan(drop_null_keys(df, ["user_id", "movie_id"]))
    assert "Or(IsNotNull(user_id),IsNotNull(movie_id))" in both.replace(" ", "")


def test_one_shuffle_per_key_and_per_key_limits(spark, tmp_folder):
    path = os.path.join(tmp_folder, "t")
    spark.createDataFrame([(i, i % 7, i % 5) for i in range(100)], "seq int, user_id long, movie_id long").write.parquet(path)
    df = spark.read.parquet(path)
    one_key = plan(clean_keys(df.select("seq", "user_id")))
    assert one_key.count("Exchange hashpartitioning") == 1
    two_keys = plan(clean_keys(df))
    assert two_keys.count("Exchange hashpartitioning") == 2
    ordered = plan(clean_keys(df.select("seq", "user_id"), order_by=["seq"]))
    assert ordered.count("WindowGroupLimit") == 2  # before and after the shuffle


def test_reports_run_without_python_evaluation(spark, sf001):
    for job in (engagement.user_sessions, engagement.title_watch_stats, quality.orphan_keys, engagement.watch_minutes_percentiles):
        text = plan(job(spark, sf001))
        assert "EvalPython" not in text and "PythonUDF" not in text
