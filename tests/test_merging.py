"""Titles under several ids become one in all tables, also when a run is stopped midway."""

import pytest

from tests.helpers import bag
from tiered.plans import merging
from tiered.plans.merging import merge_duplicate_titles

PARTITIONS = {"watch_history": ["device"]}


def write_small(spark, folder):
    """1, 3 and 5 are one title, 3 linking the others; 6 to 12 each differ from it in one respect or lack a value."""
    movies = [
        (1, "The  Film", 2000, 90, "Drama|Crime"), (3, "the film", 2000, 90, " crime |drama|drama"), (3, "Other", 2001, 80, "Drama"),
        (5, "OTHER ", 2001, 80, "drama|"), (6, "The Film", 2001, 90, "Drama|Crime"), (7, "The Film", 2000, 91, "Drama|Crime"),
        (8, "The Film", 2000, 90, "Drama"), (9, "The Film", None, 90, "Drama|Crime"), (10, "The Film", None, 90, "Drama|Crime"),
        (11, " ", 2000, 90, "Drama"), (12, " ", 2000, 90, "Drama"), (None, "The Film", 2000, 90, "Drama|Crime"),
        (13, "Plain", 2000, 90, "|"), (14, "Plain", 2000, 90, "|"),
    ]
    schema = "movie_id long, title string, release_year int, duration_minutes int, genres string"
    spark.createDataFrame(movies, schema).write.parquet(f"{folder}/movies")
    plays = [(1, 1, "tv"), (1, 1, "tv"), (2, 3, None), (3, 5, "web"), (4, None, "tv"), (5, 6, "web"), (6, 99, "tv")]
    spark.createDataFrame(plays, "watch_id long, movie_id long, device string").write.partitionBy("device").parquet(f"{folder}/watch_history")
    spark.createDataFrame([(1, 3), (2, 7)], "review_id long, movie_id long").write.parquet(f"{folder}/reviews")
    spark.createDataFrame([(1, 8)], "request_id long, movie_id long").write.parquet(f"{folder}/recommendation_logs")
    searches = spark.createDataFrame([(1, 1, 1), (2, None, 1)], "search_id long, clicked_movie_id long, movie_id long")
    searches.write.parquet(f"{folder}/search_logs")


REPORT = [(1, 5, 2, 0, 0, 1), (3, 5, 1, 1, 0, 0)]


def check_tables(spark, folder):
    def ids(name, *columns):
        return bag(spark.read.parquet(f"{folder}/{name}").select(*columns).collect())

    plays = [(1, 5, "tv"), (1, 5, "tv"), (2, 5, None), (3, 5, "web"), (4, None, "tv"), (5, 6, "web"), (6, 99, "tv")]
    assert ids("watch_history", "watch_id", "movie_id", "device") == bag(plays)
    assert ids("movies", "movie_id") == bag([(i,) for i in (5, 5, 5, 5, 6, 7, 8, 9, 10, 11, 12, None, 13, 14)])
    assert ids("reviews", "review_id", "movie_id") == [(1, 5), (2, 7)]
    assert ids("search_logs", "search_id", "clicked_movie_id", "movie_id") == bag([(1, 5, 1), (2, None, 1)])


def test_one_id_for_each_title(spark, tmp_folder):
    write_small(spark, tmp_folder)
    report = merge_duplicate_titles(spark, tmp_folder, PARTITIONS)
    assert report.columns == ["movie_id", "kept_movie_id", "plays", "reviews", "impressions", "searches"]
    assert bag(report.collect()) == REPORT
    check_tables(spark, tmp_folder)
    assert merge_duplicate_titles(spark, tmp_folder, PARTITIONS).collect() == []
    check_tables(spark, tmp_folder)


@pytest.mark.parametrize("step", ["_prepare", "parquet_replace_partitions"])
def test_a_stopped_run_is_finished(spark, tmp_folder, monkeypatch, step):
    write_small(spark, tmp_folder)
    real = getattr(merging, step)

    def stop(*args):
        if "watch_history" in str(args):
            raise InterruptedError
        return real(*args)

    with monkeypatch.context() as m:
        m.setattr(merging, step, stop)
        with pytest.raises(InterruptedError):
            merge_duplicate_titles(spark, tmp_folder, PARTITIONS)
    assert bag(merge_duplicate_titles(spark, tmp_folder, PARTITIONS).collect()) == REPORT
    check_tables(spark, tmp_folder)
