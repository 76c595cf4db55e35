"""Building blocks shared by the gold reports: event identity, current profiles, genres."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiered.functions.measures import strip_ws
from tiered.functions.text import tidy_code

# Columns that break ties between profile versions with the same updated_at, so
# the chosen version is repeatable.
PROFILE_TIE_BREAK = ["email", "display_name", "country", "subscription_plan", "age", "signup_date", "is_active"]


def one_row_per(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` with one row per ``keys``; a stored table that declares them as its identity is taken as it is."""
    if df.schema[keys[0]].metadata.get("identity") == keys:
        return df
    return df.dropDuplicates(keys)


def with_identity(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys``, declared in the column metadata, which Parquet keeps."""
    return one_row_per(df, keys).withMetadata(keys[0], {"identity": keys})


def distinct_plays(watch_history: DataFrame) -> DataFrame:
    """One row per ``watch_id``: redelivered copies are identical, so any copy will do."""
    return one_row_per(watch_history, ["watch_id"])


def distinct_impressions(recommendation_logs: DataFrame) -> DataFrame:
    """One row per served slot ``(request_id, position)``; copies are identical."""
    return one_row_per(recommendation_logs, ["request_id", "position"])


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """One row per ``review_id``; copies are identical."""
    return one_row_per(reviews, ["review_id"])


def tidy_profile(users: DataFrame) -> DataFrame:
    """Country codes upper-case and plans lower-case, trimmed; blank values become null."""
    return users.withColumn("country", tidy_code("country", "upper")).withColumn(
        "subscription_plan", tidy_code("subscription_plan", "lower")
    )


def latest_profiles(users: DataFrame) -> DataFrame:
    """One current profile per non-null ``user_id``: the version with the greatest ``updated_at``.

    Versions per account are few, and Spark limits each key to one row before
    the shuffle as well as after it.
    """
    order = [F.col("updated_at").desc()] + [F.col(c).asc_nulls_last() for c in PROFILE_TIE_BREAK]
    w = Window.partitionBy("user_id").orderBy(*order)
    latest = (
        users.filter(F.col("user_id").isNotNull())
        .withColumn("__rank", F.row_number().over(w))
        .filter(F.col("__rank") == 1)
        .drop("__rank")
    )
    return tidy_profile(latest)


def genre_bridge(movies: DataFrame) -> DataFrame:
    """``movie_id, genre``: each title's pipe-separated genres, trimmed and lower-cased, once each."""
    parts = movies.filter(F.col("movie_id").isNotNull() & F.col("genres").isNotNull()).select(
        "movie_id", F.explode(F.split("genres", r"\|")).alias("part")
    )
    genre = F.lower(strip_ws("part"))
    return parts.select("movie_id", genre.alias("genre")).filter(F.col("genre") != "").distinct()
