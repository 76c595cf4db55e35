"""The streaming service's raw exports and how to open them.

Each export is one Parquet file ``<root>/<name>.parquet``.  Keys: ``user_id``
refers to ``users``; ``movie_id`` and ``clicked_movie_id`` refer to ``movies``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiered.sources.parquet import read_table

# The six exports of the service, in the order reports list them.
DOMAIN_TABLES = ("users", "movies", "watch_history", "reviews", "recommendation_logs", "search_logs")


def load(spark: SparkSession, root: str, names=DOMAIN_TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}
