"""Give titles that are listed under several ids one id, in the catalog and in all tables that refer to it.

A run keeps a journal in ``<tables>/_merges/run-<n>``: first the ids to replace,
as they can no longer be told once the catalog is rewritten, then for each
table how often it held them and its new rows.  A run that was stopped is
finished by the next one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiered.functions.measures import strip_ws
from tiered.functions.text import normal_form
from tiered.operators.graph import connected_components
from tiered.operators.joins import salted_lookup
from tiered.sinks.parquet import current_run, parquet_overwrite, parquet_replace_partitions, table_complete

# Where each table holds title ids, and what its rows are called in the report.
TITLE_COLUMNS = {
    "movies": ("movie_id", "listings"),
    "watch_history": ("movie_id", "plays"),
    "reviews": ("movie_id", "reviews"),
    "recommendation_logs": ("movie_id", "impressions"),
    "search_logs": ("clicked_movie_id", "searches"),
}
KEPT = "kept_movie_id"


def replaced_ids(movies: DataFrame) -> DataFrame:
    """``movie_id, kept_movie_id`` for each id of a title that has a greater one.

    Ids are one title if they have listings with the same title in its normal
    form, year, length and genres, all of them known, or are linked so through
    other ids.
    """
    genres = F.transform(F.split("genres", r"\|"), lambda genre: F.lower(strip_ws(genre)))
    genres = F.sort_array(F.array_distinct(F.filter(genres, lambda genre: genre != "")))
    same = ["title", "release_year", "duration_minutes", "genres"]
    listings = movies.select("movie_id", normal_form("title").alias("title"), *same[1:3], genres.alias("genres"))
    listings = listings.dropna().filter((F.col("title") != "") & (F.size("genres") > 0)).distinct()
    greatest = listings.groupBy(*same).agg(F.max("movie_id").alias("greatest"))
    links = salted_lookup(listings, greatest, same, ["movie_id"]).filter("movie_id <> greatest")
    links = links.select(F.col("movie_id").alias("src"), F.col("greatest").alias("dst")).distinct()
    nodes = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    titles = connected_components(nodes, links)
    kept = titles.groupBy("component").agg(F.max("node").alias(KEPT))
    return titles.join(kept, "component").filter(F.col("node") != F.col(KEPT)).select(F.col("node").alias("movie_id"), KEPT)


def _prepare(spark: SparkSession, path: str, column: str, partition_by: Sequence[str], ids: DataFrame, journal: str) -> None:
    """Store how often a table holds each replaced id, and the new rows of the partitions that hold any."""
    table = spark.read.parquet(path)
    held = table.groupBy(F.col(column).alias("movie_id")).agg(F.count(F.lit(1)).alias("held"))
    parquet_overwrite(held.join(ids, "movie_id", "left_semi"), f"{journal}/held")
    rows = salted_lookup(table, ids.withColumnRenamed("movie_id", column), [column], table.columns)
    if partition_by:
        touched = rows.filter(F.col(KEPT).isNotNull()).select(*partition_by).distinct()
        same = [F.col(f"rows.{c}").eqNullSafe(F.col(f"touched.{c}")) for c in partition_by]
        rows = rows.alias("rows").join(touched.alias("touched"), same, "left_semi")
    new = [F.coalesce(KEPT, column).alias(c) if c == column else F.col(f"`{c}`") for c in table.columns]
    parquet_overwrite(rows.select(new), f"{journal}/rows")


def merge_duplicate_titles(
    spark: SparkSession, tables_dir: str, partition_by: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Replace the ids of titles listed more than once by each title's greatest, in the tables ``<tables_dir>/<table>``.

    ``partition_by`` names the partition columns of the tables that have some;
    only partitions with replaced ids are written anew.  Nothing else changes and
    no row is dropped.  Returns a row for each replaced id: movie_id,
    kept_movie_id, and the plays, reviews, impressions and searches that held it.
    """
    tables_dir, partition_by = tables_dir.rstrip("/"), partition_by or {}
    journal = current_run(spark, f"{tables_dir}/_merges")
    if not table_complete(spark, f"{journal}/ids"):
        parquet_overwrite(replaced_ids(spark.read.parquet(f"{tables_dir}/movies")), f"{journal}/ids")
    ids = report = spark.read.parquet(f"{journal}/ids")

    for name, (column, counted) in TITLE_COLUMNS.items():
        path, own, parts = f"{tables_dir}/{name}", f"{journal}/{name}", partition_by.get(name, ())
        if not table_complete(spark, f"{own}/done"):
            if not table_complete(spark, f"{own}/rows"):
                _prepare(spark, path, column, parts, ids, own)
            held, rows = spark.read.parquet(f"{own}/held"), spark.read.parquet(f"{own}/rows")
            if not held.isEmpty():
                parquet_replace_partitions(rows, path, parts) if parts else parquet_overwrite(rows, path)
            parquet_overwrite(held, f"{own}/done")
        held = spark.read.parquet(f"{own}/done").withColumnRenamed("held", counted)
        report = report.join(held, "movie_id", "left")

    parquet_overwrite(report.drop("listings").fillna(0), f"{journal}/report")
    for name in TITLE_COLUMNS:  # the new rows are in their tables now
        rows = f"{journal}/{name}/rows"
        parquet_overwrite(spark.createDataFrame([], spark.read.parquet(rows).schema), rows)
    return spark.read.parquet(f"{journal}/report")
