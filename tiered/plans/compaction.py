"""Merge the many small files of a partitioned table into few large ones, while jobs read it and add to it.

New files go to ``<table>/_compacted/run-<n>/data``, next to a list of the files
that they replace.  A run counts from the moment its data is complete, for all
partitions at once, so :func:`read_compacted` sees each row once at any time.
Replaced files are left where they are, and plain readers of the table still
see every row in them.  What a stopped run left behind is ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiered.session import glob_paths, materialize
from tiered.sinks.parquet import parquet_create, table_complete

FILE_BYTES = 128 * 1024 * 1024

FILE, ADDRESS = "__file", "__address"


def current_files(spark: SparkSession, path: str, partition: str) -> DataFrame:
    """``root, <partition>, __address, __file, bytes, rows`` of each data file that has not been replaced.

    ``__address`` is the file as Spark names it, ``__file`` is ``<partition folder>/<file name>``.
    """
    runs = [run for run in glob_paths(spark, f"{path}/_compacted/run-*") if table_complete(spark, f"{run}/data")]
    roots = [root for root in [path, *(f"{run}/data" for run in runs)] if glob_paths(spark, f"{root}/{partition}=*/*.parquet")]
    address, size = F.col("_metadata.file_path").alias(ADDRESS), F.col("_metadata.file_size").alias("bytes")
    found = [
        spark.read.parquet(root).groupBy(partition, address, size).agg(F.count(F.lit(1)).alias("rows")).withColumn("root", F.lit(root))
        for root in roots
    ]
    # In addresses, some characters are encoded.
    name = F.regexp_extract(F.url_decode(F.replace(ADDRESS, F.lit("+"), F.lit("%2B"))), "[^/]+/[^/]+$", 0)
    files = reduce(DataFrame.unionByName, found).withColumn(FILE, name)
    if runs:
        # Not an anti join, which Spark would run before the grouping, once for each row of the table.
        replaced = spark.read.parquet(*(f"{run}/replaced" for run in runs)).select(FILE, F.lit(True).alias("__gone"))
        files = files.join(replaced, FILE, "left").filter(F.col("__gone").isNull()).drop("__gone")
    return files


def _open(spark: SparkSession, files: DataFrame) -> DataFrame:
    """The rows of ``files``, whose columns may differ, with the address of each row's file.

    Folders are listed as a whole, and Spark then leaves out the other files before it reads
    any rows; to look up thousands of files one by one takes minutes.
    """
    listed: dict[str, list[str]] = {}
    for row in files.select("root", ADDRESS).collect():  # as many as Spark itself lists to read the table
        listed.setdefault(row.root, []).append(row[ADDRESS])
    address = F.col("_metadata.file_path")
    tables = [
        spark.read.option("mergeSchema", "true").parquet(root).filter(address.isin(addresses)).select("*", address.alias(ADDRESS))
        for root, addresses in sorted(listed.items())
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def read_compacted(spark: SparkSession, path: str, partition: str) -> DataFrame:
    """The table at ``path`` with the files of complete runs in place of those that they replaced."""
    return _open(spark, current_files(spark, path.rstrip("/"), partition)).drop(ADDRESS)


def compact_partitions(spark: SparkSession, path: str, partition: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite the partitions of a table that got new files and have more files than their size needs.

    Neighbouring files are merged up to about ``file_bytes``; a partition that
    fits into that ends as one file.  Files that land meanwhile are left for the
    next run.  Returns for each partition its row_count, files_before and files_after.
    """
    path = path.rstrip("/")
    before = materialize(current_files(spark, path, partition), "table-files")
    sizes = before.groupBy(partition).agg(
        F.count(F.lit(1)).alias("files_before"), F.sum("bytes").alias("bytes"), F.bool_or(F.col("root") == path).alias("grown")
    )
    crowded = sizes.filter(F.col("grown") & (F.col("files_before") > F.ceil(F.col("bytes") / file_bytes)))
    if not crowded.isEmpty():
        run = f"{path}/_compacted/run-{len(glob_paths(spark, f'{path}/_compacted/run-*')) + 1:06d}"
        ahead = F.sum("bytes").over(Window.partitionBy(partition).orderBy(FILE)) - F.col("bytes")
        replaced = before.join(crowded, partition, "left_semi").select("root", FILE, ADDRESS, F.floor(ahead / file_bytes).alias("__part"))
        parquet_create(replaced, f"{run}/replaced")
        replaced = spark.read.parquet(f"{run}/replaced")
        rows = _open(spark, replaced).join(F.broadcast(replaced.select(ADDRESS, "__part")), ADDRESS).repartition(partition, "__part")
        parquet_create(rows.drop(ADDRESS, "__part"), f"{run}/data", [partition])
    after = current_files(spark, path, partition).groupBy(partition).agg(
        F.sum("rows").alias("row_count"), F.count(F.lit(1)).alias("files_after")
    )
    return after.join(sizes, partition).select(partition, "row_count", "files_before", "files_after")
