"""Shared pieces of the streaming jobs.

Results that change while a stream runs (a window's count, a user's sessions)
are written by ``foreachBatch`` into an *update log*: each micro-batch's rows
go to ``<target>/batch_id=<n>``, replacing that folder if the batch is replayed
after a restart, so a replay never doubles a row.  :func:`latest_by_key` reads
the log and keeps, per key, the row of the newest batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tiered.functions.time import utc_date
from tiered.session import glob_paths, path_exists, rename


def file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    **options,
) -> DataFrame:
    """A stream of the files landing in ``path``, read with a declared schema (no inference)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available, then stop; progress is kept in ``checkpoint``.

    A later call with the same checkpoint resumes after the last committed
    batch, so files already processed are neither lost nor processed twice.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    return query


def update_log(target: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each micro-batch's rows to an update log."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target.rstrip('/')}/batch_id={batch_id}")

    return write


def append_unseen(target: str, keys: Sequence[str], arrival: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends the rows of a micro-batch whose ``keys`` are not stored in ``target`` yet.

    Copies of a row are identical and so share their ``arrival`` time.  A row is
    therefore compared only with the stored rows of the same days and times,
    however late its file lands, and nothing is dropped for lateness.  Rows go to
    ``<target>/batch_id=<n>/arrival_date=<day>``.  A batch appears there as a
    whole, and one that is replayed after a restart is not written again.
    """
    target = target.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, final = batch.sparkSession, f"{target}/batch_id={batch_id}"
        if path_exists(spark, final):
            return
        rows = batch.dropDuplicates([*keys, arrival]).withColumn("arrival_date", utc_date(arrival))
        if glob_paths(spark, f"{target}/batch_id=*"):
            stored = spark.read.schema(rows.schema).parquet(target)
            spans = rows.groupBy("arrival_date").agg(F.min(arrival).alias("first"), F.max(arrival).alias("last")).collect()  # one per day
            same_time = [(F.col("arrival_date") == s.arrival_date) & F.col(arrival).between(s.first, s.last) for s in spans]
            stored = stored.filter(reduce(Column.__or__, same_time, F.lit(False)))
            rows = rows.join(stored.select(*keys, arrival), [*keys, arrival], "left_anti").select(rows.columns)
        staged = f"{target}/_staged-{uuid.uuid4().hex}"
        rows.write.partitionBy("arrival_date").parquet(staged)
        if not rename(spark, staged, final):
            raise RuntimeError(f"could not move {staged} to {final}")

    return write


def latest_by_key(spark: SparkSession, target: str, keys: Sequence[str]) -> DataFrame:
    """The current rows of an update log: per key, the row written by the newest batch."""
    log = spark.read.parquet(target)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return log.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") == 1).drop("__r", "batch_id")
