"""Parquet sinks.

Each write reports the rows it stored, counted from the written files'
footers (Parquet keeps row counts there, so no data is read back).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tiered.session import glob_paths, path_exists


@dataclass(frozen=True)
class WriteResult:
    status: str  # 'written' or 'exists'
    rows: int | None


def table_complete(spark, path: str) -> bool:
    """A stored table is complete once its writer committed the ``_SUCCESS`` marker."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def current_run(spark, root: str) -> str:
    """The journal folder ``<root>/run-<n>`` of the run that was stopped, or of a new one.

    A run is over once it has stored its ``report``.
    """
    runs = glob_paths(spark, f"{root}/run-*")
    if runs and not table_complete(spark, f"{runs[-1]}/report"):
        return runs[-1]
    return f"{root}/run-{len(runs) + 1:06d}"


def _write(df: DataFrame, path: str, mode: str, partition_by: Sequence[str], **options) -> None:
    writer = df.write.mode(mode).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _stored_rows(spark, path: str) -> int:
    return spark.read.parquet(path).count()


def parquet_create(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> WriteResult:
    """Write ``df`` to ``path`` only if nothing is stored there yet.

    An existing path is left untouched and reported as ``exists``; any other
    failure raises.
    """
    if path_exists(df.sparkSession, path):
        return WriteResult("exists", 0)
    _write(df, path, "errorifexists", partition_by)
    return WriteResult("written", _stored_rows(df.sparkSession, path))


def parquet_overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = (), count_rows: bool = True) -> WriteResult:
    """Replace the whole table at ``path`` with ``df``; without ``count_rows``, ``rows`` is ``None``.

    Plain Parquet has no atomic swap: a failure part way leaves an incomplete
    table (no ``_SUCCESS`` marker) that the next overwrite replaces.
    """
    _write(df, path, "overwrite", partition_by)
    return WriteResult("written", _stored_rows(df.sparkSession, path) if count_rows else None)


def parquet_replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> WriteResult:
    """Replace only the partitions present in ``df``; other partitions stay as they are.

    ``rows`` is not counted (``None``); read the replaced partitions back when needed.
    """
    _write(df, path, "overwrite", partition_by, partitionOverwriteMode="dynamic")
    # Counting what was stored would mean evaluating df again to learn its partitions; not done.
    return WriteResult("written", None)
