"""Parquet sources: single stored tables, named tables under a root, and whole layers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tiered.session import is_hidden, list_entries, path_exists


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read one stored Parquet table (a file or a folder of part files)."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the raw export ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}


def _holds_files(spark: SparkSession, path: str) -> bool:
    """True when a folder holds a visible data file, directly or in partition folders."""
    for name, full, is_dir, _size in list_entries(spark, path):
        if is_hidden(name):
            continue
        if not is_dir or _holds_files(spark, full):
            return True
    return False


def list_layer(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """``(table_name, path)`` for each sub-folder of a layer that holds data files.

    A missing layer gives an empty list; empty folders are not tables.
    """
    if not path_exists(spark, root):
        return []
    return [
        (name, full)
        for name, full, is_dir, _size in list_entries(spark, root)
        if is_dir and not is_hidden(name) and _holds_files(spark, full)
    ]


def layer_scan(spark: SparkSession, root: str) -> list[tuple[str, DataFrame | None, str | None]]:
    """Open every table of a layer as ``(table_name, DataFrame or None, error or None)``.

    Opening reads only Parquet footers.  A folder whose files are not Parquet is
    returned with its error instead of stopping the scan.
    """
    out = []
    for name, path in list_layer(spark, root):
        try:
            out.append((name, spark.read.parquet(path), None))
        except Exception as exc:  # an unreadable table is reported, the others go on
            out.append((name, None, f"{type(exc).__name__}: {str(exc).splitlines()[0][:500]}"))
    return out
