"""Publish new versions of silver tables only after a size check, so that a broken delivery never wipes good data.

A published table is a folder of versions: ``data-<version>`` holds the rows, and an
empty file ``published-<version>`` says that they passed.  Readers take the newest
version so marked.  A version is thus published by creating one file: no reader finds
a table missing or half written, and a stopped run leaves the older version in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tiered.plans.silver import refine_table
from tiered.session import list_entries, path_exists, write_text
from tiered.sinks.parquet import parquet_create
from tiered.sources.parquet import parquet_scan

LEAST_SHARE = 0.5
MARK = "published-"
DECISIONS_SCHEMA = "table_name string, rows_before bigint, candidate_rows bigint, published boolean, rows_after bigint"


def _newest(spark: SparkSession, folder: str) -> str | None:
    if not path_exists(spark, folder):
        return None
    marked = [name.removeprefix(MARK) for name, *_ in list_entries(spark, folder) if name.startswith(MARK)]
    return max(marked, default=None)


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """The published rows of ``table``, or None before its first version."""
    version = _newest(spark, f"{root}/{table}")
    return None if version is None else parquet_scan(spark, f"{root}/{table}/data-{version}")


def publish(candidate: DataFrame, root: str, table: str, least_share: float = LEAST_SHARE) -> tuple[str, int, int, bool, int]:
    """Store ``candidate`` beside the published table and let it take its place if it is large enough.

    It needs a row at least, and ``least_share`` of the published rows.  Returns the
    table's name, its rows before, the candidate's rows, whether it was published,
    and the table's rows afterwards.
    """
    spark, folder = candidate.sparkSession, f"{root}/{table}"
    newest, current = _newest(spark, folder), read_published(spark, root, table)
    before = current.count() if current is not None else 0
    number = int(newest.split("-")[0]) + 1 if newest else 1
    version = f"{number:08d}-{uuid.uuid4().hex}"
    rows = parquet_create(candidate, f"{folder}/data-{version}").rows
    passed = rows > 0 and rows >= least_share * before
    if passed:
        write_text(spark, f"{folder}/{MARK}{version}", "")
    return table, before, rows, passed, rows if passed else before


def publish_delivery(spark: SparkSession, delivery: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Clean every delivered table as silver does and publish those that pass; one row per table with the decision."""
    return spark.createDataFrame([publish(refine_table(df), root, name) for name, df in delivery.items()], DECISIONS_SCHEMA)
