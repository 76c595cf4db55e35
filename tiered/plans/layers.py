"""The end-to-end job: raw CSV folder to bronze, then bronze to silver, under one root."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiered.operators.cleaning import DEFAULT_KEYS
from tiered.plans.bronze import ingest_bronze, run_concurrently
from tiered.plans.silver import refine_silver
from tiered.sources.parquet import layer_scan

LAYER_MANIFEST_COLUMNS = ["layer", "table_name", "status", "rows_in", "rows_out", "error"]


def run_layers(
    spark: SparkSession,
    source_dir: str,
    dest_dir: str,
    *,
    pattern: str = "*",
    dialect: str = "spark",
    min_rows: int = 2,
    if_exists: str = "keep",
    schemas: Mapping[str, StructType | str] | None = None,
    mode: str = "sequential",
    key_names: Sequence[str] = DEFAULT_KEYS,
    at: dt.datetime | str | None = None,
    specs: Mapping[str, Mapping] | None = None,
    options: Mapping[str, str] | None = None,
    table_settings: Mapping[str, Mapping[str, str]] | None = None,
    parallelism: int = 4,
) -> DataFrame:
    """Ingest ``source_dir`` into ``<dest>/bronze`` and refine it into ``<dest>/silver``.

    Returns one manifest row per layer and table:
    ``layer, table_name, status, rows_in, rows_out, error``.  Silver rebuilds
    every table of the bronze layer, including tables from earlier runs, and
    never deletes a table missing from the source.
    """
    root = dest_dir.rstrip("/")
    bronze = ingest_bronze(
        spark, source_dir, f"{root}/bronze",
        pattern=pattern, dialect=dialect, min_rows=min_rows, if_exists=if_exists, schemas=schemas,
        options=options, table_settings=table_settings, parallelism=parallelism,
    )
    stored = {row.table_name: row.rows_written for row in bronze.collect() if row.status == "written"}
    silver = refine_silver(
        spark, f"{root}/bronze", f"{root}/silver",
        mode=mode, key_names=key_names, at=at, specs=specs, parallelism=parallelism, known_rows=stored,
    )
    bronze_rows = bronze.select(
        F.lit("bronze").alias("layer"), "table_name", "status",
        F.col("rows_read").alias("rows_in"), F.col("rows_written").alias("rows_out"), "error",
    )
    silver_rows = silver.select(F.lit("silver").alias("layer"), "table_name", "status", "rows_in", "rows_out", "error")
    return bronze_rows.unionByName(silver_rows)


def layer_inventory(spark: SparkSession, root: str) -> DataFrame:
    """One row per table folder of a stored layer: ``table_name, status, rows``.

    ``status`` is ``read`` with the row count, or ``failed`` with null rows when
    the folder's files are not a readable table.  Empty folders are not tables;
    a missing layer gives no rows.
    """
    def counted(item: tuple) -> tuple:
        table, df, _error = item
        try:
            return (table, "failed", None) if df is None else (table, "read", df.count())
        except Exception:  # a part file that cannot be read spoils its own table only
            return table, "failed", None

    rows = run_concurrently(counted, list(layer_scan(spark, root)), 4)
    return spark.createDataFrame(rows, "table_name string, status string, rows bigint")
