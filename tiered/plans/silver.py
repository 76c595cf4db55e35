"""Silver layer: every bronze table key-cleaned, stamped and rewritten whole.

Per table: open the bronze Parquet table (footers only), count it from
metadata unless its count is known, apply :func:`tiered.operators.cleaning.clean_keys`, add
``processed_at`` and overwrite ``<silver>/<table>``, observing the output row
count during the write.  The cleaning is one lazy plan, so a table with two
keys costs one scan and one shuffle per key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tiered.operators.cleaning import DEFAULT_KEYS, clean_keys, stamp_processed_at
from tiered.plans.bronze import _short, run_concurrently
from tiered.sinks.parquet import parquet_overwrite, table_complete
from tiered.sources.parquet import layer_scan

SILVER_MANIFEST_SCHEMA = "table_name string, status string, rows_in bigint, rows_out bigint, error string"


def refine_table(
    df: DataFrame,
    *,
    keys: Sequence[str] | None = None,
    mode: str = "sequential",
    order_by: Sequence[Column | str] | None = None,
    at: dt.datetime | str | None = None,
    key_names: Sequence[str] = DEFAULT_KEYS,
) -> DataFrame:
    """The silver form of one table: cleaned keys plus ``processed_at``."""
    return stamp_processed_at(clean_keys(df, keys, mode, order_by, key_names), at)


def refine_silver(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str,
    *,
    mode: str = "sequential",
    key_names: Sequence[str] = DEFAULT_KEYS,
    order_by: Sequence[Column | str] | None = None,
    at: dt.datetime | str | None = None,
    specs: Mapping[str, Mapping] | None = None,
    parallelism: int = 4,
    known_rows: Mapping[str, int] | None = None,
) -> DataFrame:
    """Rebuild every bronze table as ``<silver_dir>/<table>``.

    ``specs`` overrides ``keys``, ``mode`` or ``order_by`` per table.  A table
    whose cleaning leaves no rows is still written.  Returns the manifest
    ``table_name, status, rows_in, rows_out, error``; a missing bronze layer
    gives an empty manifest.  Up to ``parallelism`` tables are rebuilt at once.
    Tables whose row count ``known_rows`` gives are not counted again.
    """
    bronze, silver = f"{bronze_dir.rstrip('/')}/", f"{silver_dir.rstrip('/')}/"
    if bronze.startswith(silver) or silver.startswith(bronze):
        raise ValueError("the silver and bronze folders must not overlap")
    specs, known_rows = specs or {}, known_rows or {}

    def one(item) -> tuple:
        table, df, error = item
        if df is None:
            return (table, "failed", None, None, error)
        if not table_complete(spark, f"{bronze_dir.rstrip('/')}/{table}"):
            return (table, "failed", None, None, "the bronze table is incomplete; its silver table stays as it is")
        spec = dict(specs.get(table, {}))
        try:
            rows_in = known_rows[table] if table in known_rows else df.count()
            refined = refine_table(
                df,
                keys=spec.get("keys"),
                mode=spec.get("mode", mode),
                order_by=spec.get("order_by", order_by),
                at=at,
                key_names=key_names,
            )
            result = parquet_overwrite(refined, f"{silver_dir.rstrip('/')}/{table}")
            return (table, result.status, rows_in, result.rows, None)
        except Exception as exc:  # one bad table is recorded and the others go on
            return (table, "failed", None, None, _short(exc))

    rows = run_concurrently(one, layer_scan(spark, bronze_dir), parallelism)
    return spark.createDataFrame(rows, SILVER_MANIFEST_SCHEMA)
