"""Key cleaning: the silver layer's row gate, deduplication, null-key removal and stamp.

All functions are lazy transforms except :func:`min_rows_gate`, which runs a
bounded job (it reads at most ``min_rows`` rows).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# The silver layer's key columns, matched by exact (case-sensitive) name.
DEFAULT_KEYS = ("user_id", "movie_id")


def _ref(name: str) -> Column:
    return F.col(f"`{name}`")


def key_columns(df: DataFrame, key_names: Sequence[str] = DEFAULT_KEYS) -> list[str]:
    """The key columns present in ``df``, in the table's column order."""
    wanted = set(key_names)
    return [c for c in df.columns if c in wanted]


def key_present(df: DataFrame, name: str) -> Column:
    """True when the key holds a value: not null and, for floating-point keys, not NaN.

    The predicate is an ``IsNotNull`` so it reaches the Parquet scan.
    """
    col = _ref(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return col.isNotNull() & ~F.isnan(col)
    return col.isNotNull()


def min_rows_gate(df: DataFrame, min_rows: int = 2) -> bool:
    """Admit a table only if it has at least ``min_rows`` rows; reads at most that many."""
    return df.limit(min_rows).count() >= min_rows


def drop_null_keys(df: DataFrame, keys: Sequence[str], how: str = "all") -> DataFrame:
    """Drop rows whose listed keys are all missing (``how="all"``) or any missing (``"any"``)."""
    if not keys:
        return df
    present = [key_present(df, k) for k in keys]
    keep = reduce(Column.__or__, present) if how == "all" else reduce(Column.__and__, present)
    return df.filter(keep)


def deduplicate(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """Keep one whole row per distinct value of ``keys``; nulls form one group.

    Without ``order_by`` any row of a group may survive (a partial aggregate runs
    before the shuffle, so a hot key sends one row per task).  With ``order_by``
    the first row in that order survives; Spark plans the per-key limit on both
    sides of the shuffle, which again bounds what a hot key sends.
    """
    keys = list(keys)
    if not keys:
        return df
    if order_by is None:
        return df.dropDuplicates(keys)
    window = Window.partitionBy(*[_ref(k) for k in keys]).orderBy(*order_by)
    return df.withColumn("__rank", F.row_number().over(window)).filter(F.col("__rank") == 1).drop("__rank")


def clean_keys(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    mode: str = "sequential",
    order_by: Sequence[Column | str] | None = None,
    key_names: Sequence[str] = DEFAULT_KEYS,
) -> DataFrame:
    """The silver key cleaning.

    ``sequential`` (the layer's rule): for each key in column order, keep one row
    per value of that key and then drop the rows where it is missing.  The
    result is unique on each key separately, so a two-key fact table shrinks to
    at most the smaller key's distinct count.  The null filter of a later key
    must not move above an earlier key's deduplication; it would change which
    rows survive.

    ``composite``: drop rows with any key missing, then keep one row per key
    tuple.  A table without key columns is returned unchanged.
    """
    keys = key_columns(df, key_names) if keys is None else list(keys)
    if not keys:
        return df
    if mode == "sequential":
        for key in keys:
            df = drop_null_keys(deduplicate(df, [key], order_by), [key])
        return df
    if mode == "composite":
        return deduplicate(drop_null_keys(df, keys, how="any"), keys, order_by)
    raise ValueError(f"unknown cleaning mode {mode!r}; expected 'sequential' or 'composite'")


def processing_instant(at: dt.datetime | str | None) -> Column:
    """A timestamp literal for ``at`` (naive datetimes are UTC), or the query's current time."""
    if at is None:
        return F.current_timestamp()
    if isinstance(at, dt.datetime):
        if at.tzinfo is None:
            at = at.replace(tzinfo=dt.timezone.utc)
        at = at.isoformat()
    return F.lit(at).cast("timestamp")


def stamp_processed_at(df: DataFrame, at: dt.datetime | str | None = None) -> DataFrame:
    """Add ``processed_at``: one instant for every row (an existing column is replaced)."""
    return df.withColumn("processed_at", processing_instant(at))
