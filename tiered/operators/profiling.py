"""Data-set profiling as distributed aggregates.

Each report is one Spark plan: per table a single aggregate pass, and the
tables' one-row results unioned, so nothing but the final report reaches the
driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _ref(name: str) -> Column:
    return F.col(f"`{name}`")


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def row_count(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, rows``: exact row counts (Parquet answers them from footers)."""
    return _union(
        [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()]
    )


def table_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, rows, columns``."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).cast("int").alias("columns")
            )
            for name, df in tables.items()
        ]
    )


def duplicate_key_count(tables: Mapping[str, DataFrame], keys: Mapping[str, str] | None = None) -> DataFrame:
    """``table_name, first_column, repeats``: rows beyond each key value's first occurrence.

    The key defaults to the table's first column.  Missing values equal each
    other (``1, 1, null, null, 2`` has 2 repeats): the key is wrapped in a struct,
    which is never null, before counting distinct values.
    """
    keys = keys or {}
    frames = []
    for name, df in tables.items():
        key = keys.get(name, df.columns[0])
        frames.append(
            df.agg((F.count(F.lit(1)) - F.count_distinct(F.struct(_ref(key)))).alias("repeats")).select(
                F.lit(name).alias("table_name"), F.lit(key).alias("first_column"), "repeats"
            )
        )
    return _union(frames)


def type_name(dtype: T.DataType) -> str:
    """Report names for inferred types; any number wider than 64-bit integers is 'double'."""
    if isinstance(dtype, T.IntegerType):
        return "int"
    if isinstance(dtype, T.LongType):
        return "bigint"
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return "double"
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    if isinstance(dtype, T.DateType):
        return "date"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    if isinstance(dtype, T.StringType):
        return "string"
    return dtype.simpleString()


SCHEMA_REPORT_SCHEMA = "table_name string, position int, column_name string, data_type string"


def schema_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, position, column_name, data_type`` for every column, position from 1."""
    spark = next(iter(tables.values())).sparkSession
    rows = [
        (name, pos, field.name, type_name(field.dataType))
        for name, df in tables.items()
        for pos, field in enumerate(df.schema.fields, start=1)
    ]
    return spark.createDataFrame(rows, SCHEMA_REPORT_SCHEMA)


def sample_order_key(id_cols: Sequence[str], seed: int) -> Column:
    """Hex MD5 of ``'<seed>:<id>'``: a seeded order that does not depend on partitioning."""
    text = F.concat_ws(":", *[_ref(c).cast("string") for c in id_cols])
    return F.md5(F.concat(F.lit(f"{seed}:"), text))


def sample_rows(df: DataFrame, n: int = 10, seed: int = 42, id_cols: Sequence[str] | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, in a seeded, repeatable order.

    Rows are ordered by :func:`sample_order_key` and then by the ids; Spark runs
    this as a per-task top-n followed by a merge, with no global sort.
    """
    id_cols = list(id_cols or [df.columns[0]])
    return df.orderBy(sample_order_key(id_cols, seed), *[_ref(c) for c in id_cols]).limit(n)


def _unpivot_columns(name: str, agg_row: DataFrame, items: list[Column]) -> DataFrame:
    return agg_row.select(F.lit(name).alias("table_name"), F.explode(F.array(*items)).alias("c")).select("table_name", "c.*")


def null_rate_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, rows, nulls, nans, null_share``; one pass per table.

    Empty or blank strings are values; NaN is counted apart from null and only
    for floating-point columns.
    """
    frames = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, field in enumerate(df.schema.fields):
            col = _ref(field.name)
            aggs.append(F.count_if(col.isNull()).alias(f"n{i}"))
            nans = F.count_if(F.isnan(col)) if _is_float(field.dataType) else F.lit(0).cast("bigint")
            aggs.append(nans.alias(f"x{i}"))
        items = [
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.col("__rows").alias("rows"),
                F.col(f"n{i}").alias("nulls"),
                F.col(f"x{i}").alias("nans"),
                F.try_divide(F.col(f"n{i}"), F.col("__rows")).alias("null_share"),
            )
            for i, field in enumerate(df.schema.fields)
        ]
        frames.append(_unpivot_columns(name, df.agg(*aggs), items))
    return _union(frames)


# log2 of the register count of the distinct-value sketches: 2^14 registers, about 0.8% relative error.
SKETCH_LG_K = 14


def sketchable(col: Column, dtype: T.DataType) -> Column:
    """A value the HLL sketch accepts (integer, string or binary) that keeps distinct values distinct.

    Times become microseconds, dates day numbers, booleans 0/1; floating-point
    values become their text with -0.0 folded into 0.0, so NaN is one value.
    """
    if isinstance(dtype, (T.IntegerType, T.LongType, T.StringType, T.BinaryType)):
        return col
    if isinstance(dtype, (T.ByteType, T.ShortType, T.BooleanType)):
        return col.cast("int")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(col.cast("timestamp"))
    if isinstance(dtype, T.DateType):
        return F.unix_date(col)
    if _is_float(dtype):
        return F.when(col == 0, F.lit(0.0)).otherwise(col).cast("string")
    return F.to_json(F.struct(col))


def approx_column_profile(tables: Mapping[str, DataFrame], lg_k: int = SKETCH_LG_K) -> DataFrame:
    """``table_name, column_name, nulls, distinct_estimate`` from HyperLogLog sketches.

    One pass per table; sketches merge across partitions, so the cost is linear
    in rows and the memory fixed per column (a sketch stays a short list of
    values until its column has many distinct values).
    """
    frames = []
    for name, df in tables.items():
        aggs = []
        for i, field in enumerate(df.schema.fields):
            col = _ref(field.name)
            aggs.append(F.count_if(col.isNull()).alias(f"n{i}"))
            aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(sketchable(col, field.dataType), lg_k)).alias(f"d{i}"))
        items = [
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.col(f"n{i}").alias("nulls"),
                F.col(f"d{i}").alias("distinct_estimate"),
            )
            for i, field in enumerate(df.schema.fields)
        ]
        frames.append(_unpivot_columns(name, df.agg(*aggs), items))
    return _union(frames)


@dataclass(frozen=True)
class DatasetProfile:
    """A data set's profile: one summary row per table, every column's type, and samples."""

    summary: DataFrame
    columns: DataFrame
    samples: dict[str, DataFrame]


def dataset_profile(tables: Mapping[str, DataFrame], n: int = 10, seed: int = 42) -> DatasetProfile:
    """Shape, first-column repeats, column types and an ``n``-row sample per table."""
    summary = _union(
        [
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                (F.count(F.lit(1)) - F.count_distinct(F.struct(_ref(df.columns[0])))).alias("first_column_repeats"),
            ).select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(len(df.columns)).cast("int").alias("column_count"),
                F.lit(df.columns[0]).alias("first_column"),
                "first_column_repeats",
            )
            for name, df in tables.items()
        ]
    )
    samples = {name: sample_rows(df, n, seed) for name, df in tables.items()}
    return DatasetProfile(summary, schema_report(tables), samples)


KINDS = {"int": "number", "bigint": "number", "double": "number", "string": "text"}


def filled_value_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, position, kind, table_rows, filled``; one pass per table.

    ``kind`` is number, text, boolean, date or timestamp; ``filled`` counts the
    values that are neither null nor empty text.  NaN is filled.
    """
    frames = []
    for name, df in tables.items():
        filled = [F.count_if(_ref(f.name).isNotNull() & (_ref(f.name).cast("string") != "")).alias(f"f{i}") for i, f in enumerate(df.schema)]
        items = [
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(KINDS.get(type_name(field.dataType), type_name(field.dataType))).alias("kind"),
                F.col("__rows").alias("table_rows"),
                F.col(f"f{i}").alias("filled"),
            )
            for i, field in enumerate(df.schema)
        ]
        frames.append(_unpivot_columns(name, df.agg(F.count(F.lit(1)).alias("__rows"), *filled), items))
    return _union(frames)
