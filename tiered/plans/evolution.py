"""One bronze table from exports whose columns were added, dropped or reordered over time.

Each export is stored in a folder of its own, ``<table>/export=<name>``, with the
columns it came with, so adding one rewrites nothing.  Columns are matched by
name when the table is read, and those that an export lacks are null in its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tiered.session import glob_paths
from tiered.sinks.parquet import parquet_overwrite, table_complete
from tiered.sources.csv import csv_scan

COLUMN_CHANGES = "export string, column_name string, change string"


def _stored_schema(spark: SparkSession, table_dir: str) -> StructType:
    """All columns that the stored exports have; only the files' footers are read."""
    complete = [path.rsplit("/", 1)[0] for path in glob_paths(spark, f"{table_dir.rstrip('/')}/export=*/_SUCCESS")]
    fields: dict[str, StructField] = {}
    for folder in complete:
        fields |= {field.name: field for field in spark.read.parquet(folder).schema if field.name not in fields}
    return StructType(list(fields.values()))


def append_export(
    spark: SparkSession, source: str, table_dir: str, export: str, schema: StructType, dialect: str = "rfc4180", **options
) -> DataFrame:
    """Add the CSV file ``source`` to the table as the export named ``export``.

    ``schema`` gives the columns' types, in any order; a column it doesn't name is
    kept as text.  Returns export, column_name and change: 'added' for columns that no earlier
    export has, 'lacking' for columns of the table or of ``schema`` that this one
    lacks.  An export that is stored already is left as it is.
    """
    target, before = f"{table_dir.rstrip('/')}/export={export}", _stored_schema(spark, table_dir)
    types = {field.name: field.dataType for field in [*before, *schema]}
    header = csv_scan(spark, source, None, dialect, inferSchema="false", **options).columns
    if not table_complete(spark, target):
        present = StructType([StructField(name, types.get(name, StringType())) for name in header])
        parquet_overwrite(csv_scan(spark, source, present, dialect, **options), target)
    changes = [(export, name, "added") for name in header if len(before) and name not in before.names]
    changes += [(export, name, "lacking") for name in types if name not in header]
    return spark.createDataFrame(changes, COLUMN_CHANGES)


def read_exports(spark: SparkSession, table_dir: str, schema: StructType | None = None) -> DataFrame:
    """The rows of all exports with the columns of ``schema``, or with all that any export has, in order of appearance."""
    schema = schema or _stored_schema(spark, table_dir)
    return spark.read.schema(schema).parquet(table_dir).select(*(f"`{name}`" for name in schema.names))
