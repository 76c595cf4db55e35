"""Bronze layer: one typed Parquet table per raw CSV file or folder of part files.

For each visible entry of the landing folder the job infers (or applies) a
schema, admits the file only if it has at least ``min_rows`` data rows, and
writes it to ``<bronze>/<table>`` without ever replacing a complete table
unless asked to.  Every file gets one manifest row and a failure never stops
the other files.

Passes over a written file: the inference pass (none with a declared schema),
a bounded gate that reads ``min_rows`` rows, and the write, whose row count comes
from the footers of the written files.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.storagelevel import StorageLevel

from tiered.session import path_exists
from tiered.sinks.parquet import parquet_create, parquet_overwrite, table_complete
from tiered.sources.csv import csv_reader, csv_scan, cut_large_files, list_csv_dataset, part_files

BRONZE_MANIFEST_SCHEMA = "table_name string, status string, rows_read bigint, rows_written bigint, error string, data_files bigint"


def _short(exc: Exception) -> str:
    text = str(exc).strip().splitlines()
    return f"{type(exc).__name__}: {text[0][:500] if text else ''}"


def ingest_file(
    spark: SparkSession,
    path: str,
    target: str,
    *,
    schema: StructType | str | None = None,
    dialect: str = "spark",
    min_rows: int = 2,
    if_exists: str = "keep",
    options: Mapping[str, str] | None = None,
) -> tuple[str, int | None, int, str | None]:
    """Ingest one CSV file; returns ``(status, rows_read, rows_written, error)``.

    ``status`` is ``written``, ``skipped`` (fewer than ``min_rows`` rows),
    ``exists`` (a complete table is already there and ``if_exists="keep"``) or
    ``failed``.  What an interrupted write left (a folder without ``_SUCCESS``) is
    no table yet, so the file is written again in its place.
    """
    if if_exists not in ("keep", "overwrite"):
        raise ValueError("if_exists must be 'keep' or 'overwrite'")
    try:
        df = csv_scan(spark, path, schema, dialect, **dict(options or {}))
        admitted_rows = df.limit(min_rows).count()
        if admitted_rows < min_rows:
            return "skipped", admitted_rows, 0, None
        present = path_exists(spark, target)
        if present and if_exists == "keep" and table_complete(spark, target):
            return "exists", df.count(), 0, None
        rows = parquet_overwrite(df, target).rows if present else _create(df, target)
        return "written", rows, rows, None
    except Exception as exc:  # one bad file is recorded and the others go on
        return "failed", None, 0, _short(exc)


def _create(df: DataFrame, target: str) -> int:
    result = parquet_create(df, target)
    if result.status != "written":
        raise FileExistsError(f"{target} appeared during the ingest")
    return result.rows


def ingest_bronze(
    spark: SparkSession,
    source_dir: str,
    bronze_dir: str,
    *,
    pattern: str = "*",
    dialect: str = "spark",
    min_rows: int = 2,
    if_exists: str = "keep",
    schemas: Mapping[str, StructType | str] | None = None,
    options: Mapping[str, str] | None = None,
    table_settings: Mapping[str, Mapping[str, str]] | None = None,
    parallelism: int = 4,
) -> DataFrame:
    """Ingest every visible file or folder of part files of ``source_dir`` into ``<bronze_dir>/<table>``.

    ``table_settings`` names reader options per table, such as ``sep``, and may
    name its ``dialect``; they come on top of ``dialect`` and ``options``, which
    hold for every table.

    Returns the manifest ``table_name, status, rows_read, rows_written, error,
    data_files``, the last being the number of CSV files read for the table.
    A missing source folder raises; two files mapping to one table name raise
    before anything is written.  Up to ``parallelism`` files are ingested at
    once as concurrent Spark jobs, which keeps the cluster busy when single
    files cannot fill it.
    """
    if not path_exists(spark, source_dir):
        raise FileNotFoundError(f"source folder {source_dir} does not exist")
    schemas = schemas or {}

    def one(item: tuple[str, str]) -> tuple:
        table, path = item
        settings = {"dialect": dialect, **(options or {}), **(table_settings or {}).get(table, {})}
        status, read, written, error = ingest_file(
            spark,
            path,
            f"{bronze_dir.rstrip('/')}/{table}",
            schema=schemas.get(table),
            dialect=settings.pop("dialect"),
            min_rows=min_rows,
            if_exists=if_exists,
            options=settings,
        )
        return (table, status, read, written, error, len(part_files(spark, path)))

    rows = run_concurrently(one, list_csv_dataset(spark, source_dir, pattern), parallelism)
    return spark.createDataFrame(rows, BRONZE_MANIFEST_SCHEMA)


def run_concurrently(fn, items: list, parallelism: int) -> list:
    """``[fn(item) for item in items]`` with up to ``parallelism`` Spark jobs in flight, results in input order."""
    if parallelism <= 1 or len(items) <= 1:
        return [fn(item) for item in items]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(fn, items))


def ingest_audit(manifest: DataFrame) -> DataFrame:
    """Tally a bronze manifest: ``total_files, processed, skipped, failed``.

    ``processed`` counts tables written or already present, so
    ``total_files = processed + skipped + failed``.
    """
    status = F.col("status")
    return manifest.agg(
        F.count(F.lit(1)).alias("total_files"),
        F.count_if(status.isin("written", "exists")).alias("processed"),
        F.count_if(status == "skipped").alias("skipped"),
        F.count_if(status == "failed").alias("failed"),
    )


QUARANTINE_COLUMN = "_rejected_line"


def ingest_with_schema(
    spark: SparkSession,
    path: str,
    target: str,
    quarantine: str,
    schema: StructType,
    *,
    table_name: str | None = None,
    dialect: str = "rfc4180",
    if_exists: str = "keep",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Ingest a CSV file under a declared schema, quarantining the lines that do not fit.

    A record that cannot be parsed into the schema (a bad number or timestamp,
    too few or too many fields) goes to ``quarantine`` verbatim with its file
    name, instead of retyping or corrupting the table; valid rows go to
    ``target`` with the declared types.  An empty field is null, not a
    rejection.  The parsed file is kept on disk between the two writes, so it is
    read once.  Returns ``table_name, rows_valid, rows_rejected``.
    """
    if if_exists == "keep" and path_exists(spark, target):
        raise FileExistsError(f"{target} already exists; ingest with if_exists='overwrite' to replace it")
    fields = list(schema.fields) + [StructField(QUARANTINE_COLUMN, StringType(), True)]
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": QUARANTINE_COLUMN, **dict(options or {})}
    cut, source = cut_large_files(spark, path, dialect, **options), F.input_file_name()
    for part, file in cut.items():
        if part != file:
            file = re.sub("^file:/(?!/)", "file:///", file)  # as Spark names the files it reads
            source = F.when(F.input_file_name().contains(f"/{part.rsplit('/', 1)[-1]}/"), F.lit(file)).otherwise(source)
    parsed = (
        csv_reader(spark, StructType(fields), dialect, **options).csv(list(cut) or path)
        .withColumn("_source_file", source)
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        rejected = F.col(QUARANTINE_COLUMN).isNotNull()
        valid = parsed.filter(~rejected).select([f.name for f in schema.fields])
        bad = parsed.filter(rejected).select(
            F.col("_source_file").alias("source_file"), F.col(QUARANTINE_COLUMN).alias("line")
        )
        rows_valid = parquet_overwrite(valid, target).rows
        rows_rejected = parquet_overwrite(bad, quarantine).rows
    finally:
        parsed.unpersist()
    name = table_name or target.rstrip("/").rsplit("/", 1)[-1]
    return spark.createDataFrame(
        [(name, rows_valid, rows_rejected)], "table_name string, rows_valid bigint, rows_rejected bigint"
    )
