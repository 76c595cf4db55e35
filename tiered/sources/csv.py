"""CSV sources.

Three dialects are offered:

* ``"spark"`` – Spark's defaults with a header and type inference.  A quoted line
  break splits a record and doubled quotes are not unescaped; this is what a
  plain ``spark.read.csv(path, header=True, inferSchema=True)`` does.
* ``"rfc4180"`` – fields may hold commas, doubled quotes and line breaks; a
  missing field is null while a quoted empty field is the empty string.  Spark
  does not split such files (``multiLine``), so large ones are looked through:
  if their lines are whole records they are read by lines, else they are first
  cut between records.
* ``"rfc4180_lines"`` – the same for files without line breaks inside fields;
  large files are split between tasks.

Passing ``schema`` skips the inference pass over the file.
"""

from __future__ import annotations

import fnmatch

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from tiered.session import is_hidden, list_entries, path_exists
from tiered.sources.records import WHOLE_BYTES, cut_at_records, first_line, lines_are_records, survey_blocks

# A null marker that never occurs in text; an unquoted empty field still reads as null.
_NO_NULL_TOKEN = "\u0000"

_QUOTING = {"escape": '"', "nullValue": _NO_NULL_TOKEN}

DIALECTS = {
    "spark": {},
    "rfc4180": {"multiLine": "true", **_QUOTING},
    "rfc4180_lines": _QUOTING,
}


def csv_reader(spark: SparkSession, schema: StructType | str | None = None, dialect: str = "spark", **options):
    if dialect not in DIALECTS:
        raise ValueError(f"unknown CSV dialect {dialect!r}; expected one of {sorted(DIALECTS)}")
    reader = spark.read.option("header", "true")
    for key, value in DIALECTS[dialect].items():
        reader = reader.option(key, value)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    dialect: str = "spark",
    **options,
) -> DataFrame:
    """Read one CSV file (or folder of part files) with a header.

    Without ``schema`` the column types are inferred from the values, which costs
    one extra pass over the file when the DataFrame is created.
    """
    sep, files, large = _large_files(spark, path, dialect, None, options)
    if large and _read_by_lines(spark, sep, files, large):
        return csv_reader(spark, schema, dialect, **{**options, "multiLine": "false"}).csv(path)
    return csv_reader(spark, schema, dialect, **options).csv(list(_cut(spark, files, large)) or path)


# Settings under which quotes or lines are not those that a file is cut by.
_OTHER_LINES = {"encoding", "charset", "linesep", "comment", "quote"}


def _large_files(
    spark: SparkSession, path: str, dialect: str, whole_bytes: int | None, options: dict[str, str]
) -> tuple[str, list[str], dict[str, tuple[str, list[Row]]]]:
    """The separator, the files of ``path``, and header and surveyed blocks of the large ones that one task would read whole."""
    settings = {key.lower(): str(value) for key, value in {"header": "true", **DIALECTS.get(dialect, {}), **options}.items()}
    sep = settings.get("sep", settings.get("delimiter", ","))
    known = settings.get("escape") == '"' and settings["header"].lower() == "true" and len(sep) == 1 and not _OTHER_LINES & set(settings)
    if settings.get("multiline", "").lower() != "true" or not known or not path_exists(spark, path):
        return sep, [], {}
    files = [entry for entry in list_entries(spark, path) if not is_hidden(entry[0])]
    large = [full for _, full, _, size in files if size > (whole_bytes or WHOLE_BYTES)]
    if any(is_dir for _, _, is_dir, _ in files):
        return sep, [], {}
    headers = {full: first_line(spark, full) for full in large}
    return sep, [full for _, full, _, _ in files], {full: (header, survey_blocks(spark, full, header, sep)) for full, header in headers.items()}


def _read_by_lines(spark: SparkSession, sep: str, files: list[str], large: dict[str, tuple[str, list[Row]]]) -> bool:
    """Whether all files have the same header and only lines that are whole records."""
    header, small = next(iter(large.values()))[0], [full for full in files if full not in large]
    if any(other != header or not lines_are_records(blocks) for other, blocks in large.values()):
        return False
    return not small or lines_are_records(survey_blocks(spark, small, header, sep))


def _cut(spark: SparkSession, files: list[str], large: dict[str, tuple[str, list[Row]]]) -> dict[str, str]:
    parts = {full: cut_at_records(spark, full, *found) for full, found in large.items()}
    return {parts.get(full) or full: full for full in files} if large else {}


def cut_large_files(spark: SparkSession, path: str, dialect: str = "spark", whole_bytes: int | None = None, **options) -> dict[str, str]:
    """What to read instead of ``path``, and the file that it comes from; nothing if no file there needs to be cut."""
    _, files, large = _large_files(spark, path, dialect, whole_bytes, options)
    return _cut(spark, files, large)


def table_name_of(file_name: str) -> str:
    """A table is named after its file without the last suffix: ``a.b.csv`` is ``a.b``."""
    return file_name.rsplit(".", 1)[0] if "." in file_name.lstrip(".") else file_name


def part_files(spark: SparkSession, folder: str) -> list[str]:
    """The visible files directly in a folder; of a file, itself."""
    return [full for name, full, is_dir, _size in list_entries(spark, folder) if not is_dir and not is_hidden(name)]


def list_csv_dataset(spark: SparkSession, root: str, pattern: str = "*") -> list[tuple[str, str]]:
    """``(table_name, path)`` for each visible file or folder directly under ``root``, sorted by name.

    A folder of part files, each with the header, is one table; a folder without
    visible files is none.  Hidden entries (``.x``, ``_x``) are skipped.  Two
    entries with the same table name are an error, raised before anything is read
    or written.
    """
    found: dict[str, str] = {}
    for name, full, is_dir, _size in list_entries(spark, root):
        if is_hidden(name) or not fnmatch.fnmatch(name, pattern) or (is_dir and not part_files(spark, full)):
            continue
        table = table_name_of(name)
        if table in found:
            raise ValueError(f"two entries under {root} map to table {table!r}: {found[table]} and {full}")
        found[table] = full
    return sorted(found.items())


def csv_dataset_scan(
    spark: SparkSession,
    root: str,
    pattern: str = "*",
    dialect: str = "spark",
    schemas: dict[str, StructType | str] | None = None,
    **options,
) -> dict[str, DataFrame]:
    """Load every visible file or folder of part files under ``root`` as a named table with its own schema."""
    schemas = schemas or {}
    return {
        table: csv_scan(spark, path, schemas.get(table), dialect, **options)
        for table, path in list_csv_dataset(spark, root, pattern)
    }
