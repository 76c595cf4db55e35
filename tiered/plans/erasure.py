"""Erase the rows of closed accounts from stored tables, in steps that a stopped run can take up again.

Tables are folders of Parquet files, which may have partition folders.  Only
folders whose files hold such rows are written anew.  A run keeps a journal in
``<tables>/_erasure/run-<n>``: first the accounts to erase, as they can no longer be
told once the accounts' own rows are gone, then for each table the rows that
stay in the folders concerned, and what was erased.  Once all tables are done, the
lists of accounts and rows in the journal are emptied.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiered.operators.joins import salted_lookup
from tiered.sinks.parquet import current_run, parquet_overwrite, parquet_replace_partitions, table_complete

ACCOUNT_TABLES = ("users", "watch_history", "reviews", "recommendation_logs", "search_logs")

CLOSED_ACCOUNT_ROWS_SQL = "WITH c AS (SELECT user_id FROM users WHERE user_id IS NOT NULL GROUP BY 1 HAVING bool_and(is_active IS FALSE))\n" + (
    "\nUNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS rows_before, count(c.user_id) AS rows_erased, "
        f"count(*) - count(c.user_id) AS rows_left, count(DISTINCT c.user_id) AS accounts_erased FROM {name} t LEFT JOIN c USING (user_id)"
        for name in ACCOUNT_TABLES
    )
)

FOLDER, CLOSED, ROW = "__folder", "__closed", "__row"


def closed_accounts(users: DataFrame) -> DataFrame:
    """Each ``user_id`` whose profile versions all say that it is not active; an unknown activity says nothing."""
    inactive = F.coalesce(~F.col("is_active"), F.lit(False))
    known = users.filter(F.col("user_id").isNotNull())
    return known.groupBy("user_id").agg(F.bool_and(inactive).alias("closed")).filter("closed").select("user_id")


def _flagged(table: DataFrame, accounts: DataFrame, salt_from: Sequence[str] | None = None) -> DataFrame:
    """``table`` with a flag on the rows of ``accounts``; one account may hold a large share of the rows.

    The accounts are shuffled, as they can be too many to send whole to every
    executor, which Spark can't tell from the size of their stored ids.
    """
    found = salted_lookup(table, accounts.withColumn(CLOSED, F.lit(True)).hint("merge"), ["user_id"], salt_from or table.columns)
    return found.select(*table.columns, F.coalesce(CLOSED, F.lit(False)).alias(CLOSED))


def _stored(spark: SparkSession, path: str, *columns: str) -> DataFrame:
    """The columns of a stored table, with each row's folder, as Spark writes its address, and place in its file."""
    file = F.col("_metadata.file_path")
    folder = F.left(file, F.length(file) - F.length("_metadata.file_name") - 1)
    return spark.read.parquet(path).select(*columns, folder.alias(FOLDER), F.col("_metadata.row_index").alias(ROW))


def _rows_by_folder(rows: DataFrame) -> DataFrame:
    """Rows, erased rows and erased accounts of each folder, and of the whole table under no folder."""
    account = F.when(F.col(CLOSED), F.col("user_id")).alias("account")
    return rows.groupBy(FOLDER, account).agg(F.count(F.lit(1)).alias("rows")).rollup(FOLDER).agg(
        F.sum("rows").alias("rows_before"),
        F.sum(F.when(F.col("account").isNotNull(), F.col("rows")).otherwise(0)).alias("rows_erased"),
        F.count_distinct("account").alias("accounts_erased"),
    )


def _prepare(spark: SparkSession, path: str, accounts: DataFrame, journal: str) -> None:
    """Store what is to be erased in each folder of a table, and the rows that stay in the folders concerned."""
    per_folder = _rows_by_folder(_flagged(_stored(spark, path, "user_id"), accounts, [ROW]))
    parquet_overwrite(per_folder, f"{journal}/folders", count_rows=False)
    touched = spark.read.parquet(f"{journal}/folders").filter("rows_erased > 0").select(FOLDER)
    rows = _flagged(_stored(spark, path, "*").join(touched, FOLDER, "left_semi"), accounts, [ROW])
    parquet_overwrite(rows.filter(~F.col(CLOSED)).drop(FOLDER, ROW, CLOSED), f"{journal}/staying", count_rows=False)


def _replace(spark: SparkSession, path: str, partition_by: Sequence[str], journal: str) -> None:
    """Put the rows that stay in the place of the folders concerned."""
    staying = spark.read.parquet(f"{journal}/staying")
    folders = spark.read.parquet(f"{journal}/folders").filter(F.col(FOLDER).isNotNull())
    if partition_by:
        parquet_replace_partitions(staying, path, partition_by)
        # In the folders' addresses some characters are encoded.
        folder = F.url_decode(F.replace(FOLDER, F.lit("+"), F.lit("%2B"))).alias(FOLDER)
        for row in folders.filter("rows_erased = rows_before").select(folder).collect():  # partitions of which nothing stays
            parquet_overwrite(staying.drop(*partition_by).limit(0), row[FOLDER], count_rows=False)
    elif folders.filter("rows_erased > 0").count():
        parquet_overwrite(staying, path, count_rows=False)


def erase_closed_accounts(
    spark: SparkSession,
    tables_dir: str,
    tables: Sequence[str] = ACCOUNT_TABLES,
    partition_by: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Remove every row of a closed account from the tables ``<tables_dir>/<table>``.

    ``partition_by`` names the partition columns of the tables that have some.
    All other rows stay as they are, repeated ones and those without a user or
    with an unknown one too.  Returns table_name, rows_before, rows_erased,
    rows_left and accounts_erased (closed accounts that had rows in the table).  A
    run that was stopped is finished by the next one, which then reports the whole.
    Raises if a table still holds an erased account's row afterwards.
    """
    partition_by, journal = partition_by or {}, current_run(spark, f"{tables_dir.rstrip('/')}/_erasure")
    paths = {name: f"{tables_dir.rstrip('/')}/{name}" for name in tables}
    if not table_complete(spark, f"{journal}/accounts"):
        parquet_overwrite(closed_accounts(spark.read.parquet(paths["users"])), f"{journal}/accounts", count_rows=False)
    accounts = spark.read.parquet(f"{journal}/accounts")

    for name, path in paths.items():
        own = f"{journal}/{name}"
        if table_complete(spark, f"{own}/done"):
            continue
        if not table_complete(spark, f"{own}/staying"):
            _prepare(spark, path, accounts, own)
        _replace(spark, path, partition_by.get(name, ()), own)
        left = _flagged(_stored(spark, path, "user_id"), accounts, [ROW])
        left = left.agg(F.count(F.lit(1)).alias("rows_left"), F.count_if(CLOSED).alias("missed")).first()
        if left.missed:
            raise RuntimeError(f"{left.missed} rows of closed accounts are still in {path}")
        whole = spark.read.parquet(f"{own}/folders").filter(F.col(FOLDER).isNull())  # no row if the table was empty
        before, erased, closed = (F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("rows_before", "rows_erased", "accounts_erased"))
        counts = whole.agg(F.lit(name).alias("table_name"), before, erased, F.lit(left.rows_left).cast("bigint").alias("rows_left"), closed)
        parquet_overwrite(counts, f"{own}/done", count_rows=False)

    report = spark.read.parquet(*(f"{journal}/{name}/done" for name in tables))
    for path in (f"{journal}/accounts", *(f"{journal}/{name}/staying" for name in tables)):
        spark.createDataFrame([], spark.read.parquet(path).schema).write.mode("overwrite").parquet(path)
    parquet_overwrite(report, f"{journal}/report", count_rows=False)
    return spark.read.parquet(f"{journal}/report")
