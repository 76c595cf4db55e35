"""Erasure of closed accounts on tables that the test writes, also when a run is stopped midway."""

import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck
from tests.helpers import bag
from tiered.plans import erasure
from tiered.plans.erasure import ACCOUNT_TABLES, CLOSED_ACCOUNT_ROWS_SQL, erase_closed_accounts
from tiered.session import list_entries
from tiered.sources.parquet import read_table

PARTITIONS = {"watch_history": ["device"]}


def store(spark, root, folder):
    for name in ACCOUNT_TABLES:
        writer = read_table(spark, root, name).repartition(3).write
        (writer.partitionBy("device") if name == "watch_history" else writer).parquet(f"{folder}/{name}")


def test_closed_accounts_leave_every_table(spark, odd_dir, tmp_folder):
    store(spark, odd_dir, tmp_folder)
    report = erase_closed_accounts(spark, tmp_folder, partition_by=PARTITIONS)
    assert bag(report.collect()) == bag(duck(odd_dir, CLOSED_ACCOUNT_ROWS_SQL))
    closed = erasure.closed_accounts(read_table(spark, odd_dir, "users"))
    for name in ACCOUNT_TABLES:
        table = read_table(spark, odd_dir, name)
        kept = table.join(closed, "user_id", "left_anti").select(table.columns)
        assert bag(spark.read.parquet(f"{tmp_folder}/{name}").select(table.columns).collect()) == bag(kept.collect())
    again = erase_closed_accounts(spark, tmp_folder, partition_by=PARTITIONS)
    assert {(r.rows_erased, r.accounts_erased, r.rows_before - r.rows_left) for r in again.collect()} == {(0, 0, 0)}


USERS = "user_id long, is_active boolean, country string"


def write_small(spark, folder):
    """Account 1 is closed; 2 has an active version, 3 one of unknown activity, and 9 no profile at all."""
    users = [(1, False, "x"), (1, False, "y"), (2, False, "x"), (2, True, "x"), (3, None, "x"), (None, False, "x")]
    spark.createDataFrame(users, USERS).write.parquet(f"{folder}/users")
    plays = [(1, 1, "tv"), (2, 1, "web"), (2, 1, "web"), (3, 2, "tv"), (4, None, "tv"), (5, 9, "console")]
    spark.createDataFrame(plays, "watch_id long, user_id long, device string").write.partitionBy("device").parquet(f"{folder}/watch_history")


def test_partitions_without_closed_accounts_are_left_alone(spark, tmp_folder):
    write_small(spark, tmp_folder)
    untouched = list_entries(spark, f"{tmp_folder}/watch_history/device=console")
    report = erase_closed_accounts(spark, tmp_folder, ["users", "watch_history"], PARTITIONS)
    assert bag(report.collect()) == [("users", 6, 2, 4, 1), ("watch_history", 6, 3, 3, 1)]
    assert list_entries(spark, f"{tmp_folder}/watch_history/device=console") == untouched
    stored = spark.read.parquet(f"{tmp_folder}/watch_history").select("watch_id", "user_id", "device")
    assert bag(stored.collect()) == bag([(3, 2, "tv"), (4, None, "tv"), (5, 9, "console")])


@pytest.mark.parametrize("step", ["_prepare", "_replace", "parquet_replace_partitions"])
def test_a_stopped_run_is_finished(spark, tmp_folder, monkeypatch, step):
    write_small(spark, tmp_folder)
    real = getattr(erasure, step)

    def stop(*args):
        if "watch_history" in str(args):
            raise InterruptedError
        return real(*args)

    with monkeypatch.context() as m:
        m.setattr(erasure, step, stop)
        with pytest.raises(InterruptedError):
            erase_closed_accounts(spark, tmp_folder, ["users", "watch_history"], PARTITIONS)
    assert spark.read.parquet(f"{tmp_folder}/users").filter(F.col("user_id") == 1).count() == 0
    report = erase_closed_accounts(spark, tmp_folder, ["users", "watch_history"], PARTITIONS)
    assert bag(report.collect()) == [("users", 6, 2, 4, 1), ("watch_history", 6, 3, 3, 1)]
    assert spark.read.parquet(f"{tmp_folder}/watch_history").filter(F.col("user_id") == 1).count() == 0
    assert spark.read.parquet(f"{tmp_folder}/_erasure/run-000001/accounts").count() == 0


def test_closed_accounts_are_not_sent_whole_to_every_executor(spark):
    table, accounts = spark.range(100).withColumnRenamed("id", "user_id"), spark.range(10).withColumnRenamed("id", "user_id")
    flagged = erasure._flagged(table, accounts)
    assert "Broadcast" not in flagged._jdf.queryExecution().executedPlan().toString()
    assert flagged.filter(erasure.CLOSED).count() == 10 and flagged.count() == 100


def test_whole_rows_are_read_once_to_find_those_that_stay(spark, tmp_folder, monkeypatch):
    write_small(spark, tmp_folder)
    plans, real = [], erasure.parquet_overwrite

    def record(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return real(df, *args, **kwargs)

    monkeypatch.setattr(erasure, "parquet_overwrite", record)
    erasure._prepare(spark, f"{tmp_folder}/watch_history", spark.createDataFrame([(1,)], "user_id long"), f"{tmp_folder}/journal")
    assert len(re.findall(r"ReadSchema: struct<[^>]*watch_id", "".join(plans))) == 1


def test_odd_folder_names_and_empty_tables(spark, tmp_folder):
    write_small(spark, tmp_folder)
    plays = [(1, 1, "tv + 100%/ü"), (2, 1, None), (3, 1, "a b"), (4, None, "a b"), (4, None, "a b"), (5, 2, None)]
    spark.createDataFrame(plays, "watch_id long, user_id long, device string").write.partitionBy("device").parquet(f"{tmp_folder}/plays")
    spark.createDataFrame([], "user_id long, note string").write.parquet(f"{tmp_folder}/reviews")
    report = erase_closed_accounts(spark, tmp_folder, ["users", "plays", "reviews"], {"plays": ["device"]})
    assert bag(report.collect()) == [("plays", 6, 3, 3, 1), ("reviews", 0, 0, 0, 0), ("users", 6, 2, 4, 1)]
    stored = spark.read.parquet(f"{tmp_folder}/plays").select("watch_id", "user_id", "device")
    assert bag(stored.collect()) == bag([(4, None, "a b"), (4, None, "a b"), (5, 2, None)])
