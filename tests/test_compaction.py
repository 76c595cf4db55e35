"""Small files become few large ones while every row stays readable exactly once."""

import pytest

from tests.helpers import bag
from tiered.plans import compaction
from tiered.plans.compaction import compact_partitions, read_compacted
from tiered.session import glob_paths

ROWS = [(i % 50, f"2026-01-0{1 + i % 3}") for i in range(300)]


def add(spark, table, rows, files):
    """Each of ``files`` gets its share of every date's rows."""
    df = spark.createDataFrame(rows, "id long, day string").selectExpr("id", "cast(day as date) day")
    df.repartition(files).write.mode("append").partitionBy("day").parquet(table)


def stored(spark, table):
    return bag(read_compacted(spark, table, "day").selectExpr("id", "cast(day as string)").collect())


def report(df):
    return bag(df.selectExpr("cast(day as string)", "row_count", "files_before", "files_after").collect())


def test_dates_end_as_one_file_and_stay_so(spark, tmp_folder):
    table = f"{tmp_folder}/events"
    add(spark, table, ROWS, 5)
    assert stored(spark, table) == bag(ROWS)
    assert report(compact_partitions(spark, table, "day")) == [(f"2026-01-0{d}", 100, 5, 1) for d in (1, 2, 3)]
    assert stored(spark, table) == bag(ROWS)
    assert report(compact_partitions(spark, table, "day")) == [(f"2026-01-0{d}", 100, 1, 1) for d in (1, 2, 3)]
    assert len(glob_paths(spark, f"{table}/_compacted/run-*")) == 1

    late = [(7, "2026-01-02"), (7, "2026-01-02"), (8, "2026-01-04")]
    add(spark, table, late, 1)
    assert stored(spark, table) == bag(ROWS + late)
    again = report(compact_partitions(spark, table, "day"))
    assert again == [("2026-01-01", 100, 1, 1), ("2026-01-02", 102, 2, 1), ("2026-01-03", 100, 1, 1), ("2026-01-04", 1, 1, 1)]
    assert stored(spark, table) == bag(ROWS + late)


def test_large_dates_keep_several_files(spark, tmp_folder):
    table = f"{tmp_folder}/events"
    add(spark, table, ROWS, 8)
    sizes = compaction.current_files(spark, table, "day").groupBy("day").sum("bytes").collect()
    found = report(compact_partitions(spark, table, "day", file_bytes=sizes[0]["sum(bytes)"] // 2))
    assert all(1 <= after <= 3 and before == 8 for _, _, before, after in found)
    assert stored(spark, table) == bag(ROWS)


def test_a_stopped_run_loses_and_repeats_nothing(spark, tmp_folder, monkeypatch):
    table = f"{tmp_folder}/events"
    add(spark, table, ROWS, 4)
    real = compaction.parquet_create

    def stop(df, path, *args):
        if path.endswith("/data"):
            df.limit(10).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("day").parquet(path)
            raise InterruptedError
        return real(df, path, *args)

    with monkeypatch.context() as m:
        m.setattr(compaction, "parquet_create", stop)
        with pytest.raises(InterruptedError):
            compact_partitions(spark, table, "day")
    assert stored(spark, table) == bag(ROWS)
    assert report(compact_partitions(spark, table, "day")) == [(f"2026-01-0{d}", 100, 4, 1) for d in (1, 2, 3)]
    assert stored(spark, table) == bag(ROWS)


def test_files_are_told_apart_after_their_rows_are_counted(spark, tmp_folder):
    table = f"{tmp_folder}/events"
    add(spark, table, ROWS, 4)
    compact_partitions(spark, table, "day")
    plan = compaction.current_files(spark, table, "day")._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan and "Join" not in plan[plan.index("Aggregate"):plan.index("Relation")]


def test_names_with_encoded_characters(spark, tmp_folder):
    table = f"{tmp_folder}/a b+c%20d"
    rows = [(i, f"x y+z%41/{i % 2}") for i in range(20)]
    for _ in range(2):
        spark.createDataFrame(rows, "id long, day string").coalesce(1).write.mode("append").partitionBy("day").parquet(table)
    found = compact_partitions(spark, table, "day").select("row_count", "files_before", "files_after").collect()
    assert bag(found) == [(20, 2, 1)] * 2
    assert bag(read_compacted(spark, table, "day").select("id", "day").collect()) == bag(rows * 2)
