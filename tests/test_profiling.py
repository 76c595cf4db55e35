from pyspark.sql import functions as F

from tiered.operators.profiling import (
    approx_column_profile,
    dataset_profile,
    duplicate_key_count,
    null_rate_profile,
    sample_rows,
    schema_report,
    table_shape,
)


def test_repeats_count_null_as_one_value(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,), (2,)], "k int")
    row = duplicate_key_count({"t": df}).first()
    assert (row.first_column, row.repeats) == ("k", 2)


def test_shape_and_types(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "a int, b string, c double")
    assert tuple(table_shape({"t": df}).first()) == ("t", 1, 3)
    assert [(r.column_name, r.data_type) for r in schema_report({"t": df}).collect()] == [
        ("a", "int"), ("b", "string"), ("c", "double"),
    ]


def test_null_rates_separate_nan_and_blank(spark):
    df = spark.createDataFrame([(1.0, ""), (float("nan"), None), (None, " ")], "x double, s string")
    got = {r.column_name: (r.rows, r.nulls, r.nans) for r in null_rate_profile({"t": df}).collect()}
    assert got == {"x": (3, 1, 1), "s": (3, 1, 0)}


def test_sample_is_exact_and_partition_independent(spark):
    df = spark.range(1000).withColumnRenamed("id", "watch_id")
    a = [r.watch_id for r in sample_rows(df, 10, 42, ["watch_id"]).collect()]
    b = [r.watch_id for r in sample_rows(df.repartition(7), 10, 42, ["watch_id"]).collect()]
    assert a == b and len(a) == 10 and len(set(a)) == 10
    assert sample_rows(df.limit(3), 10, 42).count() == 3


def test_approx_profile_is_close(spark):
    df = spark.range(50000).select((F.col("id") % 20000).alias("k"), F.lit(None).cast("int").alias("n"))
    got = {r.column_name: (r.nulls, r.distinct_estimate) for r in approx_column_profile({"t": df}).collect()}
    assert got["n"] == (50000, 0)
    assert abs(got["k"][1] - 20000) <= 0.05 * 20000


def test_dataset_profile_parts(spark):
    tables = {"a": spark.range(20), "b": spark.createDataFrame([(1, "x"), (1, "y")], "k int, v string")}
    profile = dataset_profile(tables, n=10)
    summary = {r.table_name: (r.row_count, r.column_count, r.first_column, r.first_column_repeats) for r in profile.summary.collect()}
    assert summary == {"a": (20, 1, "id", 0), "b": (2, 2, "k", 1)}
    assert profile.columns.count() == 3
    assert profile.samples["a"].count() == 10 and profile.samples["b"].count() == 2
