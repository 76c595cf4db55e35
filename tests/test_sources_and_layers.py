import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tiered.operators.profiling import filled_value_report
from tiered.plans.bronze import ingest_audit, ingest_bronze, ingest_with_schema
from tiered.plans.events import events_per_date, write_events_by_date
from tiered.plans.layers import layer_inventory, run_layers
from tiered.plans.silver import refine_silver
from tiered.sinks.parquet import parquet_create, parquet_overwrite
from tiered.sources.csv import csv_dataset_scan, csv_reader, csv_scan, cut_large_files, list_csv_dataset, table_name_of


def write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_short_and_long_rows_are_padded_and_cut(spark, tmp_folder):
    path = write(tmp_folder, "t.csv", 'a,b,c\n1,x\n2,y,z,extra\n\n3,"",w\n')
    rows = [tuple(r) for r in csv_scan(spark, path).orderBy("a").collect()]
    assert rows == [(1, "x", None), (2, "y", "z"), (3, None, "w")]


def test_duplicate_and_empty_headers_are_renamed(spark, tmp_folder):
    path = write(tmp_folder, "t.csv", "id,ID,,v\n1,2,3,4\n5,6,7,8\n")
    assert csv_scan(spark, path).columns == ["id0", "ID1", "_c2", "v"]


def test_rfc4180_dialect_keeps_quoted_line_breaks_and_empty_strings(spark, tmp_folder):
    text = 'id,txt\n1,"a,b"\n2,"line1\nline2"\n3,"say ""hi"", ok"\n4,""\n5,\n'
    path = write(tmp_folder, "t.csv", text)
    assert csv_scan(spark, path).count() == 6
    df = csv_scan(spark, path, dialect="rfc4180")
    assert dict(df.dtypes)["id"] == "int"
    got = {r.id: r.txt for r in df.collect()}
    assert got == {1: "a,b", 2: "line1\nline2", 3: 'say "hi", ok', 4: "", 5: None}


def test_declared_schema_skips_inference(spark, tmp_folder):
    path = write(tmp_folder, "t.csv", "a,b\n1,2\n")
    assert csv_scan(spark, path, schema="a string, b long").dtypes == [("a", "string"), ("b", "bigint")]


def test_dataset_listing_hides_files_and_rejects_collisions(spark, tmp_folder):
    write(tmp_folder, "users.csv", "a\n1\n2\n")
    write(tmp_folder, ".keep", "")
    write(tmp_folder, "_notes.csv", "a\n1\n")
    write(tmp_folder, "a.b.csv", "a\n1\n2\n")
    assert [t for t, _ in list_csv_dataset(spark, tmp_folder)] == ["a.b", "users"]
    assert sorted(csv_dataset_scan(spark, tmp_folder)) == ["a.b", "users"]
    assert [t for t, _ in list_csv_dataset(spark, tmp_folder, pattern="*.csv")] == ["a.b", "users"]
    write(tmp_folder, "users.txt", "a\n1\n2\n")
    with pytest.raises(ValueError):
        list_csv_dataset(spark, tmp_folder)
    assert table_name_of("notes") == "notes"


def test_ingest_statuses_and_rerun(spark, tmp_folder):
    src = os.path.join(tmp_folder, "src")
    write(src, "good.csv", "a,b\n1,x\n2,y\n3,z\n")
    write(src, "test.csv", "device,minutes")
    write(src, "one_row.csv", "a,b\n1,x\n")
    write(src, "notes.txt", "note\nline one\nline two\nline three\n")
    write(src, ".keep", "")
    bronze = os.path.join(tmp_folder, "bronze")
    first = {r.table_name: (r.status, r.rows_read, r.rows_written) for r in ingest_bronze(spark, src, bronze).collect()}
    assert first == {
        "good": ("written", 3, 3),
        "test": ("skipped", 0, 0),
        "one_row": ("skipped", 1, 0),
        "notes": ("written", 3, 3),
    }
    audit = ingest_audit(ingest_bronze(spark, src, bronze)).first()
    assert tuple(audit) == (4, 2, 2, 0)
    again = {r.table_name: r.status for r in ingest_bronze(spark, src, bronze).collect()}
    assert again["good"] == "exists" and again["notes"] == "exists"
    write(src, "good.csv", "a,b\n7,q\n8,r\n")
    refreshed = {r.table_name: (r.status, r.rows_written) for r in ingest_bronze(spark, src, bronze, if_exists="overwrite").collect()}
    assert refreshed["good"] == ("written", 2)
    assert sorted(r.a for r in spark.read.parquet(os.path.join(bronze, "good")).collect()) == [7, 8]


def test_ingest_writes_again_what_a_stopped_run_left_unfinished(spark, tmp_folder):
    src = os.path.join(tmp_folder, "src")
    write(src, "good.csv", "a\n1\n2\n")
    write(src, "bad.csv", "a\n1\n2\n")
    bronze = os.path.join(tmp_folder, "bronze")
    os.makedirs(os.path.join(bronze, "bad", "_temporary"))
    write(os.path.join(bronze, "bad"), "part-0.parquet", "not parquet")
    manifest = {r.table_name: r.status for r in ingest_bronze(spark, src, bronze).collect()}
    assert manifest == {"good": "written", "bad": "written"}
    assert sorted(r.a for r in spark.read.parquet(os.path.join(bronze, "bad")).collect()) == [1, 2]
    with pytest.raises(FileNotFoundError):
        ingest_bronze(spark, os.path.join(tmp_folder, "missing"), bronze)


def test_folders_of_part_files_are_one_table(spark, tmp_folder):
    src = os.path.join(tmp_folder, "src")
    write(src, "plays.csv/part-0.csv", "id,v\n1,2\n")
    write(src, "plays.csv/part-1.csv", "id,v\n")
    write(src, "plays.csv/part-2.csv", "id,v\n2,2.5\n")
    write(src, "plays.csv/_SUCCESS", "")
    os.makedirs(os.path.join(src, "nothing.csv"))
    bronze = os.path.join(tmp_folder, "bronze")
    assert [tuple(r) for r in ingest_bronze(spark, src, bronze).collect()] == [("plays", "written", 2, 2, None, 3)]
    table = spark.read.parquet(os.path.join(bronze, "plays"))
    assert table.dtypes == [("id", "int"), ("v", "double")]
    assert sorted(map(tuple, table.collect())) == [(1, 2.0), (2, 2.5)]


def test_settings_of_one_table_leave_the_others_alone(spark, tmp_folder):
    src = os.path.join(tmp_folder, "src")
    write(src, "users.csv", 'id;born\n1;31/12/2025\n2;n/a\n')
    write(src, "notes.csv", 'id,txt\n1,"a;b\nc"\n2,n/a\n')
    settings = {"users": {"dialect": "rfc4180_lines", "sep": ";", "nullValue": "n/a", "dateFormat": "dd/MM/yyyy"}}
    run_layers(spark, src, tmp_folder, dialect="rfc4180", table_settings=settings)
    users = spark.read.parquet(os.path.join(tmp_folder, "bronze/users"))
    assert users.dtypes == [("id", "int"), ("born", "date")]
    assert {r.id: r.born for r in users.collect()} == {1: dt.date(2025, 12, 31), 2: None}
    notes = spark.read.parquet(os.path.join(tmp_folder, "bronze/notes"))
    assert {r.id: r.txt for r in notes.collect()} == {1: "a;b\nc", 2: "n/a"}


def test_large_files_without_line_breaks_in_fields_are_split(spark, tmp_folder):
    path = write(tmp_folder, "t.csv", "id,txt\n" + "".join(f'{i},"say ""{i}"", ok"\n' for i in range(20_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = csv_scan(spark, path, dialect="rfc4180_lines")
        assert df.select(F.spark_partition_id()).distinct().count() > 1
        assert df.filter(F.col("txt") == F.format_string('say "%d", ok', "id")).count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_schema_ingest_quarantines_misfits(spark, tmp_folder):
    # Lines that break the declared schema, made up for the test.
    src = write(tmp_folder, "src/t.csv", 'id,ts,txt\n1,2026-01-01T00:00:00Z,"a\nb"\nx,2026-01-01T00:00:00Z,c\n2,never,d\n3\n4,,\n')
    out = ingest_with_schema(
        spark, src, os.path.join(tmp_folder, "b/t"), os.path.join(tmp_folder, "q/t"), spark.createDataFrame([], "id long, ts timestamp, txt string").schema
    ).first()
    assert (out.rows_valid, out.rows_rejected) == (2, 3)
    bad = spark.read.parquet(os.path.join(tmp_folder, "q/t"))
    assert sorted(r.line for r in bad.collect()) == ["2,never,d", "3", "x,2026-01-01T00:00:00Z,c"]
    good = {r.id: r.txt for r in spark.read.parquet(os.path.join(tmp_folder, "b/t")).collect()}
    assert good == {1: "a\nb", 4: None}


def test_silver_rebuilds_every_table(spark, tmp_folder):
    bronze = os.path.join(tmp_folder, "bronze")
    rows = [(1, 10, 100), (2, 10, 101), (3, 11, None), (4, None, 102), (5, 12, 103)]
    spark.createDataFrame(rows, "seq int, user_id int, movie_id int").write.parquet(os.path.join(bronze, "facts"))
    spark.createDataFrame([(1,), (1,)], "other int").write.parquet(os.path.join(bronze, "plain"))
    os.makedirs(os.path.join(bronze, "empty_one"))
    silver = os.path.join(tmp_folder, "silver")
    manifest = {r.table_name: (r.rows_in, r.rows_out) for r in refine_silver(spark, bronze, silver).collect()}
    assert manifest["plain"] == (2, 2)
    assert manifest["facts"][0] == 5 and manifest["facts"][1] <= 3
    assert "empty_one" not in manifest
    stamped = spark.read.parquet(os.path.join(silver, "facts"))
    assert stamped.select("processed_at").distinct().count() == 1
    inventory = {r.table_name: r.status for r in layer_inventory(spark, silver).collect()}
    assert inventory == {"facts": "read", "plain": "read"}
    assert layer_inventory(spark, os.path.join(tmp_folder, "missing")).count() == 0


def test_run_layers_end_to_end(spark, tmp_folder):
    src = os.path.join(tmp_folder, "src")
    write(src, "watch.csv", "seq,user_id,movie_id\n1,1,5\n2,1,6\n3,2,5\n4,,7\n")
    write(src, "test.csv", "device,minutes")
    manifest = run_layers(spark, src, os.path.join(tmp_folder, "out"))
    got = {(r.layer, r.table_name): (r.status, r.rows_in, r.rows_out) for r in manifest.collect()}
    assert got[("bronze", "watch")] == ("written", 4, 4)
    assert got[("bronze", "test")] == ("skipped", 0, 0)
    assert got[("silver", "watch")][0:2] == ("written", 4)
    assert ("silver", "test") not in got


def test_create_refuses_and_overwrite_replaces(spark, tmp_folder):
    path = os.path.join(tmp_folder, "t")
    assert parquet_create(spark.range(3), path).status == "written"
    assert parquet_create(spark.range(5).withColumn("x", F.lit(1)), path).status == "exists"
    assert spark.read.parquet(path).count() == 3
    assert parquet_overwrite(spark.range(5).withColumn("x", F.lit(1)), path).rows == 5
    assert spark.read.parquet(path).columns == ["id", "x"]


def test_partition_replacement_touches_only_dates_in_the_input(spark, tmp_folder):
    schema = (
        "watch_id long, user_id long, movie_id long, started_at timestamp, watch_minutes double, "
        "progress_pct double, completed boolean, device string, ingested_at timestamp"
    )
    day1, day2 = dt.datetime(2026, 3, 1, 12), dt.datetime(2026, 3, 2, 12)

    def event(i, when):
        return (i, 1, 2, when, 1.0, 1.0, True, "tv", when)

    target = os.path.join(tmp_folder, "by_date")
    write_events_by_date(spark.createDataFrame([event(1, day1), event(1, day1), event(2, day2), event(3, day2)], schema), target)
    assert {r.event_date.day: r.events for r in events_per_date(spark, target).collect()} == {1: 1, 2: 2}
    # A late batch for the second day replaces that day only; writing it twice changes nothing more.
    late = spark.createDataFrame([event(4, day2)], schema)
    write_events_by_date(late, target)
    write_events_by_date(late, target)
    assert {r.event_date.day: r.events for r in events_per_date(spark, target).collect()} == {1: 1, 2: 1}
    assert sorted(n for n in os.listdir(target) if not n.startswith((".", "_"))) == ["event_date=2026-03-01", "event_date=2026-03-02"]


def test_filled_values_leave_out_nulls_and_empty_texts(spark):
    df = spark.createDataFrame([(1, "", float("nan")), (2, None, None), (3, " ", 1.0)], "id int, txt string, x double")
    assert sorted(map(tuple, filled_value_report({"t": df}).collect())) == [
        ("t", "id", 1, "number", 3, 3), ("t", "txt", 2, "text", 3, 1), ("t", "x", 3, "number", 3, 2),
    ]


def test_silver_inside_bronze_is_refused(spark, tmp_folder):
    for bronze, silver in [("lake", "lake/"), ("lake", "lake/silver"), ("lake/bronze", "lake")]:
        with pytest.raises(ValueError):
            refine_silver(spark, f"{tmp_folder}/{bronze}", f"{tmp_folder}/{silver}")


def test_a_large_file_with_line_breaks_in_fields_is_read_by_many_tasks(spark, tmp_folder):
    words = ["plain", "two\nlines", 'a ""quoted"" word', "x,\r\ny\n\nz", "", "é\n" * 9]
    text = "id,text,n\n" + "".join(f'{i},"{words[i * i % 11 % 6]}",{i * 2}\n' for i in range(4000))
    path = write(tmp_folder, "t.csv", text)
    settings = {"spark.sql.files.maxPartitionBytes": "8000", "spark.sql.files.openCostInBytes": "0"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        cut = cut_large_files(spark, path, "rfc4180", whole_bytes=10_000)
        assert list(cut.values()) == [f"file:{path}"] and list(cut) != list(cut.values())
        found, whole = csv_reader(spark, dialect="rfc4180").csv(list(cut)), csv_scan(spark, path, dialect="rfc4180")
        assert len(found.inputFiles()) > 4 and found.schema == whole.schema
        assert sorted(found.collect()) == sorted(whole.collect()) and found.count() == 4000
        stray = write(tmp_folder, "stray.csv", text + '4000,5" pipe,1\n')  # read as before
        assert list(cut_large_files(spark, stray, "rfc4180", whole_bytes=10_000)) == [f"file:{stray}"]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


# Files made up for the test, some with quotes and line breaks in odd places.
PLAIN = "id,text\n" + "".join(f'{i},"say ""{i}"", ok"\n' if i % 2 else f"{i},\n" for i in range(3000))


@pytest.mark.parametrize(
    ("texts", "by_lines"),
    [
        ([PLAIN], True),
        ([PLAIN, "id,text\n", "", "id,text\n7,x\n\n"], True),
        ([PLAIN + 'x"\n'], False),
        ([PLAIN + '1,"two\nlines"\n'], False),
        ([PLAIN + '1",\n2",\n'], False),
        ([PLAIN + '1","two\nlines",x"\n'], False),
        ([PLAIN + "id,text\n"], False),
        ([PLAIN + "  \n"], False),
        ([PLAIN.replace("\n", "\r\n")], False),
        ([PLAIN, "text,id\nx,1\n"], False),
        ([PLAIN, 'id,text\n1,"two\nlines"\n'], False),
    ],
)
def test_large_files_whose_lines_are_records_are_read_as_they_are(spark, tmp_folder, monkeypatch, texts, by_lines):
    folder = os.path.join(tmp_folder, "t.csv")
    for i, text in enumerate(texts):
        write(tmp_folder, f"t.csv/{i}.csv", text)
    whole = csv_reader(spark, dialect="rfc4180").csv(folder)
    monkeypatch.setattr("tiered.sources.csv.WHOLE_BYTES", 10_000)
    found = csv_scan(spark, folder, dialect="rfc4180")
    assert (_option(found, "multiLine") == "false") == by_lines
    assert found.schema == whole.schema and sorted(found.collect(), key=repr) == sorted(whole.collect(), key=repr)


def _option(df, name):
    return df._jdf.queryExecution().analyzed().relation().options().get(name).get()


def test_tables_of_the_same_run_are_not_counted_again(spark, tmp_folder, monkeypatch):
    write(tmp_folder, "raw/old.csv", "user_id,v\n1,a\n1,b\n,c\n")
    run_layers(spark, f"{tmp_folder}/raw", tmp_folder)
    write(tmp_folder, "raw/new.csv", "user_id,v\n1,a\n2,b\n2,b\n,c\n")
    counted, real = [], type(spark.range(1)).count

    def count(df):
        counted.extend(name for name in ("old", "new") if any(f"/bronze/{name}/" in file for file in df.inputFiles()))
        return real(df)

    monkeypatch.setattr(type(spark.range(1)), "count", count)
    found = {(r.layer, r.table_name): (r.status, r.rows_in, r.rows_out) for r in run_layers(spark, f"{tmp_folder}/raw", tmp_folder).collect()}
    assert found == {
        ("bronze", "old"): ("exists", 3, 0), ("bronze", "new"): ("written", 4, 4),
        ("silver", "old"): ("written", 3, 1), ("silver", "new"): ("written", 4, 2),
    }
    assert sorted(counted) == ["new", "old"]
