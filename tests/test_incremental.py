"""Loads of playback events carried through the layers, compared with full rebuilds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import bag
from tiered.functions.time import month_start
from tiered.plans import incremental
from tiered.plans.engagement import user_engagement_daily
from tiered.plans.incremental import load_reports, run_load, unfinished_loads
from tiered.session import list_entries
from tiered.sources.parquet import read_table

COLUMNS = ["user_id", "event_date", "plays", "minutes", "titles"]


def contents(spark, root):
    silver = spark.read.parquet(f"{root}/silver/watch_history").drop("load", "event_date")
    gold = spark.read.parquet(f"{root}/gold/user_engagement_daily").select(*COLUMNS)
    return bag(silver.collect()), bag(gold.collect())


def test_gold_equals_a_rebuild_after_each_load(spark, data_dir, tmp_folder):
    events = read_table(spark, f"{data_dir}/sf0.001", "watch_history")
    months = sorted(r[0] for r in events.select(month_start("ingested_at")).distinct().collect())
    for month in months:
        run_load(spark, tmp_folder, str(month), events.filter(month_start("ingested_at") == F.lit(month)))
        so_far = f"{tmp_folder}/so-far-{month}"
        events.filter(month_start("ingested_at") <= F.lit(month)).write.parquet(f"{so_far}/watch_history.parquet")
        assert contents(spark, tmp_folder)[1] == bag(user_engagement_daily(spark, so_far).select(*COLUMNS).collect())
    bronze = spark.read.parquet(f"{tmp_folder}/bronze/watch_history").drop("load")
    assert bag(bronze.collect()) == bag(events.collect())

    before, reports = contents(spark, tmp_folder), bag(load_reports(spark, tmp_folder).collect())
    run_load(spark, tmp_folder, str(months[0]), events.filter(month_start("ingested_at") == F.lit(months[0])))
    assert contents(spark, tmp_folder) == before and bag(load_reports(spark, tmp_folder).collect()) == reports


T0 = dt.datetime(2026, 3, 1, 23, 0)
SCHEMA = "watch_id long, user_id long, movie_id long, started_at timestamp, watch_minutes double, ingested_at timestamp"


def plays(spark, *rows):
    hour = dt.timedelta(hours=1)
    return spark.createDataFrame([(i, user, 5, T0 + h * hour, minutes, T0) for i, user, h, minutes in rows], SCHEMA)


def test_only_touched_days_are_rewritten_and_a_stopped_load_is_finished(spark, tmp_folder, monkeypatch):
    run_load(spark, tmp_folder, "007", plays(spark, (1, 1, 0, 10.0), (1, 1, 0, 10.0), (2, 2, 2, 5.0), (3, None, 2, 5.0)))
    gold = f"{tmp_folder}/gold/user_engagement_daily"
    files = {day: list_entries(spark, f"{gold}/event_date={day}") for day in ("2026-03-01", "2026-03-02")}

    def stop(*_):
        raise InterruptedError

    second = plays(spark, (2, 2, 2, 5.0), (4, 1, 3, 1.0))
    with monkeypatch.context() as m:
        m.setattr(incremental, "engagement_per_day", stop)
        with pytest.raises(InterruptedError):
            run_load(spark, tmp_folder, "008", second)
    assert unfinished_loads(spark, tmp_folder) == ["008"]
    with pytest.raises(RuntimeError, match="008"):
        run_load(spark, tmp_folder, "009", second)
    report = run_load(spark, tmp_folder, "008").collect()
    assert [tuple(r) for r in report] == [("008", dt.date(2026, 3, 2), 1, 2, 6.0)]
    assert list_entries(spark, f"{gold}/event_date=2026-03-01") == files["2026-03-01"]
    assert list_entries(spark, f"{gold}/event_date=2026-03-02") != files["2026-03-02"]
    assert spark.read.parquet(f"{tmp_folder}/silver/watch_history").count() == 4
    assert run_load(spark, tmp_folder, "010", plays(spark)).count() == 0
