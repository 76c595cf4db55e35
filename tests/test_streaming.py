"""Streaming jobs on small landing folders the tests build, including a stop and restart."""

import datetime as dt
import os

from tiered.operators.sessions import stitch_sessions
from tiered.plans.accounts import read_current_profiles
from tiered.streaming import events, searches

EVENT_SCHEMA = (
    "watch_id long, user_id long, movie_id long, started_at timestamp, watch_minutes double, "
    "progress_pct double, completed boolean, device string, ingested_at timestamp"
)
T0 = dt.datetime(2026, 3, 1, 10, 0)


def _event(i, user, movie, start_min, minutes, arrive_min):
    return (i, user, movie, T0 + dt.timedelta(minutes=start_min), minutes, 50.0, False, "tv", T0 + dt.timedelta(minutes=arrive_min))


def land(spark, folder, name, rows, schema, order):
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    part = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
    target = os.path.join(folder, "landing", f"{name}.parquet")
    os.makedirs(os.path.dirname(target), exist_ok=True)
    os.rename(os.path.join(path, part), target)
    os.utime(target, (1_700_000_000 + order, 1_700_000_000 + order))


def test_dedup_and_hourly_counts_survive_a_restart(spark, tmp_folder):
    schema = spark.createDataFrame([], EVENT_SCHEMA).schema
    first = [_event(1, 7, 100, 0, 10.0, 5), _event(1, 7, 100, 0, 10.0, 5), _event(2, 8, 100, 20, -1.0, 25), _event(3, 7, 101, 70, None, 75),
             _event(6, 10, 102, 0, 1.0, 1), _event(7, 10, 102, 50, 1.0, 51)]
    # After the restart: a late event for the first hour, a second delivery of event 3, and a late
    # event of user 10 that joins that user's two sessions into one.
    second = [_event(4, 9, 100, 30, 5.0, 600), _event(3, 7, 101, 70, None, 75), _event(5, 8, 100, 65, 2.0, 610),
              _event(8, 10, 102, 25, 1.0, 620)]
    landing = os.path.join(tmp_folder, "landing")

    def run():
        events.dedup_events(spark, landing, schema, f"{tmp_folder}/silver", f"{tmp_folder}/ck-dedup")
        events.title_minutes_hourly(spark, f"{tmp_folder}/silver", schema, f"{tmp_folder}/hourly", f"{tmp_folder}/ck-hourly")
        events.user_sessions(spark, f"{tmp_folder}/silver", schema, f"{tmp_folder}/sessions", f"{tmp_folder}/ck-sessions")

    land(spark, tmp_folder, "a", first, EVENT_SCHEMA, 1)
    run()
    land(spark, tmp_folder, "b", second, EVENT_SCHEMA, 2)
    run()
    run()  # nothing new: a rerun changes nothing
    silver = spark.read.parquet(f"{tmp_folder}/silver")
    assert sorted(r.watch_id for r in silver.collect()) == [1, 2, 3, 4, 5, 6, 7, 8]
    hourly = {(r.movie_id, r.window_start.hour): (r.plays, r.minutes) for r in events.title_minutes_current(spark, f"{tmp_folder}/hourly").collect()}
    assert hourly == {(100, 10): (3, 15.0), (101, 11): (1, 0.0), (100, 11): (1, 2.0), (102, 10): (3, 3.0)}
    sessions = sorted(tuple(r) for r in events.user_sessions_current(spark, f"{tmp_folder}/sessions").select(
        "user_id", "session_start", "session_end", "plays", "minutes").collect())
    assert sessions == [
        (7, T0, T0, 1, 10.0),
        (7, T0 + dt.timedelta(minutes=70), T0 + dt.timedelta(minutes=70), 1, 0.0),
        (8, T0 + dt.timedelta(minutes=20), T0 + dt.timedelta(minutes=20), 1, 0.0),
        (8, T0 + dt.timedelta(minutes=65), T0 + dt.timedelta(minutes=65), 1, 2.0),
        (9, T0 + dt.timedelta(minutes=30), T0 + dt.timedelta(minutes=30), 1, 5.0),
        (10, T0, T0 + dt.timedelta(minutes=50), 3, 3.0),
    ]


def test_plays_are_summed_by_hour_before_those_of_a_viewer_meet(spark, tmp_folder, monkeypatch):
    schema, landing, met = spark.createDataFrame([], EVENT_SCHEMA).schema, os.path.join(tmp_folder, "landing"), []

    def stitch(local, *args):
        met.append(local.count())
        return stitch_sessions(local, *args)

    monkeypatch.setattr(events, "stitch_sessions", stitch)
    plays = [_event(i, 7, 100, i % 120, 1.0, i) for i in range(600)]
    # The second file has a play between two sessions, one that starts a session and one of another viewer.
    later = [_event(600, 7, 100, 140, 1.0, 700), _event(601, 7, 100, 400, 1.0, 700), _event(602, 8, 100, 5, 1.0, 700)]
    for order, rows in enumerate([[*plays, _event(603, 7, 100, 165, 2.0, 170)], later]):
        land(spark, tmp_folder, f"file-{order}", rows, EVENT_SCHEMA, order)
        events.user_sessions(spark, landing, schema, f"{tmp_folder}/sessions", f"{tmp_folder}/checkpoint")
    assert met == [3, 5]
    current = events.user_sessions_current(spark, f"{tmp_folder}/sessions")
    at = [T0 + dt.timedelta(minutes=m) for m in (0, 165, 400, 5)]
    assert sorted(map(tuple, current.collect())) == [(7, at[0], at[1], 602, 603.0), (7, at[2], at[2], 1, 1.0), (8, at[3], at[3], 1, 1.0)]
    assert "Join" not in current._jdf.queryExecution().executedPlan().toString()


def test_a_file_landing_days_late_adds_its_new_events_once(spark, tmp_folder):
    schema, landing, day = spark.createDataFrame([], EVENT_SCHEMA).schema, os.path.join(tmp_folder, "landing"), 24 * 60

    def run():
        events.dedup_events(spark, landing, schema, f"{tmp_folder}/silver", f"{tmp_folder}/ck", max_files_per_trigger=1)
        events.title_minutes_hourly(spark, f"{tmp_folder}/silver", schema, f"{tmp_folder}/hourly", f"{tmp_folder}/ck-hourly")
        ids = sorted(r.watch_id for r in spark.read.parquet(f"{tmp_folder}/silver").collect())
        return ids, sum(r.plays for r in events.title_minutes_current(spark, f"{tmp_folder}/hourly").collect())

    land(spark, tmp_folder, "a", [_event(1, 7, 100, 0, 1.0, 5), _event(2, 7, 100, 9, 1.0, 9)], EVENT_SCHEMA, 1)
    land(spark, tmp_folder, "b", [_event(3, 7, 100, 9 * day, 1.0, 9 * day)], EVENT_SCHEMA, 2)
    assert run() == ([1, 2, 3], 3)
    # Nine days behind the newest arrival: a copy, two new events, one of them twice, and a current event.
    late = [_event(2, 7, 100, 9, 1.0, 9), _event(4, 8, 100, 3, 1.0, 7), _event(5, 8, 100, 4, 1.0, 9), _event(5, 8, 100, 4, 1.0, 9)]
    land(spark, tmp_folder, "c", [*late, _event(6, 7, 100, 9 * day, 1.0, 9 * day + 1)], EVENT_SCHEMA, 3)
    land(spark, tmp_folder, "d", late, EVENT_SCHEMA, 4)
    assert run() == ([1, 2, 3, 4, 5, 6], 6)
    assert run() == ([1, 2, 3, 4, 5, 6], 6)


def test_stream_ingest_appends_each_file_once(spark, tmp_folder):
    schema = spark.createDataFrame([], EVENT_SCHEMA).schema
    rows = [_event(i, 1, 2, i, 1.0, i + 1) for i in range(6)]
    land(spark, tmp_folder, "a", rows[:3], EVENT_SCHEMA, 1)
    events.ingest_events(spark, os.path.join(tmp_folder, "landing"), schema, f"{tmp_folder}/bronze", f"{tmp_folder}/ck")
    land(spark, tmp_folder, "b", rows[3:] + rows[3:4], EVENT_SCHEMA, 2)
    events.ingest_events(spark, os.path.join(tmp_folder, "landing"), schema, f"{tmp_folder}/bronze", f"{tmp_folder}/ck")
    events.ingest_events(spark, os.path.join(tmp_folder, "landing"), schema, f"{tmp_folder}/bronze", f"{tmp_folder}/ck")
    bronze = spark.read.parquet(f"{tmp_folder}/bronze")
    assert sorted(r.watch_id for r in bronze.collect()) == [0, 1, 2, 3, 3, 4, 5]
    assert bronze.select("ingest_date").distinct().first()[0] == dt.date(2026, 3, 1)


def test_profile_upsert_keeps_the_newest_version(spark, tmp_folder):
    schema = ("user_id long, display_name string, email string, country string, age int, subscription_plan string, "
              "signup_date date, is_active boolean, updated_at timestamp")
    d = dt.date(2025, 1, 1)
    first = [(1, "a", "a@x.test", " us", 30, "Basic ", d, True, T0), (2, "b", "b@x.test", "FR", 40, "premium", d, True, T0)]
    # The second file carries a newer version of user 1 and an older, late version of user 2.
    second = [(1, "a", "a@x.test", "IN", 30, "standard", d, False, T0 + dt.timedelta(days=1)),
              (2, "b", "b@x.test", "DE", 40, "basic", d, True, T0 - dt.timedelta(days=1)), (None, "z", None, None, None, None, d, None, T0)]
    land(spark, tmp_folder, "a", first, schema, 1)
    searches.users_upsert(spark, f"{tmp_folder}/landing", spark.createDataFrame([], schema).schema, f"{tmp_folder}/t", f"{tmp_folder}/ck")
    land(spark, tmp_folder, "b", second, schema, 2)
    searches.users_upsert(spark, f"{tmp_folder}/landing", spark.createDataFrame([], schema).schema, f"{tmp_folder}/t", f"{tmp_folder}/ck")
    current = {r.user_id: (r.country, r.subscription_plan, r.is_active) for r in read_current_profiles(spark, f"{tmp_folder}/t").collect()}
    assert current == {1: ("IN", "standard", False), 2: ("FR", "premium", True)}


def test_trending_windows_slide_every_quarter_hour(spark, tmp_folder):
    schema = "search_id long, user_id long, query_text string, searched_at timestamp, results_count int, clicked_movie_id long, device string"
    rows = [(1, 1, "Star  Wars", T0 + dt.timedelta(minutes=20), 3, None, "tv"), (1, 1, "Star  Wars", T0 + dt.timedelta(minutes=20), 3, None, "tv"),
            (2, 2, " star wars ", T0 + dt.timedelta(minutes=50), 3, None, "tv"), (3, None, "", T0, 0, None, "tv")]
    land(spark, tmp_folder, "a", rows, schema, 1)
    sch = spark.createDataFrame([], schema).schema
    searches.dedup_stream(spark, f"{tmp_folder}/landing", sch, f"{tmp_folder}/silver", f"{tmp_folder}/ck1", ["search_id"], "searched_at")
    searches.search_trending(spark, f"{tmp_folder}/silver", sch, f"{tmp_folder}/trend", f"{tmp_folder}/ck2")
    got = {(r.window_start - T0, r.term): r.searches for r in searches.search_trending_current(spark, f"{tmp_folder}/trend").collect()}
    m = dt.timedelta(minutes=1)
    # 10:20 lies in the windows starting 9:30 to 10:15; 10:50 in those starting 10:00 to 10:45.
    assert got == {(-30 * m, "star wars"): 1, (-15 * m, "star wars"): 1, (0 * m, "star wars"): 2,
                   (15 * m, "star wars"): 2, (30 * m, "star wars"): 1, (45 * m, "star wars"): 1}


def test_watermark_report_counts_what_it_drops(spark, tmp_folder):
    schema = spark.createDataFrame([], EVENT_SCHEMA).schema
    # Three batches; the third carries a play from long before the watermark the earlier batches set
    # (late rows are judged against the watermark of the batch before, so the drop needs a third batch).
    land(spark, tmp_folder, "a", [_event(1, 1, 100, 0, 1.0, 1), _event(2, 1, 100, 240, 1.0, 241)], EVENT_SCHEMA, 1)
    land(spark, tmp_folder, "b", [_event(4, 2, 100, 600, 1.0, 601)], EVENT_SCHEMA, 2)
    land(spark, tmp_folder, "c", [_event(3, 2, 100, 60, 1.0, 700)], EVENT_SCHEMA, 3)
    row = events.late_events_report(
        spark, os.path.join(tmp_folder, "landing"), schema, f"{tmp_folder}/hourly", f"{tmp_folder}/ck", max_files_per_trigger=1
    ).first()
    assert row.events_read == 4
    assert row.dropped_late == 1
    assert row.plays_counted + row.dropped_late <= 4


def test_watermark_report_covers_all_batches_and_runs(spark, tmp_folder):
    schema = spark.createDataFrame([], EVENT_SCHEMA).schema
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "3")

    def report():
        found = events.late_events_report(
            spark, os.path.join(tmp_folder, "landing"), schema, f"{tmp_folder}/hourly", f"{tmp_folder}/ck", max_files_per_trigger=1
        ).first()
        return found.events_read, found.plays_counted, found.windows_emitted, found.dropped_late

    try:
        for i in range(8):
            land(spark, tmp_folder, f"f{i}", [_event(i, 1, 100, 120 * i, 1.0, 120 * i)], EVENT_SCHEMA, i)
        assert report() == (8, 7, 7, 0)
        # After a restart: a play of the first hour, too late, and one that closes the last window.
        land(spark, tmp_folder, "late", [_event(20, 1, 100, 5, 1.0, 900)], EVENT_SCHEMA, 8)
        land(spark, tmp_folder, "next", [_event(21, 1, 100, 1200, 1.0, 1200)], EVENT_SCHEMA, 9)
        assert report() == (10, 8, 8, 1)
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
