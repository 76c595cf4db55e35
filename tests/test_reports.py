"""Each report compared with its SQL statement (run in DuckDB) on the sample tables and the odd-rows copy."""

import datetime as dt
import math
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck
from tests.helpers import bag
from tiered.plans import accounts, engagement, graphs, quality, recommendations, search, sketches
from tiered.functions.text import normalize_text
from tiered.plans.gold import GOLD_TABLES, build_gold
from tiered.plans.shared import distinct_plays
from tiered.plans.tables import load


TOP_TITLES_BY_COUNTRY_SQL = f"""
WITH u AS ({accounts.USERS_LATEST_PROFILE_SQL}),
p AS (SELECT DISTINCT watch_id, user_id, movie_id FROM watch_history WHERE user_id IS NOT NULL AND movie_id IS NOT NULL),
c AS (SELECT country, movie_id, count(*) AS plays FROM p JOIN u USING (user_id) WHERE country IS NOT NULL GROUP BY ALL)
SELECT country, row_number() OVER (PARTITION BY country ORDER BY plays DESC, movie_id) AS rank, movie_id, plays
FROM c QUALIFY rank <= 10
"""


def test_distinct_estimates_are_within_five_percent(spark, sf001):
    exact = dict(duck(sf001, "SELECT movie_id, count(DISTINCT user_id) FROM watch_history WHERE movie_id IS NOT NULL GROUP BY 1"))
    got = {r.movie_id: r.viewers_estimate for r in sketches.approx_distinct_viewers(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= (2 if v < 40 else 0.05 * v)
    daily = dict(duck(sf001, engagement.DAILY_ACTIVE_USERS_SQL))
    est = {r.event_date: r.active_users_estimate for r in sketches.approx_daily_active_users(spark, sf001).collect()}
    assert set(est) == set(daily)
    for k, v in daily.items():
        assert abs(est[k] - v) <= (2 if v < 40 else 0.05 * v)


def test_approx_quantiles_are_within_rank_error(spark, sf001):
    got = {r.device: r for r in engagement.approx_watch_minutes_quantiles(spark, sf001).collect()}
    exact = {r.device: r for r in engagement.watch_minutes_percentiles(spark, sf001).collect()}
    assert set(got) == set(exact)
    rows = duck(sf001, f"SELECT {engagement._DEVICE_SQL}, {engagement._VALID_SQL} FROM ({engagement._EVENTS_SQL})")
    for device, r in got.items():
        vals = sorted(m for d, m in rows if d == device and m is not None)
        n = len(vals)
        assert r.plays == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in vals if x < v) / n
            hi = sum(1 for x in vals if x <= v) / n
            assert lo - 0.01 <= p <= hi + 0.01


def test_pagerank_solves_the_fixed_point(spark, sf001):
    ranks = {r.movie_id: r.rank_score for r in graphs.title_pagerank(spark, sf001).collect()}
    edges = {(r.src, r.dst): r.w for r in graphs.co_watch_edges(spark, sf001).collect()}
    total_w = {}
    for (a, b), w in edges.items():
        total_w[a] = total_w.get(a, 0) + w
        total_w[b] = total_w.get(b, 0) + w
    n = len(ranks)
    assert math.isclose(sum(ranks.values()), 1.0, rel_tol=1e-9)
    inflow = dict.fromkeys(ranks, 0.0)
    for (a, b), w in edges.items():
        inflow[b] += ranks[a] * w / total_w[a]
        inflow[a] += ranks[b] * w / total_w[b]
    for node, r in ranks.items():
        assert math.isclose(r, 0.15 / n + 0.85 * inflow[node], rel_tol=1e-6)


def test_search_terms_merge_case_and_spacing(spark, sf001):
    counts = {r.term: r.searches for r in search.search_term_counts(spark, sf001).collect()}
    assert all(t == " ".join(t.split()) and t == t.casefold() and t for t in counts)
    total = sum(r[0] for r in duck(sf001, "SELECT count(DISTINCT search_id) FROM search_logs WHERE query_text IS NOT NULL AND trim(query_text) <> ''"))
    assert sum(counts.values()) <= total
    top = {r.rank: (r.term, r.searches) for r in search.zero_result_searches(spark, sf001).collect()}
    assert sorted(top) == list(range(1, len(top) + 1))
    assert all(top[i][1] >= top[i + 1][1] for i in range(1, len(top)))


def test_column_profile_estimates_are_close(spark, sf001):
    got = {(r.table_name, r.column_name): (r.nulls, r.distinct_estimate) for r in quality.approx_column_profiles(spark, sf001).collect()}
    for (table, column), (nulls, estimate) in got.items():
        exact_nulls, exact = duck(sf001, f"SELECT count(*) FILTER (WHERE {column} IS NULL), count(DISTINCT {column}) FROM {table}")[0]
        assert nulls == exact_nulls
        assert abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact), (table, column, estimate, exact)


def test_gold_build_writes_every_table(spark, sf001, tmp_folder):
    silver, gold = f"{tmp_folder}/silver", f"{tmp_folder}/gold"
    built = {r.table_name: r.rows for r in build_gold(spark, sf001, silver, gold).collect()}
    assert set(built) == set(GOLD_TABLES)
    for name, report in GOLD_TABLES.items():
        assert built[name] == report(spark, sf001).count() == spark.read.parquet(f"{gold}/{name}").count()


def test_gold_counts_redelivered_plays_once(spark, sf001, tmp_folder):
    at = dt.datetime(2026, 3, 1, 12)
    schemas = {name: df.schema for name, df in load(spark, sf001).items()}
    rows = {
        "watch_history": [(1, 7, 70, at, 10.0, 50.0, False, "tv", at)] * 3 + [(2, 7, 70, at, 5.0, 50.0, False, "tv", at)],
        "reviews": [(1, 70, 7, 4, "good", at, 0)] * 2 + [(2, 70, 8, 2, "bad", at, 0)],
    }
    for name, schema in schemas.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{tmp_folder}/raw/{name}.parquet")
    silver, gold = f"{tmp_folder}/silver", f"{tmp_folder}/gold"
    build_gold(spark, f"{tmp_folder}/raw", silver, gold)
    (title,) = spark.read.parquet(f"{gold}/user_title_watch_summary").collect()
    assert (title.user_id, title.movie_id, title.plays) == (7, 70, 2)
    (rating,) = spark.read.parquet(f"{gold}/title_rating_summary").collect()
    assert rating.avg_rating == 3.0
    plays = spark.read.parquet(f"{silver}/watch_history.parquet")
    assert plays.count() == 2 and distinct_plays(plays) is plays  # reports do not look for repeats again


def test_validation_stores_valid_and_quarantined_rows(spark, sf001, tmp_folder):
    counts = {r.outcome: r.rows for r in quality.split_watch_history(spark, sf001, f"{tmp_folder}/s", f"{tmp_folder}/q").collect()}
    raw = load(spark, sf001, ["watch_history"])["watch_history"]
    valid, broken = spark.read.parquet(f"{tmp_folder}/s/watch_history"), spark.read.parquet(f"{tmp_folder}/q/watch_history")
    assert counts == {"valid": valid.count(), "quarantined": broken.count()} and min(counts.values()) > 0
    assert valid.columns == raw.columns and broken.columns == [*raw.columns, "reasons"]
    assert raw.exceptAll(valid.unionByName(broken.drop("reasons"))).count() == 0 and sum(counts.values()) == raw.count()


def test_profile_stores_types_and_samples(spark, sf001, tmp_folder):
    quality.write_profile(spark, sf001, tmp_folder)
    types = spark.read.parquet(f"{tmp_folder}/columns")
    for name, df in load(spark, sf001).items():
        assert types.filter(F.col("table_name") == name).count() == len(df.columns)
        sample = spark.read.parquet(f"{tmp_folder}/samples/{name}")
        assert sample.count() == 10 and sample.columns == df.columns


def test_profile_merge_costs_what_its_batch_costs(spark, sf001, tmp_folder):
    users = load(spark, sf001, ["users"])["users"]
    few = users.filter(F.col("user_id").isNotNull()).select("user_id").distinct().orderBy("user_id").limit(100)
    accounts.upsert_profiles(spark, tmp_folder, users)
    written = accounts.upsert_profiles(spark, tmp_folder, users.join(few, "user_id"))
    assert spark.read.parquet(written).count() == 100
    want = bag(accounts.users_latest_profile(spark, sf001).collect())
    assert bag(accounts.read_current_profiles(spark, tmp_folder).collect()) == want
    assert len(accounts.compact_profiles(spark, tmp_folder)) == 2 and accounts.pending_merges(spark, tmp_folder) == 1
    assert bag(accounts.read_current_profiles(spark, tmp_folder).collect()) == want


def test_zero_result_terms_match_a_direct_count(spark, sf001):
    rows = duck(sf001, "SELECT DISTINCT search_id, query_text FROM search_logs WHERE results_count = 0 AND query_text IS NOT NULL")
    terms = Counter(term for _, text in rows if (term := normalize_text(text)))
    want = sorted(terms.items(), key=lambda item: (-item[1], item[0]))[:50]
    got = sorted(search.zero_result_searches(spark, sf001).collect())
    assert [(r.term, r.searches) for r in got] == want


def test_reports_stand_empty_tables(spark, sf001, tmp_folder):
    for name, table in load(spark, sf001).items():
        if name != "recommendation_logs":
            table.limit(0).write.parquet(f"{tmp_folder}/{name}.parquet")
    load(spark, sf001, ["recommendation_logs"])["recommendation_logs"].limit(5).write.parquet(f"{tmp_folder}/recommendation_logs.parquet")
    shares = {r.catalog_share for r in recommendations.recommendation_coverage(spark, tmp_folder).collect()}
    assert shares == {None}
    rates = quality.null_rates(spark, tmp_folder).collect()
    assert {r.null_share for r in rates if r.table_name == "users"} == {None}
    for report in (engagement.peak_concurrent_plays, search.search_term_corrections):
        assert report(spark, tmp_folder).count() == 0
