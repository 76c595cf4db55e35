import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from tiered.functions.text import normalize_text
from tiered.functions.time import hour_start, month_start, utc_date, utc_hour
from tiered.operators.graph import co_occurrence, connected_components, pagerank
from tiered.operators.quantiles import exact_percentiles
from tiered.operators.sessions import sessionize
from tiered.plans.sketches import heavy_hitters
from tiered.session import materialize, path_exists, remove_scratch

T0 = dt.datetime(2026, 1, 1)


def test_sessions_match_a_sequential_scan(spark):
    rnd = random.Random(7)
    rows = []
    for user in range(6):
        t = T0 + dt.timedelta(minutes=rnd.randint(0, 600))
        for _ in range(rnd.randint(1, 60) if user else 400):  # user 0 is a heavy account
            rows.append((user, t, rnd.choice([None, 5.0, 10.0])))
            t += dt.timedelta(minutes=rnd.choice([1, 10, 30, 31, 90, 60 * 24]))
    rows.append((1, T0 + dt.timedelta(days=3, minutes=30), 1.0))  # exactly on a gap boundary
    df = spark.createDataFrame(rows, "u int, ts timestamp, m double")
    got = sorted(tuple(r) for r in sessionize(df, ["u"], "ts", 30, [("m", F.col("m"))]).collect())

    expected = []
    by_user = defaultdict(list)
    for u, t, m in rows:
        by_user[u].append((t, m))
    for u, evs in by_user.items():
        evs.sort(key=lambda e: e[0])
        cur = None
        for t, m in evs:
            if cur is None or t - cur[2] > dt.timedelta(minutes=30):
                if cur:
                    expected.append(tuple(cur))
                cur = [u, t, t, 0, 0.0]
            cur[2] = t
            cur[3] += 1
            cur[4] += m or 0.0
        expected.append(tuple(cur))
    assert got == sorted(expected)


def test_exact_percentiles_match_nearest_rank(spark):
    rnd = random.Random(3)
    rows = [(g, round(rnd.expovariate(0.05), 2)) for g in "abc" for _ in range(rnd.randint(1, 700))]
    rows += [("d", 5.0)] * 50 + [("e", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.p50, r.p90, r.p99) for r in exact_percentiles(df, "g", "v", [0.5, 0.9, 0.99], ["p50", "p90", "p99"]).collect()}
    for g in "abcd":
        vals = sorted(v for k, v in rows if k == g)
        n = len(vals)
        want = tuple(vals[math.ceil(p * n) - 1] for p in (0.5, 0.9, 0.99))
        assert got[g] == (n, *want)
    assert "e" not in got


def test_co_occurrence_splits_heavy_entities_without_changing_counts(spark):
    rnd = random.Random(11)
    pairs = {(0, i) for i in range(120)}  # one entity holding every item
    pairs |= {(u, rnd.randint(0, 119)) for u in range(1, 80) for _ in range(6)}
    df = spark.createDataFrame(sorted(pairs), "e int, i int")
    got = {(r.item_a, r.item_b): r.n for r in co_occurrence(df, "e", "i", block_items=16).collect()}
    items = defaultdict(set)
    for e, i in pairs:
        items[e].add(i)
    want = Counter()
    for its in items.values():
        s = sorted(its)
        for x in range(len(s)):
            for y in range(x + 1, len(s)):
                want[(s[x], s[y])] += 1
    assert got == dict(want)


def test_pairs_of_the_heaviest_entities_are_counted_without_listing_them(spark):
    rnd = random.Random(12)
    held = {0: set(range(3000)), 1: set(range(0, 3000, 2)), 2: set(range(40))}  # 4.5 million pairs of the first alone
    held |= {e: set(rnd.sample(range(60), 5)) for e in range(3, 60)}
    df = spark.createDataFrame([(e, i) for e, items in held.items() for i in items], "e int, i int")
    for least in (1, 3, 12):
        some = df if least > 1 else df.filter("i < 60")
        rows = {(r.item_a, r.item_b): r.n for r in co_occurrence(some, "e", "i", least).collect()}
        want = Counter(pair for items in held.values() for pair in combinations(sorted(i for i in items if i < 60), 2))
        assert rows == {pair: n for pair, n in want.items() if n >= least}



def test_a_long_chain_is_one_component(spark):
    nodes = spark.range(300).withColumnRenamed("id", "node")
    edges = nodes.filter("node > 0").selectExpr("node AS src", "node - 1 AS dst")
    assert {r.component for r in connected_components(nodes, edges).collect()} == {0}


def test_components_match_union_find(spark):
    rnd = random.Random(2)
    edges = [(rnd.randint(0, 60), rnd.randint(0, 60)) for _ in range(40)]
    nodes = list(range(70))
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    want = {n: min(members[find(n)]) for n in nodes}
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node int"), spark.createDataFrame(edges, "src int, dst int")
    )
    assert {r.node: r.component for r in got.collect()} == want


def test_heavy_hitter_guarantees(spark):
    rnd = random.Random(9)
    terms = ["hot"] * 3000 + ["warm"] * 200 + ["cool"] * 40 + [f"t{rnd.randint(0, 5000)}" for _ in range(16760)]
    df = spark.createDataFrame([(t,) for t in terms], "term string").repartition(5)
    got = {r.term: r.searches_estimate for r in heavy_hitters(df, k=200, share=0.0075).collect()}
    total, exact = len(terms), Counter(terms)
    assert "hot" in got and "warm" in got
    for term, est in got.items():
        assert exact[term] >= 0.005 * total
        assert abs(est - exact[term]) <= 0.001 * total + total / 201


def test_calendar_helpers_ignore_the_session_time_zone(spark):
    df = spark.createDataFrame([("2026-03-31T23:30:00Z",)], "s string").select(F.col("s").cast("timestamp").alias("t"))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        row = df.select(utc_date("t"), utc_hour("t"), month_start("t"), hour_start("t").cast("long")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row[0] == dt.date(2026, 3, 31) and row[1] == 23 and row[2] == dt.date(2026, 3, 1)
    assert row[3] == int(dt.datetime(2026, 3, 31, 23, tzinfo=dt.timezone.utc).timestamp())


def test_text_normal_form():
    assert normalize_text("  ＨＥＬＬＯ\t  World ") == "hello world"
    assert normalize_text("Straße") == "strasse"
    assert normalize_text("café") != normalize_text("cafe")
    assert normalize_text(None) is None


def test_scratch_tables_are_removed_on_request(spark):
    stored = materialize(spark.range(3), "numbers")
    (path,) = {file.rsplit("/", 1)[0] for file in stored.inputFiles()}
    assert path_exists(spark, path)
    assert remove_scratch(spark) >= 1 and not path_exists(spark, path)
    assert remove_scratch(spark) == 0


def test_pagerank_settles_in_few_passes(spark):
    edges = [(0, i, i) for i in range(1, 8)] + [(8, 9, 2)]
    w = np.zeros((10, 10))
    for a, b, weight in edges:
        w[a, b] = w[b, a] = weight
    want = np.linalg.solve(np.eye(10) - 0.85 * w / w.sum(axis=0), np.full(10, 0.015))
    got = {r.node: r.rank for r in pagerank(spark.createDataFrame(edges, "src long, dst long, w long"), max_iterations=10).collect()}
    assert len(got) == 10 and max(abs(got[i] - want[i]) for i in range(10)) < 1e-11
