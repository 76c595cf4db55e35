"""Data-set reports and per-table cleaning jobs over the raw exports.

Each job takes the session and the folder holding the exports and returns a
DataFrame; the ``*_SQL`` constants state the same results in SQL over views
named after the tables, and the tests compare the two.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiered.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, utc_date
from tiered.operators import cleaning, profiling
from tiered.plans.bronze import run_concurrently
from tiered.plans.tables import DOMAIN_TABLES, load
from tiered.session import materialize, scratch_path
from tiered.sinks.parquet import parquet_overwrite
from tiered.sources.parquet import read_table

# Columns of the six exports, used to state the profile reports in SQL.
TABLE_COLUMNS = {
    "users": ["user_id", "display_name", "email", "country", "age", "subscription_plan", "signup_date", "is_active", "updated_at"],
    "movies": ["movie_id", "title", "genres", "release_year", "duration_minutes", "language", "maturity_rating", "added_at"],
    "watch_history": [
        "watch_id", "user_id", "movie_id", "started_at", "watch_minutes", "progress_pct", "completed", "device", "ingested_at",
    ],
    "reviews": ["review_id", "movie_id", "user_id", "rating", "review_text", "created_at", "helpful_votes"],
    "recommendation_logs": ["request_id", "user_id", "movie_id", "position", "score", "algorithm", "served_at", "clicked"],
    "search_logs": ["search_id", "user_id", "query_text", "searched_at", "results_count", "clicked_movie_id", "device"],
}
FLOAT_COLUMNS = {("watch_history", "watch_minutes"), ("watch_history", "progress_pct"), ("recommendation_logs", "score")}


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact row count of each export."""
    return profiling.row_count(load(spark, root))


ROW_COUNT_SQL = "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in DOMAIN_TABLES)


def table_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Rows and top-level columns of each export."""
    return profiling.table_shape(load(spark, root))


TABLE_SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, CAST({len(c)} AS INTEGER) AS columns FROM {t}" for t, c in TABLE_COLUMNS.items()
)


def first_column_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per export: its first column and how many rows repeat an earlier value of it."""
    return profiling.duplicate_key_count(load(spark, root))


DUPLICATE_KEY_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c[0]}' AS first_column, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {c[0]} FROM {t})) AS repeats FROM {t}"
    for t, c in TABLE_COLUMNS.items()
)


def write_profile(spark: SparkSession, root: str, target: str) -> None:
    """Store the data set's profile: tables ``summary``, ``columns`` (every column's type) and ``samples/<table>`` (ten rows)."""
    profile = profiling.dataset_profile(load(spark, root))
    parts = {"summary": profile.summary, "columns": profile.columns}
    parts |= {f"samples/{name}": sample for name, sample in profile.samples.items()}
    run_concurrently(lambda part: parquet_overwrite(part[1], f"{target.rstrip('/')}/{part[0]}"), list(parts.items()), 4)


def profile_summary(spark: SparkSession, root: str) -> DataFrame:
    """Shape and first-column repeats per export, from a stored profile of the whole data set."""
    target = scratch_path(spark, "profile")
    write_profile(spark, root, target)
    return spark.read.parquet(f"{target}/summary")


DATASET_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, CAST({len(c)} AS INTEGER) AS column_count, "
    f"'{c[0]}' AS first_column, count(*) - (SELECT count(*) FROM (SELECT DISTINCT {c[0]} FROM {t})) AS first_column_repeats "
    f"FROM {t}"
    for t, c in TABLE_COLUMNS.items()
)


def null_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per export and column: rows, nulls, NaNs and the null share."""
    return profiling.null_rate_profile(load(spark, root))


NULL_RATE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    + (f"count(*) FILTER (WHERE isnan({c})) AS nans, " if (t, c) in FLOAT_COLUMNS else "CAST(0 AS BIGINT) AS nans, ")
    + f"count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_share FROM {t}"
    for t, cols in TABLE_COLUMNS.items()
    for c in cols
)


def approx_column_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Per export and column: exact nulls and a HyperLogLog estimate of distinct values."""
    return profiling.approx_column_profile(load(spark, root))


def sample_watch_history(spark: SparkSession, root: str) -> DataFrame:
    """Ten playback rows in the seeded order of ``md5('42:' || watch_id)``, then ``watch_id``."""
    return profiling.sample_rows(read_table(spark, root, "watch_history"), n=10, seed=42, id_cols=["watch_id"])


SAMPLE_ROWS_SQL = """
SELECT * FROM watch_history
ORDER BY md5('42:' || CAST(watch_id AS VARCHAR)), watch_id
LIMIT 10
"""


def deduplicate_users(spark: SparkSession, root: str) -> DataFrame:
    """One users row per ``user_id`` value, null ids forming one group."""
    return cleaning.deduplicate(read_table(spark, root, "users"), ["user_id"])


def drop_null_watch_keys(spark: SparkSession, root: str) -> DataFrame:
    """Playback rows without any of ``user_id`` and ``movie_id`` removed."""
    return cleaning.drop_null_keys(read_table(spark, root, "watch_history"), ["user_id", "movie_id"], how="all")


DROP_NULL_KEYS_SQL = "SELECT * FROM watch_history WHERE user_id IS NOT NULL OR movie_id IS NOT NULL"


def clean_review_keys(spark: SparkSession, root: str) -> DataFrame:
    """The silver key cleaning applied to reviews (``movie_id`` first, then ``user_id``)."""
    return cleaning.clean_keys(read_table(spark, root, "reviews"))


# The instant the stamp example pins: 2026-07-01 00:00:00 UTC.
PINNED_INSTANT = "2026-07-01T00:00:00Z"


def stamp_users(spark: SparkSession, root: str) -> DataFrame:
    """Users with ``processed_at`` pinned to one instant."""
    return cleaning.stamp_processed_at(read_table(spark, root, "users"), at=PINNED_INSTANT)


STAMP_PROCESSED_AT_SQL = "SELECT *, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS processed_at FROM users"


def scan_watch_history(spark: SparkSession, root: str) -> DataFrame:
    """Size and event-time range of the stored playback table."""
    return read_table(spark, root, "watch_history").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("watch_id").alias("distinct_watch_ids"),
        F.min("started_at").alias("first_started_at"),
        F.max("started_at").alias("last_started_at"),
    )


PARQUET_SCAN_SQL = """
SELECT count(*) AS rows, count(DISTINCT watch_id) AS distinct_watch_ids,
       min(started_at) AS first_started_at, max(started_at) AS last_started_at
FROM watch_history
"""


def key_cleaning_loss(spark: SparkSession, root: str) -> DataFrame:
    """Per export: rows in, rows after cleaning on the key tuple, rows after sequential cleaning."""
    frames = []
    for name, df in load(spark, root).items():
        keys = cleaning.key_columns(df)
        if keys:
            composite = cleaning.drop_null_keys(df, keys, how="any").select(*keys).distinct()
        else:
            composite = df
        sequential = cleaning.clean_keys(df, keys)
        # One plan: tag each input's rows and count the tags, without joining the three counts.
        tagged = (
            df.select(F.lit(0).alias("m"))
            .unionAll(composite.select(F.lit(1).alias("m")))
            .unionAll(sequential.select(F.lit(2).alias("m")))
        )
        frames.append(
            tagged.agg(
                F.count_if(F.col("m") == 0).alias("rows_in"),
                F.count_if(F.col("m") == 1).alias("rows_composite"),
                F.count_if(F.col("m") == 2).alias("rows_sequential"),
            ).select(F.lit(name).alias("table_name"), "rows_in", "rows_composite", "rows_sequential")
        )
    return profiling._union(frames)


# Fact tables and their references: (table, column, referenced table, referenced column).
REFERENCES = [
    ("watch_history", "user_id", "users", "user_id"),
    ("watch_history", "movie_id", "movies", "movie_id"),
    ("reviews", "user_id", "users", "user_id"),
    ("reviews", "movie_id", "movies", "movie_id"),
    ("recommendation_logs", "user_id", "users", "user_id"),
    ("recommendation_logs", "movie_id", "movies", "movie_id"),
    ("search_logs", "user_id", "users", "user_id"),
    ("search_logs", "clicked_movie_id", "movies", "movie_id"),
]


def orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per fact table and reference column: rows and distinct values that point at nothing.

    Each reference column is counted per value first (a partial aggregate, so a
    hot value costs one row per task), and only those value counts are joined
    against the referenced keys.
    """
    tables = load(spark, root)
    frames = []
    for table, column, target, target_column in REFERENCES:
        present = tables[table].filter(F.col(column).isNotNull())
        values = present.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        known = tables[target].select(F.col(target_column).alias("value")).filter(F.col("value").isNotNull()).distinct()
        orphans = values.join(known, "value", "left_anti")
        frames.append(
            orphans.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                F.count(F.lit(1)).alias("orphan_values"),
            ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "orphan_rows", "orphan_values")
        )
    return profiling._union(frames)


ORPHAN_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) AS BIGINT) AS orphan_rows, count(DISTINCT {c}) AS orphan_values "
    f"FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {tc} FROM {tt} WHERE {tc} IS NOT NULL)"
    for t, c, tt, tc in REFERENCES
)

# Delay buckets of arrival after the event, lower bound inclusive, in order.
DELAY_BUCKETS = ["negative", "under_1h", "1h_to_1d", "1d_to_7d", "7d_plus"]


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Distinct playback events per bucket of ``ingested_at - started_at``; empty buckets show 0."""
    events = read_table(spark, root, "watch_history").select("watch_id", "started_at", "ingested_at").dropDuplicates(["watch_id"])
    delay = F.unix_micros("ingested_at") - F.unix_micros("started_at")
    bucket = (
        F.when(delay < 0, "negative")
        .when(delay < MICROS_PER_HOUR, "under_1h")
        .when(delay < MICROS_PER_DAY, "1h_to_1d")
        .when(delay < 7 * MICROS_PER_DAY, "1d_to_7d")
        .otherwise("7d_plus")
    )
    counts = events.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("events"))
    all_buckets = spark.createDataFrame([(b,) for b in DELAY_BUCKETS], "bucket string")
    return all_buckets.join(counts, "bucket", "left").select("bucket", F.coalesce("events", F.lit(0)).cast("bigint").alias("events"))


LATE_ARRIVAL_REPORT_SQL = """
WITH events AS (SELECT DISTINCT watch_id, started_at, ingested_at FROM watch_history),
d AS (SELECT epoch_us(ingested_at) - epoch_us(started_at) AS delay FROM events),
b AS (
  SELECT CASE WHEN delay < 0 THEN 'negative'
              WHEN delay < 3600000000 THEN 'under_1h'
              WHEN delay < 86400000000 THEN '1h_to_1d'
              WHEN delay < 604800000000 THEN '1d_to_7d'
              ELSE '7d_plus' END AS bucket
  FROM d)
SELECT k.bucket, CAST(count(b.bucket) AS BIGINT) AS events
FROM (VALUES ('negative'), ('under_1h'), ('1h_to_1d'), ('1d_to_7d'), ('7d_plus')) AS k(bucket)
LEFT JOIN b ON b.bucket = k.bucket
GROUP BY k.bucket
"""

# Playback validation rules, checked per row, in the order reasons are sorted.
MAX_PLAY_MINUTES = 1440


def _unknown_keys(fact: DataFrame, known: DataFrame, key: str, flag: str) -> DataFrame:
    """The distinct non-null ``key`` values of ``fact`` that no row of ``known`` holds, with a true ``flag``.

    They are stored, so Spark knows their size when it joins them: a few are
    broadcast, many are shuffled.
    """
    keys = fact.select(key).filter(F.col(key).isNotNull()).distinct()
    return materialize(keys.join(known.select(key), key, "left_anti").withColumn(flag, F.lit(True)), flag)


def validate_watch_history(spark: SparkSession, root: str) -> DataFrame:
    """Every playback row with its broken rules (``reasons``, sorted); valid rows have none."""
    plays = read_table(spark, root, "watch_history")
    flagged = plays
    for key, table, flag in [("user_id", "users", "unknown_user"), ("movie_id", "movies", "unknown_movie")]:
        flagged = flagged.join(_unknown_keys(plays, read_table(spark, root, table), key, flag), key, "left")
    minutes = F.col("watch_minutes")
    rules = [
        ("arrived_before_start", F.col("ingested_at") < F.col("started_at")),
        ("bad_minutes", minutes.isNull() | F.isnan(minutes) | (minutes < 0) | (minutes > MAX_PLAY_MINUTES)),
        ("null_movie", F.col("movie_id").isNull()),
        ("null_user", F.col("user_id").isNull()),
        ("unknown_movie", F.col("unknown_movie")),
        ("unknown_user", F.col("unknown_user")),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    return flagged.select(*plays.columns, reasons.alias("reasons"))


def split_watch_history(spark: SparkSession, root: str, silver_dir: str, quarantine_dir: str) -> DataFrame:
    """Write valid playback rows to silver and the others, with their ``reasons``, to quarantine.

    The tables are ``<silver_dir>/watch_history`` and ``<quarantine_dir>/watch_history``.
    Returns ``outcome, rows``: how many rows are valid and how many quarantined.
    """
    checked = validate_watch_history(spark, root)
    valid = parquet_overwrite(checked.filter(F.size("reasons") == 0).drop("reasons"), f"{silver_dir.rstrip('/')}/watch_history")
    broken = parquet_overwrite(checked.filter(F.size("reasons") > 0), f"{quarantine_dir.rstrip('/')}/watch_history")
    return spark.createDataFrame([("valid", valid.rows), ("quarantined", broken.rows)], "outcome string, rows bigint")


def quarantined_watch_rows(spark: SparkSession, root: str) -> DataFrame:
    """``watch_id, reasons`` of the quarantine table after validating the playback events; repeats are kept."""
    target = scratch_path(spark, "validated-plays")
    split_watch_history(spark, root, f"{target}/silver", f"{target}/quarantine")
    return spark.read.parquet(f"{target}/quarantine/watch_history").select("watch_id", "reasons")


WATCH_HISTORY_VALIDATE_QUARANTINE_SQL = """
WITH u AS (SELECT DISTINCT user_id FROM users WHERE user_id IS NOT NULL),
m AS (SELECT DISTINCT movie_id FROM movies WHERE movie_id IS NOT NULL),
r AS (
  SELECT w.watch_id,
         list_filter([
           CASE WHEN w.ingested_at < w.started_at THEN 'arrived_before_start' END,
           CASE WHEN w.watch_minutes IS NULL OR isnan(w.watch_minutes) OR w.watch_minutes < 0
                     OR w.watch_minutes > 1440 THEN 'bad_minutes' END,
           CASE WHEN w.movie_id IS NULL THEN 'null_movie' END,
           CASE WHEN w.user_id IS NULL THEN 'null_user' END,
           CASE WHEN w.movie_id IS NOT NULL AND m.movie_id IS NULL THEN 'unknown_movie' END,
           CASE WHEN w.user_id IS NOT NULL AND u.user_id IS NULL THEN 'unknown_user' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM watch_history w
  LEFT JOIN u ON w.user_id = u.user_id
  LEFT JOIN m ON w.movie_id = m.movie_id)
SELECT watch_id, reasons FROM r WHERE len(reasons) > 0
"""


#: The time by which each activity feed's rows are dated.
FEED_TIMES = {"watch_history": "ingested_at", "reviews": "created_at", "recommendation_logs": "served_at", "search_logs": "searched_at"}


def feed_volume_alerts(
    spark: SparkSession, root: str, first: str = "2026-01-29", last: str = "2026-06-30", trailing_days: int = 28
) -> DataFrame:
    """Each feed's rows per UTC day against the mean of the ``trailing_days`` days before.

    Fewer than half as many are 'low', more than twice as many 'high', else 'none'.
    Days without rows count as 0, and repeated rows all count.
    """
    begin = F.date_sub(F.lit(first).cast("date"), trailing_days)
    days = F.explode(F.sequence(begin, F.lit(last).cast("date"))).alias("feed_date")
    feeds = []
    for name, time in FEED_TIMES.items():
        landed = read_table(spark, root, name).groupBy(utc_date(time).alias("feed_date")).agg(F.count(F.lit(1)).alias("landed"))
        calendar = spark.range(1).select(F.lit(name).alias("table_name"), days)
        feeds.append(calendar.join(landed, "feed_date", "left"))
    # A row for each feed and day: a feed's days fit into one task.
    before = Window.partitionBy("table_name").orderBy("feed_date").rowsBetween(-trailing_days, -1)
    volumes = reduce(DataFrame.unionByName, feeds).withColumn("landed_rows", F.coalesce("landed", F.lit(0)))
    volumes = volumes.withColumn("expected_rows", F.avg("landed_rows").over(before)).filter(F.col("feed_date") >= F.lit(first).cast("date"))
    alert = F.when(2 * F.col("landed_rows") < F.col("expected_rows"), "low").when(F.col("landed_rows") > 2 * F.col("expected_rows"), "high")
    return volumes.select("table_name", "feed_date", "landed_rows", "expected_rows", alert.otherwise("none").alias("alert"))


_FEED_ROWS_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS t, CAST(timezone('UTC', {time}) AS DATE) AS d, count(*) AS n FROM {name} GROUP BY 2" for name, time in FEED_TIMES.items()
)
FEED_VOLUME_ALERTS_SQL = f"""
WITH f AS ({_FEED_ROWS_SQL}),
c AS (SELECT t, CAST(unnest(generate_series(DATE '2026-01-01', DATE '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS d FROM (SELECT DISTINCT t FROM f)),
v AS (SELECT c.t, c.d, coalesce(n, 0) AS n FROM c LEFT JOIN f ON f.t = c.t AND f.d = c.d),
e AS (SELECT *, avg(n) OVER (PARTITION BY t ORDER BY d ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS x FROM v)
SELECT t, d, n, x, CASE WHEN 2 * n < x THEN 'low' WHEN n > 2 * x THEN 'high' ELSE 'none' END FROM e WHERE d >= DATE '2026-01-29'
"""
