"""The gold layer: aggregated tables for analysts, built on event-keyed silver tables.

Gold facts are counted on event identity (one row per ``watch_id``, review,
search or served slot), not on the silver layer's per-key cleaning, which
keeps one row per user and per title and would make totals meaningless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiered.plans import accounts, catalog, engagement, recommendations, search
from tiered.plans.bronze import run_concurrently
from tiered.plans.events import write_event_silver
from tiered.sinks.parquet import parquet_overwrite

# Gold tables and the reports that build them.
GOLD_TABLES = {
    "user_title_watch_summary": engagement.user_title_watch_summary,
    "user_engagement_daily": engagement.user_engagement_daily,
    "daily_active_users": engagement.daily_active_users,
    "title_watch_stats": engagement.title_watch_stats,
    "title_rating_summary": catalog.title_rating_summary,
    "genre_watch_monthly": catalog.genre_watch_monthly,
    "user_activity_summary": accounts.user_activity_summary,
    "users_current_profile": accounts.users_latest_profile,
    "search_term_counts": search.search_term_counts,
    "recommendation_ctr": recommendations.recommendation_ctr,
}


def build_gold(spark: SparkSession, root: str, silver_dir: str, gold_dir: str, parallelism: int = 4) -> DataFrame:
    """Write the exports of ``root`` to silver, one row per event, and every gold table from there.

    Gold tables go to ``<gold_dir>/<table>``; returns ``table_name, rows``.  Up to
    ``parallelism`` tables are built at once as concurrent Spark jobs.
    """
    write_event_silver(spark, root, silver_dir, parallelism)

    def one(item) -> tuple:
        name, report = item
        return (name, parquet_overwrite(report(spark, silver_dir), f"{gold_dir.rstrip('/')}/{name}").rows)

    rows = run_concurrently(one, list(GOLD_TABLES.items()), parallelism)
    return spark.createDataFrame(rows, "table_name string, rows bigint")
