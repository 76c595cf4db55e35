"""Export of the tables for outside analysts: accounts under pseudonyms, no personal details, no rare profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tiered.functions.text import tidy_code
from tiered.sinks.parquet import parquet_create
from tiered.sources.parquet import parquet_scan, read_table

#: The activity tables and their columns of free text, which stay behind.
ACTIVITY_TABLES = {"watch_history": [], "reviews": ["review_text"], "recommendation_logs": [], "search_logs": ["query_text"]}

TRAITS = ["country", "age_decade", "signup_year"]
LEAST_ALIKE = 5


def pseudonym(secret: str) -> Column:
    """The SHA-256 of the secret followed by ``user_id``; a missing id stays missing."""
    return F.sha2(F.concat(F.lit(secret), F.col("user_id").cast("string")), 256)


def research_profiles(users: DataFrame, secret: str) -> DataFrame:
    """One row per account with traits that at least ``LEAST_ALIKE`` accounts share; rarer combinations are blanked.

    Traits come from the newest profile version; where several are the newest and differ, the trait is null.
    """
    newest = Window.partitionBy("user_id").orderBy(F.col("updated_at").desc_nulls_last())
    latest = users.filter(F.col("user_id").isNotNull()).withColumn("__rank", F.rank().over(newest)).filter("__rank = 1").select(
        "user_id",
        tidy_code("country", "upper").alias("country"),
        (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_decade"),
        F.year("signup_date").alias("signup_year"),
    )
    agreed = [F.when((F.count(c) == F.count(F.lit(1))) & (F.min(c) == F.max(c)), F.min(c)).alias(c) for c in TRAITS]
    accounts = latest.groupBy("user_id").agg(*agreed)
    common = accounts.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= LEAST_ALIKE).select(*(F.col(c).alias(f"__{c}") for c in TRAITS))
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"__{c}")) for c in TRAITS))
    return accounts.join(common, same, "left").select(pseudonym(secret).alias("viewer"), *(F.col(f"__{c}").alias(c) for c in TRAITS))


def export_for_research(spark: SparkSession, root: str, target: str, secret: str) -> DataFrame:
    """Write the profiles and the activity tables to new folders under ``target``; returns the stored profiles.

    Tables join on ``viewer`` as the originals do on ``user_id``.  Tables that an
    earlier run has stored stay as they are.
    """
    exported = {"profiles": research_profiles(read_table(spark, root, "users"), secret)}
    for name, texts in ACTIVITY_TABLES.items():
        table = read_table(spark, root, name)
        exported[name] = table.select(*(pseudonym(secret).alias("viewer") if c == "user_id" else F.col(c) for c in table.columns if c not in texts))
    for name, table in exported.items():
        parquet_create(table, f"{target}/{name}")
    return parquet_scan(spark, f"{target}/profiles")


#: With 'export-key:' as the secret.
RESEARCH_PROFILES_SQL = """
WITH l AS (SELECT * FROM users WHERE user_id IS NOT NULL QUALIFY rank() OVER (PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST) = 1),
t AS (SELECT user_id, nullif(upper(regexp_replace(country, '^\\s+|\\s+$', '', 'g')), '') AS c,
             CAST(floor(age / 10.0) * 10 AS INTEGER) AS d, CAST(year(signup_date) AS INTEGER) AS y FROM l),
a AS (SELECT user_id, CASE WHEN count(c) = count(*) AND min(c) = max(c) THEN min(c) END AS c,
             CASE WHEN count(d) = count(*) AND min(d) = max(d) THEN min(d) END AS d,
             CASE WHEN count(y) = count(*) AND min(y) = max(y) THEN min(y) END AS y FROM t GROUP BY 1),
g AS (SELECT *, count(*) OVER (PARTITION BY c, d, y) >= 5 AS shared FROM a)
SELECT sha256('export-key:' || user_id) AS viewer, CASE WHEN shared THEN c END AS country,
       CASE WHEN shared THEN d END AS age_decade, CASE WHEN shared THEN y END AS signup_year FROM g
"""
