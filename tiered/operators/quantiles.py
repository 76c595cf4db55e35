"""Exact nearest-rank percentiles per group without gathering a group in one task.

The percentile ``p`` of ``n`` values is the value at rank ``ceil(p * n)`` in
ascending order.  Two passes find it:

1. count each distinct value, add the counts up per (group, coarse bucket) and take
   running counts over each group's buckets (a group has few buckets), which
   locates the bucket holding each wanted rank and the rank inside it;
2. take running counts over the distinct values of just those buckets to read
   off the value.

Only the few target buckets are ever ordered, and only as (value, count) pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiered.session import checkpoint_dir, materialize


def exact_percentiles(
    df: DataFrame,
    group: str,
    value: str,
    percentiles: Sequence[float],
    names: Sequence[str],
    bucket_width: float = 1.0,
) -> DataFrame:
    """``group, n, <names...>``: nearest-rank percentiles of non-null ``value`` per ``group``."""
    checkpoint_dir(df.sparkSession)
    vals = df.select(F.col(group).alias("g"), F.col(value).alias("v")).filter(F.col("v").isNotNull())
    # Both passes read how often each value occurs; count once.
    counted = vals.groupBy("g", "v").agg(F.count(F.lit(1)).alias("c"))
    counted = materialize(counted.withColumn("b", F.floor(F.col("v") / F.lit(bucket_width))), "percentile-values")
    per_bucket = counted.groupBy("g", "b").agg(F.sum("c").alias("c"))
    wb = Window.partitionBy("g").orderBy("b")
    cum = (
        per_bucket.withColumn("upto", F.sum("c").over(wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("n", F.sum("c").over(Window.partitionBy("g")))
    )
    wanted = cum.select(
        "g", "b", "c", "upto", "n",
        F.explode(F.array(*[F.struct(F.lit(i).alias("k"), F.lit(float(p)).alias("p")) for i, p in enumerate(percentiles)])).alias("q"),
    ).select("g", "b", "c", "upto", "n", "q.k", (F.ceil(F.col("q.p") * F.col("n"))).alias("rank"))
    # The bucket holding the rank: running count reaches it here but not before.
    targets = wanted.filter((F.col("upto") >= F.col("rank")) & (F.col("upto") - F.col("c") < F.col("rank"))).select(
        "g", "b", "k", "n", (F.col("rank") - (F.col("upto") - F.col("c"))).alias("rank_in_bucket")
    )
    per_value = counted.join(targets.select("g", "b").distinct(), ["g", "b"])
    wv = Window.partitionBy("g", "b").orderBy("v")
    per_value = per_value.withColumn("upto", F.sum("c").over(wv.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    picked = (
        targets.join(per_value, ["g", "b"])
        .filter((F.col("upto") >= F.col("rank_in_bucket")) & (F.col("upto") - F.col("c") < F.col("rank_in_bucket")))
        .select("g", "n", "k", "v")
    )
    out = picked.groupBy("g", "n").pivot("k", list(range(len(percentiles)))).agg(F.first("v"))
    return out.select(
        F.col("g").alias(group), F.col("n"), *[F.col(str(i)).alias(name) for i, name in enumerate(names)]
    )
