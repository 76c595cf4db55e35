"""Treat every row as a document of its own, also where rows repeat an id."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiered.session import materialize

GIVEN_ID = "__given_id"


def with_own_ids(docs: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``keep(docs)``, which goes by ``doc_id``, with ids that no two rows share while it works.

    The new ids have the order of the given ones, which come back in the result.
    Rows without an id stay without one.  If no id is repeated, nothing is numbered.
    """
    repeated = docs.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1")
    if not repeated.limit(1).count():
        return keep(docs)
    numbered = docs.withColumn(GIVEN_ID, F.col("doc_id")).orderBy("doc_id", F.xxhash64("text"))
    numbered = numbered.withColumn("doc_id", F.when(F.col("doc_id").isNotNull(), F.monotonically_increasing_id()))
    kept = keep(materialize(numbered, "numbered-documents"))
    return kept.withColumn("doc_id", F.col(GIVEN_ID)).select(docs.columns)
