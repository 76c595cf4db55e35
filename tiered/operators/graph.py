"""Co-occurrence graphs and iterative graph algorithms as DataFrame jobs.

Iterations cut their lineage by writing their state as a table in the
session's shared checkpoint folder, so an executor lost late in a long loop
costs one iteration, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiered.session import checkpoint_dir, materialize

# Items one entity may contribute to a single pairing task; an entity with more
# items has them split into blocks and its block pairs spread over tasks.
BLOCK_ITEMS = 1000
# The most entities whose pairs are told from marks on the items instead of being listed.
MARKED_ENTITIES = 8


def _marked(incidence: DataFrame, degree: DataFrame, entities: int) -> DataFrame:
    """``e, i, marks``: the rows without those of the ``entities`` with the most items, which each set a bit in their items' marks."""
    if not entities:
        return incidence.withColumn("marks", F.lit(0))
    heaviest = [row.e for row in degree.orderBy(F.col("k").desc(), "e").limit(entities).collect()]
    bit = F.lit(0)
    for place, entity in enumerate(heaviest):
        bit = F.when(F.col("e") == F.lit(entity), 1 << place).otherwise(bit)
    rows = incidence.withColumn("bit", bit)
    marks = rows.filter("bit > 0").groupBy("i").agg(F.bit_or("bit").alias("marks"))
    return rows.filter("bit = 0").join(marks, "i", "left").select("e", "i", F.coalesce("marks", F.lit(0)).alias("marks"))


def co_occurrence(incidence: DataFrame, entity: str, item: str, at_least: int = 1, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``item_a, item_b, n``: for each unordered item pair (``item_a < item_b``) the number of entities having both.

    ``incidence`` holds distinct ``(entity, item)`` rows, all with an entity.
    Only pairs that ``at_least`` so many entities have are returned.  Such a pair
    has an entity beside any ``at_least - 1`` others, so the pairs of that many of
    the heaviest entities (one account watching the whole catalog) need no
    listing: their items are marked, and marks that both items of a listed pair
    carry are added to its count.

    All other pairs are formed per entity; an entity with ``k`` items is cut into
    ``ceil(k / block_items)`` blocks and each block pair is formed by its own join
    group, so a heavy entity is spread over many tasks instead of one.  Counts
    are partially aggregated before the final shuffle.
    """
    inc = incidence.select(F.col(entity).alias("e"), F.col(item).alias("i"))
    degree = inc.groupBy("e").agg(F.count(F.lit(1)).alias("k"))
    inc = _marked(inc, degree, min(at_least - 1, MARKED_ENTITIES))
    blocked = inc.join(degree, "e").withColumn("nb", F.greatest(F.lit(1), F.ceil(F.col("k") / F.lit(block_items))))
    # Both sides of the pairing read the blocked rows; write them once.
    blocked = materialize(blocked.withColumn("blk", F.pmod(F.xxhash64("i"), F.col("nb"))), "co-occurrence-blocks")
    # Left rows meet every block at or after their own, right rows every block at or before.
    left = blocked.select(
        "e", F.col("blk").alias("ba"), F.explode(F.sequence(F.col("blk"), F.col("nb") - 1)).alias("bb"), F.col("i").alias("a"),
        F.col("marks").alias("marks_a"),
    )
    right = blocked.select(
        "e", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blk"))).alias("ba"), F.col("blk").alias("bb"), F.col("i").alias("b"),
        F.col("marks").alias("marks_b"),
    )
    pairs = left.join(right, ["e", "ba", "bb"]).filter((F.col("ba") != F.col("bb")) | (F.col("a") < F.col("b")))
    both = F.bit_count(F.col("marks_a").bitwiseAND(F.col("marks_b")))
    ordered = pairs.select(F.least("a", "b").alias("item_a"), F.greatest("a", "b").alias("item_b"), both.alias("marked"))
    counts = ordered.groupBy("item_a", "item_b").agg((F.count(F.lit(1)) + F.max("marked")).alias("n"))
    return counts.filter(F.col("n") >= at_least)


def _towards_least(edges: DataFrame) -> DataFrame:
    """One round of the alternating star steps: every node hands its neighbours its least neighbour.

    ``edges`` has ``src > dst``.  First each node links its larger neighbours to
    the least node it knows, then its smaller ones; both keep what is connected
    connected, and together they shorten paths to stars in few rounds.
    """
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("least"))
    larger = both.filter("dst > src").join(least, "src").select(F.col("dst").alias("src"), F.col("least").alias("dst")).distinct()
    least = larger.groupBy("src").agg(F.min("dst").alias("least"))
    smaller = larger.join(least, "src").filter("dst > least").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    return smaller.unionByName(least.withColumnRenamed("least", "dst")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component``: the smallest node id reachable from each node.

    ``nodes`` has column ``node``; ``edges`` has ``src, dst`` (either
    direction), all of whose ends are nodes.  Runs until every component is a
    star around its smallest node; the rounds needed grow with the logarithm of
    the longest path in practice.
    """
    ordered = edges.filter("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    stars = materialize(ordered, "components-edges")
    while True:
        ends = stars.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
        roots_only = stars.join(ends.select(F.col("src").alias("dst")), "dst", "left_semi").limit(1).count() == 0
        if roots_only and ends.filter("n > 1").limit(1).count() == 0:
            break
        stars = materialize(_towards_least(stars), "components-edges")
    labels = stars.select(F.col("src").alias("node"), F.col("dst").alias("least"))
    return nodes.select("node").distinct().join(labels, "node", "left").select("node", F.coalesce("least", "node").alias("component"))


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12, max_iterations: int = 500) -> DataFrame:
    """``node, rank``: weighted PageRank over an undirected weighted graph.

    ``edges`` has ``src, dst, w`` with each undirected edge listed once.  Every
    node has an edge, so no rank leaks and ranks sum to 1.  They solve
    ``r(b) = (1 - d) / N + d * sum_a r(a) * w(a, b) / W(a)``, where ``W(a)`` sums
    a's weights.  As weights are the same in both directions, conjugate gradients
    solve these equations, in far fewer passes over the edges than putting ranks
    into the right side again and again.  Every pass stores the nodes' values,
    which cuts the lineage.  The loop stops once no equation is off by
    ``tolerance``; ranks that are not there after ``max_iterations`` passes raise
    an error.
    """
    checkpoint_dir(edges.sparkSession)
    edges = materialize(edges, "pagerank-edges")  # read in both directions by every pass
    directed = edges.select("src", "dst", "w").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w"))
    weights = materialize(directed.groupBy(F.col("src").alias("node")).agg(F.sum("w").alias("weight")), "pagerank-weights")
    n, total = weights.agg(F.count(F.lit(1)), F.sum("weight")).first()
    # Ranks in proportion to weights stay as they are when they flow along the edges, so what is missing is known at first.
    nodes = weights.withColumn("rank", F.col("weight") / total)
    nodes = nodes.withColumn("missing", F.lit((1 - damping) / n) - (1 - damping) * F.col("rank")).withColumn("way", F.col("missing"))
    off = F.max(F.abs("missing")), F.sum(F.col("missing") * F.col("missing") / F.col("weight"))
    largest, squares = nodes.agg(*off).first()
    done = 0
    while largest >= tolerance:
        if done == max_iterations:
            raise RuntimeError(f"ranks are still off by {largest} after {done} steps")
        flow = nodes.select(F.col("node").alias("src"), (F.col("way") / F.col("weight")).alias("flow"))
        arriving = directed.join(flow, "src").groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("w") * F.col("flow")).alias("arriving"))
        effect = (F.col("way") - damping * F.col("arriving")).alias("effect")
        nodes = materialize(nodes.join(arriving, "node").select("node", "weight", "rank", "missing", "way", effect), "pagerank-ranks")
        length = squares / nodes.agg(F.sum(F.col("way") * F.col("effect") / F.col("weight"))).first()[0]
        nodes = nodes.select(
            "node", "weight", (F.col("rank") + length * F.col("way")).alias("rank"), (F.col("missing") - length * F.col("effect")).alias("missing"), "way"
        )
        before = squares
        largest, squares = nodes.agg(*off).first()
        nodes = nodes.withColumn("way", F.col("missing") + squares / before * F.col("way"))
        done += 1
    return nodes.select("node", "rank")
