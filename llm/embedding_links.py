"""Near-duplicate embeddings within a label, found with a pruned neighbour graph.

* Shards: each label's vectors are clustered around sampled centres, again and
  again until a shard is small, in independent ways, so that neighbours parted
  by one clustering meet in another.  The more often a label must be split, the
  more neighbours are parted, so clusterings are added until enough made-up
  neighbours at the least cosine share a shard.
* Graph: every shard links its vectors to their nearest ones and prunes links
  that a nearer neighbour already covers.
* Search: every vector is searched for in the graph of each of its shards, from
  the shard's medoid and from itself.  The search walks greedily towards it, then
  widens over all that lie in range.
* Links are confirmed by cosine in double precision, and the recall is audited
  against brute force.

The rounds of clustering carry only vectors whose shard is still too large; what
they leave behind are ids.  Equal vectors are searched once.  A crowd of close vectors that no centre
parts is dealt out in blocks, each pair of blocks to a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiered.operators.graph import connected_components
from tiered.session import materialize

MIN_COSINE = 0.93
#: Clusterings to begin with, and the share of pairs at the least cosine that must meet in one of them.
CLUSTERINGS, MEETING = 3, 0.95
PROBES = 1024
SHARD_ROWS = 1024
#: Rows of a large shard that one call compares with its centres, and vectors that are searched for at a time.
SPLIT_ROWS, QUERIES = 8192, 64
CENTRES = 8
NEAREST, DEGREE, ALPHA = 64, 24, 1.2
BEAM = 16
AUDITED_QUERIES = 256


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _units(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The vectors of one length in double precision, scaled to length 1."""
    vectors = _matrix(column).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """``leader`` (the smallest id), ``copies``, ``space`` and the ``embedding`` of equal usable vectors of a label."""
    usable = vectors.filter(
        "vec_id is not null and label is not null and exists(embedding, x -> x <> 0)"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    space = F.concat_ws(":", "label", F.size("embedding"))  # vectors of other lengths are not comparable
    classes = usable.groupBy(space.alias("space"), "embedding").agg(F.min("vec_id").alias("leader"), F.count("*").alias("copies"))
    return classes.select("leader", "copies", "space", "embedding")


def _apart(centres: np.ndarray, least: float) -> np.ndarray:
    """The centres without those in range of an earlier one, so that no crowd of close vectors is parted."""
    kept: list[int] = []
    for i in range(len(centres)):
        if not kept or (centres[kept] @ centres[i]).max() < least:
            kept.append(i)
    return centres[kept]


def _probes(classes: DataFrame, least: float) -> DataFrame:
    """Some rows of ``classes``, without copies and turned in a random direction until their cosine with the original is ``least``."""

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = []
            for leader, unit in zip(batch.column("leader").to_pylist(), batch.column("embedding").to_pylist()):
                unit = np.array(unit, dtype=np.float64) / np.linalg.norm(unit)
                aside = np.random.default_rng(leader & 0xFFFFFFFF).normal(size=len(unit))
                aside -= (aside @ unit) * unit
                turned.append(least * unit + math.sqrt(1 - least**2) * aside / np.linalg.norm(aside) if len(unit) > 1 else unit)
            columns = [batch.column("leader"), pa.array([0] * len(turned), pa.int64()), batch.column("space"), pa.array(turned, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["leader", "copies", "space", "embedding"])

    drawn = classes.orderBy(F.xxhash64("leader"), "leader").limit(PROBES)
    return drawn.select("leader", "copies", "space", "embedding").mapInArrow(turn, "leader long, copies long, space string, embedding array<double>")


def _clustered(classes: DataFrame, least: float) -> DataFrame:
    """``leader, copies`` once for each clustering, with the ``shard`` it is in there; small spaces are one shard."""
    sizes = classes.groupBy("space").agg(F.count("*").alias("rows"))
    large = materialize(sizes.filter(f"rows > {SHARD_ROWS}").select("space"), "large-spaces")
    placed = classes.join(large, "space", "left_anti").select("leader", "copies", F.concat_ws("#", F.lit(1), "space").alias("shard"))
    split = classes.join(large, "space")
    probes = _probes(split, least).withColumn("embedding", F.col("embedding").cast(classes.schema["embedding"].dataType))
    probes = materialize(probes, "probes")
    wanted = probes.count()
    if not wanted:
        return placed
    split, met, done, clusterings = split.unionByName(probes), None, 0, CLUSTERINGS
    while True:
        found = _split(split, least, range(done + 1, clusterings + 1))
        placed = placed.unionByName(found.filter("copies > 0"))
        own = found.filter("copies = 0").select("leader", "shard").join(found.filter("copies > 0"), ["leader", "shard"]).select("leader")
        met = materialize((own if met is None else own.union(met)).distinct(), "met-probes")
        share, done = met.count() / wanted, clusterings
        if share >= MEETING:
            return placed
        parted = (1 - share) ** (1 / done)  # by one clustering
        clusterings = min(2 * done, max(done + 1, math.ceil(math.log(1 - MEETING) / math.log(parted)) if parted < 1 else 2 * done))


def _split(rows: DataFrame, least: float, numbers: range) -> DataFrame:
    """``leader, copies`` of ``rows`` and their ``shard`` in each of the clusterings ``numbers``.  Rows without copies are no centres."""

    def assign(rows: pa.Table, centres: pa.Table) -> pa.Table:
        if not rows.num_rows or not centres.num_rows:
            return rows.select(["leader", "copies", "embedding", "shard"])
        shard = rows.column("shard")[0].as_py()
        known = _apart(_units(centres.column("centres").combine_chunks().flatten()), least)
        near = (_units(rows.column("embedding")) @ known.T).argmax(axis=1)
        names = pa.array([f"{shard}/{n}" for n in range(len(known))] if len(known) > 1 else [f"{shard}!"])
        return rows.select(["leader", "copies", "embedding"]).append_column("shard", names.take(pa.array(near)))

    placed = rows.select("leader", "copies", "embedding", "space", F.explode(F.array(*map(F.lit, numbers))).alias("n"))
    placed = materialize(placed.select("leader", "copies", "embedding", F.concat_ws("#", "n", "space").alias("shard")), "vector-shards")
    settled, attempt = None, 0
    while True:
        large = placed.filter("copies > 0 and not endswith(shard, '!')").groupBy("shard").agg(F.count("*").alias("rows"))
        large = large.filter(f"rows > {SHARD_ROWS}").withColumn("blocks", F.ceil(F.col("rows") / SPLIT_ROWS))
        large = materialize(large, "large-shards")
        small = placed.join(large, "shard", "left_anti").select("leader", "copies", "shard")
        settled = small if settled is None else settled.unionByName(small)
        if not large.limit(1).count():
            return settled
        # More are drawn than needed; a shard that still gets too few has another draw in the next round.
        attempt += 1
        still = placed.join(large, "shard")
        drawn = still.filter("copies > 0").withColumn("draw", F.xxhash64("leader", "shard", F.lit(attempt)))
        drawn = drawn.filter(f"pmod(draw, rows) < {4 * CENTRES}").select("shard", "blocks", F.struct("draw", "embedding").alias("c"))
        centres = drawn.groupBy("shard", "blocks").agg(F.slice(F.sort_array(F.collect_list("c")), 1, CENTRES).getField("embedding").alias("centres"))
        centres = centres.filter(F.size("centres") == CENTRES)
        centres = centres.select(F.col("shard").alias("parted"), F.explode(F.expr("sequence(0, blocks - 1)")).alias("part"), "centres")
        still = still.select("leader", "copies", "embedding", "shard", F.expr("pmod(xxhash64(leader), blocks)").alias("block"))
        placed = still.groupBy("shard", "block").cogroup(centres.groupBy("parted", "part")).applyInArrow(assign, placed.schema)
        placed = materialize(placed, "vector-shards")


def pruned_neighbours(cosines: np.ndarray) -> np.ndarray:
    """Which vectors are neighbours: one is among the other's nearest and no nearer neighbour covers it.

    Links go both ways, so that no vector is out of reach.
    """
    size = len(cosines)
    count, rows = min(NEAREST, size - 1), np.arange(size)
    neighbours = np.zeros((size, size), dtype=bool)
    if not count:
        return neighbours
    others = cosines.astype(np.float32)
    np.fill_diagonal(others, -2)
    nearest = np.argpartition(others, size - count, axis=1)[:, size - count :]
    nearest = np.take_along_axis(nearest, np.argsort(-np.take_along_axis(others, nearest, axis=1), axis=1, kind="stable"), axis=1)
    reach, left = 1 - np.take_along_axis(others, nearest, axis=1), np.ones(nearest.shape, dtype=bool)
    for _ in range(DEGREE):
        rows = rows[left[rows].any(axis=1)]
        if not len(rows):
            break
        first = left[rows].argmax(axis=1)
        kept = nearest[rows, first]
        neighbours[rows, kept] = True
        left[rows, first] = False
        left[rows] &= ALPHA * (1 - others[kept[:, None], nearest[rows]]) > reach[rows]
    return neighbours | neighbours.T


def in_range(cosines: np.ndarray, neighbours: np.ndarray, medoid: int, least: float) -> np.ndarray:
    """Which vectors the search for each vector finds within ``least`` cosine of it, as a matrix."""
    size = len(cosines)
    owners, ends = np.nonzero(neighbours)
    starts = np.searchsorted(owners, np.arange(size + 1))
    degrees, beam = np.diff(starts), min(BEAM, size)
    found = np.zeros((size, size), dtype=bool)
    for begin in range(0, size, QUERIES):
        own = cosines[begin : begin + QUERIES].ravel()
        met, waiting = np.full(own.shape, -2.0), np.zeros(own.shape, dtype=bool)
        queries = np.arange(len(own) // size)
        fresh = np.concatenate([queries * size + queries + begin, queries * size + medoid])
        while len(fresh):
            met[fresh], waiting[fresh] = own[fresh], True
            worst = np.partition(met.reshape(-1, size), size - beam, axis=1)[:, size - beam]
            step = np.flatnonzero(waiting)
            step = step[met[step] >= np.minimum(worst, least)[step // size]]
            waiting[step] = False
            query, at = np.divmod(step, size)
            counts = degrees[at]
            places = np.arange(counts.sum()) + np.repeat(starts[at] - np.cumsum(counts) + counts, counts)
            fresh = np.repeat(query * size, counts) + ends[places]
            fresh = fresh[met[fresh] == -2]
        found[begin : begin + QUERIES] = (met >= least).reshape(-1, size)
    np.fill_diagonal(found, False)
    return found | found.T


def least_reachable(linked: np.ndarray) -> np.ndarray:
    """The smallest place that each one reaches over the links of a symmetric matrix."""
    least = np.arange(len(linked))
    owners, ends = np.nonzero(linked)
    if not len(owners):
        return least
    first = np.flatnonzero(np.concatenate([[True], owners[1:] != owners[:-1]]))
    while True:
        before = least.copy()
        least[owners[first]] = np.minimum(least[owners[first]], np.minimum.reduceat(least[ends], first))
        least = least[least]
        if (before == least).all():
            return least


def embedding_links(vectors: DataFrame, least: float = MIN_COSINE) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least``.

    ``vectors`` needs vec_id, embedding and label.  Returns vec_id, n_links (the
    other vectors linked directly), component_id (the smallest vec_id reachable
    over links) and kept, one row per input row.  Vectors that are missing,
    zero, or hold a missing or non-finite component, and those without a label,
    link with nothing.  A row without an id links with nothing and has no
    component.  Rows that repeat an id count as copies.
    """
    classes = materialize(distinct_vectors(vectors), "distinct-vectors")
    placed = materialize(_clustered(classes, least).select("leader", "shard"), "placed-vectors")
    shards = placed.groupBy("leader").agg(F.transform(F.sort_array(F.collect_list("shard")), lambda shard: F.xxhash64(shard)).alias("shards"))
    blocks = placed.groupBy("shard").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("blocks"))
    members = placed.join(blocks, "shard").withColumn("block", F.expr("pmod(xxhash64(leader), blocks)"))
    tasks = F.expr("transform(sequence(0, blocks - 1), b -> struct(least(b, block) AS low, greatest(b, block) AS high))")
    members = members.select("leader", F.xxhash64("shard").alias("shard"), "block", F.explode(tasks).alias("task"))
    whole = classes.join(shards, "leader").select("leader", "copies", "embedding", "shards")
    members = members.select("leader", "shard", "task.low", "task.high", "block").join(whole, "leader")

    def search(group: pa.Table) -> pa.Table:
        group = group.sort_by("leader")
        ids, units, copies = group.column("leader").to_numpy(), _units(group.column("embedding")), group.column("copies").to_numpy()
        shards, blocks = _matrix(group.column("shards")), group.column("block").to_numpy()
        cosines = units @ units.T
        linked = in_range(cosines, pruned_neighbours(cosines), int((units @ units.mean(axis=0)).argmax()), least)
        least_linked = ids[least_reachable(linked)]
        for earlier in shards.T[: int(np.flatnonzero(shards[0] == group.column("shard")[0].as_py())[0])]:
            linked &= earlier[:, None] != earlier  # counted in an earlier clustering
        if group.column("low")[0].as_py() != group.column("high")[0].as_py():
            linked &= blocks[:, None] != blocks
        counts = np.array([copies[row].sum() for row in linked], dtype=np.int64)
        return pa.table({"leader": ids, "links": counts, "least": least_linked})

    found = members.groupBy("shard", "low", "high").applyInArrow(search, "leader long, links long, least long")
    found = materialize(found, "vector-links")

    edges = found.filter("leader <> least").select(F.col("leader").alias("src"), F.col("least").alias("dst"))
    components = connected_components(classes.select(F.col("leader").alias("node")), edges)
    counts = found.groupBy(F.col("leader").alias("node")).agg(F.sum("links").alias("links"))
    counts = components.join(counts, "node").join(classes.select(F.col("leader").alias("node"), "copies", "space"), "node")
    named = usable_leaders(vectors, counts)
    return named.select(
        "vec_id",
        F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component", "vec_id") == F.col("vec_id"), F.lit(False)).alias("kept"),
    )


def usable_leaders(vectors: DataFrame, counts: DataFrame) -> DataFrame:
    """Every row's id with what was found for its class of equal vectors, if it has one."""
    space = F.concat_ws(":", "label", F.size("embedding"))
    rows = vectors.select("vec_id", "label", "embedding", F.when(F.col("label").isNotNull(), space).alias("space"))
    leaders = rows.select(F.col("vec_id").alias("node"), F.col("embedding")).join(counts, "node")
    return rows.join(leaders.dropDuplicates(["space", "embedding"]), ["space", "embedding"], "left")


def audited_recall(vectors: DataFrame, links: DataFrame, least: float = MIN_COSINE, queries: int = AUDITED_QUERIES) -> float:
    """The share of true links that ``links`` has, for up to ``queries`` linked vectors compared with every row."""
    classes = distinct_vectors(vectors)
    drawn = classes.join(links.filter("vec_id = component_id or n_links > 0").select(F.col("vec_id").alias("leader"), "n_links"), "leader")
    drawn = drawn.orderBy(F.xxhash64("leader")).limit(queries).collect()
    by_space: dict[str, list] = {}
    for row in drawn:
        by_space.setdefault(row.space, []).append(row)
    units = {space: _units(pa.array([r.embedding for r in rows])) for space, rows in by_space.items()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spaces, copies = np.array(batch.column("space").to_pylist()), batch.column("copies").to_numpy()
            total = 0
            for space, own in units.items():
                at = np.flatnonzero(spaces == space)
                if len(at):
                    near = own @ _units(batch.column("embedding").take(pa.array(at))).T >= least
                    total += int((near * copies[at]).sum())
            yield pa.RecordBatch.from_arrays([pa.array([total])], ["links"])

    true = (classes.mapInArrow(count, "links long").agg(F.sum("links")).first()[0] or 0) - len(drawn)
    return sum(row.n_links for row in drawn) / true if true else 1.0


def embedding_link_report(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every vector of ``root``, with the audited recall of the search."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    links = materialize(embedding_links(vectors), "embedding-links")
    return links.withColumn("audited_recall", F.lit(audited_recall(vectors, links)))
