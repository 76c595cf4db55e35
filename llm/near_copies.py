"""Near-duplicate documents by circulant MinHash, confirmed on full shingle sets.

A document's set holds its distinct shingles of consecutive words, lower-cased
in A-Z.  Documents are linked when the Jaccard similarity of their sets reaches
a threshold, and grouped by links.

* Signatures: one permutation spreads the shingles over a ring of slots, a
  second one ranks the slots; coordinate k is the least rank after shifting the
  ring by k.  Two permutations thus give all coordinates.
* Banding: documents that agree in a whole band of coordinates, directly or
  through others, form a candidate cluster.  A pair at the threshold shares no
  band with a chance of about 5 in a million.
* Verification: within a cluster full sets are compared in blocks of bounded
  size.  Each pair of blocks is a task of its own and returns no more rows than
  it has documents, so a group of thousands of near copies is spread over many
  tasks and never listed pair by pair.  Documents with equal sets are compared
  once, and blocks whose set sizes differ too much are not compared at all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.own_ids import with_own_ids
from llm.words import Words, chunks, grams, mixed
from tiered.operators.graph import connected_components
from tiered.session import materialize

BANDS, BAND_ROWS = 40, 6
SLOT_BITS = 20
#: What one side of a comparison holds at most, but one document at least.
BLOCK_DOCUMENTS = 256
BLOCK_BYTES = 32 << 20
ROWS_AT_ONCE = 4096
COLUMNS_AT_ONCE = 1 << 13

QUERY_WORDS, QUERY_PERCENT = 4, 80
STAGE_WORDS, STAGE_PERCENT = 5, 80


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; a text of fewer words is one shingle, one without words none."""
    words = Words(texts, lower=True)
    hashes = words.hashes()
    by_size = {n: grams(hashes, n) for n in range(1, size + 1)}
    for first, count in zip(words.bounds[:-1].tolist(), words.counts.tolist()):
        whole = min(count, size)
        yield np.unique(by_size[whole][first : first + count - whole + 1]) if count else np.zeros(0, dtype=np.uint64)


class Signer:
    """Circulant MinHash signatures, hashed band by band."""

    def __init__(self) -> None:
        size = BANDS * BAND_ROWS
        ranks = np.random.default_rng(4).permutation(1 << SLOT_BITS).astype(np.uint32)
        ring = np.concatenate([ranks, ranks[:size]])
        self._shifted = np.lib.stride_tricks.sliding_window_view(ring, size)

    def bands(self, shingles: np.ndarray) -> np.ndarray:
        slots = (mixed(shingles) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        least = [self._shifted[slots[i : i + ROWS_AT_ONCE]].min(axis=0) for i in range(0, len(slots), ROWS_AT_ONCE)]
        rows = np.min(least, axis=0).astype(np.uint64).reshape(BANDS, BAND_ROWS)
        keys = np.arange(BANDS, dtype=np.uint64)
        for column in rows.T:
            keys = mixed(keys * np.uint64(1 << SLOT_BITS) + column)
        return keys.view(np.int64)


def _profiles(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, set_id`` (a 128-bit hash of the set) and ``bands`` of every row."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signer = Signer()
        for batch in batches:
            for part in chunks(batch):
                counts, ids, bands = [], [], []
                for shingles in shingle_sets(part.column("text"), size):
                    counts.append(len(shingles))
                    ids.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                    bands.append(signer.bands(shingles) if len(shingles) else [])
                columns = [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids), pa.array(bands, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id", "bands"])

    return docs.select("doc_id", "text").mapInArrow(profile, "doc_id long, n_shingles long, set_id binary, bands array<long>")


def _with_sets(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``cluster`` and ``shingles``, the set's hashes as bytes."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                found = pa.array([s.tobytes() for s in shingle_sets(part.column("text"), size)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("cluster"), found], ["doc_id", "cluster", "shingles"])

    return docs.select("doc_id", "cluster", "text").mapInArrow(sets, "doc_id long, cluster long, shingles binary")


def _blocks(sets: DataFrame, percent: int) -> DataFrame:
    """``sets`` once for each pair of blocks that a document's block belongs to; ``task`` names the pair.

    Sizes of linked sets differ by a factor of 100 / percent at most, so linked
    documents are in the same size class or in neighbouring ones.
    """
    step = math.log(100 / percent) * (1 + 1e-9)
    sized = sets.withColumn("class", F.floor(F.log(F.length("shingles") / 8) / step))
    parts = F.count("*") / BLOCK_DOCUMENTS, F.sum(F.length("shingles")) / BLOCK_BYTES
    blocks = sized.groupBy("cluster", "class").agg(F.ceil(F.greatest(*parts)).alias("n"), *(part.alias(c) for part, c in zip(parts, "ab")))
    blocks = blocks.groupBy("cluster").agg(
        F.map_from_entries(F.collect_list(F.struct("class", "n"))).alias("blocks"),
        (F.greatest(F.sum("a"), F.sum("b")) <= 1).alias("together"),
    )
    sized = sized.join(blocks, "cluster").withColumn("block", F.expr("pmod(xxhash64(doc_id), blocks[class])"))
    partners = F.expr("""
        CASE WHEN together THEN array('all') ELSE flatten(transform(array(class - 1, class, class + 1), c ->
            transform(filter(sequence(0, coalesce(blocks[c], 0)), b -> b < coalesce(blocks[c], 0)), b ->
                CASE WHEN c < class OR (c = class AND b < block)
                     THEN concat_ws(' ', c, b, class, block) ELSE concat_ws(' ', class, block, c, b) END))) END
    """)
    return sized.select("cluster", F.explode(partners).alias("task"), "doc_id", "shingles")


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the place of the first one it is linked with, directly or through others."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, codes, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[codes] > 1
    owner, codes = owner[shared], (np.cumsum(seen > 1) - 1)[codes[shared]]
    order = np.argsort(codes, kind="stable")
    owner, codes = owner[order], codes[order]
    both = np.zeros((len(sets), len(sets)), dtype=np.int64)
    for first in range(0, int(codes[-1]) + 1 if len(codes) else 0, COLUMNS_AT_ONCE):
        begin, end = np.searchsorted(codes, [first, first + COLUMNS_AT_ONCE])
        has = np.zeros((len(sets), COLUMNS_AT_ONCE), dtype=np.float32)
        has[owner[begin:end], codes[begin:end] - first] = 1
        both += (has @ has.T).astype(np.int64)
    linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    np.fill_diagonal(linked, True)
    group = np.arange(len(sets))
    while True:
        least = np.where(linked, group[None, :], len(sets)).min(axis=1)
        least = least[least]
        if (least == group).all():
            return group
        group = least


def near_copies(docs: DataFrame, size: int = QUERY_WORDS, percent: int = QUERY_PERCENT) -> DataFrame:
    """Group documents whose shingle sets have ``100 * intersection >= percent * union``.

    ``docs`` needs ``doc_id`` and ``text``.  Returns doc_id, n_shingles,
    component_id (the smallest id reachable over links, the document's own if it
    has none) and kept, one row per input row.  A text of fewer than ``size``
    words is one shingle; a missing text or one without words has an empty set
    and links with nothing.  Rows that repeat an id count as one document; a row
    without an id links with nothing and has neither component nor kept.
    """
    profiles = materialize(_profiles(docs, size), "shingle-profiles")
    usable = profiles.filter("n_shingles > 0 and doc_id is not null")
    classes = materialize(usable.groupBy("set_id").agg(F.min("doc_id").alias("class_id")), "equal-sets")
    leaders = usable.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
    banded = leaders.select("doc_id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).filter("first_id < last_id")
    meets = banded.join(buckets.select("band", "first_id"), "band").filter("doc_id <> first_id")
    meets = materialize(meets.select(F.col("doc_id").alias("src"), F.col("first_id").alias("dst")).distinct(), "candidate-links")
    nodes = meets.select(F.col("src").alias("node")).union(meets.select("dst"))
    clusters = connected_components(nodes, meets).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))

    # Clusters grow with the documents, so they are merged in, never broadcast, at every size.
    sets = materialize(_with_sets(docs.select("doc_id", "text").join(clusters.hint("merge"), "doc_id"), size), "candidate-sets")

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id")
        ids = group.column("doc_id").to_numpy()
        first = linked_groups([np.frombuffer(s, dtype=np.uint64) for s in group.column("shingles").to_pylist()], percent)
        follows = first != np.arange(len(ids))
        return pa.table({"src": ids[follows], "dst": ids[first[follows]]})

    links = _blocks(sets, percent).groupBy("cluster", "task").applyInArrow(compare, "src long, dst long")
    links = materialize(links, "near-copy-links")
    nodes = links.select(F.col("src").alias("node")).union(links.select("dst"))
    groups = connected_components(nodes, links).select(F.col("node").alias("class_id"), "component")

    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "class_id", "doc_id"))
    found = profiles.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
    found = found.join(classes.join(groups, "class_id", "left"), "set_id", "left")
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))
    )


def drop_near_copies(docs: DataFrame, size: int = STAGE_WORDS, percent: int = STAGE_PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id; rows without an id stay."""

    def drop(docs: DataFrame) -> DataFrame:
        dropped = near_copies(docs, size, percent).filter("doc_id <> component_id").select("doc_id")
        return docs.join(dropped.hint("merge"), "doc_id", "left_anti").select(docs.columns)

    return with_own_ids(docs, drop)


def near_copy_report(spark: SparkSession, root: str) -> DataFrame:
    """The near-copy group of every document of ``root``, on shingles of four words."""
    return near_copies(spark.read.parquet(f"{root}/documents.parquet"))
