"""Cut passages that an earlier document already holds, by seeding on winnowed anchors and extending them.

A passage is repeated when 13 consecutive words of it also occur, in the same
order, in a document with a smaller id.  All such windows are found:

* Seed: every window of 13 words has an anchor, the 4-word gram with the least
  hash in it, so equal windows have equal anchors.  Anchors are about a sixth as
  many as words; only those found in several documents go on.
* Extend: from each shared anchor a match is extended both ways over the windows
  that the anchor stands for, and windows are matched by their hash.  A passage
  that thousands of documents share costs a row for each, not one for each pair.
* Merge: overlapping windows make up the maximal repeat, which is cut.

Documents whose words all equal those of an earlier one are settled before.
Sequences are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from llm.exact_copies import SPACES
from llm.words import Words, chunks, grams
from tiered.session import materialize

WINDOW_WORDS = 13
ANCHOR_WORDS = 4

STAGE_WINDOW_WORDS = 50


class Windows:
    """The hash and the anchor of each window of ``size`` words, for a batch of texts; ``rows`` has each window's text."""

    def __init__(self, texts: pa.Array, size: int) -> None:
        self.words = Words(texts)
        hashes = self.words.hashes()
        self.hashes = grams(hashes, size)
        least, reach = grams(hashes, ANCHOR_WORDS), 1
        span = size - ANCHOR_WORDS + 1
        while reach < span:  # the least of ``reach`` grams from each place on
            step = min(reach, span - reach)
            least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
            reach += step
        owner = np.repeat(np.arange(len(texts)), self.words.counts)
        inside = owner[: len(self.hashes)] == owner[len(owner) - len(self.hashes) :]
        self.starts = np.flatnonzero(inside)
        self.rows, self.hashes, self.anchors = owner[self.starts], self.hashes[self.starts], least[self.starts]


def _pairs(rows: np.ndarray, values: np.ndarray, ids: pa.Array, name: str) -> pa.RecordBatch:
    """Distinct values of each row with the row's id."""
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
    return pa.RecordBatch.from_arrays([pa.array(values[new].view(np.int64)), ids.take(pa.array(rows[new]))], [name, "doc_id"])


def _anchors(docs: DataFrame, size: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                windows = Windows(part.column("text"), size)
                yield _pairs(windows.rows, windows.anchors, part.column("doc_id"), "anchor")

    return docs.select("doc_id", "text").mapInArrow(find, "anchor long, doc_id long")


def _extended(seeded: DataFrame, size: int) -> DataFrame:
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                windows = Windows(part.column("text"), size)
                seeds = part.column("anchors").flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                found = np.isin(windows.anchors, seeds)
                yield _pairs(windows.rows[found], windows.hashes[found], part.column("doc_id"), "window")

    return seeded.mapInArrow(extend, "window long, doc_id long")


def cut_texts(texts: pa.Array, repeated: list[list[int] | None], size: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Each text without the words that its ``repeated`` windows cover, its number of words, and how many were cut."""
    windows = Windows(texts, size)
    words, delta = windows.words, np.zeros(len(windows.words) + 1, dtype=np.int64)
    begins = np.searchsorted(windows.rows, np.arange(len(texts) + 1))
    for i, wanted in enumerate(repeated):
        if wanted is not None and len(wanted):
            own = slice(begins[i], begins[i + 1])
            starts = windows.starts[own][np.isin(windows.hashes[own], np.array(wanted, dtype=np.int64).view(np.uint64))]
            delta[starts] += 1
            delta[starts + size] -= 1
    covered = np.cumsum(delta[:-1]) > 0
    total = np.concatenate([[0], np.cumsum(covered)])
    removed = np.diff(total[words.bounds])
    out = []
    for i, text in enumerate(texts.to_pylist()):
        if removed[i]:
            mine = slice(words.bounds[i], words.bounds[i + 1])
            keep, starts = ~covered[mine], words.starts[mine]
            ends = np.append(starts[1:], words.ends[mine][-1])  # a word goes with the white space after it
            edges = np.flatnonzero(np.diff(np.concatenate([[False], keep, [False]]).astype(np.int8)))
            text = b"".join(words.data[starts[a] : ends[b - 1]].tobytes() for a, b in edges.reshape(-1, 2)).decode("utf-8")
        out.append(text)
    return pa.array(out, pa.string()), words.counts, removed


def cut_repeats(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with its repeated passages cut out of ``text``, and the columns ``n_words`` and ``n_removed``.

    A word goes when it lies in a run of ``size`` words that also starts in a
    document with a smaller ``doc_id``; runs are judged on the input, not on
    what is left.  Other columns stay as they are.  Texts that lose nothing stay
    as they are, missing ones too; both have counts.  Rows without an id are
    neither cut nor compared, and rows that repeat an id count as one document.
    An empty table gives an empty result.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    rest = F.struct(*(F.col(f"`{c}`") for c in others)) if others else F.lit(0)
    whole = docs.select("doc_id", "text", rest.alias("rest"))
    named = whole.filter("doc_id is not null")

    digests = materialize(named.select("doc_id", F.sha2(joined_words("text"), 256).alias("digest")), "word-digests")
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    copies = digests.join(firsts.filter("first_id < last_id"), "digest").filter("doc_id > first_id")
    copies = materialize(copies.select("doc_id").distinct(), "whole-copies")

    shared = _anchors(named, size).groupBy("anchor").agg(F.count("*").alias("documents")).filter("documents > 1")
    shared = materialize(shared.select("anchor"), "shared-anchors")
    seeds = _anchors(named, size).join(shared, "anchor").join(copies, "doc_id", "left_anti")
    seeds = materialize(seeds.groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors")), "seeds")

    # Both joins below read the same columns of the documents by id, so Spark shuffles the texts once.
    windows = _extended(named.join(seeds, "doc_id"), size)
    first = windows.groupBy("window").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    repeated = windows.join(first.filter("first_id < last_id"), "window").filter("doc_id > first_id")
    repeated = repeated.groupBy("doc_id").agg(F.collect_list("window").alias("windows"), F.lit(False).alias("copy"))
    found = repeated.unionByName(copies.select("doc_id", F.lit(None).cast("array<long>").alias("windows"), F.lit(True).alias("copy")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                windows = part.column("windows").to_pylist()
                if any(part.column("copy").to_pylist()):
                    own = Windows(part.column("text"), size)
                    begins = np.searchsorted(own.rows, np.arange(part.num_rows + 1))
                    for i, copy in enumerate(part.column("copy").to_pylist()):
                        if copy:
                            windows[i] = own.hashes[begins[i] : begins[i + 1]].view(np.int64)
                text, n_words, n_removed = cut_texts(part.column("text"), windows, size)
                columns = [part.column("doc_id"), text, part.column("rest"), pa.array(n_words), pa.array(n_removed)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "rest", "n_words", "n_removed"])

    judged = named.join(found, "doc_id", "left").unionByName(whole.filter("doc_id is null"), allowMissingColumns=True)
    schema = StructType([*whole.schema, StructField("n_words", LongType()), StructField("n_removed", LongType())])
    done = judged.select("doc_id", "text", "rest", "windows", "copy").mapInArrow(cut, schema)
    columns = {"doc_id": F.col("doc_id"), "text": F.col("text")} | {c: F.col("rest")[c].alias(c) for c in others}
    return done.select(*(columns[c] for c in docs.columns), "n_words", "n_removed")


def joined_words(column: str) -> Column:
    """The words of a text joined by one space; empty if it is missing."""
    return F.btrim(F.regexp_replace(F.coalesce(column, F.lit("")), SPACES, " "), F.lit(" "))


def repeated_passage_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document of ``root`` repeats earlier ones, and a checksum of the words that stay."""
    docs = cut_repeats(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(joined_words("text"), 256).alias("kept_sha256"))
