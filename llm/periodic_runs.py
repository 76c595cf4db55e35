"""Find stretches of a text that repeat themselves, and cut each down to its first period.

A run is a stretch of words in which words a period apart are identical, over
several periods, and which no neighbouring word continues.  "ha ha ha ha ha ha"
is a run of period 1; a pasted list that starts over and over is one of its
length.

Suffixes of a text that start alike are classes, nested by how many words they
share.  Edges between neighbours of the suffix order are taken by decreasing
common length, as in Kruskal's algorithm, and unite classes, each an ordered
set of positions.  Two positions that become neighbours in a united set, with a
distance that the common length covers, are the seed of a run: its period is
the distance, and it reaches that far beyond the common length.  Only words
that lie in a repeated stretch of a few words take part.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.words import BASE, SPACE, Words, chunks, grams, mixed, text_buffers

MIN_WORDS = 6
MIN_PERIODS = 4

CHUNK_BYTES = 8 << 20

FOUND = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"
RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def suffix_classes(codes: np.ndarray) -> list[np.ndarray]:
    """Classes of equal stretches of 1, 2, 4, ... codes from each position on, until no two are equal.

    The last code must be unlike all others.  A class has the number that its first
    member has in an order of the suffixes in which those that start alike lie together.
    """
    _, inverse, sizes = np.unique(codes, return_inverse=True, return_counts=True)
    rank = (np.cumsum(sizes) - sizes).astype(np.int32)[inverse]
    levels, reach, active = [rank], 1, np.flatnonzero(sizes[inverse] > 1)
    while len(active):
        follower = rank[np.minimum(active + reach, len(codes) - 1)]
        key = rank[active].astype(np.int64) << 32 | follower
        order = np.argsort(key)
        active, key = active[order], key[order]
        place = np.arange(len(key), dtype=np.int32)
        new_class, new_part = np.ones((2, len(key)), dtype=bool)
        new_part[1:] = key[1:] != key[:-1]
        new_class[1:] = key[1:] >> 32 != key[:-1] >> 32
        within = np.maximum.accumulate(place * new_part) - np.maximum.accumulate(place * new_class)
        rank = rank.copy()
        rank[active] += within
        levels.append(rank)
        alone = new_part & np.append(new_part[1:], True)
        active, reach = active[~alone], 2 * reach
    return levels


def neighbour_edges(levels: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours of the suffix order that share ``least`` codes or more, and how many, by decreasing number."""
    order = np.empty(len(levels[-1]), dtype=np.int64)
    order[levels[-1]] = np.arange(len(order))
    left, right = order[:-1], order[1:]
    start = min(least.bit_length() - 1, len(levels) - 1)
    alike = levels[start][left] == levels[start][right]
    left, right = left[alike], right[alike]
    common = np.zeros(len(left), dtype=np.int64)
    for level in range(len(levels) - 1, -1, -1):
        common += (levels[level][left + common] == levels[level][right + common]).astype(np.int64) << level
    long = np.flatnonzero(common >= least)
    long = long[np.argsort(-common[long], kind="stable")]
    return left[long], right[long], common[long]


def seeds(left: np.ndarray, right: np.ndarray, common: np.ndarray, min_periods: int) -> list[tuple[int, int, int]]:
    """``(position, distance, common length)`` of positions that become neighbours while classes are united.

    Only those whose common length covers ``min_periods - 1`` distances are given.
    """
    found, classes = [], {}
    for a, b, length in zip(left.tolist(), right.tolist(), common.tolist()):
        into, other = classes.get(a) or [a], classes.get(b) or [b]
        if len(into) < len(other):
            into, other = other, into
        if len(into) == 1:
            classes[into[0]] = into
        furthest = length // (min_periods - 1)
        for position, following in zip(other, [*other[1:], None]):
            i = bisect(into, position)
            # A neighbour from the same class was one before.
            if i and position - into[i - 1] <= furthest and classes.get(into[i - 1]) is into:
                found.append((into[i - 1], position - into[i - 1], length))
            if i < len(into) and into[i] - position <= furthest and (following is None or into[i] < following):
                found.append((position, into[i] - position, length))
            into.insert(i, position)
        for position in other:
            classes[position] = into
    return found


def find_runs(codes: np.ndarray, min_length: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> np.ndarray:
    """Start, length and period of every run among ``codes``, by start and period; the last code must be unlike all others."""
    least = common_words(min_length, min_periods)
    runs = np.array(seeds(*neighbour_edges(suffix_classes(codes), least), min_periods), dtype=np.int64).reshape(-1, 3)
    start, period, common = runs.T
    # Before the first position stands the last code, which equals none.
    longest = (codes[start - 1] != codes[start - 1 + period]) & (common + period >= min_length)
    runs = np.stack([start, common + period, period], axis=1)[longest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def common_words(min_length: int, min_periods: int) -> int:
    """How many words any run shares, at least, with itself one period on."""
    return min(max(min_length - period, (min_periods - 1) * period) for period in range(1, min_length + 1))


def repetitive_rows(words: Words, size: int) -> np.ndarray:
    """Texts in which some ``size`` consecutive words occur twice (or seem to, by their hash)."""
    owner = np.repeat(np.arange(len(words.counts), dtype=np.uint64), words.counts)
    keys = grams(words.hashes(), size)
    first, last = owner[: len(keys)], owner[len(owner) - len(keys) :]
    keys, first = keys[first == last], first[first == last]
    keys = mixed(keys + first * np.uint64(BASE))
    ordered = np.sort(keys)
    return np.unique(first[np.isin(keys, ordered[1:][ordered[1:] == ordered[:-1]])]).astype(np.int64)


def runs_of_texts(words: Words, min_length: int, min_periods: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of a batch of texts, and the text of each; starts count from the batch's first word."""
    rows = repetitive_rows(words, common_words(min_length, min_periods))
    if not len(rows):
        return np.zeros((0, 3), dtype=np.int64), rows
    sizes = words.counts[rows]
    closes = np.cumsum(sizes + 1) - 1  # each text is followed by a code of its own
    shift = words.bounds[rows] - (closes - sizes)
    own = np.arange(sizes.sum()) + np.repeat(words.bounds[rows] - (np.cumsum(sizes) - sizes), sizes)
    names = pa.array([words.data[a:b].tobytes() for a, b in zip(words.starts[own].tolist(), words.ends[own].tolist())], pa.binary())
    names = names.dictionary_encode()
    codes = np.arange(closes[-1] + 1) + (len(rows) * len(names.dictionary))
    inside = np.ones(len(codes), dtype=bool)
    inside[closes] = False
    codes[inside] = names.indices.to_numpy() + np.repeat(np.arange(len(rows)) * len(names.dictionary), sizes)
    runs = find_runs(codes, min_length, min_periods)
    text = np.searchsorted(closes, runs[:, 0])
    runs[:, 0] += shift[text]
    return runs, rows[text]


def without_repeats(texts: pa.Array, words: Words, runs: np.ndarray) -> pa.Array:
    """The words of each text joined by one space, without those that ``runs`` repeat after their first period."""
    delta = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(delta, runs[:, 0] + runs[:, 2], 1)
    np.add.at(delta, runs[:, 0] + runs[:, 1], -1)
    dropped = np.cumsum(delta[:-1]) > 0
    data, keep = words.data.copy(), ~SPACE[words.data]
    for a, b in np.flatnonzero(np.diff(np.concatenate([[False], dropped, [False]]).astype(np.int8))).reshape(-1, 2):
        keep[words.starts[a] : words.ends[b - 1]] = False
    kept = np.flatnonzero(~dropped)
    owner = np.repeat(np.arange(len(texts)), words.counts)[kept]
    gaps = words.ends[kept[:-1][owner[1:] == owner[:-1]]]  # after every word but a text's last
    keep[gaps], data[gaps] = True, 0x20
    rows, _ = text_buffers(texts)
    offsets = np.concatenate([[0], np.cumsum(keep)])[rows.astype(np.int64) - int(rows[0])].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(data[keep])])


def periodic_runs(docs: DataFrame, min_length: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """The runs of every text, and the text without their repeats.

    A run has at least ``min_length`` words and ``min_periods`` (two or more)
    times its period.  Returns one row per row of ``docs``: doc_id, n_words, runs
    (start, counted in words from 0, length and smallest period, by start and
    period) and text, the words joined by one space without those that lie in a
    run after its first period.  A missing or blank text has no words, no runs
    and an empty text.  Only doc_id and text are read, and rows that repeat an id
    or have none are treated each by itself.  An empty table gives no rows.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, limit=CHUNK_BYTES):
                words = Words(part.column("text"))
                runs, rows = runs_of_texts(words, min_length, min_periods)
                text = without_repeats(part.column("text"), words, runs)
                runs[:, 0] -= words.bounds[rows]
                bounds = np.searchsorted(rows, np.arange(part.num_rows + 1)).astype(np.int32)
                fields = pa.StructArray.from_arrays([pa.array(column) for column in runs.T], fields=list(RUNS.value_type))
                columns = [part.column("doc_id"), pa.array(words.counts), pa.ListArray.from_arrays(pa.array(bounds), fields), text]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "text"])

    return docs.select("doc_id", "text").mapInArrow(find, FOUND)


def run_report(docs: DataFrame) -> DataFrame:
    """The longest run of every text, and checksums of all its runs and of the text without repeats."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), -r.start, -r.period)))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    lines = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    found = periodic_runs(docs).withColumn("longest", longest)
    length, start, period = F.col("longest.length"), -F.col("longest.col2"), -F.col("longest.col3")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.expr("1000 * longest.length div -longest.col3").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
