"""Pack whole documents into as few training sequences as possible, by bin completion.

Only documents longer than a sequence are cut.  A sequence is begun with the
longest document left and completed by a set of others.  Sets are tried fullest
first, leaving out those that another set dominates: where a further document
would still fit, or a longer one could take a member's place.  A branch ends
when the padding so far rules out a better packing than the best one known,
which is at first that of best fit.

Each task packs the documents it reads.  Those in sequences that it could not
fill are packed again, with those of many other tasks.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.word_tokens import TOKENIZER_FILE, WordEncoder
from llm.words import chunks
from tiered.session import materialize

SEQUENCE_TOKENS = 4096
END_ID = 1
CHUNK_BYTES = 16 << 20

#: Sets of documents looked at to complete one sequence, those tried in turn, and sequences completed in one search, per document.
SETS_SEEN = 24
SETS_TRIED = 3
STEPS_PER_DOCUMENT = 4

#: Documents that a task packs at once, and those it may hold back for later ones.
TOGETHER = 1024
HELD_BACK = 256

FIELDS = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64())]
PIECES = pa.schema([*FIELDS, ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])
PIECE_COLUMNS = "doc_id long, piece int, start long, length long, sequence_id long, offset long, ids binary"


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Put each length, longest first, where it leaves the least room; ``lengths`` ascend."""
    rooms, bins = [], []
    for length in reversed(lengths):
        i = bisect_left(rooms, (length, -1))
        if i < len(rooms):
            room, number = rooms.pop(i)
            bins[number].append(length)
        else:
            room, number = capacity, len(bins)
            bins.append([length])
        insort(rooms, (room - length, number))
    return bins


def completions(lengths: list[int], room: int, seen: int = SETS_SEEN, tried: int = SETS_TRIED) -> list[tuple[int, tuple[int, ...]]]:
    """Undominated sets of ``lengths`` (ascending) that fit into ``room``, with the room they leave, fullest first.

    A set is given by its places in ``lengths``, descending.
    """
    found, full = [], 0
    branches = [(room, len(lengths), (), room + 1)]
    while branches and seen and full < tried:
        left, end, taken, shortest_passed = branches.pop()
        i = bisect_right(lengths, left, 0, end) - 1
        if i >= 0:
            below = bisect_left(lengths, lengths[i], 0, i)
            branches.append((left, below, taken, lengths[i]))
            branches.append((left - lengths[i], i, (*taken, i), shortest_passed))
            continue
        seen -= 1
        if left < shortest_passed and not _replaceable(lengths, taken, left):
            found.append((left, taken))
            full += left == 0
    return sorted(found)[:tried]


def _replaceable(lengths: list[int], taken: tuple[int, ...], left: int) -> bool:
    """Whether a longer length that is not taken could take a member's place."""
    members = set(taken)
    for i in taken:
        longer = bisect_right(lengths, lengths[i])
        while longer in members:
            longer += 1
        if longer < len(lengths) and lengths[longer] <= lengths[i] + left:
            return True
    return False


def complete_bins(lengths: list[int], capacity: int, steps: int | None = None) -> list[list[int]]:
    """Divide ``lengths``, none above ``capacity``, among as few bins as a search of ``steps`` completed bins finds."""
    lengths = sorted(lengths)
    best, total = best_fit(lengths, capacity), sum(lengths)
    fewest, limit = -(-total // capacity), len(best)  # a packing with as many bins is taken too, as it has fuller ones
    steps = STEPS_PER_DOCUMENT * len(lengths) if steps is None else steps
    branches = [(lengths, 0, None)]
    while branches and steps:
        left, padding, chain = branches.pop()
        if padding > limit * capacity - total:
            continue
        if not left:
            best = []
            while chain:
                chain, taken = chain
                best.append(taken)
            if len(best) <= fewest:
                break
            limit = len(best) - 1
            continue
        steps -= 1
        longest, others = left[-1], left[:-1]
        for room, places in reversed(completions(others, capacity - longest)):
            rest = others.copy()
            for i in places:
                del rest[i]
            branches.append((rest, padding + room, (chain, [longest, *(others[i] for i in places)])))
    return best


class WholePacker:
    """Gives pieces ``(doc_id, piece, start, ids)`` their sequences; ``waiting`` holds those without one, by length."""

    def __init__(self, capacity: int, first_sequence: int) -> None:
        self.capacity, self.sequence = capacity, first_sequence
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.count = 0
        self.rows: list[tuple] = []

    def add(self, piece: tuple) -> None:
        length = len(piece[3])
        if length == self.capacity:
            self._close([piece])
            return
        self.waiting[length].append(piece)
        self.count += 1
        if self.count == TOGETHER + HELD_BACK:
            self.pack(HELD_BACK)

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, number, start, ids in pieces:
            self.rows.append((doc_id, number, start, len(ids), self.sequence, offset, ids.tobytes()))
            offset += len(ids)
        self.sequence += 1

    def pack(self, held_back: int) -> None:
        """Pack what waits, and hold back up to ``held_back`` pieces from the sequences with the most room."""
        bins = complete_bins([n for n, pieces in self.waiting.items() for _ in pieces], self.capacity)
        kept: dict[int, list[tuple]] = defaultdict(list)
        for lengths in sorted(bins, key=sum):
            pieces = [self.waiting[n].pop() for n in lengths]
            if sum(lengths) < self.capacity and len(pieces) <= held_back:
                held_back -= len(pieces)
                for piece in pieces:
                    kept[len(piece[3])].append(piece)
            else:
                self._close(pieces)
        self.waiting, self.count = kept, sum(map(len, kept.values()))

    def leave(self) -> None:
        """Hand on what waits without a sequence."""
        for pieces in self.waiting.values():
            self.rows.extend((doc_id, number, start, len(ids), None, None, ids.tobytes()) for doc_id, number, start, ids in pieces)
        self.waiting, self.count = defaultdict(list), 0

    def take(self) -> pa.RecordBatch:
        columns = zip(*self.rows) if self.rows else [[]] * len(PIECES)
        self.rows, arrays = [], [pa.array(column, field.type) for column, field in zip(columns, PIECES)]
        return pa.RecordBatch.from_arrays(arrays, schema=PIECES)


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> bytes:
    """The file ``name`` of a tokenizer folder (by default the one TOKENIZER_DIR names), to be sent along with tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def pack_whole_documents(
    docs: DataFrame, tokenizer: bytes | None = None, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """Place every document's tokens, each followed by ``end_id``, in sequences of at most ``capacity``.

    Documents that fit stay whole; longer ones are cut into pieces of
    ``capacity``, the last of which may be shorter.  Returns one row per piece:
    doc_id, piece (from 0), start (the document's tokens before it), length,
    sequence_id, offset (its place in the sequence, gapless from 0) and ids
    (little-endian unsigned 32-bit values).  A missing or blank text is its end
    token alone; a row without an id is packed like any other; rows that repeat
    an id are packed each.  Only doc_id and text are read; an empty table gives
    no pieces.
    """
    tokenizer = tokenizer or read_tokenizer()

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = WordEncoder(tokenizer), WholePacker(capacity, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for part in chunks(batch, limit=CHUNK_BYTES):
                ids, bounds = encoder.encode(part.column("text"))
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                bounds = bounds + np.arange(len(bounds))
                for doc_id, begin, end in zip(part.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                    for number, start in enumerate(range(begin, end, capacity)):
                        packer.add((doc_id, number, start - begin, ids[start : min(start + capacity, end)].copy()))
                yield packer.take()
        packer.pack(HELD_BACK)
        packer.leave()
        yield packer.take()

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = WholePacker(capacity, -1 - (TaskContext.get().partitionId() + 1 << 40))
        for batch in batches:
            for doc_id, number, start, ids in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "piece", "start", "ids"))):
                packer.add((doc_id, number, start, np.frombuffer(ids, dtype="<u4")))
            yield packer.take()
        packer.pack(0)
        yield packer.take()

    packed = materialize(docs.select("doc_id", "text").mapInArrow(first, PIECE_COLUMNS), "packed-pieces")
    # A scan reads the small rests of many tasks in one partition.
    rests = packed.filter("sequence_id is null").mapInArrow(again, PIECE_COLUMNS)
    return packed.filter("sequence_id is not null").unionByName(rests)


def whole_packing_report(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of the documents of ``root`` lies, with a checksum of its ids."""
    pieces = pack_whole_documents(spark.read.parquet(f"{root}/documents.parquet"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
