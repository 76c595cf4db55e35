"""Pack documents' tokens into training sequences of a fixed length, with hardly any padding.

Each task packs the documents it reads, so packing needs no shuffle.  Whole
windows are cut off long documents first.  The rests are packed by minimum bin
slack: for the longest rest left, a subset-sum table (one bitset per step) finds
the multiset of other lengths that fills the window closest to its capacity, and
is traced back to the counts to take.  Rests that complete no window wait for
the next documents; what is left at the end of a task is laid end to end and
cut at the windows' bounds, so a task pads one sequence at most.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.tokens import Encoder, read_ranks
from llm.words import chunks

SEQUENCE_TOKENS = 1024
END_ID = 0

#: What the tokenizer makes of its special token's name in a text.
SPECIAL = {"<|endoftext|>": 50256}

CHUNK_BYTES = 8 << 20

PIECES = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")] + [("ids", pa.binary())]
)


def closest_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length to take so that their sum comes closest to ``room`` without passing it."""
    sums, steps, full = 1, [], (1 << (room + 1)) - 1
    for length in sorted((n for n, count in counts.items() if count and n <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left and not sums >> room:
            times = min(times, left)
            steps.append((length, times, sums))
            sums |= (sums << length * times) & full
            left -= times
            times *= 2
        if sums >> room:
            break
    target, taken = sums.bit_length() - 1, Counter()
    for length, times, before in reversed(steps):
        if not before >> target & 1:
            taken[length] += times
            target -= length * times
    return taken


class Packer:
    """Assigns pieces ``(doc_id, start, ids, doc_tokens)`` to sequences; ``rests`` holds those still waiting, by length."""

    def __init__(self, capacity: int, first_sequence: int) -> None:
        self.capacity, self.sequence = capacity, first_sequence
        self.rests: dict[int, list[tuple]] = defaultdict(list)
        self.rows: list[tuple] = []

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            self.rows.append((doc_id, start, len(ids), doc_tokens, self.sequence, offset, ids.tobytes()))
            offset += len(ids)
        self.sequence += 1

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            self._close([(doc_id, start, ids[start : start + self.capacity], len(ids))])
        if whole < len(ids):
            self.rests[len(ids) - whole].append((doc_id, whole, ids[whole:], len(ids)))

    def fill(self) -> None:
        """Close every window that the waiting rests can fill completely."""
        counts = {n: len(rests) for n, rests in self.rests.items()}
        for longest in sorted(counts, reverse=True):
            while counts[longest]:
                counts[longest] -= 1
                taken = closest_fill(counts, self.capacity - longest)
                if longest + sum(n * times for n, times in taken.items()) < self.capacity:
                    counts[longest] = 0  # waits
                    break
                taken[longest] += 1
                self._close([self.rests[n].pop() for n, times in taken.items() for _ in range(times)])
                for n, times in taken.items():
                    counts[n] -= times - (n == longest)

    def finish(self) -> None:
        """Lay the waiting rests end to end, cutting them where a window is full."""
        window, room = [], self.capacity
        for rests in self.rests.values():
            for doc_id, start, ids, doc_tokens in rests:
                while len(ids):
                    piece, ids = ids[:room], ids[room:]
                    window.append((doc_id, start, piece, doc_tokens))
                    start, room = start + len(piece), room - len(piece)
                    if not room:
                        self._close(window)
                        window, room = [], self.capacity
        if window:
            self._close(window)
        self.rests.clear()

    def take(self) -> pa.RecordBatch:
        columns = zip(*self.rows) if self.rows else [[]] * len(PIECES)
        self.rows, arrays = [], [pa.array(column, field.type) for column, field in zip(columns, PIECES)]
        return pa.RecordBatch.from_arrays(arrays, schema=PIECES)


def pack_documents(
    docs: DataFrame,
    ranks: bytes | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    special: Mapping[str, int] | None = None,
) -> DataFrame:
    """Cut and pack every document's tokens, each followed by ``end_id``, into sequences of ``capacity``.

    Returns one row per piece: doc_id, start (the document's tokens before it),
    length, doc_tokens (with the end token), sequence_id, offset (its place in
    the sequence, gapless from 0) and ids (little-endian unsigned 32-bit
    values).  Names of ``special`` tokens in a text become their ids, others are ordinary text.  A missing or empty text is its end token alone; a row without an
    id is packed like any other; rows that repeat an id are packed each.  Only
    doc_id and text are read; an empty table gives no pieces.
    """
    ranks = ranks or read_ranks()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks, special)
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for part in chunks(batch, limit=CHUNK_BYTES):
                ids, bounds = encoder.encode(part.column("text"))
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                bounds = bounds + np.arange(len(bounds))
                for i, doc_id in enumerate(part.column("doc_id").to_pylist()):
                    packer.add(doc_id, ids[bounds[i] : bounds[i + 1]])
                packer.fill()
                packer.rests = defaultdict(list, {n: [(d, s, r.copy(), t) for d, s, r, t in w] for n, w in packer.rests.items() if w})
                yield packer.take()
        packer.finish()
        yield packer.take()

    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(pack, schema)


def packing_report(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of the documents of ``root`` lies, with a checksum of its ids."""
    pieces = pack_documents(spark.read.parquet(f"{root}/documents.parquet"), special=SPECIAL)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
