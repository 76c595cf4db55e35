"""Words of Arrow text batches as 64-bit hashes, computed a few megabytes at a time.

A word is a maximal run of bytes other than the space and the control
characters 0x09 to 0x0D.  All functions work on whole texts; a missing text has
no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

CHUNK_BYTES = 4 << 20
SEGMENT_BYTES = 1 << 17

#: One random value per byte; a word's hash is the sum of its bytes' values times powers of BASE, modulo 2**64.
BYTE_VALUES = np.random.default_rng(20).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base & MASK, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


POWERS, INVERSES = (_powers(b, SEGMENT_BYTES) for b in (BASE, pow(BASE, -1, 1 << 64)))


def chunks(batch: pa.RecordBatch, column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts hold about ``limit`` bytes (one row at least), to bound working memory."""
    if not batch.num_rows:
        return
    offsets, _ = text_buffers(batch.column(column))
    offsets = offsets.astype(np.int64)
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row offsets and the bytes they point into; missing texts are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if data is None or not len(texts):
        return np.zeros(len(texts) + 1, dtype=width), np.zeros(0, dtype=np.uint8)
    rows = np.frombuffer(offsets, dtype=width)[texts.offset : texts.offset + len(texts) + 1]
    return rows, np.frombuffer(data, dtype=np.uint8)


class Words:
    """The words of a batch of texts.

    ``data`` holds the texts' bytes, ``starts`` and ``ends`` each word's span in
    it, and ``bounds`` the words of each row: row i has words
    ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array, lower: bool = False) -> None:
        rows, data = text_buffers(texts)
        rows = rows.astype(np.int64)
        data, rows = data[rows[0] : rows[-1]], rows - rows[0]
        self.data = LOWER[data] if lower else data
        inside = ~SPACE[data]
        before, after = np.zeros(len(data), dtype=bool), np.zeros(len(data), dtype=bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[rows[:-1][rows[:-1] < len(data)]] = False  # a word ends with its text
        after[rows[1:][rows[1:] > 0] - 1] = False
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.bounds = np.searchsorted(self.starts, rows)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        out = np.empty(len(self), dtype=np.uint64)
        i = 0
        while i < len(self):
            first = self.starts[i]
            j = max(i + 1, int(np.searchsorted(self.ends, first + SEGMENT_BYTES, side="right")))
            starts, ends = self.starts[i:j] - first, self.ends[i:j] - first
            size = int(ends[-1])
            powers = POWERS if size <= SEGMENT_BYTES else _powers(BASE, size)
            sums = np.zeros(size + 1, dtype=np.uint64)
            np.cumsum(BYTE_VALUES[self.data[first : first + size]] * powers[:size], out=sums[1:])
            out[i:j] = (sums[ends] - sums[starts]) * INVERSES[starts]
            i = j
        return mixed(out)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of a 64-bit mixing hash)."""
    values = values ^ (values >> np.uint64(33))
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words, by its first word's place."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size if n else 0):
        total *= np.uint64(BASE)
        total += hashes[i : i + n]
    return mixed(total)
