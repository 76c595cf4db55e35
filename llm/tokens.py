"""Byte-level BPE token ids of text batches, encoding each distinct word once per batch.

The vocabulary's split pattern never lets a token run from a visible character
into white space, so a text may be cut before any white space that follows a
visible ASCII character, and the parts encoded on their own.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from llm.words import SPACE, text_buffers

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANKS_FILE = "byte_bpe_50k.tiktoken"

VISIBLE = np.zeros(256, dtype=bool)
VISIBLE[0x21:0x7F] = True


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """The rank file ``name`` of a tokenizer folder (by default the one TOKENIZER_DIR names), to be sent along with tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class Encoder:
    """Encodes Arrow string arrays; only the names of ``special`` tokens in a text become their ids."""

    def __init__(self, ranks: bytes, special: Mapping[str, int] | None = None) -> None:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._bpe = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens=dict(special or {}))
        self._special = "|".join(map(re.escape, special or ()))
        self.widths = np.zeros(max(table.values()) + 1, dtype=np.int64)
        for token, rank in table.items():
            self.widths[rank] = len(token)

    def _parts(self, texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
        rows, data = text_buffers(texts)
        base = int(rows[0])
        rows = rows.astype(np.int64) - base
        data = data[base : base + int(rows[-1])]
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[1:-1] = SPACE[data[1:]] & VISIBLE[data[:-1]]
        cut[rows] = True
        cuts = np.flatnonzero(cut)
        parts = pa.Array.from_buffers(
            pa.large_binary(), max(0, len(cuts) - 1), [None, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(data))]
        )
        return np.searchsorted(cuts, rows), parts.dictionary_encode()

    def distinct(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all distinct parts in a row, and where each part's ids begin and how many they are."""
        if not len(parts):
            return np.zeros(0, dtype=np.int32), np.zeros((2, 0), dtype=np.int64)
        _, offsets, data = parts.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[: len(parts) + 1]
        data = np.frombuffer(data, dtype=np.uint8)
        regular = SPACE[data[offsets[:-1]]] & VISIBLE[data[offsets[1:] - 1]]  # these may be encoded side by side
        if self._special:
            regular &= ~pc.match_substring_regex(parts, self._special).to_numpy(zero_copy_only=False)
        together = data[: offsets[-1]][np.repeat(regular, np.diff(offsets))].tobytes().decode("utf-8")
        ids = np.array(self._bpe.encode_ordinary(together), dtype=np.int32)
        ends = np.searchsorted(np.cumsum(self.widths[ids]), np.cumsum(np.diff(offsets)[regular]), side="left") + 1
        alone = [self._bpe.encode(v.decode("utf-8"), allowed_special="all", disallowed_special=()) for v in parts.filter(pa.array(~regular)).to_pylist()]
        begins, counts = np.zeros((2, len(parts)), dtype=np.int64)
        counts[regular] = np.diff(ends, prepend=0)
        begins[regular] = ends - counts[regular]
        counts[~regular] = sizes = np.fromiter(map(len, alone), dtype=np.int64, count=len(alone))
        begins[~regular] = len(ids) + np.cumsum(sizes) - sizes
        return np.concatenate([ids, *(np.array(a, dtype=np.int32) for a in alone)]), np.stack([begins, counts])

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """How many tokens each text has."""
        rows, parts = self._parts(texts)
        _, (_, counts) = self.distinct(parts.dictionary)
        codes = parts.indices.to_numpy(zero_copy_only=False)
        total = np.concatenate([[0], np.cumsum(counts[codes])]) if len(codes) else np.zeros(1, dtype=np.int64)
        return np.diff(total[rows])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, and the bounds of each text's ids: text i has ``ids[bounds[i]:bounds[i + 1]]``."""
        rows, parts = self._parts(texts)
        ids, (begins, counts) = self.distinct(parts.dictionary)
        codes = parts.indices.to_numpy(zero_copy_only=False)
        if not len(codes):
            return np.zeros(0, dtype=np.int32), np.zeros(len(texts) + 1, dtype=np.int64)
        each = counts[codes]
        total = np.concatenate([[0], np.cumsum(each)])
        places = np.arange(total[-1]) + np.repeat(begins[codes] - total[:-1], each)
        return ids[places], total[rows]
