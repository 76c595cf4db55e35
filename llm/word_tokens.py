"""Token ids under a BPE vocabulary with word ends, which drops white space and case.

The tokenizer's file says what the ids are; a faster encoder gets them.  Each
word part is closed by a byte that stands for the vocabulary's mark of a word's
end, so the merges become those of a plain byte-level vocabulary.  Each distinct
word of a batch is encoded once.  The few words for which this may not hold, those
with control characters or the names of special tokens, go to the tokenizer itself.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from tokenizers import Tokenizer

from llm.tokens import Encoder
from llm.words import SPACE, text_buffers

TOKENIZER_FILE = "word_bpe_49k.json"
WORD_END = "</w>"

WORD_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def newer_letters() -> np.ndarray:
    """Whether each code point is a letter or digit to ``regex`` only, whose Unicode is newer than the tokenizer's, to which it is a sign."""
    points = np.delete(np.arange(0x110000, dtype="<u4"), slice(0xD800, 0xE000)).tobytes().decode("utf-32-le")
    newer = np.zeros(0x110000, dtype=bool)
    newer[[ord(c) for c in regex.findall(r"[\p{L}\p{N}]", points) if unicodedata.category(c) == "Cn"]] = True
    return newer


NEWER_LETTERS = newer_letters()


def byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte: itself where it can be seen, else one from U+0100 on."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in seen]
    return {chr(byte): byte for byte in seen} | {chr(0x100 + i): byte for i, byte in enumerate(hidden)}


class WordEncoder(Encoder):
    """Encodes Arrow string arrays as the tokenizer of the given file does."""

    def __init__(self, tokenizer: bytes) -> None:
        form = json.loads(tokenizer)
        vocabulary, merges, letters = form["model"]["vocab"], form["model"]["merges"], byte_letters()
        merged = ["".join(pair if isinstance(pair, list) else pair.split(" ")) for pair in merges]
        # A letter joins its word's end before anything else; then the merges follow in their order.
        names = dict.fromkeys([*letters, *(letter + WORD_END for letter in letters), *merged])
        self._ids = np.array([vocabulary[name] for name in names], dtype=np.int32)
        table = {}
        for rank, name in enumerate(names):
            plain = name.removesuffix(WORD_END)
            table[bytes(letters[c] for c in plain) + b"\0" * (plain != name)] = rank
        self._bpe = tiktoken.Encoding("words", pat_str=r"[^\x00\s]+\x00| ", mergeable_ranks=table, special_tokens={})
        self._space = table[b" "]
        self._whole = Tokenizer.from_str(tokenizer.decode("utf-8"))
        special = "|".join(regex.escape(token["content"]) for token in form["added_tokens"])
        self._odd = regex.compile(r"[\x00-\x1F\x7F-\x9F]" + ("|" + special if special else ""))

    def _is_odd(self, text: str) -> bool:
        """Whether ``text`` has something that only the tokenizer itself splits rightly."""
        if self._odd.search(text):
            return True
        return not text.isascii() and bool(NEWER_LETTERS[np.frombuffer(text.encode("utf-32-le"), dtype="<u4")].any())

    def _parts(self, texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
        """Every text as words with the white space after them, which is one or more spaces."""
        rows, data = text_buffers(texts)
        base = int(rows[0])
        rows = rows.astype(np.int64) - base
        data = np.insert(data[base : base + int(rows[-1])], rows[1:], 0x20)
        rows += np.arange(len(rows))
        blank = SPACE[data]
        data[blank] = 0x20
        cut = np.ones(len(data) + 1, dtype=bool)
        cut[1:-1] = blank[:-1] & ~blank[1:]
        cut[rows] = True
        cuts = np.flatnonzero(cut)
        parts = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
        return np.searchsorted(cuts, rows), parts.dictionary_encode()

    def distinct(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not len(parts):
            return np.zeros(0, dtype=np.int32), np.zeros((2, 0), dtype=np.int64)
        _, offsets, data = parts.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[: len(parts) + 1]
        text, odd = data.to_pybytes()[: offsets[-1]].decode("utf-8"), {}
        if self._is_odd(text):
            words = [part.decode("utf-8") for part in parts.to_pylist()]
            odd = {i: self._whole.encode(word, add_special_tokens=False).ids for i, word in enumerate(words) if self._is_odd(word)}
            text = "".join(" " * word.count(" ") if i in odd else word for i, word in enumerate(words))
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()  # "Σ" has one small form here, also at a word's end
        ranks = np.array(self._bpe.encode_ordinary(WORD_PARTS.sub("\\g<0>\0", text)), dtype=np.int32)
        gaps = np.flatnonzero(ranks == self._space)
        spaces = np.add.reduceat(np.frombuffer(data, dtype=np.uint8)[: offsets[-1]] == 0x20, offsets[:-1], dtype=np.int64)
        last = np.cumsum(spaces) - 1
        ends = gaps[last] - last
        counts = np.diff(ends, prepend=0)
        begins, ids = ends - counts, self._ids[ranks[ranks != self._space]]
        for i, own in odd.items():
            begins[i], counts[i] = len(ids), len(own)
            ids = np.append(ids, np.array(own, dtype=np.int32))
        return ids, np.stack([begins, counts])
