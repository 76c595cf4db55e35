"""Encode texts into the pieces of a SentencePiece BPE model, and decode them, however long a text is.

The ids are those that the model itself gives.  White space is written as ``▁``,
one is put in front of the text, and characters without a piece become bytes.

A merge joins neighbouring characters only if some piece has them side by side.
Between any other two, as at the end of a word, a text can be cut without a
change to its ids.  A giant text is cut at such borders and its chunks are
encoded independently.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2

from tiered.session import materialize

MODEL_FILE = "piece_bpe_32k.model"
CHUNK_CHARACTERS = 32_768
# Scores at or below this say that the model gives a piece no rank: runs of gaps.
UNRANKED = -1e8
UNKNOWN_PENALTY = 10.0
ROWS_AT_ONCE = 64
GAP = "▁"

ENCODED = "doc_id long, row long, chunk long, ids array<int>, score double, text_crc32 long"


def read_model(folder: str | None = None, name: str = MODEL_FILE) -> bytes:
    """The model file ``name`` of a tokenizer folder (by default the one TOKENIZER_DIR names), to be sent along with tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class Pieces:
    """The pieces of a model, which encodes texts already written with gaps."""

    def __init__(self, model: bytes) -> None:
        form = sentencepiece_model_pb2.ModelProto.FromString(model)
        kind = form.SentencePiece
        form.normalizer_spec.add_dummy_prefix = False
        self.merge = sentencepiece.SentencePieceProcessor(model_proto=form.SerializeToString()).encode

        names = [p.piece for p in form.pieces if p.type in (kind.NORMAL, kind.USER_DEFINED)]
        self.joined = {name[i : i + 2] for name in names for i in range(len(name) - 1)}
        self.raw = [p.piece.encode("utf-8") for p in form.pieces]
        lowest = min(p.score for p in form.pieces if p.type == kind.NORMAL and p.score > UNRANKED)
        self.worth = np.array([max(p.score, lowest) for p in form.pieces])
        for i, piece in enumerate(form.pieces):
            if piece.type == kind.BYTE:  # a character's first byte stands for all of it
                byte = int(piece.piece[3:5], 16)
                self.raw[i] = bytes([byte])
                self.worth[i] = 0.0 if 0x80 <= byte < 0xC0 else lowest - UNKNOWN_PENALTY

    def encode(self, texts: list[str]) -> list[tuple[list[int], float]]:
        """The ids of each text and the sum of their scores."""
        return [(ids, float(self.worth[ids].sum())) for ids in self.merge(texts, num_threads=1)]

    def cut(self, text: str, characters: int) -> Iterator[str]:
        """The text in chunks of at least ``characters``, each up to the next border that no piece crosses."""
        start = 0
        while start < len(text):
            end = start + characters
            while end < len(text) and text[end - 1 : end + 1] in self.joined:
                end += 1
            yield text[start:end]
            start = end

    def decode(self, ids: list[int], first: bool = True) -> str:
        """The text of some ids; with ``first``, without the gap that was put in front."""
        text = b"".join([self.raw[i] for i in ids]).decode("utf-8", "replace")
        text = text.replace(GAP, " ")
        return text[1:] if first else text


def written(text: str | None) -> str:
    return GAP + text.replace(" ", GAP) if text else ""


def _rows(columns: list, names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _slices(batch: pa.RecordBatch, rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """A batch in parts, as ids take many times their size while they are Python objects."""
    return (batch.slice(first, rows) for first in range(0, batch.num_rows, rows))


def encode_pieces(docs: DataFrame, model: bytes | None = None, chunk_characters: int = CHUNK_CHARACTERS) -> DataFrame:
    """The pieces of every text: doc_id, row, chunk, ids, score, and the CRC-32 of the text the ids stand for.

    A text of ``chunk_characters`` or more may have several rows, whose ids
    follow each other by ``chunk``; ``row`` tells such texts apart when they share
    an id or have none.  Others have one row, with chunk 0 and no ``row``.  The
    score is the sum of the pieces' scores, where runs of gaps, which have no
    rank, count as the lowest one.  A missing or empty text has no ids.  Only
    doc_id and text are read.  An empty table gives no rows.
    """
    model = model or read_model()
    names = ["doc_id", "row", "chunk", "ids", "score", "text_crc32"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.float64(), pa.int64()]

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model)
        for some in (some for batch in batches for some in _slices(batch)):
            found = pieces.encode([written(text) for text in some.column("text").to_pylist()])
            columns = [some.column("doc_id"), [None] * len(found), [0] * len(found), [f[0] for f in found], [f[1] for f in found], some.column("crc")]
            yield _rows(columns, names, kinds)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, row = Pieces(model), TaskContext.get().partitionId() << 40
        for some in (some for batch in batches for some in _slices(batch, 1)):
            parts = list(pieces.cut(written(some.column("text")[0].as_py()), chunk_characters))
            columns = [some.column("doc_id").to_pylist() * len(parts), [row] * len(parts), list(range(len(parts))), parts]
            yield _rows(columns, [*names[:3], "text"], [*kinds[:3], pa.string()])
            row += 1

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model)
        for some in (some for batch in batches for some in _slices(batch, 1)):
            text, first = some.column("text")[0].as_py(), some.column("chunk")[0].as_py() == 0
            [(ids, score)] = pieces.encode([text])
            plain = text.replace(GAP, " ")[first:].encode("utf-8")
            yield _rows([*some.columns[:3], [ids], [score], [zlib.crc32(plain)]], names, kinds)

    texts = docs.select("doc_id", "text")
    giant = F.coalesce(F.length("text") >= chunk_characters, F.lit(False))
    short = texts.filter(~giant).withColumn("crc", F.crc32(F.coalesce("text", F.lit("")))).mapInArrow(whole, ENCODED)
    parts = texts.filter(giant).mapInArrow(cut, "doc_id long, row long, chunk long, text string")
    # Stored, so that a repeated task cannot number the rows anew.
    parts = materialize(parts.repartition("row", "chunk"), "text-chunks")
    return short.unionByName(parts.mapInArrow(finish, ENCODED))


def decode_pieces(encoded: DataFrame, model: bytes | None = None) -> DataFrame:
    """``encoded`` (at least chunk and ids, as ``encode_pieces`` gives them) with the ``text`` that the ids stand for."""
    model = model or read_model()
    columns = encoded.columns

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model)
        for some in (some for batch in batches for some in _slices(batch)):
            ids = [own.values.to_numpy().tolist() for own in some.column("ids")]  # much faster than to_pylist()
            texts = [pieces.decode(own, chunk == 0) for own, chunk in zip(ids, some.column("chunk").to_pylist())]
            yield pa.RecordBatch.from_arrays([*some.columns, pa.array(texts, pa.string())], [*columns, "text"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema, StructField("text", StringType())]))


def piece_report(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of every document of ``root``, and whether decoding them restores the text."""
    decoded = decode_pieces(encode_pieces(spark.read.parquet(f"{root}/documents.parquet")))
    return decoded.select("doc_id", "row", "chunk", "ids", "score", (F.crc32("text") == F.col("text_crc32")).alias("restored"))
