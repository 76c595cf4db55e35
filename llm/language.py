"""Language identification with hyperdimensional letter vectors.

Every letter has a random vector of +1 and -1.  The vector of an n-gram binds
(multiplies) its letters' vectors, each permuted (rotated) by its place.  A text
bundles (adds) the vectors of its n-grams, and so does a language over its
labelled texts.  The language whose prototype has the largest cosine with the
text is predicted.  Case is ignored, and a run without letters is one symbol.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from llm.words import chunks

DIMENSIONS = 512
GRAM = 3
UNKNOWN = "und"
CHUNK_BYTES = 2 << 20
ROWS_AT_ONCE = 64
DENSE_CODES = 1 << 24
#: N-grams whose vectors are held at once.
GRAMS_AT_ONCE = 1 << 14


class LetterVectors:
    """Bundles the n-gram vectors of texts.  A letter's vector depends on the letter alone, so all tasks agree."""

    def __init__(self, dimensions: int = DIMENSIONS) -> None:
        self.dimensions = dimensions
        self._symbol = np.full(0x110000, -1, dtype=np.int32)  # of each code point seen; 0 for all but letters
        self._letters = [self._random(0)]

    def _random(self, code: int) -> np.ndarray:
        return np.random.default_rng(code).integers(0, 2, self.dimensions).astype(np.float32) * 2 - 1

    def _symbols(self, text: str) -> np.ndarray:
        codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        for code in np.unique(codes[self._symbol[codes] < 0]).tolist():
            self._symbol[code] = len(self._letters) if chr(code).isalpha() else 0
            if self._symbol[code]:
                self._letters.append(self._random(code))
        return self._symbol[codes].astype(np.int64)

    def grams(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text and the n-gram of every letter, and the codes of the distinct n-grams.  A text has a row for each letter."""
        texts = [(t or "").lower() + "\0" for t in texts]
        symbols = self._symbols("\0" * (GRAM - 1) + "".join(texts))
        rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        rows = np.concatenate([np.zeros(GRAM - 1, dtype=np.int64), rows])
        keep = np.ones(len(symbols), dtype=bool)
        keep[1:] = (symbols[1:] > 0) | (symbols[:-1] > 0)
        keep[: GRAM - 1] = True
        symbols, rows = symbols[keep], rows[keep]
        size, n = len(self._letters), len(symbols) - GRAM + 1
        codes = np.zeros(n, dtype=np.int64)
        for place in range(GRAM):
            codes = codes * size + symbols[place : place + n]
        middle = slice(GRAM // 2, GRAM // 2 + n)
        letter = symbols[middle] > 0
        codes, rows = codes[letter], rows[middle][letter]
        if size**GRAM <= DENSE_CODES:
            present = np.bincount(codes, minlength=size**GRAM) > 0
            distinct, codes = np.flatnonzero(present), (np.cumsum(present) - 1)[codes]
        else:
            distinct, codes = np.unique(codes, return_inverse=True)
        return rows, codes, distinct

    def vectors(self, grams: np.ndarray) -> np.ndarray:
        """The bound vector of each n-gram."""
        letters, vectors, size = np.stack(self._letters), np.ones((len(grams), self.dimensions), dtype=np.float32), len(self._letters)
        for place in reversed(range(GRAM)):
            vectors *= np.roll(letters, place, axis=1)[grams % size]
            grams = grams // size
        return vectors

    def bundles(self, texts: list[str | None], groups: np.ndarray | None = None, n_groups: int = 0) -> np.ndarray:
        """The bundled vector of each text, or of each group of texts when ``groups`` names one for each text."""
        all_rows, all_codes, distinct = self.grams(texts)
        out = np.zeros((len(texts) if groups is None else n_groups, self.dimensions), dtype=np.float32)
        for start in range(0, len(distinct), GRAMS_AT_ONCE):
            vectors, rows, codes = self.vectors(distinct[start : start + GRAMS_AT_ONCE]), all_rows, all_codes
            if len(distinct) > GRAMS_AT_ONCE:
                own = (codes >= start) & (codes < start + GRAMS_AT_ONCE)
                rows, codes = rows[own], codes[own] - start
            if groups is None:
                self._add_texts(out, rows, codes, vectors)
            else:
                counts = np.bincount(groups[rows] * len(vectors) + codes, minlength=n_groups * len(vectors))
                out += counts.reshape(n_groups, -1).astype(np.float32) @ vectors
        return out

    def _add_texts(self, out: np.ndarray, rows: np.ndarray, codes: np.ndarray, vectors: np.ndarray) -> None:
        for first in range(0, len(out), ROWS_AT_ONCE):
            begin, end = np.searchsorted(rows, [first, first + ROWS_AT_ONCE])
            size = min(ROWS_AT_ONCE, len(out) - first)
            used, local = np.unique(codes[begin:end], return_inverse=True) if end - begin < len(vectors) else (slice(None), codes[begin:end])
            some = vectors[used]
            counts = np.bincount((rows[begin:end] - first) * len(some) + local, minlength=size * len(some))
            out[first : first + size] += counts.reshape(size, -1).astype(np.float32) @ some


def language_prototypes(labelled: DataFrame, dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """Bundle the texts of each value of ``lang``; rows without text or language teach nothing.

    Every task sends one vector per language, which Spark adds up; only the
    finished prototypes (languages times dimensions) reach the driver.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, sums = LetterVectors(dimensions), {}
        for batch in batches:
            for part in chunks(batch, limit=CHUNK_BYTES):
                langs = part.column("lang").dictionary_encode()
                names = langs.dictionary.to_pylist()
                added = letters.bundles(part.column("text").to_pylist(), langs.indices.to_numpy(zero_copy_only=False), len(names))
                for name, vector in zip(names, added.astype(np.float64)):
                    sums[name] = sums.get(name, 0) + vector
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums)), pa.array([v.tolist() for v in sums.values()])], ["lang", "bundle"])

    known = labelled.filter("text is not null and lang is not null").select("lang", "text")
    sums = known.mapInArrow(bundle, "lang string, bundle array<double>").select("lang", F.posexplode("bundle"))
    sums = sums.groupBy("lang", "pos").agg(F.sum("col").alias("value")).collect()
    prototypes = {row.lang: np.zeros(dimensions) for row in sums}
    for row in sums:
        prototypes[row.lang][row.pos] = row.value
    return dict(sorted(prototypes.items()))


def predict_language(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` without ``text``, with ``lang_pred`` and ``score`` (the cosine, 0 to 1) of every row.

    A text that is missing or has no letter, or any text when no language was
    learned, gets ``und`` and 0.  Equal cosines go to the language first in
    order.  An empty table gives no rows.
    """
    others = [field for field in docs.schema if field.name != "text"]
    columns = [*(field.name for field in others), "lang_pred", "score"]
    names = [*prototypes, UNKNOWN]
    dimensions = len(next(iter(prototypes.values()), [0] * DIMENSIONS))
    units = np.array([v / max(np.linalg.norm(v), 1e-300) for v in prototypes.values()], dtype=np.float32).reshape(-1, dimensions)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = LetterVectors(dimensions)
        for batch in batches:
            for part in chunks(batch, limit=CHUNK_BYTES):
                bundles = letters.bundles(part.column("text").to_pylist())
                norms = np.linalg.norm(bundles, axis=1)
                cosines = bundles @ units.T / np.maximum(norms, 1e-30)[:, None]
                best = cosines.argmax(axis=1) if len(units) else np.zeros(len(norms), dtype=np.int64)
                score = cosines.max(axis=1, initial=0).clip(0, 1).astype(np.float64)
                best[norms == 0] = len(names) - 1
                same = [part.column(field.name) for field in others]
                yield pa.RecordBatch.from_arrays([*same, pa.array(names).take(pa.array(best)), pa.array(score)], columns)

    return docs.mapInArrow(predict, StructType([*others, StructField("lang_pred", StringType()), StructField("score", DoubleType())]))


def held_out(share: int, remainder: int) -> Column:
    """Whether a document is kept out of learning: CRC-32 of its id as text, modulo ``share``, is ``remainder``."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % share == remainder


def with_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without texts in no language (missing ones and those without a letter); a missing ``lang`` is predicted."""
    prototypes = language_prototypes(docs)
    rows = docs.select("text", F.struct("*").alias("row"))
    known = predict_language(rows, prototypes).filter(F.col("lang_pred") != UNKNOWN)
    columns = {c: F.col("row")[c] for c in docs.columns} | {"lang": F.coalesce(F.col("row.lang"), F.col("lang_pred"))}
    return known.select(*(column.alias(c) for c, column in columns.items()))


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document of ``root``, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    prototypes = language_prototypes(docs.filter(~held_out(4, 2)))
    predicted = predict_language(docs.select("doc_id", "text"), prototypes)
    return predicted.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")
