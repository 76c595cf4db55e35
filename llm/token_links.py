"""Link the tokens that two tokenizers make of the same text, and count how common each link is in a corpus.

Tokens of one tokenizer and the bytes of the text make up a sparse matrix.  The
product of one tokenizer's matrix with the other's transposed holds the tokens
that overlap.  Where both move on to their next token at once, both end at the same
byte, and a group of tokens begins.  The product of tokens by groups with groups
by tokens holds the links: all pairs of tokens that share a group.

No token runs from a visible character into a gap, so all this is done once for
each distinct word of a batch; one more product, of documents by words with
words by links, gives each document's links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from llm.pieces import GAP, read_model
from llm.tokens import VISIBLE, Encoder, read_ranks
from llm.words import chunks, text_buffers
from tiered.session import materialize

CHUNK_BYTES = 3 << 20

#: Joined by broadcast only up to this many links, which take some 100 MB in memory.
BROADCAST_LINKS = 2_000_000

ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, groups string, links array<long>, times array<int>"


class Sparse:
    """A matrix in compressed rows: row i has ``values[bounds[i]:bounds[i + 1]]`` in the columns at the same places."""

    def __init__(self, bounds: np.ndarray, columns: np.ndarray, values: np.ndarray) -> None:
        self.bounds, self.columns, self.values = bounds, columns, values

    @classmethod
    def of(cls, rows: np.ndarray, columns: np.ndarray, n_rows: int, values: np.ndarray | None = None) -> Sparse:
        """The matrix with these entries, where entries of one cell are added up."""
        values = np.ones(len(rows), dtype=np.int64) if values is None else values
        width = int(columns.max()) + 1 if len(columns) else 1
        cells = rows * width + columns
        if np.any(cells[1:] < cells[:-1]):
            order = np.argsort(cells)
            cells, values = cells[order], values[order]
        new = np.ones(len(cells), dtype=bool)
        new[1:] = cells[1:] != cells[:-1]
        firsts = np.flatnonzero(new)
        cells, values = cells[firsts], np.add.reduceat(values, firsts) if len(firsts) else values
        rows = cells // width
        return cls(np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=n_rows))]), cells - rows * width, values)

    def rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def transposed(self, n_columns: int) -> Sparse:
        return Sparse.of(self.columns, self.rows(), n_columns, self.values)

    def __matmul__(self, other: Sparse) -> Sparse:
        """Row by row: each entry of a row picks a row of ``other``, and the picked rows are added up."""
        begins, sizes = other.bounds[self.columns], np.diff(other.bounds)[self.columns]
        before = np.cumsum(sizes) - sizes
        picked = np.arange(sizes.sum()) + np.repeat(begins - before, sizes)
        values = np.repeat(self.values, sizes) * other.values[picked]
        return Sparse.of(np.repeat(self.rows(), sizes), other.columns[picked], len(self.bounds) - 1, values)


def token_bytes(widths: np.ndarray) -> Sparse:
    """Tokens by the bytes they cover, for tokens that follow each other with these widths."""
    ends = np.cumsum(widths)
    size = int(ends[-1]) if len(ends) else 0
    return Sparse(np.concatenate([[0], ends]), np.arange(size), np.ones(size, dtype=np.int64))


def shared_groups(widths_a: np.ndarray, widths_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token, for two ways to cut the same bytes; groups end where tokens of both end."""
    first, second = token_bytes(widths_a), token_bytes(widths_b)
    overlaps = first @ second.transposed(int(widths_a.sum()))
    a, b = overlaps.rows(), overlaps.columns
    new = np.ones(len(a), dtype=np.int64)
    new[1:] = (a[1:] != a[:-1]) & (b[1:] != b[:-1])
    group = np.cumsum(new) - 1
    of_a, of_b = np.zeros(len(widths_a), dtype=np.int64), np.zeros(len(widths_b), dtype=np.int64)
    of_a[a], of_b[b] = group, group
    return of_a, of_b


class PieceEncoder:
    """Encodes words that begin with a gap into the pieces of a SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        form = sentencepiece_model_pb2.ModelProto.FromString(model)
        if any(GAP in piece.piece.lstrip(GAP) for piece in form.pieces):
            raise ValueError("the model has pieces that run over the end of a word")
        form.normalizer_spec.add_dummy_prefix = False
        self._encode = sentencepiece.SentencePieceProcessor(model_proto=form.SerializeToString()).encode
        raw = [piece.piece.replace(GAP, " ").encode("utf-8") for piece in form.pieces]
        for i, piece in enumerate(form.pieces):
            if piece.type == form.SentencePiece.BYTE:
                raw[i] = bytes([int(piece.piece[3:5], 16)])
        self.widths = np.array([len(r) for r in raw])
        self._raw = pa.array(raw, pa.large_binary())

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All words' ids in a row, and how many each has; a word that the ids don't spell has none."""
        found = self._encode([word.decode("utf-8") for word in words], num_threads=1)
        counts = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        ids = np.fromiter((i for own in found for i in own), dtype=np.int64, count=int(counts.sum()))
        spelled = self._raw.take(pa.array(ids))
        _, offsets, data = spelled.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[np.concatenate([[0], np.cumsum(counts)])] if len(ids) else [0] * (len(words) + 1)
        whole = data.to_pybytes() if data else b""
        right = np.array([whole[a:b] == word for a, b, word in zip(offsets[:-1], offsets[1:], words)], dtype=bool)
        return ids[np.repeat(right, counts)], counts * right


class Aligner:
    """Groups and links of the tokens of each text in a batch."""

    def __init__(self, ranks: bytes, model: bytes) -> None:
        self.first, self.second = Encoder(ranks), PieceEncoder(model)
        size = max(len(self.first.widths), len(self.second.widths))
        # Every id as text, followed by what comes next: a token of the same kind, the other kind, or another group.
        self.names = pa.array([f"{i}{end}" for end in ",|;" for i in range(size)], pa.large_string())
        self.size = size

    def words(self, texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
        """Each text with a space in front, cut before the spaces that follow a visible character."""
        rows, data = text_buffers(texts)
        base = int(rows[0])
        rows = rows.astype(np.int64) - base
        filled = np.diff(rows) > 0
        data = np.insert(data[base : base + int(rows[-1])], rows[:-1][filled], 0x20)
        rows[1:] += np.cumsum(filled)
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[1:-1] = (data[1:] == 0x20) & VISIBLE[data[:-1]]
        cut[rows] = True
        cuts = np.flatnonzero(cut)
        parts = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
        return np.searchsorted(cuts, rows), parts.dictionary_encode()

    def align(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray, Sparse]:
        """Each text's numbers of tokens and groups, its groups written out, and its links, with the two ids of each link."""
        rows, parts = self.words(texts)
        words, codes, n = parts.dictionary, parts.indices.to_numpy(), len(parts.dictionary)
        ids_b, counts_b = self.second.encode(words.to_pylist())
        ids_a, (begins, counts_a) = self.first.distinct(words)
        counts_a = counts_a * (counts_b > 0)
        before = np.cumsum(counts_a) - counts_a
        ids_a = ids_a[np.arange(counts_a.sum()) + np.repeat(begins - before, counts_a)].astype(np.int64)
        word_a, word_b = np.repeat(np.arange(n), counts_a), np.repeat(np.arange(n), counts_b)
        group_a, group_b = shared_groups(self.first.widths[ids_a], self.second.widths[ids_b])
        word_of_group = word_a[np.searchsorted(group_a, np.arange(group_a[-1] + 1 if len(group_a) else 0))]

        # Links of words: first tokens by groups, with a row for each id that a word has, times groups by second tokens.
        distinct_a = Sparse.of(word_a, ids_a, n)
        row_a = np.searchsorted(distinct_a.rows() * self.size + distinct_a.columns, word_a * self.size + ids_a)
        linked = Sparse.of(row_a, group_a, len(distinct_a.columns)) @ Sparse.of(group_b, ids_b, len(word_of_group))
        rows_a = linked.rows()
        links, numbers = np.unique(distinct_a.columns[rows_a] << 32 | linked.columns, return_inverse=True)
        of_words = Sparse.of(distinct_a.rows()[rows_a], numbers, n, linked.values)

        # A text with a word that its pieces don't spell has no tokens at all.
        owner = np.repeat(np.arange(len(texts)), np.diff(rows))
        whole = np.bincount(owner, weights=counts_b[codes] == 0, minlength=len(texts)) == 0
        owner, codes = owner[whole[owner]], codes[whole[owner]]
        of_each = [counts_a, counts_b, np.bincount(word_of_group, minlength=n)]
        numbers = np.stack([np.bincount(owner, weights=c[codes], minlength=len(texts)).astype(np.int64) for c in of_each])

        written = self._written(np.concatenate([ids_a, ids_b]), np.concatenate([group_a, group_b]), len(ids_a))
        tokens = np.concatenate([[0], np.cumsum(counts_a + counts_b)])
        written = _joined(_joined(written, tokens).take(pa.array(codes)), np.searchsorted(owner, np.arange(len(texts) + 1)))
        return numbers, pc.ascii_rtrim(written, characters=";"), links, Sparse.of(owner, codes, len(texts)) @ of_words

    def _written(self, ids: np.ndarray, groups: np.ndarray, n_first: int) -> pa.Array:
        """All tokens as text by group, the first tokenizer's ones ahead, each with the sign that follows it."""
        second = np.arange(len(ids)) >= n_first
        order = np.argsort(groups * 2 + second, kind="stable")
        ids, side = ids[order], (groups * 2 + second)[order]
        last = np.append(side[1:] != side[:-1], True)[: len(ids)]
        return self.names.take(pa.array(ids + self.size * np.where(last, 1 + side % 2, 0)))


def _joined(strings: pa.Array, bounds: np.ndarray) -> pa.Array:
    """The strings of each stretch in one."""
    if not len(strings):
        return pa.array([""] * (len(bounds) - 1), pa.large_string())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[strings.offset :][bounds]
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(offsets), data])


def align_tokens(docs: DataFrame, ranks: bytes | None = None, model: bytes | None = None) -> DataFrame:
    """The tokens of every text under two tokenizers, aligned in groups.

    ``ranks`` are those of a byte-level BPE vocabulary, ``model`` is a SentencePiece
    model; special tokens' names in a text are ordinary text, and both encode it
    with a space in front.  Returns one row per row of ``docs``: row (a number of
    its own), doc_id, n_a and n_b (tokens), n_groups, groups (ids written as
    ``a1,a2|b1;a3|b2,b3``), links (each pair of ids that share a group, as
    ``a * 2**32 + b``) and times (how many pairs of tokens have these ids).  A
    missing or empty text has none of them, nor has one that the tokens of
    either tokenizer don't spell.  Only doc_id and text are read.  An empty table
    gives no rows.
    """
    ranks, model = ranks or read_ranks(), model or read_model()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, row = Aligner(ranks, model), TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in chunks(batch, limit=CHUNK_BYTES):
                numbers, groups, pairs, links = aligner.align(part.column("text"))
                bounds = pa.array(links.bounds.astype(np.int32))
                columns = [pa.array(np.arange(row, row + part.num_rows)), part.column("doc_id"), *map(pa.array, numbers)]
                columns += [groups.cast(pa.string()), pa.ListArray.from_arrays(bounds, pa.array(pairs[links.columns]))]
                columns += [pa.ListArray.from_arrays(bounds, pa.array(links.values.astype(np.int32)))]
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_a", "n_b", "n_groups", "groups", "links", "times"])
                row += part.num_rows

    return docs.select("doc_id", "text").mapInArrow(align, ALIGNED)


def link_support(aligned: DataFrame) -> DataFrame:
    """How well the corpus supports each text's links, by ``row`` of a stored table of aligned tokens.

    A link's count is the number of texts that hold its two ids linked.  Returns
    n_links, n_best (links with the highest count that their first id has) and
    count_sum (over all links).  Texts without links have no row.
    """
    links = aligned.select("row", F.expr("inline(arrays_zip(links, times))")).withColumnRenamed("links", "link")
    counts = materialize(links.groupBy("link").agg(F.count("*").alias("count")), "link-counts")
    counts = counts.withColumn("a", F.shiftright("link", 32))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    ranked = counts.join(highest, "a").select("link", "count", (F.col("count") == F.col("highest")).alias("best"))
    if counts.count() <= BROADCAST_LINKS:
        ranked = F.broadcast(ranked)
    return links.join(ranked, "link").groupBy("row").agg(
        F.sum("times").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"),
    )


def token_link_report(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of each document of ``root`` align under two tokenizers, and how common its links are."""
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = align_tokens(spark.read.parquet(f"{root}/documents.parquet")).withColumn("groups_sha256", digest).drop("groups")
    aligned = materialize(aligned, "aligned-tokens")
    support = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_links", "n_best", "count_sum")]
    found = aligned.drop("links", "times").join(link_support(aligned), "row", "left")
    return found.select("doc_id", "n_a", "n_b", "n_groups", *support, "groups_sha256")
