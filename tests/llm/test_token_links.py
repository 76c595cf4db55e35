import os
from collections import Counter

import numpy as np
import pyarrow as pa
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from llm.pieces import read_model
from llm.token_links import Aligner, Sparse, align_tokens, link_support, token_link_report
from llm.tokens import read_ranks
from tests.llm.odd_rows import TEXTS, documents
from tiered.session import materialize
from llm.word_tokens import byte_letters

FOLDER = os.environ["TOKENIZER_DIR"]
FIRST = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
FIRST.encode_special_tokens = True
SECOND = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
ALIGNER = Aligner(read_ranks(), read_model())
LETTERS = byte_letters()


def piece_bytes(i):
    piece = SECOND.id_to_piece(i)
    return bytes([int(piece[3:5], 16)]) if SECOND.is_byte(i) else piece.replace("▁", " ").encode()


def slow_groups(text):
    """Groups of ``(ids of the first, ids of the second)``, cut where both have spelled the same number of bytes."""
    if not text:
        return []
    first, second = FIRST.encode(" " + text, add_special_tokens=False).ids, SECOND.encode(text)
    bytes_a = [bytes(LETTERS[c] for c in FIRST.id_to_token(i)) for i in first]
    bytes_b = [piece_bytes(i) for i in second]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return []
    ends_a, ends_b = np.cumsum([len(b) for b in bytes_a]), np.cumsum([len(b) for b in bytes_b])
    groups, a, b = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        next_a, next_b = np.searchsorted(ends_a, end) + 1, np.searchsorted(ends_b, end) + 1
        groups.append((first[a:next_a], second[b:next_b]))
        a, b = next_a, next_b
    return groups


def written(groups):
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


def links_of(groups):
    return Counter((a, b) for left, right in groups for a in left for b in right)


@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 3)), max_size=12), st.lists(st.tuples(st.integers(0, 3), st.integers(0, 5)), max_size=12))
def test_product_of_sparse_matrices(left, right):
    def dense(cells, shape):
        out = np.zeros(shape, dtype=int)
        for cell in cells:
            out[cell] += 1
        return out

    def sparse(cells, n_rows):
        rows, columns = np.array(cells, dtype=np.int64).reshape(-1, 2).T
        return Sparse.of(rows, columns, n_rows)

    product = sparse(left, 5) @ sparse(right, 4)
    found = np.zeros((5, 6), dtype=int)
    found[product.rows(), product.columns] = product.values
    assert (found == dense(left, (5, 4)) @ dense(right, (4, 6))).all()


strange = st.sampled_from(["international", " ", "  ", "\n", "é", "日本", "▁", "<s>", "<|endoftext|>", "don't", " ", "x" * 40, "\x00"])


@settings(deadline=None, max_examples=300)
@given(st.lists(st.none() | st.lists(strange | st.text(max_size=6), max_size=8).map("".join), max_size=5))
def test_groups_and_links_of_any_text(texts):
    numbers, groups, pairs, links = ALIGNER.align(pa.array(texts, pa.string()))
    assert groups.to_pylist() == [written(slow_groups(t)) for t in texts]
    for i, text in enumerate(texts):
        expected = slow_groups(text)
        assert numbers[:, i].tolist() == [sum(len(a) for a, _ in expected), sum(len(b) for _, b in expected), len(expected)]
        own = slice(links.bounds[i], links.bounds[i + 1])
        found = {(int(p) >> 32, int(p) & 0xFFFFFFFF): int(n) for p, n in zip(pairs[links.columns[own]], links.values[own])}
        assert found == links_of(expected)


def test_support_counts_texts_over_the_whole_corpus(spark):
    rows = TEXTS + [(30, "a ▁ b", "en"), (31, "unbelievable unbelievably", "en"), (31, "unbelievable", "en")]
    linked = [links_of(slow_groups(text)) for _, text, _ in rows]
    counts = Counter(link for links in linked for link in links)
    highest = Counter()
    for (a, _), count in counts.items():
        highest[a] = max(highest[a], count)
    expected = [
        (sum(own.values()), sum(n for k, n in own.items() if counts[k] == highest[k[0]]), sum(n * counts[k] for k, n in own.items()))
        for own in linked
    ]
    aligned = materialize(align_tokens(documents(spark, rows)), "aligned")
    found = link_support(aligned)
    assert sorted(map(tuple, found.drop("row").collect())) == sorted(e for e in expected if e[0])
    assert align_tokens(documents(spark, [])).count() == 0


def test_report_has_every_document_once(spark, tmp_folder):
    documents(spark).write.parquet(f"{tmp_folder}/documents.parquet")
    found = token_link_report(spark, tmp_folder).collect()
    assert len(found) == len(TEXTS)
    assert {tuple(r) for r in found if r.doc_id in (2, 3)} == {(2, 0, 0, 0, 0, 0, 0, ""), (3, 0, 0, 0, 0, 0, 0, "")}
