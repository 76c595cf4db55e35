import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from llm.packing import SPECIAL, closest_fill, pack_documents, packing_report
from llm.token_lengths import context_limits, length_histogram
from llm.tokens import Encoder, read_ranks
from tests.llm.odd_rows import TEXTS, documents


ENCODER = Encoder(read_ranks())
PLAIN = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
PLAIN.encode_special_tokens = True


def ids_of(text):
    return PLAIN.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=200)
@given(st.lists(st.none() | st.text(alphabet=st.sampled_from("ab 'sé\t\n 　!1½日<|>"), max_size=30), max_size=5))
def test_ids_match_the_tokenizer(texts):
    ids, bounds = ENCODER.encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [ids_of(t) for t in texts]
    assert ENCODER.lengths(pa.array(texts, pa.string())).tolist() == np.diff(bounds).tolist()


AS_IS = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
WITH_SPECIAL = Encoder(read_ranks(), SPECIAL)
NAMES = st.sampled_from(["<|endoftext|>", " ", "  ", "a", "é", "\n", "<|", "word"])


@settings(deadline=None, max_examples=200)
@given(st.lists(st.lists(NAMES, max_size=8).map("".join), max_size=4))
def test_names_of_special_tokens_become_their_ids(texts):
    ids, bounds = WITH_SPECIAL.encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [AS_IS.encode(t, add_special_tokens=False).ids for t in texts]


def test_packing_report_has_the_tokenizers_ids(spark, tmp_folder):
    rows = [*TEXTS, (50, "made up <|endoftext|> text<|endoftext|>", "en")]
    documents(spark, rows).write.parquet(f"{tmp_folder}/documents.parquet")
    found = sorted((r.doc_id or 0, r.start, r.length, r.ids_crc32) for r in packing_report(spark, tmp_folder).collect())
    ids = {i or 0: np.array([*AS_IS.encode(t or "", add_special_tokens=False).ids, 0], dtype="<u4") for i, t, _ in rows}
    assert [crc for *_, crc in found] == [zlib.crc32(ids[i][start : start + n].tobytes()) for i, start, n, _ in found]
    assert sum(n for _, _, n, _ in found) == sum(map(len, ids.values()))


@given(st.dictionaries(st.integers(1, 12), st.integers(0, 3), max_size=6), st.integers(0, 20))
def test_fill_comes_closest(counts, room):
    sums = {0}
    for length, count in counts.items():
        sums = {s + length * k for s in sums for k in range(count + 1) if s + length * k <= room}
    taken = closest_fill(counts, room)
    assert all(counts[n] >= times for n, times in taken.items())
    assert sum(n * times for n, times in taken.items()) == max(sums)


def test_packed_pieces_make_up_every_document_and_fill_the_sequences(spark):
    pieces = pack_documents(documents(spark).repartition(1), capacity=64).collect()
    expected = Counter(np.array([*ids_of(t), 0], dtype="<u4").tobytes() for _, t, _ in TEXTS)
    documents_found, used = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id or 0, p.start)):
        documents_found[p.doc_id] = documents_found.get(p.doc_id, b"") + bytes(p.ids)
    assert Counter(documents_found.values()) == expected
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == used.get(p.sequence_id, 0)
        used[p.sequence_id] = p.offset + p.length
    assert sorted(used.values())[1:] == [64] * (len(used) - 1)
    assert pack_documents(documents(spark, [])).count() == 0


def test_context_limits_match_brute_force(spark):
    lengths = [len(ids_of(t)) for _, t, _ in TEXTS]
    found = {r.context_limit: r for r in context_limits(length_histogram(documents(spark))).collect()}
    assert set(found) == set(lengths)
    for limit, r in found.items():
        assert r.truncated_tokens == sum(min(n, limit) for n in lengths) and r.total_tokens == sum(lengths)
        assert r.longer_documents == sum(n > limit for n in lengths)
    assert context_limits(length_histogram(documents(spark, []))).count() == 0
