import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from llm.whole_packing import complete_bins, pack_whole_documents, read_tokenizer
from llm.word_tokens import NEWER_LETTERS, WordEncoder
from tests.llm.odd_rows import TEXTS, documents

PLAIN = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
ENCODER = WordEncoder(read_tokenizer())


def ids_of(text):
    return PLAIN.encode(text or "", add_special_tokens=False).ids


pieces_of_text = st.sampled_from(
    ["don't", "The", " ", "\n", "é", "é", "ΟΔΟΣ", "İ", "12", "日本", " ", "\x00", "\x1c", "<|endoftext|>", "...", "'", "ll", "ß"]
)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.none() | st.lists(pieces_of_text | st.text(max_size=5), max_size=8).map("".join), max_size=5))
def test_ids_are_the_tokenizers(texts):
    ids, bounds = ENCODER.encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [ids_of(t) for t in texts]


def test_letters_newer_than_the_tokenizer_are_signs():
    texts = [f":{chr(c)}a" for c in np.flatnonzero(NEWER_LETTERS)[::500]] + [":\U0003d000"]
    ids, bounds = ENCODER.encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [ids_of(t) for t in texts]


def fewest_bins(lengths, capacity):
    """Exact, by trying every place for every length."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for k in range(len(rooms)):
            if rooms[k] >= lengths[i]:
                place(i + 1, [*rooms[:k], rooms[k] - lengths[i], *rooms[k + 1 :]])
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best


@settings(deadline=None, max_examples=150)
@given(st.lists(st.integers(1, 20), max_size=8))
def test_as_few_bins_as_possible(lengths):
    bins = complete_bins(lengths, 20)
    assert Counter(n for b in bins for n in b) == Counter(lengths) and all(sum(b) <= 20 for b in bins)
    assert len(bins) == fewest_bins(sorted(lengths, reverse=True), 20)


def test_a_packing_that_best_fit_misses():
    lengths = [7, 6, 5, 5, 4, 3]  # best fit needs three bins of 15: 7 6, 5 5 4 and 3
    assert sorted(map(sorted, complete_bins(lengths, 15))) == [[3, 5, 7], [4, 5, 6]]


def test_pieces_make_up_every_document_and_share_sequences_without_gaps(spark):
    rows = TEXTS + [(i, "some words " * (i % 40), "en") for i in range(100, 400)]
    pieces = pack_whole_documents(documents(spark, rows), capacity=64).collect()
    found, used = defaultdict(bytes), defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p.doc_id or 0, p.piece)):
        assert p.start == 64 * p.piece and p.length == len(p.ids) // 4 and p.start == len(found[p.doc_id]) // 4
        found[p.doc_id] += bytes(p.ids)
    assert Counter(found.values()) == Counter(np.array([*ids_of(t), 1], dtype="<u4").tobytes() for _, t, _ in rows)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == used[p.sequence_id]
        used[p.sequence_id] += p.length
    assert max(used.values()) <= 64 and len(used) <= sum(used.values()) / 64 + 2
    assert pack_whole_documents(documents(spark, [])).count() == 0
