import random

import sentencepiece

from llm.pieces import GAP, Pieces, decode_pieces, encode_pieces, piece_report, read_model, written
from tests.llm.odd_rows import TEXTS, documents


def own_encode():
    return sentencepiece.SentencePieceProcessor(model_proto=read_model()).encode


def whole_texts(encoded):
    texts = {}
    for r in sorted(decode_pieces(encoded).collect(), key=lambda r: r.chunk):
        texts[r.doc_id] = texts.get(r.doc_id, "") + r.text
    return texts


def whole_ids(found):
    ids = {}
    for r in sorted(found, key=lambda r: r.chunk):
        ids.setdefault((r.doc_id, r.row), []).extend(r.ids)
    return ids


def test_documents_get_the_ids_of_the_model(spark, sf001):
    encode = own_encode()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    found = piece_report(spark, sf001).collect()
    assert {i: ids for (i, _), ids in whole_ids(found).items()} == {i: encode(t or "") for i, t in texts.items()}
    assert all(r.restored for r in found if GAP not in (texts[r.doc_id] or ""))


def test_long_words_gaps_and_unknown_characters_get_the_ids_of_the_model():
    pieces, encode = Pieces(read_model()), own_encode()
    for text in ["a" * 1200, "word " * 300, " " * 700 + "end", "x   y\n\tz", "日本語" * 250, "𝄞ŋ é\r\n", "one " + "abc" * 200 + " two", "▁ ▁▁", "international"]:
        [(ids, _)] = pieces.encode([written(text)])
        assert ids == encode(text)
        assert pieces.decode(ids) == text.replace("▁", " ")


def test_chunks_give_the_ids_of_the_whole_text(spark):
    rng = random.Random(1)
    pieces, encode = Pieces(read_model()), own_encode()
    plain = [p.decode() for p in pieces.raw[259:] if GAP.encode() not in p]
    rows = [(i, "".join(rng.choice(plain) + " " * rng.choice([0, 0, 0, 1, 3]) for _ in range(60)), "en") for i in range(100)]
    found = encode_pieces(documents(spark, rows), chunk_characters=20).collect()
    assert len(found) > 5 * len(rows)
    assert {i: ids for (i, _), ids in whole_ids(found).items()} == {i: encode(t) for i, t, _ in rows}


def test_giant_texts_that_share_an_id_or_have_none_are_all_encoded(spark):
    texts = ["one two three " * 9, "one two three " * 9, "four five six " * 9]
    encode = own_encode()
    for doc_id in (1, None):
        found = encode_pieces(documents(spark, [(doc_id, t, "en") for t in texts]), chunk_characters=20).collect()
        assert sorted(whole_ids(found).values()) == sorted(encode(t) for t in texts)


def test_odd_rows_come_back(spark):
    encoded = encode_pieces(documents(spark), chunk_characters=50_000)
    assert whole_texts(encoded) == {i: t or "" for i, t, _ in TEXTS}
    assert encode_pieces(documents(spark, [])).count() == 0
