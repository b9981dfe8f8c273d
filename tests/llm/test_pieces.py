"""SentencePiece ids and texts against the library that the model files come from."""

import random

import numpy as np
import pytest

from cuespark.llm import pieces
from cuespark.llm.queries import piece_model_file, piece_round_trip


@pytest.fixture(scope="module")
def library():
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=piece_model_file())


def test_encoder_equals_the_library(library):
    model, pick = pieces.load_model(piece_model_file()), random.Random(5)
    # Made-up texts of mixed signs, spaces, scripts, control characters and the model's own space sign.
    signs = "abehinorst ▁ \n\t.,'²é日本😀<>0x5\x00"
    texts = ["".join(pick.choice(signs) for _ in range(pick.randint(0, 80))) for _ in range(3000)]
    texts += [" " * k + "a" + " " * 2 * k for k in range(40)] + ["", "<s> </s> <0x41>", "m². 5²", "theinon" * 3000, "日" * 9000, "\r\n \n"]
    for text, ids in zip(texts, library.encode(texts, add_bos=True, add_eos=True)):
        found = model.encode(text)
        assert np.frombuffer(found, "<u4").tolist() == ids, repr(text[:80])
        assert model.decode(found) == library.decode(ids)


def test_texts_encoded_together(library, monkeypatch):
    """Made-up words of every length, known and new ones and unknown signs side by side, as if the memory for words were small."""
    monkeypatch.setattr(pieces, "REMEMBERED", 500)
    model, pick = pieces.PieceModel(piece_model_file()), random.Random(6)
    words = ["".join(pick.choice("aeinorstéß日\x00😀" if i % 9 == 0 else "aeinorst") for _ in range(i % 40 + 1)) for i in range(3000)]
    texts = [" ".join(pick.choices(words, k=9)) for _ in range(1500)] + [None, ""]
    expected = library.encode([t or "" for t in texts], add_bos=True, add_eos=True)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in model.encode_all(texts)] == expected
    assert max(map(len, model.known)) <= pieces.SHORT


def test_pieces_that_do_not_fit_each_other():
    model = pieces.load_model(piece_model_file())
    assert model.fits("", "the") and not model.fits("t", "he") and model.fits("the", "the")


def test_documents_with_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "Some words", 7, "x"), (2, None, 7, "x"), (2, None, 7, "x"), (None, "", 7, "x")],
                                 "doc_id long, text string, token_ids int, decoded string")
    found = pieces.decode_ids(pieces.encode_texts(docs, piece_model_file()), piece_model_file())
    rows = found.collect()
    assert found.columns == ["row", "token_ids", "decoded"] and len(rows) == 4
    assert {(r.row.doc_id, r.decoded, len(r.token_ids) > 8) for r in rows} == {(1, "Some words", True), (2, "", False), (None, "", False)}
    again = pieces.decode_ids(docs.selectExpr("doc_id", "cast(null as binary) token_ids", "decoded"), piece_model_file())
    assert again.columns == ["doc_id", "token_ids", "decoded"] and {r.decoded for r in again.collect()} == {""}
    assert pieces.encode_texts(docs.where("false"), piece_model_file()).count() == 0


def test_every_document(spark, sf_tiny, library):
    import hashlib

    texts = dict(spark.read.parquet(f"{sf_tiny}/documents.parquet").select("doc_id", "text").collect())
    rows = piece_round_trip(spark, sf_tiny).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert row.n_tokens == len(ids) and row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
