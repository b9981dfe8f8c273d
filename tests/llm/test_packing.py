"""Packing against direct tokenization of each text."""

import json
import os
import zlib

import numpy as np
import pytest

from cuespark.llm.packing import assemble_sequences, load_encoder, pack_documents

TEXTS = [(1, "Plain words, twice: plain words."), (2, None), (3, ""), (4, "tabs\t and  runs \n\n of space  "), (4, "same id again"),
         (None, "no id"), (5, "stop <|endoftext|> here"), (6, "é 漢字 🙂 " * 300), (7, "long " * 5000)]


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_rank_file_and_json_file_agree(ranks):
    from tokenizers import Tokenizer

    own, other = load_encoder(ranks), load_encoder(ranks.replace(".tiktoken", ".json"))
    assert all(own(t or "") == other(t or "") for _, t in TEXTS)
    assert json.loads(Tokenizer.from_file(ranks.replace(".tiktoken", ".json")).to_str())


def test_pieces_and_sequences_give_the_texts_back(spark, ranks):
    docs = spark.createDataFrame([(i, t, "x") for i, t in TEXTS], "doc_id long, text string, start string")
    pieces = pack_documents(docs.repartition(3), ranks, sequence_length=100)
    rows = pieces.collect()
    encode = load_encoder(ranks)
    want = sorted(zlib.crc32(encode(t or "") + b"\1\0\0\0") for _, t in TEXTS)
    by_place = sorted(rows, key=lambda r: (r.sequence_id, r.offset))
    stream = b"".join(r.token_ids for r in by_place)
    cuts = [i for i, r in enumerate(by_place) if r.start == 0] + [len(by_place)]
    got = sorted(zlib.crc32(b"".join(r.token_ids for r in by_place[a:b])) for a, b in zip(cuts, cuts[1:]))
    assert got == want
    sequences = assemble_sequences(pieces).orderBy("sequence_id").collect()
    assert [s.n_tokens for s in sequences[:-1]] == [100] * (len(sequences) - 1) and 0 < sequences[-1].n_tokens <= 100
    assert b"".join(s.token_ids for s in sequences) == stream
    assert np.frombuffer(stream, "<u4").max() == 50256


def test_no_documents_give_no_pieces(spark, ranks):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), ranks).count() == 0
