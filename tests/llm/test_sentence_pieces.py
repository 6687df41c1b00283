"""SentencePiece ids against the library itself, on texts made up for the tests."""

import hashlib
import random

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from trendlens.llm import sentence_pieces
from trendlens.llm.texts import text_bytes

SCHEMA = "doc_id bigint, text string, ids string, n_tokens string"
PARTS = [*"ab  c\t\n\r▁0é漢🎉\0ﬁ.;)-=*/#", "the", "ing", "  ", "      ", "<s>", "<0x0A>", "ation", ");\r", "ê", "Ж", "the the"]


def random_texts(n: int) -> list[str]:
    rng = random.Random(11)
    return ["".join(rng.choices(PARTS, k=rng.randrange(50))) for _ in range(n)]


def test_encoder_equals_the_library():
    model = sentence_pieces.model_path()
    library, encoder = SentencePieceProcessor(model_file=model), sentence_pieces.PieceEncoder(model)
    texts = [*random_texts(5000), "=" * 99, " " * 99, "aaaa" * 99, "漢字" * 50, "\r\n" * 9]
    for _ in range(2):  # the second time all words are known
        ids, firsts = encoder.encode(*text_bytes(pa.array(texts)))
        found = [ids[a:b].tolist() for a, b in zip(firsts, firsts[1:])]
        assert found == library.encode(texts, add_bos=True, add_eos=True)


def test_forgotten_words_are_encoded_again():
    encoder = sentence_pieces.PieceEncoder(sentence_pieces.model_path(), capacity=2)
    texts = text_bytes(pa.array(["some words that fill it", "and others"]))
    first, again = encoder.encode(*texts)[0], encoder.encode(*texts)[0]
    assert (first == again).all()


def test_documents_round_trip(spark):
    texts = [None, "", " ", "x", "same text", "same text", "long " * 300_000, *random_texts(40)]
    rows = [(None if i == 5 else i // 2, t, "clash", "clash") for i, t in enumerate(texts)]  # ids repeat, one is null
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = sentence_pieces.decode_ids(sentence_pieces.encode_texts(docs)).collect()
    library = SentencePieceProcessor(model_file=sentence_pieces.model_path())
    expected = []
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        expected.append((doc_id, hashlib.md5(np.array(ids, "<u4").tobytes()).digest(), library.decode(ids)))
    assert sorted(map(repr, expected)) == sorted(repr((r.doc_id, hashlib.md5(r.ids).digest(), r.text)) for r in found)
    assert sentence_pieces.encode_texts(docs.limit(0)).count() == 0
