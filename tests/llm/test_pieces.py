"""Piece encoding, decoding and token counts against the library itself."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from loglens.llm.pieces import PieceEncoder, round_trip
from loglens.llm.token_counts import count_tokens

#: Made-up texts with odd spaces, control characters, rare letters and strings that look like tokens.
ODD = [
    "", " ", "  ", "a", " a", "a ", "a  b", "   a   b   ", "\n", "\n\n a\n", "x\ny", "x \n y", "\r\n\t", "▁", "a▁b", "▁ ▁a",
    "\x00", "﻿a", "<s>hi</s><unk>", "<0x0A>", "日本語の文", "\U0001f600 ok\U0001f600", "éé", "a　b c", "ﬁ ①Å", "�",
    " " * 100 + "x" + " " * 37, "word" * 3000, "-" * 999, "1234567890" * 20, "aaaaaaaaaaaaaaaaaaaaa" * 9,
]


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def texts(spark, tables):
    rng = random.Random(5)
    letters = "  \n▁aeiounrstlhd.,Téßž日\U0001f600-_(0"
    made = ["".join(rng.choice(letters) for _ in range(rng.randrange(40))) for _ in range(3000)]
    stored = [r.text for r in spark.read.parquet(f"{tables}/documents.parquet").select("text").collect()]
    return ODD + made + stored


def test_encoder_equals_library(spark, small_tables, model):
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), PieceEncoder(model)
    for text in texts(spark, small_tables):
        ids = library.encode(text)
        assert own.encode(text).tolist() == ids, text[:200]
        assert own.decode(own.encode(text)) == library.decode(ids), text[:200]


def test_pieces_of_frequent_words_alone(model):
    """Each piece as a text of its own, and in pairs."""
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), PieceEncoder(model)
    pieces = [library.id_to_piece(i) for i in range(259, library.get_piece_size())]
    rng = random.Random(1)
    for piece in pieces:
        text = piece + rng.choice(pieces)
        assert own.encode(text).tolist() == library.encode(text)


def test_columns(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([None, *ODD])], "ids int, text string")
    got = round_trip(docs.withColumnRenamed("ids", "n_tokens"), model).collect()
    assert [(r.ids, r.decoded) for r in got] == [(i := library.encode(r.text or ""), library.decode(i)) for r in got]
    counted = count_tokens(docs, model, limit=20, table_size=5).collect()
    for r in counted:
        n = len(library.encode(r.text or ""))
        assert (r.n_tokens, r.over_limit, r.n_bytes) == (n, n > 20, len((r.text or "").encode()))
    assert count_tokens(docs.limit(0), model).count() == round_trip(docs.limit(0), model).count() == 0


def test_counts_of_stored_documents(spark, small_tables, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    assert all(r.n_tokens == len(library.encode(r.text)) for r in count_tokens(docs, model).collect())
