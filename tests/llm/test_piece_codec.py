"""Token ids equal those of the sentencepiece library, and decode to the same text."""

from __future__ import annotations

import random

import numpy as np
import sentencepiece

from skywx.llm.piece_codec import PieceEncoder, decode_pieces, encode_pieces

ODD_TEXTS = ["", " ", "  two  spaces ", "\x00a\r\n\tb", "▁mark", "<s>a</s>", "é́ \U0001f600 漢字", "=" * 70, " " * 33 + "x", "ha" * 2000]


def test_ids_equal_the_library(model):
    encoder, library = PieceEncoder(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    draw, pieces = random.Random(1), None
    pieces = [*encoder.ids, "\n", "  ", "ß", "漢", "\U0001f600"]
    texts = ODD_TEXTS + ["".join(draw.choices(pieces, k=draw.randint(1, 15))).replace("▁", " ") for _ in range(5000)]
    for text in texts:
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == library.encode(text, add_bos=True, add_eos=True), text


def test_round_trip_keeps_rows_and_replaces_columns_of_the_same_name(spark, documents, model):
    docs = documents([*ODD_TEXTS[:8], None, "again", "again"]).selectExpr("*", "'old' AS Piece_ids", "1 AS `dotted.name`")
    found = decode_pieces(encode_pieces(docs, model), model)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "dotted.name", "piece_ids", "decoded_text"]
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for row in found.collect():
        assert row.decoded_text == library.decode(library.encode(row.text or ""))
    assert found.count() == 11
    assert encode_pieces(docs.limit(0), model).count() == 0


def test_one_pass_decodes_the_same(spark, documents, model):
    docs = documents(ODD_TEXTS + [None])
    once, twice = encode_pieces(docs, model, decode=True), decode_pieces(encode_pieces(docs, model), model)
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
