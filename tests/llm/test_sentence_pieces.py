"""Test encoding via deduplicated chunks against SentencePiece's full-text encoding."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from probelake.llm.queries import PIECE_MODEL, sentence_piece_digests
from probelake.llm.sentence_pieces import decode, encode
from probelake.llm.vocabularies import read_vocabulary
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpora import make_documents_df, read_document_rows


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_vocabulary(PIECE_MODEL))


def test_token_id_and_decoded_text_digests_match_reference(spark, corpus, library):
    expected = []
    for doc_id, text, *_ in read_document_rows(corpus):
        token_ids = library.encode(text or "", add_bos=True, add_eos=True)
        payloads = (
            np.array(token_ids, "<u4").tobytes(),
            library.decode(token_ids).encode(),
        )
        expected.append(
            (doc_id, len(token_ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    assert_same_rows(sentence_piece_digests(spark, corpus), expected)


@pytest.mark.parametrize("max_shards", [1024, 20])
def test_encodes_repeated_spaces_and_markers_across_many_blocks(
    spark, library, monkeypatch, max_shards
):
    monkeypatch.setattr("probelake.llm.sentence_pieces.MAX_SHARDS", max_shards)
    rng = random.Random(5)
    fragments = [
        " ",
        " ",
        " " * 17,
        "▁",
        "\n",
        "\t",
        "the",
        "re",
        "12",
        "😀",
        "𓀀",
        "</s>",
        "﻿",
        "\0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(3000)]
    encoded_df = encode(
        make_documents_df(spark, list(enumerate(texts))),
        PIECE_MODEL,
        block_bytes=20_000,
    )
    result_df = encoded_df.withColumn("text", decode(F.col("ids"), PIECE_MODEL))
    rows = sorted(result_df.collect())
    token_ids = [np.frombuffer(row.ids, "<u4").tolist() for row in rows]
    assert token_ids == library.encode(texts, add_bos=True, add_eos=True)
    assert [row.text for row in rows] == [text.replace("▁", " ") for text in texts]
    assert "ReusedExchange" in get_physical_plan(result_df)


def test_rejects_model_with_pieces_spanning_word_boundaries(spark, monkeypatch):
    monkeypatch.setattr(
        SentencePieceProcessor, "id_to_piece", lambda self, ids: ["▁of▁the"]
    )
    with pytest.raises(ValueError, match="on its own"):
        encode(make_documents_df(spark, []), PIECE_MODEL)
