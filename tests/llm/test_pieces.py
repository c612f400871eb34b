from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest
import sentencepiece

from frostline.llm.chunks import ID_LIST_TYPE, ChunkCache, split_chunks
from frostline.llm.pieces import decode_pieces, encode_pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import rows


@pytest.fixture(scope="module")
def library(piece_model):
    return sentencepiece.SentencePieceProcessor(model_file=piece_model)


def test_token_ids_and_decoded_texts_match_sentencepiece(spark, piece_model, library):
    rng = Random(0)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices("ab  ▁\n\ré日.", k=rng.randint(0, 30))) for _ in range(500)
    ]
    encoded_df = encode_pieces(
        documents(spark, *texts), piece_model, with_decoded=True, block_bytes=500
    )
    expected = [library.encode(text or "") for text in texts]
    assert rows(encoded_df) == [
        (n, ids, library.decode(ids)) for n, ids in enumerate(expected)
    ]
    assert rows(decode_pieces(encoded_df, piece_model)) == rows(
        encoded_df, "doc_id", "decoded"
    )


def test_preserves_null_ids_and_duplicate_rows_across_identical_blocks(
    spark, piece_model, library
):
    encoded_df = encode_pieces(
        documents(spark, (None, "x y"), *[(7, "a b")] * 3), piece_model, block_bytes=1
    )
    assert rows(encoded_df) == [
        (None, library.encode("x y")),
        *[(7, library.encode("a b"))] * 3,
    ]


def test_handles_empty_input_and_null_token_ids(spark, piece_model):
    assert rows(encode_pieces(documents(spark), piece_model)) == []
    token_ids_df = spark.sql(
        "FROM VALUES (1, NULL), (2, array()), (3, array(NULL, 264)) AS t(doc_id, ids)"
    )
    assert rows(decode_pieces(token_ids_df, piece_model)) == [
        (1, ""),
        (2, ""),
        (3, "a"),
    ]


def test_chunks_are_words_with_leading_spaces():
    distinct_chunks, codes, offsets = split_chunks([b"to be  or to be ", b"", b" be"])
    assert distinct_chunks.to_pylist() == [b"to", b" be", b"  or", b" to", b" be "]
    assert (codes.tolist(), offsets.tolist()) == ([0, 1, 2, 3, 4, 1], [0, 5, 5, 6])


def test_cache_reuses_tokenized_chunks_and_recomputes_those_over_capacity():
    cache_misses = []

    def fake_tokenize(chunks):
        cache_misses.extend(chunks.to_pylist())
        return pa.array([[len(chunk)] for chunk in chunks.to_pylist()], ID_LIST_TYPE)

    cache = ChunkCache(fake_tokenize, capacity_bytes=200)
    large_chunk = b"b" * 200
    for chunks in ([b"a"], [large_chunk, b"a"], [b"a", large_chunk], []):
        assert cache.lookup(pa.array(chunks, pa.large_binary())).to_pylist() == [
            [len(chunk)] for chunk in chunks
        ]
    assert cache_misses == [b"a", large_chunk, large_chunk]
