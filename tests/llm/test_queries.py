"""Check query schemas and results on the sample tables against brute-force references or held-out labels."""

from __future__ import annotations

import html
import re
import zlib
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from frostline.llm import queries
from tests.llm.corpus import (
    find_connected_components,
    find_jaccard_pairs,
    compute_shingles,
    remove_repeated_spans,
)
from tests.support import rows


@pytest.fixture
def table(data_dir):
    def read_column_by_id(name: str, column: str) -> dict:
        arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
        return dict(
            sorted(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))
        )

    return read_column_by_id


@pytest.fixture
def run(spark, data_dir):
    def run_and_check_schema(query, schema: str) -> list[tuple]:
        result_df = query(spark, data_dir)
        expected_dtypes = [tuple(column.split()) for column in schema.split(", ")]
        assert result_df.dtypes[: len(expected_dtypes)] == expected_dtypes
        return rows(result_df, *(name for name, _ in expected_dtypes))

    return run_and_check_schema


def digest(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def test_piece_round_trip(run, table, piece_model):
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=piece_model)
    encoded = {
        doc_id: tokenizer.encode(text)
        for doc_id, text in table("documents", "text").items()
    }
    actual = run(
        queries.piece_round_trip,
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    )
    assert actual == [
        (
            doc_id,
            len(ids),
            digest(",".join(map(str, ids))),
            digest(tokenizer.decode(ids)),
        )
        for doc_id, ids in encoded.items()
    ]


def test_page_main_text(run, table):
    def extract_article_text(page: str) -> str:
        parts = re.split(
            "</?p>|</?h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", " ", part)).split())
                    for part in parts
                ),
            )
        )

    actual = run(
        queries.page_main_text,
        "page_id bigint, url string, text string, n_chars bigint",
    )
    assert [row[2:] for row in actual] == [
        (text, len(text))
        for text in map(extract_article_text, table("pages", "html").values())
    ]


def test_repeated_passages(run, table):
    texts = table("documents", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduplicated),
            len(spans),
            digest(deduplicated),
        )
        for (doc_id, text), (spans, deduplicated) in zip(
            texts.items(), remove_repeated_spans(texts.values(), 400)
        )
    ]
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    assert run(queries.repeated_passages, schema) == expected


def test_similar_documents(run, table):
    shingles = {
        doc_id: compute_shingles(text, 3)
        for doc_id, text in table("documents", "text").items()
    }
    component_ids = find_connected_components(
        shingles, find_jaccard_pairs(shingles, 90)
    )
    actual = run(
        queries.similar_documents,
        "doc_id bigint, n_shingles bigint, component_id bigint",
    )
    assert actual == [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id]) for doc_id in shingles
    ]


def test_document_quality(run, table):
    actual = run(
        queries.document_quality,
        "doc_id bigint, held_out boolean, score double, predicted int",
    )
    assert [row[:2] for row in actual] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id in table("documents", "text")
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for *_, score, predicted in actual
    )
    labels = table("labels", "quality")
    assert (
        np.mean(
            [
                labels[doc_id] == predicted
                for doc_id, held_out, _, predicted in actual
                if held_out and doc_id in labels
            ]
        )
        >= 0.85
    )


def test_document_languages(run, table):
    actual = run(
        queries.document_languages,
        "doc_id bigint, held_out boolean, lang_pred string, score double",
    )
    languages = table("documents", "lang")
    assert [row[:2] for row in actual] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0) for doc_id in languages
    ]
    assert (
        np.mean(
            [
                languages[doc_id] == predicted
                for doc_id, held_out, predicted, _ in actual
                if held_out
            ]
        )
        >= 0.95
    )


def test_similar_embeddings(run, table):
    vectors = np.array(list(table("embeddings", "embedding").values()))
    cosine_similarities = (
        vectors @ vectors.T / np.outer(*[np.linalg.norm(vectors, axis=1)] * 2)
    )
    actual = run(
        queries.similar_embeddings,
        "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    )
    assert [n_links for _, n_links, _, _ in actual] == (
        (cosine_similarities >= 0.95).sum(axis=1) - 1
    ).tolist()


def test_token_file_index(run, table, byte_tokenizer):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    expected = []
    start = 0
    for doc_id, text in table("documents", "text").items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        run(
            queries.token_file_index,
            "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
        )
        == expected
    )


def test_source_mix(run, table):
    actual = run(
        queries.source_mix,
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    )
    assert [row[:2] for row in actual] == [
        (doc_id, len(text.encode().split()))
        for doc_id, text in table("documents", "text").items()
    ]
    assert sum(row[4] for row in actual) == pytest.approx(
        sum(row[1] for row in actual), rel=0.1
    )


def test_nearest_embeddings(run, table):
    vectors = {
        vec_id: np.array(vector)
        for vec_id, vector in table("embeddings", "embedding").items()
    }
    expected = {
        (query_id, vec_id)
        for query_id in vectors
        if query_id % 20 == 0
        for vec_id in sorted(
            vectors.keys() - {query_id},
            key=lambda vec_id: -vectors[vec_id] @ vectors[query_id],
        )[:20]
    }
    actual = run(
        queries.nearest_embeddings,
        "query_id bigint, rank int, vec_id bigint, score double",
    )
    assert len(actual) == len(expected) and len(
        expected & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) >= 0.9 * len(expected)
