from __future__ import annotations

from hashlib import sha256

import sentencepiece

import corpus_pipeline
from frostline.llm.scratch import materialize_to_disk
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import rows, values


def test_each_stage_removes_only_the_expected_dirty_data(spark, work, piece_model):
    passage = generate_text(1, 51)
    long_text = generate_text(2, 20_000)
    clean_texts = {10: long_text, **{n: generate_text(n, 60) for n in range(11, 30)}}
    dirty_texts = {
        0: None,
        1: "",
        2: "12 345",
        40: clean_texts[11],
        41: apply_random_edits(clean_texts[12], 1, 1),
    }
    dirty_texts |= {
        50: f"{generate_text(50, 99)}({passage})",
        51: f"{generate_text(51, 99)}[{passage}]",
    }
    records = [
        (n, text, None if n == 13 else "xx", [None, "a", "b"][n % 3])
        for n, text in (clean_texts | dirty_texts).items()
    ]
    df = input_df = documents(
        spark, *records, records[5], (None, generate_text(3, 60), "xx", "a")
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        stage_outputs.append(df := materialize_to_disk(stage(spark, df, work)))
    language_filtered_df, deduplicated_df, passages_df, mixed_df, tokens_df = (
        stage_outputs
    )

    assert all(output_df.dtypes == input_df.dtypes for output_df in stage_outputs[:-1])
    assert set(values(language_filtered_df, "doc_id")) == {
        None,
        *clean_texts,
        40,
        41,
        50,
        51,
    }
    assert values(deduplicated_df, "doc_id") == [None, *clean_texts, 50, 51]
    expected_texts = {
        None: generate_text(3, 60),
        **clean_texts,
        50: generate_text(50, 99) + "()",
        51: generate_text(51, 99) + "[]",
    }
    assert rows(passages_df, "doc_id", "text", "n_chars") == [
        (n, text, len(text)) for n, text in expected_texts.items()
    ]
    sampled_ids = values(mixed_df, "doc_id")
    assert max(map(sampled_ids.count, expected_texts)) == 3
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=piece_model)
    assert rows(tokens_df, "doc_id", "ids") == [
        (n, tokenizer.encode(expected_texts[n])) for n in sampled_ids
    ]


def test_removes_repeated_passages_over_fifty_words_regardless_of_byte_length(
    spark, work
):
    # Synthetic passages of single-letter words.
    passage, fifty_words = (
        " ".join(word[0] for word in generate_text(words, words).split())
        for words in (51, 50)
    )
    expected_by_input = {
        f"one {passage} two": "one  two",
        f"x({passage})": "x()",
        " ".join("z" * 52) + " end": " end",
    }
    unchanged_texts = [
        f"red {fifty_words} sun",
        f"bed {fifty_words} sea",
        " ".join("y" * 51),
        passage[:49],
        passage[50:],
    ]
    deduplicated_df = corpus_pipeline.distinct_passages(
        spark, documents(spark, *expected_by_input, *unchanged_texts), work
    )
    assert len(passage) == 101 and rows(deduplicated_df, "doc_id", "text") == list(
        enumerate([*expected_by_input.values(), *unchanged_texts])
    )


def test_tokenization_encodes_and_decodes_every_row(spark, work, piece_model):
    records = [*enumerate(EDGE_CASE_TEXTS), *[(99, generate_text(4, 9))] * 3]
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=piece_model)
    expected = []
    for doc_id, text in records:
        ids = tokenizer.encode(text or "")
        expected.append(
            (doc_id, ids, len(ids), sha256(tokenizer.decode(ids).encode()).hexdigest())
        )
    assert (
        rows(corpus_pipeline.token_ids(spark, documents(spark, *records), work))
        == expected
    )


def test_empty_input_passes_through_all_stages(spark, work):
    documents(spark).write.parquet(f"{work}/documents.parquet")
    result_df = corpus_pipeline.run(spark, work)
    assert (
        result_df.columns == ["doc_id", "ids", "n_tokens", "decoded_sha256"]
        and rows(result_df) == []
    )
