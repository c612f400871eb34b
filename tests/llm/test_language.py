from __future__ import annotations

import numpy as np
import pytest

from frostline.llm.language import (
    LanguageModel,
    viterbi_decode,
    identify_languages,
    keep_languages,
)
from tests.llm.corpus import documents, generate_text
from tests.support import rows, values

# Alphabets of the synthetic test languages. Two use the Latin script and share some letters.
ALPHABETS = {"north": "aeihnrstw", "south": "aoulmnrcé", "east": "абвгдежик"}


def text(language: str, seed: int, words: int = 40) -> str:
    return generate_text(seed, words, ALPHABETS[language])


@pytest.fixture(scope="module")
def model(spark):
    training_records = [
        (n, text(language, n, 200), language)
        for n, language in enumerate([*ALPHABETS, "north"] * 15)
    ]
    return LanguageModel.fit(
        documents(
            spark,
            *training_records,
            (90, None, "mute"),
            (91, "123", "mute"),
            (92, "abc", None),
        )
    )


def compute_best_total_score(scores: np.ndarray, penalty: int) -> int:
    totals = np.zeros(len(scores), int)
    for column in scores.T:
        totals = np.maximum(totals, totals.max() - penalty) + column
    return totals.max()


@pytest.mark.parametrize(
    ("words", "penalty"), [(1, 5), (7, 0), (60, 3), (1_024, 12), (2_500, 20)]
)
def test_total_span_score_matches_reference_viterbi(words, penalty):
    scores = np.random.default_rng(words).integers(-9, 1, (3, words))
    spans = viterbi_decode(scores, penalty)
    assert [start for start, _, _ in spans] + [words] == [0] + [
        end for _, end, _ in spans
    ]
    total = sum(
        scores[label, start:end].sum() for start, end, label in spans
    ) - penalty * (len(spans) - 1)
    assert total == compute_best_total_score(scores, penalty)


def test_ties_resolve_to_first_label():
    assert viterbi_decode(np.zeros((2, 5), int), 1) == [(0, 5, 0)]


def test_identifies_unseen_texts_regardless_of_length_and_case(spark, model):
    cases = [
        (language, text(language, 500 + words, words))
        for language in ALPHABETS
        for words in (5, 30_000)
    ]
    result_df = identify_languages(
        documents(spark, *(case.upper() for _, case in cases)), model
    )
    assert rows(result_df, "doc_id", "lang") == [
        (n, language) for n, (language, _) in enumerate(cases)
    ]
    assert (
        min(values(result_df, "score")) > 0.99
        and model.languages[0] == "north"
        and "mute" not in model.languages
    )


def test_segments_multilingual_text_and_ignores_isolated_same_script_word(spark, model):
    parts = [
        f"{text('north', 1)} moula {text('north', 2)}",
        text("south", 3),
        text("east", 4, 1),
        text("north", 5),
    ]
    (result,) = identify_languages(
        documents(spark, mixed_text := "🙂 " + ", ".join(parts)), model
    ).collect()
    assert [mixed_text[span.start : span.end] for span in result.spans] == parts
    assert [span.lang for span in result.spans] == ["north", "south", "east", "north"]
    assert result.lang == "north" and 0.65 < result.score < 0.85


def test_texts_without_known_letters_return_defaults(spark, model):
    result_df = identify_languages(
        documents(spark, None, "", "12 + ² ½ 🙂", "日本語", (None, None), (None, None)),
        model,
    )
    assert [row[1:] for row in rows(result_df)] == [("und", 0, [])] * 5 + [
        ("north", 0, [])
    ]


def test_language_filter_returns_matching_rows_unchanged(spark, model):
    bilingual = f"{text('north', 1, 50)} {text('south', 2)}"
    input_df = documents(
        spark,
        text("north", 1),
        text("east", 2),
        bilingual,
        None,
        "日本語",
        (0, text("north", 1)),
    )
    assert values(keep_languages(input_df, model), "doc_id") == [0, 0, 1, 2]
    assert rows(keep_languages(input_df, model, ["east"])) == rows(
        input_df.filter("doc_id = 1")
    )


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_model = LanguageModel.fit(documents(spark))
    assert rows(identify_languages(documents(spark, "abc"), empty_model)) == [
        (0, "und", 0, [])
    ]
    assert rows(identify_languages(documents(spark), empty_model)) == []
