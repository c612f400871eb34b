from __future__ import annotations

from random import Random

import pytest

from frostline.llm.quality import QualityModel, score_quality
from frostline.session import create_small_df
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import rows, values

VOCABULARY = generate_text(0, 2_000).split()


def good(seed: int, words: int = 150) -> str:
    """Generate text with Zipf-distributed word frequencies to mimic natural language."""
    return " ".join(
        Random(seed).choices(
            VOCABULARY, [1 / rank for rank in range(1, 2_001)], k=words
        )
    )


def bad(seed: int, words: int = 150) -> str:
    """Generate synthetic spam in uppercase with exclamation marks."""
    return good(seed, words).upper().replace(" ", "!! ")


def make_labels_df(spark, *labels):
    records = [{"doc_id": doc_id, "quality": quality} for doc_id, quality in labels]
    return with_conflicting_columns(
        create_small_df(spark, records, "doc_id long, quality int")
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [good(n) if n % 3 else bad(n) for n in range(600)]
    labels = [(n, int(n % 3 > 0)) for n in range(600)] + [
        (600, 1),
        (None, 0),
        (1, None),
        (1, 1),
    ]
    return QualityModel.fit(
        documents(spark, *texts, None), make_labels_df(spark, *labels)
    )


def test_classifies_unseen_texts_regardless_of_length(spark, model):
    texts = [
        make_text(1_000 + words, words)
        for words in (30, 300, 30_000)
        for make_text in (good, bad)
    ]
    scores = [
        score
        for _, score in rows(
            score_quality(documents(spark, *texts), model), "doc_id", "score"
        )
    ]
    assert min(scores[::2]) > 0.9 and max(scores[1::2]) < 0.1


def test_end_of_long_text_affects_score(spark, model):
    (score,) = values(
        score_quality(documents(spark, f"{good(1, 3_000)} {bad(2, 20_000)}"), model),
        "score",
    )
    assert score < 0.5


def test_blank_texts_score_zero_and_duplicates_score_equally(spark, model):
    scored = rows(
        score_quality(documents(spark, None, "", " \n", *[(None, good(1))] * 2), model),
        "doc_id",
        "score",
    )
    assert scored[0] == scored[1] and scored[2:] == [(0, 0), (1, 0), (2, 0)]
    assert rows(score_quality(documents(spark), model)) == []


def test_training_sample_respects_row_limit(spark):
    texts = [good(n) for n in range(20)]
    model = QualityModel.fit(
        documents(spark, *texts),
        make_labels_df(spark, *((n, 1) for n in range(20))),
        sample_rows=3,
    )
    assert sum(text.encode() in model.good for text in texts) == 3
    assert (
        values(score_quality(documents(spark, good(99), bad(99)), model), "score")
        == [pytest.approx(21 / 22)] * 2
    )


def test_model_fit_without_labels_returns_neutral_score(spark):
    model = QualityModel.fit(documents(spark), make_labels_df(spark))
    assert values(score_quality(documents(spark, "any text"), model), "score") == [0.5]
