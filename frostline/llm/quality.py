"""Compression-based text quality classifier.

One zstandard dictionary is trained on good text and another on bad text. A text's *gain* is the number of bytes the
good dictionary saves over the bad one, per byte of text. A logistic regression, fitted on examples held out from
dictionary training, converts the gain to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.samples import bounded_sample
from frostline.llm.tasks import (
    Batches,
    Columns,
    split_batches,
    map_batches,
    to_utf8_bytes,
)
from frostline.session import create_small_df

# Text is compressed in parts of this size. In longer parts, back-references would outweigh dictionary matches.
PART_BYTES = 2048
DICTIONARY_BYTES = 110 << 10
COMPRESSION_LEVEL = 3
CALIBRATION_FOLDS = 4

# Smoothing term added to every text's length, which shrinks the scores of short texts towards the average.
_LENGTH_PRIOR = 600


def _split_into_parts(text: bytes) -> list[bytes]:
    return [
        text[start : start + PART_BYTES] for start in range(0, len(text), PART_BYTES)
    ]


def _train_dictionary(texts: Sequence[bytes]) -> bytes:
    """Train a zstandard dictionary, or concatenate the texts if they fit within the dictionary size."""
    if sum(map(len, texts)) <= DICTIONARY_BYTES:
        return b"".join(texts)
    parts = [part for text in texts for part in _split_into_parts(text)]
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, parts, k=200, d=8, level=COMPRESSION_LEVEL
    ).as_bytes()


def _compressed_sizes(texts: Sequence[bytes], dictionary: bytes) -> np.ndarray:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compress = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
    ).compress
    return np.array(
        [sum(map(len, map(compress, _split_into_parts(text)))) for text in texts], float
    )


def _compute_features(
    texts: Sequence[bytes], good_dict: bytes, bad_dict: bytes
) -> np.ndarray:
    """Return three features per text: the gain, a length-based confidence from 0 to 1, and an intercept term."""
    bytes_saved = _compressed_sizes(texts, bad_dict) - _compressed_sizes(
        texts, good_dict
    )
    lengths = np.array([len(text) for text in texts], float)
    return np.stack([bytes_saved, lengths, lengths + _LENGTH_PRIOR], axis=1) / (
        lengths[:, None] + _LENGTH_PRIOR
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _calibrate(
    features: np.ndarray, is_good: np.ndarray, good_fraction: float
) -> np.ndarray:
    """Fit logistic coefficients by Platt scaling, weighting examples to match the true fraction of good documents."""
    num_good = is_good.sum()
    num_bad = (~is_good).sum()
    coefficients = prior = np.array(
        [0.0, 0.0, np.log(good_fraction / (1 - good_fraction))]
    )
    if not num_good or not num_bad:
        return prior
    targets = np.where(is_good, (num_good + 1) / (num_good + 2), 1 / (num_bad + 2))
    weights = len(features) * np.where(
        is_good, good_fraction / num_good, (1 - good_fraction) / num_bad
    )
    ridge = np.array([1e-5, 1e-3, 1.0])
    for _ in range(100):
        scores = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (scores - targets)) + ridge * (
            coefficients - prior
        )
        hessian = (features.T * (weights * scores * (1 - scores))) @ features + np.diag(
            ridge
        )
        coefficients = coefficients - 0.5 * np.linalg.solve(hessian, gradient)
    return coefficients


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[list[bytes], list[bytes], float]:
    """Return bounded, hash-based samples of distinct good and bad texts, and the smoothed fraction of good labels."""
    texts_df = documents.select(
        "doc_id",
        F.xxhash64("text").alias("draw"),
        F.col("text").cast("binary").alias("text"),
    )
    valid_labels_df = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", (F.col("quality") == 1).alias("good")
    )
    labelled_df = (
        texts_df.select("doc_id", "draw", F.length("text").alias("size"))
        .join(valid_labels_df.distinct(), "doc_id")
        .persist()
    )
    try:
        class_counts = dict(labelled_df.groupBy("good").count().collect())
        eligible_df = (
            labelled_df.filter(F.col("size").between(1, max_bytes))
            .select("good", "draw", "size")
            .distinct()
        )
        sampled_keys = []
        for is_good, count in eligible_df.groupBy("good").count().collect():
            remaining_bytes = max_bytes
            for row in bounded_sample(
                eligible_df.filter(F.col("good") == is_good),
                F.col("draw"),
                max_rows,
                count,
            ).collect():
                if row.size <= remaining_bytes:
                    sampled_keys.append({"draw": row.draw, "good": is_good})
                    remaining_bytes -= row.size
    finally:
        labelled_df.unpersist()
    sampled_keys_df = F.broadcast(
        create_small_df(documents.sparkSession, sampled_keys, "draw long, good boolean")
    )
    examples = sorted(
        texts_df.join(sampled_keys_df, "draw")
        .select("draw", "good", "text")
        .distinct()
        .collect()
    )
    good_texts, bad_texts = (
        [bytes(row.text) for row in examples if row.good == is_good]
        for is_good in (True, False)
    )
    return (
        good_texts,
        bad_texts,
        (class_counts.get(True, 0) + 1) / (sum(class_counts.values()) + 2),
    )


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries for ``good`` and ``bad`` text, and the logistic coefficients in ``curve``."""

    good: bytes
    bad: bytes
    curve: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        sample_rows: int = 3_000,
        sample_bytes: int = 12 << 20,
    ) -> QualityModel:
        """Train on the documents whose ``doc_id`` has a ``quality`` of 1 or 0 in ``labels``.

        Each class uses at most ``sample_rows`` complete texts, totalling at most ``sample_bytes``. Other or null
        labels, null ids and empty texts are skipped, and texts are deduplicated. If either class has no examples,
        the model predicts a constant score: the smoothed fraction of good labels.
        """
        good_texts, bad_texts, good_fraction = _sample_examples(
            documents, labels, sample_rows, sample_bytes
        )
        features, is_good = [], []
        for fold in range(CALIBRATION_FOLDS):
            train_sets = (
                [t for i, t in enumerate(texts) if i % CALIBRATION_FOLDS != fold]
                for texts in (good_texts, bad_texts)
            )
            holdout_good = good_texts[fold::CALIBRATION_FOLDS]
            holdout_bad = bad_texts[fold::CALIBRATION_FOLDS]
            features.append(
                _compute_features(
                    holdout_good + holdout_bad, *map(_train_dictionary, train_sets)
                )
            )
            is_good += [True] * len(holdout_good) + [False] * len(holdout_bad)
        coefficients = _calibrate(
            np.concatenate(features), np.array(is_good, bool), good_fraction
        )
        return cls(
            _train_dictionary(good_texts),
            _train_dictionary(bad_texts),
            tuple(coefficients.tolist()),
        )


def _score_batches(batches: Batches, shared: Broadcast) -> Iterator[Columns]:
    model = shared.value
    for batch in split_batches(batches, "text"):
        texts = to_utf8_bytes(batch["text"])
        features = _compute_features(texts, model.good, model.bad)
        has_text = np.array([bool(text.strip()) for text in texts])
        yield batch["doc_id"], features[:, 0], _sigmoid(
            features @ model.curve
        ) * has_text


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Score each row's full ``text``, returning ``doc_id``, ``gain`` and ``score`` (the probability of good quality).

    Null, empty or blank text scores 0, and identical texts get identical scores. Rows with null or duplicate ids are
    scored normally. Other columns are ignored, and empty input gives an empty result.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    texts_df = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    )
    return map_batches(
        texts_df,
        partial(_score_batches, shared=broadcast_model),
        "doc_id long, gain double, score double",
    )
