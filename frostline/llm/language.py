"""Language identification that also labels the spans of mixed-language text.

A word's script determines its candidate languages. Character n-grams score the word for each candidate, and the
Viterbi algorithm finds the best label sequence over all words, with a penalty for every language switch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from frostline.llm.arrays import lengths_to_offsets, group_indices
from frostline.llm.scripts import (
    FEATURE_BITS,
    NGRAM_LENGTHS,
    SCRIPTS,
    Words,
    find_words,
)
from frostline.llm.tasks import (
    Batches,
    Columns,
    split_batches,
    map_batches,
    ship_library,
)

UNDETERMINED = "und"

# The model uses half a megabyte per language and is broadcast to every executor.
MAX_LANGUAGES = 256

# A language is a candidate for a script if at least this fraction of its letters are in that script.
MIN_SCRIPT_SHARE = 0.05

# In nats: the penalty for a language switch, and the maximum evidence one word can contribute against a candidate.
SWITCH_PENALTY = 14.0
MAX_WORD_EVIDENCE = 8.0

# Scores are fixed-point integers with this many units per nat, so sums and tie comparisons are exact.
_SCORE_SCALE = 256
_EXCLUDED_SCORE = -(2**24)
_WORDS_PER_WINDOW = 1024
_NGRAM_BUCKETS = 1 << FEATURE_BITS
_DETECTION_SCHEMA = (
    "lang string, score double, spans array<struct<start: int, end: int, lang: string>>"
)


def viterbi_decode(scores: np.ndarray, penalty: int) -> list[tuple[int, int, int]]:
    """Return the Viterbi path through integer ``scores[label, word]`` as (start, end, label) runs of words.

    The best path ending in a label switches to it at some word and keeps it from there. Given the best total before
    each word, this is a running maximum, vectorized over a window of words and recomputed until another switch no
    longer improves any total. Ties are broken by earliest switch, then by lowest label index.
    """
    num_labels, num_words = scores.shape
    run_starts = np.zeros((num_labels, num_words), np.int32)
    best_labels = np.zeros(num_words, np.int32)
    prev_totals = np.zeros(num_labels, np.int64)
    prev_starts = np.zeros(num_labels, np.int32)
    for window_start in range(0, num_words, _WORDS_PER_WINDOW):
        window = slice(window_start, min(num_words, window_start + _WORDS_PER_WINDOW))
        cum_scores = np.cumsum(scores[:, window], axis=1, dtype=np.int64)
        entry_cost = cum_scores - scores[:, window] + penalty
        best_totals = np.concatenate(
            [[prev_totals.max()], (prev_totals[:, None] + cum_scores).max(axis=0)]
        )
        while True:
            cum_max = np.maximum.accumulate(
                np.column_stack([prev_totals, best_totals[:-1] - entry_cost]), axis=1
            )
            totals = cum_max[:, 1:] + cum_scores
            if np.array_equal(new_best_totals := totals.max(axis=0), best_totals[1:]):
                break
            best_totals[1:] = new_best_totals
        starts = np.where(
            cum_max[:, 1:] > cum_max[:, :-1],
            np.arange(window.start, window.stop),
            prev_starts[:, None],
        )
        run_starts[:, window], best_labels[window] = np.maximum.accumulate(
            starts, axis=1
        ), totals.argmax(axis=0)
        prev_totals = totals[:, -1]
        prev_starts = run_starts[:, window.stop - 1]
    spans, end = [], num_words
    while end:
        label = int(best_labels[end - 1])
        spans.append((int(run_starts[label, end - 1]), end, label))
        end = spans[-1][0]
    return spans[::-1]


def _count_features(batches: Batches) -> Iterator[Columns]:
    """Count hashed n-grams per language, with letter counts per script appended as extra features."""
    totals = defaultdict(lambda: np.zeros(_NGRAM_BUCKETS + len(SCRIPTS)))
    for batch in split_batches(batches, "text"):
        languages = batch["lang"].dictionary_encode()
        for code, row_indices in group_indices(languages.indices.to_numpy()):
            words = find_words(batch["text"].take(row_indices))
            counts = totals[languages.dictionary[code].as_py()]
            word_counts = np.bincount(words.codes)
            lengths = np.diff(words.letter_bounds)
            letter_weights = np.repeat(word_counts.astype(float), lengths)
            for features in words.features():
                counts[:_NGRAM_BUCKETS] += np.bincount(
                    features, letter_weights, _NGRAM_BUCKETS
                )
            counts[_NGRAM_BUCKETS:] += np.bincount(
                words.scripts, word_counts * (lengths - 1), len(SCRIPTS)
            )
    for language, counts in totals.items():
        feature_ids = np.flatnonzero(counts)
        yield pa.repeat(language, len(feature_ids)), feature_ids, counts[
            feature_ids
        ].astype(np.int64)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """N-gram log-probabilities and scripts for each language, ordered from most to least frequent language."""

    languages: tuple[str, ...]
    ngram_scores: np.ndarray
    writes_script: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame) -> LanguageModel:
        """Fit a model on ``text`` labelled with ``lang``, ignoring rows with a null in either or with no letters."""
        labelled_df = documents.select(
            F.col("text").cast("string"), F.col("lang").cast("string")
        ).dropna()
        languages_df = (
            documents.select(F.col("lang").cast("string")).dropna().distinct()
        )
        languages = sorted(row.lang for row in languages_df.take(MAX_LANGUAGES + 1))
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"A model holds {MAX_LANGUAGES} languages at most")
        counts_df = (
            map_batches(
                labelled_df, _count_features, "lang string, feature long, uses long"
            )
            .groupBy(
                F.array_position(
                    F.lit(languages).cast("array<string>"), F.col("lang")
                ).cast("short"),
                "feature",
            )
            .agg(F.sum("uses"))
        )
        lang_positions, features, feature_counts = (
            column.to_numpy() for column in counts_df.toArrow().columns
        )
        counts = np.zeros((_NGRAM_BUCKETS + len(SCRIPTS), len(languages)))
        counts[features, lang_positions - 1] = feature_counts
        order = [
            index
            for index in np.argsort(-counts.sum(axis=0), kind="stable")
            if counts[:, index].any()
        ]
        ngrams = counts[:_NGRAM_BUCKETS, order]
        letters = counts[_NGRAM_BUCKETS:, order]
        # Smooth with the same probability floor for all languages, so an n-gram unseen in training favours none.
        scores = (
            np.log(ngrams / ngrams.sum(axis=0) + 0.01 / _NGRAM_BUCKETS)
            * _SCORE_SCALE
            / len(NGRAM_LENGTHS)
        )
        return cls(
            tuple(languages[index] for index in order),
            np.ascontiguousarray(scores.round().T, np.int32),
            (letters >= MIN_SCRIPT_SHARE * letters.sum(axis=0)).T,
        )

    def _word_scores(self, words: Words) -> np.ndarray:
        """Return ``[language, distinct word]`` log-likelihood scores relative to each word's best language."""
        allowed = self.writes_script[:, words.scripts]
        scores = np.zeros(allowed.shape, np.float32)
        features = [hashes.astype(np.intp) for hashes in words.features()]
        for language in np.flatnonzero(allowed.any(axis=1)):
            letter_scores = sum(
                self.ngram_scores[language].take(hashes) for hashes in features
            )
            scores[language] = np.diff(
                lengths_to_offsets(letter_scores)[words.letter_bounds]
            )
        scores -= scores.max(axis=0, where=allowed, initial=-1e30)
        return np.where(
            allowed,
            np.maximum(scores, -MAX_WORD_EVIDENCE * _SCORE_SCALE),
            _EXCLUDED_SCORE,
        ).astype(np.int32)

    def detect(
        self, texts: pa.Array, switch_penalty: float = SWITCH_PENALTY
    ) -> Iterator[dict]:
        """Yield ``lang``, ``score`` and ``spans`` for each text; see ``identify_languages``."""
        words = find_words(texts)
        scores = self._word_scores(words)
        lengths = words.ends - words.starts
        has_known_script = self.writes_script.any(axis=0)[words.scripts][words.codes]
        for text_start, text_end in pairwise(words.bounds.tolist()):
            indices = text_start + np.flatnonzero(has_known_script[text_start:text_end])
            if not len(indices):
                fallback_lang = (
                    self.languages[0]
                    if text_end > text_start and self.languages
                    else UNDETERMINED
                )
                yield {"lang": fallback_lang, "score": 0.0, "spans": []}
                continue
            text_scores = scores.take(words.codes[indices], axis=1)
            candidates = np.flatnonzero(text_scores.max(axis=1) > _EXCLUDED_SCORE)
            text_scores = text_scores[candidates]
            runs = viterbi_decode(text_scores, round(switch_penalty * _SCORE_SCALE))
            labels = np.repeat(
                [label for _, _, label in runs],
                [stop - start for start, stop, _ in runs],
            )
            letter_counts = np.bincount(labels, lengths[indices])
            main_label = letter_counts.argmax()
            evidence = text_scores @ (labels == main_label).astype(float) / _SCORE_SCALE
            odds = np.exp(evidence - evidence.max())
            yield {
                "lang": self.languages[candidates[main_label]],
                "score": letter_counts[main_label]
                / lengths[text_start:text_end].sum()
                * odds[main_label]
                / odds.sum(),
                "spans": [
                    (
                        words.starts[indices[start]],
                        words.ends[indices[stop - 1]],
                        self.languages[candidates[label]],
                    )
                    for start, stop, label in runs
                ],
            }


def _build_detection_column(
    spark: SparkSession, model: LanguageModel, switch_penalty: float
) -> Column:
    ship_library(spark)
    broadcast_model = spark.sparkContext.broadcast(model)
    result_type = StructType.fromDDL(_DETECTION_SCHEMA)
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def detect_language(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(
            (pa.record_batch([texts], ["text"]) for texts in text_arrays), "text"
        ):
            yield pa.array(
                list(broadcast_model.value.detect(batch["text"], switch_penalty)),
                arrow_type,
            )

    return detect_language(F.col("text").cast("string")).alias("found")


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Detect the language of each row's full ``text`` and return ``doc_id``, ``lang``, ``score`` and ``spans``.

    A span is a range of code points with its language. ``lang`` is the language whose spans cover the most letters,
    with ties going to the more frequent language. ``score`` is the fraction of letters it covers times the
    probability that it is the best fit for them.

    Null text, text without letters, and any text scored by an empty model return ``und`` with score 0. Words in an
    unknown script are not labelled; text with only such words falls back to the most frequent language with score 0.
    Null and duplicate ids are passed through, other columns are ignored, and empty input produces empty output.
    """
    detection = _build_detection_column(documents.sparkSession, model, switch_penalty)
    return documents.select("doc_id", detection).select("doc_id", "found.*")


def keep_languages(
    documents: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.4,
) -> DataFrame:
    """Filter to rows identified as one of ``languages`` with at least ``min_score``, preserving all columns.

    The defaults accept every language in the model, as well as bilingual text. Text without letters is dropped.
    """
    detection = _build_detection_column(documents.sparkSession, model, SWITCH_PENALTY)
    is_target_language = F.col("found.lang").isin(
        list(model.languages if languages is None else languages)
    )
    detected_df = documents.select(F.struct("*").alias("row"), detection)
    return detected_df.where(
        is_target_language & (F.col("found.score") >= min_score)
    ).select("row.*")
