"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage takes a session, the previous stage's output, and the table directory. All stages except the last return
the columns of ``documents``. ``run`` materializes each result to the shared directory for the next stage to read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm.jaccard import drop_near_duplicates
from frostline.llm.language import LanguageModel, keep_languages
from frostline.llm.mixing import mix_sources
from frostline.llm.passages import remove_repeated_passages
from frostline.llm.pieces import encode_pieces
from frostline.llm.queries import (
    PIECE_MODEL,
    SOURCE_WEIGHTS,
    read_table,
    vocabulary_file,
)
from frostline.llm.scratch import materialize_to_disk

# Minimum passage length: over 50 words, or the bytes of about 50 short words, to exceed stock phrases and licence lines.
PASSAGE_WORDS = 51
PASSAGE_BYTES = 200


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and keep documents mainly in a known language.

    Documents without letters are dropped. If no document is labelled, the result is empty.
    """
    return keep_languages(docs, LanguageModel.fit(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (Jaccard similarity of at least 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated passages, drop documents left empty, and recompute ``n_chars``."""
    deduplicated_df = remove_repeated_passages(
        docs, PASSAGE_BYTES, min_words=PASSAGE_WORDS
    )
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times, with source weights cycling through 1, 2 and 3."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row of the mix, including duplicates, and decode the ids back to text.

    Returns ``doc_id``, ``ids``, ``n_tokens`` and ``decoded_sha256``, the hash of the decoded text.
    """
    return encode_pieces(docs, vocabulary_file(PIECE_MODEL), with_decoded=True).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("known_languages", known_languages),
    ("distinct_documents", distinct_documents),
    ("distinct_passages", distinct_passages),
    ("weighted_mix", weighted_mix),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_disk(stage(spark, docs, sf_dir))
    return docs
