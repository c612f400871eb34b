"""Queries that run each corpus operator on a full table and summarise the result.

Each query takes a Spark session and a data directory, in which each table is a file or directory ``NAME.parquet``:
``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding). Vocabularies are loaded from the directory set in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm.arrays import lengths_to_offsets, flatten_list_array
from frostline.llm.embedding_duplicates import find_duplicate_embeddings
from frostline.llm.jaccard import cluster_near_duplicates
from frostline.llm.language import LanguageModel, identify_languages
from frostline.llm.main_text import extract_main_text, fit_labeller
from frostline.llm.mixing import plan_mix
from frostline.llm.neighbours import NeighbourGraph
from frostline.llm.passages import remove_spans, find_repeated_spans
from frostline.llm.pieces import encode_pieces
from frostline.llm.quality import QualityModel, score_quality
from frostline.llm.tasks import Batches, Columns, map_batches
from frostline.llm.token_files import TokenFiles
from frostline.session import new_workspace_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def vocabulary_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _is_holdout_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document belongs to the fold held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through SentencePiece; return its token count and hashes of the ids and decoded text."""
    encoded_df = encode_pieces(
        read_table(spark, data_dir, "documents"),
        vocabulary_file(PIECE_MODEL),
        with_decoded=True,
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing navigation, ads and other boilerplate."""
    pages_df = read_table(spark, data_dir, "pages")
    return extract_main_text(pages_df, fit_labeller(pages_df)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of at least 400 bytes; return removal counts and a hash of each retained text."""
    documents_df = read_table(spark, data_dir, "documents")
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_spans(documents_df, find_repeated_spans(documents_df, 400)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), words=3, threshold=0.9
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 75% of the labels and score each document's quality, classifying scores of at least 0.7 as good."""
    documents_df = read_table(spark, data_dir, "documents")
    is_holdout = _is_holdout_fold(2, 4)
    model = QualityModel.fit(
        documents_df, read_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return score_quality(documents_df, model).select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the documents, then predict each document's language and count its language spans."""
    documents_df = read_table(spark, data_dir, "documents")
    is_holdout = _is_holdout_fold(0, 5)
    return identify_languages(
        documents_df, LanguageModel.fit(documents_df.filter(~is_holdout))
    ).select(
        "doc_id",
        is_holdout.alias("held_out"),
        F.col("lang").alias("lang_pred"),
        "score",
        F.size("spans").alias("n_spans"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.95, keeping the smallest id in each cluster."""
    return find_duplicate_embeddings(read_table(spark, data_dir, "embeddings"), 0.95)


def _with_checksums(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        ids, offsets = flatten_list_array(batch["ids"]).astype(
            "<i4", copy=False
        ), lengths_to_offsets(batch["n_tokens"].to_numpy())
        checksums = [
            zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())
        ]
        yield batch["doc_id"], batch["start"], batch["n_tokens"], checksums


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to Parquet in ``doc_id`` order, then read back each document's offset, length and checksum."""
    token_files = TokenFiles(spark, new_workspace_path(spark, "tokens"))
    token_files.write(
        read_table(spark, data_dir, "documents"),
        vocabulary_file(BYTE_TOKENIZER),
        end_id=0,
    )
    return map_batches(
        token_files.documents(),
        _with_checksums,
        "doc_id long, start long, n_tokens long, ids_crc32 long",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized mix with source weights cycling through 1, 2, 3 and at most three copies per document."""
    plan_df = plan_mix(
        read_table(spark, data_dir, "documents"),
        SOURCE_WEIGHTS,
        share=1.0,
        max_copies=3,
    )
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return NeighbourGraph.build(embeddings_df).search(
        embeddings_df.filter(F.col("vec_id") % 20 == 0), 20
    )
