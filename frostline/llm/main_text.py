"""Main text extraction from web pages, using a recurrent network to classify each block.

A block's features are its tag path and its hashed words. A bidirectional LSTM runs over the page's blocks, so each
prediction can use context from the whole page, such as whether an article comes later.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, compress, pairwise
from random import Random

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.arrays import lengths_to_offsets, concat_ranges
from frostline.llm.bilstm import BiLstm
from frostline.llm.html_blocks import MARKUP_FLAGS, Block, read_blocks
from frostline.llm.html_examples import (
    Example,
    generate_synthetic_page,
    weak_labels,
    without_telling_marks,
)
from frostline.llm.samples import bounded_sample
from frostline.llm.tasks import Batches, Columns, split_batches, map_batches

WORD_BUCKETS = 64
SYNTHETIC_PAGES = 2_000
PAGES_PER_STEP = 48


def featurize_blocks(blocks: Sequence[Block]) -> np.ndarray:
    """Build one feature row per block: path flags, tag flags, a hashed bag of words, and text statistics."""
    masks = np.array([(block.path, block.tag) for block in blocks], np.uint64).reshape(
        -1, 2, 1
    )
    flags = (masks & np.array(list(MARKUP_FLAGS.values()), np.uint64) != 0).reshape(
        len(blocks), 2 * len(MARKUP_FLAGS)
    )

    words = [block.text.encode().lower().split() for block in blocks]
    counts = np.array(list(map(len, words)), int)
    buckets = (
        np.fromiter(map(zlib.crc32, chain.from_iterable(words)), np.int64)
        % WORD_BUCKETS
    )
    bin_ids = np.repeat(np.arange(len(blocks)) * WORD_BUCKETS, counts) + buckets
    bags = np.bincount(bin_ids, minlength=len(blocks) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    ) / (counts[:, None] + 8)

    stats = [
        (
            1.0,
            block.link_share,
            block.text[-1] in ".!?",
            min(len(block.text), 400) / 200,
        )
        for block in blocks
    ]
    return np.hstack([flags, bags, np.reshape(stats, (-1, 4))], dtype=np.float32)


def train_labeller(
    examples: Sequence[Example], steps: int = 500, seed: int = 0
) -> BiLstm:
    """Train a labeller on one (blocks, labels) pair per page, where the labels mark the main text blocks."""
    features = featurize_blocks([block for blocks, _ in examples for block in blocks])
    labels = np.array(
        [label for _, page_labels in examples for label in page_labels], np.float32
    )
    lengths = np.array([len(blocks) for blocks, _ in examples if blocks])
    offsets = lengths_to_offsets(lengths)
    rng = np.random.default_rng(seed)

    def sample_batches() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for page_indices in rng.integers(len(lengths), size=(steps, PAGES_PER_STEP)):
            block_indices = concat_ranges(offsets[page_indices], lengths[page_indices])
            yield features[block_indices], lengths[page_indices], labels[block_indices]

    labeller = BiLstm(features.shape[1], seed=seed)
    labeller.train(sample_batches(), np.linspace(0.02, 0.001, steps).tolist())
    return labeller


def fit_labeller(
    pages: DataFrame,
    *,
    sample_pages: int = 400,
    page_bytes: int = 256 << 10,
    seed: int = 0,
) -> BiLstm:
    """Fit a labeller on weak labels derived from the pages' ``html`` markup; see ``html_examples``.

    Samples up to ``sample_pages`` complete pages of at most ``page_bytes`` each. If the sample is empty, the labeller
    is trained only on synthetic pages built from placeholder text.
    """
    eligible_df = pages.select("page_id", "url", "html").filter(
        F.octet_length("html").between(1, page_bytes)
    )
    sample_df = bounded_sample(
        eligible_df, F.struct("page_id", "url"), sample_pages, pages.count()
    )
    parsed_pages = [read_blocks(row.html) for row in sample_df.collect()]
    texts = [
        block.text
        for blocks in parsed_pages
        for block in blocks
        if len(block.text) <= 2_000
    ]
    rng = Random(seed)
    texts += [
        " ".join(rng.randbytes(3).hex() for _ in range(num_words)) + "."
        for num_words in range(4, 100)
    ]
    examples = [(blocks, weak_labels(blocks)) for blocks in parsed_pages]
    examples += [generate_synthetic_page(rng, texts) for _ in range(SYNTHETIC_PAGES)]
    return train_labeller(
        examples + list(map(without_telling_marks, examples[::8])), seed=seed
    )


def extract_main_blocks(
    htmls: Sequence[str | None], labeller: BiLstm
) -> list[list[str]]:
    """Return the text of the blocks classified as main text, for each page."""
    pages = list(map(read_blocks, htmls))
    blocks = list(chain.from_iterable(pages))
    lengths = np.array(list(map(len, pages)))
    is_main = (labeller.predict(featurize_blocks(blocks), lengths) >= 0.5).tolist()
    return [
        [b.text for b in compress(blocks[i:j], is_main[i:j])]
        for i, j in pairwise(lengths_to_offsets(lengths).tolist())
    ]


def _extract_text_batches(batches: Batches, labeller: Broadcast) -> Iterator[Columns]:
    for batch in split_batches(batches, "html", 1 << 20):
        texts = [
            "\n".join(blocks)
            for blocks in extract_main_blocks(batch["html"].to_pylist(), labeller.value)
        ]
        yield batch["page_id"], batch["url"], texts


def extract_main_text(pages: DataFrame, labeller: BiLstm) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` per row: the main blocks of its ``html`` in page order, one per line.

    Null, empty and boilerplate-only pages produce empty text. Malformed HTML is parsed on a best-effort basis, and
    long pages are not truncated. Blocks with a probability of at least 0.5 are kept. Null or duplicate ids and URLs
    are passed through, other columns are ignored, and empty input produces empty output.
    """
    broadcast_model = pages.sparkSession.sparkContext.broadcast(labeller)
    df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.col("html").cast("string"),
    )
    return map_batches(
        df,
        partial(_extract_text_batches, labeller=broadcast_model),
        "page_id long, url string, text string",
    )
