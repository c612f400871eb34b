"""Small test corpora and brute-force reference implementations. All texts and vectors are synthetic."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

from pyspark.sql import functions as F

from frostline.session import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row found spans start size copies score ids document origin bytes pieces place range vector shard count "
    "component representative draw gain offset n_tokens kept n_links rank"
).split()


def generate_text(seed: int, words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark, *records):
    """Build a DataFrame from texts (IDs start at 0) or tuples of the leading columns, adding conflicting columns."""
    columns = "doc_id", "text", "lang", "source"
    tuples = (
        record if isinstance(record, tuple) else (n, record)
        for n, record in enumerate(records)
    )
    return with_conflicting_columns(
        create_small_df(
            spark, [dict(zip(columns, values)) for values in tuples], DOCUMENT_SCHEMA
        )
    )


def make_embeddings_df(spark, vectors):
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in vectors]
    return with_conflicting_columns(
        create_small_df(spark, records, "vec_id long, embedding array<double>")
    )


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if components[a] != components[b]:
                components[a] = components[b] = min(components[a], components[b])
                changed = True
    return components


def compute_shingles(text: str | None, shingle_size: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(1, len(words) - shingle_size + 1))
    } - {()}


def find_jaccard_pairs(sets: dict, threshold_pct: int) -> list:
    pairs = combinations(sorted(key for key in sets if sets[key]), 2)
    return [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]


def remove_repeated_spans(texts, window_length: int) -> list[tuple[list, bytes]]:
    """For each text, return the maximal spans covered by repeated windows and the remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[start : start + window_length]
        for text in encoded
        for start in range(len(text) - window_length + 1)
    )
    results = []
    for text in encoded:
        spans = []
        for start in range(len(text) - window_length + 1):
            if window_counts[text[start : start + window_length]] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and start <= spans[-1][1] else start,
                        start + window_length,
                    )
                )
        boundaries = [0, *(offset for span in spans for offset in span), len(text)]
        results.append(
            (
                spans,
                b"".join(text[a:b] for a, b in zip(boundaries[::2], boundaries[1::2])),
            )
        )
    return results


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "same text",
    "same text",
    "  two  spaces   and a trailing one ",
    "tabs\tand\r\nlines \n\n it's we'll 12345 !!",
    "a▁b ▁ c▁ ▁▁ d",
    "no-break  space   wide　 space \u0085 next \x1c x",
    "naïve ﬁ Ａ 日本語 テキスト 🙂 \x00 �",
    "<s> <unk>  <|endoftext|> x<|endoftext|>",
    "x" * 5_000,
    generate_text(1, 30_000),
]
