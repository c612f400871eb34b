from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from frostline.llm import jaccard
from frostline.llm.jaccard import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_sets,
)
from frostline.llm.shingles import JaccardSimilarity, sketch
from tests.llm.corpus import (
    find_connected_components,
    documents,
    apply_random_edits,
    find_jaccard_pairs,
    generate_text,
    compute_shingles,
)
from tests.support import rows, values


def make_corpus() -> list:
    chain_words = generate_text(1, 300).split()
    threshold_words = generate_text(2, 12).split()
    texts = [
        None,
        "",
        " \t\n",
        None,
        "one",
        "ONE",
        "one two",
        "one\vTwo",
        "É b c",
        "é b c",
        "a b",
        "a b",
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(160, 0, -4)]
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:11]),
        " ".join(threshold_words[2:]),
    ]
    texts += [
        apply_random_edits(generate_text(3, 150), seed, seed % 5)
        + " a closing line" * (seed % 3 == 0)
        for seed in range(80)
    ]
    texts += [
        f"{generate_text(4, 60)} {generate_text(seed, seed % 30)}"
        for seed in range(100, 140)
    ]
    return [
        *texts,
        generate_text(5, 20_000),
        apply_random_edits(generate_text(5, 20_000), 1, 200),
        generate_text(5, 10_000),
    ]


def test_clusters_match_brute_force(spark):
    shingles = {n: compute_shingles(text, 3) for n, text in enumerate(make_corpus())}
    components = find_connected_components(shingles, find_jaccard_pairs(shingles, 90))
    assert rows(cluster_near_duplicates(documents(spark, *make_corpus()), 3, 0.9)) == [
        (n, len(shingles[n]), components[n]) for n in shingles
    ]


def test_finds_all_similar_pairs_of_distinct_sets(spark, as_if_large):
    shingles = {n: compute_shingles(text, 5) for n, text in enumerate(make_corpus())}
    representatives = {
        n: min(m for m in shingles if m == n or shingles[m] == shingles[n] != set())
        for n in shingles
    }
    members_df, edges_df = find_similar_sets(documents(spark, *make_corpus()), 5, 0.8)
    assert dict(rows(members_df, "doc_id", "representative")) == representatives
    expected = find_jaccard_pairs(
        {n: shingles[n] for n in representatives.values()}, 80
    )
    assert rows(edges_df, "low", "high", "overlap") == [
        (a, b, len(shingles[a] & shingles[b])) for a, b in expected
    ]


def test_large_near_duplicate_cluster_needs_few_candidate_pairs(spark, monkeypatch):
    pair_counts, original_linked = [], jaccard._linked
    monkeypatch.setattr(
        jaccard,
        "_linked",
        lambda pairs_df, *args: pair_counts.append(pairs_df.count())
        or original_linked(pairs_df, *args),
    )
    clusters_df = cluster_near_duplicates(
        documents(
            spark,
            *(
                apply_random_edits(generate_text(1, 200), seed, 1)
                for seed in range(700)
            ),
        ),
        3,
        0.9,
    )
    assert (
        values(clusters_df, "component_id") == [0] * 700 and sum(pair_counts) < 5 * 700
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    records = [
        (5, text),
        (3, apply_random_edits(text, 1, 1)),
        (7, other_text),
        (7, other_text),
        (7, "short"),
    ]
    records += [(None, text), (8, None), (9, None)]
    input_df = documents(spark, *records)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert rows(deduplicated_df, "doc_id", "text") == [
        records[n] for n in (5, 1, 2, 6, 7)
    ]


def test_empty_input_returns_no_rows_and_invalid_threshold_raises(spark):
    assert rows(cluster_near_duplicates(documents(spark))) == []
    with pytest.raises(ValueError, match="threshold"):
        cluster_near_duplicates(documents(spark), 5, 0)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.integers(1, 400), st.floats(0, 1), st.sampled_from([50, 80, 90, 100]))
def test_signatures_and_sketches_have_no_false_negatives_at_threshold(
    overlap, split_ratio, threshold_pct
):
    similarity = JaccardSimilarity(3, Fraction(threshold_pct, 100))
    diff_size = overlap * (100 - threshold_pct) // threshold_pct
    hashes = np.random.default_rng(overlap).integers(
        0, 2**64, overlap + diff_size, np.uint64
    )
    a = np.sort(hashes[: overlap + int(diff_size * split_ratio)])
    b = np.sort(hashes[int(diff_size * split_ratio) :])
    assert similarity.admits(
        len(a),
        len(b),
        int(np.bitwise_count((sketch(a) ^ sketch(b)).view(np.uint64)).sum()),
    )
    for query, candidate in ((a, b), (b, a)):
        candidate_signatures = np.concatenate(
            [
                signatures
                for _, signatures, _ in similarity.segment_signatures(candidate)
            ]
        )
        assert any(
            np.isin(query_signatures, candidate_signatures).sum() >= min_matches
            for _, query_signatures, min_matches in similarity.segment_signatures(query)
        )
