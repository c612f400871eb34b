from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from frostline.llm.embedding_duplicates import find_duplicate_embeddings
from frostline.llm.scratch import ScratchDirectory
from frostline.llm.tasks import map_groups
from frostline.llm.vectors import normalize_rows
from tests.llm.corpus import find_connected_components, make_embeddings_df
from tests.support import rows


def make_vectors_at_cosines(rng, unit_vectors: np.ndarray, cosines) -> np.ndarray:
    """Generate vectors with exactly the given cosine similarities to the unit vectors."""
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return np.c_[cosines] * unit_vectors + np.sqrt(1 - np.c_[cosines] ** 2) * orthogonal


def make_near_duplicate_vectors(dimensions: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    base = normalize_rows(rng.normal(size=(900, dimensions)))
    near_threshold = make_vectors_at_cosines(
        rng, base[:600], np.tile([0.9501, 0.9499, 0.97], 200)
    )
    dense_cluster = make_vectors_at_cosines(
        rng, base[[700] * 300], rng.uniform(0.96, 0.999, 300)
    )
    vectors = np.vstack(
        [
            base,
            near_threshold,
            dense_cluster,
            1e200 * base[800:805],
            dense_cluster[[0] * 40],
        ]
    )
    return vectors[rng.permutation(len(vectors))]


@pytest.fixture
def sent_to_tiles(monkeypatch) -> list:
    """Capture the tile rows passed to map_groups, as one Arrow table per search."""
    captured_tables = []

    def spy_map_groups(tiles_df, *args):
        captured_tables.append(tiles_df.toArrow())
        return map_groups(tiles_df, *args)

    monkeypatch.setattr("frostline.llm.embedding_duplicates.map_groups", spy_map_groups)
    return captured_tables


@pytest.mark.parametrize(
    ("dimensions", "options"),
    [(64, {}), (7, {"deviations": math.inf, "tile_rows": 150})],
)
def test_degrees_and_components_match_brute_force(spark, dimensions, options):
    vectors = make_near_duplicate_vectors(dimensions)
    edges = [
        (a, b)
        for a, b in np.argwhere(
            normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95
        ).tolist()
        if a != b
    ]
    degree = Counter(a for a, _ in edges)
    components = find_connected_components(range(len(vectors)), edges)
    result_df = find_duplicate_embeddings(
        make_embeddings_df(spark, enumerate(vectors.tolist())),
        sample_rows=1_000,
        **options,
    )
    assert rows(result_df) == [
        (n, degree[n], component_id, n == component_id)
        for n, component_id in components.items()
    ]


def test_finds_all_edges_in_low_dimensional_cluster(spark):
    vectors = np.random.default_rng(1).normal(size=(3_000, 64))
    vectors[::3, 5:] = 0
    edges = [
        (a, b)
        for a, b in np.argwhere(
            normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95
        ).tolist()
        if a != b
    ]
    degree = Counter(a for a, _ in edges)
    components = find_connected_components(range(len(vectors)), edges)
    actual = rows(
        find_duplicate_embeddings(
            make_embeddings_df(spark, enumerate(vectors.tolist()))
        )
    )
    assert sum(row[1] for row in actual) == len(edges)
    assert actual == [
        (n, degree[n], component_id, n == component_id)
        for n, component_id in components.items()
    ]


def test_vector_is_shuffled_once_per_bundle_of_probed_lists(spark, sent_to_tiles):
    vectors = np.random.default_rng(2).normal(size=(2_500, 64))
    find_duplicate_embeddings(make_embeddings_df(spark, enumerate(vectors.tolist())))
    (tiles,) = sent_to_tiles
    assert len(tiles) <= 5 * len(vectors)


def test_no_null_lists_are_converted_to_arrow(spark, sent_to_tiles):
    find_duplicate_embeddings(
        make_embeddings_df(
            spark, enumerate(np.random.default_rng(2).normal(size=(100, 8)).tolist())
        )
    )
    (tiles,) = sent_to_tiles
    assert [tiles[name].null_count for name in ("vector", "probes", "codes")] == [
        0,
        0,
        0,
    ]


def test_splits_dense_cluster_into_small_tiles_without_losing_edges(
    spark, sent_to_tiles
):
    rng = np.random.default_rng(3)
    vectors = normalize_rows(rng.normal(size=(1_500, 64)))
    vectors[:500] = make_vectors_at_cosines(
        rng, vectors[[0] * 500], np.full(500, 0.999)
    )
    result_df = find_duplicate_embeddings(
        make_embeddings_df(spark, enumerate(vectors.tolist())),
        sample_rows=200,
        tile_rows=100,
    )
    assert rows(result_df) == [
        (n, 499, 0, n == 0) if n < 500 else (n, 0, n, True) for n in range(1_500)
    ]
    (tiles,) = sent_to_tiles
    assert max(Counter(tiles["tile"].to_pylist()).values()) <= 500


def test_invalid_vectors_have_no_edges_and_ids_are_deduplicated(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, math.nan],
        [1, math.inf],
        [1, 1, 0],
    ]
    records = [
        *enumerate(invalid_vectors),
        (20, [1, 1]),
        (20, [1, 1]),
        (21, [2, 2]),
        (None, [1, 1]),
    ]
    expected = [(n, 0, n, True) for n in [None, *range(len(invalid_vectors))]] + [
        (20, 1, 20, True),
        (21, 1, 20, False),
    ]
    assert (
        rows(find_duplicate_embeddings(make_embeddings_df(spark, records))) == expected
    )


def test_exact_duplicates_and_duplicate_ids_inherit_edges_of_their_vector(spark):
    duplicate_vectors = [
        (5, [0.0, 1.0]),
        (3, [-0.0, 1.0]),
        (4, [0.0, 1.0]),
        (1, [0.01, 1.0]),
        (8, [-1.0, 0.0]),
        (7, [-1.0, 0.0]),
    ]
    duplicate_ids = [
        (4, [-1.0, 0.0]),
        (5, None),
        (9, [1.0, 0.0]),
        (9, [0.0, 1.0]),
        (None, [0.0, 1.0]),
        (None, None),
    ]
    expected_matches = [
        (1, 3, 1, True),
        (3, 3, 1, False),
        (4, 3, 1, False),
        (5, 3, 1, False),
        (7, 1, 7, True),
        (8, 1, 7, False),
    ]
    actual = rows(
        find_duplicate_embeddings(
            make_embeddings_df(spark, duplicate_vectors + duplicate_ids)
        )
    )
    assert actual == [(None, 0, None, True), *expected_matches, (9, 0, 9, True)]


def test_only_exact_duplicate_vectors_are_materialized_with_results(
    spark, as_if_large, monkeypatch
):
    stored_tables = []
    original_store = ScratchDirectory.store

    def spy_store(scratch, df):
        df = original_store(scratch, df)
        stored_tables.append(df.toArrow())
        return df

    monkeypatch.setattr(ScratchDirectory, "store", spy_store)
    vectors = [[0.0, 1.0], [-0.0, 1.0], [1.0, 0.0], [2.0, 0.0], [-1.0, 0.0]]
    actual = rows(
        find_duplicate_embeddings(make_embeddings_df(spark, enumerate(vectors)))
    )
    assert actual == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 1, 2, True),
        (3, 1, 2, False),
        (4, 0, 4, True),
    ]
    assert stored_tables[-1]["vector"].drop_null().to_pylist() == [[0.0, 1.0]]


def test_empty_input_returns_no_rows(spark):
    assert rows(find_duplicate_embeddings(make_embeddings_df(spark, []))) == []
