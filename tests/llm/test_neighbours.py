from __future__ import annotations

import logging
import math

import numpy as np
import pytest

from frostline.llm.neighbours import NeighbourGraph
from frostline.llm.vectors import normalize_rows
from tests.llm.corpus import make_embeddings_df
from tests.support import rows


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    """Return vectors with varying norms, a third of which are identical."""
    rng = np.random.default_rng(0)
    points = rng.normal(size=(6_000, 16)) * rng.uniform(0.7, 1.3, (6_000, 1))
    points[::3] = points[0]
    return points


@pytest.fixture(scope="module")
def table(spark, vectors):
    return make_embeddings_df(spark, enumerate(vectors.tolist()))


@pytest.fixture(scope="module")
def graph(table):
    return NeighbourGraph.build(table, degree=12, iterations=3, shard_rows=2_500)


def test_narrow_beam_reaches_90_percent_recall_with_exact_scores(graph, table, vectors):
    queries_df = table.filter("vec_id % 100 = 0")
    actual = rows(graph.search(queries_df, 20, beam_width=48))
    hits = 0
    for query_id in range(0, len(vectors), 100):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        ground_truth = [
            n for n in np.argsort(-scores, kind="stable").tolist() if n != query_id
        ][:20]
        neighbours = [row[1:] for row in actual if row[0] == query_id]
        assert [rank for rank, _, _ in neighbours] == list(range(1, 21))
        assert neighbours == sorted(neighbours, key=lambda row: (-row[2], row[1]))
        assert all(
            n != query_id and score == pytest.approx(scores[n], abs=1e-12)
            for _, n, score in neighbours
        )
        hits += len({n for _, n, _ in neighbours} & set(ground_truth))
    assert hits / len(actual) >= 0.9
    assert graph.recall(queries_df, 20, beam_width=48) == hits / len(actual)


def test_refined_graph_contains_most_true_neighbours(graph):
    nodes = graph.nodes.filter("shard = 0").orderBy("slot").collect()
    dot_products = (matrix := np.array([node.vector for node in nodes])) @ matrix.T
    np.fill_diagonal(dot_products, -np.inf)
    recalls = [
        np.isin(top_k, node.edges).mean()
        for top_k, node in zip(np.argsort(-dot_products)[:, :5], nodes)
    ]
    assert graph.shards == 2 and np.mean(recalls) > 0.8


@pytest.mark.parametrize(("noise", "kind"), [(1e-3, "float"), (1e-5, "double")])
def test_recall_stays_high_with_many_near_duplicates(spark, noise, kind):
    rng = np.random.default_rng(3)
    points = normalize_rows(rng.normal(size=(4_500, 16)))
    points[::3] = normalize_rows(points[0] + rng.normal(0, noise, (1_500, 16)))
    input_df = make_embeddings_df(spark, enumerate(points.tolist()))
    input_df = input_df.withColumn(
        "embedding", input_df["embedding"].cast(f"array<{kind}>")
    )
    graph = NeighbourGraph.build(input_df, degree=12, iterations=3)
    actual = set(
        rows(
            graph.search(input_df.filter("vec_id % 20 = 0"), 20, beam_width=48),
            "query_id",
            "vec_id",
        )
    )

    points = points.astype(np.float32 if kind == "float" else np.float64).astype(
        np.float64
    )
    recalls = []
    for query_id in range(0, len(points), 20):
        ground_truth = [
            n
            for n in np.argsort(-(points @ points[query_id])).tolist()
            if n != query_id
        ][:20]
        recalls.append(np.mean([(query_id, n) in actual for n in ground_truth]))
    cluster_recall = np.mean(recalls[::3])
    overall_recall = np.mean(recalls)
    assert min(cluster_recall, overall_recall) >= 0.95


def get_logged_probes(caplog) -> tuple[int, int]:
    return [
        record.args
        for record in caplog.records
        if record.name == "frostline.llm.neighbours"
    ][-1]


def test_clustered_vectors_reach_high_recall_with_few_probes(spark, caplog):
    caplog.set_level(logging.INFO, "frostline.llm.neighbours")
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=2_400)] + rng.normal(
        0, 0.2, (2_400, 16)
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    input_df = make_embeddings_df(spark, enumerate(points.tolist()))
    graph = NeighbourGraph.build(input_df, degree=8, iterations=1, shard_rows=200)
    actual = set(
        rows(
            graph.search(input_df.filter("vec_id % 4 = 0"), 10, beam_width=32),
            "query_id",
            "vec_id",
        )
    )

    dot_products = points @ points.T
    np.fill_diagonal(dot_products, -np.inf)
    ground_truth = {
        (query_id, n)
        for query_id in range(0, len(points), 4)
        for n in np.argsort(-dot_products[query_id])[:10].tolist()
    }
    num_probes, num_regions = get_logged_probes(caplog)
    assert num_probes <= 3 and num_regions == 12 < graph.shards
    assert len(actual) == len(ground_truth) and len(
        actual & ground_truth
    ) >= 0.95 * len(ground_truth)


def test_probes_more_regions_until_k_neighbours_are_found(spark):
    input_df = make_embeddings_df(
        spark, enumerate(np.random.default_rng(2).normal(size=(64, 4)).tolist())
    )
    graph = NeighbourGraph.build(input_df, iterations=0, shard_rows=16)
    assert (
        graph.regions.count == 4
        and graph.search(input_df, 30, coverage=0.01).count() == 64 * 30
    )


def test_small_index_returns_all_neighbours_and_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, 1, 1],
    ]
    valid_vectors = [
        (11, [1, 0]),
        (12, [1, 0]),
        (12, [1, 0]),
        (10, [1, 5]),
        (13, [-2, 0]),
        (None, [9, 9]),
    ]
    input_df = make_embeddings_df(spark, [*enumerate(invalid_vectors), *valid_vectors])
    actual = rows(
        NeighbourGraph.build(input_df, iterations=1).search(
            input_df.filter("vec_id <= 11")
        )
    )
    assert actual == [
        (10, 1, 11, 1),
        (10, 2, 12, 1),
        (10, 3, 13, -2),
        (11, 1, 10, 1),
        (11, 2, 12, 1),
        (11, 3, 13, -2),
    ]


@pytest.mark.parametrize("indexed", [[], [(1, [1, 2])]])
def test_query_without_candidates_returns_no_rows(spark, indexed):
    graph = NeighbourGraph.build(make_embeddings_df(spark, indexed), iterations=1)
    assert rows(graph.search(make_embeddings_df(spark, [(1, [1, 2])]))) == []
