from __future__ import annotations

import random
from collections import Counter

from frostline.operators.chains import resolve_roots
from frostline.session import create_small_df
from tests.support import rows


def traverse_chain(links, node):
    for depth in range(len(links)):
        if links[node] not in links:
            return "rooted" if links[node] is None else "dangling", node, depth
        node = links[node]
    return "cyclic", None, None


def assert_chains_resolved(spark, links):
    expected = {node: traverse_chain(links, node) for node in links}
    tree_sizes = Counter(root for _, root, _ in expected.values() if root is not None)
    nodes_df = create_small_df(
        spark,
        [{"node": node, "link": link} for node, link in links.items()],
        "node int, link int",
    )
    assert rows(resolve_roots(nodes_df)) == [
        (node, *result, tree_sizes.get(result[1]))
        for node, result in sorted(expected.items())
    ]


def test_resolves_long_chain_and_cycle_with_tail(spark):
    chain = {node: node - 1 if node else None for node in range(300)}
    assert_chains_resolved(
        spark, {**chain, 1000: 1001, 1001: 1002, 1002: 1000, 1003: 1000, 1004: 1004}
    )


def test_resolves_random_links_with_hot_key(spark, as_if_large):
    choose = random.Random(7).choice
    assert_chains_resolved(
        spark,
        {
            node: choose([None, 0, 0, 0, choose(range(70)), choose(range(70))])
            for node in range(60)
        },
    )


def test_handles_graph_with_only_cycles(spark):
    assert_chains_resolved(spark, {1: 2, 2: 1})
