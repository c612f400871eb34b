from __future__ import annotations

from itertools import pairwise
from pathlib import Path
from random import Random

from frostline.llm.components import connected_components
from frostline.llm.scratch import ScratchDirectory
from frostline.session import create_small_df
from tests.llm.corpus import find_connected_components
from tests.support import rows


def test_resolves_path_and_star_graphs_across_multiple_tasks(spark, as_if_large):
    nodes = Random(0).sample(range(-200, 200), 400)
    star_edges = [(nodes[150], node) for node in nodes[150:350]]
    edges = [*pairwise(nodes[:150]), *star_edges, *zip(nodes[350::2], nodes[351::2])]
    with ScratchDirectory(spark) as scratch:
        edges_df = create_small_df(
            spark, [{"a": a, "b": b} for a, b in edges * 2], "a long, b long"
        )
        actual = rows(connected_components(edges_df, scratch, links_per_task=200))
    assert actual == sorted(
        item
        for item in find_connected_components(nodes, edges).items()
        if item[0] != item[1]
    )


def test_scratch_directory_cleanup_removes_only_its_own_tables(spark):
    with ScratchDirectory(spark) as outer:
        outer_df = outer.store(spark.range(2))
        with ScratchDirectory(spark) as inner:
            file, *_ = inner.store(spark.range(2)).inputFiles()
        assert (
            not Path(file.removeprefix("file:")).parents[1].exists()
            and outer_df.count() == 2
        )
