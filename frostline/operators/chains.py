"""Resolve chains of linked rows to their root nodes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from frostline.operators.skew import join_skewed
from frostline.session import materialize_table


def _materialize_and_count(paths_df: DataFrame) -> tuple[DataFrame, int, int]:
    """Materialize the paths and return them with the resolved and unresolved counts."""
    counts = Observation()
    df = materialize_table(
        paths_df.observe(
            counts, F.expr("count(chain_state) AS ended"), F.expr("count(*) AS walks")
        )
    )
    return df, counts.get["ended"], counts.get["walks"] - counts.get["ended"]


def _init_walks(nodes_df: DataFrame) -> DataFrame:
    """Initialize a path per ``node``: the ``root`` reached after ``depth`` links, and ``chain_state`` if resolved."""
    targets_df = nodes_df.selectExpr("node AS link", "true AS found")
    linked_df = join_skewed(
        nodes_df.filter("link IS NOT NULL"), targets_df, ["link"], "left"
    )
    return linked_df.unionByName(
        nodes_df.filter("link IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "node",
        "if(found, link, node) AS root",
        "if(found, 1L, 0L) AS depth",
        "CASE WHEN link IS NULL THEN 'rooted' WHEN found IS NULL THEN 'dangling' END AS chain_state",
    )


def resolve_roots(nodes_df: DataFrame) -> DataFrame:
    """Follow ``link`` from each unique ``node`` and add ``chain_state``, ``root``, ``depth`` and ``family_size``.

    ``chain_state`` is ``rooted`` if the path ends at a node without a link, ``dangling`` if it ends at a node that
    links to a missing node, and ``cyclic`` if it never ends. The other three columns are null for cyclic paths.

    Uses pointer jumping: each iteration doubles the length of the unresolved paths, so a chain of length n takes
    log2(n) joins. If an iteration resolves no paths, all remaining paths are cyclic.
    """
    is_resolved = "chain_state IS NOT NULL"
    is_unresolved = "chain_state IS NULL"
    paths_df, num_resolved, num_unresolved = _materialize_and_count(
        _init_walks(materialize_table(nodes_df))
    )
    resolved_dfs: list[DataFrame] = []
    while num_resolved and num_unresolved:
        next_hop_df = reduce(DataFrame.union, [*resolved_dfs, paths_df]).toDF(
            "root", "next_root", "next_depth", "chain_state"
        )
        resolved_dfs.append(paths_df.filter(is_resolved))
        extended_df = join_skewed(
            paths_df.filter(is_unresolved).drop("chain_state"), next_hop_df, ["root"]
        )
        paths_df, num_resolved, num_unresolved = _materialize_and_count(
            extended_df.selectExpr(
                "node",
                "next_root AS root",
                "depth + next_depth AS depth",
                "chain_state",
            )
        )

    acyclic_df = reduce(DataFrame.union, [*resolved_dfs, paths_df.filter(is_resolved)])
    family_sizes_df = acyclic_df.groupBy("root").agg(F.count("*").alias("family_size"))
    cyclic_df = paths_df.filter(is_unresolved).selectExpr(
        "node", "'cyclic' AS chain_state"
    )
    return (
        join_skewed(acyclic_df, family_sizes_df, ["root"])
        .unionByName(cyclic_df, allowMissingColumns=True)
        .selectExpr("node", "chain_state", "root", "int(depth) AS depth", "family_size")
    )
