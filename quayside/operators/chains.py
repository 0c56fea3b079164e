"""Traverse graphs in which every node has at most one successor.

Both operators use pointer jumping, which doubles the distance covered in each iteration. A chain of n nodes
takes about log2(n) iterations and is never collected into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.operators.lookup import HotKeys
from quayside.sources.scratch import materialize


def find_reachable_nodes(start_nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return the nodes reachable from ``start_nodes_df(node)`` via ``edges_df(node, successor)``. Cycles are allowed."""
    visited_df = start_nodes_df
    while True:
        successors_df = (
            edges_df.join(visited_df, "node", "left_semi")
            .selectExpr("successor AS node")
            .distinct()
        )
        new_nodes_df = materialize(successors_df.join(visited_df, "node", "left_anti"))
        if new_nodes_df.isEmpty():
            return visited_df
        visited_df = visited_df.unionByName(new_nodes_df)
        edges_df = materialize(
            edges_df.join(_next_hops(edges_df), "successor").selectExpr(
                "node", "further AS successor"
            )
        )


def resolve_terminal_nodes(edges_df: DataFrame) -> DataFrame:
    """Replace each successor in ``edges_df(node, successor)`` with the terminal node of its chain.

    A terminal node has no outgoing edge or has a self-loop. No other cycles are allowed.
    Any number of chains may converge on one node; such hot keys are salted to avoid join skew.
    """
    edges_df = materialize(edges_df)
    while True:
        hot_keys = HotKeys(edges_df, ["successor"])
        joined_df = materialize(
            hot_keys.join(
                edges_df,
                _next_hops(edges_df),
                ["successor"],
                "left",
                spread_by=["node"],
            )
        )
        if joined_df.filter("further != successor").isEmpty():
            return edges_df
        edges_df = joined_df.selectExpr(
            "node", "coalesce(further, successor) AS successor"
        )


def _next_hops(edges_df: DataFrame) -> DataFrame:
    return edges_df.select("node", "successor").toDF("successor", "further")
