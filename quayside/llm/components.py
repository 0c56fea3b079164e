"""Connected components by iterative graph contraction. The iteration count is logarithmic in component size.

Aggregations combine map-side before the shuffle, and joins salt the edges of high-degree nodes to handle skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.chains import resolve_terminal_nodes
from quayside.operators.lookup import HotKeys
from quayside.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``(node, successor)`` mapping from each node to the minimum node in its component.

    ``edges(low, high)`` must have ``low < high`` and may contain duplicates. Minimum nodes have no output row.
    """
    edges, mappings = materialize(edges), []
    while not edges.isEmpty():
        mapping_df = resolve_terminal_nodes(
            edges.groupBy(F.col("high").alias("node")).agg(
                F.min("low").alias("successor")
            )
        )
        mappings.append(mapping_df)
        contracted_edges = remap_skewed_nodes(
            edges, ["low", "high"], mapping_df
        ).filter("low != high")
        edges = materialize(
            contracted_edges.selectExpr(
                "least(low, high) AS low", "greatest(low, high) AS high"
            ).distinct()
        )
    return compose_mappings(mappings) if mappings else edges.toDF("node", "successor")


def compose_mappings(mappings: Sequence[DataFrame]) -> DataFrame:
    """Compose successive node mappings into one. Each applies to the nodes remaining after the previous ones."""
    non_empty_mappings = [
        mapping_df for mapping_df in mappings if not mapping_df.isEmpty()
    ] or mappings[:1]
    return (
        resolve_terminal_nodes(reduce(DataFrame.union, non_empty_mappings))
        if len(non_empty_mappings) > 1
        else non_empty_mappings[0]
    )


def remap_nodes(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its successor, if it has one. The column must not be skewed."""
    return _replace_with_successor(
        df.join(mapping_df.toDF(column, "successor"), column, "left"), column
    )


def remap_skewed_nodes(
    df: DataFrame, columns: Sequence[str], mapping_df: DataFrame
) -> DataFrame:
    """Remap nodes like ``remap_nodes``, salting hot keys to handle skewed columns. ``df`` must be materialized."""
    hot_keys = find_hot_nodes(df, columns)
    for column in columns:
        df = _replace_with_successor(
            hot_keys.join(
                df, mapping_df.toDF(column, "successor"), [column], "left", df.columns
            ),
            column,
        )
    return df


def find_hot_nodes(df: DataFrame, columns: Sequence[str]) -> HotKeys:
    """Find the high-frequency nodes (hot keys) across the given columns."""
    return HotKeys(df.select(F.explode(F.array(*columns)).alias("node")), ["node"])


def _replace_with_successor(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(column, F.coalesce("successor", column)).drop("successor")
