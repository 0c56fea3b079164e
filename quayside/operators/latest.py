"""Deduplication operators: keep the latest row per key, and report duplicate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.functions.sql_text import identifier_list, named, quoted


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values. Nulls rank lowest.

    Null keys are grouped like any other value. End ``order_by`` with a unique column to make the result
    independent of partitioning. Spark plans this as a window group limit that keeps one row per key in each
    task before the shuffle, so hot keys do not cause skew.
    """
    order_by_sql = ", ".join(f"{quoted(name)} DESC NULLS LAST" for name in order_by)
    rank_expr = f"row_number() OVER (PARTITION BY {identifier_list(keys)} ORDER BY {order_by_sql}) AS _rank"
    return df.selectExpr("*", rank_expr).filter("_rank = 1").drop("_rank")


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return duplicate keys with their version range and counts of rows with the newest or a null version."""
    version_counts_df = df.groupBy(*keys, version_col).agg(*named(copies="count(*)"))
    version_expr = quoted(version_col)
    return (
        version_counts_df.groupBy(*keys)
        .agg(
            *named(
                row_count="sum(copies)",
                surplus_rows="sum(copies) - 1",
                oldest_update=f"min({version_expr})",
                newest_update=f"max({version_expr})",
                undated_rows=f"sum(IF({version_expr} IS NULL, copies, 0))",
                rows_at_newest=f"coalesce(max_by(copies, {version_expr}), 0)",
            )
        )
        .filter("row_count > 1")
    )
