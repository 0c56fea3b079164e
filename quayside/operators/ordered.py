"""Window functions over groups of any size, and global row numbering.

A standard window sorts each group in a single task, or the entire table if the window is unpartitioned.
These operators range-partition the rows into consecutive segments, evaluate each segment independently,
and propagate one summary row per segment across the segment boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.sql_text import literal_list, identifier_list, named, quoted
from quayside.sources.scratch import materialize

ROWS_PER_TASK = 100_000

# monotonically_increasing_id stores the row offset in these low bits and the partition ID in the bits above.
_POSITION_BITS = 33


@dataclass(frozen=True)
class SegmentedWindowFunction:
    """SQL templates for the four steps of evaluating a window function by segment.

    Attributes:
        within: the segment-local value, evaluated over ``{window}``.
        summary: the per-segment aggregate needed by other segments; may use ``{order}``.
        across: the carry-over from other segments' ``{summary}``, evaluated over ``{window}``.
        combined: the final value from ``{within}`` and ``{across}``; the latter is null if there is no carry-over.
    """

    within: str
    summary: str
    across: str
    combined: str


_EARLIER_ROWS = "({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_ROWS_SO_FAR = "({window} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"


def position() -> SegmentedWindowFunction:
    """Compute the 1-based row number within each group."""
    return SegmentedWindowFunction(
        within="row_number() OVER ({window})",
        summary="count(*)",
        across="sum({summary}) OVER " + _EARLIER_ROWS,
        combined="{within} + coalesce({across}, 0L)",
    )


def running_total(column: str) -> SegmentedWindowFunction:
    """Compute the cumulative sum of a non-null column, including the current row."""
    return SegmentedWindowFunction(
        within=f"sum({column}) OVER {_ROWS_SO_FAR}",
        summary=f"sum({column})",
        across="sum({summary}) OVER " + _EARLIER_ROWS,
        combined="{within} + coalesce({across}, 0L)",
    )


def next_value(column: str) -> SegmentedWindowFunction:
    """Get the next row's value of a non-null column (``lead``), or null for the last row in the group."""
    return SegmentedWindowFunction(
        within=f"lead({column}) OVER ({{window}})",
        summary=f"min_by({column}, struct({{order}}))",
        across="lead({summary}) OVER ({window})",
        combined="coalesce({within}, {across})",
    )


def next_non_null(column: str) -> SegmentedWindowFunction:
    """Get a column's first non-null value in the group's following rows, or null if there is none."""
    return SegmentedWindowFunction(
        within=f"lead({column}) IGNORE NULLS OVER ({{window}})",
        summary=f"min_by({column}, struct({{order}})) FILTER (WHERE {column} IS NOT NULL)",
        across="lead({summary}) IGNORE NULLS OVER ({window})",
        combined="coalesce({within}, {across})",
    )


def preceding_max(column: str) -> SegmentedWindowFunction:
    """Compute a column's maximum over the group's preceding rows, or null for the first row."""
    return SegmentedWindowFunction(
        within=f"max({column}) OVER {_EARLIER_ROWS}",
        summary=f"max({column})",
        across="max({summary}) OVER " + _EARLIER_ROWS,
        combined="greatest({within}, {across})",
    )


def max_group_size(df: DataFrame, group_by: Sequence[str]) -> int:
    """Return the row count of the largest group."""
    return (
        df.groupBy(*group_by).count().selectExpr("coalesce(max(count), 0)").first()[0]
    )


def with_window_columns(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    *stages: dict[str, SegmentedWindowFunction],
    group_bound: int | None = None,
) -> DataFrame:
    """Add window columns over groups sorted ascending by ``order_by``. A stage may use columns from earlier stages.

    Group sizes are computed first, unless the caller supplies an upper bound as ``group_bound``. If every group
    fits in one task, a standard window is used; otherwise the rows are range-partitioned to distribute large
    groups across tasks.
    """
    group_sql = identifier_list(group_by)
    order = ", ".join(order_by)
    if (
        max_group_size(df, group_by) if group_bound is None else group_bound
    ) <= ROWS_PER_TASK:
        window = f"PARTITION BY {group_sql} ORDER BY {order}"
        for columns in stages:
            window_exprs = {
                name: func.combined.format(
                    within=func.within.format(window=window), across="NULL"
                )
                for name, func in columns.items()
            }
            df = df.select("*", *named(**window_exprs))
        return df

    partitioned_df = df.repartitionByRange(*group_by, *map(F.expr, order_by))
    df = partitioned_df.selectExpr("*", "spark_partition_id() AS _segment")
    for columns in stages:
        # Range bounds are sampled, so materialize to ensure both downstream plans see the same segments.
        df = _evaluate_across_segments(materialize(df), group_sql, order, columns)
    return df.drop("_segment")


def _evaluate_across_segments(
    segmented_df: DataFrame,
    group_sql: str,
    order: str,
    columns: dict[str, SegmentedWindowFunction],
) -> DataFrame:
    window = f"PARTITION BY _segment, {group_sql} ORDER BY {order}"
    local_exprs = {
        f"_within_{name}": func.within.format(window=window)
        for name, func in columns.items()
    }
    combined_exprs = {
        name: func.combined.format(within=f"_within_{name}", across=f"_across_{name}")
        for name, func in columns.items()
    }
    return (
        segmented_df.select("*", *named(_group=f"struct({group_sql})", **local_exprs))
        .join(
            F.broadcast(
                _compute_segment_carry(segmented_df, group_sql, order, columns)
            ),
            ["_segment", "_group"],
            "left",
        )
        .select(*map(quoted, segmented_df.columns), *named(**combined_exprs))
    )


def _compute_segment_carry(
    segmented_df: DataFrame,
    group_sql: str,
    order: str,
    columns: dict[str, SegmentedWindowFunction],
) -> DataFrame:
    """Compute carry-over values: at most two rows per segment, as only its first and last groups can span segments."""
    summary_exprs = {
        f"_summary_{name}": func.summary.format(order=order)
        for name, func in columns.items()
    }
    window = "PARTITION BY _group ORDER BY _segment"
    carry_exprs = {
        f"_across_{name}": func.across.format(summary=f"_summary_{name}", window=window)
        for name, func in columns.items()
    }
    return (
        segmented_df.groupBy("_segment", *named(_group=f"struct({group_sql})"))
        .agg(*named(**summary_exprs))
        .select(
            "_segment",
            "_group",
            *named(_pieces="count(*) OVER (PARTITION BY _group)", **carry_exprs),
        )
        .filter("_pieces > 1")
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str], name: str = "row_num"
) -> tuple[DataFrame, int]:
    """Assign global row numbers 1 to N in ascending ``order_by`` order. Return the numbered DataFrame and N."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.selectExpr("*", "monotonically_increasing_id() AS _place")
    )
    partition_expr = f"CAST(shiftright(_place, {_POSITION_BITS}) AS INT)"

    # Collects only one count per shuffle partition.
    row_counts = dict(indexed_df.groupBy(F.expr(partition_expr)).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
        )
    )
    row_number_expr = f"array({literal_list(offsets)})[{partition_expr}] + (_place & {2**_POSITION_BITS - 1})"
    return indexed_df.select("*", *named(**{name: row_number_expr})).drop(
        "_place"
    ), sum(row_counts.values())
