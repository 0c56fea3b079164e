"""Time interval operators: validity periods for record versions, and gap detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.functions.sql_text import quoted
from quayside.operators.latest import keep_latest
from quayside.operators.ordered import (
    preceding_max,
    max_group_size,
    next_value,
    position,
    with_window_columns,
)


def build_validity_periods(
    df: DataFrame, keys: Sequence[str], time_col: str, tiebreak: Sequence[str]
) -> DataFrame:
    """Return one row per key and timestamp, with ``version_no`` and ``valid_to`` (the next version's timestamp).

    Rows with a null timestamp are dropped. Among duplicates, the row with the greatest ``tiebreak`` is kept.
    """
    non_null_df = df.filter(f"{quoted(time_col)} IS NOT NULL")
    versions_df = keep_latest(non_null_df, [*keys, time_col], tiebreak)
    window_cols = {"version_no": position(), "valid_to": next_value(quoted(time_col))}
    return with_window_columns(
        versions_df,
        keys,
        [quoted(time_col)],
        window_cols,
        group_bound=max_group_size(non_null_df, keys),
    )


def find_interval_gaps(
    df: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Return the maximal gaps (``gap_start``, ``gap_end``) between each key's closed intervals.

    Overlapping, nested or touching intervals leave no gap. Intervals with null or reversed bounds are ignored.
    """
    start, end = quoted(start), quoted(end)
    intervals_df = df.filter(f"{start} <= {end}").select(*keys, start, end).distinct()
    windowed_df = with_window_columns(
        intervals_df, keys, [start, end], {"gap_start": preceding_max(end)}
    )
    return windowed_df.filter(f"gap_start < {start}").selectExpr(
        *map(quoted, keys), "gap_start", f"{start} AS gap_end"
    )
