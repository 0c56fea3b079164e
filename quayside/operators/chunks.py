"""Split a table with a unique integer key into consecutive chunks or ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.functions.sql_text import ceil_divide, literal_list, named, quoted
from quayside.operators.ordered import number_rows
from quayside.sources.small import create_dataframe

# Maximum number of chunk bounds to inline in the query plan as an array literal.
MAX_INLINE_BOUNDS = 20_000

_RANGES_PER_BLOCK = 10_000
_QUANTILE_ERROR = 0.0005
_EXACT_DOUBLES = 2**53


def assign_chunks(df: DataFrame, key: str, chunk_size: int) -> tuple[DataFrame, int]:
    """Add ``chunk_no``: 1 for the ``chunk_size`` lowest keys, 2 for the next, and so on.

    Only the keys are sorted. Full rows are assigned by binary search over the chunks' upper bounds, or by a
    join if there are too many bounds to inline. Returns the DataFrame and its row count.
    """
    numbered_df, row_count = number_rows(df.select(key), [key])
    if row_count // chunk_size > MAX_INLINE_BOUNDS:
        chunks_df = numbered_df.select(
            key, *named(chunk_no=ceil_divide("row_num", str(chunk_size)))
        )
        return df.join(chunks_df, key), row_count

    upper_bounds = []
    if row_count > chunk_size:
        bounds_df = numbered_df.filter(
            f"row_num % {chunk_size} = 0 AND row_num < {row_count}"
        ).select(key)
        upper_bounds = sorted(row[0] for row in bounds_df.collect())
    return (
        df.select(
            "*", *named(chunk_no=f"{find_range_index(quoted(key), upper_bounds)} + 1L")
        ),
        row_count,
    )


def find_range_index(value: str, upper_bounds: Sequence[int]) -> str:
    """Build a SQL binary search that counts the bounds less than ``value``. Bounds must be in ascending order."""
    if not upper_bounds:
        return "0"
    bounds_sql = f"array({literal_list(upper_bounds)})"
    steps_sql = literal_list(
        2**power for power in reversed(range(len(upper_bounds).bit_length()))
    )
    merge_sql = f"(below, step) -> IF(get({bounds_sql}, below + step - 1) < {value}, below + step, below)"
    return f"aggregate(array({steps_sql}), 0, {merge_sql})"


def build_row_ranges(
    counts_df: DataFrame, row_count: str, chunk_size: str
) -> DataFrame:
    """Expand each table's row count into one row per chunk, with ``chunk_no``, ``row_from`` and exclusive ``row_to``.

    The ranges cover rows 1 to N exactly once, even when N is a multiple of the chunk size.
    An empty table gets a single range.
    """
    size_col = quoted(chunk_size)
    block_size = _RANGES_PER_BLOCK
    totals_df = counts_df.select(
        "*", *named(_chunks=f"greatest({ceil_divide(quoted(row_count), size_col)}, 1)")
    )

    # Explode in two stages so the chunks of a very large table do not end up in a single array or task.
    blocks_df = totals_df.select(
        "*", *named(_first=f"explode(sequence(1L, _chunks, {block_size}L))")
    )
    chunks_df = blocks_df.repartition(*counts_df.columns, "_first").select(
        *counts_df.columns,
        *named(
            chunk_no=f"explode(sequence(_first, least(_first + {block_size - 1}, _chunks)))"
        ),
    )
    return chunks_df.select(
        "*",
        *named(
            row_from=f"(chunk_no - 1) * {size_col} + 1",
            row_to=f"chunk_no * {size_col} + 1",
        ),
    )


def build_balanced_key_ranges(df: DataFrame, key: str, num_ranges: int) -> DataFrame:
    """Return key ranges with roughly equal row counts as (``chunk_no``, ``upper_id``, ``row_count``).

    Approximate quantiles give the split points and a second scan counts each range exactly, avoiding a sort. Each
    ``upper_id`` is an existing key, and an empty range repeats the previous one. Empty input produces no ranges.
    """
    split_points = _key_quantiles(
        df, key, [i / num_ranges for i in range(1, num_ranges)]
    )
    stats_df = df.groupBy(
        *named(index=find_range_index(quoted(key), split_points))
    ).agg(*named(upper_id=f"max({quoted(key)})", row_count="count(*)"))
    range_stats = {row["index"]: row for row in stats_df.collect()}
    records = []
    if range_stats:
        # The first range must end on an existing key, so move the first non-empty range to index 0.
        range_stats[0] = range_stats.pop(min(range_stats))
        for index in range(num_ranges):
            record = (
                range_stats[index].asDict()
                if index in range_stats
                else records[-1] | {"row_count": 0}
            )
            records.append(record | {"chunk_no": index + 1})
    return create_dataframe(
        df.sparkSession,
        records,
        {"chunk_no": "int", "upper_id": "bigint", "row_count": "bigint"},
    )


def _key_quantiles(df: DataFrame, key: str, probabilities: list[float]) -> list[int]:
    def compute_centered_quantiles(origin: int) -> list[int]:
        offsets_df = df.select(
            *named(
                offset=f"CAST(CAST({quoted(key)} AS DECIMAL(20, 0)) - ({origin}) AS DOUBLE)"
            )
        )
        return [
            origin + int(q)
            for q in offsets_df.approxQuantile("offset", probabilities, _QUANTILE_ERROR)
        ]

    quantiles = (
        [int(q) for q in df.approxQuantile(key, probabilities, _QUANTILE_ERROR)]
        if probabilities
        else []
    )
    if quantiles and abs(quantiles[len(quantiles) // 2]) > _EXACT_DOUBLES:
        # approxQuantile uses doubles, which cannot distinguish adjacent keys of this magnitude.
        return compute_centered_quantiles(quantiles[len(quantiles) // 2])
    return quantiles
