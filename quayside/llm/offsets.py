"""Compute global token offsets in two passes, without sorting or shuffling the tokens.

The first pass records each row's partition (``part``) and token offset within it (``part_offset``), then
materializes the rows. The second adds the token count of all preceding partitions. Both use the materialized
rows, so task retries cannot change the offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.lookup import Lookup
from quayside.operators.ordered import running_total, with_window_columns


def compute_partition_offsets(materialized_rows: DataFrame) -> DataFrame:
    """Return ``(part, part_start)``, where ``part_start`` is the sum of ``n_tokens`` in all preceding partitions."""
    totals = (
        materialized_rows.groupBy("part")
        .agg(F.sum("n_tokens").alias("total"))
        .withColumn("stream", F.lit(0))
    )
    running_totals = with_window_columns(
        totals, ["stream"], ["part"], {"part_end": running_total("total")}
    )
    return running_totals.selectExpr("part", "part_end - total AS part_start")


def with_stream_offset(
    materialized_rows: DataFrame, partition_offsets: DataFrame
) -> DataFrame:
    """Replace ``part`` and ``part_offset`` with ``stream_offset``, the row's global token offset."""
    joined = Lookup(partition_offsets, ["part"]).join(
        materialized_rows, "inner", spread_by=["part_offset"]
    )
    offset = F.col("part_start") + F.col("part_offset")
    return joined.withColumn("stream_offset", offset).drop(
        "part", "part_start", "part_offset"
    )
