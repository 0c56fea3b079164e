"""Embed model parameters and other bounded Python data as Spark plan literals, without a Python worker."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array column that is a single literal in the query plan, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def constant_table(
    spark: SparkSession, columns: dict[str, str], rows: Iterable[tuple]
) -> DataFrame:
    """Create a single-partition DataFrame from ``rows`` with the given column names and types."""
    fields = ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        F.inline(constant_array(records, f"struct<{fields}>"))
    )
