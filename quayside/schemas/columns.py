"""Schema helpers. A schema is an ordered mapping from column name to Spark SQL type."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from quayside.functions.sql_text import quoted

Columns = dict[str, str]


def parse_schema(ddl: str) -> Columns:
    """Turn ``"id bigint, value decimal(18,4)"`` into a column list."""
    return dict(re.findall(r"(\w+) (\w+(?:\(\d+,\d+\))?)", ddl))


def numbered_columns_ddl(prefix: str, count: int, sql_type: str = "string") -> str:
    """Build the DDL for columns ``prefix1`` through ``prefix<count>``."""
    return ", ".join(f"{prefix}{number} {sql_type}" for number in range(1, count + 1))


def to_ddl(schema: Columns) -> str:
    """Format a schema as a DDL string for ``DataFrameReader.schema``."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in schema.items())


def get_column_types(df: DataFrame) -> Columns:
    """Return a DataFrame's schema as a mapping from column name to SQL type."""
    return dict(df.dtypes)
