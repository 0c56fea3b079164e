"""Driver-side helpers for small datasets: collecting configuration and writing run records."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from quayside.functions.sql_text import LiteralValue, literal
from quayside.schemas.columns import Columns, to_ddl

MAX_CONFIGURATION_ROWS = 100_000

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def read_configuration(rows: DataFrame, what: str) -> list[Row]:
    """Collect job configuration, such as feeds or tables, to the driver. Fails above ``MAX_CONFIGURATION_ROWS``."""
    config_rows = rows.take(MAX_CONFIGURATION_ROWS + 1)
    if len(config_rows) > MAX_CONFIGURATION_ROWS:
        raise ValueError(f"more than {MAX_CONFIGURATION_ROWS} {what}")
    return config_rows


def create_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, LiteralValue]], columns: Columns
) -> DataFrame:
    """Create a single-partition DataFrame without using a Python worker. Missing fields become null."""

    def to_struct_expr(record: Mapping[str, LiteralValue]) -> str:
        values = (
            f"CAST({literal(record.get(name))} AS {sql_type})"
            for name, sql_type in columns.items()
        )
        return f"struct({', '.join(values)})"

    rows_sql = ", ".join(map(to_struct_expr, records))
    return spark.sql(
        f"SELECT inline(CAST(array({rows_sql}) AS ARRAY<STRUCT<{to_ddl(columns)}>>))"
    )


def to_parquet_bytes(
    records: Iterable[Mapping[str, LiteralValue]], columns: Columns
) -> bytes:
    """Serialize records to Parquet bytes. Supports string, integer and timestamp columns."""
    schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in columns.items()}
    )
    buffer = pa.BufferOutputStream()
    pq.write_table(pa.Table.from_pylist(list(records), schema), buffer)
    return buffer.getvalue().to_pybytes()
