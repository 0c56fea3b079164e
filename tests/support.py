"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from quayside.schemas.columns import Columns, parse_schema
from quayside.session import build_session
from quayside.sources.inputs import INPUT_TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,4)": pa.decimal128(18, 4),
    "decimal(38,10)": pa.decimal128(38, 10),
}


def start_session() -> SparkSession:
    """Start a local Spark session in a time zone with DST, so any time zone dependence shows up in the results."""
    spark = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def get_sample_dir(name: str) -> str:
    """Return the path of the named sample dataset under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def make_arrow_table(schema: Columns, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples in schema order, or from mappings where missing columns default to null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    assert all(record.keys() <= schema.keys() for record in records)
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_df(
    spark: SparkSession, schema: Columns | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from rows and a schema, given as a name-to-type mapping or a schema string."""
    schema = parse_schema(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        make_arrow_table(schema, rows),
        ", ".join(f"`{n}` {dtype}" for n, dtype in schema.items()),
    )


def write_inputs(data_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all input tables to a directory as Parquet and return its path. Unspecified tables are empty."""
    assert tables.keys() <= INPUT_TABLES.keys()
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *exprs: str) -> list[tuple]:
    """Collect the rows, or the given SQL expressions, as tuples sorted in ascending order with nulls first."""
    rows = (df.selectExpr(*exprs) if exprs else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the input tables in `data_dir` and return its column names and rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query, ignoring row order."""

    def to_multiset(rows: Iterable[tuple]) -> Counter:
        return Counter(
            tuple(
                f"{value:.9g}" if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    expected_columns, expected_rows = run_sql(sql, data_dir)
    assert df.columns == expected_columns
    actual = to_multiset(df.collect())
    expected = to_multiset(expected_rows)
    extra = sorted(actual - expected, key=str)
    missing = sorted(expected - actual, key=str)
    assert not (
        extra or missing
    ), f"{len(extra)} surplus {extra[:2]}, {len(missing)} missing {missing[:2]}"
