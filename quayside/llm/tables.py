"""Shared helpers for reading, normalizing and materializing corpus tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources.files import escape_glob
from quayside.sources.inputs import get_input_path
from quayside.sources.scratch import scratch_path, scratch_scope

# Parquet options for megabyte-sized rows. Small row groups keep read batches small and allow data skipping.
# Compression is off because the values are already dense and compressing large pages uses a lot of off-heap memory.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a corpus table from the data directory."""
    return spark.read.parquet(escape_glob(get_input_path(data_dir, name)))


def sanitize_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(
        name
    )


def select_id_and_text(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Select the ID, cast to long, and the sanitized, non-null text."""
    return docs.select(F.col(id_column).cast("long").alias(id_column), sanitize_text())


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def materialize_and_clean_up(
    spark: SparkSession,
    compute: Callable[[], DataFrame],
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Materialize the result of ``compute`` in the shared scratch directory and delete its intermediate tables."""
    path = scratch_path(spark, "result")
    with scratch_scope():
        result = compute()
        result.write.options(**(options or {})).parquet(path)
    return spark.read.schema(result.schema).parquet(escape_glob(path))
