"""Split a source table into numbered CSV files and publish them to an outbox directory.

Every file ends with a sentinel row, so that a load can distinguish a complete file from a truncated one and an
empty extract from a missing one.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.readable import is_numeric_type
from quayside.functions.sql_text import literal, named, quoted
from quayside.functions.times import format_time
from quayside.operators.chunks import assign_chunks
from quayside.operators.conform import conform
from quayside.operators.ordered import number_rows
from quayside.plans.runs.ledger import Batch
from quayside.plans.runs.settings import ChangeWindow
from quayside.schemas.columns import parse_schema
from quayside.schemas.erp import SENTINEL_KEY, SourceTable
from quayside.session import MAX_CONCURRENT_ACTIONS, run_concurrently
from quayside.sources.csv_files import (
    repartition_by_chunk,
    materialize_chunks,
    read_chunks,
    swap_in,
    write_chunks,
)
from quayside.sources.database import Database, read_changes, read_in_ranges
from quayside.sources.inputs import read_input
from quayside.sources.scratch import materialize
from quayside.sources.warehouse import Warehouse

# Sentinel row values: -1 for numeric columns, SENTINEL_TEXT for strings, the run timestamp for the
# SENTINEL_RUN_TIMES columns and SENTINEL_TIME for all other timestamp columns.
SENTINEL_TEXT = "X"
SENTINEL_RUN_TIMES = ("last_update_date", "creation_date")
SENTINEL_TIME = datetime(1900, 1, 1)

EXTRACT_FILES = parse_schema("""
    table_name string, chunk_no bigint, is_bulk boolean, data_rows bigint, first_id bigint, last_id bigint
""")


@dataclass(frozen=True)
class Source:
    """A source table and its rows. The rows are scanned more than once and must not change during a run."""

    table: SourceTable
    rows: DataFrame
    database: Database | None = None

    @classmethod
    def in_database(
        cls, spark: SparkSession, database: Database, table: SourceTable
    ) -> Source:
        """Create a source from the database table of the same name, conformed to the declared schema."""
        return cls(
            table,
            conform(
                read_in_ranges(spark, database, table.name, table.key), table.columns
            ),
            database,
        )

    def changed_in(self, window: ChangeWindow) -> Source:
        """Filter to rows last changed within the window. Database rows are fetched once, in evenly sized ranges."""
        table, rows = self.table, self.rows
        if self.database and window.start:
            identifiers = table.name, table.key, table.change_column
            changes_df = read_changes(
                rows.sparkSession, self.database, *identifiers, window.start, window.end
            )
            return Source(table, materialize(conform(changes_df, table.columns)))
        return Source(table, rows.filter(window.holds(table.change_column)))

    def keys_only(self) -> Source:
        """Return a source with only the key column, for a key extract."""
        return Source(self.table.keys_only(), self.rows.select(self.table.key))


@dataclass(frozen=True)
class Extract:
    """A table's rows split into chunks, one per file. ``rows`` has the table's columns and ``chunk_no``."""

    table: SourceTable
    rows: DataFrame
    row_count: int
    chunk_size: int
    is_bulk: bool = False
    rows_before: int = 0

    @property
    def chunks(self) -> int:
        """The number of files. An empty extract still produces one."""
        return max((self.row_count + self.chunk_size - 1) // self.chunk_size, 1)

    def lines(
        self, as_of: datetime, only_chunks: Sequence[int] | None = None
    ) -> DataFrame:
        """Return the file contents: data rows with formatted timestamps, plus one sentinel per chunk.

        A single shuffle assigns each chunk to a task. ``row_num`` is the row's position in the whole extract,
        or 0 for sentinel rows.
        """
        data_df = self.rows.selectExpr(
            "chunk_no", *formatted_column_exprs(self.table), "false AS is_sentinel"
        )
        lines = data_df.union(
            self.chunk_numbers().selectExpr(
                "chunk_no", *_sentinel_row_exprs(self.table, as_of), "true"
            )
        )
        if only_chunks is not None:
            lines = lines.filter(F.col("chunk_no").isin(list(only_chunks)))
        chunk_row_num = f"row_number() OVER (PARTITION BY task_no, chunk_no ORDER BY is_sentinel, {quoted(self.table.key)})"
        row_num = f"IF(is_sentinel, 0L, {self.rows_before} + (chunk_no - 1) * {self.chunk_size} + {chunk_row_num})"
        partitioned_df = repartition_by_chunk(lines, self.chunks)
        return partitioned_df.selectExpr(
            "chunk_no",
            f"{row_num} AS row_num",
            *map(quoted, self.table.columns),
            "is_sentinel",
        )

    def files(self) -> DataFrame:
        """Return one row per file with its row count and its minimum and maximum key."""
        key = quoted(self.table.key)
        keys_df = self.rows.selectExpr("chunk_no", key).union(
            self.chunk_numbers().selectExpr("chunk_no", "NULL")
        )
        metadata_columns = named(
            table_name=literal(self.table.name), is_bulk=literal(self.is_bulk)
        )
        aggregations = named(
            data_rows=f"count({key})", first_id=f"min({key})", last_id=f"max({key})"
        )
        return (
            keys_df.groupBy("chunk_no")
            .agg(*metadata_columns, *aggregations)
            .select(*EXTRACT_FILES)
        )

    def chunk_numbers(self) -> DataFrame:
        """Return one row per planned ``chunk_no``."""
        return self.rows.sparkSession.range(1, self.chunks + 1, numPartitions=1).toDF(
            "chunk_no"
        )


def read_sources(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[SourceTable],
    database: Database | None = None,
) -> list[Source]:
    """Read the source tables from ``database`` if given, otherwise from ``data_dir``."""
    if database:
        return [Source.in_database(spark, database, table) for table in tables]
    return [
        Source(table, read_input(spark, data_dir, table.name.lower()))
        for table in tables
    ]


def plan_extract(source: Source, chunk_size: int, bulk_rows: int = 0) -> Extract:
    """Split rows by ascending key into chunks of ``chunk_size``, or use one chunk for at most ``bulk_rows`` rows."""
    rows, row_count = assign_chunks(source.rows, source.table.key, chunk_size)
    if bulk_rows and row_count <= bulk_rows:
        return Extract(
            source.table,
            source.rows.selectExpr("*", "1L AS chunk_no"),
            row_count,
            bulk_rows,
        )
    return Extract(source.table, rows, row_count, chunk_size, row_count > bulk_rows)


def build_run_token(as_of: datetime, batch: Batch | None = None) -> str:
    """Build the token shared by a run's file names from its timestamp and optional batch ID."""
    return f"{as_of:%Y%m%d%H%M%S}" + (f"_{batch.id}" if batch else "")


def extract_row_range(source: Source, row_from: int, row_to: int) -> Extract:
    """Re-extract rows ``row_from`` (inclusive) to ``row_to`` (exclusive) as a single chunk."""
    key = quoted(source.table.key)
    numbered_df, _ = number_rows(source.rows.select(key), [key])
    range_df = numbered_df.filter(f"row_num >= {row_from} AND row_num < {row_to}")
    min_key, max_key, row_count = range_df.selectExpr(
        f"min({key})", f"max({key})", "count(*)"
    ).first()
    rows = source.rows.filter(
        f"{key} >= {literal(min_key)} AND {key} <= {literal(max_key)}"
    )
    chunk_df = rows.selectExpr("*", "1L AS chunk_no")
    return Extract(
        source.table,
        chunk_df,
        row_count,
        chunk_size=max(row_count, 1),
        rows_before=max(row_from - 1, 0),
    )


class Outbox:
    """The pickup directory for one flow's extract files, with a subdirectory per table."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self._warehouse = warehouse
        self._name = name
        self.path = warehouse.folder("outbox", name)

    def deliver(
        self,
        extracts: Sequence[Extract],
        as_of: datetime,
        batch: Batch | None = None,
        max_concurrency: int = MAX_CONCURRENT_ACTIONS,
        keep_lines: bool = False,
    ) -> list[DataFrame]:
        """Write the extracts' files, as jobs of ``batch`` if given, and return their lines.

        With ``keep_lines``, the lines are materialized so that reusing them does not rescan the source.

        Files are staged and replace the previous run's files only once all are complete; the old files are
        archived. An interrupted run and its rerun therefore never leave partial or duplicate files in the outbox.
        """
        spark = self._warehouse.spark
        staging_dir = self._warehouse.folder("incoming", uuid4().hex)

        def write_extract(extract: Extract) -> DataFrame:
            with (
                batch.job(source=extract.table.name, target="OUTBOX")
                if batch
                else nullcontext()
            ):
                lines = (
                    materialize_chunks(extract.lines(as_of))
                    if keep_lines
                    else extract.lines(as_of)
                )
                write_chunks(
                    lines,
                    extract.table,
                    f"{staging_dir}/{extract.table.name}",
                    build_run_token(as_of, batch),
                )
            return lines

        written_lines = run_concurrently(
            spark,
            [partial(write_extract, extract) for extract in extracts],
            max_concurrency,
        )
        swap_in(
            spark, staging_dir, self.path, self._warehouse.folder("archive", self._name)
        )
        return written_lines

    def read(self, table: SourceTable) -> DataFrame:
        """Read a table's files as typed rows with their ``source_file``, including sentinels."""
        return read_chunks(self._warehouse.spark, table, f"{self.path}/{table.name}")


def formatted_column_exprs(table: SourceTable) -> list[str]:
    """Build select expressions for the table's columns, formatting timestamps with its ``time_layout``."""

    def format_column(name: str, sql_type: str) -> str:
        return (
            format_time(quoted(name), table.time_layout)
            if sql_type == "timestamp_ntz"
            else quoted(name)
        )

    return [
        f"{format_column(name, sql_type)} AS {quoted(name)}"
        for name, sql_type in table.columns.items()
    ]


def _sentinel_row_exprs(table: SourceTable, as_of: datetime) -> list[str]:
    def build_sentinel_expr(name: str, sql_type: str) -> str:
        if is_numeric_type(sql_type):
            return f"CAST({SENTINEL_KEY} AS {sql_type})"
        if sql_type == "timestamp_ntz":
            return format_time(
                literal(as_of if name in SENTINEL_RUN_TIMES else SENTINEL_TIME),
                table.time_layout,
            )
        return (
            literal(SENTINEL_TEXT)
            if sql_type == "string"
            else f"CAST(NULL AS {sql_type})"
        )

    return [
        f"{build_sentinel_expr(name, sql_type)} AS {quoted(name)}"
        for name, sql_type in table.columns.items()
    ]
