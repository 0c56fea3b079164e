"""Route landed files to their tables, and parse and validate their lines."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.csv_text import parse_record
from quayside.functions.names import (
    file_belongs_to_table,
    schema_part,
    parse_table_name,
    table_part,
)
from quayside.functions.readable import first_unparsable_column, read_text
from quayside.functions.sql_text import literal, named, quoted
from quayside.operators.conform import compute_once
from quayside.operators.ordered import position, with_window_columns
from quayside.operators.records import pieces_to_line_blocks, line_blocks_to_records
from quayside.plans.erp.catalog import source_jobs
from quayside.plans.runs.watermark import LOOKBACK_DAYS
from quayside.schemas.erp import (
    AGING_LINES,
    LANDED_LINES,
    SENTINEL_KEY,
    SOURCE_TABLES,
    SourceTable,
)
from quayside.sources.inputs import read_input
from quayside.sources.scratch import materialize
from quayside.sources.warehouse import Warehouse

# Line validation statuses (the ``verdict`` column), in evaluation order.
HEADER = "HEADER"
BAD_SHAPE = "BAD_SHAPE"
BAD_KEY = "BAD_KEY"
SENTINEL = "SENTINEL"
BAD_VALUE = "BAD_VALUE"
VALID = "VALID"

IS_VALID = f"verdict = '{VALID}'"
IS_BAD = f"verdict IN ('{BAD_SHAPE}', '{BAD_KEY}', '{BAD_VALUE}')"

# Lineage columns of a stored row. Sorting by them ascending gives the order in which the lines landed.
LINEAGE = ("source_modified_at", "source_file", "source_line_no")
LINE_PLACE = ("modified_at", "file_name", "line_no")


def read_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``landed_lines`` input table."""
    return read_input(spark, data_dir, "landed_lines")


def raw_file_records(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] | None = None
) -> DataFrame:
    """Convert raw file pieces into landed lines, optionally only for the files of the given tables."""
    pieces = read_input(spark, data_dir, "raw_files")
    if tables is not None:
        pieces = pieces.filter(F.expr(parse_table_name("file_name")).isin(list(tables)))
    return line_blocks_to_records(pieces_to_line_blocks(pieces))


def filter_lines_by_table(lines: DataFrame, table_name: str) -> DataFrame:
    """Return the lines of the files that belong to the given table."""
    return lines.filter(file_belongs_to_table("file_name", table_name))


def get_landed_files(lines: DataFrame) -> DataFrame:
    """Return one row per file with its ``modified_at`` and ``table_name`` (null if it belongs to no table)."""
    files = lines.groupBy("file_name").agg(*named(modified_at="max(modified_at)"))
    return files.select("*", *named(table_name=parse_table_name("file_name")))


def add_load_order(files: DataFrame, file_count: int | None = None) -> DataFrame:
    """Add ``load_order``, which numbers each table's files by modification time and then by name."""
    window_columns = {"load_order": position()}
    return with_window_columns(
        files,
        ["table_name"],
        ["modified_at", "file_name"],
        window_columns,
        group_bound=file_count,
    )


def get_file_headers(lines: DataFrame) -> DataFrame:
    """Return ``get_landed_files`` plus ``header``: an array of column names, or null if missing or unparsable."""
    headers = lines.filter("line_no = 1").select(
        "file_name", *named(header=parse_record("line"))
    )
    return get_landed_files(lines).join(headers, "file_name", "left")


def header_positions_expr(names_expr: str) -> str:
    """Build a SQL expression for the zero-based index of each name in ``header``, or -1 if it is absent."""
    return f"transform({names_expr}, name -> CAST(array_position(header, name) AS INT) - 1)"


def parse_lines(lines: DataFrame, table: SourceTable) -> DataFrame:
    """Parse and validate a table's landed lines, mapping fields to columns by position.

    Each row has the line's file metadata and number, the table's typed columns, a ``verdict`` and, for
    BAD_VALUE, the ``failing_column``. The raw ``line`` is set to null for valid rows and kept for all others.
    """
    field_exprs = {
        name: f"get(_fields, {index})" for index, name in enumerate(table.columns)
    }
    typed_exprs = [
        f"{read_text(field_exprs[name], sql_type, table.time_layout)} AS {quoted(name)}"
        for name, sql_type in table.columns.items()
    ]
    non_string_exprs = {
        name: expr
        for name, expr in field_exprs.items()
        if table.columns[name] != "string"
    }
    verdict_expr = f"""CASE
        WHEN line_no <= 1 THEN '{HEADER}'
        WHEN NOT array_size(_fields) <=> {len(table.columns)} THEN '{BAD_SHAPE}'
        WHEN {quoted(table.key)} IS NULL THEN '{BAD_KEY}'
        WHEN {quoted(table.key)} = {SENTINEL_KEY} THEN '{SENTINEL}'
        WHEN failing_column IS NOT NULL THEN '{BAD_VALUE}'
        ELSE '{VALID}'
    END"""
    fields_df = compute_once(
        filter_lines_by_table(lines, table.name), "_fields", parse_record("line")
    )
    typed_df = fields_df.selectExpr("*", *typed_exprs).select(
        "*", *named(failing_column=first_unparsable_column(non_string_exprs))
    )
    return compute_once(typed_df, "verdict", verdict_expr).selectExpr(
        "* EXCEPT (_fields, line, failing_column)",
        f"IF({IS_VALID}, NULL, line) AS line",
        f"IF(verdict = '{BAD_VALUE}', failing_column, NULL) AS failing_column",
    )


def get_valid_rows(parsed: DataFrame, table: SourceTable) -> DataFrame:
    """Return the valid rows from ``parse_lines`` with the table's columns and the lineage columns."""
    lineage_exprs = (
        f"{column} AS {alias}" for column, alias in zip(LINE_PLACE, LINEAGE)
    )
    return parsed.filter(IS_VALID).selectExpr(
        *map(quoted, table.columns), *lineage_exprs
    )


def quarantine_lines(parsed: DataFrame, warehouse: Warehouse) -> None:
    """Quarantine invalid lines with their file, line number and reason, skipping those already quarantined."""
    rejected_df = parsed.filter(IS_BAD).selectExpr(
        *LANDED_LINES, "verdict AS reason", "failing_column"
    )
    warehouse.table("quarantine", "landed_lines").append_missing(
        rejected_df, LINE_PLACE
    )


def route_files(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each file's ``route`` (ROUTED, UNKNOWN, AMBIGUOUS or IGNORED) and, if routed, its job's settings."""
    route_expr = """CASE
        WHEN table_name IS NULL THEN 'IGNORED'
        WHEN is_ambiguous IS NULL THEN 'UNKNOWN'
        WHEN is_ambiguous THEN 'AMBIGUOUS'
        ELSE 'ROUTED'
    END"""
    return (
        files.join(source_jobs(catalog), "table_name", "left")
        .select("*", *named(route=route_expr))
        .drop("is_ambiguous")
    )


def route_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each landed file to its table, target and merge condition, and assign its load order."""
    files = add_load_order(
        get_landed_files(read_input(spark, data_dir, "landed_lines"))
    )
    return route_files(files, read_input(spark, data_dir, "job_catalog")).select(
        "file_name",
        "table_name",
        "route",
        *named(tgt_schema=schema_part("tgt_table"), tgt_name=table_part("tgt_table")),
        "stg_table",
        "merge_condition",
        *named(load_order="IF(table_name IS NULL, NULL, load_order)"),
    )


def validate_files(
    lines: DataFrame, tables: Sequence[SourceTable], warehouse: Warehouse
) -> DataFrame:
    """Quarantine the invalid lines in the tables' files and return a validation summary per file."""

    def validate_table_lines(table: SourceTable) -> DataFrame:
        parsed = parse_lines(lines, table).select(
            *LANDED_LINES, "verdict", "failing_column"
        )
        is_expected_header = (
            f"line_no = 1 AND line = {literal(','.join(table.columns).upper())}"
        )
        return parsed.select(
            "*",
            *named(table_name=literal(table.name), is_right_header=is_expected_header),
        )

    validated_df = materialize(
        reduce(DataFrame.union, map(validate_table_lines, tables))
    )
    quarantine_lines(validated_df, warehouse)
    return validated_df.groupBy("file_name", "table_name").agg(
        *named(
            header_ok="bool_or(is_right_header)",
            bad_shape=f"count_if(verdict = '{BAD_SHAPE}')",
            bad_key=f"count_if(verdict = '{BAD_KEY}')",
            sentinels=f"count_if(verdict = '{SENTINEL}')",
            bad_value=f"count_if(verdict = '{BAD_VALUE}')",
            valid_lines=f"count_if({IS_VALID})",
            is_complete=f"max(line_no) <=> max(line_no) FILTER (WHERE verdict = '{SENTINEL}')",
        )
    )


def validate_landed_files(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Check extract files before a load for the expected header, parsable lines and a trailing sentinel."""
    return validate_files(
        read_landed_lines(spark, data_dir),
        SOURCE_TABLES,
        Warehouse(spark, warehouse_dir),
    )


def profile_arrivals(
    lines: DataFrame, table: SourceTable, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Count new, re-read and late-arriving (outside the lookback window) row versions per landing day."""
    group_columns = named(
        key=quoted(table.key),
        version=quoted(table.change_column),
        landing_day="CAST(modified_at AS DATE)",
    )
    daily_versions_df = (
        parse_lines(lines, table)
        .filter(IS_VALID)
        .groupBy(*group_columns)
        .agg(*named(copies="count(*)"))
    )

    # After the aggregation, each version has at most one row per day.
    is_first = "landing_day = min(landing_day) OVER (PARTITION BY key, version)"
    lag_expr = "IF(is_first, datediff(landing_day, CAST(version AS DATE)), NULL)"
    with_lag_df = daily_versions_df.select("*", *named(is_first=is_first)).select(
        "*", *named(lag_days=lag_expr)
    )
    return with_lag_df.groupBy("landing_day").agg(
        *named(
            valid_lines="sum(copies)",
            new_versions="count(lag_days)",
            reread_versions="count(version) - count(lag_days)",
            late_versions=f"count_if(lag_days > {lookback_days})",
            max_lag_days="max(lag_days)",
        )
    )


def overlap_and_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report overlapping and late-arriving rows for each daily aging extract."""
    return profile_arrivals(read_landed_lines(spark, data_dir), AGING_LINES)
