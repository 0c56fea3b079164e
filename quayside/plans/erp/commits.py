"""Exactly-once file ingestion: track which landed files have been committed to each target."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.functions.names import parse_table_name
from quayside.functions.sql_text import literal, named
from quayside.operators.lookup import Lookup
from quayside.sources.table import Table
from quayside.sources.warehouse import Warehouse

# A file redelivered under the same name has a later modification time, so it is treated as new.
FILE_KEY = ["file_name", "modified_at"]


def get_committed_files_table(warehouse: Warehouse, target_name: str) -> Table:
    """Return the control table that lists the files committed to a target.

    A file is recorded only after its merge, and the merge is idempotent, so each file takes effect exactly
    once no matter where a run is interrupted.
    """
    return warehouse.table("control", f"{target_name}_committed_files")


def get_pending_files(lines: DataFrame, committed_files: Table) -> DataFrame:
    """Return the uncommitted files in ``lines``, reading only file names and modification times."""
    files = lines.groupBy("file_name").agg(
        *named(modified_at="max(modified_at)", begun_at="min(modified_at)")
    )
    files = files.select("*", *named(table_name=parse_table_name("file_name")))
    return (
        files.join(committed_files.read(), FILE_KEY, "left_anti")
        if committed_files.exists()
        else files
    )


def filter_lines_by_files(lines: DataFrame, files: Lookup) -> DataFrame:
    """Filter ``lines`` to the given files from ``get_pending_files``.

    The files' earliest modification time is pushed down to the scan so that older data is skipped.
    """
    min_modified_at = files.rows.selectExpr("min(begun_at)").first()[0]
    return files.join(
        lines.filter(f"modified_at >= {literal(min_modified_at)}"),
        "left_semi",
        spread_by=["line_no"],
    )


def get_pending_lines(lines: DataFrame, committed_files: Table) -> DataFrame | None:
    """Return the lines of uncommitted files, or None if every file is already committed."""
    if not committed_files.exists():
        return lines
    pending_files = Lookup(get_pending_files(lines, committed_files), ["file_name"])
    return filter_lines_by_files(lines, pending_files) if pending_files.count else None
