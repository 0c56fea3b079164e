"""Helpers for extract file names, warehouse table names and merge keys."""

from __future__ import annotations

from quayside.functions.sql_text import literal

# An extract file is named <TABLE>_UCM<token>.csv.
_FILE_MARKER = "_UCM"
_FILE_PATTERN = rf"(?s)^(.+){_FILE_MARKER}[A-Za-z0-9_]+\.csv\z"


def chunk_file_name(table_name: str, run_token: str, chunk_number: int) -> str:
    """Build the file name for an extract chunk. Names within a run sort in chunk order."""
    return f"{table_name}{_FILE_MARKER}{run_token}_{chunk_number:09d}.csv"


def parse_chunk_number(file_name: str) -> str:
    """Extract the chunk number from a name built by ``chunk_file_name``."""
    return f"CAST(substr({file_name}, -13, 9) AS BIGINT)"


def parse_table_name(file_name: str) -> str:
    """Extract the table name from a landed file's name using the longest match; null if there is no match."""
    return f"nullif(regexp_extract({file_name}, r'{_FILE_PATTERN}', 1), '')"


def file_belongs_to_table(file_name: str, table_name: str) -> str:
    """Check whether a file belongs to the table. The prefix check allows Parquet predicate pushdown."""
    prefix = literal(table_name + _FILE_MARKER)
    return f"startswith({file_name}, {prefix}) AND {parse_table_name(file_name)} = {literal(table_name)}"


def schema_part(qualified_name: str) -> str:
    """Return the part of ``SCHEMA.TABLE`` before the first dot, or null if the name is unqualified."""
    return f"IF(contains({qualified_name}, '.'), substring_index({qualified_name}, '.', 1), NULL)"


def table_part(qualified_name: str) -> str:
    """Return the part of ``SCHEMA.TABLE`` after the first dot, or the whole name if it is unqualified."""
    return f"substr({qualified_name}, instr({qualified_name}, '.') + 1)"


def parse_merge_keys(merge_condition: str) -> str:
    """Extract the key columns, in order, from a condition such as ``TGT.A = SRC.A AND TGT.B = SRC.B``."""
    return rf"regexp_extract_all({merge_condition}, r'SRC\.(\w+)', 1)"
