"""Strict parsing of strings into typed values.

Spark's casts accept padding, signs, exponents and partial dates, which would load malformed fields into the
warehouse as plausible values. Here, any value that does not match the expected format becomes null.
"""

from __future__ import annotations

from collections.abc import Mapping

from quayside.functions.sql_text import literal, quoted
from quayside.functions.times import ISO_TIME, parse_date, parse_time


def read_text(text: str, sql_type: str, timestamp_format: str = ISO_TIME) -> str:
    """Parse a string as ``sql_type``; null if it is malformed or out of range.

    Integers may end in ``.0``, decimals are rounded half up, and booleans must be ``True`` or ``False``.
    """
    if sql_type == "string":
        return text
    if sql_type in ("bigint", "int"):
        integer_part = f"substring_index({text}, '.', 1)"
        return rf"IF({text} RLIKE r'^-?[0-9]+(\.0)?\z', try_cast({integer_part} AS {sql_type}), NULL)"
    if sql_type.startswith("decimal"):
        return rf"IF({text} RLIKE r'^-?[0-9]+(\.[0-9]+)?\z', try_cast({text} AS {sql_type}), NULL)"
    if sql_type == "boolean":
        return f"CASE {text} WHEN 'True' THEN true WHEN 'False' THEN false END"
    if sql_type == "timestamp_ntz":
        return parse_time(text, timestamp_format)
    if sql_type == "date":
        return parse_date(text)
    raise ValueError(f"text cannot be read as {sql_type}")


def first_unparsable_column(source_exprs: Mapping[str, str]) -> str:
    """Return the name of the first column whose non-null source parsed to null, or null if there is none.

    ``source_exprs`` maps each typed column name to the string expression it was parsed from.
    """
    if not source_exprs:
        return "CAST(NULL AS STRING)"
    cases = " ".join(
        f"WHEN {quoted(name)} IS NULL AND {source_expr} IS NOT NULL THEN {literal(name)}"
        for name, source_expr in source_exprs.items()
    )
    return f"CASE {cases} END"


def is_numeric_type(sql_type: str) -> bool:
    """Check whether ``sql_type`` is an integer or decimal type supported by ``read_text``."""
    return sql_type in ("bigint", "int") or sql_type.startswith("decimal")
