"""Strict parsing of a single CSV record.

``from_csv`` silently repairs stray and unclosed quotes, but loads must reject these malformed lines.
"""

from __future__ import annotations

# Possessive quantifiers avoid recursion in the regex engine, so fields of any length are safe.
QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
FIELD_PATTERN = f'(?:"{QUOTED_CONTENT_PATTERN}"|[^",]*+)'


def split_record(line: str) -> str:
    """Split a record into fields, preserving quotes; null if it has a stray or unclosed quote."""
    return rf"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE r'^{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z'
            THEN regexp_extract_all(concat({line}, ','), r'({FIELD_PATTERN}),', 1)
    END"""


def unquote_fields(fields: str) -> str:
    """Strip enclosing quotes, unescape doubled quotes and convert empty fields to null."""
    return f"""transform({fields}, field -> CASE
        WHEN field = '' OR field = '""' THEN NULL
        WHEN startswith(field, '"') THEN replace(substr(field, 2, length(field) - 2), '""', '"')
        ELSE field
    END)"""


def parse_record(line: str) -> str:
    """Parse a record into an array of values; null if it has a stray or unclosed quote."""
    return unquote_fields(split_record(line))
