r"""Vectorized UDFs for staged fields serialized as Python literals.

These fields mix single and double quotes with ``True``, ``None`` and escapes like ``\xa0``, which Spark's JSON
reader does not accept. They are parsed with ``ast.literal_eval`` and never executed.
"""

import ast
import sys
import warnings

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle these helpers by value with the UDFs so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CONTACTS_TYPE = (
    "array<struct<position: int, label: string, value: string, is_primary: boolean>>"
)
_PARSE_ERRORS = (
    ValueError,
    SyntaxError,
    TypeError,
    OverflowError,
    MemoryError,
    RecursionError,
)


def parse_contacts(text: Column | str) -> Column:
    """Parse a list of contact dicts into ``(unparsable, contacts)``. Other literals yield no contacts."""

    def parse(texts: pd.Series) -> pd.DataFrame:
        return _map_distinct(_parse_contacts_literal, texts, ["unparsable", "contacts"])

    return F.pandas_udf(parse, f"unparsable boolean, contacts {_CONTACTS_TYPE}")(text)


def fill_missing_field(text: Column | str, field_name: str, default: int) -> Column:
    """Set a field of a dict literal to ``default`` if it is None or missing.

    Returns ``(patched_text, value)``. ``patched_text`` is null if no change was needed, and
    ``value`` is the resulting field value if it is a 64-bit integer.
    """

    def fill(texts: pd.Series) -> pd.DataFrame:
        return _map_distinct(
            lambda x: _fill_literal_field(x, field_name, default),
            texts,
            ["patched_text", "value"],
        )

    return F.pandas_udf(fill, "patched_text string, value bigint")(text)


def _map_distinct(func, texts: pd.Series, columns: list[str]) -> pd.DataFrame:
    with warnings.catch_warnings():
        # The Python compiler warns about every invalid escape sequence in the data.
        warnings.simplefilter("ignore")
        results = {text: func(text) for text in set(texts)}
    return pd.DataFrame(
        [results[text] for text in texts], columns=columns, dtype=object
    )


def _parse_contacts_literal(text: str | None) -> tuple[bool, list[dict]]:
    if text is None:
        return False, []
    try:
        parsed = ast.literal_eval(text)
    except _PARSE_ERRORS:
        return True, []
    if not isinstance(parsed, list):
        return False, []
    return False, [
        {
            "position": position,
            "label": _sanitize_string(contact.get("label")),
            "value": _sanitize_string(contact.get("value")),
            "is_primary": (
                contact["primary"] if isinstance(contact.get("primary"), bool) else None
            ),
        }
        for position, contact in enumerate(parsed)
        if isinstance(contact, dict)
    ]


def _fill_literal_field(
    text: str | None, field_name: str, default: int
) -> tuple[str | None, int | None]:
    try:
        parsed = ast.literal_eval(text)
        if isinstance(parsed, dict) and parsed.get(field_name) is None:
            return repr(parsed | {field_name: default}), default
    except _PARSE_ERRORS:
        return None, None
    value = parsed.get(field_name) if isinstance(parsed, dict) else None
    return None, value if type(value) is int and -(2**63) <= value < 2**63 else None


def _sanitize_string(value: object) -> str | None:
    """Make a string UTF-8 safe by combining surrogate pairs and replacing lone surrogates; None for non-strings."""
    if not isinstance(value, str):
        return None
    return (
        value
        if value.isascii()
        else value.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    )
