"""SQL expressions for JSON values stored as variants.

Unlike a fixed ``from_json`` schema, a variant preserves decimal precision and allows a field to be an object
in one record and a number in the next. Variant parsing is lossy for two kinds of numbers: those with more than
38 digits, and those like ``5.00`` that would look like integers. ``escape_lossy_numbers`` converts them to
sentinel-wrapped strings before parsing, and the expressions here restore their original representation.
"""

from __future__ import annotations

from quayside.functions.readable import is_numeric_type, read_text
from quayside.functions.sql_text import literal

# Two noncharacters, which Unicode reserves for a program's internal use.
_NUMBER_SENTINEL = "\ufdd0\ufdd1"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_LOSSY_NUMBER_PATTERN = r"-?(?:(?:0|[1-9]\d*+)\.00++|(?=[\d.]{39})(?:0|[1-9]\d*+)(?:\.\d++)?+)(?=\s*+[,\]}])"
_LOSSY_NUMBER_HINT_PATTERN = r"[.\d](?:(?<=\.)00++\s*+[,\]}]|\d{18})"
_NEXT_LOSSY_NUMBER_PATTERN = rf'\G((?:{_STRING_PATTERN}|[^"\d-]++|(?!{_LOSSY_NUMBER_PATTERN})[\d-][\d.eE+-]*+)*+)({_LOSSY_NUMBER_PATTERN})'


def escape_lossy_numbers(text: str) -> str:
    """Replace JSON numbers that variant parsing would alter with sentinel-wrapped strings."""
    escaped = f"regexp_replace({text}, r'{_NEXT_LOSSY_NUMBER_PATTERN}', '$1\"{_NUMBER_SENTINEL}$2{_NUMBER_SENTINEL}\"')"
    return f"IF({text} RLIKE r'{_LOSSY_NUMBER_HINT_PATTERN}', {escaped}, {text})"


def as_json(value: str) -> str:
    """Serialize the value to JSON; null only if the value is missing."""
    return _unescape_numbers(f"to_json({value})")


def _unescape_numbers(json: str) -> str:
    return f"replace(replace({json}, '\"{_NUMBER_SENTINEL}', ''), '{_NUMBER_SENTINEL}\"', '')"


def get_json_field(value: str, path: str) -> str:
    """Extract the field at a dotted path; null if it is missing or the value is not an object."""
    return f"try_variant_get({value}, {literal('$.' + path)})"


def members(value: str) -> str:
    """Cast a JSON object to a map of field names to variants; null for other types."""
    return f"try_cast({value} AS MAP<STRING, VARIANT>)"


def array_items(value: str) -> str:
    """Cast a JSON array to an array of variants; null for other types."""
    return f"try_cast({value} AS ARRAY<VARIANT>)"


def is_object(value: str) -> str:
    """Check whether the value is a JSON object. The result is never null."""
    return f"(try_cast({value} AS STRUCT<>) IS NOT NULL)"


def unwrap_link(value: str) -> str:
    """Extract the ``value`` field from a linked-record object; a plain ID is returned unchanged."""
    return f"coalesce({get_json_field(value, 'value')}, {value})"


def json_text(value: str) -> str:
    """Serialize the value to JSON, returning SQL null if it is missing or JSON null."""
    return f"IF(is_variant_null({value}), NULL, {as_json(value)})"


def json_encoded(value: str) -> str:
    """Serialize the value to JSON, returning the string ``null`` if it is missing or JSON null."""
    return f"coalesce({as_json(value)}, 'null')"


def read_json(value: str, sql_type: str, text: str | None = None) -> str:
    """Convert the value to ``sql_type``; null if it cannot be parsed.

    Numbers may be quoted but cannot have an exponent, and booleans must be unquoted. Converting a non-string
    value to string serializes it as JSON. Pass ``text`` to reuse an existing string cast of the value.
    """
    if sql_type == "boolean":
        return f"try_element_at(map('true', true, 'false', false), to_json({value}))"
    text = text or f"CAST({value} AS STRING)"
    if sql_type == "string":
        return f"replace({_unescape_numbers(text)}, '{_NUMBER_SENTINEL}', '')"
    if is_numeric_type(sql_type):
        text = f"replace({text}, '{_NUMBER_SENTINEL}', '')"
        had_exponent = (
            f"contains({text}, '.') AND schema_of_variant({value}) = 'DOUBLE'"
        )
        return f"IF({had_exponent}, NULL, {read_text(text, sql_type)})"
    return read_text(text, sql_type)


def with_field_default(value: str, field_name: str, default: int) -> str:
    """Set an object's field to ``default`` if it is missing or null. Other values are unchanged."""
    field_value = get_json_field(value, field_name)
    other_fields = (
        f"map_filter({members(value)}, (name, item) -> name != {literal(field_name)})"
    )
    filled_map = f"map_concat({other_fields}, map({literal(field_name)}, CAST({default} AS VARIANT)))"
    needs_default = f"{is_object(value)} AND ({field_value} IS NULL OR is_variant_null({field_value}))"
    return f"IF({needs_default}, to_variant_object({filled_map}), {value})"


def stringify_nested_objects(field_map: str) -> str:
    """Serialize every object value in the map to a JSON string."""
    encoded = f"IF({is_object('item')}, CAST({as_json('item')} AS VARIANT), item)"
    return f"transform_values({field_map}, (name, item) -> {encoded})"


def nested_object_keys(field_map: str) -> str:
    """Return the sorted keys whose values are JSON objects."""
    return f"sort_array(map_keys(map_filter({field_map}, (name, item) -> {is_object('item')})))"
