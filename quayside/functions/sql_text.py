"""Helpers for safely embedding identifiers and literals in SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

LiteralValue = str | bool | int | float | date | datetime | None


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def identifier_list(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def literal(value: LiteralValue) -> str:
    """Format a Python value as a SQL literal. A ``datetime`` becomes a ``TIMESTAMP_NTZ``."""
    if value is None:
        return "NULL"
    if isinstance(value, bool | int):
        return str(value)
    if isinstance(value, float):
        return f"CAST('{float(value)!r}' AS DOUBLE)"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    # Spark substitutes ${...} variables before parsing, even inside quotes.
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
    return f"'{escaped}'"


def literal_list(values: Iterable[LiteralValue]) -> str:
    """Format Python values as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def named(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg`` from ``name="expression"`` arguments."""
    return [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def bind(value: str, name: str, body: str) -> str:
    """Evaluate an expensive expression once and bind the result to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def ceil_divide(dividend: str, divisor: str) -> str:
    """Divide and round up, using integer arithmetic that is exact over the full bigint range."""
    return f"(({dividend}) DIV ({divisor}) + IF(({dividend}) % ({divisor}) > 0, 1, 0))"
