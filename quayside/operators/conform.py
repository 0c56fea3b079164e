"""Conform DataFrames, JSON records and staged text to a declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.functions.json_values import (
    json_encoded,
    json_text,
    get_json_field,
    read_json,
    unwrap_link,
)
from quayside.functions.readable import first_unparsable_column, read_text
from quayside.functions.sql_text import bind, quoted
from quayside.schemas.columns import Columns, to_ddl
from quayside.schemas.crm import Entity


def compute_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column without letting predicate pushdown duplicate its evaluation.

    Catalyst pushes a filter below a projection by inlining the projected expression at every reference.
    It cannot push the filter below a generator, so exploding a single-element array acts as a barrier.
    """
    return df.selectExpr("*", f"explode_outer(array({expression})) AS {quoted(name)}")


def conform(df: DataFrame, columns: Columns) -> DataFrame:
    """Select the declared columns in order and cast them to their types. Missing columns are filled with null."""
    existing_columns = {name.lower() for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({quoted(name) if name.lower() in existing_columns else 'NULL'} AS {sql_type}) AS {quoted(name)}"
            for name, sql_type in columns.items()
        )
    )


def conform_records(
    df: DataFrame,
    entity: Entity,
    fields: Sequence[str] = (),
    record_col: str = "record",
) -> DataFrame:
    """Extract an entity's manifest fields, or the subset in ``fields``, from a JSON record column.

    Links are unwrapped to their ids and nested fields become JSON strings. Fields not in the manifest are
    ignored; missing and unparsable values become null. Existing columns are passed through unchanged.
    """
    existing_columns = df.columns
    field_types = {
        name: entity.manifest[name]
        for name in fields or entity.manifest
        if name not in existing_columns
    }
    nested = {*entity.links, *entity.json_fields, *entity.encoded_fields}
    text_schema = {
        name: "string"
        for name, sql_type in field_types.items()
        if name not in nested and sql_type != "boolean"
    }

    def build_field_expr(name: str, sql_type: str) -> str:
        value = get_json_field(record_col, name)
        if name in entity.links:
            return bind(unwrap_link(value), "link", read_json("link", sql_type))
        if name in entity.json_fields:
            return json_text(value)
        if name in entity.encoded_fields:
            return json_encoded(value)
        return read_json(
            value, sql_type, f"_texts.{quoted(name)}" if name in text_schema else None
        )

    # A single struct cast reads all fields in one pass; per-field path lookups would rescan the record each time.
    with_texts_df = df.selectExpr(
        "*", f"try_cast({record_col} AS STRUCT<{to_ddl(text_schema)}>) AS _texts"
    )
    typed_exprs = (
        f"{build_field_expr(name, sql_type)} AS {quoted(name)}"
        for name, sql_type in field_types.items()
    )
    return with_texts_df.selectExpr(*map(quoted, existing_columns), *typed_exprs)


def conform_text(df: DataFrame, columns: Columns) -> DataFrame:
    """Convert string columns, matched by position, to the declared names and types.

    Adds two columns: ``failing_column`` names the first non-empty field that failed to parse (null if
    the whole row parsed), and ``failing_text`` holds that field's raw value.
    """
    raw_cols = {name: f"_field{position}" for position, name in enumerate(columns)}
    typed_exprs = (
        f"{read_text(raw_cols[name], sql_type)} AS {quoted(name)}"
        for name, sql_type in columns.items()
    )
    non_string_cols = {
        name: raw_col for name, raw_col in raw_cols.items() if columns[name] != "string"
    }
    failing_text_exprs = (
        f"IF({quoted(name)} IS NULL, {raw_col}, NULL)"
        for name, raw_col in non_string_cols.items()
    )
    validated_df = compute_once(
        df.toDF(*raw_cols.values()).selectExpr("*", *typed_exprs),
        "failing_column",
        first_unparsable_column(non_string_cols),
    )
    return validated_df.selectExpr(
        *map(quoted, columns),
        "failing_column",
        f"coalesce({', '.join([*failing_text_exprs, 'CAST(NULL AS STRING)'])}) AS failing_text",
    )
