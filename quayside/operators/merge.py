"""Operators for merging source rows into a target table. Each returns the resulting table.

Keys must be non-null and, unless documented otherwise, unique on each side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.sql_text import quoted
from quayside.schemas.columns import get_column_types

INSERTED = "INSERTED"
UPDATED = "UPDATED"
KEPT = "KEPT"


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    version: str | None = None,
) -> DataFrame:
    """Overwrite all columns of matched target rows and insert unmatched source rows.

    With a ``version`` column, a target row is retained if it is strictly newer than its match. The ``action``
    column records the outcome for each row. Columns missing from either side are filled with nulls.
    """
    target_df = target_df.drop("action")
    source_df = source_df.drop("action")
    column_types = get_column_types(target_df) | get_column_types(source_df)
    value_columns = [name for name in column_types if name not in keys]

    def pack_values(df: DataFrame, struct_name: str) -> DataFrame:
        existing_columns = set(df.columns)
        fields = (
            (
                quoted(column)
                if column in existing_columns
                else f"CAST(NULL AS {column_types[column]}) AS {quoted(column)}"
            )
            for column in value_columns
        )
        return df.selectExpr(
            *map(quoted, keys), f"struct({', '.join(fields)}) AS {struct_name}"
        )

    # Wrap the versions in structs so that null compares as the lowest value.
    target_is_newer = (
        f"struct(_old.{quoted(version)}) > struct(_new.{quoted(version)})"
        if version
        else "false"
    )
    action_expr = f"""CASE
        WHEN _old IS NULL THEN '{INSERTED}'
        WHEN _new IS NULL OR {target_is_newer} THEN '{KEPT}'
        ELSE '{UPDATED}'
    END"""
    joined_df = pack_values(target_df, "_old").join(
        pack_values(source_df, "_new"), list(keys), "full"
    )
    merged_df = joined_df.selectExpr("*", f"{action_expr} AS action").selectExpr(
        *map(quoted, keys), f"IF(action = '{KEPT}', _old, _new) AS _row", "action"
    )
    return merged_df.selectExpr(
        *(
            quoted(name) if name in keys else f"_row.{quoted(name)}"
            for name in column_types
        ),
        "action",
    )


def find_new_rows(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in the target. Target keys may be duplicated or null."""
    existing_keys_df = target_df.select(*keys).distinct()
    return source_df.join(existing_keys_df, list(keys), "left_anti").selectExpr(
        *map(quoted, source_df.columns)
    )


def flag_deleted(
    target_df: DataFrame, live_keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Set ``is_deleted`` on every target row: true if its key is not in ``live_keys_df``, which may have duplicates."""
    distinct_keys_df = (
        live_keys_df.select(*keys).distinct().selectExpr("*", "true AS _live")
    )
    return (
        target_df.join(distinct_keys_df, list(keys), "left")
        .withColumn("is_deleted", F.expr("_live IS NULL"))
        .drop("_live")
    )


def changed_flags(
    target_df: DataFrame, live_keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose soft-delete flag ``flag_deleted`` would change, with the new value as ``now_deleted``.

    A missing or null flag is treated as false. Only key columns are shuffled.
    """
    stored_flag = "is_deleted IS TRUE" if "is_deleted" in target_df.columns else "false"
    flags_df = flag_deleted(
        target_df.selectExpr(*map(quoted, keys), f"{stored_flag} AS _stored"),
        live_keys_df,
        keys,
    )
    return flags_df.filter("is_deleted != _stored").selectExpr(
        *map(quoted, keys), "is_deleted AS now_deleted"
    )
