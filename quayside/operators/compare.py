"""Row-by-row comparison of a source table with its copy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.functions.sql_text import literal, named, quoted
from quayside.functions.times import whole_seconds


def differences(
    source: DataFrame, target: DataFrame, keys: Sequence[str], version: str
) -> DataFrame:
    """One row per unique key whose rows are not the same in the source's columns.

    Times are compared in whole seconds, since extract files carry no fractions. ``finding`` is MISSING
    (only in the source), DELETED (only in the target), STALE or AHEAD (the target's ``version`` is
    earlier or later, null being earliest), or CHANGED (same version, other values).
    """
    values = {
        name: (
            whole_seconds(quoted(name)) if sql_type == "timestamp_ntz" else quoted(name)
        )
        for name, sql_type in source.dtypes
        if name not in keys
    }
    row = (
        "struct("
        + ", ".join(f"{value} AS {quoted(name)}" for name, value in values.items())
        + ")"
    )
    paired = source.select(*keys, *named(s=row)).join(
        target.select(*keys, *named(t=row)), list(keys), "full"
    )

    source_time = f"s.{quoted(version)}"
    target_time = f"t.{quoted(version)}"
    differing = ", ".join(
        f"IF(s.{quoted(name)} <=> t.{quoted(name)}, NULL, {literal(name)})"
        for name in values
    )
    return paired.filter("NOT s <=> t").select(
        *keys,
        *named(
            finding=f"""CASE
                WHEN t IS NULL THEN 'MISSING'
                WHEN s IS NULL THEN 'DELETED'
                WHEN {source_time} <=> {target_time} THEN 'CHANGED'
                WHEN {target_time} IS NULL OR {source_time} > {target_time} THEN 'STALE'
                ELSE 'AHEAD'
            END""",
            differing_columns=f"IF(s IS NULL OR t IS NULL, NULL, concat_ws(',', {differing}))",
            source_time=source_time,
            target_time=target_time,
        ),
    )
