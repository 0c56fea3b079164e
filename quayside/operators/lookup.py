"""Skew-aware joins between a large table and a lookup table with few rows per join key."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.sql_text import identifier_list, named, quoted
from quayside.sources.scratch import materialize

ROWS_PER_TASK = 100_000

# Keys are counted in this many hash buckets, which bounds the size of the broadcast table of skewed buckets.
_CELLS = 2**20

# Bytes per numeric array element, including its null flag.
_ELEMENT_BYTES = {"array<int>": 5, "array<bigint>": 9}


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes. A negative value disables broadcasting."""
    adaptive_threshold = spark.conf.get(
        "spark.sql.adaptive.autoBroadcastJoinThreshold", None
    )
    threshold = adaptive_threshold or spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    )
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", *"kmgtp").index(unit)


class HotKeys:
    """Skewed join keys with too many rows for one task, detected once and reusable across joins.

    Rows per key are counted in ``materialized_df``, unless the ``size`` column already holds those counts.
    No shuffle is needed when that column or the total row count rules out skew.
    """

    def __init__(
        self, materialized_df: DataFrame, keys: Sequence[str], size: str | None = None
    ) -> None:
        if size:
            skewed_df = materialized_df.filter(f"{quoted(size)} >= {ROWS_PER_TASK}")
            self._crowded = (
                None
                if skewed_df.isEmpty()
                else _crowded_cells(skewed_df, keys, f"max({quoted(size)})")
            )
        else:
            fits_one_task = materialized_df.select().offset(ROWS_PER_TASK).isEmpty()
            self._crowded = (
                None if fits_one_task else _crowded_cells(materialized_df, keys)
            )

    def join(
        self,
        large_df: DataFrame,
        side: DataFrame,
        keys: Sequence[str],
        how: str,
        spread_by: Sequence[str],
    ) -> DataFrame:
        """Join by salting the hot keys in ``large_df`` and replicating the matching ``side`` rows for each salt.

        ``keys`` must have the same types as the keys used to detect skew, and ``how`` is inner, left, left_semi or
        left_anti. ``spread_by`` names columns of ``large_df`` that vary within a key. The salt is their hash,
        so partitioning is deterministic across task retries.
        """
        return _salted_join(self._crowded, large_df, side, keys, how, spread_by)


class Lookup:
    """A lookup table that is materialized and sized once, and is reusable across joins.

    If it fits within ``get_broadcast_threshold``, it is broadcast to avoid shuffling the large side. Otherwise
    both sides are shuffled, and skewed keys are salted across as many tasks as they need.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]) -> None:
        self.keys = list(keys)
        self.rows = materialize(df)
        self.count, size = self.rows.selectExpr(
            "count(*)", f"coalesce(sum({_estimate_row_bytes(df)}), 0)"
        ).first()
        self.is_small: bool = size <= get_broadcast_threshold(df.sparkSession)

    def join(
        self, large_df: DataFrame, how: str, spread_by: Sequence[str]
    ) -> DataFrame:
        """Join ``large_df`` to the lookup table on its keys. See ``HotKeys.join`` for ``how`` and ``spread_by``."""
        if self.is_small:
            return large_df.join(F.broadcast(self.rows), self.keys, how)
        return _salted_join(
            _crowded_cells(large_df, self.keys),
            large_df,
            self.rows.hint("merge"),
            self.keys,
            how,
            spread_by,
        )


def _crowded_cells(
    df: DataFrame, keys: Sequence[str], total: str = "count(*)"
) -> DataFrame | None:
    """Return the skewed hash buckets and the number of salt values each needs, or None if there is no skew."""
    salt_counts_df = df.groupBy(_cell(keys)).agg(
        *named(_ways=f"{total} DIV {ROWS_PER_TASK} + 1")
    )
    skewed_buckets_df = materialize(salt_counts_df.filter("_ways > 1"))
    return None if skewed_buckets_df.isEmpty() else skewed_buckets_df


def _salted_join(
    cells: DataFrame | None,
    large_df: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    if cells is None:
        return large_df.join(side, list(keys), how)

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        bucketed_df = df.select("*", _cell(keys)).join(
            F.broadcast(cells), "_cell", "left"
        )
        return bucketed_df.selectExpr("*", f"{salt_expr} AS _salt").drop(
            "_cell", "_ways"
        )

    salted_df = add_salt(
        large_df, f"pmod(xxhash64({identifier_list(spread_by)}), coalesce(_ways, 1))"
    )
    replicated_df = add_salt(side, "explode(sequence(0L, coalesce(_ways, 1) - 1))")
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def _cell(keys: Sequence[str]) -> Column:
    return F.expr(f"pmod(xxhash64({identifier_list(keys)}), {_CELLS})").alias("_cell")


def _estimate_row_bytes(df: DataFrame) -> str:
    """Build SQL estimating a row's size in a broadcast hash table. Compressed file sizes would underestimate it."""
    size_exprs = [f"{32 + 8 * len(df.columns)}L"]
    for name, sql_type in df.dtypes:
        if sql_type in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({quoted(name)}), 0)")
        elif sql_type in _ELEMENT_BYTES:
            size_exprs.append(
                f"24 + {_ELEMENT_BYTES[sql_type]}L * coalesce(array_size({quoted(name)}), 0)"
            )
        elif "<" in sql_type:
            size_exprs.append(
                f"4L * coalesce(octet_length(to_json({quoted(name)})), 0)"
            )
    return " + ".join(size_exprs)
