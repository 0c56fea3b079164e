"""Tables with one row per key, where upsert cost scales with the affected data rather than the table size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.sql_text import identifier_list, quoted
from quayside.operators.latest import keep_latest
from quayside.schemas.columns import Columns, get_column_types
from quayside.sources.table import Table

KEY_RANGE = "key_range"
IS_CHANGE = "_is_change"

# These values and the first key column determine the partitioning: changing any of them requires a table rewrite.
KEYS_PER_RANGE = 2**22
MAX_RANGES = 4096


class KeyRangeTable(Table):
    """A merge target range-partitioned on its first key column. A merge rewrites only the affected partitions.

    This suits sequential IDs, where changes cluster among the most recent keys. Ranges wrap around
    after ``MAX_RANGES``, and non-integer keys share a single partition.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        super().__init__(spark, path, [KEY_RANGE])
        self.keys = list(keys)
        self.group = [KEY_RANGE, *keys]

    @property
    def over_key(self) -> str:
        """The SQL ``OVER`` clause for a per-key window. It needs no additional shuffle within ``merge``."""
        return f"OVER (PARTITION BY {identifier_list(self.group)})"

    def merge(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Rewrite the partitions affected by ``changes`` and return their new rows, including ``key_range``.

        ``merge_fn`` receives the union of those partitions' existing rows and the changes, distinguished by
        ``IS_CHANGE`` and range-partitioned by key in a single shuffle. It returns the rows to write.
        """
        changes = self._with_range(changes).selectExpr("*", f"true AS {IS_CHANGE}")
        with self.lock:
            layout, affected_dirs = self._layout(), self._files.find(
                self._current, f"{KEY_RANGE}=*"
            )
            if affected_dirs:
                range_ids = {
                    str(range_id)
                    for (range_id,) in changes.select(KEY_RANGE).distinct().collect()
                }
                affected_dirs = [
                    folder
                    for folder in affected_dirs
                    if folder.rpartition("=")[2] in range_ids
                ]
            if layout.columns:
                target_df = self._with_range(
                    self._scan(layout, affected_dirs)
                ).selectExpr("*", f"false AS {IS_CHANGE}")
                changes = target_df.unionByName(changes, allowMissingColumns=True)
            merged_df = merge_fn(
                changes.repartitionByRange(*map(quoted, self.group))
            ).drop(IS_CHANGE)
            written_dirs = self._write(
                merged_df, replace(layout, origin=None), retire=affected_dirs
            )
            return self._with_range(self._scan(self._layout(), written_dirs))

    def merge_newest(self, source_df: DataFrame, order: Sequence[str]) -> DataFrame:
        """Upsert rows, keeping the version with the greatest ``order`` values per key. Source keys may repeat.

        If distinct versions never tie on ``order``, the merge is idempotent, and the resulting table does not
        depend on how the rows are batched or on the order in which the batches are merged.
        """
        return self.merge(
            keep_latest(source_df, self.keys, order),
            lambda df: keep_latest(df, self.group, order),
        )

    def _with_range(self, df: DataFrame) -> DataFrame:
        range_expr = f"pmod(try_cast({quoted(self.keys[0])} AS BIGINT) DIV {KEYS_PER_RANGE}, {MAX_RANGES})"
        return df.selectExpr("*", f"coalesce({range_expr}, -1) AS {KEY_RANGE}")

    def _arranged(self, df: DataFrame) -> tuple[DataFrame, Columns]:
        partitioned_df = (
            df
            if KEY_RANGE in df.columns
            else self._with_range(df).hint("rebalance", KEY_RANGE)
        )
        return partitioned_df, {
            name: sql_type
            for name, sql_type in get_column_types(df).items()
            if name != KEY_RANGE
        }


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table for changes spread across the key space: batches are appended, and reads keep the latest row per key.

    Appending a batch twice does not affect reads. Compact with ``table.overwrite(read())`` to drop old versions.
    """

    table: Table
    keys: Sequence[str]
    order: Sequence[str]

    def add(self, df: DataFrame) -> None:
        self.table.append(keep_latest(df, self.keys, self.order))

    def read(self) -> DataFrame:
        return keep_latest(self.table.read(), self.keys, self.order)
