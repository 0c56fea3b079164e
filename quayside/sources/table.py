"""Crash-safe Parquet tables: every write is staged first and then committed.

``<table>/current`` is a plain partitioned Parquet folder. A write is committed with one rename per partition,
and the partitions it replaces move to ``<table>/replaced``. The renames are recorded in a write-ahead log, so an
interrupted commit is completed on the next access. Only one application may write to a table at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from threading import RLock
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.sql_text import LiteralValue, quoted
from quayside.operators.conform import conform
from quayside.schemas.columns import Columns, get_column_types, to_ddl
from quayside.sources.files import (
    NO_SUCCESS_FILE,
    HadoopFileSystem,
    TemporaryFolder,
    escape_glob,
)
from quayside.sources.inputs import INPUT_TABLES, get_input_path
from quayside.sources.small import create_dataframe, to_parquet_bytes

logger = logging.getLogger(__name__)

# The innermost partition column, which identifies each write within a partition.
WRITE_ID = "write_id"

_locks: dict[str, RLock] = {}


@dataclass(frozen=True)
class _Layout:
    """Table metadata. ``origin`` is the path of the input table whose files a shallow clone still references."""

    columns: Columns
    partition_by: list[str]
    origin: str | None = None


class Table:
    """A Parquet table stored in its own folder. ``partition_by`` applies when the table is first written.

    A table may be shared between threads. Hold ``lock`` for the whole of any read-modify-write.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self._files = HadoopFileSystem(spark, path)
        self.path = self._files.qualify(path)
        self.lock = _locks.setdefault(self.path, RLock())
        self._current, self._switch_note = (
            f"{self.path}/current",
            f"{self.path}/_switch.json",
        )
        self._unwritten = _Layout({}, list(partition_by))

    def exists(self) -> bool:
        """Return whether the table has been written or cloned from an input, even if it is empty."""
        return bool(self._layout().columns)

    def read(self) -> DataFrame:
        """Read the current snapshot. The DataFrame stays valid until any of its rows are replaced."""
        layout = self._layout()
        if not layout.columns:
            raise FileNotFoundError(f"no table at {self.path}")
        return self._scan(layout, [self._current])

    def start_from(self, data_dir: str, input_name: str) -> Self:
        """Initialize as a shallow clone of an input table, unless this table exists or the input is missing.

        The clone references the input's files until it first replaces rows, so they must not be modified.
        """
        source = get_input_path(data_dir, input_name)
        fs = HadoopFileSystem(self.spark, source)
        with self.lock:
            if not self.exists() and fs.exists(source):
                layout = replace(
                    self._unwritten,
                    columns=INPUT_TABLES[input_name],
                    origin=fs.qualify(source),
                )
                self._files.create_text(
                    f"{self._current}/_layout.json", json.dumps(asdict(layout))
                )
        return self

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows with ``df``, which may be derived from this table."""
        with self.lock:
            self._write(
                df,
                replace(self._layout(), origin=None),
                retire=self._files.find(self.path, "current"),
            )

    def append(self, df: DataFrame) -> DataFrame:
        """Append rows without rewriting existing data, and return the new rows read back from storage."""
        with self.lock:
            layout = self._layout()
            incoming_columns = get_column_types(df)
            if layout.columns and list(layout.columns.items()) != list(
                incoming_columns.items()
            ):
                df = conform(df, layout.columns | incoming_columns | layout.columns)
            written_dirs = self._write(df, layout, retire=[])
            return self._scan(
                replace(layout, columns=get_column_types(df), origin=None), written_dirs
            )

    def append_records(
        self, records: Iterable[Mapping[str, LiteralValue]], columns: Columns
    ) -> None:
        """Append a few records from the driver to an unpartitioned table, without running a Spark job."""
        with self.lock:
            layout = self._layout()
            staging = TemporaryFolder(self.spark, self.path, "_draft")
            self._files.create_bytes(
                f"{staging.path}/rows/records.parquet",
                to_parquet_bytes(records, columns),
            )
            self._switch(
                staging, replace(layout, columns=layout.columns | columns), retire=[]
            )

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows whose key is not yet in the table. Idempotent for non-null keys."""
        with self.lock:
            self.append(
                df.join(self.read().select(*keys), list(keys), "left_anti")
                if self.exists()
                else df
            )

    def replace_where(self, condition: str, df: DataFrame) -> None:
        """Replace all rows matching ``condition`` with ``df``, even if ``df`` is empty.

        Only partitions that contain a matching row are rewritten.
        """
        with self.lock:
            layout, affected_dirs = self._layout(), []
            if layout.columns:
                affected_dirs = (
                    self._partitions_with(condition, layout)
                    if layout.partition_by
                    else [self._current]
                )
                unmatched_df = self._scan(layout, affected_dirs).filter(
                    f"({condition}) IS NOT TRUE"
                )
                df = unmatched_df.unionByName(df, allowMissingColumns=True)
            self._write(df, replace(layout, origin=None), retire=affected_dirs)

    def _partitions_with(self, condition: str, layout: _Layout) -> list[str]:
        depth = len(layout.partition_by)
        folder_expr = f"array_join(slice(split(_metadata.file_path, '/'), {-depth - 2}, {depth}), '/') AS _folder"
        matched_df = self._scan(
            replace(layout, origin=None), [self._current], folder_expr
        ).filter(condition)
        return [
            f"{self._current}/{unquote(name)}"
            for (name,) in matched_df.select("_folder").distinct().collect()
        ]

    def _scan(
        self, layout: _Layout, folders: Sequence[str], *extra_exprs: str
    ) -> DataFrame:
        """Read the given table folders, unioned with the origin table if this is a shallow clone."""
        scans = []
        if layout.origin:
            origin_df = self.spark.read.schema(to_ddl(layout.columns)).parquet(
                escape_glob(layout.origin)
            )
            scans.append(origin_df.selectExpr(*map(quoted, layout.columns)))
        if folders:
            reader = self.spark.read.schema(
                to_ddl(layout.columns | {WRITE_ID: "string"})
            )
            # Partition paths cannot distinguish an empty string from null; partition values here are never null.
            column_exprs = (
                (
                    f"coalesce({quoted(name)}, '') AS {quoted(name)}"
                    if name in layout.partition_by and sql_type == "string"
                    else quoted(name)
                )
                for name, sql_type in layout.columns.items()
            )
            table_df = reader.option("basePath", self._current).parquet(
                *map(escape_glob, folders)
            )
            scans.append(table_df.selectExpr(*column_exprs, *extra_exprs))
        return (
            reduce(DataFrame.union, scans)
            if scans
            else create_dataframe(self.spark, [], layout.columns)
        )

    def _arranged(self, df: DataFrame) -> tuple[DataFrame, Columns]:
        """Return the DataFrame to write and the schema to expose to readers."""
        return df, get_column_types(df)

    def _write(
        self, df: DataFrame, layout: _Layout, retire: Sequence[str]
    ) -> list[str]:
        staging, (df, columns) = TemporaryFolder(
            self.spark, self.path, "_draft"
        ), self._arranged(df)
        try:
            df.write.options(**NO_SUCCESS_FILE).parquet(
                f"{staging.path}/rows", partitionBy=layout.partition_by or None
            )
        except BaseException:
            staging.remove()
            raise
        logger.info("wrote %s", self.path)
        return self._switch(staging, replace(layout, columns=columns), retire)

    def _switch(
        self, staging: TemporaryFolder, layout: _Layout, retire: Sequence[str]
    ) -> list[str]:
        """Archive the ``retire`` paths, commit the staged write and return the committed data folders."""
        write_id = staging.path.rpartition("-")[2]
        data_dir = f"{staging.path}/rows"
        pattern = "/".join(["rows", *(f"{name}=*" for name in layout.partition_by)])
        commit_moves = {
            folder: f"{self._current}{folder.removeprefix(data_dir)}/{WRITE_ID}={write_id}"
            for folder in self._files.find(staging.path, pattern)
        }
        new_dirs = list(commit_moves.values())
        old_layout = self._layout()
        layout_file = f"{self._current}/_layout.json"
        if layout != old_layout or self._current in retire:
            self._files.create_text(
                f"{staging.path}/_layout.json", json.dumps(asdict(layout))
            )
            commit_moves[f"{staging.path}/_layout.json"] = layout_file
            if old_layout.columns and self._current not in retire:
                retire = [*retire, layout_file]

        archive_moves = {
            path: f"{self.path}/replaced/{write_id}{path.removeprefix(self._current)}"
            for path in retire
        }
        moves = [*archive_moves.items(), *commit_moves.items()]
        if len(moves) > 1:
            moves.append((self._switch_note, f"{staging.path}/_switched.json"))
            self._files.create_text(self._switch_note, json.dumps(moves))
        self._make(moves)
        staging.remove()
        return new_dirs

    def _make(self, moves: Iterable[Sequence[str]]) -> None:
        for source, target in moves:
            if not self._files.exists(target):
                self._files.make_folder(target.rpartition("/")[0])
                self._files.move(source, target)

    def _layout(self) -> _Layout:
        with self.lock:
            if self._files.exists(self._switch_note):
                self._make(json.loads(self._files.read_text(self._switch_note)))
            file = f"{self._current}/_layout.json"
            return (
                _Layout(**json.loads(self._files.read_text(file)))
                if self._files.exists(file)
                else self._unwritten
            )
