"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor, ends the lineage behind it and lets later steps read only the
columns they need.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from quayside.sources.files import NO_SUCCESS_FILE, TemporaryFolder, escape_glob

_application_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local sessions fall back to the temp folder."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up when the enclosing ``scratch_scope`` or the application ends."""
    folder = TemporaryFolder(spark, _get_application_folder(spark), label)
    scope = _scope.get()
    if scope is not None:
        scope.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch data created in the block. Use for steps that persist their results to tables."""
    folders: list[TemporaryFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def materialize(
    df: DataFrame,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write a DataFrame to scratch and read it back to avoid recomputation. ``options`` go to the Parquet writer."""
    spark = df.sparkSession
    path = scratch_path(spark, "rows")
    df.write.options(**NO_SUCCESS_FILE, **(options or {})).parquet(
        path, partitionBy=list(partition_by) or None
    )
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def _get_application_folder(spark: SparkSession) -> str:
    parent = shared_folder(spark)
    key = (spark.sparkContext.applicationId, parent)
    if key not in _application_folders:
        folder = TemporaryFolder(spark, parent, "quayside")
        folder.remove_when_application_ends()
        _application_folders[key] = folder.path
    return _application_folders[key]
