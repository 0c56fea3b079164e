"""Utilities for running this package's Arrow and NumPy code inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib.resources import files
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from quayside.sources.files import HadoopFileSystem
from quayside.sources.scratch import scratch_path

Batches = Iterable[pa.RecordBatch]

# Text is processed in slices of roughly this size to bound each task's peak memory usage.
SLICE_BYTES = 8 * 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_application_ids: set[str] = set()


class RaggedArray(NamedTuple):
    """Variable-length numeric rows in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def as_binary(self) -> pa.Array:
        """Return an Arrow binary array containing the raw bytes of each row."""
        byte_offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())

    def as_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_ragged_bytes(column: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Convert a non-null string or binary column to a ragged array of bytes."""
    column = column.cast(pa.large_binary())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return RaggedArray(
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_batches(
    batches: Batches, column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``size`` bytes of a non-null column."""
    for batch in batches:
        if batch.num_rows:
            ends = np.cumsum(
                pc.binary_length(batch[column]).to_numpy() + 1, dtype=np.int64
            )
            num_slices = max(round(ends[-1] / size), 1)
            bounds = np.unique(
                np.searchsorted(
                    ends,
                    np.arange(num_slices + 1) * ends[-1] // num_slices,
                    side="right",
                )
            )
            for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
                yield batch.slice(start, stop - start)
    # Python workers are reused across tasks, so release the memory Arrow's pool would otherwise retain.
    pa.default_memory_pool().release_unused()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` after making this package available on the executors."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors, and cap Arrow batches at ``SLICE_BYTES`` unless a limit is already set."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, SLICE_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship the package to the executors once per application, so it does not need to be installed there."""
    sc = spark.sparkContext
    package_root = files("quayside")
    # A package loaded from an archive was submitted with --py-files and is already on the executors.
    if sc.applicationId in _shipped_application_ids or not isinstance(
        package_root, Path
    ):
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in sorted(package_root.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_root.parent).as_posix(), module.read_bytes()
            )
    path = scratch_path(spark, "modules") + ".zip"
    fs = HadoopFileSystem(spark, path)
    fs.create_bytes(path, zip_buffer.getvalue())
    sc.addPyFile(fs.qualify(path))
    _shipped_application_ids.add(sc.applicationId)
