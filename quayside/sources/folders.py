"""Ingestion of raw file folders into the ``landed_lines`` and ``task_logs`` input tables."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from quayside.functions.sql_text import named
from quayside.operators.records import line_blocks_to_records
from quayside.schemas.control import TASK_LOGS
from quayside.schemas.erp import LANDED_LINES
from quayside.sources.files import HadoopFileSystem, escape_glob
from quayside.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 2**14


def read_landed_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the paths recursively and return one row per unparsed CSV record, numbered within its file.

    Spark's CSV reader processes a multiline file in a single task and cannot number its records.
    Instead, files are read as splittable text and materialized once, as blocks of lines from each input split.
    File names must be unique across subfolders.
    """
    lines_df = spark.read.text(
        list(map(escape_glob, paths)), lineSep="\n", recursiveFileLookup=True
    ).select(
        *named(
            text=r"CAST(value || '\n' AS BINARY)",
            file_name="url_decode(replace(_metadata.file_name, '+', '%2B'))",
            modified_at="CAST(_metadata.file_modification_time AS TIMESTAMP_NTZ)",
            split_start="_metadata.file_block_start",
            place="monotonically_increasing_id()",
        )
    )
    # ISO-8859-1 maps each byte to one character, so invalid UTF-8 passes through unchanged.
    blocks_df = materialize(
        lines_df.mapInArrow(_concatenate_lines, lines_df.schema)
    ).select(
        "file_name",
        "modified_at",
        *named(block="struct(split_start, place)", text="decode(text, 'ISO-8859-1')"),
    )
    line_expr = "CAST(encode(line, 'ISO-8859-1') AS STRING) AS line"
    return (
        line_blocks_to_records(blocks_df)
        .selectExpr("* EXCEPT (line)", line_expr)
        .select(*LANDED_LINES)
    )


def _concatenate_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive lines of each input split into blocks of about ``BLOCK_BYTES``, without a shuffle."""
    for batch in batches:
        text = batch["text"]
        block_ids = np.cumsum(pc.binary_length(text), dtype=np.int64) // BLOCK_BYTES
        keys = np.stack(
            [
                batch["file_name"].dictionary_encode().indices,
                batch["split_start"],
                block_ids,
            ]
        )
        offsets = np.flatnonzero(np.diff(keys, prepend=-1).any(axis=0))
        blocks = pc.binary_join(
            pa.ListArray.from_arrays([*offsets, len(text)], text),
            pa.scalar(b"", text.type),
        )
        yield batch.take(offsets).set_column(0, "text", blocks)


def attach_logs(attempts_df: DataFrame, log_dir: str) -> DataFrame:
    """Left-join scheduler task attempts to their log files on ``log_path``, which is relative to ``log_dir``.

    Adds ``modified_at`` and ``content``; both are null if the log file is missing or empty.
    """
    spark = attempts_df.sparkSession
    prefix = HadoopFileSystem(spark, log_dir).qualify(log_dir) + "/"
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.log"
    )
    logs_df = reader.load(escape_glob(log_dir)).select(
        *named(
            log_path=f"substr(path, {len(prefix) + 1})",
            modified_at="CAST(modificationTime AS TIMESTAMP_NTZ)",
            content="make_valid_utf8(CAST(content AS STRING))",
        )
    )
    return attempts_df.join(logs_df, "log_path", "left").select(*TASK_LOGS)
