"""Round-trip CSV readers and writers for staging files and numbered extract chunks.

The dialect uses a header row, comma delimiters, doubled quotes and an empty field for null. Whitespace is
preserved, and backslashes are literal. The only lossy case is an empty string, which reads back as null.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial
from itertools import batched
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.names import chunk_file_name
from quayside.functions.sql_text import quoted
from quayside.schemas.columns import Columns, to_ddl
from quayside.schemas.erp import SourceTable
from quayside.session import run_concurrently
from quayside.sources.files import HadoopFileSystem, TemporaryFolder, escape_glob
from quayside.sources.scratch import materialize

# Multiline and gzipped CSV files are not splittable, so each must stay small enough for one task.
ROWS_PER_FILE = 250_000

_RENAMES_PER_THREAD = 50

# Effectively disable the Parquet writer's size check so that each file has a single row group.
_SINGLE_ROW_GROUP_OPTIONS = {
    "parquet.page.size.row.check.min": str(2**31 - 1),
    "maxRecordsPerFile": "0",
}

# Unless charToEscapeQuoteEscaping is set, the reader drops a NUL character adjacent to a quote.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}
_WRITE_OPTIONS = _DIALECT | {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
}
_READ_OPTIONS = _DIALECT | {
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}
_STAGING_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]"}


def write_staging(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), gzip: bool = False
) -> None:
    """Write staging CSVs to a new, optionally partitioned folder. Empty input produces one header-only file."""
    options = (
        _WRITE_OPTIONS
        | _STAGING_TIMESTAMP_OPTIONS
        | {"compression": "gzip" if gzip else "none"}
    )
    df.write.options(**options, maxRecordsPerFile=ROWS_PER_FILE).partitionBy(
        *partition_by
    ).csv(path)
    if partition_by and not HadoopFileSystem(df.sparkSession, path).find(
        path, f"{partition_by[0]}=*"
    ):
        null_partition = "/".join(
            f"{name}=__HIVE_DEFAULT_PARTITION__" for name in partition_by
        )
        df.drop(*partition_by).filter("false").write.options(**options).csv(
            f"{path}/{null_partition}"
        )


def read_by_name(
    spark: SparkSession, path: str, columns: Columns, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Read the declared columns from staging files, matching by header name regardless of column order.

    All files must have the same header; the read fails if a header differs or lacks a declared column.
    """
    options = _READ_OPTIONS | _STAGING_TIMESTAMP_OPTIONS
    header = (
        spark.read.options(**options, recursiveFileLookup=True)
        .csv(escape_glob(path))
        .columns
    )
    file_columns = {
        name.lower(): columns.get(name.lower(), "string") for name in header
    }
    missing = [
        name
        for name in columns
        if name not in file_columns and name not in partition_by
    ]
    if missing:
        raise ValueError(f"the files in {path} lack the columns {', '.join(missing)}")
    schema = to_ddl(file_columns | {name: columns[name] for name in partition_by})
    return (
        spark.read.options(**options)
        .csv(escape_glob(path), schema)
        .selectExpr(*map(quoted, columns))
    )


def read_by_position(
    spark: SparkSession, path: str, column_names: Sequence[str]
) -> DataFrame:
    """Read staging file columns by position, as strings. Fails if a header does not match ``column_names``."""
    reader = spark.read.options(**_READ_OPTIONS, columnPruning=False)
    return reader.csv(escape_glob(path), to_ddl(dict.fromkeys(column_names, "string")))


def repartition_by_chunk(df: DataFrame, chunk_count: int) -> DataFrame:
    """Shuffle the rows of each ``chunk_no`` into one partition and add the partition ID as ``task_no``."""
    # Chunks are equally sized, so round-robin assignment balances tasks better than hash partitioning.
    tasks = min(
        chunk_count, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.selectExpr(
        "*", f"CAST(chunk_no % {tasks} AS INT) AS task_no"
    ).repartitionById(tasks, F.col("task_no"))


def materialize_chunks(chunked_df: DataFrame) -> DataFrame:
    """Materialize repartitioned chunks for reuse. Each is a single row group, so it is read by a single task."""
    return materialize(chunked_df, ["chunk_no"], _SINGLE_ROW_GROUP_OPTIONS)


def write_chunks(
    chunked_df: DataFrame, table: SourceTable, path: str, run_token: str
) -> None:
    """Write one CSV per repartitioned chunk to a new folder: header, rows sorted by key, then the sentinel row."""
    spark = chunked_df.sparkSession
    sorted_df = chunked_df.sortWithinPartitions("chunk_no", "is_sentinel", table.key)
    output_df = sorted_df.selectExpr(
        "chunk_no", *(_csv_field_expr(*column) for column in table.columns.items())
    )
    temp_dir = TemporaryFolder(spark, path, "_parts")
    output_df.write.options(**_WRITE_OPTIONS, maxRecordsPerFile=0).partitionBy(
        "chunk_no"
    ).csv(temp_dir.path)

    def rename_part_files(files: Sequence[str]) -> None:
        for file in files:
            chunk_no = int(re.search(r"chunk_no=(\d+)/[^/]+$", file)[1])
            temp_dir.move(
                file, f"{path}/{chunk_file_name(table.name, run_token, chunk_no)}"
            )

    part_files = temp_dir.find(temp_dir.path, "chunk_no=*/*.csv")
    run_concurrently(
        spark,
        [
            partial(rename_part_files, files)
            for files in batched(part_files, _RENAMES_PER_THREAD)
        ],
    )
    temp_dir.remove()


def _csv_field_expr(name: str, sql_type: str) -> str:
    """Return SQL that aliases a column to its header name, formatting decimals to avoid scientific notation."""
    value = (
        f"format_number({quoted(name)}, '0.{'#' * 38}')"
        if sql_type.startswith("decimal")
        else quoted(name)
    )
    return f"{value} AS {quoted(name.upper())}"


def read_chunks(spark: SparkSession, table: SourceTable, path: str) -> DataFrame:
    """Read a folder's chunk files with the table's schema, keeping sentinel rows and adding ``source_file``."""
    reader = spark.read.options(**_READ_OPTIONS, timestampNTZFormat=table.time_layout)
    return reader.csv(escape_glob(path), to_ddl(table.columns)).selectExpr(
        "*", "_metadata.file_name AS source_file"
    )


def swap_in(
    spark: SparkSession, staging_dir: str, current_dir: str, archive_dir: str
) -> None:
    """Archive the current folder, if any, and replace it with a fully written staging folder."""
    fs = HadoopFileSystem(spark, current_dir)
    if fs.exists(current_dir):
        fs.make_folder(archive_dir)
        fs.move(current_dir, f"{archive_dir}/{uuid4().hex}")
    fs.make_folder(current_dir.rpartition("/")[0])
    fs.make_folder(staging_dir)
    fs.move(staging_dir, current_dir)
