"""Streaming ingestion of landed ERP files and their lines."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.names import parse_table_name
from quayside.functions.sql_text import named
from quayside.plans.erp.load import load_lines, get_target_table
from quayside.schemas.columns import to_ddl
from quayside.schemas.erp import LANDED_LINES, SourceTable
from quayside.sources.files import HadoopFileSystem
from quayside.sources.folders import read_landed_files
from quayside.sources.inputs import STREAM_OPTIONS
from quayside.sources.scratch import scratch_scope
from quayside.sources.warehouse import Warehouse
from quayside.streaming.runner import start

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def start_file_ingest(
    input_dir: str,
    output_dir: str,
    warehouse: Warehouse,
    every: str | None = None,
    files_per_batch: int = 1000,
) -> StreamingQuery:
    """Ingest each new CSV file under ``input_dir`` as landed lines in ``output_dir``, exactly once.

    Only file paths are streamed, so large files can still be read in splits. Each micro-batch is committed
    atomically as one subdirectory, which both batch jobs and other streams can then read.
    """
    spark = warehouse.spark
    fs = HadoopFileSystem(spark, output_dir)

    @scratch_scope()
    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        staging_path = f"{output_dir}/_draft-{uuid4().hex}"
        final_path = f"{output_dir}/pickup={batch_id}"
        if not fs.exists(final_path):
            paths = [row.path for row in batch_df.take(files_per_batch)]
            read_landed_files(spark, *paths).write.parquet(staging_path)
            fs.move(staging_path, final_path)

    reader = spark.readStream.format("binaryFile").schema(_FILE_LISTING_SCHEMA)
    files_df = reader.load(
        input_dir,
        **STREAM_OPTIONS,
        pathGlobFilter="*.csv",
        maxFilesPerTrigger=files_per_batch,
    )
    return start(
        files_df.select("path").writeStream.foreachBatch(ingest_batch),
        warehouse,
        "file_pickup",
        every,
    )


def start_raw_ingest(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append unparsed data lines to the raw table, skipping files that do not map to a table name.

    The file sink commits each micro-batch exactly once, so a restart never loses or duplicates lines.
    """
    routed_df = lines.filter("line_no > 1").select(
        "*", *named(table_name=parse_table_name("file_name"))
    )
    writer = (
        routed_df.filter("table_name IS NOT NULL")
        .writeStream.format("parquet")
        .partitionBy("table_name")
    )
    return start(
        writer.option("path", warehouse.folder("raw", "landed_lines")),
        warehouse,
        "raw_ingest",
        every,
    )


def read_raw_lines(warehouse: Warehouse) -> DataFrame:
    """Read the lines committed by ``start_raw_ingest``, including their ``table_name``."""
    reader = warehouse.spark.read.schema(
        to_ddl(LANDED_LINES | {"table_name": "string"})
    )
    return reader.parquet(warehouse.folder("raw", "landed_lines"))


def start_upsert(
    lines: DataFrame, warehouse: Warehouse, table: SourceTable, every: str | None = None
) -> StreamingQuery:
    """Upsert a table's lines into its target as they arrive, using the same logic as the batch load.

    The merge ranks all versions of a row deterministically, so late, out-of-order and replayed batches
    produce the same result.
    """
    target = get_target_table(warehouse, table)
    writer = lines.writeStream.foreachBatch(
        lambda batch_df, _: load_lines(batch_df, table, target, warehouse)
    )
    return start(writer, warehouse, f"upsert_{table.name}", every)
