"""Repair a chunked extract by re-extracting only the row ranges of missing or truncated chunks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.names import chunk_file_name, parse_chunk_number
from quayside.functions.sql_text import named
from quayside.plans.defaults import RUN_TIME
from quayside.plans.erp.catalog import get_job_chunk_sizes
from quayside.plans.erp.extract import RECENT_CHANGES_SINCE
from quayside.plans.erp.landing import BAD_SHAPE, SENTINEL, parse_lines
from quayside.plans.erp.outbox import (
    Extract,
    Outbox,
    plan_extract,
    read_sources,
    build_run_token,
)
from quayside.plans.runs.settings import ChangeWindow
from quayside.schemas.columns import parse_schema
from quayside.schemas.erp import AGING_LINES
from quayside.sources.csv_files import write_chunks
from quayside.sources.database import Database
from quayside.sources.files import HadoopFileSystem
from quayside.sources.folders import read_landed_files
from quayside.sources.inputs import read_input
from quayside.sources.scratch import scratch_scope
from quayside.sources.small import create_dataframe
from quayside.sources.warehouse import Warehouse

REPAIRED_RANGES = parse_schema("chunk_no bigint, row_from bigint, row_to bigint")


@scratch_scope()
def damaged_chunks(extract: Extract, folder: str) -> list[int]:
    """Return the planned chunks whose file is missing, malformed, has the wrong record count or lacks its sentinel."""
    spark = extract.rows.sparkSession
    HadoopFileSystem(spark, folder).make_folder(folder)
    expected_rows = f"least({extract.chunk_size}, {extract.row_count} - (chunk_no - 1) * {extract.chunk_size})"
    valid_chunks = (
        parse_lines(read_landed_files(spark, folder), extract.table)
        .groupBy(*named(chunk_no=parse_chunk_number("file_name")))
        .agg(
            *named(
                records="count(*)",
                ending="max_by(verdict, line_no)",
                torn=f"count_if(verdict = '{BAD_SHAPE}')",
            )
        )
        .filter(f"records = {expected_rows} + 2 AND ending = '{SENTINEL}' AND torn = 0")
    )
    # Only one chunk number per damaged file is collected to the driver.
    return sorted(
        row.chunk_no
        for row in extract.chunk_numbers()
        .join(valid_chunks, "chunk_no", "left_anti")
        .collect()
    )


def repair_extract(
    extract: Extract, folder: str, run_token: str, as_of: datetime, warehouse: Warehouse
) -> list[int]:
    """Rewrite the damaged chunks of an extract and return their numbers. Valid files are left unchanged.

    ``run_token`` is the token in the file names. A damaged file is archived once its replacement is fully written.
    """
    damaged = damaged_chunks(extract, folder)
    fs = HadoopFileSystem(warehouse.spark, folder)
    if damaged:
        staging_dir, archive_dir = (
            warehouse.folder(layer, uuid4().hex) for layer in ("incoming", "archive")
        )
        write_chunks(
            extract.lines(as_of, only_chunks=damaged),
            extract.table,
            staging_dir,
            run_token,
        )
        fs.make_folder(archive_dir)
        for file_name in (
            chunk_file_name(extract.table.name, run_token, chunk_no)
            for chunk_no in damaged
        ):
            if fs.exists(f"{folder}/{file_name}"):
                fs.move(f"{folder}/{file_name}", f"{archive_dir}/{file_name}")
            fs.move(f"{staging_dir}/{file_name}", f"{folder}/{file_name}")
    return damaged


def _get_chunk_ranges(chunks: Sequence[int], size: int) -> list[dict]:
    return [
        {
            "chunk_no": chunk,
            "row_from": (chunk - 1) * size + 1,
            "row_to": chunk * size + 1,
        }
        for chunk in chunks
    ]


def repair_aging_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime = RECENT_CHANGES_SINCE,
    database: Database | None = None,
    warehouse_dir: str | None = None,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Repair the files that ``extract_aging_lines`` wrote with the same arguments and return the rewritten ranges."""
    warehouse = Warehouse(spark, warehouse_dir)
    name = AGING_LINES.name
    [source] = read_sources(spark, data_dir, [AGING_LINES], database)
    chunk_size = get_job_chunk_sizes(
        read_input(spark, data_dir, "job_catalog"), [name]
    )[name]
    with scratch_scope():
        extract = plan_extract(
            source.changed_in(ChangeWindow.of_days(since, as_of)), chunk_size
        )
        repaired = repair_extract(
            extract,
            f"{Outbox(warehouse, name).path}/{name}",
            build_run_token(as_of),
            as_of,
            warehouse,
        )
    return create_dataframe(
        spark, _get_chunk_ranges(repaired, chunk_size), REPAIRED_RANGES
    )
