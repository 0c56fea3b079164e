"""Extract jobs that write the changed rows, or all keys, of ERP tables to numbered CSV files."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.names import parse_chunk_number
from quayside.functions.sql_text import literal, named, quoted
from quayside.operators.ordered import number_rows
from quayside.plans.defaults import INCREMENTAL_FLOW, KEY_FLOW, RUN_TIME
from quayside.plans.erp.catalog import get_job_chunk_sizes, get_configured_tables
from quayside.plans.erp.outbox import (
    EXTRACT_FILES,
    Extract,
    Outbox,
    Source,
    extract_row_range,
    plan_extract,
    read_sources,
)
from quayside.plans.runs.ledger import RunLedger
from quayside.plans.runs.settings import ChangeWindow, FlowSettings
from quayside.schemas.control import EXTRACT, FULL, ROW_COUNTS
from quayside.schemas.erp import (
    ACCOUNTS,
    AGING_LINES,
    SENTINEL_KEY,
    SOURCE_TABLES,
    SourceTable,
)
from quayside.session import run_concurrently
from quayside.sources.database import Database
from quayside.sources.inputs import read_input
from quayside.sources.small import create_dataframe
from quayside.sources.table import Table
from quayside.sources.warehouse import Warehouse, read_current_table

# Default start dates for the single-table jobs below.
RECENT_CHANGES_SINCE = datetime(2024, 2, 28)
ALL_CHANGES_SINCE = datetime(2019, 1, 1)


def get_row_count_table(warehouse: Warehouse) -> Table:
    """Return the control table that holds the latest changed-row count per flow and table."""
    return warehouse.table("control", "row_counts")


def run_extract(
    sources: Sequence[Source],
    settings: FlowSettings,
    chunk_sizes: Mapping[str, int],
    warehouse: Warehouse,
    ledger: RunLedger,
    windows: Mapping[str, ChangeWindow] | None = None,
    preprocess: Callable[[Source], Source] = lambda source: source,
) -> tuple[int, list[Extract]]:
    """Extract a flow's change window as one ledger batch: count rows, plan chunks, store the counts, write files.

    ``windows`` overrides the change window per table, and ``preprocess`` can filter the changed rows. A bulk table
    missing from ``chunk_sizes`` uses the flow's bulk threshold as its chunk size. Returns the batch id and extracts.
    """
    spark = warehouse.spark
    window = settings.window(ledger.as_of)
    windows = {source.table.name: window for source in sources} | dict(windows or {})

    def plan_source(source: Source) -> Extract:
        chunk_size = chunk_sizes.get(source.table.name, settings.bulk_rows)
        return plan_extract(
            preprocess(source.changed_in(windows[source.table.name])),
            chunk_size,
            settings.bulk_rows,
        )

    def write_row_counts(extracts: list[Extract]) -> None:
        rows = (
            (
                settings.flow,
                extract.table.name,
                windows[extract.table.name].start,
                extract.row_count,
            )
            for extract in extracts
        )
        counts_df = create_dataframe(
            spark, (dict(zip(ROW_COUNTS, row, strict=True)) for row in rows), ROW_COUNTS
        )
        get_row_count_table(warehouse).replace_where(
            f"flow = {literal(settings.flow)}", counts_df
        )

    with ledger.batch(
        settings.flow, EXTRACT, **settings.batch_details(window.spanning(windows))
    ) as batch:
        extracts = run_concurrently(
            spark,
            [partial(plan_source, source) for source in sources],
            settings.tables_at_once,
        )
        outbox = Outbox(warehouse, settings.flow)
        write_files = partial(
            outbox.deliver, extracts, ledger.as_of, batch, settings.tables_at_once
        )
        run_concurrently(spark, [partial(write_row_counts, extracts), write_files])
    return batch.id, extracts


def extract_run(
    spark: SparkSession,
    data_dir: str,
    *,
    flow: str = INCREMENTAL_FLOW,
    database: Database | None = None,
    warehouse_dir: str | None = None,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Run a flow's extract for all tables in the catalog, and list the files written."""
    warehouse = Warehouse(spark, warehouse_dir)
    catalog = read_input(spark, data_dir, "job_catalog")
    settings = FlowSettings.read(
        read_current_table(spark, data_dir, "batch_parameters", warehouse_dir), flow
    )
    sources = read_sources(spark, data_dir, get_configured_tables(catalog), database)
    chunk_sizes = get_job_chunk_sizes(
        catalog, [source.table.name for source in sources]
    )
    _, extracts = run_extract(
        sources, settings, chunk_sizes, warehouse, RunLedger(warehouse, as_of, data_dir)
    )
    return reduce(
        DataFrame.union,
        (extract.files() for extract in extracts),
        create_dataframe(spark, [], EXTRACT_FILES),
    )


def extract_keys(
    sources: Sequence[Source],
    catalog: DataFrame,
    flow: str,
    warehouse: Warehouse,
    ledger: RunLedger,
) -> tuple[int, list[Extract]]:
    """Extract all source keys as one ledger batch, without applying a change window or advancing the watermark."""
    key_sources = [source.keys_only() for source in sources]
    chunk_sizes = get_job_chunk_sizes(
        catalog, [source.table.name for source in key_sources]
    )
    with ledger.batch(flow, EXTRACT, load_type=FULL) as batch:
        plan_tasks = [
            partial(plan_extract, source, chunk_sizes[source.table.name])
            for source in key_sources
        ]
        extracts = run_concurrently(warehouse.spark, plan_tasks)
        Outbox(warehouse, flow).deliver(extracts, ledger.as_of, batch)
    return batch.id, extracts


def read_extracted_keys(outbox: Outbox, table: SourceTable) -> DataFrame:
    """Read the keys and their ``source_file`` from a key extract's files, excluding sentinel rows."""
    lines = outbox.read(table)
    key_col = quoted(table.key)
    # If the sentinel key appears twice in a file, one occurrence is a real key.
    colliding_keys = (
        lines.filter(f"{key_col} = {SENTINEL_KEY}")
        .groupBy(table.key, "source_file")
        .count()
        .filter("count > 1")
    )
    return lines.filter(f"{key_col} != {SENTINEL_KEY}").union(
        colliding_keys.drop("count")
    )


def extract_key_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    flow: str = KEY_FLOW,
    warehouse_dir: str | None = None,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Extract only the keys of every source table, so that the warehouse can detect deleted rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    sources = read_sources(spark, data_dir, SOURCE_TABLES)
    catalog = read_input(spark, data_dir, "job_catalog")
    _, extracts = extract_keys(
        sources, catalog, flow, warehouse, RunLedger(warehouse, as_of, data_dir)
    )

    def read_snapshot(table: SourceTable) -> DataFrame:
        columns = named(
            job_name=literal(table.name),
            key_id=quoted(table.key),
            chunk_no=parse_chunk_number("source_file"),
        )
        return read_extracted_keys(Outbox(warehouse, flow), table).select(*columns)

    return reduce(
        DataFrame.union, (read_snapshot(extract.table) for extract in extracts)
    )


def _extract_table(
    table: SourceTable,
    data_dir: str,
    since: datetime,
    row_range: Sequence[int] | None,
    database: Database | None,
    warehouse: Warehouse,
    as_of: datetime,
) -> DataFrame:
    [source] = read_sources(warehouse.spark, data_dir, [table], database)
    changes = source.changed_in(ChangeWindow.of_days(since, as_of))
    if row_range:
        row_from, row_to = row_range
        extract = extract_row_range(changes, row_from, row_to)
        outbox_name = f"{table.name}_rows_{row_from}_{row_to}"
    else:
        chunk_sizes = get_job_chunk_sizes(
            read_input(warehouse.spark, data_dir, "job_catalog"), [table.name]
        )
        extract = plan_extract(changes, chunk_sizes[table.name])
        outbox_name = table.name
    [lines] = Outbox(warehouse, outbox_name).deliver([extract], as_of, keep_lines=True)
    return lines.selectExpr("chunk_no", "row_num", *map(quoted, table.columns))


def extract_aging_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime = RECENT_CHANGES_SINCE,
    row_range: Sequence[int] | None = None,
    database: Database | None = None,
    warehouse_dir: str | None = None,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Extract the changed aging lines into chunk files, and return the written rows with chunk and row numbers.

    Pass ``row_range`` (start inclusive, end exclusive) to re-extract only those rows into a separate outbox.
    """
    return _extract_table(
        AGING_LINES,
        data_dir,
        since,
        row_range,
        database,
        Warehouse(spark, warehouse_dir),
        as_of,
    )


def extract_accounts(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime = RECENT_CHANGES_SINCE,
    row_range: Sequence[int] | None = None,
    database: Database | None = None,
    warehouse_dir: str | None = None,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Extract the changed rows of the wide GL account table. See ``extract_aging_lines`` for details."""
    return _extract_table(
        ACCOUNTS,
        data_dir,
        since,
        row_range,
        database,
        Warehouse(spark, warehouse_dir),
        as_of,
    )


def global_row_number(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime = ALL_CHANGES_SINCE,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Assign 1-based row numbers to all changed GL accounts in key order, matching an extract's row ranges."""
    [source] = read_sources(spark, data_dir, [ACCOUNTS])
    changed_df = source.changed_in(ChangeWindow.of_days(since, as_of)).rows
    numbered_df, _ = number_rows(
        changed_df.select(ACCOUNTS.key, ACCOUNTS.change_column), [ACCOUNTS.key]
    )
    return numbered_df
