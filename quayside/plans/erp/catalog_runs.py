"""End-to-end runs driven by the job catalog, with an outcome reported for every job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.sql_text import literal, identifier_list, named, quoted
from quayside.plans.defaults import INCREMENTAL_FLOW, KEY_FLOW, RUN_TIME
from quayside.plans.erp.catalog import (
    DELETE_JOB,
    LoadJob,
    get_job_chunk_sizes,
    get_derived_job_depths,
    get_load_jobs,
)
from quayside.plans.erp.catalog_load import (
    job_target,
    load_files,
    load_new_files,
    store_routes,
)
from quayside.plans.erp.derived import (
    SqlJob,
    build_derived_tables,
    read_queries,
    get_standard_queries,
)
from quayside.plans.erp.flows import run_flow
from quayside.plans.erp.landing import raw_file_records, read_landed_lines
from quayside.plans.erp.load import (
    flag_missing,
    record_rejected_snapshot,
    get_target_table,
    add_deleted_flag,
)
from quayside.plans.erp.outbox import read_sources
from quayside.plans.runs.ledger import Batch, RunLedger
from quayside.schemas.columns import parse_schema
from quayside.schemas.control import FULL, INCR, LOAD
from quayside.schemas.erp import KEY_EXTRACT_SUFFIX, SOURCE_TABLES
from quayside.session import run_concurrently
from quayside.sources.database import Database
from quayside.sources.inputs import read_input
from quayside.sources.scratch import materialize, scratch_scope
from quayside.sources.small import create_dataframe
from quayside.sources.table import Table
from quayside.sources.warehouse import Warehouse

# Outcomes for a job that ran: rows were extracted from the source or loaded from landed files, soft deletes
# were applied, or a derived table was built.
EXTRACTED = "EXTRACTED"
LOADED = "LOADED"
FLAGGED = "FLAGGED"
BUILT = "BUILT"
# Reasons for skipping a job.
AMBIGUOUS = "AMBIGUOUS"
NO_KEY = "NO_KEY"
NO_FILES = "NO_FILES"
NO_SQL = "NO_SQL"
NO_DEPTH = "NO_DEPTH"
KEYS_FROM_SOURCE = "KEYS_FROM_SOURCE"

_COUNT_COLUMNS = parse_schema(
    "files bigint, rejected bigint, inserted bigint, updated bigint, target_rows bigint, flagged bigint"
)
RUN_REPORT = (
    parse_schema("batch_id bigint, job_name string, depth int, outcome string")
    | _COUNT_COLUMNS
)

_RECONCILIATION_SCHEMA = parse_schema("""
    table_name string, key_text string, source_file string, line_no bigint, has_snapshot boolean, is_deleted boolean
""")


@scratch_scope()
def load_landed_jobs(
    lines: DataFrame, jobs: Sequence[LoadJob], warehouse: Warehouse, batch: Batch
) -> list[dict]:
    """Load new files and apply soft deletes where a key snapshot exists. Returns one report row per job."""
    counts = load_new_files(lines, jobs, warehouse, batch).counts
    jobs_by_name = {job.name: job for job in jobs}

    def reconcile_and_report(job: LoadJob) -> dict:
        skip_reason = (
            AMBIGUOUS if job.is_ambiguous else NO_FILES if job.keys else NO_KEY
        )
        report_row = _build_report_row(
            job.name,
            0,
            LOADED if job.name in counts else skip_reason,
            **counts.get(job.name, {}),
        )
        if not (job.can_load and (target := job_target(warehouse, job)).exists()):
            return report_row
        key_job = jobs_by_name.get(job.name + KEY_EXTRACT_SUFFIX)
        has_snapshot = bool(key_job and key_job.can_load) and _reconcile(
            job, key_job, warehouse, batch
        )
        totals_df = target.read().agg(
            *named(
                target_rows="count(*)",
                flagged=f"count_if(is_deleted AND {has_snapshot})",
            )
        )
        return report_row | totals_df.first().asDict()

    return run_concurrently(
        warehouse.spark, [partial(reconcile_and_report, job) for job in jobs]
    )


def _reconcile(
    job: LoadJob, key_job: LoadJob, warehouse: Warehouse, batch: Batch
) -> bool:
    """Soft-delete target rows that are missing from the key job's snapshot.

    Returns False and changes no flags if the snapshot is missing, empty or has a different number of key columns.
    """
    target = job_target(warehouse, job)
    snapshot = job_target(warehouse, key_job)
    with batch.job(source=key_job.name, target=DELETE_JOB):
        if (
            not snapshot.exists()
            or len(snapshot.keys) != len(target.keys)
            or snapshot.read().isEmpty()
        ):
            record_rejected_snapshot(job.name, warehouse, batch.as_of)
            return False
        flag_missing(
            target,
            snapshot.read().selectExpr(*map(quoted, snapshot.keys)).toDF(*target.keys),
        )
        return True


def build_derived_jobs(
    catalog: DataFrame,
    queries: Mapping[str, str],
    targets: Mapping[str, Table],
    warehouse: Warehouse,
    batch: Batch,
) -> list[dict]:
    """Run the derived jobs that have a query, excluding soft-deleted rows. Returns one report row per job."""
    depths = get_derived_job_depths(catalog)
    jobs = [
        SqlJob(name, depth, queries[name])
        for name, depth in depths.items()
        if depth and name in queries
    ]
    if jobs:
        target_dfs = {
            name: add_deleted_flag(target.read())
            for name, target in targets.items()
            if target.exists()
        }
        active_dfs = {
            name: df.filter("NOT is_deleted") for name, df in target_dfs.items()
        }
        build_derived_tables(jobs, active_dfs, warehouse, batch)
    outcomes = {DELETE_JOB: FLAGGED} | {job.name: BUILT for job in jobs}
    return [
        _build_report_row(
            name, depth, outcomes.get(name, NO_SQL if depth else NO_DEPTH)
        )
        for name, depth in depths.items()
    ]


def _build_report_row(
    job_name: str, depth: int | None, outcome: str, **counts: int
) -> dict:
    return (
        {"job_name": job_name, "depth": depth, "outcome": outcome}
        | dict.fromkeys(_COUNT_COLUMNS, 0)
        | counts
    )


def _write_report(
    lines: Sequence[dict], batch_id: int, warehouse: Warehouse
) -> DataFrame:
    report_table = warehouse.table("control", "run_reports")
    report_table.append_records(
        [row | {"batch_id": batch_id} for row in lines], RUN_REPORT
    )
    return report_table.read().filter(f"batch_id = {batch_id}").drop("batch_id")


def _get_target_tables(
    jobs: Sequence[LoadJob], warehouse: Warehouse
) -> dict[str, Table]:
    return {job.name: job_target(warehouse, job) for job in jobs if job.can_load}


def run_load(
    lines: DataFrame,
    catalog: DataFrame,
    queries: Mapping[str, str],
    flow: str,
    warehouse: Warehouse,
    ledger: RunLedger,
) -> DataFrame:
    """Load new files, apply soft deletes and build derived tables in one recorded batch. Returns the run report."""
    jobs = get_load_jobs(catalog)
    with ledger.batch(flow, LOAD, load_type=INCR) as batch:
        store_routes(lines, catalog, warehouse)
        report_rows = load_landed_jobs(lines, jobs, warehouse, batch)
        report_rows += build_derived_jobs(
            catalog, queries, _get_target_tables(jobs, warehouse), warehouse, batch
        )
        return _write_report(report_rows, batch.id, warehouse)


def load_run(
    spark: SparkSession,
    data_dir: str,
    *,
    flow: str = INCREMENTAL_FLOW,
    sql_dir: str = "",
    warehouse_dir: str | None = None,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Run the nightly file-only load: ingest each file once, apply soft deletes and run the ``sql_dir`` queries."""
    warehouse = Warehouse(spark, warehouse_dir)
    catalog = read_input(spark, data_dir, "job_catalog")
    lines = read_landed_lines(spark, data_dir)
    ledger = RunLedger(warehouse, as_of, data_dir)
    return run_load(
        lines, catalog, read_queries(spark, sql_dir), flow, warehouse, ledger
    )


def nightly_run(
    spark: SparkSession,
    data_dir: str,
    *,
    flow: str = INCREMENTAL_FLOW,
    sql_dir: str = "",
    database: Database | None = None,
    warehouse_dir: str | None = None,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Run a flow according to its settings and the catalog, and report on every active job, even if skipped.

    Declared source tables are extracted, loaded and reconciled against the source to detect deletes. All other
    tables are loaded from new landed files and reconciled against their key snapshots. Derived tables are built
    from ``sql_dir`` or the standard queries. These steps form one load batch, after which the watermark advances.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    catalog = read_input(spark, data_dir, "job_catalog")
    jobs = {job.name: job for job in get_load_jobs(catalog)}
    report_rows = []
    tables = [table for table in SOURCE_TABLES if jobs.pop(table.name, None)]
    extracted_targets = {
        table.name: get_target_table(warehouse, table, data_dir) for table in tables
    }
    for table in tables:
        if key_job := jobs.pop(table.keys_only().name, None):
            report_rows.append(_build_report_row(key_job.name, 0, KEYS_FROM_SOURCE))

    def run_post_load_steps(batch: Batch) -> None:
        for name, target in extracted_targets.items():
            totals_df = add_deleted_flag(target.read()).selectExpr(
                f"count_if(insert_batch_id = {batch.id}) AS inserted",
                f"count_if(load_batch_id = {batch.id} AND NOT insert_batch_id <=> {batch.id}) AS updated",
                "count(*) AS target_rows",
                "count_if(is_deleted) AS flagged",
            )
            report_rows.append(
                _build_report_row(name, 0, EXTRACTED, **totals_df.first().asDict())
            )
        lines = read_landed_lines(spark, data_dir)
        landed_jobs = list(jobs.values())
        store_routes(lines, catalog, warehouse)
        report_rows.extend(load_landed_jobs(lines, landed_jobs, warehouse, batch))
        queries = get_standard_queries(extracted_targets) | read_queries(spark, sql_dir)
        landed_targets = _get_target_tables(landed_jobs, warehouse)
        report_rows.extend(
            build_derived_jobs(
                catalog, queries, extracted_targets | landed_targets, warehouse, batch
            )
        )

    sources = read_sources(spark, data_dir, tables, database)
    chunk_sizes = get_job_chunk_sizes(catalog, list(extracted_targets))
    batch_id = run_flow(
        sources,
        flow,
        warehouse,
        data_dir,
        as_of,
        chunk_sizes=chunk_sizes,
        after_load=run_post_load_steps,
    )
    return _write_report(report_rows, batch_id, warehouse)


def reconcile_all_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    flow: str = KEY_FLOW,
    warehouse_dir: str | None = None,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """For every table that has a key job, load the current key snapshot and soft-delete the rows missing from it.

    New landed files are loaded first. Returns the targets' keys with their delete flags; no rows are removed.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    catalog = read_input(spark, data_dir, "job_catalog")
    unambiguous_jobs = {
        job.name: job for job in get_load_jobs(catalog) if not job.is_ambiguous
    }
    key_jobs = {
        job: replace(unambiguous_jobs[name + KEY_EXTRACT_SUFFIX], keys=job.keys)
        for name, job in unambiguous_jobs.items()
        if job.can_load and name + KEY_EXTRACT_SUFFIX in unambiguous_jobs
    }

    def reconcile_table(job: LoadJob, batch: Batch) -> DataFrame:
        has_snapshot = _reconcile(job, key_jobs[job], warehouse, batch)
        target = job_target(warehouse, job)
        target_key_names = dict(zip(dict.fromkeys(job.keys), target.keys, strict=True))
        key_text_expr = f"concat_ws('|', {identifier_list(target_key_names[key] for key in job.keys)})"
        lineage_cols = "source_file", "source_line_no"
        return target.read().selectExpr(
            literal(job.name),
            key_text_expr,
            *lineage_cols,
            literal(has_snapshot),
            "is_deleted",
        )

    with scratch_scope(), RunLedger(warehouse, as_of, data_dir).batch(
        flow, LOAD, load_type=FULL
    ) as batch:

        def load_snapshots() -> None:
            lines = raw_file_records(
                spark, data_dir, tables=[job.name for job in key_jobs.values()]
            )
            load_files(materialize(lines), list(key_jobs.values()), warehouse, batch)

        load_targets = partial(
            load_new_files,
            read_landed_lines(spark, data_dir),
            list(key_jobs),
            warehouse,
            batch,
        )
        run_concurrently(spark, [load_targets, load_snapshots])
        jobs_with_target = [
            job for job in key_jobs if job_target(warehouse, job).exists()
        ]
        results = run_concurrently(
            spark, [partial(reconcile_table, job, batch) for job in jobs_with_target]
        )
    return reduce(
        DataFrame.union, results, create_dataframe(spark, [], _RECONCILIATION_SCHEMA)
    )
