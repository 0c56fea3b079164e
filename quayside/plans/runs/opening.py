"""Open the next batches and jobs for all flows at once."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.sql_text import literal, literal_list, named
from quayside.functions.times import subtract_days
from quayside.plans.defaults import RUN_TIME
from quayside.plans.runs.ledger import RunLedger
from quayside.plans.runs.settings import parse_settings
from quayside.plans.runs.status import (
    IS_COMPLETED,
    get_extract_batch_states,
    get_latest_batches,
)
from quayside.schemas.control import EXTRACT, INCR, LOAD, RUNNING
from quayside.sources.warehouse import Warehouse, read_current_table

# Ledger (source, target) pairs for the two extract jobs: running the report and downloading its file.
EXTRACT_JOBS = (("BIP_ON_DEMAND", "UCM"), ("UCM_EXTRACT", "VM"))
EXTRACT_JOB_TYPE = "BASH_SCRIPTS"

_BATCH_COLUMNS = (
    "flow",
    "batch_name",
    "batch_id",
    "status",
    "start_date",
    "load_type",
    "src_extr_start_date",
    "src_extr_end_date",
    "prune_days",
    "source_app_id",
)


def _running_status_exprs(ledger: RunLedger, batch_name: str) -> dict[str, str]:
    return {
        "batch_name": literal(batch_name),
        "status": literal(RUNNING),
        "start_date": literal(ledger.as_of),
    }


def start_extracts(ledger: RunLedger, parameters_df: DataFrame) -> DataFrame:
    """Record a RUNNING extract batch for every configured flow.

    An incremental window starts ``prune_days`` before the end of the last completed window. Full loads and
    flows with no completed window start at the configured date. Every window ends one day after the run time.
    """
    completed_df = get_latest_batches(get_extract_batch_states(ledger.events())).select(
        "flow", "completed_window_end"
    )
    incremental_start = f"IF(load_type = '{INCR}', {subtract_days('completed_window_end', 'prune_days')}, NULL)"
    batch_cols = named(
        **_running_status_exprs(ledger, EXTRACT),
        src_extr_start_date=f"coalesce({incremental_start}, src_extract_start_date)",
        src_extr_end_date=literal(ledger.as_of + timedelta(days=1)),
    )
    flows_df = parse_settings(parameters_df).join(completed_df, "flow", "left")
    return ledger.append(flows_df.select("*", *batch_cols), new_id="batch_id")


def start_loads(ledger: RunLedger, parameters_df: DataFrame) -> DataFrame:
    """Record a RUNNING load batch for every flow that has an extract, reusing the latest extract's batch id.

    The window runs from the latest extract's window start to the latest completed extract's window end.
    """
    extracts_df = (
        get_extract_batch_states(ledger.events())
        .groupBy("flow")
        .agg(
            *named(
                batch_id="max(batch_id)",
                src_extr_start_date="max_by(src_extr_start_date, batch_id)",
                src_extr_end_date=f"max_by(src_extr_end_date, batch_id) FILTER (WHERE {IS_COMPLETED})",
            )
        )
    )
    flows_df = extracts_df.join(parse_settings(parameters_df), "flow", "left").fillna(
        {"load_type": INCR}
    )
    return ledger.append(
        flows_df.select("*", *named(**_running_status_exprs(ledger, LOAD)))
    )


def start_extract_jobs(ledger: RunLedger) -> DataFrame:
    """Record the report and download jobs of every flow as RUNNING, under its latest open extract if any."""
    events_df = ledger.events()
    open_batches_df = get_latest_batches(
        get_extract_batch_states(events_df)
    ).selectExpr("flow", "open_batch_id AS batch_id")
    job_structs = ", ".join(f"struct({literal_list(job)})" for job in EXTRACT_JOBS)
    flows_df = events_df.select("flow").distinct().join(open_batches_df, "flow", "left")
    jobs_df = flows_df.selectExpr(
        "*", f"inline(array({job_structs})) AS (job_source, job_target)"
    )
    job_cols = named(
        **_running_status_exprs(ledger, EXTRACT), job_type=literal(EXTRACT_JOB_TYPE)
    )
    return ledger.append(jobs_df.select("*", *job_cols), new_id="job_id")


def open_extract_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Open a new extract batch for every flow, recording its load type and change window."""
    ledger = RunLedger(Warehouse(spark, warehouse_dir), as_of, data_dir)
    parameters_df = read_current_table(
        spark, data_dir, "batch_parameters", warehouse_dir
    )
    return start_extracts(ledger, parameters_df).select(*_BATCH_COLUMNS)


def open_load_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Open a load batch for every flow, using its latest extract's batch id and window."""
    ledger = RunLedger(Warehouse(spark, warehouse_dir), as_of, data_dir)
    parameters_df = read_current_table(
        spark, data_dir, "batch_parameters", warehouse_dir
    )
    return start_loads(ledger, parameters_df).select(*_BATCH_COLUMNS)


def open_jobs(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Open the report and download jobs of every flow under its latest open extract batch."""
    return start_extract_jobs(
        RunLedger(Warehouse(spark, warehouse_dir), as_of, data_dir)
    ).select(
        "flow",
        "job_source",
        "job_target",
        "job_id",
        "batch_id",
        "job_type",
        "status",
        "start_date",
        "end_date",
    )
