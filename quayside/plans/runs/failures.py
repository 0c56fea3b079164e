"""Failure handling: write an error record for a failed task and mark the runs it interrupted as FAILED."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.log_text import error_blocks, error_summary
from quayside.functions.sql_text import literal, named
from quayside.operators.latest import keep_latest
from quayside.operators.lookup import Lookup
from quayside.plans.defaults import RUN_TIME
from quayside.plans.runs.ledger import RunLedger
from quayside.plans.runs.logs import HAS_FAILED, LOG_ORDER
from quayside.plans.runs.status import RUN_KEY
from quayside.schemas.control import FAILED, LOAD, RUNNING
from quayside.sources.inputs import read_input
from quayside.sources.scratch import materialize, scratch_scope
from quayside.sources.warehouse import Warehouse

_FLOW_BATCH_KEY = ["flow", "batch_name"]


def get_latest_failures(attempts: DataFrame) -> DataFrame:
    """Return the latest ``failed_attempt`` id and its ``failed_task`` for each flow and batch name."""
    failed = attempts.filter(HAS_FAILED).groupBy(*_FLOW_BATCH_KEY)
    return failed.agg(
        *named(
            failed_attempt="max(attempt_id)", failed_task="max_by(task_id, attempt_id)"
        )
    )


@scratch_scope()
def handle_failures(attempts: DataFrame, ledger: RunLedger) -> DataFrame:
    """Record each flow's latest failure, unless already recorded, and return the new error rows.

    Each row has a summary of the task's latest log, and the batch and job that were running. Those are
    set to FAILED in the ledger. A failure outside any running job is recorded as a new failed job. Events are
    derived solely from the stored error rows, so the next run recovers from a crash between the two writes.
    """
    latest = get_latest_failures(attempts)
    errors = ledger.errors
    if errors.exists():
        latest = latest.join(
            errors.read().selectExpr("attempt_id AS failed_attempt"),
            "failed_attempt",
            "left_anti",
        )
    failures = Lookup(latest, _FLOW_BATCH_KEY)
    running = materialize(
        keep_latest(ledger.events(), RUN_KEY, ["event_seq"]).filter(
            f"status = '{RUNNING}'"
        )
    )

    enriched = failures.rows.join(
        _summarize_error_logs(attempts, failures), _FLOW_BATCH_KEY, "left"
    ).join(_find_interrupted_runs(running, failures), _FLOW_BATCH_KEY, "left")
    new_errors = ledger.with_new_ids(
        enriched, ["job_id"], order_by=["running_job_id", *_FLOW_BATCH_KEY]
    ).selectExpr(
        *_FLOW_BATCH_KEY,
        "failed_attempt AS attempt_id",
        "failed_task AS task_id",
        "error_summary",
        "batch_id",
        "running_job_id",
        "coalesce(running_job_id, job_id) AS job_id",
        f"{ledger.last_id('event_seq')}L AS last_event_seq",
    )
    recorded = errors.append(new_errors)
    ledger.append(
        _build_missing_failure_events(
            errors.read().filter("attempt_id IS NOT NULL"), running, ledger
        )
    )
    return recorded.drop("last_event_seq")


def _summarize_error_logs(attempts: DataFrame, failures: Lookup) -> DataFrame:
    logs = failures.join(
        attempts.filter("content IS NOT NULL"), "inner", spread_by=["attempt_id"]
    )
    latest_logs = keep_latest(
        logs.filter("task_id = failed_task"), _FLOW_BATCH_KEY, LOG_ORDER
    )
    return latest_logs.select(
        *_FLOW_BATCH_KEY, *named(error_summary=error_summary(error_blocks("content")))
    )


def _find_interrupted_runs(running: DataFrame, failures: Lookup) -> DataFrame:
    """Return the highest running batch and job ids per failure. In a load, the job must match the failed task."""
    max_ids = named(
        batch_id="max(batch_id) FILTER (WHERE job_id IS NULL)",
        running_job_id=f"max(job_id) FILTER (WHERE batch_name != '{LOAD}' OR job_target = failed_task)",
    )
    return (
        failures.join(running, "inner", spread_by=["event_seq"])
        .groupBy(*_FLOW_BATCH_KEY)
        .agg(*max_ids)
    )


def _build_missing_failure_events(
    errors: DataFrame, running: DataFrame, ledger: RunLedger
) -> DataFrame:
    """Build FAILED events for runs that an error row references and that have had no event since it was written."""
    unpivot_ids = "stack(2, true, batch_id, false, job_id) AS (is_batch, id)"
    error_runs = errors.selectExpr(*_FLOW_BATCH_KEY, "last_event_seq", unpivot_ids)
    cutoffs = error_runs.groupBy(*_FLOW_BATCH_KEY, "is_batch", "id").agg(
        *named(blamed_at="max(last_event_seq)")
    )
    keyed = running.select(
        "*", *named(is_batch="job_id IS NULL", id="coalesce(job_id, batch_id)")
    )
    interrupted = (
        keyed.join(cutoffs, [*_FLOW_BATCH_KEY, "is_batch", "id"])
        .filter("event_seq <= blamed_at")
        .drop("event_time")
    )

    now = literal(ledger.now())
    new_jobs = (
        errors.filter("running_job_id IS NULL")
        .join(ledger.events().select("job_id").distinct(), "job_id", "left_anti")
        .select(
            *_FLOW_BATCH_KEY,
            "batch_id",
            "job_id",
            *named(job_target="task_id", start_date=now),
        )
    )
    failure_columns = {"status": F.lit(FAILED), "end_date": F.expr(now)}
    return interrupted.unionByName(new_jobs, allowMissingColumns=True).withColumns(
        failure_columns
    )


def failure_log(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Find each flow's latest failed task, summarize its log, and mark its batch and job as FAILED."""
    ledger = RunLedger(Warehouse(spark, warehouse_dir), as_of, data_dir)
    return handle_failures(read_input(spark, data_dir, "task_logs"), ledger)
