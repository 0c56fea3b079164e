"""Derive the current state of batches and jobs from the append-only ledger.

Every event is a full snapshot of a run after a change, so a run's current state is its event with the highest
``event_seq``. Duplicate and late-arriving events do not affect the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.sql_text import named
from quayside.functions.times import duration_seconds
from quayside.operators.intervals import find_interval_gaps
from quayside.operators.latest import keep_latest
from quayside.schemas.control import COMPLETED, EXTRACT, FAILED, RUNNING
from quayside.sources.warehouse import read_current_table

BATCH_KEY = ("flow", "batch_name", "batch_id")
RUN_KEY = (*BATCH_KEY, "job_id")

IS_BATCH_EVENT = "job_id IS NULL AND batch_id IS NOT NULL"
IS_COMPLETED = f"status = '{COMPLETED}'"
IS_OPEN = f"status IN ('{RUNNING}', '{FAILED}')"

_LAST_STATE = "max_by(struct(status, start_date, end_date), event_seq)"

# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def get_batch_states(events_df: DataFrame) -> DataFrame:
    """Return the latest event for each batch."""
    return keep_latest(events_df.filter(IS_BATCH_EVENT), BATCH_KEY, ["event_seq"])


def get_extract_batch_states(events_df: DataFrame) -> DataFrame:
    """Return the latest event for each extract batch."""
    return get_batch_states(events_df.filter(f"batch_name = '{EXTRACT}'"))


def get_latest_batches(batches_df: DataFrame) -> DataFrame:
    """Return the latest started, latest open and latest completed (by window end) batch per flow and batch name."""
    sort_key = "struct(start_date, batch_id)"
    completed_filter = (
        f"FILTER (WHERE {IS_COMPLETED} AND src_extr_end_date IS NOT NULL)"
    )
    return batches_df.groupBy("flow", "batch_name").agg(
        *named(
            recent_batch_id=f"max_by(batch_id, {sort_key})",
            recent_status=f"max_by(status, {sort_key})",
            open_batch_id=f"max_by(batch_id, {sort_key}) FILTER (WHERE {IS_OPEN})",
            completed_batch_id=f"max_by(batch_id, struct(src_extr_end_date, batch_id)) {completed_filter}",
            completed_window_end=f"max(src_extr_end_date) {completed_filter}",
        )
    )


def latest_batches(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Find each flow's most recent batch, its latest open batch and its latest completed window end."""
    return get_latest_batches(
        get_batch_states(
            read_current_table(spark, data_dir, "run_ledger", warehouse_dir)
        )
    )


def current_run_status(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the current state and failure count of every batch and job in the ledger."""
    runs_df = (
        read_current_table(spark, data_dir, "run_ledger", warehouse_dir)
        .select(*RUN_KEY, "event_seq", "status", "start_date", "end_date")
        .distinct()
        .groupBy(*RUN_KEY)
        .agg(
            *named(
                state=_LAST_STATE,
                last_event_seq="max(event_seq)",
                events="count(*)",
                failures=f"count_if(status = '{FAILED}')",
            )
        )
    )
    return runs_df.select(*RUN_KEY, "state.*", "last_event_seq", "events", "failures")


def daily_run_report(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Report completed, failed and rerun batch counts and batch durations per flow and day."""
    batches_df = (
        read_current_table(spark, data_dir, "run_ledger", warehouse_dir)
        .filter(IS_BATCH_EVENT)
        .groupBy(*BATCH_KEY)
        .agg(
            *named(
                state=_LAST_STATE,
                first_failure=f"min(event_seq) FILTER (WHERE status = '{FAILED}')",
                last_start=f"max(event_seq) FILTER (WHERE status = '{RUNNING}')",
            )
        )
        .select("*", "state.*")
    )
    duration_expr = (
        f"IF({IS_COMPLETED}, {duration_seconds('start_date', 'end_date')}, NULL)"
    )
    return batches_df.groupBy(
        "flow", "batch_name", *named(run_day="CAST(start_date AS DATE)")
    ).agg(
        *named(
            batches="count(*)",
            completed=f"count_if({IS_COMPLETED})",
            failed=f"count_if(status = '{FAILED}')",
            running=f"count_if(status = '{RUNNING}')",
            reruns="count_if(last_start > first_failure)",
            mean_seconds=f"avg({duration_expr})",
            max_seconds=f"max({duration_expr})",
        )
    )


def window_gaps(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Find gaps between completed extract windows, where changed rows may have been missed."""
    completed_df = get_extract_batch_states(
        read_current_table(spark, data_dir, "run_ledger", warehouse_dir)
    ).filter(IS_COMPLETED)
    return find_interval_gaps(
        completed_df, ["flow"], "src_extr_start_date", "src_extr_end_date"
    )


def approx_run_durations(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the median and 95th percentile job duration per flow, batch name and job target."""
    job_events_df = read_current_table(
        spark, data_dir, "run_ledger", warehouse_dir
    ).filter("job_id IS NOT NULL")
    completed_df = keep_latest(job_events_df, ["job_id"], ["event_seq"]).filter(
        f"{IS_COMPLETED} AND end_date >= start_date"
    )
    duration_expr = duration_seconds("start_date", "end_date")
    return (
        completed_df.groupBy("flow", "batch_name", "job_target")
        .agg(
            *named(
                jobs="count(*)",
                cuts=f"percentile_approx({duration_expr}, array(0.5, 0.95), {_PERCENTILE_ACCURACY})",
            )
        )
        .select(
            "flow",
            "batch_name",
            "job_target",
            "jobs",
            *named(p50_seconds="cuts[0]", p95_seconds="cuts[1]"),
        )
    )
