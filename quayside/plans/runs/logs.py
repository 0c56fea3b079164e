"""Task log analysis. Each log is a single row, so searching its content requires no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.log_text import (
    error_blocks,
    error_summary,
    last_error_message,
    has_error,
    mask_numbers,
)
from quayside.functions.sql_text import named
from quayside.operators.latest import keep_latest
from quayside.sources.inputs import read_input

TASK_KEY = ("flow", "batch_name", "task_id")

# Order by execution date first, so a late retry of an old run does not count as the latest log.
LOG_ORDER = ("execution_date", "modified_at", "attempt_id")

HAS_FAILED = "state = 'failed'"


def newest_log_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest log file from each task's most recent run."""
    attempts = read_input(spark, data_dir, "task_logs").filter("log_path IS NOT NULL")
    return keep_latest(attempts, TASK_KEY, LOG_ORDER).select(
        *TASK_KEY, "attempt_id", "execution_date", "modified_at", "state", "log_path"
    )


def error_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every error line and the two lines after it from all task logs."""
    logs = read_input(spark, data_dir, "task_logs").filter(has_error("content"))
    return logs.selectExpr("attempt_id", f"inline({error_blocks('content')})").select(
        "attempt_id",
        "line_no",
        *named(
            line="lines[0]", next_line="get(lines, 1)", second_next_line="get(lines, 2)"
        ),
    )


def error_summary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each log's errors as the one-line summary that the error table stores."""
    logs = read_input(spark, data_dir, "task_logs").filter("content IS NOT NULL")
    return logs.select("attempt_id", *named(blocks=error_blocks("content"))).select(
        "attempt_id",
        *named(error_blocks="size(blocks)", error_summary=error_summary("blocks")),
    )


def recurring_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed attempts by final error message, grouping messages that differ only in their numbers."""
    failures = read_input(spark, data_dir, "task_logs").filter(
        f"{HAS_FAILED} AND {has_error('content')}"
    )
    signature = mask_numbers(last_error_message(error_blocks("content")))
    return (
        failures.select("flow", "execution_date", *named(signature=signature))
        .groupBy("signature")
        .agg(
            *named(
                attempts="count(*)",
                flows="count(DISTINCT flow)",
                first_run="min(execution_date)",
                last_run="max(execution_date)",
            )
        )
    )
