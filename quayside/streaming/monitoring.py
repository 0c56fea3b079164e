"""Live flow monitoring tables, built from streams of ledger events and task logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.log_text import error_line_count
from quayside.functions.sql_text import literal_list, named
from quayside.plans.runs.logs import HAS_FAILED
from quayside.plans.runs.status import BATCH_KEY, IS_BATCH_EVENT
from quayside.sources.keyed_tables import KEY_RANGE, MergeOnReadTable
from quayside.sources.table import Table
from quayside.sources.warehouse import Warehouse
from quayside.streaming.runner import start


def status_board(warehouse: Warehouse) -> Table:
    """Return the table maintained by ``start_status_board``."""
    return warehouse.table("live", "status_board")


def error_counts(warehouse: Warehouse) -> MergeOnReadTable:
    """Return the table maintained by ``start_error_counts``."""
    return MergeOnReadTable(
        warehouse.table("live", "error_counts"), ["flow", "run_day"], order=["attempts"]
    )


def start_status_board(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain batch counts per flow, batch name and status.

    Any past batch may be rerun, so its state can never expire and is stored in a table rather than in
    executor memory. Only the batch ID ranges that changed are rewritten and re-aggregated.
    """
    state_table = warehouse.keyed_table(
        "live", "batch_states", ["batch_id", "flow", "batch_name"]
    )
    subtotals_table = warehouse.table("live", "status_subtotals")
    board_table = status_board(warehouse)
    group_cols = "flow", "batch_name", "status"

    def update_board(batch_df: DataFrame, _: int) -> None:
        rewritten_df = state_table.merge_newest(batch_df, ["event_seq"])
        changed_ranges = [
            range_id
            for (range_id,) in rewritten_df.select(KEY_RANGE).distinct().collect()
        ]
        counts = named(
            batches="count(*)",
            oldest_start="min(start_date)",
            newest_batch_id="max(batch_id)",
        )
        subtotals_df = rewritten_df.groupBy(KEY_RANGE, *group_cols).agg(*counts)
        subtotals_table.replace_where(
            f"{KEY_RANGE} IN ({literal_list([None, *changed_ranges])})", subtotals_df
        )
        totals = named(
            batches="sum(batches)",
            oldest_start="min(oldest_start)",
            newest_batch_id="max(newest_batch_id)",
        )
        board_table.overwrite(subtotals_table.read().groupBy(*group_cols).agg(*totals))

    changes_df = events.filter(IS_BATCH_EVENT).select(
        *BATCH_KEY, "event_seq", "status", "start_date"
    )
    return start(
        changes_df.writeStream.foreachBatch(update_board),
        warehouse,
        "status_board",
        every,
    )


def start_error_counts(
    attempts: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain counts of attempts, failed attempts and error lines per flow and run day.

    Running totals are held in streaming state, one row per flow and day. Each micro-batch writes the updated
    totals rather than increments, so replays are idempotent.
    """
    table = error_counts(warehouse)
    totals_df = attempts.groupBy(
        "flow", *named(run_day="CAST(execution_date AS DATE)")
    ).agg(
        *named(
            attempts="count(*)",
            failed_attempts=f"count_if({HAS_FAILED})",
            error_lines=f"sum({error_line_count('content')})",
        )
    )
    writer = totals_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.add(batch_df)
    )
    return start(writer, warehouse, "error_counts", every, state_partitions=4)
