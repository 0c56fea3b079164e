"""Resume interrupted loads and backfill missed daily loads after an outage."""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.sql_text import literal, named, quoted
from quayside.operators.lookup import Lookup
from quayside.plans.defaults import INCREMENTAL_FLOW, RUN_TIME
from quayside.plans.erp.commits import (
    FILE_KEY,
    get_committed_files_table,
    filter_lines_by_files,
    get_pending_files,
)
from quayside.plans.erp.landing import (
    add_load_order,
    get_landed_files,
    filter_lines_by_table,
    parse_lines,
    read_landed_lines,
    get_valid_rows,
)
from quayside.plans.erp.load import commit_parsed, get_target_table
from quayside.plans.runs.ledger import RunLedger
from quayside.schemas.columns import parse_schema
from quayside.schemas.control import LOAD
from quayside.schemas.erp import AGING_LINES, SourceTable
from quayside.sources.keyed_tables import KeyRangeTable
from quayside.sources.scratch import materialize, scratch_scope
from quayside.sources.small import create_dataframe
from quayside.sources.table import Table
from quayside.sources.warehouse import Warehouse

FILE_LOAD_STATS = parse_schema(
    "file_name string, load_order bigint, run_no int, valid_lines bigint, rows_in_target bigint"
)
DAILY_LOAD_STATS = parse_schema(
    "load_day date, inserted bigint, updated bigint, stale bigint, target_rows bigint"
)


class FileLimitReachedError(RuntimeError):
    """Raised when a load reaches its file limit with files still pending. Rerun the load to resume."""


@scratch_scope()
def load_pending_files(
    lines: DataFrame,
    table: SourceTable,
    warehouse: Warehouse,
    flow: str,
    ledger: RunLedger,
    files_per_commit: int = 10_000,
    max_files: int | None = None,
) -> None:
    """Merge the table's uncommitted files in load order, ``files_per_commit`` at a time.

    All state needed to resume is in the warehouse: the committed files and the ledger's unfinished
    batch, which the run continues. With ``max_files``, the run stops after that many files and raises
    ``FileLimitReachedError`` if more are pending.
    """
    batch_kwargs = {
        "flow": flow,
        "batch_name": LOAD,
        "job_type": "RESUMABLE_LOAD",
        "job_target": table.name,
    }
    unfinished = ledger.unfinished_batch(**batch_kwargs)
    resume_kwargs = (
        {"batch_id": unfinished.batch_id, "start_date": unfinished.start_date}
        if unfinished
        else {}
    )
    run_no = unfinished.runs + 1 if unfinished else 1

    with ledger.batch(**batch_kwargs, **resume_kwargs):
        files = materialize(
            get_pending_files(
                filter_lines_by_table(lines, table.name),
                get_committed_files_table(warehouse, table.name),
            )
        )
        pending_count = files.count()
        pending_files = add_load_order(files, pending_count)
        file_limit = (
            pending_count if max_files is None else min(max_files, pending_count)
        )
        for offset in range(0, file_limit, files_per_commit):
            files_to_commit = pending_files.filter(
                f"load_order > {offset} AND load_order <= {min(offset + files_per_commit, file_limit)}"
            )
            with scratch_scope():
                # Use the file's modification time for all its lines, so that ties between files follow the load order.
                file_times = Lookup(files_to_commit.select(*FILE_KEY), ["file_name"])
                timestamped_lines = file_times.join(
                    lines.drop("modified_at"), "inner", spread_by=["line_no"]
                )
                parsed = materialize(parse_lines(timestamped_lines, table))
                commit_parsed(
                    parsed, table, get_target_table(warehouse, table), warehouse, run_no
                )
        if file_limit < pending_count:
            raise FileLimitReachedError(
                f"{pending_count - file_limit} files of {table.name} are still to be loaded"
            )


def get_file_load_stats(warehouse: Warehouse, table: SourceTable) -> DataFrame:
    """Return each committed file with its load order and the number of current target rows sourced from it."""
    committed_table = get_committed_files_table(warehouse, table.name)
    if not committed_table.exists():
        return create_dataframe(warehouse.spark, [], FILE_LOAD_STATS)
    files = add_load_order(
        committed_table.read().select("*", *named(table_name=literal(table.name)))
    )
    row_counts_df = (
        get_target_table(warehouse, table)
        .read()
        .groupBy(*named(file_name="source_file"))
        .count()
    )
    stats_df = files.join(row_counts_df, "file_name", "left").select(
        "*", *named(rows_in_target="coalesce(count, 0)")
    )
    return stats_df.select(*FILE_LOAD_STATS)


def resume_stopped_load(
    spark: SparkSession,
    data_dir: str,
    *,
    flow: str = INCREMENTAL_FLOW,
    warehouse_dir: str | None = None,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Simulate a restart: stop the aging load after half of its files, resume it and return per-file stats."""
    warehouse = Warehouse(spark, warehouse_dir)
    lines = read_landed_lines(spark, data_dir)
    file_limit = (
        get_landed_files(filter_lines_by_table(lines, AGING_LINES.name)).count() // 2
    )
    with suppress(FileLimitReachedError):
        load_pending_files(
            lines,
            AGING_LINES,
            warehouse,
            flow,
            RunLedger(warehouse, as_of, data_dir),
            max_files=file_limit,
        )
    load_pending_files(lines, AGING_LINES, warehouse, flow, RunLedger(warehouse, as_of))
    return get_file_load_stats(warehouse, AGING_LINES)


def compute_daily_changes(
    incoming_df: DataFrame, existing_df: DataFrame, table: SourceTable
) -> DataFrame:
    """Count the keys that would be inserted, updated or stale if each ``load_day`` were merged in order.

    After each day, a key's stored version is the latest one seen so far. A running maximum per key
    therefore gives every day's counts without merging the wide rows once per day. Existing rows are
    counted as inserts with a null ``load_day``.
    """
    key = quoted(table.key)
    version = quoted(table.change_column)
    daily_versions_df = incoming_df.groupBy(table.key, "load_day").agg(
        *named(version=f"max({version})")
    )
    history_df = daily_versions_df.union(
        existing_df.selectExpr(key, "CAST(NULL AS DATE)", version)
    )
    preceding_window = f"(PARTITION BY {key} ORDER BY load_day NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_previous_df = history_df.select(
        "*",
        *named(
            is_new=f"count(*) OVER {preceding_window} = 0",
            held=f"max(version) OVER {preceding_window}",
        ),
    )
    is_stale = "held IS NOT NULL AND (version IS NULL OR held > version)"
    return with_previous_df.groupBy("load_day").agg(
        *named(
            inserted="count_if(is_new)",
            updated=f"count_if(NOT is_new AND NOT ({is_stale}))",
            stale=f"count_if({is_stale})",
        )
    )


@scratch_scope()
def catch_up(
    lines: DataFrame,
    table: SourceTable,
    target: KeyRangeTable,
    warehouse: Warehouse,
    days_per_commit: int = 31,
) -> None:
    """Merge uncommitted files into the target, oldest landing day first, and record each day's change counts.

    A day's stats can only be computed before its merge, so they are saved first, in the same write as its file
    names. After an interruption, those files are merged again without being counted twice. If a file lands on a
    day that was already processed, its changes are added to that day's stats.
    """
    progress_table = _get_catch_up_progress_table(warehouse, table)
    committed_table = get_committed_files_table(warehouse, table.name)
    pending_files = materialize(
        get_pending_files(filter_lines_by_table(lines, table.name), committed_table)
    )

    def parse_files(files: DataFrame) -> DataFrame:
        return materialize(
            parse_lines(
                filter_lines_by_files(lines, Lookup(files, ["file_name"])), table
            )
        )

    if progress_table.exists():
        interrupted_files, pending_files = (
            pending_files.join(progress_table.read(), FILE_KEY, how)
            for how in ("left_semi", "left_anti")
        )
        if not interrupted_files.isEmpty():
            commit_parsed(parse_files(interrupted_files), table, target, warehouse)

    # Safe to collect: there is only one row per calendar day.
    days = sorted(
        day
        for (day,) in pending_files.selectExpr("CAST(modified_at AS DATE)")
        .distinct()
        .collect()
    )
    for day_batch in batched(days, days_per_commit):
        files = pending_files.filter(
            f"CAST(modified_at AS DATE) BETWEEN {literal(day_batch[0])} AND {literal(day_batch[-1])}"
        )
        parsed = parse_files(files)
        incoming_df = get_valid_rows(parsed, table).select(
            "*", *named(load_day="CAST(source_modified_at AS DATE)")
        )
        changes_df = compute_daily_changes(
            incoming_df,
            target.read() if target.exists() else incoming_df.filter("false"),
            table,
        )
        stats_df = changes_df.select(
            "*",
            *named(target_rows="sum(inserted) OVER (ORDER BY load_day NULLS FIRST)"),
        )
        progress_table.append(
            stats_df.filter("load_day IS NOT NULL").unionByName(
                files.select(*FILE_KEY), allowMissingColumns=True
            )
        )
        commit_parsed(parsed, table, target, warehouse)


def get_daily_load_stats(warehouse: Warehouse, table: SourceTable) -> DataFrame:
    """Return the change counts and resulting target row count for each landing day applied by ``catch_up``."""
    progress_table = _get_catch_up_progress_table(warehouse, table)
    if not progress_table.exists():
        return create_dataframe(warehouse.spark, [], DAILY_LOAD_STATS)
    sum_exprs = {name: f"sum({name})" for name in ("inserted", "updated", "stale")}
    grouped_by_day = (
        progress_table.read().filter("load_day IS NOT NULL").groupBy("load_day")
    )
    return grouped_by_day.agg(*named(**sum_exprs, target_rows="max(target_rows)"))


def _get_catch_up_progress_table(warehouse: Warehouse, table: SourceTable) -> Table:
    """Return the progress table, which holds two kinds of rows: daily stats and the files counted in them."""
    return warehouse.table("control", f"{table.name}_catch_up")


def catch_up_daily_loads(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill the daily aging extracts that accumulated during an outage and return per-day stats."""
    warehouse = Warehouse(spark, warehouse_dir)
    catch_up(
        read_landed_lines(spark, data_dir),
        AGING_LINES,
        get_target_table(warehouse, AGING_LINES, data_dir),
        warehouse,
    )
    return get_daily_load_stats(warehouse, AGING_LINES)
