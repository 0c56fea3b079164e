"""Manage watermarks: the configured start time of each incremental flow's next extract.

The watermark is set a few days before the end of the last extract window, so that consecutive windows overlap
and pick up late-arriving rows. The merge deduplicates rows that are read twice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.sql_text import literal, named, quoted
from quayside.functions.times import format_time, truncate_to_day, subtract_days
from quayside.operators.lookup import Lookup
from quayside.plans.defaults import RUN_TIME
from quayside.plans.runs.settings import (
    WATERMARK,
    ChangeWindow,
    start_of_day,
    parse_settings,
)
from quayside.plans.runs.status import (
    get_batch_states,
    get_extract_batch_states,
    get_latest_batches,
)
from quayside.schemas.control import COMPLETED, EXTRACT, LOAD, LOADED_WINDOWS
from quayside.schemas.erp import ACCOUNTS, SourceTable
from quayside.sources.inputs import read_input
from quayside.sources.scratch import materialize
from quayside.sources.small import read_configuration
from quayside.sources.table import Table
from quayside.sources.warehouse import Warehouse, read_current_table

LOOKBACK_DAYS = 3

_IS_INCREMENTAL_FLOW = "endswith(flow, '_INCR')"
_WINDOW_DATE_LAYOUT = "MM-dd-yyyy"


def compute_watermark_updates(
    parameters_df: DataFrame, events_df: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return ``old_value``, ``new_value`` and an ``advanced`` flag for each flow with a watermark.

    Only incremental flows whose latest load completed advance; a failed or running load keeps the old value.
    """
    progress_df = (
        get_latest_batches(get_batch_states(events_df.filter(_IS_INCREMENTAL_FLOW)))
        .groupBy("flow")
        .agg(
            *named(
                extracted_to=f"max(completed_window_end) FILTER (WHERE batch_name = '{EXTRACT}')",
                is_loaded=f"bool_or(batch_name = '{LOAD}' AND recent_status = '{COMPLETED}')",
            )
        )
        .filter("is_loaded AND extracted_to IS NOT NULL")
    )
    watermarks_df = (
        parameters_df.filter(f"parameter_name = '{WATERMARK}'")
        .groupBy("flow")
        .agg(*named(old_value="max(value)"))
    )
    new_value = f"coalesce({format_time(subtract_days('extracted_to', lookback_days))}, old_value)"
    return watermarks_df.join(progress_df, "flow", "left").select(
        "flow",
        "old_value",
        *named(new_value=new_value, advanced="extracted_to IS NOT NULL"),
    )


def write_watermarks(table: Table, updates_df: DataFrame) -> None:
    """Write the advanced watermarks from ``compute_watermark_updates``, leaving other parameters unchanged."""
    advanced_df = updates_df.filter("advanced").selectExpr(
        "flow", f"'{WATERMARK}' AS parameter_name", "new_value"
    )
    columns = "flow", "parameter_name", "coalesce(new_value, value) AS value"
    _update(
        table,
        lambda df: df.join(advanced_df, ["flow", "parameter_name"], "left").selectExpr(
            *columns
        ),
    )


def set_watermark(
    table: Table, flow: str, extracted_to: datetime, lookback_days: int = LOOKBACK_DAYS
) -> None:
    """Update one flow's watermark after a run that has loaded everything up to ``extracted_to``."""
    new_value = (extracted_to - timedelta(days=lookback_days)).isoformat(" ", "seconds")
    is_watermark = f"flow = {literal(flow)} AND parameter_name = '{WATERMARK}'"
    _update(
        table,
        lambda df: df.withColumn(
            "value", F.expr(f"IF({is_watermark}, {literal(new_value)}, value)")
        ),
    )


def _update(table: Table, transform: Callable[[DataFrame], DataFrame]) -> None:
    with table.lock:
        table.overwrite(transform(table.read()))


def get_table_windows(
    warehouse: Warehouse, flow: str, window: ChangeWindow, table_names: Sequence[str]
) -> dict[str, ChangeWindow]:
    """Return the flow's window for each table, extended to backfill tables that earlier runs skipped.

    A flow has one watermark, but a run may load only some of its tables. Each table therefore starts no later than
    its last loaded window end minus the lookback. A table that was never loaded starts from the flow's first window.
    """
    history_table, starts = warehouse.table("control", "loaded_windows"), dict.fromkeys(
        table_names, window.start
    )
    if window.start and history_table.exists():
        history_by_table = (
            history_table.read().filter(f"flow = {literal(flow)}").groupBy("table_name")
        )
        loaded_ranges = read_configuration(
            history_by_table.agg(
                *named(since="min(window_start)", until="max(window_end)")
            ),
            "tables",
        )
        resume_points = {
            row.table_name: row.until - timedelta(days=LOOKBACK_DAYS)
            for row in loaded_ranges
        }
        earliest_start = min((row.since for row in loaded_ranges), default=window.start)
        starts = {
            name: min(window.start, resume_points.get(name, earliest_start))
            for name in table_names
        }
    return {name: ChangeWindow(start, window.end) for name, start in starts.items()}


def record_loaded_windows(
    warehouse: Warehouse, flow: str, windows: Mapping[str, ChangeWindow]
) -> None:
    """Append each table's loaded window to the ``loaded_windows`` control table."""
    records = (
        {
            "flow": flow,
            "table_name": name,
            "window_start": window.start,
            "window_end": window.end,
        }
        for name, window in windows.items()
    )
    warehouse.table("control", "loaded_windows").append_records(records, LOADED_WINDOWS)


def advance_watermark(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Advance the watermark of every incremental flow whose latest load succeeded, and return the updates."""
    table = Warehouse(spark, warehouse_dir).working_copy("batch_parameters", data_dir)
    updates_df = materialize(
        compute_watermark_updates(
            table.read(),
            read_current_table(spark, data_dir, "run_ledger", warehouse_dir),
        )
    )
    write_watermarks(table, updates_df)
    return updates_df


def get_next_window_starts(
    parameters_df: DataFrame, events_df: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return each incremental flow's next window start, truncated to midnight, or null if it is unknown."""
    completed_df = get_latest_batches(get_extract_batch_states(events_df)).select(
        "flow", "completed_window_end"
    )
    start_expr = truncate_to_day(
        f"coalesce({subtract_days('completed_window_end', lookback_days)}, src_extract_start_date)"
    )
    flows_df = parse_settings(parameters_df.filter(_IS_INCREMENTAL_FLOW))
    return flows_df.join(completed_df, "flow", "left").select(
        "flow", *named(start=start_expr)
    )


def join_flow_windows(
    source_df: DataFrame, table: SourceTable, starts_df: DataFrame, end: datetime
) -> DataFrame:
    """Join each flow to the rows that changed between its ``start`` and ``end``, in a single table scan.

    Each window is exploded into the months it overlaps, which turns the range join into an equi-join.
    """

    def month_index(timestamp_expr: str) -> str:
        return f"year({timestamp_expr}) * 12 + month({timestamp_expr})"

    change_col = quoted(table.change_column)
    end_literal = literal(end)
    months_expr = (
        f"explode(sequence({month_index('start')}, {month_index(end_literal)}))"
    )
    window_lookup = Lookup(
        starts_df.filter(f"start <= {end_literal}").select(
            "*", *named(_month=months_expr)
        ),
        ["_month"],
    )
    earliest_start = window_lookup.rows.selectExpr("min(start)").scalar()
    changed_df = source_df.filter(f"{change_col} <= {end_literal}").filter(
        F.col(change_col) >= earliest_start
    )
    joined_df = window_lookup.join(
        changed_df.select("*", *named(_month=month_index(change_col))),
        "inner",
        spread_by=[table.key],
    )
    return joined_df.filter(f"{change_col} >= start").drop("_month")


def lookback_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Select the general ledger accounts in each incremental flow's next window, including the lookback overlap."""
    parameters_df = read_current_table(
        spark, data_dir, "batch_parameters", warehouse_dir
    )
    starts_df = get_next_window_starts(
        parameters_df, read_current_table(spark, data_dir, "run_ledger", warehouse_dir)
    )
    end = start_of_day(as_of)
    return join_flow_windows(
        read_input(spark, data_dir, "gl_code_combinations"), ACCOUNTS, starts_df, end
    ).select(
        "flow",
        ACCOUNTS.key,
        ACCOUNTS.change_column,
        *named(
            window_start=format_time("start", _WINDOW_DATE_LAYOUT),
            window_end=format_time(literal(end), _WINDOW_DATE_LAYOUT),
        ),
    )
