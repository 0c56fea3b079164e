"""Daily head count per department, computed from effective-dated worker assignments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.sql_text import literal, named
from quayside.operators.latest import keep_latest
from quayside.operators.ordered import preceding_max, with_window_columns
from quayside.plans.defaults import INCREMENTAL_FLOW, RUN_TIME
from quayside.plans.erp.facts import DateRange, overwrite_date_range, get_refresh_range
from quayside.schemas.control import FULL, INCR
from quayside.sources.inputs import read_input
from quayside.sources.scratch import materialize, scratch_scope
from quayside.sources.warehouse import Warehouse, read_current_table

UNKNOWN_DEPARTMENT = "UNKNOWN"


def get_assignment_intervals(postings: DataFrame) -> DataFrame:
    """Convert the latest version of each assignment record to a half-open interval ``[first_day, gone_on)``.

    Each interval carries its ``worker_id`` and ``department``. Records with no worker or start date, or that end
    before they start, are dropped. Department names are trimmed and uppercased.
    """
    latest_postings = keep_latest(
        postings, ["posting_id", "sequence_no"], ["last_update_date", "load_row_id"]
    )
    intervals = latest_postings.select(
        "worker_id",
        "load_row_id",
        *named(
            department=f"coalesce(nullif(upper(trim(department)), ''), '{UNKNOWN_DEPARTMENT}')",
            first_day="start_date",
            gone_on="date_add(coalesce(end_date, DATE '9999-12-30'), 1)",
        ),
    )
    return intervals.filter("worker_id IS NOT NULL AND first_day < gone_on")


def count_daily_movements(intervals: DataFrame) -> DataFrame:
    """Count the workers who ``joined`` and ``departed`` per ``department`` and ``fact_date``.

    Overlapping or adjacent intervals for the same worker and department are merged, so concurrent or consecutive
    assignments are not double-counted. An interval that extends an earlier one cancels that interval's departure.
    """
    window_columns = {"held_until": preceding_max("gone_on")}
    windowed_df = with_window_columns(
        intervals,
        ["worker_id", "department"],
        ["first_day", "load_row_id"],
        window_columns,
    )
    movements_expr = """stack(3,
        IF(first_day <= held_until, NULL, first_day), 1, 0,
        IF(first_day <= held_until, held_until, NULL), 0, -1,
        gone_on, 0, 1
    ) AS (fact_date, joined, departed)"""
    movements = windowed_df.filter(
        "held_until IS NULL OR gone_on > held_until"
    ).selectExpr("department", movements_expr)
    per_day = movements.filter("fact_date IS NOT NULL").groupBy(
        "department", "fact_date"
    )
    return per_day.agg(*named(joined="sum(joined)", departed="sum(departed)"))


def compute_daily_head_count(movements: DataFrame, date_range: DateRange) -> DataFrame:
    """Return one row per department and date in the range, with that day's movements and running ``head_count``."""
    dates_expr = f"explode(sequence({literal(date_range.first or date_range.last)}, {literal(date_range.last)}))"
    date_spine = (
        movements.select("department")
        .distinct()
        .selectExpr("department", dates_expr, "0L", "0L")
    )
    per_day = movements.union(date_spine).groupBy("fact_date", "department")
    # Window partitions stay small: each department has at most one row per calendar day.
    head_count_expr = (
        "sum(joined - departed) OVER (PARTITION BY department ORDER BY fact_date)"
    )
    daily_totals = per_day.agg(*named(joined="sum(joined)", departed="sum(departed)"))
    head_counts = daily_totals.select("*", *named(head_count=head_count_expr))
    return head_counts.filter(date_range.holds("fact_date"))


def head_count_fact(
    spark: SparkSession,
    data_dir: str,
    *,
    mode: str = INCR,
    flow: str = INCREMENTAL_FLOW,
    warehouse_dir: str | None = None,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Refresh the daily head count from the latest extract's window start (INCR) or for three years (FULL).

    The first refresh is always FULL. Changes backdated to before an INCR range appear after the next FULL refresh.
    Returns the full fact table.
    """
    fact_table = Warehouse(spark, warehouse_dir).table("derived", "head_count")
    events = read_current_table(spark, data_dir, "run_ledger", warehouse_dir)
    date_range = get_refresh_range(
        mode if fact_table.exists() else FULL, events, flow, as_of
    )
    with scratch_scope():
        intervals = materialize(
            get_assignment_intervals(read_input(spark, data_dir, "hr_postings"))
        )
        return overwrite_date_range(
            fact_table,
            compute_daily_head_count(
                materialize(count_daily_movements(intervals)), date_range
            ),
            date_range,
        )
