"""Daily fact tables that are refreshed over a recent date range, leaving all other dates unchanged."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.sql_text import literal, named
from quayside.plans.defaults import INCREMENTAL_FLOW, RUN_TIME
from quayside.schemas.control import EXTRACT, FULL, INCR
from quayside.sources.inputs import read_input
from quayside.sources.table import Table
from quayside.sources.warehouse import Warehouse, read_current_table

FULL_REFRESH_YEARS = 3


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``. Empty if ``first`` is None."""

    first: date | None
    last: date

    def holds(self, date_expr: str) -> str:
        """Return a SQL predicate that checks whether the non-null ``date_expr`` is within the range."""
        return (
            f"{date_expr} >= {literal(self.first)} AND {date_expr} <= {literal(self.last)}"
            if self.first
            else "false"
        )


def get_refresh_range(
    mode: str, events: DataFrame, flow: str, as_of: datetime
) -> DateRange:
    """Return the date range to recompute, ending on the ``as_of`` date.

    FULL covers three years. Otherwise the range begins at the window start of the flow's latest extract.
    """
    today = as_of.date()
    if mode == FULL:
        day = 28 if (today.month, today.day) == (2, 29) else today.day
        return DateRange(
            today.replace(year=today.year - FULL_REFRESH_YEARS, day=day), today
        )
    extract_events = events.filter(
        f"flow = {literal(flow)} AND batch_name = '{EXTRACT}' AND job_id IS NULL"
    )
    start_date_expr = (
        "CAST(max_by(src_extr_start_date, struct(start_date, event_seq)) AS DATE)"
    )
    return DateRange(extract_events.selectExpr(start_date_expr).first()[0], today)


def overwrite_date_range(
    fact_table: Table, df: DataFrame, date_range: DateRange
) -> DataFrame:
    """Overwrite a date range of the fact table with the matching rows of ``df``, clearing dates that have none.

    ``df`` can be unfiltered, since the date predicate is pushed down to its source. Returns the full fact table,
    with ``refreshed`` marking the newly written rows.
    """
    in_range = date_range.holds("fact_date")
    fact_table.replace_where(in_range, df.filter(in_range))
    return fact_table.read().select("*", *named(refreshed=in_range))


def build_daily_aging_fact(aging_lines: DataFrame) -> DataFrame:
    """Count aging lines and distinct aging periods by creation date and type."""
    dated_lines = aging_lines.filter("creation_date IS NOT NULL")
    return dated_lines.groupBy(
        *named(fact_date="CAST(creation_date AS DATE)"), "type"
    ).agg(*named(line_count="count(*)", periods="count(DISTINCT aging_period_id)"))


def refresh_aging_fact(
    spark: SparkSession,
    data_dir: str,
    *,
    mode: str = INCR,
    flow: str = INCREMENTAL_FLOW,
    warehouse_dir: str | None = None,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Refresh the daily aging fact table over the date range for ``mode``, and return the full table."""
    date_range = get_refresh_range(
        mode,
        read_current_table(spark, data_dir, "run_ledger", warehouse_dir),
        flow,
        as_of,
    )
    fact_df = build_daily_aging_fact(
        read_input(spark, data_dir, "ap_aging_period_lines")
    )
    return overwrite_date_range(
        get_aging_fact_table(Warehouse(spark, warehouse_dir)), fact_df, date_range
    )


def get_aging_fact_table(warehouse: Warehouse) -> Table:
    """Return the table that stores the output of ``build_daily_aging_fact``."""
    return warehouse.table("derived", "daily_aging")
