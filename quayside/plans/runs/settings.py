"""Settings for each flow (an extract-and-load pipeline) and the change window derived from them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.readable import read_text
from quayside.functions.sql_text import literal, named, quoted
from quayside.plans.defaults import BULK_ROWS
from quayside.schemas.columns import parse_schema
from quayside.schemas.control import FULL, INCR
from quayside.session import MAX_CONCURRENT_ACTIONS
from quayside.sources.warehouse import read_current_table

# Each setting is read from the parameter of the same name in upper case.
TYPED_SETTINGS = parse_schema("""
    src_extract_start_date timestamp_ntz, prune_days int, no_of_rows bigint, no_of_files int, source_app_id bigint
""")

WATERMARK = "SRC_EXTRACT_START_DATE"


def start_of_day(timestamp: datetime) -> datetime:
    """Truncate a timestamp to midnight."""
    return datetime.combine(timestamp.date(), time.min)


@dataclass(frozen=True)
class ChangeWindow:
    """An inclusive range of change timestamps. The window is empty if ``start`` is None."""

    start: datetime | None
    end: datetime

    @classmethod
    def of_days(cls, start: datetime | None, as_of: datetime) -> ChangeWindow:
        """Build an extract window from ``start`` to ``as_of``, both truncated to midnight."""
        return cls(start and start_of_day(start), start_of_day(as_of))

    def spanning(self, other_windows: Mapping[str, ChangeWindow]) -> ChangeWindow:
        """Return this window extended back to the earliest start among itself and ``other_windows``."""
        starts = [
            window.start for window in (self, *other_windows.values()) if window.start
        ]
        return ChangeWindow(min(starts, default=None), self.end)

    def holds(self, column: str) -> str:
        """Build a SQL predicate that checks whether a column is in the window. Literal bounds enable data skipping."""
        if self.start is None:
            return "false"
        return f"{quoted(column)} >= {literal(self.start)} AND {quoted(column)} <= {literal(self.end)}"


@dataclass(frozen=True)
class FlowSettings:
    """Typed settings for a single flow, matching one row of ``parse_settings``."""

    flow: str
    load_type: str = INCR
    src_extract_start_date: datetime | None = None
    prune_days: int | None = None
    no_of_rows: int | None = None
    no_of_files: int | None = None
    source_app_id: int | None = None

    @classmethod
    def read(cls, parameters_df: DataFrame, flow: str) -> FlowSettings:
        """Read a flow's settings, falling back to the defaults if it has none."""
        row = parse_settings(parameters_df.filter(f"flow = {literal(flow)}")).first()
        return cls(**row.asDict()) if row else cls(flow)

    @property
    def bulk_rows(self) -> int:
        """Changed-row threshold above which a table's extract is split into multiple files."""
        return self.no_of_rows if self.no_of_rows and self.no_of_rows > 0 else BULK_ROWS

    @property
    def tables_at_once(self) -> int:
        """Maximum number of source tables an extract may read concurrently."""
        return (
            self.no_of_files
            if self.no_of_files and self.no_of_files > 0
            else MAX_CONCURRENT_ACTIONS
        )

    def window(self, as_of: datetime) -> ChangeWindow:
        """Return the change window to extract for a run at ``as_of``."""
        return ChangeWindow.of_days(self.src_extract_start_date, as_of)

    def batch_details(self, window: ChangeWindow) -> dict:
        """Return the ledger fields for a batch that runs with these settings over ``window``."""
        details = {
            "load_type": self.load_type,
            "prune_days": self.prune_days,
            "source_app_id": self.source_app_id,
        }
        if window.start:
            details |= {
                "src_extr_start_date": window.start,
                "src_extr_end_date": window.end,
            }
        return details


def parse_settings(parameters_df: DataFrame) -> DataFrame:
    """Pivot parameters to one typed row per flow. Duplicates use the max string; unparseable values become null."""
    names = ("load_type", *TYPED_SETTINGS)
    pivot_exprs = {
        name: f"max(value) FILTER (WHERE parameter_name = '{name.upper()}')"
        for name in names
    }
    cast_exprs = {
        name: read_text(name, sql_type) for name, sql_type in TYPED_SETTINGS.items()
    }
    load_type = f"IF(load_type = '{FULL}', '{FULL}', '{INCR}')"
    return (
        parameters_df.groupBy("flow")
        .agg(*named(**pivot_exprs))
        .select("flow", *named(load_type=load_type, **cast_exprs))
    )


def parameter_pivot(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Pivot the parameter table's name-value rows into one typed row of settings per flow."""
    return parse_settings(
        read_current_table(spark, data_dir, "batch_parameters", warehouse_dir)
    )
