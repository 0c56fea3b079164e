"""Run sizing: count the rows to extract per table and split the work into jobs and chunk ranges."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.csv_text import parse_record
from quayside.functions.readable import read_text
from quayside.functions.sql_text import (
    ceil_divide,
    literal,
    literal_list,
    named,
    quoted,
)
from quayside.functions.times import truncate_to_day
from quayside.operators.chunks import build_balanced_key_ranges, build_row_ranges
from quayside.operators.conform import compute_once
from quayside.operators.ordered import position, with_window_columns
from quayside.plans.defaults import CHUNK_ROWS, INCREMENTAL_FLOW, RUN_TIME
from quayside.plans.erp.catalog import (
    DELETE_JOB,
    IS_LIVE,
    get_chunk_sizes,
    filter_configured_tables,
)
from quayside.plans.erp.extract import get_row_count_table
from quayside.plans.erp.landing import filter_lines_by_table
from quayside.plans.erp.outbox import Source, read_sources
from quayside.plans.runs.settings import FlowSettings, start_of_day, parse_settings
from quayside.schemas.columns import parse_schema
from quayside.schemas.erp import ACCOUNTS, KEY_EXTRACT_SUFFIX, SOURCE_TABLES
from quayside.sources.inputs import read_input
from quayside.sources.small import create_dataframe
from quayside.sources.warehouse import Warehouse, read_current_table

# Name of the landed files in which the ERP reports its own changed-row count per table.
COUNT_REPORT = "ERP_TABLE_ROW_CNT"

ARCHIVED_FILES = parse_schema("file_name string, archived_at timestamp_ntz")

_LATEST_FILE = "max_by(file_name, struct(modified_at, file_name))"


def count_changes(
    sources: Sequence[Source], parameters: DataFrame, as_of: datetime
) -> DataFrame:
    """Count each table's changed rows within each flow's change window.

    All windows start at midnight and share the same end. Each table is therefore aggregated once, by day,
    and a flow's count is the running total from the last day back to its window start.
    """
    starts = parse_settings(parameters).select(
        "flow", *named(window_start=truncate_to_day("src_extract_start_date"))
    )

    def count_by_day(source: Source) -> DataFrame:
        changed_at = quoted(source.table.change_column)
        changes = source.rows.filter(f"{changed_at} <= {literal(start_of_day(as_of))}")
        changes = changes.groupBy(*named(window_start=truncate_to_day(changed_at))).agg(
            *named(changes="count(*)")
        )
        return changes.select("*", *named(table_name=literal(source.table.name)))

    table_names = literal_list(source.table.name for source in sources)
    flow_tables = starts.select(
        "*", *named(table_name=f"explode(array({table_names}))")
    )
    timeline = reduce(DataFrame.union, map(count_by_day, sources)).unionByName(
        flow_tables, allowMissingColumns=True
    )
    running_total = "sum(changes) OVER (PARTITION BY table_name ORDER BY window_start DESC NULLS FIRST)"
    counts = timeline.select(
        "flow",
        "table_name",
        "window_start",
        *named(row_count=f"coalesce({running_total}, 0)"),
    )
    return counts.filter("flow IS NOT NULL")


def table_row_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Count each source table's changed rows for every flow, zeros included, and store the counts."""
    sources = read_sources(spark, data_dir, SOURCE_TABLES)
    table = get_row_count_table(Warehouse(spark, warehouse_dir))
    table.overwrite(
        count_changes(
            sources,
            read_current_table(spark, data_dir, "batch_parameters", warehouse_dir),
            as_of,
        )
    )
    return table.read()


def parse_count_reports(lines: DataFrame) -> DataFrame:
    """Parse count reports into (``file_name``, ``table_name``, ``row_count``), keeping the max count of duplicates."""
    parsed = compute_once(
        filter_lines_by_table(lines, COUNT_REPORT).filter("line_no > 1"),
        "fields",
        parse_record("line"),
    )
    entries = parsed.filter("array_size(fields) = 2").select(
        "file_name",
        *named(
            table_name="get(fields, 0)", row_count=read_text("get(fields, 1)", "bigint")
        ),
    )
    valid_entries = entries.filter("table_name IS NOT NULL AND row_count >= 0")
    return valid_entries.groupBy("file_name", "table_name").agg(
        *named(row_count="max(row_count)")
    )


def get_latest_report(lines: DataFrame) -> DataFrame:
    """Return the lines of the most recently landed count report."""
    reports = filter_lines_by_table(lines, COUNT_REPORT)
    return reports.filter(
        F.col("file_name") == reports.selectExpr(_LATEST_FILE).scalar()
    )


def load_row_count_report(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Overwrite the reported counts with the latest report's rows for configured tables, and mark it as archived."""
    warehouse = Warehouse(spark, warehouse_dir)
    reports = filter_lines_by_table(
        read_input(spark, data_dir, "landed_lines"), COUNT_REPORT
    )
    file_name = reports.selectExpr(_LATEST_FILE).first()[0]
    report = reports.filter(f"file_name = {literal(file_name)}")
    first_line = report.filter("line_no = 1").selectExpr(parse_record("line")).first()
    header = (first_line and first_line[0]) or []

    def field_expr(name: str) -> str:
        has_required_columns = "TABLE_NAME" in header and "ROW_COUNT" in header
        return (
            f"get(fields, {header.index(name)})"
            if has_required_columns
            else "CAST(NULL AS STRING)"
        )

    columns = named(
        table_name=field_expr("TABLE_NAME"),
        row_count=read_text(field_expr("ROW_COUNT"), "bigint"),
    )
    parsed = compute_once(report.filter("line_no > 1"), "fields", parse_record("line"))
    entries = parsed.filter(f"array_size(fields) = {len(header)}").select(
        "file_name", "line_no", *columns
    )
    counts_table = warehouse.table("control", "reported_row_counts")
    counts_table.overwrite(
        filter_configured_tables(entries, read_input(spark, data_dir, "job_catalog"))
    )

    if file_name is not None:
        archived = create_dataframe(
            spark, [{"file_name": file_name, "archived_at": as_of}], ARCHIVED_FILES
        )
        warehouse.table("control", "archived_files").append_missing(
            archived, ["file_name"]
        )
    return counts_table.read()


def tables_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the tables of every count report from largest to smallest."""
    entries = parse_count_reports(read_input(spark, data_dir, "landed_lines"))
    ranked = with_window_columns(
        entries, ["file_name"], ["-row_count", "table_name"], {"size_rank": position()}
    )
    return ranked.selectExpr(
        "file_name", "table_name", "row_count", "CAST(size_rank AS INT) AS size_rank"
    )


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize which configured tables had rows and which were empty, for each run's success notification."""
    entries = parse_count_reports(read_input(spark, data_dir, "landed_lines"))
    configured = filter_configured_tables(
        entries, read_input(spark, data_dir, "job_catalog")
    )

    def table_list_expr(condition: str) -> str:
        # The collected list is bounded: at most one name per catalog job.
        collected = f"collect_list(struct(-row_count AS rank, table_name)) FILTER (WHERE {condition})"
        return f"array_join(sort_array({collected}).table_name, ',')"

    return configured.groupBy("file_name").agg(
        *named(
            tables_with_rows="count_if(row_count > 0)",
            tables_without_rows="count_if(row_count = 0)",
            total_rows="sum(CAST(row_count AS DECIMAL(28, 0)))",
            loaded_tables=table_list_expr("row_count > 0"),
            empty_tables=table_list_expr("row_count = 0"),
        )
    )


def chunk_ranges(
    spark: SparkSession,
    data_dir: str,
    *,
    flow: str = INCREMENTAL_FLOW,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Expand each reported row count into the row ranges to extract: one, or several for a bulk table."""
    catalog = read_input(spark, data_dir, "job_catalog")
    bulk_threshold = FlowSettings.read(
        read_current_table(spark, data_dir, "batch_parameters", warehouse_dir), flow
    ).bulk_rows
    entries = filter_configured_tables(
        parse_count_reports(read_input(spark, data_dir, "landed_lines")), catalog
    )
    size_expr = f"IF(row_count > {bulk_threshold}, coalesce(chunk_size, {CHUNK_ROWS}), {bulk_threshold}L)"
    sized = entries.join(get_chunk_sizes(catalog), "table_name", "left").select(
        "*", *named(rows_per_chunk=size_expr)
    )
    ranges = build_row_ranges(sized, "row_count", "rows_per_chunk")
    return ranges.select("file_name", "table_name", "chunk_no", "row_from", "row_to")


def classify_jobs(
    spark: SparkSession,
    data_dir: str,
    *,
    flow: str = INCREMENTAL_FLOW,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Classify active jobs as source, key-only, bulk or delete jobs, and flag those that use the regular load path."""
    bulk_threshold = FlowSettings.read(
        read_current_table(spark, data_dir, "batch_parameters", warehouse_dir), flow
    ).bulk_rows
    counts = parse_count_reports(
        get_latest_report(read_input(spark, data_dir, "landed_lines"))
    )
    jobs = (
        read_input(spark, data_dir, "job_catalog")
        .filter(IS_LIVE)
        .groupBy("job_name")
        .agg(*named(is_source="bool_or(depth <=> 0)"))
        .join(
            counts.selectExpr("table_name AS job_name", "row_count"), "job_name", "left"
        )
    )
    flagged = jobs.selectExpr(
        "job_name",
        "is_source",
        f"is_source AND endswith(job_name, '{KEY_EXTRACT_SUFFIX}') AS is_key_extract",
        "row_count",
        f"is_source AND coalesce(row_count > {bulk_threshold}, false) AS is_bulk",
    )
    exclusions = {
        "BULK": "is_bulk",
        "KEYS": "is_key_extract",
        "DELETE": f"job_name = '{DELETE_JOB}'",
    }
    reasons = ", ".join(
        f"IF({condition}, '{reason}', NULL)" for reason, condition in exclusions.items()
    )
    with_exclusions = flagged.select(
        "*", *named(excluded_for=f"concat_ws(',', {reasons})")
    )
    return with_exclusions.select(
        "*", *named(is_regular="is_source AND excluded_for = ''")
    )


def control_extremes(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the control values for a new run: each flow's max ids and latest start date, and the catalog limits."""
    per_flow = (
        read_current_table(spark, data_dir, "run_ledger", warehouse_dir)
        .groupBy("flow", "batch_name")
        .agg(
            *named(
                max_batch_id="max(batch_id)",
                max_job_id="max(job_id)",
                max_start_date="max(start_date)",
            )
        )
    )
    active_jobs = read_input(spark, data_dir, "job_catalog").filter(IS_LIVE)
    reported_counts = parse_count_reports(
        get_latest_report(read_input(spark, data_dir, "landed_lines"))
    )
    limits = {
        "max_depth": active_jobs.selectExpr("max(depth)").scalar(),
        "min_chunk_size": active_jobs.selectExpr(
            "min(IF(depth = 0 AND tbl_max_records > 0, tbl_max_records, NULL))"
        ).scalar(),
        "max_rows": reported_counts.selectExpr("max(row_count)").scalar(),
    }
    max_chunks = named(max_chunks=ceil_divide("max_rows", "min_chunk_size"))
    return per_flow.withColumns(limits).select("*", *max_chunks).drop("max_rows")


def approx_chunk_bounds(
    spark: SparkSession, data_dir: str, *, ranges: int = 16
) -> DataFrame:
    """Find key bounds that split the ledger accounts into roughly equal extract ranges without sorting them."""
    return build_balanced_key_ranges(
        read_input(spark, data_dir, "gl_code_combinations"), ACCOUNTS.key, ranges
    )
