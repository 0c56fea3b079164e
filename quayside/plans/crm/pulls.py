"""Ingest API pulls and follow their pagination to determine which completed and which failed."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.json_values import as_json
from quayside.functions.sql_text import named
from quayside.operators.chains import find_reachable_nodes
from quayside.operators.latest import keep_latest
from quayside.operators.lookup import Lookup
from quayside.plans.crm.feeds import plan_pulls
from quayside.plans.crm.pages import EMPTY, OK, parse_pages, read_pages
from quayside.plans.defaults import RUN_TIME
from quayside.schemas.crm import PAGES
from quayside.sources.inputs import read_input
from quayside.sources.rest import PageSource, fetch_pages
from quayside.sources.scratch import materialize, scratch_scope
from quayside.sources.small import create_dataframe
from quayside.sources.table import Table
from quayside.sources.warehouse import Warehouse

# Pages are sorted within window partitions of this many offsets, which bounds the work per task.
OFFSETS_PER_BLOCK = 2**16


class PaginationResult(NamedTuple):
    """One outcome row per pull, and the (``pull_id``, ``page_id``) of each reachable page."""

    outcomes: DataFrame
    pages_read: DataFrame


@scratch_scope()
def land_feeds(
    switches: DataFrame,
    source: PageSource,
    saved_filters: Mapping[tuple[str, str, str], str],
    landed: Table,
    as_of: datetime,
    **fetch_options: int,
) -> DataFrame:
    """Fetch every enabled feed from the API, append the pages to the landing table atomically and return them."""
    empty_df = create_dataframe(landed.spark, [], PAGES)
    existing_df = landed.read() if landed.exists() else empty_df
    max_page_id, max_pull_id = (
        max_id or 0
        for max_id in existing_df.selectExpr("max(page_id)", "max(pull_id)").first()
    )
    pulls = plan_pulls(switches, saved_filters, max_pull_id + 1)
    batches = fetch_pages(
        landed.spark, source, pulls, as_of, max_page_id + 1, **fetch_options
    )
    return landed.append(reduce(DataFrame.union, batches, empty_df))


def page_links(pages_df: DataFrame) -> DataFrame:
    """Parse the pages and add ``record_count``."""
    return parse_pages(pages_df).select(
        "*", *named(record_count="coalesce(array_size(records), 0)")
    )


def resolve_pagination(links: DataFrame) -> PaginationResult:
    """Follow ``next_start`` from offset 0 for each pull in the output of ``page_links``.

    The latest page landed for each offset is used. A pull's outcome is COMPLETE, EMPTY, BROKEN (an invalid
    page), MISSING (a required page is absent) or LOOP (a pagination cycle).

    A single window groups consecutively linked pages into runs. Only the edges between runs
    are traversed with joins, and most pulls consist of a single run.
    """
    pages_df = materialize(_group_contiguous_pages(links))
    targets_df = pages_df.selectExpr(
        "pull_id", "start_offset AS next_start", "run AS successor"
    )
    edges_df = materialize(
        pages_df.filter("page_id = run AND goes_on")
        .join(targets_df, ["pull_id", "next_start"])
        .selectExpr("run AS node", "successor", "next_start")
    )
    start_nodes_df = pages_df.filter("start_offset = 0").selectExpr("run AS node")
    reachable_edges_df = edges_df.join(
        find_reachable_nodes(start_nodes_df, edges_df), "node", "left_semi"
    )

    # A run may be entered partway through, and a cycle may re-enter it at an earlier offset.
    visited_runs_df = (
        start_nodes_df.selectExpr("node AS run", "0L AS entry", "false AS jumps_on")
        .union(reachable_edges_df.selectExpr("successor", "next_start", "false"))
        .union(reachable_edges_df.selectExpr("node", "NULL", "true"))
        .groupBy("run")
        .agg(*named(entry="min(entry)", jumps_on="bool_or(jumps_on)"))
    )
    outcome_expr = f"""CASE
        WHEN page_state = '{EMPTY}' THEN 'EMPTY'
        WHEN page_state != '{OK}' THEN 'BROKEN'
        WHEN NOT goes_on THEN 'COMPLETE'
        WHEN NOT jumps_on THEN 'MISSING'
    END"""
    page_status_df = materialize(
        pages_df.join(visited_runs_df, "run", "left").select(
            "pull_id",
            "page_id",
            "record_count",
            *named(
                is_read="coalesce(start_offset >= entry, false)",
                ending=f"IF(page_id = run AND entry IS NOT NULL, {outcome_expr}, NULL)",
            ),
        )
    )
    outcomes_df = page_status_df.groupBy("pull_id").agg(
        *named(
            outcome="coalesce(max(ending), IF(bool_or(is_read), 'LOOP', 'MISSING'))",
            pages_read="count_if(is_read)",
            unreached_offsets="count_if(NOT is_read)",
            records="IF(max(ending) = 'COMPLETE', sum(IF(is_read, record_count, 0)), 0)",
        )
    )
    return PaginationResult(
        outcomes_df, page_status_df.filter("is_read").select("pull_id", "page_id")
    )


def _group_contiguous_pages(links: DataFrame) -> DataFrame:
    """Keep the latest page per pull and offset and add ``run``, the id of the last page in its contiguous sequence."""
    pages_df = links.select(
        "pull_id",
        "start_offset",
        "page_id",
        "page_state",
        "record_count",
        "goes_on",
        "next_start",
    )
    latest_df = keep_latest(pages_df, ["pull_id", "start_offset"], ["page_id"])
    desc_window = f"(PARTITION BY pull_id, start_offset DIV {OFFSETS_PER_BLOCK} ORDER BY start_offset DESC)"
    links_to_next = f"goes_on AND next_start = lag(start_offset) OVER {desc_window}"
    marked_df = latest_df.select(
        "*", *named(run_end=f"IF({links_to_next}, NULL, page_id)")
    )
    return marked_df.select(
        "*", *named(run=f"last(run_end, true) OVER {desc_window}")
    ).drop("run_end")


def scan_pulls(pages_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the records of all complete pulls as JSON strings and return each pull's outcome."""
    links_df = materialize(
        page_links(pages_df)
        .select(
            "*",
            *named(record_texts=f"transform(records, record -> {as_json('record')})"),
        )
        .drop("body", "records")
    )
    pagination = resolve_pagination(links_df)
    complete_pulls = Lookup(
        pagination.outcomes.filter("outcome = 'COMPLETE'").select("pull_id"),
        ["pull_id"],
    )
    pages_to_load_df = complete_pulls.join(
        pagination.pages_read, "left_semi", spread_by=["page_id"]
    )
    records_df = links_df.join(
        pages_to_load_df.select("page_id"), "page_id", "left_semi"
    ).selectExpr(
        "entity",
        "region",
        "slice",
        "pull_id",
        "page_id",
        "posexplode(record_texts) AS (position, record)",
    )
    warehouse.table("raw", "crm_records", partition_by=["entity"]).overwrite(records_df)
    return pagination.outcomes


def rest_paged_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    source: PageSource | None = None,
    saved_filters: Mapping[tuple[str, str, str], str] | None = None,
    warehouse_dir: str | None = None,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Resolve pagination, store the records of complete pulls and return each pull's outcome.

    If ``source`` is given, the enabled feeds are fetched from it; otherwise the recorded pages are used.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if source is None:
        return scan_pulls(read_pages(spark, data_dir), warehouse)
    switches_df = read_input(spark, data_dir, "feed_switches")
    landing_table = warehouse.table("raw", "crm_pages")
    return scan_pulls(
        land_feeds(switches_df, source, saved_filters or {}, landing_table, as_of),
        warehouse,
    )
