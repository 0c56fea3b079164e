"""End-to-end CRM ingestion: check planned feeds for completeness and load only the complete ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.sql_text import literal, identifier_list, named, quoted
from quayside.operators.conform import conform
from quayside.operators.latest import keep_latest
from quayside.operators.lookup import Lookup
from quayside.plans.crm.feeds import DELETED_FEED, LIVE_FEED, plan_feeds
from quayside.plans.crm.intake import Feed, Intake, in_feeds
from quayside.plans.crm.pages import VERSION_ORDER, read_pages
from quayside.plans.crm.pulls import (
    PaginationResult,
    land_feeds,
    page_links,
    resolve_pagination,
)
from quayside.plans.crm.sync import (
    KEPT,
    RECORD_ORIGIN,
    REPLACED,
    get_entity_table,
    build_report_row,
    sync_feeds,
)
from quayside.plans.defaults import RUN_TIME
from quayside.schemas.columns import parse_schema
from quayside.schemas.crm import DEALS, ENTITIES, FEED_KEY, RECORD_KEY, Entity
from quayside.session import run_concurrently
from quayside.sources.inputs import read_input
from quayside.sources.rest import PageSource
from quayside.sources.scratch import materialize, scratch_scope
from quayside.sources.small import create_dataframe, read_configuration
from quayside.sources.warehouse import Warehouse

_REQUEST_KEY = ("entity", *FEED_KEY, "status_filter")
_IS_COMPLETE = "outcome IN ('COMPLETE', 'EMPTY')"

_SYNCED_COLUMNS = parse_schema("""
    entity string, region string, slice string, id bigint, update_time timestamp_ntz, pull_id bigint,
    page_id bigint, position int
""")


def _scope_pull_id_by_request(links_df: DataFrame) -> DataFrame:
    """Replace ``pull_id`` with a ``(request, id)`` struct so that feeds sharing an ID are paginated separately."""
    return links_df.withColumn(
        "pull_id",
        F.expr(
            f"struct(struct({identifier_list(_REQUEST_KEY)}) AS request, pull_id AS id)"
        ),
    )


def check_arrivals(pages: DataFrame, switches_df: DataFrame) -> DataFrame:
    """Count total and complete pulls for each planned feed and status filter.

    ``state`` is WHOLE or FAILED depending on the latest pull, or ABSENT if the feed has no pulls.
    """
    requests = (
        dict(zip(_REQUEST_KEY, feed, strict=True)) for feed in plan_feeds(switches_df)
    )
    planned_df = create_dataframe(
        pages.sparkSession, requests, dict.fromkeys(_REQUEST_KEY, "string")
    )
    request_columns = named(request=f"struct({identifier_list(_REQUEST_KEY)})")
    # Safe to broadcast: there are at most 28 planned requests.
    requested_pages_df = pages.select("*", *request_columns).join(
        F.broadcast(planned_df.select(*request_columns)), "request", "left_semi"
    )

    links_df = materialize(
        _scope_pull_id_by_request(page_links(requested_pages_df)).drop(
            "body", "records"
        )
    )
    pull_stats_df = links_df.groupBy("pull_id").agg(
        *named(last_page="max(page_id)", last_time="max(fetched_at)")
    )
    request_stats_df = (
        pull_stats_df.join(resolve_pagination(links_df).outcomes, "pull_id")
        .groupBy("pull_id.request")
        .agg(
            *named(
                pulls="count(*)",
                whole_pulls=f"count_if({_IS_COMPLETE})",
                state=f"IF(max_by({_IS_COMPLETE}, last_page), 'WHOLE', 'FAILED')",
                last_whole_at=f"max(last_time) FILTER (WHERE {_IS_COMPLETE})",
            )
        )
    )
    report_df = (
        planned_df.select("*", *request_columns)
        .join(request_stats_df, "request", "left")
        .drop("request")
    )
    return report_df.fillna({"pulls": 0, "whole_pulls": 0, "state": "ABSENT"})


@scratch_scope()
def sync_whole_feeds(
    pages: DataFrame, entity: Entity, regions: Sequence[str], warehouse: Warehouse
) -> list[dict]:
    """Overwrite an entity's slices whose feed is complete, leaving the other slices unchanged.

    Only pages in the pagination chain of a complete pull are loaded, and deals need a complete pull for each status.
    Incomplete pulls are written to ``quarantine/crm_pulls`` with their outcome. Returns one report row per feed.
    """
    intake = Intake(pages.filter(F.col("region").isin(*regions)), entity)
    pagination = resolve_pagination(_scope_pull_id_by_request(intake.page_links()))
    pagination = PaginationResult(
        materialize(pagination.outcomes), pagination.pages_read
    )
    pulls_df = pagination.outcomes.selectExpr(
        "pull_id.request.*", "pull_id.id AS pull_id", "outcome"
    )

    deal_conditions = [
        f"status_filter <=> '{status}'" for status in (DELETED_FEED, LIVE_FEED)
    ]
    status_conditions = deal_conditions if entity is DEALS else ["true"]
    is_complete = " AND ".join(
        f"bool_or({_IS_COMPLETE} AND {condition})" for condition in status_conditions
    )
    aggregates = named(
        pulls="count(*)",
        broken_pulls=f"count_if(NOT {_IS_COMPLETE})",
        is_whole=is_complete,
    )
    feeds = [
        Feed(**row.asDict())
        for row in read_configuration(
            pulls_df.groupBy(*FEED_KEY).agg(*aggregates), "feeds"
        )
    ]
    complete_feed_filter = in_feeds(feed for feed in feeds if feed.is_whole)

    complete_pulls = Lookup(
        pagination.outcomes.filter(_IS_COMPLETE).select("pull_id"), ["pull_id"]
    )
    valid_pages = Lookup(
        complete_pulls.join(pagination.pages_read, "left_semi", ["page_id"]).select(
            "page_id"
        ),
        ["page_id"],
    )
    records_df = valid_pages.join(
        intake.records(whole_pulls=False).filter(complete_feed_filter),
        "left_semi",
        spread_by=["position"],
    )
    latest_df = keep_latest(records_df, RECORD_KEY, VERSION_ORDER).selectExpr(
        *map(quoted, intake.columns), *RECORD_ORIGIN
    )
    counts_df = records_df.groupBy(*FEED_KEY).agg(
        *named(staged_rows="count(*)", loaded_rows="count(DISTINCT id)")
    )
    failed_df = pulls_df.filter(f"NOT {_IS_COMPLETE}").fillna({"status_filter": ""})

    count_rows, *_ = run_concurrently(
        warehouse.spark,
        [
            partial(read_configuration, counts_df, "feeds"),
            partial(
                get_entity_table(warehouse, entity).replace_where,
                complete_feed_filter,
                latest_df,
            ),
            partial(
                warehouse.table("quarantine", "crm_pulls").append_missing,
                failed_df,
                failed_df.columns,
            ),
            partial(intake.set_aside, warehouse),
        ],
    )
    counts_by_feed = {(row.region, row.slice): row.asDict() for row in count_rows}
    return [
        build_report_row(
            entity.name, feed, REPLACED if feed.is_whole else KEPT, loaded_rows=0
        )
        | counts_by_feed.get((feed.region, feed.slice), {})
        for feed in feeds
    ]


def feed_arrival_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the pulls for the enabled feeds and report whether each is complete, failed or missing."""
    return check_arrivals(
        read_pages(spark, data_dir), read_input(spark, data_dir, "feed_switches")
    )


def fetch_and_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    source: PageSource | None = None,
    saved_filters: Mapping[tuple[str, str, str], str] | None = None,
    warehouse_dir: str | None = None,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Fetch every enabled feed, validate its pagination, and overwrite only the slices whose feed is complete.

    Pages are fetched from ``source`` if given; otherwise the recorded pages are used. Returns every stored
    record with its lineage (pull, page and position).
    """
    warehouse = Warehouse(spark, warehouse_dir)
    switches_df = read_input(spark, data_dir, "feed_switches")
    if source is None:
        pages = read_pages(spark, data_dir).filter(F.col("entity").isin(*ENTITIES))
    else:
        pages = land_feeds(
            switches_df,
            source,
            saved_filters or {},
            warehouse.table("raw", "crm_pages"),
            as_of,
        )
    sync_feeds(pages, switches_df, warehouse, as_of, sync=sync_whole_feeds)

    tables = {
        name: get_entity_table(warehouse, entity) for name, entity in ENTITIES.items()
    }
    entity_dfs = (
        conform(table.read().select("*", *named(entity=literal(name))), _SYNCED_COLUMNS)
        for name, table in tables.items()
        if table.exists()
    )
    return reduce(
        DataFrame.union, entity_dfs, create_dataframe(spark, [], _SYNCED_COLUMNS)
    )
