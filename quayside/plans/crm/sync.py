"""Sync the warehouse's CRM tables from landed API pages.

Each entity has one table, partitioned by region and slice. A run atomically replaces the partitions of the
feeds that returned results, committing only after all data is written.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quayside.operators.merge import find_new_rows
from quayside.plans.crm.feeds import enabled_regions, resolve_regions
from quayside.plans.crm.intake import Feed, Intake, in_feeds
from quayside.plans.crm.pages import read_pages
from quayside.plans.defaults import RUN_TIME
from quayside.schemas.columns import parse_schema
from quayside.schemas.crm import (
    ACTIVE,
    DEALS,
    ENTITIES,
    FEED_KEY,
    HIST,
    IDENTITY,
    INACTIVE,
    ORGANIZATIONS,
    PERSONS,
    PRODUCTS,
    RECORD_KEY,
    Entity,
)
from quayside.session import run_concurrently
from quayside.sources.inputs import read_input
from quayside.sources.scratch import scratch_scope
from quayside.sources.small import create_dataframe, read_configuration
from quayside.sources.table import Table
from quayside.sources.warehouse import Warehouse

# Outcomes for a feed's slice: fully overwritten; upserted by id; left unchanged because the feed is broken;
# skipped because the feed is disabled; or failed because the entity's sync raised an error.
REPLACED = "REPLACED"
MERGED = "MERGED"
KEPT = "KEPT"
DISABLED = "DISABLED"
FAILED = "FAILED"

# Lineage columns of a stored record, for the loads that retain them.
RECORD_ORIGIN = ("pull_id", "page_id", "position")

FEED_REPORT = parse_schema("""
    run_time timestamp_ntz, entity string, region string, slice string, outcome string, pulls bigint,
    broken_pulls bigint, staged_rows bigint, loaded_rows bigint, error string
""")


def get_entity_table(warehouse: Warehouse, entity: Entity) -> Table:
    """Return the entity's table, which has one row per region, slice and id."""
    return warehouse.table("crm", entity.name, partition_by=FEED_KEY)


def build_report_row(
    entity: str, feed: Feed, outcome: str, **extra_fields: object
) -> dict:
    """Build one row of the feed report."""
    return {"entity": entity, **asdict(feed), "outcome": outcome, **extra_fields}


def write_report(
    warehouse: Warehouse, lines: Sequence[dict], as_of: datetime
) -> DataFrame:
    """Append a run's rows to the feed report table and return them."""
    report_df = create_dataframe(
        warehouse.spark, (row | {"run_time": as_of} for row in lines), FEED_REPORT
    )
    return warehouse.table("control", "feed_reports").append(report_df)


@scratch_scope()
def sync_entity(
    pages: DataFrame, entity: Entity, regions: Sequence[str], warehouse: Warehouse
) -> list[dict]:
    """Overwrite an entity's slices in the given regions with the latest records from their feeds.

    An explicitly empty feed clears its slice. An incomplete feed is upserted by id, so existing rows that it
    did not return are preserved. Returns one report row per feed.
    """
    intake = Intake(pages.filter(F.col("region").isin(*regions)), entity)
    complete_feeds = [feed for feed in intake.feeds if feed.is_whole]
    partial_feeds = [
        feed for feed in intake.feeds if feed.staged_rows and not feed.is_whole
    ]
    table = get_entity_table(warehouse, entity)

    def write_slices() -> None:
        output_df = intake.newest()
        feeds_to_replace = complete_feeds + partial_feeds
        if partial_feeds and table.exists():
            retained_df = find_new_rows(
                table.read().filter(in_feeds(partial_feeds)),
                intake.records(),
                RECORD_KEY,
            )
            output_df = output_df.unionByName(retained_df, allowMissingColumns=True)
        if entity is PRODUCTS:
            derived_slices = _get_derived_slices(feeds_to_replace, fed=intake.feeds)
            derived_df = split_by_flag(output_df.filter(f"slice = '{HIST}'")).filter(
                in_feeds(derived_slices)
            )
            output_df = output_df.union(derived_df)
            feeds_to_replace = feeds_to_replace + derived_slices
        table.replace_where(in_feeds(feeds_to_replace), output_df)

    ids_df = intake.records().select(*RECORD_KEY).distinct()
    count_ids = partial(read_configuration, ids_df.groupBy(*FEED_KEY).count(), "feeds")
    counts, _, _ = run_concurrently(
        warehouse.spark, [count_ids, write_slices, partial(intake.set_aside, warehouse)]
    )
    loaded_counts = {
        (region, slice_name): count for region, slice_name, count in counts
    }
    outcomes = (
        dict.fromkeys(intake.feeds, KEPT)
        | dict.fromkeys(partial_feeds, MERGED)
        | dict.fromkeys(complete_feeds, REPLACED)
    )
    return [
        build_report_row(
            entity.name,
            feed,
            outcome,
            loaded_rows=loaded_counts.get((feed.region, feed.slice), 0),
        )
        for feed, outcome in outcomes.items()
    ]


def split_by_flag(history_df: DataFrame) -> DataFrame:
    """Assign history rows to the ACTIVE or INACTIVE slice by ``active_flag``, dropping rows where it is null."""
    flagged_df = history_df.filter("active_flag IS NOT NULL")
    return flagged_df.withColumn(
        "slice", F.expr(f"IF(active_flag, '{ACTIVE}', '{INACTIVE}')")
    )


def _get_derived_slices(loaded_feeds: list[Feed], fed: list[Feed]) -> list[Feed]:
    """Return the slices to derive from loaded history, excluding those that have their own feed in this run."""
    slices_with_feed = {(feed.region, feed.slice) for feed in fed}
    return [
        Feed(feed.region, slice_name)
        for feed in loaded_feeds
        for slice_name in (ACTIVE, INACTIVE)
        if feed.slice == HIST and (feed.region, slice_name) not in slices_with_feed
    ]


def sync_feeds(
    pages: DataFrame,
    switches_df: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    sync: Callable[
        [DataFrame, Entity, Sequence[str], Warehouse], list[dict]
    ] = sync_entity,
) -> DataFrame:
    """Sync every enabled feed that has pages, then write and return the run report.

    Entities sync concurrently and fail independently. Errors are recorded in the report and re-raised at
    the end. An entity without a manifest is loaded with id and version only.
    """
    spark = warehouse.spark
    regions, feeds = run_concurrently(
        spark,
        [
            partial(enabled_regions, switches_df),
            partial(
                read_configuration,
                pages.select("entity", *FEED_KEY).distinct(),
                "feeds",
            ),
        ],
    )
    enabled_feeds = [
        feed for feed in feeds if feed.region in regions.get(feed.entity, ())
    ]
    errors = []

    def build_unsynced_row(feed: Row, outcome: str, **extra_fields: object) -> dict:
        return build_report_row(
            feed.entity,
            Feed(feed.region, feed.slice),
            outcome,
            loaded_rows=0,
            **extra_fields,
        )

    def try_sync(name: str) -> list[dict]:
        try:
            return sync(
                pages,
                ENTITIES.get(name) or Entity(name, IDENTITY),
                regions[name],
                warehouse,
            )
        except Exception as error:
            errors.append(error)
            return [
                build_unsynced_row(feed, FAILED, error=str(error))
                for feed in enabled_feeds
                if feed.entity == name
            ]

    entity_reports = run_concurrently(
        spark,
        [
            partial(try_sync, name)
            for name in sorted({feed.entity for feed in enabled_feeds})
        ],
    )
    report_rows = [row for report in entity_reports for row in report]
    report_rows += [
        build_unsynced_row(feed, DISABLED)
        for feed in feeds
        if feed not in enabled_feeds
    ]
    report_df = write_report(warehouse, report_rows, as_of)
    if errors:
        raise ExceptionGroup("some CRM entities were not synced", errors)
    return report_df


def _sync_entity(
    spark: SparkSession,
    data_dir: str,
    entity: Entity,
    regions: Sequence[str] | None,
    warehouse_dir: str | None,
    as_of: datetime,
    only_slice: str | None = None,
) -> DataFrame:
    regions = resolve_regions(
        read_input(spark, data_dir, "feed_switches"), entity.name, regions
    )
    warehouse = Warehouse(spark, warehouse_dir)
    pages = read_pages(spark, data_dir)
    if only_slice:
        pages = pages.filter(F.col("slice") == only_slice)
    write_report(warehouse, sync_entity(pages, entity, regions, warehouse), as_of)
    return get_entity_table(warehouse, entity).read().drop(*RECORD_ORIGIN)


def sync_deals(
    spark: SparkSession,
    data_dir: str,
    *,
    regions: Sequence[str] | None = None,
    warehouse_dir: str | None = None,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Sync deals from both status feeds, flattening the nested users, person and organization to their ids."""
    return _sync_entity(spark, data_dir, DEALS, regions, warehouse_dir, as_of)


def sync_organizations(
    spark: SparkSession,
    data_dir: str,
    *,
    regions: Sequence[str] | None = None,
    warehouse_dir: str | None = None,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Sync organizations, preserving the nested owner and picture as JSON."""
    return _sync_entity(spark, data_dir, ORGANIZATIONS, regions, warehouse_dir, as_of)


def sync_persons(
    spark: SparkSession,
    data_dir: str,
    *,
    regions: Sequence[str] | None = None,
    warehouse_dir: str | None = None,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Sync persons, flattening organization and owner to their ids and filling in missing picture sizes."""
    return _sync_entity(spark, data_dir, PERSONS, regions, warehouse_dir, as_of)


def sync_products(
    spark: SparkSession,
    data_dir: str,
    *,
    regions: Sequence[str] | None = None,
    warehouse_dir: str | None = None,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Sync the product history and rebuild the active and inactive slices from it."""
    return _sync_entity(
        spark, data_dir, PRODUCTS, regions, warehouse_dir, as_of, only_slice=HIST
    )


def sync_all_feeds(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Sync all enabled CRM feeds and report the staged and loaded row counts for each."""
    switches_df = read_input(spark, data_dir, "feed_switches")
    report_df = sync_feeds(
        read_pages(spark, data_dir), switches_df, Warehouse(spark, warehouse_dir), as_of
    )
    enabled_expr = f"outcome != '{DISABLED}' AS enabled"
    return report_df.selectExpr(
        "entity",
        *FEED_KEY,
        enabled_expr,
        "pulls",
        "broken_pulls",
        "staged_rows",
        "loaded_rows",
    )
