"""Maintenance jobs for the deals table, which holds duplicates appended by earlier runs."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.sql_text import literal, named
from quayside.operators.latest import keep_latest, find_duplicate_keys
from quayside.operators.lookup import Lookup
from quayside.operators.merge import find_new_rows
from quayside.plans.crm.feeds import DELETED_FEED, LIVE_FEED
from quayside.plans.crm.intake import Feed, Intake, in_feeds
from quayside.plans.crm.pages import read_pages
from quayside.plans.crm.sync import KEPT, REPLACED, build_report_row, write_report
from quayside.plans.defaults import RUN_TIME
from quayside.schemas.crm import ACTIVE, DEALS, FEED_KEY, HIST, INACTIVE, RECORD_KEY
from quayside.session import run_concurrently
from quayside.sources.scratch import scratch_scope
from quayside.sources.table import Table
from quayside.sources.warehouse import Warehouse, read_current_table

# Deduplication order: keep the latest update, breaking ties by the most recently loaded row.
LOAD_ORDER = ("update_time", "load_row_id")

ACTIVE_SINCE = date(2024, 1, 1)
INACTIVE_DAYS = 90


def current_deals(deals_df: DataFrame) -> DataFrame:
    """Return the latest row for each region and deal id, across all slices."""
    return keep_latest(deals_df.filter("id IS NOT NULL"), ["region", "id"], LOAD_ORDER)


def _add_load_metadata(deals_df: DataFrame, table: Table, as_of: datetime) -> DataFrame:
    """Add ``loaded_at`` and a ``load_row_id`` greater than any already in the table."""
    max_row_id = table.read().selectExpr("coalesce(max(load_row_id), 0)").first()[0]
    row_id_expr = f"{max_row_id} + 1 + monotonically_increasing_id()"
    return deals_df.select(
        "*", *named(load_row_id=row_id_expr, loaded_at=literal(as_of))
    )


@scratch_scope()
def replace_slices(
    pages: DataFrame, table: Table, warehouse: Warehouse, as_of: datetime
) -> list[Feed]:
    """Overwrite each slice whose feed has no invalid pages, even if the feed is empty, and return those feeds."""
    intake = Intake(pages, DEALS)
    valid_feeds = [feed for feed in intake.feeds if not feed.broken_pulls]
    fetched_df = intake.newest(whole_pulls=False).filter(in_feeds(valid_feeds))

    def write_slices_and_report() -> None:
        table.replace_where(
            in_feeds(valid_feeds), _add_load_metadata(fetched_df, table, as_of)
        )
        report = [
            build_report_row(DEALS.name, feed, KEPT if feed.broken_pulls else REPLACED)
            for feed in intake.feeds
        ]
        write_report(warehouse, report, as_of)

    run_concurrently(
        warehouse.spark, [write_slices_and_report, partial(intake.set_aside, warehouse)]
    )
    return valid_feeds


def refresh_deal_slices(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Refresh the existing deals table. An empty feed clears its slice; a failed feed leaves it unchanged."""
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.working_copy("wh_deals", data_dir)
    replaced_feeds = replace_slices(
        read_pages(spark, data_dir), table, warehouse, as_of
    )
    origin_expr = f"IF({in_feeds(replaced_feeds)}, 'FETCHED', 'KEPT') AS origin"
    return table.read().selectExpr(
        *FEED_KEY,
        origin_expr,
        "id",
        "title",
        "value",
        "status",
        "org_id",
        "update_time",
    )


@scratch_scope()
def append_unknown_deals(pages: DataFrame, table: Table, as_of: datetime) -> DataFrame:
    """Append the latest version of each fetched deal not already in its slice and return the appended rows."""
    new_deals_df = find_new_rows(
        Intake(pages, DEALS).newest(), table.read(), RECORD_KEY
    )
    return table.append(_add_load_metadata(new_deals_df, table, as_of))


def append_new_deals(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Append fetched deals with new ids. Existing ids are skipped even if the fetched version is newer."""
    table = Warehouse(spark, warehouse_dir).working_copy("wh_deals", data_dir)
    return append_unknown_deals(read_pages(spark, data_dir), table, as_of).select(
        *RECORD_KEY,
        "title",
        "value",
        "currency",
        "status",
        "org_id",
        "user_id",
        "update_time",
    )


def get_purged_history(deals_df: DataFrame) -> DataFrame:
    """Return the history rows whose id is not in the active slice of the same region."""
    active_ids_df = (
        deals_df.filter(f"slice = '{ACTIVE}' AND id IS NOT NULL")
        .select("region", "id")
        .distinct()
    )
    history_df = deals_df.filter(f"slice = '{HIST}'")
    return Lookup(active_ids_df, ["region", "id"]).join(
        history_df, "left_anti", spread_by=["load_row_id"]
    )


def history_purge(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Delete history rows for deals now in the active slice and return the remaining history."""
    table = Warehouse(spark, warehouse_dir).working_copy("wh_deals", data_dir)
    is_history = f"slice = '{HIST}'"
    with scratch_scope():
        table.replace_where(is_history, get_purged_history(table.read()))
    return (
        table.read()
        .filter(is_history)
        .select("load_row_id", "region", "id", "title", "value", "update_time")
    )


def deduplicate_deals(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Keep the latest row per deal in each slice. Rows with a null id cannot be matched, so all are retained."""
    table = Warehouse(spark, warehouse_dir).working_copy("wh_deals", data_dir)
    keyed_df = table.read().select(
        "*", *named(unmatched="IF(id IS NULL, load_row_id, NULL)")
    )
    table.overwrite(
        keep_latest(keyed_df, [*RECORD_KEY, "unmatched"], LOAD_ORDER).drop("unmatched")
    )
    return table.read()


def duplicate_keys(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """List the deal ids duplicated within a slice, with their earliest and latest update times."""
    deals_df = read_current_table(spark, data_dir, "wh_deals", warehouse_dir)
    return find_duplicate_keys(
        deals_df.filter("id IS NOT NULL"), RECORD_KEY, "update_time"
    )


def deal_status_split(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Assign each deal to one of the API's two status feeds, excluding rows with a null ``deleted`` flag."""
    deals_df = read_current_table(spark, data_dir, "wh_deals", warehouse_dir).filter(
        "deleted IS NOT NULL"
    )
    status_feed_expr = f"IF(deleted, '{DELETED_FEED}', '{LIVE_FEED}') AS status_feed"
    return deals_df.selectExpr(
        "load_row_id", status_feed_expr, *RECORD_KEY, "status", "update_time"
    )


def assign_slices(df: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Return one row per input row and matching slice condition, with the slice name in ``new_slice``."""
    slice_exprs = ", ".join(
        f"IF({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return df.select("*", *named(new_slice=f"explode(array({slice_exprs}))")).filter(
        "new_slice IS NOT NULL"
    )


def lifecycle_slice(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Assign deals to the historical, active and inactive slices by ``update_time``. Slices may overlap."""
    update_date = "CAST(update_time AS DATE)"
    run_date = as_of.date()
    conditions = {
        HIST: f"{update_date} < {literal(ACTIVE_SINCE)}",
        ACTIVE: f"{update_date} BETWEEN {literal(ACTIVE_SINCE)} AND {literal(run_date)}",
        INACTIVE: f"{update_date} BETWEEN {literal(run_date - timedelta(INACTIVE_DAYS))} AND {literal(run_date)}",
    }
    sliced_df = assign_slices(
        read_current_table(spark, data_dir, "wh_deals", warehouse_dir), conditions
    )
    return sliced_df.select("load_row_id", "new_slice", "region", "id", "update_time")


def approx_distinct_ids(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct deal ids per feed and load month. A much higher row count indicates duplicates.

    HyperLogLog sketches with 2^14 registers are accurate to about 1% and avoid shuffling individual ids.
    """
    estimate_expr = "coalesce(hll_sketch_estimate(hll_sketch_agg(id, 14)), 0)"
    return (
        read_current_table(spark, data_dir, "wh_deals", warehouse_dir)
        .groupBy(
            *FEED_KEY, *named(load_month="trunc(CAST(loaded_at AS DATE), 'MONTH')")
        )
        .agg(
            *named(
                row_count="count(*)", distinct_ids=f"least({estimate_expr}, count(id))"
            )
        )
    )
