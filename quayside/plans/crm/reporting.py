"""Reporting tables derived from the CRM data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.json_values import (
    array_items,
    is_object,
    get_json_field,
    read_json,
)
from quayside.functions.readable import read_text
from quayside.functions.sql_text import named
from quayside.operators.conform import conform_records
from quayside.operators.intervals import build_validity_periods
from quayside.operators.latest import keep_latest
from quayside.operators.lookup import Lookup
from quayside.plans.crm.intake import Intake
from quayside.plans.crm.loaded_deals import current_deals
from quayside.plans.crm.pages import (
    VERSION_ORDER,
    page_records,
    read_pages,
    add_identity_columns,
)
from quayside.schemas.columns import parse_schema
from quayside.schemas.crm import IDENTITY, ORGANIZATIONS, PRODUCTS
from quayside.session import run_concurrently
from quayside.sources.inputs import read_input
from quayside.sources.scratch import scratch_scope
from quayside.sources.warehouse import Warehouse, read_current_table

PRICE_FIELDS = parse_schema(
    "currency string, price decimal(18,4), cost decimal(18,4), overhead_cost decimal(18,4)"
)


def product_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the price list of each product's latest version into one row per price."""
    intake = Intake(
        read_pages(spark, data_dir), PRODUCTS, fields=[*IDENTITY, "name", "prices"]
    )
    prices_df = keep_latest(
        intake.records(), ["region", "id"], VERSION_ORDER
    ).selectExpr(
        "region",
        "id AS product_id",
        "name",
        f"posexplode({array_items('parse_json(prices)')}) AS (position, entry)",
    )
    fields = {
        name: read_json(get_json_field("entry", name), sql_type)
        for name, sql_type in PRICE_FIELDS.items()
    }
    return prices_df.filter(is_object("entry")).select(
        "region", "product_id", "position", "name", *named(**fields)
    )


def get_organization_names(pages_df: DataFrame) -> DataFrame:
    """Return ``region``, ``id`` and ``name`` from each organization's latest version across all pages."""
    records_df = add_identity_columns(
        page_records(pages_df.filter(f"entity = '{ORGANIZATIONS.name}'"))
    ).filter("id IS NOT NULL")
    versions_df = conform_records(records_df, ORGANIZATIONS, ["name"])
    return keep_latest(versions_df, ["region", "id"], VERSION_ORDER).select(
        "region", "id", "name"
    )


def get_person_names(staged_df: DataFrame) -> DataFrame:
    """Return ``region``, ``id`` and ``name`` from each person's latest staged row."""
    identity_exprs = {
        name: read_text(name, sql_type) for name, sql_type in IDENTITY.items()
    }
    versions_df = staged_df.select(
        "staged_row_id", "region", "name", *named(**identity_exprs)
    ).filter("id IS NOT NULL")
    return keep_latest(
        versions_df, ["region", "id"], ["update_time", "staged_row_id"]
    ).select("region", "id", "name")


def join_deal_parties(
    deals_df: DataFrame, organizations_df: DataFrame, persons_df: DataFrame
) -> DataFrame:
    """Join each deal to its organization and person names and flag whether each foreign key resolves.

    Both joins use ``Lookup`` because the join keys are skewed: a few customers own a large share
    of the deals, and many deals have no organization or person.
    """

    def build_lookup(parties_df: DataFrame, role: str) -> Lookup:
        renamed_df = parties_df.selectExpr(
            "region",
            f"id AS {role}_id",
            f"name AS {role}_name",
            f"true AS {role}_found",
        )
        return Lookup(renamed_df, ["region", f"{role}_id"])

    def build_party_columns(role: str) -> list[str]:
        status_expr = f"CASE WHEN {role}_id IS NULL THEN 'NONE' WHEN {role}_found THEN 'FOUND' ELSE 'DANGLING' END"
        return [
            f"{role}_id",
            f"{status_expr} AS {role}_link",
            f"{role}_name AS current_{role}_name",
        ]

    joined_df = deals_df.select("region", "id", "org_id", "person_id")
    lookup_tasks = [
        partial(build_lookup, organizations_df, "org"),
        partial(build_lookup, persons_df, "person"),
    ]
    for lookup in run_concurrently(deals_df.sparkSession, lookup_tasks):
        joined_df = lookup.join(joined_df, "left", spread_by=["id"])
    return joined_df.selectExpr(
        "region", "id", *build_party_columns("org"), *build_party_columns("person")
    )


def deals_with_parties(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the table of current deals with their organization and person, flagging dangling foreign keys."""
    table = Warehouse(spark, warehouse_dir).table("derived", "deals_with_parties")
    with scratch_scope():
        table.overwrite(
            join_deal_parties(
                current_deals(
                    read_current_table(spark, data_dir, "wh_deals", warehouse_dir)
                ),
                get_organization_names(read_pages(spark, data_dir)),
                get_person_names(read_input(spark, data_dir, "staged_persons")),
            )
        )
    return table.read()


def organization_deal_totals(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate counts and values of current, non-deleted deals by status for each organization and currency."""

    def sum_value_for(status: str) -> str:
        return f"CAST(coalesce(sum(value) FILTER (WHERE status = '{status}'), 0) AS DECIMAL(28, 4))"

    deals_df = current_deals(
        read_current_table(spark, data_dir, "wh_deals", warehouse_dir)
    ).filter("deleted IS NOT TRUE")
    return deals_df.groupBy("region", "org_id", "currency").agg(
        *named(
            deals="count(*)",
            open_deals="count_if(status = 'open')",
            won_deals="count_if(status = 'won')",
            lost_deals="count_if(status = 'lost')",
            open_value=sum_value_for("open"),
            won_value=sum_value_for("won"),
            last_update="max(update_time)",
        )
    )


def deal_version_history(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history from each deal's repeated loads, with version numbers and validity periods."""
    deals_df = read_current_table(spark, data_dir, "wh_deals", warehouse_dir).filter(
        "id IS NOT NULL"
    )
    versions_df = deals_df.select(
        "region", "id", "update_time", "load_row_id", "status", "stage_id", "value"
    )
    return build_validity_periods(
        versions_df, ["region", "id"], "update_time", tiebreak=["load_row_id"]
    ).selectExpr(
        "region",
        "id",
        "CAST(version_no AS INT) AS version_no",
        "update_time AS valid_from",
        "valid_to",
        "status",
        "stage_id",
        "value",
    )
