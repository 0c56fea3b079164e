"""Determine which feeds are enabled from the manually maintained feed switches."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.sql_text import named
from quayside.schemas.crm import (
    ACTIVE,
    DEALS,
    ENTITIES,
    HIST,
    INACTIVE,
    PRODUCTS,
    REGIONS,
)
from quayside.sources.inputs import read_input
from quayside.sources.rest import Pull
from quayside.sources.small import create_dataframe, read_configuration

# The API serves deleted and non-deleted deals as two separate feeds.
DELETED_FEED = "deleted"
LIVE_FEED = "all_not_deleted"

COUNTRIES = {"US": "US", "CANADA": "Canada"}

_REGIONS_BY_CODE_SQL = """CASE region_code
    WHEN 1 THEN array('US') WHEN 2 THEN array('CANADA') WHEN 3 THEN array('US', 'CANADA')
END"""


class FeedDisabledError(RuntimeError):
    """Raised when a run is requested for a region where the entity is not enabled."""


def get_enabled_entity_regions(switches: DataFrame) -> DataFrame:
    """Return each ``(entity, region)`` once per switch enabling it. Disabled switches do not override enabled ones."""
    enabled_df = switches.filter("disabled = 0 AND entity IS NOT NULL")
    return enabled_df.select(
        "entity", *named(region=f"explode({_REGIONS_BY_CODE_SQL})")
    )


def enabled_regions(switches: DataFrame) -> dict[str, list[str]]:
    """Return the enabled regions for each entity."""
    regions_by_entity = defaultdict(list)
    for entity, region in sorted(
        set(read_configuration(get_enabled_entity_regions(switches), "feed switches"))
    ):
        regions_by_entity[entity].append(region)
    return dict(regions_by_entity)


def resolve_regions(
    switches: DataFrame, entity: str, requested: Sequence[str] | None = None
) -> list[str]:
    """Return the requested regions, defaulting to all enabled for the entity. Raise if any is disabled."""
    enabled = enabled_regions(switches).get(entity, [])
    disabled = [region for region in requested or () if region not in enabled]
    if disabled:
        raise FeedDisabledError(f"{entity} is switched off in {', '.join(disabled)}")
    return enabled if requested is None else list(requested)


def plan_feeds(switches: DataFrame) -> list[tuple[str, str, str, str | None]]:
    """Return (entity, region, slice, status filter) for every pull required by the enabled feeds.

    Deals need two pulls per feed. Products have no INACTIVE feed; that slice is derived from their history.
    """
    return [
        (entity, region, slice_name, status)
        for entity, regions in enabled_regions(switches).items()
        if entity in ENTITIES
        for region in regions
        for slice_name in (
            (HIST, ACTIVE) if entity == PRODUCTS.name else (HIST, ACTIVE, INACTIVE)
        )
        for status in ((DELETED_FEED, LIVE_FEED) if entity == DEALS.name else (None,))
    ]


def plan_pulls(
    switches: DataFrame,
    saved_filters: Mapping[tuple[str, str, str], str],
    first_pull_id: int,
) -> list[Pull]:
    """Build a pull with a sequential ID for each entry from ``plan_feeds``.

    ``saved_filters`` maps (entity, region, slice) to the ID of the CRM filter that selects the slice.
    Products do not use a filter.
    """
    return [
        Pull(
            pull_id,
            *feed,
            None if feed[0] == PRODUCTS.name else saved_filters[tuple(feed)],
            status,
        )
        for pull_id, (*feed, status) in enumerate(plan_feeds(switches), first_pull_id)
    ]


def enabled_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enabled flag and notification labels for every entity and region.

    The sync jobs apply the same rule through ``resolve_regions``, which rejects disabled feeds.
    """
    all_feeds = [
        {"entity": entity, "region": region, "country": COUNTRIES[region]}
        for entity in ENTITIES
        for region in REGIONS
    ]
    feeds_df = create_dataframe(
        spark, all_feeds, {"entity": "string", "region": "string", "country": "string"}
    )
    enabled_df = (
        get_enabled_entity_regions(read_input(spark, data_dir, "feed_switches"))
        .distinct()
        .selectExpr("*", "true AS is_on")
    )
    return feeds_df.join(enabled_df, ["entity", "region"], "left").select(
        "entity",
        "region",
        *named(
            enabled="is_on IS NOT NULL",
            feed_name="concat(entity, '_', region)",
            table_label="initcap(entity)",
        ),
        "country",
    )


def region_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last non-null setting, by ``switch_no``, for each entity and region."""
    settings_df = (
        read_input(spark, data_dir, "feed_switches")
        .selectExpr(
            "entity", "switch_no", "us_setting AS US", "canada_setting AS CANADA"
        )
        .unpivot(["entity", "switch_no"], list(REGIONS), "region", "setting")
        .filter("entity IS NOT NULL AND setting IS NOT NULL")
    )
    return settings_df.groupBy("entity", "region").agg(
        *named(setting="max_by(setting, switch_no)", switch_no="max(switch_no)")
    )
