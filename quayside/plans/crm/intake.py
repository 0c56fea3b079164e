"""Staging step for every CRM load: parse an entity's pages once and separate valid records from rejects."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.json_values import (
    array_items,
    as_json,
    is_object,
    json_text,
    get_json_field,
    read_json,
    with_field_default,
)
from quayside.functions.sql_text import bind, literal, named, quoted
from quayside.operators.conform import conform_records
from quayside.operators.latest import keep_latest
from quayside.operators.lookup import Lookup
from quayside.plans.crm.feeds import DELETED_FEED, LIVE_FEED
from quayside.plans.crm.pages import (
    IS_INVALID_PAGE,
    OK,
    PAGINATION_COLUMNS,
    VERSION_ORDER,
    explode_page_records,
)
from quayside.schemas.crm import FEED_KEY, PERSONS, PRODUCTS, RECORD_KEY, Entity
from quayside.sources.scratch import materialize
from quayside.sources.small import read_configuration
from quayside.sources.warehouse import Warehouse

_PICTURE_EXPR = with_field_default(
    get_json_field("record", "picture_id"), "file_size", 0
)

# Derived columns either correct a manifest field or are appended after the manifest columns.
_DERIVED_COLUMNS = {
    PERSONS.name: {
        "picture_id": bind(_PICTURE_EXPR, "picture", json_text("picture")),
        "picture_file_size": bind(
            get_json_field(_PICTURE_EXPR, "file_size"),
            "size",
            read_json("size", "bigint"),
        ),
    },
    PRODUCTS.name: {
        "price_count": f"array_size({array_items(get_json_field('record', 'prices'))})"
    },
}


@dataclass(frozen=True)
class Feed:
    """Ingestion statistics for one region and slice.

    Attributes:
        staged_rows: the number of usable records before deduplication.
        is_whole: whether the feed has a successful pull; with status filters, one for each of the two statuses.
    """

    region: str
    slice: str
    pulls: int = 0
    broken_pulls: int = 0
    staged_rows: int = 0
    is_whole: bool = False


def in_feeds(feeds: Iterable[Feed]) -> str:
    """Build a SQL predicate matching rows that belong to any of the given feeds."""
    conditions = [
        f"region = {literal(feed.region)} AND slice = {literal(feed.slice)}"
        for feed in feeds
    ]
    return " OR ".join(conditions) or "false"


class Intake:
    """An entity's pages, parsed, conformed and materialized once for downstream steps.

    ``fields`` restricts processing to a subset of manifest fields, which must include ``id`` and ``update_time``.
    """

    def __init__(
        self, pages_df: DataFrame, entity: Entity, fields: Sequence[str] = ()
    ) -> None:
        derived_exprs = {} if fields else _DERIVED_COLUMNS.get(entity.name, {})
        self.entity = entity
        self.columns = list(
            dict.fromkeys([*FEED_KEY, *(fields or entity.manifest), *derived_exprs])
        )

        exploded_df = explode_page_records(
            pages_df.filter(f"entity = {literal(entity.name)}"), keep_pages=True
        )
        validation_exprs = {
            "is_record": is_object("record"),
            "unkeyed_text": f"IF(id IS NULL, {as_json('record')}, NULL)",
        }
        extra_columns = {
            name: F.expr(expression)
            for name, expression in (derived_exprs | validation_exprs).items()
        }
        self._rows = materialize(
            conform_records(exploded_df, entity, fields)
            .withColumns(extra_columns)
            .drop("record")
        )

    def newest(self, whole_pulls: bool = True) -> DataFrame:
        """Return the latest record for each ID in each region and slice.

        With ``whole_pulls``, a pull is excluded if any of its pages lacks a data array, because a partial
        pull would look as if records had been removed from the feed.
        """
        latest_df = keep_latest(self.records(whole_pulls), RECORD_KEY, VERSION_ORDER)
        return latest_df.selectExpr(*map(quoted, self.columns))

    def records(self, whole_pulls: bool = True) -> DataFrame:
        """Return all versions of the records with a non-null ID."""
        valid_df = self._rows.filter("id IS NOT NULL")
        if whole_pulls and self._spoiled_pulls.count:
            return self._spoiled_pulls.join(
                valid_df, "left_anti", spread_by=["page_id"]
            )
        return valid_df

    def page_links(self) -> DataFrame:
        """Return one row of pagination metadata per page. Records are not counted, so ``record_count`` is 0."""
        page_columns = (
            "entity",
            *FEED_KEY,
            "status_filter",
            "pull_id",
            "page_id",
            "page_state",
            *PAGINATION_COLUMNS,
        )
        return self._rows.filter("position IS NULL OR position = 0").select(
            *page_columns, *named(record_count="0")
        )

    @cached_property
    def feeds(self) -> list[Feed]:
        """Statistics for each feed that has at least one page."""
        pull_stats_df = self._rows.groupBy(*FEED_KEY, "pull_id").agg(
            *named(
                status="max(status_filter)",
                is_broken=f"bool_or({IS_INVALID_PAGE})",
                records="count_if(is_record)",
            )
        )
        is_complete = f"every(broken < pulls) AND count_if(status IN ('{DELETED_FEED}', '{LIVE_FEED}')) != 1"
        feed_stats_df = (
            self._spoiled_pulls.join(pull_stats_df, "left", spread_by=FEED_KEY)
            .groupBy(*FEED_KEY, "status")
            .agg(
                *named(
                    pulls="count(*)",
                    broken="count_if(is_broken)",
                    staged="sum(IF(is_spoiled, 0, records))",
                )
            )
            .groupBy(*FEED_KEY)
            .agg(
                *named(
                    pulls="sum(pulls)",
                    broken="sum(broken)",
                    staged="sum(staged)",
                    whole=is_complete,
                )
            )
        )
        return [
            Feed(*row) for row in sorted(read_configuration(feed_stats_df, "feeds"))
        ]

    def set_aside(self, warehouse: Warehouse) -> None:
        """Quarantine invalid pages and elements without an ID, along with their raw text."""
        rejection_columns = named(
            position="coalesce(position, -1)",
            reason=f"CASE WHEN {IS_INVALID_PAGE} THEN page_state WHEN is_record THEN 'NO_ID' ELSE 'NOT_A_RECORD' END",
            text="coalesce(broken_body, unkeyed_text)",
        )
        rejected_df = self._rows.filter(
            f"{IS_INVALID_PAGE} OR unkeyed_text IS NOT NULL"
        )
        rejected_df = rejected_df.select(
            *FEED_KEY, "pull_id", "page_id", *rejection_columns
        )
        warehouse.table("quarantine", self.entity.name).append_missing(
            rejected_df, ["page_id", "position"]
        )

    @cached_property
    def _spoiled_pulls(self) -> Lookup:
        excluded_pulls_df = (
            self._rows.filter(f"page_state != '{OK}'").select("pull_id").distinct()
        )
        return Lookup(
            excluded_pulls_df.selectExpr("pull_id", "true AS is_spoiled"), ["pull_id"]
        )
