"""Streaming ingestion of landed API pages."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.sql_text import quoted
from quayside.plans.crm.intake import Intake
from quayside.plans.crm.pages import VERSION_ORDER
from quayside.schemas.crm import RECORD_KEY, Entity
from quayside.session import run_concurrently
from quayside.sources.keyed_tables import MergeOnReadTable
from quayside.sources.scratch import scratch_scope
from quayside.sources.warehouse import Warehouse
from quayside.streaming.runner import start


def get_live_table(warehouse: Warehouse, entity: Entity) -> MergeOnReadTable:
    """Return the table holding the latest version of each entity record, with its source page and position."""
    return MergeOnReadTable(
        warehouse.table("live", entity.name), RECORD_KEY, VERSION_ORDER
    )


def start_entity_sync(
    pages: DataFrame,
    warehouse: Warehouse,
    entity: Entity,
    fields: Sequence[str] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Upsert records from landed pages into an entity's live table. ``fields`` defaults to all manifest fields.

    A stream cannot wait for a pull to complete, so pages are processed independently and invalid ones are
    quarantined. Each row's source page and position break ties, so arrival order and replays do not affect the result.
    """
    table = get_live_table(warehouse, entity)

    @scratch_scope()
    def merge_batch(batch_df: DataFrame, _: int) -> None:
        intake = Intake(batch_df, entity, fields)
        records_df = intake.records(whole_pulls=False).selectExpr(
            *map(quoted, intake.columns), "page_id", "position"
        )
        run_concurrently(
            warehouse.spark,
            [partial(table.add, records_df), partial(intake.set_aside, warehouse)],
        )

    return start(
        pages.writeStream.foreachBatch(merge_batch),
        warehouse,
        f"sync_{entity.name}",
        every,
    )
