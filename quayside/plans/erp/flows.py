"""End-to-end flows from the ERP source to the warehouse: incremental load, full load and key reconciliation.

Each flow records an extract batch and a load batch under the same id, and transfers rows through chunk files.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.sql_text import literal, named, quoted
from quayside.operators.latest import keep_latest
from quayside.operators.merge import INSERTED, KEPT, UPDATED, changed_flags
from quayside.plans.defaults import HISTORY_FLOW, INCREMENTAL_FLOW, KEY_FLOW, RUN_TIME
from quayside.plans.erp.extract import read_extracted_keys, extract_keys, run_extract
from quayside.plans.erp.load import (
    apply_flags,
    reconcile_deletes,
    get_target_table,
    add_deleted_flag,
)
from quayside.plans.erp.outbox import Extract, Outbox, Source, read_sources
from quayside.plans.runs.ledger import Batch, RunLedger
from quayside.plans.runs.settings import FlowSettings
from quayside.plans.runs.watermark import (
    record_loaded_windows,
    set_watermark,
    get_table_windows,
)
from quayside.schemas.control import FULL, INCR, LOAD
from quayside.schemas.erp import AGING_LINES, SENTINEL_KEY, SOURCE_TABLES, SourceTable
from quayside.session import run_concurrently
from quayside.sources.database import Database
from quayside.sources.inputs import read_input
from quayside.sources.keyed_tables import IS_CHANGE, KeyRangeTable
from quayside.sources.scratch import materialize, scratch_scope
from quayside.sources.warehouse import Warehouse

_SHARED_COLUMNS = (
    "last_update_date",
    "last_updated_by",
    "creation_date",
    "object_version_number",
    "attribute1",
    "attribute2",
)


class IncompleteExtractError(RuntimeError):
    """Raised when the row count in an extract's files does not match the extracted row count."""


@scratch_scope()
def run_flow(
    sources: Sequence[Source],
    flow: str,
    warehouse: Warehouse,
    data_dir: str,
    as_of: datetime,
    *,
    load_type: str | None = None,
    chunk_sizes: Mapping[str, int] | None = None,
    after_load: Callable[[Batch], object] | None = None,
) -> int:
    """Extract and load a flow's change window, and return the batch id. ``load_type`` overrides its LOAD_TYPE.

    INCR upserts the rows, soft-deletes those removed from the source and advances the watermark as its final step.
    FULL overwrites each target without reconciling deletes or moving the watermark. ``after_load`` runs inside
    the load batch, for example to build derived tables. A failure leaves the watermark unchanged, so the
    next run reprocesses the same changes.
    """
    parameters = warehouse.working_copy("batch_parameters", data_dir)
    settings = FlowSettings.read(parameters.read(), flow)
    settings = replace(settings, load_type=load_type or settings.load_type)
    ledger = RunLedger(warehouse, as_of, data_dir)
    outbox = Outbox(warehouse, flow)
    window = settings.window(as_of)
    is_incremental = settings.load_type == INCR
    windows = (
        get_table_windows(
            warehouse, flow, window, [source.table.name for source in sources]
        )
        if is_incremental
        else {}
    )

    def exclude_sentinel_key(changes: Source) -> Source:
        """Drop source rows with the sentinel key, which would be indistinguishable from a file's sentinel row."""
        return Source(changes.table, _drop_sentinels(changes.rows, changes.table))

    batch_id, extracts = run_extract(
        sources,
        settings,
        chunk_sizes or {},
        warehouse,
        ledger,
        windows,
        exclude_sentinel_key,
    )

    with ledger.batch(
        flow,
        LOAD,
        batch_id=batch_id,
        **settings.batch_details(window.spanning(windows)),
    ) as batch:

        def load_table(source: Source, extract: Extract) -> None:
            target = get_target_table(warehouse, source.table)
            with batch.job(source="OUTBOX", target=source.table.name):
                audit_columns = named(
                    insert_batch_id=f"{batch_id}L",
                    load_batch_id=f"{batch_id}L",
                    is_deleted="false",
                )
                extracted_df = _drop_sentinels(outbox.read(source.table), source.table)
                staged = _stage_and_validate(extracted_df, extract).select(
                    "*", *audit_columns
                )
                if is_incremental and target.exists():
                    _merge_with_soft_deletes(staged, source, target)
                else:
                    target.overwrite(staged)

        run_concurrently(
            warehouse.spark,
            [partial(load_table, *pair) for pair in zip(sources, extracts)],
        )
        if after_load:
            after_load(batch)

    if is_incremental and window.start is not None:
        record_loaded_windows(warehouse, flow, windows)
        set_watermark(parameters, flow, extracted_to=window.end)
    return batch_id


def _drop_sentinels(df: DataFrame, table: SourceTable) -> DataFrame:
    return df.filter(f"{quoted(table.key)} != {SENTINEL_KEY}")


def _stage_and_validate(df: DataFrame, extract: Extract) -> DataFrame:
    """Materialize an extract's rows so that its files are parsed only once, and validate the row count."""
    staged = materialize(df)
    if (staged_count := staged.count()) != extract.row_count:
        raise IncompleteExtractError(
            f"{extract.table.name}: {extract.row_count} rows extracted, {staged_count} arrived"
        )
    return staged


def _merge_with_soft_deletes(
    staged: DataFrame, source: Source, target: KeyRangeTable
) -> None:
    """Upsert the staged rows together with soft-delete flag updates, computed in one pass over the source keys."""
    source_keys = source.rows.select(*target.keys)
    # Treat an empty source as an upstream failure and leave the flags unchanged, as in ``reconcile_deletes``.
    flag_updates = changed_flags(target.read(), source_keys, target.keys).filter(
        literal(not source_keys.isEmpty())
    )

    def resolve_versions(df: DataFrame) -> DataFrame:
        original_batch_id = F.expr(
            f"min_by(insert_batch_id, {IS_CHANGE}) {target.over_key}"
        )
        flagged_df = apply_flags(target, df).withColumn(
            "insert_batch_id", original_batch_id
        )
        return keep_latest(
            flagged_df, target.group, [source.table.change_column, IS_CHANGE]
        )

    target.merge(
        staged.unionByName(materialize(flag_updates), allowMissingColumns=True),
        resolve_versions,
    )


def incremental_load(
    spark: SparkSession,
    data_dir: str,
    *,
    flow: str = INCREMENTAL_FLOW,
    database: Database | None = None,
    warehouse_dir: str | None = None,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Run the daily incremental load of the aging lines. Returns every target row with this run's merge action."""
    warehouse = Warehouse(spark, warehouse_dir)
    target = get_target_table(warehouse, AGING_LINES, data_dir)
    sources = read_sources(spark, data_dir, [AGING_LINES], database)
    batch_id = run_flow(sources, flow, warehouse, data_dir, as_of, load_type=INCR)
    action_expr = f"""CASE {batch_id}
        WHEN insert_batch_id THEN '{INSERTED}' WHEN load_batch_id THEN '{UPDATED}' ELSE '{KEPT}'
    END AS action"""
    return target.read().selectExpr(
        *map(quoted, AGING_LINES.columns), action_expr, "is_deleted"
    )


def full_load(
    spark: SparkSession,
    data_dir: str,
    *,
    flow: str = HISTORY_FLOW,
    database: Database | None = None,
    warehouse_dir: str | None = None,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Reload every source table from the configured start date. Returns the main columns that all targets share."""
    warehouse = Warehouse(spark, warehouse_dir)
    targets = [get_target_table(warehouse, table, data_dir) for table in SOURCE_TABLES]
    sources = read_sources(spark, data_dir, SOURCE_TABLES, database)
    run_flow(sources, flow, warehouse, data_dir, as_of, load_type=FULL)
    target_dfs = (
        target.read().select(
            *named(table_name=literal(table.name), row_id=quoted(table.key)),
            *_SHARED_COLUMNS,
        )
        for table, target in zip(SOURCE_TABLES, targets)
    )
    return reduce(DataFrame.union, target_dfs)


def reconcile_from_source(
    spark: SparkSession,
    data_dir: str,
    *,
    flow: str = KEY_FLOW,
    database: Database | None = None,
    warehouse_dir: str | None = None,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Extract and load a key snapshot of the aging lines, then soft-delete the target rows missing from it."""
    warehouse = Warehouse(spark, warehouse_dir)
    ledger = RunLedger(warehouse, as_of, data_dir)
    target = get_target_table(warehouse, AGING_LINES, data_dir)
    sources = read_sources(spark, data_dir, [AGING_LINES], database)
    catalog = read_input(spark, data_dir, "job_catalog")
    with scratch_scope():
        batch_id, [extract] = extract_keys(sources, catalog, flow, warehouse, ledger)
        with ledger.batch(flow, LOAD, batch_id=batch_id, load_type=FULL):
            source_keys = _stage_and_validate(
                read_extracted_keys(Outbox(warehouse, flow), extract.table), extract
            )
            reconcile_deletes(source_keys, AGING_LINES, target, warehouse, as_of)
    return add_deleted_flag(target.read()).select(
        AGING_LINES.key, AGING_LINES.change_column, "is_deleted"
    )
