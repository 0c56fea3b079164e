"""Load typed ERP tables into the operational data store (ODS): merge rows and apply soft deletes."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.sql_text import literal, named, quoted
from quayside.operators.compare import diff_tables
from quayside.operators.merge import changed_flags, find_new_rows, upsert
from quayside.plans.defaults import INCREMENTAL_FLOW, RUN_TIME
from quayside.plans.erp.commits import get_committed_files_table, get_pending_lines
from quayside.plans.erp.landing import (
    IS_VALID,
    LINEAGE,
    filter_lines_by_table,
    parse_lines,
    quarantine_lines,
    read_landed_lines,
    get_valid_rows,
)
from quayside.plans.runs.ledger import RunLedger
from quayside.schemas.columns import parse_schema
from quayside.schemas.control import INCR, LOAD
from quayside.schemas.erp import ACCOUNTS, AGING_LINES, SourceTable
from quayside.session import run_concurrently
from quayside.sources.inputs import read_input
from quayside.sources.keyed_tables import KeyRangeTable
from quayside.sources.scratch import materialize, scratch_scope
from quayside.sources.warehouse import Warehouse, read_current_table

logger = logging.getLogger(__name__)

REFUSED_SNAPSHOTS = parse_schema("table_name string, refused_at timestamp_ntz")

# Input tables with the ODS data that predates this warehouse, used to seed the targets.
_LOADED_BEFORE = {AGING_LINES.name: "ods_aging_period_lines"}


def get_target_table(
    warehouse: Warehouse, table: SourceTable, data_dir: str | None = None
) -> KeyRangeTable:
    """Return a source table's ODS target, seeded with any previously loaded data if ``data_dir`` is given."""
    target = warehouse.keyed_table("ods", table.name, [table.key])
    seed_table_name = _LOADED_BEFORE.get(table.name)
    return (
        target.start_from(data_dir, seed_table_name)
        if data_dir and seed_table_name
        else target
    )


def merge_parsed(
    parsed: DataFrame, table: SourceTable, target: KeyRangeTable, warehouse: Warehouse
) -> None:
    """Quarantine the invalid lines from ``parse_lines``, drop sentinels and merge the valid rows into the target.

    The latest version of each key is kept, with ties going to the line that landed last. Lineage is stored
    with each row, so merges are idempotent and order-independent.
    """
    merge = partial(
        target.merge_newest,
        get_valid_rows(parsed, table),
        [table.change_column, *LINEAGE],
    )
    run_concurrently(
        warehouse.spark, [partial(quarantine_lines, parsed, warehouse), merge]
    )


@scratch_scope()
def load_lines(
    lines: DataFrame, table: SourceTable, target: KeyRangeTable, warehouse: Warehouse
) -> None:
    """Parse any subset of a table's landed lines once and merge them into the target."""
    merge_parsed(materialize(parse_lines(lines, table)), table, target, warehouse)


def commit_parsed(
    parsed: DataFrame,
    table: SourceTable,
    target: KeyRangeTable,
    warehouse: Warehouse,
    run_no: int = 1,
) -> None:
    """Merge the parsed lines of whole files, then record those files as committed by run ``run_no`` of the batch."""
    merge_parsed(parsed, table, target, warehouse)
    aggregations = named(
        modified_at="max(modified_at)",
        run_no=str(run_no),
        valid_lines=f"count_if({IS_VALID})",
    )
    get_committed_files_table(warehouse, table.name).append(
        parsed.groupBy("file_name").agg(*aggregations)
    )


@scratch_scope()
def load_new_lines(
    lines: DataFrame, table: SourceTable, target: KeyRangeTable, warehouse: Warehouse
) -> None:
    """Merge the table's uncommitted files. If there are none, nothing is parsed or written."""
    pending_lines = get_pending_lines(
        filter_lines_by_table(lines, table.name),
        get_committed_files_table(warehouse, table.name),
    )
    if pending_lines is not None:
        commit_parsed(
            materialize(parse_lines(pending_lines, table)), table, target, warehouse
        )


def _load_landed(
    spark: SparkSession,
    data_dir: str,
    table: SourceTable,
    flow: str,
    warehouse_dir: str | None,
    as_of: datetime,
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_dir)
    target = get_target_table(warehouse, table, data_dir)
    ledger = RunLedger(warehouse, as_of, data_dir)
    with ledger.batch(flow, LOAD, load_type=INCR) as batch, batch.job(
        source="LANDING", target=table.name
    ):
        load_new_lines(read_landed_lines(spark, data_dir), table, target, warehouse)
    return target.read().selectExpr(*map(quoted, table.columns), "source_file")


def load_landed_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    flow: str = INCREMENTAL_FLOW,
    warehouse_dir: str | None = None,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Run the daily incremental load: merge the landed aging extracts into the ODS as one ledger batch."""
    return _load_landed(spark, data_dir, AGING_LINES, flow, warehouse_dir, as_of)


def load_landed_accounts(
    spark: SparkSession,
    data_dir: str,
    *,
    flow: str = INCREMENTAL_FLOW,
    warehouse_dir: str | None = None,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Merge all landed chunk files of the wide ledger-account table into a single typed target."""
    return _load_landed(spark, data_dir, ACCOUNTS, flow, warehouse_dir, as_of)


def reconcile_deletes(
    live_keys: DataFrame,
    table: SourceTable,
    target: KeyRangeTable,
    warehouse: Warehouse,
    as_of: datetime,
) -> None:
    """Store a snapshot of the source keys and soft-delete target rows missing from it. Reject an empty snapshot."""
    if live_keys.isEmpty():
        record_rejected_snapshot(table.name, warehouse, as_of)
    else:
        snapshot = warehouse.table("ods", table.keys_only().name)
        snapshot.overwrite(live_keys.select(table.key).distinct())
        flag_missing(target, snapshot.read())


def record_rejected_snapshot(
    table_name: str, warehouse: Warehouse, as_of: datetime
) -> None:
    """Record in ``control/refused_snapshots`` that a table's soft-delete flags were left unchanged.

    An empty snapshot is far more likely to indicate a failed extract than a truncated source table.
    """
    logger.warning("no usable key snapshot of %s", table_name)
    record = {"table_name": table_name, "refused_at": as_of}
    warehouse.table("control", "refused_snapshots").append_records(
        [record], REFUSED_SNAPSHOTS
    )


@scratch_scope()
def flag_missing(target: KeyRangeTable, live_keys: DataFrame) -> None:
    """Soft-delete rows missing from ``live_keys`` and unflag the rest. Unchanged key ranges are not rewritten."""
    flag_updates_df = materialize(changed_flags(target.read(), live_keys, target.keys))
    target.merge(flag_updates_df, partial(apply_flags, target))


def apply_flags(target: KeyRangeTable, rows: DataFrame) -> DataFrame:
    """During a merge, set each key's ``is_deleted`` from its ``changed_flags`` row, then drop those update rows."""
    is_deleted = F.expr(f"coalesce(max(now_deleted) {target.over_key}, is_deleted)")
    return (
        add_deleted_flag(rows)
        .withColumn("is_deleted", is_deleted)
        .filter("now_deleted IS NULL")
        .drop("now_deleted")
    )


def add_deleted_flag(target_df: DataFrame) -> DataFrame:
    """Default ``is_deleted`` to false where it is null or missing, as it is for rows not yet reconciled."""
    has_flag_column = "is_deleted" in target_df.columns
    return target_df.withColumn(
        "is_deleted", F.expr("is_deleted IS TRUE" if has_flag_column else "false")
    )


def key_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Soft-delete the aging lines that were deleted at the source, according to the landed key snapshot."""
    warehouse = Warehouse(spark, warehouse_dir)
    key_table = AGING_LINES.keys_only()
    target = get_target_table(warehouse, AGING_LINES, data_dir)
    landed_keys = get_valid_rows(
        parse_lines(read_input(spark, data_dir, "landed_lines"), key_table), key_table
    )
    reconcile_deletes(landed_keys, AGING_LINES, target, warehouse, as_of)
    return add_deleted_flag(target.read()).select(
        AGING_LINES.key, "aging_period_id", "last_update_date", "is_deleted"
    )


def merge_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    keys: Sequence[str] = (AGING_LINES.key,),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Upsert the full aging source into its target by key: replace matched rows and insert the rest."""
    target = get_target_table(Warehouse(spark, warehouse_dir), AGING_LINES, data_dir)
    merged_df = upsert(
        target.read(), read_input(spark, data_dir, "ap_aging_period_lines"), keys
    )
    target.overwrite(
        merged_df.drop("last_upsert_action").withColumnRenamed(
            "action", "last_upsert_action"
        )
    )
    return target.read().selectExpr(
        *map(quoted, AGING_LINES.columns), "last_upsert_action AS action"
    )


def merge_insert_only(
    spark: SparkSession,
    data_dir: str,
    *,
    keys: Sequence[str] = (AGING_LINES.key,),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Append only source rows with new keys to the aging target; existing rows are not rewritten."""
    target = get_target_table(Warehouse(spark, warehouse_dir), AGING_LINES, data_dir)
    existing_df = target.read()
    inserted_df = target.append(
        find_new_rows(
            read_input(spark, data_dir, "ap_aging_period_lines"), existing_df, keys
        )
    )

    def add_inserted_flag(df: DataFrame, inserted: bool) -> DataFrame:
        return df.selectExpr(
            *map(quoted, AGING_LINES.columns), f"{literal(inserted)} AS inserted"
        )

    return add_inserted_flag(existing_df, False).union(
        add_inserted_flag(inserted_df, True)
    )


def source_target_audit(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """List every aging line that is missing from the warehouse, deleted at the source, stale or changed."""
    source_df = read_input(spark, data_dir, "ap_aging_period_lines")
    target_df = read_current_table(
        spark, data_dir, "ods_aging_period_lines", warehouse_dir
    )
    return diff_tables(
        source_df, target_df, [AGING_LINES.key], AGING_LINES.change_column
    )
