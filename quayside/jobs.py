"""Registry of batch and streaming jobs that can be run by name, for example from the CLI."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.plans.crm import (
    arrivals,
    feeds,
    loaded_deals,
    pages,
    pulls,
    reporting,
    staging,
    sync,
    win_model,
)
from quayside.plans.erp import (
    catalog_load,
    catalog_runs,
    derived,
    extract,
    facts,
    flows,
    head_count,
    landing,
    load,
    recovery,
    repair,
    sizing,
)
from quayside.plans.runs import (
    causes,
    failures,
    logs,
    opening,
    settings,
    status,
    watermark,
)
from quayside.schemas.crm import ENTITIES
from quayside.schemas.erp import SOURCE_TABLES
from quayside.streaming.crm import start_entity_sync
from quayside.streaming.landing import start_raw_ingest, start_upsert
from quayside.streaming.monitoring import start_error_counts, start_status_board

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        feeds.enabled_feeds,
        feeds.region_setting,
        pages.page_explode,
        pages.json_encode_structs,
        pages.manifest_drift,
        pulls.rest_paged_scan,
        arrivals.feed_arrival_check,
        arrivals.fetch_and_sync,
        sync.sync_deals,
        sync.sync_organizations,
        sync.sync_persons,
        sync.sync_products,
        sync.sync_all_feeds,
        loaded_deals.refresh_deal_slices,
        loaded_deals.append_new_deals,
        loaded_deals.history_purge,
        loaded_deals.deduplicate_deals,
        loaded_deals.duplicate_keys,
        loaded_deals.deal_status_split,
        loaded_deals.lifecycle_slice,
        loaded_deals.approx_distinct_ids,
        staging.stage_deals_csv,
        staging.positional_load,
        staging.nested_default,
        staging.retype_nested_text,
        reporting.product_prices,
        reporting.deals_with_parties,
        reporting.organization_deal_totals,
        reporting.deal_version_history,
        win_model.deal_win_model,
        win_model.score_deals,
        sizing.table_row_counts,
        sizing.load_row_count_report,
        sizing.tables_by_size,
        sizing.load_summary,
        sizing.chunk_ranges,
        sizing.classify_jobs,
        sizing.control_extremes,
        sizing.approx_chunk_bounds,
        extract.extract_aging_lines,
        extract.extract_accounts,
        extract.extract_run,
        extract.extract_key_snapshot,
        extract.global_row_number,
        repair.repair_aging_extract,
        landing.raw_file_records,
        landing.route_landed_files,
        landing.validate_landed_files,
        landing.overlap_and_late_rows,
        load.load_landed_incremental,
        load.load_landed_accounts,
        load.key_reconciliation,
        load.merge_upsert,
        load.merge_insert_only,
        load.source_target_audit,
        catalog_load.load_all_landed_tables,
        recovery.resume_stopped_load,
        recovery.catch_up_daily_loads,
        catalog_runs.load_run,
        catalog_runs.nightly_run,
        catalog_runs.reconcile_all_tables,
        flows.incremental_load,
        flows.full_load,
        flows.reconcile_from_source,
        derived.derived_tables_by_depth,
        facts.refresh_aging_fact,
        head_count.head_count_fact,
        settings.parameter_pivot,
        status.current_run_status,
        status.latest_batches,
        status.daily_run_report,
        status.window_gaps,
        status.approx_run_durations,
        opening.open_extract_batches,
        opening.open_load_batches,
        opening.open_jobs,
        watermark.advance_watermark,
        watermark.lookback_extract,
        logs.newest_log_file,
        logs.error_context,
        logs.error_summary_text,
        logs.recurring_errors,
        failures.failure_log,
        causes.failure_message_groups,
    )
}


class StreamingJob(NamedTuple):
    """A streaming job definition: its input table name and the function that starts the query."""

    input_name: str
    start: Callable[..., StreamingQuery]


STREAMS = {
    "raw_ingest": StreamingJob("landed_lines", start_raw_ingest),
    "status_board": StreamingJob("run_ledger", start_status_board),
    "error_counts": StreamingJob("task_logs", start_error_counts),
    **{
        f"upsert_{table.name.lower()}": StreamingJob(
            "landed_lines", partial(start_upsert, table=table)
        )
        for table in SOURCE_TABLES
    },
    **{
        f"sync_{name.lower()}": StreamingJob(
            "crm_pages", partial(start_entity_sync, entity=entity)
        )
        for name, entity in ENTITIES.items()
    },
}
