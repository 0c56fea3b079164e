"""Test each stream with out-of-order micro-batches, a restart after each batch and a replay of the last one."""

import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quayside.plans.erp.load import get_target_table
from quayside.plans.erp.load_sql import LOAD_LANDED_INCREMENTAL_SQL
from quayside.schemas.crm import DEALS
from quayside.schemas.erp import AGING_LINES
from quayside.sources.inputs import INPUT_TABLES, stream_input
from quayside.streaming import crm, landing, monitoring
from tests.builders import (
    at,
    make_task_attempt,
    make_ledger_event,
    make_landed_rows,
    page,
)
from tests.odd_tables import AGING_TARGET, LANDED_LINES
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    collect_sorted_rows,
    write_inputs,
)


@pytest.fixture
def feed(spark, tmp_path, warehouse):
    def run_stream(input_name: str, rows: list, start_query) -> None:
        input_dir = tmp_path / "arrivals"
        input_dir.mkdir()
        shuffled_rows = random.Random(8).sample(rows, len(rows))

        def process_available() -> None:
            start_query(
                stream_input(spark, str(input_dir), input_name), warehouse
            ).awaitTermination()

        for batch_id in range(3):
            pq.write_table(
                make_arrow_table(INPUT_TABLES[input_name], shuffled_rows[batch_id::3]),
                input_dir / f"{batch_id}.parquet",
            )
            process_available()

        # Simulate a crash between the last batch's writes and its checkpoint commit, forcing a replay.
        [commit_file] = Path(warehouse.path, "checkpoints").glob("*/commits/2")
        commit_file.unlink()
        commit_file.with_name(".2.crc").unlink(missing_ok=True)
        process_available()
        assert commit_file.exists()
        process_available()

    return run_stream


def test_raw_ingest_writes_each_line_exactly_once(feed, warehouse):
    lines = make_landed_rows(
        "T_UCM1.csv", "2024-03-01", ["H", "a", "a", ""]
    ) + make_landed_rows("007_UCM1.csv", "2020-01-01", ["H", "a"])
    feed(
        "landed_lines",
        lines + make_landed_rows("notes.txt", "2024-03-01", ["x", "y"]),
        landing.start_raw_ingest,
    )
    assert collect_sorted_rows(
        landing.read_raw_lines(warehouse), "table_name", "line_no", "line"
    ) == [
        ("007", 2, "a"),
        ("T", 2, "a"),
        ("T", 3, "a"),
        ("T", 4, ""),
    ]


def test_streaming_upsert_matches_batch_load(feed, tmp_path, warehouse):
    data_dir = write_inputs(
        tmp_path / "data",
        landed_lines=LANDED_LINES,
        ods_aging_period_lines=AGING_TARGET,
    )
    target = get_target_table(warehouse, AGING_LINES, data_dir)
    feed("landed_lines", LANDED_LINES, partial(landing.start_upsert, table=AGING_LINES))
    assert_matches_sql(
        target.read().select(*AGING_LINES.columns, "source_file"),
        LOAD_LANDED_INCREMENTAL_SQL,
        data_dir,
    )
    quarantined_df = warehouse.table("quarantine", "landed_lines").read()
    assert collect_sorted_rows(quarantined_df, "line_no") == list(
        zip([2, 3, 4, 5, 6, 7, 8, 10, 11])
    )


def test_live_deals_keep_latest_version_regardless_of_arrival_order(feed, warehouse):
    update_times = [
        "2024-01-02 00:00:00",
        "2024-01-03 00:00:00",
        "2024-01-03 00:00:00",
        "2020-01-01 00:00:00",
        None,
    ]
    pages = [
        page(n, [{"id": 1, "update_time": time, "title": f"page {n}"}], pull=1)
        for n, time in enumerate(update_times, 1)
    ]
    pages += [
        page(6, '{"cut', pull=1),
        page(7, [{"id": 1, "deleted": True}], "DEALS/CANADA/HIST"),
    ]
    feed(
        "crm_pages",
        [*pages, page(8, [{"id": 2}], "PERSONS/US/HIST")],
        partial(crm.start_entity_sync, entity=DEALS),
    )
    assert collect_sorted_rows(
        crm.get_live_table(warehouse, DEALS).read(), "region", "id", "title", "deleted"
    ) == [
        ("CANADA", 1, None, True),
        ("US", 1, "page 3", None),
    ]
    assert collect_sorted_rows(
        warehouse.table("quarantine", "DEALS").read(), "page_id", "reason"
    ) == [(6, "NOT_JSON")]


def test_status_board_counts_each_batch_under_latest_status_only(feed, warehouse):
    statuses_by_batch = {
        1: ["RUNNING", "FAILED", "RUNNING", "COMPLETED"],
        2: ["RUNNING", "COMPLETED"],
        3: ["FAILED", "RUNNING"],
    }
    events = [
        make_ledger_event(
            10 * batch_id + index, f"F/LOAD/{batch_id}", status, f"2024-03-0{batch_id}"
        )
        for batch_id, statuses in statuses_by_batch.items()
        for index, status in enumerate(statuses)
    ]
    feed(
        "run_ledger",
        [*events, *events[:2], make_ledger_event(99, "F/LOAD/3/1", "FAILED")],
        monitoring.start_status_board,
    )
    assert collect_sorted_rows(monitoring.status_board(warehouse).read()) == [
        ("F", "LOAD", "COMPLETED", 2, at("2024-03-01"), 2),
        ("F", "LOAD", "RUNNING", 1, at("2024-03-03"), 3),
    ]


def test_error_lines_are_counted_once_including_late_data(feed, warehouse):
    logs = [make_task_attempt(n, "ERROR ERROR\rERROR\nfine") for n in range(6)] + [
        make_task_attempt(6, None, state=None)
    ]
    logs += [
        make_task_attempt(n, "error", execution_date=at("2020-01-01 23:00"))
        for n in range(7, 10)
    ]
    feed("task_logs", logs, monitoring.start_error_counts)
    assert collect_sorted_rows(monitoring.error_counts(warehouse).read()) == [
        ("MAIN_INCR", at("2020-01-01").date(), 3, 3, 0),
        ("MAIN_INCR", at("2024-03-01").date(), 7, 6, 12),
    ]
