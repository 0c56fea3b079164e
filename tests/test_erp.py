import csv
import random
from datetime import date
from pathlib import Path

import pytest

from quayside.plans.defaults import RUN_TIME
from quayside.plans.erp import (
    catalog_load,
    extract,
    facts,
    flows,
    landing,
    load,
    recovery,
    repair,
    sizing,
)
from quayside.plans.erp.derived import DerivedTableError, SqlJob, build_derived_tables
from quayside.plans.erp.head_count import head_count_fact
from quayside.plans.erp.outbox import Outbox
from quayside.plans.runs.ledger import RunLedger
from quayside.plans.runs.settings import parameter_pivot
from quayside.plans.runs.status import latest_batches
from quayside.schemas.erp import ACCOUNTS, AGING_LINES, LANDED_LINES
from quayside.sources import keyed_tables
from quayside.sources.folders import read_landed_files
from tests.builders import (
    EDGE_CASE_STRINGS,
    aging,
    make_aging_file,
    at,
    make_ledger_event,
    make_extract_line,
    job,
    make_landed_rows,
    parameters,
    make_posting,
)
from tests.support import make_df, collect_sorted_rows, write_inputs

KEY = AGING_LINES.key
INCREMENTAL_PARAMETERS = parameters(
    "MAIN_INCR", SRC_EXTRACT_START_DATE="2024-03-01 00:15:00", NO_OF_ROWS="3"
)
FULL_LOAD_PARAMETERS = parameters(
    "MAIN_HIST", SRC_EXTRACT_START_DATE="2024-03-01 00:00:00", LOAD_TYPE="FULL"
)


def read_batch_history(warehouse) -> list[tuple]:
    events_df = warehouse.table("control", "run_ledger").read().filter("job_id IS NULL")
    return [
        row[1:]
        for row in collect_sorted_rows(
            events_df, "event_seq", "batch_name", "batch_id", "status"
        )
    ]


def read_watermarks(warehouse) -> list[tuple]:
    parameters_df = warehouse.table("control", "batch_parameters").read()
    return collect_sorted_rows(
        parameters_df.filter("parameter_name = 'SRC_EXTRACT_START_DATE'"),
        "flow",
        "value",
    )


def read_layer_files(warehouse, layer: str) -> list[list[list[str]]]:
    contents = []
    for path in sorted(Path(warehouse.path, layer).rglob("*.csv")):
        with path.open(newline="") as file:
            contents.append(list(csv.reader(file)))
    return contents


def fail(*_, **__):
    raise OSError("made-up outage")


def test_chunk_files_have_header_sorted_rows_and_trailing_sentinel(
    spark, tmp_path, warehouse
):
    source_rows = [aging(key, "2024-03-05 10:00:00.9") for key in (4, -7, 2, 9)]
    data_dir = write_inputs(
        tmp_path,
        ap_aging_period_lines=source_rows,
        job_catalog=[job(AGING_LINES.name, size=2)],
    )
    for _ in range(2):
        extract.extract_aging_lines(spark, data_dir, warehouse_dir=warehouse.path)

    files = read_layer_files(warehouse, "outbox")
    assert [[line[0] for line in file[1:]] for file in files] == [
        ["-7", "2", "-1"],
        ["4", "9", "-1"],
    ]
    assert files[0][0] == [name.upper() for name in AGING_LINES.columns]
    assert files[0][1][:5] == ["-7", "", "03-05-2024 10:00:00", "", ""]
    assert files[0][3][:6] == [
        "-1",
        "X",
        "03-10-2024 00:15:00",
        "X",
        "03-10-2024 00:15:00",
        "-1",
    ]
    assert read_layer_files(warehouse, "archive") == files


def test_extracts_only_requested_row_range(spark, tmp_path, warehouse):
    data_dir = write_inputs(
        tmp_path,
        ap_aging_period_lines=[aging(key * 10, "2024-03-05") for key in range(1, 8)],
    )
    lines_df = extract.extract_aging_lines(
        spark, data_dir, row_range=(3, 5), warehouse_dir=warehouse.path
    )
    assert collect_sorted_rows(lines_df, "row_num", KEY) == [(0, -1), (3, 30), (4, 40)]
    assert [
        [line[0] for line in file[1:]] for file in read_layer_files(warehouse, "outbox")
    ] == [["30", "40", "-1"]]
    assert collect_sorted_rows(
        extract.extract_aging_lines(spark, data_dir, row_range=(8, 20)), KEY
    ) == [(-1,)]


def test_extracted_files_pass_landing_validation(spark, tmp_path, warehouse):
    data_dir = write_inputs(
        tmp_path,
        ap_aging_period_lines=[
            aging(key, "2024-03-05", type=text)
            for key, text in enumerate(EDGE_CASE_STRINGS)
        ],
        gl_code_combinations=[
            {
                ACCOUNTS.key: 1,
                "last_update_date": at("2024-03-05"),
                "attribute_number1": 0,
            }
        ],
        job_catalog=[job(AGING_LINES.name, size=20), job(ACCOUNTS.name)],
        batch_parameters=INCREMENTAL_PARAMETERS,
    )
    extract.extract_run(spark, data_dir, warehouse_dir=warehouse.path)
    lines_df = read_landed_files(spark, Outbox(warehouse, "MAIN_INCR").path)
    validation_df = landing.validate_files(lines_df, [AGING_LINES, ACCOUNTS], warehouse)
    assert collect_sorted_rows(
        validation_df, "table_name", "valid_lines", "header_ok AND is_complete"
    ) == [
        (AGING_LINES.name, len(EDGE_CASE_STRINGS) - 20, True),
        (AGING_LINES.name, 20, True),
        (ACCOUNTS.name, 1, True),
    ]
    assert collect_sorted_rows(
        extract.get_row_count_table(warehouse).read(), "row_count"
    ) == [(1,), (len(EDGE_CASE_STRINGS),)]


def test_failed_extract_is_logged_and_retry_writes_no_duplicate_files(
    spark, tmp_path, warehouse, monkeypatch
):
    data_dir = write_inputs(
        tmp_path,
        job_catalog=[job(AGING_LINES.name), job(ACCOUNTS.name)],
        batch_parameters=INCREMENTAL_PARAMETERS,
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr("quayside.plans.erp.outbox.swap_in", fail)
        extract.extract_run(spark, data_dir, warehouse_dir=warehouse.path)
    assert read_layer_files(warehouse, "outbox") == []
    extract.extract_run(spark, data_dir, warehouse_dir=warehouse.path)
    assert [len(file) for file in read_layer_files(warehouse, "outbox")] == [2, 2]
    assert [status for _, _, status in read_batch_history(warehouse)] == [
        "RUNNING",
        "FAILED",
        "RUNNING",
        "COMPLETED",
    ]
    errors_df = warehouse.table("control", "errors").read()
    assert collect_sorted_rows(
        errors_df, "batch_name", "batch_id", "error_summary"
    ) == [("EXTRACT", 1, "OSError: made-up outage")]


def test_watermark_advances_only_after_successful_load(
    spark, tmp_path, warehouse, monkeypatch
):
    data_dir = write_inputs(
        tmp_path,
        ap_aging_period_lines=[aging(1, "2024-03-02"), aging(2, "2024-03-09")],
        ods_aging_period_lines=[aging(1, "2024-01-01"), aging(3, "2024-01-01")],
        batch_parameters=INCREMENTAL_PARAMETERS + FULL_LOAD_PARAMETERS,
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(flows, "changed_flags", fail)
        flows.incremental_load(spark, data_dir, warehouse_dir=warehouse.path)
    assert read_watermarks(warehouse) == [
        ("MAIN_HIST", "2024-03-01 00:00:00"),
        ("MAIN_INCR", "2024-03-01 00:15:00"),
    ]
    assert collect_sorted_rows(
        load.get_target_table(warehouse, AGING_LINES).read(), KEY
    ) == [(1,), (3,)]

    merged_df = flows.incremental_load(spark, data_dir, warehouse_dir=warehouse.path)
    assert collect_sorted_rows(merged_df, KEY, "action") == [
        (1, "UPDATED"),
        (2, "INSERTED"),
        (3, "KEPT"),
    ]
    assert collect_sorted_rows(merged_df.filter("is_deleted"), KEY) == [(3,)]
    assert read_watermarks(warehouse) == [
        ("MAIN_HIST", "2024-03-01 00:00:00"),
        ("MAIN_INCR", "2024-03-07 00:00:00"),
    ]
    assert [
        entry for entry in read_batch_history(warehouse) if entry[2] != "RUNNING"
    ] == [
        ("EXTRACT", 1, "COMPLETED"),
        ("LOAD", 1, "FAILED"),
        ("EXTRACT", 2, "COMPLETED"),
        ("LOAD", 2, "COMPLETED"),
    ]
    rows_before = collect_sorted_rows(merged_df.drop("action"))
    assert (
        collect_sorted_rows(
            flows.incremental_load(spark, data_dir, warehouse_dir=warehouse.path).drop(
                "action"
            )
        )
        == rows_before
    )


def test_reports_reflect_warehouse_state_after_load(spark, tmp_path, warehouse):
    source_rows = [aging(1, "2024-03-02")]
    ledger = [make_ledger_event(7, "MAIN_INCR/LOAD/40", "FAILED")]
    data_dir = write_inputs(
        tmp_path,
        ap_aging_period_lines=source_rows,
        batch_parameters=INCREMENTAL_PARAMETERS,
        run_ledger=ledger,
    )
    flows.incremental_load(spark, data_dir, warehouse_dir=warehouse.path)

    assert collect_sorted_rows(latest_batches(spark, data_dir), "recent_batch_id") == [
        (40,)
    ]
    assert collect_sorted_rows(
        latest_batches(spark, data_dir, warehouse_dir=warehouse.path), "recent_batch_id"
    ) == [(41,), (41,)]
    assert parameter_pivot(
        spark, data_dir, warehouse_dir=warehouse.path
    ).first().src_extract_start_date == at("2024-03-07")
    assert load.source_target_audit(
        spark, data_dir, warehouse_dir=warehouse.path
    ).isEmpty()


def test_incremental_loads_with_late_arriving_rows_match_full_load(
    spark, tmp_path, warehouse
):
    day1_rows = {
        1: aging(1, "2024-03-02", type="first"),
        2: aging(2, "2024-03-03"),
        3: aging(3, "2024-03-03"),
    }
    day2_rows = {
        **day1_rows,
        1: aging(1, "2024-03-04 12:00", type="second"),
        4: aging(4, "2024-03-02", type="late"),
    }
    del day2_rows[2]
    for day, rows in (("2024-03-04", day1_rows), ("2024-03-05", day2_rows)):
        data_dir = write_inputs(
            tmp_path / day,
            ap_aging_period_lines=rows.values(),
            batch_parameters=INCREMENTAL_PARAMETERS + FULL_LOAD_PARAMETERS,
        )
        merged_df = flows.incremental_load(
            spark, data_dir, warehouse_dir=warehouse.path, as_of=at(day)
        )

    watermarks_before = read_watermarks(warehouse)
    active_rows = collect_sorted_rows(
        merged_df.filter("NOT is_deleted"), *AGING_LINES.columns
    )
    flows.full_load(
        spark, data_dir, warehouse_dir=warehouse.path, as_of=at("2024-03-05")
    )
    reloaded_df = load.get_target_table(warehouse, AGING_LINES).read()
    assert active_rows == collect_sorted_rows(reloaded_df, *AGING_LINES.columns)
    assert collect_sorted_rows(reloaded_df, KEY) == [(1,), (3,), (4,)]
    assert read_watermarks(warehouse) == watermarks_before


def test_full_load_preserves_target_on_incomplete_extract(
    spark, tmp_path, warehouse, monkeypatch
):
    source_rows = [aging(1, "2024-03-02"), aging(2, "2024-03-02")]
    target_rows = [aging(7, None)]
    data_dir = write_inputs(
        tmp_path,
        ap_aging_period_lines=source_rows,
        ods_aging_period_lines=target_rows,
        batch_parameters=FULL_LOAD_PARAMETERS,
    )
    original_read = Outbox.read
    monkeypatch.setattr(
        Outbox,
        "read",
        lambda outbox, table: original_read(outbox, table).filter(f"{table.key} != 2"),
    )
    with pytest.raises(
        flows.IncompleteExtractError, match="2 rows extracted, 1 arrived"
    ):
        flows.full_load(spark, data_dir, warehouse_dir=warehouse.path)
    assert collect_sorted_rows(
        load.get_target_table(warehouse, AGING_LINES).read(), KEY
    ) == [(7,)]


def test_file_load_is_idempotent_for_target_and_quarantine(spark, tmp_path, warehouse):
    lines = make_aging_file(
        1,
        "2024-03-03",
        [
            make_extract_line(1),
            "too,short",
            make_extract_line("x"),
            make_extract_line(2, days_to="?"),
        ],
    )
    data_dir = write_inputs(tmp_path, landed_lines=lines)
    results = [
        collect_sorted_rows(
            load.load_landed_incremental(spark, data_dir, warehouse_dir=warehouse.path)
        )
        for _ in range(2)
    ]
    assert results[0] == results[1] and len(results[0]) == 1
    assert collect_sorted_rows(
        warehouse.table("quarantine", "landed_lines").read(),
        "line_no",
        "reason",
        "failing_column",
    ) == [
        (3, "BAD_SHAPE", None),
        (4, "BAD_KEY", None),
        (5, "BAD_VALUE", "days_to"),
    ]
    assert read_batch_history(warehouse)[:2] == [
        ("LOAD", 1, "RUNNING"),
        ("LOAD", 1, "COMPLETED"),
    ]


def test_reconciliation_rejects_empty_key_snapshot_and_preserves_soft_delete_flags(
    spark, tmp_path, warehouse
):
    for name, keys in (("filled", ["1"]), ("empty", [])):
        lines = make_landed_rows(
            "AP_AGING_PERIOD_LINES_PE_UCM1.csv", "2024-03-09", ["ID", *keys, "-1"]
        )
        target_rows = [aging(1, None), aging(2, None)]
        data_dir = write_inputs(
            tmp_path / name, landed_lines=lines, ods_aging_period_lines=target_rows
        )
        result_df = load.key_reconciliation(
            spark, data_dir, warehouse_dir=warehouse.path
        )
        assert collect_sorted_rows(result_df, KEY, "is_deleted") == [
            (1, False),
            (2, True),
        ]
    assert collect_sorted_rows(
        warehouse.table("control", "refused_snapshots").read()
    ) == [(AGING_LINES.name, RUN_TIME)]
    assert collect_sorted_rows(
        load.get_target_table(warehouse, AGING_LINES.keys_only()).read()
    ) == [(1,)]


def test_catalog_load_maps_columns_by_header_and_upserts_newer_files(
    spark, tmp_path, warehouse
):
    catalog = [job("BILLS", "ID", "LINE"), job("TWICE", "ID"), job("TWICE", "NO")]
    day1_lines = make_landed_rows(
        "BILLS_UCM1.csv",
        "2024-03-04",
        ["ID,LINE,TEXT", "1,1,old", "1,2,kept", "1,,bad", "-1,-1,X"],
    )
    day2_lines = make_landed_rows(
        "BILLS_UCM2.csv", "2024-03-05", ["NEW,TEXT,LINE,ID", "n,new,1,1"]
    )
    day2_lines += make_landed_rows(
        "TWICE_UCM1.csv", "2024-03-05", ["ID", "1"]
    ) + make_landed_rows("STRAY_UCM1.csv", "2024-03-05", ["ID"])
    for name, lines in (
        ("1", day1_lines),
        ("2", day2_lines),
        ("again", day1_lines + day2_lines),
    ):
        data_dir = write_inputs(
            tmp_path / name, landed_lines=lines, job_catalog=catalog
        )
        catalog_load.load_all_landed_tables(
            spark, data_dir, warehouse_dir=warehouse.path
        )

    assert collect_sorted_rows(
        warehouse.table("targets", "ODS.BILLS").read(),
        "ID",
        "LINE",
        "TEXT",
        "NEW",
        "source_file",
    ) == [
        ("1", "1", "new", "n", "BILLS_UCM2.csv"),
        ("1", "2", "kept", None, "BILLS_UCM1.csv"),
    ]
    assert collect_sorted_rows(
        warehouse.table("quarantine", "landed_lines").read(), "line", "reason"
    ) == [("1,,bad", "BAD_KEY")]
    unrouted_df = (
        warehouse.table("control", "file_routes").read().filter("route != 'ROUTED'")
    )
    assert collect_sorted_rows(unrouted_df, "table_name", "route") == [
        ("STRAY", "UNKNOWN"),
        ("TWICE", "AMBIGUOUS"),
    ]


def test_row_count_report_is_archived_once(spark, tmp_path, warehouse):
    lines = make_landed_rows(
        "ERP_TABLE_ROW_CNT_UCM1.csv",
        "2024-03-09",
        ["ROW_COUNT,NOTE,TABLE_NAME", "5,,T", "x,,T", "5,,U"],
    )
    data_dir = write_inputs(tmp_path, landed_lines=lines, job_catalog=[job("T")])
    for _ in range(2):
        counts_df = sizing.load_row_count_report(
            spark, data_dir, warehouse_dir=warehouse.path
        )
        assert collect_sorted_rows(counts_df, "line_no", "table_name", "row_count") == [
            (2, "T", 5),
            (3, "T", None),
        ]
    assert collect_sorted_rows(warehouse.table("control", "archived_files").read()) == [
        ("ERP_TABLE_ROW_CNT_UCM1.csv", RUN_TIME)
    ]


@pytest.fixture
def backlog() -> dict[int, list[tuple[int, int]]]:
    """Map each landing day to its (key, update day) pairs. Update day 0 represents a null timestamp."""
    rng = random.Random(5)
    return {
        day: [(rng.randrange(12), rng.randrange(5)) for _ in range(10)]
        for day in range(1, 6)
    }


def make_backlog_df(spark, backlog):
    files = (
        make_aging_file(
            day,
            f"2024-03-0{day}",
            [
                make_extract_line(
                    key, f"02-0{update_day}-2024 00:00:00" if update_day else ""
                )
                for key, update_day in records
            ],
        )
        for day, records in backlog.items()
    )
    return make_df(spark, LANDED_LINES, [line for file in files for line in file])


def assert_has_latest_lines(target, backlog) -> None:
    sorted_records = sorted(
        (update_day, day, line_no, key)
        for day in backlog
        for line_no, (key, update_day) in enumerate(backlog[day], 2)
    )
    latest_by_key = {
        key: (key, day, line_no) for _, day, line_no, key in sorted_records
    }
    assert collect_sorted_rows(
        target.read(), KEY, "day(source_modified_at)", "source_line_no"
    ) == sorted(latest_by_key.values())


def fail_on_second_call(func):
    calls = []

    def wrapper(*args):
        calls.append(func(*args))
        if len(calls) == 2:
            fail()

    return wrapper


def test_load_resumes_batch_after_failure_between_merge_and_commit(
    spark, warehouse, monkeypatch, backlog
):
    args = make_backlog_df(spark, backlog), AGING_LINES, warehouse, "MAIN_INCR"
    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(load, "merge_parsed", fail_on_second_call(load.merge_parsed))
        recovery.load_pending_files(
            *args, RunLedger(warehouse, RUN_TIME), files_per_commit=2
        )
    recovery.load_pending_files(*args, RunLedger(warehouse, RUN_TIME))

    stats_df = recovery.get_file_load_stats(warehouse, AGING_LINES)
    assert collect_sorted_rows(stats_df, "load_order", "run_no") == [
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 2),
        (5, 2),
    ]
    assert read_batch_history(warehouse) == [
        ("LOAD", 1, status) for status in ("RUNNING", "FAILED", "RUNNING", "COMPLETED")
    ]
    assert_has_latest_lines(load.get_target_table(warehouse, AGING_LINES), backlog)


def test_catch_up_resumes_after_failure_and_stats_match_daily_merges(
    spark, warehouse, monkeypatch, backlog
):
    target_state, expected = {}, []
    for day, lines in backlog.items():
        latest_by_key = dict(sorted(lines))
        inserted_count = len(latest_by_key.keys() - target_state.keys())
        stale_count = sum(
            target_state.get(key, 0) > update_day
            for key, update_day in latest_by_key.items()
        )
        target_state |= {
            key: max(update_day, target_state.get(key, 0))
            for key, update_day in latest_by_key.items()
        }
        expected.append(
            (
                date(2024, 3, day),
                inserted_count,
                len(latest_by_key) - inserted_count - stale_count,
                stale_count,
                len(target_state),
            )
        )

    lines = make_backlog_df(spark, backlog)
    target = load.get_target_table(warehouse, AGING_LINES)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(load, "merge_parsed", fail_on_second_call(load.merge_parsed))
        recovery.catch_up(lines, AGING_LINES, target, warehouse, days_per_commit=2)
    for _ in range(2):
        recovery.catch_up(lines, AGING_LINES, target, warehouse)
        assert (
            collect_sorted_rows(recovery.get_daily_load_stats(warehouse, AGING_LINES))
            == expected
        )
    assert_has_latest_lines(target, backlog)


def test_derived_table_build_fails_fast_and_reports_failed_job(spark, warehouse):
    jobs = [
        SqlJob("too_deep", 3, "SELECT * FROM doubled"),
        SqlJob("broken", 2, "SELECT missing FROM kept"),
        SqlJob("doubled", 2, "SELECT concat(text, text) AS text FROM kept"),
        SqlJob(
            "kept",
            1,
            "SELECT * FROM given WHERE text = :wanted",
            {"wanted": "' OR '1'='1"},
        ),
    ]
    with pytest.raises(DerivedTableError, match=r"broken \(depth 2\)"):
        build_derived_tables(
            jobs,
            {"given": make_df(spark, "text string", [("a",), ("' OR '1'='1",)])},
            warehouse,
        )
    assert warehouse.table("derived", "doubled").read().count() == 1
    assert not warehouse.table("derived", "too_deep").exists()


def test_fact_refresh_deletes_empty_dates_in_window_and_preserves_earlier_dates(
    spark, tmp_path, warehouse
):
    ledger = [
        make_ledger_event(
            1, "MAIN_INCR/EXTRACT/1", "RUNNING", window=("2024-03-05 10:00", None)
        )
    ]
    for mode, days in (
        ("FULL", ["2021-03-09", "2024-03-04", "2024-03-05"]),
        ("INCR", ["2024-03-03", "2024-03-10"]),
    ):
        source_rows = [
            aging(key, None, creation_date=at(day)) for key, day in enumerate(days)
        ]
        data_dir = write_inputs(
            tmp_path / mode, ap_aging_period_lines=source_rows, run_ledger=ledger
        )
        fact_df = facts.refresh_aging_fact(
            spark, data_dir, mode=mode, warehouse_dir=warehouse.path
        )
    assert collect_sorted_rows(fact_df, "fact_date", "refreshed") == [
        (date(2024, 3, 4), False),
        (date(2024, 3, 10), True),
    ]


def test_head_count_fact_counts_distinct_workers_and_refreshes_incrementally(
    spark, tmp_path, warehouse
):
    postings = [
        make_posting(1, 1, "2020-01-01", "2024-03-07"),
        make_posting(2, 1, "2024-03-08", None, department=" sales"),
    ]
    postings += [
        make_posting(3, 1, "2024-03-01", "2024-03-09"),
        make_posting(4, 2, "2024-03-07", "4712-12-31"),
    ]
    postings += [
        make_posting(5, None, "2024-01-01", None),
        make_posting(6, 3, "2024-03-09", "2024-03-08"),
    ]
    ended_posting = make_posting(
        7,
        2,
        "2024-03-07",
        "2024-03-08",
        posting_id=4,
        last_update_date=at("2024-03-09"),
    )
    ledger = [
        make_ledger_event(
            1, "MAIN_INCR/EXTRACT/1", "COMPLETED", window=("2024-03-08", None)
        )
    ]
    for name, rows in (("first", postings), ("second", [*postings, ended_posting])):
        data_dir = write_inputs(tmp_path / name, hr_postings=rows, run_ledger=ledger)
        fact_df = head_count_fact(spark, data_dir, warehouse_dir=warehouse.path)

    assert fact_df.count() == 1097
    assert collect_sorted_rows(
        fact_df.filter("fact_date > '2024-03-05'"),
        "day(fact_date)",
        *fact_df.columns[1:],
    ) == [
        (6, "SALES", 0, 0, 1, False),
        (7, "SALES", 1, 0, 2, False),
        (8, "SALES", 0, 0, 2, True),
        (9, "SALES", 0, 1, 1, True),
        (10, "SALES", 0, 0, 1, True),
    ]


def test_full_refresh_range_on_leap_day_starts_on_february_28():
    assert facts.get_refresh_range(
        "FULL", None, "MAIN_INCR", at("2024-02-29")
    ).first == date(2021, 2, 28)


def test_incremental_load_rewrites_only_affected_partitions(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(keyed_tables, "KEYS_PER_RANGE", 250)
    target = load.get_target_table(warehouse, AGING_LINES)
    files = []
    for day, changed_keys in (("2024-03-10", ()), ("2024-03-20", range(1800, 2000))):
        source_rows = [
            aging(key, "2024-03-15" if key in changed_keys else "2024-03-02")
            for key in range(2000)
        ]
        data_dir = write_inputs(
            tmp_path / day,
            ap_aging_period_lines=source_rows,
            batch_parameters=INCREMENTAL_PARAMETERS,
        )
        result_df = flows.incremental_load(
            spark, data_dir, warehouse_dir=warehouse.path, as_of=at(day)
        )
        files.append(set(target.read().inputFiles()))

    assert {file.split("/")[-3] for file in files[0] ^ files[1]} == {
        "key_range=7"
    } and len(files[0] & files[1]) >= 7
    assert collect_sorted_rows(result_df.groupBy("action").count()) == [
        ("KEPT", 1800),
        ("UPDATED", 200),
    ]
    assert collect_sorted_rows(
        target.read().groupBy("insert_batch_id", "load_batch_id").count()
    ) == [(1, 1, 1800), (1, 2, 200)]


def test_catch_up_loads_late_arriving_file_for_processed_day(
    spark, tmp_path, warehouse
):
    morning_lines = make_aging_file(1, "2024-03-03 08:00", [make_extract_line(1)])
    evening_lines = make_aging_file(
        2, "2024-03-03 18:00", [make_extract_line(1), make_extract_line(2)]
    )
    for name, lines in (
        ("morning", morning_lines),
        ("evening", morning_lines + evening_lines),
    ):
        data_dir = write_inputs(tmp_path / name, landed_lines=lines)
        report_df = recovery.catch_up_daily_loads(
            spark, data_dir, warehouse_dir=warehouse.path
        )
    assert collect_sorted_rows(report_df) == [(date(2024, 3, 3), 2, 1, 0, 2)]
    target_df = load.get_target_table(warehouse, AGING_LINES).read()
    assert collect_sorted_rows(target_df, KEY, "hour(source_modified_at)") == [
        (1, 18),
        (2, 18),
    ]


@pytest.mark.parametrize(
    "run",
    [
        load.load_landed_incremental,
        recovery.catch_up_daily_loads,
        catalog_load.load_all_landed_tables,
    ],
)
def test_rerun_without_new_files_skips_parsing_and_rewrites(
    spark, tmp_path, warehouse, monkeypatch, run
):
    lines = make_aging_file(1, "2024-03-03", [make_extract_line(1), "bad"])
    catalog = [job(AGING_LINES.name, KEY.upper())]
    data_dir = write_inputs(tmp_path, landed_lines=lines, job_catalog=catalog)

    def list_data_files() -> set[Path]:
        return {
            file
            for file in Path(warehouse.path).rglob("*.parquet")
            if "control" not in file.parts
        }

    run(spark, data_dir, warehouse_dir=warehouse.path)
    files_before = list_data_files()
    monkeypatch.setattr(landing, "parse_record", fail)
    run(spark, data_dir, warehouse_dir=warehouse.path)
    assert list_data_files() == files_before != set()


def test_repair_reextracts_only_missing_and_truncated_chunks(
    spark, tmp_path, warehouse
):
    source_rows = [aging(key, "2024-03-05", type="two\nlines") for key in range(1, 8)]
    data_dir = write_inputs(
        tmp_path,
        ap_aging_period_lines=source_rows,
        job_catalog=[job(AGING_LINES.name, size=2)],
    )
    extract.extract_aging_lines(spark, data_dir, warehouse_dir=warehouse.path)
    original_contents = read_layer_files(warehouse, "outbox")

    # Simulate corruption: truncate one file inside a quoted field and delete another.
    intact_file, truncated_file, _, missing_file = sorted(
        Path(warehouse.path, "outbox").rglob("*.csv")
    )
    truncated_file.write_text(truncated_file.read_text().rpartition("lines")[0])
    for file in (
        missing_file,
        *(
            path.with_name(f".{path.name}.crc")
            for path in (truncated_file, missing_file)
        ),
    ):
        file.unlink()
    stat_before = intact_file.stat()

    repairs = [
        collect_sorted_rows(
            repair.repair_aging_extract(spark, data_dir, warehouse_dir=warehouse.path)
        )
        for _ in range(2)
    ]
    assert repairs == [[(2, 3, 5), (4, 7, 9)], []]
    assert (
        read_layer_files(warehouse, "outbox") == original_contents
        and intact_file.stat().st_ino == stat_before.st_ino
    )
