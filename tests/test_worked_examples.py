"""Test jobs against hand-computed results covering ties, nulls and boundary values, so no job is verified by SQL alone."""

import json
from datetime import date
from decimal import Decimal

import pytest

from quayside.jobs import JOBS
from quayside.schemas.erp import ACCOUNTS, AGING_LINES
from tests.builders import (
    aging,
    make_aging_file,
    at,
    make_task_attempt,
    make_deal,
    make_ledger_event,
    make_extract_line,
    header,
    job,
    make_landed_rows,
    page,
    parameters,
    make_feed_switch,
)
from tests.support import collect_sorted_rows, write_inputs

NOON = "2024-01-05 12:00:00"
ROW_COUNT_REPORTS = [
    *make_landed_rows(
        "ERP_TABLE_ROW_CNT_UCM1.csv", "2024-03-09", ["TABLE_NAME,ROW_COUNT", "A,900"]
    ),
    *make_landed_rows(
        "ERP_TABLE_ROW_CNT_UCM2.csv",
        "2024-03-09",
        [
            "TABLE_NAME,ROW_COUNT",
            "B_PE,11",
            "A,3",
            "A,10.0",
            "AP_TYPE,10",
            "Z,0",
            "STRAY,21",
            "BAD,-1",
            ",5",
            "X,1,2",
        ],
    ),
]
CATALOG = [
    job("A", size=10),
    job("A", size=10),
    job("B_PE", size=0),
    job("AP_TYPE"),
    job("Z", size=50),
]
CATALOG += [
    job("DELETE_REC_UPD", depth=1, size=2),
    job("STRAY", batch_name="DWH_TEST", depth=9),
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_inputs(tmp_path / job_name, **tables)
    )


def make_account(key: int, updated_at: str | None) -> dict:
    return {ACCOUNTS.key: key, "last_update_date": updated_at and at(updated_at)}


def test_feed_is_enabled_if_any_exactly_matching_switch_is_enabled(run):
    switches = [
        make_feed_switch(1, "DEALS", 2),
        make_feed_switch(2, "DEALS", 3, 1),
        make_feed_switch(3, "persons"),
        make_feed_switch(4, "PRODUCTS", 3, None),
    ]
    feeds_df = run("enabled_feeds", feed_switches=switches)
    assert feeds_df.count() == 8
    assert collect_sorted_rows(feeds_df.filter("enabled")) == [
        ("DEALS", "CANADA", True, "DEALS_CANADA", "Deals", "Canada")
    ]


def test_later_null_does_not_overwrite_region_setting(run):
    switches = [
        make_feed_switch(1, "DEALS", us_setting="a", canada_setting="c"),
        make_feed_switch(2, "DEALS", disabled=1, us_setting=""),
    ]
    result_df = run(
        "region_setting",
        feed_switches=[*switches, make_feed_switch(3, None, us_setting="x")],
    )
    assert collect_sorted_rows(result_df) == [
        ("DEALS", "CANADA", "c", 1),
        ("DEALS", "US", "", 2),
    ]


def test_only_top_level_objects_are_json_encoded(run):
    record = {"b": {"x": None}, "a": {}, "list": [{"y": 1}], "none": None}
    [(*metadata, record_json)] = collect_sorted_rows(
        run("json_encode_structs", crm_pages=[page(1, [7, record])])
    )
    assert metadata == [1, 1, "DEALS", "a,b"] and json.loads(record_json) == record | {
        "a": "{}",
        "b": '{"x":null}',
    }


def test_manifest_drift_distinguishes_populated_null_and_missing_fields(run):
    records = [{"name": "", "Name": []}, {"name": None}, {}]
    drift_df = run("manifest_drift", crm_pages=[page(1, records, "PRODUCTS/US/HIST")])
    assert drift_df.count() == 18
    assert collect_sorted_rows(
        drift_df.filter("lower(field) IN ('name', 'tax')").drop("entity")
    ) == [
        ("Name", False, 1, 0, 2),
        ("name", True, 1, 1, 1),
        ("tax", True, 0, 0, 3),
    ]


def test_sync_organizations_preserves_owner_json_and_breaks_ties_by_latest_page(run):
    feed = "ORGANIZATIONS/US/HIST"
    pages = [
        page(
            1,
            [
                {"id": 1, "update_time": NOON, "name": "early"},
                {"id": 2, "owner_id": 9, "picture_id": 4},
            ],
            feed,
        ),
        page(
            2,
            [
                {
                    "id": "1",
                    "update_time": NOON,
                    "name": " late",
                    "owner_id": {"value": 9},
                },
                {"id": 1},
            ],
            feed,
        ),
        page(3, [{"id": 2**63 - 1, "people_count": 1.5}, {"id": 2**63}], feed),
        page(4, [{"id": 5}], "ORGANIZATIONS/CANADA/HIST"),
    ]
    organizations_df = run(
        "sync_organizations",
        crm_pages=pages,
        feed_switches=[make_feed_switch(1, "ORGANIZATIONS", 1)],
    )
    assert collect_sorted_rows(
        organizations_df, "id", "name", "owner_id", "picture_id", "people_count"
    ) == [
        (1, " late", '{"value":9}', None, None),
        (2, None, "9", "4", None),
        (2**63 - 1, None, "null", None, None),
    ]


def test_sync_persons_flattens_foreign_keys_and_picture_sizes_and_skips_failed_pulls(
    run,
):
    records = [
        {"id": 1, "org_id": 3},
        {
            "id": 1,
            "org_id": {"value": 4},
            "picture_id": {"file_size": None},
            "next_activity_time": "15:00:00",
        },
        {"id": 2, "org_id": {}, "picture_id": 12, "update_time": "2024-02-29 23:59:59"},
        {"id": 2, "org_id": 5, "update_time": "2024-02-30 00:00:00"},
    ]
    feed = "PERSONS/US/HIST"
    pages = [
        page(1, records, feed),
        page(2, [{"id": 3}], feed, pull=2),
        page(3, None, feed, pull=2, offset=500),
    ]
    persons_df = run(
        "sync_persons", crm_pages=pages, feed_switches=[make_feed_switch(1, "PERSONS")]
    )
    assert collect_sorted_rows(
        persons_df,
        "id",
        "org_id",
        "picture_id",
        "picture_file_size",
        "next_activity_time",
    ) == [
        (1, 4, '{"file_size":0}', 0, '"15:00:00"'),
        (2, None, "12", None, "null"),
    ]


def test_duplicate_deals_are_counted_per_slice(run):
    deals = [
        make_deal(1, 1, NOON),
        make_deal(2, 1, NOON),
        make_deal(3, 1, "2020-01-01"),
        make_deal(4, 1),
        make_deal(5, 1, feed="US/ACTIVE"),
    ]
    deals += [make_deal(6, 2), make_deal(7, 2), make_deal(8, None), make_deal(9, None)]
    assert collect_sorted_rows(run("duplicate_keys", wh_deals=deals)) == [
        ("US", "HIST", 1, 4, 3, at("2020-01-01"), at(NOON), 1, 2),
        ("US", "HIST", 2, 2, 1, None, None, 2, 0),
    ]


def test_status_feed_depends_only_on_deleted_flag(run):
    deals = [
        make_deal(1, 1, deleted=True, status="open"),
        make_deal(2, None, deleted=False, status="deleted"),
        make_deal(3, 1),
    ]
    result_df = run("deal_status_split", wh_deals=deals)
    assert collect_sorted_rows(result_df, "load_row_id", "status_feed") == [
        (1, "deleted"),
        (2, "all_not_deleted"),
    ]


def test_lifecycle_slices_overlap_and_have_inclusive_date_bounds(run):
    timestamps = [
        "2023-12-10 23:59:59",
        "2023-12-11",
        "2024-01-01",
        "2024-03-10 23:59:59",
        "2024-03-11",
        None,
    ]
    result_df = run(
        "lifecycle_slice",
        wh_deals=[
            make_deal(row_id, 1, timestamp)
            for row_id, timestamp in enumerate(timestamps)
        ],
    )
    assert collect_sorted_rows(result_df, "new_slice", "load_row_id") == [
        *(("ACTIVE", row_id) for row_id in (2, 3)),
        *(("HIST", row_id) for row_id in (0, 1)),
        *(("INACTIVE", row_id) for row_id in (1, 2, 3)),
    ]


def test_product_prices_use_only_latest_version(run):
    prices = [None, {"currency": "usd", "price": "1.00005", "cost": "free"}]
    history = [
        {"id": 1, "name": "n", "prices": prices, "update_time": NOON},
        {"id": 2, "prices": prices},
    ]
    pages = [
        page(1, history, "PRODUCTS/US/HIST"),
        page(2, [{"id": 1}, {"id": 2, "prices": []}], "PRODUCTS/US/ACTIVE"),
    ]
    assert collect_sorted_rows(run("product_prices", crm_pages=pages)) == [
        ("US", 1, 1, "n", "usd", Decimal("1.0001"), None, None)
    ]


def test_deals_join_parties_only_within_same_region(run):
    persons = [("1.0", "dated", NOON), ("1", "undated", "soon")]
    staged_persons = [
        {
            "staged_row_id": row_id,
            "region": "US",
            "slice": "HIST",
            "id": key,
            "name": name,
            "update_time": timestamp,
        }
        for row_id, (key, name, timestamp) in enumerate(persons)
    ]
    deals = [
        make_deal(1, 1),
        make_deal(2, 1, org_id=7, person_id=1),
        make_deal(3, 1, feed="CANADA/HIST", org_id=7),
    ]
    pages = [
        page(
            1,
            [{"id": 7, "name": "first"}, {"id": 7, "name": "second"}],
            "ORGANIZATIONS/US/HIST",
        )
    ]
    assert collect_sorted_rows(
        run(
            "deals_with_parties",
            wh_deals=deals,
            crm_pages=pages,
            staged_persons=staged_persons,
        )
    ) == [
        ("CANADA", 1, 7, "DANGLING", None, None, "NONE", None),
        ("US", 1, 7, "FOUND", "second", 1, "FOUND", "dated"),
    ]


def test_totals_exclude_deals_whose_latest_version_is_deleted(run):
    deals = [
        make_deal(1, 1, NOON, status="won", value=100),
        make_deal(2, 1, NOON, "US/ACTIVE", deleted=True),
    ]
    deals += [
        make_deal(3, 2, "2020-01-01", status="open", value=-5),
        make_deal(4, 3, status="open"),
        make_deal(5, 4, status="Won"),
    ]
    assert collect_sorted_rows(run("organization_deal_totals", wh_deals=deals)) == [
        ("US", None, None, 3, 2, 0, 0, Decimal(-5), Decimal(0), at("2020-01-01"))
    ]


def test_version_history_is_ordered_by_update_time_not_load_order(run):
    deals = [
        make_deal(1, 1, NOON, status="open"),
        make_deal(2, 1, NOON, status="won"),
        make_deal(3, 1, "2020-01-01"),
        make_deal(4, 1),
    ]
    assert collect_sorted_rows(
        run("deal_version_history", wh_deals=deals),
        "version_no",
        "valid_from",
        "valid_to",
        "status",
    ) == [
        (1, at("2020-01-01"), at(NOON), None),
        (2, at(NOON), None, "won"),
    ]


def test_row_counts_use_inclusive_window_bounds(run):
    timestamps = [
        "2024-02-29 23:59:59",
        "2024-03-01",
        "2024-03-10",
        "2024-03-10 00:00:00.000001",
        None,
    ]
    batch_params = parameters("A", SRC_EXTRACT_START_DATE="2024-03-01 09:00:00")
    batch_params += parameters("B", SRC_EXTRACT_START_DATE="?")
    source_rows = [aging(key, timestamp) for key, timestamp in enumerate(timestamps)]
    assert collect_sorted_rows(
        run(
            "table_row_counts",
            ap_aging_period_lines=source_rows,
            batch_parameters=batch_params,
        )
    ) == [
        ("A", AGING_LINES.name, at("2024-03-01"), 2),
        ("A", ACCOUNTS.name, at("2024-03-01"), 0),
        ("B", AGING_LINES.name, None, 0),
        ("B", ACCOUNTS.name, None, 0),
    ]


def test_tables_of_equal_size_rank_by_name(run):
    ranked_df = run("tables_by_size", landed_lines=ROW_COUNT_REPORTS).filter(
        "file_name LIKE '%2.csv'"
    )
    assert collect_sorted_rows(ranked_df, "size_rank", "table_name", "row_count") == [
        (1, "STRAY", 21),
        (2, "B_PE", 11),
        (3, "A", 10),
        (4, "AP_TYPE", 10),
        (5, "Z", 0),
    ]


def test_load_summary_lists_configured_tables_once(run):
    assert collect_sorted_rows(
        run("load_summary", landed_lines=ROW_COUNT_REPORTS, job_catalog=CATALOG).drop(
            "file_name"
        )
    ) == [
        (1, 0, 900, "A", ""),
        (3, 1, 31, "B_PE,A,AP_TYPE", "Z"),
    ]


def test_job_is_bulk_only_when_latest_row_count_exceeds_threshold(run):
    batch_params = parameters("MAIN_INCR", NO_OF_ROWS="10")
    assert collect_sorted_rows(
        run(
            "classify_jobs",
            landed_lines=ROW_COUNT_REPORTS,
            job_catalog=CATALOG,
            batch_parameters=batch_params,
        )
    ) == [
        ("A", True, False, 10, False, "", True),
        ("AP_TYPE", True, False, 10, False, "", True),
        ("B_PE", True, True, 11, True, "BULK,KEYS", False),
        ("DELETE_REC_UPD", False, False, None, False, "DELETE", False),
        ("Z", True, False, 0, False, "", True),
    ]


def test_control_extremes_ignore_nulls_and_round_up_chunk_count(run):
    events = [
        make_ledger_event(1, "F/LOAD/4", "FAILED", "2024-03-05"),
        make_ledger_event(2, "F/LOAD/", "RUNNING"),
    ]
    assert collect_sorted_rows(
        run(
            "control_extremes",
            landed_lines=ROW_COUNT_REPORTS,
            job_catalog=CATALOG,
            run_ledger=events,
        )
    ) == [("F", "LOAD", 4, None, at("2024-03-05"), 1, 10, 3)]


def test_key_snapshot_contains_all_keys_including_sentinel(run):
    source_rows = [aging(key, None) for key in (9, -1, 4, 5)]
    catalog = [job(f"{AGING_LINES.name}_PE", size=2)]
    keys_df = run(
        "extract_key_snapshot", ap_aging_period_lines=source_rows, job_catalog=catalog
    )
    assert collect_sorted_rows(keys_df, "key_id", "chunk_no") == [
        (-1, 1),
        (4, 1),
        (5, 2),
        (9, 2),
    ]


def test_reconciliation_soft_deletes_keys_missing_from_source_without_inserting(run):
    source_rows = [aging(1, None), aging(3, NOON)]
    target_rows = [aging(1, NOON), aging(2, None), aging(-1, None)]
    result_df = run(
        "reconcile_from_source",
        ap_aging_period_lines=source_rows,
        ods_aging_period_lines=target_rows,
    )
    assert collect_sorted_rows(result_df) == [
        (-1, None, True),
        (1, at(NOON), False),
        (2, None, True),
    ]


def test_files_are_routed_by_longest_matching_table_name(run):
    file_names = [
        "D_UCM_L_UCM7.csv",
        "D_UCM_L_UCM10.csv",
        "TWICE_UCM1.csv",
        "d_ucm_l_UCM1.csv",
        "D_UCM1.csv.tmp",
    ]
    lines = [
        line
        for file_name in file_names
        for line in make_landed_rows(file_name, "2024-03-05", ["ID"])
    ]
    catalog = [
        job("D_UCM_L", "ID", tgt_table="A.B.C"),
        job("TWICE"),
        job("TWICE", size=1),
    ]
    routes_df = run("route_landed_files", landed_lines=lines, job_catalog=catalog)
    assert collect_sorted_rows(routes_df.drop("stg_table", "merge_condition")) == [
        (file_names[4], None, "IGNORED", None, None, None),
        (file_names[1], "D_UCM_L", "ROUTED", "A", "B.C", 1),
        (file_names[0], "D_UCM_L", "ROUTED", "A", "B.C", 2),
        (file_names[2], "TWICE", "AMBIGUOUS", None, None, 1),
        (file_names[3], "d_ucm_l", "UNKNOWN", None, None, 1),
    ]


def test_version_is_late_when_delay_exceeds_three_days(run):
    on_time_line = make_extract_line(1, "03-02-2024 00:00:00")
    late_line = make_extract_line(2, "03-01-2024 23:59:59")
    lines = make_aging_file(
        1, "2024-03-05", [on_time_line, on_time_line, late_line, make_extract_line(3)]
    )
    assert collect_sorted_rows(
        run(
            "overlap_and_late_rows",
            landed_lines=lines + make_aging_file(2, "2024-03-06", [late_line]),
        )
    ) == [
        (date(2024, 3, 5), 4, 2, 0, 1, 4),
        (date(2024, 3, 6), 1, 0, 1, 0, None),
    ]


def test_account_chunks_merge_by_update_time_then_file_order(run):
    def make_chunk(suffix: str, *rows: tuple) -> list[tuple]:
        lines = (
            make_extract_line(key, updated_at, ACCOUNTS, description=suffix)
            for key, updated_at in rows
        )
        return make_landed_rows(
            f"{ACCOUNTS.name}_UCM{suffix}.csv", "2024-03-05", [header(ACCOUNTS), *lines]
        )

    valid_ts = "03-01-2024 10-00-00"
    wrong_format_ts = "03-02-2024 10:00:00"
    lines = make_chunk("a", (1, valid_ts), (2, valid_ts), (3, valid_ts)) + make_chunk(
        "b", (1, valid_ts), (2, ""), (3, wrong_format_ts), (-1, valid_ts)
    )
    accounts_df = run("load_landed_accounts", landed_lines=lines)
    assert collect_sorted_rows(accounts_df, ACCOUNTS.key, "description") == [
        (1, "b"),
        (2, "a"),
        (3, "a"),
    ]


def test_run_status_resets_on_rerun_and_deduplicates_events(run):
    failed_event = make_ledger_event(2, "F/LOAD/", "FAILED", end_date=at("2024-03-02"))
    assert collect_sorted_rows(
        run(
            "current_run_status",
            run_ledger=[
                make_ledger_event(3, "F/LOAD/", "RUNNING", NOON),
                failed_event,
                failed_event,
            ],
        )
    ) == [("F", "LOAD", None, None, "RUNNING", at(NOON), None, 3, 2, 1)]


def test_daily_run_report_measures_completed_batches_in_whole_seconds(run):
    events = [
        make_ledger_event(1, "F/LOAD/1", "FAILED"),
        make_ledger_event(2, "F/LOAD/1", "RUNNING"),
        make_ledger_event(3, "F/LOAD/2", "FAILED"),
    ]
    end_times = {1: "2024-03-01 00:00:05.9", 3: "2024-03-01", 4: "2024-02-29"}
    events += [
        make_ledger_event(
            10 + batch_id, f"F/LOAD/{batch_id}", "COMPLETED", end_date=at(end_time)
        )
        for batch_id, end_time in end_times.items()
    ]
    assert collect_sorted_rows(
        run(
            "daily_run_report",
            run_ledger=[*events, make_ledger_event(20, "F/LOAD/5/1", "RUNNING")],
        )
    ) == [("F", "LOAD", date(2024, 3, 1), 4, 3, 1, 0, 1, 2.5, 5)]


def test_lookback_starts_three_days_before_last_completed_window_end(run):
    events = [
        make_ledger_event(
            1, "A_INCR/EXTRACT/1", "COMPLETED", window=(None, "2024-03-09 00:15")
        ),
        make_ledger_event(
            2, "A_INCR/EXTRACT/2", "FAILED", window=(None, "2024-03-10 00:15")
        ),
    ]
    batch_params = [
        *parameters("A_INCR", PRUNE_DAYS="30"),
        *parameters("B_INCR", SRC_EXTRACT_START_DATE=None),
    ]
    accounts = [
        make_account(1, "2024-03-05 23:59:59"),
        make_account(2, "2024-03-06"),
        make_account(3, None),
    ]
    result_df = run(
        "lookback_extract",
        run_ledger=events,
        batch_parameters=batch_params,
        gl_code_combinations=accounts,
    )
    assert collect_sorted_rows(result_df) == [
        ("A_INCR", 2, at("2024-03-06"), "03-06-2024", "03-10-2024")
    ]


def test_newest_log_file_ignores_later_retry_of_older_run(run):
    logs = [
        make_task_attempt(1, "", modified_at=at(NOON)),
        make_task_attempt(2, "", modified_at=at(NOON)),
        make_task_attempt(3, ""),
    ]
    logs += [
        make_task_attempt(4, "", execution_date=at(NOON), modified_at=at("2024-03-09"))
    ]
    logs += [make_task_attempt(5, "", execution_date=at("2024-03-09"), log_path=None)]
    assert collect_sorted_rows(
        run("newest_log_file", task_logs=logs), "attempt_id", "log_path"
    ) == [(2, "2.log")]


def test_recurring_errors_groups_messages_differing_only_in_numbers(run):
    logs = [
        make_task_attempt(1, "ERROR a\rERROR\r\ncode 17\n\nignored"),
        make_task_attempt(2, "ERROR\ncode 1", state="success"),
    ]
    logs += [
        make_task_attempt(
            3, "xERROR\ncode 5\n", "OTHER/LOAD/T", execution_date=at(NOON)
        )
    ]
    logs += [make_task_attempt(4, None), make_task_attempt(5, "error")]
    assert collect_sorted_rows(run("recurring_errors", task_logs=logs)) == [
        ("code #", 2, 2, at(NOON), at("2024-03-01"))
    ]
