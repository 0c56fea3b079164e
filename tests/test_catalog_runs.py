"""Tests for catalog-driven runs: which jobs they execute, skip and report."""

import pytest

from quayside.plans.erp import catalog_load, catalog_runs, flows
from quayside.plans.erp.load import get_target_table
from quayside.schemas.erp import ACCOUNTS, AGING_LINES
from tests.builders import aging, at, job, make_landed_rows, parameters, pieces
from tests.support import collect_sorted_rows, write_inputs

INCREMENTAL_PARAMETERS = parameters(
    "MAIN_INCR", SRC_EXTRACT_START_DATE="2024-02-01 00:15:00"
)
BILL_JOBS = [job("BILLS", "ID"), job("BILLS_PE", "ID")]
MONDAY_LINES = make_landed_rows(
    "BILLS_UCM1.csv", "2024-03-04", ["ID,TEXT", "1,a", "2,b", "2,c", ",no key", "-1,X"]
)
TUESDAY_LINES = make_landed_rows(
    "BILLS_UCM2.csv", "2024-03-05", ["ID,TEXT", "2,d", "3,e"]
)
TUESDAY_LINES += make_landed_rows(
    "BILLS_PE_UCM1.csv", "2024-03-05", ["ID", "2", "3", "-1"]
)


def test_nightly_run_loads_catalog_only_table_and_reports_every_job(
    spark, tmp_path, warehouse
):
    catalog = [
        *BILL_JOBS,
        job(AGING_LINES.name),
        job(f"{AGING_LINES.name}_PE"),
        job("IDLE", "ID"),
        job("KEYLESS"),
    ]
    catalog += [
        job("TWICE", "A"),
        job("TWICE", "B"),
        job("LOST", depth=None),
        job("DELETE_REC_UPD", depth=1),
    ]
    catalog += [job("AGING_BUCKET_DIM", depth=2), job("ACCOUNT_DIM", depth=2)]
    data_dir = write_inputs(
        tmp_path,
        ap_aging_period_lines=[aging(1, "2024-03-02"), aging(2, "2024-03-02")],
        ods_aging_period_lines=[aging(2, None), aging(3, None)],
        landed_lines=MONDAY_LINES + TUESDAY_LINES,
        job_catalog=catalog,
        batch_parameters=INCREMENTAL_PARAMETERS,
    )
    report = catalog_runs.nightly_run(spark, data_dir, warehouse_dir=warehouse.path)
    assert collect_sorted_rows(report.filter("target_rows > 0")) == [
        (AGING_LINES.name, 0, "EXTRACTED", 0, 0, 1, 1, 3, 1),
        ("BILLS", 0, "LOADED", 2, 1, 3, 0, 3, 1),
        ("BILLS_PE", 0, "LOADED", 1, 0, 2, 0, 2, 0),
    ]
    assert dict(
        collect_sorted_rows(report.filter("target_rows = 0"), "job_name", "outcome")
    ) == {
        "ACCOUNT_DIM": "NO_SQL",
        "AGING_BUCKET_DIM": "BUILT",
        "AP_AGING_PERIOD_LINES_PE": "KEYS_FROM_SOURCE",
        "DELETE_REC_UPD": "FLAGGED",
        "IDLE": "NO_FILES",
        "KEYLESS": "NO_KEY",
        "LOST": "NO_DEPTH",
        "TWICE": "AMBIGUOUS",
    }
    assert collect_sorted_rows(
        warehouse.table("derived", "AGING_BUCKET_DIM").read(), AGING_LINES.key
    ) == [(1,), (2,)]
    events = (
        warehouse.table("control", "run_ledger")
        .read()
        .filter("batch_name = 'LOAD' AND job_id IS NOT NULL")
    )
    assert collect_sorted_rows(events.groupBy("batch_id", "status").count()) == [
        (1, "COMPLETED", 5),
        (1, "RUNNING", 5),
    ]


def test_single_table_load_does_not_advance_watermark_of_other_tables(
    spark, tmp_path, warehouse
):
    accounts = [{ACCOUNTS.key: 1, "last_update_date": at("2024-02-10")}]
    catalog = [job(AGING_LINES.name), job(ACCOUNTS.name)]
    data_dir = write_inputs(
        tmp_path,
        gl_code_combinations=accounts,
        job_catalog=catalog,
        batch_parameters=INCREMENTAL_PARAMETERS,
    )
    flows.incremental_load(spark, data_dir, warehouse_dir=warehouse.path)
    catalog_runs.nightly_run(spark, data_dir, warehouse_dir=warehouse.path)
    assert collect_sorted_rows(
        get_target_table(warehouse, ACCOUNTS).read(), ACCOUNTS.key
    ) == [(1,)]
    assert collect_sorted_rows(
        warehouse.table("control", "row_counts").read(), "table_name", "window_start"
    ) == [
        (AGING_LINES.name, at("2024-03-07")),
        (ACCOUNTS.name, at("2024-02-01")),
    ]


def test_nightly_run_respects_load_type_and_builds_derived_tables(
    spark, tmp_path, warehouse
):
    (tmp_path / "SHORT.sql").write_text(
        "SELECT * FROM ap_aging_period_lines WHERE type RLIKE '^.{2}$';\n"
    )
    (tmp_path / "TOTAL.sql").write_text(
        "WITH counted AS (SELECT count(*) AS n FROM short) FROM counted -- one row"
    )
    data_dir = write_inputs(
        tmp_path,
        ap_aging_period_lines=[
            aging(1, "2024-03-02", type="ab"),
            aging(2, "2024-03-02", type="abc"),
        ],
        ods_aging_period_lines=[aging(3, None, type="cd")],
        job_catalog=[
            job(AGING_LINES.name),
            job("NO_QUERY", depth=1),
            job("SHORT", depth=2),
            job("TOTAL", depth=3),
        ],
        batch_parameters=parameters(
            "MAIN_HIST", SRC_EXTRACT_START_DATE="2024-03-01 00:00:00", LOAD_TYPE="FULL"
        ),
    )
    options = {
        "flow": "MAIN_HIST",
        "sql_dir": str(tmp_path),
        "warehouse_dir": warehouse.path,
    }
    assert collect_sorted_rows(
        catalog_runs.nightly_run(spark, data_dir, **options),
        "depth",
        "outcome",
        "inserted",
        "target_rows",
    ) == [
        (0, "EXTRACTED", 2, 2),
        (1, "NO_SQL", 0, 0),
        (2, "BUILT", 0, 0),
        (3, "BUILT", 0, 0),
    ]
    assert collect_sorted_rows(warehouse.table("derived", "TOTAL").read()) == [(1,)]


def test_load_run_recovers_from_failure_before_commit(
    spark, tmp_path, warehouse, monkeypatch
):
    def run_load(name: str, lines: list) -> list[tuple]:
        data_dir = write_inputs(
            tmp_path / name, landed_lines=lines, job_catalog=BILL_JOBS
        )
        return collect_sorted_rows(
            catalog_runs.load_run(spark, data_dir, warehouse_dir=warehouse.path)
        )

    assert run_load("monday", MONDAY_LINES)[0] == (
        "BILLS",
        0,
        "LOADED",
        1,
        1,
        2,
        0,
        2,
        0,
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(catalog_load, "quarantine_lines", lambda *_: 1 / 0)
        run_load("stopped", MONDAY_LINES + TUESDAY_LINES)
    run_load("tuesday", MONDAY_LINES + TUESDAY_LINES)

    target = warehouse.table("targets", "ODS.BILLS")
    files = target.read().inputFiles()
    assert collect_sorted_rows(target.read(), "ID || TEXT", "is_deleted") == [
        ("1a", True),
        ("2d", False),
        ("3e", False),
    ]
    assert run_load("again", MONDAY_LINES + TUESDAY_LINES)[0] == (
        "BILLS",
        0,
        "NO_FILES",
        0,
        0,
        0,
        0,
        3,
        1,
    )
    assert target.read().inputFiles() == files


def test_key_jobs_soft_delete_missing_rows_unless_snapshot_is_empty(
    spark, tmp_path, warehouse
):
    data_dir = write_inputs(
        tmp_path,
        landed_lines=MONDAY_LINES
        + make_landed_rows("MOVES_UCM1.csv", "2024-03-04", ["B,A", "x,1"]),
        raw_files=pieces("BILLS_PE_UCM7.csv", 'ID\r\n"2"\r\n9\r\n-1', 3)
        + pieces("MOVES_PE_UCM7.csv", "A,B\n-1,X", 3),
        job_catalog=[*BILL_JOBS, job("MOVES", "A", "B"), job("MOVES_PE")],
    )
    for _ in range(2):
        assert collect_sorted_rows(
            catalog_runs.reconcile_all_tables(
                spark, data_dir, warehouse_dir=warehouse.path
            )
        ) == [
            ("BILLS", "1", "BILLS_UCM1.csv", 2, True, True),
            ("BILLS", "2", "BILLS_UCM1.csv", 4, True, False),
            ("MOVES", "1|x", "MOVES_UCM1.csv", 2, False, False),
        ]
    assert (
        collect_sorted_rows(
            warehouse.table("control", "refused_snapshots").read(), "table_name"
        )
        == [("MOVES",)] * 2
    )
