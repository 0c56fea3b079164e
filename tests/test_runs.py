import pytest

from quayside.plans.runs import failures, opening, watermark
from quayside.plans.runs.ledger import RunLedger
from quayside.plans.runs.status import current_run_status
from quayside.sources.inputs import read_input
from tests.builders import at, make_task_attempt, make_ledger_event, parameters
from tests.support import collect_sorted_rows, write_inputs


def test_opened_runs_are_appended_and_derived_from_prior_events(
    spark, tmp_path, warehouse
):
    prior_events = [
        make_ledger_event(
            10,
            "MAIN_INCR/EXTRACT/4",
            "COMPLETED",
            window=("2024-03-01", "2024-03-11 00:15"),
        )
    ]
    data_dir = write_inputs(
        tmp_path,
        run_ledger=prior_events,
        batch_parameters=parameters("MAIN_INCR", PRUNE_DAYS="5"),
    )
    for step in (
        opening.open_extract_batches,
        opening.open_jobs,
        opening.open_load_batches,
    ):
        step(spark, data_dir, warehouse_dir=warehouse.path)

    events_df = warehouse.table("control", "run_ledger").read()
    assert collect_sorted_rows(
        events_df.filter("event_seq = 10")
    ) == collect_sorted_rows(read_input(spark, data_dir, "run_ledger"))
    new_events_df = events_df.filter("event_seq != 10")
    assert collect_sorted_rows(
        new_events_df,
        "event_seq",
        "batch_name",
        "batch_id",
        "job_id",
        "src_extr_start_date",
    ) == [
        (11, "EXTRACT", 5, None, at("2024-03-06 00:15")),
        (12, "EXTRACT", 5, 1, None),
        (13, "EXTRACT", 5, 2, None),
        (14, "LOAD", 5, None, at("2024-03-06 00:15")),
    ]


def test_overlapping_flows_get_unique_ids(warehouse):
    first_ledger, second_ledger = (
        RunLedger(warehouse, at("2024-03-10")) for _ in range(2)
    )
    with first_ledger.batch("A", "LOAD") as outer, outer.job("x", "y"):
        with pytest.raises(ZeroDivisionError), second_ledger.batch(
            "B", "LOAD"
        ) as inner, inner.job("x", "y"):
            raise ZeroDivisionError
    assert collect_sorted_rows(
        first_ledger.events(), "event_seq", "flow", "batch_id", "job_id", "status"
    ) == [
        (1, "A", 1, None, "RUNNING"),
        (2, "A", 1, 1, "RUNNING"),
        (3, "B", 2, None, "RUNNING"),
        (4, "B", 2, 2, "RUNNING"),
        (5, "B", 2, 2, "FAILED"),
        (6, "B", 2, None, "FAILED"),
        (7, "A", 1, 1, "COMPLETED"),
        (8, "A", 1, None, "COMPLETED"),
    ]


def test_watermark_advances_only_after_successful_incremental_load(
    spark, tmp_path, warehouse
):
    events, batch_params = [], []
    for index, (flow, load_status) in enumerate(
        [("A_INCR", "COMPLETED"), ("B_INCR", "FAILED"), ("C_HIST", "COMPLETED")]
    ):
        events.append(
            make_ledger_event(
                2 * index,
                f"{flow}/EXTRACT/1",
                "COMPLETED",
                window=(None, "2024-03-11 00:15"),
            )
        )
        events.append(make_ledger_event(2 * index + 1, f"{flow}/LOAD/1", load_status))
        batch_params += parameters(flow, PRUNE_DAYS="2", SRC_EXTRACT_START_DATE="old")
    data_dir = write_inputs(tmp_path, run_ledger=events, batch_parameters=batch_params)
    watermark.advance_watermark(spark, data_dir, warehouse_dir=warehouse.path)

    batch_params[1] = ("A_INCR", "SRC_EXTRACT_START_DATE", "2024-03-08 00:15:00")
    assert (
        collect_sorted_rows(warehouse.working_copy("batch_parameters").read())
        == batch_params
    )


def test_failure_is_recorded_once_and_fails_only_affected_runs(
    spark, tmp_path, warehouse
):
    events = [
        make_ledger_event(1, "MAIN_INCR/LOAD/1", "RUNNING"),
        make_ledger_event(
            2, "MAIN_INCR/LOAD/2", "RUNNING", window=("2024-03-01", "2024-03-02")
        ),
        make_ledger_event(3, "MAIN_INCR/LOAD/2/7", "RUNNING", job_target="T"),
        make_ledger_event(4, "MAIN_INCR/LOAD/2/8", "RUNNING", job_target="OTHER"),
        make_ledger_event(5, "ELSEWHERE/LOAD/3", "RUNNING"),
    ]
    logs = [
        make_task_attempt(1, "start\nERROR 'T' broke\nbecause"),
        make_task_attempt(2, None, "IDLE/EXTRACT/T"),
    ]
    data_dir = write_inputs(tmp_path, run_ledger=events, task_logs=logs)
    assert [
        failures.failure_log(spark, data_dir, warehouse_dir=warehouse.path).count()
        for _ in range(2)
    ] == [2, 0]

    assert collect_sorted_rows(
        warehouse.table("control", "errors").read(),
        "job_id",
        "batch_id",
        "error_summary",
    ) == [
        (7, 2, "[[ERROR T broke, because]]"),
        (9, None, None),
    ]
    new_events_df = (
        warehouse.table("control", "run_ledger").read().filter("event_seq > 5")
    )
    assert collect_sorted_rows(
        new_events_df, "batch_id", "job_id", "status", "src_extr_end_date"
    ) == [
        (None, 9, "FAILED", None),
        (2, None, "FAILED", at("2024-03-02")),
        (2, 7, "FAILED", None),
    ]


def test_killed_job_is_marked_failed_even_if_handler_crashes_between_writes(
    spark, tmp_path, warehouse, monkeypatch
):
    data_dir = write_inputs(
        tmp_path,
        task_logs=[
            make_task_attempt(1, "ERROR"),
            make_task_attempt(2, None, "IDLE/EXTRACT/T"),
        ],
    )

    def get_statuses() -> list[tuple]:
        return collect_sorted_rows(
            current_run_status(spark, data_dir, warehouse_dir=warehouse.path),
            "job_id",
            "status",
        )

    # Inside this block the batch and job are still RUNNING in the ledger, which simulates a killed run.
    with RunLedger(warehouse, at("2024-03-10"), data_dir).batch(
        "MAIN_INCR", "LOAD"
    ) as batch, batch.job("OUTBOX", "T"):
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(RunLedger, "append", lambda *_: 1 / 0)
            failures.failure_log(spark, data_dir, warehouse_dir=warehouse.path)
        assert get_statuses() == [(None, "RUNNING"), (1, "RUNNING")]
        assert failures.failure_log(
            spark, data_dir, warehouse_dir=warehouse.path
        ).isEmpty()
        assert get_statuses() == [(None, "FAILED"), (1, "FAILED"), (2, "FAILED")]

    with RunLedger(warehouse, at("2024-03-10")).batch(
        "MAIN_INCR", "LOAD", batch_id=batch.id
    ):
        failures.failure_log(spark, data_dir, warehouse_dir=warehouse.path)
        assert get_statuses()[0] == (None, "RUNNING")
