"""Test approximate and ML jobs against exact results, held-out deals or ground-truth failure causes."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest

from quayside.plans.crm import loaded_deals, win_model
from quayside.plans.erp.sizing import approx_chunk_bounds
from quayside.plans.runs import causes, status
from tests.builders import at, make_task_attempt, make_deal, make_ledger_event
from tests.support import collect_sorted_rows, run_sql, get_sample_dir, write_inputs


def test_approx_distinct_ids_is_within_tolerance_and_capped_at_row_count(
    spark, tmp_path
):
    ids_by_feed = {
        "US/HIST": [i % 20_000 for i in range(30_000)],
        "US/ACTIVE": range(9000),
        "CANADA/HIST": [None, None],
    }
    rows = [
        make_deal(0, deal_id, feed=feed)
        for feed, deal_ids in ids_by_feed.items()
        for deal_id in deal_ids
    ]
    data_dir = write_inputs(
        tmp_path, wh_deals=[row | {"load_row_id": i} for i, row in enumerate(rows)]
    )
    estimates = collect_sorted_rows(loaded_deals.approx_distinct_ids(spark, data_dir))
    assert len(estimates) == len(ids_by_feed)
    for region, slice_name, month, row_count, estimate in estimates:
        deal_ids = ids_by_feed[f"{region}/{slice_name}"]
        exact_count = len(set(deal_ids) - {None})
        assert (month, row_count) == (at("2024-03-01").date(), len(deal_ids))
        assert (
            abs(estimate - exact_count) <= 0.05 * exact_count and estimate <= row_count
        )


def test_approx_duration_percentiles_are_within_rank_tolerance(spark, tmp_path):
    rng, ledger = random.Random(6), []
    durations = {
        "many": [int(rng.expovariate(0.001)) for _ in range(5000)],
        "two": [3, 900],
        None: [0],
    }
    for target, seconds in (
        (target, duration)
        for target, values in durations.items()
        for duration in values
    ):
        run_key = f"F/LOAD/1/{len(ledger) + 1}"
        end_time = at("2024-03-01") + timedelta(seconds=seconds + 0.5)
        ledger.append(
            make_ledger_event(len(ledger), run_key, "RUNNING", job_target=target)
        )
        ledger.append(
            make_ledger_event(
                len(ledger), run_key, "COMPLETED", job_target=target, end_date=end_time
            )
        )
    ledger.append(
        make_ledger_event(
            10**6,
            "F/LOAD/1/999999",
            "COMPLETED",
            job_target="two",
            end_date=at("2024-02-01"),
        )
    )

    estimates = collect_sorted_rows(
        status.approx_run_durations(spark, write_inputs(tmp_path, run_ledger=ledger))
    )
    assert [row[2] for row in estimates] == [None, "many", "two"]
    for _, _, target, job_count, p50, p95 in estimates:
        sorted_durations = sorted(durations[target])
        assert job_count == len(sorted_durations)
        for quantile, value in ((0.5, p50), (0.95, p95)):
            ranks = range(
                bisect_left(sorted_durations, value) + 1,
                bisect_right(sorted_durations, value) + 1,
            )
            assert any(
                abs(rank - quantile * job_count) <= 0.01 * job_count + 1
                for rank in ranks
            )


def test_approx_chunk_bounds_split_sample_accounts_evenly(spark):
    data_dir = get_sample_dir("sf0.1")
    keys = [
        key
        for (key,) in run_sql(
            "SELECT code_combination_id FROM gl_code_combinations ORDER BY 1", data_dir
        )[1]
    ]
    bounds = collect_sorted_rows(approx_chunk_bounds(spark, data_dir))
    assert (len(bounds), bounds[-1][1], sum(row[2] for row in bounds)) == (
        16,
        keys[-1],
        len(keys),
    )
    for chunk_no, upper_id, _ in bounds:
        assert (
            abs(keys.index(upper_id) + 1 - chunk_no * len(keys) / 16)
            <= 0.005 * len(keys) + 1
        )


def test_win_model_meets_auc_threshold_and_saved_model_reproduces_scores(
    spark, warehouse
):
    data_dir = get_sample_dir("sf0.01")
    scored_df = win_model.deal_win_model(spark, data_dir, warehouse_dir=warehouse.path)
    holdout_rows = collect_sorted_rows(
        scored_df.filter("role = 'TEST'"), "win_probability", "is_won"
    )
    won_scores, lost_scores = (
        [score for score, is_won in holdout_rows if is_won == outcome]
        for outcome in (True, False)
    )
    auc = sum(
        bisect_left(lost_scores, score) + bisect_right(lost_scores, score)
        for score in won_scores
    ) / (2 * len(won_scores) * len(lost_scores))
    assert auc >= 0.62
    assert warehouse.table(
        "models", "deal_win_quality"
    ).read().first().test_auc == pytest.approx(auc, abs=0.005)

    rescored_df = win_model.score_deals(spark, data_dir, warehouse_dir=warehouse.path)
    assert collect_sorted_rows(rescored_df) == collect_sorted_rows(
        scored_df, "region", "id", "win_probability"
    )


@pytest.mark.parametrize("second_outcome", ["won", "lost"])
def test_win_model_trains_only_on_closed_deals_added_before_cutoff(
    spark, tmp_path, second_outcome
):
    before_cutoff = at("2023-12-31 23:59:59")
    cutoff = at("2024-01-01")
    rows = [
        make_deal(1, 1, status="won", add_time=before_cutoff, notes_count=9),
        make_deal(
            2,
            2,
            status=second_outcome,
            add_time=before_cutoff,
            value=Decimal(-5),
            pipeline_id=-3,
        ),
        make_deal(3, 3, status="lost", add_time=cutoff, notes_count=9),
        make_deal(4, 4, status="won"),
        make_deal(5, 5, status="Won", add_time=before_cutoff, files_count=-(2**63)),
    ]
    scored_df = win_model.deal_win_model(spark, write_inputs(tmp_path, wh_deals=rows))
    scored_rows = collect_sorted_rows(scored_df, "id", "role", "win_probability")
    _, roles, scores = zip(*scored_rows)
    assert roles == ("TRAIN", "TRAIN", "TEST", "TEST", "SCORE")
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[2]
    assert (
        set(scores) == {0.5} if second_outcome == "won" else scores[0] > 0.5 > scores[1]
    )


def test_win_model_learns_separate_weight_per_pipeline_id(spark, tmp_path):
    outcomes = [(1, "won"), (17, "lost")] * 10 + [(33, "open")]
    add_time = at("2023-01-01")
    rows = [
        make_deal(i, i, pipeline_id=pipeline_id, status=outcome, add_time=add_time)
        for i, (pipeline_id, outcome) in enumerate(outcomes)
    ]
    scored_df = win_model.deal_win_model(spark, write_inputs(tmp_path, wh_deals=rows))
    scores = dict(collect_sorted_rows(scored_df, "id", "win_probability"))
    assert (
        scores[0] > 0.9
        and scores[1] < 0.1
        and scores[20] == pytest.approx(0.5, abs=0.01)
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_failures_are_grouped_by_cause_across_message_variants(
    spark, request, tmp_path, is_large
):
    # These error messages are synthetic test data.
    templates = {
        "timeout": [
            "TimeoutFault: no reply from 'erp-{n}.example.test' after {n} ms",
            "TimeoutFault: still no reply from host-{n} after {n} ms",
        ],
        "access": [
            'AccessFault: role "LOADER_{n}" may not write {table}',
            "AccessFault: role R{n} may not read {table}",
        ],
        "file": [
            r"FileFault: D:\landing\{table}_{n}.csv is missing",
            "FileFault: /in/{n}.csv is missing today",
        ],
        "format": ["FormatFault: value 'n/a' in row {n} isn't a number"],
    }
    rng = random.Random(7)
    logs = []
    expected_groups = defaultdict(set)
    for attempt_id in range(80):
        cause = rng.choice(list(templates))
        template_args = {
            "n": rng.randrange(999),
            "table": rng.choice(["A_B", "FIN_RATES"]),
        }
        message = rng.choice(templates[cause]).format(**template_args)
        stack_trace = [
            "Cause:",
            *["\tin step 'run'"] * rng.randrange(4),
            message,
            "\tat line 3",
        ]
        lines = ["[2024-03-01 10:00:00] ERROR - step ended with a fault", *stack_trace]
        lines.append(
            f"[2024-03-01 10:00:01] INFO - {'option ON_ERROR=STOP' if attempt_id % 5 == 0 else 'bye'}"
        )
        logs.append(
            make_task_attempt(attempt_id, rng.choice(["\n", "\r\n"]).join(lines))
        )
        expected_groups[cause].add(attempt_id)
    logs += [
        make_task_attempt(100, None),
        make_task_attempt(101, ""),
        make_task_attempt(102, "killed"),
        make_task_attempt(103, "ERROR", state="success"),
    ]
    logs += [
        make_task_attempt(104, lines[0]),
        make_task_attempt(105, "\n".join(lines[:2])),
    ]
    expected_groups |= {
        "no log": {100, 101},
        "no error line": {102},
        "cut off before the cause": {104, 105},
    }
    if is_large:
        request.getfixturevalue("as_if_large")

    actual_groups = defaultdict(set)
    result_df = causes.failure_message_groups(
        spark, write_inputs(tmp_path, task_logs=logs)
    )
    for group_id, size, attempt_id in collect_sorted_rows(
        result_df, "group_id", "group_attempts", "attempt_id"
    ):
        actual_groups[group_id, size].add(attempt_id)
    assert sorted(map(sorted, actual_groups.values())) == sorted(
        map(sorted, expected_groups.values())
    )
    assert all(size == len(members) for (_, size), members in actual_groups.items())


@pytest.mark.parametrize(
    "job",
    [
        causes.failure_message_groups,
        win_model.deal_win_model,
        status.approx_run_durations,
    ],
)
def test_empty_input_returns_empty_result(spark, tmp_path, job):
    assert job(spark, write_inputs(tmp_path)).isEmpty()
