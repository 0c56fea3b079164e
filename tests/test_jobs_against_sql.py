"""Check that every job with reference SQL matches it on sample, edge-case and empty inputs."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial
from importlib import import_module
from importlib.util import find_spec

import pytest

from quayside.jobs import JOBS
from quayside.session import run_concurrently
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import assert_matches_sql, get_sample_dir, write_inputs


def get_reference_sql(name: str) -> str | None:
    module = f"{JOBS[name].__module__}_sql"
    return (
        getattr(import_module(module), f"{name.upper()}_SQL", None)
        if find_spec(module)
        else None
    )


@pytest.fixture(scope="module")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    return {
        "sample": get_sample_dir("sf0.01"),
        "odd": write_inputs(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES),
        "empty": write_inputs(tmp_path_factory.mktemp("empty")),
    }


def compare(spark, name: str, data_dir: str) -> None:
    assert_matches_sql(JOBS[name](spark, data_dir), get_reference_sql(name), data_dir)


@pytest.fixture(scope="class")
def comparisons(request, spark, data_dirs):
    """Run the selected comparisons concurrently, since a single small job leaves most cores idle."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    cases = [(params["name"], params["data"]) for params in selected_params]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (name, dataset): pool.submit(compare, spark, name, data_dirs[dataset])
            for name, dataset in cases
        }
        pool.shutdown(cancel_futures=True)


class TestResults:
    @pytest.mark.parametrize("data", ["sample", "odd", "empty"])
    @pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
    def test_job_matches_reference_sql(self, comparisons, name, data):
        comparisons[name, data].result()


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "names",
    [
        [
            "deals_with_parties",
            "history_purge",
            "load_all_landed_tables",
            "lookback_extract",
            "sync_deals",
        ],
        [
            "deal_version_history",
            "raw_file_records",
            "route_landed_files",
            "tables_by_size",
            "window_gaps",
        ],
        [
            "deduplicate_deals",
            "incremental_load",
            "key_reconciliation",
            "load_landed_incremental",
        ],
    ],
    ids=["salted joins", "segmented windows", "many key ranges"],
)
def test_large_data_code_paths_match_reference_sql(spark, data_dirs, names):
    run_concurrently(
        spark, [partial(compare, spark, name, data_dirs["odd"]) for name in names]
    )


def test_only_approximate_ml_and_python_literal_jobs_lack_reference_sql():
    assert {name for name in JOBS if not get_reference_sql(name)} == {
        "approx_chunk_bounds",
        "approx_distinct_ids",
        "approx_run_durations",
        "deal_win_model",
        "failure_message_groups",
        "nested_default",
        "retype_nested_text",
        "score_deals",
    }
