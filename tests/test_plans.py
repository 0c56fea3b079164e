"""Check physical plan properties that matter at scale but are not visible in query results."""

import random
import re

import pytest
from pyspark.sql import DataFrameWriter

from quayside.jobs import JOBS
from quayside.plans.crm.pages import page_records
from quayside.plans.erp.landing import parse_lines, get_valid_rows
from quayside.schemas.erp import AGING_LINES
from quayside.sources import scratch
from quayside.sources.inputs import read_input
from tests.builders import pieces
from tests.support import get_sample_dir, write_inputs


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans_of_job(spark, data, monkeypatch):
    """Return a function that runs a job and lists the plans of its intermediate writes, then of its result."""
    plans = []
    original_init = DataFrameWriter.__init__

    def explain(df) -> str:
        return spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )

    def capture_plan(writer, df) -> None:
        plans.append(explain(df))
        original_init(writer, df)

    def run_job(name: str) -> list[str]:
        result_df = JOBS[name](spark, data)
        return [*plans, explain(result_df)]

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return run_job


def find_plan_nodes(plans: list[str], node_type: str, substring: str) -> list[str]:
    """Return the descriptions of ``node_type`` plan nodes that contain ``substring``."""
    nodes = (node for plan in plans for node in plan.split("\n\n"))
    return [
        node
        for node in nodes
        if re.match(rf"\s*\(\d+\) {node_type}", node) and substring in node
    ]


@pytest.fixture
def data() -> str:
    return get_sample_dir("sf0.001")


@pytest.mark.parametrize(
    "name",
    [
        "chunk_ranges",
        "deal_version_history",
        "error_context",
        "extract_aging_lines",
        "global_row_number",
        "json_encode_structs",
        "overlap_and_late_rows",
        "source_target_audit",
    ],
)
def test_plans_have_no_single_partition_cross_join_or_python_udf(plans_of_job, name):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|EvalPython", "".join(plans_of_job(name))
    )


def test_extract_scans_window_once_and_shuffles_wide_rows_once(plans_of_job):
    plans = plans_of_job("extract_aging_lines")
    [scan] = [
        node
        for node in find_plan_nodes(plans, "Scan", "ap_aging_period_lines.parquet")
        if "attribute15" in node
    ]
    assert (
        "GreaterThanOrEqual(last_update_date" in scan
        and "LessThanOrEqual(last_update_date" in scan
    )
    assert len(find_plan_nodes(plans, "Exchange", "attribute15")) == 1


def test_incremental_load_scans_all_keys_once_and_merges_with_one_wide_shuffle(
    plans_of_job,
):
    plans = plans_of_job("incremental_load")
    scans = find_plan_nodes(plans, "Scan", "/ap_aging_period_lines.parquet")
    assert len([scan for scan in scans if "last_update_date" not in scan]) == 1
    assert len(find_plan_nodes(plans, "Exchange", "attribute15")) == 2


def get_shuffle_bytes(plan) -> int:
    """Return the total uncompressed bytes shuffled by an executed plan."""
    node_type = plan.nodeName()
    children = plan.children()
    if node_type == "AdaptiveSparkPlan":
        return get_shuffle_bytes(plan.executedPlan())
    if node_type.endswith("QueryStage"):
        return get_shuffle_bytes(plan.plan())
    node_bytes = (
        plan.metrics().apply("dataSize").value() if node_type == "Exchange" else 0
    )
    return node_bytes + sum(
        get_shuffle_bytes(children.apply(index)) for index in range(children.size())
    )


@pytest.mark.usefixtures("as_if_large")
def test_splitting_large_files_shuffles_text_once_without_materializing_it(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(3)
    records = [
        f'{number},"{rng.randbytes(12).hex()}\n{rng.randbytes(12).hex()}"'
        for number in range(10_000)
    ]
    text = "\n".join(records)
    data = write_inputs(tmp_path / "data", raw_files=pieces("T_UCM1.csv", text, 16_000))
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path / "scratch"))

    result_df = JOBS["raw_file_records"](spark, data)
    assert sorted((row.line_no, row.line) for row in result_df.collect()) == list(
        enumerate(records, 1)
    )
    assert (
        0
        < get_shuffle_bytes(result_df._jdf.queryExecution().executedPlan())
        < 1.2 * len(text)
    )
    assert (
        0
        < sum(file.stat().st_size for file in (tmp_path / "scratch").rglob("*.parquet"))
        < 0.3 * len(text)
    )


def test_plan_partially_deduplicates_before_shuffle_and_prunes_unused_columns(
    spark, data, plan_of
):
    plan = plan_of(JOBS["organization_deal_totals"](spark, data))
    assert "row_number(), 1, Partial" in plan
    assert "next_activity_note" not in plan


def test_logs_are_searched_without_a_shuffle(spark, data, plan_of):
    assert "Exchange" not in plan_of(JOBS["error_summary_text"](spark, data))


def test_filter_pushdown_does_not_reparse_pages_or_lines(spark, data, plan_of):
    assert (
        plan_of(page_records(read_input(spark, data, "crm_pages"))).count("parseJson")
        == 1
    )
    lines_plan = plan_of(
        get_valid_rows(
            parse_lines(read_input(spark, data, "landed_lines"), AGING_LINES),
            AGING_LINES,
        )
    )
    assert lines_plan.count("regexp_extract_all") == 1
    assert "StringStartsWith(file_name,AP_AGING_PERIOD_LINES_UCM)" in lines_plan
