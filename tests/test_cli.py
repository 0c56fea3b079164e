import os
import time

import pytest

from quayside import cli
from quayside.jobs import JOBS, STREAMS
from quayside.schemas.erp import AGING_LINES
from tests.builders import aging, make_extract_line, header
from tests.support import collect_sorted_rows, write_inputs


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_prints_all_jobs_and_streams(capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS) + len(STREAMS)


def test_run_passes_as_of_time_and_settings_to_job(spark, tmp_path):
    source_rows = [
        aging(1, "2025-01-01"),
        aging(2, "2025-01-05"),
        aging(3, "2025-01-09"),
    ]
    data_dir = write_inputs(tmp_path / "data", ap_aging_period_lines=source_rows)
    output_dir = str(tmp_path / "result")
    command = [
        "run",
        "extract_aging_lines",
        "--data",
        data_dir,
        "--as-of",
        "2025-01-06",
    ]
    cli.main([*command, "--set", "since=2025-01-02", "--output", output_dir])
    assert collect_sorted_rows(spark.read.parquet(output_dir), AGING_LINES.key) == [
        (-1,),
        (2,),
    ]
    with pytest.raises(SystemExit, match="no argument until"):
        cli.main([*command, "--set", "until=2025-01-02"])


def test_land_ingests_each_csv_once_for_batch_jobs_and_streams(
    spark, tmp_path, warehouse
):
    landing_dir = tmp_path / "landing area"
    lines_path = str(tmp_path / "data" / "landed_lines.parquet")
    landing_dir.mkdir()
    for key, age_in_days in ((7, 0), (8, 400)):
        file = landing_dir / f"AP_AGING_PERIOD_LINES_UCM{key}.csv"
        file.write_text(f"{header(AGING_LINES)}\n{make_extract_line(key)}\n")
        os.utime(file, (0, time.time() - age_in_days * 86_400))
        (landing_dir / f"{file.name}.tmp").write_text("still being written")
        cli.main(
            [
                "land",
                "--files",
                str(landing_dir),
                "--output",
                lines_path,
                "--warehouse",
                warehouse.path,
            ]
        )

    assert collect_sorted_rows(
        JOBS["validate_landed_files"](spark, str(tmp_path / "data")), "valid_lines"
    ) == [(1,), (1,)]
    cli.main(
        [
            "stream",
            "upsert_ap_aging_period_lines",
            "--arrivals",
            lines_path,
            "--warehouse",
            warehouse.path,
        ]
    )
    assert collect_sorted_rows(
        warehouse.table("ods", AGING_LINES.name).read(), AGING_LINES.key
    ) == [(7,), (8,)]
