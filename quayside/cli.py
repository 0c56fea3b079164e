"""Command-line interface: ``python -m quayside {list,run,stream,land}``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from quayside.jobs import JOBS, STREAMS
from quayside.session import build_session
from quayside.sources.inputs import stream_input
from quayside.sources.warehouse import Warehouse
from quayside.streaming.landing import start_file_ingest

_EVERY_HELP = "keep running and look for input this often, such as '1 minute'; otherwise take what is there and end"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quayside", description="Incremental warehouse ingestion on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="describe the jobs and streams").set_defaults(
        command=_list
    )

    run_parser = subparsers.add_parser("run", help="run a batch job")
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )
    run_parser.add_argument(
        "--warehouse", help="the folder to load into; without it the job is a trial run"
    )
    run_parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the time of the run; by default now",
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="another argument of the job",
    )
    run_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; otherwise its first rows are shown",
    )
    run_parser.set_defaults(command=_run)

    stream_parser = subparsers.add_parser("stream", help="run a streaming job")
    stream_parser.add_argument("name", choices=STREAMS, metavar="STREAM")
    stream_parser.add_argument(
        "--arrivals",
        required=True,
        help="the folder in which the input's Parquet files arrive",
    )
    stream_parser.add_argument("--warehouse", required=True)
    stream_parser.add_argument("--every", help=_EVERY_HELP)
    stream_parser.set_defaults(command=_stream)

    land_parser = subparsers.add_parser(
        "land", help="turn the CSV files that are new in a folder into landed lines"
    )
    land_parser.add_argument(
        "--files", required=True, help="the folder in which the files arrive"
    )
    land_parser.add_argument(
        "--output", required=True, help="the folder of the landed_lines table"
    )
    land_parser.add_argument("--warehouse", required=True)
    land_parser.add_argument("--every", help=_EVERY_HELP)
    land_parser.set_defaults(command=_land)
    return parser


def _list(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"run {name}: {inspect.getdoc(job).splitlines()[0]}")
    for name, stream in STREAMS.items():
        print(f"stream {name}: takes {stream.input_name}")


def _run(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    job_kwargs = parse_job_arguments(job, options)
    result_df = job(build_session(), options.data, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _stream(options: argparse.Namespace) -> None:
    spark = build_session()
    stream = STREAMS[options.name]
    input_df = stream_input(spark, options.arrivals, stream.input_name)
    stream.start(
        input_df, Warehouse(spark, options.warehouse), every=options.every
    ).awaitTermination()


def _land(options: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), options.warehouse)
    start_file_ingest(
        options.files, options.output, warehouse, options.every
    ).awaitTermination()


def parse_job_arguments(job: Callable, options: argparse.Namespace) -> dict:
    """Build the job's kwargs. ``--set`` values parse as str or datetime if the default has that type, else as JSON."""
    defaults = {
        name: param.default for name, param in inspect.signature(job).parameters.items()
    }
    common_kwargs = {
        "warehouse_dir": options.warehouse,
        "as_of": options.as_of or datetime.now().replace(microsecond=0),
    }
    job_kwargs = {
        name: value for name, value in common_kwargs.items() if name in defaults
    }
    for name, _, raw_value in (setting.partition("=") for setting in options.set):
        if name not in defaults:
            raise SystemExit(f"{job.__name__} has no argument {name}")
        parse = {str: str, datetime: datetime.fromisoformat}.get(
            type(defaults[name]), json.loads
        )
        job_kwargs[name] = parse(raw_value)
    return job_kwargs
