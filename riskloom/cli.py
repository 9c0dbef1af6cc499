"""Command-line interface: `python -m riskloom <job> <data folder> [options]`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from riskloom.jobs import JOBS
from riskloom.session import build_session
from riskloom.sources.outputs import publish
from riskloom.streaming.runner import Pace

_SHOW_DEFAULT = "default: %(default)s"


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Expose the job's optional parameters as command-line flags."""
    for name, parameter in inspect.signature(job).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if name == "output_dir":
            parser.add_argument(
                flag, required=True, help="folder for what the job stores"
            )
        elif name == "run_date":
            parser.add_argument(
                flag,
                type=date.fromisoformat,
                help="date in output names (default: today)",
            )
        elif name == "round_limit":
            parser.add_argument(
                flag,
                type=int,
                help="most boosting rounds (default: all that the preset has)",
            )
        elif name == "max_depth":
            parser.add_argument(
                flag,
                type=int,
                help="most levels of the forest's trees (default: fully grown)",
            )
        elif name == "pace":
            parser.add_argument(
                "--files-per-batch",
                type=int,
                default=default.files_per_batch,
                help=_SHOW_DEFAULT,
            )
            parser.add_argument(
                "--interval",
                help='keep running and look for files this often, e.g. "1 minute"',
            )
        elif isinstance(default, int | float | str):
            parser.add_argument(
                flag, type=type(default), default=default, help=_SHOW_DEFAULT
            )


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Run one of these jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(name, help=summary, description=description)
        job_parser.add_argument("data_dir", help="folder of the input tables")
        job_parser.add_argument(
            "--result",
            help="publish the returned rows here as Parquet instead of showing some",
        )
        _add_job_options(job_parser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    job_name = options.pop("job")
    result_path = options.pop("result")
    if "interval" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("interval"))
    try:
        result_df = jobs[job_name](
            build_session(f"riskloom {job_name}"), options.pop("data_dir"), **options
        )
    except FileNotFoundError as exc:
        raise SystemExit(f"riskloom: {exc}") from exc
    if result_path:
        print(publish(result_df, result_path))
    else:
        result_df.show(truncate=60)
